"""Landed JSON lines: which are valid posts, why the others are not, and the
valid ones flattened into the post schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions import jsonlines as J


def check_lines(lines: DataFrame) -> DataFrame:
    """Every landed line with ``reason`` (null when valid) and the parsed post columns.

    Columns: file_name, line_no, line, reason, post_id, created_at,
    screen_name, text, followers_count.  Each line is judged on its own, so
    this is a narrow transformation that streams as well as it batches.
    An object may repeat a member name; its last value counts.  The session
    is set to allow that, as the setting is read when the result runs.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    body = J.trimmed(F.col("line"))
    v = J.only_value(body)
    parsed = lines.select("file_name", "line_no", "line", body.alias("_body"), v.alias("_v"))
    vv = F.col("_v")
    id_v = J.member(vv, "$.id")
    time_v = J.member(vv, "$.created_at")
    user_v = J.member(vv, "$.user")
    # A JSON text that parses and starts with '{' is an object; this avoids
    # describing the whole object just to learn its type.
    is_object = F.col("_body").startswith("{")
    notice = J.member(vv, "$.delete").isNotNull() | J.member(vv, "$.limit").isNotNull()
    post_id = J.typed(id_v, "BIGINT", "bigint")
    created = J.post_time(time_v)
    reason = (
        F.when(F.col("_body") == "", "blank")
        .when(vv.isNull() | ~is_object, "malformed")
        .when(notice, "notice")
        .when(J.absent(id_v), "missing_id")
        .when(post_id.isNull(), "bad_id")
        .when(J.absent(time_v), "missing_time")
        .when(created.isNull(), "bad_time")
    )
    user_is_object = F.coalesce(J.json_type(user_v).startswith("OBJECT"), F.lit(False))
    found = F.struct(
        reason.alias("reason"), post_id.alias("post_id"), created.alias("created_at"),
        F.when(user_is_object, J.typed(J.member(vv, "$.user.screen_name"), "STRING", "string")).alias("screen_name"),
        J.typed(J.member(vv, "$.text"), "STRING", "string").alias("text"),
        F.when(user_is_object, J.typed(J.member(vv, "$.user.followers_count"), "BIGINT", "bigint")).alias("followers_count"),
    )
    # A filter on a generated column isn't moved before its generator, so no filter parses the lines again.
    checked = parsed.select("file_name", "line_no", "line", F.array(found).alias("_found"))
    return checked.select("file_name", "line_no", "line", F.inline_outer("_found"))


def file_progress(checked: DataFrame) -> DataFrame:
    """Checked lines per landed file: (file_name, lines, valid, rejected), also for files without a valid line."""
    valid = F.count_if(F.col("reason").isNull())
    counts = checked.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"), valid.alias("valid"))
    return counts.select("file_name", "lines", "valid", (F.col("lines") - F.col("valid")).alias("rejected"))


def valid_posts(checked: DataFrame) -> DataFrame:
    """Valid lines as posts: (file_name, line_no, post_id, created_at, screen_name, text, followers_count)."""
    return checked.where(F.col("reason").isNull()).select(
        "file_name", "line_no", "post_id", "created_at", "screen_name", "text", "followers_count"
    )


def rejected_lines(checked: DataFrame) -> DataFrame:
    """Rejected lines with the first reason that applies: (file_name, line_no, reason, line)."""
    return checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")
