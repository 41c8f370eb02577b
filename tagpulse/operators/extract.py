"""From raw records to posts, tag arrays and tag occurrences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.tags import tag_array, tag_count


def flatten_posts(raw: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Flatten raw feed records into the post schema.

    ``post_id`` is the record id and ``screen_name`` the author's name, null
    when the user or the name is null.  Columns named in ``extra`` pass
    through unchanged after the four post columns.
    """
    extra = list(extra or [])
    return raw.select(
        F.col("id").alias("post_id"),
        "created_at",
        *[c for c in extra if c in ("received_at",)],
        F.col("user.screen_name").alias("screen_name"),
        "text",
        *[c for c in extra if c not in ("received_at",)],
    )


def post_authors(raw: DataFrame) -> DataFrame:
    """The author of every record, tagged or not: (post_id, created_at, screen_name)."""
    return raw.select(
        F.col("id").alias("post_id"), "created_at", F.col("user.screen_name").alias("screen_name")
    )


def tag_arrays(posts: DataFrame, text_col: str = "text") -> DataFrame:
    """Posts with a ``tags`` array column replacing nothing: every row is kept."""
    return posts.withColumn("tags", tag_array(text_col))


def occurrences(
    posts: DataFrame,
    keep: list[str],
    with_weight: bool = False,
    text_col: str = "text",
) -> DataFrame:
    """One row per tag occurrence, carrying the ``keep`` columns.

    With ``with_weight`` each row also gets ``weight``, the number of tag
    occurrences of its post (itself and repeats included).

    ``explode_outer`` followed by a null filter is used instead of
    ``explode``: on a stream, the size filter Catalyst would infer for
    ``explode`` is pushed below the event-time watermark, and tagless posts
    would then stop advancing event time.
    """
    tags = tag_array(text_col)
    cols = [F.col(c) for c in keep]
    if with_weight:
        cols.append(tag_count(tags).cast("int").alias("weight"))
    exploded = posts.select(*cols, F.explode_outer(tags).alias("tag"))
    ordered = [*keep, "tag"] + (["weight"] if with_weight else [])
    return exploded.where(F.col("tag").isNotNull()).select(*ordered)


def distinct_tag_arrays(posts: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """Posts with ``tags`` = their distinct tags, in first-use order."""
    return posts.select(*keep, F.array_distinct(tag_array(text_col)).alias("tags"))
