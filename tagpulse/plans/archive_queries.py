"""Queries over the post archive: scans, backfills, replay and consolidation.

Every query first keeps the batches of one capture run, chosen by the
folder-name prefix (default ``cap``): ``cap-*`` folders, never ``capx-*`` or
``cap_dryrun-*``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators import consolidate, extract, ranking, ticks, windows
from tagpulse.session import new_run_dir
from tagpulse.sources import archive, report
from tagpulse.sources.tables import read_archived, read_feed

PREFIX = "cap"


def _batches(spark: SparkSession, tables_dir: str, prefix: str = PREFIX, start: int | None = None,
             end: int | None = None, right_closed: bool = False) -> DataFrame:
    return archive.select_batches(read_archived(spark, tables_dir), prefix, start, end, right_closed)


def _posts(spark: SparkSession, tables_dir: str, prefix: str = PREFIX) -> DataFrame:
    return extract.flatten_posts(_batches(spark, tables_dir, prefix))


def archive_scan(spark: SparkSession, tables_dir: str, prefix: str = PREFIX,
                 start: int | None = None, end: int | None = None) -> DataFrame:
    """Archived rows of the chosen batches, ``start <= batch_time < end``."""
    return archive.scan_view(_batches(spark, tables_dir, prefix, start, end))


def tag_volume_10min(spark: SparkSession, tables_dir: str, prefix: str = PREFIX) -> DataFrame:
    """Archive tag volume per 10-minute tumbling window of creation time."""
    occ = extract.occurrences(_posts(spark, tables_dir, prefix), ["created_at"])
    return windows.tumbling_count(occ, "tag", 600)


def archive_backfill_top_tags(spark: SparkSession, tables_dir: str, prefix: str = PREFIX,
                              start: int | None = None, end: int | None = None, k: int = 10) -> DataFrame:
    """Top tags of 30 s windows every 2 s for the batches received in [start, end).

    A batch named by its end B holds rows received in [B - 600, B), so the
    batches of that range are those with ``start < batch_time <= end``.
    """
    rows = extract.flatten_posts(_batches(spark, tables_dir, prefix, start, end, right_closed=True))
    occ = extract.occurrences(rows, ["created_at"])
    scores = windows.sliding_count(occ, "tag", 30, 2)
    return ranking.top_k_with_totals(scores, k).select("window_end", "rank", "tag", "score", "total")


def all_time_top_tags(spark: SparkSession, tables_dir: str, prefix: str = PREFIX, k: int = 20) -> DataFrame:
    """The ``k`` most used tags of the archive: (rank, tag, score)."""
    occ = extract.occurrences(_posts(spark, tables_dir, prefix), [])
    counts = occ.groupBy("tag").agg(F.count(F.lit(1)).cast("bigint").alias("score"))
    return ranking.top_k_overall(counts, k)


def archive_preview(spark: SparkSession, tables_dir: str, prefix: str = PREFIX, instants: int = 10) -> DataFrame:
    """The archived rows of the ``instants`` earliest creation instants.

    The earliest instants come from a distributed top-k over the distinct
    instants; that list has at most ``instants`` rows and is broadcast into a
    semi-join.
    """
    rows = _batches(spark, tables_dir, prefix).where(F.col("created_at").isNotNull())
    first = rows.select("created_at").distinct().orderBy("created_at").limit(instants)
    kept = rows.join(F.broadcast(first), "created_at", "left_semi")
    return kept.select(
        F.col("id").alias("post_id"), "created_at", F.col("user.screen_name").alias("screen_name"), "text", "batch_dir"
    )


def archive_start(spark: SparkSession, tables_dir: str, prefix: str = PREFIX) -> DataFrame:
    """The first creation instant of the archive, in epoch milliseconds."""
    rows = _batches(spark, tables_dir, prefix)
    return rows.agg(F.unix_millis(F.min("created_at")).cast("bigint").alias("start_ms"))


def posts_by_instant(spark: SparkSession, tables_dir: str, prefix: str = PREFIX) -> DataFrame:
    """Archived posts grouped by creation instant: (created_at, n, post_ids)."""
    rows = _batches(spark, tables_dir, prefix).where(F.col("created_at").isNotNull())
    return rows.groupBy("created_at").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.sort_array(F.collect_list("id")).alias("post_ids")
    )


def replay_ticks(spark: SparkSession, tables_dir: str, prefix: str = PREFIX) -> DataFrame:
    """Each archived row with the tick of its creation instant: (post_id, created_at, tick)."""
    rows = ticks.with_ticks(_batches(spark, tables_dir, prefix))
    return rows.select(F.col("id").alias("post_id"), "created_at", "tick")


def _ticked_posts(spark: SparkSession, tables_dir: str, prefix: str) -> DataFrame:
    rows = ticks.with_ticks(_batches(spark, tables_dir, prefix))
    return extract.flatten_posts(rows, ["tick"]).withColumn("tick_time", ticks.tick_time("tick"))


def replay_scores(spark: SparkSession, tables_dir: str, size: int, prefix: str = PREFIX) -> DataFrame:
    """Tag volume over the last ``size`` ticks at every tick; window_end counts ticks."""
    occ = extract.occurrences(_ticked_posts(spark, tables_dir, prefix), ["tick_time"])
    return windows.sliding_count(occ, "tag", size, 1, time_col="tick_time")


def replay_trending(spark: SparkSession, tables_dir: str, prefix: str = PREFIX, k: int = 10) -> DataFrame:
    """Top tags of each 10-tick window with totals; report lines are written too.

    Returns the leaderboard (window_end, rank, tag, score, total).  The report
    lines go to ``report_lines`` under this run's folder.
    """
    scores = replay_scores(spark, tables_dir, 10, prefix)
    board = ranking.top_k_with_totals(scores, k).select("window_end", "rank", "tag", "score", "total")
    out = new_run_dir(spark, "replay_trending")
    board.write.parquet(f"{out}/leaderboard")
    saved = spark.read.parquet(f"{out}/leaderboard")
    totals = saved.select("window_end", "total").distinct()
    lines = report.report_lines(saved, totals, report.REPLAY_HEADER, report.TWEETS_ENTRY)
    report.write_lines(lines, f"{out}/report_lines")
    return saved


def replay_tag_volume_60_ticks(spark: SparkSession, tables_dir: str, prefix: str = PREFIX) -> DataFrame:
    """Tag volume over the last 60 ticks at every tick."""
    return replay_scores(spark, tables_dir, 60, prefix)


def replay_top_authors_60_ticks(spark: SparkSession, tables_dir: str, prefix: str = PREFIX, k: int = 10) -> DataFrame:
    """The ``k`` most active authors over the last 60 ticks at every tick."""
    posts = _ticked_posts(spark, tables_dir, prefix).where(F.col("screen_name").isNotNull())
    scores = windows.sliding_leaders(posts, "screen_name", 60, 1, k, time_col="tick_time")
    top = ranking.rank_within(scores, ["window_end"], key="screen_name", k=k)
    return top.select("window_end", "rank", "screen_name", "score")


def archive_consolidate(spark: SparkSession, tables_dir: str, prefix: str = PREFIX) -> DataFrame:
    """One row per post id, the copy of the earliest batch, merged into a table."""
    table = new_run_dir(spark, "archive_consolidate") + "/consolidated"
    consolidate.upsert_earliest(spark, _batches(spark, tables_dir, prefix), table)
    return consolidate.read_consolidated(spark, table)


def archive_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the feed to a bucketed archive and read it back."""
    path = new_run_dir(spark, "archive_write") + "/archive"
    archive.write_feed_archive(read_feed(spark, tables_dir), path)
    return archive.read_feed_archive(spark, path)


# Queries of this module that run over a folder of tables.
QUERIES = (
    "archive_scan",
    "tag_volume_10min",
    "archive_backfill_top_tags",
    "all_time_top_tags",
    "archive_preview",
    "archive_start",
    "posts_by_instant",
    "replay_ticks",
    "replay_trending",
    "replay_tag_volume_60_ticks",
    "replay_top_authors_60_ticks",
    "archive_consolidate",
    "archive_write",
)
