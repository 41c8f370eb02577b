"""Tag scores and leaderboards of the live feed, by creation time.

Windows are 30 s every 2 s unless named otherwise; window ends are epoch
seconds.  Ranks order by score descending, then tag ascending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators import extract, ranking, windows
from tagpulse.sources.tables import read_feed

SIZE, SLIDE = 30, 2
TOP = 10


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.flatten_posts(read_feed(spark, tables_dir))


def _tags(spark: SparkSession, tables_dir: str, with_author: bool = False, with_weight: bool = False) -> DataFrame:
    keep = ["created_at"] + (["screen_name"] if with_author else [])
    return extract.occurrences(_posts(spark, tables_dir), keep, with_weight=with_weight)


def tag_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per feed record: (post_id, created_at, tags)."""
    posts = _posts(spark, tables_dir)
    return extract.tag_arrays(posts).select("post_id", "created_at", "tags")


def tag_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per tag occurrence: (post_id, created_at, tag)."""
    return extract.occurrences(_posts(spark, tables_dir), ["post_id", "created_at"])


def tag_author_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per tag occurrence with its author: (post_id, created_at, tag, screen_name)."""
    occ = extract.occurrences(_posts(spark, tables_dir), ["post_id", "created_at", "screen_name"])
    return occ.select("post_id", "created_at", "tag", "screen_name")


def tag_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each occurrence with its post's tag count: (post_id, created_at, tag, weight)."""
    return extract.occurrences(_posts(spark, tables_dir), ["post_id", "created_at"], with_weight=True)


def post_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The author of every feed record: (post_id, created_at, screen_name)."""
    return extract.post_authors(read_feed(spark, tables_dir))


def tag_volume(spark: SparkSession, tables_dir: str, size: int, slide: int) -> DataFrame:
    """Occurrences per tag over windows of ``size`` s every ``slide`` s."""
    occ = _tags(spark, tables_dir)
    if size == slide:
        return windows.tumbling_count(occ, "tag", size)
    return windows.sliding_count(occ, "tag", size, slide)


def tag_volume_30s(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences per tag over 30 s windows every 2 s."""
    return tag_volume(spark, tables_dir, 30, 2)


def tag_volume_10s(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences per tag over 10 s windows every second."""
    return tag_volume(spark, tables_dir, 10, 1)


def tag_volume_60s(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences per tag over 60 s windows every second."""
    return tag_volume(spark, tables_dir, 60, 1)


def tag_volume_1s(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences per tag in tumbling one-second windows."""
    return tag_volume(spark, tables_dir, 1, 1)


def tag_batch_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null authors per (2 s pane, tag): (window_end, tag, score)."""
    occ = _tags(spark, tables_dir, with_author=True, with_weight=True)
    panes = windows.pane_author_metrics(occ, SLIDE)
    return panes.select(
        windows.pane_end(panes).alias("window_end"), "tag",
        F.col("users").cast("bigint").alias("score"),
    )


def _author_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    occ = _tags(spark, tables_dir, with_author=True, with_weight=True)
    return windows.sliding_author_metrics(occ, SIZE, SLIDE)


def tag_unique_users_30s(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-pane distinct authors summed over each window's 15 panes."""
    return _author_metrics(spark, tables_dir).select("window_end", "tag", F.col("users").alias("score"))


def tag_activeness_30s(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum over a tag's occurrences of their post's tag count, per window."""
    return _author_metrics(spark, tables_dir).select("window_end", "tag", F.col("activeness").alias("score"))


def tag_exact_users_30s(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True distinct non-null authors per (window, tag)."""
    occ = _tags(spark, tables_dir, with_author=True)
    return windows.sliding_exact_users(occ, SIZE, SLIDE)


def tag_approx_users_30s(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct authors per (window, tag), from HLL sketches per pane."""
    occ = _tags(spark, tables_dir, with_author=True)
    return windows.sliding_approx_distinct(occ, "tag", "screen_name", SIZE, SLIDE, out="users_est")


def author_volume_60s(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per non-null author over 60 s every 1 s, tagless posts included."""
    posts = _posts(spark, tables_dir).where(F.col("screen_name").isNotNull())
    return windows.sliding_count(posts, "screen_name", 60, 1)


def window_tag_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct tags per window: (window_end, total)."""
    return windows.window_totals(tag_volume_30s(spark, tables_dir))


def approx_window_tag_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct tags per window, from HLL sketches per pane."""
    occ = _tags(spark, tables_dir)
    return windows.sliding_approx_distinct(occ, None, "tag", SIZE, SLIDE, out="total_est")


def window_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tag of each window ranked by volume: (window_end, tag, score, rank)."""
    return ranking.rank_within(tag_volume_30s(spark, tables_dir), ["window_end"])


def window_top_k(spark: SparkSession, tables_dir: str, k: int = TOP) -> DataFrame:
    """The top ``k`` tags by volume per window: (window_end, rank, tag, score)."""
    top = ranking.rank_within(tag_volume_30s(spark, tables_dir), ["window_end"], k=k)
    return top.select("window_end", "rank", "tag", "score")


def _leaderboard(scores: DataFrame, k: int = TOP) -> DataFrame:
    return ranking.rank_within(scores, ["window_end"], k=k).select("window_end", "rank", "tag", "score")


def unique_user_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 tags per window by per-pane unique authors."""
    return _leaderboard(tag_unique_users_30s(spark, tables_dir))


def activeness_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 tags per window by activeness."""
    return _leaderboard(tag_activeness_30s(spark, tables_dir))


def exact_user_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 tags per window by true distinct authors."""
    return _leaderboard(tag_exact_users_30s(spark, tables_dir))


def author_reach_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 tags per window by reach: the summed followers of their distinct authors."""
    posts = extract.flatten_posts(
        read_feed(spark, tables_dir).withColumn("followers_count", F.col("user.followers_count")), ["followers_count"]
    )
    occ = extract.occurrences(posts, ["created_at", "screen_name", "followers_count"])
    return _leaderboard(windows.sliding_reach(occ, SIZE, SLIDE))


# Queries of this module that run over a folder of tables.
QUERIES = (
    "tag_arrays",
    "tag_occurrences",
    "tag_author_pairs",
    "tag_weights",
    "post_authors",
    "tag_volume_30s",
    "tag_volume_10s",
    "tag_volume_60s",
    "tag_volume_1s",
    "tag_batch_users",
    "tag_unique_users_30s",
    "tag_activeness_30s",
    "tag_exact_users_30s",
    "tag_approx_users_30s",
    "author_volume_60s",
    "window_tag_totals",
    "approx_window_tag_totals",
    "window_ranking",
    "window_top_k",
    "unique_user_leaderboard",
    "activeness_leaderboard",
    "exact_user_leaderboard",
    "author_reach_leaderboard",
)
