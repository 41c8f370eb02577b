"""Trend analytics of the live feed beyond single-tag scores: velocity,
co-occurrence, heavy hitters, keyword tracking, publishing, reports,
arrival batches and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators import (
    batches, cooccurrence, extract, influence, keyword_index, keywords, lateness, ranking, sketches, threads, trends,
    windows,
)
from tagpulse.plans.feed_scores import SIZE, SLIDE, TOP, _posts, tag_volume_30s, window_top_k
from tagpulse.session import new_run_dir
from tagpulse.sources import report, topic
from tagpulse.sources.archive import select_batches
from tagpulse.sources.tables import read_archived, read_feed, read_keyword_lists


def tag_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of each tag's 30 s volume since the previous 2 s slide."""
    occ = extract.occurrences(_posts(spark, tables_dir), ["created_at"])
    return trends.sliding_velocity(windows.pane_counts(occ, "tag", SLIDE), SIZE, SLIDE)


def trending_risers(spark: SparkSession, tables_dir: str, k: int = TOP) -> DataFrame:
    """The ``k`` tags whose volume rose most since the previous slide, per window."""
    rising = tag_velocity(spark, tables_dir).where(F.col("velocity") > 0)
    top = ranking.rank_within(rising, ["window_end"], score="velocity", k=k)
    return top.select("window_end", "rank", "tag", "velocity")


def tag_cooccurrence_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window, each pair of tags sharing a post, with the number of such posts."""
    return cooccurrence.sliding_pair_counts(_posts(spark, tables_dir), SIZE, SLIDE)


def tag_first_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window and tag, the sorted distinct other tags sharing a post with it."""
    return cooccurrence.sliding_first_degree(_posts(spark, tables_dir), SIZE, SLIDE)


def tag_neighbour_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each post and distinct tag, the current volume of the post's other tags."""
    return cooccurrence.neighbour_volume(_posts(spark, tables_dir), tag_volume_30s(spark, tables_dir), SLIDE)


def tag_cooccurrence_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected clusters of tags used together: (tag, component, size)."""
    return cooccurrence.tag_components(_posts(spark, tables_dir))


def approx_heavy_hitter_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 10-minute window, tags with at least 1% of the occurrences, estimated."""
    occ = extract.occurrences(_posts(spark, tables_dir), ["created_at"])
    return sketches.heavy_hitters(occ, 600, share=0.01)


def keyword_filter(spark: SparkSession, tables_dir: str, stream: str = "publish") -> DataFrame:
    """Feed records matching the active keywords of ``stream``, all columns."""
    return keywords.keyword_filter(read_feed(spark, tables_dir), read_keyword_lists(spark, tables_dir), stream)


def keyword_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each tracked keyword brings in: posts, authors, and posts that only it catches."""
    return keyword_index.keyword_yield(_posts(spark, tables_dir), read_keyword_lists(spark, tables_dir))


def multi_keyword_top_tags(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """For every keyword stream, each second's top ``k`` tags of its matching posts."""
    matched = keywords.match_streams(_posts(spark, tables_dir), read_keyword_lists(spark, tables_dir))
    occ = extract.occurrences(matched, ["stream_name", "created_at"])
    occ = occ.withColumn("key", F.struct("stream_name", "tag"))
    counted = windows.tumbling_count(occ, "key", 1).select("window_end", "key.stream_name", "key.tag", "score")
    top = ranking.rank_within(counted, ["stream_name", "window_end"], k=k)
    return top.select("stream_name", "window_end", "rank", "tag", "score")


def second_top_tags(posts: DataFrame, k: int = 3) -> DataFrame:
    """Each second's top ``k`` tags with the second's distinct-tag total."""
    occ = extract.occurrences(posts, ["created_at"])
    return ranking.top_k_with_totals(windows.tumbling_count(occ, "tag", 1), k)


def topic_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records for each second's top 3 tags, delivered and read back.

    The records go to an audit copy in Parquet here; on a cluster with the
    Kafka connector, ``topic.publish(records, "kafka", options=...)`` sends
    the same records to the broker.
    """
    board = second_top_tags(_posts(spark, tables_dir), 3)
    records = topic.topic_records(board)
    out = new_run_dir(spark, "topic_publish") + "/records"
    topic.publish(records, fmt="parquet", path=out, mode="errorifexists")
    return spark.read.parquet(out).select("window_end", "rank", "topic", "key", "value")


def leaderboard_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume leaderboard report lines, written to a table and read back."""
    scores = tag_volume_30s(spark, tables_dir)
    board = ranking.rank_within(scores, ["window_end"], k=TOP)
    lines = report.report_lines(board, windows.window_totals(scores), report.VOLUME_HEADER, report.TWEETS_ENTRY)
    out = new_run_dir(spark, "leaderboard_report") + "/lines"
    report.write_lines(lines, out)
    return spark.read.parquet(out).select("window_end", "line_no", "line")


def arrival_clock_top_tags(spark: SparkSession, tables_dir: str, k: int = TOP) -> DataFrame:
    """Top tags of 30 s windows every 2 s of receive time, with totals."""
    raw = read_feed(spark, tables_dir)
    occ = extract.occurrences(raw, ["received_at"])
    scores = windows.sliding_count(occ, "tag", SIZE, SLIDE, time_col="received_at")
    top = ranking.top_k_with_totals(scores, k)
    return top.select("window_end", "rank", "tag", "score", "total")


def batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows per 10-minute arrival batch."""
    return batches.batch_counts(read_feed(spark, tables_dir))


def ingest_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per minute of each 10-minute arrival batch, rounded down."""
    return batches.ingest_rate(batch_counts(spark, tables_dir))


def late_post_audit(spark: SparkSession, tables_dir: str, delay_seconds: int = 60) -> DataFrame:
    """Feed rows arriving more than ``delay_seconds`` behind the watermark."""
    return lateness.late_rows(read_feed(spark, tables_dir), delay_seconds)


def trending_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each tag stayed on the top-10 volume board without a break."""
    return trends.episodes(window_top_k(spark, tables_dir), SLIDE)


def reply_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's replies gathered into conversation threads."""
    return threads.reply_threads(read_feed(spark, tables_dir))


def author_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's authors by influence: who is replied to by authors that are much replied to."""
    return influence.author_influence(read_feed(spark, tables_dir))


def breakout_tags(spark: SparkSession, tables_dir: str, prefix: str = "cap", k: int = TOP) -> DataFrame:
    """Per 10 minutes, the ``k`` tags used most surprisingly often compared with the earlier capture."""
    volume = windows.tumbling_count(extract.occurrences(_posts(spark, tables_dir), ["created_at"]), "tag", 600)
    earlier = extract.occurrences(select_batches(read_archived(spark, tables_dir), prefix), [])
    baseline = earlier.groupBy("tag").agg(F.count(F.lit(1)).alias("score"))
    top = ranking.rank_within(trends.breakouts(volume, baseline), ["window_end"], k=k)
    return top.select("window_end", "rank", "tag", "score", "occurrences", "baseline")


# Queries of this module that run over a folder of tables.
QUERIES = (
    "tag_velocity",
    "trending_risers",
    "tag_cooccurrence_pairs",
    "tag_first_degree",
    "tag_neighbour_volume",
    "tag_cooccurrence_components",
    "approx_heavy_hitter_tags",
    "keyword_filter",
    "keyword_yield",
    "multi_keyword_top_tags",
    "topic_publish",
    "leaderboard_report",
    "arrival_clock_top_tags",
    "batch_counts",
    "ingest_rate",
    "late_post_audit",
    "trending_episodes",
    "reply_threads",
    "author_influence",
    "breakout_tags",
)
