"""Conversation threads made of replies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.operators.components import connected_components


def reply_threads(raw: DataFrame) -> DataFrame:
    """One row per thread: (thread_id, posts, authors, first_at, last_at).

    A thread is everything linked by replies, in any direction and over any
    number of steps, also through posts that ``raw`` doesn't have.  Its id is
    its smallest post id.  Rows that repeat a post count it once, but all
    their authors and times are considered.
    """
    links = raw.select(F.col("id").alias("src"), F.col("in_reply_to_status_id").alias("dst"))
    threads = connected_components(links.where("dst IS NOT NULL"))
    # One row per post and author first, so that a very long thread is not gathered in one place.
    rows = raw.select("id", F.col("user.screen_name").alias("screen_name"), "created_at")
    posts = rows.join(threads, rows["id"] == threads["node"]).groupBy("component", "id", "screen_name").agg(
        F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at")
    )
    return posts.groupBy(F.col("component").alias("thread_id")).agg(
        F.countDistinct("id").alias("posts"),
        F.countDistinct("screen_name").alias("authors"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )
