"""One history of posts from several sources, each post once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators.consolidate import HOUR_OF_IDS, read_consolidated
from tagpulse.sources.parts import current_parts, replace_parts

#: Rows that agree in these columns, nulls included, are one post.
IDENTITY = ["post_id", "created_at", "text"]


def add_posts(spark: SparkSession, posts: DataFrame, table: str, width: int = HOUR_OF_IDS) -> list[str]:
    """Adds the posts that the history ``table`` doesn't have yet.

    ``posts`` has the columns of IDENTITY and ``screen_name``; if copies of a
    post name different authors, the first in binary order stays.  The table
    is kept by ranges of ``width`` ids, and only the ranges that ``posts``
    fall into are written anew, so adding a file or batch again changes
    nothing, in whatever order they come.  Returns the ranges written.
    """
    ids = F.coalesce(F.floor(F.col("post_id") / F.lit(width)), F.lit(-1)).cast("bigint")
    merged = posts.select(*IDENTITY, "screen_name")
    held = current_parts(spark, table)
    if held:
        touched = [str(row.ids) for row in merged.select(ids.alias("ids")).distinct().collect()]
        old = [held[number] for number in touched if number in held]
        if old:
            merged = merged.unionByName(spark.read.parquet(*old).select(*IDENTITY, "screen_name"))
    once = merged.groupBy(*IDENTITY).agg(F.min("screen_name").alias("screen_name"))
    return replace_parts(once.withColumn("ids", ids), table, "ids")


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """All posts of a history table: (post_id, created_at, text, screen_name)."""
    return read_consolidated(spark, table).select(*IDENTITY, "screen_name")
