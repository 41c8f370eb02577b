"""Replay ticks: each distinct creation instant becomes one step.

Instants are numbered 0, 1, 2 ... in time order without gaps; posts sharing
an instant share its tick.  A global ``dense_rank`` would sort everything in
one task, so the numbering is done in two levels: instants are ranked inside
coarse time buckets, and each bucket's offset is the running count of the
buckets before it, which is computed span by span too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.operators.scans import total_before

BUCKET_SECONDS = 3600


def instant_ticks(rows: DataFrame, time_col: str = "created_at", bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """(time_col, tick) for every distinct non-null instant."""
    instants = (
        rows.where(F.col(time_col).isNotNull())
        .groupBy(time_col)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_bucket", F.floor(F.unix_micros(time_col) / F.lit(bucket_seconds * 1_000_000)))
    )
    local = instants.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_bucket").orderBy(time_col)) - 1
    )
    sizes = instants.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = total_before(sizes, "_bucket", "_size", F.sum, lambda a, b: a + b, "_offset")
    tick = F.coalesce("_offset", F.lit(0)) + F.col("_local")
    return local.join(offsets, "_bucket").select(time_col, tick.cast("bigint").alias("tick"))


def with_ticks(rows: DataFrame, time_col: str = "created_at", bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Rows with a non-null time, each with the tick of its instant."""
    ticks = instant_ticks(rows, time_col, bucket_seconds)
    return rows.where(F.col(time_col).isNotNull()).join(ticks, time_col)


def tick_time(tick_col: str = "tick") -> F.Column:
    """Ticks as timestamps one second apart, so time windows count ticks."""
    return F.timestamp_seconds(F.col(tick_col))
