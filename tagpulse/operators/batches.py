"""Arrival batches: rows per 10-minute batch of receive time and the ingest rate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BATCH_SECONDS = 600


def batch_end(received: Column | str, seconds: int = BATCH_SECONDS) -> Column:
    """End B of the batch [B - seconds, B) holding the time, in epoch seconds."""
    received = F.col(received) if isinstance(received, str) else received
    return ((F.floor(F.unix_micros(received) / F.lit(seconds * 1_000_000)) + 1) * F.lit(seconds)).cast("bigint")


def batch_start(received: Column | str, seconds: int = BATCH_SECONDS) -> Column:
    """Start of the batch holding the time, in epoch seconds (a multiple of ``seconds``)."""
    return batch_end(received, seconds) - F.lit(seconds)


def batch_counts(rows: DataFrame, received_col: str = "received_at", seconds: int = BATCH_SECONDS,
                 fill_empty: bool = False) -> DataFrame:
    """Rows per arrival batch: (window_end, n).

    With ``fill_empty`` every batch between the first and the last gets a
    row, 0 for batches that received nothing.
    """
    counts = (
        rows.where(F.col(received_col).isNotNull())
        .groupBy(batch_end(received_col, seconds).alias("window_end"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    )
    if fill_empty:
        from tagpulse.operators.windows import fill_empty_windows

        counts = fill_empty_windows(counts, seconds, ["n"])
    return counts


def ingest_rate(counts: DataFrame, minutes: int = BATCH_SECONDS // 60) -> DataFrame:
    """Rows per minute of each batch, rounded down: (window_end, n, per_minute)."""
    return counts.select("window_end", "n", F.floor(F.col("n") / F.lit(minutes)).cast("bigint").alias("per_minute"))
