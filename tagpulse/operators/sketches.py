"""Approximate heavy hitters with mergeable frequent-items sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.operators.windows import pane, pane_end


def heavy_hitters(
    occ: DataFrame, size: int, share: float = 0.01, time_col: str = "created_at",
    key: str = "tag", max_tracked: int = 10000, splits: int = 16,
) -> DataFrame:
    """Keys holding at least ``share`` of a tumbling window's rows, with estimated counts.

    Each window keeps one frequent-items sketch of ``max_tracked`` slots
    (``approx_top_k``), built per task and merged, so memory per window is
    fixed however many distinct keys or rows it has.  The sketch's error is
    at most about ``3.5 / max_tracked`` of the window's rows; a key is kept
    when its estimate reaches three quarters of the threshold, which keeps
    every key at the threshold and drops every key below half of it as long
    as that error stays under a quarter of ``share``.

    Each window's keys are split by hash into ``splits`` groups with one
    sketch each, so the merge of a window's sketches runs in ``splits``
    tasks instead of one.  A key lives in exactly one group, and a group's
    error is bounded by its own, smaller share of the window's rows.
    Returns (window_end, key, est_count).
    """
    if 3.5 / max_tracked > share / 4:
        raise ValueError("max_tracked too small for the requested share")
    candidates = int(4 / (3 * share)) + 1
    per_group = (
        occ.where(F.col(time_col).isNotNull())
        .groupBy(
            pane(time_col, size, occ.isStreaming).alias("win"),
            F.pmod(F.xxhash64(F.col(key)), F.lit(splits)).alias("_group"),
        )
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.expr(f"approx_top_k({key}, {candidates}, {max_tracked})").alias("top"),
        )
        .select(pane_end(occ, "win").alias("window_end"), "n", "top")
    )
    totals = per_group.groupBy("window_end").agg(F.sum("n").alias("total"))
    items = per_group.join(totals, "window_end").select("window_end", "total", F.explode("top").alias("item"))
    return items.where(F.col("item.count") >= F.lit(0.75 * share) * F.col("total")).select(
        "window_end", F.col("item.item").alias(key), F.col("item.count").cast("bigint").alias("est_count")
    )
