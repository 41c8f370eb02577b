"""Ranking keys within windows.

Keys are ranked by score, highest first, and ties are broken by the key in
ascending binary order, so that every rank is defined.  With a cut ``k``
Spark plans a ``WindowGroupLimit``, which already drops rows beyond the k-th
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_within(
    scores: DataFrame,
    partition: list[str],
    score: str = "score",
    key: str = "tag",
    k: int | None = None,
    rank_col: str = "rank",
) -> DataFrame:
    """Add ``rank`` (from 1) within each partition; keep ranks up to ``k`` if given."""
    order = Window.partitionBy(*partition).orderBy(F.col(score).desc(), F.col(key).asc())
    ranked = scores.withColumn(rank_col, F.row_number().over(order).cast("int"))
    if k is not None:
        ranked = ranked.where(F.col(rank_col) <= k)
    return ranked


def top_k_with_totals(
    scores: DataFrame, k: int, score: str = "score", key: str = "tag",
    partition: str = "window_end",
) -> DataFrame:
    """Top ``k`` per window plus ``total``, the number of keys in the window.

    The total is a separate grouped count joined to the k rows, rather than a
    count over the ranking window, so that the ranking keeps its early cut.
    """
    from tagpulse.operators.windows import window_totals

    top = rank_within(scores, [partition], score, key, k)
    totals = window_totals(scores, partition=partition)
    return top.join(totals, partition, "inner")


def top_k_overall(scores: DataFrame, k: int, score: str = "score", key: str = "tag") -> DataFrame:
    """The ``k`` best keys of the whole input, ranked: (rank, key, score).

    ``orderBy().limit()`` runs as a distributed top-k (each task keeps its k
    best); ranks are then numbered on those k rows only.
    """
    best = scores.orderBy(F.col(score).desc(), F.col(key).asc()).limit(k)
    order = Window.orderBy(F.col(score).desc(), F.col(key).asc())
    return best.select(F.row_number().over(order).cast("int").alias("rank"), key, score)
