"""Change of a score from one slide to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def velocity(scores: DataFrame, slide: int, key: str = "tag", score: str = "score") -> DataFrame:
    """score(E) - score(E - slide) per key, a missing side counting 0.

    The scores are unioned with a copy shifted one slide later and negated,
    then summed: a key present in either window gets a row, and gaps between
    windows are handled correctly (``lag`` would pair non-adjacent windows).
    """
    current = scores.select("window_end", key, F.col(score).alias("delta"))
    previous = scores.select(
        (F.col("window_end") + F.lit(slide)).alias("window_end"), key, (-F.col(score)).alias("delta")
    )
    return (
        current.unionByName(previous)
        .groupBy("window_end", key)
        .agg(F.sum("delta").cast("bigint").alias("velocity"))
    )


def sliding_velocity(panes: DataFrame, size: int, slide: int, key: str = "tag") -> DataFrame:
    """Velocity of a sliding count straight from its panes, in one aggregation.

    From window E - slide to window E the newest pane (ending at E) enters
    and the oldest (ending at E - size) leaves, so the change is
    n(pane E) - n(pane E - size).  A key has a row at E when it occurs in
    window E or E - slide, that is in a pane ending in [E - size, E]: each
    pane row is copied to the ``size / slide + 1`` window ends from its own
    end to ``size`` later, adding +n at the first and -n at the last.
    ``panes`` has integer pane ends (``pane``, epoch seconds), ``key`` and ``n``.
    Returns (window_end, key, velocity).
    """
    ends = F.explode(F.sequence(F.col("pane"), F.col("pane") + F.lit(size), F.lit(slide).cast("bigint")))
    spread = panes.select(ends.alias("window_end"), "pane", key, "n")
    delta = (
        F.when(F.col("window_end") == F.col("pane"), F.col("n")).otherwise(F.lit(0))
        - F.when(F.col("window_end") == F.col("pane") + F.lit(size), F.col("n")).otherwise(F.lit(0))
    )
    return spread.groupBy("window_end", key).agg(F.sum(delta).cast("bigint").alias("velocity"))


def episodes(board: DataFrame, slide: int) -> DataFrame:
    """Unbroken stretches of each tag on a leaderboard (window_end, rank, tag, score), windows ``slide`` s apart.

    Within a stretch, the window's end less ``slide`` times the entry's
    number is constant, which tells stretches apart.
    """
    number = F.row_number().over(Window.partitionBy("tag").orderBy("window_end"))
    stretches = board.withColumn("_stretch", F.col("window_end") - number * slide)
    return stretches.groupBy("tag", "_stretch").agg(
        F.min("window_end").alias("first_window_end"),
        F.max("window_end").alias("last_window_end"),
        F.count(F.lit(1)).alias("windows"),
        F.min("rank").alias("best_rank"),
        F.max("score").alias("peak_score"),
    ).drop("_stretch")


def breakouts(scores: DataFrame, baseline: DataFrame, key: str = "tag") -> DataFrame:
    """Keys that a window uses more often than the baseline does: (window_end, key, score, occurrences, baseline).

    ``scores`` has (window_end, key, score) with counts of whole windows,
    ``baseline`` (key, score) with those of an earlier time.  The score is the
    log-likelihood ratio of one common rate against two: it grows with how
    much more often the key is used, and with how sure that is.  A key that
    the baseline lacks counts as unused there.
    """
    totals = scores.groupBy("window_end").agg(F.sum("score").alias("n"))
    m = baseline.agg(F.sum("score")).first()[0] or 0
    before = baseline.select(key, F.col("score").alias("b"))
    both = scores.withColumnRenamed("score", "a").join(totals, "window_end").join(before, key, "left").na.fill(0, ["b"])

    def part(count: Column, of: Column) -> Column:
        expected = of * (F.col("a") + F.col("b")) / (F.col("n") + F.lit(m))
        return F.when(count > 0, count * F.ln(count / expected)).otherwise(0.0)

    # Counts of long times are too large to be multiplied as whole numbers.
    more = F.col("a").cast("decimal(19)") * F.lit(m).cast("decimal(19)") > F.col("b").cast("decimal(19)") * F.col("n").cast("decimal(19)")
    score = 2 * (part(F.col("a"), F.col("n").cast("double")) + part(F.col("b"), F.lit(float(m))))
    return both.where(more).select(
        "window_end", key, score.alias("score"), F.col("a").alias("occurrences"), F.col("b").alias("baseline")
    )
