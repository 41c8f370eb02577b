"""Running totals over time that no single task has to compute."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Whole numbers of time that one task goes through: twelve days of seconds, or 120 years of hours.
SPAN = 1 << 20


def total_before(rows: DataFrame, at: str, value: str, total: Callable[[str], Column],
                 join: Callable[[Column, Column], Column], into: str) -> DataFrame:
    """(at, into): the ``total`` (a sum, a maximum) of ``value`` over all rows with a smaller ``at``; null if there are none.

    ``at`` holds distinct whole numbers.  Each span of them is totalled by a
    task of its own, and ``join`` puts a row's total within its span together
    with that of all earlier spans.  There are few spans: twelve days of
    seconds make one.
    """
    def earlier(window) -> Column:
        return total(value).over(window.rowsBetween(Window.unboundedPreceding, -1))

    spans = rows.select(at, value, F.floor(F.col(at) / F.lit(SPAN)).alias("_span"))
    within = spans.withColumn("_within", earlier(Window.partitionBy("_span").orderBy(at)))
    totals = spans.groupBy("_span").agg(total(value).alias(value))
    before = totals.select("_span", earlier(Window.orderBy("_span")).alias("_before"))
    # Either is null at a start, and so is what is joined with it.
    whole = F.coalesce(join(F.col("_within"), F.col("_before")), "_within", "_before")
    return within.join(before, "_span").select(at, whole.alias(into))
