"""Rows that arrive behind the event-time watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.operators.scans import total_before


def late_rows(rows: DataFrame, delay_seconds: int = 60, received_col: str = "received_at", time_col: str = "created_at") -> DataFrame:
    """Rows whose time is more than ``delay_seconds`` behind the watermark.

    For a row, M is the greatest time among rows received strictly before
    it; the row is late when its time is below M - delay.  This is a running
    maximum in arrival order, computed without one global sort:

    1. the greatest time per distinct receive instant (map-side combined, so
       a burst instant costs nothing extra);
    2. within each second, the running maximum over earlier instants (a
       window partitioned by the second, holding at most its instants);
    3. across seconds, the running maximum of the per-second maxima, span
       by span (see ``scans``);
    4. M per instant joined back to the rows on the receive time.

    Returns (post_id, created_at, received_at, behind_s).
    """
    instants = rows.groupBy(received_col).agg(F.max(time_col).alias("t_max")).withColumn(
        "sec", F.floor(F.unix_micros(received_col) / F.lit(1_000_000))
    )
    earlier_in_second = F.max("t_max").over(
        Window.partitionBy("sec").orderBy(received_col).rowsBetween(Window.unboundedPreceding, -1)
    )
    within = instants.withColumn("m_in", earlier_in_second)
    seconds = instants.groupBy("sec").agg(F.max("t_max").alias("s_max"))
    before = total_before(seconds, "sec", "s_max", F.max, F.greatest, "m_before")
    marks = within.join(before, "sec").select(
        received_col, F.greatest("m_in", "m_before").alias("mark")
    )
    judged = rows.where(F.col(time_col).isNotNull()).join(marks, received_col)
    limit = F.col("mark") - F.make_dt_interval(secs=F.lit(delay_seconds))
    late = judged.where(F.col("mark").isNotNull() & (F.col(time_col) < limit))
    behind = F.floor((F.unix_micros("mark") - F.unix_micros(time_col)) / F.lit(1_000_000)).cast("bigint")
    return late.select(F.col("id").alias("post_id"), time_col, received_col, behind.alias("behind_s"))
