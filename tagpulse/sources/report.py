"""Leaderboard reports as rows of text lines.

A report has one header line (``line_no`` 0) per window, then one line per
ranked entry (``line_no`` = rank).  Lines are rows of a table, so any sink
can store them; nothing is printed on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Header and entry formats of the trend reports (%s is replaced by a number
# or a tag).  Volume entries say "tweets" although they count occurrences.
# An author counts once in each 2 s pane in which they use the tag, and an
# active tag is one used together with many others.
VOLUME_HEADER = "Top Volume Hashtags in past 30 seconds (%s total):"
USERS_HEADER = "Tags with the most authors over the last 30 seconds, counted every 2 seconds:"
ACTIVENESS_HEADER = "Tags used with the most others over the last 30 seconds:"
REPLAY_HEADER = "Popular topics in last 10 seconds (%s total):"
PUBLISH_HEADER = "Popular Hash Votes in last 1 seconds (%s total):"
RATE_LINE = "%s posts a minute received"
TWEETS_ENTRY = "%s (%s tweets)"
USERS_ENTRY = "%s (%s authors)"
ACTIVENESS_ENTRY = "%s (%s tags in its posts)"


def report_lines(
    board: DataFrame,
    totals: DataFrame | None,
    header: str,
    entry: str | None,
    key: str = "tag",
    score: str = "score",
    extra: list[str] | None = None,
) -> DataFrame:
    """Header and entry lines per window: (*extra, window_end, line_no, line).

    ``board`` has window_end, rank, key and score; ``totals`` has window_end
    and total (needed when the header shows the total).  ``extra`` columns,
    such as a metric name, are carried into every line.
    """
    extra = list(extra or [])
    if "%s" in header:
        if totals is None:
            raise ValueError("this header needs the window totals")
        heads = totals.select(
            *extra, "window_end", F.lit(0).alias("line_no"),
            F.format_string(header, F.col("total").cast("string")).alias("line"),
        )
    else:
        source = totals if totals is not None else board.select(*extra, "window_end").distinct()
        heads = source.select(*extra, "window_end", F.lit(0).alias("line_no"), F.lit(header).alias("line"))
    if entry is None:
        return heads
    entries = board.select(
        *extra, "window_end", F.col("rank").cast("int").alias("line_no"),
        F.format_string(entry, F.col(key), F.col(score).cast("string")).alias("line"),
    )
    return heads.unionByName(entries)


def rate_lines(rates: DataFrame) -> DataFrame:
    """One line per capture batch with its posts per minute: (window_end, line_no, line)."""
    line = F.format_string(RATE_LINE, F.col("per_minute").cast("string"))
    return rates.select("window_end", F.lit(0).alias("line_no"), line.alias("line"))


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store report lines as a new Parquet table (``mode="append"`` adds to one)."""
    lines.write.mode(mode).parquet(path)
