"""Time columns as epoch seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds of a timestamp, rounded down (exact integer maths)."""
    micros = F.unix_micros(_col(ts))
    return ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("bigint")


def from_epoch_seconds(seconds: Column | str) -> Column:
    """A timestamp from epoch seconds."""
    return F.timestamp_seconds(_col(seconds))


def window_end_seconds(window: Column | str) -> Column:
    """The exclusive end of a ``window()`` struct, in epoch seconds."""
    return epoch_seconds(_col(window).getField("end"))
