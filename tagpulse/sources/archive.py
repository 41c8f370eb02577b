"""The post archive: writing it partitioned, and reading batches back.

Two layouts are read:

* a capture archive written by this library, partitioned by ``batch_dir``
  (``<prefix>-<batch end in epoch ms>``), or by ``bucket`` for archives of
  the feed; a prefix or time-range filter prunes whole partitions;
* a flat table of archived records with ``batch_dir`` and ``batch_time``
  columns, where the same filters are pushed into the Parquet scan and skip
  row groups of other batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagpulse.operators.batches import BATCH_SECONDS, batch_start
from tagpulse.sources import schemas
from tagpulse.sources.parts import current_parts, replace_parts


def batch_filter(prefix: str, start: int | None = None, end: int | None = None,
                 right_closed: bool = False) -> Column:
    """Rows of batches under ``prefix`` (the folder name starts with ``prefix-``).

    With ``start``/``end`` (epoch seconds) keep ``start <= batch_time < end``,
    or ``start < batch_time <= end`` when ``right_closed``.
    """
    cond = F.col("batch_dir").startswith(f"{prefix}-")
    bt = F.col("batch_time")
    if start is not None:
        lo = F.timestamp_seconds(F.lit(start))
        cond = cond & ((bt > lo) if right_closed else (bt >= lo))
    if end is not None:
        hi = F.timestamp_seconds(F.lit(end))
        cond = cond & ((bt <= hi) if right_closed else (bt < hi))
    return cond


def select_batches(archived: DataFrame, prefix: str = "cap", start: int | None = None,
                   end: int | None = None, right_closed: bool = False) -> DataFrame:
    return archived.where(batch_filter(prefix, start, end, right_closed))


def scan_view(archived: DataFrame) -> DataFrame:
    """Archived rows in the flat post schema with their batch."""
    return archived.select(
        F.col("id").alias("post_id"), "created_at", F.col("user.screen_name").alias("screen_name"),
        "text", "batch_dir", "batch_time",
    )


FEED_ARCHIVE = T.StructType(schemas.FEED.fields + [T.StructField("bucket", T.LongType())])


def write_feed_archive(posts: DataFrame, path: str, bucket_seconds: int = BATCH_SECONDS) -> None:
    """Write records whole, partitioned by the arrival bucket start (epoch seconds).

    Exactly the buckets present in the input take the place of those written
    before (see ``parts``), so writing the same input again never adds copies.
    """
    replace_parts(posts.withColumn("bucket", batch_start("received_at", bucket_seconds)), path, "bucket")


def read_feed_archive(spark: SparkSession, path: str, start: int | None = None, end: int | None = None) -> DataFrame:
    """Read a bucketed feed archive; only the buckets of an optional range are listed and read."""
    folders = [
        folder for bucket, folder in current_parts(spark, path).items()
        if (start is None or int(bucket) >= start) and (end is None or int(bucket) < end)
    ]
    if not folders:
        return spark.createDataFrame([], FEED_ARCHIVE)
    found = spark.read.schema(FEED_ARCHIVE).option("basePath", f"{path}/runs").parquet(*folders)
    return found.select(FEED_ARCHIVE.fieldNames())


def batch_dir_name(prefix: str, batch_end_seconds: Column) -> Column:
    """``<prefix>-<batch end in epoch milliseconds>``."""
    return F.concat(F.lit(f"{prefix}-"), (batch_end_seconds * F.lit(1000)).cast("string"))


def read_capture(spark: SparkSession, path: str, prefix: str = "cap",
                 start: int | None = None, end: int | None = None, extra: str = "") -> DataFrame:
    """Read capture batches of ``prefix`` from a ``batch_dir``-partitioned archive.

    ``extra`` names further columns to read, such as ``landed_file STRING``.

    The prefix and the range are both conditions on the partition column, so
    only matching batch folders are listed and read.
    """
    schema = T.StructType(schemas.ARCHIVED.fields + (T.StructType.fromDDL(extra).fields if extra else []))
    df = spark.read.schema(schema).parquet(path).where(F.col("batch_dir").startswith(f"{prefix}-"))
    end_ms = F.substring_index(F.col("batch_dir"), "-", -1).cast("bigint")
    if start is not None:
        df = df.where(end_ms >= F.lit(start * 1000))
    if end is not None:
        df = df.where(end_ms < F.lit(end * 1000))
    return df
