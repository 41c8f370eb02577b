"""Reading streams, closing their input, and running queries to the end of
what is available.

Event-time windows are emitted in append mode once the watermark passes
their end.  A finite input therefore leaves its last windows open.  The
input is closed with a *clock* stream: a separate folder of one-column
files whose rows only carry a time.  Unioned with the posts before the
watermark, a clock row far in the future moves the watermark past every
window, as an idle source's heartbeat would.  Clock rows have no text and no
author, so they add nothing to any score.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

CLOCK_SCHEMA = T.StructType([T.StructField("clock_time", T.TimestampType())])
END_OF_INPUT = dt.datetime(9999, 12, 31, tzinfo=dt.timezone.utc)


def read_stream(spark: SparkSession, path: str, schema: T.StructType, file_glob: str | None = None,
                max_files: int | None = None, max_bytes: int | None = None) -> DataFrame:
    """A Parquet file stream with a declared schema.

    ``file_glob`` selects files inside ``path`` (for a folder holding several
    tables); ``max_files`` bounds each micro-batch to that many files, or
    ``max_bytes`` to files of that size together, one at least.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes))
    return reader.parquet(path)


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType,
                 max_files: int | None = None, max_bytes: int | None = None) -> DataFrame:
    """Table ``name`` of a table folder as a file stream.

    A table stored as a folder of part files (the usual layout on a cluster)
    is streamed from that folder; a table stored as a single file is
    streamed from the table folder with a file-name filter, because a file
    stream reads folders, not files.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return read_stream(spark, path, schema, None, max_files, max_bytes)
    return read_stream(spark, tables_dir, schema, f"{name}.parquet", max_files, max_bytes)


def clock_stream(spark: SparkSession, clock_dir: str) -> DataFrame:
    return spark.readStream.schema(CLOCK_SCHEMA).parquet(clock_dir)


def write_clock(spark: SparkSession, clock_dir: str, at: dt.datetime = END_OF_INPUT) -> None:
    """Append one clock row at ``at``; by default it closes every window."""
    row = spark.createDataFrame([(at,)], CLOCK_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(clock_dir)


def make_clock_dir(spark: SparkSession, clock_dir: str) -> None:
    """Create an empty clock folder so that the clock stream can start."""
    spark.createDataFrame([], CLOCK_SCHEMA).coalesce(1).write.mode("append").parquet(clock_dir)


def with_clock(posts: DataFrame, clock: DataFrame, time_col: str, delay: str) -> DataFrame:
    """Posts unioned with clock rows as ``time_col``, then watermarked on it."""
    ticks = clock.select(F.col("clock_time").alias(time_col))
    return posts.unionByName(ticks, allowMissingColumns=True).withWatermark(time_col, delay)


@dataclass
class RunResult:
    """What one run of a streaming query did; ``late_rows`` are the input rows that came after their windows closed."""

    batches: int = 0
    input_rows: int = 0
    late_rows: int = 0
    progress: list = field(default_factory=list)


def run_available(query: StreamingQuery, wait: bool = True, metered: bool = False, after: int = -1) -> RunResult:
    """Wait until a query started with ``availableNow`` has processed all input.

    With ``wait=False`` (a query that keeps running) the progress so far is
    returned at once; the query is left running.  ``after`` leaves out
    micro-batches up to that number.  ``metered`` queries have a branch that
    counts late posts (see ``scores.with_late_meter``) and reads each a second
    time.
    """
    if wait:
        query.awaitTermination()
    result = RunResult()
    for p in query.recentProgress:
        # An idle query reports too, under the number of the batch to come.
        if p["batchId"] <= after or "addBatch" not in p["durationMs"]:
            continue
        result.batches += 1
        result.input_rows += int(p.get("numInputRows", 0) or 0) // (2 if metered else 1)
        for op in p.get("stateOperators", []) or []:
            if not metered or op["operatorName"] == "dedupe":
                result.late_rows += int(op.get("numRowsDroppedByWatermark", 0) or 0)
        result.progress.append(p)
    return result


def start_parquet(df: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None,
                  name: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table, exactly once through its checkpoint.

    ``trigger`` takes the arguments of ``DataStreamWriter.trigger``, such as
    ``{"processingTime": "2 seconds"}`` for a job that keeps running; the
    default processes what is available and stops.
    """
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(f"{name}_{uuid.uuid4().hex[:8]}")
    return writer.start()


def partitions_for(spark: SparkSession, path: str, bytes_per_partition: int = 64 << 20) -> int:
    """State partitions for a job over ``path``: one per ``bytes_per_partition`` of input.

    Never fewer than the cluster's default parallelism and never more than
    the session's shuffle partitions.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    size = fs.getContentSummary(hpath).getLength()
    wanted = -(-int(size) // bytes_per_partition)
    ceiling = int(spark.conf.get("spark.sql.shuffle.partitions"))
    floor = spark.sparkContext.defaultParallelism
    return max(1, min(ceiling, max(floor, wanted)))


@contextlib.contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]):
    """Set SQL settings for the queries started inside the block, then restore them."""
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


# State of windowed jobs spans the watermark delay and dedup state grows with
# the number of ids, so stateful jobs keep it in RocksDB rather than in
# executor memory.
ROCKSDB = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Counting the rows of the state takes a look-up before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
