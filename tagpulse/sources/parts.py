"""Tables kept in parts that are replaced without touching what is stored.

A part is the rows that share a value of one column.  Every run writes its
parts into a folder of its own, and then a manifest that says which folder
holds each part now.  A manifest counts once its write has committed, so
readers see all of a run or nothing, and a failed run can be repeated.
Nothing is overwritten or removed: folders that no manifest names any more
are left to whoever looks after the storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _listed(spark: SparkSession, folder: str, holding: str | None = None) -> list[str]:
    """Names in a folder; with ``holding``, of the folders that have a file of that name."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = [status.getPath() for status in fs.listStatus(path)]
    return [p.getName() for p in found if not holding or fs.exists(jvm.org.apache.hadoop.fs.Path(p, holding))]


def _runs(spark: SparkSession, table: str) -> dict[str, str]:
    """The run that wrote each part, by the part's folder name, such as ``bucket=600``."""
    manifests = [int(name) for name in _listed(spark, f"{table}/manifests", "_SUCCESS")]
    rows = spark.read.parquet(f"{table}/manifests/{max(manifests)}").collect() if manifests else []
    return {row.part: row.run for row in rows}


def current_parts(spark: SparkSession, table: str) -> dict[str, str]:
    """The folder that holds each part now, by the part's value as text."""
    return {part.partition("=")[2]: f"{table}/runs/run={run}/{part}" for part, run in _runs(spark, table).items()}


def replace_parts(rows: DataFrame, table: str, column: str) -> list[str]:
    """Puts the parts that ``rows`` has in the place of those of the same value; other parts stay.

    Rows are dealt out by part, and adaptive execution splits a part that is
    too large for one task into several files.  Returns the parts' values.
    """
    spark, run = rows.sparkSession, uuid.uuid4().hex
    folder = f"{table}/runs/run={run}"
    rows.hint("rebalance", column).write.partitionBy(column).parquet(folder)
    written = [name for name in _listed(spark, folder) if name.startswith(f"{column}=")]
    if written:
        runs = sorted((_runs(spark, table) | dict.fromkeys(written, run)).items())
        number = max(map(int, _listed(spark, f"{table}/manifests")), default=-1) + 1
        spark.createDataFrame(runs, "part STRING, run STRING").coalesce(1).write.parquet(f"{table}/manifests/{number}")
    return [name.partition("=")[2] for name in written]
