"""What a running job has delivered, window by window.

A job that keeps running delivers the windows completed since its last step.
Each step writes its tables into a folder of its own and is entered in the
ledger last, in one file whose name says up to which window the job has
delivered.  A step that a crash cut short has no entry: nobody reads it, and
the next run delivers the same windows anew.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Entry:
    """A finished step: ``upto`` is the last window end delivered, ``inputs`` how many input files had been read."""

    number: int
    upto: int
    inputs: int
    folder: str


class Step:
    """The tables of one delivery while they are written."""

    def __init__(self, ledger: Ledger, number: int):
        self.ledger, self.number = ledger, number
        self.folder = f"{number:08d}-{uuid.uuid4().hex[:12]}"

    def path(self, table: str) -> str:
        return f"{self.ledger.root}/steps/{self.folder}/{table}"

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """Stores rows as a table of the step and returns them as stored."""
        rows.write.parquet(self.path(table))
        return self.ledger.spark.read.schema(rows.schema).parquet(self.path(table))

    def finish(self, upto: int, inputs: int = 0) -> None:
        """Enters the step in the ledger.  From here on its windows count as delivered."""
        self.ledger.enter(Entry(self.number, upto, inputs, self.folder))


class Ledger:
    """The finished steps of a job, kept under ``root``.

    One process at a time may deliver for a job.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _files(self):
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(f"{self.root}/ledger")
        return jvm, folder, folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def entries(self) -> list[Entry]:
        _, folder, fs = self._files()
        if not fs.exists(folder):
            return []
        names = [status.getPath().getName().split("_") for status in fs.listStatus(folder)]
        return sorted((Entry(int(n), int(upto), int(inputs), step) for n, upto, inputs, step in names), key=lambda e: e.number)

    def last(self) -> Entry | None:
        return max(self.entries(), key=lambda e: e.number, default=None)

    def enter(self, entry: Entry) -> None:
        jvm, folder, fs = self._files()
        name = f"{entry.number}_{entry.upto}_{entry.inputs}_{entry.folder}"
        fs.create(jvm.org.apache.hadoop.fs.Path(folder, name), False).close()

    def new_step(self) -> Step:
        last = self.last()
        return Step(self, last.number + 1 if last else 0)

    def newest(self, table: str) -> DataFrame | None:
        """A table of the last finished step; None before the first one."""
        last = self.last()
        return self.spark.read.parquet(f"{self.root}/steps/{last.folder}/{table}") if last else None

    def read(self, table: str) -> DataFrame | None:
        """A table over all finished steps; None before the first one."""
        paths = [f"{self.root}/steps/{entry.folder}/{table}" for entry in self.entries()]
        return self.spark.read.parquet(*paths) if paths else None
