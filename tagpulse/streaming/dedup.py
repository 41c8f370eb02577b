"""Keeping the first arrival of every post id on a stream.

Two steps.  Inside each micro-batch, rows are hash-partitioned by id and
each partition keeps, per id, the row received first (by Arrow batches, no
per-row Python).  Only ids and times are held in memory; the rows themselves
wait in a temporary file.  Across micro-batches, Spark's streaming
deduplication keeps ids already written in its state store, so a redelivery
in a later batch, however late, is dropped.  Without the first step the state
store would keep whichever copy it met first within a batch, which after a
shuffle need not be the earliest.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def earliest_rows(key: str, order: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that keeps, of the rows it is given, one per ``key``: the one with the smallest ``order``.

    It is a closure, so Spark ships its code to the Python workers by value
    and they need not import this package.
    """

    def earliest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with tempfile.TemporaryFile() as waiting:
            writer, seen = None, []
            for batch in batches:
                writer = writer or pa.ipc.new_stream(waiting, batch.schema)
                writer.write_batch(batch)
                # Copied, since a slice would keep the whole batch in memory.
                seen.append(batch.select([key, order]).take(pa.array(np.arange(batch.num_rows))))
            if writer is None:
                return
            writer.close()
            table = pa.Table.from_batches(seen)
            ranked = pc.sort_indices(table, sort_keys=[(key, "ascending"), (order, "ascending")], null_placement="at_end")
            ids = table.column(key).take(ranked).combine_chunks()
            valid = np.asarray(ids.is_valid())
            values = np.asarray(ids.fill_null(0))
            first = np.ones(len(values), dtype=bool)
            first[1:] = ~((values[1:] == values[:-1]) & (valid[1:] == valid[:-1]))
            kept = np.zeros(len(values), dtype=bool)
            kept[np.asarray(ranked)[first]] = True
            waiting.seek(0)
            start = 0
            for batch in pa.ipc.open_stream(waiting):
                yield batch.filter(pa.array(kept[start : start + batch.num_rows]))
                start += batch.num_rows

    return earliest


def earliest_in_batch(raw: DataFrame, key: str = "id", order: str = "received_at") -> DataFrame:
    """Per micro-batch (or table), one row per ``key``: the one with the smallest ``order``."""
    return raw.repartition(key).mapInArrow(earliest_rows(key, order), raw.schema)


def first_arrivals(raw: DataFrame, key: str = "id") -> DataFrame:
    """A stream of the first arrival of every ``key``, each written once."""
    return earliest_in_batch(raw, key).dropDuplicates([key])
