"""Packing documents into training sequences of near-equal length.

Multiway differencing (Karmarkar and Karp): every piece starts as a partial
partition of the sequences that holds only itself; the two partitions with
the largest imbalance are merged so that the fullest sequences of one meet
the emptiest of the other, until one partition is left.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm import tables
from tagpulse.llm.wordcache import WordEncoder, tokenizer_path

#: Sequences that one differencing run fills; it bounds memory and leaves at most one sequence's room unused.
SEQUENCES_PER_RUN = 512


def spread_evenly(sizes: list[int], n_sequences: int) -> np.ndarray:
    """The sequence of every piece, by multiway differencing.

    Partial partitions are kept as loads in descending order, less the
    smallest.  Merges are undone from the last to the first to find where
    each piece ended up.
    """
    n = len(sizes)
    loads: dict[int, np.ndarray] = {}
    merged: list[tuple[int, int, np.ndarray]] = []
    waiting = [(-size, i) for i, size in enumerate(sizes)]
    heapq.heapify(waiting)

    def load(part: int) -> np.ndarray:
        if part >= n:
            return loads.pop(part)
        alone = np.zeros(n_sequences, np.int64)
        alone[0] = sizes[part]
        return alone

    while len(waiting) > 1:
        a, b = heapq.heappop(waiting)[1], heapq.heappop(waiting)[1]
        both = load(a) + load(b)[::-1]
        order = np.argsort(-both, kind="stable")
        both = both[order] - both[order[-1]]
        loads[n + len(merged)] = both
        heapq.heappush(waiting, (-int(both[0]), n + len(merged)))
        merged.append((a, b, order))

    places = {n + len(merged) - 1: np.arange(n_sequences)}
    if not merged:
        return np.zeros(n, np.int64)
    for part in range(n + len(merged) - 1, n - 1, -1):
        a, b, order = merged[part - n]
        unsorted = np.empty(n_sequences, np.int64)
        unsorted[order] = places.pop(part)
        places[a], places[b] = unsorted, unsorted[::-1]
    return np.array([places[i][0] for i in range(n)])


def fill(sizes: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of (piece, start, stop) that hold every position of every piece once, at most ``capacity`` each.

    There are as few sequences as the total allows, one more each time it
    exceeds their capacity.  What differencing leaves above the capacity of a
    sequence is cut off and moved to those with room.
    """
    n_sequences = -(-sum(sizes) // capacity)
    held: list[list[tuple[int, int, int]]] = [[] for _ in range(n_sequences)]
    room = [capacity] * n_sequences
    over = []
    for piece, sequence in enumerate(spread_evenly(sizes, n_sequences).tolist()):
        stop = min(sizes[piece], room[sequence])
        if stop:
            held[sequence].append((piece, 0, stop))
            room[sequence] -= stop
        if stop < sizes[piece]:
            over.append((piece, stop))
    free = iter([i for i in range(n_sequences) if room[i]])
    sequence = next(free, None)
    for piece, start in over:
        while start < sizes[piece]:
            if not room[sequence]:
                sequence = next(free)
                continue
            stop = min(sizes[piece], start + room[sequence])
            held[sequence].append((piece, start, stop))
            room[sequence] -= stop - start
            start = stop
    return held


def pack_documents(docs: DataFrame, encoder: WordEncoder, end_id: int, capacity: int = 2048) -> DataFrame:
    """Encode ``text`` of every row, close it with ``end_id`` and pack all ids into sequences.

    Returns one row per piece: (doc_id, start, length, ids, doc_tokens,
    sequence_id, offset).  ``start`` counts the document's ids before the
    piece, ``offset`` those before it in its sequence; ``ids`` are
    little-endian unsigned 32-bit integers.  Documents longer than a sequence
    fill whole ones first, and what remains is packed with the others.

    A null or empty text is its end alone; null and repeated ids are packed
    like any other row.  Each input partition is packed on its own, a bounded
    number of sequences at a time, so nothing is shuffled and a lost task
    repeats only its own sequences.
    """
    shared = docs.sparkSession.sparkContext.broadcast(encoder)
    end = np.array([end_id], "<u4").tobytes()
    kinds = {
        "doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary(),
        "doc_tokens": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64(),
    }

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        sequence_id = TaskContext.get().partitionId() << 33
        tails, tail_ids, rows = [], 0, []

        def emit() -> pa.RecordBatch:
            columns = zip(*rows) if rows else [[] for _ in kinds]
            batch = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], list(kinds))
            rows.clear()
            return batch

        def pack_tails() -> None:
            nonlocal sequence_id
            for sequence in fill([len(ids) // 4 for _, _, ids, _ in tails], capacity):
                offset = 0
                for piece, start, stop in sequence:
                    doc_id, before, ids, total = tails[piece]
                    rows.append((doc_id, before + start, stop - start, ids[4 * start : 4 * stop], total, sequence_id, offset))
                    offset += stop - start
                sequence_id += 1
            tails.clear()

        for batch in batches:
            texts = (text.as_py() for text in batch.column("text"))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), shared.value.encode(texts)):
                ids += end
                total = len(ids) // 4
                whole = total - total % capacity
                for start in range(0, whole, capacity):
                    rows.append((doc_id, start, capacity, ids[4 * start : 4 * (start + capacity)], total, sequence_id, 0))
                    sequence_id += 1
                if whole < total:
                    tails.append((doc_id, whole, ids[4 * whole :], total))
                    tail_ids += total - whole
                if tail_ids >= SEQUENCES_PER_RUN * capacity:
                    pack_tails()
                    tail_ids = 0
                if len(rows) >= 500:
                    yield emit()
        pack_tails()
        yield emit()

    schema = (
        "doc_id BIGINT, start BIGINT, length BIGINT, ids BINARY, doc_tokens BIGINT, sequence_id BIGINT, offset BIGINT"
    )
    return docs.select("doc_id", "text").mapInArrow(pieces, schema)


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pieces of ``docs`` in sequences of 2048 ids, with a checksum of each piece's ids."""
    encoder = WordEncoder.from_file(tokenizer_path("word_bpe_49k.json"), drops_spaces=True)
    packed = pack_documents(docs, encoder, end_id=1)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packs all documents into sequences of at most 2048 ids."""
    return packed_pieces(tables.read(spark, tables_dir, "documents"))
