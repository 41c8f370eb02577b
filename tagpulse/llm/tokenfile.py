"""Token files: the ids of a corpus, bit-packed, in document order.

A token file is a Parquet folder of blocks.  Every id takes the fewest bits
that hold the largest id of the vocabulary, so id ``i`` of a block starts at
bit ``i * bits`` of its payload and any range unpacks with numpy alone.  A
block holds whole documents, their ids and where each ends; blocks are
ordered by document within a part, and parts by document among each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tagpulse.llm import tables
from tagpulse.llm.wordcache import WordEncoder, tokenizer_path
from tagpulse.session import new_run_dir

#: A block is closed once it has this many ids.
BLOCK_IDS = 1 << 16

BLOCK_SCHEMA = (
    "part INT, block INT, part_start BIGINT, bits INT, n_ids BIGINT, doc_ids ARRAY<BIGINT>, doc_ends ARRAY<BIGINT>, "
    "payload BINARY"
)


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each, lowest bit first, zero-padded to a whole byte."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    spread = (ids.astype(np.uint64)[:, None] >> np.arange(bits, dtype=np.uint64)) & np.uint64(1)
    return np.packbits(spread.astype(np.uint8).ravel(), bitorder="little").tobytes()


def unpack(payload: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a payload, reading only the bytes that hold them."""
    if bits in (8, 16, 32):
        return np.frombuffer(payload, f"<u{bits // 8}", stop - start, start * bits // 8).astype("<u4")
    first = start * bits // 8
    held = np.frombuffer(payload, np.uint8, -(-stop * bits // 8) - first, first)
    flat = np.unpackbits(held, bitorder="little")[start * bits - first * 8 :][: (stop - start) * bits]
    return (flat.reshape(-1, bits).astype("<u4") << np.arange(bits, dtype="<u4")).sum(axis=1, dtype="<u4")


def write_token_file(docs: DataFrame, encoder: WordEncoder, end_id: int, vocabulary: int, path: str) -> None:
    """Encode ``text`` of every row and write a token file at ``path`` in ascending ``doc_id`` order.

    ``vocabulary`` is the number of ids; ``end_id`` closes every document.  A
    null text is empty, so only its end remains; null ids come first, and rows
    that repeat an id each keep their own ids.  Texts are dealt out by ranges
    of ``doc_id`` before they are encoded, as text compresses better than ids.
    """
    bits = max(1, int(vocabulary - 1).bit_length())
    shared = docs.sparkSession.sparkContext.broadcast(encoder)
    end = np.array([end_id], "<u4").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, number, before = TaskContext.get().partitionId(), 0, 0
        doc_ids, lengths, held, n_ids = [], [], [], 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4")
            row = [part, number, before, bits, len(ids), doc_ids, np.cumsum(lengths).tolist(), pack(ids, bits)]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int64()),
                     pa.list_(pa.int64()), pa.binary()]
            names = ["part", "block", "part_start", "bits", "n_ids", "doc_ids", "doc_ends", "payload"]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names=names)

        for batch in batches:
            texts = (text.as_py() for text in batch.column("text"))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), shared.value.encode(texts)):
                doc_ids.append(doc_id)
                held += (ids, end)
                lengths.append(len(ids) // 4 + 1)
                n_ids += lengths[-1]
                if n_ids >= BLOCK_IDS:
                    yield block()
                    number, before = number + 1, before + n_ids
                    doc_ids, lengths, held, n_ids = [], [], [], 0
        if doc_ids:
            yield block()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token file: (doc_id, start, n_tokens, ids).

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row per part: a number that follows the partitions, not the documents.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("part_ids").over(earlier), F.lit(0)).alias("parts_before"))
    placed = blocks.join(F.broadcast(parts), "part").select(
        (F.col("parts_before") + F.col("part_start")).alias("start"), "bits", "doc_ids", "doc_ends", "payload"
    )

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.array(row["doc_ends"], np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                ids = unpack(row["payload"], row["bits"], 0, int(ends[-1]))
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(starts + row["start"], pa.int64()),
                    pa.array(ends - starts, pa.int64()),
                    pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                ], names=["doc_id", "start", "n_tokens", "ids"])

    return placed.mapInArrow(documents, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY")


def read_range(spark: SparkSession, path: str, part: int, block: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of one block, for a training job that reads at random places."""
    found = spark.read.schema(BLOCK_SCHEMA).parquet(path).where((F.col("part") == part) & (F.col("block") == block))
    row = found.select("payload", "bits", "n_ids").first()
    return unpack(row["payload"], row["bits"], start, min(stop, row["n_ids"]))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents to a token file and reads back where each lies, with a checksum of its ids."""
    encoder = WordEncoder.from_file(tokenizer_path("byte_bpe_50k.json"), drops_spaces=False)
    path = f"{new_run_dir(spark, 'token-file')}/tokens"
    write_token_file(tables.read(spark, tables_dir, "documents"), encoder, end_id=0, vocabulary=50_257, path=path)
    found = read_token_file(spark, path)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
