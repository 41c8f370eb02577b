"""Near-duplicate detection with 64-bit SimHash fingerprints.

Fingerprints link when they differ in at most two bits.  Two such
fingerprints have a third one halfway that differs from each in at most one
bit.  So every fingerprint is filed under itself and under each value that
one changed bit in one of its segments gives (a ball of radius one within
the segment); linked fingerprints meet at one of these keys.  At most 65
different fingerprints can meet at a key, so no key is hot, however many
near copies a text has, and links are formed without comparing all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tagpulse.llm import tables
from tagpulse.operators.components import connected_components

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_DISTANCE = 2
SEGMENTS, SEGMENT_BITS = 4, 16

#: Hashes whose bits are counted at once; bounds the memory for a very long text.
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None) -> int:
    """The SimHash of the whole text's word shingles, as a signed 64-bit integer.

    ASCII letters are lower-cased and words split at ASCII white space.  A
    text with fewer words than a shingle is one shingle; one without words
    has fingerprint zero.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    stops = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = [0, *(stops[: -SHINGLE_WORDS] + 1).tolist()] if len(words) > SHINGLE_WORDS else [0]
    ends = stops[SHINGLE_WORDS - 1 :].tolist() or [len(joined)]
    hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends)], ">u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _HASHES_AT_ONCE):
        some = hashes[at : at + _HASHES_AT_ONCE]
        counts += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, fingerprint) of every row; a null text has no words."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(found, pa.int64())],
                names=["doc_id", "text_hash", "fingerprint"],
            )

    hashed = docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_hash"), "text")
    return hashed.mapInArrow(of_batches, "doc_id BIGINT, text_hash BIGINT, fingerprint BIGINT")


def _links(distinct: DataFrame) -> DataFrame:
    """Links (src, dst) between the nodes of different fingerprints that differ in at most two bits."""
    one = F.lit(1).cast("bigint")
    balls = [
        F.col("fingerprint").bitwiseXOR(F.shiftleft(one, segment * SEGMENT_BITS + bit))
        for segment in range(SEGMENTS)
        for bit in range(SEGMENT_BITS)
    ]
    filed = distinct.select("node", "fingerprint", F.explode(F.array("fingerprint", *balls)).alias("key"))
    at_key = Window.partitionBy("key").orderBy("fingerprint")
    met = filed.select(
        "node", "fingerprint",
        F.lag("node").over(at_key).alias("other_node"), F.lag("fingerprint").over(at_key).alias("other"),
    )
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= MAX_DISTANCE
    return met.where(near).select(F.col("node").alias("src"), F.col("other_node").alias("dst"))


def _groups(marked: DataFrame) -> DataFrame:
    """(fingerprint, node, first) of every fingerprint: its smallest row, and the smallest of its group.

    Rows are known by id and text hash, as different texts may have one id.
    """
    row = F.struct("doc_id", "text_hash")
    distinct = marked.where(F.col("doc_id").isNotNull()).groupBy("fingerprint").agg(F.min(row).alias("node"))
    components = connected_components(_links(distinct))
    return distinct.join(components, "node", "left").select(
        "fingerprint", "node", F.coalesce("component", "node").alias("first")
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the
    row's own included.  Rows without an id are linked to nothing and have a
    null component; rows that repeat an id are documents of their own.
    """
    marked = fingerprints(docs).checkpoint()
    labels = _groups(marked).select("fingerprint", F.col("first.doc_id").alias("component_id"))
    found = marked.join(labels, "fingerprint", "left")
    return found.select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group, with its smallest id; rows without an id all stay."""
    kept = _groups(fingerprints(docs).checkpoint()).where(F.col("node") == F.col("first"))
    rows = kept.select("node.doc_id", F.col("node.text_hash").alias("_text_hash"))
    hashed = docs.withColumn("_text_hash", F.xxhash64("text"))
    first = hashed.join(rows, ["doc_id", "_text_hash"], "left_semi").dropDuplicates(["doc_id", "_text_hash"])
    return first.select(docs.columns).unionByName(docs.where(F.col("doc_id").isNull()))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash and the group of near copies it belongs to."""
    found = near_duplicates(tables.read(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
