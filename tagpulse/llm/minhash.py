"""Near-duplicate detection by the words that texts share.

Every text is a set of word shingles.  Two small collections of minhash
bands stand for it, and a table key is a pair of bands, one from each: ten
and ten bands give the keys of a hundred tables, at a tenth of the minhashes
that a hundred tables of their own would need.  Similar texts meet at some
key.  There the one with the smallest id gathers the others, and those
gathered are compared by their full sets.

At a similarity of 0.85, the limit, two texts fail to meet with a chance of
1.5 in 10,000, at 0.9 with one of 4 in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tagpulse.llm import tables
from tagpulse.operators.components import connected_components

SHINGLE_WORDS = 5
#: Texts link if they share at least so many hundredths of their shingles.
LEAST_SHARED = 85
#: Bands in each of the two collections, and minhashes in a band.
BANDS, BAND_HASHES = 10, 3

#: A gathering of more shingles or texts than this is dealt out: every two of its parts are compared in a task of their own.
PART_SHINGLES, PART_TEXTS = 1 << 19, 512

#: Shingles whose minhashes are computed at once, and shared shingles that are counted at once.
_SHINGLES_AT_ONCE, _SHARED_AT_ONCE = 1 << 10, 1 << 12

#: Odd numbers whose products mix the bits of a hash well.
_MIX = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)


def shingles(text: str | None) -> np.ndarray:
    """Hashes of the distinct word shingles, in order; a text of fewer words is one shingle, one without words has none.

    ASCII letters are lower-cased and words split at ASCII white space.
    """
    from xxhash import xxh3_64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    stops = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = [0, *(stops[:-SHINGLE_WORDS] + 1).tolist()]
    ends = stops[SHINGLE_WORDS - 1 :].tolist() or [len(joined)]
    return np.unique(np.array([xxh3_64_intdigest(joined[a:b]) for a, b in zip(starts, ends)], np.uint64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * _MIX[0]
    x ^= x >> np.uint64(32)
    x *= _MIX[1]
    return x


def bands(found: np.ndarray) -> np.ndarray:
    """The bands of both collections for a set of shingles, each a hash of its minhashes."""
    seeds = _mixed(np.arange(1, 2 * BANDS * BAND_HASHES + 1, dtype=np.uint64))
    least = np.full(len(seeds), np.iinfo(np.uint64).max)
    for at in range(0, len(found), _SHINGLES_AT_ONCE):
        hashes = _mixed(found[at : at + _SHINGLES_AT_ONCE] ^ seeds[:, None])
        least = np.minimum(least, hashes.min(axis=1))
    # Each minhash is mixed with its own seed, so equal ones of different places differ.
    return np.bitwise_xor.reduce(_mixed(_mixed(least) + seeds).reshape(-1, BAND_HASHES), axis=1)


def signatures(docs: DataFrame) -> DataFrame:
    """(doc_id, set_hash, n_shingles, bands) of every row; equal sets have equal hashes."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        for batch in batches:
            sets = (shingles(text.as_py()) for text in batch.column("text"))
            rows = [(xxh3_128_digest(s.tobytes()), len(s), bands(s).view(np.int64) if len(s) else None) for s in sets]
            hashes, sizes, found = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(hashes, pa.binary()), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int64()))],
                names=["doc_id", "set_hash", "n_shingles", "bands"],
            )

    schema = "doc_id BIGINT, set_hash BINARY, n_shingles BIGINT, bands ARRAY<BIGINT>"
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(of_batches, schema)


def _table_keys(found: Column) -> Column:
    """One key for each pair of a band of the first collection and one of the second."""
    first, second = F.slice(found, 1, BANDS), F.slice(found, BANDS + 1, BANDS)
    return F.flatten(F.transform(first, lambda a: F.transform(second, lambda b: F.xxhash64(a, b))))


def _gatherings(distinct: DataFrame) -> DataFrame:
    """(leader, node, n_shingles): the nodes that share a table key with a leader, and the leaders themselves."""
    filed = distinct.select("node", "n_shingles", F.explode(_table_keys(F.col("bands"))).alias("key"))
    by_id = Window.partitionBy("key").orderBy("node", "n_shingles")
    first = filed.select(F.first(F.struct("node", "n_shingles")).over(by_id).alias("first"), F.struct("node", "n_shingles").alias("own"))
    met = first.where(F.col("first.node") != F.col("own.node")).distinct()
    both = met.select(F.col("first.node").alias("leader"), F.explode(F.array("first", "own")).alias("x"))
    return both.select("leader", "x.*").distinct()


def _parts(gathered: DataFrame) -> DataFrame:
    """(leader, one, other, node): gatherings cut into parts of bounded size, with a row for each pair of parts a node is in."""
    sizes = gathered.groupBy("leader").agg(F.count("*").alias("texts"), F.sum("n_shingles").alias("total"))
    parts = F.greatest(F.ceil(F.col("texts") / PART_TEXTS), F.ceil(F.col("total") / PART_SHINGLES))
    dealt = gathered.join(sizes.select("leader", parts.alias("parts")), "leader").withColumn(
        "part", F.pmod(F.xxhash64("node"), F.col("parts"))
    )
    others = F.when(F.col("parts") == 1, F.array(F.lit(0).cast("bigint"))).otherwise(
        F.array_remove(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1), F.col("part"))
    )
    met = dealt.select("leader", "node", "part", F.explode(others).alias("with"))
    return met.select("leader", F.least("part", "with").alias("one"), F.greatest("part", "with").alias("other"), "node")


def similar(sets: list[np.ndarray]) -> np.ndarray:
    """Which of the sets share enough of their members, as a square matrix."""
    sizes = np.array([len(s) for s in sets], np.int64)
    _, member, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    place = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[member]
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    both = np.zeros((len(sets),) * 2, np.int64)
    for first in range(0, int(place[-1]) + 1, _SHARED_AT_ONCE):
        some = slice(*np.searchsorted(place, [first, first + _SHARED_AT_ONCE]))
        held = np.zeros((len(sets), _SHARED_AT_ONCE), np.float32)
        held[owner[some], place[some] - first] = 1
        both += (held @ held.T).astype(np.int64)
    return (both > 0) & (100 * both >= LEAST_SHARED * (sizes[:, None] + sizes - both))


def _links_of_ids(known: DataFrame, distinct: DataFrame) -> DataFrame:
    """(src, dst): an id that different texts have, and the node of each of them."""
    texts = known.select("doc_id", "set_hash").join(distinct.select("set_hash", "node"), "set_hash").select("doc_id", "node").distinct()
    several = F.count("*").over(Window.partitionBy("doc_id")) > 1
    return texts.withColumn("several", several).where("several").select(F.col("doc_id").alias("src"), F.col("node").alias("dst"))


def _links(docs: DataFrame, gathered: DataFrame) -> DataFrame:
    """(src, dst): each gathered node and the smallest one that it reaches over similar texts of its gathering."""

    def compare(group: pa.Table) -> pa.Table:
        nodes = np.asarray(group["node"])
        near = similar([shingles(text.as_py()) for text in group["text"]])
        src, dst = [], []
        open_ = np.ones(len(nodes), bool)
        for start in np.argsort(nodes, kind="stable"):
            reached = [start] if open_[start] else []
            open_[start] = False
            while reached:
                found = np.flatnonzero(near[reached.pop()] & open_)
                open_[found] = False
                reached += found.tolist()
                src += nodes[found].tolist()
                dst += [int(nodes[start])] * len(found)
        return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})

    texts = docs.select(F.col("doc_id").cast("bigint").alias("node"), "text")
    met = texts.join(_parts(gathered), "node")
    return met.groupBy("leader", "one", "other").applyInArrow(compare, "src BIGINT, dst BIGINT")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the
    row's own included.  Texts without words, null ones too, are linked to
    nothing.  Rows without an id are linked to nothing and have a null
    component.  Rows that repeat an id count as one document, which is
    linked to whatever any of its texts is linked to.

    Texts with equal sets are compared once, however many there are.  Where
    very many different texts gather, the comparisons grow with the square
    of their number, spread over tasks of bounded size.
    """
    marked = signatures(docs).checkpoint()
    known = marked.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    distinct = known.groupBy("set_hash").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")
    )
    links = _links(docs, _gatherings(distinct).checkpoint()).unionByName(_links_of_ids(known, distinct))
    components = connected_components(links)
    labels = distinct.select("set_hash", "node").join(components, "node", "left").select(
        "set_hash", F.coalesce("component", "node").alias("component")
    )
    found = marked.join(labels, "set_hash", "left")
    own = F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("component"))
    return found.select("doc_id", "n_shingles", F.coalesce(own, "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near copies, and whether it is the one to keep."""
    found = near_duplicates(tables.read(spark, tables_dir, "documents"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
