"""How far the sources of a corpus differ in the words they use.

Terms are counted with Arrow's compute functions inside the tasks, so only
counts leave them.  The merged counts are kept as one row per term and
language, with the counts of all sources beside each other.  From such rows
each task adds up, for every two sources, the chi-square-like divergence of
their term shares, and picks the terms that set a source apart.

Shares are integers, billionths plus one, and all arithmetic is exact, so the
result doesn't depend on how rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tagpulse.llm import tables

#: What stands between terms: all of ASCII but its letters.
BREAKS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
LEAST_DOCUMENTS = 3
TOP_TERMS = 200

#: Bounds on what a task works on at once: bytes of text, rows of counts, and cells of terms by sources.
_TEXT_BYTES, _COUNT_ROWS, _CELLS = 4 << 20, 1 << 20, 1 << 20


def _by_bytes(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows of bounded text; a longer text is a run of its own."""
    place = np.cumsum(np.asarray(pc.binary_length(batch.column("text")), np.int64)) // _TEXT_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(place)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)


def _count(batch: pa.RecordBatch) -> pa.Table:
    """(lang, source, term, n, docs): occurrences, and rows that hold the term."""
    found = pc.split_pattern_regex(pc.ascii_lower(batch.column("text")), BREAKS)
    terms, row = pc.list_flatten(found), pc.list_parent_indices(found)
    real = pc.not_equal(terms, "")
    terms = pc.dictionary_encode(terms.filter(real))
    in_row = pa.table({"row": row.filter(real), "term": terms.indices}).group_by(["row", "term"]).aggregate([([], "count_all")])
    lang, source = (batch.column(name).dictionary_encode() for name in ("lang", "source"))
    width = len(source.dictionary)
    group = np.asarray(lang.indices, np.int64) * width + np.asarray(source.indices, np.int64)
    keyed = pa.table({"group": group[np.asarray(in_row["row"])], "term": in_row["term"], "n": in_row["count_all"]})
    counts = keyed.group_by(["group", "term"]).aggregate([("n", "sum"), ("n", "count")])
    group = np.asarray(counts["group"])
    return pa.table({
        "lang": lang.dictionary.take(pa.array(group // max(width, 1))),
        "source": source.dictionary.take(pa.array(group % max(width, 1))),
        "term": terms.dictionary.take(counts["term"].combine_chunks()),
        "n": counts["n_sum"],
        "docs": counts["n_count"],
    })


def _merge(parts: list[pa.Table]) -> pa.Table:
    merged = pa.concat_tables(parts).group_by(["lang", "source", "term"]).aggregate([("n", "sum"), ("docs", "sum")])
    return merged.select(["lang", "source", "term", "n_sum", "docs_sum"]).rename_columns(["lang", "source", "term", "n", "docs"])


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of all rows of a task, given out before they take too much memory."""
    parts: list[pa.Table] = []
    for batch in batches:
        for some in _by_bytes(batch):
            parts.append(_count(some))
            if sum(map(len, parts)) > _COUNT_ROWS:
                parts = [_merge(parts)]
                if len(parts[0]) > _COUNT_ROWS // 2:
                    yield from parts.pop().to_batches(10_000)
    if parts:
        yield from _merge(parts).to_batches(10_000)


def kept_terms(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """(lang, term, sources, counts) of the terms in at least so many documents of a language.

    ``counts`` are the occurrences in each of ``sources``, the sources of the
    language that use the term.
    """
    partial = docs.select("lang", "source", "text").mapInArrow(
        _partial_counts, "lang STRING, source STRING, term STRING, n BIGINT, docs BIGINT"
    )
    counts = partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    merged = counts.groupBy("lang", "term").agg(
        F.collect_list(F.struct("source", "n")).alias("found"), F.sum("docs").alias("docs")
    )
    return merged.where(F.col("docs") >= least_documents).select(
        "lang", "term", F.col("found.source").alias("sources"), F.col("found.n").alias("counts")
    )


def shares(counts: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """1 + floor(10^9 * (counts + 1) / total), by long division, as the product may not fit."""
    quotient, rest = np.divmod(counts + 1, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        quotient = quotient * 1000 + digits
    return quotient + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _divergences(groups: dict[str, dict]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The step that turns kept terms into parts of pair sums and the best terms of each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = {lang: np.zeros((len(g["sources"]),) * 2, np.int64) for lang, g in groups.items()}
        for batch in batches:
            langs = batch.column("lang")
            for lang in pc.unique(langs).to_pylist():
                rows, g = batch.filter(pc.equal(langs, lang)), groups[lang]
                step = max(1, _CELLS // len(g["sources"]))
                for start in range(0, rows.num_rows, step):
                    yield from terms_of(lang, g, rows.slice(start, step), pairs[lang])
        for lang, sums in pairs.items():
            names = groups[lang]["sources"]
            for own, name in enumerate(names):
                if sums[own].any():
                    yield batch_of(lang, [name] * len(names), "pair", names, sums[own])

    def terms_of(lang: str, g: dict, rows: pa.RecordBatch, sums: np.ndarray) -> Iterator[pa.RecordBatch]:
        names = pa.array(g["sources"], pa.string())
        column = np.asarray(pc.index_in(pc.list_flatten(rows.column("sources")), value_set=names))
        counts = np.zeros((rows.num_rows, len(names)), np.int64)
        counts[np.asarray(pc.list_parent_indices(rows.column("sources"))), column] = pc.list_flatten(rows.column("counts"))
        p = shares(counts, np.array(g["totals"], np.int64) + g["terms"])
        q = shares(counts.sum(axis=1), sum(g["totals"]) + g["terms"])
        for own in range(len(names)):
            sums[own] += distance(p[:, own, None], p).sum(axis=0)
            telling = np.flatnonzero((counts[:, own] > 0) & (p[:, own] > q))
            value = distance(p[telling, own], q[telling])
            found = pa.table({"item": rows.column("term").take(pa.array(telling)), "value": value})
            best = found.sort_by([("value", "descending"), ("item", "ascending")]).slice(0, TOP_TERMS)
            yield batch_of(lang, [g["sources"][own]] * len(best), "term", best["item"].combine_chunks(), best["value"])

    def batch_of(lang, source, part, item, value) -> pa.RecordBatch:
        size, value = len(source), value.combine_chunks() if isinstance(value, pa.ChunkedArray) else pa.array(value)
        texts = [pa.array(x, pa.string()) if isinstance(x, list) else x for x in ([lang] * size, source, [part] * size, item)]
        return pa.RecordBatch.from_arrays([*texts, value], names=["lang", "source", "part", "item", "value"])

    return run


def source_divergences(docs: DataFrame) -> DataFrame:
    """(lang, source, part, item, value, rank): how each source of a language differs from the rest.

    Part ``pair`` has every other source of the language with the divergence
    from it, part ``term`` the terms that the source uses more than its
    language does, at most 200.  Null texts, languages and sources count as
    empty.  A source without terms takes part too; a language without terms
    that enough documents share has pairs of value 0.

    The totals of the sources are gathered on the driver.  The result has a
    row for every two sources of a language, so they are always far fewer
    than its rows.
    """
    filled = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    kept = kept_terms(filled).checkpoint()
    used = kept.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("x"))
    totals = used.groupBy("lang", F.col("x.sources").alias("source")).agg(F.sum("x.counts").alias("total"))
    sources = filled.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").checkpoint()
    terms = {row.lang: row["count"] for row in kept.groupBy("lang").count().collect()}
    groups: dict[str, dict] = {}
    for row in sources.collect():
        g = groups.setdefault(row.lang, {"sources": [], "totals": [], "terms": terms.get(row.lang, 0)})
        g["sources"].append(row.source)
        g["totals"].append(row.total or 0)
    found = kept.mapInArrow(_divergences(groups), "lang STRING, source STRING, part STRING, item STRING, value BIGINT").checkpoint()
    sums = found.where(F.col("part") == "pair").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = sources.select("lang", "source").join(sources.select("lang", F.col("source").alias("item")), "lang")
    pairs = pairs.where(F.col("source") != F.col("item")).join(sums, ["lang", "source", "item"], "left")
    of_source = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    best = found.where(F.col("part") == "term").withColumn("rank", F.row_number().over(of_source)).where(F.col("rank") <= TOP_TERMS)
    ranked = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    ranked = ranked.withColumn("rank", F.row_number().over(of_source))
    return ranked.unionByName(best)


def document_source_divergences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audits how the sources of the documents differ, language by language."""
    return source_divergences(tables.read(spark, tables_dir, "documents"))
