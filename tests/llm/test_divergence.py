import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tagpulse.llm import divergence
from tests.llm.rows import ODD_TEXTS, sentences


def _expected(rows):
    """The audit spelled out with Python's integers."""
    groups, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        groups[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    found = []
    for lang in {lang for lang, _ in groups}:
        kept = sorted(t for t, n in docs[lang].items() if n >= 3)
        own = {source: c for (at, source), c in groups.items() if at == lang}

        def share(counter):
            total = sum(counter[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counter[t] + 1) // total for t in kept}

        p, q = {source: share(c) for source, c in own.items()}, share(sum(own.values(), Counter()))
        for source in own:
            pairs = [(sum((p[source][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in own if o != source]
            terms = [((p[source][t] - q[t]) ** 2 // q[t], t) for t in kept if own[source][t] and p[source][t] > q[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                ranked = sorted(items, key=lambda x: (-x[0], x[1].encode()))[: 200 if part == "term" else None]
                found += [(lang, source, part, item, value, k + 1) for k, (value, item) in enumerate(ranked)]
    return sorted(found)


def _table(spark, rows):
    return spark.createDataFrame(rows, "text STRING, lang STRING, source STRING").withColumns(
        {"term": F.lit("x"), "n": F.lit(1), "value": F.lit(None)}
    )


def test_audit_equals_a_plain_count(spark):
    texts = [*sentences(150, seed=4), *ODD_TEXTS, "É ÉCOLE école KK x\x00y", "only here", "z" * 3000]
    rows = [(text, ["en", "fr", None][i % 3], f"s{i % 7 % 4}" if i % 11 else None) for i, text in enumerate(texts)]
    rows += [("few words", "la", "alone"), (None, "la", "mute"), ("the same row", "en", "s1"), ("the same row", "en", "s1")]
    assert sorted(map(tuple, divergence.source_divergences(_table(spark, rows)).collect())) == _expected(rows)


def test_counts_hold_when_tasks_give_them_out_early(spark, monkeypatch):
    rows = [(text, "en", f"s{i % 3}") for i, text in enumerate(sentences(60, seed=5))]
    monkeypatch.setattr(divergence, "_TEXT_BYTES", 500)
    monkeypatch.setattr(divergence, "_COUNT_ROWS", 50)
    monkeypatch.setattr(divergence, "_CELLS", 10)
    assert sorted(map(tuple, divergence.source_divergences(_table(spark, rows)).collect())) == _expected(rows)


def test_no_documents_give_no_rows(spark):
    assert divergence.source_divergences(_table(spark, [])).count() == 0


def test_shares_stay_exact_for_large_counts():
    total = 7 * 10**14 + 3
    assert divergence.shares(10**14, total) == 1 + 10**9 * (10**14 + 1) // total
