import random
import re

import numpy as np
import pytest

from tagpulse.llm import minhash
from tests.llm.rows import ODD_TEXTS, documents, sentences


def _set(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _expected(rows):
    """Every two texts compared; rows that have one id are one document."""
    sets = [_set(text) for _, text in rows]
    component = {i: i for i, _ in rows}
    changed = True
    links = [
        (a[0], b[0]) for k, a in enumerate(rows) for j, b in enumerate(rows[:k])
        if 100 * len(sets[k] & sets[j]) >= 85 * len(sets[k] | sets[j]) > 0
    ]
    while changed:
        changed = False
        for a, b in links:
            low = min(component[a], component[b])
            changed |= component[a] != component[b]
            component[a] = component[b] = low
    return sorted((i, len(s), component[i]) for (i, _), s in zip(rows, sets))


def _edited(text, rng, edits):
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("part", [512, 3])
def test_groups_equal_comparing_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(minhash, "PART_TEXTS", part)
    rng = random.Random(part)
    texts = [*ODD_TEXTS, *ODD_TEXTS, *sentences(40, words=90, seed=1), "one two three four", "one two three FOUR", "four"]
    for base in sentences(4, words=150, seed=2):
        texts += [_edited(base, rng, rng.randint(0, 4)) for _ in range(25)]
    rng.shuffle(texts)
    found = minhash.near_duplicates(documents(spark, texts)).collect()
    assert sorted(map(tuple, found)) == _expected(list(enumerate(texts)))


def test_repeated_ids_are_one_document_and_missing_ids_are_alone(spark):
    a, b, c = sentences(3, words=60, seed=3)
    rows = [(5, a), (5, b), (5, b), (3, a), (9, b), (7, c), (8, None), (8, ""), (2, None)]
    table = spark.createDataFrame([*rows, (None, c), (None, None)], "doc_id BIGINT, text STRING")
    found = [tuple(row) for row in minhash.near_duplicates(table).collect()]
    assert sorted(x for x in found if x[0] is not None) == [
        (2, 0, 2), (3, 56, 3), (5, 56, 3), (5, 56, 3), (5, 56, 3), (7, 56, 7), (8, 0, 8), (8, 0, 8), (9, 56, 3)
    ]
    assert sorted(x for x in found if x[0] is None) == [(None, 0, None), (None, 56, None)]
    assert minhash.near_duplicates(table.where("doc_id = 0")).count() == 0


def test_bands_agree_as_often_as_sets_are_alike():
    rng = np.random.default_rng(1)
    agreed = []
    for _ in range(200):
        shared, one, other = (rng.integers(0, 1 << 63, n).astype(np.uint64) for n in (1700, 150, 150))
        pair = [minhash.bands(np.concatenate([shared, x])) for x in (one, other)]
        agreed.append(pair[0] == pair[1])
    # 0.85 is how alike the sets are, and a band has three minhashes.
    assert abs(np.mean(agreed) - 0.85**3) < 0.03
    assert np.abs(np.corrcoef(np.array(agreed).T) - np.eye(20)).max() < 0.35
