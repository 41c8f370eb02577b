import random
import re

import pytest

from tagpulse.operators import keyword_index

LISTS = "keyword_id BIGINT, stream_name STRING, keyword STRING, removed_at TIMESTAMP"
POSTS = "screen_name STRING, text STRING, piece STRING"
PARTS = ["tide", "TIDE", "Tide", "#", "++", "c", "c++", "café", "café", "low tide", "_", "9", ".", ".*", r"\E", r"\Q", "ß", "SS", "かな", "İ", "i", "ς", "Σ", "\u212a", "k"]


def _matches(keyword, text):
    """Tries every place of the text, character by character."""
    def same(a, b):
        # As equal but for case: either upper or lower forms agree.
        return a == b or a.upper() == b.upper() or a.lower()[0] == b.lower()[0]

    def word(x):
        return x.isalpha() or x.isnumeric() or x == "_"

    return any(
        all(map(same, text[i:], keyword)) and len(text) >= i + len(keyword)
        and not (i and word(text[i - 1])) and not word(text[i + len(keyword) :][:1] or " ")
        for i in range(len(text))
    )


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_yield_equals_trying_every_place(spark, threshold):
    rng = random.Random(11)
    texts = ["".join(rng.choice(["", " ", " ", "\t"]) + rng.choice(PARTS) for _ in range(rng.randint(0, 7))) for _ in range(300)]
    texts += [None, "", texts[0], texts[0]]
    posts = [(rng.choice(["ann", "bob", "cy", None]), text, "x") for text in texts]
    keywords = [*PARTS, " tide ", "tide .*", "++ c", "", None, "  ", "nowhere"]
    lists = [(i, f"s{i % 3}", keyword, None) for i, keyword in enumerate(keywords)]
    active = {i: (stream, re.sub(r"^\s+|\s+$", "", keyword)) for i, stream, keyword, _ in lists if keyword and keyword.strip()}
    hits = {i: [k for k, (_, text, _) in enumerate(posts) if text and _matches(keyword, text)] for i, (_, keyword) in active.items()}
    expected = []
    for i, (stream, _) in active.items():
        others = {k for j, (at, _) in active.items() if at == stream and j != i for k in hits[j]}
        authors = {posts[k][0] for k in hits[i]} - {None}
        expected.append((i, stream, len(hits[i]), len(authors), len(set(hits[i]) - others)))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        found = keyword_index.keyword_yield(spark.createDataFrame(posts, POSTS), spark.createDataFrame(lists, LISTS)).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted(map(tuple, found)) == sorted(expected)


def test_removed_keywords_and_empty_lists_give_no_rows(spark):
    posts = spark.createDataFrame([("ann", "tide", None)], POSTS)
    lists = spark.sql("SELECT 1L AS keyword_id, 's' AS stream_name, 'tide' AS keyword, current_timestamp() AS removed_at")
    assert keyword_index.keyword_yield(posts, lists).count() == 0
    assert keyword_index.keyword_matches(posts, lists).count() == 0
