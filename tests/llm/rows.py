"""Small tables of documents for tests.  All texts are made up."""

import random

SCHEMA = "doc_id BIGINT, text STRING, fingerprint STRING, shard STRING"

ODD_TEXTS = [
    None, "", " ", "\n", "one", "two words", "  leading", "trailing  ", "a\n\n b", "tab\t x", "é́ 中文 😀 ▁x", "<|turn|>\\",
    "<|endoftext|>", "I'm it's", "Same text of some words here", "Same text of some words here", "SAME text of some words here",
]


def documents(spark, texts):
    """Rows with ids from 0 and two further columns named like results of the operators."""
    return spark.createDataFrame([(i, text, "x", None) for i, text in enumerate(texts)], SCHEMA)


def sentences(count, words=40, seed=0):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(400)]
    return [" ".join(rng.choices(vocabulary, k=words)) for _ in range(count)]
