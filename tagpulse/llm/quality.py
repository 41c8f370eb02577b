"""Quality filtering by weak supervision.

Simple rules each vote that a text is good, vote that it is bad, or abstain.
Nobody labels any text: expectation-maximisation estimates from the votes
alone how reliable each rule is and how common good texts are, and a text is
kept by the posterior probability that it is good.  So one rule that fires
by accident does not reject a text that all others approve of.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tagpulse.llm import tables

SYMBOLS = "#*$%&|<>"
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

#: Rule: (measure, divided by, best value for a good vote, least value for a bad vote).  In between it abstains.
RULES = {
    "symbols": ("n_symbols", "n_words", 0.02, 0.1),
    "punctuation": ("n_punctuation", "word_chars", 0.06, 0.1),
    "digits": ("n_digits", "word_chars", 0.05, 0.2),
    "repeated_words": ("n_repeat_words", "n_words", 0.1, 0.3),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.1, 0.4),
    "long_words": ("word_chars", "n_words", 7.0, 10.0),
}

MEASURES = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_punctuation", "n_digits",
]


def measure(text: str | None) -> tuple[int, ...]:
    """MEASURES of a whole text.  Words are runs of anything but ASCII white space; a null text has none."""
    text = text or ""
    words = text.encode().split()
    windows = list(zip(words, words[1:], words[2:]))
    n_repeat_words = 0
    if len(set(windows)) < len(windows):
        times = Counter(windows)
        found = np.fromiter((times[w] > 1 for w in windows), bool, len(windows))
        covered = np.zeros(len(words), bool)
        for shift in range(3):
            covered[shift : shift + len(found)] |= found
        n_repeat_words = int(covered.sum())
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    return (
        len(words),
        len(text) - sum(map(text.count, " \t\n\v\f\r")),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(lines),
        sum(map(text.count, PUNCTUATION)),
        sum(map(text.count, "0123456789")),
    )


@F.arrow_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def _measures(texts: pa.Array) -> pa.Array:
    found = np.array([measure(text.as_py()) for text in texts], np.int64).reshape(-1, len(MEASURES))
    return pa.StructArray.from_arrays([pa.array(column) for column in found.T], names=MEASURES)


def base_failed(measures: Column) -> Column:
    """Too short, or mostly repeated: rejected whatever the rules say."""
    return (measures["n_words"] < 50) | (100 * measures["n_repeat_words"] > 50 * measures["n_words"])


def vote(rule: str, measures: Column) -> Column:
    """1 for good, -1 for bad, 0 to abstain."""
    amount, of, good, bad = RULES[rule]
    share = F.try_divide(measures[amount], measures[of])
    return F.when(share <= good, 1).when(share >= bad, -1).otherwise(0)


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[float, np.ndarray]:
    """Log-odds that a text is good: before any vote, and added by each rule's bad and good vote.

    ``patterns`` has a row of votes for each combination seen and ``counts``
    how many texts cast it.  Both kinds of text are assumed to get the odd
    mistaken vote (a twentieth of all texts is added as such to each), which
    keeps a rule from deciding alone.  The first guess is that a text is bad
    if two rules say so.
    """
    good = np.where((patterns == -1).sum(axis=1) >= 2, 0.1, 0.9)
    votes = np.stack([patterns == -1, patterns == 1])
    for _ in range(rounds):
        cast = []
        for share in (good, 1 - good):
            weight = counts * share
            seen = (votes * weight[None, :, None]).sum(axis=1)
            doubt = 0.05 * weight.sum() + 1
            cast.append((seen + doubt) / (seen.sum(axis=0) + 2 * doubt))
        added = np.log(cast[0]) - np.log(cast[1])
        share = (counts * good).sum() + 1
        before = float(np.log(share) - np.log(counts.sum() + 2 - share))
        odds = before + (votes * added[:, None, :]).sum(axis=(0, 2))
        good = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
    return before, added


def learn_posterior(votes: DataFrame) -> Callable[[Column], Column]:
    """From all texts' votes, one column per rule, what turns a text's measures into its probability of being good.

    Only the counts of vote combinations leave the cluster: at most three to
    the power of the number of rules.
    """
    rows = votes.groupBy(*RULES).count().collect()
    if not rows:
        return lambda measures: F.lit(0.5)
    found = np.array([list(row) for row in rows], np.int64)
    before, added = estimate(found[:, :-1], found[:, -1])

    def posterior(measures: Column) -> Column:
        odds = F.lit(before)
        for rule, (bad, good) in zip(RULES, added.T.tolist()):
            cast = vote(rule, measures)
            odds = odds + F.when(cast == 1, good).when(cast == -1, bad).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))

    return posterior


def votes_of(measured: DataFrame) -> DataFrame:
    """The votes on all texts that the rules decide on."""
    return measured.where(~base_failed(F.col("measures"))).select(*(vote(rule, F.col("measures")).alias(rule) for rule in RULES))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """(doc_id, measures, base_failed, good, kept) of every row, ``good`` being the posterior probability.

    A null or empty text has no words and fails; rows that repeat an id are
    judged one by one.
    """
    measured = docs.select("doc_id", _measures("text").alias("measures")).checkpoint()
    measures = F.col("measures")
    verdicts = measured.withColumns({
        "base_failed": base_failed(measures), "good": learn_posterior(votes_of(measured))(measures)
    })
    return verdicts.withColumn("kept", ~F.col("base_failed") & (F.col("good") >= 0.5))


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept, unchanged.

    Texts are measured twice, once to learn and once to filter, rather than
    joined to their verdicts: that moves no text between machines.
    """
    posterior = learn_posterior(votes_of(docs.select(_measures("text").alias("measures"))))
    measures = F.col("_measures")
    judged = docs.withColumn("_measures", _measures("text"))
    return judged.where(~base_failed(measures) & (posterior(measures) >= 0.5)).select(docs.columns)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures every document and says whether it is kept for training."""
    verdicts = quality_verdicts(tables.read(spark, tables_dir, "documents"))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return verdicts.select("doc_id", *(f"measures.{name}" for name in measures), "base_failed", "kept", "good")
