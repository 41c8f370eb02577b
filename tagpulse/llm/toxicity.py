"""Toxicity scores from compression distance.

Two zstandard dictionaries are made of words from labelled texts: one of
ordinary words, one that has the words typical of toxic texts as well.  Each
word of a text, in a window that is otherwise equal, is compressed with
either; the bytes that the toxic dictionary saves are the word's margin.
Roots count too, as a word compresses well if a part of it is known.  How
many words have which margin is calibrated on other labelled texts to give
the probability that a text is toxic.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm import tables

#: Labelled texts of each kind that are learnt from, at most.
SAMPLE_TEXTS = 4000

#: A text is rejected from this score on.
THRESHOLD = 0.3

#: Common words in both dictionaries, and words of the toxic one: in at least so many texts, so many times as common.
COMMON_WORDS, LEAST_TEXTS, LEAST_LIFT = 5_000, 4, 20.0

#: Ends every window, as zstandard looks for no match in the last bytes of its input.
WINDOW_END = b"0123456789abcdefghijklmnopqrstuvwxyz"

#: Margins, in bytes, that are told apart: more count as the last, none or less as the first.
MARGINS = 8

#: A word that takes at most so many bytes is one that the toxic dictionary knows whole.
KNOWN_BYTES = 4

#: Words whose margin a worker remembers: the first it meets, which include the common ones.
REMEMBERED_WORDS = 400_000


def _words(text: str) -> set[bytes]:
    return set(text.lower().encode().split())


class CompressionClassifier:
    """Scores texts.  Broadcast an instance: a worker then keeps its words from task to task."""

    def __init__(self, toxic: list[str], ordinary: list[str]):
        """Learns from texts of either kind; without toxic texts, every score is zero.

        Every other text makes the dictionaries and the rest calibrate, as a
        dictionary would flatter its own texts.
        """
        self._make_dictionaries(toxic[::2], ordinary[::2])
        self.weights = None
        if toxic:
            features = self._features(toxic[1::2] + ordinary[1::2])
            self._calibrate(features, np.repeat([1.0, 0.0], [len(toxic[1::2]), len(ordinary[1::2])]))

    def _make_dictionaries(self, toxic: list[str], ordinary: list[str]) -> None:
        seen = Counter(word for text in ordinary for word in _words(text))
        found = Counter(word for text in toxic for word in _words(text))
        lift = (len(ordinary) + 1) / (len(toxic) + 1)
        typical = [w for w, n in found.items() if n >= LEAST_TEXTS and n * lift >= LEAST_LIFT * (seen[w] + 1)]
        # Equally common words are mixed, as a cut in alphabetical order would leave out the end of the alphabet.
        common = sorted(seen, key=lambda w: (-seen[w], zlib.crc32(w), w))[:COMMON_WORDS]
        # The most frequent words come last, where a match costs least.
        self.common = b" ".join([b"", *reversed(common), WINDOW_END])
        self.typical = b" ".join([b"", *sorted(typical, key=lambda w: (found[w], w))])
        self._compressors, self._margins = None, {}

    def __getstate__(self):
        return self.__dict__ | {"_compressors": None, "_margins": {}}

    def _compressor(self, content: bytes):
        import zstandard

        parameters = zstandard.ZstdCompressionParameters(
            window_log=20, hash_log=17, chain_log=17, search_log=6, min_match=4, target_length=64,
            strategy=zstandard.STRATEGY_BTLAZY2, write_content_size=False, write_checksum=False, write_dict_id=False,
        )
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=parameters)
        return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)

    def margin(self, word: bytes) -> int:
        """Bytes that the toxic dictionary saves on ``word``; MARGINS more if it knows the whole word."""
        found = self._margins.get(word)
        if found is None:
            if self._compressors is None:
                self._compressors = self._compressor(self.common), self._compressor(self.typical + self.common)
                self._least = len(self._compressors[1].compress(WINDOW_END))
            window = b" " + word + b" " + WINDOW_END
            ordinary, toxic = (len(c.compress(window)) for c in self._compressors)
            found = min(max(ordinary - toxic, 0), MARGINS - 1)
            if found and toxic - self._least <= KNOWN_BYTES:
                found += MARGINS
            if len(self._margins) < REMEMBERED_WORDS:
                self._margins[word] = found
        return found

    def _features(self, texts: Iterable[str | None]) -> np.ndarray:
        counts = []
        for text in texts:
            margins = Counter(map(self.margin, _words(text or "")))
            counts.append([margins[margin] for margin in range(2 * MARGINS)])
        counts = np.array(counts, float).reshape(-1, 2 * MARGINS)
        words = counts.sum(axis=1, keepdims=True)
        saved = counts[:, 1:]
        return np.hstack([np.log1p(saved), 100 * saved / (words + 20), np.log1p(words)])

    def _calibrate(self, features: np.ndarray, labels: np.ndarray) -> None:
        """Logistic regression with a slight preference for small weights, by damped Newton steps."""
        self.centre, self.scale = features.mean(axis=0), features.std(axis=0) + 1e-6
        known = np.hstack([(features - self.centre) / self.scale, np.ones((len(features), 1))])
        weights, step = np.zeros(known.shape[1]), 1.0

        def loss(w: np.ndarray) -> float:
            return np.logaddexp(0, known @ w).sum() - labels @ known @ w + w @ w / 2

        for _ in range(100):
            p = 1 / (1 + np.exp(-np.clip(known @ weights, -30, 30)))
            curve = (known * (p * (1 - p))[:, None]).T @ known + np.eye(len(weights))
            towards = np.linalg.solve(curve, known.T @ (labels - p) - weights)
            step = min(1.0, 4 * step)
            while step > 1e-6 and loss(weights + step * towards) > loss(weights):
                step /= 2
            weights += step * towards
        self.weights = weights

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        """The probability that each text is toxic; a null text counts as empty."""
        if self.weights is None:
            return np.array([0.0 for _ in texts])
        known = (self._features(texts) - self.centre) / self.scale
        return 1 / (1 + np.exp(-np.clip(known @ self.weights[:-1] + self.weights[-1], -30, 30)))


def held_out(doc_id: str = "doc_id") -> Column:
    """Every fourth id or so, by checksum: labels of these rows are not learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame) -> CompressionClassifier:
    """A classifier from the labelled rows of ``docs`` that are not held out.

    Takes up to SAMPLE_TEXTS texts of either kind, chosen by a hash of their
    id; only these reach the driver.
    """
    known = labels.where(~held_out()).select(F.col("doc_id").alias("labelled_id"), "toxic").dropDuplicates()

    def texts(toxic: int) -> list[str]:
        chosen = known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(SAMPLE_TEXTS)
        found = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
        return [row.text or "" for row in sorted(found.select("doc_id", "text").collect(), key=lambda r: (r.doc_id, r.text or ""))]

    return CompressionClassifier(texts(1), texts(0))


def toxicity(docs: DataFrame, classifier: CompressionClassifier, text: str = "text") -> Column:
    """The score of a text column of ``docs``, from 0 to 1; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(text.as_py() for text in texts), pa.float64())

    return score(text)


def clean_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score below THRESHOLD, unchanged."""
    return docs.where(toxicity(docs, learn(docs, labels)) < THRESHOLD)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every document; ``held_out`` marks the rows whose labels the classifier has not seen."""
    docs = tables.read(spark, tables_dir, "documents")
    score = toxicity(docs, learn(docs, tables.read(spark, tables_dir, "labels")))
    scored = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
