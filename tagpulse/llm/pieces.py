"""SentencePiece encoding with seeded merge-dropout, and decoding.

A byte-pair model merges the best-scored pair of neighbouring pieces until
none is left.  Here each candidate merge that comes up is skipped with some
probability, so that a model sees a word in varied pieces, also within one
text.  A hash of the seed, the row's id, the word's place in the text and the
number of the merge decides on each skip: another seed gives another
segmentation, and the same seed the same one, also when a task is repeated.
Every segmentation decodes to the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm import tables
from tagpulse.llm.wordcache import tokenizer_path

#: How the model writes a space.
SPACE = "▁"

#: A word is a run of spaces and what follows up to the next space.
WORD_START = re.compile("(?<! ) ")

#: Merges of a long word whose skips are drawn at once.
DRAWN_MERGES = 32

#: Words with more characters are merged one by one, since their merges outnumber those of other words.
LONG_WORD = 64

#: Texts are encoded in groups of about so many characters, and longer ones in parts, which bounds the memory.
GROUP_CHARS = 1 << 18

#: Comes after the rank of every merge: there is nothing to merge here.
NO_MERGE = 1 << 62


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each number (the finisher of SplitMix64)."""
    numbers = (numbers ^ (numbers >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ (numbers >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return numbers ^ (numbers >> np.uint64(31))


def _parts(text: str | None) -> Iterator[tuple[str, int]]:
    """A text in parts of about GROUP_CHARS characters, cut where a word starts, and the number of words before each."""
    if not text:
        return
    # The model puts a space before the text.
    text, start, words = f" {text}", 0, 0
    while len(text) - start > GROUP_CHARS and (found := WORD_START.search(text, start + GROUP_CHARS)):
        yield text[start : found.start()], words
        words += sum(1 for _ in WORD_START.finditer(text, start, found.start()))
        start = found.start()
    yield text[start:], words


class PairTable:
    """Finds what pairs of symbols merge into, many at once, in a hash table with open addressing."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray, none: int):
        self.none, bits = none, max(4, (4 * len(merged)).bit_length())
        self._shift, self._last = np.uint64(64 - bits), (1 << bits) - 1
        self._keys, self._merged = np.full(1 << bits, -1), np.full(1 << bits, none)
        keys = left << 32 | right
        at = self._home(keys)
        while len(keys):
            free = self._keys[at] < 0
            self._keys[at[free]] = keys[free]
            held = self._keys[at] == keys
            self._merged[at[held]] = merged[held]
            keys, merged, at = keys[~held], merged[~held], at[~held] + 1 & self._last

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self._shift).view(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The symbol that each pair merges into, or ``none``."""
        keys = left << 32 | right
        at = self._home(keys)
        held = self._keys[at]
        found = np.where(held == keys, self._merged[at], self.none)
        others = np.flatnonzero((held != keys) & (held >= 0))
        while len(others):
            at[others] = at[others] + 1 & self._last
            held = self._keys[at[others]]
            same = held == keys[others]
            found[others[same]] = self._merged[at[others[same]]]
            others = others[~same & (held >= 0)]
        return found


class PieceModel:
    """Encodes and decodes with a byte-pair SentencePiece model that has a piece for every byte.

    Many words are merged at once, each by its own best merge in every step.
    Broadcast an instance: a worker then loads the model once.
    """

    def __init__(self, model: bytes, dropout: float, seed: int):
        self.model, self.dropout, self.seed = model, dropout, seed
        self._pieces = None
        self._load()

    @classmethod
    def from_file(cls, path: str, dropout: float, seed: int) -> PieceModel:
        with open(path, "rb") as file:
            return cls(file.read(), dropout, seed)

    def __getstate__(self):
        return {"model": self.model, "dropout": self.dropout, "seed": self.seed, "_pieces": None}

    def _load(self) -> None:
        from sentencepiece import SentencePieceProcessor

        read = SentencePieceProcessor(model_proto=self.model)
        ids = range(read.get_piece_size())
        plain = [i for i in ids if not (read.is_control(i) or read.is_unknown(i) or read.is_byte(i) or read.is_unused(i))]
        if any(SPACE in read.id_to_piece(i).lstrip(SPACE) for i in plain):
            raise ValueError("pieces of this model run over the end of a word")
        self._pieces = {read.id_to_piece(i).replace(SPACE, " "): i for i in plain}
        self._costs = {piece: -read.get_score(i) for piece, i in self._pieces.items()}
        self._bytes = {int(read.id_to_piece(i)[3:-1], 16): i for i in ids if read.is_byte(i)}
        written = [b""] * len(ids)
        for piece, i in self._pieces.items():
            written[i] = piece.encode()
        for byte, i in self._bytes.items():
            written[i] = bytes([byte])
        self._written = pa.array(written, pa.binary())
        self._load_symbols()

    def _load_symbols(self) -> None:
        """Numbers the characters of all pieces and the pieces, for merging many words at once."""
        names = list(dict.fromkeys([*"".join(self._pieces), *self._pieces]))
        number = {name: i for i, name in enumerate(names)}
        # The last number stands for all other characters.
        other = len(names)
        self._symbols = np.full(0x110000, other)
        for name in filter(lambda name: len(name) == 1, names):
            self._symbols[ord(name)] = number[name]
        self._symbol_ids = np.array([*(self._pieces.get(name, -1) for name in names), -1], np.int32)
        ranks = np.unique([self._costs.get(name, np.inf) for name in names], return_inverse=True)[1]
        self._ranks = np.array([*(ranks.astype(np.int64) << 32), NO_MERGE])
        pairs = [
            (number[piece[:i]], number[piece[i:]], number[piece])
            for piece in self._pieces for i in range(1, len(piece)) if piece[:i] in number and piece[i:] in number
        ]
        self._pairs = PairTable(*np.array(pairs, np.int64).reshape(-1, 3).T, other)
        self._byte_ids = np.array([self._bytes.get(byte, -1) for byte in range(256)], np.int32)

    def _places(self, keys: np.ndarray, words: np.ndarray) -> np.ndarray:
        """A hash for each word by the key of its text and its place there."""
        seed = _mixed(np.array([self.seed % 2**64], np.uint64)) * np.uint64(3)
        return _mixed(_mixed(keys) + seed + words.astype(np.uint64))

    def _skipped(self, places: np.ndarray, merges: np.ndarray) -> np.ndarray:
        """Whether each word's merge of that number, from 1, is skipped."""
        hashes = _mixed(places + merges.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        return hashes >> np.uint64(32) < np.uint64(self.dropout * 2**32)

    def _cut(self, word: str, place: np.ndarray) -> list[int]:
        """The ids of one word, from an agenda of its merges."""
        held, end = list(word), len(word)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        costs = self._costs
        agenda = [(costs[pair], i, pair) for i in range(end - 1) if (pair := word[i : i + 2]) in costs]
        heapify(agenda)
        merges = 0
        while agenda:
            _, left, piece = heappop(agenda)
            right = after[left]
            if not held[left] or right == end or held[left] + held[right] != piece:
                continue  # One of the two has been merged with another piece.
            if not merges % DRAWN_MERGES:
                skips = self._skipped(place, np.arange(merges + 1, merges + DRAWN_MERGES + 1)).tolist()
            merges += 1
            if skips[(merges - 1) % DRAWN_MERGES]:
                continue
            held[left], held[right] = piece, ""
            after[left] = following = after[right]
            if following < end:
                before[following] = left
                pair = piece + held[following]
                if pair in costs:
                    heappush(agenda, (costs[pair], left, pair))
            if (previous := before[left]) >= 0:
                pair = held[previous] + piece
                if pair in costs:
                    heappush(agenda, (costs[pair], previous, pair))
        ids = []
        for piece in filter(None, held):
            if piece in self._pieces:
                ids.append(self._pieces[piece])
            else:
                ids.extend(self._bytes[byte] for byte in piece.encode())
        return ids

    def _merge(self, symbols: np.ndarray, starts: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The symbols after all merges; -1 where one has been merged into the symbol before.

        Every word takes its own best merge in each step.  No piece has a
        space after another character, so none reaches into the next word.
        The last symbol must be one that merges with nothing.
        """
        result, held = symbols.copy(), np.arange(len(symbols))
        makes = np.append(self._pairs.find(symbols[:-1], symbols[1:]), self._pairs.none)
        # The rank of the merge of each symbol with the next, and its place, so that the first of equal ones comes first.
        best = self._ranks[makes] | held
        # The first has the last, which never merges, before it.
        after, before = held + 1, np.roll(held, 1)
        merges = 0
        while len(starts):
            first = np.minimum.reduceat(best, starts)
            going = first < NO_MERGE
            if 4 * np.count_nonzero(going) < 3 * len(going):
                # Only words with merges left are kept, without the symbols that are gone.
                result[held] = symbols
                keep = np.repeat(going, np.diff(starts, append=len(symbols))) & (symbols >= 0)
                keep[-1] = True
                counts = np.add.reduceat(keep, starts, dtype=np.int64)[going]
                starts, places = np.cumsum(counts) - counts, places[going]
                symbols, held, makes = symbols[keep], held[keep], makes[keep]
                order = np.arange(len(symbols))
                best = best[keep] >> 32 << 32 | order
                after, before = order + 1, np.roll(order, 1)
                continue
            merges += 1
            left = first[going] & 0xFFFFFFFF
            skipped = self._skipped(places[going], np.array([merges]))
            best[left[skipped]] = NO_MERGE
            left = left[~skipped]
            right = after[left]
            following, previous = after[right], before[left]
            symbols[left], symbols[right], best[right] = makes[left], -1, NO_MERGE
            after[left], before[following] = following, left
            changed = np.concatenate([left, previous])
            makes[changed] = found = self._pairs.find(symbols[changed], symbols[np.concatenate([following, left])])
            best[changed] = self._ranks[found] | changed
        result[held] = symbols
        return result

    def _encode_parts(self, parts: list[tuple[str, int, int]]) -> list[np.ndarray]:
        """The ids of parts of texts, each with the text's key and the number of words before it."""
        joined = "\0".join([*(text for text, _, _ in parts), ""])
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(text) + 1 for text, _, _ in parts])
        begins = np.append(0, ends[:-1])
        symbols = self._symbols[points]
        symbols[ends - 1] = self._pairs.none
        space = points == 32
        opens = space.copy()
        opens[1:] &= ~space[:-1]
        opens[begins] = True
        starts = np.flatnonzero(opens)
        firsts = np.searchsorted(starts, begins)
        words = np.diff(firsts, append=len(starts))
        numbers = np.arange(len(starts)) + np.repeat([before for _, _, before in parts] - firsts, words)
        keys = np.array([key % 2**64 for _, key, _ in parts], np.uint64)
        places = self._places(np.repeat(keys, words), numbers)

        lengths = np.diff(starts, append=len(points))
        long = np.flatnonzero(lengths > LONG_WORD)
        cut = []
        for word in long:
            start, stop = starts[word], starts[word] + lengths[word]
            stop -= stop in ends
            cut.append(self._cut(joined[start:stop], places[word : word + 1]))
            symbols[start : start + lengths[word]] = self._pairs.none
        symbols = self._merge(symbols, starts, places)

        ids = self._symbol_ids[symbols]
        # A character without a piece is written as its bytes.
        size = 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)
        counts = np.where(symbols < 0, 0, np.where(ids < 0, size, 1))
        counts[ends - 1] = 0
        for word, own in zip(long, cut):
            start = starts[word]
            counts[start : start + lengths[word]] = 0
            counts[start], ids[start] = len(own), -2
        written = points[(ids == -1) & (counts > 0)].tobytes().decode("utf-32-le").encode()
        found = np.repeat(ids, counts)
        found[found == -1] = self._byte_ids[np.frombuffer(written, np.uint8)]
        found[found == -2] = np.fromiter(chain.from_iterable(cut), np.int32)
        return np.split(found, np.cumsum(np.add.reduceat(counts, begins))[:-1])

    def encode_all(self, texts: Iterable[str | None], keys: Iterable[int]) -> list[np.ndarray]:
        """The ids of each whole text; none for an empty or null one.  Texts with different keys get skips of their own."""
        if self._pieces is None:
            self._load()
        found: list[list[np.ndarray]] = []
        group, owners, chars = [], [], 0

        def finish() -> None:
            for owner, ids in zip(owners, self._encode_parts(group) if group else []):
                found[owner].append(ids)
            group.clear()
            owners.clear()

        for text, key in zip(texts, keys):
            found.append([])
            for part, before in _parts(text):
                group.append((part, key, before))
                owners.append(len(found) - 1)
                chars += len(part)
                if chars >= GROUP_CHARS:
                    finish()
                    chars = 0
        finish()
        return [ids[0] if len(ids) == 1 else np.concatenate([np.empty(0, np.int32), *ids]) for ids in found]

    def encode(self, text: str, key: int = 0) -> np.ndarray:
        """The ids of one whole text."""
        return self.encode_all([text], [key])[0]

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` were made of."""
        if self._pieces is None:
            self._load()
        if not len(ids):
            return ""
        # Taken one after the other, the pieces' bytes are the text, with a space before it.
        taken = self._written.take(pa.array(ids))
        ends = np.frombuffer(taken.buffers()[1], np.int32, len(ids) + 1)
        return str(memoryview(taken.buffers()[2])[1 : ends[-1]], "utf-8")


def encode_pieces(docs: DataFrame, model: PieceModel, doc_id: str = "doc_id", text: str = "text") -> Column:
    """The ids of each row's whole text as an array; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<int>")
    def encode(keys: pa.Array, texts: pa.Array) -> pa.Array:
        found = shared.value.encode_all((text.as_py() for text in texts), keys.to_pylist())
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *found])))

    return encode(F.xxhash64(doc_id), text)


def decode_pieces(docs: DataFrame, model: PieceModel, ids: str = "ids") -> Column:
    """The text of each row's array of ids."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        return pa.array([shared.value.decode(row.values.to_numpy()) for row in rows], pa.string())

    return decode(ids)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodes every document with a tenth of all merges skipped, and decodes it again.

    ``text_sha256`` is of the decoded text.
    """
    model = PieceModel.from_file(tokenizer_path("piece_bpe_32k.model"), dropout=0.1, seed=1)
    docs = tables.read(spark, tables_dir, "documents")
    encoded = docs.select("doc_id", encode_pieces(docs, model).alias("ids"))
    text = decode_pieces(docs, model)
    return encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_pieces"), "ids", F.sha2(text, 256).alias("text_sha256"))
