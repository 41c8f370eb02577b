import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from tagpulse.llm import packing, pieces, tokenfile
from tagpulse.llm.wordcache import WordEncoder, tokenizer_path
from tests.llm.rows import ODD_TEXTS, documents, sentences

BYTES, WORDS = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("word_bpe_49k.json")


def library_ids(path, texts, specials_as_text=False):
    model = Tokenizer.from_file(path)
    model.encode_special_tokens = specials_as_text
    return [found.ids for found in model.encode_batch([text or "" for text in texts], add_special_tokens=False)]


@pytest.mark.parametrize("specials_as_text", [False, True])
@pytest.mark.parametrize("path, drops_spaces", [(BYTES, False), (WORDS, True)])
def test_word_by_word_encoding_equals_the_library(path, drops_spaces, specials_as_text):
    rng = random.Random(1)
    parts = [" ", "  ", "\n", "\t", "a", "b", "'s", "É", "!", "1", "\x1c", "▁", "̈", "中", "<|endoftext|>"]
    texts = ODD_TEXTS + ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(3000)]
    encoder = WordEncoder.from_file(path, drops_spaces, specials_as_text)
    encoder.remembered = 50
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == library_ids(path, texts, specials_as_text)


@pytest.mark.parametrize("bits", [1, 7, 8, 15, 16, 17, 31, 32])
def test_packed_ids_unpack_from_any_place(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001, dtype=np.uint64).astype("<u4")
    payload = tokenfile.pack(ids, bits)
    assert len(payload) == -(-1001 * bits // 8)
    for start, stop in ((0, 1001), (3, 4), (500, 777), (1000, 1001), (5, 5)):
        assert tokenfile.unpack(payload, bits, start, stop).tolist() == ids[start:stop].tolist()


def test_token_file_holds_every_document_in_order(spark, tmp_path, monkeypatch):
    texts = ODD_TEXTS + sentences(30)
    table = documents(spark, texts).repartition(5)
    encoder = WordEncoder.from_file(BYTES, drops_spaces=False)
    tokenfile.write_token_file(table, encoder, end_id=0, vocabulary=50_257 * 2, path=f"{tmp_path}/tokens")
    found = sorted(tokenfile.read_token_file(spark, f"{tmp_path}/tokens").collect())
    start = 0
    for row, ids in zip(found, library_ids(BYTES, texts), strict=True):
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, [*ids, 0])
        start += row.n_tokens
    first = tokenfile.read_range(spark, f"{tmp_path}/tokens", 0, 0, 1, 4)
    assert len(first) == 3
    tokenfile.write_token_file(table.limit(0), encoder, end_id=0, vocabulary=9, path=f"{tmp_path}/none")
    assert tokenfile.read_token_file(spark, f"{tmp_path}/none").count() == 0


def test_sequences_hold_every_position_once_with_little_room_left():
    rng = random.Random(2)
    for n in (0, 1, 2, 50, 400):
        sizes = [rng.randint(1, 99) for _ in range(n)]
        sequences = packing.fill(sizes, 100)
        assert len(sequences) == -(-sum(sizes) // 100)
        assert all(sum(stop - start for _, start, stop in s) <= 100 for s in sequences)
        held = sorted((piece, at) for s in sequences for piece, start, stop in s for at in range(start, stop))
        assert held == [(piece, at) for piece, size in enumerate(sizes) for at in range(size)]


def test_differencing_gives_near_equal_sums():
    sizes = [random.Random(4).randint(1, 50) for _ in range(300)]
    sums = np.bincount(packing.spread_evenly(sizes, 10), sizes)
    assert sums.sum() == sum(sizes) and sums.max() - sums.min() <= 2


def test_packed_documents_read_back(spark):
    texts = ODD_TEXTS + sentences(10) + [" ".join(sentences(40, seed=7))]
    rows = packing.pack_documents(documents(spark, texts), WordEncoder.from_file(WORDS, True), end_id=1, capacity=128).collect()
    for doc_id, ids in enumerate(library_ids(WORDS, texts)):
        own = sorted((r.start, r.length, r.ids) for r in rows if r.doc_id == doc_id)
        assert np.frombuffer(b"".join(r[2] for r in own), "<u4").tolist() == [*ids, 1]
    for sequence in {r.sequence_id for r in rows}:
        offset = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == offset
            offset += r.length
        assert offset <= 128


def test_merge_dropout_varies_pieces_but_not_the_text(spark):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer_path("piece_bpe_32k.model")
    texts = [text or "" for text in ODD_TEXTS] + sentences(5)
    plain = pieces.PieceModel.from_file(path, dropout=0.0, seed=1)
    library = SentencePieceProcessor(model_file=path)
    assert all(plain.encode(text).tolist() == library.encode(text) for text in texts if "▁" not in text)
    one, other = (pieces.PieceModel.from_file(path, dropout=0.3, seed=seed) for seed in (1, 2))
    assert all(model.decode(model.encode(text)) == text for model in (plain, one, other) for text in texts)
    assert one.encode(texts[-1]).tolist() == one.encode(texts[-1]).tolist() != other.encode(texts[-1]).tolist()
    table = documents(spark, ODD_TEXTS)
    encoded = table.select("doc_id", pieces.encode_pieces(table, one).alias("ids"))
    decoded = {r.doc_id: r.text for r in encoded.select("doc_id", pieces.decode_pieces(encoded, one).alias("text")).collect()}
    assert decoded == {i: text or "" for i, text in enumerate(ODD_TEXTS)}


def test_merge_dropout_cuts_a_word_in_many_ways():
    model = pieces.PieceModel.from_file(tokenizer_path("piece_bpe_32k.model"), dropout=0.1, seed=1)
    text = " ".join(["international"] * 300)

    def ways(ids):
        words = "".join(f" {i}" if model.decode(np.array([i, i])).count(" ") else f",{i}" for i in ids.tolist()).split()
        assert len(words) == 300
        return set(words)

    found = [model.encode(text, key) for key in (0, 1, -5)]
    assert all(len(ways(ids)) > 5 for ids in found)
    assert len({ids.tobytes() for ids in found}) == 3
    assert [model.encode(text, key).tobytes() for key in (0, 1, -5)] == [ids.tobytes() for ids in found]


def test_pieces_of_any_text_decode_to_it():
    rng = random.Random(3)
    characters = [" ", " ", "  ", "a", "the", "▁", "\n", "\0", "é", "́", "\ufeff", "\ufffd", "\U0010fffd", "中", "<s>", "<0x41>", "\u3000", "ﬁ"]
    model = pieces.PieceModel.from_file(tokenizer_path("piece_bpe_32k.model"), dropout=0.2, seed=1)
    for size in [*range(40), *[400] * 200]:
        text = "".join(rng.choices(characters, k=size))
        assert model.decode(model.encode(text)) == text


def test_merging_many_words_at_once_equals_merging_each_alone(monkeypatch):
    monkeypatch.setattr(pieces, "GROUP_CHARS", 500)
    model = pieces.PieceModel.from_file(tokenizer_path("piece_bpe_32k.model"), dropout=0.2, seed=1)
    texts = [*ODD_TEXTS, *sentences(30), "international" * 9 + " 中  é " * 200, "  a  ", " "]
    together = [ids.tolist() for ids in model.encode_all(texts, range(len(texts)))]
    for key, (text, ids) in enumerate(zip(texts, together, strict=True)):
        words = re.findall(" +[^ ]*", f" {text}") if text else []
        places = model._places(np.full(len(words), key, np.uint64), np.arange(len(words)))
        assert ids == [i for at, word in enumerate(words) for i in model._cut(word, places[at : at + 1])]
