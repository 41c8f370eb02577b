import hashlib
import random
import time
from collections import Counter
from itertools import combinations, product

import pytest
import xxhash
from pyspark.sql import functions as F

from tagpulse.llm import chat, fingerprints, pages, quality, shards, simhash, toxicity
from tests.llm.rows import ODD_TEXTS, documents, sentences

# A made-up page: sloppy markup, a frame whose class names speak of a header, and all kinds of boilerplate.
PAGE = """<!doctype html><html><head><title>T</title></head><body class="with-sidebar"><div class="page header-fixed">
<header><a href=/>Site</a><nav><a href=a>A</a> <a href=b>B</a></nav></header>
<div class="cookie-notice">We use cookies to make this site better for all who read it every day. <button>OK</button></div>
<div id="content"><h1>A title</h1><script>var t = "</p>";</script><p>First&nbsp;paragraph &mdash; with <b>bold</b>ness and a
<a href=x>link</a> that continues for a while so it is long.<div class="ad">Buy now and save money on everything today</div>
<p>Short one.<ul><li>item one<li>item two</ul><!-- <p>no</p> -->
<section class="comments"><p>I am a reader and I think that this article is really nice and long enough.</p></section></div>
<aside><p>Something else that has a fairly long text to be mistaken for content by its length</p></aside>
<footer>&copy; Somebody</footer></div>"""


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    table = spark.createDataFrame([(1, PAGE, "x"), (2, None, "x"), (3, "<<a <", "x")], "page_id INT, html STRING, url STRING")
    found = {row.page_id: row.text for row in pages.extract_main_text(table).collect()}
    assert found[1] == (
        "A title First paragraph — with boldness and a link that continues for a while so it is long. "
        "Short one. item one item two"
    )
    assert found[2] == ""


@pytest.mark.parametrize("before, after", [
    ("<head><title>T</title><meta charset=utf-8><body>", ""), ("<head><title>T</title>", ""),
    ("<svg class=icon />", ""), ("<svg><title/><path d='M0'/></svg>", ""), ("<svg><svg></svg>no</svg>", ""),
    ("<video-js>", "</video-js>"), ("<object-list>", ""), ("<video src=a>", ""), ("<canvas>", "<canvas>no</canvas>"),
    ("<select><option>no</select>", "<script>no"), ("<noscript><iframe></noscript>", "<template><p>no</p></template>"),
])
def test_hidden_elements_leave_the_article(before, after):
    article = "This article has enough words in its only paragraph to be taken for the main text."
    assert pages.main_text(f"{before}<article><p>{article}</p></article>{after}") == article


ARTICLE = "This article has enough words in its only paragraph to be taken for the main text."


@pytest.mark.parametrize("page", [
    """<article><p class="x"">@</p></article>""", "<article><p title=don't>@</p></article>", "<article><p title='a>b' x=\"<p>\">@",
    """<article class="overflow hidden-xs"><p>@</p></article>""", """<article><p data-hidden-by="x" style=color:red>@</p></article>""",
    "<article><p hidden>no</p><p HIDDEN=hidden>no</p><p aria-hidden=true>no</p><p style='display : none'>no</p><p>@</p></article>",
    "<body><form action=/><nav><a href=a>A</a></nav><article><p>@</p></article></form>", "<article><p>@</p></article><a href=",
])
def test_attributes_are_read_as_browsers_do(page):
    found = pages.main_text(page.replace("@", ARTICLE))
    assert found.removesuffix(" <a href=") == ARTICLE


def test_comparisons_in_a_text_are_no_markup():
    text = f'if a<b and "c" then 1 < 2 & x<y. {ARTICLE}'
    assert pages.main_text(f"<article><p>{text}</p></article>") == text


@pytest.mark.parametrize("part", [
    "<div><p>some words of a short block</p></div>", "<a ", "<a b=\"", "<a b='", "<!", "</ ", "<b>", "<b></i>", "<div>", "<script>", "<a =", "<svg>",
])
def test_time_grows_with_the_length_of_a_page(part):
    # A time that grew with the square of it would take minutes.
    began = time.process_time()
    pages.main_text(part * (200_000 // len(part)))
    assert time.process_time() - began < 15


def test_minimum_cut_is_the_cheapest_labelling():
    rng = random.Random(3)
    for _ in range(300):
        n = rng.randint(1, 7)
        terminals = [(rng.randint(0, 9), rng.randint(0, 9)) for _ in range(n)]
        ties = [(a, b, rng.randint(0, 5)) for a, b in combinations(range(n), 2) if rng.random() < 0.6]

        def cost(labels):
            own = sum(t[1] if label else t[0] for t, label in zip(terminals, labels))
            return own + sum(c for a, b, c in ties if labels[a] != labels[b])

        assert cost(pages.minimum_cut(terminals, ties)) == min(map(cost, product([True, False], repeat=n)))


def test_chats_of_any_layout_read_back_as_they_were(spark):
    nasty = ["<|end|>\n", "<\\|turn|>assistant\n", "\\", "<", "%0A", "", "a<\\\\|", None]  # made up to imitate control strings
    turns = [{"role": role, "text": text} for role in ("user", "assistant", "a|>%\nb", None) for text in nasty]
    table = spark.createDataFrame([(1, turns)], "id INT, turns ARRAY<STRUCT<role: STRING, text: STRING>>")
    pieces = chat.format_turns(chat.canonical_turns(table))
    read = table.select(chat.read_turns(chat.joined(pieces)).alias("turns")).first().turns
    assert [tuple(t) for t in read] == [(t["role"] or "", t["text"] or "") for t in turns]

    mixed = spark.createDataFrame(
        [(1, "Do it", None, "Done", None), (2, "Do it", "with this", "Done", None), (3, None, None, None, [("gpt", "Hi")]), (4, "Do", None, None, None)],
        "id INT, instruction STRING, input STRING, output STRING, conversations ARRAY<STRUCT<`from`: STRING, value: STRING>>",
    )
    found = {r.id: r.turns and [tuple(t) for t in r.turns] for r in mixed.select("id", chat.canonical_turns(mixed).alias("turns")).collect()}
    assert found == {
        1: [("user", "Do it"), ("assistant", "Done")], 2: [("user", "Do it\nwith this"), ("assistant", "Done")],
        3: [("assistant", "Hi")], 4: None,
    }


def test_chat_digests_hash_what_was_said(spark):
    rows = [(1, 1, "assistant", "b <|end|>"), (1, 0, "user", "a"), (2, 0, None, None), (1, 2, "assistant", "c"), (1, 2, "assistant", "c")]
    found = {r.conv_id: r for r in chat.chat_digests(spark.createDataFrame(rows, "conv_id INT, turn INT, role STRING, text STRING")).collect()}
    said = "user\na\nassistant\nb <|end|>\nassistant\nc\nassistant\nc\n"
    assert found[1].n_turns == 4 and found[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert found[1].loss_sha256 == hashlib.sha256(b"b <|end|>cc").hexdigest() and found[1].loss_chars == 11
    assert found[2].turns_sha256 == hashlib.sha256(b"\n\n").hexdigest()


@pytest.mark.parametrize("texts", [[], ["x"], ODD_TEXTS, ["hot"] * 60 + ["b"] * 5 + ["c"] * 5 + [str(i) for i in range(50)]])
def test_shards_are_even_and_keep_small_groups_together(spark, texts):
    table = documents(spark, texts).withColumns({name: F.lit("x") for name in ("hub", "row", "number", "doc", "Slot")})
    dealt = shards.deal_into_shards(table, F.col("text"), 4)
    assert sorted(dealt.columns) == sorted([*table.drop("Slot").columns, "slot"])
    rows = dealt.collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    slots = {shard: sorted(r.slot for r in rows if r.shard == shard) for shard in range(4)}
    assert all(found == list(range(len(found))) for found in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    if "hot" in texts:
        assert sum(len({r.shard for r in rows if r.text == group}) for group in "bc") <= 3


@pytest.mark.parametrize("n_single", [0, 300])
def test_groups_stay_together_where_every_shard_is_full(spark, n_single):
    texts = [str(i // 4) for i in range(4000)] + [f"single {i}" for i in range(n_single)]
    rows = shards.deal_into_shards(documents(spark, texts), F.col("text"), 8).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) <= 1
    places = {}
    for r in rows:
        places.setdefault(r.text, set()).add(r.shard)
    split = sum(len(found) > 1 for found in places.values())
    assert split < 100, split


def test_near_duplicates_match_brute_force(spark):
    texts = ODD_TEXTS + sentences(20)
    texts += [texts[20] + " x", texts[20] + " y", texts[20] + " x y"] + sentences(1, words=4000, seed=5)
    expected = []
    for text in texts:
        words = (text or "").encode().lower().split()
        parts = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(part, 42) for part in parts]
        expected.append(sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)))
    group = list(range(len(texts)))
    for _ in texts:
        for a, b in combinations(range(len(texts)), 2):
            if (expected[a] ^ expected[b]).bit_count() <= 2:
                group[a] = group[b] = min(group[a], group[b])
    table = documents(spark, texts)
    found = {r.doc_id: r for r in simhash.near_duplicates(table).collect()}
    assert [found[i].fingerprint % 2**64 for i in range(len(texts))] == expected
    assert [found[i].component_id for i in range(len(texts))] == group
    kept = simhash.without_near_duplicates(table.unionByName(table))
    assert kept.columns == table.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(group))
    assert simhash.near_duplicates(table.limit(0)).count() == 0


def test_different_texts_with_one_id_are_kept(spark):
    texts = sentences(6)
    rows = [(7, text) for text in [*texts, *texts[:3]]] + [(8, texts[0]), (9, texts[5]), (None, texts[1])]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id BIGINT, text STRING"))
    assert Counter(map(tuple, kept.collect())) == Counter([*((7, text) for text in texts), (None, texts[1])])


def test_quality_measures_match_brute_force():
    for text in [*ODD_TEXTS, "a b c a b c a b\nx y\nx y\n \n# 1|2", "a a a a a", *sentences(3)]:
        words = (text or "").encode().split()
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        found = dict(zip(quality.MEASURES, quality.measure(text)))
        assert (found["n_words"], found["n_repeat_words"]) == (len(words), len(repeated))
        assert found["word_chars"] == sum(len(w.decode()) for w in words)
    assert quality.measure("x\ny\nx\n\n\n")[3] == 1


def test_quality_keeps_ordinary_texts_and_rejects_symbols_and_repeats(spark):
    good, bad = sentences(60, words=80), [text.replace(" ", " ### ") for text in sentences(8, words=80, seed=1)]
    table = documents(spark, good + bad + ["same words here " * 40, None, ""])
    kept = quality.good_documents(table)
    assert kept.columns == table.columns and sorted(r.doc_id for r in kept.collect()) == list(range(60))
    assert quality.good_documents(table.limit(0)).count() == 0


def test_toxicity_is_learnt_from_labels(spark):
    insults = ["nincompoopish", "scallywagging", "ratbaggery"]  # made up to stand for abuse
    texts = sentences(400, words=30)
    labels = [i % 4 == 0 for i in range(400)]
    texts = [f"{insults[i % 3]} {text} {insults[i % 2]}" if toxic else text for i, (text, toxic) in enumerate(zip(texts, labels))]
    table = documents(spark, [*texts, None, ""])
    known = spark.createDataFrame([(i, int(toxic)) for i, toxic in enumerate(labels)], "doc_id BIGINT, toxic INT")
    clean = {r.doc_id for r in toxicity.clean_documents(table, known).collect()}
    held_out = {r.doc_id for r in table.where(toxicity.held_out()).collect()} & set(range(400))
    wrong = sum((i in clean) == labels[i] for i in held_out)
    assert len(held_out) > 50 and wrong <= 0.05 * len(held_out)
    assert toxicity.clean_documents(table, known.limit(0)).count() == 402


def test_fingerprints_estimate_the_overlap_of_shingles(spark):
    base = sentences(1, words=600)[0].split()
    texts = [" ".join(base[:k] + sentences(1, words=600 - k, seed=k)[0].split()) for k in (600, 500, 400, 300, 0)]
    texts += [" ".join(base[:100] * 3), " ".join(base[:100]), *ODD_TEXTS]

    def bag(text):
        words = (text or "").encode().split()
        return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))

    rows = documents(spark, texts).select("doc_id", fingerprints.samples(F.col("text")).alias("a"))
    first = rows.where("doc_id = 0").select(F.col("a").alias("b"))
    found = {r.doc_id: r.near for r in rows.crossJoin(first).select("doc_id", fingerprints.likeness(F.col("a"), F.col("b")).alias("near")).collect()}
    for i, text in enumerate(texts[:7]):
        exact = sum((bag(texts[0]) & bag(text)).values()) / sum((bag(texts[0]) | bag(text)).values())
        assert abs(found[i] - exact) < 0.2
    marks = {r.doc_id: tuple(r.a) for r in rows.collect()}
    assert all((marks[i] == marks[j]) == (bag(texts[i]) == bag(texts[j])) for i, j in combinations(range(7, len(texts)), 2))


def test_fingerprints_weigh_repeated_lines(spark):
    line, *others = (text.split() for text in [sentences(1, words=10)[0], *sentences(2, words=300, seed=8)])
    texts = [" ".join(line * 50 + other) for other in others] + [" ".join(line * n + others[0]) for n in (10, 500)]
    bags = [Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4)) for words in map(str.split, texts)]
    marks = documents(spark, texts).select("doc_id", fingerprints.samples(F.col("text")).alias("a"))
    first = marks.where("doc_id = 0").select(F.col("a").alias("b"))
    for row in marks.crossJoin(first).select("doc_id", fingerprints.likeness(F.col("a"), F.col("b")).alias("near")).collect():
        exact = sum((bags[0] & bags[row.doc_id]).values()) / sum((bags[0] | bags[row.doc_id]).values())
        assert abs(row.near - exact) < 0.15
