"""The main text of web pages, found by a minimum cut.

A page is cut into blocks of text.  Simple clues (the elements around a
block, their class names, its links and its length) say what it would cost
to take a block for content or for boilerplate.  Neighbouring blocks, and
blocks in the same element, are tied: labelling them differently costs too.
The cheapest labelling of all blocks together is a minimum cut between a
source (content) and a sink (boilerplate), found by maximum flow.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from dataclasses import dataclass, field
from html import unescape
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tagpulse.llm import tables

#: Elements without text of the page that browsers read as raw text, up to their end tag or the end of the page.
RAW = set("script style noscript iframe textarea title noembed noframes xmp".split())

#: Elements with markup inside that is no text of the page either.  They hide it only if they have an end tag.
HIDDEN = set("template object svg math canvas select video audio".split())

#: Elements that are empty if their tag ends in a slash, as are those inside them.
FOREIGN = {"svg", "math"}

#: Elements that do not end a block of text.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)

#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())

#: Elements that end an open one of their kind.
ITEMS = set("li tr td th dt dd".split())

#: Elements that hold the article, and those that hold what surrounds it.
CONTENT = {"article", "main"}
BOILERPLATE = {"nav", "header", "footer", "aside", "menu", "dialog", "button", "address"}

#: Elements deeper than this are read as if they stood beside each other, as browsers do.
DEEPEST = 512

#: Words in class, id and role attributes of elements that surround or interrupt an article.
BOILERPLATE_WORDS = set(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright discussion disqus footer gdpr header login masthead menu modal nav navbar "
    "navigation newsletter notice notification outbrain pager pagination popup promo promotion recommended related "
    "replies respond search share sharing sidebar signup social sponsor sponsored subscribe taboola toolbar widget".split()
)

#: Of these, words that also describe a page's frame ("with-sidebar"): they count only where little text is inside.
FRAME_WORDS = set("banner footer header menu nav navbar navigation search sidebar toolbar widget".split())
FRAME_SHARE = 0.6

CONTENT_WORDS = set("article body content entry main post story text".split())

#: An attribute, read as browsers do: a quote counts only right after the equals sign.
_ATTRIBUTE = r"""[^\s/>=<][^\s/>=<]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
#: What a "<" begins without being closed, or with another "<" between attributes, is text and no tag.
_TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/><]*+)((?:[\s/=]++|{_ATTRIBUTE})*+)>|<(?:[!?]|/(?![a-zA-Z]))[^>]*+(?:>|\Z)", re.S)
_NAMED = re.compile(r"""([^\s/>=<][^\s/>=<]*+)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+)))?+""")
_RAW_ENDS = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I) for tag in RAW}


def _attributes(markup: str) -> dict[str, str]:
    """Attributes by name in small letters; the first of a name counts."""
    found: dict[str, str] = {}
    for name, *values in _NAMED.findall(markup):
        found.setdefault(name.lower(), "".join(values).lower())
    return found


def _unseen(attributes: dict[str, str]) -> bool:
    return (
        attributes.get("hidden", "until-found") != "until-found" or attributes.get("aria-hidden") == "true"
        or re.search(r"display\s*:\s*none", attributes.get("style", "")) is not None
    )


@dataclass
class Element:
    """An open element: whether it is of an article (1), around it (-1) or neither, if it may be a frame, and if it is in an article."""

    tag: str
    number: int
    kind: int = 0
    frame: bool = False
    in_article: bool = False


@dataclass
class Block:
    """Text without markup, and the clues about it."""

    text: str
    parent: int
    linked: int
    inside: bool
    outside: bool
    heading: bool
    frames: tuple[int, ...]


@dataclass
class _Reader:
    blocks: list[Block] = field(default_factory=list)
    open: list[Element] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def end_block(self) -> None:
        text = " ".join(unescape("".join(self.parts)).split())
        if text:
            around = [e for e in self.open if e.tag not in INLINE]
            self.blocks.append(Block(
                text, around[-1].number if around else 0, self.linked,
                any(e.kind > 0 for e in around), any(e.kind < 0 and not e.frame for e in around),
                any(re.fullmatch("h[1-6]", e.tag) for e in around[-2:]),
                tuple(e.number for e in around if e.frame),
            ))
        self.parts, self.linked = [], 0

    def close(self, tag: str) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return
            if tag in INLINE and self.open[i].tag not in INLINE:
                return

    def start(self, tag: str, attributes: str, number: int) -> None:
        if tag not in INLINE:
            # A new paragraph ends an open one; a new item ends an open one of its own list.
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i].tag == "p" or self.open[i].tag == tag and tag in ITEMS:
                    del self.open[i:]
                    break
                if self.open[i].tag not in INLINE:
                    break
        if tag in VOID or len(self.open) >= DEEPEST:
            return
        element = Element(tag, number, in_article=bool(self.open) and (self.open[-1].in_article or self.open[-1].kind > 0))
        found = _attributes(attributes) if attributes else {}
        names = {word for name in ("class", "id", "role") for word in re.split(r"[^a-z]+", found.get(name, ""))}
        if tag in BOILERPLATE and not (tag == "header" and element.in_article) or _unseen(found):
            element.kind = -1
        elif tag in ("html", "body"):
            element.kind = 0
        elif tag == "form":
            # Some sites put the whole page into a form.
            element.kind, element.frame = -1, True
        elif names & BOILERPLATE_WORDS:
            element.kind, element.frame = -1, names & BOILERPLATE_WORDS <= FRAME_WORDS
        elif tag in CONTENT or names & CONTENT_WORDS:
            element.kind = 1
        self.open.append(element)


def _markup(html: str) -> tuple[list[tuple[int, int, str, str, str]], dict[int, int]]:
    """All markup of a page as (start, end, slash of an end tag, name, attributes), and which of it hides what follows.

    Raw text belongs to its start tag, which has no name then.  The numbers,
    from 1, of start tags of hidden elements lead to those of their end tags.
    """
    found, ends, at, foreign = [], {}, 0, 0
    unclosed: dict[str, list[int]] = {tag: [] for tag in HIDDEN}
    while token := _TOKEN.search(html, at):
        at, slash, tag, attributes = token.end(), token[1], (token[2] or "").lower(), token[3]
        if tag in HIDDEN:
            if slash:
                if unclosed[tag]:
                    ends[unclosed[tag].pop()] = len(found) + 1
                    foreign -= tag in FOREIGN
            elif not (tag in FOREIGN and attributes.endswith("/")):
                unclosed[tag].append(len(found) + 1)
                foreign += tag in FOREIGN
        elif tag in RAW and not slash and not (foreign and attributes.endswith("/")):
            end = _RAW_ENDS[tag].search(html, at)
            at, tag = end.end() if end else len(html), ""
        found.append((token.start(), at, slash, tag, attributes))
    return found, ends


def read_blocks(html: str) -> list[Block]:
    """The blocks of visible text of a page, in order.  Broken markup is read as far as it can be."""
    reader, at, hidden_to = _Reader(), 0, 0
    markup, ends = _markup(html)
    for number, (start, end, slash, tag, attributes) in enumerate(markup, 1):
        if number <= hidden_to:
            at = end
            continue
        text = html[at:start]
        if text:
            reader.parts.append(text)
            if any(e.tag == "a" for e in reader.open[-4:]):
                reader.linked += len(text)
        at, hidden_to = end, ends.get(number, 0)
        # All that a head may hold is hidden or empty; other text belongs to the body, with or without the head's end tag.
        if not tag or tag in HIDDEN or tag in RAW or tag == "head":
            continue
        if tag in INLINE:
            if tag == "br":
                reader.parts.append("\n")
        else:
            reader.end_block()
        if slash:
            reader.close(tag)
        else:
            reader.start(tag, attributes, number)
    reader.parts.append(html[at:])
    reader.end_block()
    seen, inside = 0, Counter()
    for block in reader.blocks:
        if not block.outside:
            seen += len(block.text)
            inside.update({number: len(block.text) for number in block.frames})
    for block in reader.blocks:
        block.outside |= any(inside[number] <= FRAME_SHARE * seen for number in block.frames)
    return reader.blocks


def costs(block: Block) -> tuple[int, int]:
    """What it costs to take a block for boilerplate, and for content."""
    words = block.text.count(" ") + 1
    links = min(1.0, block.linked / len(block.text))
    content = 8 * (words >= 10) + 8 * (words >= 30) + 6 * block.heading + 30 * block.inside
    boilerplate = 6 * (words < 5) + int(24 * links * (words < 30 or links > 0.7)) + 80 * block.outside
    return content, boilerplate


def minimum_cut(terminals: list[tuple[int, int]], ties: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes are on the source's side of a minimum cut; of several such cuts, the one with the fewest.

    ``terminals`` has each node's capacity from the source and to the sink,
    ``ties`` (node, node, capacity in either direction).  A node that is
    drawn to one side by more than all its ties is settled, and its ties then
    draw its neighbours.  Flow is only needed between the nodes left over.
    """
    drawn = [content - boilerplate for content, boilerplate in terminals]
    links: list[dict[int, int]] = [{} for _ in terminals]
    for a, b, capacity in ties:
        links[a][b] = links[a].get(b, 0) + capacity
        links[b][a] = links[b].get(a, 0) + capacity
    held = [sum(own.values()) for own in links]
    side: list[bool | None] = [None] * len(terminals)
    queue = deque(range(len(terminals)))
    while queue:
        node = queue.popleft()
        if side[node] is None and (drawn[node] > held[node] or -drawn[node] >= held[node]):
            side[node] = drawn[node] > held[node]
            for other, capacity in links[node].items():
                drawn[other] += capacity if side[node] else -capacity
                held[other] -= capacity
                del links[other][node]
                queue.append(other)
    left = [node for node, own in enumerate(side) if own is None]
    for node, reached in zip(left, _reached(drawn, links, left)):
        side[node] = reached
    return [bool(own) for own in side]


def _reached(drawn: list[int], links: list[dict[int, int]], nodes: list[int]) -> list[bool]:
    """Which nodes the source still reaches after all flow, sent along paths of growing length."""
    while True:
        # Steps from the source, for all nodes at once.
        steps = {node: 0 for node in nodes if drawn[node] > 0}
        queue, found = deque(steps), False
        while queue:
            node = queue.popleft()
            found |= drawn[node] < 0
            for other, capacity in links[node].items():
                if capacity and other not in steps:
                    steps[other] = steps[node] + 1
                    queue.append(other)
        if not found:
            return [node in steps for node in nodes]
        untried = {node: iter(list(links[node])) for node in steps}
        for start in [node for node, step in steps.items() if not step]:
            path = [start]
            while path and drawn[start] > 0:
                node = path[-1]
                if drawn[node] < 0:
                    flow = min(drawn[start], -drawn[node], *(links[a][b] for a, b in pairwise(path)))
                    for a, b in pairwise(path):
                        links[a][b] -= flow
                        links[b][a] += flow
                    drawn[start] -= flow
                    drawn[node] += flow
                    # What is full from here on is left behind.
                    full = next((k for k, (a, b) in enumerate(pairwise(path), 1) if not links[a][b]), len(path))
                    del path[full:]
                    continue
                ahead = next((o for o in untried[node] if links[node][o] and steps.get(o) == steps[node] + 1), None)
                if ahead is None:
                    path.pop()
                else:
                    path.append(ahead)


def main_text(html: str | None) -> str:
    """The text of a page's article, its blocks joined by spaces; empty if it has none."""
    blocks = read_blocks(html or "")
    ties, last_in = [], {}
    for i, block in enumerate(blocks):
        if i:
            ties.append((i - 1, i, 3))
        if block.parent in last_in:
            ties.append((last_in[block.parent], i, 6))
        last_in[block.parent] = i
    kept = minimum_cut([costs(block) for block in blocks], ties)
    return " ".join(block.text for block, keep in zip(blocks, kept) if keep)


@F.arrow_udf(StringType())
def _main_text(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(html.as_py()) for html in pages], pa.string())


def extract_main_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text of each row as column ``into``, in place of one of that name; a null page has an empty one."""
    return pages.withColumn(into, _main_text(html))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = extract_main_text(tables.read(spark, tables_dir, "pages"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))
