"""Hashtag tokens.

A tag is any piece of the text, split at the plain space character U+0020,
that starts with ``#``.  Tags are kept exactly as written: there is no case
folding, trimming or normalisation, so ``#a``, ``#A`` and ``#a!`` are three
tags.  A bare ``#`` is a tag; ``x#a`` and the full-width ``＃a`` are not.
Tabs, newlines and other white space do not split.  Null text has no tags.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = " "
TAG_MARK = "#"


def tag_array(text: Column | str) -> Column:
    """The tags of ``text`` in text order, repeats kept; an empty array for none."""
    text = F.col(text) if isinstance(text, str) else text
    pieces = F.split(text, SEPARATOR)
    tags = F.filter(pieces, lambda piece: piece.startswith(TAG_MARK))
    return F.coalesce(tags, F.array().cast("array<string>"))


def tag_count(tags: Column | str) -> Column:
    """Number of tag occurrences in a tag array, repeats included."""
    tags = F.col(tags) if isinstance(tags, str) else tags
    return F.size(tags)
