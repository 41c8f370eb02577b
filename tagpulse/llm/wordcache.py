"""Encoding whole texts with a tokenizer file, one distinct word at a time.

Byte-pair merges never cross the start of a word, so a text's ids are its
words' ids in a row.  Each Python worker encodes a word once and keeps the
ids: natural text repeats its words, and looking one up costs a fraction of
merging it again.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

#: Texts are split into words in groups of about so many characters, which bounds the words in memory.
GROUP_CHARS = 500_000

#: Words that a worker remembers: the first it meets, which include the common ones (about 50 MB).
REMEMBERED_WORDS = 250_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as the tokenizers library does.

    ``definition`` is the text of a tokenizer file.  ``drops_spaces`` says
    that the tokenizer ignores white space; otherwise a single space belongs
    to the word after it.  A special token written in a text, such as
    ``<|endoftext|>``, gets its own id; with ``specials_as_text`` it is read
    as plain text instead, so that no text can pass for the end of a document.
    Broadcast an instance: a worker then keeps its words from task to task.
    """

    def __init__(
        self, definition: str, drops_spaces: bool, specials_as_text: bool = False, remembered: int = REMEMBERED_WORDS
    ):
        self.definition, self.drops_spaces, self.remembered = definition, drops_spaces, remembered
        self.specials_as_text = specials_as_text
        self._model = self._first = self._later = None

    @classmethod
    def from_file(cls, path: str, drops_spaces: bool, specials_as_text: bool = False) -> WordEncoder:
        with open(path, encoding="utf-8") as file:
            return cls(file.read(), drops_spaces, specials_as_text)

    def __getstate__(self):
        return self.__dict__ | {"_model": None, "_first": None, "_later": None}

    def _split(self, text: str) -> list[str]:
        """Pieces of ``text`` that stood between spaces and can be encoded apart.

        A run of white space is one token but for its last space, so a text
        with such runs is cut only where a space follows a visible character.
        """
        if not self.drops_spaces and re.search(r" (?:\s|\Z)", text):
            first, *rest = re.split(r"(?<=\S) ", text)
            return [first, *rest]
        return text.split(" ")

    def _learn(self, words: set[str], known: dict[str, bytes], prefix: str) -> list[str]:
        """Adds the ids of ``words`` to ``known`` and returns those that were new."""
        new = [w for w in words if w not in known]
        encoded = self._model.encode_batch_fast([prefix + w for w in new], add_special_tokens=False)
        for word, found in zip(new, encoded):
            known[word] = array("I", found.ids).tobytes()
        return new

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text in turn; a null text counts as empty."""
        group, chars = [], 0
        for text in texts:
            group.append(text or "")
            chars += len(group[-1])
            if chars >= GROUP_CHARS:
                yield from self._encode_group(group)
                group, chars = [], 0
        if group:
            yield from self._encode_group(group)

    def _encode_group(self, texts: list[str]) -> list[bytes]:
        if self._model is None:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer

            self._model = Tokenizer.from_str(self.definition)
            self._model.encode_special_tokens = self.specials_as_text
            added = self._model.get_added_tokens_decoder().values()
            self._specials = [] if self.specials_as_text else [token.content for token in added]
            self._first, self._later = {}, {}
        # A special token ends the word it stands in, so the library takes texts that have one as they are.
        special = {i: text for i, text in enumerate(texts) if any(token in text for token in self._specials)}
        split = [self._split("" if i in special else text) for i, text in enumerate(texts)]
        begun = self._learn({text[0] for text in split}, self._first, "")
        new = self._learn(set(chain.from_iterable(split)), self._later, "" if self.drops_spaces else " ")
        get = self._later.__getitem__
        found = [self._first[text[0]] + b"".join(map(get, text[1:])) for text in split]
        for i, text in special.items():
            found[i] = array("I", self._model.encode(text, add_special_tokens=False).ids).tobytes()
        for known, added in ((self._first, begun), (self._later, new)):
            if len(known) > self.remembered:
                for word in added:
                    del known[word]
        return found
