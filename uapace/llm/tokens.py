"""Token ids of many texts, at the price of looking up their words.

Tokenizers that never join characters across blanks and line ends give each stretch between
them the same ids wherever it stands. A worker therefore encodes each different stretch once and
remembers it, within a fixed amount of memory.
"""

from __future__ import annotations

import re
from sys import getsizeof

import numpy as np
from tokenizers import Tokenizer

REMEMBERED = 64 << 20  # bytes that a worker keeps of stretches, and as many of words
LONG = 100  # characters from which on a stretch is not worth keeping
# A word with the marks after it. An apostrophe can begin a suffix that is a token of its own.
MARKED = re.compile(r"([^\W\d_]+)([!-&(-/:-@\[-`{-~]+)\Z")


class Memo(dict):
    """Remembers what ``make`` returns for short keys, and starts anew when it is full."""

    def __init__(self, make) -> None:
        super().__init__()
        self.make, self.size = make, 0

    def __missing__(self, key):
        value = self.make(key)
        if len(key) < LONG:
            self.size += getsizeof(key) + getsizeof(value) + 100  # for its place in the table
            if self.size > REMEMBERED:
                self.clear()
                self.size = 0
            self[key] = value
        return value


class TextEncoder:
    """Ids of texts under a tokenizer given as JSON.

    For byte-level tokenizers that drop white space and split words from marks.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.words, self.stretches = Memo(self._word), Memo(self._stretch)

    def _word(self, word: str) -> bytes:
        if word.isascii() and word.isalpha() and word.islower():
            # Neither normalising nor splitting changes such a word, so the merges alone decide.
            ids = [x.id for x in self.tokenizer.model.tokenize(word)]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def _stretch(self, stretch: str) -> bytes:
        parts = MARKED.match(stretch)
        if parts and not parts[1].lower()[-1].isalnum():  # "İ" becomes "i" and a mark, which joins those after it
            parts = None
        return self.words[parts[1]] + self.words[parts[2]] if parts else self.words[stretch]

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit numbers."""
        return b"".join(map(self.stretches.__getitem__, text.replace("\n", " ").split(" ")))
