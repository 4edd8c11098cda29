"""Splitting text into the words of a tokenizer, and looking up each distinct word once.

A tokenizer's ids of a text are those of its words in a row, where its split pattern says what a
word is. Words repeat, so each task keeps the ids of those that it has met, up to a fixed number.
"""

from __future__ import annotations

import re
import unicodedata
from array import array

import numpy as np
import regex
from tokenizers import Tokenizer

_WHITE = "\t-\r\x20\x85\xa0"
_LATIN = [(c, unicodedata.category(chr(c))[0]) for c in range(256)]
_CLASSES = {r"\p{L}": "".join(re.escape(chr(c)) for c, kind in _LATIN if kind == "L"),
            r"\p{N}": "".join(re.escape(chr(c)) for c, kind in _LATIN if kind == "N"), r"\s": _WHITE}


def _latin(pattern: str) -> re.Pattern:
    r"""The same pattern for texts whose characters are all below U+0100, where ``re`` is faster.

    Knows ``\p{L}``, ``\p{N}`` and ``\s`` alone and within brackets, and ``\S`` alone.
    """
    def spelled(found: re.Match) -> str:
        part = found[0]
        if part == r"\S":
            return f"[^{_WHITE}]"
        if part[0] == "[":
            for name, members in _CLASSES.items():
                part = part.replace(name, members)
            return part
        return f"[{_CLASSES[part]}]"

    return re.compile(re.sub(r"\[[^\]]*\]|\\p\{[LN]\}|\\s|\\S", spelled, pattern))


class Splitter:
    """``words(text)``: all matches of a split pattern, white space being Unicode's ``White_Space``."""

    def __init__(self, pattern: str):
        self._latin = _latin(pattern).findall
        spaces = pattern.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}")
        self._any = regex.compile(spaces.replace(r"\S", r"\P{White_Space}")).findall

    def words(self, text: str) -> list[str]:
        return self._latin(text) if is_latin(text) else self._any(text)


def is_latin(text: str) -> bool:
    """Whether all characters are below U+0100."""
    if text.isascii():
        return True
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


class WordIds(dict):
    """Number of each word met so far; their ids lie one after the other in ``flat``.

    ``encode`` gives the ids of one word. Beyond ``most`` words the table starts anew between texts.
    """

    def __init__(self, encode, most: int = 400_000):
        super().__init__()
        self.encode, self.most = encode, most
        self.flat, self.ends = array("i"), array("q", [0])

    def __missing__(self, word: str) -> int:
        self.flat.extend(self.encode(word))
        self.ends.append(len(self.flat))
        self[word] = number = len(self)
        return number

    def ids(self, words: list[str]) -> np.ndarray:
        """The ids of all words in a row."""
        if len(self) > self.most:
            self.clear()
            self.flat, self.ends = array("i"), array("q", [0])
        numbers = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        ends = np.frombuffer(self.ends, np.int64)
        return take_runs(np.frombuffer(self.flat, np.int32) if self.flat else np.zeros(0, np.int32),
                         ends[numbers], ends[numbers + 1])


#: Characters that stand for bytes in byte-level vocabularies: printable ones for themselves, U+0100 and up for the others in turn.
_SPELLED = {b: b for b in (*range(33, 127), *range(161, 173), *range(174, 256))}
_SPELLED |= {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _SPELLED)}


def model_ids(tokenizer: Tokenizer):
    """A function that gives the ids of one word of a byte-level tokenizer, whose normalizing and splitting are done."""
    model = tokenizer.model
    return lambda word: [token.id for token in model.tokenize(word.encode().decode("latin-1").translate(_SPELLED))]


def take_runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``values[starts[0]:ends[0]]``, then ``values[starts[1]:ends[1]]`` and so on, as one array."""
    lengths = ends - starts
    after = np.cumsum(lengths)
    total = int(after[-1]) if len(after) else 0
    return values[np.arange(total) + np.repeat(starts - after + lengths, lengths)]
