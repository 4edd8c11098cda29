"""Token counts that follow edits: a tree of partial sums for each document.

The leaves are stretches of text between places where no word of the tokenizer can cross and none
depends on what lies beyond: a single space between two other signs. Each node holds the characters and
tokens below it. An edit finds its leaves by the sums, encodes them anew with as much of their neighbours
as the change can affect, and updates the sums above them; the rest of the text is not looked at.
"""

from __future__ import annotations

import re

import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

LEAF = 512  # characters after which a leaf ends at the next place that allows it
TREE = "struct<chars:array<int>,tokens:array<int>>"

_CUT = re.compile(r"(?<=\S)(?= \S)")
_BEGIN = re.compile(r" \S")


def leaves(text: str) -> list[str]:
    """The text in stretches of about ``LEAF`` characters; one empty stretch for an empty text."""
    cuts = [0]
    while found := _CUT.search(text, cuts[-1] + LEAF):
        cuts.append(found.start())
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


class CountTree:
    """A text's leaves with sums of characters and tokens; node k has children 2k and 2k + 1, and node 1 is the root."""

    def __init__(self, parts: list[str], count, tokens: list[int] | None = None):
        self.parts, self.count, self.encoded = parts, count, 0
        self._build([len(p) for p in parts], [self._tokens(p) for p in parts] if tokens is None else tokens)

    @classmethod
    def restored(cls, text: str, chars: list[int], tokens: list[int], count) -> CountTree:
        """The tree of a text from its stored sums, without encoding anything."""
        half, parts, at = len(chars) // 2, [], 0
        for size in chars[half:]:
            parts.append(text[at:at + size])
            at += size
        return cls(parts, count, tokens[half:])

    def _tokens(self, part: str) -> int:
        self.encoded += len(part)
        return self.count(part)

    def _build(self, chars: list[int], tokens: list[int]) -> None:
        size = 1 << (len(self.parts) - 1).bit_length()
        self.parts += [""] * (size - len(self.parts))
        self.chars, self.tokens = ([0] * size + own + [0] * (size - len(own)) for own in (chars, tokens))
        for node in range(size - 1, 0, -1):
            self._add(node)

    def _add(self, node: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    def _find(self, at: int) -> tuple[int, int]:
        """The leaf that holds a character, and how many characters lie before that leaf."""
        node, before = 1, 0
        while node < len(self.parts):
            node *= 2
            if at - before >= self.chars[node] and self.chars[node + 1]:
                before += self.chars[node]
                node += 1
        return node - len(self.parts), before

    def edit(self, start: int, removed: int, inserted: str) -> None:
        """Put ``inserted`` in place of ``removed`` characters from ``start`` on; positions beyond the text mean its end."""
        start = min(max(start, 0), self.chars[1])
        stop = min(start + max(removed, 0), self.chars[1])
        first, before = self._find(start)
        last, _ = self._find(max(start, stop - 1))
        text = "".join(self.parts[first:last + 1])
        text = text[:start - before] + inserted + text[stop - before:]
        while first and not _BEGIN.match(text):
            first -= 1
            text = self.parts[first] + text
        while last + 1 < len(self.parts) and (not text or text[-1].isspace()):
            last += 1
            text += self.parts[last]
        new, size = leaves(text), len(self.parts)
        if len(new) > last - first + 1:
            kept = self.tokens[size:]
            tokens = kept[:first] + [self._tokens(p) for p in new] + kept[last + 1:]
            self.parts = self.parts[:first] + new + self.parts[last + 1:]
            self._build([len(p) for p in self.parts], tokens)
            return
        new += [""] * (last - first + 1 - len(new))
        for leaf, part in enumerate(new, first):
            self.parts[leaf] = part
            self.chars[size + leaf], self.tokens[size + leaf] = len(part), self._tokens(part) if part else 0
        nodes = {(size + leaf) // 2 for leaf in range(first, last + 1)} - {0}
        while nodes:
            for node in nodes:
                self._add(node)
            nodes = {node // 2 for node in nodes} - {0}


def _counter(ranks: dict[bytes, int], pattern: str):
    encoding = tiktoken.Encoding("counts", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    return lambda text: len(encoding.encode_ordinary(text))


def count_tree(text: Column, ranks: dict[bytes, int], pattern: str) -> Column:
    """Column: the sums of each text as ``chars`` and ``tokens``; ``tokens[1]`` is the text's token count. Null counts as empty."""
    @F.arrow_udf(TREE)
    def tree(texts: pa.Array) -> pa.Array:
        count = _counter(ranks, pattern)
        trees = [CountTree(leaves(t.as_py() or ""), count) for t in texts]
        return pa.array([{"chars": t.chars, "tokens": t.tokens} for t in trees], _ARROW_TREE)

    return tree(text)


def edited(text: Column, tree: Column, edits: Column, ranks: dict[bytes, int], pattern: str) -> Column:
    """Column: ``text``, ``tree`` and ``encoded`` (characters looked at anew) after all edits, made in their order.

    ``edits`` is an array of structs ``start``, ``removed`` and ``inserted``, positions in characters of
    the text as the edits before left it. Null edits or a null list change nothing; a null insertion is empty.
    """
    @F.arrow_udf(f"struct<text:string,tree:{TREE},encoded:bigint>")
    def changed(texts: pa.Array, trees: pa.Array, lists: pa.Array) -> pa.Array:
        count, out = _counter(ranks, pattern), []
        for old, sums, edits in zip(texts, trees, lists):
            own = CountTree.restored(old.as_py() or "", sums["chars"].as_py(), sums["tokens"].as_py(), count)
            for e in edits.as_py() or []:
                if e is not None:
                    own.edit(e["start"] or 0, e["removed"] or 0, e["inserted"] or "")
            out.append({"text": "".join(own.parts), "tree": {"chars": own.chars, "tokens": own.tokens}, "encoded": own.encoded})
        return pa.array(out, pa.struct([("text", pa.string()), ("tree", _ARROW_TREE), ("encoded", pa.int64())]))

    return changed(text, tree, edits)


_ARROW_TREE = pa.struct([("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))])
