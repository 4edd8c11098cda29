"""Language of each word in mixed-language text, and of whole texts, by a linear-chain conditional random field.

A word's evidence is a sum of learned weights: its three-byte sequences with the blanks around it, its
first and last three bytes, and the word itself as an entry of a lexicon. Learned transitions make it
likely that neighbours share a language, and forward-backward gives each word's probabilities. All words
of a portion of texts are handled at once; the chain runs over stretches of up to ``STRETCH`` words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clearwing.llm.bytes import mixed, text_bytes
from clearwing.llm.similar_texts import word_hashes

BITS = 18  # features share 2**18 rows of weights
STRETCH = 64
PORTION = 1 << 21  # bytes of text handled at once


@cache
def _letters() -> np.ndarray:
    """Whether each Unicode character is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def letters(data: np.ndarray) -> np.ndarray:
    """Whether a letter starts at each byte of UTF-8 text."""
    found = _letters()[:256][data] & (data < 128)
    first = np.flatnonzero(data >= 0xC0)
    a, b, c, d = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.int32)[first + np.arange(4)[:, None]]
    b, c, d = b & 63, c & 63, d & 63
    code = np.where(a < 0xE0, (a & 31) << 6 | b, np.where(a < 0xF0, (a & 15) << 12 | b << 6 | c, (a & 7) << 18 | b << 12 | c << 6 | d))
    found[first] = _letters()[np.minimum(code, 0x10FFFF)]
    return found


@dataclass
class Chain:
    """Weights by feature and language, scores of a change from one language to another, and the languages."""

    weights: np.ndarray
    change: np.ndarray
    languages: list[str]


def features(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers of all words in a row, where each word's begin, and where the words start in the bytes."""
    words, starts = word_hashes(data)
    if not len(words):
        return np.zeros(0, np.int64), starts, starts
    padded = np.concatenate([[32], data, [32, 32, 32]]).astype(np.uint64)
    blank = np.isin(padded, [32, *range(9, 14)])
    padded[blank] = 32
    upper = (padded >= 65) & (padded <= 90)
    padded[upper] += np.uint64(32)
    triples = padded[:-2] | padded[1:-1] << np.uint64(8) | padded[2:] << np.uint64(16)
    inside = ~blank[1:-3]
    ends = np.flatnonzero(inside & blank[2:-2])
    own = triples[:-2][inside]
    first, last = triples[starts + 1] | np.uint64(1 << 24), triples[np.maximum(ends - 1, 0)] | np.uint64(2 << 24)
    begin = np.searchsorted(np.flatnonzero(inside), starts)
    at = np.repeat(begin, 3)
    numbers = np.insert(mixed(own), at, mixed(np.stack([first, last, words], 1)).ravel())
    return (numbers >> np.uint64(64 - BITS)).astype(np.int64), begin + 3 * np.arange(len(begin)), starts


def _normal(values: np.ndarray) -> np.ndarray:
    return values / values.sum(-1, keepdims=True)


def marginals(evidence: np.ndarray, lengths: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's language probabilities by forward-backward, and the expected changes of language.

    ``evidence`` is by stretch, place and language; places beyond a stretch's length don't count.
    """
    likely, moves = np.exp(evidence - evidence.max(-1, keepdims=True)), np.exp(change)
    ahead, behind = np.empty_like(likely), np.ones_like(likely)
    ahead[:, 0] = _normal(likely[:, 0])
    places = evidence.shape[1]
    for t in range(1, places):
        ahead[:, t] = _normal(ahead[:, t - 1] @ moves * likely[:, t])
    expected = np.zeros_like(change)
    for t in range(places - 2, -1, -1):
        back = likely[:, t + 1] * behind[:, t + 1]
        there = (lengths > t + 1)[:, None]
        behind[:, t] = np.where(there, _normal(back @ moves.T), 1)
        both = ahead[:, t, :, None] * moves * back[:, None]
        expected += (both / both.sum((1, 2), keepdims=True) * there[..., None]).sum(0)
    return _normal(ahead * behind), expected


def word_languages(data: np.ndarray, bounds: np.ndarray, chain: Chain) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probabilities by word and language for texts lying in a row, with each word's text and start.

    Words are runs without white space; each text must end in white space.
    """
    numbers, begin, starts = features(data)
    text = np.searchsorted(bounds, starts, "right") - 1
    if not len(starts):
        return np.zeros((0, len(chain.languages))), text, starts
    evidence = np.add.reduceat(chain.weights[numbers], begin, axis=0)
    first = np.searchsorted(text, text)
    place = np.arange(len(text)) - first
    stretch = np.cumsum(place % STRETCH == 0) - 1
    lengths = np.bincount(stretch)
    boxed = np.zeros((len(lengths), min(STRETCH, lengths.max()), evidence.shape[1]))
    boxed[stretch, place % STRETCH] = evidence
    return marginals(boxed, lengths, chain.change)[0][stretch, place % STRETCH], text, starts


def train(texts: list[str], languages: list[str], rounds: int = 4, seed: int = 5) -> Chain:
    """Fit the field by gradient steps on sequences that join stretches of different texts, so languages change within."""
    names = sorted(set(languages))
    label = [names.index(x) for x in languages]
    rng, half = np.random.default_rng(seed), STRETCH // 2
    pieces = []
    for text, own in zip(texts, label):
        numbers, begin, _ = features(np.frombuffer(f"{text} ".encode(), np.uint8))
        for k in range(0, len(begin), half):
            end = begin[k + half] if k + half < len(begin) else len(numbers)
            pieces.append((numbers[begin[k]:end], begin[k:k + half] - begin[k], own))
    chain = Chain(np.zeros((1 << BITS, len(names))), np.zeros((len(names), len(names))), names)
    squares = np.full_like(chain.weights, 1e-2)
    for _ in range(rounds):
        for batch in np.array_split(rng.permutation(len(pieces)), -(-len(pieces) // 256)) if pieces else []:
            pairs = [[pieces[i] for i in batch[k:k + 2]] for k in range(0, len(batch), 2)]
            lengths = np.array([sum(len(p[1]) for p in pair) for pair in pairs])
            numbers = np.concatenate([p[0] for pair in pairs for p in pair])
            sizes = np.concatenate([np.diff(p[1], append=len(p[0])) for pair in pairs for p in pair])
            truth = np.concatenate([np.full(len(p[1]), p[2]) for pair in pairs for p in pair])
            row = np.repeat(np.arange(len(pairs)), lengths)
            place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            boxed = np.zeros((len(pairs), lengths.max(), len(names)))
            boxed[row, place] = np.add.reduceat(chain.weights[numbers], np.cumsum(sizes) - sizes, axis=0)
            likely, expected = marginals(boxed, lengths, chain.change)
            error = likely[row, place]
            error[np.arange(len(truth)), truth] -= 1
            slope = np.stack([np.bincount(numbers, np.repeat(e, sizes), 1 << BITS) for e in error.T], 1) / len(batch)
            squares += slope ** 2
            chain.weights -= 0.3 * slope / np.sqrt(squares)
            same = row[1:] == row[:-1]
            seen = np.zeros_like(expected)
            np.add.at(seen, (truth[:-1][same], truth[1:][same]), 1)
            chain.change += 2 * (seen - expected) / max(1, same.sum())
    return Chain(chain.weights.astype(np.float32), chain.change, names)


def fit_language(docs: DataFrame, sample: int = 1200, id_column: str = "doc_id", text_column: str = "text",
                 language_column: str = "lang") -> Chain:
    """Train on at most ``sample`` documents of known language, as many of each language, drawn by a hash of the id."""
    known = docs.filter(F.col(language_column).isNotNull() & F.col(text_column).isNotNull() & F.col(id_column).isNotNull())
    known = known.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("language"))
    languages = max(1, known.select("language").distinct().count())
    order = Window.partitionBy("language").orderBy(F.xxhash64("id"), "id")
    chosen = known.select("id", "language").withColumn("n", F.row_number().over(order)).filter(
        F.col("n") <= max(1, sample // languages)).select("id", "language").distinct().collect()
    if not chosen:
        return Chain(np.zeros((1 << BITS, 1), np.float32), np.zeros((1, 1)), ["und"])
    picked = docs.sparkSession.createDataFrame(chosen, known.select("id", "language").schema)
    rows = known.join(F.broadcast(picked), ["id", "language"]).collect()
    rows.sort(key=lambda r: (str(r["id"]), r["text"]))
    return train([r["text"] for r in rows], [r["language"] for r in rows])


def text_language(docs: DataFrame, chain: Chain, text: Column) -> Column:
    """Column: ``language`` and ``score`` of a text.

    The language holds the greatest share of the text's words, as the field labels them, and score is
    that share. Words without a letter don't count; a text without any, or null, is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    @F.arrow_udf("struct<language:string,score:double>")
    def language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chain = shared.value
        for texts in batches:
            found, ends, first = [], text_bytes(texts)[1], 0
            while first < len(texts):
                last = max(first + 1, int(np.searchsorted(ends, ends[first] + PORTION, "right")) - 1)
                found.append(_shares(texts.slice(first, last - first), chain))
                first = last
            shares = np.concatenate(found) if found else np.zeros((0, 1))
            total, best = shares.sum(1), shares.argmax(1)
            names = [chain.languages[b] if n else "und" for b, n in zip(best, total)]
            score = shares.max(1, initial=0) / np.where(total > 0, total, 1)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.clip(score, 0, 1))], ["language", "score"])

    return language(text)


def _shares(texts: pa.Array, chain: Chain) -> np.ndarray:
    """By text and language, the sum of the words' probabilities."""
    data, bounds = text_bytes(texts)
    row = np.repeat(np.arange(len(texts)), np.diff(bounds))
    spaced = np.full(len(data) + len(texts), 32, np.uint8)
    spaced[np.arange(len(data)) + row] = data
    likely, text, starts = word_languages(spaced, bounds + np.arange(len(bounds)), chain)
    if not len(starts):
        return np.zeros((len(texts), len(chain.languages)))
    lettered = np.logical_or.reduceat(letters(spaced), starts)
    return np.stack([np.bincount(text, p * lettered, len(texts)) for p in likely.T], 1)
