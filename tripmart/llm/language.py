"""Language of texts that may switch between languages, by a linear-chain conditional random field.

Each word gets a score per language from its character n-grams, its first and
last letters and its own entry in a hashed lexicon; learned transitions tie
neighbouring words together, and forward-backward gives the probability of each
language at each word. A text's language is the one with the largest summed
probability over its words.

The field is fitted where the job starts, on a bounded sample of labelled
texts. Applying it is one narrow pass over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.blocks import U64, TextBlock, text_blocks
from tripmart.llm.columns import text_or_empty

BUCKETS = 1 << 16
#: Words whose chains are walked together; whole texts always.
CHAIN_WORDS = 1_000_000
UNKNOWN = "und"


def word_features(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of the three bytes from each byte on, each word's first place in it, and three buckets a word.

    Texts must start and end with a space. A word of ``n`` bytes has ``n``
    trigrams, with the white space at either end; its own buckets are for its
    first four bytes, its last four and all of it.
    """
    starts, ends = block.words
    data = np.where(block.data < 33, 32, block.data).astype(np.uint32)
    code = data[:-2] | data[1:-1] << 8 | data[2:] << 16 if len(data) > 2 else np.zeros(0, np.uint32)
    trigrams = (code * np.uint32(2654435761)) >> np.uint32(16)
    own = np.stack(
        [
            block.hashes(starts, np.minimum(starts + 4, ends)),
            block.hashes(np.maximum(ends - 4, starts), ends),
            block.word_hashes,
        ]
    )
    return trigrams, np.stack([starts - 1, ends - 1], axis=1).ravel(), (own >> U64(48)).astype(np.int64)


@dataclass
class LanguageField:
    """Weights of the features and transitions between ``languages``."""

    languages: list[str]
    grams: np.ndarray = field(default=None)
    own: np.ndarray = field(default=None)
    moves: np.ndarray = field(default=None)

    def __post_init__(self) -> None:
        n = len(self.languages)
        self.grams = np.zeros((BUCKETS, n), np.float32)
        self.own = np.zeros((3, BUCKETS, n), np.float32)
        self.moves = np.eye(n) * 2.0

    def scores(self, block: TextBlock) -> np.ndarray:
        """A score per word and language."""
        trigrams, places, own = word_features(block)
        if not len(places):
            return np.zeros((0, len(self.languages)), np.float32)
        # One more row, as a last word's end may be the end of the array.
        rows = np.concatenate([self.grams[trigrams], np.zeros((2, len(self.languages)), np.float32)])
        return np.add.reduceat(rows, places)[::2] + sum(w[b] for w, b in zip(self.own, own))

    def chances(self, scores: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per word, the probability of each language; and the expected number of moves between languages.

        ``lengths`` has the number of words of each text; all texts take their
        steps together, the longest first.
        """
        emit = np.exp(scores - scores.max(axis=1, keepdims=True)).astype(np.float64) + 1e-12
        step = np.exp(self.moves - self.moves.max())
        order = np.argsort(-lengths, kind="stable")
        first = (np.cumsum(lengths) - lengths)[order]
        longest = int(lengths.max(initial=0))
        running = np.searchsorted(-lengths[order], -np.arange(longest), "left")
        ahead = np.empty_like(emit)
        for t in range(longest):
            at = first[: running[t]] + t
            now = emit[at] if t == 0 else (ahead[at - 1] @ step) * emit[at]
            ahead[at] = now / now.sum(axis=1, keepdims=True)
        moved = np.zeros_like(self.moves)
        behind = np.ones((len(lengths), len(self.languages)))
        for t in range(longest - 1, 0, -1):
            at = first[: running[t]] + t
            later = emit[at] * behind[: running[t]]
            before = later @ step.T
            total = (ahead[at - 1] * before).sum(axis=1, keepdims=True)
            moved += step * (ahead[at - 1].T @ (later / total))
            both = ahead[at] * behind[: running[t]]
            ahead[at] = both / both.sum(axis=1, keepdims=True)
            behind[: running[t]] = before / before.sum(axis=1, keepdims=True)
        at = first[lengths[order] > 0]
        both = ahead[at] * behind[: len(at)]
        ahead[at] = both / both.sum(axis=1, keepdims=True)
        return ahead, moved


def _spliced(texts: list[str], labels: np.ndarray, run: int, words: int, seed: int) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Lines of text that change between the given ones, each word's label, and the words of each line."""
    rng = np.random.default_rng(seed)
    pieces: list[tuple[list[str], int]] = []
    for text, label in zip(texts, labels):
        split = text.split()
        pieces += [(split[i : i + run], label) for i in range(0, len(split), run)]
    kept = [pieces[i] for i in rng.permutation(len(pieces))[: words // run]]
    lines, marks, lengths = [], [], []
    for i in range(0, len(kept), 4):
        part = kept[i : i + 4]
        lines.append(f" {' '.join(w for p, _ in part for w in p)} ")
        marks += [label for p, label in part for _ in p]
        lengths.append(sum(len(p) for p, _ in part))
    return lines, np.array(marks, np.int64), np.array(lengths, np.int64)


def fit_field(texts: list[str], languages: list[str], run: int = 16, words: int = 300_000, passes: int = 4) -> LanguageField:
    """A field fitted to texts with one language each.

    Runs of ``run`` words from different texts are strung together, so the
    transitions are learned from text that does switch; ``words`` bounds how
    many words are learned from.
    """
    names = sorted(set(languages))
    model = LanguageField(names)
    if len(names) < 2:
        return model
    lines, marks, lengths = _spliced(texts, np.searchsorted(names, languages), run, words, seed=5)
    n, size, batch = len(names), np.concatenate([[0], np.cumsum(lengths)]), 200
    seen = [np.full_like(w, 1e-3) for w in (model.grams, model.own, model.moves)]
    for step in range(passes * -(-len(lines) // batch)):
        a = step * batch % (-(-len(lines) // batch) * batch)
        b = min(a + batch, len(lines))
        block = next(text_blocks(pa.array(lines[a:b]), most=1 << 40))
        trigrams, places, own = word_features(block)
        truth = marks[size[a] : size[b]]
        chance, moved = model.chances(model.scores(block), lengths[a:b])
        pull = np.eye(n)[truth] - chance
        word_of = np.repeat(np.arange(len(truth)), places[1::2] - places[::2])
        grams = trigrams[np.arange(len(word_of)) - np.repeat(np.cumsum(np.diff(places)[::2]) - np.diff(places)[::2] - places[::2], np.diff(places)[::2])]
        apart = np.ones(len(truth), bool)
        apart[(size[a:b] - size[a])] = False
        real = np.zeros((n, n))
        np.add.at(real, (truth[:-1][apart[1:]], truth[1:][apart[1:]]), 1)
        slopes = (
            np.stack([np.bincount(grams, pull[word_of, k], BUCKETS) for k in range(n)], axis=1),
            np.stack([[np.bincount(o, pull[:, k], BUCKETS) for k in range(n)] for o in own]).transpose(0, 2, 1),
            real - moved,
        )
        for weights, slope, past in zip((model.grams, model.own, model.moves), slopes, seen):
            past += slope**2
            weights += (0.2 * slope / np.sqrt(past)).astype(weights.dtype)
    return model


def fit_language_field(docs: DataFrame, sample_texts: int = 2000) -> LanguageField:
    """A field fitted to at most ``sample_texts`` different texts with a ``lang``, those with the smallest hash.

    Only hashes are compared to find them, so few texts reach the driver. A
    text with several languages counts for the first in order.
    """
    known = docs.where("lang is not null and text is not null").select("text", "lang", F.xxhash64("text").alias("hash"))
    last = known.select("hash").distinct().orderBy("hash").limit(sample_texts).agg(F.max("hash")).first()[0]
    chosen = known.where(F.col("hash") <= F.lit(last)).groupBy("text").agg(F.min("lang").alias("lang"))
    rows = chosen.orderBy("text").collect()
    return fit_field([r["text"] for r in rows], [r["lang"] for r in rows])


def predicted_language(text: Column, model: LanguageField) -> Column:
    """``lang``, its ``score`` from 0 to 1, and the ``shares`` of all languages, as a struct.

    Null text and text without a letter is ``und`` with score 0, and so is
    everything if the field was fitted to nothing.
    """
    names = np.array([*model.languages, UNKNOWN])

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            shares, waiting, sizes = [], [], []

            def walk() -> None:
                lengths = np.concatenate(sizes)
                chance, _ = model.chances(np.concatenate(waiting), lengths)
                total = np.concatenate([np.zeros((1, chance.shape[1])), np.cumsum(chance, axis=0)])
                ends = np.cumsum(lengths)
                shares.append((total[ends] - total[ends - lengths]) / np.maximum(lengths, 1)[:, None])
                waiting.clear()
                sizes.clear()

            for block in text_blocks(texts) if model.languages else ():
                waiting.append(model.scores(block))
                sizes.append(np.bincount(block.text_of(block.words[0]), minlength=len(block)))
                if sum(map(len, waiting)) >= CHAIN_WORDS:
                    walk()
            if waiting:
                walk()
            share = np.concatenate([*shares, np.zeros((0 if shares else len(texts), len(model.languages) or 1))])
            best = np.where(share.sum(axis=1) > 0, share.argmax(axis=1), len(names) - 1)
            ends = np.arange(len(share) + 1, dtype=np.int32) * share.shape[1]
            each = pa.ListArray.from_arrays(pa.array(ends), pa.array(share.ravel()))
            yield pa.StructArray.from_arrays([pa.array(names[best]), pa.array(share.max(axis=1)), each], ["lang", "score", "shares"])

    predict.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    lettered = F.when(text_or_empty(text).rlike(r"\p{L}"), F.concat(F.lit(" "), F.lower(text), F.lit(" "))).otherwise("")
    return F.arrow_udf(predict, "struct<lang:string,score:double,shares:array<double>>")(lettered)
