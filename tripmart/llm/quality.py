"""Quality rules: fixed limits on document statistics, then boosted trees over them.

The statistics are computed for many texts at once on their bytes, so the only
thing that leaves a task is one small struct a document, and nothing is
shuffled. The trees learn from a bounded sample of labelled documents; more
repetition, duplicate lines or symbols can only lower their score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.blocks import SPACE, U64, TextBlock, mixed, shingles, text_blocks
from tripmart.llm.boosting import Trees, fit_trees

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MORE = ("n_lines", "n_distinct_words", "n_digits", "n_capitals", "n_points", "n_twice", "longest_word")
#: Shares that the trees see, each with the direction in which its growth may move the score.
FEATURES = {
    "words": 0,
    "word_length": 0,
    "symbols": -1,
    "dup_lines": -1,
    "repeated": -1,
    "line_words": 0,
    "distinct": 0,
    "digits": 0,
    "capitals": 0,
    "points": 0,
    "twice": -1,
    "longest_word": 0,
}
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
LIMIT_WORDS, LIMIT_REPEATED = 20, 30


def _again(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether an earlier one is equal, and whether any other is."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    shared[order[1:]] |= same
    shared[order[:-1]] |= same
    return later, shared


def text_statistics(block: TextBlock, window: int = 8) -> dict[str, np.ndarray]:
    """Each of ``COUNTS`` and ``MORE`` for every text of the block."""
    n, data = len(block), block.data
    starts, ends = block.words
    text = block.text_of(starts)
    own = mixed(np.arange(1, n + 1, dtype=U64))
    space = SPACE[data]
    per_text = lambda which: np.bincount(text[which], minlength=n)

    repeated = np.zeros(len(starts) + 1, np.int64)
    inside = np.flatnonzero(text[window - 1 :] == text[: len(text) - window + 1]) if len(text) >= window else np.zeros(0, int)
    _, found = _again(shingles(block.word_hashes, window)[inside] ^ own[text[inside]])
    np.add.at(repeated, inside[found], 1)
    np.add.at(repeated, inside[found] + window, -1)
    word_keys = block.word_hashes ^ own[text]
    known, _ = _again(word_keys)
    twice = np.zeros(len(starts), bool)
    twice[1:] = word_keys[1:] == word_keys[:-1]

    line_starts, line_ends = block.pieces(data == 10)
    words_before = np.concatenate([[0], np.cumsum(~space, dtype=np.int64)])
    full = words_before[line_ends] > words_before[line_starts]
    line_starts, line_ends = line_starts[full], line_ends[full]
    line_text = block.text_of(line_starts)
    line_known, _ = _again(block.hashes(line_starts, line_ends) ^ own[line_text])

    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, text, ends - starts)
    return {
        "n_words": per_text(slice(None)),
        "word_chars": block.sums(~space & ((data & 0xC0) != 0x80)),
        "n_symbols": block.sums(SYMBOLS[data]),
        "n_dup_lines": np.bincount(line_text[line_known], minlength=n),
        "n_repeat_words": per_text(np.cumsum(repeated[:-1]) > 0),
        "n_lines": np.bincount(line_text, minlength=n),
        "n_distinct_words": per_text(~known),
        "n_digits": block.sums((data >= 48) & (data <= 57)),
        "n_capitals": block.sums((data >= 65) & (data <= 90)),
        "n_points": block.sums(np.isin(data, list(b".,;:!?"))),
        "n_twice": per_text(twice),
        "longest_word": longest,
    }


def features_of(counts: dict[str, np.ndarray]) -> np.ndarray:
    """The columns of ``FEATURES`` from the counts; a text without words has zeros."""
    words, chars = np.maximum(counts["n_words"], 1), np.maximum(counts["word_chars"], 1)
    return np.stack(
        [
            np.log1p(counts["n_words"]),
            counts["word_chars"] / words,
            counts["n_symbols"] / chars,
            counts["n_dup_lines"] / np.maximum(counts["n_lines"], 1),
            counts["n_repeat_words"] / words,
            words / np.maximum(counts["n_lines"], 1),
            counts["n_distinct_words"] / words,
            counts["n_digits"] / chars,
            counts["n_capitals"] / chars,
            counts["n_points"] / words,
            counts["n_twice"] / words,
            np.minimum(counts["longest_word"], 200),
        ],
        axis=1,
    )


def limits_broken(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Fewer than 20 words, or over 30 % of them in repeated 8-word windows."""
    words = counts["n_words"]
    return (words < LIMIT_WORDS) | (100 * counts["n_repeat_words"] > LIMIT_REPEATED * words)


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 8000) -> Trees | None:
    """Trees fitted to at most ``sample_rows`` labelled documents, those with the smallest hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). None if the
    sample has no document of one of the two kinds; then only the limits hold.
    """
    known = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows)
    # At most sample_rows rows of two numbers.
    found = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    rows = found.select("quality", quality_struct(F.col("text"), None).alias("s")).select("quality", "s.*").toPandas()
    if rows["quality"].nunique() < 2:
        return None
    features = features_of({c: rows[c].to_numpy() for c in (*COUNTS, *MORE)})
    return fit_trees(features, rows["quality"].to_numpy(float), list(FEATURES.values()))


def quality_struct(text: Column, model: Trees | None, least: float = 0.2) -> Column:
    """``COUNTS`` and ``MORE``, then ``base_failed``, ``score`` and ``kept`` of each text."""
    fields = [*(f"{c} long" for c in (*COUNTS, *MORE)), "base_failed boolean", "score double", "kept boolean"]

    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [text_statistics(block) for block in text_blocks(texts)]
            counts = {c: np.concatenate([p[c] for p in parts] or [np.zeros(0, int)]).astype(np.int64) for c in (*COUNTS, *MORE)}
            failed = limits_broken(counts)
            score = model.score(features_of(counts)) if model else np.where(failed, 0.0, 1.0)
            values = [*counts.values(), failed, score, ~failed & (score >= least)]
            yield pa.StructArray.from_arrays(list(map(pa.array, values)), [f.split()[0] for f in fields])

    measured.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(measured, f"struct<{', '.join(f.replace(' ', ':') for f in fields)}>")(text)


def keep_good_documents(docs: DataFrame, labels: DataFrame, sample_rows: int = 8000) -> DataFrame:
    """The rows of ``docs`` that pass the limits and the trees, unchanged.

    Null and empty texts break the limits and go.
    """
    model = fit_quality_model(docs, labels, sample_rows)
    return docs.where(quality_struct(docs["text"], model)["kept"])
