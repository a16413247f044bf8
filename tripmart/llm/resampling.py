"""Importance resampling: draw the documents whose words look most like those of a target.

Word runs are counted in a fixed number of buckets, over all documents and over
the target. What a bucket gains is the log of its share in the target over its
share in the documents, and a document's weight is the sum of the gains of its
runs. With Gumbel noise added, the highest scores are a draw without replacement
in proportion to the weights.

The cut between drawn and other documents is found by a distributed quickselect:
each step counts the documents before, at and after some random pivots and keeps
the one range that holds the cut. Only the documents drawn are then sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tripmart.llm.blocks import TextBlock, text_blocks
from tripmart.operators.keys import dense_ordered_key
from tripmart.session import materialize

BUCKETS = 10_000
#: Lower-cases A to Z only.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
#: ASCII letters and digits and the bytes of all other characters make words.
BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: The CRC-32 steps of single bytes.
STEPS = np.array([zlib.crc32(bytes([b]), 0xFFFFFFFF) ^ 0xFFFFFFFF for b in range(256)], np.uint32)
#: Words longer than this are summed one by one.
LONG_WORD = 64
PIVOTS = 32


def extended_crcs(crcs: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of each text so far, continued by the bytes of one piece each."""
    sizes = ends - starts
    order = np.argsort(-sizes, kind="stable")
    sizes, starts = sizes[order], starts[order]
    state = ~crcs[order]
    long = int(np.searchsorted(-sizes, -LONG_WORD, "left"))
    for i in range(long):
        state[i] = ~np.uint32(zlib.crc32(data[starts[i] : starts[i] + sizes[i]], int(~state[i])))
    for k in range(int(sizes[long]) if long < len(sizes) else 0):
        these = slice(long, int(np.searchsorted(-sizes, -k, "left")))
        state[these] = STEPS[(state[these] ^ data[starts[these] + k]) & np.uint32(255)] ^ (state[these] >> np.uint32(8))
    out = np.empty_like(state)
    out[order] = ~state
    return out


def run_buckets(block: TextBlock, longest: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words per text, then the text and bucket of every run of 1 to ``longest`` words, joined by one space."""
    data = LOWER[block.data]
    starts, ends = block.pieces(BETWEEN[data])
    text = block.text_of(starts)
    crcs, texts, buckets = np.zeros(len(starts), np.uint32), [], []
    space = np.full(1, 32, np.uint8)
    for size in range(1, longest + 1):
        # Runs that still have a next word in their text.
        n = max(0, len(starts) - size + 1)
        inside = np.flatnonzero(text[:n] == text[size - 1 : size - 1 + n])
        if size > 1:
            at = np.zeros(n, np.int64)
            crcs = extended_crcs(crcs[:n], space, at, at + 1)
        crcs = extended_crcs(crcs[:n], data, starts[size - 1 : size - 1 + n], ends[size - 1 : size - 1 + n])
        texts.append(text[inside])
        buckets.append(crcs[inside] % BUCKETS)
    return np.bincount(text, minlength=len(block)), np.concatenate(texts), np.concatenate(buckets).astype(np.int64)


def bucket_counts(texts: DataFrame, longest: int = 1) -> np.ndarray:
    """How many word runs of all ``texts`` fall into each bucket; only these sums reach the driver."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                total += np.bincount(run_buckets(block, longest)[2], minlength=BUCKETS)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], names=["bucket", "n"])

    rows = texts.select("text").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(BUCKETS, np.int64)
    out[rows["bucket"].to_numpy()] = rows["n"]
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """``floor(1000 * log ratio)`` of each bucket's smoothed share in the target to that in the source."""
    s_all, t_all = float(source.sum() + len(source)), float(target.sum() + len(target))
    pairs = zip(source.tolist(), target.tolist())
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in pairs], np.int64)


def run_weights(text: Column, gains: np.ndarray, longest: int = 1) -> Column:
    """``n_words, n_features, weight`` of each text as a struct of longs."""
    names = ["n_words", "n_features", "weight"]

    def weighed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [np.zeros((3, 0), np.int64)]
            for block in text_blocks(texts):
                words, at, buckets = run_buckets(block, longest)
                # A cumulative sum keeps the weights whole numbers.
                ends = np.concatenate([[0], np.cumsum(np.bincount(at, minlength=len(block)))])
                sums = np.concatenate([[0], np.cumsum(gains[buckets[np.argsort(at, kind="stable")]])])
                parts.append(np.stack([words, np.diff(ends), sums[ends[1:]] - sums[ends[:-1]]]))
            yield pa.StructArray.from_arrays(list(map(pa.array, np.concatenate(parts, axis=1))), names)

    weighed.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(weighed, f"struct<{','.join(f'{n}:long' for n in names)}>")(text)


def gumbel_noise(seed: int) -> Column:
    """``floor(1000 * g)`` for a Gumbel draw ``g`` that depends on ``seed`` and ``doc_id`` alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))


def _before(row: Row) -> Column:
    """Higher scores come first, then smaller ids."""
    return (F.col("score") > row["score"]) | ((F.col("score") == row["score"]) & (F.col("doc_id") < F.lit(row["doc_id"])))


def _equal(row: Row) -> Column:
    return (F.col("score") == row["score"]) & (F.col("doc_id") == F.lit(row["doc_id"]))


def key_at(keys: DataFrame, place: int) -> Row:
    """The ``score, doc_id`` that stands at ``place``, from 1 on, in the order of :func:`_before`.

    Each step takes some random rows of what is left as pivots and counts the
    rows before and at each of them, so only pivots and counts reach the driver.
    """
    step = 0
    while True:
        random = F.xxhash64("score", "doc_id", F.lit(step))
        pivots = {(r["score"], r["doc_id"]): r for r in keys.orderBy(random).limit(PIVOTS).collect()}
        ordered = sorted(pivots.values(), key=lambda r: (-r["score"], r["doc_id"]))
        counts = keys.agg(*[F.count_if(c) for p in ordered for c in (_before(p), _equal(p))]).first()
        passed, last = 0, None
        for i, pivot in enumerate(ordered):
            before, same = counts[2 * i], counts[2 * i + 1]
            if place <= before:
                keys = keys.where(_before(pivot))
                break
            if place <= before + same:
                return pivot
            passed, last = before + same, pivot
        if last is not None:
            keys = keys.where(~_before(last) & ~_equal(last))
        place, step = place - passed, step + 1


def importance_ranks(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    least_words: int = 20,
    longest: int = 1,
    seed: int = 2024,
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every document; ``rank`` is null for those not drawn.

    ``target`` has a ``text`` column. Of the documents with ``least_words``
    words, ``percent`` are drawn. Null texts have no words, and a document
    without an id is never drawn. Repeated rows each count; of rows equal in id
    and score at the cut, as many are drawn as fit.
    """
    gains = bucket_gains(bucket_counts(docs, longest), bucket_counts(target, longest))
    weighed = docs.select("doc_id", run_weights(docs["text"], gains, longest).alias("w")).select("doc_id", "w.*")
    scored = materialize(weighed.withColumn("score", F.col("weight") + gumbel_noise(seed)), "scored")
    columns = [F.col(c) for c in ("doc_id", "n_features", "weight", "score")]
    able = (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()
    drawn = scored.where(able).count() * percent // 100
    if not drawn:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    cut = key_at(scored.where(able).select("score", "doc_id"), drawn)
    first = able & (_before(cut) | _equal(cut))
    ordered = scored.where(first).select(*columns, F.struct(-F.col("score"), "doc_id").alias("place"))
    ranked = dense_ordered_key(ordered, "place", "rank", key_type="long")
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")
    return ranked.select(*columns, rank).unionByName(scored.where(~first).select(*columns, F.lit(None).cast("long").alias("rank")))


def draw_documents(docs: DataFrame, target: DataFrame, percent: int = 10, **options) -> DataFrame:
    """The rows of ``docs`` that :func:`importance_ranks` draws, unchanged; their ids must be unique."""
    ranks = importance_ranks(docs, target, percent, **options)
    return docs.join(ranks.where("rank is not null").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)
