"""Toxicity of texts, from two Kneser-Ney models of word pairs: one of toxic texts, one of ordinary ones.

An expression, a word or a word pair, counts once a text. Both models discount
these counts and pass the rest on, from word pairs to single words and from
there to one distribution that they share: how many different words each word
follows, over all texts. An expression is left to what is shared unless the two
classes use it differently by more than chance, and after different words too,
which copies of one text don't show. Rare words so speak for neither class. The
score compares the mean log likelihoods of a text and turns their difference
into a probability.

The models learn from a bounded number of labelled texts. Spark counts their
expressions; what reaches the tasks that score texts is the list of telling ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.blocks import U64, TextBlock, mixed, text_blocks
from tripmart.llm.columns import text_or_empty
from tripmart.session import materialize

DISCOUNT = 0.75
#: How many standard deviations the counts of a telling expression are away from the classes' sizes.
APART = 4
#: Everything but ASCII letters and the bytes of other characters stands between words.
BETWEEN = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
#: Each text feature is held to this range, so that one odd text can't carry a fit.
MOST = 30.0
PLACE_SCHEMA = "earlier int, before long, word long, toxic int, pair_texts int, word_texts int"


def word_pairs(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash of the preceding word and hash of the word at every place; 0 precedes a text's first word."""
    starts, ends = block.pieces(BETWEEN[block.data])
    text, words = block.text_of(starts), block.hashes(starts, ends)
    before = np.zeros(len(words), U64)
    before[1:] = np.where(text[1:] == text[:-1], words[:-1], U64(0))
    return text, before, words


def pair_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    """One hash for each word after its preceding one."""
    return mixed(before * U64(0xD6E8FEB86659FD93) + words)


@dataclass
class Ratios:
    """Hashes of expressions, in order, and the log of each one's toxic over its ordinary probability."""

    keys: np.ndarray
    values: np.ndarray

    def of(self, keys: np.ndarray, otherwise: np.ndarray | float) -> np.ndarray:
        """The value of each key; ``otherwise`` for those not listed."""
        if not len(self.keys):
            return np.broadcast_to(otherwise, keys.shape)
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[place] == keys, self.values[place], otherwise)


@dataclass
class ToxicityModel:
    """What telling words and word pairs say, and the weights of the comparison."""

    words: Ratios
    pairs: Ratios
    weights: np.ndarray = field(default_factory=lambda: np.zeros(4))

    def text_features(self, block: TextBlock) -> np.ndarray:
        """Per text: 1, the difference of the mean log likelihoods, the same per root of the words, log of the words."""
        text, before, words = word_pairs(block)
        ratios = self.pairs.of(pair_keys(before, words), self.words.of(words, 0.0))
        n = np.bincount(text, minlength=len(block))
        total = np.bincount(text, ratios, minlength=len(block))
        least = np.maximum(n, 1)
        columns = [np.ones(len(block)), 10 * total / least, total / np.sqrt(least), np.log1p(n)]
        return np.clip(np.stack(columns, axis=1), -MOST, MOST)

    def score(self, block: TextBlock) -> np.ndarray:
        """The probability that each text is toxic."""
        return 1 / (1 + np.exp(-np.clip(self.text_features(block) @ self.weights, -MOST, MOST)))


def fit_weights(features: np.ndarray, toxic: np.ndarray, steps: int = 30) -> np.ndarray:
    """Logistic regression by Newton's method; only the first column's weight is free to grow."""
    weights = np.zeros(features.shape[1])
    hold = np.diag([0.001] + [1.0] * (features.shape[1] - 1))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -MOST, MOST)))
        slope = features.T @ (toxic - p) - hold @ weights
        weights = weights + np.linalg.solve((features * (p * (1 - p))[:, None]).T @ features + hold, slope)
    return weights


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``PLACE_SCHEMA``: each word of a class after the two words before it, once for each block of texts.

    ``pair_texts`` and ``word_texts`` count the texts in which the pair or the
    word stands there first.
    """
    for batch in batches:
        toxic, done = batch.column("toxic").to_numpy(zero_copy_only=False), 0
        for block in text_blocks(batch.column("text")):
            text, before, words = word_pairs(block)
            kind, own = toxic[done : done + len(block)][text], mixed(text.astype(U64) + U64(1))
            done += len(block)
            earlier = np.where(before == 0, U64(0), np.roll(before, 1))
            pairs = pair_keys(before, words)
            _, at, place = np.unique(mixed(pairs + earlier) ^ (kind == 1).astype(U64), return_index=True, return_inverse=True)
            firsts = [np.bincount(place[np.unique(keys ^ own, return_index=True)[1]], minlength=len(at)) for keys in (pairs, words)]
            columns = [(earlier[at] >> U64(32)).astype(np.uint32).view(np.int32), before[at].view(np.int64), words[at].view(np.int64)]
            columns += [c.astype(np.int32) for c in (kind[at], *firsts)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=[f.split()[0] for f in PLACE_SCHEMA.split(", ")])


CLASSES = ("ordinary", "toxic")


def pair_counts(places: DataFrame) -> DataFrame:
    """Per word pair and class: texts, texts in which its word stands there first, and different words before it.

    Both groupings keep to the one shuffle by word pair.
    """
    by_place = places.repartition("before", "word").groupBy("before", "word", "earlier")
    of = {c: F.col("toxic") == i for i, c in enumerate(CLASSES)}
    texts = [F.sum(F.when(of[c], F.col(n)).otherwise(0)).alias(f"{c}_{n}") for c in CLASSES for n in ("pair_texts", "word_texts")]
    seen = by_place.agg(*texts, *[F.max(of[c]).alias(f"{c}_after") for c in CLASSES])
    sums = [F.sum(f"{c}_{n}").alias(f"{c}_{n}") for c in CLASSES for n in ("pair_texts", "word_texts")]
    return seen.groupBy("before", "word").agg(*sums, *[F.count_if(f"{c}_after").alias(f"{c}_after") for c in CLASSES])


def _apart(counts: str, sizes: dict[str, int]) -> Column:
    """Whether a count's split between the classes is off the split of all such counts by more than chance."""
    share = sizes["toxic" + counts] / max(sizes["ordinary" + counts] + sizes["toxic" + counts], 1)
    both = F.col("ordinary" + counts) + F.col("toxic" + counts)
    return F.abs(F.col("toxic" + counts) - share * both) > APART * F.sqrt(share * (1 - share) * both + 0.25)


def telling_expressions(pairs: DataFrame) -> DataFrame:
    """``single, before, word, value``: what the classes use differently, and the log ratio of its probabilities.

    ``pairs`` is as :func:`pair_counts` gives it; ``before`` is 0 for single words.
    """
    kept = lambda c: F.greatest(F.col(c) - DISCOUNT, F.lit(0.0))
    totals = lambda df, *names: {n: v or 0 for n, v in df.agg(*[F.sum(c + n).alias(c + n) for c in CLASSES for n in names]).first().asDict().items()}
    singles = pairs.groupBy("word").agg(
        *[F.sum(f"{c}_word_texts").alias(f"{c}_texts") for c in CLASSES],
        *[F.count_if(F.col(f"{c}_after") > 0).alias(f"{c}_after") for c in CLASSES],
        F.count("*").alias("follows"),
    )
    sizes = totals(singles, "_texts", "_after")
    total = max(sizes["ordinary_texts"] + sizes["toxic_texts"], 1)
    all_follows, kinds = singles.agg(F.sum("follows"), F.count("*")).first()
    shared = F.col("follows") * (DISCOUNT * kinds / total / max(all_follows or 0, 1))
    telling = _apart("_texts", sizes) & _apart("_after", sizes)
    even = (F.col("ordinary_texts") + F.col("toxic_texts")) / total
    words = singles.select(
        "word",
        telling.alias("telling"),
        *[F.when(telling, kept(f"{c}_texts") / max(sizes[f"{c}_texts"], 1) + shared).otherwise(even).alias(f"{c}_word") for c in CLASSES],
    )

    # A pair is held against all that its first word is followed by in the same class.
    after = pairs.groupBy("before").agg(*[F.sum(f"{c}_pair_texts").alias(f"{c}_all") for c in CLASSES], F.count("*").alias("kinds"))
    passed_on = DISCOUNT * F.col("kinds") / (F.col("ordinary_all") + F.col("toxic_all"))
    chance = [kept(f"{c}_pair_texts") / F.greatest(f"{c}_all", F.lit(1)) + passed_on * F.col(f"{c}_word") for c in CLASSES]
    sizes = totals(pairs, "_pair_texts", "_after")
    told_pairs = pairs.where(_apart("_pair_texts", sizes) & _apart("_after", sizes)).join(after, "before").join(words, "word")
    return (
        words.where("telling")
        .select(F.lit(True).alias("single"), F.lit(0).cast("long").alias("before"), "word", F.log(F.col("toxic_word") / F.col("ordinary_word")).alias("value"))
        .unionByName(told_pairs.select(F.lit(False).alias("single"), "before", "word", F.log(chance[1] / chance[0]).alias("value")))
    )


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 12_000) -> ToxicityModel | float:
    """The models of at most ``sample_rows`` labelled documents, those with the smallest hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0; other rows aren't used).
    Three quarters of the sample are counted, the rest fits the comparison.
    Where that rest lacks one of the two kinds there is nothing to compare, and
    the result is the share of toxic documents in the sample, 0 without any.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample_rows)
    compared = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0
    # At most sample_rows rows of two numbers.
    found = docs.select("doc_id", F.lower(text_or_empty()).alias("text")).join(F.broadcast(sample), "doc_id")

    places = found.where(~compared).select("text", "toxic").mapInArrow(_places, PLACE_SCHEMA)
    counts = materialize(pair_counts(places), "word-pairs")
    told = telling_expressions(counts).toPandas()
    before, words = (told[c].to_numpy(np.int64).view(U64) for c in ("before", "word"))
    single, lists = told["single"].to_numpy(bool), []
    for rows, keys in ((single, words), (~single, pair_keys(before, words))):
        keys, at = np.unique(keys[rows], return_index=True)
        lists.append(Ratios(keys, told["value"].to_numpy(float)[rows][at]))
    model = ToxicityModel(*lists)

    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = np.concatenate([np.zeros((0, 4)), *[model.text_features(block) for block in text_blocks(texts)]])
            yield pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * 4), pa.array(rows.ravel()))

    features.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    # At most sample_rows rows of a few numbers.
    rest = found.where(compared).select("toxic", F.arrow_udf(features, "array<double>")("text").alias("f")).toPandas()
    if rest["toxic"].nunique() < 2:
        return float(sample.agg(F.avg("toxic")).first()[0] or 0.0)
    model.weights = fit_weights(np.stack(rest["f"]), rest["toxic"].to_numpy(float))
    return model


def toxicity(text: Column, model: ToxicityModel | float) -> Column:
    """The probability, from 0 to 1, that each text is toxic; null counts as empty text.

    Texts without a word all get the same score.
    """
    if not isinstance(model, ToxicityModel):
        return F.lit(model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.concatenate([np.zeros(0), *[model.score(block) for block in text_blocks(texts)]]))

    score.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(score, "double")(F.lower(text_or_empty(text)))
