"""Mix sources to target weights by repeating or thinning their documents.

The words of each source are counted, every source gets a target share of all
words by its weight, and its repetition rate is target over size. A document is
then emitted ``floor(rate)`` times, plus once more with a probability equal to
the fraction, decided by a seeded hash of the document, so reruns agree.

Everything is DataFrame expressions. Documents are never shuffled while the
table of sources is small enough for Spark to broadcast it; beyond that the
join is an ordinary one, whose skewed sources adaptive execution splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.columns import unused_names, word_count
from tripmart.operators.keys import dense_ordered_key
from tripmart.session import materialize


def source_sizes(docs: DataFrame) -> DataFrame:
    """``source, source_size``: words per source; a null source is one of its own."""
    return docs.groupBy("source").agg(F.sum(word_count()).alias("source_size"))


def cyclic_weights(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1)) -> DataFrame:
    """Adds ``weight``: the given weights in turn over the sources in code-point order, null last."""
    place = F.struct(F.col("source").isNull().alias("last"), F.coalesce("source", F.lit("")).alias("name"))
    ranked = dense_ordered_key(sizes.withColumn("place", place), "place", "rank")
    turn = F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int"))
    return ranked.select("source", "source_size", weight.alias("weight"))


def target_rates(weighted: DataFrame, most: float = 3.0) -> DataFrame:
    """Adds ``target`` and ``rate`` to ``source, source_size, weight``.

    The targets share the sum of all sizes by weight. None exceeds ``most``
    times its source's size: what is above goes to the others by weight, again
    and again until none is above. Each of these rounds sends one row of sums
    to the driver. A source without words has target 0 and rate 0.
    """
    weighted = materialize(weighted, "source-weights")
    level, full = 0.0, -1
    while True:
        above = F.col("weight") * F.lit(level) > F.lit(most) * F.col("source_size")
        sums = weighted.agg(
            F.sum("source_size"),
            F.sum(F.when(above, F.col("source_size")).otherwise(0)),
            F.sum(F.when(above, 0.0).otherwise(F.col("weight"))),
            F.count(F.when(above, 1)),
        ).first()
        if sums[3] == full or not sums[2]:
            break
        full = sums[3]
        level = (sums[0] - most * sums[1]) / sums[2]
    target = F.least(F.col("weight") * F.lit(level), F.lit(most) * F.col("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return weighted.withColumn("target", target).withColumn("rate", rate)


def copies_of(rate: Column, seed: int) -> Column:
    """``floor(rate)``, plus 1 with a probability of the fraction.

    The draw comes from a hash of ``doc_id``, source and text length; rows equal
    in all three get the same one.
    """
    drawn = F.xxhash64(F.col("doc_id"), F.col("source"), F.length("text"), F.lit(seed))
    share = F.shiftrightunsigned(drawn, 11) / F.lit(float(2**53))
    return F.floor(rate) + (share < rate - F.floor(rate)).cast("long")


def planned_copies(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0, seed: int = 17) -> DataFrame:
    """The columns of ``docs`` and a last one, ``mix``: a struct of ``source_size, target, rate, copies``.

    A column of ``docs`` that is called ``mix`` is replaced.
    """
    rates = target_rates(cyclic_weights(source_sizes(docs), weights), most)
    docs = docs.drop("mix")
    key, plan = unused_names(docs, "_source", "_plan")
    rates = rates.select(F.col("source").alias(key), F.struct("source_size", "target", "rate").alias(plan))
    joined = docs.join(rates, docs["source"].eqNullSafe(rates[key]), "left")
    copies = copies_of(F.col(f"{plan}.rate"), seed)
    return joined.withColumn("mix", F.col(plan).withField("copies", copies)).drop(key, plan)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0, seed: int = 17) -> DataFrame:
    """The mix itself: each document as often as planned, with the columns of ``docs``.

    An empty table gives an empty mix.
    """
    once, = unused_names(docs, "_copy")
    original, = unused_names(docs, "_mix") if "mix" in docs.columns else ["mix"]
    renamed = docs.withColumnRenamed("mix", original) if original != "mix" else docs
    planned = planned_copies(renamed, weights, most, seed)
    copies = F.array_repeat(F.lit(0), F.col("mix.copies").cast("int"))
    repeated = planned.withColumn(once, F.explode(copies)).drop("mix", once)
    return repeated.withColumnRenamed(original, "mix") if original != "mix" else repeated
