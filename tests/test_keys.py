"""Dense ordered keys equal a global row_number under any partitioning."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tripmart.operators.keys import dense_ordered_key


@pytest.mark.parametrize("partitions,ranges", [(1, None), (5, 3), (13, 16)])
def test_matches_global_window(spark, partitions, ranges):
    rng = random.Random(partitions)
    values = [rng.uniform(-5, 50) for _ in range(3000)] + [None, float("nan"), 0.0]
    values = list({("nan" if isinstance(v, float) and math.isnan(v) else v): v for v in values}.values())
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(partitions)
    got = dense_ordered_key(df, "v", "k", num_ranges=ranges)
    expected = df.withColumn("k", F.row_number().over(Window.orderBy("v")))
    rows = sorted(got.collect(), key=lambda r: r.k)
    assert [r.k for r in rows] == list(range(1, len(values) + 1))
    assert got.schema["k"].dataType.simpleString() == "int"
    assert got.exceptAll(expected.select("v", F.col("k").cast("int"))).count() == 0
    assert rows[0].v is None and math.isnan(rows[-1].v)


def test_skewed_bucket_is_spread(spark):
    # A single day holding most of the distinct values still splits over several ranges.
    df = spark.range(20000).select((F.lit(1_700_000_000) + F.col("id") % 5000 + F.when(F.col("id") < 15000, 0).otherwise(F.col("id") * 100)).cast("timestamp").alias("t")).distinct()
    keyed = dense_ordered_key(df, "t", "k", num_ranges=8)
    assert keyed.agg(F.min("k"), F.max("k"), F.count_distinct("k")).first() == (1, df.count(), df.count())


@pytest.mark.parametrize("ranges", [1, 4, 11])
def test_weighted_running_totals(spark, ranges):
    rng = random.Random(ranges)
    rows = [(float(v), rng.randint(1, 50)) for v in range(0, 4000, 3)] + [(None, 7)]
    df = spark.createDataFrame(rows, "v double, w long").repartition(5)
    got = dense_ordered_key(df, "v", "k", num_ranges=ranges, weight_col="w")
    expected = df.withColumn(
        "w_before",
        F.coalesce(F.sum("w").over(Window.orderBy("v").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    assert got.select("v", "w", "w_before").exceptAll(expected.select("v", "w", "w_before")).count() == 0
    assert got.count() == len(rows)
