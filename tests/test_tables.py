"""Table scans and sinks: schema drift, day layout, pruning and empty tables."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tripmart.operators.trips import PROCESSED_SCHEMA
from tripmart.sources.tables import (
    folder_file_stats,
    scan_merged_schema,
    scan_partitioned,
    sink_date_partitioned,
    sink_fact,
)


@pytest.fixture()
def tmp(tmp_path):
    return str(tmp_path)


def test_merge_adds_columns_and_matches_case(spark, tmp):
    spark.createDataFrame([(1, 2.0)], "a bigint, fee double").write.parquet(f"{tmp}/t/one")
    spark.createDataFrame([(2, 3.0, "x")], "a bigint, Fee double, extra string").write.parquet(f"{tmp}/t/two")
    df = scan_merged_schema(spark, f"{tmp}/t/one", f"{tmp}/t/two")
    assert len(df.columns) == 3 and df.count() == 2
    assert df.filter(F.col("extra").isNull()).count() == 1


def test_type_conflicts_raise_and_schema_helps(spark, tmp):
    spark.createDataFrame([(1,)], "a int").write.parquet(f"{tmp}/c/one")
    spark.createDataFrame([(2,)], "a bigint").write.parquet(f"{tmp}/c/two")
    with pytest.raises(Exception, match="(?i)merg|conflict|incompatible"):
        scan_merged_schema(spark, f"{tmp}/c/one", f"{tmp}/c/two").collect()
    assert scan_merged_schema(spark, f"{tmp}/c/one", f"{tmp}/c/two", schema="a bigint").count() == 2
    spark.createDataFrame([(1, 1)], "a bigint, b bigint").write.parquet(f"{tmp}/d/one")
    spark.createDataFrame([(2, 2.5)], "a bigint, b double").write.parquet(f"{tmp}/d/two")
    with pytest.raises(Exception, match="(?i)merg|conflict|incompatible"):
        scan_merged_schema(spark, f"{tmp}/d/one", f"{tmp}/d/two").collect()
    assert scan_merged_schema(spark, f"{tmp}/d/one", f"{tmp}/d/two", schema="a bigint").count() == 2


def _day_rows(spark, n, day):
    return spark.range(n).select(
        F.lit(day).cast("date").alias("pickup_date"), F.col("id").cast("double").alias("trip_distance")
    )


def test_day_layout_caps_rows_per_file(spark, tmp):
    df = _day_rows(spark, 25000, "2024-01-05").unionByName(
        spark.createDataFrame([(None, 1.0)], "pickup_date date, trip_distance double")
    )
    out = f"{tmp}/processed"
    sink_date_partitioned(df, out)
    assert any(p.name == "pickup_date=__HIVE_DEFAULT_PARTITION__" for p in Path(out).iterdir())
    stats = {r.pickup_date: r for r in folder_file_stats(spark, out).collect()}
    day = stats[dt.date(2024, 1, 5)]
    assert day.row_count == 25000 and day.max_file_rows <= 10000 and day.file_count >= 3
    assert stats[None].row_count == 1
    sink_date_partitioned(_day_rows(spark, 10, "2024-02-01"), out)
    assert [p.name for p in Path(out).iterdir() if p.is_dir()] == ["pickup_date=2024-02-01"]


def test_day_filter_prunes_folders(spark, tmp):
    out = f"{tmp}/processed"
    sink_date_partitioned(_day_rows(spark, 10, "2024-01-05").unionByName(_day_rows(spark, 10, "2024-01-06")), out)
    df = scan_partitioned(spark, out).filter(F.col("pickup_date") == F.lit("2024-01-06").cast("date"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and df.count() == 10
    assert df.columns[-1] == "pickup_date"


def test_empty_table_reads_with_schema(spark, tmp):
    Path(f"{tmp}/empty").mkdir()
    with pytest.raises(AnalysisException):
        scan_partitioned(spark, f"{tmp}/empty")
    assert scan_partitioned(spark, f"{tmp}/empty", empty_schema=PROCESSED_SCHEMA).count() == 0
    with pytest.raises(AnalysisException):
        scan_partitioned(spark, f"{tmp}/missing", empty_schema=PROCESSED_SCHEMA)


def test_fact_files_hold_contiguous_key_ranges(spark, tmp):
    fact = spark.range(5000).select((F.col("id") % 300).cast("int").alias("time_id"), F.col("id").alias("trip_id"))
    out = f"{tmp}/fact"
    # Small data would be coalesced into one file; keep the ranges apart to see them.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sink_fact(fact.repartition(6), out)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    ranges = (
        spark.read.parquet(out)
        .groupBy(F.col("_metadata.file_path"))
        .agg(F.min("time_id").alias("lo"), F.max("time_id").alias("hi"))
        .orderBy("lo")
        .collect()
    )
    assert len(ranges) > 1
    for a, b in zip(ranges, ranges[1:]):
        assert a.hi <= b.lo
    assert spark.read.parquet(out).count() == 5000
    sink_fact(fact, f"{tmp}/by_key", partition_by="time_id")
    assert len([p for p in Path(f"{tmp}/by_key").iterdir() if p.is_dir()]) == 300


def test_text_times_conflict_with_timestamps(spark, sf001):
    paths = [f"{sf001}/{name}.parquet" for name in ("trip_records", "recent_trip_records", "legacy_trip_records")]
    with pytest.raises(Exception, match="(?i)merg|conflict|incompatible"):
        scan_merged_schema(spark, *paths).collect()
    both = scan_merged_schema(spark, *paths[:2])
    assert both.count() == spark.read.parquet(paths[0]).count() + spark.read.parquet(paths[1]).count()
    assert len({c.lower() for c in both.columns}) == len(both.columns) == 21


@pytest.mark.parametrize("layout", ["clustered_fact_table", "single_shuffle_fact_table"])
def test_fact_layout_is_balanced_contiguous_and_splits_hot_keys(spark, tmp, layout):
    from tripmart.operators import star
    from tripmart.sources.tables import sink_clustered_fact

    # A made-up day of trips where one pickup second holds half of all trips.
    hot = spark.range(6000).select(F.lit("2024-01-05 08:00:00").cast("timestamp").alias("pickup_datetime"))
    rest = spark.range(6000).select((F.lit(1_704_441_600) + F.col("id") * 7).cast("timestamp").alias("pickup_datetime"))
    nulls = spark.range(1500).select(F.lit(None).cast("timestamp").alias("pickup_datetime"))
    trips = hot.unionByName(rest).unionByName(nulls)
    trips = trips.select(
        "pickup_datetime",
        (F.rand(3) * 20).alias("trip_distance"),
        F.lit(1.0).alias("trip_duration_minutes"),
        F.lit(5.0).alias("fare_amount"),
        F.lit(1.0).alias("cost_per_mile"),
    )
    trips.write.parquet(f"{tmp}/trips")
    trips = spark.read.parquet(f"{tmp}/trips")
    time_keys, time_dim, distance_dim = star.keyed_dimensions(trips)
    fact = getattr(star, layout)(trips, time_keys, distance_dim, rows_per_file=1000)
    sink_clustered_fact(fact, f"{tmp}/fact")
    stored = spark.read.parquet(f"{tmp}/fact")
    assert stored.count() == 13500 and stored.select(F.count_distinct("trip_id")).first()[0] == 13500
    files = (
        stored.groupBy(F.col("_metadata.file_path"))
        .agg(F.min("time_id").alias("lo"), F.max("time_id").alias("hi"), F.count(F.lit(1)).alias("n"))
        .collect()
    )
    assert len(files) >= 12 and max(f.n for f in files) <= 1100
    spans = sorted((f.lo if f.lo is not None else 0, f.hi if f.hi is not None else 0) for f in files)
    for a, b in zip(spans, spans[1:]):
        assert a[1] <= b[0]
    hot_id = time_dim.filter(F.col("pickup_datetime") == F.lit("2024-01-05 08:00:00").cast("timestamp")).first().time_id
    assert sum(1 for f in files if f.lo == hot_id == f.hi) >= 5
    unclustered = star.fact_table(trips, time_dim, distance_dim)
    cols = ["time_id", "distance_id", "trip_distance"]
    assert stored.select(cols).exceptAll(unclustered.select(cols)).count() == 0
    assert unclustered.select(cols).exceptAll(stored.select(cols)).count() == 0
    assert stored.filter(F.col("time_id").isNull()).count() == 1500


def test_fact_layout_needs_weighted_keys(spark, sf001):
    from tripmart.operators import star
    from tripmart.operators.trips import clean_trips

    trips = clean_trips(spark.read.parquet(f"{sf001}/trip_records.parquet"))
    time_dim, distance_dim = star.dimensions(trips)
    with pytest.raises(ValueError, match="keyed_dimensions"):
        star.single_shuffle_fact_table(trips, time_dim, distance_dim)
