"""Cleaning and star schema on hand-made trips with known results."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tripmart.operators import star
from tripmart.operators.trips import clean_trips, sample_trips, stage_counts

SCHEMA = "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, trip_distance double, fare_amount double"


def ts(text):
    return None if text is None else dt.datetime.fromisoformat(text)


# Made-up trips covering band edges, shared pickups, nulls, dropped rows and a repeat.
GOLDEN = [
    ("2024-01-05 06:00:00", "2024-01-05 06:10:30", 1.0, 10.0),
    ("2024-01-05 06:00:00", "2024-01-05 06:20:00", 3.0, 10.0),
    ("2024-01-05 05:59:59", "2024-01-05 06:00:00", 0.99, 3.0),
    ("2024-01-06 12:00:00", "2024-01-06 12:05:00", 0.0, 5.0),
    ("2024-01-07 18:00:00", "2024-01-07 17:50:00", 5.0, 0.0),
    ("2024-01-08 22:00:00", "2024-01-09 00:00:00", 10.0, 45.5),
    ("2024-01-08 11:59:59", None, 2.0, 2.01),
    (None, "2024-01-08 10:00:00", 1.0, 7.0),
    ("2024-01-08 09:00:00", "2024-01-08 09:10:00", -1.0, 5.0),
    ("2024-01-08 09:00:00", "2024-01-08 09:10:00", 2.0, -5.0),
    ("2024-01-08 09:00:00", "2024-01-08 09:10:00", None, 5.0),
    ("2024-01-08 09:00:00", "2024-01-08 09:10:00", 2.0, None),
    ("2024-01-05 06:00:00", "2024-01-05 06:10:30", 1.0, 10.0),
]


@pytest.fixture()
def golden(spark):
    rows = [(ts(p), ts(d), dist, fare) for p, d, dist, fare in GOLDEN]
    return spark.createDataFrame(rows, SCHEMA)


def test_clean_keeps_valid_rows_with_derived_columns(golden):
    out = {(r.tpep_pickup_datetime, r.trip_distance, r.fare_amount): r for r in clean_trips(golden).collect()}
    assert clean_trips(golden).count() == 9
    r = out[(ts("2024-01-08 11:59:59"), 2.0, 2.01)]
    assert r.cost_per_mile == 1.01 and r.trip_duration_minutes is None
    assert out[(ts("2024-01-06 12:00:00"), 0.0, 5.0)].cost_per_mile == 0.0
    assert out[(ts("2024-01-07 18:00:00"), 5.0, 0.0)].trip_duration_minutes == -10.0
    assert out[(ts("2024-01-05 05:59:59"), 0.99, 3.0)].trip_duration_minutes == 0.02
    assert out[(ts("2024-01-05 06:00:00"), 3.0, 10.0)].cost_per_mile == 3.33
    assert out[(None, 1.0, 7.0)].pickup_date is None


def test_star_schema_golden_keys(golden):
    time_dim, distance_dim, fact = star.star_schema(clean_trips(golden))
    times = {r.time_id: r for r in time_dim.collect()}
    assert sorted(times) == list(range(1, 8))
    assert times[1].pickup_datetime is None and times[1].time_of_day == "night" and times[1].day_type == "weekday"
    assert (times[2].hour_of_day, times[2].day_of_week, times[2].time_of_day, times[2].day_type) == (5, 6, "night", "weekend")
    assert (times[3].time_of_day, times[4].time_of_day, times[5].time_of_day) == ("morning", "afternoon", "evening")
    assert (times[5].day_of_week, times[5].day_type) == (1, "weekday")
    assert times[7].time_of_day == "night" and times[4].month == 1 and times[4].year == 2024
    dists = sorted((r.distance_id, r.trip_distance, r.distance_category) for r in distance_dim.collect())
    assert dists == [
        (1, 0.0, "Very Short"),
        (2, 0.99, "Very Short"),
        (3, 1.0, "Short"),
        (4, 2.0, "Short"),
        (5, 3.0, "Medium"),
        (6, 5.0, "Long"),
        (7, 10.0, "Very Long"),
    ]
    facts = fact.collect()
    assert len(facts) == 9
    assert len({r.trip_id for r in facts}) == 9
    got = sorted((r.time_id or 0, r.distance_id, r.trip_duration_minutes or 0.0, r.cost_per_mile) for r in facts)
    assert got == sorted(
        [
            (3, 3, 10.5, 10.0),
            (3, 5, 20.0, 3.33),
            (2, 2, 0.02, 3.03),
            (4, 1, 5.0, 0.0),
            (5, 6, -10.0, 0.0),
            (7, 7, 120.0, 4.55),
            (6, 4, 0.0, 1.01),
            (0, 3, 0.0, 7.0),
            (3, 3, 10.5, 10.0),
        ]
    )


def test_text_times_and_second_truncation(spark):
    # Made-up text times: junk, fractions, T separator, spaces, impossible and day-first dates.
    rows = [
        ("junk", "2024-01-01 00:00:01.1", 1.0, 1.0),
        ("2024-01-01 00:00:00.9", "2024-01-01 00:00:01.1", 1.0, 1.0),
        (" 2024-01-01T10:00:00 ", "2024-02-30 10:00:00", 1.0, 1.0),
        ("03/11/2022 14:05:09", "0000-00-00 00:00:00", 1.0, 1.0),
    ]
    df = spark.createDataFrame(rows, "tpep_pickup_datetime string, tpep_dropoff_datetime string, trip_distance double, fare_amount double")
    out = clean_trips(df).collect()
    assert len(out) == 4
    assert out[0].pickup_datetime is None
    assert out[1].trip_duration_minutes == 0.02
    assert out[2].pickup_datetime == dt.datetime(2024, 1, 1, 10) and out[2].dropoff_datetime is None
    assert out[3].pickup_datetime is None and out[3].dropoff_datetime is None


def test_durations_follow_session_zone(spark):
    row = [(dt.datetime(2024, 3, 10, 1, 50), dt.datetime(2024, 3, 10, 3, 10), 1.0, 1.0)]
    df = spark.createDataFrame(row, SCHEMA)
    assert clean_trips(df).first().trip_duration_minutes == 80.0
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert clean_trips(df).first().trip_duration_minutes == 20.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_nan_and_negative_zero_distances(spark):
    rows = [
        (dt.datetime(2023, 12, 31, 23, 59, 59), None, float("nan"), 5.0),
        (dt.datetime(2024, 2, 29), None, 0.0, 1.0),
        (dt.datetime(2024, 2, 29), None, -0.0, 1.0),
        (dt.datetime(2024, 2, 29), None, 4.0, 1.0),
    ]
    trips = clean_trips(spark.createDataFrame(rows, SCHEMA))
    assert trips.count() == 4
    nan_row = trips.filter(F.isnan("trip_distance")).first()
    assert math.isnan(nan_row.cost_per_mile)
    time_dim, distance_dim, fact = star.star_schema(trips)
    dists = sorted(distance_dim.collect(), key=lambda r: r.distance_id)
    assert len(dists) == 3 and dists[0].trip_distance == 0.0 and math.copysign(1, dists[0].trip_distance) == 1
    assert math.isnan(dists[-1].trip_distance) and dists[-1].distance_category == "Very Long"
    assert fact.filter(F.col("distance_id").isNull()).count() == 0
    parts = sorted((r.month, r.year) for r in time_dim.collect())
    assert parts == [(2, 2024), (12, 2023)]


def test_sampling(spark):
    df = spark.range(20000).withColumn("trip_distance", F.lit(1.0))
    assert sample_trips(df, 1.0) is df
    n = sample_trips(df, 0.1).count()
    assert abs(n - 2000) <= 5 * math.sqrt(0.09 * 20000) + 5
    keyed = sample_trips(df, 0.1, seed=42, key=["id"])
    assert keyed.count() == sample_trips(df.repartition(7), 0.1, seed=42, key=["id"]).count()
    assert set(r.id for r in keyed.collect()) <= set(range(20000))


def test_stage_counts(golden):
    row = stage_counts(golden).first()
    assert (row.loaded_rows, row.processed_rows) == (13, 9)
