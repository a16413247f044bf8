"""Star schema queries over a warehouse folder.

Each query cleans the current-format trips (unsampled) and builds the part of
the star schema it is named for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import star
from tripmart.operators.trips import DROPOFF, PICKUP, clean_trips
from tripmart.plans.warehouse import LEGACY_TRIP_RECORDS, RECENT_TRIP_RECORDS, TRIP_RECORDS, read_table


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean_trips(read_table(spark, folder, TRIP_RECORDS))


def pickup_time_keys(spark: SparkSession, folder: str) -> DataFrame:
    """``(pickup_datetime, time_id)``: distinct pickup times ranked 1..N, null first."""
    return star.time_surrogate_key(star.distinct_times(_clean(spark, folder)))


def trip_distance_keys(spark: SparkSession, folder: str) -> DataFrame:
    """``(trip_distance, distance_id)``: distinct distances ranked 1..N, NaN last."""
    return star.distance_surrogate_key(star.distinct_distances(_clean(spark, folder)))


def trip_time_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The time dimension of the clean trips."""
    return star.time_dimension(_clean(spark, folder))


def trip_distance_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The distance dimension of the clean trips."""
    return star.distance_dimension(_clean(spark, folder))


def trips_with_time_key(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean trip with the ``time_id`` of its exact pickup time."""
    trips = _clean(spark, folder)
    keys = star.time_surrogate_key(star.distinct_times(trips))
    return star.lookup_time_key(trips, keys).select("pickup_datetime", "trip_distance", "fare_amount", "time_id")


def trips_with_distance_key(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean trip with the ``distance_id`` and band of its exact distance."""
    trips = _clean(spark, folder)
    return star.lookup_distance_key(trips, star.distance_dimension(trips)).select(
        "pickup_datetime", "trip_distance", "distance_id", "distance_category"
    )


def trip_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table of the clean trips."""
    return star.star_schema(_clean(spark, folder))[2]


def trip_id_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows, distinct trip ids and null trip ids of the fact table."""
    fact = trip_fact_table(spark, folder)
    return fact.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_distinct("trip_id").alias("distinct_trip_ids"),
        F.count_if(F.col("trip_id").isNull()).alias("null_trip_ids"),
    )


def all_formats_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips of all three delivery formats as one table.

    Each format is cleaned on its own (text times are parsed); the raw time
    columns, whose types differ between formats, are left out.
    """
    frames = [
        clean_trips(read_table(spark, folder, name)).drop(PICKUP, DROPOFF)
        for name in (TRIP_RECORDS, RECENT_TRIP_RECORDS, LEGACY_TRIP_RECORDS)
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def all_formats_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """One fact table over all three formats; keys rank across all years."""
    return star.star_schema(all_formats_trips(spark, folder))[2]
