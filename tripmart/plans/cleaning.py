"""Cleaning queries over a warehouse folder: valid, sampled and cleaned trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators.deliveries import delivery_quality, merged_deliveries
from tripmart.operators.trips import (
    DROPOFF,
    PICKUP,
    clean_trips,
    filter_valid_trips,
    normalize_timestamps,
    sample_trips,
    stage_counts,
)
from tripmart.plans.warehouse import (
    LEGACY_TRIP_RECORDS,
    RECENT_TRIP_RECORDS,
    TRIP_RECORDS,
    order_columns,
    read_table,
    table_path,
)
from tripmart.sources.tables import scan_merged_schema


def clean_trip_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid current-format trip with pickup date, duration and cost per mile."""
    return clean_trips(read_table(spark, folder, TRIP_RECORDS))


def clean_legacy_trip_records(spark: SparkSession, folder: str) -> DataFrame:
    """Older-format trips cleaned alike; their text times are parsed, raw text kept."""
    return clean_trips(read_table(spark, folder, LEGACY_TRIP_RECORDS))


def legacy_trip_times(spark: SparkSession, folder: str) -> DataFrame:
    """The text times of older-format trips next to their parsed timestamps."""
    legacy = read_table(spark, folder, LEGACY_TRIP_RECORDS).select(PICKUP, DROPOFF)
    return normalize_timestamps(legacy)


def valid_trip_records(spark: SparkSession, folder: str) -> DataFrame:
    """Current-format trips whose distance and fare are both zero or more."""
    return filter_valid_trips(read_table(spark, folder, TRIP_RECORDS))


def sampled_trip_records(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int | None = None) -> DataFrame:
    """About ``fraction`` of current-format trips, chosen at random before cleaning."""
    return sample_trips(read_table(spark, folder, TRIP_RECORDS), fraction, seed)


def trip_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows loaded and rows kept by cleaning, counted in one pass."""
    return stage_counts(read_table(spark, folder, TRIP_RECORDS))


def merged_trip_records(spark: SparkSession, folder: str) -> DataFrame:
    """Current and newer-format trip files read as one table over the union of columns."""
    first = table_path(folder, TRIP_RECORDS)
    merged = scan_merged_schema(spark, first, table_path(folder, RECENT_TRIP_RECORDS))
    return order_columns(merged, spark.read.parquet(first).columns)


def _delivered(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in (TRIP_RECORDS, RECENT_TRIP_RECORDS, LEGACY_TRIP_RECORDS)]


def delivered_file_quality(spark: SparkSession, folder: str) -> DataFrame:
    """For every delivered file, the rows that cleaning keeps, those it drops and why, and repeated ones."""
    return delivery_quality(_delivered(spark, folder))


def distinct_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips of all formats, each once, with the number of rows and files it was delivered in."""
    return merged_deliveries(_delivered(spark, folder))
