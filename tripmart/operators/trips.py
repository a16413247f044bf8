"""Sampling and cleaning of raw trips.

``clean_trips`` keeps the four columns the star schema needs, turns both
times into session-zone timestamps, derives pickup date, duration and cost
per mile, and drops trips with a negative or missing distance or fare. It is
one narrow ``select``/``filter`` stage: no shuffle, and the validity filter is
written on raw columns so Catalyst pushes it into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions import columns as C

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
DISTANCE = "trip_distance"
FARE = "fare_amount"
RAW_COLUMNS = (PICKUP, DROPOFF, DISTANCE, FARE)

# Types of an empty raw or processed table, where no file gives them.
RAW_TRIP_SCHEMA = (
    f"{PICKUP} timestamp_ntz, {DROPOFF} timestamp_ntz, {DISTANCE} double, {FARE} double"
)
PROCESSED_SCHEMA = RAW_TRIP_SCHEMA + (
    ", pickup_datetime timestamp, dropoff_datetime timestamp, trip_duration_minutes double,"
    " cost_per_mile double, pickup_date date"
)

PROCESSED_COLUMNS = (
    PICKUP,
    DROPOFF,
    DISTANCE,
    FARE,
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_date",
    "trip_duration_minutes",
    "cost_per_mile",
)


def sample_trips(
    df: DataFrame,
    fraction: float = 0.1,
    seed: int | None = None,
    key: Sequence[str] | None = None,
) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    Without a ``key`` this is Bernoulli sampling; a ``seed`` repeats it for
    the same input files. With ``key`` columns the choice is a hash of the
    key and ``seed`` and repeats under any partitioning. ``fraction >= 1``
    returns ``df`` itself, so filters still push down to the scan.
    """
    if not 0.0 <= fraction:
        raise ValueError("fraction must be >= 0")
    if fraction >= 1.0:
        return df
    if key:
        text = F.concat_ws(":", F.lit(str(0 if seed is None else seed)), *[F.col(k).cast("string") for k in key])
        bucket = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
        return df.filter(bucket < F.lit(int(fraction * 2**32)))
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def project_trips(df: DataFrame) -> DataFrame:
    """Only the four raw columns cleaning needs."""
    return df.select(*RAW_COLUMNS)


def filter_valid_trips(df: DataFrame, distance: str = DISTANCE, fare: str = FARE) -> DataFrame:
    """Rows with distance and fare both >= 0; zero, -0.0 and NaN distance stay."""
    return df.filter(C.valid_trip(distance, fare))


def normalize_timestamps(df: DataFrame, pickup: str = PICKUP, dropoff: str = DROPOFF) -> DataFrame:
    """Add ``pickup_datetime`` and ``dropoff_datetime`` as timestamps.

    Works for ``timestamp``, ``timestamp_ntz`` and text inputs; unreadable
    text becomes null and no row is dropped.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns(
        {
            "pickup_datetime": C.to_trip_timestamp(pickup, types[pickup]),
            "dropoff_datetime": C.to_trip_timestamp(dropoff, types[dropoff]),
        }
    )


def enrich(df: DataFrame) -> DataFrame:
    """Add pickup_date, trip_duration_minutes and cost_per_mile."""
    return df.withColumns(
        {
            "pickup_date": C.pickup_date("pickup_datetime"),
            "trip_duration_minutes": C.trip_duration_minutes("pickup_datetime", "dropoff_datetime"),
            "cost_per_mile": C.cost_per_mile(FARE, DISTANCE),
        }
    )


def clean_trips(df: DataFrame) -> DataFrame:
    """Raw trips to processed trips; one row per valid trip, nothing deduplicated.

    Output columns are ``PROCESSED_COLUMNS``: the four raw columns unchanged,
    then the derived ones.
    """
    valid = filter_valid_trips(project_trips(df))
    return enrich(normalize_timestamps(valid)).select(*PROCESSED_COLUMNS)


def stage_counts(raw: DataFrame, processed_filter: Column | None = None) -> DataFrame:
    """One row: all rows of ``raw`` and the rows cleaning keeps, in one pass."""
    keep = C.valid_trip(DISTANCE, FARE) if processed_filter is None else processed_filter
    return raw.agg(
        F.count(F.lit(1)).alias("loaded_rows"),
        F.count_if(F.coalesce(keep, F.lit(False))).alias("processed_rows"),
    )
