"""Named tables of a trip warehouse folder.

A warehouse folder holds one Parquet table per name: the trip tables in
their three delivery formats, the landing-directory listings seen by
successive ingestion runs, the ledger of names recorded by earlier runs and
uploaded and landed files kept as bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TRIP_RECORDS = "trip_records"
RECENT_TRIP_RECORDS = "recent_trip_records"
LEGACY_TRIP_RECORDS = "legacy_trip_records"
LANDING_LISTING = "landing_listing"
INGEST_LEDGER = "ingest_ledger"
FILE_UPLOADS = "file_uploads"
LANDING_FILES = "landing_files"

#: Columns of a delivered trip file in the current and the newer format.
DELIVERY_SCHEMA = (
    "vendor_id int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, passenger_count bigint,"
    " trip_distance double, rate_code_id bigint, store_and_fwd_flag string, pu_location_id int, do_location_id int,"
    " payment_type bigint, fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double,"
    " improvement_surcharge double, total_amount double, congestion_surcharge double, airport_fee double,"
    " cbd_congestion_fee double"
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def current_format_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the current and newer delivery formats as one table.

    Columns are matched by name, ignoring case; columns a format lacks are
    null. Every row carries the ``source_file`` it was delivered in.
    """
    current = read_table(spark, folder, TRIP_RECORDS)
    recent = read_table(spark, folder, RECENT_TRIP_RECORDS)
    return current.unionByName(recent, allowMissingColumns=True)


def order_columns(df: DataFrame, first: list[str], last: list[str] = ()) -> DataFrame:
    """``first`` columns in that order (case-insensitive, named as given), then
    the others in their order, then ``last``."""
    by_lower = {c.lower(): c for c in df.columns}
    head = [F.col(by_lower[c.lower()]).alias(c) for c in first if c.lower() in by_lower]
    tail = [F.col(by_lower[c.lower()]).alias(c) for c in last if c.lower() in by_lower]
    taken = {c.lower() for c in first} | {c.lower() for c in last}
    middle = [F.col(c) for c in df.columns if c.lower() not in taken]
    return df.select(*head, *middle, *tail)
