"""What delivered trip files hold: a report on each file, and trips delivered more than once merged.

Input is one or more raw trip tables of different formats, each with its rows'
``source_file``. Rows are spread by their content, never by their file, so a
file that holds most of all rows is still shared out over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import columns as C
from tripmart.operators.trips import DISTANCE, FARE, normalize_timestamps
from tripmart.sources.files import SOURCE_FILE

#: What makes two delivered rows the same trip, beside their times.
TRIP_COLUMNS = (
    "vendor_id",
    "passenger_count",
    "trip_distance",
    "pu_location_id",
    "do_location_id",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
)


def delivery_quality(tables: Sequence[DataFrame]) -> DataFrame:
    """Per ``source_file``: all rows, those that cleaning keeps or drops and why, and repeated ones.

    Rows are repeated if they equal another one of their file and table in all
    columns; nulls are equal, and so are NaNs, and 0.0 and -0.0. They are told
    apart by 128 bits of hash, so that whole rows aren't shuffled.
    """
    parts = []
    for i, table in enumerate(tables):
        # A null leaves a hash as it is, so its place is hashed beside the value.
        content = [c for name in table.columns for c in (F.isnull(name), F.col(name))]
        missing = F.isnull(DISTANCE) | F.isnull(FARE)
        keep = F.coalesce(C.valid_trip(DISTANCE, FARE), F.lit(False))
        rows = normalize_timestamps(table).select(
            SOURCE_FILE,
            F.lit(i).alias("_table"),
            F.xxhash64(*content).alias("_one"),
            F.xxhash64(F.lit(1), *content).alias("_two"),
            keep.alias("kept"),
            missing.alias("missing"),
            F.isnull("pickup_datetime").alias("no_pickup"),
        )
        flags = ("kept", "missing", "no_pickup")
        parts.append(rows.groupBy(SOURCE_FILE, "_table", "_one", "_two", *flags).agg(F.count("*").alias("n")))
    distinct = reduce(DataFrame.unionByName, parts)
    count = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    return distinct.groupBy(SOURCE_FILE).agg(
        F.sum("n").alias("total_rows"),
        count(F.col("kept")).alias("kept_rows"),
        count(F.col("missing")).alias("missing_rows"),
        count(~F.col("kept") & ~F.col("missing")).alias("negative_rows"),
        count(F.col("no_pickup")).alias("no_pickup_rows"),
        (F.sum("n") - F.count("*")).alias("repeated_rows"),
    )


def merged_deliveries(tables: Sequence[DataFrame]) -> DataFrame:
    """One row per distinct trip, with its ``copies`` and the ``file_count`` of files that hold it.

    Trips are equal in :data:`TRIP_COLUMNS` and both times, whatever format and
    file they came in; nulls are equal, and so are NaNs, and 0.0 and -0.0 (shown
    as 0.0). No row is dropped.
    """
    times = ["pickup_datetime", "dropoff_datetime"]
    key = [TRIP_COLUMNS[0], *times, *TRIP_COLUMNS[1:]]
    rows = [normalize_timestamps(table).select(*key, SOURCE_FILE) for table in tables]
    # Copies within a file are summed up before the files are counted.
    in_files = reduce(DataFrame.unionByName, rows).groupBy(*key, SOURCE_FILE).agg(F.count("*").alias("copies"))
    return in_files.groupBy(*key).agg(F.sum("copies").alias("copies"), F.count("*").alias("file_count"))
