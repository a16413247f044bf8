"""The processing and modelling jobs, and the three stages run in order.

Each job reads and writes Parquet folders given by the caller and raises on
any error, so a failed stage stops whatever runs after it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions import columns as C
from tripmart.operators import star
from tripmart.operators.keys import dense_ordered_key
from tripmart.operators.trips import PROCESSED_SCHEMA, RAW_TRIP_SCHEMA, clean_trips, sample_trips
from tripmart.session import observed_count, path_exists
from tripmart.sources.ingest import incremental_ingest
from tripmart.sources.landing import read_raw
from tripmart.sources.tables import (
    DEFAULT_MAX_ROWS_PER_FILE,
    REBUILT,
    scan_partitioned,
    sink_date_partitioned,
    sink_dimension,
    sink_clustered_fact,
    sink_fact,
)


@dataclass(frozen=True)
class ProcessResult:
    """Row counts of one processing run."""

    loaded_rows: int
    processed_rows: int


def process_job(
    spark: SparkSession,
    raw_path: str,
    processed_path: str,
    fraction: float = 0.1,
    seed: int | None = None,
    schema: T.StructType | str | None = None,
    max_rows_per_file: int = DEFAULT_MAX_ROWS_PER_FILE,
) -> ProcessResult:
    """Raw trips to the day-partitioned processed table.

    Reads the raw folder with merged schemas, keeps a ``fraction`` sample
    (1.0 keeps everything), cleans and enriches it and replaces the processed
    table. Loaded and processed rows are counted by observations during the
    single write job rather than by extra scans.
    """
    raw = read_raw(spark, raw_path, schema=schema, empty_schema=RAW_TRIP_SCHEMA)
    loaded = Observation("loaded_rows")
    processed = Observation("processed_rows")
    trips = clean_trips(sample_trips(raw.observe(loaded, F.count(F.lit(1)).alias("n")), fraction, seed))
    trips = trips.observe(processed, F.count(F.lit(1)).alias("n"))
    sink_date_partitioned(trips, processed_path, max_rows_per_file=max_rows_per_file, batch=REBUILT)
    return ProcessResult(loaded_rows=observed_count(loaded), processed_rows=observed_count(processed))


PUBLISHED_SCHEMA = "sequence long, part string, last_trip_id long"


@dataclass(frozen=True)
class StarPaths:
    """Folders of the star schema tables; each has a subfolder for every part written."""

    time_dimension: str
    distance_dimension: str
    fact_table: str

    @property
    def published(self) -> str:
        """The one table that says which parts readers see."""
        return f"{self.fact_table}/published"

    def part(self, name: str) -> StarPaths:
        return StarPaths(*[f"{p}/part={name}" for p in (self.time_dimension, self.distance_dimension, self.fact_table)])


class StarSchema(NamedTuple):
    """The three tables as they stood at one moment."""

    time_dimension: DataFrame
    distance_dimension: DataFrame
    fact_table: DataFrame


def published_parts(spark: SparkSession, out: StarPaths) -> list[Row]:
    """The parts of the latest complete build, with its sequence number; one for each load since a rebuild."""
    if not path_exists(spark, out.published):
        return []
    rows = spark.read.schema(PUBLISHED_SCHEMA).parquet(out.published)
    return rows.where(F.col("sequence") == rows.agg(F.max("sequence")).first()[0]).collect()


def read_star_schema(spark: SparkSession, out: StarPaths) -> StarSchema:
    """The three tables of the latest complete build, whatever is being written meanwhile."""
    parts = [out.part(r["part"]) for r in published_parts(spark, out)]
    if not parts:
        raise FileNotFoundError(f"no star schema has been completed in {out.fact_table}")
    folders = ([getattr(p, name) for p in parts] for name in StarSchema._fields)
    columns = (star.TIME_DIMENSION_COLUMNS, star.DISTANCE_DIMENSION_COLUMNS, star.FACT_COLUMNS)
    return StarSchema(*[spark.read.parquet(*f).select(*c) for f, c in zip(folders, columns)])


def publish(spark: SparkSession, out: StarPaths, part: str, earlier: Sequence[Row] = ()) -> None:
    """Let readers see ``part``, beside the ``earlier`` parts that it adds to.

    All three tables change over with this one small file.
    """
    last = spark.read.parquet(out.part(part).fact_table).agg(F.max("trip_id")).first()[0]
    sequence = max((r["sequence"] for r in published_parts(spark, out)), default=0) + 1
    rows = [(sequence, r["part"], r["last_trip_id"]) for r in earlier] + [(sequence, part, last)]
    spark.createDataFrame(rows, PUBLISHED_SCHEMA).coalesce(1).write.mode("append").parquet(out.published)


def star_schema_job(
    spark: SparkSession,
    processed_path: str,
    out: StarPaths,
    fact_partition_by: str | None = None,
    weekend_days=C.WEEKEND_DAYS,
    processed_schema: T.StructType | str | None = None,
    fact_rows_per_file: int = star.DEFAULT_FACT_ROWS_PER_FILE,
) -> DataFrame:
    """Processed trips to the time and distance dimensions and the fact table.

    The three tables are rebuilt together from one read of the processed
    table, since keys are ranks and shift when earlier values arrive. Returns
    the fact table as written.
    """
    trips = scan_partitioned(spark, processed_path, processed_schema, empty_schema=PROCESSED_SCHEMA)
    return rebuild_star_schema(spark, trips, out, fact_partition_by, weekend_days, fact_rows_per_file)


def rebuild_star_schema(
    spark: SparkSession,
    trips: DataFrame,
    out: StarPaths,
    fact_partition_by: str | None = None,
    weekend_days=C.WEEKEND_DAYS,
    fact_rows_per_file: int = star.DEFAULT_FACT_ROWS_PER_FILE,
) -> DataFrame:
    """Build the three tables from ``trips`` and, once all are written, let them replace the earlier ones.

    A build that stops midway changes nothing for readers, and can be run again
    as it is. Earlier builds stay in their folders, for those still reading
    them. ``trips`` must be read from files (the fact's ``trip_id`` is assigned
    on that scan).
    """
    part = uuid.uuid4().hex
    write_star_tables(spark, trips, out.part(part), fact_partition_by, weekend_days, fact_rows_per_file)
    publish(spark, out, part)
    return read_star_schema(spark, out).fact_table


def write_star_tables(
    spark: SparkSession,
    trips: DataFrame,
    out: StarPaths,
    fact_partition_by: str | None = None,
    weekend_days=C.WEEKEND_DAYS,
    fact_rows_per_file: int = star.DEFAULT_FACT_ROWS_PER_FILE,
) -> None:
    """Write both dimensions, then the fact table joined to them as written."""
    time_keys, time_dim, distance_dim = star.keyed_dimensions(trips, weekend_days)
    sink_dimension(time_dim, out.time_dimension)
    sink_dimension(distance_dim, out.distance_dimension)
    written_distance = spark.read.schema(distance_dim.schema).parquet(out.distance_dimension)
    if fact_partition_by is None:
        # Keys come from the same stored ranking the written time dimension was derived from.
        fact = star.single_shuffle_fact_table(trips, time_keys, written_distance, fact_rows_per_file)
        sink_clustered_fact(fact, out.fact_table)
    else:
        written_time = spark.read.schema(time_dim.schema).parquet(out.time_dimension)
        fact = star.fact_table(trips, written_time, written_distance)
        sink_fact(fact, out.fact_table, partition_by=fact_partition_by)


def extend_star_schema(spark: SparkSession, trips: DataFrame, out: StarPaths, load: str, weekend_days=C.WEEKEND_DAYS) -> DataFrame:
    """Add ``trips`` to a star schema without changing a key or fact that it has; the whole fact table.

    New pickup times and distances are numbered on from the highest key of their
    dimension, in order, so keys need not follow the order of time over several
    loads. ``load`` names the load: one that stopped can be run again, and one
    that is complete adds nothing the second time. ``trips`` must be read from
    files.
    """
    earlier, current = published_parts(spark, out), read_star_schema(spark, out)
    if load in {r["part"] for r in earlier}:
        return current.fact_table
    keys, part = star.distinct_keys(trips), out.part(load)
    parts = []
    for values, known, column, key, from_keys, folder in (
        (keys.pickup_times.select("pickup_datetime"), current.time_dimension, "pickup_datetime", "time_id",
         lambda keyed: star.time_dimension_from_keys(keyed, weekend_days), part.time_dimension),
        (keys.distances, current.distance_dimension, "trip_distance", "distance_id",
         star.distance_dimension_from_keys, part.distance_dimension),
    ):
        there = known.select(F.col(column).alias("_known"))
        new = values.join(there, values[column].eqNullSafe(there["_known"]), "left_anti")
        highest = known.agg(F.max(key)).first()[0] or 0
        keyed = dense_ordered_key(new, column, key).withColumn(key, (F.col(key) + highest).cast("int"))
        sink_dimension(from_keys(keyed), folder)
        parts.append(known.unionByName(spark.read.schema(known.schema).parquet(folder)))
    last = max((r["last_trip_id"] for r in earlier if r["last_trip_id"] is not None), default=-1)
    fact = star.fact_table(trips, *parts).withColumn("trip_id", F.col("trip_id") + F.lit(last + 1))
    sink_fact(fact, part.fact_table)
    publish(spark, out, load, earlier)
    return read_star_schema(spark, out).fact_table


@dataclass(frozen=True)
class PipelinePaths:
    """Folders of a whole pipeline."""

    source_dir: str
    raw: str
    ledger: str
    runs: str
    processed: str
    star: StarPaths


def run_all_stages(
    spark: SparkSession,
    catalog,
    paths: PipelinePaths,
    fraction: float = 0.1,
    seed: int | None = None,
    run_seq: int | None = None,
) -> DataFrame:
    """Ingest, process and model in order; the first failing stage raises.

    Returns the fact table as written. All stages share one processed table,
    so dimensions and facts come from the same sample.
    """
    incremental_ingest(spark, catalog, paths.source_dir, paths.raw, paths.ledger, paths.runs, run_seq=run_seq)
    process_job(spark, paths.raw, paths.processed, fraction=fraction, seed=seed)
    return star_schema_job(spark, paths.processed, paths.star)
