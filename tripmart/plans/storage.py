"""Storage and job queries over a warehouse folder.

These write into fresh folders under the session's checkpoint folder and
return what they read back, so the layouts can be inspected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import star
from tripmart.operators.trips import PROCESSED_COLUMNS, PROCESSED_SCHEMA, clean_trips
from tripmart.plans.ingestion import first_run_paths, landing_catalog, landing_root
from tripmart.plans.jobs import (
    PipelinePaths,
    StarPaths,
    StarSchema,
    extend_star_schema,
    process_job,
    read_star_schema,
    rebuild_star_schema,
    run_all_stages,
    star_schema_job,
    write_star_tables,
)
from tripmart.plans.warehouse import RECENT_TRIP_RECORDS, TRIP_RECORDS, current_format_trips, read_table, table_path
from tripmart.session import scratch_path
from tripmart.sources.tables import (
    folder_file_stats,
    scan_partitioned,
    sink_date_partitioned,
    sink_clustered_fact,
    sink_dimension,
)


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean_trips(read_table(spark, folder, TRIP_RECORDS))


def processed_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Per pickup-date folder of the written processed table: rows, files, largest file."""
    out = scratch_path(spark, "processed")
    sink_date_partitioned(_clean(spark, folder), out)
    return folder_file_stats(spark, out)


def processed_read_back(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips written by pickup date and read back with the date from the folder names."""
    out = scratch_path(spark, "processed")
    sink_date_partitioned(_clean(spark, folder), out)
    return scan_partitioned(spark, out, empty_schema=PROCESSED_SCHEMA)


def time_dimension_read_back(spark: SparkSession, folder: str) -> DataFrame:
    """Both dimensions written unpartitioned; the time dimension read back."""
    time_dim, distance_dim = star.dimensions(_clean(spark, folder))
    time_out, distance_out = scratch_path(spark, "time_dimension"), scratch_path(spark, "distance_dimension")
    sink_dimension(time_dim, time_out)
    sink_dimension(distance_dim, distance_out)
    return spark.read.schema(time_dim.schema).parquet(time_out).select(*star.TIME_DIMENSION_COLUMNS)


def fact_read_back(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table written in time-key clustered files and read back."""
    out = scratch_path(spark, "fact_table")
    trips = _clean(spark, folder)
    time_keys, _, distance_dim = star.keyed_dimensions(trips)
    fact = star.single_shuffle_fact_table(trips, time_keys, distance_dim)
    sink_clustered_fact(fact, out)
    return spark.read.schema(fact.schema).parquet(out).select(*star.FACT_COLUMNS)


def _processed(spark: SparkSession, folder: str, fraction: float) -> DataFrame:
    out = scratch_path(spark, "processed")
    process_job(spark, table_path(folder, TRIP_RECORDS), out, fraction=fraction)
    return scan_partitioned(spark, out, empty_schema=PROCESSED_SCHEMA).select(*PROCESSED_COLUMNS)


def processed_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The processing job at its default 10% sample, its output read back."""
    return _processed(spark, folder, 0.1)


def processed_all(spark: SparkSession, folder: str) -> DataFrame:
    """The processing job with sampling off, its output read back."""
    return _processed(spark, folder, 1.0)


def _star_paths(spark: SparkSession) -> StarPaths:
    return StarPaths(
        time_dimension=scratch_path(spark, "time_dimension"),
        distance_dimension=scratch_path(spark, "distance_dimension"),
        fact_table=scratch_path(spark, "fact_table"),
    )


def modelled_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """The modelling job over the unsampled processed table; the fact table read back."""
    processed = scratch_path(spark, "processed")
    process_job(spark, table_path(folder, TRIP_RECORDS), processed, fraction=1.0)
    return star_schema_job(spark, processed, _star_paths(spark))


def pipeline_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """Ingestion run 1, processing at 10% and modelling in order; the fact table."""
    listing_runs = landing_catalog(spark, folder, run_seq=1)
    base = first_run_paths(spark, folder)
    paths = PipelinePaths(
        source_dir=landing_root(spark, folder),
        raw=base.raw,
        ledger=base.ledger,
        runs=base.runs,
        processed=scratch_path(spark, "processed"),
        star=_star_paths(spark),
    )
    return run_all_stages(spark, listing_runs, paths, fraction=0.1, run_seq=1)


def trips_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """The report on the star schema of the current-format trips, as the modelling job writes it."""
    out = _star_paths(spark)
    rebuild_star_schema(spark, _clean(spark, folder), out)
    tables = read_star_schema(spark, out)
    return star.trip_report(tables.fact_table, tables.time_dimension, tables.distance_dimension)


def extended_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table after newer-format trips were added to the star schema of the current ones."""
    out = _star_paths(spark)
    rebuild_star_schema(spark, _clean(spark, folder), out)
    recent = clean_trips(read_table(spark, folder, RECENT_TRIP_RECORDS))
    return extend_star_schema(spark, recent, out, load=RECENT_TRIP_RECORDS)


def _trips_by_day(tables: StarSchema, moment: str) -> DataFrame:
    """Trips and their summed distances by pickup date, both read through the dimensions."""
    by_key = tables.fact_table.groupBy("time_id", "distance_id").agg(F.count("*").alias("trips"))
    named = by_key.join(tables.time_dimension.select("time_id", "pickup_date"), "time_id", "left").join(
        tables.distance_dimension.select("distance_id", "trip_distance"), "distance_id", "left"
    )
    sums = named.groupBy("pickup_date").agg(
        F.sum("trips").alias("trips"), F.sum(F.col("trip_distance") * F.col("trips")).alias("total_distance")
    )
    return sums.select(F.lit(moment).alias("moment"), "*")


def days_around_a_stopped_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """What readers of the star schema see after a rebuild over more trips stopped, and after it was run again."""
    out = _star_paths(spark)
    rebuild_star_schema(spark, _clean(spark, folder), out)
    every = clean_trips(current_format_trips(spark, folder))
    # Stops after its tables are written and before it is complete.
    write_star_tables(spark, every, out.part("stopped"))
    stopped = _trips_by_day(read_star_schema(spark, out), "stopped")
    rebuild_star_schema(spark, every, out)
    return stopped.unionByName(_trips_by_day(read_star_schema(spark, out), "retried"))
