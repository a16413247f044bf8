"""The processing stage as a stream over what ingestion lands.

The stream follows the commits of the raw table, not its files: each commit
names the files that a run landed, so half a landing is never seen and a file
counts once, even if a retried run lands it again. Each micro-batch cleans the
rows of its new files and appends them to the day-partitioned processed table,
in folders of its own that a replay replaces. Then it records the files it took.

A corrected file that is landed later under a known name does not change days
that were processed before; rebuild these with
:func:`tripmart.plans.jobs.process_job`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripmart.operators.trips import PROCESSED_SCHEMA, RAW_TRIP_SCHEMA, clean_trips
from tripmart.session import materialize, observed_count, path_exists
from tripmart.sources.files import SOURCE_FILE
from tripmart.sources.landing import LANDING, MANIFEST_SCHEMA, manifest_path, rows_path, start_table
from tripmart.sources.tables import BATCH_COLUMN
from tripmart.streaming.clean import append_batch

PROGRESS_SCHEMA = f"file_name string, landing string, loaded_rows long, processed_rows long, {BATCH_COLUMN} long"


def read_progress(spark: SparkSession, progress_path: str) -> DataFrame:
    """The files each batch took; ``loaded_rows`` and ``processed_rows`` are the batch's totals."""
    if not path_exists(spark, progress_path):
        return spark.createDataFrame([], PROGRESS_SCHEMA)
    return spark.read.schema(PROGRESS_SCHEMA).parquet(progress_path)


def process_landings(
    spark: SparkSession,
    landed: DataFrame,
    batch_id: int,
    raw_path: str,
    processed_path: str,
    progress_path: str,
    raw_schema: str = RAW_TRIP_SCHEMA,
) -> None:
    """Append the trips of newly landed files; files that an earlier batch took are left out."""
    taken = read_progress(spark, progress_path).where(F.col(BATCH_COLUMN) < batch_id).select("file_name")
    latest = landed.groupBy("file_name").agg(F.max(F.struct("version", "landing", "landed_rows")).alias("m"))
    fresh = latest.join(taken, "file_name", "left_anti").select("file_name", "m.landing", "m.landed_rows")
    fresh = materialize(fresh, "fresh-files")
    # One name for each ingestion run in the batch.
    landings = [r[0] for r in fresh.where("landed_rows > 0").select("landing").distinct().collect()]
    loaded, processed = Observation("loaded"), Observation("processed")
    if landings:
        schema = T.StructType.fromDDL(f"{raw_schema}, {LANDING} string, {SOURCE_FILE} string")
        reader = spark.read.schema(schema).option("basePath", rows_path(raw_path))
        rows = reader.parquet(*[f"{rows_path(raw_path)}/{LANDING}={landing}" for landing in landings])
        rows = rows.join(fresh.select("landing", F.col("file_name").alias(SOURCE_FILE)), [LANDING, SOURCE_FILE], "left_semi")
        trips = clean_trips(rows.observe(loaded, F.count(F.lit(1)).alias("n"))).observe(processed, F.count(F.lit(1)).alias("n"))
        append_batch(trips, batch_id, processed_path)
    elif not path_exists(spark, processed_path):
        append_batch(spark.createDataFrame([], PROCESSED_SCHEMA), batch_id, processed_path)
    totals = [F.lit(observed_count(o) if landings else 0).cast("long") for o in (loaded, processed)]
    record = fresh.select("file_name", "landing", totals[0].alias("loaded_rows"), totals[1].alias("processed_rows"))
    record.coalesce(1).write.mode("overwrite").parquet(f"{progress_path}/{BATCH_COLUMN}={batch_id}")


def start_process_stream(
    spark: SparkSession,
    raw_path: str,
    processed_path: str,
    progress_path: str,
    checkpoint_path: str,
    raw_schema: str = RAW_TRIP_SCHEMA,
    max_runs_per_trigger: int = 100,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; with ``available_now`` it stops once every committed landing is in."""

    def update(landed: DataFrame, batch_id: int) -> None:
        process_landings(spark, landed, batch_id, raw_path, processed_path, progress_path, raw_schema)

    start_table(spark, raw_path)
    commits = spark.readStream.schema(MANIFEST_SCHEMA).option("maxFilesPerTrigger", max_runs_per_trigger)
    writer = commits.parquet(manifest_path(raw_path)).writeStream.foreachBatch(update)
    writer = writer.option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
