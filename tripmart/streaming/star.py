"""Keep the star schema current as raw trip files arrive.

Keys are ranks over every trip seen so far, so one earlier pickup shifts
all later keys: each micro-batch appends its cleaned trips to the processed
table and then rebuilds both dimensions and the fact table together from all
processed trips. Each batch writes its trips into a folder named after the
batch id, replacing that folder, so a batch replayed after a restart
overwrites its own rows instead of adding them twice; the rebuild replaces
the star tables whole. Larger triggers (more files per batch) mean fewer
rebuilds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripmart.operators.trips import clean_trips
from tripmart.plans.jobs import StarPaths, rebuild_star_schema
from tripmart.sources.tables import BATCH_COLUMN
from tripmart.streaming.clean import processed_trips


def start_star_stream(
    spark: SparkSession,
    raw_dir: str,
    raw_schema: T.StructType | str,
    processed_path: str,
    out: StarPaths,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; with ``available_now`` it stops once every file is in."""

    def update(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{processed_path}/{BATCH_COLUMN}={batch_id}")
        rebuild_star_schema(spark, processed_trips(spark, processed_path), out)

    reader = spark.readStream.schema(raw_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = clean_trips(reader.parquet(raw_dir)).writeStream.foreachBatch(update)
    writer = writer.option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
