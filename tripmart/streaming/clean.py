"""Clean raw trip files as they arrive.

A stateless stream: every new file's rows are cleaned with the batch operator
and appended to the processed table, one folder per pickup date. Each
micro-batch is written as an ordinary batch job: rows are rebalanced on the
date (adaptive execution splits a day holding a large share of the rows) and
land in ``pickup_date=<day>/stream_batch=<id>`` folders with dynamic
overwrite, the layout that the batch job writes too, so a stream can go on from
its table. A batch replayed after a restart therefore replaces exactly its
own folders, and the checkpoint records which files each batch took, so rows
are neither repeated nor lost. There is no watermark: late trips are kept
whatever their age.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripmart.operators.trips import PROCESSED_COLUMNS, PROCESSED_SCHEMA, clean_trips
from tripmart.sources.tables import BATCH_COLUMN, DEFAULT_MAX_ROWS_PER_FILE, scan_partitioned


def append_batch(
    batch: DataFrame, batch_id: int, processed_path: str, max_rows_per_file: int = DEFAULT_MAX_ROWS_PER_FILE
) -> None:
    """Write one micro-batch of processed trips; a rerun replaces its own folders."""
    (
        batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        .hint("rebalance", "pickup_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", max_rows_per_file)
        .partitionBy("pickup_date", BATCH_COLUMN)
        .parquet(processed_path)
    )


def processed_trips(spark: SparkSession, processed_path: str) -> DataFrame:
    """Every trip the stream has appended, without the batch folder column."""
    return scan_partitioned(spark, processed_path, empty_schema=PROCESSED_SCHEMA).select(*PROCESSED_COLUMNS)


def start_clean_stream(
    spark: SparkSession,
    raw_dir: str,
    raw_schema: T.StructType | str,
    processed_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; with ``available_now`` it stops once every file is in."""
    reader = spark.readStream.schema(raw_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    cleaned = clean_trips(reader.parquet(raw_dir))
    writer = cleaned.writeStream.foreachBatch(
        lambda batch, batch_id: append_batch(batch, batch_id, processed_path)
    ).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
