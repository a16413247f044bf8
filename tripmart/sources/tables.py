"""Reading and writing the raw, processed, dimension and fact tables.

All tables are plain Parquet folders addressed by path. Writers replace the
whole table (static overwrite) unless stated otherwise.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_MAX_ROWS_PER_FILE = 10000
#: Folder level below each day of the processed table: the stream batch that wrote it, or REBUILT for the batch job.
BATCH_COLUMN = "stream_batch"
REBUILT = -1


def _holds_no_data(err: AnalysisException) -> bool:
    """Spark found the folder but no data file to take a schema from."""
    return "UNABLE_TO_INFER_SCHEMA" in str(err)


def scan_merged_schema(
    spark: SparkSession,
    *paths: str,
    schema: T.StructType | str | None = None,
    empty_schema: T.StructType | str | None = None,
) -> DataFrame:
    """Read Parquet files or folders as one table over the union of their columns.

    Columns are matched by name (case-insensitively under Spark's default
    resolution) and are null where a file lacks them. Conflicting types raise
    instead of being guessed. With an explicit ``schema`` no footers are
    merged: only its columns are read. ``empty_schema`` is used for a folder
    that exists but holds no data file yet; a missing folder always raises.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read.option("mergeSchema", "true")
    try:
        return reader.parquet(*paths)
    except AnalysisException as err:
        if empty_schema is None or not _holds_no_data(err):
            raise
        return spark.read.schema(empty_schema).parquet(*paths)


def scan_partitioned(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    empty_schema: T.StructType | str | None = None,
) -> DataFrame:
    """Read a partitioned table, recovering partition columns from folder names.

    The partition column comes last; a default-partition folder reads as
    null. A filter on the partition column only lists matching folders. Give
    ``schema`` to skip inference, or ``empty_schema`` for the case that the
    table holds no files yet.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as err:
        if empty_schema is None or not _holds_no_data(err):
            raise
        return spark.read.schema(empty_schema).parquet(path)


def sink_date_partitioned(
    df: DataFrame,
    path: str,
    partition_col: str = "pickup_date",
    max_rows_per_file: int = DEFAULT_MAX_ROWS_PER_FILE,
    batch: int | None = None,
) -> None:
    """Replace the table at ``path`` with one folder per ``partition_col`` value.

    With ``batch``, each of them has one folder named after it, as in a table
    that streams append to.

    Every earlier folder is removed (static overwrite), null values go to the
    default partition folder and no file holds more than
    ``max_rows_per_file`` rows. Rows are first rebalanced on the partition
    column: each day is written by few tasks, so the table does not end up
    with one small file per input task and day, and adaptive execution splits
    a day that holds a large share of the rows.
    """
    levels = [partition_col]
    if batch is not None:
        df, levels = df.withColumn(BATCH_COLUMN, F.lit(batch).cast("long")), [partition_col, BATCH_COLUMN]
    (
        df.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("maxRecordsPerFile", max_rows_per_file)
        .partitionBy(*levels)
        .parquet(path)
    )


def sink_dimension(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned dimension table."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)


def sink_fact(
    df: DataFrame,
    path: str,
    cluster_col: str = "time_id",
    tie_col: str | None = "trip_id",
    partition_by: str | None = None,
) -> None:
    """Replace the fact table, its files clustered by ``cluster_col``.

    For a fact table built here, :func:`sink_clustered_fact` with
    :func:`tripmart.operators.star.clustered_fact_table` gives the same layout
    without a sampling pass. For any other input, the rows are range-partitioned on ``(cluster_col, tie_col)``
    and sorted within each file, so each file holds a contiguous range of
    keys, readers can skip files by min/max statistics, and a key shared by
    many rows is still spread over several files. ``partition_by`` writes one
    folder per value instead, which for a per-timestamp key makes one folder
    per distinct time.
    """
    writer_df = df
    if partition_by is None:
        order = [cluster_col] + ([tie_col] if tie_col else [])
        writer_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    writer = writer_df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by is not None:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def sink_clustered_fact(df: DataFrame, path: str) -> None:
    """Replace the fact table with ``df`` as it is partitioned, one file per partition.

    For a fact table already laid out by
    :func:`tripmart.operators.star.clustered_fact_table`.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)


def folder_file_stats(spark: SparkSession, path: str, partition_col: str = "pickup_date") -> DataFrame:
    """Per partition folder: row_count, file_count and max_file_rows.

    Only the file names and the partition column are read, so Parquet answers
    from footers without touching data pages.
    """
    files = spark.read.parquet(path).select(partition_col, F.col("_metadata.file_path").alias("_file"))
    per_file = files.groupBy(partition_col, "_file").agg(F.count(F.lit(1)).alias("_rows"))
    return per_file.groupBy(partition_col).agg(
        F.sum("_rows").alias("row_count"),
        F.count(F.lit(1)).alias("file_count"),
        F.max("_rows").alias("max_file_rows"),
    )
