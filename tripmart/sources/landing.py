"""The raw trip table: every landing in a folder of its own, and a manifest that says which one counts.

Landing files writes their rows into a new folder, one subfolder per file name,
and then commits one manifest row per file, also for files without rows. The
latest committed landing of a name is its content. So a redelivered file
replaces the earlier one whatever it holds, readers never see half a landing,
nothing is ever deleted, and a run that stops before its commit leaves no trace
in the table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.session import path_exists
from tripmart.sources.files import SOURCE_FILE
from tripmart.sources.tables import scan_merged_schema

MANIFEST_SCHEMA = "version long, landing string, file_name string, landed_rows long, digest string"
LANDING = "landing"


def rows_path(raw_path: str) -> str:
    return f"{raw_path.rstrip('/')}/rows"


def manifest_path(raw_path: str) -> str:
    return f"{raw_path.rstrip('/')}/manifest"


def start_table(spark: SparkSession, raw_path: str) -> None:
    """Start a raw table without landings, unless there is one."""
    if not path_exists(spark, manifest_path(raw_path)):
        spark.createDataFrame([], MANIFEST_SCHEMA).write.mode("append").parquet(manifest_path(raw_path))


def commits(spark: SparkSession, raw_path: str) -> DataFrame:
    """Every file of every committed landing; empty before the first."""
    if not path_exists(spark, manifest_path(raw_path)):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_path(raw_path))


def live_files(spark: SparkSession, raw_path: str) -> DataFrame:
    """The latest commit of each file name: what the raw table holds of it."""
    fields = [f.strip().split()[0] for f in MANIFEST_SCHEMA.split(",")]
    latest = commits(spark, raw_path).groupBy("file_name").agg(F.max(F.struct(*fields)).alias("m"))
    return latest.select(*[f"m.{f}" for f in fields])


def land_rows(spark: SparkSession, raw_path: str, files: DataFrame, rows: DataFrame | None) -> DataFrame:
    """Land ``files`` with their ``rows`` and commit them; ``(file_name, landed_rows)``.

    ``files`` has one row per ``file_name``, with an optional ``digest`` of its
    content; ``rows`` carries ``source_file``. Row counts come from the footers
    of what was written, at every size.
    """
    # Starts with a letter, so that folder names are never read as numbers.
    landing = f"v{uuid.uuid4().hex}"
    written = f"{rows_path(raw_path)}/{LANDING}={landing}"
    counts = spark.createDataFrame([], "file_name string, landed_rows long")
    if rows is not None:
        rows.write.partitionBy(SOURCE_FILE).parquet(written)
        stored = spark.read.schema(f"{SOURCE_FILE} string").parquet(written)
        counts = stored.groupBy(F.col(SOURCE_FILE).alias("file_name")).agg(F.count("*").alias("landed_rows"))
    version = (commits(spark, raw_path).agg(F.max("version")).first()[0] or 0) + 1
    digest = F.col("digest") if "digest" in files.columns else F.lit(None).cast("string").alias("digest")
    manifest = files.select("file_name", digest).join(counts, "file_name", "left").select(
        F.lit(version).cast("long").alias("version"),
        F.lit(landing).alias("landing"),
        "file_name",
        F.coalesce("landed_rows", F.lit(0)).cast("long").alias("landed_rows"),
        "digest",
    )
    # One manifest file a landing, so that its commit is one rename.
    manifest.coalesce(1).write.mode("append").parquet(manifest_path(raw_path))
    return commits(spark, raw_path).where(F.col("landing") == landing).select("file_name", "landed_rows")


def read_landed(
    spark: SparkSession,
    raw_path: str,
    schema: T.StructType | str | None = None,
    empty_schema: T.StructType | str | None = None,
) -> DataFrame:
    """The rows of each file's latest committed landing.

    Rows are only held against the landings (one row a run) and against the few
    files that a later landing replaced, never against all file names.
    """
    if not path_exists(spark, rows_path(raw_path)):
        if empty_schema is None and schema is None:
            raise FileNotFoundError(f"nothing has been landed in {raw_path}")
        return spark.createDataFrame([], schema if schema is not None else empty_schema)
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    if schema is not None:
        parts = [T.StructField(LANDING, T.StringType()), T.StructField(SOURCE_FILE, T.StringType())]
        schema = T.StructType([f for f in schema.fields if f.name not in (LANDING, SOURCE_FILE)] + parts)
    stored = scan_merged_schema(spark, rows_path(raw_path), schema=schema, empty_schema=empty_schema)
    if LANDING not in stored.columns:
        return stored
    every = commits(spark, raw_path)
    live = live_files(spark, raw_path).select("file_name", "landing")
    replaced = every.where("landed_rows > 0").join(live, ["file_name", "landing"], "left_anti")
    replaced = replaced.select("landing", F.col("file_name").alias(SOURCE_FILE))
    return (
        stored.join(every.select("landing").distinct(), "landing", "left_semi")
        .join(replaced, ["landing", SOURCE_FILE], "left_anti")
        .select(*[c for c in stored.columns if c != LANDING])
    )


def read_raw(
    spark: SparkSession,
    raw_path: str,
    schema: T.StructType | str | None = None,
    empty_schema: T.StructType | str | None = None,
) -> DataFrame:
    """The raw trips of a folder that ingestion landed files in, or of plain Parquet files."""
    if path_exists(spark, manifest_path(raw_path)):
        return read_landed(spark, raw_path, schema, empty_schema)
    return scan_merged_schema(spark, raw_path, schema=schema, empty_schema=empty_schema)
