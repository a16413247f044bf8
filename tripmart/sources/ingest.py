"""Incremental, retry-safe ingestion of delivered trip files.

One run:

1. lists the source folder and keeps the data files directly in it;
2. drops names the ledger already holds (a changed file under a known name
   is skipped) and fixes that list of new files for the whole run;
3. lands the new files' rows in the raw table, partitioned by
   ``source_file``; landing a name again replaces its rows instead of adding
   to them (see :mod:`tripmart.sources.landing`);
4. appends the new names to the ledger, then
5. appends one run record, even when nothing was new.

Data is written before the ledger and the ledger before the run record, so a
run that stops part-way can simply be run again: files not yet in the ledger
are landed again and replace their own rows, and the record counts all names
that the ledger has from the run. The ledger and the run table are append-only
Parquet tables. A single writer per ledger is assumed.

Only file names reach the driver -- never rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.session import path_exists
from tripmart.sources.files import SourceFile, source_files
from tripmart.sources.landing import land_rows, start_table

LEDGER_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType(), False), T.StructField("run_id", T.StringType(), False)]
)
RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_seq", T.IntegerType(), False),
        T.StructField("run_id", T.StringType(), False),
        T.StructField("run_at", T.TimestampType(), False),
        T.StructField("new_files", T.LongType(), False),
        T.StructField("total_files", T.LongType(), False),
    ]
)
LANDED_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType(), False), T.StructField("landed_rows", T.LongType(), False)]
)


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """The ledger rows, with a declared schema; empty when there is no ledger yet."""
    if not path_exists(spark, ledger_path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)


def read_ledger_table(table: DataFrame) -> DataFrame:
    """An existing ledger-shaped table cast to the ledger schema."""
    return table.select(*[F.col(f.name).cast(f.dataType) for f in LEDGER_SCHEMA.fields])


def ledger_names(ledger: DataFrame) -> DataFrame:
    """One row per distinct recorded name, compared exactly, with how often it was recorded."""
    return ledger.groupBy("file_name").agg(F.count(F.lit(1)).alias("times_recorded"))


def append_ledger(spark: SparkSession, rows: DataFrame, ledger_path: str) -> None:
    """Append ``(file_name, run_id)`` rows to the ledger; earlier names stay."""
    read_ledger_table(rows).write.mode("append").parquet(ledger_path)


def read_runs(spark: SparkSession, runs_path: str) -> DataFrame:
    """The run records; empty when no run was logged yet."""
    if not path_exists(spark, runs_path):
        return spark.createDataFrame([], RUNS_SCHEMA)
    return spark.read.schema(RUNS_SCHEMA).parquet(runs_path)


def pending_files(sources: DataFrame, ledger: DataFrame) -> DataFrame:
    """Source files whose exact name the ledger lacks (left anti join)."""
    return sources.join(ledger.select("file_name").distinct(), "file_name", "left_anti")


@dataclass
class IngestRun:
    """What one run will land, fixed before anything is written."""

    run_seq: int
    run_id: str
    new_files: list[SourceFile]


def run_id_for(run_seq: int) -> str:
    return f"run-{run_seq:06d}"


def plan_run(
    spark: SparkSession,
    listing: DataFrame,
    source_dir: str,
    ledger_path: str,
    runs_path: str | None = None,
    run_seq: int | None = None,
) -> IngestRun:
    """Fix the new files of a run against the ledger as it is now.

    One aggregation over the listed and the recorded names gives the files
    that are listed and were never recorded. Only their names, paths and sizes
    reach the driver.
    """
    ledger = read_ledger(spark, ledger_path)
    listed = source_files(listing, source_dir).select(
        "file_name", F.col("path").cast("string"), F.col("length").cast("long"), F.lit(False).alias("_recorded")
    )
    recorded = ledger.select(
        "file_name", F.lit(None).cast("string").alias("path"), F.lit(None).cast("long").alias("length"),
        F.lit(True).alias("_recorded"),
    )
    per_name = (
        listed.unionByName(recorded)
        .groupBy("file_name")
        .agg(
            F.max("_recorded").alias("recorded"),
            F.first("path", ignorenulls=True).alias("path"),
            F.max("length").alias("length"),
        )
    )
    new = per_name.where(~F.col("recorded")).select("file_name", "path", "length").collect()
    if run_seq is None:
        last = read_runs(spark, runs_path).agg(F.max("run_seq")).first()[0] if runs_path else None
        run_seq = 1 if last is None else int(last) + 1
    files = sorted(
        (SourceFile(r["file_name"], r["path"], int(r["length"])) for r in new), key=lambda f: f.file_name
    )
    return IngestRun(run_seq=run_seq, run_id=run_id_for(run_seq), new_files=files)


def land_files(spark: SparkSession, catalog, run: IngestRun, raw_path: str) -> DataFrame:
    """Land the run's new files in the raw table; ``(file_name, landed_rows)``.

    A file replaces whatever was landed under its name; files without rows
    count 0. An unreadable file or a type conflict between the new files fails
    the run before anything is committed.
    """
    if not run.new_files:
        start_table(spark, raw_path)
        return spark.createDataFrame([], LANDED_SCHEMA)
    names = spark.createDataFrame([(f.file_name,) for f in run.new_files], "file_name string")
    return land_rows(spark, raw_path, names, catalog.rows(run.new_files))


def record_names(spark: SparkSession, run: IngestRun, ledger_path: str) -> None:
    """Append the run's new names to the ledger; nothing when nothing is new."""
    if not run.new_files:
        return
    rows = spark.createDataFrame([(f.file_name, run.run_id) for f in run.new_files], LEDGER_SCHEMA)
    # One file per run: the run's names are few, and the ledger is read every run.
    append_ledger(spark, rows.coalesce(1), ledger_path)


def log_run(spark: SparkSession, run_seq: int, ledger_path: str, runs_path: str) -> None:
    """Append the run record: time to the second, new files, ledger size after the run.

    New files are the names that the ledger has from this run and no earlier
    record of it counted. A run that stopped after writing to the ledger so
    still gets one record with all of its files.
    """
    own = F.col("run_id") == run_id_for(run_seq)
    recorded = read_ledger(spark, ledger_path).select("file_name", "run_id", F.lit(0).cast("long").alias("counted"))
    records = read_runs(spark, runs_path).select(F.lit(None).cast("string"), "run_id", "new_files")
    new_files = F.count_distinct(F.when(own, F.col("file_name"))) - F.coalesce(F.sum(F.when(own, F.col("counted"))), F.lit(0))
    now = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    record = recorded.union(records).agg(new_files.alias("new_files"), F.count_distinct("file_name").alias("total_files"))
    columns = {"run_seq": F.lit(run_seq), "run_id": F.lit(run_id_for(run_seq)), "run_at": F.lit(now)}
    record = record.withColumns(columns).select(*[F.col(f.name).cast(f.dataType) for f in RUNS_SCHEMA.fields])
    record.coalesce(1).write.mode("append").parquet(runs_path)


def incremental_ingest(
    spark: SparkSession,
    catalog,
    source_dir: str,
    raw_path: str,
    ledger_path: str,
    runs_path: str,
    run_seq: int | None = None,
) -> DataFrame:
    """One ingestion run; returns ``(file_name, landed_rows)`` of the new files.

    ``catalog`` supplies the listing and the files' rows: a
    :class:`~tripmart.sources.files.DirectoryCatalog` for a live folder, an
    :class:`~tripmart.sources.files.InventoryCatalog` for stored listings.
    """
    run = plan_run(spark, catalog.listing(), source_dir, ledger_path, runs_path, run_seq)
    landed = land_files(spark, catalog, run, raw_path)
    record_names(spark, run, ledger_path)
    log_run(spark, run.run_seq, ledger_path, runs_path)
    return landed
