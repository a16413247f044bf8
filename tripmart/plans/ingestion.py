"""Ingestion queries over a warehouse folder.

The warehouse stores what successive ingestion runs saw in the landing
directory (``landing_listing``, one listing per ``run_seq``) and the delivered
files' rows tagged with their file name (the trip tables). An
:class:`~tripmart.sources.files.InventoryCatalog` over those tables lets the
ingestion code run exactly as it would over the live directory. Runs write
their raw table, ledger and run log into fresh folders under the session's
checkpoint folder, starting from a copy of the stored ledger.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.plans.warehouse import (
    DELIVERY_SCHEMA,
    FILE_UPLOADS,
    INGEST_LEDGER,
    LANDING_FILES,
    LANDING_LISTING,
    LEGACY_TRIP_RECORDS,
    TRIP_RECORDS,
    current_format_trips,
    order_columns,
    read_table,
)
from tripmart.session import scratch_path
from tripmart.sources import ingest
from tripmart.sources.contents import ContentPaths, check_files, ingest_contents, reland_contents
from tripmart.sources.files import InventoryCatalog, bare_name, listing_root, source_files
from tripmart.sources.landing import read_landed
from tripmart.sources.validate import validate_contents

LEGACY_SUBFOLDER = "legacy"


@dataclass(frozen=True)
class IngestPaths:
    raw: str
    ledger: str
    runs: str


def landing_listing(spark: SparkSession, folder: str, run_seq: int | None = None) -> DataFrame:
    listing = read_table(spark, folder, LANDING_LISTING)
    return listing if run_seq is None else listing.filter(F.col("run_seq") == run_seq)


def landing_root(spark: SparkSession, folder: str) -> str:
    """The landing directory the stored listings were taken of."""
    return listing_root(read_table(spark, folder, LANDING_LISTING))


def landing_catalog(spark: SparkSession, folder: str, run_seq: int, rows: DataFrame | None = None) -> InventoryCatalog:
    """The landing directory as run ``run_seq`` saw it, with the delivered rows."""
    staged = current_format_trips(spark, folder) if rows is None else rows
    return InventoryCatalog(landing_listing(spark, folder, run_seq), staged)


def first_run_paths(spark: SparkSession, folder: str) -> IngestPaths:
    """Fresh raw, ledger and run-log folders; the ledger starts as the stored one."""
    paths = IngestPaths(
        raw=scratch_path(spark, "raw"), ledger=scratch_path(spark, "ledger"), runs=scratch_path(spark, "runs")
    )
    ingest.append_ledger(spark, read_table(spark, folder, INGEST_LEDGER), paths.ledger)
    return paths


def discovered_files(spark: SparkSession, folder: str) -> DataFrame:
    """For every run, the data files directly in the landing directory."""
    listing = landing_listing(spark, folder)
    return source_files(listing, landing_root(spark, folder)).select(
        "run_seq", "file_name", "length", "modification_time"
    )


def pending_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """For every run, the data files whose exact name the stored ledger lacks."""
    sources = source_files(landing_listing(spark, folder), landing_root(spark, folder))
    ledger = read_table(spark, folder, INGEST_LEDGER)
    return ingest.pending_files(sources, ledger).select("run_seq", "file_name")


def recorded_names(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct names in the stored ledger and how often each was recorded."""
    return ingest.ledger_names(ingest.read_ledger_table(read_table(spark, folder, INGEST_LEDGER)))


def first_run_record(spark: SparkSession, folder: str) -> DataFrame:
    """The run record that ingestion run 1 appends to the run log."""
    paths = first_run_paths(spark, folder)
    listing = landing_listing(spark, folder, 1)
    run = ingest.plan_run(spark, listing, landing_root(spark, folder), paths.ledger, paths.runs, 1)
    ingest.record_names(spark, run, paths.ledger)
    ingest.log_run(spark, run.run_seq, paths.ledger, paths.runs)
    return ingest.read_runs(spark, paths.runs).select("run_seq", "run_at", "new_files", "total_files")


def first_run_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table after run 1 lands its new files, read back."""
    paths = first_run_paths(spark, folder)
    catalog = landing_catalog(spark, folder, 1)
    run = ingest.plan_run(spark, catalog.listing(), landing_root(spark, folder), paths.ledger, paths.runs, 1)
    ingest.land_files(spark, catalog, run, paths.raw)
    staged = current_format_trips(spark, folder)
    raw = read_landed(spark, paths.raw, empty_schema=staged.schema)
    first = read_table(spark, folder, TRIP_RECORDS).columns
    return order_columns(raw, [c for c in first if c != "source_file"], ["source_file"])


def first_ingest_run(spark: SparkSession, folder: str) -> DataFrame:
    """Ingestion run 1: ``(file_name, landed_rows)`` of every new file."""
    paths = first_run_paths(spark, folder)
    return ingest.incremental_ingest(
        spark, landing_catalog(spark, folder, 1), landing_root(spark, folder), paths.raw, paths.ledger, paths.runs, 1
    )


def replayed_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs 1 to 8 in order, each against the ledger the earlier runs left.

    One row per run: new files, ledger size after the run and rows landed.
    """
    paths = first_run_paths(spark, folder)
    root = landing_root(spark, folder)
    staged = current_format_trips(spark, folder)
    run_seqs = [r[0] for r in landing_listing(spark, folder).select("run_seq").distinct().orderBy("run_seq").collect()]
    landed = []
    for seq in run_seqs:
        counts = ingest.incremental_ingest(
            spark, landing_catalog(spark, folder, seq, staged), root, paths.raw, paths.ledger, paths.runs, seq
        )
        landed.append((seq, counts.agg(F.coalesce(F.sum("landed_rows"), F.lit(0))).first()[0]))
    runs = ingest.read_runs(spark, paths.runs)
    rows = spark.createDataFrame(landed, "run_seq int, landed_rows bigint")
    return runs.join(rows, "run_seq").select("run_seq", "new_files", "total_files", "landed_rows")


def retried_first_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run 1 stopped after landing its data, then run again from the start.

    One row per new file of run 1: rows in the raw table after the retry and
    how often run 1 recorded its name in the ledger.
    """
    paths = first_run_paths(spark, folder)
    root = landing_root(spark, folder)
    catalog = landing_catalog(spark, folder, 1)
    stopped = ingest.plan_run(spark, catalog.listing(), root, paths.ledger, paths.runs, 1)
    ingest.land_files(spark, catalog, stopped, paths.raw)
    landed = ingest.incremental_ingest(spark, catalog, root, paths.raw, paths.ledger, paths.runs, 1)
    entries = (
        ingest.read_ledger(spark, paths.ledger)
        .filter(F.col("run_id") == ingest.run_id_for(1))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("ledger_entries"))
    )
    return landed.join(entries, "file_name", "left").select(
        "file_name", "landed_rows", F.coalesce("ledger_entries", F.lit(0)).cast("long").alias("ledger_entries")
    )


def legacy_ingest_run(spark: SparkSession, folder: str) -> DataFrame:
    """Ingestion run 1 over the legacy subfolder; text times land unchanged."""
    paths = first_run_paths(spark, folder)
    legacy_rows = read_table(spark, folder, LEGACY_TRIP_RECORDS)
    catalog = landing_catalog(spark, folder, 1, legacy_rows)
    source_dir = f"{landing_root(spark, folder)}/{LEGACY_SUBFOLDER}"
    return ingest.incremental_ingest(spark, catalog, source_dir, paths.raw, paths.ledger, paths.runs, 1)


def upload_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each uploaded file: readable Parquet or not, and the rows its footer declares."""
    return validate_contents(read_table(spark, folder, FILE_UPLOADS))


def new_file_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """For every run, the new files of the landing directory: readable or not, and the rows they declare."""
    files = read_table(spark, folder, LANDING_FILES)
    ledger = read_table(spark, folder, INGEST_LEDGER)
    # Runs see files of the same name, so each version is checked under its run and name.
    new = ingest.pending_files(source_files(files, listing_root(files)), ledger)
    checked = check_files(new.select(F.concat_ws("/", "run_seq", "file_name").alias("file_name"), "content"))
    run_seq = F.substring_index("file_name", "/", 1).cast("int").alias("run_seq")
    return checked.select(run_seq, bare_name("file_name").alias("file_name"), "is_valid", "row_count", "error")


def _content_runs(spark: SparkSession, folder: str, run_once) -> DataFrame:
    """The raw table after ``run_once`` went over the files of each run in order."""
    start = first_run_paths(spark, folder)
    paths = ContentPaths(start.raw, start.ledger, start.runs, rejected=scratch_path(spark, "rejected"))
    files, schema = read_table(spark, folder, LANDING_FILES), T.StructType.fromDDL(DELIVERY_SCHEMA)
    root = listing_root(files)
    for seq in [r[0] for r in files.select("run_seq").distinct().orderBy("run_seq").collect()]:
        run_once(spark, files.where(F.col("run_seq") == seq), root, paths, schema, seq)
    return read_landed(spark, paths.raw, empty_schema=f"{DELIVERY_SCHEMA}, source_file string")


def checked_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table after runs that land readable new files and report damaged ones until they come intact."""
    return _content_runs(spark, folder, ingest_contents)


def corrected_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table at the latest readable content of every file, after redeliveries under known names."""
    return _content_runs(spark, folder, reland_contents)
