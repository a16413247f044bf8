"""Continuous ingestion driven by listing snapshots of the landing directory.

Each snapshot (rows of ``path, modification_time, length``, as a directory
listing gives them) that arrives in the snapshot folder triggers one
ingestion run over it: data files directly in the source folder whose names
the ledger lacks are landed, recorded and logged, exactly as a batch run
does. Because the ledger decides what is new, a file is landed with the
content it had when first seen, whatever its modification time, and a file
replaced later under the same name is not landed again. A micro-batch that is
replayed after a restart finds its names already recorded (or lands them
again over their own partial rows), so the result is the same however often
the stream is stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart.sources import ingest
from tripmart.sources.files import LISTING_SCHEMA
from tripmart.sources.landing import live_files


class _SnapshotCatalog:
    def __init__(self, listing: DataFrame, rows_source):
        self._listing = listing
        self._rows_source = rows_source

    def listing(self) -> DataFrame:
        return self._listing

    def rows(self, files):
        return self._rows_source.rows(files)


def start_ingest_stream(
    spark: SparkSession,
    snapshot_dir: str,
    rows_source,
    source_dir: str,
    raw_path: str,
    ledger_path: str,
    runs_path: str,
    checkpoint_path: str,
    snapshot_schema=LISTING_SCHEMA,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; one ingestion run per arriving snapshot file.

    ``rows_source`` supplies the rows of the files to land (its ``rows``
    method, as on the catalogs in :mod:`tripmart.sources.files`).
    """

    def run_batch(snapshot: DataFrame, batch_id: int) -> None:
        catalog = _SnapshotCatalog(snapshot, rows_source)
        ingest.incremental_ingest(spark, catalog, source_dir, raw_path, ledger_path, runs_path)

    snapshots = (
        spark.readStream.schema(snapshot_schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(snapshot_dir)
    )
    writer = snapshots.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def landed_since(spark: SparkSession, ledger_path: str, raw_path: str, known: DataFrame) -> DataFrame:
    """``(file_name, landed_rows)`` of every name that the ledger has gained on the names in ``known``."""
    gained = ingest.read_ledger(spark, ledger_path).select("file_name").distinct().join(known, "file_name", "left_anti")
    landed = live_files(spark, raw_path).select("file_name", "landed_rows")
    return gained.join(landed, "file_name", "left").select("file_name", F.coalesce("landed_rows", F.lit(0)).cast("long").alias("landed_rows"))
