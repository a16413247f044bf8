"""Stream queries over a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.plans.ingestion import first_run_paths, landing_catalog, landing_listing, landing_root
from tripmart.plans.warehouse import current_format_trips
from tripmart.session import scratch_path
from tripmart.sources import ingest
from tripmart.streaming.clean import processed_trips
from tripmart.streaming.process import start_process_stream


def processed_landings(spark: SparkSession, folder: str) -> DataFrame:
    """The processed table of a stream that follows all ingestion runs of the landing directory.

    The stream is stopped and started again halfway through the runs.
    """
    paths, root, staged = first_run_paths(spark, folder), landing_root(spark, folder), current_format_trips(spark, folder)
    processed, progress, checkpoint = (scratch_path(spark, n) for n in ("processed", "progress", "stream-checkpoint"))
    runs = [r[0] for r in landing_listing(spark, folder).select("run_seq").distinct().orderBy("run_seq").collect()]
    for i, seq in enumerate(runs, 1):
        catalog = landing_catalog(spark, folder, seq, staged)
        ingest.incremental_ingest(spark, catalog, root, paths.raw, paths.ledger, paths.runs, seq)
        if i in (len(runs) // 2, len(runs)):
            start_process_stream(spark, paths.raw, processed, progress, checkpoint).awaitTermination()
    return processed_trips(spark, processed)
