"""Queries whose values are partly open, checked on what is fixed."""

from __future__ import annotations

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_sql, duckdb_rows
from tripmart.plans import cleaning, ingestion, storage
from tripmart.plans.reference_sql import load

MEASURES = ["time_id", "distance_id", "trip_distance", "trip_duration_minutes", "fare_amount", "cost_per_mile"]


def test_day_layout_counts_and_laws(spark, sf001):
    layout = storage.processed_layout(spark, sf001)
    assert_matches_sql(layout.select("pickup_date", "row_count"), load("processed_day_counts"), sf001)
    for r in layout.collect():
        assert r.max_file_rows <= 10000 and r.file_count >= math.ceil(r.row_count / 10000)


def test_run_summary_counts(spark, sf001):
    record = ingestion.first_run_record(spark, sf001)
    assert_matches_sql(record.select("run_seq", "new_files", "total_files"), load("first_run_counts"), sf001)
    assert record.first().run_at.microsecond == 0


def test_sample_share_per_file(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    trips = spark.read.parquet(f"{folder}/trip_records.parquet")
    sizes = {r.source_file: r["count"] for r in trips.groupBy("source_file").count().collect()}
    kept = {r.source_file: r["count"] for r in cleaning.sampled_trip_records(spark, folder).groupBy("source_file").count().collect()}
    for name, size in sizes.items():
        assert abs(kept.get(name, 0) - 0.1 * size) <= 5 * math.sqrt(0.09 * size) + 5
    assert cleaning.sampled_trip_records(spark, folder).exceptAll(trips).count() == 0


def test_upload_verdicts_match_pyarrow(spark, sf001):
    verdicts = {r.path: (r.is_valid, r.row_count) for r in ingestion.upload_verdicts(spark, sf001).collect()}
    uploads = pq.read_table(f"{sf001}/file_uploads.parquet").to_pylist()
    assert len(verdicts) == len(uploads)
    for u in uploads:
        data = u["content"]
        try:
            ok = data[:4] == b"PAR1" and data[-4:] == b"PAR1"
            rows = pq.read_metadata(pa.BufferReader(data)).num_rows if ok else None
        except Exception:
            ok, rows = False, None
        assert verdicts[u["path"]] == ((True, rows) if ok else (False, None))


def test_run_replay_is_cumulative(spark, sf001):
    names, rows = duckdb_rows(load("replayed_runs"), sf001)
    totals = [r[names.index("total_files")] for r in sorted(rows)]
    assert totals == sorted(totals)
