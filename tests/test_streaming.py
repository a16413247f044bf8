"""Streams survive restarts without duplicating or losing rows."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tripmart.operators import star
from tripmart.operators.trips import clean_trips
from tripmart.plans.jobs import StarPaths, read_star_schema
from tripmart.sources import ingest
from tripmart.sources.files import InventoryCatalog
from tripmart.streaming.clean import append_batch, processed_trips, start_clean_stream
from tripmart.streaming.ingest import landed_since, start_ingest_stream
from tripmart.streaming.star import start_star_stream

RAW = "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, trip_distance double, fare_amount double"


# Made up for the test: trips on a regular minute grid with cycling distances and fares.
def _file(folder, name, n, start, late=False):
    base = dt.datetime(2023, 10, 1) if late else dt.datetime(2024, 1, 1)
    pq.write_table(
        pa.table(
            {
                "tpep_pickup_datetime": [base + dt.timedelta(minutes=11 * i) for i in range(start, start + n)],
                "tpep_dropoff_datetime": [base + dt.timedelta(minutes=11 * i + 4) for i in range(start, start + n)],
                "trip_distance": [float(i % 9) - 1 for i in range(n)],
                "fare_amount": [2.5] * n,
            }
        ),
        folder / name,
    )


def test_clean_stream_restarts_without_duplicates(spark, tmp_path):
    raw = tmp_path / "raw"
    raw.mkdir()
    _file(raw, "b.parquet", 300, 0)
    _file(raw, "a.parquet", 200, 300, late=True)
    args = (spark, str(raw), RAW, str(tmp_path / "processed"), str(tmp_path / "ckpt"))
    start_clean_stream(*args, max_files_per_trigger=1).awaitTermination()
    start_clean_stream(*args, max_files_per_trigger=1).awaitTermination()
    _file(raw, "c.parquet", 100, 900)
    start_clean_stream(*args).awaitTermination()
    got = processed_trips(spark, str(tmp_path / "processed"))
    expected = clean_trips(spark.read.schema(RAW).parquet(str(raw)))
    assert got.count() == expected.count()
    assert got.select(expected.columns).exceptAll(expected).count() == 0


def test_star_stream_equals_batch_star_schema(spark, tmp_path):
    raw = tmp_path / "raw"
    raw.mkdir()
    for k in range(3):
        _file(raw, f"f{k}.parquet", 150, 150 * k)
    out = StarPaths(*(str(tmp_path / n) for n in ("t", "d", "f")))
    args = (spark, str(raw), RAW, str(tmp_path / "processed"), out, str(tmp_path / "ckpt"))
    start_star_stream(*args, max_files_per_trigger=2).awaitTermination()
    _file(raw, "early.parquet", 50, 0, late=True)
    start_star_stream(*args, max_files_per_trigger=2).awaitTermination()
    fact = read_star_schema(spark, out).fact_table
    batch_fact = star.star_schema(clean_trips(spark.read.schema(RAW).parquet(str(raw))))[2]
    measures = ["time_id", "distance_id", "trip_distance", "trip_duration_minutes", "fare_amount", "cost_per_mile"]
    assert fact.count() == batch_fact.count()
    assert fact.select(measures).exceptAll(batch_fact.select(measures)).count() == 0
    assert fact.select(F.count_distinct("trip_id")).first()[0] == fact.count()


def test_ingest_stream_lands_each_name_once(spark, tmp_path):
    listing_schema = "run_seq int, path string, modification_time timestamp, length bigint"
    snaps = tmp_path / "snapshots"
    rows = spark.createDataFrame(
        [(1, 1.0, "x.parquet"), (2, 2.0, "x.parquet"), (3, 3.0, "y.parquet")],
        "vendor_id int, trip_distance double, source_file string",
    )
    t0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    listings = [
        [(1, "/land/x.parquet", t0, 10), (1, "/land/notes.txt", t0, 3)],
        [(2, "/land/x.parquet", t0 + dt.timedelta(days=2), 99), (2, "/land/y.parquet", t0 - dt.timedelta(days=900), 10)],
    ]
    paths = {k: str(tmp_path / k) for k in ("raw", "ledger", "runs", "ckpt")}
    for listing in listings:
        spark.createDataFrame(listing, listing_schema).coalesce(1).write.mode("append").parquet(str(snaps))
        start_ingest_stream(
            spark, str(snaps), InventoryCatalog(None, rows), "/land", paths["raw"], paths["ledger"], paths["runs"],
            paths["ckpt"], snapshot_schema=listing_schema,
        ).awaitTermination()
    landed = {r.file_name: r.landed_rows for r in landed_since(spark, paths["ledger"], paths["raw"], spark.createDataFrame([], "file_name string")).collect()}
    assert landed == {"x.parquet": 2, "y.parquet": 1}
    assert ingest.read_runs(spark, paths["runs"]).count() == 2


def test_replayed_batch_replaces_its_own_rows(spark, tmp_path):
    raw = tmp_path / "raw"
    raw.mkdir()
    _file(raw, "a.parquet", 120, 0)
    batch = clean_trips(spark.read.schema(RAW).parquet(str(raw)))
    out = str(tmp_path / "processed")
    append_batch(batch, 0, out)
    append_batch(batch, 1, out)
    append_batch(batch, 1, out)
    assert processed_trips(spark, out).count() == 2 * batch.count()
