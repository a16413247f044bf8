"""Ingestion over a real directory across several runs, including a retry."""

from __future__ import annotations

import datetime as dt
import os
import time
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tripmart.sources import ingest
from tripmart.sources.files import DirectoryCatalog, SourceFile
from tripmart.sources.landing import read_landed


# Made up for the test: trips on a regular minute grid with cycling distances and fares.
def _trip_file(path: Path, n: int, start: int = 0, extra_column: bool = False) -> None:
    base = dt.datetime(2024, 1, 1)
    cols = {
        "tpep_pickup_datetime": [base + dt.timedelta(minutes=i) for i in range(start, start + n)],
        "tpep_dropoff_datetime": [base + dt.timedelta(minutes=i + 7) for i in range(start, start + n)],
        "trip_distance": [float(i % 13) for i in range(n)],
        "fare_amount": [5.0 + i for i in range(n)],
    }
    if extra_column:
        cols["cbd_congestion_fee"] = [0.75] * n
    types = {n: pa.timestamp("us") if "time" in n else pa.float64() for n in cols}
    pq.write_table(pa.table(cols, schema=pa.schema(types)), path)


@pytest.fixture()
def landing(tmp_path):
    src = tmp_path / "landing"
    src.mkdir()
    (src / "sub").mkdir()
    _trip_file(src / "a.parquet", 30)
    _trip_file(src / "b.parquet", 20, 100)
    _trip_file(src / "sub" / "deep.parquet", 5)
    (src / "notes.txt").write_text("delivery notes\n")
    (src / "x.PARQUET").write_bytes((src / "a.parquet").read_bytes())
    return src


def _run(spark, src, tmp_path, run_seq=None):
    return {
        r.file_name: r.landed_rows
        for r in ingest.incremental_ingest(
            spark,
            DirectoryCatalog(spark, str(src)),
            str(src),
            str(tmp_path / "raw"),
            str(tmp_path / "ledger"),
            str(tmp_path / "runs"),
            run_seq,
        ).collect()
    }


def test_runs_land_each_name_once(spark, landing, tmp_path):
    assert _run(spark, landing, tmp_path) == {"a.parquet": 30, "b.parquet": 20}

    _trip_file(landing / "c.parquet", 7, 200, extra_column=True)
    old = time.time() - 400 * 86400
    os.utime(landing / "c.parquet", (old, old))
    assert _run(spark, landing, tmp_path) == {"c.parquet": 7}

    assert _run(spark, landing, tmp_path) == {}

    _trip_file(landing / "a.parquet", 99, 500)
    assert _run(spark, landing, tmp_path) == {}

    (landing / "zero.parquet").write_bytes(b"")
    _trip_file(landing / "with space%20.parquet", 4, 800)
    _trip_file(landing / "a+b.parquet", 2, 900)
    assert _run(spark, landing, tmp_path) == {"zero.parquet": 0, "with space%20.parquet": 4, "a+b.parquet": 2}

    runs = ingest.read_runs(spark, str(tmp_path / "runs")).orderBy("run_seq").collect()
    assert [(r.run_seq, r.new_files, r.total_files) for r in runs] == [
        (1, 2, 2),
        (2, 1, 3),
        (3, 0, 3),
        (4, 0, 3),
        (5, 3, 6),
    ]
    assert all(r.run_at.microsecond == 0 for r in runs)
    raw = read_landed(spark, str(tmp_path / "raw"))
    counts = {r.source_file: r["count"] for r in raw.groupBy("source_file").count().collect()}
    assert counts == {"a.parquet": 30, "b.parquet": 20, "c.parquet": 7, "with space%20.parquet": 4, "a+b.parquet": 2}
    assert raw.filter(F.col("cbd_congestion_fee").isNotNull()).count() == 7
    ledger = ingest.ledger_names(ingest.read_ledger(spark, str(tmp_path / "ledger"))).collect()
    assert {r.file_name: r.times_recorded for r in ledger} == {
        "a.parquet": 1, "b.parquet": 1, "c.parquet": 1, "zero.parquet": 1, "with space%20.parquet": 1, "a+b.parquet": 1
    }


def test_hidden_names_are_landed_too(spark, landing, tmp_path):
    _trip_file(landing / "_under.parquet", 3, 700, extra_column=True)
    _trip_file(landing / ".dot.parquet", 2, 800)
    assert _run(spark, landing, tmp_path) == {"a.parquet": 30, "b.parquet": 20, "_under.parquet": 3, ".dot.parquet": 2}
    raw = read_landed(spark, str(tmp_path / "raw"))
    under = raw.filter(F.col("source_file") == "_under.parquet").collect()
    assert len(under) == 3 and all(r.cbd_congestion_fee == 0.75 for r in under)
    assert raw.schema["tpep_pickup_datetime"].dataType.simpleString() == "timestamp_ntz"
    first = raw.filter(F.col("source_file") == ".dot.parquet").orderBy("tpep_pickup_datetime").first()
    assert first.tpep_pickup_datetime == dt.datetime(2024, 1, 1) + dt.timedelta(minutes=800)


def test_retry_after_stop_lands_rows_once(spark, landing, tmp_path):
    _run(spark, landing, tmp_path)
    _trip_file(landing / "d.parquet", 11, 900)
    catalog = DirectoryCatalog(spark, str(landing))
    stopped = ingest.plan_run(spark, catalog.listing(), str(landing), str(tmp_path / "ledger"), str(tmp_path / "runs"))
    ingest.land_files(spark, catalog, stopped, str(tmp_path / "raw"))
    assert _run(spark, landing, tmp_path) == {"d.parquet": 11}
    raw = read_landed(spark, str(tmp_path / "raw"))
    assert raw.filter(F.col("source_file") == "d.parquet").count() == 11
    ledger = ingest.read_ledger(spark, str(tmp_path / "ledger"))
    assert ledger.filter(F.col("file_name") == "d.parquet").count() == 1
    assert ingest.read_runs(spark, str(tmp_path / "runs")).count() == 2


def test_an_empty_redelivery_before_a_retry_leaves_no_rows(spark, landing, tmp_path):
    catalog = DirectoryCatalog(spark, str(landing))
    stopped = ingest.plan_run(spark, catalog.listing(), str(landing), str(tmp_path / "ledger"), str(tmp_path / "runs"))
    ingest.land_files(spark, catalog, stopped, str(tmp_path / "raw"))
    _trip_file(landing / "a.parquet", 0)
    assert _run(spark, landing, tmp_path) == {"a.parquet": 0, "b.parquet": 20}
    assert {r.source_file for r in read_landed(spark, str(tmp_path / "raw")).collect()} == {"b.parquet"}


def test_a_stop_before_the_run_record_leaves_one_record_with_all_files(spark, landing, tmp_path):
    catalog = DirectoryCatalog(spark, str(landing))
    stopped = ingest.plan_run(spark, catalog.listing(), str(landing), str(tmp_path / "ledger"), str(tmp_path / "runs"))
    ingest.land_files(spark, catalog, stopped, str(tmp_path / "raw"))
    ingest.record_names(spark, stopped, str(tmp_path / "ledger"))
    _trip_file(landing / "late.parquet", 1)
    assert _run(spark, landing, tmp_path) == {"late.parquet": 1}
    assert _run(spark, landing, tmp_path) == {}
    runs = ingest.read_runs(spark, str(tmp_path / "runs")).orderBy("run_seq").collect()
    assert [(r.run_seq, r.new_files, r.total_files) for r in runs] == [(1, 3, 3), (2, 0, 3)]


def test_types_that_differ_between_files_fail_the_run(spark, tmp_path):
    pq.write_table(pa.table({"trip_distance": pa.array([1], pa.int32())}), tmp_path / "a.parquet")
    pq.write_table(pa.table({"trip_distance": pa.array([1.5])}), tmp_path / "_b.parquet")
    with pytest.raises(TypeError):
        _run(spark, tmp_path, tmp_path / "out")


def test_unreadable_file_fails_before_the_ledger(spark, landing, tmp_path):
    # Made up for the test: a file that claims to be Parquet but is not.
    (landing / "broken.parquet").write_bytes(b"PAR1 this is not really parquet PAR1")
    with pytest.raises(Exception):
        _run(spark, landing, tmp_path)
    assert ingest.read_ledger(spark, str(tmp_path / "ledger")).count() == 0
    assert ingest.read_runs(spark, str(tmp_path / "runs")).count() == 0


def test_missing_source_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        DirectoryCatalog(spark, str(tmp_path / "nowhere")).listing()


def test_stored_listings_select_direct_data_files(spark):
    from tripmart.sources.files import listing_root, source_files

    t0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up listing of a landing folder with notes, markers, partial uploads and subfolders.
    entries = [
        "/land/a.parquet", "/land/_b.parquet", "/land/.c.parquet", "/land/zero.parquet", "/land/x.PARQUET",
        "/land/y.parquet.tmp", "/land/_SUCCESS", "/land/notes.txt", "/land/archive/old.parquet",
        "/land/legacy/l.parquet", "/land/name with space .parquet",
    ]
    listing = spark.createDataFrame([(p, t0, 0 if "zero" in p else 10) for p in entries], "path string, modification_time timestamp, length bigint")
    assert listing_root(listing) == "/land"
    names = sorted(r.file_name for r in source_files(listing, "/land/").collect())
    assert names == sorted(["a.parquet", "_b.parquet", ".c.parquet", "zero.parquet", "name with space .parquet"])
    assert [r.file_name for r in source_files(listing, "hdfs://nn:9000/land/legacy").collect()] == ["l.parquet"]
    assert listing_root(listing.filter(F.lit(False))) == "/"


def test_names_with_pattern_characters_land_their_own_rows(spark, tmp_path):
    """Trip files made up for the test, named as patterns that would match one another."""
    names = ["t1.parquet", "t*.parquet", "t?.parquet", "t[1].parquet", "t{1}.parquet", "_T.parquet"]
    for i, name in enumerate(names):
        pq.write_table(pa.table({"Airport_fee" if name[0] == "_" else "airport_fee": [float(i)] * (i + 1)}), tmp_path / name)
    listed = {r["path"].rsplit("/", 1)[1]: r for r in DirectoryCatalog(spark, str(tmp_path)).listing().collect()}
    files = [SourceFile(path=listed[n]["path"], file_name=n, length=listed[n]["length"]) for n in names]
    rows = DirectoryCatalog(spark, str(tmp_path), schema="airport_fee double").rows(files).collect()
    assert sorted((r["source_file"], r["airport_fee"]) for r in rows) == sorted((n, float(i)) for i, n in enumerate(names) for _ in range(i + 1))
