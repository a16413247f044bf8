"""Ingestion of files given as bytes, and the processing stream over what it lands."""

from __future__ import annotations

import datetime as dt
import io

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.compare import canonical
from tripmart.operators.trips import PROCESSED_COLUMNS, clean_trips
from tripmart.plans import ingestion
from tripmart.plans.jobs import process_job
from tripmart.plans.warehouse import DELIVERY_SCHEMA
from tripmart.sources import ingest
from tripmart.sources.contents import ContentPaths, ingest_contents, reland_contents
from tripmart.sources.landing import commits, read_landed
from tripmart.streaming.clean import processed_trips
from tripmart.streaming.process import read_progress, start_process_stream

COLUMNS = [f.split()[0] for f in DELIVERY_SCHEMA.split(", ")]


def _decoded(content: bytes) -> pa.Table | None:
    """The file's rows, or None if it isn't readable."""
    try:
        return pq.read_table(io.BytesIO(content))
    except Exception:
        return None


def _expected_rows(files: list, known: set[str], replace: bool) -> list[tuple]:
    """The raw table after all runs, from plain Python over the files."""
    raw: dict[str, list[tuple]] = {}
    for seq in sorted({f.run_seq for f in files}):
        for f in [f for f in files if f.run_seq == seq]:
            folder, name = f.path.rsplit("/", 1)
            table = _decoded(bytes(f.content))
            if folder != "/data/taxi/landing" or not name.endswith(".parquet") or table is None or (not replace and name in known):
                continue
            own = {c.lower(): table[c].to_pylist() for c in table.column_names}
            raw[name] = [tuple(own[c][i] if c in own else None for c in COLUMNS) + (name,) for i in range(len(table))]
            known = known | {name}
    return [r for rows in raw.values() for r in rows]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("replace", [False, True])
def test_raw_table_after_all_runs_equals_plain_python(spark, data_dir, folder_name, replace):
    folder = str(data_dir / folder_name)
    files = spark.read.parquet(f"{folder}/landing_files.parquet").collect()
    known = {r.file_name for r in spark.read.parquet(f"{folder}/ingest_ledger.parquet").collect()}
    query = ingestion.corrected_raw_rows if replace else ingestion.checked_raw_rows
    rows = query(spark, folder)
    assert rows.columns == [*COLUMNS, "source_file"]
    expected = _expected_rows(files, known, replace)
    assert expected and canonical(rows.collect()) == canonical(expected)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_verdicts_on_new_files_equal_plain_python(spark, data_dir, folder_name):
    folder = str(data_dir / folder_name)
    known = {r.file_name for r in spark.read.parquet(f"{folder}/ingest_ledger.parquet").collect()}
    expected = {}
    for f in spark.read.parquet(f"{folder}/landing_files.parquet").collect():
        parent, name = f.path.rsplit("/", 1)
        if parent == "/data/taxi/landing" and name.endswith(".parquet") and name not in known:
            table = _decoded(bytes(f.content))
            expected[f.run_seq, name] = (table is not None, None if table is None else len(table))
    found = ingestion.new_file_verdicts(spark, folder).collect()
    assert {(r.run_seq, r.file_name): (r.is_valid, r.row_count) for r in found} == expected and len(found) == len(expected)
    assert all((r.error is None) == r.is_valid for r in found)


# Deliveries made up for the tests: trips a minute apart with a distance of their own for each file.
def _delivery(rows: int, distance: float, start: int = 0) -> bytes:
    times = [dt.datetime(2024, 5, 1) + dt.timedelta(minutes=start + i) for i in range(rows)]
    table = pa.table(
        {
            "tpep_pickup_datetime": pa.array(times, pa.timestamp("us")),
            "tpep_dropoff_datetime": pa.array(times, pa.timestamp("us")),
            "Trip_Distance": pa.array([distance] * rows, pa.float64()),
            "fare_amount": pa.array([9.0] * rows, pa.float64()),
        }
    )
    out = io.BytesIO()
    pq.write_table(table, out)
    return out.getvalue()


@pytest.fixture()
def paths(tmp_path):
    return ContentPaths(*[str(tmp_path / name) for name in ("raw", "ledger", "runs", "rejected")])


def _listed(spark, contents: dict[str, bytes]):
    now = dt.datetime(2024, 5, 2)
    rows = [(f"/land/{name}", now, len(c), c) for name, c in contents.items()]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")


def _distances(spark, paths) -> dict[str, list[float]]:
    rows = read_landed(spark, paths.raw, empty_schema=f"{DELIVERY_SCHEMA}, source_file string").collect()
    return {n: [r.trip_distance for r in rows if r.source_file == n] for n in {r.source_file for r in rows}}


def test_damaged_files_are_reported_and_land_once_redelivered(spark, paths):
    schema = T.StructType.fromDDL(DELIVERY_SCHEMA)
    good, damaged = _delivery(2, 1.0), _delivery(3, 2.0)[:-20]
    run = lambda contents, seq: ingest_contents(spark, _listed(spark, contents), "/land", paths, schema, seq)
    run({"a*.parquet": good, "b.parquet": damaged, "c.parquet": b""}, 1)
    assert _distances(spark, paths) == {"a*.parquet": [1.0, 1.0]}
    run({"a*.parquet": _delivery(5, 7.0), "b.parquet": _delivery(3, 2.0), "c.parquet": b""}, 2)
    assert _distances(spark, paths) == {"a*.parquet": [1.0, 1.0], "b.parquet": [2.0] * 3}
    rejected = {(r.run_seq, r.file_name) for r in spark.read.parquet(paths.rejected).collect()}
    assert rejected == {(1, "b.parquet"), (1, "c.parquet"), (2, "c.parquet")}
    runs = ingest.read_runs(spark, paths.runs).orderBy("run_seq").collect()
    assert [(r.new_files, r.total_files) for r in runs] == [(1, 1), (1, 2)]


def test_the_latest_readable_version_wins_and_a_rerun_changes_nothing(spark, paths):
    schema = T.StructType.fromDDL(DELIVERY_SCHEMA)
    run = lambda contents, seq: reland_contents(spark, _listed(spark, contents), "/land", paths, schema, seq).count()
    run({"a.parquet": _delivery(2, 1.0), "b.parquet": _delivery(2, 1.5), "c.parquet": _delivery(1, 3.0)}, 1)
    second = {"a.parquet": _delivery(0, 0.0), "b.parquet": b"PAR1 damaged", "d.parquet": _delivery(1, 4.0)}
    assert run(second, 2) == 3
    expected = {"b.parquet": [1.5, 1.5], "c.parquet": [3.0], "d.parquet": [4.0]}
    assert _distances(spark, paths) == expected
    landings = commits(spark, paths.raw).count()
    assert run(second, 3) == 1 and commits(spark, paths.raw).count() == landings
    assert _distances(spark, paths) == expected


def test_processing_stream_counts_each_landed_file_once(spark, paths, tmp_path):
    schema = T.StructType.fromDDL(DELIVERY_SCHEMA)
    out, progress, checkpoint = (str(tmp_path / n) for n in ("processed", "progress", "checkpoint"))

    def land(contents: dict[str, bytes], seq: int) -> None:
        ingest_contents(spark, _listed(spark, contents), "/land", paths, schema, seq)

    def stream() -> None:
        start_process_stream(spark, paths.raw, out, progress, checkpoint).awaitTermination()

    # The batch job's table is there already; its day stays.
    spark.range(1).select(
        F.lit(dt.datetime(2023, 1, 1)).cast("timestamp_ntz").alias("tpep_pickup_datetime"),
        F.lit(dt.datetime(2023, 1, 1)).cast("timestamp_ntz").alias("tpep_dropoff_datetime"),
        F.lit(0.5).alias("trip_distance"),
        F.lit(1.0).alias("fare_amount"),
    ).write.parquet(str(tmp_path / "older"))
    process_job(spark, str(tmp_path / "older"), out, fraction=1.0)

    land({"a.parquet": _delivery(3, 1.0), "n.parquet": _delivery(2, -1.0)}, 1)
    stream()
    # A run that stops before its ledger entry lands its file twice.
    twice = _delivery(4, 2.0, 3000)
    reland_contents(spark, _listed(spark, {"b.parquet": twice}), "/land", paths, schema, 2)
    stream()
    land({"a.parquet": _delivery(3, 1.0), "b.parquet": twice, "c.parquet": _delivery(1, 3.0)}, 2)
    stream()
    stream()
    expected = canonical(
        [*clean_trips(read_landed(spark, paths.raw)).collect(), *clean_trips(spark.read.parquet(str(tmp_path / "older"))).collect()]
    )
    assert canonical(processed_trips(spark, out).collect()) == expected and sum(expected.values()) == 9
    assert processed_trips(spark, out).columns == list(PROCESSED_COLUMNS)
    taken = read_progress(spark, progress)
    assert taken.count() == taken.select("file_name").distinct().count() == 4
    assert taken.where("stream_batch = 0").select("loaded_rows", "processed_rows").distinct().collect() == [(5, 3)]
