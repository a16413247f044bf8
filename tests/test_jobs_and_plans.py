"""The three stages end to end over directories, and the plans they compile to."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tripmart.operators import star
from tripmart.operators.trips import clean_trips
from tests.compare import canonical, duckdb_rows
from tripmart.plans.jobs import (
    PipelinePaths,
    StarPaths,
    extend_star_schema,
    process_job,
    read_star_schema,
    rebuild_star_schema,
    run_all_stages,
    star_schema_job,
    write_star_tables,
)
from tripmart.plans.reference_sql import load
from tripmart.plans.warehouse import RECENT_TRIP_RECORDS, TRIP_RECORDS, read_table
from tripmart.sources.files import DirectoryCatalog


# Made up for the test: trips on a regular minute grid with cycling distances and fares.
def _write_trips(path, n, start):
    base = dt.datetime(2024, 1, 1)
    pq.write_table(
        pa.table(
            {
                "tpep_pickup_datetime": [base + dt.timedelta(minutes=37 * i) for i in range(start, start + n)],
                "tpep_dropoff_datetime": [base + dt.timedelta(minutes=37 * i + 9) for i in range(start, start + n)],
                "trip_distance": [(-1.0 if i % 17 == 0 else (i % 40) / 4) for i in range(n)],
                "fare_amount": [float(3 + i % 50) for i in range(n)],
            }
        ),
        path,
    )


def _paths(tmp_path):
    return PipelinePaths(
        source_dir=str(tmp_path / "landing"),
        raw=str(tmp_path / "raw"),
        ledger=str(tmp_path / "ledger"),
        runs=str(tmp_path / "runs"),
        processed=str(tmp_path / "processed"),
        star=StarPaths(str(tmp_path / "time"), str(tmp_path / "distance"), str(tmp_path / "fact")),
    )


def test_pipeline_end_to_end(spark, tmp_path):
    paths = _paths(tmp_path)
    (tmp_path / "landing").mkdir()
    _write_trips(tmp_path / "landing" / "jan.parquet", 3000, 0)
    _write_trips(tmp_path / "landing" / "feb.parquet", 2000, 3000)
    fact = run_all_stages(spark, DirectoryCatalog(spark, paths.source_dir), paths, fraction=1.0)
    processed = spark.read.parquet(paths.processed)
    assert fact.count() == processed.count() == 5000 - len([i for i in range(3000) if i % 17 == 0]) - len(
        [i for i in range(2000) if i % 17 == 0]
    )
    assert fact.select(F.count_distinct("trip_id")).first()[0] == fact.count()
    time_dim, distance_dim, _ = read_star_schema(spark, paths.star)
    assert fact.join(time_dim, "time_id", "left_anti").filter(F.col("time_id").isNotNull()).count() == 0
    assert fact.join(distance_dim, "distance_id", "left_anti").count() == 0
    n = time_dim.count()
    assert time_dim.agg(F.min("time_id"), F.max("time_id"), F.count_distinct("time_id")).first() == (1, n, n)
    # A second run finds nothing new and the pipeline stays the same size.
    again = run_all_stages(spark, DirectoryCatalog(spark, paths.source_dir), paths, fraction=1.0)
    assert again.count() == 5000 - 177 - 118


def test_stages_over_an_empty_landing_folder(spark, tmp_path):
    paths = _paths(tmp_path)
    (tmp_path / "landing").mkdir()
    assert run_all_stages(spark, DirectoryCatalog(spark, paths.source_dir), paths, fraction=1.0).count() == 0


def test_process_job_counts_and_sample(spark, tmp_path, sf001):
    raw = f"{sf001}/{TRIP_RECORDS}.parquet"
    full = process_job(spark, raw, str(tmp_path / "all"), fraction=1.0)
    assert (full.loaded_rows, full.processed_rows) == (24000, clean_trips(spark.read.parquet(raw)).count())
    sample = process_job(spark, raw, str(tmp_path / "sample"), fraction=0.1)
    m = full.processed_rows
    assert abs(sample.processed_rows - 0.1 * m) <= 5 * (0.09 * m) ** 0.5 + 5
    assert spark.read.parquet(str(tmp_path / "sample")).count() == sample.processed_rows
    fact = star_schema_job(spark, str(tmp_path / "all"), StarPaths(*(str(tmp_path / k) for k in ("t", "d", "f"))))
    assert fact.count() == m


def test_clean_plan_reads_four_columns_and_pushes_filters(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = clean_trips(read_table(spark, sf001, TRIP_RECORDS))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PushedFilters: [IsNotNull(trip_distance), IsNotNull(fare_amount)" in plan
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz,tpep_dropoff_datetime:timestamp_ntz,trip_distance:double,fare_amount:double>" in plan


def test_star_plans_use_no_python(spark, sf001):
    trips = clean_trips(read_table(spark, sf001, TRIP_RECORDS))
    time_dim, distance_dim, fact = star.star_schema(trips)
    for df in (trips, time_dim, distance_dim, fact):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan
    assert "Window" not in time_dim._jdf.queryExecution().executedPlan().toString().split("BroadcastExchange")[0]


def test_fact_layout_has_no_sampling_exchange(spark, sf001):
    trips = clean_trips(read_table(spark, sf001, TRIP_RECORDS))
    time_keys, _, distance_dim = star.keyed_dimensions(trips)
    fact = star.clustered_fact_table(trips, time_keys, distance_dim)
    plan = fact._jdf.queryExecution().executedPlan().toString().lower()
    assert "rangepartitioning" not in plan and "python" not in plan
    assert fact.count() == trips.count()


def test_single_shuffle_fact_shuffles_trips_once(spark, sf001):
    trips = clean_trips(read_table(spark, sf001, TRIP_RECORDS))
    time_keys, _, distance_dim = star.keyed_dimensions(trips)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        fact = star.single_shuffle_fact_table(trips, time_keys, distance_dim, rows_per_file=1000)
        plan = fact._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert plan.count("shufflepartitionidpassthrough") == 1
    assert "hashpartitioning(pickup_datetime" not in plan and "rangepartitioning" not in plan.lower()


def test_added_trips_leave_earlier_facts_and_keys_alone(spark, sf001, tmp_path):
    out = StarPaths(*(str(tmp_path / k) for k in ("t", "d", "f")))
    before = rebuild_star_schema(spark, clean_trips(read_table(spark, sf001, TRIP_RECORDS)), out)
    recent = clean_trips(read_table(spark, sf001, RECENT_TRIP_RECORDS))
    # A load that stops before it is complete, then twice the whole one.
    star.fact_table(recent, *read_star_schema(spark, out)[:2]).write.parquet(out.part("recent").fact_table)
    after = extend_star_schema(spark, recent, out, "recent")
    again = extend_star_schema(spark, recent, out, "recent")
    assert before.exceptAll(after).count() == 0 and again.count() == after.count() == before.count() + recent.count()
    assert after.select("trip_id").distinct().count() == after.count()
    _, expected = duckdb_rows(load("extended_fact_measures"), sf001)
    assert canonical(after.drop("trip_id").collect()) == canonical(expected)


def test_a_stopped_rebuild_changes_nothing_for_readers(spark, tmp_path):
    _write_trips(tmp_path / "a.parquet", 100, 0)
    _write_trips(tmp_path / "b.parquet", 300, 50)
    out = StarPaths(*(str(tmp_path / k) for k in ("t", "d", "f")))
    rebuild_star_schema(spark, clean_trips(spark.read.parquet(str(tmp_path / "a.parquet"))), out)
    before = [sorted(map(str, t.collect())) for t in read_star_schema(spark, out)]
    more = clean_trips(spark.read.parquet(str(tmp_path / "b.parquet")))
    write_star_tables(spark, more, out.part("stopped"))
    assert [sorted(map(str, t.collect())) for t in read_star_schema(spark, out)] == before
    assert rebuild_star_schema(spark, more, out).count() == more.count()
    assert read_star_schema(spark, out).time_dimension.count() == 282
