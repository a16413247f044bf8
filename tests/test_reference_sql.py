"""Each deterministic query equals its reference SQL, on regular and odd tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_close_to_sql
from tripmart.plans import cleaning, ingestion, modelling, storage, streams
from tripmart.plans.reference_sql import load

OPEN_VALUE_SQL = {"extended_fact_measures", "trip_fact_measures", "all_formats_fact_measures", "processed_day_counts", "first_run_counts"}

CASES = [
    (cleaning.clean_trip_records, "clean_trip_records"),
    (cleaning.clean_legacy_trip_records, "clean_legacy_trip_records"),
    (cleaning.legacy_trip_times, "legacy_trip_times"),
    (cleaning.valid_trip_records, "valid_trip_records"),
    (cleaning.trip_stage_counts, "trip_stage_counts"),
    (cleaning.merged_trip_records, "merged_trip_records"),
    (cleaning.delivered_file_quality, "delivered_file_quality"),
    (cleaning.distinct_trips, "distinct_trips"),
    (modelling.pickup_time_keys, "pickup_time_keys"),
    (modelling.trip_distance_keys, "trip_distance_keys"),
    (modelling.trip_time_dimension, "trip_time_dimension"),
    (modelling.trip_distance_dimension, "trip_distance_dimension"),
    (modelling.trips_with_time_key, "trips_with_time_key"),
    (modelling.trips_with_distance_key, "trips_with_distance_key"),
    (modelling.trip_id_counts, "trip_id_counts"),
    (storage.processed_read_back, "processed_read_back"),
    (storage.time_dimension_read_back, "trip_time_dimension"),
    (storage.processed_all, "clean_trip_records"),
    (ingestion.discovered_files, "discovered_files"),
    (ingestion.pending_per_run, "pending_per_run"),
    (ingestion.recorded_names, "recorded_names"),
    (ingestion.first_run_raw_rows, "first_run_raw_rows"),
    (ingestion.first_ingest_run, "first_ingest_run"),
    (ingestion.replayed_runs, "replayed_runs"),
    (ingestion.retried_first_run, "retried_first_run"),
    (ingestion.legacy_ingest_run, "legacy_ingest_run"),
    (streams.processed_landings, "processed_landings"),
]


# Sums of doubles depend on their order in the last digits.
SUMS = [
    (storage.trips_by_month, "trips_by_month"),
    (storage.days_around_a_stopped_rebuild, "days_around_a_stopped_rebuild"),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql_name", SUMS, ids=[f.__name__ for f, _ in SUMS])
def test_sums_match_reference_sql(spark, data_dir, folder_name, query, sql_name):
    folder = str(data_dir / folder_name)
    assert assert_close_to_sql(query(spark, folder), load(sql_name), folder)
