-- Every row of every new file of run 1, over the union of both formats' columns.
WITH landing AS (
  SELECT *, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, regexp_extract(path, '[^/]*$', 0) AS file_name
  FROM landing_listing
),
root AS (SELECT arg_min(folder, length(folder)) AS dir FROM landing),
sources AS (
  SELECT landing.* FROM landing JOIN root ON landing.folder = root.dir
  WHERE ends_with(landing.file_name, '.parquet')
),
new_files AS (
  SELECT DISTINCT file_name FROM sources
  WHERE run_seq = 1 AND file_name NOT IN (SELECT file_name FROM ingest_ledger)
)
SELECT vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, rate_code_id, store_and_fwd_flag, pu_location_id, do_location_id, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, cbd_congestion_fee, source_file
FROM (SELECT * FROM trip_records UNION ALL BY NAME SELECT * FROM recent_trip_records)
WHERE source_file IN (SELECT file_name FROM new_files)
