-- Valid trips of the files that the runs landed: listed in any run and not in the ledger before.
WITH landing AS (
  SELECT *, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, regexp_extract(path, '[^/]*$', 0) AS file_name
  FROM landing_listing
),
root AS (SELECT arg_min(folder, length(folder)) AS dir FROM landing),
sources AS (
  SELECT landing.* FROM landing JOIN root ON landing.folder = root.dir
  WHERE ends_with(landing.file_name, '.parquet')
),
new_files AS (SELECT DISTINCT file_name FROM sources WHERE file_name NOT IN (SELECT file_name FROM ingest_ledger)),
landed AS (
  SELECT * FROM trip_records WHERE source_file IN (SELECT file_name FROM new_files)
  UNION ALL BY NAME
  SELECT * FROM recent_trip_records WHERE source_file IN (SELECT file_name FROM new_files)
)
SELECT
  tpep_pickup_datetime,
  tpep_dropoff_datetime,
  trip_distance,
  fare_amount,
  tpep_pickup_datetime AS pickup_datetime,
  tpep_dropoff_datetime AS dropoff_datetime,
  CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
  CAST(round(CAST(CAST((floor(epoch(tpep_dropoff_datetime)) - floor(epoch(tpep_pickup_datetime))) / 60 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS trip_duration_minutes,
  CASE
    WHEN trip_distance > 0 AND isnan(fare_amount / trip_distance) THEN fare_amount / trip_distance
    WHEN trip_distance > 0 THEN CAST(round(CAST(CAST(fare_amount / trip_distance AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE)
    ELSE 0.0
  END AS cost_per_mile
FROM landed
WHERE trip_distance >= 0 AND fare_amount >= 0
