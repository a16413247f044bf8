-- Rows of every delivered file that cleaning keeps, drops for missing or negative values, and repeated ones.
WITH distinct_rows AS (
  SELECT source_file, trip_distance, fare_amount, tpep_pickup_datetime AS pickup, n
  FROM (SELECT *, count(*) AS n FROM trip_records GROUP BY ALL)
  UNION ALL
  SELECT source_file, trip_distance, fare_amount, tpep_pickup_datetime AS pickup, n
  FROM (SELECT *, count(*) AS n FROM recent_trip_records GROUP BY ALL)
  UNION ALL
  SELECT source_file, trip_distance, fare_amount, CASE WHEN regexp_matches(regexp_replace(tpep_pickup_datetime, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$') THEN TRY_CAST(replace(regexp_replace(tpep_pickup_datetime, '^\s+|\s+$', '', 'g'), 'T', ' ') AS TIMESTAMP) END AS pickup, n
  FROM (SELECT *, count(*) AS n FROM legacy_trip_records GROUP BY ALL)
)
SELECT
  source_file,
  CAST(sum(n) AS BIGINT) AS total_rows,
  CAST(coalesce(sum(n) FILTER (WHERE trip_distance >= 0 AND fare_amount >= 0), 0) AS BIGINT) AS kept_rows,
  CAST(coalesce(sum(n) FILTER (WHERE trip_distance IS NULL OR fare_amount IS NULL), 0) AS BIGINT) AS missing_rows,
  CAST(coalesce(sum(n) FILTER (WHERE trip_distance IS NOT NULL AND fare_amount IS NOT NULL AND (trip_distance < 0 OR fare_amount < 0)), 0) AS BIGINT) AS negative_rows,
  CAST(coalesce(sum(n) FILTER (WHERE pickup IS NULL), 0) AS BIGINT) AS no_pickup_rows,
  CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows
FROM distinct_rows
GROUP BY source_file
