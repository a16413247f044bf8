-- Fact rows over the clean trips of all three formats without the trip id.
WITH clean AS (
  SELECT pickup_datetime, trip_distance, trip_duration_minutes, fare_amount, cost_per_mile FROM (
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
FROM trip_records
WHERE trip_distance >= 0 AND fare_amount >= 0

  ) current_format
  UNION ALL
  SELECT pickup_datetime, trip_distance, trip_duration_minutes, fare_amount, cost_per_mile FROM (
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
FROM recent_trip_records
WHERE trip_distance >= 0 AND fare_amount >= 0

  ) recent_format
  UNION ALL
  SELECT pickup_datetime, trip_distance, trip_duration_minutes, fare_amount, cost_per_mile FROM (
SELECT
  tpep_pickup_datetime,
  tpep_dropoff_datetime,
  trip_distance,
  fare_amount,
  p_ts AS pickup_datetime,
  d_ts AS dropoff_datetime,
  CAST(p_ts AS DATE) AS pickup_date,
  CAST(round(CAST(CAST((floor(epoch(d_ts)) - floor(epoch(p_ts))) / 60 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS trip_duration_minutes,
  CASE
    WHEN trip_distance > 0 AND isnan(fare_amount / trip_distance) THEN fare_amount / trip_distance
    WHEN trip_distance > 0 THEN CAST(round(CAST(CAST(fare_amount / trip_distance AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE)
    ELSE 0.0
  END AS cost_per_mile
FROM (SELECT *, CASE WHEN regexp_matches(regexp_replace(tpep_pickup_datetime, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$') THEN TRY_CAST(replace(regexp_replace(tpep_pickup_datetime, '^\s+|\s+$', '', 'g'), 'T', ' ') AS TIMESTAMP) END AS p_ts, CASE WHEN regexp_matches(regexp_replace(tpep_dropoff_datetime, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$') THEN TRY_CAST(replace(regexp_replace(tpep_dropoff_datetime, '^\s+|\s+$', '', 'g'), 'T', ' ') AS TIMESTAMP) END AS d_ts FROM legacy_trip_records) legacy
WHERE trip_distance >= 0 AND fare_amount >= 0

  ) legacy_format
),
time_keys AS (
  SELECT pickup_datetime, CAST(row_number() OVER (ORDER BY pickup_datetime NULLS FIRST) AS INTEGER) AS time_id
  FROM (SELECT DISTINCT pickup_datetime FROM clean)
),
distance_keys AS (
  SELECT trip_distance, CAST(row_number() OVER (ORDER BY trip_distance) AS INTEGER) AS distance_id
  FROM (SELECT DISTINCT CASE WHEN trip_distance = 0 THEN 0.0 ELSE trip_distance END AS trip_distance FROM clean)
)
SELECT time_keys.time_id, distance_keys.distance_id, clean.trip_distance, clean.trip_duration_minutes,
  clean.fare_amount, clean.cost_per_mile
FROM clean
LEFT JOIN time_keys ON clean.pickup_datetime = time_keys.pickup_datetime
LEFT JOIN distance_keys ON clean.trip_distance = distance_keys.trip_distance
