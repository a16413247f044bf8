-- Every clean trip with the time key of its exact pickup time.
WITH clean AS (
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

),
time_keys AS (
  SELECT pickup_datetime, CAST(row_number() OVER (ORDER BY pickup_datetime NULLS FIRST) AS INTEGER) AS time_id
  FROM (SELECT DISTINCT pickup_datetime FROM clean)
)
SELECT clean.pickup_datetime, clean.trip_distance, clean.fare_amount, time_keys.time_id
FROM clean LEFT JOIN time_keys ON clean.pickup_datetime = time_keys.pickup_datetime
