-- The time dimension of clean trips.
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
SELECT
  pickup_datetime,
  CAST(pickup_datetime AS DATE) AS pickup_date,
  CAST(hour(pickup_datetime) AS INTEGER) AS hour_of_day,
  CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS day_of_week,
  CAST(month(pickup_datetime) AS INTEGER) AS month,
  CAST(year(pickup_datetime) AS INTEGER) AS year,
  CASE
    WHEN hour(pickup_datetime) >= 6 AND hour(pickup_datetime) < 12 THEN 'morning'
    WHEN hour(pickup_datetime) >= 12 AND hour(pickup_datetime) < 18 THEN 'afternoon'
    WHEN hour(pickup_datetime) >= 18 AND hour(pickup_datetime) < 22 THEN 'evening'
    ELSE 'night'
  END AS time_of_day,
  CASE WHEN dayofweek(pickup_datetime) + 1 IN (6, 7) THEN 'weekend' ELSE 'weekday' END AS day_type,
  time_id
FROM time_keys
