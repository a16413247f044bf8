-- The distance dimension of clean trips.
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
distance_keys AS (
  SELECT trip_distance, CAST(row_number() OVER (ORDER BY trip_distance) AS INTEGER) AS distance_id
  FROM (SELECT DISTINCT CASE WHEN trip_distance = 0 THEN 0.0 ELSE trip_distance END AS trip_distance FROM clean)
)
SELECT trip_distance, CASE
    WHEN trip_distance < 1 THEN 'Very Short'
    WHEN trip_distance >= 1 AND trip_distance < 3 THEN 'Short'
    WHEN trip_distance >= 3 AND trip_distance < 5 THEN 'Medium'
    WHEN trip_distance >= 5 AND trip_distance < 10 THEN 'Long'
    ELSE 'Very Long'
  END AS distance_category, distance_id FROM distance_keys
