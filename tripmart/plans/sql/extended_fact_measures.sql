-- Facts of current-format trips, then those of newer ones; new keys go on from the highest earlier one.
WITH earlier AS (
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
added AS (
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
),
time_keys AS (
  SELECT *, row_number() OVER (ORDER BY load, pickup_datetime NULLS FIRST) AS time_id
  FROM (
    SELECT pickup_datetime, min(load) AS load
    FROM (SELECT pickup_datetime, 1 AS load FROM earlier UNION ALL SELECT pickup_datetime, 2 FROM added)
    GROUP BY pickup_datetime
  )
),
distance_keys AS (
  SELECT *, row_number() OVER (ORDER BY load, trip_distance) AS distance_id
  FROM (
    SELECT trip_distance + 0.0::DOUBLE AS trip_distance, min(load) AS load
    FROM (SELECT trip_distance, 1 AS load FROM earlier UNION ALL SELECT trip_distance, 2 FROM added)
    GROUP BY ALL
  )
)
SELECT
  CAST(time_id AS INTEGER) AS time_id,
  CAST(distance_id AS INTEGER) AS distance_id,
  f.trip_distance,
  trip_duration_minutes,
  fare_amount,
  cost_per_mile
FROM (SELECT * FROM earlier UNION ALL SELECT * FROM added) AS f
LEFT JOIN time_keys AS t ON f.pickup_datetime = t.pickup_datetime
LEFT JOIN distance_keys AS d ON f.trip_distance = d.trip_distance
