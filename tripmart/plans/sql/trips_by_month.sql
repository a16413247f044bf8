-- Clean trips by month, day type, time of day and distance band.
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
)
SELECT
  CAST(year(pickup_datetime) AS INTEGER) AS year,
  CAST(month(pickup_datetime) AS INTEGER) AS month,
  CASE WHEN pickup_datetime IS NOT NULL THEN CASE WHEN dayofweek(pickup_datetime) + 1 IN (6, 7) THEN 'weekend' ELSE 'weekday' END END AS day_type,
  CASE WHEN pickup_datetime IS NOT NULL THEN CASE
    WHEN hour(pickup_datetime) >= 6 AND hour(pickup_datetime) < 12 THEN 'morning'
    WHEN hour(pickup_datetime) >= 12 AND hour(pickup_datetime) < 18 THEN 'afternoon'
    WHEN hour(pickup_datetime) >= 18 AND hour(pickup_datetime) < 22 THEN 'evening'
    ELSE 'night'
  END END AS time_of_day,
  CASE
    WHEN trip_distance < 1 THEN 'Very Short'
    WHEN trip_distance >= 1 AND trip_distance < 3 THEN 'Short'
    WHEN trip_distance >= 3 AND trip_distance < 5 THEN 'Medium'
    WHEN trip_distance >= 5 AND trip_distance < 10 THEN 'Long'
    ELSE 'Very Long'
  END AS distance_category,
  count(*) AS trips,
  sum(fare_amount) AS total_fare,
  avg(trip_duration_minutes) AS avg_duration_minutes,
  avg(cost_per_mile) AS avg_cost_per_mile
FROM clean
GROUP BY ALL
