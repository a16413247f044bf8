-- Readers see the current-format trips until the rebuild is complete, then those of both formats.
WITH current_trips AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, trip_distance
  FROM trip_records
  WHERE trip_distance >= 0 AND fare_amount >= 0
),
every_trip AS (
  SELECT * FROM current_trips
  UNION ALL
  SELECT CAST(tpep_pickup_datetime AS DATE), trip_distance
  FROM recent_trip_records
  WHERE trip_distance >= 0 AND fare_amount >= 0
)
SELECT 'stopped' AS moment, pickup_date, count(*) AS trips, sum(trip_distance) AS total_distance FROM current_trips GROUP BY ALL
UNION ALL
SELECT 'retried' AS moment, pickup_date, count(*) AS trips, sum(trip_distance) AS total_distance FROM every_trip GROUP BY ALL
