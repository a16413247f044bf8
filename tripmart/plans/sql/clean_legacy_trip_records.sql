-- Valid older-format trips; text times are parsed when they have the accepted form.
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
