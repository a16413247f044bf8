-- Older-format text times next to the timestamps they denote.
SELECT
  tpep_pickup_datetime,
  tpep_dropoff_datetime,
  CASE WHEN regexp_matches(regexp_replace(tpep_pickup_datetime, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$') THEN TRY_CAST(replace(regexp_replace(tpep_pickup_datetime, '^\s+|\s+$', '', 'g'), 'T', ' ') AS TIMESTAMP) END AS pickup_datetime,
  CASE WHEN regexp_matches(regexp_replace(tpep_dropoff_datetime, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$') THEN TRY_CAST(replace(regexp_replace(tpep_dropoff_datetime, '^\s+|\s+$', '', 'g'), 'T', ' ') AS TIMESTAMP) END AS dropoff_datetime
FROM legacy_trip_records
