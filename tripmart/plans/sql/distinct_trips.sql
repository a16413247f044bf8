-- Trips of all formats, each once; adding 0.0 turns -0.0 into 0.0.
WITH delivered AS (
  SELECT vendor_id, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime, passenger_count, trip_distance + 0.0::DOUBLE AS trip_distance, pu_location_id, do_location_id, payment_type, fare_amount + 0.0::DOUBLE AS fare_amount, extra + 0.0::DOUBLE AS extra, mta_tax + 0.0::DOUBLE AS mta_tax, tip_amount + 0.0::DOUBLE AS tip_amount, tolls_amount + 0.0::DOUBLE AS tolls_amount, improvement_surcharge + 0.0::DOUBLE AS improvement_surcharge, total_amount + 0.0::DOUBLE AS total_amount, congestion_surcharge + 0.0::DOUBLE AS congestion_surcharge, source_file
  FROM trip_records
  UNION ALL
  SELECT vendor_id, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime, passenger_count, trip_distance + 0.0::DOUBLE AS trip_distance, pu_location_id, do_location_id, payment_type, fare_amount + 0.0::DOUBLE AS fare_amount, extra + 0.0::DOUBLE AS extra, mta_tax + 0.0::DOUBLE AS mta_tax, tip_amount + 0.0::DOUBLE AS tip_amount, tolls_amount + 0.0::DOUBLE AS tolls_amount, improvement_surcharge + 0.0::DOUBLE AS improvement_surcharge, total_amount + 0.0::DOUBLE AS total_amount, congestion_surcharge + 0.0::DOUBLE AS congestion_surcharge, source_file
  FROM recent_trip_records
  UNION ALL
  SELECT vendor_id, CASE WHEN regexp_matches(regexp_replace(tpep_pickup_datetime, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$') THEN TRY_CAST(replace(regexp_replace(tpep_pickup_datetime, '^\s+|\s+$', '', 'g'), 'T', ' ') AS TIMESTAMP) END AS pickup_datetime, CASE WHEN regexp_matches(regexp_replace(tpep_dropoff_datetime, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$') THEN TRY_CAST(replace(regexp_replace(tpep_dropoff_datetime, '^\s+|\s+$', '', 'g'), 'T', ' ') AS TIMESTAMP) END AS dropoff_datetime, passenger_count, trip_distance + 0.0::DOUBLE AS trip_distance, pu_location_id, do_location_id, payment_type, fare_amount + 0.0::DOUBLE AS fare_amount, extra + 0.0::DOUBLE AS extra, mta_tax + 0.0::DOUBLE AS mta_tax, tip_amount + 0.0::DOUBLE AS tip_amount, tolls_amount + 0.0::DOUBLE AS tolls_amount, improvement_surcharge + 0.0::DOUBLE AS improvement_surcharge, total_amount + 0.0::DOUBLE AS total_amount, congestion_surcharge + 0.0::DOUBLE AS congestion_surcharge, source_file
  FROM legacy_trip_records
)
SELECT * EXCLUDE (source_file), count(*) AS copies, count(DISTINCT source_file) AS file_count
FROM delivered
GROUP BY ALL
