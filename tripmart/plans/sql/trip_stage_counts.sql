-- Rows loaded and rows kept by cleaning.
SELECT count(*) AS loaded_rows, count(*) FILTER (WHERE trip_distance >= 0 AND fare_amount >= 0) AS processed_rows FROM trip_records
