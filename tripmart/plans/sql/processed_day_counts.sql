-- Rows of clean current-format trips per pickup date.
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS row_count
FROM trip_records WHERE trip_distance >= 0 AND fare_amount >= 0
GROUP BY 1
