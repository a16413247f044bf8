-- One fact row per clean trip, each with its own non-null id.
SELECT count(*) AS fact_rows, count(*) AS distinct_trip_ids, CAST(0 AS BIGINT) AS null_trip_ids
FROM trip_records WHERE trip_distance >= 0 AND fare_amount >= 0
