-- Current-format trips with distance and fare both zero or more.
SELECT * FROM trip_records WHERE trip_distance >= 0 AND fare_amount >= 0
