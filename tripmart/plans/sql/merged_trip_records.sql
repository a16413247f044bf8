-- Current and newer-format trips over the union of their columns, matched by name.
SELECT * FROM trip_records UNION ALL BY NAME SELECT * FROM recent_trip_records
