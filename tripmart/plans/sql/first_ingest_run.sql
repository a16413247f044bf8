-- New files of run 1 and the rows each lands.
WITH landing AS (
  SELECT *, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, regexp_extract(path, '[^/]*$', 0) AS file_name
  FROM landing_listing
),
root AS (SELECT arg_min(folder, length(folder)) AS dir FROM landing),
sources AS (
  SELECT landing.* FROM landing JOIN root ON landing.folder = root.dir
  WHERE ends_with(landing.file_name, '.parquet')
),
new_files AS (
  SELECT DISTINCT file_name FROM sources
  WHERE run_seq = 1 AND file_name NOT IN (SELECT file_name FROM ingest_ledger)
),
delivered AS (
  SELECT source_file, count(*) AS n
  FROM (SELECT source_file FROM trip_records UNION ALL SELECT source_file FROM recent_trip_records)
  GROUP BY source_file
)
SELECT new_files.file_name, CAST(coalesce(delivered.n, 0) AS BIGINT) AS landed_rows
FROM new_files LEFT JOIN delivered ON delivered.source_file = new_files.file_name
