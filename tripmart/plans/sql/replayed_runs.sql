-- Runs in order: a name is new in the first run that lists it, unless the stored ledger holds it.
WITH landing AS (
  SELECT *, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, regexp_extract(path, '[^/]*$', 0) AS file_name
  FROM landing_listing
),
root AS (SELECT arg_min(folder, length(folder)) AS dir FROM landing),
sources AS (
  SELECT landing.* FROM landing JOIN root ON landing.folder = root.dir
  WHERE ends_with(landing.file_name, '.parquet')
),
delivered AS (
  SELECT source_file, count(*) AS n
  FROM (SELECT source_file FROM trip_records UNION ALL SELECT source_file FROM recent_trip_records)
  GROUP BY source_file
),
first_seen AS (
  SELECT file_name, min(run_seq) AS first_run FROM sources
  WHERE file_name NOT IN (SELECT file_name FROM ingest_ledger)
  GROUP BY file_name
),
runs AS (SELECT DISTINCT run_seq FROM landing_listing),
per_run AS (
  SELECT runs.run_seq, count(first_seen.file_name) AS new_files, coalesce(sum(delivered.n), 0) AS landed_rows
  FROM runs
  LEFT JOIN first_seen ON first_seen.first_run = runs.run_seq
  LEFT JOIN delivered ON delivered.source_file = first_seen.file_name
  GROUP BY runs.run_seq
)
SELECT
  run_seq,
  CAST(new_files AS BIGINT) AS new_files,
  CAST((SELECT count(DISTINCT file_name) FROM ingest_ledger)
    + (SELECT count(*) FROM first_seen WHERE first_seen.first_run <= per_run.run_seq) AS BIGINT) AS total_files,
  CAST(landed_rows AS BIGINT) AS landed_rows
FROM per_run
