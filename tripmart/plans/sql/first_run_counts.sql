-- Run 1's record without its time: new names and the ledger size after the run.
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
)
SELECT
  CAST(1 AS INTEGER) AS run_seq,
  CAST((SELECT count(*) FROM new_files) AS BIGINT) AS new_files,
  CAST((SELECT count(DISTINCT file_name) FROM ingest_ledger) + (SELECT count(*) FROM new_files) AS BIGINT) AS total_files
