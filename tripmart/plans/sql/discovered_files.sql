-- Per run, the data files directly in the listed landing folder.
WITH landing AS (
  SELECT *, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, regexp_extract(path, '[^/]*$', 0) AS file_name
  FROM landing_listing
),
root AS (SELECT arg_min(folder, length(folder)) AS dir FROM landing),
sources AS (
  SELECT landing.* FROM landing JOIN root ON landing.folder = root.dir
  WHERE ends_with(landing.file_name, '.parquet')
)
SELECT run_seq, file_name, length, modification_time FROM sources
