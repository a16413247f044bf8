-- Distinct ledger names and how often each was recorded.
SELECT file_name, count(*) AS times_recorded FROM ingest_ledger GROUP BY file_name
