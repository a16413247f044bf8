"""tripmart: taxi trip files to a star schema, as Spark DataFrame jobs.

The library turns delivered trip Parquet files into a star schema in three
stages that share plain Parquet folders:

* ``sources``   -- list a landing directory, skip names already recorded in
  the ingestion ledger, land new files' rows into a raw table partitioned by
  file name, log each run; validate uploaded files; read and write the
  processed, dimension and fact tables.
* ``operators`` -- sample, clean and enrich trips; dense ordered surrogate
  keys; the time and distance dimensions and the trip fact table.
* ``functions`` -- the column expressions the operators are built from.
* ``plans``     -- the processing and modelling jobs, and ready-made queries
  over a folder of named tables.
* ``streaming`` -- the same stages driven by Structured Streaming.

Every function takes and returns DataFrames (or paths) and leaves the
physical plan to Catalyst.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
