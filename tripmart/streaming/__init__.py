"""Structured Streaming versions of the three stages.

* :func:`~tripmart.streaming.clean.start_clean_stream` cleans raw trip files as
  they arrive and appends to the day-partitioned processed table.
* :func:`~tripmart.streaming.ingest.start_ingest_stream` runs an ingestion for
  every listing snapshot of the landing directory that arrives.
* :func:`~tripmart.streaming.star.start_star_stream` keeps the star schema
  current as raw trip files arrive.

All keep their progress in a checkpoint folder, so a stopped stream resumes
where it left off without duplicating or losing rows.
"""
