"""Jobs and ready-made queries.

``jobs`` holds the processing job, the modelling job and the three stages in
order. ``cleaning``, ``modelling``, ``storage`` and ``ingestion`` are queries
over a warehouse folder of named tables (see ``warehouse``); the ``sql``
folder holds DuckDB reference SQL for the deterministic ones.
"""
