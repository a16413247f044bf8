"""Sources and sinks: table reads and writes, file listings, ingestion, validation."""

from tripmart.sources.files import DirectoryCatalog, InventoryCatalog, listing_root, source_files
from tripmart.sources.ingest import incremental_ingest, read_ledger
from tripmart.sources.tables import (
    scan_merged_schema,
    scan_partitioned,
    sink_date_partitioned,
    sink_dimension,
    sink_fact,
)
from tripmart.sources.validate import validate_contents, validate_paths

__all__ = [
    "DirectoryCatalog",
    "InventoryCatalog",
    "incremental_ingest",
    "listing_root",
    "read_ledger",
    "scan_merged_schema",
    "scan_partitioned",
    "sink_date_partitioned",
    "sink_dimension",
    "sink_fact",
    "source_files",
    "validate_contents",
    "validate_paths",
]
