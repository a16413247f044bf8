"""Per-file Parquet validation, many files per job.

A file is valid when its footer can be read and its rows counted: it starts
and ends with the Parquet magic bytes and the footer metadata decodes. Like a
row count, this never reads data pages, so a file with damaged pages behind an
intact footer is valid, and a file with a schema but no rows is valid with 0
rows. Each file is checked inside a task with pyarrow; one bad file yields an
error message in its row and never stops the job or the session.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_SCHEMA = "path string, is_valid boolean, row_count bigint, error string"
MAGIC = b"PAR1"


def footer_row_count(data: bytes) -> tuple[bool, int | None, str | None]:
    """``(is_valid, row_count, error)`` for the bytes of one file."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    if data is None or len(data) < 12:
        return False, None, f"too short for a Parquet file: {0 if data is None else len(data)} bytes"
    if data[:4] != MAGIC or data[-4:] != MAGIC:
        return False, None, "missing Parquet magic bytes"
    try:
        meta = pq.read_metadata(pa.BufferReader(data))
        return True, int(meta.num_rows), None
    except Exception as err:
        return False, None, f"unreadable footer: {type(err).__name__}: {err}"


def _check_slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        verdicts = []
        for size, head, tail in zip(pdf["size"], pdf["head"], pdf["tail"]):
            if size is None or size < 12:
                verdicts.append((False, None, f"too short for a Parquet file: {0 if size is None else int(size)} bytes"))
            else:
                # The magic bytes up front, then the footer with its length and magic.
                verdicts.append(footer_row_count(bytes(head) + bytes(tail)))
        yield pd.DataFrame(
            {
                "path": pdf["path"],
                "is_valid": [v[0] for v in verdicts],
                "row_count": pd.array([v[1] for v in verdicts], dtype="Int64"),
                "error": [v[2] for v in verdicts],
            }
        )


def validate_contents(files: DataFrame, path_col: str = "path", content_col: str = "content") -> DataFrame:
    """One verdict row per file whose bytes are in ``content_col``.

    ``files`` has the shape of Spark's ``binaryFile`` source. Only the first
    four bytes and the footer (found from the length stored in the last eight
    bytes) are cut out on the JVM side and sent to Python, so memory per file
    is bounded by its footer, not its size.
    """
    content = F.col(content_col)
    size = F.length(content)

    def byte(offset_from_end: int):
        return F.conv(F.hex(F.substring(content, size - offset_from_end + 1, 1)), 16, 10).cast("long")

    # The footer length is stored little-endian in the four bytes before the final magic.
    footer_len = byte(8) + byte(7) * 256 + byte(6) * 65536 + byte(5) * 16777216
    start = F.greatest(F.lit(5), size - F.lit(8) - footer_len + F.lit(1)).cast("int")
    slices = files.select(
        F.col(path_col).alias("path"),
        size.alias("size"),
        F.substring(content, 1, 4).alias("head"),
        F.when(size >= 12, F.substring(content, start, (size - start + 1).cast("int"))).alias("tail"),
    )
    return slices.mapInPandas(_check_slices, REPORT_SCHEMA)


def _footer_of_path(path: str) -> tuple[bool, int | None, str | None]:
    import pyarrow.fs as pafs
    import pyarrow.parquet as pq

    try:
        fs, inner = pafs.FileSystem.from_uri(path if "://" in path else "file://" + path.removeprefix("file:"))
        size = fs.get_file_info(inner).size
        if size is None or size < 12:
            return False, None, f"too short for a Parquet file: {size or 0} bytes"
        with fs.open_input_file(inner) as f:
            head = f.read_at(4, 0)
            tail = f.read_at(4, size - 4)
            if head != MAGIC or tail != MAGIC:
                return False, None, "missing Parquet magic bytes"
            meta = pq.read_metadata(f)
        return True, int(meta.num_rows), None
    except Exception as err:
        return False, None, f"unreadable footer: {err}"


def _check_paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        verdicts = [_footer_of_path(p) for p in pdf["path"]]
        yield pd.DataFrame(
            {
                "path": pdf["path"],
                "is_valid": [v[0] for v in verdicts],
                "row_count": pd.array([v[1] for v in verdicts], dtype="Int64"),
                "error": [v[2] for v in verdicts],
            }
        )


def validate_paths(paths: DataFrame, path_col: str = "path") -> DataFrame:
    """One verdict row per file path; only each file's footer is read.

    Paths must be reachable from the executors through pyarrow's file
    systems. Spread the paths over partitions (e.g. ``repartition``) to check
    many files in parallel.
    """
    return paths.select(F.col(path_col).alias("path")).mapInPandas(_check_paths, REPORT_SCHEMA)
