"""Ingestion of delivered files that come as bytes, damaged ones included.

Input has the shape of Spark's ``binaryFile`` source: ``path``,
``modification_time``, ``length`` and ``content``. Each run first checks its
files, then lands the readable ones and reports the others, which are taken in
once they are redelivered intact. File names, verdicts and rows stay in tables;
nothing that grows with the number of files passes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.session import materialize
from tripmart.sources import ingest
from tripmart.sources.files import SOURCE_FILE, source_files
from tripmart.sources.landing import land_rows, live_files
from tripmart.sources.validate import validate_contents

REJECTED_SCHEMA = "run_seq int, file_name string, error string"


def decoded_rows(files: DataFrame, schema: T.StructType) -> DataFrame:
    """The rows of Parquet files given as ``file_name`` and ``content``, with ``source_file``.

    Columns match ``schema`` by name, ignoring case; one that a file lacks is
    null. A value that its column's type can't hold fails the job.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    fields = [f for f in schema.fields if f.name.lower() != SOURCE_FILE] + [T.StructField(SOURCE_FILE, T.StringType())]
    target = to_arrow_schema(T.StructType(fields))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.parquet as pq

        for batch in batches:
            for name, content in zip(batch.column("file_name"), batch.column("content")):
                for rows in pq.ParquetFile(pa.BufferReader(content.as_buffer())).iter_batches():
                    own = {n.lower(): i for i, n in enumerate(rows.schema.names)}
                    columns = [
                        rows.column(own[f.name.lower()]).cast(f.type) if f.name.lower() in own else pa.nulls(len(rows), f.type)
                        for f in target
                    ]
                    columns[-1] = pa.repeat(name, len(rows)).cast(pa.string())
                    yield pa.RecordBatch.from_arrays(columns, schema=target)

    return files.select("file_name", "content").mapInArrow(decode, T.StructType(fields))


def check_files(files: DataFrame) -> DataFrame:
    """``file_name, is_valid, row_count, error`` of files given as ``file_name`` and ``content``."""
    return validate_contents(files, "file_name").withColumnRenamed("path", "file_name")


@dataclass(frozen=True)
class ContentPaths:
    """Folders that the runs share."""

    raw: str
    ledger: str
    runs: str
    rejected: str


def ingest_contents(
    spark: SparkSession, files: DataFrame, source_dir: str, paths: ContentPaths, schema: T.StructType, run_seq: int
) -> DataFrame:
    """One run over the files of a directory: land each readable one whose name is new, report the others.

    Landed names go to the ledger, so that they are skipped from then on. What
    can't be read is appended to the rejected files and stays new. Returns the
    verdict on every new file.
    """
    new = ingest.pending_files(source_files(files, source_dir), ingest.read_ledger(spark, paths.ledger))
    verdicts = materialize(check_files(new), "verdicts")
    landed = verdicts.where("is_valid").select("file_name")
    if not landed.isEmpty():
        land_rows(spark, paths.raw, landed, decoded_rows(new.join(landed, "file_name", "left_semi"), schema))
        names = landed.select("file_name", F.lit(ingest.run_id_for(run_seq)).alias("run_id"))
        ingest.append_ledger(spark, names.coalesce(1), paths.ledger)
    _report(verdicts, run_seq, paths.rejected)
    ingest.log_run(spark, run_seq, paths.ledger, paths.runs)
    return verdicts


def reland_contents(
    spark: SparkSession, files: DataFrame, source_dir: str, paths: ContentPaths, schema: T.StructType, run_seq: int
) -> DataFrame:
    """One run that brings the raw table to the latest readable content of every file in a directory.

    Known names count too: a readable file replaces what was landed under its
    name, even if it has no rows. Files whose content is already there are left
    alone, so a repeated run changes nothing. Unreadable files are reported and
    change nothing. Returns the verdict on every file that differs.
    """
    digest = F.sha2("content", 256)
    there = live_files(spark, paths.raw).select("file_name", "digest")
    changed = source_files(files, source_dir).withColumn("digest", digest).join(there, ["file_name", "digest"], "left_anti")
    checked = check_files(changed).join(changed.select("file_name", "digest"), "file_name")
    verdicts = materialize(checked, "verdicts")
    landed = verdicts.where("is_valid").select("file_name", "digest")
    if not landed.isEmpty():
        land_rows(spark, paths.raw, landed, decoded_rows(changed.join(landed, "file_name", "left_semi"), schema))
    _report(verdicts, run_seq, paths.rejected)
    return verdicts


def _report(verdicts: DataFrame, run_seq: int, rejected: str) -> None:
    damaged = verdicts.where("not is_valid").select(F.lit(run_seq).cast("int").alias("run_seq"), "file_name", "error")
    damaged.coalesce(1).write.mode("append").parquet(rejected)
