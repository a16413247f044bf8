"""Per-file validation verdicts for the five kinds of file."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from tripmart.sources.validate import validate_contents, validate_paths


def _write_cases(spark, folder: Path) -> dict[str, Path]:
    spark.range(1000).selectExpr("id", "cast(id as double) * 1.5 as fare").coalesce(1).write.parquet(str(folder / "good"))
    good = next((folder / "good").glob("*.parquet"))
    spark.range(0).selectExpr("id").coalesce(1).write.parquet(str(folder / "empty_rows"))
    empty_rows = next((folder / "empty_rows").glob("*.parquet"))
    data = good.read_bytes()
    damaged = folder / "damaged.parquet"
    # Corrupted on purpose for the test: bytes inside the first data page are flipped.
    damaged.write_bytes(data[:40] + bytes(b ^ 0xFF for b in data[40:200]) + data[200:])
    truncated = folder / "truncated.parquet"
    truncated.write_bytes(data[:100])
    zero = folder / "zero.parquet"
    zero.write_bytes(b"")
    text = folder / "notes.parquet"
    text.write_bytes(b"not a parquet file at all, just text\n")
    return {"good": good, "empty_rows": empty_rows, "damaged": damaged, "truncated": truncated, "zero": zero, "text": text}


EXPECTED = {
    "good": (True, 1000),
    "empty_rows": (True, 0),
    "damaged": (True, 1000),
    "truncated": (False, None),
    "zero": (False, None),
    "text": (False, None),
}


def test_contents_and_paths_give_the_same_verdicts(spark, tmp_path):
    cases = _write_cases(spark, tmp_path)
    by_path = {str(p): k for k, p in cases.items()}
    files = spark.createDataFrame([(str(p), p.read_bytes()) for p in cases.values()], "path string, content binary")
    for report in (validate_contents(files.repartition(3)), validate_paths(files.select("path").repartition(2))):
        rows = {by_path[r.path]: r for r in report.collect()}
        assert {k: (r.is_valid, r.row_count) for k, r in rows.items()} == EXPECTED
        assert all((r.error is None) == r.is_valid for r in rows.values())
        assert all(r.error for r in rows.values() if not r.is_valid)


def test_binary_file_source_feeds_validation(spark, tmp_path):
    _write_cases(spark, tmp_path)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(str(tmp_path))
    )
    report = validate_contents(files)
    assert report.filter(F.col("is_valid")).count() >= 3
