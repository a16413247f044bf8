"""Delivered files: directory listings and where a file's rows come from.

A listing is a DataFrame of ``path string, modification_time timestamp,
length bigint`` -- the columns of Spark's ``binaryFile`` source without the
content. It can come from a live directory (:class:`DirectoryCatalog`) or from
a stored inventory of earlier listings (:class:`InventoryCatalog`).
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.session import list_directory
from tripmart.sources.tables import scan_merged_schema

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modification_time", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
    ]
)
DATA_SUFFIX = ".parquet"
SOURCE_FILE = "source_file"
# Scheme and authority of a URI path, e.g. "hdfs://host:9000" or "file:".
SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/]*)?"


@dataclass(frozen=True)
class SourceFile:
    """A delivered file picked for landing."""

    file_name: str
    path: str
    length: int


def bare_name(path: Column | str) -> Column:
    """Text after the last '/'."""
    p = F.col(path) if isinstance(path, str) else path
    return F.substring_index(p, "/", -1)


def _folder(path: Column) -> Column:
    """Parent folder of a path, without scheme, authority or trailing '/'."""
    parent = F.regexp_extract(path, r"^(.*)/[^/]*$", 1)
    return F.regexp_replace(parent, SCHEME, "")


def _normalize_dir(directory: str) -> str:
    return re.sub(SCHEME, "", directory).rstrip("/") or "/"


def listing_root(listing: DataFrame) -> str:
    """The listed folder: the shallowest parent folder among the entries.

    An empty listing has no folder; "/" is returned, under which it lists
    nothing.
    """
    folder = _folder(F.col("path"))
    row = listing.select(folder.alias("f")).agg(F.min_by("f", F.length("f")).alias("root")).first()
    return "/" if row is None or row["root"] is None else row["root"]


def source_files(listing: DataFrame, directory: str, suffix: str = DATA_SUFFIX) -> DataFrame:
    """Entries directly in ``directory`` whose name ends in ``suffix``.

    The suffix test is case-sensitive ('.PARQUET' and '.parquet.tmp' are
    out); subfolders are out; zero-byte files and names starting with '_' or
    '.' are in. Adds ``file_name`` (the bare name) and keeps every listing
    column. Size and modification time play no part in the choice.
    """
    name = bare_name("path")
    in_dir = _folder(F.col("path")) == F.lit(_normalize_dir(directory))
    return listing.withColumn("file_name", name).filter(in_dir & name.endswith(suffix))


class DirectoryCatalog:
    """Files of a live directory on any file system Hadoop can reach."""

    def __init__(self, spark: SparkSession, directory: str, schema: T.StructType | str | None = None):
        self.spark = spark
        self.directory = directory
        self.schema = schema

    def listing(self) -> DataFrame:
        """Every file under the directory, subfolders included, with size and time."""
        entries = [
            (path, dt.datetime.fromtimestamp(ms / 1000.0, tz=dt.timezone.utc), length)
            for path, length, ms in list_directory(self.spark, self.directory, recursive=True)
        ]
        return self.spark.createDataFrame(entries, LISTING_SCHEMA)

    def rows(self, files: list[SourceFile]) -> DataFrame | None:
        """Rows of ``files`` tagged with ``source_file``; None if no file has bytes.

        Zero-byte files hold no rows and are not opened. Each file is read by
        its own tasks, so the landing write needs no shuffle. Spark's file
        sources never read names starting with '_' or '.'; those few files
        are read with pyarrow inside tasks and added by column name.
        """
        with_bytes = [f for f in files if f.length > 0]
        visible = [f for f in with_bytes if not _hidden(f.file_name)]
        hidden = [f for f in with_bytes if _hidden(f.file_name)]
        parts = []
        if visible:
            df = scan_merged_schema(self.spark, *[_literal(f.path) for f in visible], schema=self.schema)
            # Spark reports file paths URL-encoded; map them back to the listed names.
            jvm = self.spark.sparkContext._jvm
            names = self.spark.createDataFrame(
                [(jvm.org.apache.hadoop.fs.Path(f.path).toUri().toString(), f.file_name) for f in visible],
                f"_file_path string, {SOURCE_FILE} string",
            )
            tagged = df.withColumn("_file_path", F.col("_metadata.file_path"))
            # One row per file of this run: a small, bounded side.
            parts.append(tagged.join(F.broadcast(names), "_file_path").drop("_file_path"))
        if hidden:
            parts.append(read_with_arrow(self.spark, hidden, self.schema))
        if not parts:
            return None
        out = parts[0]
        for part in parts[1:]:
            _require_same_types(out, part)
            out = out.unionByName(part, allowMissingColumns=True)
        return out


def _require_same_types(one: DataFrame, other: DataFrame) -> None:
    """Columns of one name must have one type; a union would widen them instead."""
    types = {f.name.lower(): f.dataType for f in one.schema.fields}
    for f in other.schema.fields:
        if types.get(f.name.lower(), f.dataType) != f.dataType:
            raise TypeError(f"column {f.name} is {types[f.name.lower()].simpleString()} in some files and {f.dataType.simpleString()} in others")


def _literal(path: str) -> str:
    """The path with every character escaped that Spark would read as part of a pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _hidden(name: str) -> bool:
    return name.startswith(("_", "."))


def _arrow_path(path: str) -> str:
    return path if "://" in path else "file://" + re.sub(r"^file:", "", path)


def read_with_arrow(
    spark: SparkSession,
    files: list[SourceFile],
    schema: T.StructType | str | None = None,
) -> DataFrame:
    """Rows of Parquet files read by pyarrow inside tasks, tagged with ``source_file``.

    For the files Spark's file index will not list. Without ``schema`` the
    columns are the union of the files' footers, read on the driver
    (metadata only); a column whose type differs between files raises.
    Paths must be reachable by pyarrow on the executors.
    """
    import pyarrow as pa
    import pyarrow.fs as pafs
    import pyarrow.parquet as pq
    from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

    if schema is None:
        footers = []
        for f in files:
            fs, inner = pafs.FileSystem.from_uri(_arrow_path(f.path))
            footers.append(pq.read_schema(inner, filesystem=fs))
        data_schema = from_arrow_schema(pa.unify_schemas(footers), prefer_timestamp_ntz=True)
    else:
        data_schema = spark.createDataFrame([], schema).schema if isinstance(schema, str) else schema
    out_schema = T.StructType(list(data_schema.fields) + [T.StructField(SOURCE_FILE, T.StringType(), True)])
    target = to_arrow_schema(out_schema)

    def read(batches):
        for batch in batches:
            for path, name in zip(batch.column("path").to_pylist(), batch.column("file_name").to_pylist()):
                fs, inner = pafs.FileSystem.from_uri(_arrow_path(path))
                for chunk in pq.ParquetFile(inner, filesystem=fs).iter_batches():
                    own = {n.lower(): n for n in chunk.schema.names}
                    cols = []
                    for field in target:
                        if field.name == SOURCE_FILE:
                            cols.append(pa.array([name] * chunk.num_rows, pa.string()))
                        elif field.name.lower() in own:
                            cols.append(chunk.column(own[field.name.lower()]).cast(field.type))
                        else:
                            cols.append(pa.nulls(chunk.num_rows, field.type))
                    yield pa.RecordBatch.from_arrays(cols, schema=target)

    paths = spark.createDataFrame([(f.path, f.file_name) for f in files], "path string, file_name string")
    return paths.repartition(len(files)).mapInArrow(read, out_schema)


class InventoryCatalog:
    """Files known from a stored listing, their rows from a staged table.

    ``rows_table`` holds the files' rows with a ``source_file`` column; this
    is the shape of trip tables exported with their file of origin.
    """

    def __init__(self, listing_table: DataFrame, rows_table: DataFrame):
        self._listing = listing_table
        self._rows = rows_table

    def listing(self) -> DataFrame:
        return self._listing

    def rows(self, files: list[SourceFile]) -> DataFrame | None:
        if not files:
            return None
        names = [f.file_name for f in files]
        # Names are pushed into the scan as an IN filter; the rebalance keeps
        # one writer task per file instead of one small file per input task.
        return self._rows.filter(F.col(SOURCE_FILE).isin(names)).hint("rebalance", SOURCE_FILE)
