"""Readers for the input tables of a tables folder (``<dir>/<name>.parquet``)."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laborlens.sources import schemas
from laborlens.sources.history_store import FileSystemAt
from laborlens.sources.workspace import materialize

# Roster snapshot tables are named by their effective date.
_ROSTER = re.compile(r"^(roster_\d{4}_\d{2}_\d{2})(\.parquet)?\Z")
_DATED_NAME = re.compile(r"(\d{4})_(\d{2})_(\d{2})")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one table with its declared schema (or the file's own for snapshots)."""
    schema = schema or schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def snapshot_date(name: str) -> date:
    """Effective date encoded in a snapshot's name, such as ``roster_2025_01_31``."""
    m = _DATED_NAME.search(name)
    if not m:
        raise ValueError(f"no YYYY_MM_DD date in snapshot name {name!r}")
    return date(int(m.group(1)), int(m.group(2)), int(m.group(3)))


def roster_tables(spark: SparkSession, tables_dir: str) -> list[str]:
    """Names of the roster snapshots in a folder, oldest first, however many there are."""
    names = {m.group(1) for n in FileSystemAt(spark, tables_dir).children() if (m := _ROSTER.match(n))}
    return sorted(names, key=snapshot_date)


def read_snapshot(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a roster snapshot with its own columns, typed as declared.

    Snapshot exports change shape over time, so the column set comes from the
    file; each known column is cast to its declared type.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    declared = {f.name: f.dataType for f in schemas.ROSTER_COLUMNS.fields}
    return df.select([
        F.col(c).cast(declared[c]).alias(c) if c in declared else F.col(c)
        for c in df.columns
    ])


MALFORMED = "_malformed"


def read_csv_upload(spark: SparkSession, path: str, schema: T.StructType | None = None
                    ) -> DataFrame:
    """Read an uploaded CSV with a header row; values belong to the column the header names.

    With a declared ``schema`` its columns are returned in its order, whatever the order in
    the file, plus ``_malformed``: the text of a row whose number of fields is not the
    header's or whose values don't fit their types, else null. Without a schema, types are
    inferred from the data, which reads it twice.
    """
    reader = spark.read.option("header", True).option("quote", '"').option("escape", '"')
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    declared = {f.name: f for f in schema.fields}
    named = reader.csv(path).columns
    in_file = T.StructType([declared.get(c, T.StructField(c, T.StringType())) for c in named]
                           + [T.StructField(MALFORMED, T.StringType())])
    rows = reader.schema(in_file).option("columnNameOfCorruptRecord", MALFORMED).csv(path)
    return rows.select(*[F.col(f"`{f.name}`") if f.name in named else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in schema.fields], MALFORMED)


def ingest_csv(spark: SparkSession, path: str, target: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Load a CSV upload into a Parquet table at ``target`` (replacing it).

    Malformed rows are kept as text in the table ``<target>_malformed``.
    """
    rows = read_csv_upload(spark, path, schema)
    if schema is not None:
        rows = materialize(rows, "upload")  # both tables come from one reading
        (rows.select(MALFORMED, F.lit(path).alias("file")).where(F.col(MALFORMED).isNotNull())
         .write.mode("overwrite").parquet(f"{target.rstrip('/')}{MALFORMED}"))
        rows = rows.where(F.col(MALFORMED).isNull()).drop(MALFORMED)
    rows.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Stored row count of each loaded table, repeated rows included.

    Each count is a partial/final aggregate per table; the union of one-row
    results is tiny.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
