"""Payroll loading: declared schema, deduplication and measure cleaning.

A clean payroll has one row per record with exact decimal amounts, so that sums
do not depend on the order in which partitions are combined. The grain is one
record per employee and pay period; summing FTE over records assumes that grain.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlens.functions.expressions import (
    clean_measure,
    keep_measure,
    parse_iso_date,
    parse_plain_decimal,
)
from laborlens.sources import schemas
from laborlens.sources.history_store import FileSystemAt
from laborlens.sources.tables import read_table, table_path

COST_COMPONENTS = [
    "base_salary", "work_conditions_premium", "overtime_premium", "other_premiums",
    "annual_bonus", "profit_sharing", "social_contribution", "ltips",
]
HOUR_MEASURES = [
    "planned_hours", "actual_hours", "overtime_hours", "sick_hours", "holiday_hours",
    "other_absences",
]
PREMIUM_PARTS = ["work_conditions_premium", "overtime_premium", "other_premiums"]
ABSENCE_PARTS = ["sick_hours", "holiday_hours", "other_absences"]

CLEAN_COLUMNS = [
    "record_id", "employee_id", "period", "pay_date", "entity", "collar", "band",
    "location", "fte", *COST_COMPONENTS, *HOUR_MEASURES,
]


def require_columns(raw: DataFrame) -> None:
    """Reject an export without ``fte`` or ``overtime_hours``."""
    missing = [c for c in schemas.PAYROLL_REQUIRED if c not in raw.columns]
    if missing:
        raise ValueError(f"payroll export lacks required column(s): {', '.join(missing)}")


def normalize_payroll(raw: DataFrame) -> DataFrame:
    """Typed, cleaned payroll records.

    - The eleven double measures: null or NaN becomes 0.
    - ``other_premiums`` and ``annual_bonus`` (text as exported): the amount if the
      whole text is a plain decimal number, else 0; so ``1,234.50``, ``$12.00``,
      ``n/a`` and empty text give 0. A missing measure column is 0 throughout.
    - ``fte`` and ``overtime_hours`` are kept as given (null stays null); an export
      without either column is rejected.
    - ``pay_date`` becomes a date only when it is a valid ISO ``YYYY-MM-DD`` date.
    - Dimensions keep their exact text; ``entity_function`` is renamed ``entity``
      and ``Blue_White_Collar`` ``collar``.
    """
    require_columns(raw)
    cols = set(raw.columns)

    def measure(name: str):
        if name not in cols:
            return F.lit(0).cast("decimal(18,2)")
        if name in schemas.PAYROLL_TEXT_MEASURES:
            return parse_plain_decimal(F.col(name).cast("string"))
        return clean_measure(F.col(name).cast("double"))

    def text(name: str):
        return F.col(name).cast("string") if name in cols else F.lit(None).cast("string")

    return raw.select(
        F.col("record_id").cast("bigint").alias("record_id"),
        text("employee_id").alias("employee_id"),
        F.col("period").cast("int").alias("period"),
        parse_iso_date(text("pay_date")).alias("pay_date"),
        text("entity_function").alias("entity"),
        text("Blue_White_Collar").alias("collar"),
        text("band").alias("band"),
        text("location").alias("location"),
        F.nanvl(F.col("fte").cast("double"), F.lit(None).cast("double")).alias("fte"),
        *[measure(c).alias(c) for c in COST_COMPONENTS],
        *[
            (keep_measure(F.col(c).cast("double")) if c == "overtime_hours" else measure(c)).alias(c)
            for c in HOUR_MEASURES
        ],
    )


def dedupe_records(raw: DataFrame) -> DataFrame:
    """One row per ``record_id``.

    Repeated exports are exact copies, so keeping one row per id equals ``distinct``
    while shuffling on a single long key instead of every column.
    """
    return raw.dropDuplicates(["record_id"])


def read_payroll_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payroll export with its declared types; its own columns are checked first,
    because reading with a schema would show a missing column as null."""
    require_columns(spark.read.parquet(table_path(tables_dir, "payroll_records")))
    return read_table(spark, tables_dir, "payroll_records")


def read_periods(spark: SparkSession, sources: dict[int, str]) -> DataFrame:
    """One raw payroll frame from per-period exports (``{period: parquet path}``).

    Each export gets its period as a column; columns an export lacks read null,
    so normalization can still zero-fill missing measures.
    """
    frames = []
    for period, path in sorted(sources.items()):
        export = spark.read.parquet(path)
        require_columns(export)
        frames.append(export.withColumn("period", F.lit(int(period))))
    if not frames:
        raise ValueError("no payroll exports given")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def load_payroll(spark: SparkSession, tables_dir: str,
                 periods: list[int] | None = None, where: Column | None = None) -> DataFrame:
    """Distinct, cleaned payroll records of a tables folder.

    ``periods`` and ``where`` (a condition on the export's columns) restrict the load
    before deduplication, since copies of a record are equal. So they reach the Parquet
    scan and skip row groups or partitions.
    """
    raw = read_payroll_records(spark, tables_dir)
    if periods is not None:
        raw = raw.where(F.col("period").isin(list(periods)))
    if where is not None:
        raw = raw.where(where)
    return normalize_payroll(dedupe_records(raw))


def load_payroll_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct, cleaned payroll records of a folder with one export per year.

    Every entry named by a year (``2023.parquet``, ``2024``) is that year's export;
    their number is open and their columns may differ.
    """
    names = FileSystemAt(spark, folder).children()
    years = {int(m.group(1)): f"{folder.rstrip('/')}/{n}"
             for n in names if (m := re.match(r"^(\d{4})(\.parquet)?\Z", n))}
    return normalize_payroll(dedupe_records(read_periods(spark, years)))


def write_payroll(payroll: DataFrame, path: str) -> None:
    """Write a clean payroll table partitioned by period, replacing what is there.

    Partitioning by period lets period filters prune whole directories. The rows
    are not repartitioned by period first: with a handful of periods that would
    send each period to a single task. Each task writes its share of every
    period instead (Spark sorts a task's rows by the partition column).
    """
    payroll.write.mode("overwrite").partitionBy("period").parquet(path)


def read_clean_payroll(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*CLEAN_COLUMNS)


def with_record_cost(payroll: DataFrame) -> DataFrame:
    """Add ``premiums``, ``bonuses`` and ``cost`` of each record (always derived)."""
    premiums = sum((F.col(c) for c in PREMIUM_PARTS[1:]), F.col(PREMIUM_PARTS[0]))
    return (
        payroll
        .withColumn("premiums", premiums)
        .withColumn("bonuses", F.col("annual_bonus") + F.col("profit_sharing"))
        .withColumn(
            "cost",
            F.col("base_salary") + F.col("premiums") + F.col("annual_bonus")
            + F.col("profit_sharing") + F.col("social_contribution") + F.col("ltips"),
        )
    )
