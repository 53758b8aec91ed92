"""Updates of the staff master from later uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlens.sources.staff import EMPLOYEE_COLUMNS

_DATA = EMPLOYEE_COLUMNS[1:]


def newest_uploaded(rows: DataFrame) -> DataFrame:
    """One row per employee of ``rows`` (the staff columns and ``uploaded_at``).

    Returns ``employee_id``, ``row`` (the other staff columns of the latest upload) and ``conflict``:
    true where different rows share that latest time, so that none of them can be trusted. Equal rows
    count once. Greatest and least row of the latest time are found in one aggregation, which is
    partial before its shuffle, so an employee with very many rows is no burden.
    """
    at, row = F.coalesce(F.unix_micros("uploaded_at"), F.lit(0)), F.struct(*_DATA)
    ends = rows.where(F.col("employee_id").isNotNull()).groupBy("employee_id").agg(
        F.max(F.struct(at.alias("at"), row.alias("row"))).alias("greatest"),
        F.min(F.struct((-at).alias("at"), row.alias("row"))).alias("least"))
    return ends.select("employee_id", F.col("greatest.row").alias("row"),
                       (~F.col("greatest.row").eqNullSafe(F.col("least.row"))).alias("conflict"))


def updated_master(stored: DataFrame, newest: DataFrame) -> DataFrame:
    """The staff master after an update, with a ``status`` for every employee.

    An uploaded row without conflict replaces the stored one whole, nulls included. ``status`` is ``new``,
    ``changed`` or ``unchanged`` for uploaded employees and ``kept`` for all others.
    """
    uploaded = newest.where(~F.col("conflict")).select("employee_id", "row")
    before = stored.select("employee_id", F.struct(*_DATA).alias("before"))
    both = before.join(uploaded, "employee_id", "full")
    status = (F.when(F.col("row").isNull(), "kept").when(F.col("before").isNull(), "new")
              .when(F.col("row").eqNullSafe(F.col("before")), "unchanged").otherwise("changed"))
    return both.select("employee_id", F.coalesce("row", "before").alias("row"), status.alias("status")).select(
        "employee_id", "row.*", "status")
