"""Aggregation helpers shared by the payroll operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborlens.functions.expressions import to_double
from laborlens.sources.payroll import ABSENCE_PARTS, COST_COMPONENTS, HOUR_MEASURES

# FTE is summed through a fixed-scale decimal so totals are exact and do not
# depend on how partitions are combined.
FTE_EXACT = "decimal(20,8)"
ESTIMATE_EXACT = "decimal(30,6)"

# Working days per year and hours per day behind a record's daily base pay.
DAYS_PER_YEAR = 260
HOURS_PER_DAY = 8
# Overtime is estimated at time and a half.
OVERTIME_MULTIPLIER = 1.5


# What labor_sums adds up, in order.
LABOR_SUMS = [*COST_COMPONENTS, "fte", *HOUR_MEASURES, "premiums", "bonuses", "cost", "absence_hours",
              "absence_pay", "derived_overtime_hours", "overtime_estimate", "records"]


def expand_dimensions(df: DataFrame, dimensions: dict[str, str | Column]) -> DataFrame:
    """One row per input row and dimension, with ``dimension`` and ``value`` columns.

    A dimension is a column name or an expression. This is the ``Expand`` that
    grouping sets compile to: every dimension is aggregated in one scan, and
    partial aggregation still runs before the shuffle.
    """
    pairs = F.array(*[
        F.struct(F.lit(name).alias("dimension"),
                 (F.col(column) if isinstance(column, str) else column)
                 .cast("string").alias("value"))
        for name, column in dimensions.items()
    ])
    return df.select("*", F.inline(pairs))


def _cents(c: str) -> Column:
    # Exact: cleaned amounts and hours have two decimals.
    return (F.col(c) * 100).cast("long")


def _from_cents(c: Column) -> Column:
    return c.cast("decimal(20,0)") / 100


def sum_amount(c: str | Column) -> Column:
    """Exact sum of a two-decimal amount, added as integer cents in a long."""
    col = F.col(c) if isinstance(c, str) else c
    return _from_cents(F.sum((col * 100).cast("long")))


def labor_sums(payroll: DataFrame, by: Sequence[str] = ("period",)) -> DataFrame:
    """Exact sums of every payroll measure per group, in one aggregation.

    Returns the group columns, the 8 cost components, ``fte``, the 6 hour measures,
    ``premiums``, ``bonuses``, ``cost``, ``absence_hours``, ``absence_cost`` and
    ``records``, plus ``absence_pay``, ``derived_overtime_hours`` and
    ``overtime_estimate``. Amounts and hours are summed as integer cents in longs
    (several times faster than wide decimals) and returned as exact decimals, so
    sums do not depend on partitioning. ``absence_cost`` is ``absence_pay /
    2080`` where ``absence_pay = sum(base_salary * absence)``, i.e. each record's
    daily base pay (annual / 260) times its absence days (hours / 8).

    The overtime estimate of a record is its recorded overtime hours at time and a
    half of its hourly base rate (``base_salary / planned_hours``, 0 without
    planned hours), fixed to 6 decimals before summing.

    Instead of records, ``payroll`` may hold the ``labor_sums`` of finer groups, which are
    rolled up; so every operator that starts from these sums takes either.
    """
    if "absence_pay" in payroll.columns:
        return roll_up(payroll, by)
    measures = [*COST_COMPONENTS, *HOUR_MEASURES]
    absence = sum((F.col(c) for c in ABSENCE_PARTS[1:]), F.col(ABSENCE_PARTS[0]))
    hourly = F.when(
        F.col("planned_hours") != 0, to_double("base_salary") / to_double("planned_hours")
    ).otherwise(F.lit(0.0))
    estimate = (F.coalesce(to_double("overtime_hours"), F.lit(0.0)) * hourly
                * F.lit(OVERTIME_MULTIPLIER)).cast(ESTIMATE_EXACT)
    # Each measure becomes integer cents once, in a projection; the derived
    # amounts are then long additions.
    staged = payroll.select(
        *by, *[_cents(c).alias(f"_c_{c}") for c in measures],
        F.col("fte").cast(FTE_EXACT).alias("_fte"),
        (F.col("base_salary") * absence).alias("_absence_pay"),
        estimate.alias("_estimate"),
    )
    c = {m: F.col(f"_c_{m}") for m in measures}
    summed_cents = {
        **c,
        "premiums": c["work_conditions_premium"] + c["overtime_premium"] + c["other_premiums"],
        "bonuses": c["annual_bonus"] + c["profit_sharing"],
        "cost": sum((c[m] for m in COST_COMPONENTS[1:]), c[COST_COMPONENTS[0]]),
        "absence_hours": sum((c[m] for m in ABSENCE_PARTS[1:]), c[ABSENCE_PARTS[0]]),
        "derived_overtime_hours": F.greatest(c["actual_hours"] - c["planned_hours"],
                                             F.lit(0).cast("long")),
    }
    sums = staged.groupBy(*by).agg(
        *[F.coalesce(F.sum(v), F.lit(0).cast("long")).alias(f"_s_{k}")
          for k, v in summed_cents.items()],
        F.coalesce(F.sum("_fte"), F.lit(0)).alias("fte"),
        F.sum("_absence_pay").alias("absence_pay"),
        F.sum("_estimate").alias("overtime_estimate"),
        F.count(F.lit(1)).alias("records"),
    )
    return sums.select(
        *by,
        *[_from_cents(F.col(f"_s_{k}")).alias(k) if k in summed_cents else F.col(k)
          for k in LABOR_SUMS],
    ).withColumn("absence_cost", to_double("absence_pay") / (DAYS_PER_YEAR * HOURS_PER_DAY))


def roll_up(sums: DataFrame, by: Sequence[str]) -> DataFrame:
    """``labor_sums`` of coarser groups, from those of finer ones."""
    return sums.groupBy(*by).agg(
        *[F.sum(c).cast(sums.schema[c].dataType).alias(c) for c in LABOR_SUMS]
    ).withColumn("absence_cost", to_double("absence_pay") / (DAYS_PER_YEAR * HOURS_PER_DAY))


def rank_within(partition: Sequence[str], *order: Column) -> Column:
    """1-based ``row_number`` within ``partition`` in the given order."""
    return F.row_number().over(Window.partitionBy(*partition).orderBy(*order))


def share_within(value: str | Column, partition: Sequence[str]) -> Column:
    """``value`` over the partition's total, 0 unless that total is positive."""
    v = to_double(value)
    total = F.sum(v).over(Window.partitionBy(*partition))
    return F.when(total > 0, v / total).otherwise(F.lit(0.0))


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str],
                 how: str = "inner") -> DataFrame:
    """Equi-join where a null key matches a null key (a null group is a group).

    Null-safe equality still plans as a hash or sort-merge join. For ``inner`` and
    ``left`` joins the result keeps the left key columns and the right's others.
    """
    keys = list(keys)
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    joined = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    return joined.drop(*[f"_r_{k}" for k in keys])
