"""Hours, absence and overtime operators.

Most take the exact per-period sums of ``common.labor_sums`` so that a dashboard
refresh aggregates the payroll once and derives every figure from that small
result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborlens.functions.expressions import ratio, to_double
from laborlens.operators.common import labor_sums, rank_within, share_within, sum_amount

HOURS_METRICS = [
    "fte", "planned_hours", "overtime_hours", "sick_hours", "holiday_hours", "other_absences",
    "absence_hours", "attendance_hours", "productivity_pct", "absence_rate_pct",
]
# Metrics that are divided by FTE in per-FTE mode.
PER_FTE_METRICS = [
    "planned_hours", "overtime_hours", "sick_hours", "holiday_hours", "other_absences",
    "absence_hours", "attendance_hours",
]
MODES = ["total", "per_fte"]


def _attendance(sums: DataFrame) -> Column:
    return F.col("planned_hours") + F.col("overtime_hours") - F.col("absence_hours")


def _per_fte_divisor() -> Column:
    fte = to_double("fte")
    return F.when(fte > 0, fte).otherwise(F.lit(1.0))


def absence_cost(sums: DataFrame, by: Sequence[str] = ("period",)) -> DataFrame:
    """Absence cost, absence hours, base salary and absence cost as % of base."""
    base = to_double("base_salary")
    return sums.select(
        *by, "absence_cost", to_double("absence_hours").alias("absence_hours"),
        base.alias("base_salary"),
        F.when(base > 0, F.lit(100.0) * F.col("absence_cost") / base)
        .otherwise(F.lit(0.0)).alias("pct_of_base"),
    )


def _kinds(sums: DataFrame, by: Sequence[str], kinds: list[tuple[str, str]],
           value_name: str) -> DataFrame:
    long = sums.select(*by, F.inline(F.array(*[
        F.struct(F.lit(k).alias("kind"), to_double(c).alias(value_name)) for k, c in kinds
    ])))
    return long.withColumn("share", share_within(value_name, by))


def absence_composition(sums: DataFrame, by: Sequence[str] = ("period",)) -> DataFrame:
    """Sick, holiday and other absence hours with their shares."""
    return _kinds(sums, by, [("sick", "sick_hours"), ("holiday", "holiday_hours"),
                             ("other", "other_absences")], "hours")


def derived_overtime(sums: DataFrame, by: Sequence[str] = ("period",)) -> DataFrame:
    """Overtime derived as ``max(0, actual - planned)`` per record, beside the
    recorded overtime. The two are separate measures."""
    return sums.select(
        *by, to_double("derived_overtime_hours").alias("derived_overtime_hours"),
        to_double("overtime_hours").alias("recorded_overtime_hours"),
    )


def _metric_values(sums: DataFrame) -> dict[str, Column]:
    planned, overtime = F.col("planned_hours"), F.col("overtime_hours")
    return {
        "fte": to_double("fte"),
        "planned_hours": to_double(planned),
        "overtime_hours": to_double(overtime),
        "sick_hours": to_double("sick_hours"),
        "holiday_hours": to_double("holiday_hours"),
        "other_absences": to_double("other_absences"),
        "absence_hours": to_double("absence_hours"),
        "attendance_hours": to_double(_attendance(sums)),
        "productivity_pct": F.lit(100.0) * ratio(_attendance(sums), planned + overtime),
        "absence_rate_pct": F.lit(100.0) * ratio("absence_hours", planned),
    }


def hours_productivity(sums: DataFrame, by: Sequence[str] = ("period",)) -> DataFrame:
    """Ten hours metrics per group, in totals and per FTE, as long rows.

    Per-FTE mode divides the seven hour metrics by FTE, or by 1 when FTE is not
    positive; FTE and the two percentages are kept.
    """
    values = _metric_values(sums)
    div = _per_fte_divisor()
    rows = []
    for mode in MODES:
        for metric in HOURS_METRICS:
            v = values[metric]
            if mode == "per_fte" and metric in PER_FTE_METRICS:
                v = v / div
            rows.append(F.struct(F.lit(mode).alias("mode"), F.lit(metric).alias("metric"),
                                 v.alias("value")))
    return sums.select(*by, F.inline(F.array(*rows)))


def _bridge(long: DataFrame, by: Sequence[str], last_step: int) -> DataFrame:
    w = Window.partitionBy(*by).orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    return long.withColumn(
        "running",
        F.when(F.col("step") == last_step, F.col("delta")).otherwise(F.sum("delta").over(w)),
    )


def attendance_bridge(sums: DataFrame, by: Sequence[str] = ("period",)) -> DataFrame:
    """Planned hours, plus overtime, minus absence, ending at attendance hours;
    in totals and per FTE."""
    div = _per_fte_divisor()
    rows = []
    for mode in MODES:
        d = div if mode == "per_fte" else F.lit(1.0)
        steps = [
            ("planned", to_double("planned_hours")),
            ("overtime", to_double("overtime_hours")),
            ("absence", -to_double("absence_hours")),
            ("attendance", to_double(_attendance(sums))),
        ]
        rows += [
            F.struct(F.lit(mode).alias("mode"), F.lit(i).alias("step"),
                     F.lit(label).alias("label"), (v / d).alias("delta"))
            for i, (label, v) in enumerate(steps, start=1)
        ]
    long = sums.select(*by, F.inline(F.array(*rows)))
    return _bridge(long, [*by, "mode"], 4)


def utilization_bridge(sums: DataFrame, by: Sequence[str] = ("period",)) -> DataFrame:
    """Planned hours through regular-time variance and overtime to actual hours."""
    steps = [
        ("planned", F.col("planned_hours")),
        ("regular_variance",
         F.col("actual_hours") - F.col("planned_hours") - F.col("overtime_hours")),
        ("overtime", F.col("overtime_hours")),
        ("actual", F.col("actual_hours")),
    ]
    long = sums.select(*by, F.inline(F.array(*[
        F.struct(F.lit(i).alias("step"), F.lit(label).alias("label"), to_double(v).alias("delta"))
        for i, (label, v) in enumerate(steps, start=1)
    ])))
    return _bridge(long, by, 4)


def top_overtime_entities(payroll: DataFrame, k: int = 10,
                          by: Sequence[str] = ("period",)) -> DataFrame:
    """The ``k`` entities with the most recorded overtime; positive sums only.

    Ties are broken by entity, ascending, nulls last.
    """
    sums = payroll.groupBy(*by, "entity").agg(
        F.coalesce(sum_amount("overtime_hours"), F.lit(0)).alias("_ot")
    ).where(F.col("_ot") > 0)
    ranked = sums.select(
        *by, "entity", to_double("_ot").alias("overtime_hours"),
    ).withColumn("rank", rank_within(by, F.desc("overtime_hours"), F.asc_nulls_last("entity")))
    return ranked.where(F.col("rank") <= k).select(*by, "rank", "entity", "overtime_hours")


def overtime_cost_estimate(sums: DataFrame, by: Sequence[str] = ("period",)) -> DataFrame:
    """Recorded overtime hours, estimated cost at time and a half, cost per hour."""
    hours = to_double("overtime_hours")
    est = to_double("overtime_estimate")
    return sums.select(
        *by, hours.alias("overtime_hours"), est.alias("estimated_cost"),
        F.when(hours > 0, est / hours).otherwise(F.lit(0.0)).alias("cost_per_hour"),
    )


def overtime_by_collar(payroll: DataFrame, by: Sequence[str] = ("period",)) -> DataFrame:
    """Recorded overtime hours and share by collar, ranked by hours."""
    sums = payroll.groupBy(*by, "collar").agg(
        F.coalesce(sum_amount("overtime_hours"), F.lit(0)).alias("_ot")
    ).select(*by, "collar", to_double("_ot").alias("overtime_hours"))
    return sums.select(
        *by, "collar", "overtime_hours",
        share_within("overtime_hours", by).alias("share"),
        rank_within(by, F.desc("overtime_hours"), F.asc_nulls_last("collar")).alias("rank"),
    )


def overtime_cost_hotspots(payroll: DataFrame, by: Sequence[str] = ("period",)) -> DataFrame:
    """Entities by estimated overtime cost, with the effective rate; the costliest
    is marked. Only entities with a positive estimate appear."""
    sums = labor_sums(payroll, [*by, "entity"]).where(F.col("overtime_estimate") > 0)
    hours = to_double("overtime_hours")
    est = to_double("overtime_estimate")
    out = sums.select(
        *by, "entity", hours.alias("overtime_hours"), est.alias("estimated_cost"),
        F.when(hours > 0, est / hours).otherwise(F.lit(0.0)).alias("effective_rate"),
    ).withColumn("rank", rank_within(by, F.desc("estimated_cost"), F.asc_nulls_last("entity")))
    return out.withColumn("is_highest", F.col("rank") == 1)


def efficiency_ratios(payroll: DataFrame, by: Sequence[str] = ("period",)) -> DataFrame:
    """Cost per planned and actual hour, overtime share of actual hours and absence
    cost share of base: one ``all`` row per period and one per entity, in one scan."""
    scoped = payroll.select("*", F.inline(F.array(
        F.struct(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("_entity")),
        F.struct(F.lit("entity").alias("scope"), F.col("entity").alias("_entity")),
    ))).drop("entity").withColumnRenamed("_entity", "entity")
    sums = labor_sums(scoped, [*by, "scope", "entity"])
    return sums.select(
        *by, "scope", "entity",
        ratio("cost", "planned_hours").alias("cost_per_planned_hour"),
        ratio("cost", "actual_hours").alias("cost_per_actual_hour"),
        (F.lit(100.0) * ratio("overtime_hours", "actual_hours")).alias("overtime_pct"),
        (F.lit(100.0) * ratio("absence_cost", "base_salary")).alias("absence_cost_pct"),
    )


def overtime_gap(payroll: DataFrame, by: Sequence[str] = ("period",)) -> DataFrame:
    """Per entity: recorded overtime, overtime derived as ``max(0, actual -
    planned)`` per record, and recorded minus derived."""
    sums = labor_sums(payroll, [*by, "entity"])
    return sums.select(
        *by, "entity", "records",
        to_double("overtime_hours").alias("recorded_overtime_hours"),
        to_double("derived_overtime_hours").alias("derived_overtime_hours"),
        to_double(F.col("overtime_hours") - F.col("derived_overtime_hours")).alias("gap_hours"),
    )
