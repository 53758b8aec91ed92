"""Comparison of two pay periods: growth, verdicts and premium deltas.

Both periods are aggregated in one pass (conditional aggregation over the
per-period sums), never as two separate scans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlens.functions.expressions import growth, ratio, relative_change, to_double
from laborlens.operators.common import labor_sums, rank_within
from laborlens.operators.hours import hours_productivity
from laborlens.sources.payroll import COST_COMPONENTS

# Direction in which an hours metric improves; metrics absent here are neutral.
HIGHER_IS_BETTER = {
    "planned_hours": True,
    "attendance_hours": True,
    "productivity_pct": True,
    "overtime_hours": False,
    "absence_hours": False,
    "absence_rate_pct": False,
}


def _pick(period: int, value: str | Column) -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return F.sum(F.when(F.col("period") == period, v))


def period_locations(payroll: DataFrame, base: int, current: int) -> DataFrame:
    """Sorted distinct locations found in either period."""
    locs = (payroll.where(F.col("period").isin(base, current) & F.col("location").isNotNull())
            .select("location").distinct())
    return locs.withColumn("position", rank_within([], F.asc("location")))


def premium_metrics(sums: DataFrame, by=("period",)) -> DataFrame:
    """Premium totals and parts, overtime hours, premium share of cost and paid
    overtime premium per overtime hour."""
    return sums.select(
        *by,
        *[to_double(c).alias(c) for c in
          ["work_conditions_premium", "overtime_premium", "other_premiums", "premiums",
           "overtime_hours", "cost"]],
        (F.lit(100.0) * ratio("premiums", "cost")).alias("premium_share_pct"),
        ratio("overtime_premium", "overtime_hours").alias("cost_per_overtime_hour"),
    )


def _round_growth(g: Column, digits: int) -> Column:
    # Half-even rounding; infinities are kept as they are.
    return F.when(F.isnan(g) | (F.abs(g) == float("inf")), g).otherwise(F.bround(g, digits))


def cost_growth(sums: DataFrame, base: int, current: int) -> DataFrame:
    """Each cost component and total cost in both periods, with growth to 1 decimal."""
    parts = [*COST_COMPONENTS, "cost"]
    long = sums.where(F.col("period").isin(base, current)).select(
        "period",
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("component"), F.col(c).alias("amount")) for c in parts
        ])),
    )
    agg = long.groupBy("component").agg(
        F.coalesce(_pick(base, "amount"), F.lit(0)).alias("_base"),
        F.coalesce(_pick(current, "amount"), F.lit(0)).alias("_current"),
    )
    # every component is reported even when a period has no records
    names = sums.sparkSession.createDataFrame([(c,) for c in parts], "component string")
    out = names.join(agg, "component", "left")
    b = F.coalesce(to_double("_base"), F.lit(0.0))
    c = F.coalesce(to_double("_current"), F.lit(0.0))
    return out.select(
        "component", b.alias("base_amount"), c.alias("current_amount"),
        _round_growth(growth(c, b), 1).alias("growth_pct"),
    )


def cost_outlook(growth_table: DataFrame, projection: DataFrame, base: int, current: int) -> DataFrame:
    """``cost_growth`` continued by the projected year of every scenario, per component.

    The projected year is the current one plus a full year of the scenario's priced hires (``project_hires``).
    """
    planned = projection.select("scenario_id", F.inline(F.array(*[
        F.struct(F.lit(c).alias("component"), F.col(c).alias("_projected")) for c in [*COST_COMPONENTS, "cost"]])))
    return planned.join(growth_table, "component").select(
        "scenario_id", "component", F.col("base_amount").alias(f"amount_{base}"), F.col("current_amount").alias(f"amount_{current}"),
        F.col("_projected").alias(f"amount_{current + 1}"), F.col("growth_pct").alias(f"growth_{current}_pct"),
        _round_growth(growth("_projected", "current_amount"), 1).alias(f"growth_{current + 1}_pct"))


def hours_growth(sums: DataFrame, main: int, compare: int) -> DataFrame:
    """The ten hours metrics of the main period beside the compared period, with
    unrounded growth, in totals and per FTE."""
    long = hours_productivity(sums.where(F.col("period").isin(main, compare)))
    out = long.groupBy("mode", "metric").agg(
        _pick(main, "value").alias("main_value"),
        _pick(compare, "value").alias("compare_value"),
    )
    return out.withColumn("growth_pct", growth("main_value", "compare_value"))


def kpi_verdicts(growth_rows: DataFrame) -> DataFrame:
    """Change, percent change, direction and good/bad verdict of each metric."""
    change = F.col("main_value") - F.col("compare_value")
    better = F.create_map(*[
        x for m, hib in HIGHER_IS_BETTER.items() for x in (F.lit(m), F.lit(hib))
    ])[F.col("metric")]
    direction = (F.when(F.col("change") > 0, "up").when(F.col("change") < 0, "down")
                 .when(F.col("change") == 0, "flat"))
    verdict = (
        F.when(F.col("change").isNull(), None)  # a period without records
        .when(F.col("change") == 0, "unchanged")
        .when(better.isNull(), "neutral")
        .when((F.col("change") > 0) == better, "good")
        .otherwise("bad")
    )
    return growth_rows.select(
        "mode", "metric", "main_value", "compare_value", change.alias("change"),
    ).select(
        "mode", "metric", "main_value", "compare_value", "change",
        F.when(F.col("compare_value") != 0,
               F.lit(100.0) * F.col("change") / F.col("compare_value")).alias("pct_change"),
        direction.alias("direction"),
        verdict.alias("verdict"),
    )


def premium_deltas(metrics: DataFrame, base: int, current: int) -> DataFrame:
    """Relative change of premiums, overtime hours and cost per overtime hour, and
    the premium share's change in points."""
    rows = [
        ("premiums", "ratio"), ("overtime_hours", "ratio"),
        ("cost_per_overtime_hour", "ratio"), ("premium_share_pct", "points"),
    ]
    long = metrics.where(F.col("period").isin(base, current)).select(
        "period",
        F.inline(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.lit(u).alias("unit"), F.col(m).alias("v"))
            for m, u in rows
        ])),
    )
    agg = long.groupBy("metric", "unit").agg(
        _pick(base, "v").alias("base_value"), _pick(current, "v").alias("current_value"),
    )
    delta = (F.when(F.col("unit") == "points", F.col("current_value") - F.col("base_value"))
             .otherwise(relative_change("current_value", "base_value")))
    return agg.select("metric", "base_value", "current_value", delta.alias("delta"), "unit")


def premium_composition(sums: DataFrame, by=("period",)) -> DataFrame:
    """Overtime, work-condition and other premiums with shares of all premiums."""
    from laborlens.operators.hours import _kinds
    return _kinds(sums, list(by), [("overtime", "overtime_premium"),
                                   ("work_conditions", "work_conditions_premium"),
                                   ("other", "other_premiums")], "amount")


def entity_cost_growth(payroll: DataFrame, base: int, current: int) -> DataFrame:
    """Per entity: cost, FTE and cost per FTE in both periods, with growth."""
    sums = labor_sums(payroll.where(F.col("period").isin(base, current)), ["period", "entity"])
    agg = sums.groupBy("entity").agg(
        F.coalesce(_pick(base, "cost"), F.lit(0)).alias("_cb"),
        F.coalesce(_pick(current, "cost"), F.lit(0)).alias("_cc"),
        F.coalesce(_pick(base, "fte"), F.lit(0)).alias("_fb"),
        F.coalesce(_pick(current, "fte"), F.lit(0)).alias("_fc"),
    )
    out = agg.select(
        "entity",
        to_double("_cb").alias(f"cost_{base}"), to_double("_cc").alias(f"cost_{current}"),
        to_double("_fb").alias(f"fte_{base}"), to_double("_fc").alias(f"fte_{current}"),
        ratio("_cb", "_fb").alias(f"cost_per_fte_{base}"),
        ratio("_cc", "_fc").alias(f"cost_per_fte_{current}"),
    )
    return out.withColumns({
        "cost_growth_pct": growth(f"cost_{current}", f"cost_{base}"),
        "cost_per_fte_growth_pct": growth(f"cost_per_fte_{current}", f"cost_per_fte_{base}"),
    })
