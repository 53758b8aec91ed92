"""One refresh of the labor-cost dashboard: every cost, hours, premium and
projection figure for all pay periods, as long rows
``(section, period, scenario_id, item, metric, value)``.

The payroll is aggregated once, by period, entity, collar, location, band and pay
month, and rolled up to each of these. Both small results
are written once to the work folder, and every figure (totals, breakdowns,
bridges, hours metrics, overtime, premiums, pay packages, year-over-year growth and
verdicts, dimension tables, monthly cost and the hiring projections) derives from them.
Only the median record costs read the records themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlens.functions.expressions import ratio, to_double
from laborlens.operators import comparison, cost, hours, projection
from laborlens.operators.common import (
    expand_dimensions,
    labor_sums,
    rank_within,
    roll_up,
    share_within,
)
from laborlens.plans.payroll_reports import BASE_PERIOD, CURRENT_PERIOD
from laborlens.plans.projections import REFERENCE_PERIOD
from laborlens.sources.payroll import load_payroll
from laborlens.sources.tables import read_table
from laborlens.sources.workspace import materialize

COLUMNS = ["section", "period", "scenario_id", "item", "metric", "value"]
DIMENSIONS = ["entity", "collar", "location", "band"]


def _long(df: DataFrame, section: str, item: Column | None, metrics: list[str],
          period: Column | None = None, scenario: Column | None = None) -> DataFrame:
    return df.select(
        F.lit(section).alias("section"),
        (period if period is not None else F.col("period")).cast("int").alias("period"),
        (scenario if scenario is not None else F.lit(None)).cast("string").alias("scenario_id"),
        (item if item is not None else F.lit(None)).cast("string").alias("item"),
        F.inline(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
            for m in metrics
        ])),
    )


def combined_sums(payroll: DataFrame) -> DataFrame:
    """Exact sums per period and combination of entity, collar, location, band and
    ``month`` (pay month of records dated in their own period's year, else null)."""
    in_year = F.year("pay_date") == F.col("period")
    return labor_sums(payroll.withColumn("month", F.when(in_year, F.month("pay_date"))),
                      ["period", *DIMENSIONS, "month"])


def dashboard_sums(fine: DataFrame) -> DataFrame:
    """``combined_sums`` added up per period and ``(dimension, value)``: ``all`` (the
    whole period), entity, collar, location, band and month."""
    dims: dict[str, str | Column] = {"all": F.lit(None).cast("string")}
    dims.update({d: d for d in DIMENSIONS})
    dims["month"] = "month"
    return roll_up(expand_dimensions(fine, dims), ["period", "dimension", "value"])


def labor_cost_dashboard(spark: SparkSession, tables_dir: str, entities: list[str] | None = None,
                         band_group: str | None = None, collar: str | None = None) -> DataFrame:
    """Every figure of the cost dashboard, for all periods, in one run.

    ``entities``, ``band_group`` and ``collar`` filter the payroll behind all figures, as in
    ``operators.cost.payroll_condition``.
    """
    chosen = cost.payroll_condition(entities, band_group, collar, exported=True)
    payroll = load_payroll(spark, tables_dir, where=chosen)
    fine = materialize(combined_sums(payroll), "combined_sums")
    # These sums have one row per period and dimension value; read as a single
    # partition, every window and regrouping over them needs no shuffle.
    sums_all = materialize(dashboard_sums(fine), "dashboard_sums").coalesce(1)
    sums = sums_all.where(F.col("dimension") == "all").drop("dimension", "value")
    dims = sums_all.where(F.col("dimension").isin(DIMENSIONS))

    totals = cost.totals_from_sums(sums)
    premiums = comparison.premium_metrics(sums)
    parts = [
        _long(totals, "totals", None, cost.TOTALS_COLUMNS),
        _long(cost.cost_breakdown(totals), "cost_breakdown", F.col("component"),
              ["amount", "pct", "rank"]),
        _long(cost.cost_per_fte_bridge(sums), "cost_per_fte_bridge", F.col("label"),
              ["step", "value", "running"]),
        _long(hours.hours_productivity(sums), "hours", F.concat_ws(":", "mode", "metric"),
              ["value"]),
        _long(hours.attendance_bridge(sums), "attendance_bridge",
              F.concat_ws(":", "mode", "label"), ["step", "delta", "running"]),
        _long(hours.utilization_bridge(sums), "utilization_bridge", F.col("label"),
              ["step", "delta", "running"]),
        _long(hours.absence_cost(sums), "absence", None,
              ["absence_cost", "absence_hours", "pct_of_base"]),
        _long(hours.absence_composition(sums), "absence_composition", F.col("kind"),
              ["hours", "share"]),
        _long(hours.overtime_cost_estimate(sums), "overtime_estimate", None,
              ["overtime_hours", "estimated_cost", "cost_per_hour"]),
        _long(hours.derived_overtime(sums), "derived_overtime", None,
              ["derived_overtime_hours", "recorded_overtime_hours"]),
        _long(premiums, "premiums", None,
              ["premiums", "premium_share_pct", "cost_per_overtime_hour"]),
        _long(comparison.premium_composition(sums), "premium_composition", F.col("kind"),
              ["amount", "share"]),
    ]

    # Year over year, reported on the current period.
    current = F.lit(CURRENT_PERIOD)
    parts += [
        _long(comparison.cost_growth(sums, BASE_PERIOD, CURRENT_PERIOD), "cost_growth",
              F.col("component"), ["base_amount", "current_amount", "growth_pct"],
              period=current),
        _long(comparison.kpi_verdicts(comparison.hours_growth(sums, CURRENT_PERIOD, BASE_PERIOD))
              .withColumn("good", F.when(F.col("verdict") == "good", 1.0)
                          .when(F.col("verdict") == "bad", -1.0).otherwise(0.0)),
              "hours_growth", F.concat_ws(":", "mode", "metric"),
              ["main_value", "compare_value", "change", "pct_change", "good"], period=current),
        _long(comparison.premium_deltas(premiums, BASE_PERIOD, CURRENT_PERIOD), "premium_deltas",
              F.col("metric"), ["base_value", "current_value", "delta"], period=current),
    ]

    # Dimension tables from the same aggregation.
    by_dim = dims.select(
        "period", "dimension", "value", to_double("fte").alias("fte"),
        to_double("cost").alias("cost"), ratio("cost", "fte").alias("cost_per_fte"),
        (to_double("base_salary") / F.col("records")).alias("avg_base_salary"),
        (to_double("cost") / F.col("records")).alias("avg_record_cost"),
        to_double("overtime_hours").alias("overtime_hours"),
        to_double("overtime_estimate").alias("estimated_overtime_cost"),
        F.col("records").cast("double").alias("records"),
    ).withColumn("cost_per_fte_rank", rank_within(
        ["period", "dimension"], F.desc("cost_per_fte"), F.asc_nulls_last("value")))
    parts.append(_long(by_dim, "by_dimension", F.concat_ws(":", "dimension", "value"),
                       ["fte", "cost", "cost_per_fte", "avg_base_salary", "avg_record_cost",
                        "overtime_hours", "estimated_overtime_cost", "records",
                        "cost_per_fte_rank"]))
    collar_ot = by_dim.where(F.col("dimension") == "collar").withColumn(
        "share", share_within("overtime_hours", ["period"]))
    parts.append(_long(collar_ot, "overtime_by_collar", F.col("value"),
                       ["overtime_hours", "share"]))
    top_ot = (by_dim.where((F.col("dimension") == "entity") & (F.col("overtime_hours") > 0))
              .withColumn("rank", rank_within(["period"], F.desc("overtime_hours"),
                                              F.asc_nulls_last("value")))
              .where(F.col("rank") <= 10))
    parts.append(_long(top_ot, "top_overtime_entities", F.col("value"),
                       ["rank", "overtime_hours"]))

    # Combinations of two dimensions, pay packages and medians.
    packages = F.concat_ws(":", "dimension", "value")
    parts += [
        _long(cost.location_drilldown(fine), "location_drilldown",
              F.concat_ws(":", "location", "level", "member"), ["fte", "cost", "cost_per_fte", "records"]),
        _long(cost.entity_band_cost(fine), "entity_band_cost", F.concat_ws(":", "entity", "band"),
              ["fte", "cost", "cost_per_fte"]),
        _long(cost.compensation_averages(fine), "compensation_averages", packages,
              ["records", *[name for _, name in cost.COMPENSATION_PARTS], "avg_cost"]),
        _long(cost.compensation_mix(fine), "compensation_mix",
              F.concat_ws(":", "dimension", "value", "component"), ["share"]),
        _long(hours.efficiency_ratios(fine), "efficiency", F.concat_ws(":", "scope", "entity"),
              ["cost_per_planned_hour", "cost_per_actual_hour", "overtime_pct", "absence_cost_pct"]),
        _long(cost.cost_benchmark(payroll, stage=lambda records: materialize(records, "benchmark_records")),
              "cost_benchmark", packages, ["median_record_cost", "cost_per_fte", "overall_cost_per_fte"]),
    ]
    by_entity = comparison.entity_cost_growth(fine, BASE_PERIOD, CURRENT_PERIOD)
    parts.append(_long(by_entity, "entity_cost_growth", F.col("entity"), by_entity.columns[1:], period=current))

    # Monthly cost: twelve months per period, 0 when no record is dated there.
    periods = sums.select("period")
    spine = periods.select("period", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    dated = sums_all.where((F.col("dimension") == "month") & F.col("value").isNotNull()).select(
        "period", F.col("value").cast("int").alias("month"), to_double("cost").alias("_c"))
    monthly = spine.join(dated, ["period", "month"], "left").select(
        "period", "month", F.coalesce("_c", F.lit(0.0)).alias("cost"))
    parts.append(_long(monthly, "monthly_cost", F.col("month"), ["cost"]))

    # Hiring projections on the reference period.
    rates = projection.rate_card_from_table(read_table(spark, tables_dir, "hire_rates"))
    plan = projection.price_plan(read_table(spark, tables_dir, "hiring_plans"), rates)
    baseline = projection.baseline_from_sums(sums.where(F.col("period") == REFERENCE_PERIOD))
    projected = projection.project_hires(None, plan, baseline=baseline)
    reference = F.lit(REFERENCE_PERIOD)
    parts.append(_long(projected, "projection", None,
                       ["hires", "unpriced_hires", "fte", "cost", "cost_per_fte", "hiring_costs"],
                       period=reference, scenario=F.col("scenario_id")))
    phased = projection.monthly_projection(
        monthly.where(F.col("period") == REFERENCE_PERIOD), plan)
    parts.append(_long(phased, "monthly_projection", F.col("month"),
                       ["actual_cost", "added_cost", "projected_cost"],
                       period=reference, scenario=F.col("scenario_id")))
    parts.append(_long(projection.hiring_cost_summary(plan), "hiring_cost", None,
                       ["priced_hires", "hiring_costs", "cost_per_hire"],
                       period=reference, scenario=F.col("scenario_id")))

    parts += [
        _long(projection.projected_growth(baseline, projected), "projected_growth", F.col("component"),
              ["baseline", "projected", "pct_change"], period=reference, scenario=F.col("scenario_id")),
        _long(projection.hire_cost_breakdown(plan), "hire_cost", F.col("line_no"),
              ["hires", "base", "premiums", "bonuses", "social", "ltips", "hiring_cost", "per_hire_total",
               "line_total"], period=reference, scenario=F.col("scenario_id")),
        _long(projection.hiring_sweep(None, plan, baseline=baseline), "hiring_sweep",
              F.concat_ws(":", "line_no", "hires"), ["cost", "increase", "increase_pct"],
              period=reference, scenario=F.col("scenario_id")),
    ]

    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*COLUMNS)
