"""Hiring projection reports over the reference year's payroll.

Each report is a function of ``(spark, tables_dir)``. The baseline is the payroll
of ``REFERENCE_PERIOD``; plans come from ``hiring_plans`` and rates from
``hire_rates`` (or, for ``rate_card_projection``, a rate card built from payroll
and written as a table). ``*_SQL`` constants are the reports' reference
definitions in DuckDB's SQL dialect, used by the test suite.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlens.operators import comparison, cost, projection
from laborlens.operators.common import labor_sums
from laborlens.plans.payroll_reports import BASE_PERIOD, CLEAN_PAYROLL, COST_GROWTH_SQL
from laborlens.sources.payroll import load_payroll
from laborlens.sources.tables import read_table
from laborlens.sources.workspace import materialize, work_path

# Pay period whose payroll is the projection baseline.
REFERENCE_PERIOD = 2024
# Selection used by the scoped projection.
SCOPED_ENTITIES = ["Propulsion", "Supply Chain"]
SCOPED_BAND_GROUP = "below BIII"


def _baseline_payroll(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_payroll(spark, tables_dir, [REFERENCE_PERIOD])


def _priced_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    rates = projection.rate_card_from_table(read_table(spark, tables_dir, "hire_rates"))
    return projection.price_plan(read_table(spark, tables_dir, "hiring_plans"), rates)


def rate_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average annual cost of one hire from the reference year's payroll."""
    return projection.build_rate_card(_baseline_payroll(spark, tables_dir),
                                      read_table(spark, tables_dir, "band_hiring_costs"))


def hireable_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted bands with a hire rate, per entity and location."""
    rates = projection.rate_card_from_table(read_table(spark, tables_dir, "hire_rates"))
    return projection.hireable_bands(rates)


def projected_hires(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual labor cost of each hiring scenario at the rate card's prices."""
    return projection.project_hires(_baseline_payroll(spark, tables_dir),
                                    _priced_plan(spark, tables_dir))


def cost_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labor cost by component in two actual years and the year each hiring scenario leads to."""
    sums = materialize(labor_sums(load_payroll(spark, tables_dir, [BASE_PERIOD, REFERENCE_PERIOD])), "period-sums")
    baseline = projection.baseline_from_sums(sums.where(F.col("period") == REFERENCE_PERIOD))
    projected = projection.project_hires(None, _priced_plan(spark, tables_dir), baseline=baseline)
    return comparison.cost_outlook(comparison.cost_growth(sums, BASE_PERIOD, REFERENCE_PERIOD), projected,
                                   BASE_PERIOD, REFERENCE_PERIOD)


def hire_cost_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost of one hire on each plan line by component, and the line's total."""
    return projection.hire_cost_breakdown(_priced_plan(spark, tables_dir))


def projected_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent change from the baseline to each scenario's projection, per component."""
    # One row, written once: both steps compare with it.
    sums = materialize(labor_sums(_baseline_payroll(spark, tables_dir), []), "baseline")
    baseline = projection.baseline_from_sums(sums)
    proj = projection.project_hires(None, _priced_plan(spark, tables_dir), baseline=baseline)
    return projection.projected_growth(baseline, proj)


def hiring_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total cost of each plan line taken alone at 0, 5, 10, 15, 20 and its planned hires."""
    return projection.hiring_sweep(_baseline_payroll(spark, tables_dir),
                                   _priced_plan(spark, tables_dir))


def _monthly(spark: SparkSession, tables_dir: str, plan: DataFrame) -> DataFrame:
    payroll = _baseline_payroll(spark, tables_dir)
    periods = spark.range(1).select(F.lit(REFERENCE_PERIOD).alias("period"))
    actual = cost.monthly_cost(payroll, periods)
    return projection.monthly_projection(actual, plan)


def monthly_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cost of the reference year with each scenario's hires phased in."""
    return _monthly(spark, tables_dir, _priced_plan(spark, tables_dir))


def monthly_scenario_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual and projected monthly cost of each scenario as a long series."""
    return projection.monthly_scenario_series(monthly_projection(spark, tables_dir))


def projection_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scenario, the phased months beside the full-year projection, and their gap."""
    plan = _priced_plan(spark, tables_dir)
    return projection.projection_reconciliation(_monthly(spark, tables_dir, plan), plan)


def scoped_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projection over the selected entities and band group; only hires in the
    selected entities count, and every scenario is reported."""
    payroll = load_payroll(spark, tables_dir, [REFERENCE_PERIOD], cost.payroll_condition(
        SCOPED_ENTITIES, SCOPED_BAND_GROUP, exported=True))
    plan = _priced_plan(spark, tables_dir)
    counted = plan.where(F.col("entity").isin(SCOPED_ENTITIES))
    return projection.project_hires(payroll, counted, scenarios=plan)


def hiring_cost_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recruiting cost and cost per hire of each scenario that hires."""
    return projection.hiring_cost_summary(_priced_plan(spark, tables_dir))


def rate_card_projection(spark: SparkSession, tables_dir: str,
                         rate_card_path: str | None = None) -> DataFrame:
    """Build the rate card from payroll, write it as a table, and project every
    scenario with the written rates."""
    path = rate_card_path or work_path(spark, "rate_card", uuid.uuid4().hex)
    rate_card(spark, tables_dir).write.mode("overwrite").parquet(path)
    rates = spark.read.parquet(path)
    plan = projection.price_plan(read_table(spark, tables_dir, "hiring_plans"), rates)
    return projection.project_hires(_baseline_payroll(spark, tables_dir), plan)


_COSTS = ["base_salary", "work_conditions_premium", "overtime_premium", "other_premiums",
          "annual_bonus", "profit_sharing", "social_contribution", "ltips"]
_RATES = ["avg_base_salary", "avg_work_conditions", "avg_overtime", "avg_other_premiums",
          "avg_annual_bonus", "avg_profit_sharing", "avg_social_contribution", "avg_ltips"]

_BASELINE = CLEAN_PAYROLL + ", base AS (\n  SELECT " + ", ".join(
    f"COALESCE(CAST(SUM({c}) AS DOUBLE), 0) AS b_{c}" for c in [*_COSTS, "planned_hours", "cost"]
) + ",\n    COALESCE(CAST(SUM(CAST(fte AS DECIMAL(20,8))) AS DOUBLE), 0) AS b_fte\n" \
    "  FROM costed WHERE period = 2024\n)\n"

_LINES = """, rates AS (
  SELECT entity_function, band, location, """ + ", ".join(
    f"AVG({r}) AS {r}" for r in [*_RATES, "avg_planned_hours", "avg_hiring_cost"]
) + """
  FROM hire_rates GROUP BY entity_function, band, location
), lines AS (
  SELECT p.scenario_id, p.line_no, p.entity_function, p.band, p.location, p.hires, p.start_month,
    r.entity_function IS NOT NULL AS priced, """ + ", ".join(
    f"r.{r}" for r in [*_RATES, "avg_planned_hours", "avg_hiring_cost"]
) + """,
    """ + " + ".join(f"r.{r}" for r in _RATES) + """ AS annual
  FROM hiring_plans p LEFT JOIN rates r ON p.entity_function = r.entity_function
    AND p.band = r.band AND p.location = r.location
)
"""

_PROJECT = """, adds AS (
  SELECT scenario_id, SUM(hires) AS hires, SUM(CASE WHEN NOT priced THEN hires END) AS unpriced,
    SUM(CASE WHEN priced THEN hires END) AS ph, """ + ", ".join(
    f"SUM(CASE WHEN priced THEN hires * {r} END) AS a_{c}"
    for c, r in [*zip(_COSTS, _RATES), ("planned_hours", "avg_planned_hours")]
) + """,
    SUM(CASE WHEN priced THEN hires * avg_hiring_cost END) AS hiring
  FROM {lines} GROUP BY scenario_id
), proj AS (
  SELECT s.scenario_id, CAST(COALESCE(hires, 0) AS BIGINT) AS hires,
    CAST(COALESCE(unpriced, 0) AS BIGINT) AS unpriced_hires,
    b_fte + CAST(COALESCE(ph, 0) AS DOUBLE) AS fte,
    b_planned_hours + COALESCE(a_planned_hours, 0) AS planned_hours,
    """ + ",\n    ".join(f"b_{c} + COALESCE(a_{c}, 0) AS {c}" for c in _COSTS) + """,
    """ + " + ".join(f"(b_{c} + COALESCE(a_{c}, 0))" for c in _COSTS) + """ AS cost,
    COALESCE(hiring, 0) AS hiring_costs
  FROM {scenarios} s LEFT JOIN adds USING (scenario_id), base
)
"""

_PROJECTION_SELECT = """
SELECT scenario_id, hires, unpriced_hires, fte, planned_hours, """ + ", ".join(_COSTS) + """,
  cost, CASE WHEN fte > 0 THEN cost / fte ELSE 0 END AS cost_per_fte, hiring_costs
FROM proj
"""

PROJECT_HIRES_SQL = (_BASELINE + _LINES
                     + _PROJECT.format(lines="lines",
                                       scenarios="(SELECT DISTINCT scenario_id FROM hiring_plans)")
                     + _PROJECTION_SELECT)

COST_OUTLOOK_SQL = "WITH past AS (" + COST_GROWTH_SQL + "), planned AS (" + PROJECT_HIRES_SQL + """
), next_year AS (
  UNPIVOT (SELECT scenario_id, """ + ", ".join([*cost.COST_COMPONENTS, "cost"]) + """ FROM planned)
  ON """ + ", ".join([*cost.COST_COMPONENTS, "cost"]) + """ INTO NAME component VALUE amount
)
SELECT scenario_id, component, base_amount AS amount_2023, current_amount AS amount_2024, amount AS amount_2025,
  growth_pct AS growth_2024_pct,
  CASE WHEN current_amount = 0 THEN CASE WHEN amount = 0 THEN 0 ELSE CAST('inf' AS DOUBLE) END
    ELSE round_even((amount - current_amount) / current_amount * 100, 1) END AS growth_2025_pct
FROM next_year JOIN past USING (component)
"""

SCOPED_PROJECTION_SQL = (
    _BASELINE.replace("WHERE period = 2024",
                      "WHERE period = 2024 AND entity IN ('Propulsion', 'Supply Chain')"
                      " AND band IN ('BZ', 'BV', 'BIV')")
    + _LINES
    + _PROJECT.format(
        lines="(SELECT * FROM lines WHERE entity_function IN ('Propulsion', 'Supply Chain'))",
        scenarios="(SELECT DISTINCT scenario_id FROM hiring_plans)")
    + _PROJECTION_SELECT)

BUILD_RATE_CARD_SQL = CLEAN_PAYROLL + """, g AS (
  SELECT entity, band, location, COUNT(*) AS records, """ + ", ".join(
    f"CAST(SUM({c}) AS DOUBLE) / COUNT(*) AS {r}"
    for c, r in [*zip(_COSTS, _RATES), ("planned_hours", "avg_planned_hours")]
) + """
  FROM costed WHERE period = 2024 AND entity IS NOT NULL AND band IS NOT NULL
    AND location IS NOT NULL
  GROUP BY entity, band, location
)
SELECT g.*, h.avg_hiring_cost FROM g LEFT JOIN
  (SELECT band, AVG(avg_hiring_cost) AS avg_hiring_cost FROM band_hiring_costs GROUP BY band) h
  USING (band)
"""

RATE_CARD_PROJECTION_SQL = (
    "WITH card AS (\n" + BUILD_RATE_CARD_SQL + "),\n"
    + _BASELINE.replace("WITH raw AS", "raw AS", 1)
    + _LINES.replace("FROM hire_rates GROUP BY entity_function, band, location",
                     "FROM (SELECT entity AS entity_function, * EXCLUDE (entity) FROM card)"
                     " GROUP BY entity_function, band, location")
    + _PROJECT.format(lines="lines",
                      scenarios="(SELECT DISTINCT scenario_id FROM hiring_plans)")
    + _PROJECTION_SELECT)

HIREABLE_BANDS_SQL = """
SELECT entity_function AS entity, location, list_sort(list_distinct(list(band))) AS bands
FROM hire_rates GROUP BY entity_function, location
"""

HIRE_COST_BREAKDOWN_SQL = "WITH x AS (SELECT 1)" + _LINES + """, parts AS (
  SELECT scenario_id, line_no, hires, priced,
    CASE WHEN priced THEN avg_base_salary END AS base,
    CASE WHEN priced THEN avg_work_conditions + avg_overtime + avg_other_premiums END AS premiums,
    CASE WHEN priced THEN avg_annual_bonus + avg_profit_sharing END AS bonuses,
    CASE WHEN priced THEN avg_social_contribution END AS social,
    CASE WHEN priced THEN avg_ltips END AS ltips,
    CASE WHEN priced THEN avg_hiring_cost END AS hiring_cost
  FROM lines
)
SELECT *, base + premiums + bonuses + social + ltips + hiring_cost AS per_hire_total,
  (base + premiums + bonuses + social + ltips + hiring_cost) * hires AS line_total
FROM parts
"""

PROJECTED_GROWTH_SQL = (_BASELINE + _LINES
                        + _PROJECT.format(lines="lines",
                                          scenarios="(SELECT DISTINCT scenario_id FROM hiring_plans)")
                        + """, long AS (
  SELECT scenario_id, 'base_salary' AS component, b_base_salary AS baseline, base_salary AS projected FROM proj, base
  UNION ALL SELECT scenario_id, 'premiums', b_work_conditions_premium + b_overtime_premium + b_other_premiums,
    work_conditions_premium + overtime_premium + other_premiums FROM proj, base
  UNION ALL SELECT scenario_id, 'bonuses', b_annual_bonus + b_profit_sharing, annual_bonus + profit_sharing FROM proj, base
  UNION ALL SELECT scenario_id, 'social_contribution', b_social_contribution, social_contribution FROM proj, base
  UNION ALL SELECT scenario_id, 'ltips', b_ltips, ltips FROM proj, base
  UNION ALL SELECT scenario_id, 'cost', b_cost, cost FROM proj, base
)
SELECT scenario_id, component, baseline, projected,
  CASE WHEN baseline <> 0 THEN round_even((projected - baseline) / baseline * 100, 2) END AS pct_change
FROM long
""")

HIRING_SWEEP_SQL = _BASELINE + _LINES + """, grid AS (
  SELECT DISTINCT scenario_id, line_no, CASE WHEN priced THEN annual ELSE 0 END AS annual, c AS n
  FROM lines, LATERAL (SELECT unnest([0, 5, 10, 15, 20, hires]) AS c)
)
SELECT scenario_id, line_no, CAST(n AS INTEGER) AS hires, b_cost + n * annual AS cost,
  (b_cost + n * annual) - b_cost AS increase,
  CASE WHEN b_cost <> 0 THEN round_even(100.0 * ((b_cost + n * annual) - b_cost) / b_cost, 2) END AS increase_pct
FROM grid, base
"""

_MONTHLY = CLEAN_PAYROLL + _LINES + """, actual AS (
  SELECT m AS month, COALESCE((SELECT CAST(SUM(cost) AS DOUBLE) FROM costed
    WHERE period = 2024 AND pay_date IS NOT NULL AND year(pay_date) = 2024
      AND month(pay_date) = m), 0) AS actual_cost
  FROM range(1, 13) t(m)
), mp AS (
  SELECT s.scenario_id, a.month, a.actual_cost,
    COALESCE((SELECT SUM(hires * annual / 12) FROM lines l WHERE l.scenario_id = s.scenario_id
      AND l.priced AND l.start_month <= a.month), 0) AS added_cost
  FROM (SELECT DISTINCT scenario_id FROM hiring_plans) s, actual a
)
"""

MONTHLY_PROJECTION_SQL = _MONTHLY + """
SELECT scenario_id, CAST(month AS INTEGER) AS month, actual_cost, added_cost,
  actual_cost + added_cost AS projected_cost FROM mp
"""

MONTHLY_SCENARIO_SERIES_SQL = _MONTHLY + """
SELECT scenario_id, CAST(month AS INTEGER) AS month, 'actual' AS series, actual_cost AS cost FROM mp
UNION ALL
SELECT scenario_id, CAST(month AS INTEGER), 'projected', actual_cost + added_cost FROM mp
"""

PROJECTION_RECONCILIATION_SQL = _MONTHLY + """, t AS (
  SELECT scenario_id, SUM(actual_cost + added_cost) AS phased_total, SUM(actual_cost) AS actual
  FROM mp GROUP BY scenario_id
), f AS (
  SELECT scenario_id, SUM(hires * annual) AS full_year FROM lines WHERE priced GROUP BY scenario_id
)
SELECT scenario_id, phased_total, actual + COALESCE(full_year, 0) AS annualized_total,
  GREATEST(actual + COALESCE(full_year, 0) - phased_total, 0) AS difference
FROM t LEFT JOIN f USING (scenario_id)
"""

HIRING_COST_SUMMARY_SQL = "WITH x AS (SELECT 1)" + _LINES + """, g AS (
  SELECT scenario_id, CAST(SUM(hires) AS BIGINT) AS priced_hires,
    SUM(hires * avg_hiring_cost) AS hiring_costs
  FROM lines WHERE priced GROUP BY scenario_id
)
SELECT scenario_id, priced_hires, hiring_costs, hiring_costs / priced_hires AS cost_per_hire
FROM g WHERE priced_hires > 0 AND hiring_costs > 0
"""
