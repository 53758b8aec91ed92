"""Payroll reports: labor cost, hours, overtime, premiums and period comparison.

Each report is a function of ``(spark, tables_dir)`` that reads
``payroll_records`` from the tables folder, deduplicates and cleans it
(``sources.payroll``) and returns a lazy DataFrame. Period-level reports share
one aggregation of the payroll (``operators.common.labor_sums``).

Each ``*_SQL`` constant is the report's reference definition in DuckDB's SQL
dialect, over views named after the input tables; the test suite runs it and
compares the result with the Spark plan. ``CLEAN_PAYROLL`` is their shared
prefix: distinct records with cleaned measures and derived per-record amounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlens.operators import comparison, cost, hours, reporting
from laborlens.operators.common import labor_sums
from laborlens.sources.payroll import load_payroll, read_payroll_records
from laborlens.sources.workspace import materialize

# Pay periods compared by the year-over-year reports.
BASE_PERIOD = 2023
CURRENT_PERIOD = 2024
# Dashboard filter selection used by the filtered record listing.
SELECTED_ENTITIES = ["Propulsion", "Supply Chain"]
SELECTED_BAND_GROUP = "below BIII"
SELECTED_COLLAR = "Blue Collar"

_DOUBLE_MEASURES = [
    "base_salary", "work_conditions_premium", "overtime_premium", "profit_sharing",
    "social_contribution", "ltips", "planned_hours", "actual_hours", "sick_hours",
    "holiday_hours", "other_absences",
]

CLEAN_PAYROLL = (
    "WITH raw AS (SELECT DISTINCT * FROM payroll_records),\n"
    "payroll AS (\n  SELECT record_id, employee_id, period,\n"
    "    CASE WHEN regexp_full_match(pay_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')"
    " THEN TRY_CAST(pay_date AS DATE) END AS pay_date,\n"
    "    entity_function AS entity, Blue_White_Collar AS collar, band, location,\n"
    "    CASE WHEN isnan(fte) THEN NULL ELSE fte END AS fte,\n"
    + "".join(
        f"    COALESCE(TRY_CAST({c} AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS {c},\n"
        for c in _DOUBLE_MEASURES
    )
    + "".join(
        f"    COALESCE(CASE WHEN regexp_full_match({c}, '-?[0-9]+([.][0-9]+)?')"
        f" THEN TRY_CAST({c} AS DECIMAL(18,2)) END, 0::DECIMAL(18,2)) AS {c},\n"
        for c in ["other_premiums", "annual_bonus"]
    )
    + "    TRY_CAST(overtime_hours AS DECIMAL(18,2)) AS overtime_hours\n  FROM raw\n),\n"
    "costed AS (\n  SELECT *,\n"
    "    work_conditions_premium + overtime_premium + other_premiums AS premiums,\n"
    "    annual_bonus + profit_sharing AS bonuses,\n"
    "    base_salary + work_conditions_premium + overtime_premium + other_premiums\n"
    "      + annual_bonus + profit_sharing + social_contribution + ltips AS cost,\n"
    "    sick_hours + holiday_hours + other_absences AS absence,\n"
    "    CAST(COALESCE(CAST(overtime_hours AS DOUBLE), 0)\n"
    "      * (CASE WHEN planned_hours <> 0 THEN CAST(base_salary AS DOUBLE)"
    " / CAST(planned_hours AS DOUBLE) ELSE 0 END)\n"
    "      * 1.5 AS DECIMAL(30,6)) AS ot_estimate\n"
    "  FROM payroll\n)\n"
)

# Per-period exact sums, shared by the period-level reports.
_PERIOD_SUMS = CLEAN_PAYROLL + """, sums AS (
  SELECT period,
    SUM(base_salary) AS base_salary, SUM(work_conditions_premium) AS work_conditions_premium,
    SUM(overtime_premium) AS overtime_premium, SUM(other_premiums) AS other_premiums,
    SUM(annual_bonus) AS annual_bonus, SUM(profit_sharing) AS profit_sharing,
    SUM(social_contribution) AS social_contribution, SUM(ltips) AS ltips,
    COALESCE(SUM(CAST(fte AS DECIMAL(20,8))), 0) AS fte,
    SUM(planned_hours) AS planned_hours, SUM(actual_hours) AS actual_hours,
    COALESCE(SUM(overtime_hours), 0) AS overtime_hours, SUM(sick_hours) AS sick_hours,
    SUM(holiday_hours) AS holiday_hours, SUM(other_absences) AS other_absences,
    SUM(absence) AS absence_hours, SUM(premiums) AS premiums, SUM(bonuses) AS bonuses,
    SUM(cost) AS cost, CAST(SUM(base_salary * absence) AS DOUBLE) / 2080 AS absence_cost,
    SUM(GREATEST(actual_hours - planned_hours, 0)) AS derived_overtime_hours,
    SUM(ot_estimate) AS ot_estimate
  FROM costed GROUP BY period
)
"""

FILTERED_PAYROLL_SQL = CLEAN_PAYROLL + """
SELECT record_id, period, entity, band, collar, location FROM payroll
WHERE entity IN ('Propulsion', 'Supply Chain') AND band IN ('BZ', 'BV', 'BIV')
  AND collar = 'Blue Collar'
"""

RECORD_COST_SQL = CLEAN_PAYROLL + """
SELECT record_id, period, CAST(premiums AS DOUBLE) AS premiums,
  CAST(bonuses AS DOUBLE) AS bonuses, CAST(cost AS DOUBLE) AS cost FROM costed
"""

LABOR_TOTALS_SQL = _PERIOD_SUMS + """
SELECT period,
  CAST(base_salary AS DOUBLE) AS base_salary,
  CAST(work_conditions_premium AS DOUBLE) AS work_conditions_premium,
  CAST(overtime_premium AS DOUBLE) AS overtime_premium,
  CAST(other_premiums AS DOUBLE) AS other_premiums,
  CAST(annual_bonus AS DOUBLE) AS annual_bonus, CAST(profit_sharing AS DOUBLE) AS profit_sharing,
  CAST(social_contribution AS DOUBLE) AS social_contribution, CAST(ltips AS DOUBLE) AS ltips,
  CAST(fte AS DOUBLE) AS fte, CAST(planned_hours AS DOUBLE) AS planned_hours,
  CAST(actual_hours AS DOUBLE) AS actual_hours, CAST(overtime_hours AS DOUBLE) AS overtime_hours,
  CAST(sick_hours AS DOUBLE) AS sick_hours, CAST(holiday_hours AS DOUBLE) AS holiday_hours,
  CAST(other_absences AS DOUBLE) AS other_absences,
  CAST(absence_hours AS DOUBLE) AS absence_hours, absence_cost,
  CAST(premiums AS DOUBLE) AS premiums, CAST(cost AS DOUBLE) AS cost,
  CASE WHEN fte > 0 THEN CAST(cost AS DOUBLE) / CAST(fte AS DOUBLE) ELSE 0 END AS cost_per_fte
FROM sums
"""

COST_DASHBOARD_BY_FILTER_SQL = CLEAN_PAYROLL + """, choices AS (
  SELECT p.period, e.entity, b.band_group, c.collar
  FROM (SELECT DISTINCT period FROM payroll) p
  CROSS JOIN (SELECT DISTINCT entity FROM payroll WHERE entity IS NOT NULL
              UNION ALL SELECT 'All Entity/Function') e
  CROSS JOIN (VALUES ('All Bands'), ('Below BIII (BZ, BV, BIV)'), ('BIII+ (BIII, BII, Undefined)')) b(band_group)
  CROSS JOIN (SELECT DISTINCT collar FROM payroll WHERE collar IS NOT NULL UNION ALL SELECT 'All Job Types') c
), matched AS (
  SELECT c.period, c.entity, c.band_group, c.collar,
    """ + ", ".join(f"COALESCE(SUM(r.{c}), 0) AS {c}" for c in [
        *cost.COST_COMPONENTS, *cost.HOUR_MEASURES, "absence", "premiums", "cost"]) + """,
    COALESCE(SUM(CAST(r.fte AS DECIMAL(20,8))), 0) AS fte,
    COALESCE(CAST(SUM(r.base_salary * r.absence) AS DOUBLE) / 2080, 0) AS absence_cost
  FROM choices c LEFT JOIN costed r ON r.period = c.period
    AND (c.entity = 'All Entity/Function' OR c.entity = r.entity)
    AND (c.band_group = 'All Bands'
      OR c.band_group LIKE 'Below%' AND r.band IN ('BZ', 'BV', 'BIV')
      OR c.band_group LIKE 'BIII+%' AND r.band IN ('BIII', 'BII', 'undefined'))
    AND (c.collar = 'All Job Types' OR c.collar = r.collar)
  GROUP BY ALL
)
SELECT period, entity, band_group, collar,
  """ + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in [*cost.COST_COMPONENTS, "fte", *cost.HOUR_MEASURES]) + """,
  CAST(absence AS DOUBLE) AS absence_hours, absence_cost,
  CAST(premiums AS DOUBLE) AS premiums, CAST(cost AS DOUBLE) AS cost,
  CASE WHEN fte > 0 THEN CAST(cost AS DOUBLE) / CAST(fte AS DOUBLE) ELSE 0 END AS cost_per_fte
FROM matched
"""

COST_BREAKDOWN_SQL = _PERIOD_SUMS + """, long AS (
  SELECT period, component, CAST(amount AS DOUBLE) AS amount, CAST(cost AS DOUBLE) AS total
  FROM sums UNPIVOT (amount FOR component IN (base_salary, work_conditions_premium,
    overtime_premium, other_premiums, annual_bonus, profit_sharing, social_contribution, ltips))
)
SELECT period, component, amount,
  CASE WHEN total > 0 THEN 100.0 * amount / total ELSE 0 END AS pct,
  CAST(ROW_NUMBER() OVER (PARTITION BY period ORDER BY amount DESC, component) AS INTEGER) AS rank
FROM long
"""

COST_PER_FTE_BRIDGE_SQL = _PERIOD_SUMS + """, steps AS (
  SELECT period, step, label,
    CASE WHEN fte > 0 THEN CAST(amount AS DOUBLE) / CAST(fte AS DOUBLE) ELSE 0 END AS value
  FROM (
    SELECT period, fte, 1 AS step, 'base' AS label, base_salary AS amount FROM sums
    UNION ALL SELECT period, fte, 2, 'work_conditions', work_conditions_premium FROM sums
    UNION ALL SELECT period, fte, 3, 'overtime', overtime_premium FROM sums
    UNION ALL SELECT period, fte, 4, 'bonus_profit_sharing', annual_bonus + profit_sharing FROM sums
    UNION ALL SELECT period, fte, 5, 'other_premiums', other_premiums FROM sums
    UNION ALL SELECT period, fte, 6, 'social', social_contribution FROM sums
    UNION ALL SELECT period, fte, 7, 'ltips', ltips FROM sums
  )
), run AS (
  SELECT period, step, label, value,
    SUM(value) OVER (PARTITION BY period ORDER BY step ROWS UNBOUNDED PRECEDING) AS running
  FROM steps
)
SELECT period, CAST(step AS INTEGER) AS step, label, value, running FROM run
UNION ALL
SELECT period, 8, 'total', running, running FROM run WHERE step = 7
"""

_DIM_EXPAND = """, expanded AS (
  SELECT *, 'entity' AS dimension, entity AS value FROM costed
  UNION ALL SELECT *, 'collar', collar FROM costed
  UNION ALL SELECT *, 'location', location FROM costed
)
"""

COST_BY_DIMENSION_SQL = CLEAN_PAYROLL + _DIM_EXPAND + """, g AS (
  SELECT period, dimension, value, CAST(COALESCE(SUM(CAST(fte AS DECIMAL(20,8))), 0) AS DOUBLE) AS fte,
    CAST(SUM(cost) AS DOUBLE) AS cost,
    CAST(SUM(base_salary) AS DOUBLE) / COUNT(*) AS avg_base_salary
  FROM expanded GROUP BY period, dimension, value
)
SELECT period, dimension, value, fte, cost, avg_base_salary,
  CASE WHEN fte > 0 THEN cost / fte ELSE 0 END AS cost_per_fte,
  CAST(ROW_NUMBER() OVER (PARTITION BY period, dimension
    ORDER BY CASE WHEN fte > 0 THEN cost / fte ELSE 0 END DESC, value ASC NULLS LAST) AS INTEGER) AS rank
FROM g
"""

_BENCH_EXPAND = """, expanded AS (
  SELECT *, 'entity' AS dimension, entity AS value FROM costed
  UNION ALL SELECT *, 'collar', collar FROM costed
), g AS (
  SELECT period, dimension, value, CAST(COALESCE(SUM(CAST(fte AS DECIMAL(20,8))), 0) AS DOUBLE) AS fte,
    CAST(SUM(cost) AS DOUBLE) AS cost, MEDIAN(CAST(cost AS DOUBLE)) AS median_record_cost
  FROM expanded GROUP BY period, dimension, value
), overall AS (
  SELECT period, CAST(COALESCE(SUM(CAST(fte AS DECIMAL(20,8))), 0) AS DOUBLE) AS fte,
    CAST(SUM(cost) AS DOUBLE) AS cost FROM costed GROUP BY period
)
"""

COST_BENCHMARK_SQL = CLEAN_PAYROLL + _BENCH_EXPAND + """
SELECT g.period, dimension, value, g.fte, g.cost, median_record_cost,
  CASE WHEN g.fte > 0 THEN g.cost / g.fte ELSE 0 END AS cost_per_fte,
  CASE WHEN o.fte > 0 THEN o.cost / o.fte ELSE 0 END AS overall_cost_per_fte
FROM g JOIN overall o USING (period)
"""

LOCATION_RANKING_SQL = CLEAN_PAYROLL + """, g AS (
  SELECT period, location, CAST(SUM(cost) AS DOUBLE) AS cost,
    CAST(COALESCE(SUM(CAST(fte AS DECIMAL(20,8))), 0) AS DOUBLE) AS fte
  FROM costed GROUP BY period, location
)
SELECT period, location, cost, fte,
  CAST(ROW_NUMBER() OVER (PARTITION BY period ORDER BY cost DESC, location ASC NULLS LAST) AS INTEGER) AS rank
FROM g
"""

LOCATION_DRILLDOWN_SQL = CLEAN_PAYROLL + """, lv AS (
  SELECT *, 'location' AS level, CAST(NULL AS VARCHAR) AS member FROM costed
  UNION ALL SELECT *, 'entity', entity FROM costed
  UNION ALL SELECT *, 'collar', collar FROM costed
), g AS (
  SELECT period, location, level, member,
    CAST(COALESCE(SUM(CAST(fte AS DECIMAL(20,8))), 0) AS DOUBLE) AS fte,
    CAST(SUM(cost) AS DOUBLE) AS cost, COUNT(*) AS records
  FROM lv GROUP BY period, location, level, member
)
SELECT period, location, level, member, fte, cost,
  CASE WHEN fte > 0 THEN cost / fte ELSE 0 END AS cost_per_fte, records FROM g
"""

BAND_RANKING_SQL = CLEAN_PAYROLL + """, g AS (
  SELECT period, band, CAST(COALESCE(SUM(CAST(fte AS DECIMAL(20,8))), 0) AS DOUBLE) AS fte,
    CAST(SUM(cost) AS DOUBLE) AS cost, CAST(SUM(cost) AS DOUBLE) / COUNT(*) AS avg_record_cost
  FROM costed GROUP BY period, band
)
SELECT period, band, fte, cost, avg_record_cost,
  CAST(ROW_NUMBER() OVER (PARTITION BY period ORDER BY avg_record_cost DESC, band ASC NULLS LAST) AS INTEGER) AS rank
FROM g
"""

ENTITY_BAND_COST_SQL = CLEAN_PAYROLL + """, g AS (
  SELECT period, entity, band, CAST(COALESCE(SUM(CAST(fte AS DECIMAL(20,8))), 0) AS DOUBLE) AS fte,
    CAST(SUM(cost) AS DOUBLE) AS cost
  FROM costed GROUP BY period, entity, band
)
SELECT period, entity, band, fte, cost, CASE WHEN fte > 0 THEN cost / fte ELSE 0 END AS cost_per_fte
FROM g
"""

_COMP_EXPAND = """, expanded AS (
  SELECT *, 'entity' AS dimension, entity AS value FROM costed
  UNION ALL SELECT *, 'band', band FROM costed
), g AS (
  SELECT period, dimension, value, COUNT(*) AS records,
    SUM(base_salary) AS base_salary, SUM(premiums) AS premiums, SUM(bonuses) AS bonuses,
    SUM(social_contribution) AS social_contribution, SUM(ltips) AS ltips, SUM(cost) AS cost
  FROM expanded GROUP BY period, dimension, value
)
"""

COMPENSATION_AVERAGES_SQL = CLEAN_PAYROLL + _COMP_EXPAND + """
SELECT period, dimension, value, records,
  CAST(base_salary AS DOUBLE) / records AS avg_base_salary,
  CAST(premiums AS DOUBLE) / records AS avg_premiums,
  CAST(bonuses AS DOUBLE) / records AS avg_bonuses,
  CAST(social_contribution AS DOUBLE) / records AS avg_social,
  CAST(ltips AS DOUBLE) / records AS avg_ltips,
  CAST(cost AS DOUBLE) / records AS avg_cost
FROM g
"""

COMPENSATION_MIX_SQL = CLEAN_PAYROLL + _COMP_EXPAND + """, t AS (
  SELECT period, dimension, value, base_salary, premiums, bonuses, social_contribution, ltips,
    base_salary + premiums + bonuses + social_contribution + ltips AS total FROM g
), long AS (
  SELECT period, dimension, value, component, amount, total
  FROM t UNPIVOT (amount FOR component IN (base_salary, premiums, bonuses, social_contribution, ltips))
)
SELECT period, dimension, value, component,
  CASE WHEN total <> 0 THEN CAST(amount AS DOUBLE) / CAST(total AS DOUBLE) END AS share
FROM long
"""

MONTHLY_COST_SQL = CLEAN_PAYROLL + """, spine AS (
  SELECT period, m AS month FROM (SELECT DISTINCT period FROM payroll), range(1, 13) t(m)
), monthly AS (
  SELECT period, month(pay_date) AS month, SUM(cost) AS cost FROM costed
  WHERE pay_date IS NOT NULL AND year(pay_date) = period GROUP BY period, month(pay_date)
)
SELECT s.period, CAST(s.month AS INTEGER) AS month, COALESCE(CAST(m.cost AS DOUBLE), 0) AS cost
FROM spine s LEFT JOIN monthly m ON s.period = m.period AND s.month = m.month
"""

DIMENSION_VALUES_SQL = """
WITH v AS (
  SELECT DISTINCT 'entity' AS dimension, entity_function AS value FROM payroll_records
  UNION SELECT 'collar', Blue_White_Collar FROM payroll_records
  UNION SELECT 'location', location FROM payroll_records
)
SELECT dimension, value,
  CAST(ROW_NUMBER() OVER (PARTITION BY dimension ORDER BY value) AS INTEGER) AS position
FROM v WHERE value IS NOT NULL
"""

ABSENCE_COST_SQL = _PERIOD_SUMS + """
SELECT period, absence_cost, CAST(absence_hours AS DOUBLE) AS absence_hours,
  CAST(base_salary AS DOUBLE) AS base_salary,
  CASE WHEN base_salary > 0 THEN 100.0 * absence_cost / CAST(base_salary AS DOUBLE) ELSE 0 END AS pct_of_base
FROM sums
"""

ABSENCE_COMPOSITION_SQL = _PERIOD_SUMS + """, long AS (
  SELECT period, 'sick' AS kind, CAST(sick_hours AS DOUBLE) AS hours FROM sums
  UNION ALL SELECT period, 'holiday', CAST(holiday_hours AS DOUBLE) FROM sums
  UNION ALL SELECT period, 'other', CAST(other_absences AS DOUBLE) FROM sums
)
SELECT period, kind, hours,
  CASE WHEN SUM(hours) OVER (PARTITION BY period) > 0
       THEN hours / SUM(hours) OVER (PARTITION BY period) ELSE 0 END AS share
FROM long
"""

DERIVED_OVERTIME_SQL = _PERIOD_SUMS + """
SELECT period, CAST(derived_overtime_hours AS DOUBLE) AS derived_overtime_hours,
  CAST(overtime_hours AS DOUBLE) AS recorded_overtime_hours FROM sums
"""

_HOURS_LONG = """, base AS (
  SELECT period, CAST(fte AS DOUBLE) AS F, CAST(planned_hours AS DOUBLE) AS P,
    CAST(overtime_hours AS DOUBLE) AS O, CAST(sick_hours AS DOUBLE) AS S,
    CAST(holiday_hours AS DOUBLE) AS H, CAST(other_absences AS DOUBLE) AS X,
    CAST(absence_hours AS DOUBLE) AS A,
    CAST(planned_hours + overtime_hours - absence_hours AS DOUBLE) AS ATT,
    CAST(planned_hours + overtime_hours AS DOUBLE) AS PO
  FROM sums
), metrics AS (
  SELECT period, F, CASE WHEN F > 0 THEN F ELSE 1 END AS D, P, O, S, H, X, A, ATT,
    100.0 * (CASE WHEN PO > 0 THEN ATT / PO ELSE 0 END) AS PROD,
    100.0 * (CASE WHEN P > 0 THEN A / P ELSE 0 END) AS AR
  FROM base
), long AS (
  SELECT period, m.mode, m.metric,
    CASE m.metric WHEN 'fte' THEN F WHEN 'planned_hours' THEN P WHEN 'overtime_hours' THEN O
      WHEN 'sick_hours' THEN S WHEN 'holiday_hours' THEN H WHEN 'other_absences' THEN X
      WHEN 'absence_hours' THEN A WHEN 'attendance_hours' THEN ATT
      WHEN 'productivity_pct' THEN PROD ELSE AR END
    / CASE WHEN m.mode = 'per_fte' AND m.metric NOT IN ('fte', 'productivity_pct', 'absence_rate_pct')
           THEN D ELSE 1 END AS value
  FROM metrics, (SELECT * FROM (VALUES ('total'), ('per_fte')) a(mode),
    (VALUES ('fte'), ('planned_hours'), ('overtime_hours'), ('sick_hours'), ('holiday_hours'),
            ('other_absences'), ('absence_hours'), ('attendance_hours'), ('productivity_pct'),
            ('absence_rate_pct')) b(metric)) m
)
"""

HOURS_PRODUCTIVITY_SQL = _PERIOD_SUMS + _HOURS_LONG + """
SELECT period, mode, metric, value FROM long
"""

ATTENDANCE_BRIDGE_SQL = _PERIOD_SUMS + _HOURS_LONG + """, steps AS (
  SELECT period, mo.mode, s.step, s.label,
    CASE s.step WHEN 1 THEN P WHEN 2 THEN O WHEN 3 THEN -A ELSE ATT END
      / CASE WHEN mo.mode = 'per_fte' THEN D ELSE 1 END AS delta
  FROM metrics, (VALUES ('total'), ('per_fte')) mo(mode),
    (VALUES (1, 'planned'), (2, 'overtime'), (3, 'absence'), (4, 'attendance')) s(step, label)
)
SELECT period, mode, CAST(step AS INTEGER) AS step, label, delta,
  CASE WHEN step = 4 THEN delta ELSE SUM(delta) OVER (PARTITION BY period, mode ORDER BY step
    ROWS UNBOUNDED PRECEDING) END AS running
FROM steps
"""

UTILIZATION_BRIDGE_SQL = _PERIOD_SUMS + """, steps AS (
  SELECT period, 1 AS step, 'planned' AS label, CAST(planned_hours AS DOUBLE) AS delta FROM sums
  UNION ALL SELECT period, 2, 'regular_variance',
    CAST(actual_hours - planned_hours - overtime_hours AS DOUBLE) FROM sums
  UNION ALL SELECT period, 3, 'overtime', CAST(overtime_hours AS DOUBLE) FROM sums
  UNION ALL SELECT period, 4, 'actual', CAST(actual_hours AS DOUBLE) FROM sums
)
SELECT period, CAST(step AS INTEGER) AS step, label, delta,
  CASE WHEN step = 4 THEN delta ELSE SUM(delta) OVER (PARTITION BY period ORDER BY step
    ROWS UNBOUNDED PRECEDING) END AS running
FROM steps
"""

TOP_OVERTIME_ENTITIES_SQL = CLEAN_PAYROLL + """, g AS (
  SELECT period, entity, CAST(COALESCE(SUM(overtime_hours), 0) AS DOUBLE) AS overtime_hours
  FROM payroll GROUP BY period, entity HAVING COALESCE(SUM(overtime_hours), 0) > 0
), r AS (
  SELECT period, entity, overtime_hours,
    ROW_NUMBER() OVER (PARTITION BY period ORDER BY overtime_hours DESC, entity ASC NULLS LAST) AS rank
  FROM g
)
SELECT period, CAST(rank AS INTEGER) AS rank, entity, overtime_hours FROM r WHERE rank <= 10
"""

OVERTIME_COST_ESTIMATE_SQL = _PERIOD_SUMS + """
SELECT period, CAST(overtime_hours AS DOUBLE) AS overtime_hours,
  CAST(ot_estimate AS DOUBLE) AS estimated_cost,
  CASE WHEN overtime_hours > 0 THEN CAST(ot_estimate AS DOUBLE) / CAST(overtime_hours AS DOUBLE)
       ELSE 0 END AS cost_per_hour
FROM sums
"""

OVERTIME_BY_COLLAR_SQL = CLEAN_PAYROLL + """, g AS (
  SELECT period, collar, CAST(COALESCE(SUM(overtime_hours), 0) AS DOUBLE) AS overtime_hours
  FROM payroll GROUP BY period, collar
)
SELECT period, collar, overtime_hours,
  CASE WHEN SUM(overtime_hours) OVER (PARTITION BY period) > 0
       THEN overtime_hours / SUM(overtime_hours) OVER (PARTITION BY period) ELSE 0 END AS share,
  CAST(ROW_NUMBER() OVER (PARTITION BY period ORDER BY overtime_hours DESC, collar ASC NULLS LAST) AS INTEGER) AS rank
FROM g
"""

OVERTIME_COST_HOTSPOTS_SQL = CLEAN_PAYROLL + """, g AS (
  SELECT period, entity, CAST(COALESCE(SUM(overtime_hours), 0) AS DOUBLE) AS overtime_hours,
    CAST(SUM(ot_estimate) AS DOUBLE) AS estimated_cost
  FROM costed GROUP BY period, entity HAVING SUM(ot_estimate) > 0
), r AS (
  SELECT *, CASE WHEN overtime_hours > 0 THEN estimated_cost / overtime_hours ELSE 0 END AS effective_rate,
    CAST(ROW_NUMBER() OVER (PARTITION BY period ORDER BY estimated_cost DESC, entity ASC NULLS LAST) AS INTEGER) AS rank
  FROM g
)
SELECT period, entity, overtime_hours, estimated_cost, effective_rate, rank, rank = 1 AS is_highest FROM r
"""

EFFICIENCY_RATIOS_SQL = CLEAN_PAYROLL + """, scoped AS (
  SELECT *, 'all' AS scope, CAST(NULL AS VARCHAR) AS scope_entity FROM costed
  UNION ALL SELECT *, 'entity', entity FROM costed
), g AS (
  SELECT period, scope, scope_entity AS entity, CAST(SUM(cost) AS DOUBLE) AS cost,
    CAST(SUM(planned_hours) AS DOUBLE) AS planned, CAST(SUM(actual_hours) AS DOUBLE) AS actual,
    CAST(COALESCE(SUM(overtime_hours), 0) AS DOUBLE) AS ot,
    CAST(SUM(base_salary * absence) AS DOUBLE) / 2080 AS absence_cost,
    CAST(SUM(base_salary) AS DOUBLE) AS base
  FROM scoped GROUP BY period, scope, scope_entity
)
SELECT period, scope, entity,
  CASE WHEN planned > 0 THEN cost / planned ELSE 0 END AS cost_per_planned_hour,
  CASE WHEN actual > 0 THEN cost / actual ELSE 0 END AS cost_per_actual_hour,
  100.0 * (CASE WHEN actual > 0 THEN ot / actual ELSE 0 END) AS overtime_pct,
  100.0 * (CASE WHEN base > 0 THEN absence_cost / base ELSE 0 END) AS absence_cost_pct
FROM g
"""

OVERTIME_GAP_BY_ENTITY_SQL = CLEAN_PAYROLL + """
SELECT period, entity, COUNT(*) AS records,
  CAST(COALESCE(SUM(overtime_hours), 0) AS DOUBLE) AS recorded_overtime_hours,
  CAST(SUM(GREATEST(actual_hours - planned_hours, 0)) AS DOUBLE) AS derived_overtime_hours,
  CAST(COALESCE(SUM(overtime_hours), 0) - SUM(GREATEST(actual_hours - planned_hours, 0)) AS DOUBLE)
    AS gap_hours
FROM payroll GROUP BY period, entity
"""

PERIOD_LOCATIONS_SQL = """
WITH l AS (SELECT DISTINCT location FROM payroll_records
           WHERE period IN (2023, 2024) AND location IS NOT NULL)
SELECT location, CAST(ROW_NUMBER() OVER (ORDER BY location) AS INTEGER) AS position FROM l
"""

PREMIUM_METRICS_SQL = _PERIOD_SUMS + """
SELECT period, CAST(work_conditions_premium AS DOUBLE) AS work_conditions_premium,
  CAST(overtime_premium AS DOUBLE) AS overtime_premium,
  CAST(other_premiums AS DOUBLE) AS other_premiums, CAST(premiums AS DOUBLE) AS premiums,
  CAST(overtime_hours AS DOUBLE) AS overtime_hours, CAST(cost AS DOUBLE) AS cost,
  100.0 * (CASE WHEN cost > 0 THEN CAST(premiums AS DOUBLE) / CAST(cost AS DOUBLE) ELSE 0 END) AS premium_share_pct,
  CASE WHEN overtime_hours > 0 THEN CAST(overtime_premium AS DOUBLE) / CAST(overtime_hours AS DOUBLE)
       ELSE 0 END AS cost_per_overtime_hour
FROM sums
"""

_GROWTH = """CASE WHEN {old} = 0 THEN CASE WHEN {new} = 0 THEN 0 ELSE 'Infinity'::DOUBLE END
     ELSE ({new} - {old}) / {old} * 100 END"""

COST_GROWTH_SQL = _PERIOD_SUMS + """, long AS (
  SELECT period, component, CAST(amount AS DOUBLE) AS amount
  FROM sums UNPIVOT (amount FOR component IN (base_salary, work_conditions_premium,
    overtime_premium, other_premiums, annual_bonus, profit_sharing, social_contribution, ltips, cost))
), g AS (
  SELECT component, COALESCE(SUM(CASE WHEN period = 2023 THEN amount END), 0) AS b,
    COALESCE(SUM(CASE WHEN period = 2024 THEN amount END), 0) AS c
  FROM long GROUP BY component
)
SELECT component, b AS base_amount, c AS current_amount,
  CASE WHEN b = 0 THEN CASE WHEN c = 0 THEN 0 ELSE 'Infinity'::DOUBLE END
       ELSE round_even((c - b) / b * 100, 1) END AS growth_pct
FROM g
"""

HOURS_GROWTH_SQL = _PERIOD_SUMS + _HOURS_LONG + """, g AS (
  SELECT mode, metric, SUM(CASE WHEN period = 2024 THEN value END) AS main_value,
    SUM(CASE WHEN period = 2023 THEN value END) AS compare_value
  FROM long GROUP BY mode, metric
)
SELECT mode, metric, main_value, compare_value,
  """ + _GROWTH.format(new="main_value", old="compare_value") + """ AS growth_pct
FROM g
"""

KPI_VERDICTS_SQL = _PERIOD_SUMS + _HOURS_LONG + """, g AS (
  SELECT mode, metric, SUM(CASE WHEN period = 2024 THEN value END) AS main_value,
    SUM(CASE WHEN period = 2023 THEN value END) AS compare_value
  FROM long GROUP BY mode, metric
), c AS (SELECT *, main_value - compare_value AS change FROM g)
SELECT mode, metric, main_value, compare_value, change,
  CASE WHEN compare_value <> 0 THEN 100.0 * change / compare_value END AS pct_change,
  CASE WHEN change > 0 THEN 'up' WHEN change < 0 THEN 'down' WHEN change = 0 THEN 'flat' END AS direction,
  CASE WHEN change = 0 THEN 'unchanged'
       WHEN metric IN ('fte', 'sick_hours', 'holiday_hours', 'other_absences') THEN 'neutral'
       WHEN (change > 0) = (metric IN ('planned_hours', 'attendance_hours', 'productivity_pct')) THEN 'good'
       ELSE 'bad' END AS verdict
FROM c
"""

_PREMIUM_METRICS_CTE = """, pm AS (
  SELECT period, CAST(premiums AS DOUBLE) AS premiums, CAST(overtime_hours AS DOUBLE) AS overtime_hours,
    CASE WHEN overtime_hours > 0 THEN CAST(overtime_premium AS DOUBLE) / CAST(overtime_hours AS DOUBLE)
         ELSE 0 END AS cost_per_overtime_hour,
    100.0 * (CASE WHEN cost > 0 THEN CAST(premiums AS DOUBLE) / CAST(cost AS DOUBLE) ELSE 0 END) AS premium_share_pct
  FROM sums
)
"""

PREMIUM_DELTAS_SQL = _PERIOD_SUMS + _PREMIUM_METRICS_CTE + """, long AS (
  SELECT period, metric, v FROM pm UNPIVOT (v FOR metric IN (premiums, overtime_hours,
    cost_per_overtime_hour, premium_share_pct))
), g AS (
  SELECT metric, SUM(CASE WHEN period = 2023 THEN v END) AS base_value,
    SUM(CASE WHEN period = 2024 THEN v END) AS current_value FROM long GROUP BY metric
)
SELECT metric, base_value, current_value,
  CASE WHEN metric = 'premium_share_pct' THEN current_value - base_value
       WHEN base_value <> 0 THEN current_value / base_value - 1 END AS delta,
  CASE WHEN metric = 'premium_share_pct' THEN 'points' ELSE 'ratio' END AS unit
FROM g
"""

PREMIUM_COMPOSITION_SQL = _PERIOD_SUMS + """, long AS (
  SELECT period, 'overtime' AS kind, CAST(overtime_premium AS DOUBLE) AS amount FROM sums
  UNION ALL SELECT period, 'work_conditions', CAST(work_conditions_premium AS DOUBLE) FROM sums
  UNION ALL SELECT period, 'other', CAST(other_premiums AS DOUBLE) FROM sums
)
SELECT period, kind, amount,
  CASE WHEN SUM(amount) OVER (PARTITION BY period) > 0
       THEN amount / SUM(amount) OVER (PARTITION BY period) ELSE 0 END AS share
FROM long
"""

ENTITY_COST_GROWTH_SQL = CLEAN_PAYROLL + """, g AS (
  SELECT entity,
    CAST(COALESCE(SUM(CASE WHEN period = 2023 THEN cost END), 0) AS DOUBLE) AS cost_2023,
    CAST(COALESCE(SUM(CASE WHEN period = 2024 THEN cost END), 0) AS DOUBLE) AS cost_2024,
    CAST(COALESCE(SUM(CASE WHEN period = 2023 THEN CAST(fte AS DECIMAL(20,8)) END), 0) AS DOUBLE) AS fte_2023,
    CAST(COALESCE(SUM(CASE WHEN period = 2024 THEN CAST(fte AS DECIMAL(20,8)) END), 0) AS DOUBLE) AS fte_2024
  FROM costed WHERE period IN (2023, 2024) GROUP BY entity
), r AS (
  SELECT *, CASE WHEN fte_2023 > 0 THEN cost_2023 / fte_2023 ELSE 0 END AS cost_per_fte_2023,
    CASE WHEN fte_2024 > 0 THEN cost_2024 / fte_2024 ELSE 0 END AS cost_per_fte_2024 FROM g
)
SELECT entity, cost_2023, cost_2024, fte_2023, fte_2024, cost_per_fte_2023, cost_per_fte_2024,
  """ + _GROWTH.format(new="cost_2024", old="cost_2023") + """ AS cost_growth_pct,
  """ + _GROWTH.format(new="cost_per_fte_2024", old="cost_per_fte_2023") + """ AS cost_per_fte_growth_pct
FROM r
"""

CONVERT_AMOUNTS_SQL = "WITH t AS (\n" + LABOR_TOTALS_SQL + """), long AS (
  SELECT period, measure, usd FROM t UNPIVOT (usd FOR measure IN (base_salary,
    work_conditions_premium, overtime_premium, other_premiums, annual_bonus, profit_sharing,
    social_contribution, ltips, premiums, cost, absence_cost, cost_per_fte))
)
SELECT period, measure, c.currency, CASE WHEN c.currency = 'EUR' THEN usd / 1.07 ELSE usd END AS amount
FROM long, (VALUES ('USD'), ('EUR')) c(currency)
"""

FORMAT_REPORT_SQL = "WITH g AS (\n" + COST_GROWTH_SQL + """), cur AS (
  SELECT c.currency, CASE WHEN c.currency = 'EUR' THEN '€' ELSE '$' END AS sym,
    CASE WHEN c.currency = 'EUR' THEN 1.07 ELSE 1 END AS div, g.*
  FROM g, (VALUES ('USD'), ('EUR')) c(currency)
)
SELECT currency, component,
  sym || format('{:,.2f}', base_amount / div) AS base_label,
  sym || format('{:,.2f}', current_amount / div) AS current_label,
  CASE WHEN growth_pct IS NULL OR isnan(growth_pct) THEN 'N/A'
       WHEN growth_pct = 'Infinity'::DOUBLE THEN 'N/A (from zero)'
       WHEN growth_pct > 0 THEN '▲ ' || format('{:.1f}', abs(growth_pct)) || '%'
       WHEN growth_pct < 0 THEN '▼ ' || format('{:.1f}', abs(growth_pct)) || '%'
       ELSE '▬ 0.0%' END AS growth_label,
  CASE WHEN growth_pct IS NULL OR isnan(growth_pct) OR isinf(growth_pct) THEN 'neutral'
       WHEN growth_pct > 0 THEN 'up' WHEN growth_pct < 0 THEN 'down' ELSE 'neutral' END AS growth_class
FROM cur
"""


def _sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labor_sums(load_payroll(spark, tables_dir))


def filtered_payroll(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the selected entities, band group and collar."""
    p = load_payroll(spark, tables_dir, where=cost.payroll_condition(
        SELECTED_ENTITIES, SELECTED_BAND_GROUP, SELECTED_COLLAR, exported=True))
    return p.select("record_id", "period", "entity", "band", "collar", "location")


def record_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record: premiums, bonuses (annual bonus + profit sharing) and total cost."""
    return cost.record_cost(load_payroll(spark, tables_dir))


def period_labor_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty headline measures per period: components, hours, FTE, absence cost, cost, cost
    per FTE."""
    return cost.totals_from_sums(_sums(spark, tables_dir))


def cost_dashboard_by_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The period totals for every entity, band group and collar that the dashboard's filters offer."""
    finest = labor_sums(load_payroll(spark, tables_dir), ["period", "entity", "band", "collar"])
    return cost.totals_by_filter(materialize(finest, "filter-sums"))


def period_cost_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight cost components per period with percent of their sum, ranked largest first."""
    return cost.cost_breakdown(period_labor_totals(spark, tables_dir))


def period_cost_per_fte_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-FTE steps from base salary to total cost per FTE, per period."""
    return cost.cost_per_fte_bridge(_sums(spark, tables_dir))


def cost_by_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FTE, cost, mean base salary and cost per FTE by entity, collar and location, ranked."""
    return cost.cost_by_dimension(load_payroll(spark, tables_dir))


def cost_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity and collar: FTE, cost, exact median record cost, cost per FTE and the period's
    overall cost per FTE."""
    return cost.cost_benchmark(load_payroll(spark, tables_dir), stage=_stage_records)


def cost_benchmark_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark with an approximate median record cost from a mergeable sketch."""
    return cost.cost_benchmark(load_payroll(spark, tables_dir), approximate=True,
                               stage=_stage_records)


def _stage_records(records: DataFrame) -> DataFrame:
    return materialize(records, "benchmark_records")


def location_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost and FTE per location, ranked by cost within each period."""
    return cost.location_ranking(load_payroll(spark, tables_dir))


def location_drilldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location: the whole location, then FTE, cost and records by entity and by collar."""
    return cost.location_drilldown(load_payroll(spark, tables_dir))


def band_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per band: FTE, cost and mean cost per record, ranked by that mean."""
    return cost.band_ranking(load_payroll(spark, tables_dir))


def entity_band_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FTE, cost and cost per FTE for every entity and band pair present."""
    return cost.entity_band_cost(load_payroll(spark, tables_dir))


def entity_band_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost per FTE with bands as rows and the entities found as columns.

    The entity values become columns, so Spark looks them up first (one small
    distinct query, capped by ``spark.sql.pivotMaxValues``).
    """
    pairs = cost.entity_band_cost(load_payroll(spark, tables_dir))
    return pairs.groupBy("period", "band").pivot("entity").agg(F.first("cost_per_fte"))


def compensation_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean pay components per record, by entity and by band."""
    return cost.compensation_averages(load_payroll(spark, tables_dir))


def compensation_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each of five pay components in the average package, by entity and by band."""
    return cost.compensation_mix(load_payroll(spark, tables_dir))


def monthly_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost per calendar month of each period, twelve rows per period."""
    return cost.monthly_cost(load_payroll(spark, tables_dir))


def dimension_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct entities, collars and locations, for filter choices."""
    # Distinct values need no record deduplication or measure cleaning.
    raw = read_payroll_records(spark, tables_dir).select(
        F.col("entity_function").alias("entity"), F.col("Blue_White_Collar").alias("collar"),
        "location")
    return cost.dimension_values(raw)


def absence_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absence cost from daily base pay and absence hours, with its share of base salary."""
    return hours.absence_cost(_sums(spark, tables_dir))


def absence_composition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sick, holiday and other absence hours with their shares."""
    return hours.absence_composition(_sums(spark, tables_dir))


def derived_overtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overtime derived from actual minus planned hours, beside recorded overtime."""
    return hours.derived_overtime(_sums(spark, tables_dir))


def hours_productivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten hours metrics per period, in totals and per FTE."""
    return hours.hours_productivity(_sums(spark, tables_dir))


def attendance_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned hours plus overtime minus absence, ending at attendance, in totals and per FTE."""
    return hours.attendance_bridge(_sums(spark, tables_dir))


def utilization_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned hours through regular-time variance and overtime to actual hours."""
    return hours.utilization_bridge(_sums(spark, tables_dir))


def top_overtime_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten entities with the most recorded overtime per period."""
    return hours.top_overtime_entities(load_payroll(spark, tables_dir))


def overtime_cost_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overtime cost estimated at time and a half of each record's hourly base rate."""
    return hours.overtime_cost_estimate(_sums(spark, tables_dir))


def overtime_by_collar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded overtime hours and share by collar, ranked."""
    return hours.overtime_by_collar(load_payroll(spark, tables_dir))


def overtime_cost_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities by estimated overtime cost with their effective rate, the costliest marked."""
    return hours.overtime_cost_hotspots(load_payroll(spark, tables_dir))


def efficiency_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost per planned and actual hour, overtime share and absence cost share, overall and per
    entity."""
    return hours.efficiency_ratios(load_payroll(spark, tables_dir))


def overtime_gap_by_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per period and entity: recorded overtime beside overtime derived from actual
    minus planned hours, and their gap, to flag entities whose recorded overtime
    disagrees with their hours."""
    return hours.overtime_gap(load_payroll(spark, tables_dir))


def period_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted locations found in either compared period."""
    raw = read_payroll_records(spark, tables_dir).select("period", "location")
    return comparison.period_locations(raw, BASE_PERIOD, CURRENT_PERIOD)


def premium_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Premium totals and parts, premium share of cost and paid premium per overtime hour."""
    return comparison.premium_metrics(_sums(spark, tables_dir))


def _compared_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labor_sums(load_payroll(spark, tables_dir, [BASE_PERIOD, CURRENT_PERIOD]))


def cost_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year growth of each cost component and of total cost, to one decimal."""
    return comparison.cost_growth(_compared_sums(spark, tables_dir), BASE_PERIOD, CURRENT_PERIOD)


def hours_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten hours metrics of the current period beside the base period, with growth."""
    return comparison.hours_growth(_compared_sums(spark, tables_dir), CURRENT_PERIOD, BASE_PERIOD)


def kpi_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direction and good/bad verdict of each hours metric's change."""
    return comparison.kpi_verdicts(hours_growth(spark, tables_dir))


def premium_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relative change of premiums, overtime hours and premium per hour; premium share change in
    points."""
    metrics = comparison.premium_metrics(_compared_sums(spark, tables_dir))
    return comparison.premium_deltas(metrics, BASE_PERIOD, CURRENT_PERIOD)


def premium_composition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overtime, work-condition and other premiums with shares of all premiums."""
    return comparison.premium_composition(_sums(spark, tables_dir))


def entity_cost_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity: cost, FTE and cost per FTE in both periods, with growth."""
    payroll = load_payroll(spark, tables_dir, [BASE_PERIOD, CURRENT_PERIOD])
    return comparison.entity_cost_growth(payroll, BASE_PERIOD, CURRENT_PERIOD)


def converted_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The money figures of the period totals in US dollars and in euros."""
    return reporting.convert_amounts(period_labor_totals(spark, tables_dir))


def cost_growth_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display labels of the year-over-year cost table in dollars and euros."""
    return reporting.format_report(cost_growth(spark, tables_dir))
