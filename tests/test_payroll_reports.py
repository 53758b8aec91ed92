"""Payroll reports against their reference SQL, at sf0.01 and on the odd tables."""

import pytest

from laborlens.plans import payroll_reports as pr
from tests.oracle import assert_matches, duckdb_connection

CASES = [
    (pr.filtered_payroll, pr.FILTERED_PAYROLL_SQL),
    (pr.record_costs, pr.RECORD_COST_SQL),
    (pr.period_labor_totals, pr.LABOR_TOTALS_SQL),
    (pr.period_cost_breakdown, pr.COST_BREAKDOWN_SQL),
    (pr.period_cost_per_fte_bridge, pr.COST_PER_FTE_BRIDGE_SQL),
    (pr.cost_by_dimension, pr.COST_BY_DIMENSION_SQL),
    (pr.cost_benchmark, pr.COST_BENCHMARK_SQL),
    (pr.location_ranking, pr.LOCATION_RANKING_SQL),
    (pr.location_drilldown, pr.LOCATION_DRILLDOWN_SQL),
    (pr.band_ranking, pr.BAND_RANKING_SQL),
    (pr.entity_band_cost, pr.ENTITY_BAND_COST_SQL),
    (pr.compensation_averages, pr.COMPENSATION_AVERAGES_SQL),
    (pr.compensation_mix, pr.COMPENSATION_MIX_SQL),
    (pr.monthly_cost, pr.MONTHLY_COST_SQL),
    (pr.dimension_values, pr.DIMENSION_VALUES_SQL),
    (pr.absence_cost, pr.ABSENCE_COST_SQL),
    (pr.absence_composition, pr.ABSENCE_COMPOSITION_SQL),
    (pr.derived_overtime, pr.DERIVED_OVERTIME_SQL),
    (pr.hours_productivity, pr.HOURS_PRODUCTIVITY_SQL),
    (pr.attendance_bridge, pr.ATTENDANCE_BRIDGE_SQL),
    (pr.utilization_bridge, pr.UTILIZATION_BRIDGE_SQL),
    (pr.top_overtime_entities, pr.TOP_OVERTIME_ENTITIES_SQL),
    (pr.overtime_cost_estimate, pr.OVERTIME_COST_ESTIMATE_SQL),
    (pr.overtime_by_collar, pr.OVERTIME_BY_COLLAR_SQL),
    (pr.overtime_cost_hotspots, pr.OVERTIME_COST_HOTSPOTS_SQL),
    (pr.efficiency_ratios, pr.EFFICIENCY_RATIOS_SQL),
    (pr.period_locations, pr.PERIOD_LOCATIONS_SQL),
    (pr.premium_metrics, pr.PREMIUM_METRICS_SQL),
    (pr.cost_growth, pr.COST_GROWTH_SQL),
    (pr.hours_growth, pr.HOURS_GROWTH_SQL),
    (pr.kpi_verdicts, pr.KPI_VERDICTS_SQL),
    (pr.premium_deltas, pr.PREMIUM_DELTAS_SQL),
    (pr.premium_composition, pr.PREMIUM_COMPOSITION_SQL),
    (pr.entity_cost_growth, pr.ENTITY_COST_GROWTH_SQL),
    (pr.converted_amounts, pr.CONVERT_AMOUNTS_SQL),
    (pr.cost_growth_labels, pr.FORMAT_REPORT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, query, sql, folder):
    import os
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches(query(spark, tables), duckdb_connection(tables), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_entity_band_matrix_round_trips_to_pairs(spark, folder):
    import os
    from pyspark.sql import functions as F
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    matrix = pr.entity_band_matrix(spark, tables)
    entities = [c for c in matrix.columns if c not in ("period", "band")]
    back = matrix.select("period", "band", F.inline(F.array(*[
        F.struct(F.lit(e).alias("entity"), F.col(f"`{e}`").alias("cost_per_fte")) for e in entities
    ]))).where(F.col("cost_per_fte").isNotNull())
    pairs = pr.entity_band_cost(spark, tables).select(
        "period", "band", F.coalesce("entity", F.lit("null")).alias("entity"), "cost_per_fte")
    assert back.count() == pairs.count()
    assert back.exceptAll(pairs).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_median_is_a_record_cost_near_the_middle(spark, folder):
    import os
    from pyspark.sql import functions as F
    from laborlens.operators.common import expand_dimensions
    from laborlens.sources.payroll import load_payroll, with_record_cost
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    approx = {(r["period"], r["dimension"], r["value"]): r["approx_median_record_cost"]
              for r in pr.cost_benchmark_approx(spark, tables).collect()}
    recs = expand_dimensions(with_record_cost(load_payroll(spark, tables)),
                             {"entity": "entity", "collar": "collar"})
    groups = {}
    for r in recs.select("period", "dimension", "value", F.col("cost").cast("double")).collect():
        groups.setdefault((r[0], r[1], r[2]), []).append(r[3])
    assert approx.keys() == groups.keys()
    for k, costs in groups.items():
        costs.sort()
        n = len(costs)
        v = approx[k]
        assert v in costs
        ranks = [i + 1 for i, c in enumerate(costs) if c == v]
        assert any(abs(rk - n / 2) <= 0.01 * n + 1 for rk in ranks)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_overtime_gap_matches_reference_sql(spark, folder):
    import os
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches(pr.overtime_gap_by_entity(spark, tables), duckdb_connection(tables),
                   pr.OVERTIME_GAP_BY_ENTITY_SQL)
