"""The one-run dashboard refresh agrees with the standalone reports."""

import os

import pytest
from pyspark.sql import functions as F

from laborlens.operators.cost import TOTALS_COLUMNS, filter_payroll, labor_totals
from laborlens.plans import dashboard, payroll_reports, projections
from laborlens.sources.payroll import load_payroll


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dashboard_sections_match_reports(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    dash = dashboard.labor_cost_dashboard(spark, tables).cache()
    totals = payroll_reports.period_labor_totals(spark, tables)
    expected = totals.select("period", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in TOTALS_COLUMNS])))
    got = dash.where(F.col("section") == "totals").select("period", "metric", "value")
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0

    proj = projections.projected_hires(spark, tables)
    got_cost = {r["scenario_id"]: r["value"] for r in dash.where(
        (F.col("section") == "projection") & (F.col("metric") == "cost")).collect()}
    want_cost = {r["scenario_id"]: r["cost"] for r in proj.collect()}
    assert got_cost.keys() == want_cost.keys()
    assert all(abs(got_cost[k] - want_cost[k]) <= 1e-6 * max(1.0, abs(want_cost[k]))
               for k in want_cost)
    sections = {r["section"] for r in dash.select("section").distinct().collect()}
    assert {"cost_breakdown", "hours", "premiums", "attendance_bridge"} <= sections
    dash.unpersist()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dashboard_dimension_and_month_sections_match_reports(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    dash = dashboard.labor_cost_dashboard(spark, tables).cache()

    monthly = payroll_reports.monthly_cost(spark, tables)
    got = dash.where(F.col("section") == "monthly_cost").select(
        "period", F.col("item").cast("int").alias("month"), F.col("value").alias("cost"))
    assert got.count() == monthly.count() and got.exceptAll(monthly).count() == 0

    dims = payroll_reports.cost_by_dimension(spark, tables)
    got = {(r["period"], r["item"]): r["value"] for r in dash.where(
        (F.col("section") == "by_dimension") & (F.col("metric") == "cost_per_fte")).collect()}
    for r in dims.collect():
        assert got[(r["period"], f"{r['dimension']}:{r['value']}" if r["value"] is not None
                    else r["dimension"])] == pytest.approx(r["cost_per_fte"])

    growth = {r["component"]: r["growth_pct"] for r in payroll_reports.cost_growth(spark, tables).collect()}
    got = {r["item"]: r["value"] for r in dash.where(
        (F.col("section") == "cost_growth") & (F.col("metric") == "growth_pct")).collect()}
    assert got == growth

    top = payroll_reports.top_overtime_entities(spark, tables)
    got = dash.where((F.col("section") == "top_overtime_entities") & (F.col("metric") == "rank"))
    assert got.count() == top.count()
    dash.unpersist()


# Section, its own report, and the columns that name an item.
REPORTS = [
    ("location_drilldown", payroll_reports.location_drilldown, ["location", "level", "member"]),
    ("entity_band_cost", payroll_reports.entity_band_cost, ["entity", "band"]),
    ("compensation_averages", payroll_reports.compensation_averages, ["dimension", "value"]),
    ("compensation_mix", payroll_reports.compensation_mix, ["dimension", "value", "component"]),
    ("efficiency", payroll_reports.efficiency_ratios, ["scope", "entity"]),
    ("cost_benchmark", payroll_reports.cost_benchmark, ["dimension", "value"]),
    ("entity_cost_growth", payroll_reports.entity_cost_growth, ["entity"]),
    ("projected_growth", projections.projected_growth, ["component"]),
    ("hire_cost", projections.hire_cost_breakdown, ["line_no"]),
    ("hiring_sweep", projections.hiring_sweep, ["line_no", "hires"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dashboard_sections_equal_their_reports(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {}
    for r in dashboard.labor_cost_dashboard(spark, tables).collect():
        key = (r.scenario_id or r.period, r.item or "", r.metric)
        got.setdefault(r.section, {}).setdefault(key, []).append(r.value)
    for section, report, names in REPORTS:
        want = {}
        for r in report(spark, tables).collect():
            row = r.asDict()
            period = row.get("scenario_id") or row.get("period", payroll_reports.CURRENT_PERIOD)
            item = ":".join(str(row[n]) for n in names if row[n] is not None)
            for metric in {key[2] for key in got[section]}:
                want.setdefault((period, item, metric), []).append(row[metric])
        assert got[section].keys() == want.keys()
        for key, values in want.items():
            def order(v):
                return (v is None, v or 0)
            assert sorted(got[section][key], key=order) == pytest.approx(sorted(values, key=order)), (section, key)


def test_dashboard_filters_reach_every_payroll_figure(spark, sf001):
    dash = dashboard.labor_cost_dashboard(spark, sf001, entities=["Propulsion"], band_group="below BIII")
    got = {r["period"]: r["value"] for r in dash.where("section = 'totals' and metric = 'cost'").collect()}
    chosen = filter_payroll(load_payroll(spark, sf001), ["Propulsion"], "below BIII")
    want = {r["period"]: r["cost"] for r in labor_totals(chosen).collect()}
    assert got == want and want
    entities = dash.where("section = 'by_dimension' and item like 'entity:%'").select("item").distinct()
    assert [r[0] for r in entities.collect()] == ["entity:Propulsion"]
