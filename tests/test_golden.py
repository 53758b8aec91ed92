"""Hand-computed expectations on a three-record payroll and a one-line plan.

The payroll rows are made up for the test. Record 2 has an empty bonus and
record 3 an unparseable other premium; both count as 0. Record costs are
67,500, 30,500 and 137,000.
"""

from datetime import date

import pytest
from pyspark.sql import functions as F

from laborlens.operators import comparison, cost, hours, projection
from laborlens.operators.common import labor_sums
from laborlens.sources.payroll import normalize_payroll
from laborlens.sources.schemas import PAYROLL_RECORDS

ROWS = [
    # id, entity, collar, band, fte, base, wc, ot, other, bonus, ps, social, ltips,
    # planned, actual, ot_h, sick, holiday, other_abs, pay_date
    (1, "Ops", "Blue Collar", "BV", 1.0, 52000, 1000, 3000, "500", "2000", 1000, 8000, 0,
     2080, 2180, 80, 16, 80, 8, "2024-03-15"),
    (2, "Ops", "Blue Collar", "BV", 0.5, 26000, 0, 0, "0", "", 500, 4000, 0,
     1040, 1000, 0, 8, 40, 0, "2024-02-30"),
    (3, "Fin", "White Collar", "BIII", 1.0, 104000, 0, 0, "oops", "10000", 2000, 16000, 5000,
     2080, 2100, 20, 0, 120, 0, "2024-07-01"),
]


@pytest.fixture(scope="module")
def payroll(spark):
    raw = [
        (i, f"E{i:09d}", 2024, pay, ent, col, band, "Springfield, IL", float(fte), float(base),
         float(wc), float(ot), other, bonus, float(ps), float(soc), float(lt), float(pl),
         float(act), float(oth), float(sick), float(hol), float(oa))
        for (i, ent, col, band, fte, base, wc, ot, other, bonus, ps, soc, lt, pl, act, oth,
             sick, hol, oa, pay) in ROWS
    ]
    return normalize_payroll(spark.createDataFrame(raw, PAYROLL_RECORDS)).cache()


def _one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_totals(payroll):
    t = _one(cost.labor_totals(payroll))
    assert (t["cost"], t["fte"], t["cost_per_fte"]) == (235000.0, 2.5, 94000.0)
    assert (t["premiums"], t["absence_hours"]) == (4500.0, 272.0)
    assert t["absence_cost"] == pytest.approx(9200.0)


def test_dimension_figures(payroll):
    by = {(r["dimension"], r["value"]): r for r in cost.cost_by_dimension(payroll).collect()}
    ops = by[("entity", "Ops")]
    assert ops["cost"] == 98000.0
    assert ops["cost_per_fte"] == pytest.approx(65333.333, abs=1e-3)
    assert ops["avg_base_salary"] == 39000.0
    bench = {(r["dimension"], r["value"]): r for r in cost.cost_benchmark(payroll).collect()}
    assert bench[("entity", "Ops")]["median_record_cost"] == 49000.0
    assert bench[("entity", "Ops")]["overall_cost_per_fte"] == 94000.0
    bands = {r["band"]: r for r in cost.band_ranking(payroll).collect()}
    assert bands["BV"]["avg_record_cost"] == 49000.0
    mix = {(r["dimension"], r["value"], r["component"]): r["share"]
           for r in cost.compensation_mix(payroll).collect()}
    assert mix[("entity", "Ops", "base_salary")] == pytest.approx(0.7959, abs=1e-4)


def test_hours_figures(payroll):
    sums = labor_sums(payroll)
    m = {(r["mode"], r["metric"]): r["value"] for r in hours.hours_productivity(sums).collect()}
    assert m[("total", "attendance_hours")] == 5028.0
    assert m[("total", "productivity_pct")] == pytest.approx(94.87, abs=5e-3)
    assert m[("total", "absence_rate_pct")] == pytest.approx(5.23, abs=5e-3)
    assert m[("per_fte", "attendance_hours")] == pytest.approx(5028.0 / 2.5)
    steps = {r["label"]: r for r in hours.utilization_bridge(sums).collect()}
    assert steps["regular_variance"]["delta"] == -20.0
    assert steps["overtime"]["running"] == steps["actual"]["delta"] == 5280.0
    ab = _one(hours.absence_cost(sums))
    assert ab["pct_of_base"] == pytest.approx(5.05, abs=5e-3)
    assert _one(hours.derived_overtime(sums))["derived_overtime_hours"] == 120.0
    est = _one(hours.overtime_cost_estimate(sums))
    assert (est["estimated_cost"], est["cost_per_hour"]) == (4500.0, 45.0)
    prem = _one(comparison.premium_metrics(sums))
    assert prem["premium_share_pct"] == pytest.approx(1.91, abs=5e-3)
    assert prem["cost_per_overtime_hour"] == 30.0


def test_bridges_end_at_their_totals(payroll):
    sums = labor_sums(payroll)
    bridge = {r["step"]: r for r in cost.cost_per_fte_bridge(sums).collect()}
    assert bridge[8]["value"] == pytest.approx(94000.0)
    assert bridge[7]["running"] == pytest.approx(bridge[8]["running"])
    att = {(r["mode"], r["step"]): r for r in hours.attendance_bridge(sums).collect()}
    assert att[("total", 3)]["running"] == att[("total", 4)]["delta"] == 5028.0


def test_bad_pay_date_skips_only_its_record(payroll):
    months = {r["month"]: r["cost"] for r in cost.monthly_cost(payroll).collect()}
    assert len(months) == 12
    assert months[3] == 67500.0 and months[7] == 137000.0 and months[2] == 0.0


@pytest.fixture(scope="module")
def plan(spark):
    rates = spark.createDataFrame(
        [("Ops", "BV", "Springfield, IL", 60000.0, 1000.0, 2000.0, 0.0, 3000.0, 1000.0, 5000.0,
          0.0, 2080.0, 4000.0)],
        "entity string, band string, location string, avg_base_salary double, "
        "avg_work_conditions double, avg_overtime double, avg_other_premiums double, "
        "avg_annual_bonus double, avg_profit_sharing double, avg_social_contribution double, "
        "avg_ltips double, avg_planned_hours double, avg_hiring_cost double")
    lines = spark.createDataFrame(
        [("grow", 1, "Ops", "BV", "Springfield, IL", 2, 7),
         ("none", 1, "Ops", "BV", "Springfield, IL", 0, 1),
         ("unpriced", 1, "Nowhere", "BV", "Springfield, IL", 5, 1)],
        "scenario_id string, line_no int, entity_function string, band string, "
        "location string, hires int, start_month int")
    return projection.price_plan(lines, rates)


def test_projection(payroll, plan):
    proj = {r["scenario_id"]: r for r in projection.project_hires(payroll, plan).collect()}
    assert proj["grow"]["cost"] == 379000.0
    assert (proj["grow"]["fte"], proj["grow"]["hiring_costs"]) == (4.5, 8000.0)
    assert proj["none"]["cost"] == 235000.0
    assert (proj["unpriced"]["cost"], proj["unpriced"]["unpriced_hires"]) == (235000.0, 5)


def test_hire_cost_and_monthly_phasing(spark, payroll, plan):
    per_line = {r["scenario_id"]: r for r in projection.hire_cost_breakdown(plan).collect()}
    assert (per_line["grow"]["per_hire_total"], per_line["grow"]["line_total"]) == (76000.0, 152000.0)
    assert per_line["unpriced"]["per_hire_total"] is None
    actual = cost.monthly_cost(payroll).where(F.col("period") == 2024)
    monthly = projection.monthly_projection(actual, plan)
    added = {r["month"]: r["added_cost"] for r in monthly.where(F.col("scenario_id") == "grow").collect()}
    assert [added[m] for m in range(1, 7)] == [0.0] * 6
    assert [added[m] for m in range(7, 13)] == [12000.0] * 6


@pytest.mark.parametrize("new,old,label", [
    (110.0, 100.0, "▲ 10.0%"), (90.0, 100.0, "▼ 10.0%"), (0.0, 0.0, "▬ 0.0%"),
    (5.0, 0.0, "N/A (from zero)"), (-5.0, 0.0, "N/A (from zero)"), (None, 100.0, "N/A"),
])
def test_growth_labels(spark, new, old, label):
    from laborlens.functions.expressions import growth
    from laborlens.operators.reporting import growth_label
    df = spark.createDataFrame([(new, old)], "n double, o double")
    assert df.select(growth_label(growth("n", "o"))).first()[0] == label


def test_money_labels(spark):
    from laborlens.operators.reporting import money_label
    df = spark.createDataFrame([(1234.5, "USD"), (-5.0, "EUR")], "a double, c string")
    assert [r[0] for r in df.select(money_label(F.col("a"), F.col("c"))).collect()] == [
        "$1,234.50", "€-5.00"]


def test_missing_required_column_is_rejected(spark):
    raw = spark.createDataFrame([(1, 2024)], "record_id bigint, period int")
    with pytest.raises(ValueError):
        normalize_payroll(raw)


def test_zero_hires_change_nothing_and_date_types(payroll, plan):
    proj = {r["scenario_id"]: r for r in projection.project_hires(payroll, plan).collect()}
    base = _one(cost.labor_totals(payroll))
    for c in ["base_salary", "ltips", "planned_hours", "cost", "fte"]:
        assert proj["none"][c] == base[c]
    assert isinstance(payroll.first()["pay_date"], (date, type(None)))
