"""Invariants of the reports: groups add up, shares sum to one, results do not
depend on partitioning, and CSV uploads round-trip."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from laborlens.operators import cost, workforce
from laborlens.operators.common import labor_sums
from laborlens.plans import payroll_reports as pr
from laborlens.plans import workforce_reports as wr
from laborlens.sources.payroll import load_payroll
from laborlens.sources.schemas import STAFF
from laborlens.sources.staff import load_staff
from laborlens.sources.tables import ingest_csv, read_table
from laborlens.sources.workspace import work_path


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_dimension_groups_add_up_to_period_totals(spark, tables):
    totals = {r["period"]: r["cost"] for r in pr.period_labor_totals(spark, tables).collect()}
    by_dim = pr.cost_by_dimension(spark, tables).groupBy("period", "dimension").agg(
        F.sum("cost").alias("cost")).collect()
    assert by_dim
    for r in by_dim:
        assert r["cost"] == pytest.approx(totals[r["period"]], rel=1e-12)
    drill = pr.location_drilldown(spark, tables)
    levels = drill.groupBy("period", "location", "level").agg(F.sum("records").alias("n"))
    per_loc = {(r[0], r[1], r[2]): r[3] for r in levels.collect()}
    for (period, loc, level), n in per_loc.items():
        assert n == per_loc[(period, loc, "location")]


def test_shares_sum_to_one(spark, tables):
    for r in pr.period_cost_breakdown(spark, tables).groupBy("period").agg(
            F.sum("pct").alias("p")).collect():
        assert r["p"] == pytest.approx(100.0)
    for r in wr.headcount_by(spark, tables).groupBy("dimension").agg(
            F.sum("share").alias("s")).collect():
        assert r["s"] == pytest.approx(1.0)
    mix = pr.compensation_mix(spark, tables).where(F.col("share").isNotNull())
    for r in mix.groupBy("period", "dimension", "value").agg(F.sum("share").alias("s")).collect():
        assert r["s"] == pytest.approx(1.0)


def test_results_do_not_depend_on_partitioning(spark, tables):
    payroll = load_payroll(spark, tables)
    a = cost.totals_from_sums(labor_sums(payroll)).collect()
    b = cost.totals_from_sums(labor_sums(payroll.repartition(37, "employee_id"))).collect()
    c = cost.totals_from_sums(labor_sums(payroll.coalesce(1))).collect()
    key = lambda rows: sorted(tuple(r) for r in rows)
    assert key(a) == key(b) == key(c)


def test_staff_csv_upload_round_trips(spark, tables):
    staff = load_staff(spark, tables)
    root = work_path(spark, "csv", uuid.uuid4().hex)
    raw = read_table(spark, tables, "staff")
    # keep leading and trailing blanks, which the CSV writer trims by default
    raw.write.option("header", True).option("ignoreLeadingWhiteSpace", False) \
        .option("ignoreTrailingWhiteSpace", False).csv(f"{root}/upload")
    loaded = ingest_csv(spark, f"{root}/upload", f"{root}/table", STAFF)
    assert loaded.count() == raw.count()
    from laborlens.sources.staff import normalize_staff
    again = normalize_staff(loaded)
    assert again.exceptAll(staff).count() == 0 and staff.exceptAll(again).count() == 0


def test_age_bins_cover_every_age(spark, tables):
    staff = load_staff(spark, tables)
    bins = workforce.age_histogram(staff)
    assert bins.agg(F.sum("employees")).first()[0] == staff.where(F.col("age").isNotNull()).count()
    assert bins.count() <= 10


def test_per_period_exports_read_as_one_payroll(spark, tables):
    raw = read_table(spark, tables, "payroll_records")
    root = work_path(spark, "periods", uuid.uuid4().hex)
    sources = {}
    for period in (2023, 2024):
        path = f"{root}/{period}"
        raw.where(F.col("period") == period).drop("period").write.parquet(path)
        sources[period] = path
    from laborlens.sources.payroll import read_periods
    back = read_periods(spark, sources).select(*raw.columns)
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0


def test_filter_and_scope_operators(spark, tables):
    staff = load_staff(spark, tables)
    office = staff.where(F.col("office").isNotNull()).first()["office"]
    picked = workforce.filter_employees(staff, {"office": office, "no_such_column": "x"})
    assert picked.count() == staff.where(F.col("office") == office).count()
    from laborlens.sources.staff import load_timesheets
    ts = load_timesheets(spark, tables)
    scoped = workforce.scope_timesheets(ts, picked)
    assert scoped.join(picked, "employee_id", "left_anti").count() == 0
