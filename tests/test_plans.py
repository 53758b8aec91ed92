"""Physical plans: no Python evaluation, filters and pruning reach the scans,
windows over fact rows are partitioned."""

import os

import pytest

from laborlens.plans import history_jobs, payroll_reports, projections, workforce_reports

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.mark.parametrize("query", [
    payroll_reports.period_labor_totals, payroll_reports.cost_by_dimension,
    payroll_reports.monthly_cost, payroll_reports.efficiency_ratios,
    projections.projected_hires, projections.monthly_projection,
    workforce_reports.workday_grid, workforce_reports.top_employees_by_hours,
    history_jobs.history_latest, history_jobs.history_changes,
], ids=lambda q: q.__name__)
def test_no_python_evaluation(spark, tables, query):
    plan = _plan(query(spark, tables))
    assert not any(node in plan for node in PYTHON_NODES)


def test_period_filter_reaches_the_scan(spark, tables):
    plan = _plan(projections.projected_hires(spark, tables))
    assert "EqualTo(period,2024)" in plan


def test_columns_are_pruned_at_the_scan(spark, tables):
    plan = _plan(payroll_reports.top_overtime_entities(spark, tables))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("pay_date" not in s and "base_salary" not in s for s in scans)


def test_dimension_windows_are_partitioned(spark, tables):
    df = payroll_reports.cost_by_dimension(spark, tables)
    windows = [line for line in _plan(df).splitlines() if line.strip().startswith("+- Window")
               or line.strip().startswith("Window")]
    assert windows
    assert all("period" in w and "dimension" in w for w in windows)


def test_timesheet_dedupe_shuffles_on_entry_id(spark, tables):
    plan = _plan(workforce_reports.hours_by_work_type(spark, tables))
    assert "hashpartitioning(entry_id" in plan


def test_selections_reach_the_scan(spark, tables):
    for query in (payroll_reports.filtered_payroll, projections.scoped_projection):
        scans = [line for line in _plan(query(spark, tables)).splitlines()
                 if "FileScan parquet" in line and "entity_function" in line and "record_id" in line]
        assert scans and all("In(entity_function" in s and "In(band" in s for s in scans)


def test_payroll_is_read_once(spark, tables):
    for query in (payroll_reports.monthly_cost, payroll_reports.filtered_payroll):
        assert _plan(query(spark, tables)).count("payroll_records.parquet") == 1
