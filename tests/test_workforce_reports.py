"""Workforce reports and loads against their reference SQL."""

import os
from decimal import Decimal

import pytest

from laborlens.plans import loads
from laborlens.plans import workforce_reports as wr
from tests.oracle import assert_matches, duckdb_connection

CASES = [
    (wr.employee_tenure, wr.EMPLOYEE_TENURE_SQL),
    (wr.headcount_by, wr.HEADCOUNT_BY_SQL),
    (wr.tenure_by, wr.TENURE_BY_SQL),
    (wr.top_employees_by_hours, wr.TOP_EMPLOYEES_BY_HOURS_SQL),
    (wr.hours_by_work_type, wr.HOURS_BY_WORK_TYPE_SQL),
    (wr.age_histogram, wr.AGE_HISTOGRAM_SQL),
    (wr.workforce_summary, wr.WORKFORCE_SUMMARY_SQL),
    (wr.workday_grid, wr.WORKDAY_GRID_SQL),
    (wr.workforce_report, wr.WORKFORCE_REPORT_SQL),
    (loads.staff_ingest, wr.STAFF_INGEST_SQL),
    (loads.payroll_load, loads.PAYROLL_LOAD_SQL),
    (loads.load_row_counts, loads.LOAD_ROW_COUNTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, query, sql, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches(query(spark, tables), duckdb_connection(tables), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_request_rejects(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = wr.request_rejects(spark, tables)
    assert_matches(got, duckdb_connection(tables), wr.REQUEST_REJECTS_SQL)
    answered = wr.workforce_report(spark, tables).select("request_id").distinct()
    assert answered.join(got, "request_id").count() == 0


def test_loads_replace_on_rerun_and_partition_by_period(spark, sf001):
    import uuid
    from laborlens.sources.workspace import work_path
    root = work_path(spark, "loads", uuid.uuid4().hex)
    first = loads.payroll_load(spark, sf001, f"{root}/payroll").count()
    assert loads.payroll_load(spark, sf001, f"{root}/payroll").count() == first
    import os
    parts = sorted(p for p in os.listdir(f"{root}/payroll") if p.startswith("period="))
    assert parts == ["period=2023", "period=2024"]
    staff = loads.staff_ingest(spark, sf001, f"{root}/staff").count()
    assert loads.staff_ingest(spark, sf001, f"{root}/staff").count() == staff


def test_numeric_filters_compare_values(spark):
    from laborlens.operators.workforce import filter_employees
    from laborlens.operators.workforce_report import _scopes
    staff = spark.createDataFrame([("a", 30, Decimal("50000.00")), ("b", 31, None)], "name string, age int, salary decimal(18,2)")
    for filters, names in (({"salary": "50000"}, ["a"]), ({"salary": "50000.001"}, []), ({"age": "31.0"}, ["b"]),
                           ({"age": "many"}, []), ({"name": "a", "other": "x"}, ["a"])):
        assert [r.name for r in filter_employees(staff, filters).collect()] == names
        requests = spark.createDataFrame([(1, "general", filters)], "request_id long, dashboard_type string, filters map<string,string>")
        scope = _scopes(requests, staff.columns, staff).first().scope_filters
        assert len(scope) == len([f for f in filters if f in staff.columns])
    assert _scopes(requests, ["salary"], staff).first().scope_key == ""
