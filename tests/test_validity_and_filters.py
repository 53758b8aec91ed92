"""Periods of validity of the roster history, and totals for every filter choice."""

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from laborlens.operators import history as h
from laborlens.plans import history_jobs, payroll_reports
from tests.oracle import assert_matches, duckdb_connection


@pytest.mark.parametrize("query,sql", [
    (history_jobs.history_versions, history_jobs.HISTORY_VERSIONS_SQL),
    (payroll_reports.cost_dashboard_by_filter, payroll_reports.COST_DASHBOARD_BY_FILTER_SQL)])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, query, sql, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches(query(spark, tables), duckdb_connection(tables), sql)


def snapshot(spark, *rows):
    return spark.createDataFrame(rows, "Employee_ID string, Office string")


def test_periods_end_where_a_key_changes_or_leaves(spark):
    days = [date(2025, m, 1) for m in range(1, 7)]
    listed = ["ab", "ab", "b", "b", "ab", "b"]  # a leaves in March, is back in May and leaves again
    snapshots = [(snapshot(spark, *[(k, "x") for k in keys], *[(None, "x")] * (i == 1)), day)
                 for i, (keys, day) in enumerate(zip(listed, days))]
    history = spark.createDataFrame(
        [("a", "x", days[0], "Original/1"), ("b", "x", days[0], "Original/1"), ("a", "y", days[4], "Changed Office"),
         ("b", "y", days[3], "Changed Office")], "Employee_ID string, Office string, Effective_Date date, Note string")
    versions = h.history_versions(history, snapshots[::-1])
    got = sorted((r.Employee_ID, r.valid_from, r.valid_to, r.is_current, r.Office) for r in versions.collect())
    assert got == [("a", days[0], days[2], False, "x"), ("a", days[4], days[5], False, "y"),
                   ("b", days[0], days[3], False, "x"), ("b", days[3], None, True, "y")]
    present = [sorted(r.Employee_ID for r in h.valid_on(versions, day).collect()) for day in days]
    assert present == [list(keys) for keys in listed]


def test_roster_on_the_day_of_a_snapshot_is_that_snapshot(spark, sf001):
    versions = history_jobs.history_versions(spark, sf001).cache()
    good, _ = h.prepare_snapshot(spark.read.parquet(f"{sf001}/roster_2025_03_31.parquet"))
    today = h.valid_on(versions, date(2025, 3, 31))
    columns = ["Employee_ID", "Department", "Salary", "Grade"]
    held = today.join(good.select("Employee_ID"), "Employee_ID").select(columns)
    assert held.exceptAll(good.select(columns)).count() == 0 and held.count() == good.count()
    assert versions.groupBy("Employee_ID").agg(F.count_if("is_current").alias("n")).where("n > 1").count() == 0


def test_all_choices_equal_the_period_totals(spark, sf001):
    by_filter = payroll_reports.cost_dashboard_by_filter(spark, sf001)
    everything = by_filter.where("entity like 'All%' and band_group like 'All%' and collar like 'All%'")
    totals = payroll_reports.period_labor_totals(spark, sf001)
    assert sorted(map(tuple, everything.select(totals.columns).collect())) == sorted(map(tuple, totals.collect()))
