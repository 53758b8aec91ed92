"""Trends, reconciliation, outlook, estimated people and repairs of values."""

import os
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from laborlens.operators.repairs import propose_repairs
from laborlens.plans import projections
from laborlens.plans import workforce_reports as wr
from tests.oracle import assert_matches, duckdb_connection

CASES = [
    (wr.hours_trend, wr.HOURS_TREND_SQL),
    (wr.payroll_timesheet_reconciliation, wr.PAYROLL_TIMESHEET_RECONCILIATION_SQL),
    (wr.value_repairs, wr.VALUE_REPAIRS_SQL),
    (projections.cost_outlook, projections.COST_OUTLOOK_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, query, sql, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches(query(spark, tables), duckdb_connection(tables), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_people_are_estimated_within_a_tenth(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    exact = duckdb_connection(tables).execute("""
        SELECT p.project_code, a.m, b.m, COUNT(DISTINCT t.employee_id)
        FROM (SELECT DISTINCT project_code FROM timesheets WHERE year(work_date) = 2024) p
        CROSS JOIN range(1, 13) a(m) JOIN range(1, 13) b(m) ON a.m <= b.m
        LEFT JOIN timesheets t ON t.project_code IS NOT DISTINCT FROM p.project_code
          AND year(t.work_date) = 2024 AND month(t.work_date) BETWEEN a.m AND b.m
        GROUP BY ALL""").fetchall()
    got = {tuple(r)[:3]: r.people for r in wr.project_people(spark, tables).collect()}
    assert len(got) == len(exact) and all(abs(got[p, a, b] - n) <= 0.1 * n for p, a, b, n in exact)


def test_repairs_equal_a_comparison_of_all_values(spark):
    draw, values = random.Random(6), {}
    bases = ["Supply Chain North", "Propulsion", "Engineering", "abcdefgh", "short"]
    for _ in range(250):
        text = list(draw.choice(bases))
        for _ in range(draw.randint(0, 3)):
            i = draw.randrange(len(text))
            text[i:i + draw.randint(0, 1)] = draw.choice(["", "x", " ", "E", " "])
        values["".join(text)] = draw.randint(1, 30)
    rows = [(d, v, n) for d in ("one", "two") for v, n in values.items()]
    got = sorted(map(tuple, propose_repairs(spark.createDataFrame(rows, "dimension string, value string, n long")).collect()))

    def plain(value):
        return "".join(value.lower().split())

    def distance(a, b):
        return duckdb.execute("SELECT levenshtein(?, ?)", [a, b]).fetchone()[0]

    expected = []
    for value, n in values.items():
        a, able = plain(value), []
        for other, more in values.items():
            b = plain(other)
            if more > n and (a == b or min(len(a), len(b)) >= 8 and abs(len(a) - len(b)) <= 2 and distance(a, b) <= 2):
                able.append((-more, 0 if a == b else distance(a, b), other))
        if able:
            most, far, other = min(able)
            expected += [(d, value, n, other, -most, far) for d in ("one", "two")]
    assert got == sorted(expected)


def test_trend_keeps_no_list_of_people_by_value(spark, sf001):
    plan = wr.hours_trend(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [dimension" in plan
    assert not [line for line in plan.splitlines() if "Aggregate [dimension" in line and "employee_id" in line.split("]")[0]]
