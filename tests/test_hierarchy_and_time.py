"""Sums under managers, runs of logged time, long weeks and offices."""

import os
import random
from datetime import date, timedelta

import pytest

from laborlens.operators import hierarchy
from laborlens.operators import workforce as wf
from laborlens.plans import history_jobs
from laborlens.plans import workforce_reports as wr
from tests.oracle import assert_matches, duckdb_connection

CASES = [
    (history_jobs.org_rollup, history_jobs.ORG_ROLLUP_SQL),
    (wr.logged_time_runs, wr.LOGGED_TIME_RUNS_SQL),
    (wr.weeks_over_40_hours, wr.WEEKS_OVER_40_HOURS_SQL),
    (wr.office_comparison, wr.OFFICE_COMPARISON_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, query, sql, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches(query(spark, tables), duckdb_connection(tables), sql)


def counted(bosses):
    """Direct and all reports of every manager, by walking up from each employee."""
    found = {}
    for person, boss in bosses.items():
        if boss not in (None, person):
            found.setdefault(boss, [0, set()])[0] += 1
        above, seen = boss, {person}
        while above is not None and above not in seen:
            found.setdefault(above, [0, set()])[1].add(person)
            seen.add(above)
            above = bosses.get(above) if bosses.get(above) != above else None
    return {boss: (direct, len(below), sum(int(p[1:]) for p in below)) for boss, (direct, below) in found.items()}


@pytest.mark.parametrize("seed", range(3))
def test_chains_circles_and_strangers(spark, seed):
    draw = random.Random(seed)
    bosses = {f"e{i}": f"e{draw.randint(0, i)}" for i in range(60)}  # some report to themselves
    bosses |= {f"e{i}": f"e{i + 1}" for i in range(100, 140)}  # a long chain whose top is no employee
    circle = [f"e{i}" for i in draw.sample(range(200, 290), 9 + seed)]
    bosses |= dict(zip(circle, circle[1:] + circle[:1])) | {"e300": circle[2], "e301": "e300", "e302": "e300", "e303": None}
    bosses |= {"e310": "e311", "e311": "e310"}
    rows = [(p, b, f"name of {p}", int(p[1:])) for p, b in bosses.items()]
    got = hierarchy.org_rollup(spark.createDataFrame(rows, "Employee_ID string, Manager_ID string, Full_Name string, Salary long"))
    got = {r.manager_id: r for r in got.collect()}
    assert {k: (r.direct_reports, r.headcount, r.salary) for k, r in got.items()} == counted(bosses)
    assert got["e140"].name is None and got["e300"].name == "name of e300"


def test_runs_equal_a_walk_over_the_days(spark):
    start, draw = date(2024, 3, 1), random.Random(4)
    days = [start + timedelta(i) for i in range(40)]
    entries = [(p, day, draw.choice([None, 0.0, 4.0, 8.0, float("nan")])) for p in "abx" for day in days for _ in range(draw.randint(0, 2))]
    staff = spark.createDataFrame([("a",), ("b",), ("c",)], "employee_id string")
    sheets = spark.createDataFrame(entries, "employee_id string, work_date date, hours double")
    expected = []
    for person in "abc":
        run = None
        for day in (d for d in days if d.weekday() < 5):
            hours = sum(h for p, d, h in entries if p == person and d == day and h and h == h)
            if run is None or run[3] != (hours > 0):
                run = [person, day, day, hours > 0, 0, 0.0]
                expected.append(run)
            run[2], run[4], run[5] = day, run[4] + 1, run[5] + hours
    got = wf.logged_time_runs(staff, sheets, days[0], days[-1])
    assert sorted(map(list, got.collect())) == sorted(expected)


def test_runs_need_no_sorted_grid(spark, sf001):
    plan = wr.logged_time_runs(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan
