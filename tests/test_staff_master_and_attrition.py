"""Updates of the staff master, and the risk of leaving; all rows are made up for the tests."""

import csv
import io
import os
import random
import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from laborlens.operators.attrition import attrition_risk
from laborlens.plans import history_jobs, loads
from laborlens.sources.history_store import VersionedStore
from laborlens.sources.staff import load_staff
from laborlens.sources.workspace import work_path

HEAD = "employee_id,name,age,office,salary\n"


def write_uploads(spark, folder, files):
    rows = [(i, datetime(2025, 1, day), HEAD + content) for i, (day, content) in enumerate(files)]
    spark.createDataFrame(rows, "upload_id long, uploaded_at timestamp, content string").write.parquet(
        f"{folder}/staff_uploads.parquet")


@pytest.fixture
def folder(spark):
    folder = work_path(spark, "test_master", uuid.uuid4().hex)
    stored = [("E1", "An", 30, "X", 10.0), ("E2", "Bo", 31, "X", 11.0), ("E3", "Cy", 32, None, None), ("E4", "Di", 33, "Y", 1.0)]
    (spark.createDataFrame(stored, "employee_id string, name string, age int, office string, salary double")
     .selectExpr("*", *[f"CAST(NULL AS STRING) AS {c}" for c in ("job_title", "siglum", "hire_date", "department")])
     .write.parquet(f"{folder}/staff.parquet"))
    return folder


def test_statuses_and_rows_set_aside(spark, folder):
    write_uploads(spark, folder, [
        (3, "E1,An,30,X,10\nE2,Bo,,Z,11\nE5,Ed,20,X,5\n,No,1,X,1\nE4,Di\n"),
        (2, "E2,Old,1,Q,1\nE5,Ed,20,X,5.00\n"),
        (4, "E3,Cy,40,X,1\nE6,Fi,1,X,1"), (4, "E3,Cy,41,X,1\nE6,Fi,1,X,1.0")])
    store = f"{folder}/store"
    got = {r.employee_id: (r.name, r.age, r.office, r.status) for r in loads.staff_master_update(spark, folder, store).collect()}
    assert got == {"E1": ("An", 30, "X", "unchanged"), "E2": ("Bo", None, "Z", "changed"), "E3": ("Cy", 32, None, "kept"),
                   "E4": ("Di", 33, "Y", "kept"), "E5": ("Ed", 20, "X", "new"), "E6": ("Fi", 1, "X", "new")}
    aside = spark.read.parquet(f"{store}/_set_aside/update=000002").collect()
    assert sorted((r.upload_id, r.row_text, r.reason) for r in aside) == [
        (0, ",No,1,X,1", "no employee"), (0, "E4,Di", "malformed"),
        (2, "E3,Cy,40,X,1", "contradicting rows"), (3, "E3,Cy,41,X,1", "contradicting rows")]
    again = loads.staff_master_update(spark, folder, store)
    assert {r.employee_id: (r.name, r.age, r.office) for r in again.collect()} == {k: v[:3] for k, v in got.items()}
    assert {r.status for r in again.collect()} == {"unchanged", "kept"}


def test_a_stopped_update_leaves_the_previous_master(spark, folder, monkeypatch):
    write_uploads(spark, folder, [(3, "E1,New,30,X,10")])
    store = f"{folder}/store"
    VersionedStore(spark, store).commit(load_staff(spark, folder))

    def stopped(*_):
        raise OSError("stopped")

    monkeypatch.setattr("laborlens.sources.history_store.FileSystemAt.rename", stopped)
    with pytest.raises(OSError):
        loads.staff_master_update(spark, folder, store)
    assert {r.name for r in VersionedStore(spark, store).read().collect()} == {"An", "Bo", "Cy", "Di"}


def test_master_equals_a_walk_over_the_files(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    newest, ages = {}, {}
    for r in spark.read.parquet(f"{tables}/staff_uploads.parquet").collect():
        header, *rows = csv.reader(io.StringIO(r.content, newline=""))
        for row in rows:
            named = dict(zip(header, row))
            if len(row) != len(header) or named["age"] == "n/a" or named["salary"] == "TBD":
                continue
            newest.setdefault(named["employee_id"], []).append((r.uploaded_at, named["name"], named["age"]))
    for key, found in newest.items():
        last = {f[1:] for f in found if f[0] == max(found)[0]}
        if len(last) == 1:
            ages[key] = last.pop()
    stored = {r.employee_id: r for r in load_staff(spark, tables).collect()}
    got = loads.staff_master_update(spark, tables).collect()
    assert {r.employee_id for r in got} == stored.keys() | ages.keys() and len(got) == len(stored.keys() | ages.keys())
    for r in got:
        name, age = ages.get(r.employee_id, (stored.get(r.employee_id) or r)[1:3])
        assert (r.name, str(r.age or "")) == (name, str(age or "")) or r.age == 0
        assert (r.status == "kept") == (r.employee_id not in ages)


@pytest.fixture(scope="module")
def staff_rows():
    rnd = random.Random(3)
    return [(f"E{i}", rnd.choice("ABCDEFGH"), rnd.choice("KLMNOPQRST"), rnd.choice(["Clerk", "Welder", "Pilot", None]),
             rnd.choice(["Permanent", "Apprentice"]), rnd.randint(18, 150) * 1000, 40.0) for i in range(1400)]


COLUMNS = ("Employee_ID string, Office string, Department string, Job_Title string, Employment_Type string, "
           "Salary long, Weekly_Hours double")


def test_random_leavers_give_their_share_as_mean_risk(spark, staff_rows):
    rnd = random.Random(4)
    second = [r for r in staff_rows if rnd.random() > 0.12]
    third = [r for r in second if rnd.random() > 0.12]
    share = (len(staff_rows) - len(third)) / (len(staff_rows) + len(second))
    got = attrition_risk([spark.createDataFrame(rows, COLUMNS) for rows in (staff_rows, second, third)])
    count, mean = got.agg(F.count("risk"), F.avg("risk")).first()
    assert count == len(third) and abs(mean - share) < 0.01


def test_an_office_that_always_leaves_has_the_highest_risks(spark, staff_rows):
    def moved(rows, prefix):  # others take the empty places
        return [r for r in rows if r[1] != "C"] + [(f"{prefix}{r[0]}", *r[1:]) for r in rows if r[1] == "C"]

    second = moved(staff_rows, "N")
    third = moved(second, "M")
    got = attrition_risk([spark.createDataFrame(rows, COLUMNS) for rows in (staff_rows, second, third)])
    offices = {r[0]: r[1] for r in third}
    risks = [(r.risk, offices[r.Employee_ID] == "C") for r in got.collect()]
    assert min(risk for risk, gone in risks if gone) > max(risk for risk, gone in risks if not gone)


def test_risks_without_anything_to_learn_and_with_odd_rows(spark, staff_rows):
    roster = spark.createDataFrame([*staff_rows[:5], staff_rows[0], (None, *staff_rows[1][1:]), ("E4", *staff_rows[1][1:])], COLUMNS)
    assert sorted(map(tuple, attrition_risk([roster]).collect())) == [(f"E{i}", 0.0) for i in range(4)]
    assert {r.risk for r in attrition_risk([roster, roster]).collect()} == {0.0}
    assert attrition_risk([roster, roster.limit(0)]).count() == 0
    odd = history_jobs.attrition_risk(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    assert odd.where("risk IS NULL OR NOT risk BETWEEN 0 AND 1").count() == 0
