"""Loads from exports with missing columns, reordered headers and malformed rows (all made up)."""

import uuid
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from laborlens.plans import loads
from laborlens.sources.schemas import STAFF
from laborlens.sources.tables import ingest_csv, read_table
from laborlens.sources.workspace import work_path


@pytest.fixture
def folder(spark):
    return work_path(spark, "test_loads", uuid.uuid4().hex)


@pytest.mark.parametrize("missing", [["fte"], ["overtime_hours"], ["fte", "overtime_hours"]])
def test_payroll_without_required_columns_is_rejected(spark, sf001, folder, missing):
    read_table(spark, sf001, "payroll_records").limit(5).drop(*missing).write.parquet(
        f"{folder}/payroll_records.parquet")
    with pytest.raises(ValueError, match=missing[0]):
        loads.payroll_load(spark, folder)


def test_amounts_must_be_whole_plain_numbers(spark, sf001, folder):
    one = read_table(spark, sf001, "payroll_records").limit(1)
    rows = one.withColumn("annual_bonus", F.lit("12.50\n")).withColumn("other_premiums", F.lit("12.50"))
    rows.write.parquet(f"{folder}/payroll_records.parquet")
    got = loads.payroll_load(spark, folder).select("annual_bonus", "other_premiums").first()
    assert tuple(got) == (0, Decimal("12.50"))


def test_csv_with_reordered_header_and_malformed_rows(spark, folder):
    lines = ["salary,name,employee_id", '10.5,"Doe, ""J""",E1', "oops,Roe,E2", "1,Poe", "2,Moe,E3,more"]
    spark.createDataFrame([("\n".join(lines),)], "value string").coalesce(1).write.text(f"{folder}/csv")
    got = ingest_csv(spark, f"{folder}/csv", f"{folder}/staff", STAFF)
    assert got.columns == STAFF.names
    assert [tuple(r) for r in got.select("employee_id", "name", "salary", "age").collect()] == [
        ("E1", 'Doe, "J"', 10.5, None)]
    set_aside = spark.read.parquet(f"{folder}/staff_malformed")
    assert {r[0] for r in set_aside.select("_malformed").collect()} == set(lines[2:])


def test_staff_uploads_with_quotes_line_breaks_and_malformed_rows(spark, folder):
    header = "name,employee_id,age,salary,hire_date,office"
    good = '"Ann\nLee",E1,30,100.5,2020-02-01,X'
    first = "\r\n".join([header, good, "Bo,E2,n/a,1,,X", "Cy,E3", ""])
    second = "\n".join(["employee_id,name,age,salary,hire_date,office", 'E1,"Ann\nLee",30,100.5,2020-02-01,X',
                        "E4, dee ,,,2020/02/01,", "E5,Ed,4,TBD,,,"])
    spark.createDataFrame([(1, first), (2, second), (3, None)], "upload_id long, content string").write.parquet(
        f"{folder}/staff_uploads.parquet")
    got = loads.staff_csv_ingest(spark, folder, f"{folder}/out").orderBy("employee_id").collect()
    assert [(r.employee_id, r.name, r.age, r.salary, r.hire_date, r.office) for r in got] == [
        ("E1", "Ann\nLee", 30, Decimal("100.50"), date(2020, 2, 1), "X"), ("E4", " dee ", None, None, None, None)]
    counts = spark.read.parquet(f"{folder}/out/upload_counts").orderBy("upload_id").collect()
    assert [tuple(r) for r in counts] == [(1, 1, 2), (2, 2, 1)]
    assert spark.read.parquet(f"{folder}/out/malformed").where("row_text = 'Cy,E3'").count() == 1


def test_no_upload_can_end_the_load(spark):
    folder = work_path(spark, "test_uploads", uuid.uuid4().hex)
    head = "employee_id,name,age\n"
    contents = [head + "E1,An\rn,30\r\nE2,Bo,31", head + f'E3,"{"x" * 1_000_000}",32\nE4,{"y" * 1_000_000},33\n',
                head + 'E5,"Never closed,34\nE6,"Ann ""A"" Lee",35\nE7,"a"b,36\nE8,5" pipe,37', '"', "", "\r", head + "E9,,"]
    spark.createDataFrame(list(enumerate(contents)), "upload_id long, content string").write.parquet(
        f"{folder}/staff_uploads.parquet")
    got = {r.employee_id: r.name for r in loads.staff_csv_ingest(spark, folder, f"{folder}/out").collect()}
    assert got == {"E1": "An\rn", "E2": "Bo", "E3": "x" * 1_000_000, "E4": "y" * 1_000_000, "E6": 'Ann "A" Lee',
                   "E8": '5" pipe', "E9": None}
    aside = spark.read.parquet(f"{folder}/out/malformed").collect()
    assert sorted(map(tuple, aside)) == [(2, 'E5,"Never closed,34'), (2, 'E7,"a"b,36')]
