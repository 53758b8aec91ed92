"""Loads: the clean payroll table, the employee table, and load row counts.

Each load reads with a declared schema and replaces its target table on rerun.
When no target path is given, tables go under the session's shared work folder
(``sources.workspace``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlens.operators.staff_master import newest_uploaded, updated_master
from laborlens.plans.payroll_reports import CLEAN_PAYROLL
from laborlens.sources.history_store import VersionedStore, write_set_aside
from laborlens.sources.payroll import (
    load_payroll,
    load_payroll_by_year,
    read_clean_payroll,
    write_payroll,
)
from laborlens.sources.staff import (
    EMPLOYEE_COLUMNS,
    employees_from_uploads,
    load_staff,
    parse_staff_uploads,
    typed_employees,
    write_employees,
)
from laborlens.sources.tables import read_table, roster_tables, table_path, table_row_counts
from laborlens.sources.workspace import materialize, work_path

# Tables checked after a load, beside all roster snapshots.
LOADED_TABLES = [
    "staff", "timesheets", "payroll_records", "hire_rates", "band_hiring_costs", "hiring_plans",
    "report_requests",
]


def payroll_load(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the distinct, cleaned payroll partitioned by period; return the table."""
    target = target or work_path(spark, "payroll", uuid.uuid4().hex)
    write_payroll(load_payroll(spark, tables_dir), target)
    return read_clean_payroll(spark, target)


def payroll_load_by_year(spark: SparkSession, exports_dir: str, target: str | None = None) -> DataFrame:
    """As ``payroll_load``, from a folder that holds one export per year."""
    target = target or work_path(spark, "payroll", uuid.uuid4().hex)
    write_payroll(load_payroll_by_year(spark, exports_dir), target)
    return read_clean_payroll(spark, target)


def staff_ingest(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the typed employee table (one row per employee); return the table."""
    target = target or work_path(spark, "employees", uuid.uuid4().hex)
    write_employees(load_staff(spark, tables_dir), target)
    return spark.read.parquet(target)


def staff_csv_ingest(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Load the staff master from uploaded CSV files; return the employee table.

    Beside ``employees`` the target folder gets ``malformed`` (rows set aside, with their
    upload and text) and ``upload_counts`` (loaded and malformed rows per upload).
    """
    target = target or work_path(spark, "staff_uploads", uuid.uuid4().hex)
    rows = materialize(parse_staff_uploads(spark.read.parquet(table_path(tables_dir, "staff_uploads"))),
                       "staff-rows")
    write_employees(employees_from_uploads(rows), f"{target}/employees")
    (rows.where("malformed").select("upload_id", "row_text")
     .write.mode("overwrite").parquet(f"{target}/malformed"))
    (rows.groupBy("upload_id").agg(F.count_if(~F.col("malformed")).alias("loaded"),
                                   F.count_if("malformed").alias("malformed"))
     .write.mode("overwrite").parquet(f"{target}/upload_counts"))
    return spark.read.parquet(f"{target}/employees")


def staff_master_update(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Bring the stored staff master up to date with the uploaded CSV files; return it with each
    employee's ``status`` (see ``operators.staff_master.updated_master``).

    The store holds whole versions of the master, the first from the staff export. The update is written
    beside the previous version and renamed into place, so a run stopped midway leaves that one readable;
    the same uploads applied again change nobody. Malformed rows, rows without an
    employee and rows that contradict each other are kept beside the store with their upload and the reason.
    """
    store_path = store_path or work_path(spark, "staff_master", uuid.uuid4().hex)
    store = VersionedStore(spark, store_path)
    if not store.versions():
        store.commit(load_staff(spark, tables_dir))
    uploads = spark.read.parquet(table_path(tables_dir, "staff_uploads"))
    times = uploads.groupBy("upload_id").agg(F.max("uploaded_at").alias("uploaded_at"))
    rows = materialize(parse_staff_uploads(uploads).join(times, "upload_id", "left"), "staff-rows")
    sound = rows.where(~F.col("malformed"))
    newest = materialize(newest_uploaded(typed_employees(sound)), "newest-rows")
    update = store.commit(updated_master(store.read(check_empty=False).select(*EMPLOYEE_COLUMNS), newest))

    aside = ["upload_id", "row_text"]
    contradicting = sound.join(newest.where("conflict"), "employee_id", "left_semi")
    write_set_aside(
        rows.where("malformed").select(*aside, F.lit("malformed").alias("reason"))
        .unionByName(sound.where("employee_id IS NULL").select(*aside, F.lit("no employee").alias("reason")))
        .unionByName(contradicting.select(*aside, F.lit("contradicting rows").alias("reason"))),
        store_path, f"update={update:06d}")
    return store.read(check_empty=False)


def load_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows of each loaded table, repeated rows included."""
    names = [*LOADED_TABLES, *roster_tables(spark, tables_dir)]
    return table_row_counts({t: read_table(spark, tables_dir, t) for t in names})


PAYROLL_LOAD_SQL = CLEAN_PAYROLL + """
SELECT record_id, employee_id, period, pay_date, entity, collar, band, location, fte,
  base_salary, work_conditions_premium, overtime_premium, other_premiums, annual_bonus,
  profit_sharing, social_contribution, ltips, planned_hours, actual_hours, overtime_hours,
  sick_hours, holiday_hours, other_absences
FROM payroll
"""
LOAD_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}"
    for t in [*LOADED_TABLES, "roster_2025_01_31", "roster_2025_02_14", "roster_2025_03_31"]
)
