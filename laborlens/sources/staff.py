"""Staff master loading."""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import date

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlens.functions.expressions import parse_iso_date, parse_plain_decimal
from laborlens.sources.tables import read_table

EMPLOYEE_COLUMNS = [
    "employee_id", "name", "age", "job_title", "siglum", "office", "hire_date", "salary",
    "department",
]


def normalize_staff(raw: DataFrame) -> DataFrame:
    """Typed employee rows, one per employee.

    Uploaded copies of a row share its ``employee_id`` and are exact, so one row
    per id is kept. Text stays exactly as given; ``hire_date`` becomes a date only
    for valid ISO ``YYYY-MM-DD`` text; salary is kept to the cent.
    """
    return raw.dropDuplicates(["employee_id"]).select(
        F.col("employee_id").cast("string"),
        F.col("name").cast("string"),
        F.col("age").cast("int"),
        F.col("job_title").cast("string"),
        F.col("siglum").cast("string"),
        F.col("office").cast("string"),
        parse_iso_date(F.col("hire_date").cast("string")).alias("hire_date"),
        F.nanvl(F.col("salary").cast("double"), F.lit(None).cast("double"))
        .try_cast("decimal(18,2)").alias("salary"),
        F.col("department").cast("string"),
    )


def load_staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_staff(read_table(spark, tables_dir, "staff"))


# A field in quotes, which may hold line breaks and doubled quotes, or one without; then what ends it.
CSV_FIELD = re.compile(r'''(?:"([^"]*+(?:""[^"]*+)*+)"(?=,|\r?\n|\r?\Z)|((?:[^,\r\n]|\r(?!\n|\Z))*+))(,|\r?\n|\r?\Z)''')


def csv_rows(content: str) -> Iterator[tuple[list[str], str, bool]]:
    """Fields and text of each row of a CSV text, and whether its quotes are sound.

    Any text has rows: a quote that is never closed is text up to the next comma and makes its row unsound, but
    not the rows after it. A carriage return alone is text. Empty lines are left out.
    """
    fields: list[str] = []
    at = begin = 0
    sound = True
    while at < len(content) or fields:
        field = CSV_FIELD.match(content, at)
        quoted, plain, end = field.groups()
        fields.append(plain if quoted is None else quoted.replace('""', '"'))
        sound = sound and not (plain or "").startswith('"')
        at = field.end()
        if end != ",":
            if text := content[begin:field.start(3)]:
                yield fields, text, sound
            fields, begin, sound = [], at, True


def parse_staff_uploads(uploads: DataFrame) -> DataFrame:
    """One row per staff row of the uploaded files (``upload_id``, ``content``).

    Returns ``upload_id``, ``row_text``, the staff columns as text (an empty field is
    null) and ``malformed``: true where a quote is not closed, the number of fields differs from the
    header's, an age is no whole number, or a salary no plain decimal number. No content ends the load.
    """
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for upload_id, content in zip(batch["upload_id"], batch["content"]):
                rows = csv_rows(content or "")
                header = next(rows, ([],))[0]
                yield pd.DataFrame(
                    [(upload_id, text, not sound or len(fields) != len(header),
                      *map((lambda named: lambda c: named.get(c) or None)(dict(zip(header, fields))),
                           EMPLOYEE_COLUMNS)) for fields, text, sound in rows],
                    columns=["upload_id", "row_text", "uneven", *EMPLOYEE_COLUMNS])

    columns = ", ".join(f"{c} string" for c in EMPLOYEE_COLUMNS)
    rows = uploads.select("upload_id", "content").mapInPandas(
        parse, f"upload_id long, row_text string, uneven boolean, {columns}")
    bad_age = F.col("age").isNotNull() & F.col("age").try_cast("int").isNull() | ~F.coalesce(
        F.col("age").rlike(r"^[+-]?[0-9]+\z"), F.lit(True))
    bad_salary = F.col("salary").isNotNull() & parse_plain_decimal("salary", None).isNull()
    return rows.withColumn("malformed", F.col("uneven") | bad_age | bad_salary).drop("uneven")


def employees_from_uploads(rows: DataFrame) -> DataFrame:
    """Typed employees from the well-formed rows, exact repeats once."""
    return typed_employees(rows.where(~F.col("malformed")).select(*EMPLOYEE_COLUMNS).distinct())


def typed_employees(rows: DataFrame) -> DataFrame:
    """Well-formed uploaded rows with typed age, hire date and salary."""
    return (rows.withColumn("age", F.col("age").cast("int"))
            .withColumn("hire_date", parse_iso_date("hire_date"))
            .withColumn("salary", parse_plain_decimal("salary", None)))


def write_employees(employees: DataFrame, path: str) -> None:
    """Write the employee table, replacing any previous load."""
    employees.write.mode("overwrite").parquet(path)


def load_timesheets(spark: SparkSession, tables_dir: str,
                    work_dates: tuple[date, date] | None = None) -> DataFrame:
    """Timesheet entries, each delivered entry once.

    Repeated deliveries are exact copies sharing ``entry_id``; deduplicating on the
    id shuffles on one evenly spread key, unlike ``employee_id`` where a shared
    account holds a large share of rows. ``work_dates`` (inclusive) restricts the
    entries before deduplication (copies share their work date), so the range
    reaches the Parquet scan.
    """
    entries = read_table(spark, tables_dir, "timesheets")
    if work_dates is not None:
        entries = entries.where(F.col("work_date").between(F.lit(work_dates[0]),
                                                           F.lit(work_dates[1])))
    return entries.dropDuplicates(["entry_id"])
