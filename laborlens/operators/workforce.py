"""Headcount, tenure, timesheet-hours and age reports over staff and timesheets.

Every operator takes ``by``: extra group columns. The structured dashboard report
(``workforce_report``) uses ``by=["scope_key"]`` to compute the panels of every
distinct request scope in one aggregation per panel kind.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from laborlens.functions.expressions import growth, to_double
from laborlens.operators.common import expand_dimensions, rank_within, sum_amount

DAYS_PER_YEAR = 365.25
HEADCOUNT_DIMENSIONS = {"office": "office", "siglum": "siglum", "department": "department"}


def _as_of(as_of: date | str) -> Column:
    return F.lit(as_of if isinstance(as_of, date) else date.fromisoformat(as_of))


def as_column_text(table: DataFrame, column: str, value: Column) -> Column:
    """The text that a numeric column has for a value given as text; null if it can have none.

    Text for other columns stays as it is.
    """
    kind = table.schema[column].dataType
    if not isinstance(kind, NumericType):
        return value
    number = value.try_cast("decimal(38,10)")
    return F.when(number.try_cast(kind).cast("decimal(38,10)") == number, number.try_cast(kind).cast("string"))


def filter_employees(employees: DataFrame, filters: dict[str, str]) -> DataFrame:
    """Employees whose columns equal every filter value: text exactly, numbers by value (``50000`` is ``50000.00``).

    Filters naming a column the table lacks are ignored.
    """
    cond = F.lit(True)
    for column, value in filters.items():
        if column in employees.columns:
            cond = cond & (F.col(column).cast("string") == as_column_text(employees, column, F.lit(value)))
    return employees.where(F.coalesce(cond, F.lit(False)))


def scope_timesheets(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """Timesheet entries of the given employees (a semi join; keys never collected)."""
    return timesheets.join(employees.select("employee_id"), "employee_id", "left_semi")


def employee_tenure(employees: DataFrame, as_of: date | str) -> DataFrame:
    """Whole days from hire date to ``as_of``, in years of 365.25 days."""
    return employees.select(
        "employee_id", "hire_date",
        (F.datediff(_as_of(as_of), F.col("hire_date")) / DAYS_PER_YEAR).alias("tenure_years"),
    )


def headcount_by(employees: DataFrame, dimensions: dict[str, str] | None = None,
                 by: Sequence[str] = ()) -> DataFrame:
    """Headcount, share of all employees and rank per dimension value (exact text,
    null is its own value), largest first, ties by value with null last."""
    dimensions = dimensions or HEADCOUNT_DIMENSIONS
    counts = expand_dimensions(employees.select(*by, *set(dimensions.values())), dimensions) \
        .groupBy(*by, "dimension", "value").agg(F.count(F.lit(1)).alias("headcount"))
    total = F.sum("headcount").over(Window.partitionBy(*by, "dimension"))
    return counts.select(
        *by, "dimension", "value", "headcount",
        (F.col("headcount") / total).alias("share"),
        rank_within([*by, "dimension"], F.desc("headcount"), F.asc_nulls_last("value")).alias("rank"),
    )


def tenure_by(employees: DataFrame, as_of: date | str, dimension: str = "office",
              by: Sequence[str] = ()) -> DataFrame:
    """Mean tenure per value of ``dimension``; employees without a valid hire date
    do not count, and a value with none has a null mean.

    The mean is taken over whole days (exact integer sums), then put in years.
    """
    days = F.datediff(_as_of(as_of), F.col("hire_date"))
    out = employees.groupBy(*by, dimension).agg(
        F.count("hire_date").alias("employees"),
        F.sum(days).alias("_days"),
    )
    return out.select(
        *by, dimension, "employees",
        F.when(F.col("employees") > 0,
               F.col("_days").cast("double") / F.col("employees") / DAYS_PER_YEAR)
        .alias("avg_tenure_years"),
    )


def hours_per_employee(timesheets: DataFrame) -> DataFrame:
    """Total logged hours per employee id (null hours add 0).

    Partial aggregation runs before the shuffle, so a shared account holding a
    large share of entries sends one row per task, not its entries.
    """
    return timesheets.groupBy("employee_id").agg(
        F.sum(F.coalesce(F.col("hours"), F.lit(0.0))).alias("total_hours"))


def top_employees_by_hours(timesheets: DataFrame, employees: DataFrame, k: int = 10,
                           by: Sequence[str] = ()) -> DataFrame:
    """The ``k`` employees of ``employees`` with the most logged hours, with names.

    ``employees`` carries the ``by`` columns; ties are broken by id, ascending.
    """
    totals = hours_per_employee(timesheets).join(
        employees.select(*by, "employee_id", "name"), "employee_id", "inner")
    ranked = totals.withColumn(
        "rank", rank_within(by, F.desc("total_hours"), F.asc("employee_id")))
    return ranked.where(F.col("rank") <= k).select(*by, "rank", "employee_id", "name",
                                                   "total_hours")


def hours_by_work_type(timesheets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Hours and share per exact work type text, ranked by hours."""
    sums = timesheets.groupBy(*by, "work_type").agg(
        F.sum(F.coalesce(F.col("hours"), F.lit(0.0))).alias("hours"))
    total = F.sum("hours").over(Window.partitionBy(*by))
    return sums.select(
        *by, "work_type", "hours",
        F.when(total != 0, F.col("hours") / total).otherwise(F.lit(0.0)).alias("share"),
        rank_within(by, F.desc("hours"), F.asc("work_type")).alias("rank"),
    )


def age_histogram(employees: DataFrame, bins: int = 10, by: Sequence[str] = (),
                  weight: str | None = None) -> DataFrame:
    """Ages in up to ``bins`` equal integer-width bins starting at the youngest age.

    ``width = ceil((max - min + 1) / bins)``; an age falls in bin
    ``floor((age - min) / width)``. Null ages are ignored; only non-empty bins
    appear. ``weight`` names a count column when rows are pre-aggregated ages.
    """
    w = F.col(weight) if weight else F.lit(1)
    ages = employees.where(F.col("age").isNotNull()).select(*by, "age", w.alias("_weight"))
    if by:
        bounds = ages.groupBy(*by).agg(F.min("age").alias("_lo"), F.max("age").alias("_hi"))
        ages = ages.join(bounds, list(by), "inner")
    else:
        bounds = ages.select(F.struct(F.min("age").alias("lo"), F.max("age").alias("hi"))).scalar()
        ages = ages.withColumn("_b", bounds).select(
            "age", "_weight", F.col("_b.lo").alias("_lo"), F.col("_b.hi").alias("_hi"))
    width = F.ceil((F.col("_hi") - F.col("_lo") + 1) / F.lit(bins)).cast("int")
    binned = ages.select(*by, "_lo", "_weight", width.alias("_w"),
                         F.floor((F.col("age") - F.col("_lo")) / width).cast("int").alias("bin"))
    counts = binned.groupBy(*by, "bin", "_lo", "_w").agg(
        F.sum("_weight").cast("bigint").alias("employees"))
    lower = (F.col("_lo") + F.col("bin") * F.col("_w")).cast("int")
    return counts.select(
        *by, "bin", lower.alias("lower"), (lower + F.col("_w") - 1).cast("int").alias("upper"),
        "employees",
    )


def workforce_summary(employees: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Headcount, distinct non-null offices and departments, mean salary."""
    return employees.groupBy(*by).agg(
        F.count(F.lit(1)).alias("headcount"),
        F.count_distinct("office").alias("offices"),
        F.count_distinct("department").alias("departments"),
        (F.sum("salary").cast("double") / F.count("salary")).alias("avg_salary"),
    )


def _workdays(lo: Column, hi: Column) -> Column:
    return F.filter(F.sequence(lo, hi), lambda d: F.weekday(d) < 5)


def _hours_on(logged: str, day: Column) -> Column:
    return F.coalesce(F.element_at(F.col(logged), day), F.lit(0.0))


def _with_logged_days(employees: DataFrame, timesheets: DataFrame, start: date | str, end: date | str) -> DataFrame:
    """Employees with a map ``_logged`` from workdays in ``[start, end]`` to logged hours; null without entries."""
    logged = (
        timesheets.where(F.col("work_date").between(_as_of(start), _as_of(end)) & (F.weekday("work_date") < 5))
        .groupBy("employee_id", "work_date")
        .agg(F.sum(F.coalesce(F.col("hours"), F.lit(0.0))).alias("_h"))
        .groupBy("employee_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("work_date", "_h"))).alias("_logged"))
    )
    return employees.select("employee_id").join(logged, "employee_id", "left")


def workday_grid(employees: DataFrame, timesheets: DataFrame, start: date | str,
                 end: date | str) -> DataFrame:
    """Every employee's Monday-to-Friday dates in ``[start, end]`` with the hours
    logged on each (0 when nothing is logged).

    Logged hours are filtered to the calendar at the scan, summed per employee
    and day, and gathered per employee into a date-to-hours map, whose size is
    bounded by the calendar (a busy shared account included). That map joins
    the employees on their id, and the calendar is exploded after the join, so
    the employee-by-day grid is never shuffled.
    """
    grid = _with_logged_days(employees, timesheets, start, end).select(
        "employee_id", "_logged", F.explode(_workdays(_as_of(start), _as_of(end))).alias("work_date"))
    return grid.select("employee_id", "work_date", _hours_on("_logged", F.col("work_date")).alias("logged_hours"))


def logged_time_runs(employees: DataFrame, timesheets: DataFrame, start: date | str,
                     end: date | str) -> DataFrame:
    """Each employee's workdays in ``[start, end]`` as unbroken runs with and without logged time.

    Weekends neither break a run nor count. A workday is logged if its hours exceed 0; NaN hours add 0.
    A run begins where a day differs from the workday before. Runs are found inside each employee's row, in an array
    with one number a workday, so the grid of workdays is never spread out or sorted.
    """
    entries = timesheets.withColumn("hours", F.nanvl("hours", F.lit(0.0)))
    days = _workdays(_as_of(start), _as_of(end))
    rows = (_with_logged_days(employees, entries, start, end)
            .select("employee_id", days.alias("_days"), F.transform(days, lambda d: _hours_on("_logged", d)).alias("_hours")))
    is_logged = F.transform("_hours", lambda h: h > 0)
    turns = F.filter(F.sequence(F.lit(1), F.size("_days")),
                     lambda i: (i == 1) | (F.get("_is_logged", i - 1) != F.get("_is_logged", i - 2)))
    ends = F.concat(F.transform(F.slice("_turns", 2, F.size("_days")), lambda i: i - 1), F.array(F.size("_days")))
    runs = (rows.where(F.size("_days") > 0).withColumn("_is_logged", is_logged).withColumn("_turns", turns)
            .select("*", F.explode(F.arrays_zip(F.col("_turns").alias("first"), ends.alias("last"))).alias("_run")))
    first, last = F.col("_run.first"), F.col("_run.last")
    return runs.select(
        "employee_id", F.get("_days", first - 1).alias("from_date"), F.get("_days", last - 1).alias("to_date"),
        F.get("_is_logged", first - 1).alias("logged"), (last - first + 1).alias("workdays"),
        F.aggregate(F.slice("_hours", first, last - first + 1), F.lit(0.0), lambda a, h: a + h).alias("hours"))


def weekly_hours(timesheets: DataFrame) -> DataFrame:
    """Hours per employee and week from Monday to Sunday; null and NaN hours add 0."""
    return timesheets.groupBy("employee_id", F.date_trunc("week", "work_date").cast("date").alias("week_start")).agg(
        F.sum(F.coalesce(F.nanvl("hours", F.lit(0.0)), F.lit(0.0))).alias("hours"))


def weeks_over(timesheets: DataFrame, employees: DataFrame, hours: float = 40) -> DataFrame:
    """Weeks in which an employee logged more than ``hours``, with their name, org unit and office."""
    return (weekly_hours(timesheets).where(F.col("hours") > hours)
            .join(employees.select("employee_id", "name", "siglum", "office"), "employee_id")
            .select("employee_id", "week_start", "hours", "name", "siglum", "office"))


def office_comparison(employees: DataFrame, timesheets: DataFrame, as_of: date | str) -> DataFrame:
    """Offices side by side: headcount, departments, mean salary and tenure, and logged hours.

    Hours are summed per employee before they meet the staff, so a busy shared account is one row there.
    """
    per_person = employees.join(hours_per_employee(timesheets), "employee_id", "left")
    days = F.datediff(_as_of(as_of), F.col("hire_date"))
    return per_person.groupBy("office").agg(
        F.count("*").alias("headcount"), F.count_distinct("department").alias("departments"),
        (F.sum("salary").cast("double") / F.count("salary")).alias("avg_salary"),
        (F.sum(days).cast("double") / F.count(days) / DAYS_PER_YEAR).alias("avg_tenure_years"),
        F.coalesce(F.sum("total_hours"), F.lit(0.0)).alias("hours"),
    ).withColumn("hours_per_employee", F.col("hours") / F.col("headcount"))


SKETCH_SIZE = 12  # log2 of its registers; the standard error is about 1.6%


def monthly_people(timesheets: DataFrame) -> DataFrame:
    """Per project and month a sketch of the different employees with an entry; sketches can be united later."""
    return timesheets.groupBy("project_code", F.month("work_date").alias("month")).agg(
        F.hll_sketch_agg("employee_id", SKETCH_SIZE).alias("people"))


def people_in_spans(months: DataFrame) -> DataFrame:
    """Different people per project in every span of months of a year, estimated from ``monthly_people`` alone.

    A project has at most twelve sketches of bounded size; they are gathered once and united per span. Spans
    without entries have 0.
    """
    projects = months.groupBy("project_code").agg(F.collect_list(F.struct("month", "people")).alias("months"))
    year = F.sequence(F.lit(1), F.lit(12))
    spans = (projects.withColumn("from_month", F.explode(year))
             .withColumn("to_month", F.explode(F.sequence("from_month", F.lit(12)))))
    inside = F.transform(F.filter("months", lambda m: m["month"].between(F.col("from_month"), F.col("to_month"))),
                         lambda m: m["people"])
    united = F.aggregate(F.slice("inside", 2, 12), F.element_at("inside", 1), lambda a, b: F.hll_union(a, b))
    return spans.withColumn("inside", inside).select(
        "project_code", "from_month", "to_month",
        F.when(F.size("inside") == 0, F.lit(0.0)).otherwise(F.hll_sketch_estimate(united).cast("double")).alias("people"))


def hours_trend(employees: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Logged hours per month by office, org unit, department and work type, with growth against the month before.

    Entries are summed per employee, month and work type, and those sums per employee and month before they meet the
    staff. So each row stands for one person, and people are counted without a list of them for every value. Entries of
    people not in staff have null office, org unit and department. Growth is null where the month before has no entries.
    """
    by_type = timesheets.groupBy("employee_id", "work_type", F.trunc("work_date", "month").alias("month")).agg(
        F.sum(F.coalesce(F.nanvl("hours", F.lit(0.0)), F.lit(0.0))).alias("hours"))
    placed = (by_type.groupBy("employee_id", "month").agg(F.sum("hours").alias("hours"))
              .join(employees.select("employee_id", *HEADCOUNT_DIMENSIONS), "employee_id", "left"))

    def sums_by(people: DataFrame, dimensions: dict[str, str]) -> DataFrame:
        return expand_dimensions(people, dimensions).groupBy("dimension", "value", "month").agg(
            F.sum("hours").alias("hours"), F.count("*").alias("employees"))

    sums = sums_by(placed, HEADCOUNT_DIMENSIONS).unionByName(sums_by(by_type, {"work_type": "work_type"}))
    earlier = Window.partitionBy("dimension", "value").orderBy("month")
    before = F.when(F.lag("month").over(earlier) == F.add_months("month", -1), F.lag("hours").over(earlier))
    return sums.select("dimension", "value", "month", "hours", "employees",
                       (F.col("hours") / F.col("employees")).alias("hours_per_employee"),
                       growth("hours", before).alias("growth_pct"))


def paid_and_logged_hours(payroll: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Each employee's paid and logged hours side by side, and logged minus paid; a side without records is null."""
    paid = payroll.groupBy("employee_id").agg(to_double(sum_amount("actual_hours")).alias("payroll_hours"))
    logged = hours_per_employee(timesheets).withColumnRenamed("total_hours", "logged_hours")
    return paid.join(logged, "employee_id", "full_outer").select(
        "employee_id", "payroll_hours", "logged_hours",
        (F.coalesce("logged_hours", F.lit(0.0)) - F.coalesce("payroll_hours", F.lit(0.0))).alias("difference"))
