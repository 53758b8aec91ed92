"""Answer structured dashboard requests with headcount, tenure, hours and age panels.

Requests are grouped by their *scope*: the sorted set of filters that name a
known staff column. Staff rows are matched to every filtered scope with one
equi-join on ``(column, value)`` (a request matches an employee when all of its
filters do), the unfiltered scope is the whole staff, and each panel kind is
then aggregated once over all scopes (``by=["scope_key"]``). Requests pick their
panels by joining on ``(scope_key, panel)``. No request, scope or panel is ever
collected to the driver. Intermediates that feed several panels (the request
scopes, the scoped staff profile and the scoped hours) are written once to the
work folder, so staff and timesheets are each read once.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlens.operators import workforce as wf
from laborlens.operators.common import rank_within
from laborlens.sources.workspace import materialize

# Panels of each dashboard type, after the summary panel every request gets.
PANELS_BY_TYPE = {
    "attrition": ["office_headcount", "org_unit_headcount", "office_tenure"],
    "hours": ["top_hours", "work_type_hours"],
    "demographics": ["age_bins", "department_headcount"],
    "department": ["age_bins", "department_headcount"],
}
OTHER_PANELS = ["office_headcount"]
SUMMARY = "summary"
TOP_HOURS = 10
UNFILTERED = ""


def _panels_of(dashboard_type: Column) -> Column:
    out = F.array(*[F.lit(p) for p in OTHER_PANELS])
    for kind, panels in reversed(PANELS_BY_TYPE.items()):
        out = F.when(dashboard_type == kind, F.array(*[F.lit(p) for p in panels])).otherwise(out)
    return F.concat(F.array(F.lit(SUMMARY)), out)


def _scopes(requests: DataFrame, filter_columns: list[str], employees: DataFrame) -> DataFrame:
    """``request_id``, ``scope_key`` and the scope's known filters (sorted), numbers in the form of their column."""
    def typed(e: Column) -> Column:
        value = e["value"]
        for column in filter_columns:
            value = F.when(e["key"] == column, wf.as_column_text(employees, column, e["value"])).otherwise(value)
        return F.struct(e["key"].alias("key"), value.alias("value"))

    known = F.filter(F.map_entries("filters"),
                     lambda e: e["key"].isin(filter_columns))
    sorted_filters = F.array_sort(F.transform(known, typed))
    key = F.array_join(F.transform(sorted_filters,
                                   lambda e: F.concat_ws("\u0000", e["key"], e["value"])),
                       "\u0001")
    return requests.select("request_id", "dashboard_type",
                           F.coalesce(key, F.lit(UNFILTERED)).alias("scope_key"),
                           sorted_filters.alias("scope_filters"))


PROFILE = ["office", "siglum", "department", "age"]


def _has_unfiltered(scopes: DataFrame) -> Column:
    """Whether any request is unfiltered, as a scalar subquery (no join needed)."""
    return scopes.select(F.max(F.col("scope_key") == UNFILTERED)).scalar() == F.lit(True)


def scoped_profile(employees: DataFrame, scopes: DataFrame, filter_columns: list[str],
                   as_of: date | str) -> DataFrame:
    """Staff of every scope, pre-aggregated per ``(scope_key, office, siglum,
    department, age)`` with exact sums for the panels.

    Filters compare the text of a staff column with the filter value, exactly:
    each employee is expanded to one row per filterable column and equi-joined
    with the scopes' filters; an employee is in a filtered scope when every
    filter matched. The unfiltered scope takes all staff. The staff table is
    read once for both.
    """
    days = F.datediff(wf._as_of(as_of), F.col("hire_date"))
    staff = employees.select(
        "employee_id", *PROFILE, F.col("salary"), days.alias("_days"),
        *[F.col(c).cast("string").alias(f"_f_{c}") for c in filter_columns])
    distinct_scopes = scopes.select("scope_key", "scope_filters").dropDuplicates(["scope_key"])
    wanted = distinct_scopes.select(
        "scope_key", F.size("scope_filters").alias("_n"), F.explode("scope_filters").alias("_f"),
    ).select("scope_key", "_n", F.col("_f.key").alias("_key"), F.col("_f.value").alias("_value"))
    carried = ["employee_id", *PROFILE, "salary", "_days"]
    staff_long = staff.select(*carried, F.inline(F.array(*[
        F.struct(F.lit(c).alias("_key"), F.col(f"_f_{c}").alias("_value")) for c in filter_columns
    ])))
    matched = (
        staff_long.join(wanted, ["_key", "_value"], "inner")
        .groupBy("scope_key", "_n", *carried).agg(F.count(F.lit(1)).alias("_hits"))
        .where(F.col("_hits") == F.col("_n"))
        .select("scope_key", *carried)
    )
    unfiltered = staff.select(F.lit(UNFILTERED).alias("scope_key"), *carried) \
        .where(_has_unfiltered(distinct_scopes))
    return matched.unionByName(unfiltered).groupBy("scope_key", *PROFILE).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("salary").alias("salary_sum"),
        F.count("salary").alias("salary_n"),
        F.sum("_days").alias("days_sum"),
        F.count("_days").alias("hired_n"),
    )


def scoped_employees(employees: DataFrame, scopes: DataFrame, filter_columns: list[str]
                     ) -> DataFrame:
    """``(scope_key, employee_id)`` of the scopes that need per-employee panels."""
    staff = employees.select("employee_id", *[F.col(c).cast("string").alias(f"_f_{c}")
                                              for c in filter_columns])
    distinct_scopes = scopes.select("scope_key", "scope_filters").dropDuplicates(["scope_key"])
    wanted = distinct_scopes.select(
        "scope_key", F.size("scope_filters").alias("_n"), F.explode("scope_filters").alias("_f"),
    ).select("scope_key", "_n", F.col("_f.key").alias("_key"), F.col("_f.value").alias("_value"))
    staff_long = staff.select("employee_id", F.inline(F.array(*[
        F.struct(F.lit(c).alias("_key"), F.col(f"_f_{c}").alias("_value")) for c in filter_columns
    ])))
    matched = (staff_long.join(wanted, ["_key", "_value"], "inner")
               .groupBy("scope_key", "_n", "employee_id").agg(F.count(F.lit(1)).alias("_hits"))
               .where(F.col("_hits") == F.col("_n")).select("scope_key", "employee_id"))
    unfiltered = staff.select(F.lit(UNFILTERED).alias("scope_key"), "employee_id") \
        .where(_has_unfiltered(distinct_scopes))
    return matched.unionByName(unfiltered)


def _rows(df: DataFrame, panel: str, label: Column, value: Column) -> DataFrame:
    return df.select("scope_key", F.lit(panel).alias("panel"),
                     label.cast("string").alias("label"), value.cast("double").alias("value"))


def _profile_panels(profile: DataFrame) -> DataFrame:
    """Summary, headcount, tenure and age panels from the scoped staff profile."""
    summary = profile.groupBy("scope_key").agg(
        F.sum("n").alias("headcount"),
        F.count_distinct("office").alias("offices"),
        F.count_distinct("department").alias("departments"),
        (F.sum("salary_sum").cast("double") / F.sum("salary_n")).alias("avg_salary"),
    ).select("scope_key", F.inline(F.array(*[
        F.struct(F.lit(SUMMARY).alias("panel"), F.lit(n).alias("label"),
                 F.col(n).cast("double").alias("value"))
        for n in ["headcount", "offices", "departments", "avg_salary"]
    ])))
    heads = None
    for column, panel in [("office", "office_headcount"), ("siglum", "org_unit_headcount"),
                          ("department", "department_headcount")]:
        part = _rows(profile.groupBy("scope_key", column).agg(F.sum("n").alias("_n")),
                     panel, F.col(column), F.col("_n"))
        heads = part if heads is None else heads.unionByName(part)
    tenure = profile.groupBy("scope_key", "office").agg(
        F.sum("days_sum").alias("_days"), F.sum("hired_n").alias("_hired"))
    tenure = _rows(tenure, "office_tenure", F.col("office"),
                   F.when(F.col("_hired") > 0,
                          F.col("_days").cast("double") / F.col("_hired") / wf.DAYS_PER_YEAR))
    ages = profile.where(F.col("age").isNotNull()).groupBy("scope_key", "age").agg(
        F.sum("n").alias("employees"))
    bins = wf.age_histogram(ages.withColumnRenamed("employees", "_w"), by=["scope_key"],
                            weight="_w")
    ages_rows = _rows(bins, "age_bins", F.col("lower"), F.col("employees"))
    return summary.unionByName(heads).unionByName(tenure).unionByName(ages_rows)


def workforce_report(requests: DataFrame, employees: DataFrame, timesheets: DataFrame,
                     as_of: date | str) -> DataFrame:
    """Rows ``(request_id, panel, label, value)`` answering each parsed request.

    ``requests`` are parsed requests (``sources.requests.parse_requests``),
    ``employees`` typed staff with one row per employee, ``timesheets`` delivered
    entries counted once. A request whose scope holds no staff gets no rows.
    """
    filter_columns = list(employees.columns)
    # The request side is tiny and feeds every branch: materialize it once.
    scopes = materialize(_scopes(requests, filter_columns, employees), "request_scopes")
    wanted_panels = scopes.select("request_id", "scope_key",
                                  F.explode(_panels_of(F.col("dashboard_type"))).alias("panel"))
    # One pass over staff for all scopes; the small profile feeds every staff panel.
    profile = materialize(scoped_profile(employees, scopes, filter_columns, as_of),
                          "scoped_profile")

    # Hours panels only for scopes whose requests ask for them; timesheets are
    # aggregated once per employee and work type, before any join.
    hours_scopes = scopes.join(
        wanted_panels.where(F.col("panel") == "top_hours").select("scope_key").distinct(),
        "scope_key", "left_semi")
    members = scoped_employees(employees, hours_scopes, filter_columns)
    per_type = timesheets.groupBy("employee_id", "work_type").agg(
        F.sum(F.coalesce(F.col("hours"), F.lit(0.0))).alias("hours"))
    scoped_hours = materialize(per_type.join(members, "employee_id", "inner"), "scoped_hours")
    totals = scoped_hours.groupBy("scope_key", "employee_id").agg(
        F.sum("hours").alias("total_hours"))
    top = totals.withColumn(
        "rank", rank_within(["scope_key"], F.desc("total_hours"), F.asc("employee_id"))
    ).where(F.col("rank") <= TOP_HOURS)
    by_type = scoped_hours.groupBy("scope_key", "work_type").agg(F.sum("hours").alias("hours"))

    panels = (
        _profile_panels(profile)
        .unionByName(_rows(top, "top_hours", F.col("employee_id"), F.col("total_hours")))
        .unionByName(_rows(by_type, "work_type_hours", F.col("work_type"), F.col("hours")))
    )
    return wanted_panels.join(panels, ["scope_key", "panel"], "inner").select(
        "request_id", "panel", "label", "value")
