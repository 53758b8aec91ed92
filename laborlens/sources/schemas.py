"""Declared schemas of the input tables.

Reading with a declared schema keeps a load from silently changing type when a
file's inferred schema drifts, and lets Spark skip footer-based inference.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()

STAFF = _schema([
    ("employee_id", S), ("name", S), ("age", I), ("job_title", S), ("siglum", S),
    ("office", S), ("hire_date", S), ("salary", D), ("department", S),
])

TIMESHEETS = _schema([
    ("entry_id", L), ("employee_id", S), ("work_date", T.DateType()), ("hours", D),
    ("work_type", S), ("project_code", S), ("entered_at", T.TimestampType()), ("note", S),
])

PAYROLL_DIMENSIONS = ["entity_function", "Blue_White_Collar", "band", "location"]

# Double measures of an exported payroll record; a missing or bad value reads 0.
PAYROLL_DOUBLE_MEASURES = [
    "base_salary", "work_conditions_premium", "overtime_premium", "profit_sharing",
    "social_contribution", "ltips", "planned_hours", "actual_hours", "sick_hours",
    "holiday_hours", "other_absences",
]
# Measures exported as text; only a plain decimal number counts.
PAYROLL_TEXT_MEASURES = ["other_premiums", "annual_bonus"]
# Measures kept as given; a payroll export without them is rejected.
PAYROLL_REQUIRED = ["fte", "overtime_hours"]

PAYROLL_RECORDS = _schema([
    ("record_id", L), ("employee_id", S), ("period", I), ("pay_date", S),
    ("entity_function", S), ("Blue_White_Collar", S), ("band", S), ("location", S),
    ("fte", D), ("base_salary", D), ("work_conditions_premium", D), ("overtime_premium", D),
    ("other_premiums", S), ("annual_bonus", S), ("profit_sharing", D),
    ("social_contribution", D), ("ltips", D), ("planned_hours", D), ("actual_hours", D),
    ("overtime_hours", D), ("sick_hours", D), ("holiday_hours", D), ("other_absences", D),
])

HIRE_RATES = _schema([
    ("entity_function", S), ("band", S), ("location", S), ("avg_base_salary", D),
    ("avg_work_conditions", D), ("avg_overtime", D), ("avg_other_premiums", D),
    ("avg_annual_bonus", D), ("avg_profit_sharing", D), ("avg_social_contribution", D),
    ("avg_ltips", D), ("avg_planned_hours", D), ("avg_hiring_cost", D),
])

BAND_HIRING_COSTS = _schema([("band", S), ("avg_hiring_cost", D)])

HIRING_PLANS = _schema([
    ("scenario_id", S), ("line_no", I), ("entity_function", S), ("band", S),
    ("location", S), ("hires", I), ("start_month", I),
])

REPORT_REQUESTS = _schema([
    ("request_id", L), ("submitted_at", T.TimestampType()), ("question", S),
    ("request_json", S),
])

# Fields of a structured dashboard request.
REPORT_REQUEST_BODY = _schema([
    ("dashboard_type", S), ("filters", T.MapType(S, S)), ("focus", S),
])

# Union of every column the roster exports have carried; a snapshot holds a subset.
ROSTER_COLUMNS = _schema([
    ("Employee_ID", S), ("Full_Name", S), ("Department", S), ("Job_Title", S),
    ("Manager_ID", S), ("Office", S), ("Salary", L), ("Employment_Type", S),
    ("Cost_Center", S), ("Weekly_Hours", D), ("Site", S), ("Grade", I),
    ("Remote_Eligible", T.BooleanType()),
])

TABLES = {
    "staff": STAFF,
    "timesheets": TIMESHEETS,
    "payroll_records": PAYROLL_RECORDS,
    "hire_rates": HIRE_RATES,
    "band_hiring_costs": BAND_HIRING_COSTS,
    "hiring_plans": HIRING_PLANS,
    "report_requests": REPORT_REQUESTS,
}
