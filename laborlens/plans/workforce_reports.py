"""Workforce reports over the staff master and timesheets, and the structured
dashboard request report.

Each report is a function of ``(spark, tables_dir)``. Staff are the typed,
deduplicated rows of ``staff`` (``sources.staff``); timesheet entries delivered
twice count once. ``*_SQL`` constants are reference definitions in DuckDB's SQL
dialect, used by the test suite.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlens.operators import workforce as wf
from laborlens.operators.repairs import propose_repairs, value_counts
from laborlens.operators.workforce_report import workforce_report as answer_requests
from laborlens.plans.payroll_reports import CLEAN_PAYROLL
from laborlens.sources.payroll import dedupe_records, load_payroll, read_payroll_records
from laborlens.sources.requests import parse_requests
from laborlens.sources.staff import load_staff, load_timesheets
from laborlens.sources.tables import read_table
from laborlens.sources.workspace import materialize, work_path

# Date tenure is measured to.
AS_OF = date(2025, 4, 30)
# Calendar of the expected-workday grid.
GRID_START, GRID_END = date(2024, 1, 1), date(2024, 12, 31)


def employee_tenure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tenure in years of every employee as of the report date."""
    return wf.employee_tenure(load_staff(spark, tables_dir), AS_OF)


def headcount_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headcount, share and rank by office, org unit and department."""
    return wf.headcount_by(load_staff(spark, tables_dir))


def tenure_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean tenure per office as of the report date."""
    return wf.tenure_by(load_staff(spark, tables_dir), AS_OF)


def top_employees_by_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten staff members with the most logged hours, with names."""
    return wf.top_employees_by_hours(load_timesheets(spark, tables_dir),
                                     load_staff(spark, tables_dir))


def hours_by_work_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged hours and share per work type, ranked."""
    return wf.hours_by_work_type(load_timesheets(spark, tables_dir))


def age_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age distribution in up to ten equal integer-width bins."""
    return wf.age_histogram(load_staff(spark, tables_dir))


def workforce_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headcount, distinct offices and departments, and mean salary."""
    return wf.workforce_summary(load_staff(spark, tables_dir))


def workday_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every employee's weekdays of the grid year with the hours logged on each."""
    return wf.workday_grid(load_staff(spark, tables_dir),
                           load_timesheets(spark, tables_dir, (GRID_START, GRID_END)),
                           GRID_START, GRID_END)


def logged_time_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every employee's workdays of the grid year as runs with and without logged time."""
    return wf.logged_time_runs(load_staff(spark, tables_dir), load_timesheets(spark, tables_dir, (GRID_START, GRID_END)),
                               GRID_START, GRID_END)


def weeks_over_40_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees and weeks with more than 40 logged hours."""
    return wf.weeks_over(load_timesheets(spark, tables_dir), load_staff(spark, tables_dir))


def office_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headcount, departments, pay, tenure and logged hours of each office."""
    return wf.office_comparison(load_staff(spark, tables_dir), load_timesheets(spark, tables_dir), AS_OF)


def project_people(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Estimated people per project and span of months; the monthly sketches behind it are stored at ``target``."""
    target = target or work_path(spark, "project_people", uuid.uuid4().hex)
    entries = read_table(spark, tables_dir, "timesheets").where(F.col("work_date").between(F.lit(GRID_START), F.lit(GRID_END)))
    wf.monthly_people(entries).write.mode("overwrite").parquet(target)
    return wf.people_in_spans(spark.read.parquet(target))


def hours_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly logged hours by office, org unit, department and work type, with growth."""
    return wf.hours_trend(load_staff(spark, tables_dir), load_timesheets(spark, tables_dir))


def payroll_timesheet_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours paid and hours logged in the grid year, per employee found on either side."""
    return wf.paid_and_logged_hours(load_payroll(spark, tables_dir, [GRID_START.year]),
                                    load_timesheets(spark, tables_dir, (GRID_START, GRID_END)))


def value_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Misspelt values of staff, timesheets and payroll with the value that may repair them."""
    return propose_repairs(materialize(value_counts({
        "staff": (load_staff(spark, tables_dir), ["office", "department"]),
        "timesheets": (load_timesheets(spark, tables_dir), ["work_type"]),
        "payroll": (dedupe_records(read_payroll_records(spark, tables_dir)),
                    ["entity_function", "Blue_White_Collar", "location", "band"])}), "value-counts"))


def workforce_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panels answering every parsable request in ``report_requests``.

    Requests that do not parse are written beside the report, with their id, as
    ``rejected_requests`` in a folder of its own under the work folder.
    """
    requests, set_aside = parse_requests(read_table(spark, tables_dir, "report_requests"))
    set_aside.write.parquet(work_path(spark, "workforce_report", uuid.uuid4().hex, "rejected_requests"))
    return answer_requests(requests, load_staff(spark, tables_dir),
                           load_timesheets(spark, tables_dir), AS_OF)


def request_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests set aside because their text is not a JSON object."""
    return parse_requests(read_table(spark, tables_dir, "report_requests"))[1]


STAFF = """WITH staff_d AS (SELECT DISTINCT * FROM staff),
emp AS (
  SELECT employee_id, name, age, job_title, siglum, office,
    CASE WHEN regexp_full_match(hire_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(hire_date AS DATE) END AS hire_date,
    TRY_CAST(salary AS DECIMAL(18,2)) AS salary, department
  FROM staff_d
), ts AS (SELECT DISTINCT * FROM timesheets)
"""

STAFF_INGEST_SQL = STAFF + "SELECT * FROM emp"

EMPLOYEE_TENURE_SQL = STAFF + """
SELECT employee_id, hire_date, date_diff('day', hire_date, DATE '2025-04-30') / 365.25 AS tenure_years
FROM emp
"""

HEADCOUNT_BY_SQL = STAFF + """, long AS (
  SELECT 'office' AS dimension, office AS value FROM emp
  UNION ALL SELECT 'siglum', siglum FROM emp
  UNION ALL SELECT 'department', department FROM emp
), g AS (SELECT dimension, value, COUNT(*) AS headcount FROM long GROUP BY dimension, value)
SELECT dimension, value, headcount,
  headcount / SUM(headcount) OVER (PARTITION BY dimension) AS share,
  CAST(ROW_NUMBER() OVER (PARTITION BY dimension ORDER BY headcount DESC, value ASC NULLS LAST) AS INTEGER) AS rank
FROM g
"""

TENURE_BY_SQL = STAFF + """
SELECT office, COUNT(hire_date) AS employees,
  CASE WHEN COUNT(hire_date) > 0 THEN CAST(SUM(date_diff('day', hire_date, DATE '2025-04-30')) AS DOUBLE)
    / COUNT(hire_date) / 365.25 END AS avg_tenure_years
FROM emp GROUP BY office
"""

TOP_EMPLOYEES_BY_HOURS_SQL = STAFF + """, t AS (
  SELECT ts.employee_id, e.name, SUM(COALESCE(hours, 0)) AS total_hours
  FROM ts JOIN emp e USING (employee_id) GROUP BY ts.employee_id, e.name
), r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY total_hours DESC, employee_id) AS rank FROM t)
SELECT CAST(rank AS INTEGER) AS rank, employee_id, name, total_hours FROM r WHERE rank <= 10
"""

HOURS_BY_WORK_TYPE_SQL = STAFF + """, g AS (
  SELECT work_type, SUM(COALESCE(hours, 0)) AS hours FROM ts GROUP BY work_type
)
SELECT work_type, hours,
  CASE WHEN SUM(hours) OVER () <> 0 THEN hours / SUM(hours) OVER () ELSE 0 END AS share,
  CAST(ROW_NUMBER() OVER (ORDER BY hours DESC, work_type) AS INTEGER) AS rank
FROM g
"""

AGE_HISTOGRAM_SQL = STAFF + """, b AS (
  SELECT MIN(age) AS lo, CAST(CEIL((MAX(age) - MIN(age) + 1) / 10.0) AS INTEGER) AS w
  FROM emp WHERE age IS NOT NULL
), binned AS (
  SELECT CAST(FLOOR((age - lo) / w) AS INTEGER) AS bin, lo, w FROM emp, b WHERE age IS NOT NULL
)
SELECT bin, CAST(lo + bin * w AS INTEGER) AS lower, CAST(lo + bin * w + w - 1 AS INTEGER) AS upper,
  COUNT(*) AS employees
FROM binned GROUP BY bin, lo, w
"""

WORKFORCE_SUMMARY_SQL = STAFF + """
SELECT COUNT(*) AS headcount, COUNT(DISTINCT office) AS offices,
  COUNT(DISTINCT department) AS departments,
  CAST(SUM(salary) AS DOUBLE) / COUNT(salary) AS avg_salary
FROM emp
"""

WORKDAY_GRID_SQL = STAFF + """, days AS (
  SELECT CAST(d AS DATE) AS work_date FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)
  WHERE isodow(d) <= 5
), logged AS (
  SELECT employee_id, work_date, SUM(COALESCE(hours, 0)) AS h FROM ts GROUP BY employee_id, work_date
)
SELECT e.employee_id, d.work_date, COALESCE(l.h, 0) AS logged_hours
FROM emp e CROSS JOIN days d
LEFT JOIN logged l ON l.employee_id = e.employee_id AND l.work_date = d.work_date
"""

LOGGED_TIME_RUNS_SQL = "WITH grid AS (" + WORKDAY_GRID_SQL + """
), turns AS (
  SELECT *, logged_hours > 0 AS logged,
    (logged_hours > 0) IS DISTINCT FROM (LAG(logged_hours) OVER w > 0) AS turn
  FROM grid WINDOW w AS (PARTITION BY employee_id ORDER BY work_date)
), runs AS (SELECT *, SUM(CAST(turn AS INTEGER)) OVER (PARTITION BY employee_id ORDER BY work_date) AS run FROM turns)
SELECT employee_id, MIN(work_date) AS from_date, MAX(work_date) AS to_date, logged,
  CAST(COUNT(*) AS INTEGER) AS workdays, SUM(logged_hours) AS hours
FROM runs GROUP BY employee_id, run, logged
"""

WEEKS_OVER_40_HOURS_SQL = STAFF + """, weeks AS (
  SELECT employee_id, CAST(date_trunc('week', work_date) AS DATE) AS week_start, SUM(COALESCE(hours, 0)) AS hours
  FROM ts GROUP BY ALL HAVING SUM(COALESCE(hours, 0)) > 40
)
SELECT employee_id, week_start, hours, name, siglum, office FROM weeks JOIN emp USING (employee_id)
"""

OFFICE_COMPARISON_SQL = STAFF + """, logged AS (
  SELECT employee_id, SUM(COALESCE(hours, 0)) AS h FROM ts GROUP BY employee_id
)
SELECT office, COUNT(*) AS headcount, COUNT(DISTINCT department) AS departments,
  CAST(SUM(salary) AS DOUBLE) / COUNT(salary) AS avg_salary,
  AVG(date_diff('day', hire_date, DATE '2025-04-30')) / 365.25 AS avg_tenure_years,
  COALESCE(SUM(h), 0) AS hours, COALESCE(SUM(h), 0) / COUNT(*) AS hours_per_employee
FROM emp LEFT JOIN logged USING (employee_id) GROUP BY office
"""

HOURS_TREND_SQL = STAFF + """, placed AS (
  SELECT t.*, e.office, e.siglum, e.department FROM ts t LEFT JOIN emp e USING (employee_id)
), long AS (
  SELECT 'office' AS dimension, office AS value, * FROM placed UNION ALL SELECT 'siglum', siglum, * FROM placed
  UNION ALL SELECT 'department', department, * FROM placed UNION ALL SELECT 'work_type', work_type, * FROM placed
), sums AS (
  SELECT dimension, value, CAST(date_trunc('month', work_date) AS DATE) AS month, SUM(COALESCE(hours, 0)) AS hours,
    COUNT(DISTINCT employee_id) AS employees
  FROM long GROUP BY ALL
)
SELECT s.*, s.hours / s.employees AS hours_per_employee,
  CASE WHEN b.hours = 0 THEN CASE WHEN s.hours = 0 THEN 0 ELSE CAST('inf' AS DOUBLE) END
    ELSE (s.hours - b.hours) / b.hours * 100 END AS growth_pct
FROM sums s LEFT JOIN sums b ON b.dimension = s.dimension AND b.value IS NOT DISTINCT FROM s.value
  AND b.month = s.month - INTERVAL 1 MONTH
"""

PAYROLL_TIMESHEET_RECONCILIATION_SQL = CLEAN_PAYROLL + """, paid AS (
  SELECT employee_id, CAST(SUM(actual_hours) AS DOUBLE) AS payroll_hours FROM payroll WHERE period = 2024 GROUP BY employee_id
), logged AS (
  SELECT employee_id, SUM(COALESCE(hours, 0)) AS logged_hours FROM (SELECT DISTINCT * FROM timesheets)
  WHERE year(work_date) = 2024 GROUP BY employee_id
)
SELECT employee_id, payroll_hours, logged_hours, COALESCE(logged_hours, 0) - COALESCE(payroll_hours, 0) AS difference
FROM paid FULL JOIN logged USING (employee_id)
"""

VALUE_REPAIRS_SQL = """
WITH s AS (SELECT DISTINCT * FROM staff), t AS (SELECT DISTINCT * FROM timesheets), p AS (SELECT DISTINCT * FROM payroll_records),
long AS (
  SELECT 'office' AS dimension, office AS value FROM s UNION ALL SELECT 'department', department FROM s
  UNION ALL SELECT 'work_type', work_type FROM t UNION ALL SELECT 'entity_function', entity_function FROM p
  UNION ALL SELECT 'Blue_White_Collar', Blue_White_Collar FROM p UNION ALL SELECT 'location', location FROM p
  UNION ALL SELECT 'band', band FROM p
), counts AS (
  SELECT dimension, value, regexp_replace(lower(value), '\\s', '', 'g') AS plain, COUNT(*) AS n
  FROM long WHERE value IS NOT NULL GROUP BY ALL
), pairs AS (
  SELECT a.dimension, a.value, a.n AS value_rows, b.value AS proposed, b.n AS proposed_rows,
    CAST(levenshtein(a.plain, b.plain) AS INTEGER) AS distance
  FROM counts a JOIN counts b ON a.dimension = b.dimension AND b.n > a.n
  WHERE a.plain = b.plain OR levenshtein(a.plain, b.plain) <= 2 AND length(a.plain) >= 8 AND length(b.plain) >= 8
)
SELECT * FROM pairs
QUALIFY ROW_NUMBER() OVER (PARTITION BY dimension, value ORDER BY proposed_rows DESC, distance, proposed) = 1
"""

WORKFORCE_REPORT_SQL = STAFF + """, req AS (
  SELECT request_id,
    CASE WHEN regexp_matches(request_json, '(?s)^\\s*```[^\\n]*\\n(.*?)\\n?\\s*```\\s*$')
         THEN regexp_extract(request_json, '(?s)^\\s*```[^\\n]*\\n(.*?)\\n?\\s*```\\s*$', 1)
         ELSE request_json END AS body
  FROM report_requests
), ok AS (
  SELECT request_id, COALESCE(json_extract_string(body, '$.dashboard_type'), 'general') AS dtype,
    json_extract(body, '$.filters') AS filters
  FROM req WHERE json_valid(body) AND json_type(body::JSON) = 'OBJECT'
), f AS (
  SELECT request_id, k AS key, json_extract_string(filters, '$."' || k || '"') AS value
  FROM ok, UNNEST(CASE WHEN json_type(filters) = 'OBJECT' THEN json_keys(filters) ELSE [] END) u(k)
  WHERE k IN ('employee_id', 'name', 'age', 'job_title', 'siglum', 'office', 'hire_date',
              'salary', 'department')
), nf AS (SELECT request_id, COUNT(*) AS n FROM f GROUP BY request_id),
staff_long AS (
  SELECT employee_id, key, value FROM (
    SELECT employee_id, employee_id AS k_employee_id, name AS k_name, CAST(age AS VARCHAR) AS k_age,
      job_title AS k_job_title, siglum AS k_siglum, office AS k_office,
      CAST(hire_date AS VARCHAR) AS k_hire_date, CAST(salary AS VARCHAR) AS k_salary,
      department AS k_department FROM emp
  ) UNPIVOT (value FOR key IN (k_employee_id AS 'employee_id', k_name AS 'name', k_age AS 'age',
    k_job_title AS 'job_title', k_siglum AS 'siglum', k_office AS 'office',
    k_hire_date AS 'hire_date', k_salary AS 'salary', k_department AS 'department'))
), scope AS (
  SELECT f.request_id, s.employee_id FROM f JOIN staff_long s USING (key, value)
  GROUP BY f.request_id, s.employee_id
  HAVING COUNT(*) = (SELECT n FROM nf WHERE nf.request_id = f.request_id)
  UNION ALL
  SELECT ok.request_id, e.employee_id FROM ok, emp e
  WHERE ok.request_id NOT IN (SELECT request_id FROM nf)
), se AS (SELECT s.request_id, e.* FROM scope s JOIN emp e USING (employee_id)),
panels AS (
  SELECT request_id, 'summary' AS panel, 'headcount' AS label, CAST(COUNT(*) AS DOUBLE) AS value
    FROM se GROUP BY request_id
  UNION ALL SELECT request_id, 'summary', 'offices', COUNT(DISTINCT office) FROM se GROUP BY request_id
  UNION ALL SELECT request_id, 'summary', 'departments', COUNT(DISTINCT department) FROM se GROUP BY request_id
  UNION ALL SELECT request_id, 'summary', 'avg_salary', CAST(SUM(salary) AS DOUBLE) / COUNT(salary)
    FROM se GROUP BY request_id
  UNION ALL SELECT request_id, 'office_headcount', office, COUNT(*) FROM se GROUP BY request_id, office
  UNION ALL SELECT request_id, 'org_unit_headcount', siglum, COUNT(*) FROM se GROUP BY request_id, siglum
  UNION ALL SELECT request_id, 'department_headcount', department, COUNT(*) FROM se GROUP BY request_id, department
  UNION ALL SELECT request_id, 'office_tenure', office,
    CASE WHEN COUNT(hire_date) > 0 THEN CAST(SUM(date_diff('day', hire_date, DATE '2025-04-30')) AS DOUBLE)
      / COUNT(hire_date) / 365.25 END FROM se GROUP BY request_id, office
  UNION ALL SELECT request_id, 'age_bins', CAST(lower AS VARCHAR), COUNT(*) FROM (
    SELECT se.request_id, CAST(lo + FLOOR((age - lo) / w) * w AS INTEGER) AS lower FROM se JOIN (
      SELECT request_id, MIN(age) AS lo, CAST(CEIL((MAX(age) - MIN(age) + 1) / 10.0) AS INTEGER) AS w
      FROM se WHERE age IS NOT NULL GROUP BY request_id) b USING (request_id)
    WHERE age IS NOT NULL) GROUP BY request_id, lower
  UNION ALL SELECT request_id, 'top_hours', employee_id, total FROM (
    SELECT se.request_id, se.employee_id, SUM(COALESCE(ts.hours, 0)) AS total,
      ROW_NUMBER() OVER (PARTITION BY se.request_id ORDER BY SUM(COALESCE(ts.hours, 0)) DESC, se.employee_id) AS rn
    FROM se JOIN ts USING (employee_id) GROUP BY se.request_id, se.employee_id) WHERE rn <= 10
  UNION ALL SELECT se.request_id, 'work_type_hours', ts.work_type, SUM(COALESCE(ts.hours, 0))
    FROM se JOIN ts USING (employee_id) GROUP BY se.request_id, ts.work_type
), wanted AS (
  SELECT request_id, UNNEST(['summary'] || CASE dtype
    WHEN 'attrition' THEN ['office_headcount', 'org_unit_headcount', 'office_tenure']
    WHEN 'hours' THEN ['top_hours', 'work_type_hours']
    WHEN 'demographics' THEN ['age_bins', 'department_headcount']
    WHEN 'department' THEN ['age_bins', 'department_headcount']
    ELSE ['office_headcount'] END) AS panel
  FROM ok
)
SELECT p.request_id, p.panel, p.label, CAST(p.value AS DOUBLE) AS value
FROM panels p JOIN wanted w ON p.request_id = w.request_id AND p.panel = w.panel
"""

REQUEST_REJECTS_SQL = """
WITH req AS (
  SELECT request_id, request_json,
    CASE WHEN regexp_matches(request_json, '(?s)^\\s*```[^\\n]*\\n(.*?)\\n?\\s*```\\s*$')
         THEN regexp_extract(request_json, '(?s)^\\s*```[^\\n]*\\n(.*?)\\n?\\s*```\\s*$', 1)
         ELSE request_json END AS body
  FROM report_requests
)
SELECT request_id, request_json FROM req
WHERE NOT COALESCE(json_type(TRY_CAST(body AS JSON)) = 'OBJECT', false)
"""
