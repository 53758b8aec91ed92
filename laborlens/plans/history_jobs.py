"""Change-history jobs over the HR roster snapshots.

- ``apply_rewrite``: full history rewritten each run from the previous version
  and the new snapshot, then thinned to month-end rows and each key's latest
  rows; committed as a new version.
- ``apply_append``: only new and changed rows are appended; when the snapshot
  brings new columns, the whole snapshot is appended instead (a rebase).

Both set aside null-key and conflicting-key rows, reject a snapshot dated before
the stored history, and add nothing when a snapshot is rerun with its date.
The ``history_*`` functions of ``(spark, tables_dir)`` replay the roster
snapshots of a tables folder, in date order, from no history.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlens.operators import attrition, hierarchy
from laborlens.operators import history as h
from laborlens.sources.history_store import RunStore, VersionedStore, write_set_aside
from laborlens.sources.tables import read_snapshot, roster_tables, snapshot_date
from laborlens.sources.workspace import work_path

RUN = "run"


def _check_tracking(history: DataFrame, layout: h.Layout) -> None:
    missing = [c for c in (layout.key, layout.date, layout.note) if c not in history.columns]
    if missing:
        raise ValueError(f"stored table is not a history: lacks {', '.join(missing)}")


def _stored_history(stored: DataFrame | None, as_of: date, layout: h.Layout
                    ) -> DataFrame | None:
    """The stored history to build on, or None for a first run (nothing stored,
    or an empty table). One aggregate answers both emptiness and whether the
    snapshot is older than the history, which is rejected."""
    if stored is None:
        return None
    _check_tracking(stored, layout)
    newest = stored.agg(F.max(layout.date)).first()[0]
    if newest is None:
        return None
    if as_of < newest:
        raise ValueError(f"snapshot dated {as_of} is older than the history ({newest})")
    return stored


def rewrite_history(previous: DataFrame, snapshot: DataFrame, as_of: date,
                    layout: h.Layout = h.DEFAULT) -> DataFrame:
    """Previous rows plus schema-carry, new-key and changed rows, without exact
    repeats, in canonical column order."""
    types = h.column_types(previous, snapshot)
    data = sorted(c for c in types if c not in layout.tracking())
    cols = h.history_columns(data, layout)
    latest = h.latest_rows(previous, layout)
    parts = [previous]
    added = h.added_columns(snapshot, previous, layout)
    if added:
        parts.append(h.history_schema_carry(latest, added, as_of, types, layout))
    parts.append(h.classify_against(snapshot, latest, as_of, layout))
    merged = parts[0].transform(lambda d: h.align(d, cols, types))
    for p in parts[1:]:
        merged = merged.unionByName(h.align(p, cols, types))
    # One shuffle by key serves the exact-repeat removal here and the per-key
    # retention window after it.
    return merged.repartition(F.col(f"`{layout.key}`")).dropDuplicates()


def apply_rewrite(spark: SparkSession, snapshot: DataFrame, store_path: str, as_of: date,
                  layout: h.Layout = h.DEFAULT) -> int:
    """One run of the rewrite job; returns the committed version number."""
    good, set_aside = h.prepare_snapshot(snapshot, layout)
    store = VersionedStore(spark, store_path)
    previous = _stored_history(store.read(check_empty=False), as_of, layout)
    if previous is None:
        history = h.history_init(good, as_of, layout)
    else:
        history = rewrite_history(previous, good, as_of, layout)
    history = h.history_retain(history, per_key=True, layout=layout)
    write_set_aside(set_aside, store_path, f"rewrite_{as_of.isoformat()}")
    return store.commit(history)


def append_delta(previous: DataFrame, snapshot: DataFrame, as_of: date,
                 layout: h.Layout = h.DEFAULT) -> DataFrame:
    """Rows the append job adds, in the stored column order (new columns last)."""
    stored = previous.drop(RUN)
    added = h.added_columns(snapshot, stored, layout)
    if added:
        delta = h.history_schema_rebase(snapshot, added, as_of, layout)
    else:
        latest = h.latest_rows(previous, layout, newest_first=[F.desc(RUN)]).drop(RUN)
        delta = h.classify_against(snapshot, latest, as_of, layout)
    types = h.column_types(stored, delta)
    order = [*stored.columns, *[c for c in delta.columns if c not in stored.columns]]
    return h.align(delta.dropDuplicates(), order, types)


def apply_append(spark: SparkSession, snapshot: DataFrame, store_path: str, as_of: date,
                 layout: h.Layout = h.DEFAULT) -> int | None:
    """One run of the append job; returns the stored run number, or None when
    there was nothing to append."""
    good, set_aside = h.prepare_snapshot(snapshot, layout)
    store = RunStore(spark, store_path)
    previous = _stored_history(store.read(check_empty=False), as_of, layout)
    if previous is None:
        delta = h.history_init(good, as_of, layout).dropDuplicates()
    else:
        delta = append_delta(previous, good, as_of, layout)
    write_set_aside(set_aside, store_path, f"append_{as_of.isoformat()}")
    return store.append(delta)


def read_appended_history(spark: SparkSession, store_path: str) -> DataFrame | None:
    """The appended history without its run column (None when nothing is stored)."""
    df = RunStore(spark, store_path).read()
    return None if df is None else df.drop(RUN)


def canonical(history: DataFrame, layout: h.Layout = h.DEFAULT) -> DataFrame:
    """Key, sorted data columns, date, note."""
    return history.select(*[F.col(f"`{c}`") for c in
                            h.history_columns(h.data_columns(history, layout), layout)])


def _snapshots(spark: SparkSession, tables_dir: str) -> list[tuple[DataFrame, date]]:
    return [(read_snapshot(spark, tables_dir, t), snapshot_date(t))
            for t in roster_tables(spark, tables_dir)]


def history_rewrite_job(spark: SparkSession, tables_dir: str, store_path: str | None = None
                        ) -> DataFrame:
    """Replay the roster snapshots through the rewrite job; the final history."""
    store_path = store_path or work_path(spark, "history_rewrite", uuid.uuid4().hex)
    for snap, as_of in _snapshots(spark, tables_dir):
        apply_rewrite(spark, snap, store_path, as_of)
    return canonical(VersionedStore(spark, store_path).read())


def history_append_job(spark: SparkSession, tables_dir: str, store_path: str | None = None
                       ) -> DataFrame:
    """Replay the roster snapshots through the append job; the stored history."""
    store_path = store_path or work_path(spark, "history_append", uuid.uuid4().hex)
    for snap, as_of in _snapshots(spark, tables_dir):
        apply_append(spark, snap, store_path, as_of)
    return canonical(read_appended_history(spark, store_path))


def apply_waiting(spark: SparkSession, tables_dir: str, store_path: str, through: date | None = None,
                  layout: h.Layout = h.DEFAULT) -> None:
    """Append every snapshot of a folder that is newer than the stored history, oldest
    first, each whole; with ``through``, only those up to that date."""
    stored = RunStore(spark, store_path).read()
    newest = None if stored is None else stored.agg(F.max(layout.date)).first()[0]
    for snap, as_of in _snapshots(spark, tables_dir):
        if (newest is None or as_of > newest) and (through is None or as_of <= through):
            apply_append(spark, snap, store_path, as_of, layout)


def history_catch_up(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Bring the stored history up to date with the snapshots waiting in a folder.

    Each is one run of the append job. With nothing waiting the history stays as it is.
    """
    store_path = store_path or work_path(spark, "history_append", uuid.uuid4().hex)
    apply_waiting(spark, tables_dir, store_path)
    return canonical(read_appended_history(spark, store_path))


def history_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The appended roster history with each row's period of validity; leavers' rows end when they left."""
    return h.history_versions(history_append_job(spark, tables_dir), _snapshots(spark, tables_dir))


def _stand_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return h.stamp_snapshots(_snapshots(spark, tables_dir))


def history_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee's row in the latest snapshot that lists them."""
    return h.history_latest(_stand_in(spark, tables_dir))


def history_retain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stamped snapshots thinned to month-end rows and the newest date's rows."""
    return h.history_retain(_stand_in(spark, tables_dir))


def history_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New and changed employees of each snapshot against the one before it."""
    snaps = _snapshots(spark, tables_dir)
    out = None
    for (earlier, _), (later, as_of) in zip(snaps, snaps[1:]):
        prev, _ = h.prepare_snapshot(earlier)
        cur, _ = h.prepare_snapshot(later)
        rows = h.classify_against(cur, prev, as_of).select(h.KEY, h.DATE, h.NOTE)
        out = rows if out is None else out.unionByName(rows)
    return out


_ROSTER_DATA = ["Cost_Center", "Department", "Employment_Type", "Full_Name", "Grade", "Job_Title",
                "Manager_ID", "Office", "Remote_Eligible", "Salary", "Site", "Weekly_Hours"]

# Reference SQL (DuckDB dialect) for the stand-in history reports: the three roster
# snapshots stamped with their dates and united by column name.
STAMPED_SNAPSHOTS = """WITH stamped AS (
  SELECT * FROM (
    SELECT DATE '2025-01-31' AS Effective_Date, * FROM roster_2025_01_31
    UNION ALL BY NAME SELECT DATE '2025-02-14' AS Effective_Date, * FROM roster_2025_02_14
    UNION ALL BY NAME SELECT DATE '2025-03-31' AS Effective_Date, * FROM roster_2025_03_31)
)
"""

_STAMPED_COLUMNS = "Employee_ID, Effective_Date, " + ", ".join(_ROSTER_DATA)

HISTORY_LATEST_SQL = STAMPED_SNAPSHOTS + """, d AS (
  SELECT DISTINCT """ + _STAMPED_COLUMNS + """ FROM stamped WHERE Employee_ID IS NOT NULL
), m AS (
  SELECT *, MAX(Effective_Date) OVER (PARTITION BY Employee_ID) AS mx FROM d
), at_max AS (
  SELECT *, COUNT(*) OVER (PARTITION BY Employee_ID) AS n FROM m WHERE Effective_Date = mx
)
SELECT """ + _STAMPED_COLUMNS + """ FROM at_max WHERE n = 1
"""

HISTORY_RETAIN_SQL = STAMPED_SNAPSHOTS + """
SELECT DISTINCT """ + _STAMPED_COLUMNS + """ FROM stamped
WHERE Effective_Date = last_day(Effective_Date)
   OR Effective_Date = (SELECT MAX(Effective_Date) FROM stamped)
"""


def _prepared(table: str, columns: list[str]) -> str:
    cols = ", ".join(columns)
    return f"""(SELECT {cols} FROM (
    SELECT *, COUNT(*) OVER (PARTITION BY Employee_ID) AS n
    FROM (SELECT DISTINCT {cols} FROM {table} WHERE Employee_ID IS NOT NULL)) WHERE n = 1)"""


def _pair_changes(earlier: str, later: str, as_of: str, data: list[str],
                  earlier_cols: list[str], later_cols: list[str]) -> str:
    def side(alias: str, have: list[str], c: str) -> str:
        return f"{alias}.{c}" if c in have else "NULL"
    note = " || ".join(
        f"CASE WHEN {side('o', earlier_cols, c)} IS DISTINCT FROM {side('n', later_cols, c)}"
        f" THEN ', Changed {c}' ELSE '' END" for c in sorted(data)
    )
    return f"""SELECT n.Employee_ID, DATE '{as_of}' AS Effective_Date,
    CASE WHEN o.Employee_ID IS NULL THEN 'New Employee' ELSE substr({note}, 3) END AS Note
  FROM {_prepared(later, ['Employee_ID', *later_cols])} n
  LEFT JOIN {_prepared(earlier, ['Employee_ID', *earlier_cols])} o USING (Employee_ID)"""


_JAN = ["Full_Name", "Department", "Job_Title", "Manager_ID", "Office", "Salary",
        "Employment_Type", "Cost_Center", "Weekly_Hours", "Site"]
_MAR = ["Full_Name", "Department", "Job_Title", "Manager_ID", "Office", "Salary",
        "Employment_Type", "Cost_Center", "Weekly_Hours", "Grade", "Remote_Eligible"]

HISTORY_CHANGES_SQL = "SELECT * FROM (\n" + _pair_changes(
    "roster_2025_01_31", "roster_2025_02_14", "2025-02-14", _JAN, _JAN, _JAN
) + "\nUNION ALL\n" + _pair_changes(
    "roster_2025_02_14", "roster_2025_03_31", "2025-03-31", sorted(set(_JAN) | set(_MAR)), _JAN, _MAR
) + "\n) WHERE Note <> ''\n"


_ALL = sorted(set(_JAN) | set(_MAR))
_ADDED_IN_MARCH = "Original/2 - Added columns: Grade, Remote_Eligible"


_SQL_TYPES = {"Grade": "INTEGER", "Remote_Eligible": "BOOLEAN", "Salary": "BIGINT",
              "Weekly_Hours": "DOUBLE"}


def _select_all(alias: str, have: list[str]) -> str:
    return ", ".join(f"{alias}.{c}" if c in have
                     else f"CAST(NULL AS {_SQL_TYPES.get(c, 'VARCHAR')}) AS {c}" for c in _ALL)


def _changed_note(new: str, old: str, new_cols: list[str], old_cols: list[str]) -> str:
    def side(alias: str, have: list[str], c: str) -> str:
        return f"{alias}.{c}" if c in have else "NULL"
    parts = " || ".join(
        f"CASE WHEN {side(old, old_cols, c)} IS DISTINCT FROM {side(new, new_cols, c)}"
        f" THEN ', Changed {c}' ELSE '' END" for c in _ALL)
    return f"substr({parts}, 3)"


_HISTORY_COLUMNS = "Employee_ID, " + ", ".join(_ALL) + ", Effective_Date, Note"

_RUNS_1_2 = (
    "WITH jan AS " + _prepared("roster_2025_01_31", ["Employee_ID", *_JAN]) + ",\n"
    "feb AS " + _prepared("roster_2025_02_14", ["Employee_ID", *_JAN]) + ",\n"
    "mar AS " + _prepared("roster_2025_03_31", ["Employee_ID", *_MAR]) + ",\n"
    "run1 AS (SELECT j.Employee_ID, " + _select_all("j", _JAN)
    + ", DATE '2025-01-31' AS Effective_Date, 'Original/1' AS Note FROM jan j),\n"
    "run2 AS (SELECT f.Employee_ID, " + _select_all("f", _JAN)
    + ", DATE '2025-02-14' AS Effective_Date,\n"
    "  CASE WHEN o.Employee_ID IS NULL THEN 'New Employee' ELSE "
    + _changed_note("f", "o", _JAN, _ALL) + " END AS Note\n"
    "  FROM feb f LEFT JOIN run1 o USING (Employee_ID)),\n"
    "h2 AS (SELECT * FROM run1 UNION ALL SELECT * FROM run2 WHERE Note <> '')\n"
)

# Reference SQL (DuckDB dialect) for the two jobs over the three roster snapshots.
HISTORY_APPEND_JOB_SQL = _RUNS_1_2 + """
SELECT DISTINCT """ + _HISTORY_COLUMNS + """ FROM (
  SELECT * FROM h2
  UNION ALL
  SELECT m.Employee_ID, """ + _select_all("m", _MAR) + """, DATE '2025-03-31',
    '""" + _ADDED_IN_MARCH + """' FROM mar m
)
"""

HISTORY_VERSIONS_SQL = """
WITH history AS (""" + HISTORY_APPEND_JOB_SQL + """
), listed AS (
  SELECT DISTINCT Employee_ID, DATE '2025-01-31' AS listed_on FROM roster_2025_01_31
  UNION SELECT Employee_ID, DATE '2025-02-14' FROM roster_2025_02_14
  UNION SELECT Employee_ID, DATE '2025-03-31' FROM roster_2025_03_31
), ends AS (
  SELECT Employee_ID, Effective_Date AS listed_on FROM history
  UNION
  SELECT k.Employee_ID, d.listed_on FROM (SELECT DISTINCT Employee_ID FROM history) k
  CROSS JOIN (SELECT DISTINCT listed_on FROM listed) d
  ANTI JOIN listed l ON l.Employee_ID = k.Employee_ID AND l.listed_on = d.listed_on
), periods AS (
  SELECT h.*, (SELECT MIN(listed_on) FROM ends e WHERE e.Employee_ID = h.Employee_ID AND e.listed_on > h.Effective_Date) AS valid_to
  FROM history h
)
SELECT Employee_ID, Effective_Date AS valid_from, valid_to, valid_to IS NULL AS is_current,
  """ + ", ".join(_ROSTER_DATA) + """, Note FROM periods
"""

HISTORY_REWRITE_JOB_SQL = _RUNS_1_2 + """, latest AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY Employee_ID ORDER BY Effective_Date DESC,
      CASE WHEN Note LIKE 'Original/2 - Added columns: %' THEN 1
           WHEN Note = 'Original/1' THEN 2 ELSE 0 END) AS rn
    FROM h2) WHERE rn = 1
), run3 AS (
  SELECT l.Employee_ID, """ + ", ".join(
    f"CAST(NULL AS {t}) AS {c}" if c in ("Grade", "Remote_Eligible") else f"l.{c}"
    for c, t in [(c, "INTEGER" if c == "Grade" else "BOOLEAN") for c in _ALL]
) + """, DATE '2025-03-31' AS Effective_Date, '""" + _ADDED_IN_MARCH + """' AS Note
  FROM latest l
  UNION ALL
  SELECT m.Employee_ID, """ + _select_all("m", _MAR) + """, DATE '2025-03-31',
    CASE WHEN o.Employee_ID IS NULL THEN 'New Employee' ELSE """ + _changed_note(
    "m", "o", _MAR, _ALL) + """ END
  FROM mar m LEFT JOIN latest o USING (Employee_ID)
), h3 AS (
  SELECT DISTINCT * FROM (SELECT * FROM h2 UNION ALL SELECT * FROM run3 WHERE Note <> '')
)
SELECT """ + _HISTORY_COLUMNS + """ FROM (
  SELECT *, MAX(Effective_Date) OVER (PARTITION BY Employee_ID) AS key_latest FROM h3)
WHERE Effective_Date = last_day(Effective_Date) OR Effective_Date = key_latest
"""


def roster_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per later snapshot and department: start and end headcount, joiners,
    leavers, internal moves and leaver rate against the snapshot before it."""
    snaps = _snapshots(spark, tables_dir)
    out = None
    for (earlier, _), (later, as_of) in zip(snaps, snaps[1:]):
        prev, _ = h.prepare_snapshot(earlier)
        cur, _ = h.prepare_snapshot(later)
        rows = h.roster_turnover(prev, cur, as_of, "Department")
        out = rows if out is None else out.unionByName(rows)
    return out


def _turnover_pair(earlier: str, later: str, as_of: str) -> str:
    cols = {"roster_2025_01_31": _JAN, "roster_2025_02_14": _JAN, "roster_2025_03_31": _MAR}
    old = _prepared(earlier, ["Employee_ID", *cols[earlier]])
    new = _prepared(later, ["Employee_ID", *cols[later]])
    return f"""SELECT DATE '{as_of}' AS Effective_Date, value AS Department,
    CAST(SUM(s) AS BIGINT) AS headcount_start, CAST(SUM(e) AS BIGINT) AS headcount_end,
    CAST(SUM(j) AS BIGINT) AS joiners, CAST(SUM(l) AS BIGINT) AS leavers,
    CAST(SUM(mi) AS BIGINT) AS moved_in, CAST(SUM(mo) AS BIGINT) AS moved_out,
    CASE WHEN SUM(s) > 0 THEN 100.0 * SUM(l) / SUM(s) END AS leaver_rate_pct
  FROM (
    SELECT o.Department AS value, 1 AS s, 0 AS e, 0 AS j,
      CASE WHEN n.Employee_ID IS NULL THEN 1 ELSE 0 END AS l, 0 AS mi,
      CASE WHEN n.Employee_ID IS NOT NULL AND o.Department IS DISTINCT FROM n.Department
           THEN 1 ELSE 0 END AS mo
    FROM {old} o LEFT JOIN {new} n USING (Employee_ID)
    UNION ALL
    SELECT n.Department, 0, 1, CASE WHEN o.Employee_ID IS NULL THEN 1 ELSE 0 END, 0,
      CASE WHEN o.Employee_ID IS NOT NULL AND o.Department IS DISTINCT FROM n.Department
           THEN 1 ELSE 0 END, 0
    FROM {new} n LEFT JOIN {old} o USING (Employee_ID)
  ) GROUP BY value"""


ROSTER_TURNOVER_SQL = (
    _turnover_pair("roster_2025_01_31", "roster_2025_02_14", "2025-02-14")
    + "\nUNION ALL\n"
    + _turnover_pair("roster_2025_02_14", "roster_2025_03_31", "2025-03-31") + "\n"
)


def attrition_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current employee's risk of leaving, learned from who left between the earlier snapshots."""
    return attrition.attrition_risk([snapshot for snapshot, _ in _snapshots(spark, tables_dir)])


def org_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headcount and pay of everyone under each manager, at any depth, in the newest roster."""
    newest = roster_tables(spark, tables_dir)[-1]
    employees, _ = h.prepare_snapshot(read_snapshot(spark, tables_dir, newest))
    return hierarchy.org_rollup(employees)


ORG_ROLLUP_SQL = """
WITH RECURSIVE employees AS (
  SELECT Employee_ID, Full_Name, Salary, CASE WHEN Manager_ID <> Employee_ID THEN Manager_ID END AS boss
  FROM """ + _prepared("roster_2025_03_31", ["Employee_ID", *_MAR]) + """
), under(boss, Employee_ID) AS (
  SELECT boss, Employee_ID FROM employees WHERE boss IS NOT NULL
  UNION
  SELECT e.boss, u.Employee_ID FROM under u JOIN employees e ON e.Employee_ID = u.boss WHERE e.boss IS NOT NULL
)
SELECT u.boss AS manager_id, ANY_VALUE(m.Full_Name) AS name,
  COUNT(*) FILTER (e.boss = u.boss) AS direct_reports, COUNT(*) AS headcount,
  CAST(SUM(COALESCE(e.Salary, 0)) AS BIGINT) AS salary
FROM under u JOIN employees e USING (Employee_ID) LEFT JOIN employees m ON m.Employee_ID = u.boss
WHERE u.boss <> u.Employee_ID GROUP BY u.boss
"""
