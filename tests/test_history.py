"""Change history: golden cases, reference SQL, a brute-force job model, reruns,
and commit safety."""

import os
import uuid
from datetime import date

import pytest
from pyspark.sql import functions as F

from laborlens.operators import history as h
from laborlens.plans import history_jobs as hj
from laborlens.sources.history_store import RunStore, VersionedStore
from laborlens.sources.tables import read_snapshot, roster_tables, snapshot_date
from tests import history_model as model
from tests.oracle import assert_matches, duckdb_connection

JAN, FEB, MAR = date(2024, 1, 31), date(2024, 2, 15), date(2024, 3, 10)


def _snap(spark, rows, schema="Employee_ID string, dept string, pay int"):
    return spark.createDataFrame(rows, schema)


def _key(t):
    return tuple((v is None, str(v)) for v in t)


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_key)


@pytest.fixture()
def store(spark):
    from laborlens.sources.workspace import work_path
    return work_path(spark, "test", uuid.uuid4().hex)


def test_golden_first_and_second_snapshot(spark, store):
    # Small made-up roster: (id, dept, pay).
    first = _snap(spark, [("1", "A", 10), ("2", "B", 20), ("3", None, 30), ("4", "C", 40)])
    second = _snap(spark, [("1", "A", 10), ("2", "X", 25), ("3", "D", 30), ("5", "E", 50)])
    hj.apply_append(spark, first, store, JAN)
    hj.apply_append(spark, second, store, FEB)
    out = hj.read_appended_history(spark, store)
    notes = {(r["Employee_ID"], r["Effective_Date"]): r["Note"] for r in out.collect()}
    assert sum(1 for (_, d) in notes if d == JAN) == 4
    assert notes[("2", FEB)] == "Changed dept, Changed pay"
    assert notes[("3", FEB)] == "Changed dept"
    assert notes[("5", FEB)] == "New Employee"
    assert ("1", FEB) not in notes and ("4", FEB) not in notes
    # rerunning the same snapshot with its date appends nothing
    assert hj.apply_append(spark, second, store, FEB) is None
    assert hj.read_appended_history(spark, store).count() == 7


def test_golden_added_column_carry_and_rebase(spark, store):
    first = _snap(spark, [("1", "A", 10), ("2", "B", 20), ("3", None, 30), ("4", "C", 40)])
    second = _snap(spark, [("1", "A", 10), ("2", "X", 25), ("3", "D", 30), ("5", "E", 50)])
    third = spark.createDataFrame(
        [("1", "A", 10, 1), ("2", "X", 25, 2), ("3", "D", 30, None), ("5", "E", 50, 3)],
        "Employee_ID string, dept string, pay int, grade int")
    rewrite_store = store + "_rw"
    for snap, d in [(first, JAN), (second, FEB), (third, MAR)]:
        hj.apply_rewrite(spark, snap, rewrite_store, d)
        hj.apply_append(spark, snap, store, d)
    rewritten = VersionedStore(spark, rewrite_store).read()
    carried = rewritten.where(F.col("Note") == "Original/2 - Added columns: grade")
    assert sorted(r["Employee_ID"] for r in carried.collect()) == ["1", "2", "3", "4", "5"]
    assert carried.where(F.col("grade").isNotNull()).count() == 0
    appended = hj.read_appended_history(spark, store)
    rebased = appended.where(F.col("Note") == "Original/2 - Added columns: grade")
    assert {r["Employee_ID"]: r["grade"] for r in rebased.collect()} == {
        "1": 1, "2": 2, "3": None, "5": 3}
    assert appended.where(F.col("Effective_Date") == MAR).count() == 4


def test_retain_table_and_per_key_latest(spark):
    hist = spark.createDataFrame(
        [("1", JAN, "Original/1"), ("2", JAN, "Original/1"), ("2", FEB, "Changed dept"),
         ("5", FEB, "New Employee"), ("1", MAR, "Changed dept")],
        "Employee_ID string, Effective_Date date, Note string")
    table_wide = h.history_retain(hist)
    assert sorted((r[0], r[1]) for r in table_wide.collect()) == [
        ("1", JAN), ("1", MAR), ("2", JAN)]
    assert h.history_retain(hist, per_key=True).count() == 5


def test_null_and_conflicting_keys_are_set_aside(spark):
    snap = _snap(spark, [("1", "A", 10), ("1", "A", 10), ("2", "B", 20), ("2", "B", 21),
                         (None, "C", 30), ("3", "D", 40)])
    good, aside = h.prepare_snapshot(snap)
    assert sorted(r["Employee_ID"] for r in good.collect()) == ["1", "3"]
    assert sorted(r["reason"] for r in aside.collect()) == [
        "conflicting rows for key", "conflicting rows for key", "null key"]


def test_older_snapshot_is_rejected(spark, store):
    hj.apply_append(spark, _snap(spark, [("1", "A", 10)]), store, FEB)
    with pytest.raises(ValueError):
        hj.apply_append(spark, _snap(spark, [("1", "A", 10)]), store, JAN)


def test_partial_write_is_invisible(spark, store):
    hj.apply_append(spark, _snap(spark, [("1", "A", 10)]), store, JAN)
    # a run stopped before its commit leaves only a staging folder
    _snap(spark, [("9", "Z", 1)]).write.parquet(f"{store}/_staging/{uuid.uuid4().hex}")
    assert [r["Employee_ID"] for r in hj.read_appended_history(spark, store).collect()] == ["1"]
    assert len(RunStore(spark, store).runs()) == 1


HISTORY_SQL = [
    (hj.history_latest, hj.HISTORY_LATEST_SQL),
    (hj.history_retain, hj.HISTORY_RETAIN_SQL),
    (hj.history_changes, hj.HISTORY_CHANGES_SQL),
]


@pytest.mark.parametrize("query,sql", HISTORY_SQL, ids=[q.__name__ for q, _ in HISTORY_SQL])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, query, sql, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches(query(spark, tables), duckdb_connection(tables), sql)


def _model_input(spark, tables):
    out = []
    for t in roster_tables(spark, tables):
        df = read_snapshot(spark, tables, t)
        out.append(([r.asDict() for r in df.collect()], df.columns, snapshot_date(t)))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,reference", [(hj.history_rewrite_job, model.rewrite_job),
                                           (hj.history_append_job, model.append_job)],
                         ids=["rewrite", "append"])
def test_jobs_match_brute_force_model(spark, folder, job, reference):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    expected_rows, cols = reference(_model_input(spark, tables))
    got = job(spark, tables)
    assert got.columns == cols
    expected = sorted((tuple(r.get(c) for c in cols) for r in expected_rows), key=_key)
    assert _rows(got, cols) == expected


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_rerun_of_last_snapshot_adds_nothing(spark, folder, store):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    hj.history_append_job(spark, tables, store)
    hj.history_rewrite_job(spark, tables, store + "_rw")
    before_a = hj.read_appended_history(spark, store).count()
    before_r = VersionedStore(spark, store + "_rw").read().count()
    last = roster_tables(spark, tables)[-1]
    snap = read_snapshot(spark, tables, last)
    assert hj.apply_append(spark, snap, store, snapshot_date(last)) is None
    assert hj.read_appended_history(spark, store).count() == before_a
    hj.apply_rewrite(spark, snap, store + "_rw", snapshot_date(last))
    assert VersionedStore(spark, store + "_rw").read().count() == before_r


JOB_SQL = [
    (hj.history_append_job, hj.HISTORY_APPEND_JOB_SQL),
    (hj.history_rewrite_job, hj.HISTORY_REWRITE_JOB_SQL),
]


@pytest.mark.parametrize("query,sql", JOB_SQL, ids=["append", "rewrite"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_reference_sql(spark, query, sql, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches(query(spark, tables), duckdb_connection(tables), sql)


def test_new_keys_and_changed_rows_separately(spark):
    first = _snap(spark, [("1", "A", 10), ("2", "B", 20), ("4", "C", 40)])
    hist = h.history_init(first, JAN)
    second = _snap(spark, [("1", "A", 10), ("2", "X", 20), ("5", "E", 50)])
    new = h.history_new_keys(second, hist, FEB)
    assert [(r["Employee_ID"], r["Note"]) for r in new.collect()] == [("5", "New Employee")]
    changed = h.history_changed_rows(second, hist, FEB)
    assert [(r["Employee_ID"], r["Note"]) for r in changed.collect()] == [("2", "Changed dept")]
    key_only = spark.createDataFrame([("1",), ("9",)], "Employee_ID string")
    assert h.history_changed_rows(key_only, h.history_init(key_only, JAN), FEB).count() == 0


def test_retain_flags(spark):
    hist = spark.createDataFrame(
        [("1", JAN, "Original/1"), ("1", FEB, "Changed dept"), ("1", FEB, "Changed dept"),
         ("2", MAR, "New Employee")],
        "Employee_ID string, Effective_Date date, Note string")
    assert h.history_retain(hist, keep_month_end=False, keep_latest=False).count() == 4
    assert [r[1] for r in h.history_retain(hist, keep_latest=False).collect()] == [JAN]
    assert sorted(r[1] for r in h.history_retain(hist, keep_month_end=False).collect()) == [MAR]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_roster_turnover_matches_reference_sql(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = hj.roster_turnover(spark, tables)
    assert_matches(got, duckdb_connection(tables), hj.ROSTER_TURNOVER_SQL)
    # headcounts balance: start + joiners + moved in = end + leavers + moved out
    for r in got.collect():
        assert (r["headcount_start"] + r["joiners"] + r["moved_in"]
                == r["headcount_end"] + r["leavers"] + r["moved_out"])


def test_roster_turnover_small_case(spark):
    # Made-up roster: 1 stays in A, 2 moves A->B, 3 leaves B, 4 joins B.
    before = spark.createDataFrame([("1", "A"), ("2", "A"), ("3", "B")], "Employee_ID string, dept string")
    after = spark.createDataFrame([("1", "A"), ("2", "B"), ("4", "B")], "Employee_ID string, dept string")
    rows = {r["dept"]: r for r in h.roster_turnover(before, after, FEB, "dept").collect()}
    assert (rows["A"]["headcount_start"], rows["A"]["headcount_end"], rows["A"]["moved_out"]) == (2, 1, 1)
    assert (rows["B"]["joiners"], rows["B"]["leavers"], rows["B"]["moved_in"]) == (1, 1, 1)
    assert rows["B"]["leaver_rate_pct"] == 100.0


def test_catch_up_applies_waiting_snapshots_once_in_date_order(spark, store):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    folder = f"{store}_waiting"
    names = roster_tables(spark, tables)
    # January's and February's rows come back under later dates, as several files.
    again = {"roster_2025_04_30": names[0], "roster_2025_05_31": names[1]}
    for name, source in ({n: n for n in names} | again).items():
        read_snapshot(spark, tables, source).repartition(3).write.parquet(f"{folder}/{name}.parquet")
        if name == names[0]:
            assert hj.history_catch_up(spark, folder, store).count() > 0
    got = hj.history_catch_up(spark, folder, store)
    expected, cols = model.append_job(_model_input(spark, folder))
    assert got.columns == cols
    assert _rows(got, cols) == sorted((tuple(r.get(c) for c in cols) for r in expected), key=_key)
    assert hj.history_catch_up(spark, folder, store).count() == len(expected)
