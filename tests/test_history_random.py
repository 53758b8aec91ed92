"""Randomized snapshot sequences: both history jobs equal the brute-force model.

Snapshots are generated (made up for the test) with null keys, repeated rows,
conflicting rows for a key, null values, and a column that appears or
disappears between snapshots.
"""

import uuid
from datetime import date

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from laborlens.plans import history_jobs as hj
from laborlens.sources.workspace import work_path
from tests import history_model as model

DATES = [date(2024, 1, 31), date(2024, 2, 15), date(2024, 3, 31)]
value = st.one_of(st.none(), st.sampled_from(["a", "b"]))
row = st.tuples(st.one_of(st.none(), st.sampled_from(["1", "2", "3", "4"])), value, value)
snapshot = st.tuples(st.lists(row, max_size=8), st.booleans())


def _frame(spark, rows, with_extra):
    if with_extra:
        return spark.createDataFrame(rows, "Employee_ID string, dept string, extra string")
    return spark.createDataFrame([r[:2] for r in rows], "Employee_ID string, dept string")


def _key(t):
    return tuple((v is None, str(v)) for v in t)


@settings(max_examples=12, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(snapshot, min_size=1, max_size=3))
def test_jobs_equal_model(spark, snaps):
    root = work_path(spark, "random_history", uuid.uuid4().hex)
    model_input = []
    for (rows, with_extra), as_of in zip(snaps, DATES):
        df = _frame(spark, rows, with_extra)
        hj.apply_rewrite(spark, df, f"{root}/rewrite", as_of)
        hj.apply_append(spark, df, f"{root}/append", as_of)
        model_input.append(([r.asDict() for r in df.collect()], df.columns, as_of))
    for store, run_model, read in [
        ("rewrite", model.rewrite_job,
         lambda p: hj.VersionedStore(spark, p).read()),
        ("append", model.append_job, lambda p: hj.read_appended_history(spark, p)),
    ]:
        expected, cols = run_model(model_input)
        got = read(f"{root}/{store}")
        if got is None:
            assert expected == []
            continue
        got = hj.canonical(got)
        assert got.columns == cols
        got_rows = sorted((tuple(r[c] for c in cols) for r in got.collect()), key=_key)
        want = sorted((tuple(r.get(c) for c in cols) for r in expected), key=_key)
        assert got_rows == want, store
