"""Exact and approximate group medians against Python's statistics.median."""

import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from laborlens.operators.quantiles import approx_median, exact_median

groups = st.dictionaries(
    st.sampled_from(["a", "b", "c", None]),
    st.lists(st.integers(min_value=-1000, max_value=1000), min_size=1, max_size=60),
    min_size=1, max_size=4,
)


def _frame(spark, data):
    rows = [(k, float(v)) for k, vs in data.items() for v in vs]
    return spark.createDataFrame(rows, "g string, x double")


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=groups)
def test_exact_median_matches_python(spark, data):
    got = {r["g"]: r["m"] for r in exact_median(_frame(spark, data), ["g"], "x", "m").collect()}
    assert got == {k: statistics.median(float(v) for v in vs) for k, vs in data.items()}


def test_exact_median_hot_group_and_ties(spark):
    # One group holds most rows, with many repeated values.
    hot = [i % 7 for i in range(20001)]
    data = {"hot": hot, "small": [5, 1, 3, 2], "single": [42]}
    got = {r["g"]: r["m"] for r in exact_median(_frame(spark, data), ["g"], "x", "m",
                                                accuracy=100).collect()}
    assert got == {k: statistics.median(float(v) for v in vs) for k, vs in data.items()}


def test_approx_median_rank_is_near_the_middle(spark):
    values = list(range(10000))
    df = _frame(spark, {"g": values})
    m = approx_median(df, ["g"], "x", "m").collect()[0]["m"]
    assert abs(m - 5000) <= 100
