"""Hiring projections against their reference SQL."""

import os

import pytest

from laborlens.plans import projections as pj
from tests.oracle import assert_matches, duckdb_connection

CASES = [
    (pj.rate_card, pj.BUILD_RATE_CARD_SQL),
    (pj.hireable_bands, pj.HIREABLE_BANDS_SQL),
    (pj.projected_hires, pj.PROJECT_HIRES_SQL),
    (pj.hire_cost_breakdown, pj.HIRE_COST_BREAKDOWN_SQL),
    (pj.projected_growth, pj.PROJECTED_GROWTH_SQL),
    (pj.hiring_sweep, pj.HIRING_SWEEP_SQL),
    (pj.monthly_projection, pj.MONTHLY_PROJECTION_SQL),
    (pj.monthly_scenario_series, pj.MONTHLY_SCENARIO_SERIES_SQL),
    (pj.projection_reconciliation, pj.PROJECTION_RECONCILIATION_SQL),
    (pj.scoped_projection, pj.SCOPED_PROJECTION_SQL),
    (pj.hiring_cost_summary, pj.HIRING_COST_SUMMARY_SQL),
    (pj.rate_card_projection, pj.RATE_CARD_PROJECTION_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, query, sql, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches(query(spark, tables), duckdb_connection(tables), sql)
