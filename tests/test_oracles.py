"""Each job against its DuckDB statement, on the small and the odd tables."""

from __future__ import annotations

import pytest

from compare import assert_same
from sample_data import sample_dirs
from threadhouse.plans import reports

ORDERED = {
    "monthly_leaderboard": (reports.monthly_leaderboard_job, reports.MONTHLY_LEADERBOARD_SQL),
}


@pytest.mark.parametrize("data_dir", sample_dirs())
@pytest.mark.parametrize("name", sorted(ORDERED))
def test_matches_sql_in_order(spark, name, data_dir):
    job, sql = ORDERED[name]
    assert_same(job(spark, data_dir), sql, data_dir, ordered=True)
