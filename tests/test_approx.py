"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import pytest

from compare import duck_rows
from sample_data import sample_dirs
from threadhouse.operators import sketches
from threadhouse.plans import approx

KEPT = "author IS NOT NULL AND author <> '[deleted]'"


@pytest.mark.parametrize("data_dir", sample_dirs())
def test_distinct_estimates_within_ten_percent(spark, data_dir):
    exact = dict(((r[0], r[1]), r[2]) for r in duck_rows(f"""
        SELECT subreddit_id, strftime(make_timestamp(created_utc * 1000000), '%Y-%m'), count(DISTINCT author)
        FROM comment_records WHERE {KEPT} GROUP BY ALL""", data_dir)[1])
    got = {(r.subreddit_id, r.date): r.approx_authors
           for r in approx.approx_monthly_active_authors_job(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= max(0.1 * n, 1), key


@pytest.mark.parametrize("data_dir", sample_dirs())
def test_quantile_ranks_within_one_percent(spark, data_dir):
    scores = {}
    for sid, score in duck_rows(f"""SELECT subreddit_id, score FROM comment_records
            WHERE {KEPT} AND score IS NOT NULL AND subreddit_id IS NOT NULL""", data_dir)[1]:
        scores.setdefault(sid, []).append(score)
    got = {r.subreddit_id: r for r in approx.approx_score_quantiles_job(spark, data_dir).collect()}
    assert set(got) == set(scores)
    for sid, values in scores.items():
        values.sort()
        n = len(values)
        row = got[sid]
        assert row.row_count == n
        slack = max(1, math.floor(0.01 * n))
        for p, value in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(p * n)
            lo, hi = max(1, target - slack), min(n, target + slack)
            assert values[lo - 1] <= value <= values[hi - 1], (sid, p)


@pytest.mark.parametrize("data_dir", sample_dirs())
def test_heavy_commenters_bounds(spark, data_dir):
    counts = dict(duck_rows(f"SELECT author, count(*) FROM comment_records WHERE {KEPT} GROUP BY author",
                            data_dir)[1])
    n = sum(counts.values())
    got = {r.author: r.approx_comments for r in approx.approx_heavy_commenters_job(spark, data_dir).collect()}
    for author, c in counts.items():
        if c > 0.01 * n:
            assert author in got
    for author, est in got.items():
        true = counts[author]
        assert true >= 0.005 * n
        assert true - 0.005 * n <= est <= true


def test_heavy_hitters_with_few_counters(spark):
    # Made-up stream: three hot items among many rare ones, few counters.
    rows = [("hot1",)] * 300 + [("hot2",)] * 200 + [("hot3",)] * 120 + [(f"rare{i}",) for i in range(900)]
    df = spark.createDataFrame(rows, "author string").repartition(4)
    n, k = len(rows), 20
    got = {r.item: r.approx for r in sketches.heavy_hitters(df, "author", 0.05, k=k).collect()}
    truth = {"hot1": 300, "hot2": 200, "hot3": 120}
    for item, c in truth.items():
        assert item in got and c - n / (k + 1) <= got[item] <= c
