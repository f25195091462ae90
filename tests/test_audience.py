"""Audience jobs against DuckDB statements and exact figures."""

from __future__ import annotations

import os

import pytest

from compare import assert_same, duck
from sample_data import sample_dirs
from threadhouse.operators import audience, forecast
from threadhouse.plans import activity, audience as jobs

KEPT = "author IS NOT NULL AND author <> '[deleted]' AND subreddit_id IS NOT NULL"
MONTH = "strftime(make_timestamp(created_utc * 1000000), '%Y-%m')"


@pytest.mark.parametrize("data_dir", sample_dirs())
@pytest.mark.parametrize("name", ["audience_moves", "community_keywords"])
def test_job_matches_sql(spark, name, data_dir):
    assert_same(getattr(jobs, f"{name}_job")(spark, data_dir), getattr(jobs, f"{name.upper()}_SQL"), data_dir)


def test_moves_break_ties_and_need_consecutive_months(spark):
    june, july, september = 1433116800, 1435708800, 1441065600
    rows = [("c1", "ann", june, "b"), ("c2", "ann", june, "a"), ("c3", "ann", july, "b"), ("c3", "ann", july, "b"), ("c4", "ann", july, "c"),
            ("c5", "ann", july, "b"), ("c6", "bob", july, "a"), ("c7", "bob", september, "a"), ("c8", "[deleted]", june, "a")]
    table = spark.createDataFrame(rows, "name string, author string, created_utc long, subreddit_id string")
    assert [tuple(r) for r in audience.audience_moves(table).collect()] == [("2015-07", "a", "b", 1)]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_overlaps_keep_their_error_limits(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    exact = duck(data_dir).execute(f"""
        WITH v AS (SELECT DISTINCT subreddit_id AS s, author FROM comment_records WHERE {KEPT}),
        n AS (SELECT s, count(*) AS n FROM v GROUP BY s HAVING n >= 25),
        b AS (SELECT a.s AS a, b.s AS b, count(*) AS common FROM v a JOIN v b USING (author) WHERE a.s < b.s GROUP BY ALL)
        SELECT a, b, common / (x.n + y.n - common) FROM b JOIN n x ON a = x.s JOIN n y ON b = y.s""").fetchall()
    exact = {(a, b): overlap for a, b, overlap in exact}
    found = {(r.community_a, r.community_b): r.approx_jaccard for r in jobs.community_overlap_sketch_job(spark, data_dir).collect()}
    assert {pair for pair, overlap in exact.items() if overlap >= 0.25} <= found.keys()
    assert all(exact[pair] >= 0.1 and abs(exact[pair] - estimate) <= 0.1 for pair, estimate in found.items())


def test_overlap_estimates_follow_made_up_audiences(spark):
    """Made-up communities sharing a known part of 60 authors, one of them large and hashed in slices."""
    shared = {"a": range(0, 60), "b": range(0, 60), "c": range(20, 80), "d": range(36, 96), "e": range(58, 118), "f": range(0, 24)}
    rows = [(name, f"author {i}") for name, ids in shared.items() for i in ids] * 2
    table = spark.createDataFrame(rows, "subreddit_id string, author string").repartition(5)
    found = {(r.community_a, r.community_b): r.approx_jaccard for r in audience.audience_overlap(table).collect()}
    for a in "abcde":
        for b in "abcde":
            one, two = set(shared[a]), set(shared[b])
            overlap = len(one & two) / len(one | two)
            if a < b and overlap >= 0.25:
                assert abs(found.pop((a, b)) - overlap) <= 0.1
    assert all("f" not in pair for pair in found) and ("a", "e") not in found


@pytest.mark.parametrize("data_dir", sample_dirs())
@pytest.mark.parametrize("months", [12, 1])
def test_audience_sizes_keep_their_error_limits(spark, data_dir, months):
    exact = {(s, date): n for s, date, n in duck(data_dir).execute(f"""
        WITH v AS (SELECT DISTINCT subreddit_id AS s, author, CAST({MONTH} || '-01' AS DATE) AS m FROM comment_records
                   WHERE {KEPT} AND created_utc IS NOT NULL),
        r AS (SELECT s, author, strftime(m + to_months(CAST(k AS INTEGER)), '%Y-%m') AS date FROM v, range({months}) t(k))
        SELECT s, date, count(DISTINCT author) FROM r WHERE date BETWEEN '2014-01' AND '2019-12' GROUP BY ALL""").fetchall()}
    found = {(r.subreddit_id, r.date): r.approx_authors for r in jobs.audience_over_months_job(spark, data_dir, months).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[key] - n) <= max(1, 0.1 * n) for key, n in exact.items())


def test_forecast_beats_repeating_last_month(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    truth = {(r.subreddit_id, r.date): r.unique_authors for r in activity.active_authors_trend_job(spark, data_dir).collect()}
    found = {(r.subreddit_id, r.date): r.forecast for r in jobs.active_authors_forecast_job(spark, data_dir).collect()}
    months = [f"2018-{m:02}" for m in range(12, 13)] + [f"2019-{m:02}" for m in range(1, 13)] + ["2020-01"]
    first = {}
    for community, date in truth:
        first[community] = min(date, first.get(community, date))
    assert found.keys() == {(c, m) for c in first for m in months[1:] if first[c] < m}
    assert all(value is not None and value >= 0 for value in found.values())
    judged = [(key, value) for key, value in found.items() if key[1] < "2020"]
    error = sum(abs(value - truth.get(key, 0)) for key, value in judged) / len(judged)
    repeated = sum(abs(truth.get((c, months[months.index(m) - 1]), 0) - truth.get((c, m), 0)) for (c, m), _ in judged) / len(judged)
    assert error <= repeated


def test_forecast_sees_no_later_month(spark):
    """Made-up counts whose last months differ; forecasts before them must not."""
    rows = [(c, f"201{7 + m // 12}-{m % 12 + 1:02}", (m * 7 + len(c)) % 5 + 1) for c in ("x", "yy") for m in range(30)]
    schema = "subreddit_id string, date string, unique_authors long"
    full = spark.createDataFrame(rows, schema)
    changed = spark.createDataFrame([(c, d, n if d < "2019-03" else 99) for c, d, n in rows], schema)
    one, two = ({tuple(r) for r in forecast.forecast_active_authors(t, "2019-01", "2019-06").collect()} for t in (full, changed))
    assert {r for r in one if r[1] <= "2019-03"} == {r for r in two if r[1] <= "2019-03"} and len(one) == 12 and one != two
