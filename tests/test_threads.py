"""Reply pairs, thread depth and summaries, components and ranks."""

from __future__ import annotations

import numpy as np
import pytest

from compare import assert_same, duck_rows
from sample_data import sample_dirs
from threadhouse.operators import threads
from threadhouse.plans import threads as jobs


@pytest.mark.parametrize("data_dir", sample_dirs())
@pytest.mark.parametrize("name", ["reply_pairs", "thread_depth", "thread_summary"])
def test_threads_match_sql(spark, name, data_dir):
    job = getattr(jobs, f"{name}_job")
    sql = getattr(jobs, f"{name.upper()}_SQL")
    assert_same(job(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("broadcast_bound", [0, 500_000])
def test_depth_handles_loops_and_dead_ends(spark, monkeypatch, broadcast_bound):
    monkeypatch.setattr(threads, "BROADCAST_ACTIVE", broadcast_bound)
    # Made-up reply tree: a chain of 9 under post t3_p, a two-comment loop,
    # a reply to an unknown id, and a reply whose chain reaches another post.
    rows = [("t1_0", "t3_p", "t3_p")]
    rows += [(f"t1_{i}", f"t1_{i - 1}", "t3_p") for i in range(1, 9)]
    rows += [("t1_x", "t1_y", "t3_p"), ("t1_y", "t1_x", "t3_p"), ("t1_z", "t1_x", "t3_p")]
    rows += [("t1_u", "t1_missing", "t3_p"), ("t1_n", None, "t3_p"), ("t1_w", "t1_3", "t3_other")]
    df = spark.createDataFrame([(n, p, l, "RC_2015-06") for n, p, l in rows],
                               "name string, parent_id string, link_id string, dump_file string")
    got = {r.comment_id: (r.depth, r.root_id, r.consistent) for r in threads.thread_depth(df).collect()}
    for i in range(9):
        assert got[f"t1_{i}"] == (i + 1, "t3_p", True)
    for name in ("t1_x", "t1_y", "t1_z", "t1_u", "t1_n"):
        assert got[name] == (None, None, None)
    assert got["t1_w"] == (5, "t3_p", False)


def _pairs(data_dir):
    return duck_rows(jobs.REPLY_PAIRS_SQL, data_dir)[1]


@pytest.mark.parametrize("data_dir", sample_dirs())
def test_components_match_union_find(spark, data_dir):
    pairs = _pairs(data_dir)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, _ in pairs:
        find(a), find(b)
        if a != b:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    want = {}
    for members in groups.values():
        least = min(members)
        for m in members:
            want[m] = (least, len(members))
    got = {r.author: (r.component, r.size) for r in jobs.author_reply_components_job(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("data_dir", sample_dirs())
def test_rank_matches_power_iteration(spark, data_dir):
    pairs = [(a, b, w) for a, b, w in _pairs(data_dir) if a != b]
    nodes = sorted({a for a, _, _ in pairs} | {b for _, b, _ in pairs})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b, w in pairs:
        m[idx[b], idx[a]] += w
    out = m.sum(axis=0)
    dangling = out == 0
    m[:, ~dangling] /= out[~dangling]
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        nxt = 0.15 / n + 0.85 * (m @ r + r[dangling].sum() / n)
        if np.abs(nxt - r).sum() < 1e-15:
            r = nxt
            break
        r = nxt
    got = {row.author: row.rank for row in jobs.author_influence_rank_job(spark, data_dir).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in nodes:
        assert got[v] == pytest.approx(r[idx[v]], rel=1e-6, abs=1e-12)


def test_components_on_a_long_chain(spark):
    # Made-up graph: a 40-vertex chain whose least name is at the far end,
    # plus a separate pair and a vertex without edges.
    names = [f"v{i:02d}" for i in range(40, 0, -1)]
    edges = [(names[i], names[i + 1]) for i in range(len(names) - 1)] + [("x1", "x2")]
    vertices = spark.createDataFrame([(n,) for n in names + ["x1", "x2", "z"]], "v string")
    e = spark.createDataFrame(edges, "src string, dst string")
    got = {r.v: r.label for r in threads.connected_components(vertices, e).collect()}
    assert all(got[n] == "v01" for n in names)
    assert got["x1"] == got["x2"] == "x1" and got["z"] == "z"


def test_rounds_of_the_ranking_do_not_shuffle_the_edges(spark, monkeypatch):
    plans = []

    def watched(ranks, norm, *rest):
        plans.append(norm.groupBy("src").count()._jdf.queryExecution().executedPlan().toString())
        return ranks

    monkeypatch.setattr(threads, "_settled_ranks", watched)
    vertices = spark.createDataFrame([("a",), ("b",), ("c",)], "v string")
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "a", 1.0), ("c", "a", 2.0)], "src string, dst string, w double")
    assert sorted(r.v for r in threads.pagerank(vertices, edges).collect()) == ["a", "b", "c"]
    assert "Exchange" not in plans[0].split("InMemoryRelation")[0]
