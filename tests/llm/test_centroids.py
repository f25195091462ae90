"""Clusters through the pivot table against plain integer k-means, on made-up vectors."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest

from threadhouse.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, Distance string"


def plain(rows, k, rounds, dims):
    kept = [(i, [int(np.floor(256 * float(x))) for x in v]) for i, v, _ in rows
            if v is not None and len(v) == dims and all(x is not None and np.isfinite(x) for x in v)]
    points = [v for _, v in sorted(kept, key=lambda r: (sha256(f"2:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))[:k]]

    def near(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, p)), c) for c, p in enumerate(points))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(near(v)[1], []).append(v)
        points = [[sum(x) // len(groups[c]) for x in zip(*groups[c])] if c in groups else p for c, p in enumerate(points)]
    found = [(i, near(v)) for i, v in kept]
    total = sum(d for _, (d, _) in found)
    return sorted((i or -1, c, d, sum(e for _, (e, b) in found if b == c), total,
                   sha256(",".join(map(str, points[c])).encode()).hexdigest()) for i, (d, c) in found)


def made_up_rows():
    draw = np.random.default_rng(4)
    middles = draw.normal(size=(6, 8)) * 3
    rows = [(i, [float(np.float32(x)) for x in middles[i % 6] + draw.normal(size=8)], "x") for i in range(200)]
    rows += [(300 + i, [float(i % 2)] * 8, None) for i in range(30)] + rows[:5]  # ties and repeated rows
    rows += [(400, None, None), (401, [], None), (402, [1.0] * 7, None), (403, [1.0] * 7 + [None], None),
             (404, [float("nan")] * 8, None), (405, [float("-inf")] * 8, None), (None, [0.5] * 8, None)]
    return rows


@pytest.mark.parametrize("k, pivots", [(12, 4), (5, 9), (500, 3)])
def test_clusters_equal_plain_version(spark, k, pivots):
    rows = made_up_rows()
    found = centroids.cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), k=k, rounds=3, dims=8, pivots=pivots)
    assert found.columns == ["vec_id", "embedding", *centroids.ADDED]
    assert sorted((r[0] or -1, *r[2:]) for r in found.collect()) == plain(rows, k, 3, 8)


def test_bounds_never_lose_the_nearest_centroid():
    draw = np.random.default_rng(1)
    vectors, points = draw.integers(-500, 500, (3000, 16)), draw.integers(-500, 500, (40, 16))
    points[7] = points[3]
    exact = ((vectors[:, None] - points) ** 2).sum(2)
    cluster, best = centroids.nearest(vectors, centroids.distances(vectors, points[:5]), points, points[:5])
    assert (cluster == exact.argmin(1)).all() and (best == exact.min(1)).all()


def test_empty_table_has_no_clusters(spark):
    assert centroids.cluster_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
