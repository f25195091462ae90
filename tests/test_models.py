"""Held-out quality of the post score model and sanity of topic clusters."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from threadhouse.operators import models


def _auc(labels, scores) -> float:
    ranks = pd.Series(np.asarray(scores, dtype=float)).rank().to_numpy()
    y = np.asarray(labels) == 1
    n1, n0 = y.sum(), (~y).sum()
    return float((ranks[y].sum() - n1 * (n1 + 1) / 2) / (n1 * n0))


def test_topic_clusters_group_alike_vocabularies(spark):
    # Made-up communities: two about cooking, two about engines, one mixed.
    cooking = "simmer the broth with garlic onion and fresh basil then season the noodle soup"
    engines = "torque piston cylinder gearbox clutch turbo exhaust valve crankshaft engine"
    posts = [("t5_a", cooking), ("t5_b", cooking + " broth basil"), ("t5_c", engines), ("t5_d", engines + " clutch")]
    comments = [("t5_a", "garlic broth noodle"), ("t5_b", "basil onion soup"), ("t5_c", "piston turbo valve"),
                ("t5_d", "gearbox crankshaft"), ("t5_e", cooking + " " + engines)]
    p = spark.createDataFrame(posts, "subreddit_id string, title string")
    c = spark.createDataFrame(comments, "subreddit_id string, body string")
    got = {r.subreddit_id: r.cluster for r in models.topic_clusters(p, c, k=2).collect()}
    assert set(got) == {"t5_a", "t5_b", "t5_c", "t5_d", "t5_e"}
    assert got["t5_a"] == got["t5_b"]
    assert got["t5_c"] == got["t5_d"]
    assert got["t5_a"] != got["t5_c"]


def _brute_force(affinity, clusters, k):
    """Score every unvisited community of every cluster an author touches."""
    import math

    popularity, weight, visited = {}, {}, set()
    for a, c, n in affinity:
        popularity[c] = popularity.get(c, 0) + 1
        visited.add((a, c))
        weight[(a, clusters[c])] = weight.get((a, clusters[c]), 0) + n
    out = {}
    for a in {a for a, _, _ in affinity}:
        scores = []
        for c, cl in clusters.items():
            if (a, c) in visited or (a, cl) not in weight:
                continue
            scores.append((-(math.log1p(weight[(a, cl)]) * math.log1p(popularity[c])), c))
        out[a] = [c for _, c in sorted(scores)[:k]]
    return out
