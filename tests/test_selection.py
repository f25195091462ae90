"""Exact per-group order statistics against sorting."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from threadhouse.operators.selection import kth_smallest


@pytest.mark.parametrize("spread", [10, 1 << 20, 1 << 40])
def test_kth_smallest_matches_sorting(spark, spread):
    rng = random.Random(spread)
    # Made-up groups: one hot group, several small ones, repeated values.
    rows = [("hot", rng.randint(-spread, spread)) for _ in range(3000)]
    for g in range(12):
        rows += [(f"g{g}", rng.choice([rng.randint(-spread, spread), 7])) for _ in range(rng.randint(1, 40))]
    df = spark.createDataFrame(rows, "g string, x long")
    groups = {}
    for g, x in rows:
        groups.setdefault(g, []).append(x)
    # One rank per group and call: the least, the greatest and a random one.
    for pick in (lambda n: 1, lambda n: n, lambda n: rng.randint(1, n)):
        ranks = {g: pick(len(xs)) for g, xs in groups.items()}
        k_df = spark.createDataFrame(list(ranks.items()), "g string, k long")
        got = {r.g: r.x for r in kth_smallest(df, ["g"], "x", k_df).collect()}
        assert got == {g: sorted(groups[g])[k - 1] for g, k in ranks.items()}


def test_kth_smallest_many_groups_at_once(spark):
    rng = random.Random(5)
    rows = [(f"g{rng.randint(0, 30)}", rng.randint(-1000, 10**9)) for _ in range(4000)]
    df = spark.createDataFrame(rows, "g string, x long")
    counts = df.groupBy("g").agg(F.count(F.lit(1)).alias("n"))
    k_df = counts.select("g", F.ceil(F.col("n") / F.lit(2)).alias("k"))
    got = {r.g: r.x for r in kth_smallest(df, ["g"], "x", k_df).collect()}
    groups = {}
    for g, x in rows:
        groups.setdefault(g, []).append(x)
    assert got == {g: sorted(xs)[(len(xs) + 1) // 2 - 1] for g, xs in groups.items()}
