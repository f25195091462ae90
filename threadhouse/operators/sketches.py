"""Bounded-memory estimates: distinct counts, quantiles and heavy hitters.

Distinct counts use HyperLogLog sketches, which stay small for small groups, and quantiles use Spark's approximate
percentile sketch; both aggregate partially on every task and merge small
sketches, so a community holding a large share of all rows never gathers in
one task. Heavy hitters use Misra-Gries summaries: each task keeps at most
``k`` counters however many rows it reads, and summaries merge exactly
(Agarwal et al., "Mergeable Summaries", 2012): add the counters, subtract the
(k+1)-th largest total and keep the positive remainders. The merged estimate
is never above the true count and at most N/(k+1) below it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from ..workers import ship_by_value

#: log2 of a sketch's registers: a standard error of 1.6 %, exact for a few values.
DISTINCT_REGISTERS = 12
QUANTILE_ACCURACY = 10_000
HEAVY_COUNTERS = 999

_SUMMARY_SCHEMA = StructType([
    StructField("item", StringType(), True),
    StructField("counter", LongType(), False),
    StructField("rows_seen", LongType(), False),
])


def distinct_estimate(col: str, registers: int = DISTINCT_REGISTERS) -> Column:
    """Aggregate: estimated number of distinct values of ``col`` (works on streams)."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, F.lit(registers))), F.lit(0))


def approx_distinct(df: DataFrame, keys, col: str) -> DataFrame:
    """Estimated distinct ``col`` values per group, as ``approx``."""
    return df.groupBy(*keys).agg(distinct_estimate(col).alias("approx"))


def approx_quantiles(df: DataFrame, keys, col: str, probs, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact row count and approximate quantiles of ``col`` per group.

    With ``accuracy`` A the returned value's rank is within n/A of the exact rank.
    """
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.percentile_approx(col, list(probs), accuracy).alias("q"),
    )
    return agg


def _shrink(counters: dict, k: int) -> dict:
    if len(counters) <= k:
        return counters
    cut = sorted(counters.values(), reverse=True)[k]
    return {item: c - cut for item, c in counters.items() if c > cut}


def _summarise(batches: Iterator[pd.DataFrame], col: str, k: int) -> Iterator[pd.DataFrame]:
    counters: dict = {}
    rows = 0
    for batch in batches:
        values = batch[col]
        rows += len(values)
        # Exact counts of one Arrow batch form a summary of their own; merging
        # keeps the memory bound at k counters plus one batch.
        for item, c in values.value_counts(dropna=False).items():
            counters[item] = counters.get(item, 0) + int(c)
        counters = _shrink(counters, k)
    out = pd.DataFrame({"item": list(counters.keys()), "counter": list(counters.values())})
    out = pd.concat([out, pd.DataFrame({"item": [None], "counter": [0]})], ignore_index=True)
    out["rows_seen"] = rows
    yield out[["item", "counter", "rows_seen"]]


def heavy_hitters(df: DataFrame, col: str, share: float, k: int = HEAVY_COUNTERS) -> DataFrame:
    """Items holding more than ``share`` of all rows, with under-estimated counts.

    Returns ``item`` and ``approx`` for every item whose true count exceeds
    ``share * N``; any item returned holds at least ``share * N - N/(k+1)``
    rows, and ``approx`` lies in [true - N/(k+1), true].
    """
    summaries = df.select(col).mapInPandas(lambda it: _summarise(it, col, k), schema=_SUMMARY_SCHEMA)
    summaries = summaries.checkpoint(eager=True)
    n = summaries.where(F.col("item").isNull()).agg(F.sum("rows_seen")).first()[0] or 0
    merged = summaries.where(F.col("item").isNotNull()).groupBy("item").agg(F.sum("counter").alias("total"))
    # The (k+1)-th largest merged counter: a bounded top-(k+1), not a full sort.
    top = merged.orderBy(F.desc("total")).limit(k + 1).select("total").collect()
    cut = top[k]["total"] if len(top) > k else 0
    slack = n / (k + 1)
    return merged.select(
        F.col("item"), (F.col("total") - F.lit(cut)).alias("approx")
    ).where(F.col("approx") > F.lit(share * n - slack))


ship_by_value(__name__)
