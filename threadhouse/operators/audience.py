"""Audiences of communities: who moves between them, how much they overlap, how large they are.

Sketches keep the work per community bounded. Overlaps use MinHash signatures: the share
of equal entries in two signatures estimates the Jaccard similarity of two audiences, and
communities are compared only when three entries chosen beforehand are all equal. Sizes over
many months use HyperLogLog sketches, stored with each load and merged on demand.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from ..functions import add_months_to_key, is_kept_author, month_index, month_key
from ..session import ensure_checkpoint_dir
from ..workers import ship_by_value

ship_by_value(__name__)

#: With 1,024 entries an estimate's standard error is at most 0.016.
SIGNATURE = 1024
#: Bands of three entries: two audiences that overlap by 0.25 share about 23 of them, by 0.02 hardly ever one.
BANDS, BAND_WIDTH = 1500, 3
#: Authors of a community that one task hashes at a time.
SLICE = 50_000
#: log2 of a size sketch's registers; the standard error is 1.6 %, small audiences are exact.
SIZE_SKETCH = 12


def audience_moves(comments: DataFrame) -> DataFrame:
    """Authors per pair of main communities in two consecutive months: ``date, from_community, to_community, authors``.

    A month's main community has the most distinct comments of the author, ties going to the
    least id. Those who stay are counted too. Rows without an author, time or community don't count.
    """
    rows = comments.where(is_kept_author("author") & F.col("subreddit_id").isNotNull() & F.col("created_utc").isNotNull())
    counts = rows.groupBy("author", month_key("created_utc").alias("date"), "subreddit_id").agg(F.count_distinct("name").alias("n"))
    main = counts.groupBy("author", "date").agg(F.min(F.struct((-F.col("n")).alias("n"), "subreddit_id")).alias("main")).select(
        "author", "date", month_index(F.col("date")).alias("month"), F.col("main.subreddit_id").alias("to_community"))
    earlier = Window.partitionBy("author").orderBy("month")
    moves = main.withColumn("from_community", F.when(
        F.lag("month").over(earlier) == F.col("month") - 1, F.lag("to_community").over(earlier)))
    return moves.where("from_community IS NOT NULL").groupBy("date", "from_community", "to_community").agg(
        F.count("*").alias("authors"))


def _mixers() -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(11)
    odd = draw.integers(0, 2**63, SIGNATURE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return odd, draw.integers(0, 2**63, SIGNATURE, dtype=np.uint64)


@F.pandas_udf(ArrayType(LongType()))
def _least_hashes(hashes: pd.Series) -> list:
    """The least value of every hash function over one slice of an audience."""
    odd, shift = _mixers()
    values, least = hashes.to_numpy().astype(np.uint64), np.full(SIGNATURE, 2**64 - 1, dtype=np.uint64)
    for at in range(0, len(values), 256):
        mixed = values[at : at + 256, None] * odd + shift
        mixed = (mixed ^ (mixed >> np.uint64(32))) * odd  # low bits alone would keep the order of the input
        np.minimum(least, mixed.min(0), out=least)
    return (least >> np.uint64(1)).astype(np.int64).tolist()


@F.pandas_udf(ArrayType(LongType()))
def _merged(signatures: pd.Series) -> list:
    return np.minimum.reduce(signatures.to_list()).tolist()


@F.pandas_udf(ArrayType(LongType()))
def _band_keys(signatures: pd.Series) -> pd.Series:
    """One key for each band; equal keys mean equal entries in the same band."""
    chosen = np.random.default_rng(12).integers(0, SIGNATURE, (BANDS, BAND_WIDTH))
    factor = np.uint64(0x9E3779B97F4A7C15)

    def keys(signature: np.ndarray) -> np.ndarray:
        mixed = np.arange(BANDS, dtype=np.uint64)
        for column in np.asarray(signature).astype(np.uint64)[chosen].T:
            mixed = (mixed ^ column) * factor
            mixed ^= mixed >> np.uint64(29)
        return mixed.astype(np.int64)

    return signatures.map(keys)


def audience_signatures(comments: DataFrame, min_audience: int = 25) -> DataFrame:
    """``subreddit_id, signature`` of every community with at least ``min_audience`` distinct authors.

    A large audience is hashed in slices, so no task gathers it whole.
    """
    visits = comments.where(is_kept_author("author") & F.col("subreddit_id").isNotNull()).select("subreddit_id", "author").distinct()
    sizes = visits.groupBy("subreddit_id").agg(F.count("*").alias("size")).where(F.col("size") >= min_audience)
    hashed = visits.join(sizes, "subreddit_id").select(
        "subreddit_id", F.xxhash64("author").alias("hash"),
        F.pmod(F.xxhash64("author", F.lit(1)), F.ceil(F.col("size") / SLICE)).alias("slice"))
    slices = hashed.groupBy("subreddit_id", "slice").agg(_least_hashes("hash").alias("part"))
    return slices.groupBy("subreddit_id").agg(_merged("part").alias("signature"))


def audience_overlap(comments: DataFrame, min_audience: int = 25, min_overlap: float = 0.17) -> DataFrame:
    """Pairs of communities with similar audiences: ``community_a, community_b, approx_jaccard``.

    The estimate is within 0.1 of the share of authors both have among those either has.
    With the default ``min_overlap`` pairs from 0.25 on are found and pairs below 0.1 are not.
    Repeated rows and row order change nothing.
    """
    ensure_checkpoint_dir(comments.sparkSession)
    signatures = audience_signatures(comments, min_audience).checkpoint()
    keys = signatures.select("subreddit_id", F.explode(_band_keys("signature")).alias("key"))
    pairs = keys.withColumnRenamed("subreddit_id", "community_a").join(
        keys.withColumnRenamed("subreddit_id", "community_b"), "key").where("community_a < community_b").select(
        "community_a", "community_b").distinct()
    for side in ("a", "b"):
        pairs = pairs.join(signatures.select(F.col("subreddit_id").alias(f"community_{side}"), F.col("signature").alias(side)),
                           f"community_{side}")
    equal = F.size(F.filter(F.zip_with("a", "b", lambda a, b: a == b), lambda same: same))
    return pairs.select("community_a", "community_b", (equal / SIGNATURE).alias("approx_jaccard")).where(
        F.col("approx_jaccard") >= min_overlap)


def audience_summaries(comments: DataFrame, *keys) -> DataFrame:
    """A size sketch of the authors of every community and month of creation (and of ``keys``).

    ``comments`` needs ``subreddit_id``, ``date`` (``YYYY-MM``) and ``author_id``.
    """
    known = comments.where(F.col("subreddit_id").isNotNull() & F.col("date").isNotNull() & F.col("author_id").isNotNull())
    return known.groupBy(*keys, "subreddit_id", "date").agg(F.hll_sketch_agg("author_id", F.lit(SIZE_SKETCH)).alias("authors"))


def audience_over_months(summaries: DataFrame, months: int = 12, first: str | None = None, last: str | None = None) -> DataFrame:
    """Distinct commenters in each run of ``months`` months: ``subreddit_id, date, approx_authors``.

    ``date`` is the last month of the run, from ``first`` to ``last`` where given. Summaries may
    come from any number of loads: an author found in several of them, or in several months, counts once.
    """
    monthly = summaries.groupBy("subreddit_id", "date").agg(F.hll_union_agg("authors").alias("authors"))
    runs = monthly.select("subreddit_id", "authors", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(months - 1)), lambda later: add_months_to_key(F.col("date"), later))).alias("date"))
    if first:
        runs = runs.where(F.col("date") >= first)
    if last:
        runs = runs.where(F.col("date") <= last)
    return runs.groupBy("subreddit_id", "date").agg(F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("approx_authors"))
