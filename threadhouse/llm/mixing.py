"""Temperature mixing: flatten source shares, then deal the passes into blocks.

A source with token share ``p`` gets the weight ``p ** a``, normalised. The
exponent ``a`` is bisected so that the mixture is as even as asked for while no
source is read more often than allowed. The largest source is read once and
smaller ones repeat, so no document is lost.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadhouse.llm.columns import WHITE_SPACE, drop_clashing, read_documents
from threadhouse.session import new_run_dir

#: Exponents tried in each pass over the sources; all passes together leave 1e-6.
CANDIDATES, ROUNDS = 16, 5
ADDED = ["n_tokens", "source_weight", "passes", "pass", "block", "place"]


def source_sizes(docs: DataFrame) -> DataFrame:
    """Tokens of each source, saved so that later passes read a small table."""
    path = new_run_dir(docs.sparkSession, "source-sizes")
    docs.groupBy("source").agg(F.sum("n_tokens").alias("tokens")).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def find_exponent(sizes: DataFrame, evenness: float, max_passes: float) -> tuple[float, float, float]:
    """The exponent, the sum of weights for it, and the largest source's tokens.

    ``evenness`` places the target entropy between that of the natural shares (0)
    and that of equal shares (1). The repetition limit wins where both can't hold.
    """
    sizes = sizes.where("tokens > 0")
    total, most, least, n = sizes.agg(F.sum("tokens"), F.max("tokens"), F.min("tokens"), F.count("*")).first()
    if not total:
        return 1.0, 0.0, 0.0
    share = F.col("tokens") / F.lit(float(total))

    def entropies(exponents: list[float]) -> list[float]:
        sums = sizes.agg(*[f(F.pow(share, F.lit(a))) for a in exponents
                           for f in (F.sum, lambda w: F.sum(w * F.log(share)))]).first()
        return [math.log(z) - a * s / z for a, z, s in zip(exponents, sums[::2], sums[1::2], strict=True)]

    natural = entropies([1.0])[0]
    target = natural + evenness * (math.log(n) - natural)
    low, high = 0.0, 1.0  # entropy falls and repetition shrinks from low to high
    for _ in range(ROUNDS):
        tried = [low + (high - low) * k / CANDIDATES for k in range(CANDIDATES + 1)]
        enough = [a for a, h in zip(tried, entropies(tried), strict=True)
                  if h <= target + 1e-12 and (most / least) ** (1 - a) <= max_passes * (1 + 1e-12)]
        high = min(enough, default=1.0)
        low = max((a for a in tried if a < high), default=0.0)
    weights = sizes.agg(F.sum(F.pow(share, F.lit(high)))).first()[0]
    return high, weights, float(most)


def mix_sources(docs: DataFrame, evenness: float = 0.5, max_passes: float = 2.0,
                block_tokens: int = 1_000_000, seed: int = 0) -> DataFrame:
    """Repeat documents so that sources reach their weights in every block.

    Each pass over a source has an order of its own, drawn from a hash; the
    passes of every source are spread evenly over blocks of about
    ``block_tokens`` tokens, so each block holds the mixture. ``pass`` counts a
    document's repetitions from 0 and ``place`` orders a block. Rows without a
    source form a source; documents without words are kept once. Repeated rows
    are mixed as rows. Input columns named like an added column are replaced.
    """
    docs = drop_clashing(docs, [*ADDED, "_u"]).withColumn("n_tokens", F.size(F.array_remove(
        F.split(F.coalesce(F.col("text"), F.lit("")), WHITE_SPACE), "")).cast("long"))
    sizes = source_sizes(docs)
    exponent, weights, most = find_exponent(sizes, evenness, max_passes)
    total = sizes.agg(F.sum("tokens")).first()[0] or 0
    tokens = F.greatest(F.col("tokens"), F.lit(1)).cast("double")
    rates = sizes.select(
        F.col("source").alias("_source"),
        (F.pow(tokens / F.lit(float(total or 1)), F.lit(exponent)) / F.lit(weights or 1.0)).alias("source_weight"),
        F.when(F.col("tokens") > 0, F.pow(F.lit(most) / tokens, F.lit(1 - exponent))).otherwise(1.0).alias("passes"),
    )
    budget = rates.join(sizes, F.col("_source").eqNullSafe(F.col("source"))).agg(
        F.sum(F.col("tokens") * F.col("passes"))).first()[0] or 0
    blocks = max(1, math.ceil(budget / block_tokens))
    # The planner broadcasts the rates only if the saved table is small enough.
    rated = docs.join(rates, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    repeated = rated.withColumn("pass", F.explode(F.sequence(F.lit(0), F.ceil("passes").cast("int") - 1)))
    drawn = F.xxhash64(F.lit(seed), F.col("pass"), F.col("doc_id"), F.col("text"))
    spread = repeated.withColumn("place", drawn).withColumn(
        "_u", F.shiftrightunsigned(F.col("place"), 11) / F.lit(float(2 ** 53)))
    dealt = spread.where((F.col("pass") == 0) | (F.col("pass") + F.col("_u") < F.col("passes")))
    return dealt.withColumn(
        "block", F.floor((F.col("pass") + F.col("_u")) / F.greatest("passes", F.lit(1.0)) * blocks)).drop("_u")


def in_block_order(mixed: DataFrame) -> DataFrame:
    """Lay the rows out block by block, each in its drawn order."""
    return mixed.repartitionByRange("block", "place").sortWithinPartitions("block", "place")


def mixture_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block, place and pass of every document of a folder in the mixture."""
    return mix_sources(read_documents(spark, data_dir)).select("doc_id", "source", *ADDED)
