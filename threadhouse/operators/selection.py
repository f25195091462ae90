"""Exact order statistics per group without gathering a group in one task.

``kth_smallest`` finds, for every group, the value at a given 1-based rank by
radix selection: each pass counts rows per (group, next ``bits`` bits of the
value) among rows that share the prefix chosen so far, picks the digit whose
cumulative count reaches the rank, and narrows the prefix. A pass is one
aggregation whose output has at most ``2**bits`` rows per group, so memory per
task is bounded by the digit table, not by the size of the busiest group; the
number of passes is fixed by the value range (four 16-bit passes for any
64-bit range).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

DIGIT_BITS = 16
# Groups up to this count have their selection state broadcast to the scan.
BROADCAST_GROUPS = 200_000


def kth_smallest(values: DataFrame, keys: list[str], value: str, ranks: DataFrame,
                 bits: int = DIGIT_BITS) -> DataFrame:
    """Per group, the value at rank ``k`` (1-based, ascending).

    ``values`` holds ``keys`` and a non-NULL integral ``value`` column;
    ``ranks`` holds ``keys`` and ``k`` with 1 <= k <= group size. Returns
    ``keys`` and ``value``.
    """
    ensure_checkpoint_dir(values.sparkSession)
    data = values.select(*keys, F.col(value).cast("long").alias("v"))
    bounds = data.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return ranks.select(*keys, F.lit(None).cast("long").alias(value))
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    width = max((hi - lo).bit_length(), 1)
    passes = -(-width // bits)
    # Offset values to be non-negative, so bit prefixes order like the values.
    data = data.select(*keys, (F.col("v") - F.lit(lo)).alias("u"))
    state = ranks.select(*keys, F.col("k").cast("long").alias("k"), F.lit(0).cast("long").alias("prefix"))
    state = state.checkpoint(eager=True)
    small = state.count() <= BROADCAST_GROUPS
    mask = (1 << bits) - 1
    for p in range(passes):
        shift = (passes - 1 - p) * bits
        prefixes = state.select(*keys, "prefix")
        if small:
            # One row per group, counted above: a proven bound for a broadcast.
            prefixes = F.broadcast(prefixes)
        cand = data.join(prefixes, on=keys, how="inner")
        if p > 0:
            cand = cand.where(F.shiftrightunsigned("u", shift + bits) == F.col("prefix"))
        digits = cand.groupBy(*keys, F.shiftrightunsigned("u", shift).bitwiseAND(F.lit(mask)).alias("d")).agg(
            F.count(F.lit(1)).alias("n")
        )
        w = Window.partitionBy(*keys).orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        cum = digits.withColumn("cum", F.sum("n").over(w))
        joined = cum.join(state, on=keys, how="inner").where(F.col("cum") >= F.col("k"))
        w_first = Window.partitionBy(*keys).orderBy("d")
        chosen = (
            joined.withColumn("pos", F.row_number().over(w_first))
            .where(F.col("pos") == 1)
            .select(
                *keys,
                (F.col("k") - (F.col("cum") - F.col("n"))).alias("k"),
                (F.shiftleft("prefix", bits) + F.col("d")).alias("prefix"),
            )
        )
        # The state holds one row per group; a reliable checkpoint keeps each
        # pass's plan short and survives the loss of an executor.
        state = chosen.checkpoint(eager=True)
    return state.select(*keys, (F.col("prefix") + F.lit(lo)).alias(value))
