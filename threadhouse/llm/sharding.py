"""Shards of nearly equal size that keep equal texts together.

Texts are ordered by a hash and cut into contiguous ranges. The largest shard is
made as small as possible: a binary search finds the least capacity for which a
greedy walk over the group sizes needs no more than the wanted shards.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadhouse.llm.columns import drop_clashing, read_documents

#: Atomic groups: ranges of the text hash, each holding whole sets of equal texts.
GROUP_BITS = 16
#: Slots are numbered in this many parts of each shard at a time.
SLOT_PARTS = 4096
ADDED = ["size", "text_crc32", "law", "shard", "slot", "grown_shard"]


def greedy_cuts(ends: np.ndarray, capacity: int, shards: int) -> list[int] | None:
    """Where each further shard starts when filled up to ``capacity``; None if too many.

    ``ends`` holds running totals of the group sizes.
    """
    cuts, filled = [], 0
    for _ in range(shards):
        stop = int(np.searchsorted(ends, filled + capacity, side="right"))
        if stop == len(ends):
            return cuts + [stop] * (shards - 1 - len(cuts))
        cuts.append(stop)
        filled = int(ends[stop - 1]) if stop else 0
    return None


def minimax_cuts(sizes: np.ndarray, shards: int) -> list[int]:
    """Cut ordered group sizes into contiguous shards whose largest total is least."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    low, high = max(int(sizes.max(initial=0)), -(-total // shards)), total
    while low < high:
        middle = (low + high) // 2
        if greedy_cuts(ends, middle, shards) is None:
            low = middle + 1
        else:
            high = middle
    return greedy_cuts(ends, low, shards)


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Add the shard of every document and its gapless slot within the shard.

    ``size`` is the text's bytes in UTF-8 plus 1; a null text counts as empty and
    goes with the empty ones. Equal texts share a shard, so a text repeated more
    often than a shard should hold makes that shard larger. Input columns named
    like an added column are replaced; an empty table stays empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = drop_clashing(docs, [*ADDED, "_group", "_part"]).withColumns({
        "size": F.octet_length(text).cast("long") + 1,
        "text_crc32": F.crc32(text),
        "law": F.lit("bytes"),
        "_group": F.shiftrightunsigned(F.xxhash64(text), 64 - GROUP_BITS).cast("int"),
        "_part": F.pmod(F.xxhash64("doc_id", text), F.lit(SLOT_PARTS)).cast("int"),
    })
    # At most 2 ** GROUP_BITS rows reach the driver, whatever the input.
    sizes = np.zeros(2 ** GROUP_BITS, dtype=np.int64)
    for group, size in sized.groupBy("_group").agg(F.sum("size")).collect():
        sizes[group] = size
    shard = sum((F.col("_group") >= cut).cast("int") for cut in minimax_cuts(sizes, shards)) + F.lit(0)
    placed = sized.withColumn("shard", shard.cast("int"))

    parts = placed.groupBy("shard", "_part").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("shard", "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"))
    within = Window.partitionBy("shard", "_part").orderBy("doc_id", "text_crc32", "size")
    numbered = placed.withColumn("_at", F.row_number().over(within) - 1).join(parts, ["shard", "_part"])
    return numbered.withColumns({
        "slot": F.col("_first") + F.col("_at"),
        "grown_shard": F.lit(None).cast("int"),
    }).drop("_group", "_part", "_first", "_at")


def write_shards(docs: DataFrame, path: str, shards: int = 8) -> None:
    """Write the documents as Parquet, one folder for each shard, in slot order."""
    placed = assign_shards(docs, shards)
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document of a folder."""
    return assign_shards(read_documents(spark, data_dir)).select("doc_id", *ADDED)
