"""Connected components of links between documents, by alternating stars.

Each round links every node to the least node it knows of, first for its larger
and then for its smaller neighbours. Trees collapse into stars in a few rounds, and
each round works on links only, never on a whole component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadhouse.llm.columns import in_few_parts
from threadhouse.session import ensure_checkpoint_dir


def _point(links: DataFrame) -> DataFrame:
    """Every node's least neighbour or itself, as ``a, least``."""
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))


def _round(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    large = both.join(_point(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    small = large.join(_point(large), "a")
    return small.select("a", F.col("least").alias("b")).unionByName(
        small.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame, rows: int | None = None) -> DataFrame:
    """``node, component`` for every linked node; a component is named by its least node.

    ``links`` has two columns of one type; order, repeats and links of a node to
    itself don't matter. Nodes without a link don't appear. Every round is saved
    in the shared checkpoint folder, so a lost executor costs one round at most.
    ``rows``, where known, is about the number of links and keeps few ones in few files.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct()

    def state(frame: DataFrame):
        return frame.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    links = in_few_parts(links, rows).checkpoint()
    before, now = None, state(links)
    while now != before and now[0]:
        links = in_few_parts(_round(links), now[0]).checkpoint()
        before, now = now, state(links)
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
