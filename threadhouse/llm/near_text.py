"""Exact join of documents whose word n-gram sets have a high Jaccard similarity.

Jaccard distance is a metric, and pivots cut its space into regions. The first
pivots are sets of a single n-gram: a document is nearest to those made of its own
n-grams and at distance 1 from all others, and among them it belongs to the rarest.
It is replicated to as many further regions as the threshold asks for, so any two
documents within reach meet in one. Within a region the next pivot is the document
with most in common with others. Those close to it are linked; for the rest the triangle
inequality and the places of their n-grams tell which pairs may still be close, and
these are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadhouse.llm.columns import in_few_parts, read_documents, saved
from threadhouse.llm.components import connected_components
from threadhouse.session import ensure_checkpoint_dir
from threadhouse.workers import ship_by_value

ship_by_value(__name__)

#: Cells of the table of n-gram frequencies, and the parts it is summed up in.
CELLS, CELL_PARTS = 1 << 18, 16
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Bitmaps of 4 KB each, with a bit for each hash, that tell which documents may be needed.
BITMAPS, BITMAP_BITS = 512, 32_768


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Shingler:
    """Turns texts into sorted sets of 64-bit n-gram hashes."""

    def __init__(self, width: int):
        self.width = width
        self.inside = np.array([c != 32 and not 9 <= c <= 13 for c in range(256)])
        self.powers = self.inverse = np.ones(1, dtype=np.uint64)
        self.grow(max(width + 1, 1 << 14))

    def grow(self, length: int) -> None:
        if len(self.powers) <= length:
            steps = np.full(2 * length, MIX, dtype=np.uint64)
            self.powers = np.concatenate([np.ones(1, np.uint64), np.cumprod(steps)])
            steps[:] = np.uint64(pow(int(MIX), -1, 2**64))
            self.inverse = np.concatenate([np.ones(1, np.uint64), np.cumprod(steps)])

    def words(self, text: str) -> np.ndarray:
        """A hash for each word: runs without ASCII white space, A-Z in lower case."""
        data = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), dtype=np.uint8)
        self.grow(len(data) + 1)
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = self.inside[data]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self.powers[: len(data)] * data, out=sums[1:])
        start, end = edges[::2], edges[1::2]
        return mix((sums[end] - sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))

    def ngrams(self, text: str | None) -> np.ndarray:
        """A hash for each n-gram; a shorter text is one n-gram, a text without words has none."""
        words = self.words(text or "")
        if not len(words):
            return words
        width = min(self.width, len(words))
        count = len(words) - width + 1
        return mix(sum(words[k : k + count] * self.powers[k + 1] for k in range(width)) + np.uint64(width))

    def shingles(self, text: str | None) -> np.ndarray:
        """The set of n-grams, sorted by hash."""
        return np.unique(self.ngrams(text))


def count_cells(texts: DataFrame, width: int) -> np.ndarray:
    """How often n-grams fall in each cell, over all documents.

    The table has a fixed size; common n-grams stand out from the even noise of the
    others. It only orders the pivots: any order gives the same links.
    """
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler, cells = Shingler(width), np.zeros(CELLS, dtype=np.int64)
        for frame in frames:
            for at in range(0, len(frame), 500):
                found = [shingler.ngrams(t) for t in frame["text"].iloc[at : at + 500]]
                cells += np.bincount((np.concatenate(found) % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
        parts = np.split(cells, CELL_PARTS)
        yield pd.DataFrame({"part": range(CELL_PARTS), "cells": [p.astype("<u4").tobytes() for p in parts]})

    def add(frames: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, "<u4").astype(np.int64) for c in frames["cells"])
        return pd.DataFrame({"part": frames["part"].iloc[:1], "cells": [np.minimum(total, 2**32 - 1).astype("<u4").tobytes()]})

    schema = "part int, cells binary"
    rows = texts.mapInPandas(count, schema).groupBy("part").applyInPandas(add, schema).collect()
    cells = np.zeros((CELL_PARTS, CELLS // CELL_PARTS), dtype=np.uint32)
    for row in rows:
        cells[row["part"]] = np.frombuffer(row["cells"], "<u4")
    return cells.ravel()


def place_documents(texts: DataFrame, cells: np.ndarray, width: int, percent: int) -> DataFrame:
    """Size and fingerprint of every document's set, and the regions it belongs to."""
    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(width)
        for frame in frames:
            rows = []
            for text in frame["text"]:
                found = shingler.shingles(text)
                n = len(found)
                order = np.lexsort((found, cells[(found % np.uint64(CELLS)).astype(np.int64)]))
                # A partner holds at least percent of these, so one of the first is common to both.
                first = found[order[: n - -(-percent * n // 100) + 1]] if n else found
                rows.append((n, int(mix(found).sum().astype(np.int64)), first.astype(np.int64)))
            yield pd.concat([frame[["doc_id"]], pd.DataFrame(rows, columns=["n", "node", "regions"])], axis=1)

    return texts.mapInPandas(place, "doc_id long, n long, node long, regions array<long>")


def shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(width)
        for frame in frames:
            sets = [shingler.shingles(text) for text in frame["text"]]
            yield pd.DataFrame({"node": [int(mix(s).sum().astype(np.int64)) for s in sets], "set": [s.astype(np.int64) for s in sets]})

    return texts.mapInPandas(scan, "node long, set array<long>")


def likely_pairs(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` that share enough regions to link, without looking at whole sets.

    Documents that link miss few of each other's n-grams, so most of their regions
    agree; the bound follows from the sizes and loses no link.
    """
    one, two = (nodes.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.col("regions").alias(f"regions_{x}")) for x in "ab")
    larger = F.greatest("n_a", "n_b")
    overlap = F.ceil(percent * (F.col("n_a") + F.col("n_b")) / (100 + percent) - 1e-9)
    needed = overlap - F.ceil(percent * larger / 100 - 1e-9) + 1
    near = (100 * F.least("n_a", "n_b") >= percent * larger) & (
        F.size(F.array_intersect("regions_a", "regions_b")) >= needed)
    return pairs.join(one, "a").join(two, "b").where(near).select("a", "b")


def possibly_among(texts: DataFrame, ids: DataFrame, others: bool = False) -> DataFrame:
    """Rows of ``texts`` whose ``doc_id`` may be in ``ids``, or with ``others`` all rows but those.

    Only rows that are surely not in ``ids`` are others. The bitmaps have a fixed size in
    all, so they can be broadcast, and most texts need no shuffle in the exact join that follows.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(BITMAPS * BITMAP_BITS))
    part, bit = F.floor(slot / BITMAP_BITS).alias("_part"), slot % BITMAP_BITS
    bitmaps = ids.groupBy(part).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1
    joined = texts.withColumn("_part", part).join(F.broadcast(bitmaps), "_part", "left" if others else "inner")
    return joined.where(~F.coalesce(held, F.lit(False)) if others else held).select(*texts.columns)


def measure_pairs(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Add the number of common n-grams to saved pairs ``a, b``, from the whole texts of both."""
    involved = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    ids = nodes.join(involved, "node").select("doc_id").distinct()
    sets = shingle_sets(possibly_among(texts, ids).join(ids, "doc_id", "left_semi").select("text"), width)
    one, two = (sets.select(F.col("node").alias(x), F.col("set").alias(f"set_{x}")) for x in "ab")
    return pairs.join(one, "a").join(two, "b").select(
        "a", "b", F.size(F.array_intersect("set_a", "set_b")).alias("common"),
        (F.size("set_a") + F.size("set_b")).alias("both")).distinct()


def ordered_pair(x: Column, y: Column) -> list[Column]:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def can_link(n_x: Column, at_x: Column, n_y: Column, at_y: Column, percent: int) -> Column:
    """Whether sets of these sizes can link if the region's n-gram is their first in common.

    ``at`` counts the n-grams before it in the common order; none of those is shared. A
    pair that links has a first n-gram in common, so it passes in that region at least.
    """
    most = F.least(n_x - at_x, n_y - at_y)
    return (100 + percent) * most >= percent * (n_x + n_y)


def link_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Two documents link when their common n-grams of ``width`` words are at least
    ``percent`` of all they have together. ``component_id`` is the least ``doc_id``
    reachable by links. Documents with equal sets are one node, so copies cost
    nothing. A null text or one without words links with nothing, and so does a row
    without ``doc_id`` unless it equals another. Other input columns are not carried along.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # Large steps are saved as tables, which take less space than checkpoints.
    placed = saved(place_documents(texts, count_cells(texts.select("text"), width), width, percent), "placed")
    # About as many regions as all documents have, from sizes alone.
    places = int(placed.agg(F.sum((100 - percent) * F.col("n") / 100 + 1)).first()[0] or 0)
    nodes = placed.where("n > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("regions").alias("regions"))
    members = nodes.select("node", "n", F.posexplode("regions").alias("at", "region"))
    common = members.groupBy("region").count().where("count > 1").select("region")
    met = saved(members.join(common, "region"), "met", places)
    # Regions of a single document can't be common to two, so only the others are kept.
    candidates = saved(met.groupBy("node").agg(F.first("n").alias("n"), F.collect_list("region").alias("regions")), "candidates", places)
    typical = candidates.select("node", (F.size("regions") / F.col("n")).alias("share"))
    pivots = met.join(typical, "node").groupBy("region").agg(F.max(F.struct("share", "node", "n", "at")).alias("p"))
    shared = saved(met.join(pivots, "region").select(
        "region", "node", "n", "at", F.col("p.node").alias("pivot"), F.col("p.n").alias("pivot_n"),
        F.col("p.at").alias("pivot_at")), "shared", places)

    is_link = 100 * F.col("common") >= percent * (F.col("both") - F.col("common"))
    to_pivot = shared.where((F.col("node") != F.col("pivot")) & can_link(
        F.col("n"), F.col("at"), F.col("pivot_n"), F.col("pivot_at"), percent))
    to_pivot = to_pivot.select(*ordered_pair(F.col("node"), F.col("pivot"))).distinct()
    pairs = saved(likely_pairs(to_pivot, candidates, percent), "pairs", places)
    compared = pairs.count()
    measured = in_few_parts(measure_pairs(pairs, nodes, texts, width), compared).checkpoint()
    links = measured.where(is_link).select("a", "b")
    groups = connected_components(links, compared)

    # Regions that still hold several components: compare what is apart from the pivot's
    # component with all others, inside the window that distances to the pivot leave.
    distance = measured.select("a", "b", (1 - F.col("common") / (F.col("both") - F.col("common"))).alias("far"))
    grouped = shared.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = grouped.groupBy("region").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.max(F.when(F.col("node") == F.col("pivot"), F.col("component"))).alias("home")).where("low != high")
    pair = ordered_pair(F.col("node"), F.col("pivot"))
    open_ = in_few_parts(grouped.join(mixed.select("region", "home"), "region").withColumns({"a": pair[0], "b": pair[1]}).join(
        distance, ["a", "b"], "left").select(
        "region", "node", "n", "at", "component", (F.col("component") == F.col("home")).alias("home"),
        F.when(F.col("node") == F.col("pivot"), 0.0).otherwise(F.col("far")).alias("far")), places).checkpoint()
    x, y = open_.where("not home").alias("x"), open_.alias("y")
    reach = 1 - percent / 100 + 1e-9
    near = F.coalesce(F.abs(F.col("x.far") - F.col("y.far")) <= reach, F.lit(True))
    rest = x.join(y, F.col("x.region") == F.col("y.region")).where(
        (F.col("y.home") | (F.col("x.component") < F.col("y.component"))) & near & can_link(
            F.col("x.n"), F.col("x.at"), F.col("y.n"), F.col("y.at"), percent)).select(
        *ordered_pair(F.col("x.node"), F.col("y.node"))).distinct()
    rest = rest.join(measured, ["a", "b"], "left_anti")
    pairs = saved(likely_pairs(rest, candidates, percent), "pairs")
    links = links.unionByName(measure_pairs(pairs, nodes, texts, width).where(is_link).select("a", "b"))
    groups = connected_components(links, compared + pairs.count())

    labelled = nodes.select("node", "doc_id").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    known = labelled.join(least, "component").select("node", "component_id")
    return placed.select("doc_id", "n", "node").join(known, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def text_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of a folder's documents: four-word n-grams, 85 percent in common."""
    return link_documents(read_documents(spark, data_dir), width=4, percent=85)
