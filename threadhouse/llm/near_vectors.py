"""Near-duplicate embeddings through spherical-cap filters.

Filters are directions made of one codeword for each half of the coordinates (random
product codes, each after a rotation of its own). A vector belongs to every filter whose direction it exceeds a
threshold on; these are listed half by half without trying all directions. Close
vectors share filters almost surely, unrelated ones hardly ever, and vectors that
share a filter are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadhouse.llm.columns import drop_clashing
from threadhouse.llm.components import connected_components
from threadhouse.session import ensure_checkpoint_dir
from threadhouse.workers import ship_by_value

ship_by_value(__name__)

#: 12 codes of 32 * 32 filters; a vector exceeds CAP standard deviations on about 26
#: of them, and misses a neighbour of cosine 0.93 on all of them in about 1 of 400 cases.
CODES, CODEWORDS, CAP = 12, 32, 2.8
#: With fewer dimensions directions can't tell vectors apart; one filter takes all.
FEWEST_DIMENSIONS = 16
#: A filter with more vectors is compared in pairs of parts of about this many.
PART = 512
KEY = ["label", "dims", "filter", "one", "two"]


def product_codes(dims: int, seed: int = 7) -> list[tuple[np.ndarray, np.ndarray]]:
    """Unit codewords for both halves of the coordinates, for each code."""
    draw, codes = np.random.default_rng([seed, dims]), []
    for _ in range(CODES):
        turn = np.linalg.qr(draw.normal(size=(dims, dims)))[0]
        halves = []
        for half in np.array_split(np.arange(dims), 2):
            words = draw.normal(size=(CODEWORDS, len(half)))
            halves.append((words / np.linalg.norm(words, axis=1, keepdims=True)) @ turn[half])
        codes.append(tuple(halves))
    return codes


def exceeding_filters(vectors: np.ndarray, codes: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """For each unit vector, all filters it exceeds the cap on, in order.

    First codewords that can't reach the cap with the best second one are given up early.
    """
    cap, owners, filters = CAP * np.sqrt(2 / vectors.shape[1]), [], []
    for k, (one, two) in enumerate(codes):
        first, second = vectors @ one.T, vectors @ two.T
        row, i = np.nonzero(first >= cap - second.max(1, keepdims=True))
        at, j = np.nonzero(first[row, i][:, None] + second[row] >= cap)
        owners.append(row[at])
        filters.append((k * CODEWORDS + i[at]) * CODEWORDS + j)
    owner, listed = np.concatenate(owners), np.concatenate(filters).astype(np.int32)
    order = np.lexsort((listed, owner))
    return np.split(listed[order], np.cumsum(np.bincount(owner, minlength=len(vectors)))[:-1])


def add_filters(classes: DataFrame, wide: bool) -> DataFrame:
    """Pack every vector and list its filters."""
    kind = "<f8" if wide else "<f4"

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes: dict[int, list] = {}
        for frame in frames:
            for dims, group in frame.groupby(frame["embedding"].map(len)):
                exact = np.stack(group["embedding"].to_numpy()).astype(np.float64)
                unit = exact / np.abs(exact).max(1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                if dims < FEWEST_DIMENSIONS:
                    filters = [np.zeros(1, np.int32)] * len(group)
                else:
                    codes[dims] = codes.get(dims) or product_codes(dims)
                    filters = exceeding_filters(unit, codes[dims])
                yield pd.DataFrame({
                    "label": group["label"], "dims": dims, "node": group["node"], "copies": group["copies"],
                    "vector": [v.astype(kind).tobytes() for v in exact], "filters": filters})

    return classes.select("label", "node", "copies", "embedding").mapInPandas(
        scan, "label string, dims int, node long, copies long, vector binary, filters array<int>")


def link_group(group: pd.DataFrame, kind: str, least_cosine: float) -> pd.DataFrame | None:
    """Links within one filter (or between two parts of it): counts, and a tree of them.

    A pair that also shares a smaller filter is counted there.
    """
    vectors = np.frombuffer(b"".join(group["vector"]), dtype=kind).reshape(len(group), -1).astype(np.float64)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = vectors @ vectors.T >= least_cosine
    np.fill_diagonal(linked, False)
    if group["one"].iat[0] != group["two"].iat[0]:
        part = group["part"].to_numpy()
        linked &= part[:, None] != part[None, :]
    rows = np.flatnonzero(linked.any(1))
    if not len(rows):
        return None
    linked, node, copies = linked[np.ix_(rows, rows)], group["node"].to_numpy()[rows], group["copies"].to_numpy()[rows]
    lists, here = [group["filters"].iat[r] for r in rows], group["filter"].iat[0]
    owner = np.repeat(np.arange(len(rows)), [len(x) for x in lists])
    flat = np.concatenate(lists)
    owner, flat = owner[flat < here], flat[flat < here]
    _, place, count = np.unique(flat, return_inverse=True, return_counts=True)
    shared = count[place] > 1
    _, place = np.unique(place[shared], return_inverse=True)
    holds = np.zeros((len(rows), place.max(initial=-1) + 1), dtype=np.float32)
    holds[owner[shared], place] = 1
    links = (linked & ~(holds @ holds.T > 0)) @ copies
    root = np.arange(len(rows))
    while True:
        least = np.minimum(root, np.where(linked, root[None, :], len(rows)).min(1))
        if (least == root).all():
            return pd.DataFrame({"node": node, "root": node[root], "links": links})
        root = least


def compare_filters(members: DataFrame, kind: str, least_cosine: float) -> DataFrame:
    """Compare the vectors of each filter; ``members`` come sorted by KEY."""

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for frame in frames:
            frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            changes = np.flatnonzero((frame[KEY] != frame[KEY].shift()).any(axis=1).to_numpy())
            rest = frame.iloc[changes[-1] :] if len(changes) else None
            yield from done([frame.iloc[a:b] for a, b in zip(changes[:-1], changes[1:], strict=True)])
        yield from done([] if rest is None else [rest])

    def done(groups: list[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [x for x in (link_group(g, kind, least_cosine) for g in groups if len(g) > 1) if x is not None]
        if found:
            yield pd.concat(found)

    return members.mapInPandas(compare, "node long, root long, links long")


def link_vectors(table: DataFrame, least_cosine: float = 0.93) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to every row of vectors.

    Rows link when they have the same label and at least ``least_cosine``. Vectors
    or labels that are null, and vectors that are empty, zero or hold null or
    non-finite components, link with nothing. Equal vectors are compared once and
    counted as many. ``component_id`` is the least ``vec_id`` reachable; only that
    row is kept. Input columns named like an added column are replaced.
    """
    ensure_checkpoint_dir(table.sparkSession)
    table = drop_clashing(table, ["n_links", "component_id", "kept", "node", "copies"])
    wide = dict(table.dtypes)["embedding"] != "array<float>"
    sound = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.coalesce(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0), F.lit(False))
    valid = table.where(sound)
    classes = valid.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    listed = add_filters(classes.withColumn("label", F.col("label").cast("string")), wide).checkpoint()

    # Only ids are moved to find filters with company and to split large ones.
    members = listed.select("label", "dims", "node", F.explode("filters").alias("filter"))
    sizes = members.groupBy("label", "dims", "filter").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"), F.count("*").alias("n"))
    paired = members.join(sizes.where("n > 1"), ["label", "dims", "filter"]).withColumn(
        "part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "node", "label", "dims", "filter", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"), "part")
    paired = paired.join(listed.select("label", "dims", "node", "copies", "vector", "filters"), ["label", "dims", "node"])
    found = compare_filters(paired.repartition(*KEY).sortWithinPartitions(*KEY), "<f8" if wide else "<f4", least_cosine).checkpoint()

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("node", "root"))
    known = classes.join(links, "node", "left").join(groups, "node", "left").select(
        F.col("label").alias("_label"), F.col("embedding").alias("_vector"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    linked = valid.join(known, (F.col("label") == F.col("_label")) & (F.col("embedding") == F.col("_vector"))).drop("_label", "_vector")
    alone = table.where(~sound).withColumns({"n_links": F.lit(0).cast("long"), "component_id": F.col("vec_id").cast("long")})
    return linked.unionByName(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def vector_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of every vector in a folder's ``embeddings``."""
    table = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")
    return link_vectors(table).select("vec_id", "n_links", "component_id", "kept")
