"""Exact integer k-means over vectors, with distances to fixed pivots saved once.

A vector's distances to a few pivots never change. The difference between its distance to a
pivot and a centroid's distance to that pivot is a lower bound of their distance, so most
rounds need exact distances only for the centroids whose bound stays below the nearest one
found so far. All sums are whole numbers: neither row order nor partitions change a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadhouse.llm.columns import drop_clashing
from threadhouse.session import new_run_dir
from threadhouse.workers import ship_by_value

ship_by_value(__name__)

#: Vector components are multiplied by this and rounded down.
SCALE = 256
#: Whole components beyond this could overflow a squared distance.
LARGEST = 2 ** 27
PIVOTS = 16
ADDED = ["cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]


def whole_vector(vector: Column, dims: int) -> Column:
    """The vector in whole numbers; null unless it has ``dims`` finite components."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    usable = (F.size(vector) == dims) & F.forall(wide, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(wide, lambda x: F.floor(x * SCALE).cast("long")))


def distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Distance of every vector to every point, as floats."""
    return np.stack([np.sqrt(((vectors - p) ** 2).sum(1, dtype=np.float64)) for p in points], axis=1)


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and exact squared distance of every vector's nearest centroid; ties go to the smaller number."""
    between = distances(centroids, pivots)
    bound = np.zeros((len(vectors), len(centroids)))
    for pivot in range(len(pivots)):
        np.maximum(bound, np.abs(to_pivots[:, pivot, None] - between[:, pivot]), out=bound)
    bound = bound * (1 - 1e-9) - 1e-6  # rounding must never rule out the nearest
    cluster = bound.argmin(1)
    best = ((vectors - centroids[cluster]) ** 2).sum(1)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero((np.maximum(bound[:, number], 0) ** 2 <= best) & (cluster != number))
        exact = ((vectors[rows] - centroid) ** 2).sum(1)
        closer = (exact < best[rows]) | ((exact == best[rows]) & (number < cluster[rows]))
        best[rows[closer]], cluster[rows[closer]] = exact[closer], number
    return cluster, best


def _matrix(column: pd.Series, dims: int) -> np.ndarray:
    return np.stack(column.to_numpy()) if len(column) else np.zeros((0, dims))


def _assign(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> DataFrame:
    """``table`` with ``_near``: the nearest centroid and its squared distance."""
    dims = centroids.shape[1]

    @F.pandas_udf("cluster int, distance long")
    def near(vector: pd.Series, to_pivots: pd.Series) -> pd.DataFrame:
        found = nearest(_matrix(vector, dims), _matrix(to_pivots, len(pivots)), centroids, pivots)
        return pd.DataFrame(dict(zip(("cluster", "distance"), found, strict=True)))

    return table.withColumn("_near", near("_vector", "_to_pivots"))


def _moved(assigned: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the rounded-down mean of its vectors; one without vectors stays."""
    sums = [F.sum(F.col("_vector")[i]) for i in range(centroids.shape[1])]
    moved = centroids.copy()
    for cluster, size, *totals in assigned.groupBy("_near.cluster").agg(F.count("*"), *sums).collect():  # one row a centroid
        moved[cluster] = [total // size for total in totals]
    return moved


def cluster_vectors(table: DataFrame, k: int = 40, rounds: int = 5, dims: int = 64, seed: int = 2, pivots: int = PIVOTS,
                    key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Add each vector's cluster and squared distance, with figures of the cluster and of the whole.

    ``k`` vectors chosen by a hash of ``seed`` and key are the first centroids (all of them if there
    are fewer); ``rounds`` times they move to their vectors' mean. Rows whose vector is null, has
    another length than ``dims`` or a null or non-finite component are left out. Repeated rows count
    each. Input columns named like an added column are replaced; an empty table stays empty.
    Components beyond 524,288 raise an error, since their distances don't fit 64 bits.
    """
    spark = table.sparkSession
    rows = drop_clashing(table, [*ADDED, "_vector", "_to_pivots", "_near"]).withColumn("_vector", whole_vector(F.col(vector), dims))
    large = F.exists("_vector", lambda x: F.abs(x) > LARGEST)
    rows = rows.where("_vector IS NOT NULL").withColumn("_vector", F.when(
        large, F.raise_error(F.lit(f"a vector component times {SCALE} exceeds {LARGEST}"))).otherwise(F.col("_vector")))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    first = rows.select(drawn.alias("hash"), "_vector").orderBy("hash", "_vector").limit(max(k, pivots)).collect()
    start = np.array([r["_vector"] for r in first], dtype=np.int64).reshape(-1, dims)
    centroids, fixed = start[:k], start[:pivots]

    @F.pandas_udf("array<double>")
    def measure(column: pd.Series) -> pd.Series:
        return pd.Series(list(distances(_matrix(column, dims), fixed)), dtype=object)

    folder = new_run_dir(spark, "pivot-table")
    rows.withColumn("_to_pivots", measure("_vector")).write.parquet(f"{folder}/vectors")
    saved = spark.read.parquet(f"{folder}/vectors")
    for _ in range(rounds):
        centroids = _moved(_assign(saved, centroids, fixed), centroids)
    _assign(saved, centroids, fixed).drop("_vector", "_to_pivots").write.parquet(f"{folder}/clusters")
    assigned = spark.read.parquet(f"{folder}/clusters").select("*", "_near.*").drop("_near")

    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    digest = [F.sha2(F.lit(",".join(map(str, c))), 256) for c in centroids.tolist()]
    figures = F.array(*[F.struct(
        F.lit(inertia.get(number, 0)).cast("long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        d.alias("centroid_sha256")) for number, d in enumerate(digest)])
    if not digest:
        figures = F.array().cast("array<struct<cluster_inertia:long,inertia:long,centroid_sha256:string>>")
    return assigned.withColumn("_figures", F.get(figures, "cluster")).select("*", "_figures.*").drop("_figures")


def cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every usable vector of the ``embeddings`` of a folder."""
    table = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")
    return cluster_vectors(table).select("vec_id", *ADDED)
