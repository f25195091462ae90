"""Author and community dimensions: builds, deltas and upserts.

Plain Parquet has no MERGE, so an upsert is expressed as an anti join that
removes target rows whose key appears in the delta, followed by a union with
the delta. Keys compare with plain equality, so NULL keys never match and
such target rows are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import author_id
from .cleaning import drop_deleted_authors


def build_authors(*record_frames: DataFrame) -> DataFrame:
    """Distinct kept author names over the given record tables, with their ids."""
    names = None
    for df in record_frames:
        part = drop_deleted_authors(df).select("author")
        names = part if names is None else names.unionByName(part)
    return names.distinct().select("author", author_id("author").alias("author_id"))


def build_subreddits(*record_frames: DataFrame) -> DataFrame:
    """Distinct (subreddit, subreddit_id) pairs of kept rows; NULL is a value."""
    pairs = None
    for df in record_frames:
        part = drop_deleted_authors(df).select("subreddit", "subreddit_id")
        pairs = part if pairs is None else pairs.unionByName(part)
    return pairs.distinct()


def distinct_subreddits(dimension: DataFrame) -> DataFrame:
    """Remove exact repeated rows from a community dimension (NULL equals NULL)."""
    return dimension.select("subreddit", "subreddit_id").distinct()


def delete_matching(target: DataFrame, delta: DataFrame, keys) -> DataFrame:
    """Target rows whose key equals no delta key (``DELETE ... USING``).

    Equality is SQL equality, so a NULL key in either table never matches.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    delta_keys = delta.select(*keys).where(
        F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys))
    ).distinct()
    return target.join(delta_keys, on=keys, how="left_anti").select(*target.columns)


def upsert(target: DataFrame, delta: DataFrame, keys) -> DataFrame:
    """Delete-then-insert merge of a delta into a target on ``keys``."""
    return delete_matching(target, delta, keys).unionByName(delta.select(*target.columns))


def upsert_authors(target: DataFrame, delta: DataFrame) -> DataFrame:
    """Replace author rows by ``author_id``; the delta is inserted whole."""
    return upsert(target.select("author", "author_id"), delta.select("author", "author_id"), "author_id")


def upsert_subreddits(target: DataFrame, delta: DataFrame) -> DataFrame:
    """Replace community rows by ``subreddit_id``; repeats in the target stay as they are."""
    return upsert(
        target.select("subreddit", "subreddit_id"),
        delta.select("subreddit", "subreddit_id"),
        "subreddit_id",
    )


def merge_communities(current: DataFrame, delta: DataFrame) -> DataFrame:
    """Merge distinct dated community pairs; per id the pairs of the latest ``month`` stay.

    Equal months are joined, so a month may arrive in parts, in any order and repeatedly.
    Rows with a NULL id never match and accumulate; a NULL month is earlier than any other.
    """
    has_id = F.col("subreddit_id").isNotNull()
    newest = delta.where(has_id).groupBy("subreddit_id").agg(F.max("month").alias("newest"))
    held = current.where(has_id).groupBy("subreddit_id").agg(F.max("month").alias("held"))
    arriving = delta.join(newest, "subreddit_id", "left").join(held, "subreddit_id", "left").where(
        ~has_id | ((F.col("month") == F.col("newest")) & (F.col("held").isNull() | (F.col("month") >= F.col("held"))))
    ).select(*current.columns)
    kept = current.join(newest, "subreddit_id", "left").where(
        ~has_id | F.col("newest").isNull() | (F.col("month") >= F.col("newest"))).select(*current.columns)
    # A replayed batch brings rows that are there already.
    same = [F.col(f"k.{c}").eqNullSafe(F.col(f"n.{c}")) for c in current.columns]
    return kept.alias("k").join(arriving.alias("n"), same, "left_anti").unionByName(arriving)


def attach_author_id(fact: DataFrame, authors: DataFrame) -> DataFrame:
    """Swap ``author`` for the dimension's ``author_id`` by an inner join.

    Rows whose author is missing from the dimension are dropped. Exact repeated
    dimension rows are removed first so they cannot multiply the facts.
    """
    dim = authors.select("author", "author_id").distinct()
    return fact.join(dim, on="author", how="inner").drop("author")
