"""Approximate reports: one pass, bounded memory, stated error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import is_kept_author, month_key
from ..operators import sketches
from ..session import use_utc
from ..sources.tables import read_comments


def approx_monthly_active_authors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct commenters per community and month (HyperLogLog++, 1% error)."""
    use_utc(spark)
    kept = read_comments(spark, data_dir, ["author", "created_utc", "subreddit_id"]).where(is_kept_author("author"))
    est = sketches.approx_distinct(kept, ["subreddit_id", month_key("created_utc").alias("date")], "author")
    return est.select("subreddit_id", "date", F.col("approx").alias("approx_authors"))


def approx_score_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of comment scores per community."""
    rows = read_comments(spark, data_dir, ["author", "score", "subreddit_id"]).where(
        is_kept_author("author") & F.col("score").isNotNull() & F.col("subreddit_id").isNotNull()
    )
    q = sketches.approx_quantiles(rows, ["subreddit_id"], "score", [0.5, 0.9])
    return q.select("subreddit_id", "row_count", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_heavy_commenters_job(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Authors who wrote more than ``share`` of all kept comments, found in one bounded pass."""
    kept = read_comments(spark, data_dir, ["author"]).where(is_kept_author("author"))
    hh = sketches.heavy_hitters(kept, "author", share)
    return hh.select(F.col("item").alias("author"), F.col("approx").alias("approx_comments"))
