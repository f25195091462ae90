"""The two community reports and the ranked monthly table.

Report 1 (score density): total post score divided by post count, per
community and hour of day, over all history. Report 2 (active authors):
distinct commenters per community and month, labelled with community names.

Both reports aggregate the large fact side *before* joining the dimension:
partial sums and counts per (subreddit_id, hour) shrink billions of posts to
at most 24 rows per community, so the join and the final grouping handle a
small table whatever the fact volume. Sums and counts re-aggregate exactly,
which keeps the pooled row for posts that match no dimension row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import is_kept_author, month_key


def score_density(hours: DataFrame, dimension: DataFrame, exact: bool = False) -> DataFrame:
    """Report 1 from ``submission_hours`` rows and a community dimension.

    Each post matches every dimension row with its (non-NULL) community id; a
    post matching none is pooled under a NULL id and name. The density is the
    sum of scores over the number of posts, truncated toward zero, or a double
    when ``exact``. Posts with a NULL score count in the divisor; a group with
    no score at all gets NULL.
    """
    partial = hours.groupBy("subreddit_id", "hour").agg(
        F.sum("score").alias("score_sum"),
        F.count(F.lit(1)).alias("posts"),
    )
    dim = dimension.select(
        F.col("subreddit_id").alias("dim_id"), F.col("subreddit").alias("dim_name")
    ).where(F.col("dim_id").isNotNull())
    labelled = partial.join(dim, partial["subreddit_id"] == dim["dim_id"], "left")
    totals = labelled.groupBy("dim_id", "dim_name", "hour").agg(
        F.sum("score_sum").alias("score_sum"),
        F.sum("posts").alias("posts"),
    )
    if exact:
        density = (F.col("score_sum").cast("double") / F.col("posts").cast("double"))
    else:
        density = F.expr("score_sum div posts")
    return totals.select(
        F.col("hour"),
        density.alias("score_density"),
        F.col("dim_id").alias("subreddit_id"),
        F.col("dim_name").alias("subreddit"),
    )


def monthly_active_authors(comments: DataFrame) -> DataFrame:
    """Exact distinct kept commenters per comment community id and UTC month.

    NULL ids and NULL months are groups of their own. Spark plans the distinct
    count as an aggregation on (id, month, author) followed by a count, so a
    community holding a large share of all comments is spread over many tasks.
    """
    kept = comments.where(is_kept_author("author"))
    return kept.groupBy(
        F.col("subreddit_id"), month_key("created_utc").alias("date")
    ).agg(F.count_distinct("author").alias("unique_authors"))


def label_monthly(monthly: DataFrame, dimension: DataFrame) -> DataFrame:
    """Report 2: every monthly row, once per dimension row sharing its id.

    The dimension is de-duplicated first. A monthly row with no matching
    dimension row keeps a NULL id and name (the dimension's columns are output).
    """
    dim = dimension.select(
        F.col("subreddit_id").alias("dim_id"), F.col("subreddit").alias("dim_name")
    ).where(F.col("dim_id").isNotNull()).distinct()
    joined = monthly.join(dim, monthly["subreddit_id"] == dim["dim_id"], "left")
    return joined.select(
        F.col("dim_id").alias("subreddit_id"),
        F.col("dim_name").alias("subreddit"),
        F.col("date"),
        F.col("unique_authors"),
    )


def _month_order():
    return Window.partitionBy("date").orderBy(
        F.desc("unique_authors"), F.asc_nulls_last("subreddit_id")
    )


def rank_subreddits(monthly: DataFrame, top_n: int | None = None) -> DataFrame:
    """Number communities within each month by active authors, highest first.

    Ties are broken by community id, NULL last, so ranks are stable. With
    ``top_n`` only the first ``top_n`` of each month are kept; Spark then
    applies a partial per-month limit before the shuffle.
    """
    ranked = monthly.withColumn("rank", F.row_number().over(_month_order()))
    if top_n is not None:
        ranked = ranked.where(F.col("rank") <= F.lit(top_n))
    return ranked


def monthly_leaderboard(monthly: DataFrame) -> DataFrame:
    """All monthly rows, by month (NULL last), then activity, then id (NULL last)."""
    return monthly.orderBy(
        F.asc_nulls_last("date"), F.desc("unique_authors"), F.asc_nulls_last("subreddit_id")
    )


def best_hours(density: DataFrame) -> DataFrame:
    """Per (subreddit_id, subreddit) the hour with the greatest density, ties to the smallest hour."""
    rows = density.where(F.col("hour").isNotNull() & F.col("score_density").isNotNull())
    # Structs compare field by field: greatest density first, then smallest hour.
    best = rows.groupBy("subreddit_id", "subreddit").agg(
        F.max(F.struct(F.col("score_density"), (-F.col("hour")).alias("neg_hour"))).alias("best")
    )
    return best.select(
        "subreddit_id",
        "subreddit",
        (-F.col("best.neg_hour")).cast("int").alias("best_hour"),
        F.col("best.score_density").alias("score_density"),
    )
