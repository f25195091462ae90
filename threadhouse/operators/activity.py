"""Activity aggregates per community, author and month.

All groupings here run as hash aggregations with a map-side partial step, so
a community or author holding a large share of all rows is reduced on every
task before the shuffle. Exact distinct counts are planned by Spark as an
aggregation on (keys, value) followed by a count, which spreads a hot key over
many tasks as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import (
    DELETED_AUTHOR,
    char_length,
    dump_month,
    epoch_to_time,
    hour_of_day,
    is_kept_author,
    month_key,
    utc_date,
    weekday,
)
from ..functions.records import REMOVED_BODIES
from ..functions.time import add_months_to_key, months_between_keys

LONG_TEXT = 256


def _dated(df: DataFrame) -> DataFrame:
    """Kept rows with a community id and a creation time."""
    return df.where(is_kept_author("author") & F.col("subreddit_id").isNotNull() & F.col("created_utc").isNotNull())


def monthly_commenters(comments: DataFrame) -> DataFrame:
    """Distinct kept commenters per non-NULL community id and month."""
    return _dated(comments).groupBy(
        "subreddit_id", month_key("created_utc").alias("date")
    ).agg(F.count_distinct("author").alias("unique_authors"))


def active_authors_trend(comments: DataFrame) -> DataFrame:
    """Monthly commenters with the figure of the calendar month just before.

    A window per community over its (at most one per month) aggregated rows
    finds the previous row; it counts only when it is exactly one month back.
    """
    monthly = monthly_commenters(comments)
    w = Window.partitionBy("subreddit_id").orderBy("date")
    prev_date = F.lag("date").over(w)
    prev_count = F.lag("unique_authors").over(w)
    previous = F.when(prev_date == add_months_to_key(F.col("date"), -1), prev_count)
    out = monthly.withColumn("previous_authors", previous)
    return out.select(
        "subreddit_id",
        "date",
        "unique_authors",
        "previous_authors",
        (F.col("unique_authors") - F.col("previous_authors")).alias("change"),
    )


def trending_communities(comments: DataFrame, top_n: int = 10) -> DataFrame:
    """Each month's communities with the largest growth in distinct commenters."""
    trend = active_authors_trend(comments).withColumn(
        "growth", F.col("unique_authors") - F.coalesce(F.col("previous_authors"), F.lit(0))
    )
    w = Window.partitionBy("date").orderBy(F.desc("growth"), F.desc("unique_authors"), F.asc("subreddit_id"))
    ranked = trend.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(top_n))
    return ranked.select("date", F.col("rank").cast("int").alias("rank"), "subreddit_id", "unique_authors", "growth")


def community_monthly_stats(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Posts, comments, distinct posters and commenters and score totals per community-month.

    Each side is aggregated on its own and the two small results are joined,
    instead of expanding every raw row once per distinct aggregate.
    """
    keys = ["subreddit_id", "date"]
    p = _dated(posts).withColumn("date", month_key("created_utc")).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_distinct("author").alias("unique_posters"),
        F.sum("score").alias("post_score"),
    )
    c = _dated(comments).withColumn("date", month_key("created_utc")).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_distinct("author").alias("unique_commenters"),
        F.sum("score").alias("comment_score"),
    )
    joined = p.join(c, on=keys, how="full_outer")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "subreddit_id",
        "date",
        F.coalesce("posts", zero).alias("posts"),
        F.coalesce("comments", zero).alias("comments"),
        F.coalesce("unique_posters", zero).alias("unique_posters"),
        F.coalesce("unique_commenters", zero).alias("unique_commenters"),
        F.coalesce("post_score", zero).alias("post_score"),
        F.coalesce("comment_score", zero).alias("comment_score"),
    )


def hourly_comment_activity(comments: DataFrame) -> DataFrame:
    """Comments, distinct commenters and mean score per community and UTC hour."""
    return _dated(comments).groupBy(
        "subreddit_id", hour_of_day("created_utc").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_distinct("author").alias("commenters"),
        F.avg(F.col("score").cast("double")).alias("mean_score"),
    )


def weekday_hour_density(posts: DataFrame) -> DataFrame:
    """Score per post (double) per community, ISO weekday and UTC hour."""
    agg = _dated(posts).groupBy(
        "subreddit_id", weekday("created_utc").alias("weekday"), hour_of_day("created_utc").alias("hour")
    ).agg(F.count(F.lit(1)).alias("posts"), F.sum("score").alias("score_sum"))
    return agg.select(
        "subreddit_id", "weekday", "hour", "posts",
        (F.col("score_sum").cast("double") / F.col("posts").cast("double")).alias("score_density"),
    )


def monthly_score_density(posts: DataFrame) -> DataFrame:
    """Truncated score per post per community (own id), month and UTC hour."""
    agg = _dated(posts).groupBy(
        "subreddit_id", month_key("created_utc").alias("date"), hour_of_day("created_utc").alias("hour")
    ).agg(F.count(F.lit(1)).alias("posts"), F.sum("score").alias("score_sum"))
    return agg.select("subreddit_id", "date", "hour", "posts", F.expr("score_sum div posts").alias("score_density"))


def deleted_content_share(comments: DataFrame) -> DataFrame:
    """Per community-month: comments, deleted authors, removed bodies and their share.

    Authors are not filtered here: deleted accounts are what is measured.
    """
    rows = comments.where(F.col("subreddit_id").isNotNull() & F.col("created_utc").isNotNull())
    agg = rows.groupBy("subreddit_id", month_key("created_utc").alias("date")).agg(
        F.count(F.lit(1)).alias("comments"),
        F.count(F.when(F.col("author") == F.lit(DELETED_AUTHOR), 1)).alias("deleted_authors"),
        F.count(F.when(F.col("body").isin(*REMOVED_BODIES), 1)).alias("removed_bodies"),
    )
    return agg.withColumn(
        "removed_share", F.col("removed_bodies").cast("double") / F.col("comments").cast("double")
    )


def text_length_audit(posts: DataFrame, comments: DataFrame, limit: int = LONG_TEXT) -> DataFrame:
    """Per community: rows, texts over ``limit`` code points and missing texts."""
    p = posts.where(F.col("subreddit_id").isNotNull()).select(
        "subreddit_id",
        F.lit(1).alias("is_post"),
        F.lit(0).alias("is_comment"),
        (char_length("title") > F.lit(limit)).cast("int").alias("long_title"),
        F.lit(0).alias("long_body"),
        F.col("title").isNull().cast("int").alias("null_text"),
    )
    c = comments.where(F.col("subreddit_id").isNotNull()).select(
        "subreddit_id",
        F.lit(0).alias("is_post"),
        F.lit(1).alias("is_comment"),
        F.lit(0).alias("long_title"),
        (char_length("body") > F.lit(limit)).cast("int").alias("long_body"),
        F.col("body").isNull().cast("int").alias("null_text"),
    )
    return p.unionByName(c).groupBy("subreddit_id").agg(
        F.sum("is_post").cast("bigint").alias("posts"),
        F.sum("is_comment").cast("bigint").alias("comments"),
        F.coalesce(F.sum("long_title"), F.lit(0)).cast("bigint").alias("long_titles"),
        F.coalesce(F.sum("long_body"), F.lit(0)).cast("bigint").alias("long_bodies"),
        F.sum("null_text").cast("bigint").alias("null_texts"),
    )


def community_name_history(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Every (id, name) pair with first and last dump month, rows and names per id."""
    cols = ["subreddit_id", "subreddit", "dump_file"]
    rows = posts.select(*cols).unionByName(comments.select(*cols)).where(
        F.col("subreddit_id").isNotNull() & F.col("subreddit").isNotNull()
    )
    month = F.regexp_extract("dump_file", r"(\d{4}-\d{2})", 1)
    pairs = rows.groupBy("subreddit_id", "subreddit").agg(
        F.min(month).alias("first_month"),
        F.max(month).alias("last_month"),
        F.count(F.lit(1)).alias("row_count"),
    )
    names = F.count(F.lit(1)).over(Window.partitionBy("subreddit_id"))
    return pairs.withColumn("names_for_id", names)


# --- authors ----------------------------------------------------------------


def author_activity_summary(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """One profile row per kept author across posts and comments."""
    cols = ["author", "name", "subreddit_id", "created_utc"]
    p = posts.where(is_kept_author("author")).select(*cols, F.lit(True).alias("is_post"))
    c = comments.where(is_kept_author("author")).select(*cols, F.lit(False).alias("is_post"))
    return p.unionByName(c).groupBy("author").agg(
        F.count_distinct(F.when(F.col("is_post"), F.col("name"))).alias("posts"),
        F.count_distinct(F.when(~F.col("is_post"), F.col("name"))).alias("comments"),
        F.count_distinct("subreddit_id").alias("communities"),
        epoch_to_time(F.min("created_utc")).alias("first_seen"),
        epoch_to_time(F.max("created_utc")).alias("last_seen"),
    )


def author_community_affinity(comments: DataFrame) -> DataFrame:
    """Comments, active months and last comment per (author, community)."""
    rows = comments.where(is_kept_author("author") & F.col("subreddit_id").isNotNull())
    return rows.groupBy("author", "subreddit_id").agg(
        F.count_distinct("name").alias("comments"),
        F.count_distinct(month_key("created_utc")).alias("months"),
        epoch_to_time(F.max("created_utc")).alias("last_comment"),
    )


def _author_months(comments: DataFrame) -> DataFrame:
    """Per kept author, the set of UTC months with a comment (at most one per month)."""
    rows = comments.where(is_kept_author("author") & F.col("created_utc").isNotNull())
    return rows.groupBy("author").agg(F.collect_set(month_key("created_utc")).alias("months"))


def new_authors_per_month(comments: DataFrame) -> DataFrame:
    """First-time and all active commenters per month."""
    per_author = _author_months(comments)
    exploded = per_author.select(
        F.array_min("months").alias("first_month"), F.explode("months").alias("date")
    )
    return exploded.groupBy("date").agg(
        F.count(F.when(F.col("first_month") == F.col("date"), 1)).alias("new_authors"),
        F.count(F.lit(1)).alias("active_authors"),
    )


def author_retention_cohorts(comments: DataFrame) -> DataFrame:
    """Authors of each first-comment cohort who comment again k months later.

    Each author's set of active months is bounded by the number of months in
    the archive, so collecting it per author stays small even for the busiest
    accounts; cohorts are then counted with a plain aggregation.
    """
    per_author = _author_months(comments)
    exploded = per_author.select(
        F.array_min("months").alias("cohort"), F.explode("months").alias("month")
    ).select("cohort", months_between_keys(F.col("cohort"), F.col("month")).alias("months_since"))
    counts = exploded.groupBy("cohort", "months_since").agg(F.count(F.lit(1)).alias("authors"))
    size = F.max(F.when(F.col("months_since") == F.lit(0), F.col("authors"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", size)


def top_commenters_per_month(comments: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` authors with most distinct comments in each month."""
    rows = comments.where(is_kept_author("author") & F.col("created_utc").isNotNull())
    counts = rows.groupBy(month_key("created_utc").alias("date"), "author").agg(
        F.count_distinct("name").alias("comments")
    )
    w = Window.partitionBy("date").orderBy(F.desc("comments"), F.asc("author"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(k))
    return ranked.select("date", F.col("rank").cast("int").alias("rank"), "author", "comments")


def posters_who_comment(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per community-month, authors who both posted and commented, or did only one."""
    keys = ["subreddit_id", "date", "author"]
    p = _dated(posts).select("subreddit_id", month_key("created_utc").alias("date"), "author",
                             F.lit(1).alias("posted"), F.lit(0).alias("commented"))
    c = _dated(comments).select("subreddit_id", month_key("created_utc").alias("date"), "author",
                                F.lit(0).alias("posted"), F.lit(1).alias("commented"))
    per_author = p.unionByName(c).groupBy(*keys).agg(
        F.max("posted").alias("posted"), F.max("commented").alias("commented")
    )
    return per_author.groupBy("subreddit_id", "date").agg(
        F.count(F.when((F.col("posted") == 1) & (F.col("commented") == 1), 1)).alias("both"),
        F.count(F.when((F.col("posted") == 1) & (F.col("commented") == 0), 1)).alias("only_posted"),
        F.count(F.when((F.col("posted") == 0) & (F.col("commented") == 1), 1)).alias("only_commented"),
    )


def active_authors_revisions(comments: DataFrame) -> DataFrame:
    """How each community's monthly active authors grew as later dumps brought late comments.

    An author counts from the first dump that holds a comment of theirs for the month, so
    every figure is a running total over dumps: ``subreddit_id, date, as_of, unique_authors, change``.
    """
    rows = comments.where(is_kept_author("author") & F.col("subreddit_id").isNotNull() & F.col("created_utc").isNotNull())
    first = rows.groupBy("subreddit_id", month_key("created_utc").alias("date"), "author").agg(
        F.min(dump_month("dump_file")).alias("as_of"))
    added = first.groupBy("subreddit_id", "date", "as_of").agg(F.count("*").alias("change"))
    so_far = Window.partitionBy("subreddit_id", "date").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    return added.select("subreddit_id", "date", "as_of", F.sum("change").over(so_far).alias("unique_authors"), "change")


#: Days that a spike is compared with, and that a community must have existed before one.
SPIKE_DAYS = 28


def activity_spikes(comments: DataFrame, min_comments: int = 10, factor: int = 3) -> DataFrame:
    """Days with at least ``factor`` times the usual comments of a community, and the busiest thread.

    Usual is the daily average of the ``SPIKE_DAYS`` days before, days without comments
    included. Each comment counts once a day, however often its record is repeated.
    """
    rows = comments.where(F.col("subreddit_id").isNotNull() & F.col("created_utc").isNotNull()).select(
        "subreddit_id", utc_date("created_utc").alias("day"), "link_id", "name")
    before = Window.partitionBy("subreddit_id").orderBy(F.unix_date("day"))
    daily = rows.groupBy("subreddit_id", "day").agg(F.count_distinct("name").alias("comments")).withColumns({
        "previous_comments": F.coalesce(F.sum("comments").over(before.rangeBetween(-SPIKE_DAYS, -1)), F.lit(0)),
        "first_day": F.min("day").over(Window.partitionBy("subreddit_id"))})
    spikes = daily.where((F.col("comments") >= min_comments) & (F.datediff("day", "first_day") >= SPIKE_DAYS) & (
        SPIKE_DAYS * F.col("comments") >= factor * F.col("previous_comments"))).drop("first_day")
    # Threads are counted on those days only.
    threads = rows.where("link_id IS NOT NULL").join(spikes.select("subreddit_id", "day"), ["subreddit_id", "day"]).groupBy(
        "subreddit_id", "day", "link_id").agg(F.count_distinct("name").alias("n"))
    busiest = threads.groupBy("subreddit_id", "day").agg(F.min(F.struct((-F.col("n")).alias("n"), "link_id")).alias("top"))
    return spikes.join(busiest, ["subreddit_id", "day"], "left").select(
        "subreddit_id", "day", "comments", "previous_comments", F.col("top.link_id").alias("submission_id"),
        F.coalesce(-F.col("top.n"), F.lit(0)).alias("thread_comments"))
