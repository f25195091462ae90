"""Star-schema jobs: facts, dimensions, record filters and dimension merges.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the archive
tables as Parquet, and returns a DataFrame. The ``*_SQL`` constants state the
same results in DuckDB SQL over views named like the tables; the test suite
checks each job against its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import epoch_to_time
from ..operators import cleaning, dimensions
from ..operators.quality import latest_versions
from ..session import use_utc
from ..sources.tables import POST_COLUMNS, read_comments, read_posts, read_snapshot

DEFAULT_MONTH = "2017-06"

# --- facts -----------------------------------------------------------------


def submission_fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept post records as the submission fact table."""
    use_utc(spark)
    posts = read_posts(spark, data_dir, ["author", "created_utc", "name", "num_comments", "score", "subreddit_id"])
    return cleaning.submission_fact(posts)


SUBMISSION_FACT_SQL = """
SELECT make_timestamp(created_utc * 1000000) AS time, name AS submission_id,
       num_comments, score, subreddit_id, 't2_' || author AS author_id
FROM post_records
WHERE author IS NOT NULL AND author <> '[deleted]'
"""


def comment_fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept comment records as the comment fact table."""
    use_utc(spark)
    comments = read_comments(
        spark, data_dir, ["author", "created_utc", "link_id", "name", "parent_id", "score", "subreddit_id"]
    )
    return cleaning.comment_fact(comments)


COMMENT_FACT_SQL = """
SELECT make_timestamp(created_utc * 1000000) AS time, link_id AS submission_id,
       name AS comment_id, parent_id, score, subreddit_id, 't2_' || author AS author_id
FROM comment_records
WHERE author IS NOT NULL AND author <> '[deleted]'
"""

# --- dimensions ------------------------------------------------------------


def author_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct kept author of posts and comments with its author id."""
    use_utc(spark)
    return dimensions.build_authors(
        read_posts(spark, data_dir, ["author"]), read_comments(spark, data_dir, ["author"])
    )


AUTHOR_DIMENSION_SQL = """
SELECT DISTINCT author, 't2_' || author AS author_id FROM (
  SELECT author FROM post_records WHERE author IS NOT NULL AND author <> '[deleted]'
  UNION ALL
  SELECT author FROM comment_records WHERE author IS NOT NULL AND author <> '[deleted]')
"""


def community_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct (subreddit, subreddit_id) pair of kept posts and comments."""
    use_utc(spark)
    cols = ["author", "subreddit", "subreddit_id"]
    return dimensions.build_subreddits(read_posts(spark, data_dir, cols), read_comments(spark, data_dir, cols))


COMMUNITY_DIMENSION_SQL = """
SELECT DISTINCT subreddit, subreddit_id FROM (
  SELECT subreddit, subreddit_id FROM post_records WHERE author IS NOT NULL AND author <> '[deleted]'
  UNION ALL
  SELECT subreddit, subreddit_id FROM comment_records WHERE author IS NOT NULL AND author <> '[deleted]')
"""


def attach_author_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment facts whose author also posted, with the posters' author ids.

    The dimension is built from posts only, so comments by people who never
    posted are dropped by the inner join.
    """
    use_utc(spark)
    authors = dimensions.build_authors(read_posts(spark, data_dir, ["author"]))
    comments = cleaning.drop_deleted_authors(
        read_comments(spark, data_dir, ["author", "created_utc", "link_id", "name", "parent_id", "score", "subreddit_id"])
    )
    joined = dimensions.attach_author_id(comments, authors)
    return joined.select(
        epoch_to_time("created_utc").alias("time"),
        F.col("link_id").alias("submission_id"),
        F.col("name").alias("comment_id"),
        "parent_id",
        "score",
        "subreddit_id",
        "author_id",
    )


ATTACH_AUTHOR_ID_SQL = """
WITH authors AS (
  SELECT DISTINCT author, 't2_' || author AS author_id FROM post_records
  WHERE author IS NOT NULL AND author <> '[deleted]')
SELECT make_timestamp(c.created_utc * 1000000) AS time, c.link_id AS submission_id,
       c.name AS comment_id, c.parent_id, c.score, c.subreddit_id, a.author_id
FROM comment_records c JOIN authors a ON c.author = a.author
WHERE c.author IS NOT NULL AND c.author <> '[deleted]'
"""

# --- record filters and projections ----------------------------------------


def drop_deleted_authors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post records without deleted or missing authors, all columns unchanged."""
    return cleaning.drop_deleted_authors(read_posts(spark, data_dir, list(POST_COLUMNS)))


DROP_DELETED_AUTHORS_SQL = """
SELECT name, dump_file, author, created_utc, retrieved_on, score, num_comments,
       subreddit, subreddit_id, title
FROM post_records WHERE author IS NOT NULL AND author <> '[deleted]'
"""


def limit_text_length_job(spark: SparkSession, data_dir: str, max_len: int = 256) -> DataFrame:
    """Comment records whose body is present and at most ``max_len`` code points."""
    comments = spark.read.parquet(f"{data_dir.rstrip('/')}/comment_records.parquet")
    return cleaning.limit_text_length(comments, "body", max_len).select(
        "name", "dump_file", "author", "created_utc", "retrieved_on", "score",
        "subreddit", "subreddit_id", "link_id", "parent_id", "body",
    )


LIMIT_TEXT_LENGTH_SQL = """
SELECT name, dump_file, author, created_utc, retrieved_on, score, subreddit,
       subreddit_id, link_id, parent_id, body
FROM comment_records WHERE body IS NOT NULL AND length(body) <= 256
"""


def submission_hours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept posts reduced to hour, score, id and community."""
    return cleaning.submission_hours(read_posts(spark, data_dir, ["author", "created_utc", "score", "name", "subreddit_id"]))


SUBMISSION_HOURS_SQL = """
SELECT CAST(hour(make_timestamp(created_utc * 1000000)) AS INTEGER) AS hour, score,
       name AS submission_id, subreddit_id
FROM post_records WHERE author IS NOT NULL AND author <> '[deleted]'
"""


def epoch_to_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creation and retrieval times of kept posts as day-first UTC text."""
    use_utc(spark)
    posts = cleaning.drop_deleted_authors(read_posts(spark, data_dir, ["author", "name", "created_utc", "retrieved_on"]))
    return posts.select(
        F.col("name").alias("submission_id"),
        epoch_to_time("created_utc", as_text=True).alias("created_text"),
        epoch_to_time("retrieved_on", as_text=True).alias("retrieved_text"),
    )


EPOCH_TO_TEXT_SQL = """
SELECT name AS submission_id,
       strftime(make_timestamp(created_utc * 1000000), '%d/%m/%Y %H:%M:%S') AS created_text,
       strftime(make_timestamp(retrieved_on * 1000000), '%d/%m/%Y %H:%M:%S') AS retrieved_text
FROM post_records WHERE author IS NOT NULL AND author <> '[deleted]'
"""

# --- dimension merges ------------------------------------------------------


def distinct_snapshot_communities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The existing community dimension without exact repeated rows."""
    return dimensions.distinct_subreddits(read_snapshot(spark, data_dir))


DISTINCT_SNAPSHOT_COMMUNITIES_SQL = """
SELECT DISTINCT subreddit, subreddit_id FROM community_snapshot
"""


def month_delta(spark: SparkSession, data_dir: str, month: str) -> DataFrame:
    """Distinct (subreddit, subreddit_id) pairs of kept rows of one month's two dumps."""
    cols = ["author", "subreddit", "subreddit_id", "dump_file"]
    posts = read_posts(spark, data_dir, cols).where(F.col("dump_file") == F.lit(f"RS_{month}"))
    comments = read_comments(spark, data_dir, cols).where(F.col("dump_file") == F.lit(f"RC_{month}"))
    return dimensions.build_subreddits(posts, comments)


def delete_matching_communities_job(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Snapshot rows whose id is NULL or absent from the month's delta (the delete half of an upsert)."""
    return dimensions.delete_matching(read_snapshot(spark, data_dir), month_delta(spark, data_dir, month), "subreddit_id")


_MONTH_DELTA_SQL = """
delta AS (
  SELECT DISTINCT subreddit, subreddit_id FROM (
    SELECT subreddit, subreddit_id FROM post_records
    WHERE dump_file = 'RS_2017-06' AND author IS NOT NULL AND author <> '[deleted]'
    UNION ALL
    SELECT subreddit, subreddit_id FROM comment_records
    WHERE dump_file = 'RC_2017-06' AND author IS NOT NULL AND author <> '[deleted]'))
"""

DELETE_MATCHING_COMMUNITIES_SQL = f"""
WITH {_MONTH_DELTA_SQL}
SELECT s.subreddit, s.subreddit_id FROM community_snapshot s
WHERE s.subreddit_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM delta d WHERE d.subreddit_id = s.subreddit_id)
"""


def upsert_communities_job(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """The snapshot with one month's community delta merged in by community id."""
    return dimensions.upsert_subreddits(read_snapshot(spark, data_dir), month_delta(spark, data_dir, month))


UPSERT_COMMUNITIES_SQL = f"""
WITH {_MONTH_DELTA_SQL}
SELECT s.subreddit, s.subreddit_id FROM community_snapshot s
WHERE s.subreddit_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM delta d WHERE d.subreddit_id = s.subreddit_id)
UNION ALL
SELECT subreddit, subreddit_id FROM delta
"""


def upsert_authors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors of posts (target) merged with authors of comments (delta) by author id."""
    target = dimensions.build_authors(read_posts(spark, data_dir, ["author"]))
    delta = dimensions.build_authors(read_comments(spark, data_dir, ["author"]))
    return dimensions.upsert_authors(target, delta)


UPSERT_AUTHORS_SQL = """
WITH target AS (
  SELECT DISTINCT author, 't2_' || author AS author_id FROM post_records
  WHERE author IS NOT NULL AND author <> '[deleted]'),
delta AS (
  SELECT DISTINCT author, 't2_' || author AS author_id FROM comment_records
  WHERE author IS NOT NULL AND author <> '[deleted]')
SELECT * FROM target WHERE author_id NOT IN (SELECT author_id FROM delta)
UNION ALL
SELECT * FROM delta
"""


def comment_fact_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment facts with each comment once, from its latest version.

    Dumps re-emit comments with updated scores; here each comment name keeps
    its row with the greatest ``retrieved_on`` (NULL lowest, then the greatest
    dump file) before the kept-author filter and the fact projection.
    """
    use_utc(spark)
    comments = read_comments(
        spark, data_dir,
        ["name", "dump_file", "author", "created_utc", "retrieved_on", "link_id", "parent_id", "score",
         "subreddit_id"])
    return cleaning.comment_fact(latest_versions(comments))


COMMENT_FACT_LATEST_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY retrieved_on DESC NULLS LAST, dump_file DESC,
             author DESC NULLS LAST, created_utc DESC NULLS LAST, link_id DESC NULLS LAST,
             parent_id DESC NULLS LAST, score DESC NULLS LAST, subreddit_id DESC NULLS LAST) AS rn
    FROM (SELECT name, dump_file, author, created_utc, retrieved_on, link_id, parent_id, score, subreddit_id
          FROM comment_records))
  WHERE rn = 1)
SELECT make_timestamp(created_utc * 1000000) AS time, link_id AS submission_id,
       name AS comment_id, parent_id, score, subreddit_id, 't2_' || author AS author_id
FROM latest
WHERE author IS NOT NULL AND author <> '[deleted]'
"""
