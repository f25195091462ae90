"""Row filters and projections that turn raw records into fact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import author_id, char_length, epoch_to_time, hour_of_day, is_kept_author

DEFAULT_MAX_TEXT_LENGTH = 256


def drop_deleted_authors(df: DataFrame, col: str = "author") -> DataFrame:
    """Drop rows whose author is NULL or exactly ``[deleted]``; keep everything else."""
    return df.where(is_kept_author(col))


def limit_text_length(df: DataFrame, col: str, max_len: int = DEFAULT_MAX_TEXT_LENGTH) -> DataFrame:
    """Keep rows whose text is present and at most ``max_len`` code points long."""
    return df.where(F.col(col).isNotNull() & (char_length(col) <= F.lit(max_len)))


def project_submissions(posts: DataFrame, *extra) -> DataFrame:
    """Raw post records to the submission fact shape (plus any ``extra`` columns).

    ``time`` is the creation time as a timestamp, ``author_id`` is derived from
    the author name in place (no join needed: the id is a function of the name).
    """
    return posts.select(
        epoch_to_time("created_utc").alias("time"),
        F.col("name").alias("submission_id"),
        F.col("num_comments").cast("bigint").alias("num_comments"),
        F.col("score").cast("bigint").alias("score"),
        F.col("subreddit_id"),
        author_id("author").alias("author_id"),
        *extra,
    )


def project_comments(comments: DataFrame, *extra) -> DataFrame:
    """Raw comment records to the comment fact shape (plus any ``extra`` columns)."""
    return comments.select(
        epoch_to_time("created_utc").alias("time"),
        F.col("link_id").alias("submission_id"),
        F.col("name").alias("comment_id"),
        F.col("parent_id"),
        F.col("score").cast("bigint").alias("score"),
        F.col("subreddit_id"),
        author_id("author").alias("author_id"),
        *extra,
    )


def submission_fact(posts: DataFrame) -> DataFrame:
    """Kept post records as submission facts; repeats and late rows stay."""
    return project_submissions(drop_deleted_authors(posts))


def comment_fact(comments: DataFrame) -> DataFrame:
    """Kept comment records as comment facts; orphans, repeats and late rows stay."""
    return project_comments(drop_deleted_authors(comments))


def submission_hours(posts: DataFrame) -> DataFrame:
    """Each kept post reduced to hour of day, score, id and community."""
    return drop_deleted_authors(posts).select(
        hour_of_day("created_utc").alias("hour"),
        F.col("score").cast("bigint").alias("score"),
        F.col("name").alias("submission_id"),
        F.col("subreddit_id"),
    )
