"""Readers for the archive tables stored as Parquet under one folder.

A folder holds ``post_records``, ``comment_records``, ``dump_lines``,
``dump_archives`` and ``community_snapshot``, each as ``NAME.parquet``.
Readers select only the columns a job names, so Parquet column pruning and
filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

POSTS = "post_records"
COMMENTS = "comment_records"
DUMP_LINES = "dump_lines"
ARCHIVES = "dump_archives"
SNAPSHOT = "community_snapshot"

POST_COLUMNS = (
    "name", "dump_file", "author", "created_utc", "retrieved_on", "score",
    "num_comments", "subreddit", "subreddit_id", "title",
)
COMMENT_COLUMNS = (
    "name", "dump_file", "author", "created_utc", "retrieved_on", "score",
    "subreddit", "subreddit_id", "link_id", "parent_id", "body",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns=None) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def read_posts(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return read_table(spark, data_dir, POSTS, columns)


def read_comments(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return read_table(spark, data_dir, COMMENTS, columns)


def read_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DUMP_LINES)


def read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ARCHIVES)


def read_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SNAPSHOT, ("subreddit", "subreddit_id"))
