"""Audience jobs: moves and overlaps between communities, sizes over months, forecasts, keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions import author_id, dump_month, is_kept_author, month_key
from ..operators import activity, audience, forecast, keywords
from ..session import new_run_dir, use_utc
from ..sinks import files
from ..sources.tables import read_comments, read_posts
from .warehouse import FIRST_MONTH, LAST_MONTH

_KEPT = "author IS NOT NULL AND author <> '[deleted]'"
_MONTH = "strftime(make_timestamp(created_utc * 1000000), '%Y-%m')"


def audience_moves_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors whose main community stayed or changed from one month to the next."""
    return audience.audience_moves(read_comments(spark, data_dir, ["name", "author", "created_utc", "subreddit_id"]))


AUDIENCE_MOVES_SQL = f"""
WITH n AS (
  SELECT author, {_MONTH} AS date, subreddit_id, count(DISTINCT name) AS n
  FROM comment_records WHERE {_KEPT} AND subreddit_id IS NOT NULL AND created_utc IS NOT NULL GROUP BY ALL),
m AS (SELECT author, date, subreddit_id FROM n
      QUALIFY row_number() OVER (PARTITION BY author, date ORDER BY n DESC, subreddit_id) = 1)
SELECT b.date, a.subreddit_id AS from_community, b.subreddit_id AS to_community, count(*) AS authors
FROM m a JOIN m b ON a.author = b.author
 AND a.date = strftime(CAST(b.date || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
GROUP BY ALL
"""


def community_overlap_sketch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of communities with similar audiences, and an estimate of their overlap."""
    return audience.audience_overlap(read_comments(spark, data_dir, ["author", "subreddit_id"]))


def audience_over_months_job(spark: SparkSession, data_dir: str, months: int = 12) -> DataFrame:
    """Estimated commenters of each community over the last ``months`` months, from stored summaries.

    The summaries of every monthly load are stored apart; the estimates read nothing else.
    """
    comments = read_comments(spark, data_dir, ["dump_file", "author", "created_utc", "subreddit_id"]).where(is_kept_author("author"))
    facts = comments.select(dump_month("dump_file").alias(files.LOAD_COLUMN), "subreddit_id",
                            month_key("created_utc").alias("date"), author_id("author").alias("author_id"))
    stored = new_run_dir(spark, "audience")
    audience.audience_summaries(facts, files.LOAD_COLUMN).write.partitionBy(files.LOAD_COLUMN).parquet(stored)
    return audience.audience_over_months(spark.read.parquet(stored), months, FIRST_MONTH, LAST_MONTH)


def active_authors_forecast_job(spark: SparkSession, data_dir: str, first: str = "2019-01", last: str = "2020-01") -> DataFrame:
    """Forecast commenters of each community for every month from ``first`` to ``last``."""
    use_utc(spark)
    monthly = activity.active_authors_trend(read_comments(spark, data_dir, ["author", "created_utc", "subreddit_id"]))
    return forecast.forecast_active_authors(monthly, first, last)


def community_keywords_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that set each community apart."""
    return keywords.community_keywords(
        read_posts(spark, data_dir, ["name", "author", "subreddit_id", "title"]),
        read_comments(spark, data_dir, ["name", "author", "subreddit_id", "body"]))


COMMUNITY_KEYWORDS_SQL = f"""
WITH t AS (
  SELECT subreddit_id, name, title AS text FROM post_records WHERE {_KEPT}
  UNION ALL SELECT subreddit_id, name, body FROM comment_records WHERE {_KEPT} AND body NOT IN ('[deleted]', '[removed]')),
w AS (
  SELECT DISTINCT subreddit_id, name, unnest(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{M}}\\p{{N}}]+')) AS word
  FROM t WHERE subreddit_id IS NOT NULL AND text IS NOT NULL),
u AS (SELECT subreddit_id, word, count(*) AS uses FROM w WHERE regexp_matches(word, '\\p{{L}}') GROUP BY ALL),
s AS (
  SELECT subreddit_id, word, uses,
         round(uses * ln((SELECT count(DISTINCT subreddit_id) FROM u) / count(*) OVER (PARTITION BY word)), 6) AS score
  FROM u)
SELECT subreddit_id, CAST(row_number() OVER (PARTITION BY subreddit_id ORDER BY score DESC, word) AS INTEGER) AS rank,
       word, uses, score
FROM s QUALIFY rank <= 10
"""
