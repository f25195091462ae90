"""The community reports, computed from the whole record tables.

Report 1 ``score_density`` and report 2 ``active_subreddit`` are saved as
tables and returned as read back (each run adds a version, the newest is current); the ranked monthly views derive from the
same monthly distinct-commenter counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, dimensions, reports
from ..operators.quality import latest_versions
from ..session import use_utc, warehouse_root
from ..sinks.files import materialize_clustered
from ..sinks.versions import next_path, write_next
from ..sources.tables import read_comments, read_posts

_DIM_COLS = ["author", "subreddit", "subreddit_id"]


def _dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.build_subreddits(
        read_posts(spark, data_dir, _DIM_COLS), read_comments(spark, data_dir, _DIM_COLS)
    )


def _hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.submission_hours(
        read_posts(spark, data_dir, ["author", "created_utc", "score", "name", "subreddit_id"])
    )


def score_density_table(spark: SparkSession, data_dir: str, exact: bool = False) -> DataFrame:
    """Report 1 as a lazy DataFrame (not saved)."""
    use_utc(spark)
    return reports.score_density(_hours(spark, data_dir), _dimension(spark, data_dir), exact=exact)


def score_density_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 1, saved as the ``subreddit_density`` table and read back."""
    target = write_next(score_density_table(spark, data_dir), f"{warehouse_root(spark)}/subreddit_density")
    return spark.read.parquet(target)


_DENSITY_INPUT_SQL = """
WITH kept_posts AS (
  SELECT * FROM post_records WHERE author IS NOT NULL AND author <> '[deleted]'),
dim AS (
  SELECT DISTINCT subreddit, subreddit_id FROM (
    SELECT subreddit, subreddit_id FROM kept_posts
    UNION ALL
    SELECT subreddit, subreddit_id FROM comment_records
    WHERE author IS NOT NULL AND author <> '[deleted]')),
hours AS (
  SELECT CAST(hour(make_timestamp(created_utc * 1000000)) AS INTEGER) AS hour,
         score, name AS submission_id, subreddit_id
  FROM kept_posts)
"""

SCORE_DENSITY_SQL = _DENSITY_INPUT_SQL + """
SELECT h.hour, CAST(sum(h.score) // count(*) AS BIGINT) AS score_density,
       d.subreddit_id, d.subreddit
FROM hours h LEFT JOIN dim d ON h.subreddit_id = d.subreddit_id
GROUP BY d.subreddit_id, d.subreddit, h.hour
"""


def score_density_exact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 1 as an untruncated double."""
    return score_density_table(spark, data_dir, exact=True)


SCORE_DENSITY_EXACT_SQL = _DENSITY_INPUT_SQL + """
SELECT h.hour, CAST(sum(h.score) AS DOUBLE) / count(*) AS score_density,
       d.subreddit_id, d.subreddit
FROM hours h LEFT JOIN dim d ON h.subreddit_id = d.subreddit_id
GROUP BY d.subreddit_id, d.subreddit, h.hour
"""


def best_posting_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per community (and name), the hour of day whose posts score best per post."""
    return reports.best_hours(score_density_table(spark, data_dir))


BEST_POSTING_HOUR_SQL = _DENSITY_INPUT_SQL + """,
density AS (
  SELECT h.hour, CAST(sum(h.score) // count(*) AS BIGINT) AS score_density,
         d.subreddit_id, d.subreddit
  FROM hours h LEFT JOIN dim d ON h.subreddit_id = d.subreddit_id
  GROUP BY d.subreddit_id, d.subreddit, h.hour)
SELECT subreddit_id, subreddit, arg_max(hour, score_density * 100 - hour) AS best_hour,
       max(score_density) AS score_density
FROM density WHERE hour IS NOT NULL AND score_density IS NOT NULL
GROUP BY subreddit_id, subreddit
"""

# --- report 2 and the monthly ranking ---------------------------------------


def monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct kept commenters per comment community id and UTC month."""
    use_utc(spark)
    return reports.monthly_active_authors(
        read_comments(spark, data_dir, ["author", "created_utc", "subreddit_id"])
    )


def active_subreddit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 2 as a lazy DataFrame (not saved)."""
    return reports.label_monthly(monthly_counts(spark, data_dir), _dimension(spark, data_dir))


def active_subreddit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 2, saved as the ``active_subreddit`` table and read back."""
    target = write_next(active_subreddit_table(spark, data_dir), f"{warehouse_root(spark)}/active_subreddit")
    return spark.read.parquet(target)


_MONTHLY_SQL = """
monthly AS (
  SELECT subreddit_id, strftime(make_timestamp(created_utc * 1000000), '%Y-%m') AS date,
         count(DISTINCT author) AS unique_authors
  FROM comment_records WHERE author IS NOT NULL AND author <> '[deleted]'
  GROUP BY ALL)
"""

ACTIVE_SUBREDDIT_SQL = f"""
WITH {_MONTHLY_SQL},
dim AS (
  SELECT DISTINCT subreddit, subreddit_id FROM (
    SELECT subreddit, subreddit_id FROM post_records WHERE author IS NOT NULL AND author <> '[deleted]'
    UNION ALL
    SELECT subreddit, subreddit_id FROM comment_records WHERE author IS NOT NULL AND author <> '[deleted]'))
SELECT d.subreddit_id, d.subreddit, m.date, m.unique_authors
FROM monthly m LEFT JOIN dim d ON m.subreddit_id = d.subreddit_id
"""


def write_clustered_by_community_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 2 saved range-clustered and sorted by community id, read back."""
    target = next_path(spark, f"{warehouse_root(spark)}/active_subreddit_clustered")
    materialize_clustered(active_subreddit_table(spark, data_dir), target, "subreddit_id")
    return spark.read.parquet(target)


WRITE_CLUSTERED_BY_COMMUNITY_SQL = ACTIVE_SUBREDDIT_SQL


def monthly_leaderboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every community's monthly distinct commenters, saved sorted, returned in order."""
    board = reports.monthly_leaderboard(monthly_counts(spark, data_dir))
    target = write_next(board, f"{warehouse_root(spark)}/monthly_leaderboard")
    return reports.monthly_leaderboard(spark.read.parquet(target))


MONTHLY_LEADERBOARD_SQL = f"""
WITH {_MONTHLY_SQL}
SELECT subreddit_id, date, unique_authors FROM monthly
ORDER BY date ASC NULLS LAST, unique_authors DESC, subreddit_id ASC NULLS LAST
"""


def rank_communities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities numbered within each month by distinct commenters."""
    return reports.rank_subreddits(monthly_counts(spark, data_dir)).select(
        "subreddit_id", "date", "unique_authors", F.col("rank").cast("int").alias("rank")
    )


RANK_COMMUNITIES_SQL = f"""
WITH {_MONTHLY_SQL}
SELECT subreddit_id, date, unique_authors,
       CAST(row_number() OVER (PARTITION BY date ORDER BY unique_authors DESC,
                                subreddit_id ASC NULLS LAST) AS INTEGER) AS rank
FROM monthly
"""


def top_communities_per_month_job(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """The ``top_n`` communities with the most distinct commenters in each month."""
    return reports.rank_subreddits(monthly_counts(spark, data_dir), top_n=top_n).select(
        "date", F.col("rank").cast("int").alias("rank"), "subreddit_id", "unique_authors"
    )


TOP_COMMUNITIES_PER_MONTH_SQL = f"""
WITH {_MONTHLY_SQL},
ranked AS (
  SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY unique_authors DESC,
                                        subreddit_id ASC NULLS LAST) AS INTEGER) AS rank,
         subreddit_id, unique_authors
  FROM monthly)
SELECT * FROM ranked WHERE rank <= 10
"""


# --- reports over the latest version of each record ------------------------


def score_density_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 1 with each post counted once, at its latest version.

    Dumps re-emit posts with updated scores; the plain report counts every
    copy. Here each post name contributes its row with the greatest
    ``retrieved_on`` (then the greatest dump file), with the same dimension,
    matching and truncation as report 1.
    """
    use_utc(spark)
    posts = read_posts(spark, data_dir, ["name", "dump_file", "author", "created_utc", "retrieved_on", "score",
                                         "subreddit_id"])
    latest = latest_versions(posts)
    return reports.score_density(cleaning.submission_hours(latest), _dimension(spark, data_dir))


SCORE_DENSITY_LATEST_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY retrieved_on DESC NULLS LAST, dump_file DESC,
             author DESC NULLS LAST, created_utc DESC NULLS LAST, score DESC NULLS LAST,
             subreddit_id DESC NULLS LAST) AS rn
    FROM (SELECT name, dump_file, author, created_utc, retrieved_on, score, subreddit_id FROM post_records))
  WHERE rn = 1),
kept_posts AS (SELECT * FROM latest WHERE author IS NOT NULL AND author <> '[deleted]'),
dim AS (
  SELECT DISTINCT subreddit, subreddit_id FROM (
    SELECT subreddit, subreddit_id FROM post_records WHERE author IS NOT NULL AND author <> '[deleted]'
    UNION ALL
    SELECT subreddit, subreddit_id FROM comment_records WHERE author IS NOT NULL AND author <> '[deleted]')),
hours AS (
  SELECT CAST(hour(make_timestamp(created_utc * 1000000)) AS INTEGER) AS hour, score, subreddit_id
  FROM kept_posts)
SELECT h.hour, CAST(sum(h.score) // count(*) AS BIGINT) AS score_density, d.subreddit_id, d.subreddit
FROM hours h LEFT JOIN dim d ON h.subreddit_id = d.subreddit_id
GROUP BY d.subreddit_id, d.subreddit, h.hour
"""
