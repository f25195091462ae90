"""Community and author activity jobs over the whole record tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import activity
from ..session import use_utc
from ..sources.tables import read_comments, read_posts

_C = ["author", "created_utc", "subreddit_id", "score"]

# DuckDB fragments shared by the statements below.
_KEPT = "author IS NOT NULL AND author <> '[deleted]'"
_MONTH = "strftime(make_timestamp(created_utc * 1000000), '%Y-%m')"
_HOUR = "CAST(hour(make_timestamp(created_utc * 1000000)) AS INTEGER)"


def active_authors_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly distinct commenters per community with the previous month's figure."""
    use_utc(spark)
    return activity.active_authors_trend(read_comments(spark, data_dir, _C))


_MONTHLY = f"""
m AS (
  SELECT subreddit_id, {_MONTH} AS date, count(DISTINCT author) AS unique_authors
  FROM comment_records
  WHERE {_KEPT} AND created_utc IS NOT NULL AND subreddit_id IS NOT NULL
  GROUP BY ALL),
t AS (
  SELECT a.subreddit_id, a.date, a.unique_authors, b.unique_authors AS previous_authors
  FROM m a LEFT JOIN m b
    ON a.subreddit_id = b.subreddit_id
   AND b.date = strftime(CAST(a.date || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m'))
"""

ACTIVE_AUTHORS_TREND_SQL = f"""
WITH {_MONTHLY}
SELECT subreddit_id, date, unique_authors, previous_authors,
       unique_authors - previous_authors AS change
FROM t
"""


def trending_communities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's ten communities with the largest growth in commenters."""
    use_utc(spark)
    return activity.trending_communities(read_comments(spark, data_dir, _C))


TRENDING_COMMUNITIES_SQL = f"""
WITH {_MONTHLY},
g AS (SELECT *, unique_authors - coalesce(previous_authors, 0) AS growth FROM t),
r AS (
  SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY growth DESC,
           unique_authors DESC, subreddit_id ASC) AS INTEGER) AS rank,
         subreddit_id, unique_authors, growth
  FROM g)
SELECT * FROM r WHERE rank <= 10
"""


def community_monthly_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts, comments, distinct posters and commenters, and score totals per community-month."""
    use_utc(spark)
    return activity.community_monthly_stats(read_posts(spark, data_dir, _C), read_comments(spark, data_dir, _C))


COMMUNITY_MONTHLY_STATS_SQL = f"""
WITH p AS (
  SELECT subreddit_id, {_MONTH} AS date, count(*) AS posts,
         count(DISTINCT author) AS unique_posters, coalesce(sum(score), 0) AS post_score
  FROM post_records
  WHERE {_KEPT} AND created_utc IS NOT NULL AND subreddit_id IS NOT NULL GROUP BY ALL),
c AS (
  SELECT subreddit_id, {_MONTH} AS date, count(*) AS comments,
         count(DISTINCT author) AS unique_commenters, coalesce(sum(score), 0) AS comment_score
  FROM comment_records
  WHERE {_KEPT} AND created_utc IS NOT NULL AND subreddit_id IS NOT NULL GROUP BY ALL)
SELECT coalesce(p.subreddit_id, c.subreddit_id) AS subreddit_id, coalesce(p.date, c.date) AS date,
       coalesce(posts, 0) AS posts, coalesce(comments, 0) AS comments,
       coalesce(unique_posters, 0) AS unique_posters, coalesce(unique_commenters, 0) AS unique_commenters,
       CAST(coalesce(post_score, 0) AS BIGINT) AS post_score,
       CAST(coalesce(comment_score, 0) AS BIGINT) AS comment_score
FROM p FULL OUTER JOIN c ON p.subreddit_id = c.subreddit_id AND p.date = c.date
"""


def hourly_comment_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment volume, distinct commenters and mean score per community and hour."""
    use_utc(spark)
    return activity.hourly_comment_activity(read_comments(spark, data_dir, _C))


HOURLY_COMMENT_ACTIVITY_SQL = f"""
SELECT subreddit_id, {_HOUR} AS hour, count(*) AS comments,
       count(DISTINCT author) AS commenters, avg(CAST(score AS DOUBLE)) AS mean_score
FROM comment_records
WHERE {_KEPT} AND created_utc IS NOT NULL AND subreddit_id IS NOT NULL
GROUP BY ALL
"""


def weekday_hour_density_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score per post per community, weekday and hour."""
    use_utc(spark)
    return activity.weekday_hour_density(read_posts(spark, data_dir, _C))


WEEKDAY_HOUR_DENSITY_SQL = f"""
SELECT subreddit_id, CAST(isodow(make_timestamp(created_utc * 1000000)) AS INTEGER) AS weekday,
       {_HOUR} AS hour, count(*) AS posts, CAST(sum(score) AS DOUBLE) / count(*) AS score_density
FROM post_records
WHERE {_KEPT} AND created_utc IS NOT NULL AND subreddit_id IS NOT NULL
GROUP BY ALL
"""


def monthly_score_density_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncated score per post per community, month and hour of day."""
    use_utc(spark)
    return activity.monthly_score_density(read_posts(spark, data_dir, _C))


MONTHLY_SCORE_DENSITY_SQL = f"""
SELECT subreddit_id, {_MONTH} AS date, {_HOUR} AS hour, count(*) AS posts,
       CAST(sum(score) // count(*) AS BIGINT) AS score_density
FROM post_records
WHERE {_KEPT} AND created_utc IS NOT NULL AND subreddit_id IS NOT NULL
GROUP BY ALL
"""


def deleted_content_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of deleted authors and removed bodies per community and month."""
    use_utc(spark)
    return activity.deleted_content_share(
        read_comments(spark, data_dir, ["author", "body", "created_utc", "subreddit_id"])
    )


DELETED_CONTENT_SHARE_SQL = f"""
SELECT subreddit_id, {_MONTH} AS date, count(*) AS comments,
       count(*) FILTER (WHERE author = '[deleted]') AS deleted_authors,
       count(*) FILTER (WHERE body IN ('[deleted]', '[removed]')) AS removed_bodies,
       CAST(count(*) FILTER (WHERE body IN ('[deleted]', '[removed]')) AS DOUBLE) / count(*) AS removed_share
FROM comment_records
WHERE subreddit_id IS NOT NULL AND created_utc IS NOT NULL
GROUP BY ALL
"""


def text_length_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per community, texts longer than the optional 256-character limit."""
    return activity.text_length_audit(
        read_posts(spark, data_dir, ["subreddit_id", "title"]),
        read_comments(spark, data_dir, ["subreddit_id", "body"]),
    )


TEXT_LENGTH_AUDIT_SQL = """
WITH r AS (
  SELECT subreddit_id, 1 AS is_post, 0 AS is_comment, CAST(length(title) > 256 AS INT) AS long_title,
         0 AS long_body, CAST(title IS NULL AS INT) AS null_text
  FROM post_records WHERE subreddit_id IS NOT NULL
  UNION ALL
  SELECT subreddit_id, 0, 1, 0, CAST(length(body) > 256 AS INT), CAST(body IS NULL AS INT)
  FROM comment_records WHERE subreddit_id IS NOT NULL)
SELECT subreddit_id, CAST(sum(is_post) AS BIGINT) AS posts, CAST(sum(is_comment) AS BIGINT) AS comments,
       CAST(coalesce(sum(long_title), 0) AS BIGINT) AS long_titles,
       CAST(coalesce(sum(long_body), 0) AS BIGINT) AS long_bodies,
       CAST(sum(null_text) AS BIGINT) AS null_texts
FROM r GROUP BY subreddit_id
"""


def community_name_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every name each community id carried, with its first and last dump month."""
    cols = ["subreddit_id", "subreddit", "dump_file"]
    return activity.community_name_history(read_posts(spark, data_dir, cols), read_comments(spark, data_dir, cols))


COMMUNITY_NAME_HISTORY_SQL = """
WITH r AS (
  SELECT subreddit_id, subreddit, regexp_extract(dump_file, '(\\d{4}-\\d{2})', 1) AS month FROM post_records
  UNION ALL
  SELECT subreddit_id, subreddit, regexp_extract(dump_file, '(\\d{4}-\\d{2})', 1) FROM comment_records),
p AS (
  SELECT subreddit_id, subreddit, min(month) AS first_month, max(month) AS last_month, count(*) AS row_count
  FROM r WHERE subreddit_id IS NOT NULL AND subreddit IS NOT NULL GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY subreddit_id) AS names_for_id FROM p
"""

# --- authors -----------------------------------------------------------------


def author_activity_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per author: posts, comments, communities, first and last activity."""
    use_utc(spark)
    cols = ["author", "name", "subreddit_id", "created_utc"]
    return activity.author_activity_summary(read_posts(spark, data_dir, cols), read_comments(spark, data_dir, cols))


AUTHOR_ACTIVITY_SUMMARY_SQL = f"""
WITH r AS (
  SELECT author, name, subreddit_id, created_utc, true AS is_post FROM post_records WHERE {_KEPT}
  UNION ALL
  SELECT author, name, subreddit_id, created_utc, false FROM comment_records WHERE {_KEPT})
SELECT author,
       count(DISTINCT CASE WHEN is_post THEN name END) AS posts,
       count(DISTINCT CASE WHEN NOT is_post THEN name END) AS comments,
       count(DISTINCT subreddit_id) AS communities,
       make_timestamp(min(created_utc) * 1000000) AS first_seen,
       make_timestamp(max(created_utc) * 1000000) AS last_seen
FROM r GROUP BY author
"""


def author_community_affinity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many comments each author wrote in each community."""
    use_utc(spark)
    return activity.author_community_affinity(
        read_comments(spark, data_dir, ["author", "name", "subreddit_id", "created_utc"])
    )


AUTHOR_COMMUNITY_AFFINITY_SQL = f"""
SELECT author, subreddit_id, count(DISTINCT name) AS comments, count(DISTINCT {_MONTH}) AS months,
       make_timestamp(max(created_utc) * 1000000) AS last_comment
FROM comment_records WHERE {_KEPT} AND subreddit_id IS NOT NULL
GROUP BY ALL
"""


def new_authors_per_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-time commenters next to all active commenters, per month."""
    use_utc(spark)
    return activity.new_authors_per_month(read_comments(spark, data_dir, ["author", "created_utc"]))


NEW_AUTHORS_PER_MONTH_SQL = f"""
WITH r AS (SELECT author, created_utc, {_MONTH} AS date FROM comment_records
           WHERE {_KEPT} AND created_utc IS NOT NULL),
f AS (SELECT author, strftime(make_timestamp(min(created_utc) * 1000000), '%Y-%m') AS first_month
      FROM r GROUP BY author),
a AS (SELECT date, count(DISTINCT author) AS active_authors FROM r GROUP BY date),
n AS (SELECT first_month AS date, count(*) AS new_authors FROM f GROUP BY first_month)
SELECT a.date, coalesce(n.new_authors, 0) AS new_authors, a.active_authors
FROM a LEFT JOIN n ON a.date = n.date
"""


def author_retention_cohorts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly commenter cohorts and how many return k months later."""
    use_utc(spark)
    return activity.author_retention_cohorts(read_comments(spark, data_dir, ["author", "created_utc"]))


AUTHOR_RETENTION_COHORTS_SQL = f"""
WITH am AS (SELECT DISTINCT author, {_MONTH} AS month FROM comment_records
            WHERE {_KEPT} AND created_utc IS NOT NULL),
c AS (SELECT author, min(month) AS cohort FROM am GROUP BY author),
j AS (
  SELECT c.cohort,
         CAST((CAST(substr(am.month, 1, 4) AS INT) * 12 + CAST(substr(am.month, 6, 2) AS INT))
            - (CAST(substr(c.cohort, 1, 4) AS INT) * 12 + CAST(substr(c.cohort, 6, 2) AS INT)) AS INTEGER)
           AS months_since,
         am.author
  FROM am JOIN c USING (author)),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort)
SELECT j.cohort, j.months_since, count(DISTINCT j.author) AS authors, s.cohort_size
FROM j JOIN s USING (cohort)
GROUP BY j.cohort, j.months_since, s.cohort_size
"""


def top_commenters_per_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most prolific commenters of each month."""
    use_utc(spark)
    return activity.top_commenters_per_month(read_comments(spark, data_dir, ["author", "name", "created_utc"]))


TOP_COMMENTERS_PER_MONTH_SQL = f"""
WITH c AS (SELECT {_MONTH} AS date, author, count(DISTINCT name) AS comments
           FROM comment_records WHERE {_KEPT} AND created_utc IS NOT NULL GROUP BY ALL),
r AS (SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY comments DESC, author ASC) AS INTEGER) AS rank,
             author, comments FROM c)
SELECT * FROM r WHERE rank <= 10
"""


def posters_who_comment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors who both posted and commented per community-month, against one-sided ones."""
    use_utc(spark)
    cols = ["author", "created_utc", "subreddit_id"]
    return activity.posters_who_comment(read_posts(spark, data_dir, cols), read_comments(spark, data_dir, cols))


POSTERS_WHO_COMMENT_SQL = f"""
WITH p AS (SELECT DISTINCT subreddit_id, {_MONTH} AS date, author FROM post_records
           WHERE {_KEPT} AND created_utc IS NOT NULL AND subreddit_id IS NOT NULL),
c AS (SELECT DISTINCT subreddit_id, {_MONTH} AS date, author FROM comment_records
      WHERE {_KEPT} AND created_utc IS NOT NULL AND subreddit_id IS NOT NULL),
u AS (SELECT coalesce(p.subreddit_id, c.subreddit_id) AS subreddit_id, coalesce(p.date, c.date) AS date,
             p.author IS NOT NULL AS posted, c.author IS NOT NULL AS commented
      FROM p FULL OUTER JOIN c
        ON p.subreddit_id = c.subreddit_id AND p.date = c.date AND p.author = c.author)
SELECT subreddit_id, date,
       count(*) FILTER (WHERE posted AND commented) AS both,
       count(*) FILTER (WHERE posted AND NOT commented) AS only_posted,
       count(*) FILTER (WHERE commented AND NOT posted) AS only_commented
FROM u GROUP BY ALL
"""


def active_authors_revisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly active authors as known after each dump that changed the figure."""
    return activity.active_authors_revisions(
        read_comments(spark, data_dir, ["dump_file", "author", "created_utc", "subreddit_id"]))


ACTIVE_AUTHORS_REVISIONS_SQL = f"""
WITH r AS (
  SELECT subreddit_id, {_MONTH} AS date, author, regexp_extract(dump_file, '(\\d{{4}}-\\d{{2}})', 1) AS dump
  FROM comment_records WHERE {_KEPT} AND created_utc IS NOT NULL AND subreddit_id IS NOT NULL),
d AS (SELECT DISTINCT subreddit_id, date, dump AS as_of FROM r),
f AS (SELECT d.subreddit_id, d.date, d.as_of, count(DISTINCT r.author) AS unique_authors
      FROM d JOIN r ON r.subreddit_id = d.subreddit_id AND r.date = d.date AND r.dump <= d.as_of GROUP BY ALL),
c AS (SELECT *, unique_authors - coalesce(lag(unique_authors) OVER (PARTITION BY subreddit_id, date ORDER BY as_of), 0) AS change FROM f)
SELECT * FROM c WHERE change > 0
"""


def activity_spikes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a community drew far more comments than usual, with the thread behind each."""
    return activity.activity_spikes(read_comments(spark, data_dir, ["name", "created_utc", "subreddit_id", "link_id"]))


ACTIVITY_SPIKES_SQL = """
WITH r AS (
  SELECT subreddit_id, CAST(make_timestamp(created_utc * 1000000) AS DATE) AS day, link_id, name
  FROM comment_records WHERE subreddit_id IS NOT NULL AND created_utc IS NOT NULL),
d AS (SELECT subreddit_id, day, count(DISTINCT name) AS comments FROM r GROUP BY ALL),
s AS (
  SELECT a.subreddit_id, a.day, any_value(a.comments) AS comments, CAST(coalesce(sum(b.comments), 0) AS BIGINT) AS previous_comments
  FROM d a LEFT JOIN d b ON a.subreddit_id = b.subreddit_id AND b.day BETWEEN a.day - 28 AND a.day - 1
  WHERE a.day - 28 >= (SELECT min(day) FROM d f WHERE f.subreddit_id = a.subreddit_id) GROUP BY ALL),
t AS (SELECT subreddit_id, day, link_id, count(DISTINCT name) AS n FROM r WHERE link_id IS NOT NULL GROUP BY subreddit_id, day, link_id
      QUALIFY row_number() OVER (PARTITION BY subreddit_id, day ORDER BY n DESC, link_id) = 1)
SELECT s.*, t.link_id AS submission_id, coalesce(t.n, 0) AS thread_comments
FROM s LEFT JOIN t USING (subreddit_id, day) WHERE comments >= 10 AND 28 * comments >= 3 * previous_comments
"""
