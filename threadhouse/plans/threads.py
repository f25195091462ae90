"""Discussion-thread and reply-graph jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import threads
from ..sources.tables import read_comments, read_posts


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return threads.reply_pairs(
        read_comments(spark, data_dir, ["name", "author", "parent_id", "dump_file"]),
        read_posts(spark, data_dir, ["name", "author", "dump_file"]),
    )


def reply_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments per pair of replying author and author replied to."""
    return _pairs(spark, data_dir)


_NODES_SQL = """
cf AS (SELECT name, author, parent_id FROM comment_records QUALIFY dump_file = min(dump_file) OVER (PARTITION BY name)),
c AS (SELECT name, min(author) AS author, min(parent_id) AS parent_id FROM cf GROUP BY name),
pf AS (SELECT name, author FROM post_records QUALIFY dump_file = min(dump_file) OVER (PARTITION BY name)),
par AS (SELECT name, min(author) AS author FROM pf GROUP BY name UNION ALL SELECT name, author FROM c),
pairs AS (
  SELECT c.author, par.author AS parent_author, count(*) AS replies
  FROM c JOIN par ON c.parent_id = par.name
  WHERE c.author IS NOT NULL AND c.author <> '[deleted]'
    AND par.author IS NOT NULL AND par.author <> '[deleted]'
  GROUP BY ALL)
"""

REPLY_PAIRS_SQL = f"WITH {_NODES_SQL} SELECT * FROM pairs"


def thread_depth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every comment's depth below its post and the post its reply chain reaches."""
    return threads.thread_depth(read_comments(spark, data_dir, ["name", "parent_id", "link_id", "dump_file"]))


_DEPTH_SQL = """
n AS (SELECT name, parent_id, link_id FROM comment_records QUALIFY dump_file = min(dump_file) OVER (PARTITION BY name)),
nodes AS (SELECT name, min(parent_id) AS parent_id, min(link_id) AS link_id FROM n GROUP BY name),
t(name, depth, root_id) AS (
  SELECT name, 1, parent_id FROM nodes WHERE starts_with(parent_id, 't3_')
  UNION ALL
  SELECT nodes.name, t.depth + 1, t.root_id FROM nodes JOIN t ON nodes.parent_id = t.name),
depths AS (
  SELECT nodes.name AS comment_id, nodes.link_id AS submission_id, CAST(t.depth AS INTEGER) AS depth,
         t.root_id, CASE WHEN t.root_id IS NOT NULL THEN t.root_id = nodes.link_id END AS consistent
  FROM nodes LEFT JOIN t ON nodes.name = t.name)
"""

THREAD_DEPTH_SQL = f"WITH RECURSIVE {_DEPTH_SQL} SELECT * FROM depths"


def thread_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, participants, deepest level and time to first reply of each thread."""
    comments = read_comments(spark, data_dir, ["name", "author", "parent_id", "link_id", "dump_file", "created_utc"])
    depths = threads.thread_depth(comments)
    return threads.thread_summary(comments, read_posts(spark, data_dir, ["name", "created_utc"]), depths)


THREAD_SUMMARY_SQL = f"""
WITH RECURSIVE {_DEPTH_SQL},
s AS (SELECT link_id, count(DISTINCT name) AS comments,
             count(DISTINCT CASE WHEN author IS NOT NULL AND author <> '[deleted]' THEN author END) AS commenters,
             min(created_utc) AS first_comment
      FROM comment_records WHERE link_id IS NOT NULL GROUP BY link_id),
md AS (SELECT submission_id, max(depth) AS max_depth FROM depths GROUP BY submission_id),
pt AS (SELECT name, min(created_utc) AS posted FROM post_records GROUP BY name)
SELECT s.link_id AS submission_id, s.comments, s.commenters, CAST(md.max_depth AS INTEGER) AS max_depth,
       s.first_comment - pt.posted AS first_reply_seconds
FROM s LEFT JOIN md ON md.submission_id = s.link_id LEFT JOIN pt ON pt.name = s.link_id
"""


def author_reply_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors grouped into connected conversation clusters."""
    pairs = _pairs(spark, data_dir).checkpoint(eager=True)
    vertices = pairs.select(F.col("author").alias("v")).unionByName(
        pairs.select(F.col("parent_author").alias("v"))).distinct()
    edges = pairs.where(F.col("author") != F.col("parent_author")).select(
        F.col("author").alias("src"), F.col("parent_author").alias("dst"))
    labels = threads.connected_components(vertices, edges)
    size = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(size, on="label").select(
        F.col("v").alias("author"), F.col("label").alias("component"), "size")


def author_influence_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stationary ranking of authors over the reply graph (who gets replied to)."""
    pairs = _pairs(spark, data_dir).where(F.col("author") != F.col("parent_author")).checkpoint(eager=True)
    vertices = pairs.select(F.col("author").alias("v")).unionByName(
        pairs.select(F.col("parent_author").alias("v"))).distinct()
    edges = pairs.select(F.col("author").alias("src"), F.col("parent_author").alias("dst"),
                         F.col("replies").cast("double").alias("w"))
    ranks = threads.pagerank(vertices, edges)
    return ranks.select(F.col("v").alias("author"), "rank")
