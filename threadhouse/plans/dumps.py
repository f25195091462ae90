"""From raw dump lines to the finished reports in one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.star import build_star_schema
from ..session import new_run_dir
from ..sinks.files import append_table
from ..sources import json_lines
from ..sources.tables import read_dump_lines
from .ingest import PARSE_COMMENT_LINES_SQL, PARSE_SUBMISSION_LINES_SQL, QUARANTINE_BAD_LINES_SQL
from .warehouse import Warehouse, refresh_warehouse


def load_dump_lines(spark: SparkSession, lines: DataFrame, root: str, load_id: str) -> dict[str, int]:
    """Parse ``line`` of every dump, store the star schema and rebuild both reports.

    ``dump_file`` tells posts (``RS_``) from comments (``RC_``). Lines that break a load
    rule are set aside with their text and the reason, under ``quarantine`` in the warehouse
    ``root``. Returns the number of rows of every table.
    """
    wh = Warehouse(spark, root)
    verdicts = json_lines.line_verdicts(lines)
    append_table(verdicts.where("reason IS NOT NULL").select("line_id", "dump_file", "reason", "line"), wh.path("quarantine"), load_id)
    good = verdicts.where("reason IS NULL")
    posts = json_lines.parse_post_lines(good.where(F.col("dump_file").startswith("RS_")))
    comments = json_lines.parse_comment_lines(good.where(F.col("dump_file").startswith("RC_")))
    return refresh_warehouse(spark, root, build_star_schema(posts, comments), load_id)


def reports_from_dump_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw lines into a fresh warehouse; one row per saved table."""
    counts = load_dump_lines(spark, read_dump_lines(spark, data_dir), new_run_dir(spark, "warehouse"), "dump-lines")
    return spark.createDataFrame(list(counts.items()), "table_name string, rows_written bigint")


def reports_from_dumps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw lines into a fresh warehouse and return the rows of both reports."""
    root = new_run_dir(spark, "warehouse")
    load_dump_lines(spark, read_dump_lines(spark, data_dir), root, "dump-lines")
    return Warehouse(spark, root).report_rows()


_LOADED = f"""
bad AS ({QUARANTINE_BAD_LINES_SQL}),
p AS (SELECT * FROM ({PARSE_SUBMISSION_LINES_SQL}) WHERE author IS NOT NULL AND author <> '[deleted]'
      AND line_id NOT IN (SELECT line_id FROM bad)),
c AS (SELECT * FROM ({PARSE_COMMENT_LINES_SQL}) WHERE author IS NOT NULL AND author <> '[deleted]'
      AND line_id NOT IN (SELECT line_id FROM bad)),
dim AS (SELECT subreddit, subreddit_id FROM p UNION SELECT subreddit, subreddit_id FROM c)"""

# Both reports over kept posts p, kept comments c and the community table dim.
REPORT_ROWS_SQL = """
SELECT 'subreddit_density' AS report, dim.subreddit_id, dim.subreddit,
       CAST(hour(make_timestamp(p.created_utc * 1000000)) AS INTEGER) AS hour, CAST(NULL AS VARCHAR) AS date,
       CAST(trunc(sum(p.score) / count(*)) AS BIGINT) AS value
FROM p LEFT JOIN dim ON p.subreddit_id = dim.subreddit_id GROUP BY ALL
UNION ALL
SELECT 'active_subreddit', dim.subreddit_id, dim.subreddit, NULL, m.date, m.n
FROM (SELECT subreddit_id, strftime(make_timestamp(created_utc * 1000000), '%Y-%m') AS date, count(DISTINCT author) AS n
      FROM c GROUP BY ALL) m LEFT JOIN dim ON m.subreddit_id = dim.subreddit_id
"""

REPORTS_FROM_DUMPS_SQL = f"WITH {_LOADED} {REPORT_ROWS_SQL}"

REPORTS_FROM_DUMP_LINES_SQL = f"""
WITH {_LOADED},
density AS (SELECT DISTINCT dim.subreddit_id, dim.subreddit, hour(make_timestamp(p.created_utc * 1000000))
            FROM p LEFT JOIN dim ON p.subreddit_id = dim.subreddit_id),
monthly AS (SELECT DISTINCT subreddit_id, strftime(make_timestamp(created_utc * 1000000), '%Y-%m') AS date FROM c)
SELECT 'submission' AS table_name, (SELECT count(*) FROM p) AS rows_written
UNION ALL SELECT 'comment', (SELECT count(*) FROM c)
UNION ALL SELECT 'authors', (SELECT count(*) FROM (SELECT author FROM p UNION SELECT author FROM c))
UNION ALL SELECT 'subreddit', (SELECT count(*) FROM dim)
UNION ALL SELECT 'subreddit_density', (SELECT count(*) FROM density)
UNION ALL SELECT 'active_subreddit', (SELECT count(*) FROM monthly LEFT JOIN dim ON monthly.subreddit_id = dim.subreddit_id)
"""
