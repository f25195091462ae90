"""Live per-community activity maintained while comment dumps stream in.

Both aggregations run in update mode without a watermark: a comment that
arrives months late still updates its own hour or month, so no group is ever
dropped and the state keeps every group (use the RocksDB state store for large
state). Changed rows of each micro-batch go to an update log; the current
table is the latest row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from ..functions import hour_start, is_kept_author, month_key
from ..operators.sketches import distinct_estimate
from ..session import use_utc
from . import common

HOURLY_SCHEMA = StructType([
    StructField("subreddit_id", StringType()), StructField("window_start", TimestampType()),
    StructField("comments", LongType()), StructField("score_sum", LongType()),
])
ESTIMATE_SCHEMA = StructType([
    StructField("subreddit_id", StringType()), StructField("date", StringType()),
    StructField("approx_authors", LongType()),
])


def hourly_activity_counts(comments: DataFrame) -> DataFrame:
    """Kept comments and score sums per community and clock hour (works on streams)."""
    rows = comments.where(
        is_kept_author("author") & F.col("subreddit_id").isNotNull() & F.col("created_utc").isNotNull()
    )
    return rows.groupBy("subreddit_id", hour_start("created_utc").alias("window_start")).agg(
        F.count(F.lit(1)).alias("comments"),
        F.coalesce(F.sum("score"), F.lit(0).cast("bigint")).alias("score_sum"),
    )


def active_authors_estimate(comments: DataFrame) -> DataFrame:
    """Estimated distinct kept commenters per community and month (works on streams)."""
    rows = comments.where(
        is_kept_author("author") & F.col("subreddit_id").isNotNull() & F.col("created_utc").isNotNull()
    )
    return rows.groupBy("subreddit_id", month_key("created_utc").alias("date")).agg(
        distinct_estimate("author").alias("approx_authors")
    )


def _run_update_log(stream: DataFrame, out: str, checkpoint: str) -> None:
    def handler(batch: DataFrame, batch_id: int) -> None:
        common.write_batch(batch, out, batch_id)

    common.run_to_end(stream, checkpoint, handler, output_mode="update")


def run_hourly_activity(spark: SparkSession, comments_stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Process the arrived comment files and return the current hourly table."""
    use_utc(spark)
    _run_update_log(hourly_activity_counts(comments_stream), out, checkpoint)
    return hourly_table(spark, out)


def hourly_table(spark: SparkSession, out: str) -> DataFrame:
    log = common.read_batches(spark, out, HOURLY_SCHEMA)
    return common.latest_rows(log, ["subreddit_id", "window_start"], ["comments", "score_sum"])


def run_active_authors_estimate(spark: SparkSession, comments_stream: DataFrame, out: str,
                                checkpoint: str) -> DataFrame:
    """Process the arrived comment files and return the current monthly estimates."""
    use_utc(spark)
    _run_update_log(active_authors_estimate(comments_stream), out, checkpoint)
    return estimate_table(spark, out)


def estimate_table(spark: SparkSession, out: str) -> DataFrame:
    log = common.read_batches(spark, out, ESTIMATE_SCHEMA)
    return common.latest_rows(log, ["subreddit_id", "date"], ["approx_authors"])
