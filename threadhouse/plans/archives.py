"""From newly landed archives to the warehouse and both reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..functions import dump_month, is_kept_author
from ..operators import cleaning, dimensions
from ..session import ensure_checkpoint_dir, new_run_dir, use_utc
from ..sinks import files, versions
from ..sources import archives as landing
from ..sources import json_lines
from ..sources.tables import read_archives
from .warehouse import Warehouse

ARCHIVE = ["file_name", "content_hash"]
MANIFEST_SCHEMA = StructType([
    StructField("file_name", StringType()), StructField("content_hash", StringType()), StructField("status", StringType()),
    StructField("reason", StringType()), StructField("lines", LongType()), StructField("quarantined", LongType()),
    StructField("facts", LongType()),
])


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every archive that the warehouse ``root`` has finished with, loaded or rejected."""
    return versions.read_current(spark, f"{root.rstrip('/')}/archives", MANIFEST_SCHEMA)


def load_archives(spark: SparkSession, archives: DataFrame, root: str) -> DataFrame:
    """Load archives that the warehouse ``root`` hasn't seen and rebuild both reports; returns the manifest.

    Archives are told apart by name and content. A damaged one loads nothing and is listed
    with the reason; good lines become facts, the others are kept in ``quarantine``. Every
    table is stored per archive, and the manifest is written last: a run that was stopped is
    simply run again, and neither order nor split of the archives changes a table.
    """
    use_utc(spark)
    ensure_checkpoint_dir(spark)
    wh, held = Warehouse(spark, root), read_manifest(spark, root)
    if "content_hash" not in archives.columns:
        archives = archives.withColumn("content_hash", F.sha2("payload", 256))
    landed = landing.land(archives.join(held.select(*ARCHIVE), ARCHIVE, "left_anti"), wh.path("landing"))
    ended = landed.where("line_no IS NULL").select(*ARCHIVE, "lines", F.col("rejected").alias("reason"))
    if ended.isEmpty():
        return held

    load = F.sha2(F.concat_ws("\n", *ARCHIVE), 256)
    lines = landed.where("line_no IS NOT NULL").select(*ARCHIVE, "line_no", F.col("file_stem").alias("dump_file"), "line")
    keep = [*ARCHIVE, "line_no", "dump_file"]
    checked = new_run_dir(spark, "checked-lines")
    json_lines.line_verdicts(lines, keep=keep).withColumn(files.LOAD_COLUMN, load).write.parquet(checked)
    verdicts = spark.read.parquet(checked)
    bad, good = verdicts.where("reason IS NOT NULL"), verdicts.where("reason IS NULL")
    files.write_loads(bad.select(*keep, "reason", "line", files.LOAD_COLUMN), wh.path("quarantine"))

    also = ("dump_file", files.LOAD_COLUMN)
    posts = json_lines.parse_post_lines(good.where("kind = 'submissions'"), keep=also).where(is_kept_author("author"))
    comments = json_lines.parse_comment_lines(good.where("kind = 'comments'"), keep=also).where(is_kept_author("author"))
    files.write_loads(cleaning.project_submissions(posts, files.LOAD_COLUMN), wh.path("submission"))
    files.write_loads(cleaning.project_comments(comments, files.LOAD_COLUMN), wh.path("comment"))
    number = len(versions.complete_versions(spark, wh.path("archives"))) + 1
    wh.add_authors(dimensions.build_authors(posts, comments), f"archives-{number}")
    pairs = [dump_month("dump_file").alias("month"), "subreddit", "subreddit_id"]
    delta = posts.select(*pairs).unionByName(comments.select(*pairs)).distinct()
    versions.write_next(dimensions.merge_communities(wh.dated_communities(), delta), wh.path("subreddit"))
    wh.rebuild_reports()

    facts = wh.submissions().select(files.LOAD_COLUMN).unionByName(wh.comments().select(files.LOAD_COLUMN)).groupBy(
        files.LOAD_COLUMN).agg(F.count("*").alias("facts"))
    counted = ended.withColumn(files.LOAD_COLUMN, load).join(
        bad.groupBy(files.LOAD_COLUMN).agg(F.count("*").alias("quarantined")), files.LOAD_COLUMN, "left").join(
        facts, files.LOAD_COLUMN, "left")
    zero = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("lines", "quarantined", "facts")]
    new = counted.select(*ARCHIVE, F.when(F.col("reason").isNull(), "loaded").otherwise("rejected").alias("status"), "reason", *zero)
    versions.write_next(held.unionByName(new), wh.path("archives"))
    return read_manifest(spark, root)


def archives_to_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all archives of a folder into a fresh warehouse; one manifest row per archive."""
    archives = read_archives(spark, data_dir).select("file_name", "payload")
    return load_archives(spark, archives, new_run_dir(spark, "warehouse")).drop("reason")
