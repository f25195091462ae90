"""Keep a warehouse current by loading dump files as they arrive.

One streaming query reads the post and the comment landing folders (a union
of two file streams, so the warehouse has one checkpoint). The checkpoint
remembers which files were loaded; after a restart only unseen files are
read. Each micro-batch:

* appends its kept post and comment facts under ``load_id = b<batch id>``;
* adds authors not seen before;
* merges its community pairs into the community dimension.

No watermark is used: late rows are loaded like any other.

Community merge. Rows of the dimension carry the dump month that supplied
them (NULL for rows of the starting snapshot). For every id in a batch only
the pairs from the batch's latest dump month holding it count; they replace
the id's current rows when their month is later, join them when it is the
same month (a month's two dumps may land in different batches), and are
ignored when it is earlier. Rows with a NULL id never match and accumulate.
The result is therefore the same however the files are split into batches,
and replaying a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions import dump_month, is_kept_author
from ..operators import cleaning, dimensions
from ..plans.warehouse import Warehouse
from ..session import ensure_checkpoint_dir, use_utc
from ..sinks import files, versions
from . import common

RECORD_COLUMNS = ["name", "dump_file", "author", "created_utc", "num_comments", "score",
                  "subreddit", "subreddit_id", "link_id", "parent_id"]


def record_stream(spark: SparkSession, posts_landing: str, comments_landing: str, schema: StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Both landing folders as one stream of raw records tagged with their kind."""
    posts = common.file_stream(spark, posts_landing, schema, max_files_per_trigger=max_files_per_trigger)
    comments = common.file_stream(spark, comments_landing, schema, max_files_per_trigger=max_files_per_trigger)
    return posts.withColumn("kind", F.lit("RS")).unionByName(comments.withColumn("kind", F.lit("RC")))


class IncrementalLoader:
    """Streaming loads into one warehouse folder with one checkpoint."""

    def __init__(self, spark: SparkSession, warehouse_root: str, publish: bool = False):
        self.spark, self.publish = spark, publish
        self.wh = Warehouse(spark, warehouse_root)
        self.checkpoint = f"{self.wh.root}/_checkpoint"

    def start_from(self, snapshot: DataFrame) -> None:
        """Seed the community dimension once from an existing snapshot."""
        self.wh.init_communities(snapshot)

    def load_batch(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(is_kept_author("author")).persist()
        try:
            load_id = f"b{batch_id}"
            posts = rows.where(F.col("kind") == "RS")
            comments = rows.where(F.col("kind") == "RC")
            files.append_table(cleaning.project_submissions(posts), self.wh.path("submission"), load_id)
            files.append_table(cleaning.project_comments(comments), self.wh.path("comment"), load_id)
            self.wh.add_authors(dimensions.build_authors(rows), load_id)
            delta = rows.select("subreddit", "subreddit_id", dump_month("dump_file").alias("month")).distinct()
            versions.write_next(dimensions.merge_communities(self.wh.dated_communities(), delta), self.wh.path("subreddit"))
            if self.publish:
                self.wh.publish_reports(batch_id + 1)
        finally:
            rows.unpersist()

    def run(self, stream: DataFrame) -> None:
        use_utc(self.spark)
        ensure_checkpoint_dir(self.spark)
        common.run_to_end(stream, self.checkpoint, self.load_batch)

    def community_table(self) -> DataFrame:
        """The community dimension as users see it: distinct (subreddit, subreddit_id) rows."""
        return self.wh.communities().distinct()


def incremental_load(spark: SparkSession, posts_landing: str, comments_landing: str, warehouse_root: str,
                     schema: StructType, snapshot: DataFrame | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Load every dump file not yet loaded into ``warehouse_root`` and return its community table.

    ``schema`` declares the record columns the files hold (at least
    ``RECORD_COLUMNS``). On the first run the community dimension starts from
    ``snapshot`` when given. The warehouse's own checkpoint remembers loaded
    files, so calling this again after new files land loads only those. Both
    reports are then rebuilt from the whole warehouse.
    """
    loader = IncrementalLoader(spark, warehouse_root)
    if snapshot is not None:
        loader.start_from(snapshot)
    stream = record_stream(spark, posts_landing, comments_landing, schema, max_files_per_trigger)
    loader.run(stream)
    loader.wh.rebuild_reports()
    return loader.community_table()


def incremental_reports(spark: SparkSession, posts_landing: str, comments_landing: str, warehouse_root: str,
                        schema: StructType, snapshot: DataFrame | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Load like ``incremental_load`` and return both reports, kept current while it runs.

    After every micro-batch the reports are rebuilt from the whole warehouse and published
    as one version, so readers never see one of them without the other. A batch that is
    replayed after a failure publishes its version again.
    """
    loader = IncrementalLoader(spark, warehouse_root, publish=True)
    if snapshot is not None:
        loader.start_from(snapshot)
    loader.run(record_stream(spark, posts_landing, comments_landing, schema, max_files_per_trigger))
    return loader.wh.published_reports()
