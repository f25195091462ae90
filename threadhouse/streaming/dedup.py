"""Emit each comment once as dumps stream in.

Streaming ``dropDuplicates`` remembers every name in the checkpoint's state store, with no
timeout, but keeps whichever row of a name it meets first in a micro-batch. So each
micro-batch is first reduced to the earliest row of every name: least dump file, then
least ``retrieved_on`` with NULL last. A second stream over these rows drops the names
that were emitted before. With dumps arriving in month order that gives the first
arrival, however the files are split into micro-batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from . import common


def earliest_rows(rows: DataFrame) -> DataFrame:
    """One row per ``name``: earliest dump, then earliest retrieval (NULL last).

    The remaining columns only break ties between differing copies so that the choice is repeatable.
    """
    order = ["dump_file", "retrieved_on", *[c for c in rows.columns if c not in ("dump_file", "retrieved_on")]]
    place = F.row_number().over(Window.partitionBy("name").orderBy(*[F.col(c).asc_nulls_last() for c in order]))
    return rows.withColumn("_place", place).where("_place = 1").drop("_place")


def run_dedup(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Process the arrived files and return every comment emitted so far.

    The earliest rows of each micro-batch stay under ``<out>/_arrived``.
    """
    schema, arrived = stream.schema, f"{out.rstrip('/')}/_arrived"

    def emit(batch: DataFrame, batch_id: int) -> None:
        common.write_batch(batch, out, batch_id)

    def handler(batch: DataFrame, batch_id: int) -> None:
        # A folder of its own for every attempt: the second stream may still need files of one that
        # failed, and finds the same rows in both.
        earliest_rows(batch).write.parquet(f"{common.batch_path(arrived, batch_id)}/{uuid.uuid4().hex}")
        names = common.file_stream(spark, arrived, schema).dropDuplicates(["name"])
        common.run_to_end(names, f"{checkpoint}/names", emit)

    common.run_to_end(stream, f"{checkpoint}/arrivals", handler)
    return common.read_batches(spark, out, schema).drop(common.BATCH_COLUMN)
