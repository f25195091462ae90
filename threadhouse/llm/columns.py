"""Column expressions shared by the text operators; all run inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadhouse.session import new_run_dir

WHITE_SPACE = r"[ \t\n\x0B\f\r]+"
#: Short rows, such as links or lines, that make up a partition of their own.
PART_ROWS = 50_000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def in_few_parts(frame: DataFrame, rows: int | None, each: int = PART_ROWS) -> DataFrame:
    """``frame`` in no more partitions than about ``rows`` rows need, ``each`` in one; as it is if None.

    Every partition that is written becomes a file. Without Hadoop's native library a process is
    started for each file on a local disk to set its rights, which costs more than a few rows do.
    """
    if rows is None:
        return frame
    return frame.coalesce(max(frame.sparkSession.sparkContext.defaultParallelism, -(-rows // each)))


def saved(frame: DataFrame, name: str, rows: int | None = None) -> DataFrame:
    """``frame`` written as a table and read again: cuts its plan as a checkpoint does, in less space.

    ``rows``, where about known, keeps a small table in few files.
    """
    folder = new_run_dir(frame.sparkSession, name)
    in_few_parts(frame, rows).write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand texts to Python at most ``rows`` at a time, so that workers need little memory."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= rows:
        spark.conf.set(key, str(rows))


def words(text: Column) -> Column:
    """Runs of anything but ASCII white space, in order; empty for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only, leaving every other letter as it is."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(text, upper, lower)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` once and use it many times in ``body``.

    The optimizer merges neighbouring projections, which would evaluate a
    costly expression again at each use inside a lambda function.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def drop_clashing(frame: DataFrame, names: list[str]) -> DataFrame:
    """``frame`` without input columns that an operator is about to add."""
    taken = {n.lower() for n in names}
    return frame.drop(*[c for c in frame.columns if c.lower() in taken])
