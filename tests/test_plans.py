"""Physical plans: JVM-only evaluation, pushdown and pruning, and invariants."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from threadhouse.operators import cleaning, dimensions
from threadhouse.plans import reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_push_filters_and_prune_columns(spark, data_root):
    df = reports.score_density_table(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(author), Not(EqualTo(author,[deleted]))" in plan
    # Titles and bodies are never read for the report.
    assert "title" not in plan and "body" not in plan


def test_attach_with_full_dimension_equals_direct_ids(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    posts = spark.read.parquet(f"{data_dir}/post_records.parquet")
    comments = spark.read.parquet(f"{data_dir}/comment_records.parquet")
    authors = dimensions.build_authors(posts, comments)
    kept = cleaning.drop_deleted_authors(comments)
    joined = dimensions.attach_author_id(kept, authors).select("name", "author_id")
    direct = cleaning.comment_fact(comments).select(F.col("comment_id").alias("name"), "author_id")
    assert sorted(spark_rows(joined)[1]) == sorted(spark_rows(direct)[1])
    assert kept.count() == cleaning.comment_fact(comments).count()
