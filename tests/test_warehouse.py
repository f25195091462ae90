"""Monthly loads, the full rebuild, event-month layout and the JDBC export."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from compare import assert_same, spark_rows
from sample_data import sample_dirs
from threadhouse.plans import dumps, reports
from threadhouse.session import new_run_dir


def _table(spark, path):
    return sorted(spark_rows(spark.read.parquet(path))[1], key=repr)


@pytest.mark.parametrize("data_dir", sample_dirs())
def test_reports_from_dump_lines_match_sql(spark, data_dir):
    assert_same(dumps.reports_from_dump_lines_job(spark, data_dir), dumps.REPORTS_FROM_DUMP_LINES_SQL, data_dir)


@pytest.mark.parametrize("data_dir", sample_dirs())
def test_reports_from_dumps_match_sql(spark, data_dir):
    assert_same(dumps.reports_from_dumps_job(spark, data_dir), dumps.REPORTS_FROM_DUMPS_SQL, data_dir)


def test_dump_lines_reach_both_reports(spark):
    # Made-up dump lines: 1433166331 is 2015-06-01 13:45:31 UTC.
    post = '{"name": "t3_%s", "author": "%s", "created_utc": 1433166331, "score": %d, "subreddit": "tea", "subreddit_id": "t5_1"}'
    note = '{"name": "t1_%s", "author": "%s", "created_utc": "1433166331", "link_id": "t3_a", "subreddit": "tea", "subreddit_id": "t5_1"}'
    rows = [(1, "RS_2015-06", post % ("a", "ann", 4)), (2, "RS_2015-06", post % ("b", "bob", 7)),
            (3, "RS_2015-06", post % ("c", "[deleted]", 100)), (4, "RS_2015-06", '{"name": "t3_d", "auth'),
            (5, "RC_2015-06", note % ("a", "ann")), (6, "RC_2015-06", note % ("b", "ann")),
            (7, "RC_2015-06", note % ("c", "cid")), (8, "RC_2015-06", "")]
    lines = spark.createDataFrame(rows, "line_id long, dump_file string, line string")
    root = new_run_dir(spark, "wh-lines")
    counts = dumps.load_dump_lines(spark, lines, root, "2015-06")
    assert counts == {"submission": 2, "comment": 3, "authors": 3, "subreddit": 1, "subreddit_density": 1, "active_subreddit": 1}
    density = spark.read.parquet(f"{root}/subreddit_density").first()
    assert (density.hour, density.score_density, density.subreddit) == (13, 5, "tea")
    active = spark.read.parquet(f"{root}/active_subreddit").first()
    assert (active.date, active.unique_authors, active.subreddit) == ("2015-06", 2, "tea")


def test_saved_reports_keep_one_name(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    first, second = (reports.score_density_job(spark, data_dir) for _ in range(2))
    homes = [{os.path.dirname(os.path.dirname(f)) for f in df.inputFiles()} for df in (first, second)]
    assert homes[0] == homes[1] and len(homes[0]) == 1
    assert first.count() == second.count()
