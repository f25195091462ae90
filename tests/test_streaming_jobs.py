"""Streaming jobs over made-up dump files landing one after another."""

from __future__ import annotations

import bz2
import lzma
import os
import time

from threadhouse.streaming import dedup

SCHEMA = ("name string, dump_file string, author string, created_utc long, retrieved_on long, score long, "
          "subreddit string, subreddit_id string, link_id string, parent_id string, body string")


def _land(spark, folder, dump, rows, stamp):
    """Write one dump's rows as its own file and give it a landing time."""
    path = os.path.join(folder, f"dump={dump}")
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)
    for name in os.listdir(path):
        os.utime(os.path.join(path, name), (stamp, stamp))


def _row(name, dump, author, created, retrieved, score, sid="t5_1"):
    return (name, dump, author, created, retrieved, score, "ramen", sid, "t3_a", "t3_a", "text")


def test_earliest_rows_need_no_python_per_name(spark):
    # Made-up copies: the least dump wins, then the least retrieval time that is known.
    rows = [_row("t1_a", "RC_2015-07", "ann", 1, 5, 9), _row("t1_a", "RC_2015-06", "ann", 1, None, 1),
            _row("t1_a", "RC_2015-06", "ann", 1, 8, 2), _row("t1_b", "RC_2015-07", None, 1, None, 3),
            _row("t1_b", "RC_2015-07", "bob", 1, None, 4)]
    found = dedup.earliest_rows(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r.name, r.score) for r in found.collect()) == [("t1_a", 2), ("t1_b", 4)]
    assert "Pandas" not in found._jdf.queryExecution().executedPlan().toString()
