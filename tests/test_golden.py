"""Hand-computed scenarios over a tiny two-month archive.

All rows below are made up for the test. Times are UTC epoch seconds.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from threadhouse.operators import cleaning, dimensions, reports

POST_SCHEMA = ("dump_file string, name string, author string, created_utc long, retrieved_on long, "
               "score long, num_comments long, subreddit string, subreddit_id string, title string")
COMMENT_SCHEMA = ("dump_file string, name string, author string, created_utc long, retrieved_on long, "
                  "link_id string, parent_id string, score long, subreddit string, subreddit_id string, "
                  "body string")

# (dump month, name, author, created_utc, score, num_comments, subreddit, subreddit_id)
POSTS = [
    ("2015-06", "t3_a", "ann", 1433166330, 10, 3, "ramen", "t5_1"),
    ("2015-06", "t3_b", "bob", 1433250000, 5, 0, "ramen", "t5_1"),
    ("2015-06", "t3_c", "ann", 1433116800, -3, 3, "tea", "t5_2"),
    ("2015-06", "t3_d", "cy", 1433120399, -4, 0, "tea", "t5_2"),
    ("2015-06", "t3_e", "[deleted]", 1433166330, 999, 0, "ghost", "t5_9"),
    ("2015-06", "t3_f", None, 1433166330, 999, 0, "ramen", "t5_1"),
    ("2015-06", "t3_g", "bob", 1435708799, None, 0, "tea", "t5_2"),
    ("2015-06", "t3_h", "cy", 1433163600, 3, 0, "tea", "t5_2"),
    ("2015-07", "t3_i", "ann", 1435755600, 30, 0, "Ramen", "t5_1"),
]
# (dump month, name, author, created_utc, link_id, parent_id, score, subreddit, subreddit_id)
COMMENTS = [
    ("2015-06", "t1_a", "bob", 1433170000, "t3_a", "t3_a", 1, "ramen", "t5_1"),
    ("2015-06", "t1_b", "bob", 1433170100, "t3_a", "t1_a", 2, "ramen", "t5_1"),
    ("2015-06", "t1_c", "dee", 1433170200, "t3_a", "t1_b", 3, "ramen", "t5_1"),
    ("2015-06", "t1_d", "ann", 1433170300, "t3_c", "t3_c", 1, "tea", "t5_2"),
    ("2015-06", "t1_e", "[Deleted]", 1435708799, "t3_c", "t3_c", 0, "tea", "t5_2"),
    ("2015-06", "t1_f", "[deleted]", 1433170400, "t3_c", "t3_c", 9, "tea", "t5_2"),
    ("2015-06", "t1_g", "dee", 1433170500, "t3_z", "t3_z", 1, "udon", "t5_3"),
    ("2015-07", "t1_h", "eve", 1435708800, "t3_a", "t3_a", 4, "Ramen", "t5_1"),
    ("2015-07", "t1_i", "cy", 1435708000, "t3_c", "t3_c", 1, "tea", "t5_2"),
]


def _posts(spark, month):
    rows = [(f"RS_{m}", n, a, c, c + 86400, s, k, sub, sid, "title") for m, n, a, c, s, k, sub, sid in POSTS
            if m == month]
    return spark.createDataFrame(rows, POST_SCHEMA)


def _comments(spark, month):
    rows = [(f"RC_{m}", n, a, c, c + 86400, lk, p, s, sub, sid, "body") for m, n, a, c, lk, p, s, sub, sid
            in COMMENTS if m == month]
    return spark.createDataFrame(rows, COMMENT_SCHEMA)


def _set(df):
    return sorted(spark_rows(df)[1], key=repr)


def _density(spark, root):
    return sorted(tuple(r) for r in spark.read.parquet(f"{root}/subreddit_density").select(
        "hour", "score_density", "subreddit_id", "subreddit").collect())


def _active(spark, root):
    return sorted(tuple(r) for r in spark.read.parquet(f"{root}/active_subreddit").collect())


def _june_reports(spark, dim):
    posts, comments = _posts(spark, "2015-06"), _comments(spark, "2015-06")
    density = reports.score_density(cleaning.submission_hours(posts), dim)
    monthly = reports.monthly_active_authors(comments)
    active = reports.label_monthly(monthly, dim)
    return sorted(tuple(r) for r in density.collect()), sorted(
        tuple(r) for r in active.collect()), monthly


def test_orphans(spark):
    empty = spark.createDataFrame([], "subreddit string, subreddit_id string")
    density, active, monthly = _june_reports(spark, empty)
    assert density == sorted([(0, -3, None, None), (13, 6, None, None), (23, None, None, None)])
    assert active == sorted([(None, None, "2015-06", 2), (None, None, "2015-06", 2), (None, None, "2015-06", 1)])


def test_two_names(spark):
    june = dimensions.build_subreddits(_posts(spark, "2015-06"), _comments(spark, "2015-06"))
    extra = spark.createDataFrame([("noodles", "t5_1")], "subreddit string, subreddit_id string")
    density, active, monthly = _june_reports(spark, june.unionByName(extra))
    assert density == sorted([(13, 7, "t5_1", "ramen"), (13, 7, "t5_1", "noodles"), (0, -3, "t5_2", "tea"),
                              (13, 3, "t5_2", "tea"), (23, None, "t5_2", "tea")])
    assert active == sorted([("t5_1", "ramen", "2015-06", 2), ("t5_1", "noodles", "2015-06", 2),
                             ("t5_2", "tea", "2015-06", 2), ("t5_3", "udon", "2015-06", 1)])
    ranks = {r.subreddit_id: r.rank for r in reports.rank_subreddits(monthly).collect()}
    assert ranks == {"t5_1": 1, "t5_2": 2, "t5_3": 3}


def test_text_times_round_trip(spark):
    from threadhouse.functions import epoch_to_time, parse_time

    df = spark.createDataFrame([(1433166330,), (1433116800,), (1435708799,), (None,)], "t long")
    out = df.select("t", epoch_to_time("t", as_text=True).alias("text"))
    out = out.select("t", "text", F.unix_timestamp(parse_time("text")).alias("back")).collect()
    texts = {r.t: r.text for r in out}
    assert texts[1433166330] == "01/06/2015 13:45:30"
    assert texts[1435708799] == "30/06/2015 23:59:59"
    assert all(r.back == r.t for r in out)
