"""Time and id expressions against Python's own calendar arithmetic."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from threadhouse.functions import (
    add_months_to_key,
    author_id,
    dump_month,
    epoch_to_time,
    hour_of_day,
    hour_start,
    is_kept_author,
    month_key,
    months_between_keys,
    weekday,
)

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def test_calendar_fields_match_python(spark):
    rng = random.Random(11)
    # Made-up instants from 1950 to 2050, plus day, hour and month edges.
    values = [rng.randint(-631152000, 2524608000) for _ in range(300)]
    values += [0, -1, 86399, 86400, 1433116800, 1435708799, 1435708800, 1451606399, 1451606400]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "t long")
    rows = df.select(
        "t", hour_of_day("t").alias("h"), weekday("t").alias("w"), month_key("t").alias("m"),
        F.unix_timestamp(hour_start("t")).alias("hs"),
    ).collect()
    for r in rows:
        if r.t is None:
            assert (r.h, r.w, r.m, r.hs) == (None, None, None, None)
            continue
        when = EPOCH + dt.timedelta(seconds=r.t)
        assert r.h == when.hour
        assert r.w == when.isoweekday()
        assert r.m == f"{when.year:04d}-{when.month:02d}"
        assert r.hs == r.t - when.minute * 60 - when.second


def test_month_key_arithmetic(spark):
    pairs = [("2014-01", -1), ("2014-12", 1), ("2019-12", 0), ("2016-02", -14), ("2015-06", 25)]
    df = spark.createDataFrame(pairs, "m string, n int")
    got = df.select(add_months_to_key(F.col("m"), F.col("n")).alias("k"),
                    months_between_keys(F.col("m"), add_months_to_key(F.col("m"), F.col("n"))).alias("d")).collect()
    want = []
    for m, n in pairs:
        y, mo = int(m[:4]), int(m[5:])
        idx = y * 12 + mo - 1 + n
        want.append((f"{idx // 12:04d}-{idx % 12 + 1:02d}", n))
    assert [(r.k, r.d) for r in got] == want


def test_record_rules(spark):
    # Made-up author names, including the case and spacing variants kept on purpose.
    names = [("[deleted]",), ("[Deleted]",), (" [deleted]",), ("",), (None,), ("ann",)]
    df = spark.createDataFrame(names, "author string")
    got = {r.author: (r.kept, r.aid) for r in df.select(
        "author", is_kept_author("author").alias("kept"), author_id("author").alias("aid")).collect()}
    assert got["[deleted]"][0] is False and got[None][0] is False
    assert got["[Deleted]"] == (True, "t2_[Deleted]") and got[""] == (True, "t2_")
    assert got[" [deleted]"][0] is True and got["ann"][1] == "t2_ann"
    months = spark.createDataFrame([("RS_2015-06",), ("RC_2019-12",)], "d string")
    assert [r.m for r in months.select(dump_month("d").alias("m")).collect()] == ["2015-06", "2019-12"]
    texts = spark.createDataFrame([(1433166330,)], "t long").select(
        epoch_to_time("t", as_text=True).alias("x")).first()
    assert texts.x == "01/06/2015 13:45:30"
