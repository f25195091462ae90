"""License notices found by diagonal voting of word pairs.

Every pair of neighbouring words is hashed and joined to the places of the same
pair in a table of notices. A pair at word ``i`` that stands at place ``j`` of a
notice votes for the diagonal ``i - j``: the word where the notice would begin.
Votes on one diagonal are an exact quotation; neighbouring diagonals are merged,
so a notice with a word added or left out still counts as one span. Last, the words
of each span are checked for those that set one license apart from another.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadhouse.llm.columns import let, read_documents

# Everything in ASCII but letters and digits separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    """Wording to look for: exactly as a phrase, or loosely as a notice.

    A loose notice must hold one of the words in ``needs``, if any, and none in ``bars``.
    """

    label: str
    text: str
    exact: bool = False
    needs: tuple[str, ...] = ()
    bars: tuple[str, ...] = ()


PHRASES = (
    Notice("gpl", "gnu general public license", exact=True),
    Notice("apache", "apache license", exact=True),
    Notice("cc-by", "cc by", exact=True),
    Notice("mit", "mit license", exact=True),
)
# Opening words of widely used public license notices.
NOTICES = (
    Notice("apache-2.0", "licensed under the apache license version 2 0", needs=("2", "v2")),
    Notice("gpl-3.0", "licensed under the gnu general public license version 3",
           needs=("3", "v3", "gplv3"), bars=("lesser", "library", "affero")),
    Notice("gpl-notice", "this program is free software you can redistribute it and or modify it under the terms of"),
    Notice("mit-notice", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Notice("bsd-notice", "redistribution and use in source and binary forms with or without modification are permitted"),
    Notice("cc-by-4.0", "licensed under a creative commons attribution 4 0 international license", needs=("4", "v4"),
           bars=("noncommercial", "commercial", "nc", "sharealike", "share", "sa", "noderivatives", "noderivs", "derivatives", "nd")),
    Notice("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0", needs=("2", "v2")),
    Notice("all-rights-reserved", "all rights reserved"),
)
ADDED = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

#: A word missing from a span stands no further than this from one of its pairs.
NEAR = 6


def _pair(words: Column, i: Column) -> Column:
    return F.xxhash64(F.get(words, i), F.get(words, i + 1))


def notice_places(spark: SparkSession, notices) -> DataFrame:
    """A row for each word pair of each notice: its hash and its place."""
    rows = [
        (n, notice.label, notice.exact, len(w), j, w[j], w[j + 1])
        for n, notice in enumerate(notices)
        for w in [notice.text.split()]
        for j in range(len(w) - 1)
    ]
    frame = spark.createDataFrame(
        rows, "notice int, label string, exact boolean, length int, place int, a string, b string")
    return frame.select("notice", "label", "exact", "length", "place", F.xxhash64("a", "b").alias("pair"))


def _verified(notices, words: Column) -> Column:
    """Whether the words of a span fit what its notice needs and bars."""
    fits = F.lit(True)
    for n, notice in enumerate(notices):
        if notice.needs or notice.bars:
            holds = lambda some: F.exists(words, lambda x: x.isin(*some))
            own = (holds(notice.needs) if notice.needs else F.lit(True)) & ~(holds(notice.bars) if notice.bars else F.lit(False))
            fits = F.when(F.col("notice") == n, own).otherwise(fits)
    return fits


def find_licenses(docs: DataFrame, notices=PHRASES + NOTICES, min_share: float = 0.75, max_gap: int = 3) -> DataFrame:
    """Add license counts and labels to every document; see ``ADDED``.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of exact
    phrases; ``labels`` also names notices of which at least ``min_share`` of the
    word pairs stand within a span, on diagonals no more than ``max_gap`` apart, if
    the span's words also fit what the notice needs and bars.
    ``score`` is the best share found. Words are compared in lower case. A null
    text has no words; repeated rows each get their own result; input columns
    other than ``doc_id`` are not carried along.
    """
    places = notice_places(docs.sparkSession, notices)
    wanted = [r[0] for r in places.select("pair").distinct().collect()]

    telling = sorted({word for notice in notices for word in notice.needs + notice.bars})

    def near(w: Column, i: Column) -> Column:
        around = F.sequence(F.greatest(i - NEAR, F.lit(0)), F.least(i + NEAR + 1, F.size(w) - 1))
        return F.transform(F.filter(around, lambda k: F.get(w, k).isin(*telling)), lambda k: F.struct(
            k.alias("at"), F.get(w, k).alias("word")))

    def hits(w: Column) -> Column:
        starts = F.when(F.size(w) >= 2, F.sequence(F.lit(0), F.size(w) - 2)).otherwise(F.array().cast("array<int>"))
        found = F.filter(starts, lambda i: _pair(w, i).isin(*wanted))
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.transform(found, lambda i: F.struct(i.alias("at"), _pair(w, i).alias("pair"), near(w, i).alias("near"))).alias("hits"),
        )

    text = F.coalesce(F.col("text"), F.lit(""))
    scanned = docs.select(
        "doc_id", F.monotonically_increasing_id().alias("row"),
        let(F.transform(F.array_remove(F.split(text, SEPARATORS), ""), F.lower), hits).alias("s"))
    pairs = scanned.select("doc_id", "row", "s.n_words", F.explode_outer("s.hits").alias("hit"))
    pairs = pairs.select("doc_id", "row", "n_words", "hit.at", "hit.pair", "hit.near").join(places, "pair", "left")

    document, notice = ["row", "doc_id", "n_words"], ["notice", "label", "exact", "length"]
    diagonals = pairs.withColumn("diagonal", F.col("at") - F.col("place")).groupBy(*document, *notice, "diagonal").agg(
        F.count("place").alias("votes"), F.flatten(F.collect_set("near")).alias("near"))
    earlier = Window.partitionBy("row", "notice").orderBy("diagonal")
    # An exact phrase keeps to one diagonal; a loose notice joins those nearby.
    apart = F.when(F.col("exact"), F.lit(0)).otherwise(F.lit(max_gap))
    opens = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(earlier) > apart, F.lit(True))
    spans = (
        diagonals.withColumn("opens", opens.cast("int"))
        .withColumn("span", F.sum("opens").over(earlier))
        .groupBy(*document, *notice, "span")
        .agg(F.min("diagonal").alias("start"), F.max("diagonal").alias("last"), F.sum("votes").alias("votes"),
             F.flatten(F.collect_list("near")).alias("near"))
        .withColumn("share", F.least(F.lit(1.0), F.col("votes") / (F.col("length") - 1)))
    )
    base = F.col("exact") & (F.col("votes") == F.col("length") - 1)
    inside = F.filter("near", lambda x: x["at"].between(F.col("start"), F.col("last") + F.col("length") - 1))
    verified = _verified(notices, F.transform(inside, lambda x: x["word"]))
    known = base | (~F.col("exact") & (F.col("share") >= min_share) & verified)
    names = lambda which: F.concat_ws(",", F.sort_array(F.collect_set(F.when(which, F.col("label")))))
    return spans.groupBy(*document).agg(
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        names(base).alias("base_labels"),
        names(known).alias("labels"),
        F.coalesce(F.max(F.when(known, F.col("share"))), F.lit(0.0)).alias("score"),
    ).select("doc_id", *ADDED)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document of a folder."""
    return find_licenses(read_documents(spark, data_dir))
