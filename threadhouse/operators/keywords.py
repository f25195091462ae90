"""Words that set a community apart from the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import is_kept_author
from ..functions.records import REMOVED_BODIES

WORD = r"[\p{L}\p{M}\p{N}]+"


def text_words(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """``subreddit_id, word, uses``: the posts and comments of a community that hold a word.

    Titles and bodies of kept authors count; a record that occurs again, in whatever version,
    counts once for each word. Words are runs of letters, marks and digits with a letter, in lower case.
    """
    bodies = comments.where(~F.col("body").isin(*REMOVED_BODIES)).select("subreddit_id", "name", "author", F.col("body").alias("text"))
    texts = posts.select("subreddit_id", "name", "author", F.col("title").alias("text")).unionByName(bodies).where(
        is_kept_author("author") & F.col("subreddit_id").isNotNull() & F.col("text").isNotNull())
    words = F.filter(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), 0)), lambda w: w.rlike(r"\p{L}"))
    # Versions of a record meet here, so that its words can be counted before the next shuffle.
    records = texts.select("subreddit_id", "name", words.alias("words")).groupBy("subreddit_id", "name").agg(
        F.array_distinct(F.flatten(F.collect_set("words"))).alias("words"))
    return records.select("subreddit_id", F.explode("words").alias("word")).groupBy("subreddit_id", "word").agg(
        F.count("*").alias("uses"))


def community_keywords(posts: DataFrame, comments: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words of each community with the greatest uses × ln(communities / communities using it)."""
    uses = text_words(posts, comments)
    spread = uses.groupBy("word").agg(F.count("*").alias("communities"))
    total = uses.agg(F.count_distinct("subreddit_id").alias("total"))
    scored = uses.join(spread, "word").crossJoin(F.broadcast(total)).withColumn(  # one row
        "score", F.round(F.col("uses") * F.log(F.col("total") / F.col("communities")), 6))
    best = Window.partitionBy("subreddit_id").orderBy(F.desc("score"), "word")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "subreddit_id", "rank", "word", "uses", "score")
