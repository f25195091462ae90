"""Boilerplate lines found through two template trees of fixed depth.

Lines go down a tree: first by their number of words, then by their leading words,
with words that hold a digit taken as variable. Lines that reach no leaf shared by
enough documents go down a second tree by their last words, so a name among the leading
words doesn't keep them apart. In a shared leaf, each line proposes a template: the words
it has in common with most others. Lines that fit a template found in enough unrelated
documents are boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadhouse.llm.columns import drop_clashing, let, read_documents, saved, words

VARIABLE = "<*>"
#: Documents that share all but this part of their words are copies of each other.
COPY_DIFFERS = 0.05


def _mask(line: Column, words: Column) -> Column:
    """The words of a line with those that hold a digit as variable, if any other has a letter.

    Where there is none, the numbers are all that the line says.
    """
    digit = "[0-9]"
    return F.when(line.rlike(digit) & F.exists(words, lambda w: w.rlike(r"\p{L}") & ~w.rlike(digit)), F.transform(
        words, lambda w: F.when(w.rlike(digit), VARIABLE).otherwise(w))).otherwise(words)


def _leaves(words: Column, depth: int, min_match: float) -> Column:
    """The leaf of a line in each tree; they share no word, so one variable word spoils only one.

    A line too short to have any word differ has all its words as its leaf in the first tree alone.
    """
    def ends(size: Column) -> Column:
        first, last = F.least(F.lit(depth), F.floor(size / 2).cast("int")), F.least(F.lit(depth), F.ceil(size / 2).cast("int"))
        return F.when(needed(size, min_match) == size, F.struct(
            F.xxhash64(size, words).alias("leaf"), F.lit(None).cast("long").alias("last"))).otherwise(F.struct(
                F.xxhash64(size, F.slice(words, 1, first)).alias("leaf"),
                F.xxhash64(F.lit("last"), size, F.slice(words, size - last + 1, last)).alias("last")))

    return ends(F.size(words))


def template_lines(docs: DataFrame, depth: int, min_match: float) -> DataFrame:
    """A row for each line with a letter or digit: document, place, leaves and hash.

    ``doc_hash`` combines the hashes of all lines, ``doc_words`` counts their words.
    """
    def row(line: Column, at: Column) -> Column:
        return let(words(line), lambda w: F.struct(
            at.alias("at"), F.when(line.rlike(r"[\p{L}\p{N}]"), let(_mask(line, w), lambda m: _leaves(m, depth, min_match))).alias("leaves"),
            F.size(w).alias("n"), F.xxhash64(w).alias("hash")))

    def rows(lines: Column) -> Column:
        return F.struct(
            F.aggregate(lines, F.lit(0).cast("long"), lambda a, x: a.bitwiseXOR(x["hash"])).alias("doc_hash"),
            F.aggregate(lines, F.lit(0), lambda a, x: a + x["n"]).alias("doc_words"),
            F.filter(lines, lambda x: x["leaves"].isNotNull()).alias("lines"))

    found = docs.select(document_key().alias("doc"), let(F.transform(text_lines(), row), rows).alias("d"))
    return found.select("doc", "d.doc_hash", "d.doc_words", F.explode("d.lines").alias("l")).select(
        "doc", "doc_hash", "doc_words", "l.at", "l.leaves.leaf", "l.leaves.last", "l.hash")


def text_lines() -> Column:
    return F.split(F.coalesce(F.col("text"), F.lit("")), "\n")


def with_words(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """``lines`` with the hashes of their words, fetched from ``docs`` as few lines need them."""
    places = lines.groupBy("doc", "doc_hash", "doc_words").agg(F.collect_set(F.struct("at", "leaf", "hash")).alias("places"))

    def masked(line: Column) -> Column:
        return F.transform(let(words(line), lambda w: _mask(line, w)), lambda w: F.xxhash64(w))

    def fetch(text: Column) -> Column:
        return F.transform("places", lambda p: p.withField("words", let(F.get(text, p["at"]), masked)))

    texts = docs.select(document_key().alias("doc"), "text").join(merged(places), "doc")
    return texts.select("doc", "doc_hash", "doc_words", F.explode(let(text_lines(), fetch)).alias("p")).select(
        "doc", "doc_hash", "doc_words", "p.*")


def merged(rows: DataFrame) -> DataFrame:
    """``rows`` for a join that shuffles and sorts both sides.

    All tables here grow with the documents, but hashes of lines and words that recur
    fill so little of a file that Spark would take them for small and broadcast them.
    """
    return rows.hint("merge")


def document_key() -> Column:
    """Documents are told apart by id and text, so a repeated id does no harm."""
    return F.xxhash64("doc_id", "text")


def in_enough(rows: DataFrame, key: str, group: str, least: int) -> DataFrame:
    """Values of ``key`` that occur with at least ``least`` values of ``group``."""
    return rows.select(key, group).distinct().groupBy(key).count().where(F.col("count") >= least).select(key)


def leaf_templates(kinds: DataFrame, min_documents: int, min_match: float) -> DataFrame:
    """Templates of each leaf: the fixed words with their places and counts, rarest first.

    One holds the words that most lines of the leaf share. Each line also proposes its
    own words that are at least as frequent as ``min_match`` of them, so a rare wording
    is not outvoted; proposals that too few lines make are dropped.
    """
    tokens = kinds.select("leaf", "kind", "n", F.posexplode("words").alias("place", "word"))
    votes = tokens.groupBy("leaf", "place", "word").agg(F.sum("n").alias("votes"))
    word = F.struct("votes", "place", "word")
    most = votes.groupBy("leaf", "place").agg(F.sum("votes").alias("all"), F.max(word).alias("top")).groupBy("leaf").agg(
        F.count("*").alias("size"), F.sort_array(F.collect_list(F.when(2 * F.col("top.votes") > F.col("all"), F.col("top")))).alias("fixed"))
    own = tokens.join(merged(votes), ["leaf", "place", "word"]).groupBy("leaf", "kind", "n").agg(
        F.count("*").alias("size"), F.sort_array(F.collect_list(word)).alias("w"))
    least = F.get("w", F.col("size") - needed(F.col("size"), min_match))["votes"]
    proposed = own.withColumn("least", least).withColumn("fixed", F.filter("w", lambda x: x["votes"] >= F.col("least"))).groupBy(
        "leaf", "size", "fixed").agg(F.sum("n").alias("n")).where(F.col("n") >= min_documents)
    # Both trees give the same wording the same name.
    wording = F.sort_array(F.transform("fixed", lambda x: F.struct(x["place"], x["word"])))
    return most.unionByName(proposed.select(*most.columns)).distinct().withColumn("template", F.xxhash64("size", wording))


def needed(size: Column, min_match: float) -> Column:
    """How many of ``size`` words make up ``min_match`` of them."""
    return F.ceil(size * min_match - 1e-9).cast("int")


def fitting(kinds: DataFrame, templates: DataFrame, min_match: float) -> DataFrame:
    """Wordings and the templates they fit, with the number of equal words that are not variable.

    A line that fits must hold one of a template's rarest words, so only those are joined.
    """
    enough = needed(F.col("size"), min_match)
    rare = templates.where(F.size("fixed") >= enough).select(
        "leaf", "template", "fixed", enough.alias("enough"), F.explode(F.slice("fixed", 1, F.size("fixed") - enough + 1)).alias("r"))
    rare = rare.select("leaf", "template", "fixed", "enough", "r.place", "r.word")
    tokens = kinds.select("leaf", "kind", "words", F.posexplode("words").alias("place", "word"))
    same = F.filter("fixed", lambda x: F.get(F.col("words"), x["place"]) == x["word"])
    return tokens.join(merged(rare), ["leaf", "place", "word"]).withColumn("same", same).where(F.size("same") >= F.col("enough")).select(
        "kind", "template", F.size(F.filter("same", lambda x: x["word"] != F.xxhash64(F.lit(VARIABLE)))).alias("equal")).distinct()


def unrelated(held: DataFrame, min_documents: int) -> DataFrame:
    """Rows of ``held`` whose template occurs in enough documents that are no copies of each other.

    Copies repeat each other's lines; those are left for document deduplication, or
    every copy would lose its text. Exact copies have the same other lines. Where all
    but ``COPY_DIFFERS`` of a document recurs, its longest template stands for it.
    """
    # A line may hold a template through either tree, but counts once.
    rest = F.aggregate(F.collect_set(F.struct("at", "hash")), F.first("doc_hash"), lambda a, x: a.bitwiseXOR(x["hash"]))
    groups = held.groupBy("template", "doc").agg(rest.alias("group"))
    lines = held.groupBy("doc", "at").agg(F.first("doc_words").alias("all"), F.max(F.struct("equal", "template")).alias("best"))
    copies = lines.groupBy("doc").agg(F.sum("best.equal").alias("equal"), F.first("all").alias("all"), F.max("best").alias("best")).where(
        F.col("equal") > (1 - COPY_DIFFERS) * F.col("all")).select("doc", F.col("best.template").alias("copied"))
    groups = groups.join(merged(copies), "doc", "left").withColumn("group", F.coalesce("copied", "group"))
    return held.join(merged(in_enough(groups, "template", "group", min_documents)), "template")


def boilerplate_lines(docs: DataFrame, depth: int, min_documents: int, min_match: float) -> DataFrame:
    """Lines to drop, as ``doc, at``: those fitting a template of enough unrelated documents."""
    # Saved without their text, which only lines in a shared leaf need again.
    lines = saved(template_lines(docs, depth, min_match), "lines")
    rows = lines.count()
    shared = in_enough(lines, "leaf", "doc_hash", min_documents).withColumn("shared", F.lit(True))
    placed = saved(lines.join(merged(shared), "leaf", "left"), "placed", rows)
    others = placed.where("shared is null and last is not null").drop("leaf", "shared").withColumnRenamed("last", "leaf")
    others = others.join(merged(in_enough(others, "leaf", "doc_hash", min_documents)), "leaf")
    likely = with_words(placed.where("shared").drop("last", "shared").unionByName(others), docs)
    likely = saved(likely.withColumn("kind", F.xxhash64("leaf", "words")), "likely", rows)
    kinds = saved(likely.groupBy("leaf", "kind").agg(F.first("words").alias("words"), F.count("*").alias("n")), "kinds", rows)
    fits = fitting(kinds, leaf_templates(kinds, min_documents, min_match), min_match)
    held = saved(likely.drop("leaf", "words").join(merged(fits), "kind"), "held", rows)
    return unrelated(held, min_documents).select("doc", "at").distinct()


def drop_boilerplate(docs: DataFrame, depth: int = 3, min_documents: int = 10, min_match: float = 0.7) -> DataFrame:
    """Remove boilerplate lines from every text and add ``n_dropped_lines``.

    A template is boilerplate if ``min_documents`` or more documents hold it, copies
    of one document counted once; a line fits when ``min_match`` of its words do.
    Numbers count as equal, except in lines without any other word. Other lines stay
    as they are, in order. Null and empty texts stay so; repeated rows count as one
    document and are cleaned alike; an input column ``n_dropped_lines`` is replaced.
    """
    docs = drop_clashing(docs, ["n_dropped_lines", "_doc", "_drop"])
    found = boilerplate_lines(docs, depth, min_documents, min_match)
    drops = found.groupBy(F.col("doc").alias("_doc")).agg(F.collect_list("at").alias("_drop"))
    joined = docs.withColumn("_doc", document_key()).join(merged(drops), "_doc", "left")

    def rest(lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_drop"))
        return F.array_join(F.transform(places, lambda i: F.get(lines, i)), "\n")

    return joined.withColumns({
        "text": F.when(F.col("_drop").isNull(), F.col("text")).otherwise(let(F.split("text", "\n"), rest)),
        "n_dropped_lines": F.coalesce(F.size("_drop"), F.lit(0)).cast("long"),
    }).select(*docs.columns, "n_dropped_lines")


def cleaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of a folder without its boilerplate lines."""
    return drop_boilerplate(read_documents(spark, data_dir)).select("doc_id", "n_dropped_lines", "text")
