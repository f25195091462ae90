"""Quality rules: a table of thresholds compiled into one projection.

Every measure is a built-in column expression, so a document is judged while
it is scanned: no shuffle, no user function and no second pass.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadhouse.llm.columns import drop_clashing, let, read_documents, words

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a", "and", "as", "be", "for", "have", "in", "is", "it", "of", "on", "that", "the", "this", "to", "was", "with",
    "das", "den", "der", "die", "ein", "eine", "ist", "mit", "nicht", "sich", "und", "von", "zu",
    "avec", "dans", "de", "des", "elle", "en", "est", "et", "la", "le", "les", "pour", "que", "qui", "un", "une",
    "con", "del", "el", "los", "no", "para", "por", "se", "su", "una", "y",
)


@dataclass(frozen=True)
class Rule:
    """Keep a document while ``low <= measure <= high``; an open end is None."""

    measure: str
    low: float | None = None
    high: float | None = None


#: Measures: mean_word_chars; symbol_ratio, stop_ratio and repeat_ratio for each
#: word; dup_line_ratio, bullet_ratio and ellipsis_ratio for each line with a word.
THRESHOLDS = (
    Rule("mean_word_chars", 2, 15),
    Rule("symbol_ratio", high=0.3),
    Rule("stop_ratio", low=0.01),
    Rule("dup_line_ratio", high=0.5),
    Rule("bullet_ratio", high=0.9),
    Rule("ellipsis_ratio", high=0.3),
)
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _ratio(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(0.0)


def _covered(starts: Column, width: int) -> Column:
    """Number of positions covered by windows of ``width`` at sorted ``starts``."""
    def steps(p: Column) -> Column:
        gap = F.transform(p, lambda x, k: F.least(F.lit(width), x - F.coalesce(F.get(p, k - 1), F.lit(-width))))
        return F.aggregate(gap, F.lit(0), lambda total, x: total + x)

    return let(starts, steps)


def repeated_words(word_list: Column) -> Column:
    """Words that lie in a three-word window which the text holds twice or more.

    Windows are compared by a 64-bit hash. Only texts where some hash repeats
    pay for sorting windows by hash to find their places.
    """
    def window_hashes(w: Column) -> Column:
        places = F.when(F.size(w) >= 3, F.sequence(F.lit(0), F.size(w) - 3)).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))

    def repeats(s: Column) -> Column:
        def same(k: Column, x: Column) -> Column:
            return F.coalesce(F.get(s, k)["h"] == x["h"], F.lit(False))

        found = F.filter(s, lambda x, k: same(k - 1, x) | same(k + 1, x))
        return F.sort_array(F.transform(found, lambda x: x["i"]))

    def count(h: Column) -> Column:
        by_hash = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(_covered(let(by_hash, repeats), 3))

    return let(let(word_list, window_hashes), count)


def measure(text: Column, stop_words=STOP_WORDS) -> Column:
    """All counts of one text as a struct, each computed once."""
    text = F.coalesce(text, F.lit(""))

    def from_lines(lines: Column) -> Column:
        return F.struct(
            F.size(lines).alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
            F.size(F.filter(lines, lambda x: x.rlike(r"^\s*[-*•]"))).alias("n_bullets"),
            F.size(F.filter(lines, lambda x: x.rlike(r"(\.\.\.|…)\s*$"))).alias("n_ellipses"),
        )

    def from_words(w: Column) -> Column:
        return F.struct(
            F.size(w).alias("n_words"),
            F.length(F.array_join(w, "")).alias("word_chars"),
            F.size(F.filter(w, lambda x: F.lower(x).isin(*stop_words))).alias("n_stop"),
            repeated_words(w).alias("n_repeat_words"),
        )

    has_word = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t\n\x0B\f\r]"))
    return F.struct(
        let(words(text), from_words).alias("w"),
        let(has_word, from_lines).alias("l"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
    )


def compile_rules(rules=THRESHOLDS) -> Column:
    """One boolean column: does a row of measures pass every rule?"""
    tests = [F.lit(True)]
    for rule in rules:
        value = F.col(rule.measure)
        tests += [value >= rule.low] if rule.low is not None else []
        tests += [value <= rule.high] if rule.high is not None else []
    return reduce(lambda a, b: a & b, tests)


def apply_quality_rules(docs: DataFrame, rules=THRESHOLDS, stop_words=STOP_WORDS,
                        min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """Add counts, ratios, ``base_failed`` and ``kept`` to every document.

    A null text counts as empty: all counts are 0 and the document fails.
    Repeated rows are judged alike; input columns named like an added column
    are replaced.
    """
    ratios = ["mean_word_chars", "symbol_ratio", "stop_ratio", "repeat_ratio", "dup_line_ratio",
              "bullet_ratio", "ellipsis_ratio"]
    docs = drop_clashing(docs, [*COUNTS, *ratios, "base_failed", "kept", "_m"])
    m = F.col("_m")
    measured = docs.withColumn("_m", let(F.col("text"), lambda t: measure(t, stop_words)))
    counted = measured.select(
        *docs.columns,
        *[m[part][name].cast("long").alias(name) for part, name in (
            ("w", "n_words"), ("w", "word_chars"), ("w", "n_repeat_words"), ("l", "n_dup_lines"))],
        m["n_symbols"].cast("long").alias("n_symbols"),
        _ratio(m["w"]["word_chars"], m["w"]["n_words"]).alias("mean_word_chars"),
        _ratio(m["n_symbols"], m["w"]["word_chars"]).alias("symbol_ratio"),
        _ratio(m["w"]["n_stop"], m["w"]["n_words"]).alias("stop_ratio"),
        _ratio(m["w"]["n_repeat_words"], m["w"]["n_words"]).alias("repeat_ratio"),
        _ratio(m["l"]["n_dup_lines"], m["l"]["n_lines"]).alias("dup_line_ratio"),
        _ratio(m["l"]["n_bullets"], m["l"]["n_lines"]).alias("bullet_ratio"),
        _ratio(m["l"]["n_ellipses"], m["l"]["n_lines"]).alias("ellipsis_ratio"),
    )
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & compile_rules(rules))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document of a folder."""
    judged = apply_quality_rules(read_documents(spark, data_dir).select("doc_id", "text"))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "symbol_ratio", "stop_ratio", "mean_word_chars")
