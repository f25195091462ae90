"""Quality counts, license phrases, shards and mixtures against plain Python, on made-up documents."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from threadhouse.llm import licenses, mixing, quality_rules, sharding

PARTS = ["tea", "Tea", "a", "b", "c", "#", "<x>", "\n", "\n\n", " \t", "é", "中文", "MIT License", "cc by", "GNU General Public License",
         "Apache License", "apache", "license;", "$5", "same line here\nsame line here\n", " ", "mit-license"]
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def made_up_texts():
    draw = np.random.default_rng(8)
    texts = [" ".join(PARTS[i] for i in draw.integers(0, len(PARTS), n)) for n in (0, 1, 2, 3, 5, 40, 60, 90, 200) for _ in range(12)]
    return [*texts, None, "", " ", "word " * 60, "one two three " * 30, "a b c a b c", texts[50], texts[50]]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("values"))
    rows = [(i, text, "en", ["big", "small", None][i % 7 // 3 if i % 7 > 3 else 0]) for i, text in enumerate(made_up_texts())]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


def test_quality_counts(spark, folder):
    found = {r.doc_id: r for r in quality_rules.quality_report(spark, folder).collect()}
    for doc_id, text in enumerate(made_up_texts()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = defaultdict(list)
        for i in range(len(words) - 2):
            windows[tuple(words[i : i + 3])].append(i)
        repeated = {i + k for places in windows.values() if len(places) > 1 for i in places for k in range(3)}
        row = found[doc_id]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.base_failed and row.kept)


def test_license_phrases(spark, folder):
    found = {r.doc_id: r for r in licenses.license_report(spark, folder).collect()}
    for doc_id, text in enumerate(made_up_texts()):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                  if words[i : i + len(phrase.split())] == phrase.split()]
        row, starts = found[doc_id], [i for i, _ in places]
        labels = sorted({label for _, label in places})
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(labels))
        assert set(labels) <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_shards_are_even_gapless_and_keep_equal_texts(spark, folder):
    rows, texts = sharding.shard_plan(spark, folder).collect(), made_up_texts()
    sizes, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        homes[data].add(r.shard)
    assert len(rows) == len(texts) and set(sizes) <= set(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(h) == 1 for h in homes.values())
    assert max(sizes.values()) <= sum(sizes.values()) / 8 + max(r.size for r in rows)


def test_mixture_reaches_its_weights_and_loses_nothing(spark):
    """Three made-up sources of 16, 4 and 1 parts; none may be read more than three times."""
    rows = [(i, "w " * 20, ["a"] * 16 + ["b"] * 4 + ["c"]) for i in range(2100)]
    table = spark.createDataFrame([(i, text, names[i % 21]) for i, text, names in rows], "doc_id long, text string, source string")
    found = mixing.mix_sources(table, evenness=0.5, max_passes=3.0, block_tokens=10_000).collect()
    assert {r.doc_id for r in found if r["pass"] == 0} == set(range(2100))
    assert max(Counter((r.doc_id, r["pass"]) for r in found).values()) == 1
    assert max(Counter(r.doc_id for r in found).values()) <= 3
    weights = {r.source: r.source_weight for r in found}
    shares = {s: n / len(found) for s, n in Counter(r.source for r in found).items()}
    assert math.isclose(sum(weights.values()), 1, rel_tol=1e-6)
    assert all(abs(shares[s] - weights[s]) < 0.02 for s in weights) and weights["c"] / weights["a"] > 1 / 16
    blocks = Counter(r.block for r in found)
    assert all(0.7 < n * 20 / (len(found) * 20 / len(blocks)) < 1.3 for n in blocks.values())
