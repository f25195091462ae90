"""Operators for training text against brute force, on small rows made up for the tests."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from threadhouse.llm import encoding, languages, licenses, line_templates, mixing, near_text, near_vectors
from threadhouse.llm import quality_rules, secret_scan, sharding
from threadhouse.session import shared_root

SCHEMA = "doc_id long, text string, lang string, source string, kept string"
WORDS = [f"w{i * 7919 % 1000}" for i in range(400)]
ROWS = [
    (1, " ".join(WORDS), "en", "a", "x"), (2, " ".join(WORDS), "en", "a", "x"),
    (3, " ".join(WORDS[:200] + ["new"] + WORDS[201:]), "en", "a", None), (4, " ".join(WORDS[::-1]), "en", "b", None),
    (5, None, None, None, None), (6, "", "en", "b", None), (7, " \n\t ", None, "b", None), (None, "no id", None, None, None),
    (8, "Released under the MIT License. password = hunter22x", "en", "b", None), (8, "same id", "en", "b", None),
    (9, "x" * 40_000 + " end", "en", "a", None),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_every_operator_takes_odd_rows_and_an_empty_table(spark, docs):
    definition = encoding.read_tokenizer()
    model = languages.train_languages(docs, languages.F.lit(True))
    for frame, n in ((docs, len(ROWS)), (docs.limit(0), 0)):
        assert quality_rules.apply_quality_rules(frame).count() == n
        assert licenses.find_licenses(frame).count() == n
        assert sharding.assign_shards(frame).count() == n
        assert secret_scan.find_secrets(frame, None).count() == n
        assert line_templates.drop_boilerplate(frame).count() == n
        assert languages.predict_languages(frame, model).count() == n
        assert encoding.encode_documents(frame, definition).count() == n
        assert near_text.link_documents(frame).count() == n
        assert mixing.mix_sources(frame).where("pass = 0").count() == n


def test_text_links_join_copies_and_near_copies(docs):
    groups = {r.doc_id: r.component_id for r in near_text.link_documents(docs).collect()}
    assert groups[1] == groups[2] == groups[3] == 1
    assert groups[4] == 4 and groups[5] == 5 and groups[6] == 6


def test_long_and_unsplit_texts_encode_like_the_library():
    definition = encoding.read_tokenizer()
    library, coder = Tokenizer.from_str(definition), encoding.WordCoder(definition)
    for text in ("don't we'll 123 " * 20, "abcdefgh" * 60, "中文字符é" * 40, "á<|endoftext|>b's", "''s !!" * 9):
        wanted = library.encode(text, add_special_tokens=False).ids
        for piece in (5, 16, 61):
            parts = [encoding.encode_piece(coder, text[i : i + piece]) for i in range(0, len(text), piece)]
            assert np.frombuffer(encoding.join_document(coder, parts), "<u4").tolist() == wanted


def test_vector_links_match_brute_force(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(30, 64))
    vectors = np.concatenate([base, base[:10] + 0.15 * draw.normal(size=(10, 64)), base[:2]]).astype(np.float32)
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    odd = [(90, None, 0), (91, [0.0] * 64, 0), (92, [float("nan")] * 64, 1), (93, vectors[0].tolist(), None), (94, [], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: r.n_links for r in near_vectors.link_vectors(table).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.93) & (np.arange(len(rows))[:, None] % 2 == np.arange(len(rows)) % 2)
    assert [found[i] for i in range(len(rows))] == (close.sum(1) - 1).tolist()
    assert all(found[i] == 0 for i, _, _ in odd)


def test_shards_are_the_smallest_possible():
    assert sharding.minimax_cuts(np.array([7, 2, 5, 10, 8]), 2) == [3]
    assert sharding.minimax_cuts(np.array([1, 1, 1, 9]), 2) == [3]


def test_secrets_and_licenses_are_found_in_place(docs):
    secret = secret_scan.find_secrets(docs, None).where("text like '%password%'").first()
    assert [(s["kind"], s["start"]) for s in secret["secrets"]] == [("assign", 32)]
    assert {r.base_labels for r in licenses.find_licenses(docs).collect()} == {"", "mit"}


def test_only_lines_in_different_surroundings_are_boilerplate(spark):
    rows = [(i, f"own {i} {i * i} text\nshared line of boilerplate {i}\nlast {math.sin(i)}") for i in range(12)]
    rows += [(100 + i, "copied line number one\ncopied line number two here") for i in range(12)]
    cleaned = {r.doc_id: r for r in line_templates.drop_boilerplate(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all("shared line" not in cleaned[i].text for i in range(12))
    assert all(cleaned[100 + i].n_dropped_lines == 0 for i in range(12))


def test_license_notices_are_told_apart_by_version_and_kind(spark):
    gpl, by = "Licensed under the GNU {}General Public License{} version {}", "Licensed under a Creative Commons Attribution{} 4.0 International License"
    cases = {gpl.format("", ",", 3): "gpl-3.0", gpl.format("", "", 2): "", gpl.format("Lesser ", "", 3): "",
             by.format(""): "cc-by-4.0", by.format("-NonCommercial"): "", by.format("-ShareAlike"): "",
             "Licensed under the GNU General Public License v3": "gpl-3.0"}
    table = spark.createDataFrame(list(enumerate(f"some words {t} and more" for t in cases)), "doc_id long, text string")
    found = {r.doc_id: set(r.labels.split(",")) & {"gpl-3.0", "cc-by-4.0"} for r in licenses.find_licenses(table).collect()}
    assert [found[i] for i in range(len(cases))] == [{x} - {""} for x in cases.values()]


def capital_q_network():
    """A network set by hand that takes every Q for a secret."""
    net = secret_scan.SecretNetwork(np.zeros((secret_scan.REACH, 128, 1)), np.zeros(1), np.ones(1), scale=(20.0, -10.0))
    net.filters[2][secret_scan.encode_window("", "Q", "")[secret_scan.BEFORE], 0] = 1
    return net


def network_spans(spark, texts):
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = secret_scan.find_secrets(table, capital_q_network()).collect()
    return [[(s["start"], s["end"]) for s in r.secrets] for r in sorted(rows, key=lambda r: r.doc_id)]


def test_secrets_are_found_anywhere_in_a_long_run(spark):
    """Made-up paths with and without a key at the end or in the middle."""
    path = "folder1/" * 30
    assert network_spans(spark, [path + "kQ7", path, path + "Q" + path]) == [[(0, 243)], [], [(0, 481)]]


def test_short_runs_and_runs_of_letters_are_judged_too(spark):
    """Made-up passwords that no pattern names."""
    assert network_spans(spark, ["pwd: xk29fQq8zt", "pin abcQef", "a garden"]) == [[(5, 15)], [(4, 10)], []]


def test_secret_threshold_keeps_the_recall_where_classes_overlap():
    """Made-up windows that all look alike, a quarter of the held-out ones secret."""
    windows = [secret_scan.encode_window("", "abc123", "")] * 200
    net = secret_scan.fit_network(windows, np.isin(np.arange(200) % 20, (0, 4)))
    assert 0 < net.threshold < 0.5 and 0 < net.precision < 0.5


def clean_lines(spark, texts):
    rows = list(enumerate(texts))
    cleaned = line_templates.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    return [r.text for r in sorted(cleaned, key=lambda r: r.doc_id)]


def made_up(seed, n=30):
    return " ".join(f"{'abcdefghij'[int(c)]}x{'klmnopqrst'[int(d)]}" for c, d in np.random.default_rng(seed).integers(0, 10, (n, 2)))


def test_boilerplate_counts_each_group_of_copies_once(spark):
    """Made-up pages: a footer between blank lines, one page copied often, and near copies of another."""
    footer = "\n\nread our terms of use\n\nwrite to the site owner\n\nback to the first page"
    pages = [made_up(i) + footer for i in range(12)] + [made_up(50) + "\n" + made_up(51) + footer] * 40
    near = [f"{made_up(60)}\n{made_up(61)} word{'abcdefghijklmn'[i]}\n{made_up(62)}" for i in range(14)]
    cleaned = clean_lines(spark, pages + near)
    assert not any("terms" in t or "owner" in t or "first page" in t for t in cleaned)
    assert [t.split("\n")[0] for t in cleaned[:12]] == [made_up(i) for i in range(12)]
    assert all(made_up(50) in t and made_up(51) in t for t in cleaned[12:52])
    assert cleaned[52:] == near


def test_short_lines_are_dropped_by_document_counts_alone(spark):
    """Numbers vary in short lines as in long ones, but lines of nothing but numbers keep theirs."""
    cleaned = clean_lines(spark, [f"{made_up(i)}\nAll rights reserved.\nborn {1900 + i}\n{1900 + i}\n}}" for i in range(12)])
    assert cleaned == [f"{made_up(i)}\n{1900 + i}\n}}" for i in range(12)]


def test_boilerplate_of_one_leaf_is_not_outvoted(spark):
    """Three made-up notices begin alike and are as long; ordinary lines outnumber them."""
    notices = ["this page was written by members of our club", "this page was last changed on a rainy day",
               "this page was printed for readers without any screen"]
    cleaned = clean_lines(spark, [f"{made_up(i)}\n{notices[i % 3]}\nthis page was {made_up(900 + i, 6)}" for i in range(45)])
    assert cleaned == [f"{made_up(i)}\nthis page was {made_up(900 + i, 6)}" for i in range(45)]


def test_languages_are_told_apart_on_unseen_text():
    english, german = "the house and the garden of the man", "das haus und der garten von dem mann"
    vectors = np.stack([languages.count_ngrams(f"{t} {i}") for i in range(40) for t in (english, german)])
    model = languages.fit_bits(vectors, np.arange(80) % 2, ["en", "de"], steps=50)
    odds = model.decode(np.stack([languages.count_ngrams(t) for t in ("the man and the house", "der mann und das haus")]))
    assert odds.argmax(1).tolist() == [0, 1]


def test_text_links_match_brute_force_in_a_group_of_near_copies(spark):
    """Made-up copies of one text, each with up to six words replaced: most link only through others."""
    draw = np.random.default_rng(5)
    texts = []
    for i in range(60):
        words = WORDS[:150]
        for at in draw.choice(150, size=i % 7, replace=False):
            words[at] = f"new{i}at{at}"
        texts.append(words)
    sets = [{tuple(t[k : k + 5]) for k in range(len(t) - 4)} for t in texts]
    least = list(range(60))
    for _ in range(60):
        for i in range(60):
            least[i] = min(least[j] for j in range(60) if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]))
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_text.link_documents(table).collect()}
    assert [found[i] for i in range(60)] == least


def test_boilerplate_may_differ_in_a_number_or_a_name(spark):
    """Made-up forum pages; the names stand in the middle, at the start and at the end of lines."""
    names = "ann bob cy dee eve fay gil hal ida jo kim lee".split()
    kept = [f"{made_up(i)}\n{i % 10}\n12 {i}" for i in range(12)]
    pages = [f"{text}\nPage {i + 1}\nposted by {name} in the general forum section\n{name} liked this\n{name} wrote a reply\nsent from {name} at home\nall posts by {name}"
             for i, (text, name) in enumerate(zip(kept, names))]
    assert clean_lines(spark, pages) == [f"{text}\n{name} liked this" for text, name in zip(kept, names)]


def test_line_tables_are_shuffled_however_small_their_files_look(spark):
    # Repeated wordings, made up for the test, fill so few bytes that Spark would broadcast their joins.
    rows = [(i % 5, i, 3, [i % 7, i % 3, 1, 2]) for i in range(200)]
    kinds = spark.createDataFrame(rows, "leaf long, kind long, n long, words array<long>")
    templates = line_templates.leaf_templates(kinds, 10, 0.7)
    docs = spark.createDataFrame([(i, f"own {i}\nshared line of text") for i in range(20)], "doc_id long, text string")
    for frame in (templates, line_templates.fitting(kinds, templates, 0.7), line_templates.drop_boilerplate(docs)):
        assert "Broadcast" not in frame._jdf.queryExecution().executedPlan().toString()


def test_small_tables_make_few_files(spark):
    """Near copies made up for the test; every step is shuffled to 40 partitions."""
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    texts = [" ".join([*WORDS[:100], *(f"new{i}" for _ in range(i % 3))]) for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def files():
        return set(Path(shared_root(spark).removeprefix("file:")).rglob("part-*"))

    known = files()
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        found = near_text.link_documents(docs).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert {r.component_id for r in found} == {0}
    folders = Counter(file.parent for file in files() - known)
    assert len(folders) > 5 and max(folders.values()) <= spark.sparkContext.defaultParallelism
