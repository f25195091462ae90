"""The Merkle manifest against a plain Python version, on small made-up rows."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest

from threadhouse.llm import manifest

FIELDS = "doc_id long, text string, lang string, source string, n_chars long, tree string, path int"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    doc_id, text, lang, source, n_chars = row[:5]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def climb(leaves):
    """The root of a list of digests, and each one's siblings as (before, after) at every level."""
    if len(leaves) == 1:
        return leaves[0], [[]]
    runs = [leaves[i : i + 8] for i in range(0, len(leaves), 8)]
    root, upper = climb([digest(*run) for run in runs])
    paths = [[("".join(run[:i]), "".join(run[i + 1 :])), *above] for run, above in zip(runs, upper) for i in range(len(run))]
    return root, paths


def plain(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    ordered = [sorted(groups[g], key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r))) for g in names]
    trees = [climb([leaf_of(r) for r in group]) for group in ordered]
    root, tops = climb([subroot for subroot, _ in trees])
    found = []
    for group, (subroot, paths), top in zip(ordered, trees, tops):
        found += [(r[0], leaf_of(r), subroot, root, tuple(p + top)) for r, p in zip(group, paths)]
    return found


def build(spark, rows):
    return manifest.build_manifest(spark.createDataFrame(rows, FIELDS).repartition(3))


def row(doc_id, lang, text="Some text", n=3):
    return (doc_id, text, lang, "s", n, "clash", 1)


CASES = {
    "one row": [row(1, "en")],
    "nulls and repeats": [row(1, None), row(1, None), row(None, ""), row(None, "en", None), row(2, "", "", None), row(3, "é"), row(3, "é", "中")],
    "many": [row(i * 7 % 601, "en" if i % 4 else None, f"Text {i}") for i in range(601)] + [row(i, f"l{i % 9}", "x") for i in range(1000, 1030)],
}


@pytest.mark.parametrize("case", CASES)
def test_manifest_equals_plain_version(spark, case):
    found = [(r[0], r.leaf, r.subroot, r.root, tuple((s.before, s.after) for s in r.path)) for r in build(spark, CASES[case]).collect()]
    assert sorted(found, key=repr) == sorted(plain(CASES[case]), key=repr)


def test_empty_table_has_an_empty_manifest(spark):
    assert manifest.build_manifest(spark.createDataFrame([], FIELDS)).collect() == []


def test_only_altered_rows_fail(spark, tmp_path):
    rows = [row(i, "en" if i % 3 else "de", "no capital" if i % 5 == 0 else None if i % 7 == 0 else f"Capital {i}") for i in range(90)]
    spark.createDataFrame(rows, FIELDS).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in manifest.tamper_report(spark, str(tmp_path)).collect()}
    wanted = {doc_id: (leaf, root, path) for doc_id, leaf, _, root, path in plain(rows)}
    for doc_id, text, *_ in rows:
        altered = zlib.crc32(str(doc_id).encode()) % 3 == 0 and text is not None and text != text.lower()
        leaf, root, path = wanted[doc_id]
        assert found[doc_id].verified is not altered
        assert (found[doc_id].folded_root == root) is not altered
        assert found[doc_id].proof_sha256 == digest(*(b + a for b, a in path))
