"""The whole pipeline on made-up documents with copies, boilerplate, odd rows and two languages."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from threadhouse.llm import encoding

WORDS = {"en": "the house and garden of a man who was there with his old dog".split(),
         "de": "das haus und der garten von einem mann der dort mit hund war".split()}


def made_up(i, lang):
    return " ".join(np.random.default_rng(i).choice(WORDS[lang], 60))


def test_all_stages_run_on_odd_rows(spark, tmp_path):
    rows = [(i, made_up(i, lang) + "\nread our terms of use", lang, f"s{i % 3}") for i in range(120) for lang in [("en", "de")[i % 2]]]
    rows += [(200 + i, rows[0][1], "en", "s0") for i in range(5)]
    rows += [(300, None, None, None), (301, "", "en", "s0"), (302, "123 !!", None, "s1"), (303, made_up(303, "en"), None, None),
             (304, made_up(304, "de"), "de", "s1"), (304, made_up(304, "de"), "de", "s1")]
    table = spark.createDataFrame([(*r, None if r[1] is None else len(r[1])) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r.doc_id for r in found}
    assert ids >= {*range(1, 120), 303, 304} and 0 in ids
    assert not ids & {200, 201, 202, 203, 204, 300, 301, 302}
    library = Tokenizer.from_str(encoding.read_tokenizer())
    texts = {r[0]: r[1] for r in rows}
    for r in found:
        text = texts[r.doc_id].removesuffix("\nread our terms of use")
        assert np.frombuffer(r.token_ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert r.n_tokens == len(r.token_ids) // 4
