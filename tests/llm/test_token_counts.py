"""Chunked token counts against the library's count of the whole text, on made-up texts."""

from __future__ import annotations

import numpy as np
import pytest
from tokenizers import Tokenizer

from threadhouse.llm import token_counts

PARTS = ["word", " don't", "'re", "'", "!!", " ", "  ", "\n", "\n\n \t", "123", "é", "中文字", "<|endoftext|>", "<|endo", "text|>", "x" * 70,
         " ", "🙂", " we'll", "''s", ".", " a", "é", "-" * 40, " " * 50]


@pytest.fixture(scope="module")
def definition():
    return token_counts.read_byte_tokenizer()


def test_chunks_count_like_the_whole_text(definition):
    library, draw = Tokenizer.from_str(definition), np.random.default_rng(7)
    texts = ["".join(PARTS[i] for i in draw.integers(0, len(PARTS), 60)) for _ in range(400)]
    texts += ["x" * 5000, "ab" * 700 + " end", " " * 900 + "z", "中" * 800, "<|endoftext|>" * 50, "it's " * 300]
    wanted = [len(library.encode(t, add_special_tokens=False)) for t in texts]
    for chunk, overlap in ((16, 4), (50, 17), (200, 40)):
        counter = token_counts.TokenCounter(definition, chunk, overlap)
        assert [counter.count(t) for t in texts] == wanted
        assert counter.count_all(texts) == wanted


def test_counts_of_odd_rows(spark, definition):
    long = "one two, three! " * 3000
    rows = [(1, None, 5), (2, "", 5), (3, "hello world", None), (3, "hello world", None), (None, "é", 1), (4, long, 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, N_Tokens int")
    found = token_counts.count_tokens(table, definition, limit=2)
    assert found.columns == ["doc_id", "text", "n_bytes", "n_tokens", "over_limit"]
    wanted = len(Tokenizer.from_str(definition).encode(long, add_special_tokens=False))
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_tokens, r.over_limit) for r in found.collect()) == [
        (0, 2, 1, False), (1, 0, 0, False), (2, 0, 0, False), (3, 11, 2, False), (3, 11, 2, False), (4, len(long), wanted, True)]
    assert token_counts.count_tokens(table.limit(0), definition).count() == 0
