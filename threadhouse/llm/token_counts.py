"""Token counts of whole texts, huge ones in overlapping chunks.

The chunks of a long text overlap, and each is encoded with the places of its
tokens. A place where both neighbours begin a new word splices them: a byte-level
tokenizer cuts words by looking ahead only, so from such a place on the later chunk
encodes exactly like the whole text. Where an overlap holds no such place (one long
word, say), the earlier chunk grows until it does. Memory follows the chunk, not the text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadhouse.llm.columns import drop_clashing, read_documents
from threadhouse.workers import ship_by_value

ship_by_value(__name__)

#: Characters of a chunk, and of the next chunk that it covers too.
CHUNK, OVERLAP = 16_384, 256
#: Short texts handed to the tokenizer at a time.
BATCH = 64
#: A word's end depends on so many characters after it ("'" may begin "'re").
LOOK_AHEAD = 2
ADDED = ["n_bytes", "n_tokens", "over_limit"]


class Encoded(NamedTuple):
    """A chunk's number of tokens; where its words start, and the token that starts each."""

    size: int
    starts: np.ndarray
    tokens: np.ndarray


class TokenCounter:
    """Counts tokens like the library does for the whole text, without added special tokens."""

    def __init__(self, definition: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark gives a task its cores
        from tokenizers import Tokenizer, processors

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)  # a word starts at its space
        special = [len(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.chunk, self.overlap, self.unsure = chunk, overlap, max([LOOK_AHEAD, *special])

    def encode(self, text: str, begin: int, end: int) -> Encoded:
        coded = self.tokenizer.encode(text[begin:end], add_special_tokens=False)
        words = np.array(coded.word_ids, dtype=np.int64)
        first = np.flatnonzero(np.diff(words, prepend=-1))
        return Encoded(len(words), np.array(coded.offsets, dtype=np.int64).reshape(-1, 2)[first, 0] + begin, first)

    def count(self, text: str) -> int:
        """Tokens of a text of any length."""
        begin, end = 0, min(self.chunk + self.overlap, len(text))
        left, counted, total = self.encode(text, begin, end), 0, 0
        for start in range(self.chunk, len(text), self.chunk):
            stop = min(start + self.chunk + self.overlap, len(text))
            if stop <= end:
                continue  # the earlier chunk has grown past this one
            right, width = self.encode(text, start, stop), self.overlap
            while True:
                sure = left.starts[: np.searchsorted(left.starts, end - self.unsure, side="right")]
                common, l, r = np.intersect1d(sure, right.starts, assume_unique=True, return_indices=True)
                if len(common) or end >= stop:
                    break
                width *= 2
                end = min(start + width, len(text))
                left, counted = self.encode(text, begin, end), 0
            if len(common):
                total += int(left.tokens[l[0]]) - counted
                left, counted, begin, end = right, int(right.tokens[r[0]]), int(common[0]), stop
        return total + left.size - counted

    def count_all(self, texts: list[str]) -> list[int]:
        counts = [0] * len(texts)
        short = [i for i, text in enumerate(texts) if len(text) <= self.chunk]
        for at in range(0, len(short), BATCH):
            some = short[at : at + BATCH]
            coded = self.tokenizer.encode_batch_fast([texts[i] for i in some], add_special_tokens=False)
            for i, tokens in zip(some, coded, strict=True):
                counts[i] = len(tokens)
        for i, text in enumerate(texts):
            if len(text) > self.chunk:
                counts[i] = self.count(text)
        return counts


def count_tokens(docs: DataFrame, definition: str, limit: int = 1024, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Add the size of every text: ``n_bytes`` in UTF-8, ``n_tokens``, ``over_limit``.

    ``definition`` is the JSON of a byte-level tokenizer. Special strings inside a text
    count as the library counts them by default. A null or empty text has no tokens;
    repeated rows are counted alike. Input columns named like an added column are
    replaced; an empty table stays empty.
    """
    @F.pandas_udf("long")
    def tokens(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(definition, chunk, overlap)
        for column in columns:
            yield pd.Series(counter.count_all(column.tolist()), dtype="int64")

    text = F.coalesce(F.col("text"), F.lit(""))
    counted = drop_clashing(docs, ADDED).withColumns({"n_bytes": F.octet_length(text).cast("long"), "n_tokens": tokens(text)})
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def read_byte_tokenizer(path: str | None = None) -> str:
    """The JSON definition at ``path``, by default the byte-level one in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def token_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document of a folder, and whether it exceeds 1,024 tokens."""
    return count_tokens(read_documents(spark, data_dir), read_byte_tokenizer()).select("doc_id", *ADDED)
