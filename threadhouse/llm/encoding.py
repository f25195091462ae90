"""Byte-pair encoding of whole texts, long ones cut and rejoined exactly.

A long text is cut into pieces that tasks encode in parallel. Neighbours are then
joined as a tree: a window around each cut is encoded again and grows until it
has a token in common with both sides. Every pair of neighbouring tokens then
comes from one true encoding, and that makes the whole sequence the true one.
"""

from __future__ import annotations

import ctypes
import os
import re
import sys
import time
from collections.abc import Iterable, Iterator
from threading import Thread

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadhouse.llm.columns import read_documents
from threadhouse.workers import ship_by_value

ship_by_value(__name__)

#: Texts of more characters are cut into pieces of this many.
PIECE = 16_384
#: Bytes of encoded words that a worker keeps, half of them since the last sweep; longer words are encoded afresh.
CACHE_BYTES, LONGEST_CACHED = 96 << 20, 64
#: A worker gives its encoded words up after so many seconds without a text.
IDLE_SECONDS = 2.0
#: What an entry takes besides its word and ids, and an entry with places in all.
ENTRY_BYTES, PLACED_BYTES = 180, 400
WORD, WHITE, WORD_END = (re.compile(p) for p in (r"[^\x20\x09-\x0D]+", r"[\x20\x09-\x0D]", r"[^\x20\x09-\x0D]*"))
#: What is kept of an encoded piece; see encode_piece.
PARTS = ["head", "ids", "tail", "solid"]


class WordCoder:
    """Encodes texts word by word, remembering words.

    The tokenizer never joins characters across ASCII white space, so each run
    between white space can be encoded by itself.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark gives a task its cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.packed: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.room, self.used = CACHE_BYTES // 2, time.monotonic()
        self.placed: dict[str, np.ndarray] = {}

    def ids(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        found, parts, new = self.packed, text.encode("utf-8", "surrogatepass").split(), []
        self.used = time.monotonic()
        for word in [w for w in set(parts) if w not in found]:
            if word in self.older:
                found[word] = self.older[word]
                self.room -= len(word) + len(found[word]) + ENTRY_BYTES
            else:
                new.append(word)
        coded = self.tokenizer.encode_batch_fast([w.decode("utf-8", "surrogatepass") for w in new], add_special_tokens=False)
        found.update((w, np.array(c.ids, dtype="<u4").tobytes()) for w, c in zip(new, coded, strict=True))
        joined = b"".join(map(found.__getitem__, parts))
        for word in new:
            if len(word) > LONGEST_CACHED:
                del found[word]
            else:
                self.room -= len(word) + len(found[word]) + ENTRY_BYTES
        if self.room < 0:  # words not met again since the last sweep go
            self.packed, self.older, self.room = {}, found, CACHE_BYTES // 2
        return joined

    def tokens(self, text: str) -> np.ndarray:
        """A row (start, end, id) for each token, in characters of ``text``."""
        rows = [np.zeros((0, 3), dtype=np.int64)]
        for word in WORD.finditer(text):
            chars = word.group()
            row = self.placed.get(chars)
            if row is None:
                coded = self.tokenizer.encode(chars, add_special_tokens=False)
                row = np.array([(s, e, i) for (s, e), i in zip(coded.offsets, coded.ids, strict=True)], dtype=np.int64)
                row = row.reshape(-1, 3)
                if len(chars) <= LONGEST_CACHED:
                    if len(self.placed) * PLACED_BYTES >= CACHE_BYTES // 4:
                        self.placed.clear()
                    self.placed[chars] = row
            rows.append(row + (word.start(), word.start(), 0))
        return np.concatenate(rows)

    def decode(self, packed: bytes) -> str:
        return self.tokenizer.decode(np.frombuffer(packed, dtype="<u4").tolist(), skip_special_tokens=False)


def forget_when_idle(coders: dict[str, WordCoder]) -> None:
    """Empty ``coders`` once none was used for a while, so that later stages have the memory."""
    while any(time.monotonic() - coder.used < IDLE_SECONDS for coder in list(coders.values())):
        time.sleep(IDLE_SECONDS / 4)
    coders.clear()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # hands freed memory back where the C library can
    if trim:
        trim(0)


class SharedCoder:
    """A coder that travels as its definition and is built once in each worker."""

    def __init__(self, definition: str):
        self.definition, self.built = definition, None

    def __reduce__(self):
        return SharedCoder, (self.definition,)

    def get(self) -> WordCoder:
        if self.built is None:
            # Code sent with a task has globals of its own; only the interpreter's
            # modules outlive the task, and with them the words already encoded.
            coders = sys.__dict__.setdefault("_word_coders", {})
            if self.definition not in coders:
                coders.clear()
                coders[self.definition] = WordCoder(self.definition)
                Thread(target=forget_when_idle, args=(coders,), daemon=True).start()
            self.built = coders[self.definition]
        return self.built


def common_tokens(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and in ``b`` of tokens with equal start, end and id.

    Tokens that share characters with a neighbour (parts of one character) don't count.
    """
    def alone(t: np.ndarray) -> np.ndarray:
        free = np.ones(len(t), dtype=bool)
        apart = t[1:, 0] >= t[:-1, 1]
        free[1:] &= apart
        free[:-1] &= apart
        return np.flatnonzero(free)

    i, j = alone(a), alone(b)
    where = {tuple(row): k for k, row in zip(j, b[j].tolist(), strict=True)}
    pairs = [(k, where[tuple(row)]) for k, row in zip(i, a[i].tolist(), strict=True) if tuple(row) in where]
    return tuple(np.array(pairs, dtype=np.int64).reshape(-1, 2).T)


def join_tokens(coder: WordCoder, text: str, left: np.ndarray, right: np.ndarray, start: int, cut: int, end: int,
                width: int = 32) -> np.ndarray:
    """Tokens of ``text[start:end]`` from those of its parts before and after ``cut``."""
    while True:
        a, b = max(start, cut - width), min(end, cut + width)
        middle = coder.tokens(text[a:b]) + (a, a, 0)
        low, high, before, after = 0, len(middle), 0, len(right)
        if a > start:
            near = np.searchsorted(left[:, 0], a)
            l, m = common_tokens(left[near:], middle)
            agreed = np.flatnonzero(left[near:][l, 1] < cut)
            if not len(agreed):
                width *= 2
                continue
            before, low = near + l[agreed[-1]] + 1, m[agreed[-1]] + 1
        if b < end:
            near = np.searchsorted(right[:, 0], b)
            m, r = common_tokens(middle, right[:near])
            agreed = np.flatnonzero(middle[m, 1] < b)
            if not len(agreed):
                width *= 2
                continue
            high, after = m[agreed[0]], r[agreed[0]]
        return np.concatenate([left[:before], middle[low:high], right[after:]])


def join_pieces(coder: WordCoder, pieces: list[str], tokens: list[np.ndarray]) -> np.ndarray:
    """Tokens of the whole text; neighbours are joined in pairs, then pairs of pairs."""
    text = "".join(pieces)
    ends = np.cumsum([len(p) for p in pieces]).tolist()
    spans = [(end - len(p), end, t + (end - len(p), end - len(p), 0))
             for p, end, t in zip(pieces, ends, tokens, strict=True)]
    while len(spans) > 1:
        pairs = zip(spans[::2], spans[1::2], strict=False)
        joined = [(s, e, join_tokens(coder, text, left, right, s, cut, e)) for (s, cut, left), (_, e, right) in pairs]
        spans = joined + spans[len(spans) - len(spans) % 2 :]
    return spans[0][2]


def encode_piece(coder: WordCoder, text: str) -> tuple[str, bytes, str, bytes | None]:
    """A piece as the word it begins in, the ids of its whole words, and the word it ends in.

    A piece without white space is part of a longer unsplit run: it stays whole as
    ``head``, and its tokens with their places go into ``solid``.
    """
    first = WHITE.search(text)
    if first is None:
        return text, b"", "", coder.tokens(text).astype("<i4").tobytes()
    last = len(text) - WORD_END.search(text[::-1]).end()
    return text[: first.start()], coder.ids(text[first.start() : last]), text[last:], None


def join_document(coder: WordCoder, parts: Iterable[tuple[str, bytes, str, bytes | None]]) -> bytes:
    """Ids of a text from its encoded pieces; what the cuts went through is joined as a tree."""
    done: list[bytes] = []
    run: list[tuple[str, np.ndarray]] = []

    def close() -> None:
        if run:
            texts, tokens = zip(*run, strict=True)
            done.append(join_pieces(coder, list(texts), list(tokens))[:, 2].astype("<u4").tobytes())
            run.clear()

    for head, ids, tail, solid in parts:
        if head:
            run.append((head, coder.tokens(head) if solid is None else np.frombuffer(solid, "<i4").reshape(-1, 3).astype(np.int64)))
        if solid is None:
            close()
            done.append(ids)
            if tail:
                run.append((tail, coder.tokens(tail)))
    close()
    return b"".join(done)


def encode_documents(docs: DataFrame, definition: str, piece: int = PIECE) -> DataFrame:
    """Encode and decode every text: ``doc_id, token_ids binary, decoded string``.

    ``definition`` is the tokenizer's JSON. ``token_ids`` packs little-endian
    unsigned 32-bit integers. A null text counts as empty and has no tokens;
    repeated rows each get a row; other input columns are not carried along.
    """
    shared = SharedCoder(definition)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    @F.pandas_udf("token_ids binary, decoded string")
    def whole(column: pd.Series) -> pd.DataFrame:
        coder = shared.get()
        ids = [coder.ids(text) for text in column]
        return pd.DataFrame({"token_ids": ids, "decoded": [coder.decode(i) for i in ids]})

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row, doc_id, text in frame.itertuples(index=False):
                for first in range(0, len(text), piece * 64):
                    starts = range(first, min(first + piece * 64, len(text)), piece)
                    yield pd.DataFrame({"row": row, "doc_id": pd.array([doc_id] * len(starts), dtype="Int64"),
                                        "at": list(starts), "text": [text[s : s + piece] for s in starts]})

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = shared.get()
        for frame in frames:
            parts = pd.DataFrame([encode_piece(coder, text) for text in frame["text"]], columns=PARTS)
            yield pd.concat([frame[["row", "doc_id", "at"]], parts], axis=1)

    def join(group: pd.DataFrame) -> pd.DataFrame:
        coder, group = shared.get(), group.sort_values("at")
        ids = join_document(coder, group[PARTS].itertuples(index=False, name=None))
        return pd.DataFrame({"doc_id": group["doc_id"].iloc[:1].astype("Int64").array, "token_ids": [ids], "decoded": [coder.decode(ids)]})

    is_long = F.length("text") > piece
    short = texts.where(~is_long).withColumn("_e", whole("text")).select("doc_id", "_e.*")
    pieces = texts.where(is_long).select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    coded = pieces.mapInPandas(cut, "row long, doc_id long, at long, text string").repartition("row", "at").mapInPandas(
        encode, "row long, doc_id long, at long, head string, ids binary, tail string, solid binary")
    return short.unionByName(coded.groupBy("row").applyInPandas(join, "doc_id long, token_ids binary, decoded string"))


def read_tokenizer(path: str | None = None) -> str:
    """The JSON definition at ``path``, by default the word-level one in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def encoding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document of a folder."""
    return encode_documents(read_documents(spark, data_dir), read_tokenizer()).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
