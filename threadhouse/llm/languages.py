"""Language identification with error-correcting output codes.

Each learned language has a codeword of bits. One linear classifier for each bit
reads hashed byte n-grams of the text and predicts that bit; the language whose
codeword loses least against all predictions wins, so single classifiers may err.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadhouse.llm.columns import drop_clashing, read_documents
from threadhouse.workers import ship_by_value

ship_by_value(__name__)

WIDTH = 4096
NGRAMS = (1, 2, 3, 4)
#: Characters turned into n-grams at a time, so a very long text needs little memory.
SEGMENT = 1 << 20
UNKNOWN = "und"
PREDICTION = "lang_pred string, score double, ambiguous boolean"


def codewords(languages: int, seed: int = 0) -> np.ndarray:
    """One row of +1 and -1 for each language, rows far apart, no constant column.

    Up to seven languages get every way to split them in two; more get the best
    of many random codes.
    """
    if languages <= 7:
        splits = np.arange(1, 2 ** max(0, languages - 1))
        return 1 - 2 * ((splits[None, :] >> np.arange(languages)[:, None]) & 1)
    draw, bits = np.random.default_rng(seed), 15 * math.ceil(math.log2(languages))
    best, apart = None, -1
    for _ in range(200):
        code = draw.choice([-1, 1], size=(languages, bits))
        code[0, np.abs(code.sum(0)) == languages] *= -1
        nearest = bits - (code @ code.T + bits)[~np.eye(languages, dtype=bool)].max() // 2
        if nearest > apart:
            best, apart = code, nearest
    return best


def count_ngrams(text: str) -> np.ndarray:
    """Unit vector of square-rooted counts of hashed byte n-grams, over the whole text."""
    counts = np.zeros(WIDTH)
    for at in range(0, len(text), SEGMENT):
        data = np.frombuffer(text[at : at + SEGMENT].lower().encode("utf-8", "replace"), dtype=np.uint8)
        rolling = np.zeros(len(data), dtype=np.uint32)
        for n in range(1, max(NGRAMS) + 1):
            if len(data) < n:
                break
            rolling = rolling[: len(data) - n + 1] * np.uint32(0x01000193) + data[n - 1 :] + np.uint32(n)
            mixed = rolling * np.uint32(0x9E3779B1)
            counts += np.bincount(mixed >> np.uint32(20), minlength=WIDTH)
    vector = np.sqrt(counts)
    return (vector / max(np.linalg.norm(vector), 1e-12)).astype(np.float32)


@dataclass
class LanguageModel:
    """Languages, their codewords, and one weighted linear classifier for each bit."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def decode(self, vectors: np.ndarray) -> np.ndarray:
        """Probability of each language from the trust-weighted loss of its codeword."""
        margins = vectors @ self.weights + self.bias
        loss = np.logaddexp(0, -margins[:, None, :] * self.code[None]) @ self.trust
        odds = np.exp(loss.min(1, keepdims=True) - loss)
        return odds / odds.sum(1, keepdims=True)


def fit_bits(vectors: np.ndarray, languages: np.ndarray, names: list[str], steps: int = 300) -> LanguageModel:
    """Fit all bit classifiers at once by gradient descent; a fifth of the rows sets their trust."""
    code = codewords(len(names))
    target = code[languages].astype(np.float32)
    held = np.arange(len(vectors)) % 5 == 4
    share = 1 / np.bincount(languages, minlength=len(names))[languages][:, None]
    weights, bias = np.zeros((WIDTH, code.shape[1]), np.float32), np.zeros(code.shape[1], np.float32)
    first, second = [np.zeros_like(weights), np.zeros_like(bias)], [np.zeros_like(weights), np.zeros_like(bias)]
    x, y, share = vectors[~held], target[~held], share[~held] / share[~held].sum()
    for step in range(1, steps + 1):
        slope = -share * y / (1 + np.exp(np.clip(y * (x @ weights + bias), -30, 30)))
        for k, (value, grad) in enumerate(((weights, x.T @ slope + 1e-6 * weights), (bias, slope.sum(0)))):
            first[k] = 0.9 * first[k] + 0.1 * grad
            second[k] = 0.99 * second[k] + 0.01 * grad**2
            value -= 0.3 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    right = ((vectors[held] @ weights + bias) * target[held] > 0).mean(0) if held.any() else np.ones(code.shape[1])
    trust = np.clip(2 * right - 1, 0.05, 1)
    return LanguageModel(names, code, weights, bias, trust / max(trust.mean(), 1e-9))


def train_languages(docs: DataFrame, usable: Column, per_language: int = 400) -> LanguageModel | None:
    """Learn from a bounded sample: at most ``per_language`` different texts of each language.

    Only rows where ``usable`` holds and text and lang are present take part. The
    sample is drawn by a hash, the same on every run. None without such rows.
    """
    labelled = docs.where(usable & F.col("text").isNotNull() & F.col("lang").isNotNull()).select(
        "lang", "text", F.xxhash64("text").alias("key"))
    first = Window.partitionBy("lang").orderBy("key")
    ranked = labelled.select("lang", "key").distinct().withColumn("rank", F.row_number().over(first))
    last = ranked.where(F.col("rank") <= per_language).groupBy("lang").agg(F.max("key").alias("last"))
    limits = {row["lang"]: row["last"] for row in last.collect()}
    if not limits:
        return None
    chosen = F.lit(False)
    for lang, key in limits.items():
        chosen = chosen | ((F.col("lang") == lang) & (F.col("key") <= key))

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: count_ngrams(text).astype(np.float16).tobytes())

    sample = labelled.where(chosen).dropDuplicates(["lang", "key"]).select("lang", "key", packed("text").alias("v"))
    rows = sorted(sample.collect(), key=lambda r: (r["key"], r["lang"]))
    names = sorted(limits)
    vectors = np.stack([np.frombuffer(r["v"], dtype=np.float16) for r in rows]).astype(np.float32)
    return fit_bits(vectors, np.array([names.index(r["lang"]) for r in rows]), names)


def predict_languages(docs: DataFrame, model: LanguageModel | None, min_score: float = 0.6) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``ambiguous`` to every document, from its text alone.

    A null text, one without a letter, and every text while nothing was learned
    get ``und`` with score 0. ``ambiguous`` marks a best score below ``min_score``.
    Input columns named like an added column are replaced.
    """

    @F.pandas_udf(PREDICTION)
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
        known = [i for i, t in enumerate(texts) if model and t is not None and any(map(str.isalpha, t))]
        for at in range(0, len(known), 512):
            part = known[at : at + 512]
            odds = model.decode(np.stack([count_ngrams(texts.iat[i]) for i in part]))
            names[part] = np.array(model.languages, dtype=object)[odds.argmax(1)]
            scores[part] = odds.max(1)
        return pd.DataFrame({"lang_pred": names, "score": scores, "ambiguous": scores < min_score})

    kept = drop_clashing(docs, ["lang_pred", "score", "ambiguous", "_p"])
    return kept.withColumn("_p", predict("text")).select(*kept.columns, "_p.*")


def held_out_rows() -> Column:
    """A third of the documents, by their id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document of a folder, learned from two thirds of them."""
    docs = read_documents(spark, data_dir)
    predicted = predict_languages(docs, train_languages(docs, ~held_out_rows()))
    return predicted.select("doc_id", held_out_rows().alias("held_out"), "lang_pred", "score", "ambiguous")
