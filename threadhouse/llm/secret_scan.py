"""Secrets in text: fixed patterns, and a small character network for the rest.

Patterns find assigned passwords, access keys and long hexadecimal strings. Every
other run of six or more characters is a candidate that a convolutional network
judges together with the characters around it. The network learns from what the
patterns found and from made-up keys put into ordinary text; its scores are
calibrated and its threshold keeps a wanted recall.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadhouse.llm.columns import drop_clashing, read_documents, small_batches
from threadhouse.workers import ship_by_value

ship_by_value(__name__)

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
RUN = re.compile(r"[A-Za-z0-9+/_=-]{6,}")
KINDS = ("assign", "access", "hex", "network")
MODEL_KIND = "network"
SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"

#: Characters seen before, inside (its start) and after a candidate.
BEFORE, INSIDE, AFTER = 24, 48, 8
ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789+/_=-.:\"' \n"
CODES = bytes(1 + ALPHABET.find(chr(c).lower()) + (64 if 65 <= c <= 90 else 0) for c in range(128)) + bytes(128)
FILTERS, REACH = 24, 5
#: Long texts are judged in parts of about this many characters.
SEGMENT = 2_048


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """Leftmost matches of each pattern, short values dropped, in order of start and kind."""
    found = []
    lower = text.lower()
    if any(name in lower for name in ASSIGN_NAMES):
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def candidate_runs(text: str) -> list[tuple[int, int]]:
    """Unbroken runs of six or more characters, ordinary words among them."""
    return [m.span() for m in RUN.finditer(text)]


def encode_window(before: str, value: str, after: str) -> bytes:
    """Character codes of a candidate in its surroundings, in a fixed width.

    Codes tell lower-case, upper-case and other characters apart; the thirds of
    the window are padded separately, so the value always begins at one place.
    """
    text = before[-BEFORE:].rjust(BEFORE, "\0") + value[:INSIDE].ljust(INSIDE, "\0") + after[:AFTER].ljust(AFTER, "\0")
    return text.encode("ascii", "replace").translate(CODES)


def run_windows(text: str, start: int, end: int) -> list[bytes]:
    """Windows over a whole run, each overlapping half of the one before."""
    last = max(start, end - INSIDE)
    return [encode_window(text[max(0, at - BEFORE) : at], text[at : min(end, at + INSIDE)], text[at + INSIDE : at + INSIDE + AFTER]
                          if at + INSIDE < end else text[end : end + AFTER]) for at in (*range(start, last, INSIDE // 2), last)]


@dataclass
class SecretNetwork:
    """One convolution over characters, the strongest response of each filter, one output."""

    filters: np.ndarray  # REACH x 128 codes x FILTERS
    shift: np.ndarray
    output: np.ndarray
    bias: float = 0.0
    scale: tuple[float, float] = (1.0, 0.0)
    threshold: float = 0.5
    precision: float | None = None  # on held-out rows, at the threshold

    def respond(self, codes: np.ndarray) -> np.ndarray:
        width = codes.shape[1] - REACH + 1
        return sum(self.filters[k][codes[:, k : k + width]] for k in range(REACH)) + self.shift

    def logits(self, codes: np.ndarray) -> np.ndarray:
        return np.maximum(self.respond(codes).max(1), 0) @ self.output + self.bias

    def calibrate(self, raw: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale[0] * raw + self.scale[1], -30, 30)))

    def score_runs(self, text: str, runs: list[tuple[int, int]]) -> np.ndarray:
        """For each run the score of its most suspicious window, as ``score`` has it for ``run_windows``.

        The text is convolved once; windows take their strongest responses from there. Only
        where a short run's padding begins and ends do windows have positions of their own.
        """
        counts = np.array([max(0, -(-(end - start - INSIDE) // (INSIDE // 2))) + 1 for start, end in runs])
        owner = np.repeat(np.arange(len(runs)), counts)
        start, end = np.array(runs, dtype=np.int64)[owner].T
        step = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = np.minimum(start + step * (INSIDE // 2), np.maximum(start, end - INSIDE))
        size = np.minimum(end - at, INSIDE)
        codes = np.frombuffer(bytes(BEFORE) + text.encode("ascii", "replace").translate(CODES) + bytes(AFTER + REACH), np.uint8)
        raw = np.concatenate([self._window_logits(codes, at[part], size[part]) for part in np.split(
            np.arange(len(at)), np.flatnonzero(np.diff(at // SEGMENT)) + 1)])
        return np.maximum.reduceat(self.calibrate(raw), np.cumsum(counts) - counts)

    def _window_logits(self, codes: np.ndarray, at: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Outputs for windows around ``codes[at + BEFORE:]``, ordered by place."""
        first = at[0]
        codes = codes[first : at[-1] + BEFORE + INSIDE + AFTER + REACH]
        at, whole = at - first, size == INSIDE
        parts = [np.take(f, codes, axis=0, mode="clip") for f in self.filters]  # what each place of a filter adds
        width = len(codes) - REACH + 1
        response = sum(part[k : k + width] for k, part in enumerate(parts)) + self.shift
        stop = at + BEFORE + size - REACH + 1 + np.where(whole, AFTER, 0)
        top = np.maximum.reduceat(response, np.stack([at, stop], axis=1).ravel())[::2]
        short = np.flatnonzero(~whole)
        if len(short):
            end, gap, best = at[short] + BEFORE + size[short], INSIDE - size[short], top[short]
            for k in range(AFTER - REACH + 1):
                np.maximum(best, response[end + k], out=best)
            padding = np.cumsum(np.insert(self.filters[:, 0], 0, 0, axis=0), axis=0)
            for k in range(REACH - 1):  # k + 1 characters before the padding, and as many after it
                inner = sum(parts[i][end - 1 - k + i] for i in range(k + 1)) + (padding[REACH] - padding[k + 1])
                outer = sum(parts[REACH - 1 - k + i][end + i] for i in range(k + 1)) + padding[REACH - 1 - k]
                np.maximum(best, np.maximum(inner, outer) + self.shift, out=best)
            np.maximum(best, padding[REACH] + self.shift, out=best)
            for i in np.flatnonzero(gap < REACH):  # both edges meet within the reach
                edge = np.insert(codes[end[i] + np.arange(1 - REACH, REACH - 1)], [REACH - 1] * gap[i], 0)
                best[i] = np.maximum(self.respond(edge[None])[0].max(0), top[short[i]])
                for k in range(AFTER - REACH + 1):
                    np.maximum(best[i], response[end[i] + k], out=best[i])
            top[short] = best
        return np.maximum(top, 0) @ self.output + self.bias

    def score(self, windows: list[bytes]) -> np.ndarray:
        """Calibrated probability that each window holds a secret."""
        parts = [np.frombuffer(b"".join(windows[i : i + 256]), np.uint8).reshape(-1, BEFORE + INSIDE + AFTER)
                 for i in range(0, len(windows), 256)]
        raw = np.concatenate([self.logits(p) for p in parts]) if parts else np.zeros(0)
        return self.calibrate(raw)


def fit_network(windows: list[bytes], secret: np.ndarray, recall: float = 0.98, epochs: int = 12) -> SecretNetwork:
    """Train by small steps; a fifth of the rows calibrates scores and sets the threshold."""
    codes = np.frombuffer(b"".join(windows), np.uint8).reshape(len(windows), -1)
    draw = np.random.default_rng(0)
    net = SecretNetwork(draw.normal(0, 0.1, (REACH, 128, FILTERS)), np.zeros(FILTERS), draw.normal(0, 0.3, FILTERS))
    held = np.arange(len(codes)) % 5 == 4
    train, rate = np.flatnonzero(~held), 0.05
    weight = np.where(secret, 0.5 / max(secret.mean(), 1e-9), 0.5 / max(1 - secret.mean(), 1e-9))
    for _ in range(epochs):
        for batch in np.array_split(draw.permutation(train), max(1, len(train) // 32)):
            x, response = codes[batch], net.respond(codes[batch])
            at = response.argmax(1)
            top = np.maximum(np.take_along_axis(response, at[:, None], 1)[:, 0], 0)
            slope = (1 / (1 + np.exp(-np.clip(top @ net.output + net.bias, -30, 30))) - secret[batch]) * weight[batch] / len(batch)
            back = slope[:, None] * net.output * (top > 0)
            net.output -= rate * top.T @ slope
            net.bias -= rate * slope.sum()
            net.shift -= rate * back.sum(0)
            for k in range(REACH):
                np.subtract.at(net.filters[k], (np.take_along_axis(x, at + k, 1), np.arange(FILTERS)), 4 * rate * back)
    net.filters, net.shift, net.output = (x.astype(np.float32) for x in (net.filters, net.shift, net.output))
    raw, truth = net.logits(codes[held]), secret[held].astype(float)
    a, b = 1.0, 0.0
    for _ in range(300):
        miss = 1 / (1 + np.exp(-np.clip(a * raw + b, -30, 30))) - truth
        a, b = a - 0.05 * ((miss * raw).mean() + 0.01 * (a - 1)), b - 0.05 * miss.mean()
    net.scale = (a, b)
    scores, truth = net.score([w for w, h in zip(windows, held, strict=True) if h]), secret[held]
    if truth.any():
        # The highest threshold that keeps the recall, whatever precision it gives.
        net.threshold = float(np.quantile(scores[truth], 1 - recall, method="lower"))
        net.precision = float(truth[scores >= net.threshold].mean())
    return net


def labelled_windows(docs: DataFrame) -> DataFrame:
    """Windows around pattern findings (secret) and around ordinary words (not).

    Half of the findings lose what stands around them, so that the network also
    learns the look of a secret by itself.
    """
    plain = re.compile(r"[^\s]{6,}")

    def collect(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text in frame["text"]:
                spans = pattern_spans(text)
                for start, end, kind in spans:
                    value = ASSIGN.match(text, start)[2] if kind == "assign" else text[start:end]
                    start = end - len(value)
                    alone = crc32(value.encode()) % 2
                    rows.append((encode_window("" if alone else text[max(0, start - BEFORE) : start], value,
                                               "" if alone else text[end : end + AFTER]), True))
                words = plain.finditer(text, crc32(text[:64].encode("utf-8", "replace")) % max(1, len(text)))
                for m in (m for _, m in zip(range(2), words, strict=False)):
                    if not any(s < m.end() and m.start() < e for s, e, _ in spans):
                        rows.append((encode_window(text[max(0, m.start() - BEFORE) : m.start()], m[0],
                                                   text[m.end() : m.end() + AFTER]), False))
            yield pd.DataFrame(rows, columns=["codes", "secret"])

    texts = docs.where(F.col("text").isNotNull()).select("text")
    return texts.mapInPandas(collect, "codes binary, secret boolean")


LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
#: Made-up keys to learn from, by kind: alphabets whose runs of random length, joined, form a key.
KEY_KINDS = {
    "password": [(LOWER + UPPER + DIGITS, 8, 16)],
    "word with digits": [(UPPER, 1, 1), (LOWER, 4, 9), (DIGITS, 2, 6)],
    "base64": [(LOWER + UPPER + DIGITS + "+/", 22, 60), ("=", 0, 2)],
    "upper-case code": [(UPPER + DIGITS, 12, 32)],
    "prefixed key": [(LOWER, 2, 4), ("_-", 1, 1), (LOWER + UPPER + DIGITS, 20, 40)],
    "grouped hex": [(DIGITS + "abcdef", 8, 8), *[("-", 1, 1), (DIGITS + "abcdef", 4, 4)] * 3, ("-", 1, 1), (DIGITS + "abcdef", 12, 12)],
    "short hex": [(DIGITS + "abcdef", 12, 23)],
    "mixed letters": [(LOWER + UPPER, 12, 32)],
}


def made_up_key(kind: str, draw: np.random.Generator) -> str:
    """A random key of one of ``KEY_KINDS``."""
    return "".join("".join(draw.choice(list(letters), draw.integers(least, most + 1))) for letters, least, most in KEY_KINDS[kind])


def planted_windows(windows: list[bytes], kinds: list[str], count: int, seed: int = 2) -> list[bytes]:
    """Made-up keys of the given kinds in place of the words that ``windows`` hold."""
    draw, planted = np.random.default_rng(seed), []
    for i in range(count):
        around, key = windows[i % len(windows)], made_up_key(kinds[i % len(kinds)], draw)
        planted.append(around[:BEFORE] + encode_window("", key, "")[BEFORE : BEFORE + INSIDE] + around[BEFORE + INSIDE :])
    return planted


def train_network(labelled: DataFrame, per_class: int = 4000, kinds: list[str] | None = None) -> SecretNetwork | None:
    """Fit on a bounded sample: at most ``per_class`` labelled windows with and without a secret.

    As many windows get a made-up key of ``kinds`` (all of ``KEY_KINDS`` by default), since patterns
    find few kinds. The sample is drawn by a hash, the same on every run. None unless both labels occur.
    """
    rows = []
    distinct = labelled.groupBy("codes", "secret").count()
    for secret in (True, False):
        rows += distinct.where(F.col("secret") == secret).orderBy(F.xxhash64("codes"), "codes").limit(per_class).collect()
    truth = np.array([r["secret"] for r in rows], dtype=bool)
    if not truth.any() or truth.all():
        return None
    windows = [bytes(r["codes"]) for r in rows]
    planted = planted_windows([w for w, t in zip(windows, truth, strict=True) if not t], kinds or list(KEY_KINDS), per_class)
    windows, truth = windows + planted, np.append(truth, np.ones(len(planted), dtype=bool))
    order = np.random.default_rng(1).permutation(len(windows))
    return fit_network([windows[i] for i in order], truth[order])


def find_secrets(docs: DataFrame, network: SecretNetwork | None) -> DataFrame:
    """Add ``secrets`` to every document: kind, start, end and score of each span.

    Places count code points, the end is exclusive, and spans are ordered by start,
    then kind. The network only adds spans where no pattern matched; a long run has
    the score of its most suspicious part. A null or empty
    text has none; repeated rows get equal results; an input column ``secrets`` is
    replaced.
    """

    @F.pandas_udf(SPANS)
    def scan(texts: pd.Series) -> pd.Series:
        found = []
        for text in texts:
            spans = pattern_spans(text) if text else []
            found.append([{"kind": kind, "start": s, "end": e, "score": 1.0} for s, e, kind in spans])
            runs = candidate_runs(text) if network and text else []
            if spans:
                runs = [(s, e) for s, e in runs if not any(a < e and s < b for a, b, _ in spans)]
            if runs:
                scores = network.score_runs(text, runs)
                found[-1] += [{"kind": MODEL_KIND, "start": runs[i][0], "end": runs[i][1], "score": float(scores[i])}
                              for i in np.flatnonzero(scores >= network.threshold)]
        return pd.Series([sorted(spans, key=lambda x: (x["start"], KINDS.index(x["kind"]))) for spans in found])

    return drop_clashing(docs, ["secrets"]).withColumn("secrets", scan("text"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of secrets in every document of a folder."""
    small_batches(spark)
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    found = find_secrets(docs, train_network(labelled_windows(docs)))
    base = F.filter("secrets", lambda s: s["kind"] != MODEL_KIND)

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in KINDS if kind != MODEL_KIND]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
