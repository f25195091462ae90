"""The character network of the secret scan, on texts and keys made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from threadhouse.llm import secret_scan


def test_one_convolution_scores_like_separate_windows():
    draw = np.random.default_rng(0)
    shape = (secret_scan.REACH, 128, secret_scan.FILTERS)
    net = secret_scan.SecretNetwork(draw.normal(0, 0.1, shape), draw.normal(0, 0.1, shape[2]), draw.normal(0, 0.3, shape[2]))
    texts = ["abcdef", " ".join("x" * n for n in range(6, 60)), "é" * 30 + "Ab12+/" * 9 + " tail99", "q" * 5000 + "\n" + "word_1 " * 900]
    for text in texts:
        runs = secret_scan.candidate_runs(text)
        wanted = [net.score(secret_scan.run_windows(text, start, end)).max() for start, end in runs]
        assert np.allclose(net.score_runs(text, runs), wanted, atol=1e-9)


@pytest.mark.parametrize("left_out", ["base64", "word with digits", "grouped hex", "password"])
def test_kinds_of_keys_never_seen_are_found(left_out):
    """Made-up keys of one kind are judged by a network that learned from the other kinds."""
    draw, words = np.random.default_rng(1), []
    for _ in range(3000):
        before, word, after = ("".join(draw.choice(list("aeiou" "bcdfglmnrst" * 2), draw.integers(6, 12))) for _ in range(3))
        words.append(secret_scan.encode_window(before + " ", word, " " + after))
    kinds = [kind for kind in secret_scan.KEY_KINDS if kind != left_out]
    windows = words[:2000] + secret_scan.planted_windows(words[:2000], kinds, 2000)
    order = draw.permutation(len(windows))
    net = secret_scan.fit_network([windows[i] for i in order], order >= 2000)
    unseen = secret_scan.planted_windows(words[2000:], [left_out], 300, seed=5)
    assert (net.score(unseen) >= net.threshold).mean() >= 0.75
    assert (net.score(words[2000:]) >= net.threshold).mean() <= 0.02
