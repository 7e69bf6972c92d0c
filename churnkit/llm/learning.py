"""What the text classifiers share: word features and bounded training samples."""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORD = re.compile(r"[^\W\d_]+")


# Word beginnings of these lengths count besides the whole words, as word stems do in inflected languages.
STEMS = range(5, 10)


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of the distinct words of a text and of their stems, case ignored, in ascending order."""
    words = {w.encode("utf-8", "replace") for w in _WORD.findall((text or "").lower())}
    stems = {w[:n] + b"-" for n in STEMS for w in words if len(w) > n}
    return np.unique(np.fromiter((crc32(w) >> 1 for w in words | stems), np.int32))


def sample_about(rows: DataFrame, n: int, key: str) -> DataFrame:
    """About ``n`` rows, or all if there are fewer, chosen by the hash of a key: the same ones on every run."""
    total = rows.count()
    if total <= n:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000)) < int(1_000_000 * n / total))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Adam:
    """Gradient steps with per-parameter rates, in place."""

    def __init__(self, params: list[np.ndarray], rate: float):
        self.params, self.rate, self.t = params, rate, 0
        self.m, self.v = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]

    def step(self, grads: list[np.ndarray]) -> None:
        self.t += 1
        for p, g, m, v in zip(self.params, grads, self.m, self.v, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= self.rate * (m / (1 - 0.9**self.t)) / (np.sqrt(v / (1 - 0.999**self.t)) + 1e-8)
