"""Text quality by positive-unlabelled learning.

Only good texts are known for sure; any other text may be good or bad.  The
share of good texts among the others is estimated first.  A linear classifier
then minimises the unbiased risk of such data: errors on good texts, and errors
on the others less what the good ones among them account for.  That second
part can't be negative, so it is not followed below zero, which keeps the
classifier from fitting the sample too closely.

A text is described by its form: which kinds of characters follow each other,
and how much it repeats itself.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadcdc.llm.common import written

#: Good texts and other texts that the classifier learns from, at most.
SAMPLE = 4000
#: Kinds of characters: letters (lower, upper), digits, white space, characters beyond ASCII; the others for themselves.
KINDS = 40
_SIGNS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def _kind(c: int) -> int:
    char = chr(c)
    if c >= 128:
        return 4
    if char in _SIGNS:
        return 6 + _SIGNS.index(char)
    return 0 if char.islower() else 1 if char.isupper() else 2 if char.isdigit() else 3 if char == " " else 5


_KIND_OF = np.array([_kind(c) for c in range(256)], np.int64)
WIDTH = KINDS * KINDS + 6


def features(text: str | None) -> np.ndarray:
    """A whole text's form: shares of neighbouring kinds of characters, and measures of length and repetition."""
    data = (text or "").encode("utf-8", "replace")
    out = np.zeros(WIDTH, np.float32)
    out[-6] = 1
    words = data.split()
    if not words:
        return out
    kinds = _KIND_OF[np.frombuffer(data, np.uint8)]
    pairs = np.bincount(kinds[:-1] * KINDS + kinds[1:], minlength=KINDS * KINDS)
    out[:-6] = np.sqrt(pairs / len(data))
    lines = data.splitlines()
    packed = sum(len(zlib.compress(data[a:a + 32768], 1)) for a in range(0, len(data), 32768))
    out[-5:] = (np.log1p(len(words)) / 10, len(set(words)) / len(words), len(set(lines)) / len(lines), packed / len(data),
                min(len(data) / len(words) / 20, 2))
    return out


def _steps(gradient, weights: np.ndarray, rounds: int, rate: float = 0.05) -> np.ndarray:
    """Gradient descent with a step size of its own for each weight (Adam)."""
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for t in range(1, rounds + 1):
        g = gradient(weights)
        mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
        step = rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.999**t)) + 1e-8)
        weights = weights - step.astype(np.float32)
    return weights


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def share_of_good(good: np.ndarray, other: np.ndarray, rounds: int = 300) -> float:
    """The share of good texts among the others.

    A classifier is taught to tell both samples apart on one half of each.  In
    the other half, no set of its highest scores can hold a smaller share of
    the others than the good ones among them bring along, so the lowest ratio of
    both shares bounds the wanted one.
    """
    a, b = good[::2], other[::2]

    def gradient(w):
        return (b.T @ _sigmoid(b @ w)) / len(b) - (a.T @ _sigmoid(-(a @ w))) / len(a) + 1e-3 * w

    w = _steps(gradient, np.zeros(good.shape[1], np.float32), rounds)
    held_good, held_other = np.sort(good[1::2] @ w), np.sort(other[1::2] @ w)
    at = held_good[: max(len(held_good) * 9 // 10, 1)]  # the top tenth alone says too little
    of_good = 1 - np.searchsorted(held_good, at) / len(held_good)
    of_other = 1 - np.searchsorted(held_other, at) / len(held_other)
    slack = np.sqrt(np.log(40) / 2) * (1 / np.sqrt(len(held_good)) + 1 / np.sqrt(len(held_other)))
    best = np.argmin((of_other + slack) / of_good)
    return float(np.clip(of_other[best] / of_good[best], 0.01, 0.99))


def learn(good: np.ndarray, other: np.ndarray, prior: float, rounds: int = 400) -> np.ndarray:
    """Weights that minimise the non-negative unbiased risk for a share ``prior`` of good texts among the others."""

    def gradient(w):
        as_good, as_bad, others = _sigmoid(-(good @ w)), _sigmoid(good @ w), _sigmoid(other @ w)
        bad_risk = np.logaddexp(0, other @ w).mean() - prior * np.logaddexp(0, good @ w).mean()
        bad = (other.T @ others) / len(other) - prior * (good.T @ as_bad) / len(good)
        if bad_risk < 0:
            return -bad  # climb back to zero before anything else
        return bad - prior * (good.T @ as_good) / len(good) + 1e-4 * w

    return _steps(gradient, np.zeros(good.shape[1], np.float32), rounds)


def held_out() -> Column:
    """Whether a document is kept from training: a third of all ids, by a checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def _place(*columns: str) -> Column:
    """A place between 0 and 1, by a hash."""
    return F.xxhash64(*columns) / 2.0**64 + 0.5


def _sampled(texts: DataFrame, size: int) -> np.ndarray:
    """Features of the texts with the smallest places, ``size`` at most."""

    @F.pandas_udf("binary")
    def packed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda t: features(t).astype("<f2").tobytes())

    place = _place("doc_id", "text")
    share = min(1.2 * size / max(texts.count(), 1), 1)
    rows = written(texts.where(place <= share).select(place.alias("place"), packed("text").alias("form")), "quality-sample")
    found = [r["form"] for r in rows.orderBy("place", "form").limit(size).collect()]
    return np.array([np.frombuffer(f, "<f2") for f in found], np.float32).reshape(-1, WIDTH)


def fit(documents: DataFrame, labels: DataFrame, size: int = SAMPLE) -> np.ndarray | None:
    """Weights of the features, from ``doc_id, text`` and ``doc_id, quality``; None without a good text.

    Up to ``size`` texts labelled 1 are the good ones, up to ``size`` of all
    texts the others; both are chosen by a hash.  Labels of 0 aren't used, but an
    id labelled both ways isn't good.
    """
    texts = documents.select("doc_id", "text")
    good = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("least")).where("least = 1")
    share = min(1.2 * size / max(good.count(), 1), 1)
    some = good.where(_place("doc_id") <= share).select("doc_id").limit(2 * size)
    good_rows = _sampled(texts.join(F.broadcast(some), "doc_id", "left_semi"), size)
    if not len(good_rows):
        return None
    other_rows = _sampled(texts, size)
    used = np.flatnonzero(other_rows.any(0) | good_rows.any(0))
    good_rows, other_rows = good_rows[:, used], other_rows[:, used]
    weights = np.zeros(WIDTH, np.float32)
    weights[used] = learn(good_rows, other_rows, share_of_good(good_rows, other_rows))
    return weights


def score(text: Column, weights: np.ndarray | None) -> Column:
    """How likely a text is good, 0 to 1; 0.5 without a classifier."""
    if weights is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(_sigmoid(np.array([features(t) @ weights for t in batch], float)))

    return scored(text)


def rate(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` per document, learned from the ids that aren't held out.

    A null text counts as empty; such texts get the score of a text without any
    form.  Repeated rows get equal scores, a null id is never held out and has no
    label.  Without a label of 1 every score is 0.5.  Other columns are not read.
    """
    weights = fit(documents.where(~held_out()), labels.where(~held_out()))
    rated = documents.select("doc_id", held_out().alias("held_out"), score(F.col("text"), weights).alias("score"))
    return rated.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
