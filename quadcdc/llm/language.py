"""Language identification by the nearest of several centroids per language.

A text is a vector of character n-grams within its words, weighted by TF-IDF
and normalised.  Each language has a few centroids, found by clustering its
training vectors on the sphere, because one language holds several kinds of
text.  The nearest centroid by cosine names the language, and a text too far
from every centroid is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadcdc.llm.common import written

#: Hashed n-gram dimensions, training documents per language at most, centroids per language.
DIMENSIONS = 8192
SAMPLE_PER_LANGUAGE = 600
CENTROIDS = 3
#: The least share of a language's training texts that make a centroid.  Fewer are odd texts, some in other languages.
LEAST_SHARE = 0.01
#: Distinct n-grams from which on the length of a text no longer matters for its distance.
FULL_LENGTH = 200
#: A text is rejected below this share of the closeness that 99% of the training texts exceed.  Nearly all texts in
#: languages that weren't learned stay below it, and hardly any others.
REJECT_BELOW = 0.4
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """True at the code points of letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Counts of the 1- to 3-grams of a whole text by hashed dimension; None without a letter."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), "<u4").astype(np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return None
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # one gap after each word
    c = np.concatenate([[0], np.where(letter, codes, 0)[keep], [0]]).astype(np.uint32)
    shift = np.uint32(32 - DIMENSIONS.bit_length() + 1)
    one = c * np.uint32(2654435761)
    two = (one[:-1] ^ (c[1:] * np.uint32(2246822519))) * np.uint32(3266489917)
    three = (two[:-1] ^ (c[2:] * np.uint32(668265263))) * np.uint32(374761393)
    return sum(np.bincount(h >> shift, minlength=DIMENSIONS) for h in (one, two, three)).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def closeness(counts: np.ndarray, cosines: np.ndarray) -> np.ndarray:
    """Cosines made comparable between short and long texts: few n-grams can't come near a centroid of many."""
    return cosines * FULL_LENGTH / np.clip((counts > 0).sum(1), 1, FULL_LENGTH)


@dataclass(frozen=True)
class LanguageModel:
    """Centroids (unit rows) with their languages, the weights of the dimensions and the least closeness accepted."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    least: float

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.log1p(counts) * self.idf)

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each row, and its cosine."""
        cosines = self.vectors(counts) @ self.centroids.T
        best = cosines.argmax(1)
        return best, cosines[np.arange(len(best)), best]


def _cluster(rows: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Up to k unit centroids of unit rows; each starts at the row farthest from those before it."""
    centers = _unit(rows.mean(0, keepdims=True))
    while len(centers) < min(k, len(rows)):
        centers = np.vstack([centers, rows[(rows @ centers.T).max(1).argmin()]])
    for _ in range(rounds):
        own = (rows @ centers.T).argmax(1)
        centers = np.vstack([_unit(rows[own == j].mean(0)) if (own == j).any() else centers[j]
                             for j in range(len(centers))])
    sizes = np.bincount((rows @ centers.T).argmax(1), minlength=len(centers))
    return centers[sizes >= min(LEAST_SHARE * len(rows), sizes.max())]


def training_sample(labelled: DataFrame, per_language: int) -> DataFrame:
    """``lang, counts``: n-gram counts of up to ``per_language`` different texts of each language.

    The texts with the smallest hashes of id and text are taken.
    """
    known = labelled.select("doc_id", "text", "lang").where("lang IS NOT NULL AND text RLIKE '\\\\p{L}'")
    known = known.withColumn("place", F.xxhash64("doc_id", "text") / 2.0**64 + 0.5)
    # Sizes are estimates, so somewhat more than needed is set aside first.
    sizes = known.groupBy("lang").agg(F.approx_count_distinct("place").alias("n")).collect()
    ample = F.lit(0.0)
    for r in sizes:
        ample = F.when(F.col("lang") == r["lang"], (1.5 * per_language + 30) / max(r["n"], 1)).otherwise(ample)

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: np.minimum(ngram_counts(t), 65_535).astype("<u2").tobytes())

    near = written(known.where(F.col("place") <= ample).dropDuplicates(["lang", "place"]).select(
        "lang", "place", packed("text").alias("counts")), "language-sample")
    nearest = Window.partitionBy("lang").orderBy("place")
    return near.withColumn("nth", F.row_number().over(nearest)).where(F.col("nth") <= per_language).select("lang", "counts")


def _rows(counts: pd.Series) -> np.ndarray:
    return np.stack([np.frombuffer(c, "<u2") for c in counts]).astype(np.float32)


def fit(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, centroids: int = CENTROIDS) -> LanguageModel:
    """A model from rows of ``doc_id, text, lang``; rows without a language or a letter don't count.

    Each language is clustered in a task of its own, from up to
    ``per_language`` whole texts; the driver sees the centroids alone.  No usable
    row gives a model that rejects every text.
    """
    sample = training_sample(labelled, per_language)

    def held(own: pd.DataFrame) -> pd.DataFrame:
        texts = (_rows(own["counts"]) > 0).sum(0).astype("<i4").tobytes()
        return pd.DataFrame({"n": [len(own)], "texts": [texts]})

    sizes = sample.groupBy("lang").applyInPandas(held, "n int, texts binary").collect()
    if not sizes:
        return LanguageModel(np.ones(DIMENSIONS, np.float32), np.zeros((1, DIMENSIONS), np.float32), (UNDETERMINED,), 2.0)
    texts = sum(np.frombuffer(r["texts"], "<i4").astype(np.int64) for r in sizes)
    idf = np.log((1 + sum(r["n"] for r in sizes)) / (1 + texts)).astype(np.float32) + np.float32(0.01)

    def clustered(own: pd.DataFrame) -> pd.DataFrame:
        counts = _rows(own.sort_values("counts")["counts"])
        vectors = _unit(np.log1p(counts) * idf)
        centers = _cluster(vectors, centroids).astype("<f4")
        near = closeness(counts, (vectors @ centers.T).max(1)).astype("<f4")
        return pd.DataFrame({"lang": [own["lang"].iloc[0]], "centers": [centers.tobytes()], "near": [near.tobytes()]})

    found = sample.groupBy("lang").applyInPandas(clustered, "lang string, centers binary, near binary").orderBy("lang").collect()
    centers = [np.frombuffer(r["centers"], "<f4").reshape(-1, DIMENSIONS) for r in found]
    typical = np.quantile(np.concatenate([np.frombuffer(r["near"], "<f4") for r in found]), 0.01)
    names = tuple(r["lang"] for r, own in zip(found, centers, strict=True) for _ in own)
    return LanguageModel(idf, np.vstack(centers), names, float(typical) * REJECT_BELOW)


def predict(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang_pred``, ``score`` (the cosine, 0 to 1) and ``rejected``.

    A null text or one without a letter is undetermined and rejected.
    """

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            lang, score, rejected = [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
            for a in range(0, len(texts), 256):
                counts = {a + i: c for i, t in enumerate(texts.iloc[a:a + 256]) if (c := ngram_counts(t)) is not None}
                if counts:
                    rows = np.stack(list(counts.values()))
                    best, cosine = model.nearest(rows)
                    at = list(counts)
                    score[at] = np.clip(cosine, 0, 1)
                    rejected[at] = closeness(rows, cosine) < model.least
                    for i, b in zip(at, best, strict=True):
                        lang[i] = model.languages[b]
            yield pd.DataFrame({"lang_pred": lang, "score": score, "rejected": rejected})

    return nearest(text)


def held_out() -> Column:
    """Whether a document is kept from training: a third of all ids, by a checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def identify(documents: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score, rejected`` per document, learned from those not held out."""
    model = fit(documents.where(~held_out()))
    found = documents.select("doc_id", held_out().alias("held_out"), predict(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")
