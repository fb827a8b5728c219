"""Find personal data in whole texts: certain patterns, and further spans by weak supervision.

E-mail addresses, IP addresses, card numbers and phone numbers of certain form
are always reported.  Other spans that look like one of these are candidates.
Labelers vote on every span: shapes and checksums, gazetteers, and the words
around it.  Expectation-maximisation over all spans of the corpus estimates how
reliable each labeler is and how likely each span is personal data.  These
estimates train the final classifier, which decides on the candidates.

Votes are counted by pattern of votes, so what the estimation needs is a small
table however large the corpus is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")  # a long run of digits is read once
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NO_DIGIT = re.compile(r"[^0-9]+")

#: Looser forms: numbers in groups, and addresses that are spelled out.
NUMBER = re.compile(r"\(?[0-9][0-9() ./-]{5,30}[0-9]")
SPELLED = re.compile(r"[\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]{1,64}(?: ?(?:\.|[\[(]dot[\])]) ?[\w-]{1,64})+", re.I)

#: Gazetteers: common top-level domains, leading digits of card issuers, words near personal data and near other numbers.
TOP_LEVEL = frozenset("com org net edu gov io info biz eu uk de fr es it nl ch at be pl se no dk fi us ca au jp cn in br".split())
ISSUERS = re.compile(r"4|5[1-5]|2[2-7]|3[47]|6011|65")
NEAR = re.compile(r"\b(?:phone|tel|telephone|call|mobile|cell|fax|contact|e?-?mail|write to|card|visa|mastercard|ip|host)\b", re.I)
FAR = re.compile(r"\b(?:isbn|issn|doi|version|page|pages|total|price|order|invoice|chapter|figure|table|year|section)\b|[$€£#=/]", re.I)
PHONE_SHAPE = re.compile(r"\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}|0\d{2,4}[ /-]\d{3,4}[ -]?\d{3,5}")
CARD_SHAPE = re.compile(r"\d{4}([ -]?)\d{4}\1\d{4}\1\d{1,7}|3\d{3}([ -]?)\d{6}\2\d{5}")

LABELERS = ("shape", "check", "gazetteer", "context", "edges")


def passes_luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def certain_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (a position in KINDS) and end of the spans that are always reported, in order."""
    spans = []
    last, at = 0, text.find("@")
    while at >= 0:
        start = last + len(text[last:at].rstrip(LOCAL_PART))
        if start < at and (m := DOMAIN.match(text, at + 1)):
            spans.append((start, 0, last := m.end()))
        else:
            last = at + 1
        at = text.find("@", last)
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = NO_DIGIT.sub("", m[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 9 <= len(NO_DIGIT.sub("", m[0])) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def candidate_spans(text: str, certain: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Spans of looser form that touch no certain one."""
    free = [(0, 0), *((s, e) for s, _, e in certain), (len(text), len(text))]
    spans, reached = [], 0
    for (_, a), (b, _) in pairwise(free):
        reached = max(reached, a)
        for m in NUMBER.finditer(text, reached, max(b, reached)):
            digits = len(NO_DIGIT.sub("", m[0]))
            if 7 <= digits <= 19:
                spans.append((m.start(), 1 if IP.fullmatch(m[0]) else 3 if digits < 13 else 2, m.end()))
        if "at" in text[reached:b].lower() and ("(" in text[reached:b] or "[" in text[reached:b]):
            spans += [(m.start(), 0, m.end()) for m in SPELLED.finditer(text, reached, b)]
    return sorted(spans)


def votes(text: str, span: tuple[int, int, int]) -> tuple[int, ...]:
    """The kind, then each labeler's vote: 1 for personal data, -1 against, 0 for no opinion."""
    start, kind, end = span
    found, before, after = text[start:end], text[max(0, start - 40):start], text[end:end + 1]
    digits = NO_DIGIT.sub("", found)
    if kind == 0:
        shape = 1 if "@" in found else 0
        check = 1 if re.fullmatch(r"[\w%+-][\w.%+-]*", re.split(r"@| ?[\[(]", found)[0]) else -1
        listed = 1 if re.split(r"\W+", found.lower().rstrip(")]"))[-1] in TOP_LEVEL else 0
    elif kind == 1:
        parts = [int(p[-9:]) for p in found.split(".")]
        shape, check = 1, 1 if max(parts) <= 255 else -1
        listed = -1 if parts[0] in (0, 127) or parts[0] < 10 and parts[1] < 10 else 0  # local ones, or a version
    elif kind == 2:
        shape = 1 if CARD_SHAPE.fullmatch(found) else -1
        check, listed = (1 if passes_luhn(digits) else -1), 1 if ISSUERS.match(digits) else -1
    else:
        shape = 1 if found[0] == "+" or PHONE_SHAPE.fullmatch(found) else -1
        check, listed = (1 if 9 <= len(digits) <= 15 else -1), 1 if found[0] in "+0(" else 0
    context = bool(NEAR.search(before)) - bool(FAR.search(before[-12:]))
    inside = (before[-1:].isalnum() or after.isalnum())
    return kind, shape, check, listed, context, -1 if inside else 0


def estimate(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability of personal data for each pattern of votes, by expectation-maximisation over their counts.

    Labelers are taken as independent given the truth, better than chance at
    the start, and each with its own rate of every vote.
    """
    if not patterns:
        return {}
    keys = np.array(list(patterns))
    n = np.array([patterns[tuple(k)] for k in keys.tolist()], float)
    kind, v = keys[:, 0], keys[:, 1:]
    p = 1 / (1 + np.exp(-1.5 * v.sum(1)))
    for _ in range(rounds):
        odds = np.zeros(len(n))
        for k in np.unique(kind):
            own = kind == k
            odds[own] = np.log((p * n)[own].sum() + 1) - np.log(((1 - p) * n)[own].sum() + 1)
        for j in range(v.shape[1]):
            for vote in (-1, 0, 1):
                cast = v[:, j] == vote
                # a few imagined spans keep a labeler on its own side when the corpus says little
                yes = ((p * n)[cast].sum() + 1 + 2 * (vote > 0)) / ((p * n).sum() + 5)
                no = (((1 - p) * n)[cast].sum() + 1 + 2 * (vote < 0)) / (((1 - p) * n).sum() + 5)
                odds[cast] += np.log(yes / no)
        p = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return {tuple(k): float(x) for k, x in zip(keys.tolist(), p, strict=True)}


def _inputs(keys: np.ndarray) -> np.ndarray:
    """Classifier inputs: a constant, the kind, and each vote for and against."""
    kinds = keys[:, :1] == np.arange(len(KINDS))
    return np.hstack([np.ones((len(keys), 1)), kinds, keys[:, 1:] > 0, keys[:, 1:] < 0]).astype(float)


def train(patterns: dict[tuple[int, ...], int], steps: int = 400) -> np.ndarray:
    """Weights of a logistic classifier, trained on the estimated probabilities."""
    chance = estimate(patterns)
    if not chance:
        return np.zeros(1 + len(KINDS) + 2 * len(LABELERS))
    x = _inputs(np.array(list(chance)))
    y, n = np.array(list(chance.values())), np.sqrt([patterns[k] for k in chance])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ w))
        curve = x.T @ (x * (n * p * (1 - p))[:, None]) + 0.1 * np.eye(len(w))
        w += 0.5 * np.linalg.solve(curve, x.T @ (n * (y - p)) - 0.1 * w)
    return w


def all_spans(text: str, weights: np.ndarray) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """The certain spans, and those with the candidates that the classifier accepts."""
    certain = certain_spans(text)
    likely = [s for s in candidate_spans(text, certain) if (_inputs(np.array([votes(text, s)])) @ weights)[0] > 0]
    return certain, sorted(certain + likely)


def fit(documents: DataFrame) -> np.ndarray:
    """Train on the spans of all ``documents`` (text); the driver gets one row per pattern of votes."""

    @F.pandas_udf("array<array<int>>")
    def cast(texts: pd.Series) -> pd.Series:
        def of(t: str | None) -> list[tuple[int, ...]]:
            certain = certain_spans(t or "")
            return [votes(t, s) for s in certain + candidate_spans(t or "", certain)]
        return texts.map(of)

    counted = documents.select(F.explode(cast("text")).alias("votes")).groupBy("votes").count()
    return train({tuple(r["votes"]): r["count"] for r in counted.orderBy("votes").collect()})


def written_out(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find(documents: DataFrame, weights: np.ndarray | None = None) -> DataFrame:
    """Per document its counts of certain spans, their digest, and all spans as ``kind:start:end``.

    Positions count code points, ends are exclusive.  A null text counts as empty.
    """
    weights = fit(documents) if weights is None else weights

    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
    def report(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for t in texts:
                certain, spans = all_spans(t or "", weights)
                kinds = [kind for _, kind, _ in certain]
                rows.append((*map(kinds.count, range(len(KINDS))),
                             hashlib.sha256(written_out(certain).encode()).hexdigest(), written_out(spans)))
            yield pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])

    return documents.select("doc_id", report("text").alias("found")).select("doc_id", "found.*")


def masked(text: Column, weights: np.ndarray) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans become one.  Null stays null."""

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        def of(t: str | None) -> str | None:
            if t is None:
                return None
            parts, at = [], 0
            for start, kind, end in all_spans(t, weights)[1]:
                if start >= at:
                    parts += [t[at:start], f"[{KINDS[kind].upper()}]"]
                at = max(at, end)
            return "".join([*parts, t[at:]])
        return texts.map(of)

    return mask(text)
