"""Phrases and ranked search against brute force, text quality by held-out accuracy.

All texts are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from quadcdc.llm import phrases, quality, ranking

LOWER = {c: c + 32 for c in range(65, 91)}
TABLE = "doc_id long, text string, lang string, phrase string, freq string, row string, score string"


def texts_of(seed: int, n: int = 240) -> list[str | None]:
    """Texts with common phrases, copies, odd characters, and one long text of a single word."""
    r = random.Random(seed)
    words = [f"w{i}" for i in range(9)] + ["New", "York", "é́a", "\x1c", "漢字", "$5", "a\tb"]
    some = [" ".join(w + r.choice(["", "", "", ",", "!", "\n", "  "]) for w in r.choices(words, k=r.randrange(1, 90)))
            + r.choice([" New York City", " New York", ""]) for _ in range(n)]
    return [*some, *some[:40], None, "", " .. ", "x " * 5000, "one", "New York City " * 30]


@pytest.fixture(scope="module")
def documents(spark):
    """Repeated rows, a null id, a null language, and columns whose names the operators use too."""
    rows = [(i, t, [None, "en", "de"][i % 3], "own", "own", "own", "own") for i, t in enumerate(texts_of(7))]
    return spark.createDataFrame([*rows, rows[3], (None, "New York, new york", "en", *["own"] * 4)], TABLE)


def best_phrases(rows, least=10, best=2000):
    counts: dict[str, Counter] = {}
    for r in rows:
        own = counts.setdefault(r.lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", (r.text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            own.update(" ".join(words[i:i + m]) for m in (1, 2, 3) for i in range(len(words) - m + 1))
    out = set()
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if " " not in p)
        candidates = {p: c for p, c in f.items() if " " in p and c >= least}
        found = []
        for p, a in candidates.items():
            words = p.split(" ")
            if any(f" {p} " in f" {q} " and q != p and 100 * c >= 50 * a for q, c in candidates.items()):
                continue
            cuts = [(f[" ".join(words[:k])], f[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, left, right = min((1_000_000 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
            found.append((-score, -a, p.encode(), left, right))
        out |= {(lang, i, p.decode(), -a, x, y, n, -s) for i, (s, a, p, x, y) in enumerate(sorted(found)[:best], 1)}
    return out


@pytest.mark.parametrize("best", [2000, 7])
def test_collocations_equal_brute_force(documents, best):
    got = phrases.collocations(documents, best=best)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = best_phrases(documents.collect(), best=best)
    assert {tuple(r) for r in got.collect()} == want and len(want) > 20


def test_copies_give_the_same_chunks():
    """All chunks of a passage but those at its ends come back wherever it stands."""
    r = random.Random(1)
    passage, before, after = (" ".join(f"w{r.randrange(900)}" for _ in range(2000)) for _ in range(3))
    alone = phrases.chunks([phrases.with_breaks(passage.encode(), 2)], 2)
    within = phrases.chunks([phrases.with_breaks(f"{before} {passage} {after}".encode(), 2)], 2)
    assert len(alone) > 20 and len(alone.keys() & within.keys()) >= len(alone) - 3


def best_documents(documents, items, k=10):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    held = [(r.doc_id, Counter(terms(r.text))) for r in documents]
    held = [(i, c, c.total()) for i, c in held if c]
    n, length = len(held), sum(size for _, _, size in held)
    df = Counter(t for _, c, _ in held for t in c)
    out = set()
    for item, text in {(r.item_id, r.text) for r in items}:
        scores = []
        for i, c, size in held:
            m = 100 - 75 + ((75 * size * n) // length)
            s = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                    for t in terms(text))
            if s > 0:
                scores.append((-s, i is None, i))
        out |= {(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_ranking_equals_brute_force(spark, documents, monkeypatch):
    items = spark.createDataFrame(
        [(1, "New York city", "own"), (2, "w3 w4 W3, w5", "own"), (2, "w3 w4 W3, w5", "own"), (3, None, "own"), (4, "unheard-of", "own"),
         (5, "漢字 É́a é́a", "own"), (None, "x one", "own"), (7, "w1 " * 30_000 + "w2", "own"), (7, "w9", "own")],
        "item_id long, text string, row string")
    want = best_documents(documents.collect(), items.collect())
    got = ranking.search(documents, items)
    assert got.columns == ["item_id", "rank", "doc_id", "score"] and sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))
    monkeypatch.setattr(ranking, "QUERY_CHARS", 30_000)
    monkeypatch.setattr(ranking, "DOCUMENT_BLOCK", 7)
    assert sorted(map(str, map(tuple, ranking.search(documents, items).collect()))) == sorted(map(str, want))


def test_products_stay_exact():
    r = np.random.default_rng(2)
    weights = r.integers(0, 10**10, (3, 50)).astype(float)
    values = r.integers(0, ranking.TOP_IMPACT, (50, 4)).astype(float)
    want = [[sum(int(a) * int(b) for a, b in zip(row, column, strict=True)) for column in values.T] for row in weights]
    assert ranking.exact_product(weights, values).tolist() == want


def test_quality_of_held_out_texts(spark):
    r = random.Random(3)

    def text(good):
        words = ["".join(r.choices("abcdefgh", k=r.randrange(2, 9))) for _ in range(r.randrange(30, 200))]
        return " ".join(words).capitalize() + "." if good else " ".join(w + "$$#" for w in words)

    truth = {i: i % 4 != 0 for i in range(1200)}
    docs = spark.createDataFrame([(i, text(g), "own") for i, g in truth.items()] + [(5000, None, "own"), (5001, "", "own"), (None, "é", "own")],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(truth[i])) for i in range(0, 1200, 2)] + [(None, 1)], "doc_id long, quality int")
    got = {x.doc_id: x for x in quality.rate(docs, labels).collect()}
    assert len(got) == 1203 and all(0 <= x.score <= 1 and x.predicted == (x.score >= 0.5) for x in got.values())
    held = [x for i, x in got.items() if x.held_out and i in truth]
    assert len(held) > 300 and np.mean([x.predicted == truth[x.doc_id] for x in held]) > 0.97
    assert got[5000].score == got[5001].score


def test_share_of_good_texts_is_estimated():
    r = np.random.default_rng(4)
    good = np.hstack([np.ones((3000, 1)), r.normal(1, 1, (3000, 5))]).astype(np.float32)
    other = np.hstack([np.ones((3000, 1)), np.vstack([r.normal(1, 1, (1800, 5)), r.normal(-2, 1, (1200, 5))])]).astype(np.float32)
    assert quality.share_of_good(good, r.permutation(other)) == pytest.approx(0.6, abs=0.07)


def test_empty_tables(spark, documents):
    none, items = documents.limit(0), spark.createDataFrame([(1, "w1")], "item_id long, text string")
    assert phrases.collocations(none).count() == 0
    assert ranking.search(none, items).count() == 0 and ranking.search(documents, items.limit(0)).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.rate(none, labels).count() == 0
    assert {r.score for r in quality.rate(documents, labels).collect()} == {0.5}
