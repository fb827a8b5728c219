"""Brute-force comparisons, empty tables, clashing column names, and the whole pipeline on small tables.

All texts, addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quadcdc.llm import bpe, cover_tree, html_text, language, mixing, neighbours, personal_data, simhash, token_files, warc
from quadcdc.llm.labelled_pages import labelled_pages
from quadcdc.session import run_folder
from tests.llm.test_operators import tokenizer

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"
VECTORS = "vec_id long, embedding array<double>"
#: Names that operators could give to columns of their own.
CLASHING = ("row", "hash", "size", "source_size", "target", "passes", "threshold", "s", "g", "c", "at", "node", "cell", "part",
            "vector", "fingerprint", "component", "component_id", "place", "spans", "score", "lang_pred", "ids", "start")


def plain_spans(text):
    """The patterns as they are stated, leftmost and without overlaps; matches that fail a condition are dropped."""
    def digits(s):
        return re.sub("[^0-9]", "", s)

    def luhn(s):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(s))]
        return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0

    kinds = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    return sorted((m.start(), k, m.end()) for k, (pattern, right) in enumerate(kinds)
                  for m in re.finditer(pattern, text) if right(m[0]))


def test_certain_spans_equal_the_plain_patterns():
    r = random.Random(7)
    parts = ["a", "B.c", "@", "@x", ".com", ".", "..", "-", "+", "%", " ", "(", ")", "é", "1", "12", "255", "256", "0", "007", "1.2.3.4",
             "10.20.30.40", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 555 010 9999", "+49 (30) 1234", "٣"]
    for _ in range(30_000):
        text = "".join(r.choices(parts, k=r.randrange(1, 14)))
        assert personal_data.certain_spans(text) == plain_spans(text), text


def test_marginals_equal_full_enumeration():
    model = html_text.train(labelled_pages())
    for page in ("<nav><a href=x>Home</a></nav><article><h1>Title</h1><p>one two</article><footer>(c)</footer>",
                 "<div class=content><p>text<ul><li>a<li>b</ul></div>", "<p>x"):
        nodes, _ = html_text.parse(page)
        weight = np.zeros((len(nodes), 2))
        for labels in itertools.product((0, 1), repeat=len(nodes)):
            total = -50.0 * labels[0]
            for i, n in enumerate(nodes[1:], 1):
                weights = model.stay if labels[n.parent] else model.enter
                odds = weights[""] + sum(weights.get(f, 0.0) for f in html_text.markup_features(n, nodes[n.parent]))
                total += labels[i] * model.text.get(html_text.text_feature(n), 0.0) - np.logaddexp(0, -odds if labels[i] else odds)
            for i, label in enumerate(labels):
                weight[i, label] += np.exp(total)
        assert model.marginals(nodes) == pytest.approx(weight[:, 1] / weight.sum(1), abs=1e-9)


def test_mix_equals_brute_force(spark):
    """Per source: whole passes, then documents in the order of their hashes up to the budget, the last one if that is nearer."""
    r = random.Random(9)
    docs = spark.createDataFrame([(i, "w " * r.randrange(60), "en", r.choice(["a", "b", "b", "b", "c", None]), 0) for i in range(900)],
                                 DOCUMENTS)
    hashes = {x.doc_id: (x.source, x.hash & (1 << 64) - 1) for x in docs.select("doc_id", "source", mixing.document_hash().alias("hash")).collect()}
    got = {x.doc_id: x for x in mixing.mix_report(docs).collect()}
    for source in ("a", "b", "c", None):
        own = sorted((i for i in hashes if hashes[i][0] == source), key=lambda i: hashes[i][1])
        size, target = got[own[0]].source_size, got[own[0]].target
        assert size == sum(got[i].size for i in own)
        passes, rest = int(target // size), target % size
        sums = list(itertools.accumulate([got[i].size for i in own], initial=0))
        taken = min(range(len(sums)), key=lambda k: (abs(sums[k] - rest), k))
        more = sum(got[i].taken - passes * got[i].size for i in own)
        assert more == sums[taken], source


def test_groups_of_vectors_equal_brute_force(spark):
    r = np.random.default_rng(5)
    x = np.repeat(r.normal(size=(60, 12)), 5, axis=0) + r.normal(size=(300, 12)) * 0.25
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    group = np.arange(len(x))
    while (group != (new := np.array([group[row].min() for row in linked]))).any():
        group = new
    got = cover_tree.near_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], VECTORS)).collect()
    assert {(v.vec_id, v.component_id, v.kept) for v in got} == {(i, int(g), i == g) for i, g in enumerate(group)}


def operators(docs, pages, vectors):
    """Every operator's rows for the three tables."""
    spark, tokens, archives = docs.sparkSession, run_folder(docs.sparkSession, "t"), run_folder(docs.sparkSession, "a")
    token_files.write_token_files(docs, tokens, tokenizer("byte_bpe_50k.json"))
    yield "token files", token_files.read_token_files(spark, tokens)
    yield "personal data", personal_data.find(docs)
    yield "page texts", html_text.extract(pages, html_text.train(labelled_pages()))
    warc.write_archives(pages, archives)
    yield "archives", warc.read_archives(spark, archives).select("page_id", "record_type", "refers_to")
    yield "near documents", simhash.near_duplicates(docs)
    yield "mix", mixing.mix_report(docs)
    yield "languages", language.identify(docs)
    yield "near vectors", cover_tree.near_vectors(vectors)
    yield "round trip", bpe.encode_and_decode(docs, tokenizer("word_bpe_49k.json"))
    yield "nearest", neighbours.search(vectors, F.col("vec_id") % 10 == 0)


def tables_of(spark, n):
    r = random.Random(1)
    known = {"en": "the and with from that".split(), "de": "der und mit von nicht".split()}
    docs = [(i, " ".join(r.choices(known[lang], k=12)), lang, "ab"[i % 2], 9) for i, lang in zip(range(n), itertools.cycle(known))]
    return (spark.createDataFrame(docs, DOCUMENTS),
            spark.createDataFrame([(i, "u", f"<p>text {i % 7}") for i in range(n)], "page_id long, url string, html string"),
            spark.createDataFrame([(i, [r.gauss(0, 1) for _ in range(8)]) for i in range(n)], VECTORS))


def test_empty_tables_give_empty_results(spark):
    for name, result in operators(*tables_of(spark, 0)):
        assert result.collect() == [], name


def test_columns_with_clashing_names_change_nothing(spark):
    plain = tables_of(spark, 120)
    more = [t.select("*", *[F.lit("own").alias(c) for c in CLASHING if c not in t.columns]) for t in plain]
    for (name, want), (_, got) in zip(operators(*plain), operators(*more), strict=True):
        assert got.columns == want.columns, name
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect())), name


def test_pipeline(spark, tmp_path):
    r = random.Random(2)
    syllables = {"en": "th er ing on at sh ea wh ow ly st ough", "de": "sch ein ung über ch ge ver ä ß zu ie pf"}
    known = {lang: ["".join(r.choices(own.split(), k=r.randrange(1, 4))) for _ in range(300)] for lang, own in syllables.items()}
    rows = [(i, " ".join(r.choices(known[lang], k=150)), lang, "web", 9) for i, lang in zip(range(200), itertools.cycle(known))]
    rows += [(1000, rows[0][1], "en", "web", 9), (1001, "12 !", "en", "web", 9), (1002, None, None, None, None),
             (1003, rows[1][1][:300] + " an.other@mail.example.org", "de", "web", 9)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(str(tmp_path / "documents.parquet"))
    got = {x.doc_id: x for x in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == set(range(200)) | {1003}
    spark.createDataFrame([], DOCUMENTS).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).isEmpty()
