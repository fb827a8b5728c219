"""The training-data operators on small tables, against brute force, exact round trips and held-out accuracy.

All texts, addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from quadcdc.llm import (bpe, cover_tree, html_text, language, mixing, neighbours, personal_data, simhash, token_files,
                         warc, words)
from quadcdc.llm.labelled_pages import labelled_pages
from quadcdc.session import run_folder

DOCUMENTS = "doc_id long, text string, lang string, source string, hash string"
TEXTS = [None, "", "  ", "One two  three\n\nfour.", "x " * 9000, "漢字 é́ 😀 <|endoftext|> it's", "One two  three\n\nfour.",
         "unsplit" * 3000, "CUMHURİYETİ, İ. İİ!\nİSTANBUL'DA Aİ? ǅ, ŉ. ẞ!", "unsplit" * 9000, "Not so short, İ. " * 4000]


@pytest.fixture(scope="module")
def documents(spark):
    """Odd texts, a null id, a repeated row, and a column whose name the operators use too."""
    rows = [(i, t, "en", "ab"[i % 2], "own") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", None, None, None)], DOCUMENTS)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ids_of(path, text):
    return words.load_tokenizer(path).encode(text or "", add_special_tokens=False).ids


def test_token_files_give_back_every_id(spark, documents):
    path, folder = tokenizer("byte_bpe_50k.json"), run_folder(spark, "test-tokens")
    token_files.write_token_files(documents, folder, path)
    got = token_files.read_token_files(spark, folder).orderBy("start").collect()
    want = [np.array([*ids_of(path, r.text), 0], "<u4").tobytes()
            for r in documents.orderBy(F.col("doc_id").asc_nulls_first()).collect()]
    assert [r.ids_crc32 for r in got] == [zlib.crc32(w) for w in want]
    assert [r.start for r in got] == [sum(len(w) // 4 for w in want[:i]) for i in range(len(want))]


def test_encoding_in_halves_equals_encoding_at_once(spark, documents):
    path = tokenizer("word_bpe_49k.json")
    r = random.Random(1)
    for letters in ("ab", "thereandoié", "漢字仮名", "'s1!a"):
        text = "".join(r.choices(letters, k=20_000))
        assert bpe.encode_in_halves(words.load_tokenizer(path), text) == ids_of(path, text)
    got = {(r.doc_id, r.ids_sha256) for r in bpe.encode_and_decode(documents, path).collect()}
    assert got == {(r.doc_id, hashlib.sha256(np.array(ids_of(path, r.text), "<u4").tobytes()).hexdigest())
                   for r in documents.collect()}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_decoded_as_the_tokenizer_does(name):
    path = tokenizer(name)
    texts = ["", " ", "Two words, and 12.5%", "İ é ﬁ \x00 😀", "<|endoftext|> a <|startoftext|>"]  # made up for the test
    ids = [words.load_tokenizer(path).encode(t, add_special_tokens=False).ids for t in texts]
    assert bpe.text_decoder(path)([np.array(i, "<u4").tobytes() for i in ids]) == [
        words.load_tokenizer(path).decode(i, skip_special_tokens=False).encode() for i in ids]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_random_texts_get_the_ids_of_the_tokenizer(name):
    r = random.Random(8)
    signs = ["İ", "ß", "é", "é", "ı", "A", "b", "9", ".", ",", "'", " ", "  ", "\n", "漢", "א", "ا", "\u0307", "😀", "ŉ", "ǅ", "ﬁ", "²"]
    texts = ["".join(r.choices(signs, k=r.randrange(1, 40))) for _ in range(20_000)]
    coded = words.WordEncoder(tokenizer(name)).encode(texts)
    assert [np.frombuffer(c, "<u4").tolist() for c in coded] == [ids_of(tokenizer(name), t) for t in texts]


def test_personal_data(spark):
    text = "Write to an.other@mail.example.org or +1 (555) 010-9999 from 10.20.30.40, not 10.20.30.400."
    docs = spark.createDataFrame([(1, text), (2, None), (3, "nothing here")], "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find(docs).collect()}
    assert (found[1].n_email, found[1].n_ip, found[1].n_card, found[1].n_phone) == (1, 1, 0, 1)
    assert found[2].spans == found[3].spans == ""
    weights = personal_data.fit(docs)
    masked = [r[0] for r in docs.orderBy("doc_id").select(personal_data.masked(F.col("text"), weights)).collect()]
    assert masked[0].startswith("Write to [EMAIL] or [PHONE] from [IP]") and masked[1:] == [None, "nothing here"]


def test_long_runs_take_little_time():
    """A million digits, and a page with 100,000 end tags that close nothing."""
    started = time.process_time()
    assert personal_data.certain_spans("7" * 1_000_000 + " 10.20.30.40") == [(1_000_001, 1, 1_000_012)]
    page = "<div>" * 3000 + "<b>" * 20_000 + "</i></section>" * 50_000 + "text"
    assert [text for _, text in html_text.parse(page)[1]] == ["text"]
    assert time.process_time() - started < 20


def test_main_text_of_unseen_pages():
    model = html_text.train(labelled_pages())
    right = total = 0
    for page in labelled_pages(150, seed=99):
        nodes, blocks = html_text.parse(page)
        likely = model.marginals(nodes)
        for i, n in enumerate(nodes):
            n.label = n.label if n.label is not None else nodes[n.parent].label if i else 0
        right += sum((likely[i] > 0.5) == nodes[i].label for i, _ in blocks)
        total += len(blocks)
    assert right / total > 0.95
    page = "<nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1><p>one\n two<br>three</article><footer>(c)</footer>"
    assert html_text.main_text(page, model) == "A & B\n\none two three"
    assert html_text.main_text(None, model) == ""


def test_stray_quotes_in_tags_hide_no_text():
    """The tags are broken on purpose."""
    for tag in ('<p class="a"">', "<p title=it's>", '<p ">', "<p class=a' id = 'x>y'>", '<p title=a"b>', "<p a= >", '<p title="1 > 0">'):
        page = f"<div>{tag}one</p><p>two</p></div>"
        assert [text for _, text in html_text.parse(page)[1]] == ["one", "two"], tag


def test_drawings_and_formulas_hide_no_text():
    def texts(page):
        return [text for _, text in html_text.parse(page)[1]]

    for unseen in ("<svg/>", '<svg width="1" />', "<svg><title/><style/><text>no</text></svg>", "<svg><svg>no</svg>no</svg>",
                   "<svg>", "<iframe src=x />", "<noscript><svg></noscript>", "<script>'<svg>'</script>", "<select><option>no</select>"):
        assert texts(f"<p>one</p>{unseen}<p>two</p><svg><text>no</text></svg><p>three</p>") == ["one", "two", "three"], unseen
    formula = "<math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation>x=2</annotation></semantics></math>"
    assert texts(f"<p>Let {formula} or <math/>more.</p><p>two</p>") == ["Let x=2 or more.", "two"]
    assert texts("<p>one</p><script>no<p>no</p>") == ["one"]


def test_archives_store_a_payload_once(spark):
    pages = spark.createDataFrame([(1, "u1", "same"), (2, None, "same"), (3, "u 3", None), (4, "u4", ""), (5, "u5", "é")],
                                  "page_id long, url string, html string")
    folder = run_folder(spark, "test-archives")
    warc.write_archives(pages, folder)
    got = {(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in warc.read_archives(spark, folder).collect()}
    assert got == {(1, 4, "revisit", 2), (2, 4, "response", None), (3, 0, "revisit", 4), (4, 0, "response", None),
                   (5, 2, "response", None)}


def test_archives_equal_brute_force(spark):
    r = random.Random(4)
    rows = [(i, r.choice(["https://a.example/x y", None]), r.choice([None, "", "é" * 5000, "<p>one", "<p>two", f"<p>{i}"]),
             "own", 7, 8) for i in range(300)]
    columns = "page_id long, url string, html string, sha1 string, pack long, at long"
    last = {}
    for page_id, _, html, *_ in rows:
        last[html or ""] = page_id
    for size in (0, 6):
        def kept(page_id, html):
            return page_id == last[html] or len(html.encode()) < size
        want = [(i, len((h or "").encode()), *(("response", None) if kept(i, h or "") else ("revisit", last[h or ""])))
                for i, _, h, *_ in rows]
        folder = run_folder(spark, "test-archives")
        warc.write_archives(spark.createDataFrame(rows, columns).repartition(5), folder, min_bytes=size)
        got = warc.read_archives(spark, folder).select("page_id", "payload_bytes", "record_type", "refers_to")
        assert sorted(map(tuple, got.collect()), key=lambda x: x[0]) == want
        assert not any("payloads" in name for name in os.listdir(folder.removeprefix("file:")))


def test_repeated_rows_and_an_empty_table_in_archives(spark):
    schema = "page_id long, url string, html string"
    for rows in ([(1, "u", "same")] * 3 + [(None, "u", "same")], []):
        folder = run_folder(spark, "test-archives")
        warc.write_archives(spark.createDataFrame(rows, schema), folder)
        kinds = [x.record_type for x in warc.read_archives(spark, folder).collect()]
        assert sorted(kinds) == ["response", "revisit", "revisit", "revisit"][:len(rows)]


def test_the_same_documents_train_the_same_dictionary(spark):
    rows = [(i, f"text {i} " + "word and number " * (i % 50)) for i in range(3000)] + [(None, "long " * 9000)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    path = tokenizer("byte_bpe_50k.json")
    trained = token_files.train_dictionary(docs, path)
    assert trained and token_files.train_dictionary(docs.repartition(4, "text"), path) == trained
    assert token_files.train_dictionary(docs.where("doc_id is null and false"), path) == b""


def test_near_duplicates_equal_brute_force(spark):
    r = random.Random(5)
    base = [" ".join(f"w{r.randrange(500)}" for _ in range(300)) for _ in range(40)]
    texts = base + [b + " tail" for b in base[:20]] + base[:5] + ["", None]
    got = simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    prints = [simhash.fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(texts))]
    assert {(x.doc_id, x.fingerprint, x.component_id) for x in got} == {
        (i, f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group, strict=True))}


def test_one_of_each_keeps_different_texts_under_null_and_equal_ids(spark):
    r = random.Random(6)
    a, b, c, d, e = (" ".join(f"w{r.randrange(500)}" for _ in range(300)) for _ in range(5))
    rows = [(None, a), (None, b), (None, b), (7, c), (7, d), (7, d), (None, e), (9, e), (8, e)]
    got = simhash.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(None, a), (None, b), (7, c), (7, d), (8, e)], key=str)


def test_mix_comes_near_its_targets(spark, documents):
    docs = spark.createDataFrame([(i, "w " * (i % 40 + 1), "en", "abcd"[min(i % 9, 3)], "own") for i in range(3000)], DOCUMENTS)
    rows = mixing.mix_report(docs).collect()
    assert sum({r.source_size: r.target for r in rows}.values()) == pytest.approx(sum(r.size for r in rows))
    for size in {r.source_size for r in rows}:
        own = [r for r in rows if r.source_size == size]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=40)
    assert mixing.mix(documents).columns == documents.columns


def test_languages_are_told_apart(spark):
    r = random.Random(2)
    words_of = {"xx": "the and with from that".split(), "yy": "der und mit von nicht".split()}
    docs = spark.createDataFrame([(i, " ".join(r.choices(words_of[lang], k=12)), lang)
                                  for i, lang in enumerate(["xx", "yy"] * 150)] + [(999, "12 !", "xx"), (1000, None, None)],
                                 "doc_id long, text string, lang string")
    truth = {x.doc_id: x.lang for x in docs.collect()}
    got = language.identify(docs).collect()
    assert all(x.lang_pred == ("und" if x.doc_id >= 999 else truth[x.doc_id]) for x in got)


def test_texts_in_an_unlearned_language_are_rejected(spark):
    r = random.Random(4)
    words_of = {"xx": "the and with from that which their would about".split(), "yy": "der und mit von nicht auch sich wird durch".split(),
                "zz": "kuka joki sekä hyvä pääosa löytyy ääni köyhä yö".split()}

    def text(lang):
        return " ".join("".join(r.sample(words_of[lang], k=2)) for _ in range(80))

    rows = [(i, text(lang), lang) for i, lang in enumerate(["xx", "yy"] * 150)]
    rows.append((300, text("zz"), "xx"))  # a wrong label
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(lang, text(lang)) for lang in ["xx", "yy", "zz"] * 20], "lang string, text string")
    got = asked.select("lang", language.predict(F.col("text"), model)["rejected"].alias("rejected")).distinct().collect()
    assert {tuple(x) for x in got} == {("xx", False), ("yy", False), ("zz", True)}


def test_training_texts_are_bounded_under_null_and_equal_ids(spark):
    rows = [(None if i % 3 else 7, f"text {'abcdefgh'[i % 8]} {i}", "xx" if i % 4 else "yy") for i in range(2000)]
    rows += [(None, "the same text", "zz")] * 500
    sample = language.training_sample(spark.createDataFrame(rows, "doc_id long, text string, lang string"), per_language=20)
    assert {tuple(r) for r in sample.groupBy("lang").count().collect()} == {("xx", 20), ("yy", 20), ("zz", 1)}


def test_vectors(spark):
    r = np.random.default_rng(3)
    x = r.normal(size=(400, 16))
    x[200:260] = x[0] + r.normal(size=(60, 16)) * 0.2
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(500, None), (501, [0.0] * 16), (502, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    got = {v.vec_id: v for v in cover_tree.near_vectors(table).collect()}
    assert [got[i].n_links for i in range(400)] == links.tolist() and got[501].n_links == 0 and got[500].component_id == 500
    found = neighbours.search(table, F.col("vec_id") % 20 == 0).collect()
    near = {(q, v) for q in range(0, 400, 20) for v in np.argsort(((x - x[q]) ** 2).sum(1))[1:11]}
    assert len({(v.query_id, v.vec_id) for v in found} & near) >= 0.9 * len(near)
