"""Decoding and encoding of N-Quads payloads, against the brute-force scanner."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from quadcdc.functions import nquads as nq
from tests.model import XSD_STRING, decode

G = "http://example.org/g"
P = "http://example.org/p"

# Payloads made up for the test: every tricky form the decoder must handle.
CASES = [
    f'<repo:r> <{P}> "x\\"y\\\\n z \\u00E9 \\U0001F4DA # . end"@EN-us <{G}> .',
    f'<repo:r>\t<{P}>  "plain" <{G}> .\r\n<repo:r> <{P}> "plain"^^<{XSD_STRING}> <{G}> .',
    f"# comment only\n\n   \n",
    "",
    f"_:b0 <{P}> _:b1 .\n_:b0 <{P}> _:b1 <{G}> .",
    f"<repo:r> <{P}> <repo:o> <{G}> .\n<repo:r> <{P}> <repo:o> <http:",
    f"<a b> <{P}> <repo:o> .",
    f"<noscheme> <{P}> <repo:o> .",
    f"<repo:r> <{P}> <repo:o>",
    f'<repo:r> <{P}> "unterminated <{G}> .',
    f'<repo:r> <{P}> "a"^^<http://example.org/dt> <{G}> .   # trailing comment',
    f"<repo:r> <{P}> <repo:o> <{G}> .\n<repo:r> <{P}> <repo:o> <{G}> .",
    f'<repo:r> <{P}> "x"@en <{G}> .\n<repo:r> <{P}> "x"@EN <{G}> .',
    f'<repo:r> <{P}> "\\U00110000" <{G}> .',
    f"<repo:r\\u0020x> <{P}> <repo:o> .",
    f'<repo:r> <{P}> "tab\\there" .',
    f"_:a.b <{P}> _:c. ",
    f"<repo:r><{P}><repo:o><{G}>.",
]


def decoded(spark, payloads):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "seq long, value string")
    out = nq.with_decoded_payload(df, "value", F.col("seq").cast("string"))
    return {r.seq: r for r in out.collect()}


def spark_quads(row):
    return {(q.subject, q.predicate, q.object, q.object_kind, q.datatype, q.lang, q.graph): q.pos
            for q in (row.nq_quads or [])}


def test_cases_match_scanner(spark):
    got = decoded(spark, CASES)
    for i, payload in enumerate(CASES):
        valid, statements, quads = decode(payload, str(i))
        assert got[i].nq_valid == valid, payload
        assert got[i].nq_statements == statements, payload
        assert spark_quads(got[i]) == (quads if valid else {}), payload


def test_specific_values(spark):
    got = decoded(spark, CASES[:5])
    (q,) = spark_quads(got[0])
    assert q[2] == 'x"y\\n z é \U0001F4DA # . end'
    assert q[4] is None and q[5] == "en-us"
    assert len(spark_quads(got[1])) == 1  # a plain literal is the same as xsd:string
    assert got[2].nq_valid and got[2].nq_statements == 0 and got[2].nq_quads == []
    assert got[3].nq_valid and got[3].nq_statements == 0
    subjects = {q[0] for q in spark_quads(got[4])}
    assert subjects == {"_:4.b0"}


def test_null_payload_is_invalid(spark):
    df = spark.createDataFrame([(1, None)], "seq long, value string")
    row = nq.with_decoded_payload(df, "value", F.col("seq").cast("string")).collect()[0]
    assert row.nq_valid is False


def test_long_literal(spark):
    text = "x" * 200_000 + "\\\"" + "y" * 1000
    got = decoded(spark, [f'<repo:r> <{P}> "{text}" <{G}> .'])
    (q,) = spark_quads(got[0])
    assert len(q[2]) == 201_001


def _random_literal(rng):
    pieces = ["a", "é", "\\n", "\\\\", '\\"', "\\u00e9", "\\U0001F600", " # ", " . ", "\t", "z"]
    return "".join(rng.choice(pieces) for _ in range(rng.randint(0, 12)))


def test_random_payloads_match_scanner(spark):
    rng = random.Random(7)
    payloads = []
    for _ in range(300):
        lines = []
        for _ in range(rng.randint(0, 5)):
            s = rng.choice(["<repo:s>", "_:b1", "<http://x/s>"])
            o = rng.choice(["<repo:o>", "_:o", f'"{_random_literal(rng)}"', f'"{_random_literal(rng)}"@De-at',
                            f'"{_random_literal(rng)}"^^<{XSD_STRING}>'])
            g = rng.choice(["", f" <{G}>", " _:g"])
            line = f"{s} <{P}> {o}{g} ."
            if rng.random() < 0.05:
                line = line[: rng.randint(0, len(line))]
            if rng.random() < 0.1:
                line = "# note"
            lines.append(line)
        payloads.append(rng.choice(["\n", "\r\n"]).join(lines))
    got = decoded(spark, payloads)
    for i, payload in enumerate(payloads):
        valid, statements, quads = decode(payload, str(i))
        assert got[i].nq_valid == valid, payload
        assert spark_quads(got[i]) == (quads if valid else {}), payload


def test_encode_round_trip(spark):
    quads = [
        ("repo:r", P, 'q"uo\\te\nline\ré\U0001F4DA # .', "literal", XSD_STRING, None, G),
        ("repo:r", P, "x" * 5000, "literal", None, "en-gb", None),
        ("repo:r", P, "12", "literal", "http://www.w3.org/2001/XMLSchema#integer", None, G),
        ("_:7.b0", P, "_:7.b1", "blank", None, None, "_:7.g"),
        ("repo:r x", P, "repo:o>", "iri", None, None, G),
    ]
    df = spark.createDataFrame(quads, "subject string, predicate string, object string, object_kind string, "
                                      "datatype string, lang string, graph string")
    text = df.select(nq.encode_quad(*[F.col(c) for c in nq.QUAD_COLUMNS]).alias("line")).collect()
    for (orig, row) in zip(quads, text):
        valid, _, got = decode(row.line, "x")
        assert valid, row.line
        (q,) = got
        if orig[3] == "blank":
            assert q[3] == "blank" and q[0].startswith("_:x.")
            continue
        assert q == orig
