"""N-Quads decoding and encoding with Spark column expressions.

A payload is decoded entirely inside the JVM: it is split into lines, each
statement line is matched once by an anchored regular expression whose
capture groups are the terms, and escapes are resolved token by token.
Nothing calls Python per row, and every step is a projection, so decoding
works unchanged on streaming DataFrames and never shuffles.

Spark evaluates higher-order functions (``transform``, ``filter``) without
sharing common subexpressions, so decoding is staged as separate projections:
each intermediate array is computed once and then referenced by name.

The regular expressions use possessive quantifiers so that a literal of
hundreds of thousands of characters is matched without deep backtracking.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadcdc.vocab import QUAD_COLUMNS, XSD_STRING

# --- Lexical rules of N-Quads 1.1 -------------------------------------------

_HEX = "[0-9A-Fa-f]"
# \U escapes must name a Unicode code point (at most 10FFFF).
_UCHAR = r"\\u" + _HEX + "{4}" + r"|\\U(?:000" + _HEX + "|0010)" + _HEX + "{4}"
_ECHAR = r"\\[tbnrf\"'\\]"
_IRI_CHARS = r"[^\x00-\x20<>\"{}|^`\\]"
# An absolute IRI: a scheme, a colon, then characters allowed between < and >.
_IRI = r"<([A-Za-z][A-Za-z0-9+.\-]*+:(?:" + _IRI_CHARS + "++|" + _UCHAR + r")*+)>"
_BN_FIRST = r"[\w:\x{80}-\x{10FFFF}]"
_BN_INNER = r"[\w:.\-\x{80}-\x{10FFFF}]"
_BN_LAST = r"[\w:\-\x{80}-\x{10FFFF}]"
_BNODE = "_:(" + _BN_FIRST + "(?:" + _BN_INNER + "*" + _BN_LAST + ")?)"
_LITERAL = (
    r"\"((?:[^\"\\\n\r]++|" + _ECHAR + "|" + _UCHAR + r")*+)\""
    r"(?:@([A-Za-z]++(?:-[A-Za-z0-9]++)*+)|\^\^" + _IRI + ")?"
)
_WS = r"[ \t]*+"

# Capture groups: 1 subject IRI, 2 subject blank node, 3 predicate, 4 object
# IRI, 5 object blank node, 6 literal text, 7 language tag, 8 datatype IRI,
# 9 graph IRI, 10 graph blank node.
STATEMENT = (
    _WS + "(?:" + _IRI + "|" + _BNODE + ")" + _WS + _IRI + _WS
    + "(?:" + _IRI + "|" + _BNODE + "|" + _LITERAL + ")" + _WS
    + "(?:" + _IRI + "|" + _BNODE + ")?" + _WS + r"\." + _WS + "(?:#.*+)?"
)
# (?d): only LF ends a line, not the other line separators of Unicode.
STATEMENT_LINE = "(?d)^" + STATEMENT + "$"
GROUPS = 10
# Matched groups are joined with LF, which can never occur inside a line.
_SPLIT_TEMPLATE = "\n".join(f"${i}" for i in range(1, GROUPS + 1))

# A line that holds nothing but white space or a comment.
BLANK_OR_COMMENT = r"(?d)^[ \t]*+(?:#.*+)?$"
# Line ends of a payload: LF or CRLF, and a lone CR, which N-Quads also allows.
PAYLOAD_LINE_END = r"\r\n|\n|\r"

_ESCAPE_TOKEN = r"\\u" + _HEX + "{4}" + r"|\\U" + _HEX + "{8}" + "|" + _ECHAR + r"|[^\\]++"
# The characters that the two-character escapes stand for.
_ECHAR_VALUES = {
    "\\t": "\t", "\\b": "\b", "\\n": "\n", "\\r": "\r", "\\f": "\f",
    '\\"': '"', "\\'": "'", "\\\\": "\\",
}


def built(key: tuple, build: Callable[[], Column]) -> Column:
    """Build a column expression once per Spark context and reuse it.

    The decoding expressions are large trees; assembling them from Python
    costs hundreds of calls into the JVM per query, more than decoding a small
    table.  They depend only on column names, so one copy serves every query.
    """
    known = SparkContext._active_spark_context.__dict__.setdefault("_quadcdc_columns", {})  # ends with the context
    if key not in known:
        known[key] = build()
    return known[key]


def unescape(text: Column) -> Column:
    """Resolve N-Quads string escapes (ECHAR and UCHAR) in one left-to-right pass.

    The text is cut into tokens (an escape, or a run without backslashes) and
    each token is replaced by what it stands for, so an escaped backslash
    followed by ``n`` stays a backslash and an ``n``.  Text without a backslash
    is returned unchanged, without tokenising.  ``text`` should be cheap to
    evaluate (a column or lambda variable), because it is referenced twice.
    """
    tokens = F.regexp_extract_all(text, F.lit(_ESCAPE_TOKEN), 0)

    def decode(tok: Column) -> Column:
        code_point = F.conv(F.substring(tok, 3, 8), 16, 10).cast("int")
        out = F.when(tok.startswith("\\u") | tok.startswith("\\U"), F.format_string("%c", code_point))
        for esc, value in _ECHAR_VALUES.items():
            out = out.when(tok == F.lit(esc), F.lit(value))
        return out.otherwise(tok)

    return F.when(F.instr(text, "\\") > 0, F.array_join(F.transform(tokens, decode), "")).otherwise(text)


def split_statement(line: Column) -> Column:
    """Match one statement line; returns its ten capture groups, or a 1-element array when malformed."""
    return F.split(F.regexp_replace(line, F.lit(STATEMENT_LINE), F.lit(_SPLIT_TEMPLATE)), "\n")


def groups_ok(groups: Column) -> Column:
    return F.size(groups) == GROUPS


def _blank(label: Column, scope: Column) -> Column:
    """Blank-node labels are local to a document: prefix them with the document's identity."""
    return F.concat(F.lit("_:"), scope, F.lit("."), label)


def quad_from_groups(groups: Column, scope: Column) -> Column:
    """Build the decoded quad ``struct(subject, ..., graph)`` from ten matched groups.

    Terms are compared by value, so escapes are resolved, language tags are
    lower-cased and a plain literal gets the datatype ``xsd:string``.
    """
    g = [None] + [F.get(groups, i) for i in range(GROUPS)]

    def present(c: Column) -> Column:
        return c != F.lit("")

    is_iri = present(g[4])
    is_blank = present(g[5])
    is_literal = ~is_iri & ~is_blank
    subject = F.when(present(g[1]), unescape(g[1])).otherwise(_blank(g[2], scope))
    obj = F.when(is_iri, unescape(g[4])).when(is_blank, _blank(g[5], scope)).otherwise(unescape(g[6]))
    kind = F.when(is_iri, F.lit("iri")).when(is_blank, F.lit("blank")).otherwise(F.lit("literal"))
    datatype = (
        F.when(~is_literal | present(g[7]), F.lit(None).cast("string"))
        .when(present(g[8]), unescape(g[8]))
        .otherwise(F.lit(XSD_STRING))
    )
    lang = F.when(is_literal & present(g[7]), F.lower(g[7]))
    graph = F.when(present(g[9]), unescape(g[9])).when(present(g[10]), _blank(g[10], scope))
    return F.struct(
        subject.alias("subject"),
        unescape(g[3]).alias("predicate"),
        obj.alias("object"),
        kind.alias("object_kind"),
        datatype.alias("datatype"),
        lang.alias("lang"),
        graph.alias("graph"),
    )


def _keyed_type() -> str:
    fields = ", ".join(f"{f}: string" for f in QUAD_COLUMNS)
    return f"struct<q: struct<{fields}>, pos: int>"


def first_occurrences(sorted_keyed: Column) -> Column:
    """From an array of ``struct(q, pos)`` sorted by ``(q, pos)``, keep one element per quad.

    Each element is compared with its predecessor: O(n) after the O(n log n)
    sort, with no shuffle.  Null fields compare equal, as quads require.
    """
    n = F.size(sorted_keyed)
    previous = F.concat(
        F.array(F.lit(None).cast(_keyed_type())),
        F.slice(sorted_keyed, 1, F.greatest(n - 1, F.lit(0))),
    )
    flagged = F.zip_with(
        sorted_keyed,
        previous,
        lambda cur, prev: F.struct(
            cur.alias("cur"),
            (prev.isNull() | ~cur["q"].eqNullSafe(prev["q"])).alias("first"),
        ),
    )
    return F.transform(
        F.filter(flagged, lambda x: x["cur"].isNotNull() & x["first"]),
        lambda x: F.struct(x["cur"]["pos"].alias("pos"), *[x["cur"]["q"][f].alias(f) for f in QUAD_COLUMNS]),
    )


def stage(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns computed once per row, as the output of a one-row generator.

    The optimizer copies a projected expression into every filter it pushes
    below the projection; for the decoding expressions that would run the
    regular expressions twice.  Filters on a generator's output are never
    pushed below it, so each expensive stage is produced this way.
    """
    packed = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select("*", F.inline_outer(F.array(packed)))


def with_decoded_payload(df: DataFrame, payload: str, scope: Column, prefix: str = "nq") -> DataFrame:
    """Add the decoding of an N-Quads payload column to ``df``.

    Adds ``{prefix}_valid`` (false for a null payload or any malformed
    statement line; an empty or comment-only payload is valid),
    ``{prefix}_statements`` (statement lines, blank and comment lines not
    counted) and ``{prefix}_quads``: the payload's set of decoded quads, each
    with ``pos``, the 1-based number of the first statement that gives it.
    ``scope`` names the document for blank-node labels.  Consumers should
    expand ``{prefix}_quads`` with ``explode_outer``, which infers no filter.
    """
    groups, keyed = f"_{prefix}_groups", f"_{prefix}_keyed"
    valid, statements, quads = f"{prefix}_valid", f"{prefix}_statements", f"{prefix}_quads"
    key = (payload, prefix, str(scope))

    def split_lines() -> Column:
        lines = F.filter(F.split(F.col(payload), PAYLOAD_LINE_END), lambda ln: ~ln.rlike(BLANK_OR_COMMENT))
        return F.transform(lines, split_statement)

    ok = built(key + ("ok",), lambda: F.col(payload).isNotNull() & F.forall(F.col(groups), groups_ok))
    sorted_quads = built(key + ("keyed",), lambda: F.when(ok, F.array_sort(F.transform(
        F.col(groups),
        lambda g, i: F.struct(quad_from_groups(g, scope).alias("q"), (i + 1).alias("pos")),
    ))))
    step1 = stage(df, **{groups: built(key + ("groups",), split_lines)})
    step2 = stage(step1, **{
        valid: ok,
        statements: F.size(F.col(groups)),
        keyed: sorted_quads,
    }).drop(groups)
    firsts = built(key + ("firsts",), lambda: first_occurrences(F.col(keyed)))
    return stage(step2, **{quads: firsts}).drop(keyed)


# --- Encoding ----------------------------------------------------------------

_IRI_FORBIDDEN = r"[\x00-\x20<>\"{}|^`\\]"


def _iri_text(value: Column) -> Column:
    """IRI text with characters that N-Quads forbids inside <> written as \\u escapes."""
    tokens = F.regexp_extract_all(value, F.lit(_IRI_FORBIDDEN + "|" + _IRI_CHARS + "++"), 0)
    encoded = F.array_join(
        F.transform(
            tokens,
            lambda t: F.when(
                t.rlike("^" + _IRI_FORBIDDEN + "$"),
                F.concat(F.lit("\\u"), F.lpad(F.hex(F.ascii(t)), 4, "0")),
            ).otherwise(t),
        ),
        "",
    )
    return F.when(value.rlike(_IRI_FORBIDDEN), encoded).otherwise(value)


def _literal_text(text: Column) -> Column:
    """Escape a literal's text so that it fits on one line between double quotes."""
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    out = F.replace(out, F.lit('"'), F.lit('\\"'))
    out = F.replace(out, F.lit("\n"), F.lit("\\n"))
    return F.replace(out, F.lit("\r"), F.lit("\\r"))


def encode_blank(value: Column) -> Column:
    """A blank node under a label that is always valid syntax.

    Decoded blank nodes carry their document's identity (a path or a sequence
    number), which may hold characters a label cannot; the label is therefore
    a digest of the whole value, so equal nodes keep equal labels.
    """
    return F.concat(F.lit("_:b"), F.md5(value))


def encode_node(value: Column) -> Column:
    """An IRI or blank-node term (subject, predicate or graph position)."""
    return F.when(value.startswith("_:"), encode_blank(value)).otherwise(
        F.concat(F.lit("<"), _iri_text(value), F.lit(">")))


def encode_object(value: Column, kind: Column, datatype: Column, lang: Column) -> Column:
    literal = F.concat(
        F.lit('"'), _literal_text(value), F.lit('"'),
        F.when(lang.isNotNull(), F.concat(F.lit("@"), lang))
        .when(datatype.isNotNull() & (datatype != F.lit(XSD_STRING)),
              F.concat(F.lit("^^<"), _iri_text(datatype), F.lit(">")))
        .otherwise(F.lit("")),
    )
    return (
        F.when(kind == "iri", F.concat(F.lit("<"), _iri_text(value), F.lit(">")))
        .when(kind == "blank", encode_blank(value))
        .otherwise(literal)
    )


def encode_quad(subject: Column, predicate: Column, obj: Column, kind: Column,
                datatype: Column, lang: Column, graph: Column) -> Column:
    """One N-Quads statement without its line end; a null graph writes no graph term."""
    return F.concat_ws(
        " ",
        encode_node(subject),
        encode_node(predicate),
        encode_object(obj, kind, datatype, lang),
        F.when(graph.isNotNull(), encode_node(graph)),
        F.lit("."),
    )
