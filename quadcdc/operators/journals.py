"""Stored journals (RDF Patch text) to change rows, and change rows back to journals.

A journal body is a list of transactions: ``H modified "<instant>" .``
headers, ``TX .``, ``A``/``D`` change lines and ``TC .`` (commit) or ``TA .``
(abort).  Import splits each body into lines and cuts the transactions out of
them inside the journal's own row: only markers decide where one begins and
ends.  Nothing is shuffled, so importing costs one pass over the journals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadcdc.functions.keys import partition_of
from quadcdc.functions.nquads import (
    built, encode_quad, first_occurrences, groups_ok, quad_from_groups, split_statement, stage,
)
from quadcdc.functions.timefmt import instant_literal, parse_instant
from quadcdc.vocab import QUAD_COLUMNS, XSD_DATETIMESTAMP

JOURNAL_LINE_END = r"\r?\n"
# (?d): only LF ends a line, not the other line separators of Unicode.
_MARKER = r"(?d)^[ \t]*+(TX|TC|TA)[ \t]*+\.?[ \t]*+$"
_HEADER_MODIFIED = r"(?d)^[ \t]*+H[ \t]++modified[ \t]++\"([^\"]*)\"(?:\^\^<[^>]*+>)?[ \t]*+\.[ \t]*+$"
_CHANGE_PREFIX = r"(?d)^[ \t]*+([AD])[ \t]++"
_BLANK = r"(?d)^[ \t]*+$"

def _with_previous(markers: Column) -> Column:
    """Each transaction marker with ``open``: whether a transaction is open before it.

    Whatever a marker finds, a transaction is open after TX and closed after
    TC or TA, so the marker before tells.
    """
    nothing = F.array(F.lit(None).cast("struct<pos: int, marker: string>"))
    pairs = F.zip_with(markers, F.concat(nothing, markers), lambda m, before: F.struct(
        m["pos"].alias("pos"), m["marker"].alias("marker"),
        F.coalesce(before["marker"] == "TX", F.lit(False)).alias("open")))
    return F.filter(pairs, lambda m: m["pos"].isNotNull())


def _between(lines: Column, first: Column, end: Column) -> Column:
    """The lines from number ``first`` up to, but without, number ``end``."""
    return F.slice(lines, first, end - first)


def journal_transactions(journals: DataFrame) -> DataFrame:
    """One row per transaction of every journal: ``journal_path, resource, tx_line, tx_ts, reason, changes``.

    ``tx_line`` is the 1-based number of the TX line (CRLF counts as one line
    end) and ``reason`` says why the transaction can't be imported, or is null.
    ``changes`` holds its non-blank lines with ``pos``, ``op`` and the matched
    ``groups`` of the statement; they are matched only where the transaction
    was committed under a valid header.  Everything is cut out of the body
    inside its row, so no line is shuffled.  Import and quarantine are both read
    off this table.
    """
    lines = stage(journals.select("journal_path", "resource", "body"), _lines=F.split("body", JOURNAL_LINE_END)).drop("body")
    marked = F.transform("_lines", lambda line, i: F.struct(
        (i + 1).alias("pos"), F.regexp_extract(line, _MARKER, 1).alias("marker")))
    lines = stage(lines, _markers=F.filter(marked, lambda m: m["marker"] != ""))
    lines = stage(lines, _edges=_with_previous(F.col("_markers"))).drop("_markers")
    lines = stage(
        lines,
        _starts=F.filter("_edges", lambda m: (m["marker"] == "TX") & ~m["open"]),
        _ends=F.filter("_edges", lambda m: (m["marker"] != "TX") & m["open"]),
    ).drop("_edges")

    def transaction(start: Column, i: Column) -> Column:
        end, before = F.get("_ends", i), F.get("_ends", i - 1)
        above = _between(F.col("_lines"), F.coalesce(before["pos"], F.lit(0)) + 1, start["pos"])
        return F.struct(
            start["pos"].alias("tx_line"), end["marker"].alias("ended"),
            F.filter(above, lambda line: line.rlike(_HEADER_MODIFIED)).alias("headers"),
            F.when(end["marker"] == "TC", _between(F.col("_lines"), start["pos"] + 1, end["pos"])).alias("inside"))

    txs = lines.select("journal_path", "resource", F.inline(F.transform("_starts", transaction)))
    header = F.regexp_extract(F.get("headers", F.size("headers") - 1), _HEADER_MODIFIED, 1)
    txs = stage(txs, tx_ts=parse_instant(header)).drop("headers")
    txs = stage(txs, changes=F.when((F.col("ended") == "TC") & F.col("tx_ts").isNotNull(), _change_lines()))
    return txs.select(
        "journal_path", "resource", "tx_line", "tx_ts",
        F.when(F.col("ended") == "TA", F.lit("aborted"))
        .when(F.col("ended").isNull(), F.lit("unterminated"))
        .when(F.col("tx_ts").isNull(), F.lit("bad_header"))
        .when(F.exists("changes", lambda c: (c["op"] == "") | ~groups_ok(c["groups"])), F.lit("bad_line")).alias("reason"),
        "changes")


def _change_lines() -> Column:
    """The non-blank lines inside a transaction: ``pos``, ``op`` (empty if it is no change) and ``groups``."""
    numbered = F.transform("inside", lambda line, i: F.struct((F.col("tx_line") + i + 1).alias("pos"), line.alias("line")))
    return F.transform(
        F.filter(numbered, lambda x: ~x["line"].rlike(_BLANK)),
        lambda x: F.struct(
            x["pos"].alias("pos"), F.regexp_extract(x["line"], _CHANGE_PREFIX, 1).alias("op"),
            split_statement(F.regexp_replace(x["line"], _CHANGE_PREFIX, "")).alias("groups")))


def import_change_rows(journals: DataFrame) -> DataFrame:
    """Change rows of every kept transaction of every journal with a resource.

    A transaction is kept when it ends in ``TC``, its last ``H modified``
    header before ``TX`` holds a valid instant, and every non-blank line
    inside is one valid ``A`` or ``D`` quad statement.  A line repeating an
    earlier change line of its transaction gives no row.  Quads about other
    subjects belong to the journal's resource; blank nodes are scoped by the
    journal's path.
    """
    return change_rows(journal_transactions(journals.where(F.col("resource").isNotNull())))


def change_rows(transactions: DataFrame) -> DataFrame:
    """Change rows of the kept transactions, from :func:`journal_transactions` output."""
    kept = transactions.where(F.col("resource").isNotNull() & F.col("reason").isNull())

    def firsts(op: str) -> Column:
        keyed = F.transform(F.filter("changes", lambda c: c["op"] == op), lambda c: F.struct(
            quad_from_groups(c["groups"], F.col("journal_path")).alias("q"), c["pos"].alias("pos")))
        return F.array_sort(keyed)

    kept = stage(kept, _A=built(("journal", "A"), lambda: firsts("A")), _D=built(("journal", "D"), lambda: firsts("D")))
    by_op = F.array(*[F.struct(F.lit(op).alias("op"), built(("journal", "first", op), lambda: first_occurrences(
        F.col(f"_{op}"))).alias("quads")) for op in "AD"])
    return kept.select("journal_path", "resource", "tx_line", "tx_ts", F.inline(by_op)).select(
        "journal_path", "resource", "tx_line", "tx_ts", "op", F.inline("quads")).select(
        "journal_path", "pos", "tx_line", "resource", partition_of(F.col("resource")).alias("partition"),
        "tx_ts", "op", *QUAD_COLUMNS)


IMPORT_COLUMNS = ["journal_path", "pos", "resource", "partition", "tx_ts", "op", *QUAD_COLUMNS]


def import_patches(journals: DataFrame) -> DataFrame:
    """Journal change rows with the line they came from: ``journal_path, pos, resource, partition, tx_ts, op`` and the quad."""
    return import_change_rows(journals).select(*IMPORT_COLUMNS)


def journal_quarantine(journals: DataFrame) -> DataFrame:
    """Transactions that import skips, with the first reason, and journals without a resource.

    Reasons: ``aborted`` (ends in TA), ``unterminated`` (no TC or TA before the
    end), ``bad_header`` (no valid modified instant), ``bad_line`` (a line that
    is not one valid change).  A journal whose resource is unknown gives
    one more row, with a null ``tx_line`` and ``no_resource``.
    """
    return quarantined(journal_transactions(journals), journals)


def quarantined(transactions: DataFrame, journals: DataFrame) -> DataFrame:
    """Quarantine rows from :func:`journal_transactions` output, plus journals without a resource."""
    bad = transactions.where(F.col("reason").isNotNull()).select("journal_path", "tx_line", "reason")
    orphans = journals.where(F.col("resource").isNull()).select(
        "journal_path", F.lit(None).cast("int").alias("tx_line"), F.lit("no_resource").alias("reason"))
    return bad.unionByName(orphans)


def export_patches(changes: DataFrame) -> DataFrame:
    """One RDF Patch document per resource, listing its transactions in change order.

    ``changes`` holds change rows with an ordering struct ``ord`` and a
    transaction identity ``tx`` (see :func:`quadcdc.operators.replay.ordered`).
    Each transaction becomes a ``H modified`` header with its time as an
    xsd:dateTimeStamp, ``TX .``, one ``A``/``D`` line per change, and ``TC .``.
    The lines of one resource are assembled in one task, as a document must be.
    """
    line = F.concat(F.col("op"), F.lit(" "), encode_quad(*[F.col(c) for c in QUAD_COLUMNS]))
    per_tx = changes.groupBy("partition", "resource", "tx").agg(
        F.min("tx_ts").alias("tx_ts"),
        F.array_sort(F.collect_list(F.struct(F.col("ord"), line.alias("line")))).alias("lines"),
    )
    header = F.concat(
        F.lit('H modified "'), instant_literal(F.col("tx_ts")), F.lit('"^^<' + XSD_DATETIMESTAMP + "> ."))
    block = F.concat_ws(
        "\n", header, F.lit("TX ."), F.array_join(F.transform("lines", lambda x: x["line"]), "\n"), F.lit("TC ."))
    per_res = per_tx.groupBy("partition", "resource").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.array_sort(F.collect_list(F.struct(F.col("tx"), block.alias("block")))).alias("blocks"),
    )
    body = F.concat(F.array_join(F.transform("blocks", lambda x: x["block"]), "\n"), F.lit("\n"))
    return per_res.select("resource", "partition", "transactions", body.alias("body"))


