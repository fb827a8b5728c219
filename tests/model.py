"""A brute-force, single-process model of the service's semantics, used only by the tests.

It parses N-Quads and RDF Patch with a hand-written character scanner (no
regular expressions shared with the library) and folds changes with plain
Python, so that the Spark jobs can be checked against an independent answer
on small tables.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

XSD_STRING = "http://www.w3.org/2001/XMLSchema#string"
XSD_DATETIME = "http://www.w3.org/2001/XMLSchema#dateTime"
RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
LDP = "http://www.w3.org/ns/ldp#"
RNS = "http://repo.example.org/ns#"
SERVER, USER = RNS + "PreferServerManaged", RNS + "PreferUserManaged"
MEMBERSHIP, CONTAINMENT = LDP + "PreferMembership", LDP + "PreferContainment"
TOPICS = {
    "membership-add": ("A", MEMBERSHIP), "membership-delete": ("D", MEMBERSHIP),
    "containment-add": ("A", CONTAINMENT), "containment-delete": ("D", CONTAINMENT),
}
ECHARS = {"t": "\t", "b": "\b", "n": "\n", "r": "\r", "f": "\f", '"': '"', "'": "'", "\\": "\\"}
HEX = set("0123456789abcdefABCDEF")
IRI_BAD = set(chr(c) for c in range(0x21)) | set('<>"{}|^`')


class Bad(Exception):
    pass


class Scanner:
    def __init__(self, text: str, scope: str):
        self.s, self.i, self.scope = text, 0, scope

    def peek(self, n=1):
        return self.s[self.i:self.i + n]

    def ws(self):
        while self.i < len(self.s) and self.s[self.i] in " \t":
            self.i += 1

    def uchar(self) -> str:
        kind = self.s[self.i + 1:self.i + 2]
        n = 4 if kind == "u" else 8
        digits = self.s[self.i + 2:self.i + 2 + n]
        if len(digits) != n or not set(digits) <= HEX:
            raise Bad("uchar")
        cp = int(digits, 16)
        if cp > 0x10FFFF:
            raise Bad("code point")
        self.i += 2 + n
        return chr(cp) if not 0xD800 <= cp <= 0xDFFF else "\ufffd"

    def iri(self) -> str:
        if self.peek() != "<":
            raise Bad("iri")
        self.i += 1
        out = []
        while True:
            if self.i >= len(self.s):
                raise Bad("open iri")
            c = self.s[self.i]
            if c == ">":
                self.i += 1
                break
            if c == "\\":
                if self.peek(2) not in ("\\u", "\\U"):
                    raise Bad("iri escape")
                out.append(self.uchar())
                continue
            if c in IRI_BAD:
                raise Bad("iri char")
            out.append(c)
            self.i += 1
        text = "".join(out)
        raw_scheme = text.split(":", 1)[0]
        if ":" not in text or not raw_scheme or not raw_scheme[0].isascii() or not raw_scheme[0].isalpha() \
                or any(not (ch.isascii() and (ch.isalnum() or ch in "+.-")) for ch in raw_scheme):
            raise Bad("relative iri")
        return text

    def bnode(self) -> str:
        if self.peek(2) != "_:":
            raise Bad("bnode")
        self.i += 2
        start = self.i

        def ok(ch, first=False):
            if ch.isascii():
                return ch.isalnum() or ch in "_:" or (not first and ch in ".-")
            return True

        if self.i >= len(self.s) or not ok(self.s[self.i], True):
            raise Bad("label")
        self.i += 1
        while self.i < len(self.s) and ok(self.s[self.i]):
            self.i += 1
        while self.s[self.i - 1] == ".":
            self.i -= 1
        return f"_:{self.scope}.{self.s[start:self.i]}"

    def literal(self):
        self.i += 1
        out = []
        while True:
            if self.i >= len(self.s):
                raise Bad("open literal")
            c = self.s[self.i]
            if c == '"':
                self.i += 1
                break
            if c in "\r\n":
                raise Bad("newline")
            if c == "\\":
                nxt = self.s[self.i + 1:self.i + 2]
                if nxt in ("u", "U"):
                    out.append(self.uchar())
                    continue
                if nxt not in ECHARS:
                    raise Bad("echar")
                out.append(ECHARS[nxt])
                self.i += 2
                continue
            out.append(c)
            self.i += 1
        text = "".join(out)
        if self.peek() == "@":
            m = re.match(r"[A-Za-z]+(-[A-Za-z0-9]+)*", self.s[self.i + 1:])
            if not m:
                raise Bad("lang")
            self.i += 1 + m.end()
            return text, None, m.group(0).lower()
        if self.peek(2) == "^^":
            self.i += 2
            return text, self.iri(), None
        return text, XSD_STRING, None

    def node(self):
        return self.iri() if self.peek() == "<" else self.bnode()

    def statement(self):
        self.ws()
        s = self.node()
        self.ws()
        p = self.iri()
        self.ws()
        if self.peek() == '"':
            o, dtype, lang = self.literal()
            kind = "literal"
        elif self.peek() == "<":
            o, dtype, lang, kind = self.iri(), None, None, "iri"
        else:
            o, dtype, lang, kind = self.bnode(), None, None, "blank"
        self.ws()
        g = None
        if self.peek() in ("<", "_"):
            g = self.node()
            self.ws()
        if self.peek() != ".":
            raise Bad("dot")
        self.i += 1
        self.ws()
        if self.i < len(self.s) and self.s[self.i] != "#":
            raise Bad("trailing")
        return (s, p, o, kind, dtype, lang, g)


def blank_or_comment(line: str) -> bool:
    t = line.lstrip(" \t")
    return t == "" or t.startswith("#")


def decode(payload, scope):
    """(valid, statements, {quad: first pos}) of a payload."""
    if payload is None:
        return False, 0, {}
    stmts = [ln for ln in re.split(r"\r\n|\n|\r", payload) if not blank_or_comment(ln)]
    quads = {}
    for pos, ln in enumerate(stmts, 1):
        try:
            q = Scanner(ln, scope).statement()
        except (Bad, IndexError):
            return False, len(stmts), {}
        quads.setdefault(q, pos)
    return True, len(stmts), quads


def partition_of(key):
    if key is None or ":" not in key:
        return None
    return key.split(":", 1)[1].split("/", 1)[0]


def parse_instant(text):
    if text is None or not re.fullmatch(r"-?\d{4,}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)", text):
        return None
    try:
        v = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None)


def instant_literal(t: dt.datetime) -> str:
    base = t.strftime("%Y-%m-%dT%H:%M:%S")
    return base + (f".{t.microsecond:06d}" if t.microsecond else "") + "Z"


class Model:
    """The whole service over in-memory rows of the three tables."""

    def __init__(self, messages, journals, settings):
        self.rows = [dict(r) for r in messages]
        for r in self.rows:
            if r["ts"] is not None and r["ts"].tzinfo is not None:
                r["ts"] = r["ts"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        self.journals = [dict(r) for r in journals]
        self.settings = {s["partition"]: s for s in settings}
        self.messages = {}
        for r in self.rows:
            self.messages.setdefault(r["seq"], r)
        self.decoded = {seq: decode(m["value"], str(seq)) for seq, m in self.messages.items()}
        self.journal_rows, self.quarantine = self._import()
        self.message_rows = self._message_changes()
        self.changes = self.journal_rows + self.message_rows

    def routable(self, key):
        p = partition_of(key)
        return p is not None and p in self.settings

    def reason(self, m, known=None):
        key = m["key"]
        if key is None or ":" not in key:
            return "bad_key"
        if not self.routable(key):
            return "unknown_partition"
        if m["value"] is None:
            return "null_payload"
        if not self.decoded[m["seq"]][0]:
            return "malformed_payload"
        if known is not None and m["topic"] == "cache-refresh" and key not in known:
            return "unknown_resource"
        return None

    def _message_changes(self):
        out = []
        for seq, m in self.messages.items():
            if m["topic"] not in TOPICS or self.reason(m) is not None:
                continue
            op, graph = TOPICS[m["topic"]]
            for q in self.decoded[seq][2]:
                if q[6] == graph:
                    out.append(dict(resource=m["key"], tx_ts=m["ts"], seq=seq, pos=None, src=1, op=op, quad=q))
        return out

    def _import(self):
        rows, quarantine = [], []
        for j in self.journals:
            if j["resource"] is None:
                quarantine.append((j["journal_path"], None, "no_resource"))
            lines = re.split(r"\r?\n", j["body"])
            headers, tx = [], None
            txs = []
            for pos, line in enumerate(lines, 1):
                t = line.strip(" \t")
                marker = re.fullmatch(r"(TX|TC|TA)\s*\.?", t)
                if tx is None:
                    if marker and marker.group(1) == "TX":
                        tx = dict(tx_line=pos, header=headers[-1] if headers else None, lines=[], end=None)
                    else:
                        h = re.match(r'H\s+modified\s+"([^"]*)"', t)
                        if h:
                            headers.append(h.group(1))
                    continue
                if marker and marker.group(1) in ("TC", "TA"):
                    tx["end"] = marker.group(1)
                    txs.append(tx)
                    tx, headers = None, []
                    continue
                if t == "":
                    continue
                tx["lines"].append((pos, line))
            if tx is not None:
                txs.append(tx)
            for tx in txs:
                when = parse_instant(tx["header"])
                changes, bad = [], False
                for pos, line in tx["lines"]:
                    m = re.match(r"[ \t]*([AD])[ \t]+", line)
                    if not m:
                        bad = True
                        continue
                    try:
                        q = Scanner(line[m.end():], j["journal_path"]).statement()
                    except (Bad, IndexError):
                        bad = True
                        continue
                    changes.append((pos, m.group(1), q))
                reason = ("aborted" if tx["end"] == "TA" else "unterminated" if tx["end"] is None
                          else "bad_header" if when is None else "bad_line" if bad else None)
                if reason:
                    quarantine.append((j["journal_path"], tx["tx_line"], reason))
                    continue
                if j["resource"] is None:
                    continue
                seen = set()
                for pos, op, q in changes:
                    if (op, q) in seen:
                        continue
                    seen.add((op, q))
                    rows.append(dict(resource=j["resource"], tx_ts=when, seq=None, pos=pos, src=0, op=op, quad=q,
                                     journal_path=j["journal_path"], tx_line=tx["tx_line"]))
        return rows, quarantine

    @staticmethod
    def order(c):
        return (c["src"], c["tx_ts"], c["seq"] if c["seq"] is not None else c["pos"], 1 if c["op"] == "D" else 0)

    def live(self, changes=None):
        """{resource: set(quad)} of live quads."""
        last = {}
        for c in (self.changes if changes is None else changes):
            k = (c["resource"], c["quad"])
            if k not in last or self.order(c) > self.order(last[k]):
                last[k] = c
        out = defaultdict(set)
        for (res, q), c in last.items():
            if c["op"] == "A":
                out[res].add(q)
        return out

    def resources(self, changes=None):
        return {c["resource"] for c in (self.changes if changes is None else changes)}

    def snapshot(self, changes=None):
        changes = self.changes if changes is None else changes
        live = self.live(changes)
        modified = defaultdict(lambda: None)
        for c in changes:
            if modified[c["resource"]] is None or c["tx_ts"] > modified[c["resource"]]:
                modified[c["resource"]] = c["tx_ts"]
        rows = set()
        for res in self.resources(changes):
            for q in live.get(res, ()):
                rows.add((partition_of(res), res, *q))
            rows.add((partition_of(res), res, res, "http://purl.org/dc/terms/modified",
                      instant_literal(modified[res]), "literal", XSD_DATETIME, None, SERVER))
        return rows

    def metadata(self):
        live = self.live()
        out = {}
        for res in self.resources():
            own = [q for q in live.get(res, ()) if q[0] == res]
            server_types = [q[2] for q in own if q[6] == SERVER and q[1] == RDF_TYPE]
            types = sorted({q[2] for q in own if q[6] == USER and q[1] == RDF_TYPE})
            inbox = [q[2] for q in own if q[6] == USER and q[1] == LDP + "inbox"]
            mine = [c for c in self.changes if c["resource"] == res]
            out[res] = dict(
                interaction_model=max(server_types) if server_types else None, types=types,
                inbox=max(inbox) if inbox else None, modified=max(c["tx_ts"] for c in mine),
                versions=sorted({c["tx_ts"] for c in mine if c["quad"][6] in (SERVER, USER)}))
        return out
