"""History, links between resources and the rebuild log, compared with brute force on the small and the odd tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from quadcdc import jobs
from tests.conftest import at, naive, rows
from tests.model import CONTAINMENT, MEMBERSHIP, TOPICS, partition_of

FOLDERS = ["small", "odd"]
ROOT = "repo:library/collections"


@pytest.fixture(params=FOLDERS)
def case(request, small_dir, odd_dir, small_model, odd_model):
    return (small_dir, small_model) if request.param == "small" else (odd_dir, odd_model)


def by_quad(m):
    found = defaultdict(list)
    for c in m.changes:
        found[c["resource"], c["quad"]].append(c)
    return found


def test_quad_history(spark, case):
    folder, m = case
    want = set()
    for (resource, quad), changes in by_quad(m).items():
        start = None
        for t in sorted({c["tx_ts"] for c in changes}):
            live = max((c for c in changes if c["tx_ts"] <= t), key=m.order)["op"] == "A"
            if live and start is None:
                start = t
            elif not live and start is not None:
                want.add((partition_of(resource), resource, *quad, start, t))
                start = None
        if start is not None:
            want.add((partition_of(resource), resource, *quad, start, None))
    found = jobs.quad_history(spark, folder).collect()
    assert {tuple(r) for r in found} == want
    assert len(found) == len(want)


def test_prune_history(spark, case):
    folder, m = case
    horizon = dt.datetime(2026, 5, 7)
    want = []
    for (resource, quad), changes in by_quad(m).items():
        old = [m.order(c) for c in changes if c["tx_ts"] <= horizon]
        want += [(partition_of(resource), resource, c["tx_ts"], c["seq"], c["pos"], c["op"], *quad) for c in changes
                 if c["tx_ts"] > horizon or m.order(c) == max(old)]
    found = [tuple(r) for r in jobs.prune_history(spark, folder, "2026-05-07T00:00:00Z").collect()]
    assert sorted(found, key=repr) == sorted(want, key=repr)


def test_public_dump(spark, case):
    folder, m = case

    def public(iri):
        return m.settings[partition_of(iri)]["base_url"] + iri[5:] if iri.startswith("repo:") and m.routable(iri) else iri

    want = set()
    for partition, resource, s, p, o, kind, datatype, lang, g in m.snapshot():
        if m.routable(resource):
            want.add((partition, resource, public(resource), public(s), public(p), public(o) if kind == "iri" else o,
                      kind, datatype, lang, g and public(g)))
    found = jobs.public_dump(spark, folder).collect()
    assert {tuple(r) for r in found} == want
    assert len(found) == len(want)


def test_orphan_members(spark, case):
    folder, m = case
    known = m.resources()
    want = {(partition_of(r), r, *q) for r, quads in m.live().items() for q in quads
            if q[6] in (MEMBERSHIP, CONTAINMENT) and q[3] == "iri" and q[2].startswith("repo:")
            and m.routable(q[2]) and q[2] not in known}
    assert rows(jobs.orphan_members(spark, folder)) == want


def subtree(m, root):
    children = {r: {q[2] for q in quads if q[6] == CONTAINMENT and q[3] == "iri"} for r, quads in m.live().items()}
    known, seen, level, depth, found = m.resources(), {root}, {root}, 0, set()
    while level:
        depth += 1
        parents = defaultdict(list)
        for parent in level:
            for child in children.get(parent, set()) - seen:
                parents[child].append(parent)
        found |= {(iri, depth, min(p), iri in known) for iri, p in parents.items()}
        level = set(parents)
        seen |= level
    return found


def test_container_subtree(spark, case):
    folder, m = case
    assert rows(jobs.container_subtree(spark, folder)) == subtree(m, ROOT)


def test_subtree_is_deep_and_ends_at_cycles(spark, tables):
    """A made-up tree with a diamond, a cycle back to its root and a child outside the store."""
    def holds(seq, parent, *children):
        quads = "".join(f"<{parent}> <http://www.w3.org/ns/ldp#contains> <{c}> <{CONTAINMENT}> .\n" for c in children)
        return seq, "containment-add", parent, quads, at(seq)

    top = "repo:herbarium/top"
    folder = tables([holds(1, top, top, "repo:herbarium/b", "repo:herbarium/a"), holds(2, "repo:herbarium/b", "repo:herbarium/c"),
                     holds(3, "repo:herbarium/a", "repo:herbarium/c"), holds(4, "repo:herbarium/c", top, "http://else.example/x")])
    assert rows(jobs.container_subtree(spark, folder, top)) == {
        ("repo:herbarium/a", 1, top, True), ("repo:herbarium/b", 1, top, True),
        ("repo:herbarium/c", 2, "repo:herbarium/a", True), ("http://else.example/x", 3, "repo:herbarium/c", False)}
    assert rows(jobs.container_subtree(spark, folder, "repo:herbarium/none")) == set()


def rebuilds_of(folder):
    log = pq.read_table(os.path.join(folder, "rebuild_log.parquet")).to_pylist()
    done = defaultdict(set)
    for r in log:
        if r["committed_at"] is not None and r["last_seq"] is not None:
            done[r["resource"]].add((r["last_seq"], naive(r["committed_at"]), r["rebuild_id"]))
    return done


def test_catch_up_refreshes(spark, case):
    folder, m = case
    done = rebuilds_of(folder)
    pending = defaultdict(list)
    for c in m.message_rows:
        covered = max(done[c["resource"]])[0] if c["resource"] in done else None
        if covered is None or covered < c["seq"]:
            pending[partition_of(c["resource"]), c["resource"], covered].append(c)
    want = {(*k, len({c["seq"] for c in cs}), len(cs), min(c["tx_ts"] for c in cs)) for k, cs in pending.items()}
    assert rows(jobs.catch_up_refreshes(spark, folder)) == want


@pytest.mark.parametrize("seconds", [1, 3600])
def test_refresh_latency(spark, case, seconds):
    folder, m = case
    done = rebuilds_of(folder)
    requests = defaultdict(list)
    for msg in m.messages.values():
        if msg["topic"] in TOPICS and m.reason(msg) is None:
            start = (msg["ts"] - dt.datetime(1970, 1, 1)) // dt.timedelta(seconds=seconds) * dt.timedelta(seconds=seconds)
            requests[msg["key"], dt.datetime(1970, 1, 1) + start].append(msg)
    want = set()
    for (key, start), msgs in requests.items():
        first, last = min(x["ts"] for x in msgs), max(x["seq"] for x in msgs)
        _, committed, number = min((r for r in done.get(key, ()) if r[0] >= last), default=(None, None, None))
        delay = committed and (committed - first) // dt.timedelta(microseconds=1)
        want.add((key, start, start + dt.timedelta(seconds=seconds), len(msgs), first, number, committed, delay))
    assert rows(jobs.refresh_latency(spark, folder, seconds)) == want


def test_latency_does_not_depend_on_blocks(spark, small_dir):
    from quadcdc.operators import rebuilds
    from quadcdc.plans import changelog as cl
    from quadcdc.sources import tables as sources

    accepted = jobs.accepted_change_rows(cl.open_inputs(spark, small_dir)).select("seq", "key", "ts")
    log = sources.read_rebuild_log(spark, small_dir)
    assert rows(rebuilds.refresh_latency(accepted, log, 1, block=7)) == rows(rebuilds.refresh_latency(accepted, log, 1))
