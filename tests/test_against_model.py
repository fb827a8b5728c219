"""Whole jobs over the small and the odd tables, compared with the brute-force model."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from quadcdc import jobs
from tests.conftest import rows
from tests.model import CONTAINMENT, MEMBERSHIP, TOPICS, Model, decode, instant_literal, partition_of

QUADS = ["subject", "predicate", "object", "object_kind", "datatype", "lang", "graph"]
FOLDERS = ["small", "odd"]


@pytest.fixture(params=FOLDERS)
def case(request, small_dir, odd_dir, small_model, odd_model):
    return (small_dir, small_model) if request.param == "small" else (odd_dir, odd_model)


def test_decode_quads(spark, case):
    folder, m = case
    got = rows(jobs.decode_quads(spark, folder), "seq", "pos", *QUADS)
    want = {(seq, pos, *q) for seq, (ok, _, qs) in m.decoded.items() if ok for q, pos in qs.items()}
    assert got == want


def test_distinct_quads(spark, case):
    folder, m = case
    got = rows(jobs.distinct_quads(spark, folder))
    want = {(seq, n, len(qs)) for seq, (ok, n, qs) in m.decoded.items() if ok}
    assert got == want


def test_split_rejects_and_summary(spark, case):
    folder, m = case
    known = m.resources()
    got = rows(jobs.split_rejects(spark, folder), "seq", "accepted", "reason")
    want = {(seq, m.reason(msg, known) is None, m.reason(msg, known)) for seq, msg in m.messages.items()}
    assert got == want
    summary = rows(jobs.reject_summary(spark, folder))
    messages = Counter((msg["topic"], m.reason(msg, known)) for msg in m.messages.values())
    deliveries = Counter((r["topic"], m.reason(m.messages[r["seq"]], known)) for r in m.rows)
    assert summary == {(t, r, messages[(t, r)], deliveries[(t, r)]) for (t, r) in messages}


def test_union_and_bypass_keep_every_accepted_row(spark, case):
    folder, m = case
    want = Counter(r["seq"] for r in m.rows if r["topic"] in TOPICS and m.reason(m.messages[r["seq"]]) is None)
    got = Counter(r.seq for r in jobs.union_changes(spark, folder).collect())
    assert got == want
    assert Counter(r.seq for r in jobs.coalesce_bypass(spark, folder).collect()) == want


def test_import_and_quarantine(spark, case):
    folder, m = case
    got = rows(jobs.import_patches(spark, folder), "journal_path", "pos", "op", *QUADS)
    want = {(c["journal_path"], c["pos"], c["op"], *c["quad"]) for c in m.journal_rows}
    assert got == want
    assert rows(jobs.journal_quarantine(spark, folder)) == set(m.quarantine)


def test_replay_and_snapshot(spark, case):
    folder, m = case
    live = {(partition_of(r), r, *q) for r, qs in m.live().items() for q in qs}
    assert rows(jobs.replay_changes(spark, folder)) == live
    assert rows(jobs.backfill_resources(spark, folder)) == m.snapshot()


def test_current_members(spark, case):
    folder, m = case
    live = m.live(m.message_rows)
    want = {(partition_of(r), r, *q) for r, qs in live.items() for q in qs}
    assert rows(jobs.current_members(spark, folder)) == want
    assert all(q[6] in (MEMBERSHIP, CONTAINMENT) for r, qs in live.items() for q in qs)


def test_metadata(spark, case):
    folder, m = case
    meta = m.metadata()
    got = {r.resource: r for r in jobs.resource_metadata(spark, folder).collect()}
    assert set(got) == set(meta)
    for res, want in meta.items():
        row = got[res]
        assert row.interaction_model == want["interaction_model"]
        assert list(row.types) == want["types"]
        assert row.inbox == want["inbox"]
        assert row.modified == want["modified"]
        assert list(row.versions) == want["versions"]
    lm = {r.resource: r.literal for r in jobs.last_modified(spark, folder).collect()}
    assert lm == {res: instant_literal(v["modified"]) for res, v in meta.items()}


def test_container_sizes(spark, case):
    folder, m = case
    live = m.live()
    want = {(partition_of(r), r, sum(q[6] == CONTAINMENT for q in live.get(r, ())),
             sum(q[6] == MEMBERSHIP for q in live.get(r, ()))) for r in m.resources()}
    assert rows(jobs.container_sizes(spark, folder)) == want


def test_snapshot_as_of_and_net_changes(spark, case):
    folder, m = case
    t = dt.datetime(2026, 5, 7)
    upto = [c for c in m.changes if c["tx_ts"] <= t]
    assert rows(jobs.snapshot_as_of(spark, folder, "2026-05-07T00:00:00Z")) == m.snapshot(upto)
    t0, t1 = dt.datetime(2026, 5, 6), dt.datetime(2026, 5, 8)
    before = m.live([c for c in m.changes if c["tx_ts"] <= t0])
    after = m.live([c for c in m.changes if c["tx_ts"] <= t1])
    want = set()
    for r in set(before) | set(after):
        for q in after.get(r, set()) - before.get(r, set()):
            want.add((partition_of(r), r, "added", *q))
        for q in before.get(r, set()) - after.get(r, set()):
            want.add((partition_of(r), r, "removed", *q))
    got = rows(jobs.net_changes_between(spark, folder, "2026-05-06T00:00:00Z", "2026-05-08T00:00:00Z"))
    assert got == want


def test_version_snapshots(spark, case):
    folder, m = case
    want = set()
    for res, meta in m.metadata().items():
        for v in meta["versions"]:
            upto = [c for c in m.changes if c["resource"] == res and c["tx_ts"] <= v]
            for row in m.snapshot(upto):
                want.add((row[0], row[1], v, *row[2:]))
    assert rows(jobs.version_snapshots(spark, folder)) == want


def test_refresh_paths(spark, case):
    folder, m = case
    known = m.resources()
    refreshes = {seq: msg for seq, msg in m.messages.items() if msg["topic"] == "cache-refresh"}
    want_known = {(seq, msg["key"], msg["ts"]) for seq, msg in refreshes.items() if msg["key"] in known}
    assert rows(jobs.known_resources(spark, folder)) == want_known
    keys = {msg["key"] for msg in refreshes.values() if msg["key"] in known and m.routable(msg["key"])}
    want = {r for r in m.snapshot() if r[1] in keys}
    assert rows(jobs.refresh_snapshots(spark, folder)) == want


def test_state_paths_equal_backfill(spark, case):
    folder, m = case
    snap = m.snapshot()
    assert rows(jobs.upsert_snapshots(spark, folder)) == snap
    assert rows(jobs.compact_snapshots(spark, folder)) == snap
    assert rows(jobs.run_change_service(spark, folder)) == snap


def test_coalescing(spark, case):
    folder, m = case
    per_key = {}
    for seq, msg in m.messages.items():
        if msg["key"] is None:
            continue
        cur = per_key.get(msg["key"])
        if cur is None or (msg["ts"], seq) < (cur[0]["ts"], cur[0]["seq"]):
            per_key[msg["key"]] = (msg, (cur[1] if cur else 0) + 1)
        else:
            per_key[msg["key"]] = (cur[0], cur[1] + 1)
    want = {(k, v[0]["seq"], v[0]["value"], v[0]["ts"], v[1]) for k, v in per_key.items()}
    assert rows(jobs.coalesce_per_key(spark, folder)) == want


def test_drop_late(spark, case):
    folder, m = case
    accepted = sorted((seq, msg) for seq, msg in m.messages.items()
                      if msg["topic"] in TOPICS and m.reason(msg) is None)
    watermark, kept = None, []
    for seq, msg in accepted:
        start = msg["ts"].replace(microsecond=0)
        end = start + dt.timedelta(seconds=1)
        if watermark is None or end > watermark:
            kept.append((seq, msg, start, end))
        watermark = msg["ts"] if watermark is None else max(watermark, msg["ts"])
    groups = {}
    for seq, msg, start, end in kept:
        k = (msg["key"], start)
        cur = groups.get(k)
        first = (msg, seq) if cur is None or (msg["ts"], seq) < (cur[0]["ts"], cur[1]) else cur[:2]
        groups[k] = (*first, (cur[2] if cur else 0) + 1, end)
    want = {(k[0], k[1], g[3], g[1], g[0]["value"], g[0]["ts"], g[2]) for k, g in groups.items()}
    assert rows(jobs.drop_late(spark, folder)) == want


def test_notifications(spark, case):
    folder, m = case
    want = set()
    for seq, msg in m.messages.items():
        if m.routable(msg["key"]) and m.decoded[seq][0]:
            base = m.settings[partition_of(msg["key"])]["base_url"]
            url = base + msg["key"][5:] if msg["key"].startswith("repo:") else msg["key"]
            want.add((msg["key"], url, "Update", seq))
    got = jobs.build_notifications(spark, folder).collect()
    assert {(r.key, r.object_id, r.event_type, r.source_seq) for r in got} == want
    assert all(f'"id":"{r.object_id}"' in r.value for r in got)


def test_exports_round_trip(spark, case):
    folder, m = case
    snap = m.snapshot()
    docs = jobs.export_nquads(spark, folder).collect()
    back, unwritable = set(), 0
    for d in docs:
        assert d.text.endswith("\n") and d.text.count("\n") == d.quads
        ok, n, quads = decode(d.text, "x")
        if not ok:
            # A routable key with a leading space is not an absolute IRI, so the
            # modified quad about it cannot parse strictly; it is written escaped.
            assert d.resource != d.resource.strip()
            unwritable += 1
            continue
        back |= {(partition_of(d.resource), d.resource, *q) for q in quads}
    no_blank = {r for r in snap if not any(str(v).startswith("_:") for v in r[2:]) and r[1] == r[1].strip()}
    assert no_blank <= back
    assert sum(d.quads for d in docs) == len(snap)


def test_metadata_documents(spark, case):
    folder, m = case
    import json
    meta = m.metadata()
    docs = {r.resource: json.loads(r.json) for r in jobs.export_metadata(spark, folder).collect()}
    assert set(docs) == set(meta)
    for res, want in meta.items():
        doc = docs[res]
        assert doc["@id"] == res and doc["type"] == want["types"]
        assert doc["generatedAtTime"] == [instant_literal(v) for v in want["versions"]]
        assert doc["modified"] == instant_literal(want["modified"])
        assert doc.get("@type") == want["interaction_model"] and doc.get("inbox") == want["inbox"]


def test_export_patches_round_trip(spark, case):
    folder, m = case
    docs = jobs.export_patches(spark, folder).collect()
    journals = [dict(journal_path=f"doc-{i}", resource=d.resource, body=d.body) for i, d in enumerate(docs)]
    again = Model([], journals, [])
    assert not again.quarantine
    want = sorted((c["resource"], c["tx_ts"], c["op"], c["quad"]) for c in m.changes if "_:" not in "".join(
        str(v) for v in c["quad"]))
    got = sorted((c["resource"], c["tx_ts"], c["op"], c["quad"]) for c in again.changes if "_:" not in "".join(
        str(v) for v in c["quad"]))
    assert got == want
    assert len(again.changes) == len(m.changes)
    lines = sum(1 for d in docs for ln in d.body.split("\n") if ln[:2] in ("A ", "D "))
    assert lines == len(m.changes)
    assert again.live().keys() == m.live().keys()


def test_resource_activity(spark, case):
    folder, m = case
    days = {}
    for c in m.changes:
        k = (c["resource"], c["tx_ts"].date())
        tx = (c["src"], c["tx_ts"], c["seq"] if c["seq"] is not None else c["tx_line"], c.get("journal_path"))
        d = days.setdefault(k, [set(), 0, 0, 0])
        d[0].add(tx)
        d[1] += 1
        d[2] += c["op"] == "A"
        d[3] += c["op"] == "D"
    want = {(partition_of(r), r, day, len(v[0]), v[1], v[2], v[3]) for (r, day), v in days.items()}
    assert rows(jobs.resource_activity(spark, folder)) == want


def _accepted_change_messages(m):
    return {seq: msg for seq, msg in m.messages.items() if msg["topic"] in TOPICS and m.reason(msg) is None}


def test_filter_graph_and_flows(spark, case):
    folder, m = case
    graph = CONTAINMENT
    want = {(seq, pos, *q) for seq, (ok, _, qs) in m.decoded.items() if ok for q, pos in qs.items() if q[6] == graph}
    assert rows(jobs.filter_graph(spark, folder, graph), "seq", "pos", *QUADS) == want
    default_graph = {(seq, *q) for seq, (ok, _, qs) in m.decoded.items() if ok for q in qs if q[6] is None}
    assert rows(jobs.filter_graph(spark, folder, None), "seq", *QUADS) == default_graph
    accepted = _accepted_change_messages(m)
    for topic, job in [("membership-add", jobs.membership_add), ("containment-delete", jobs.containment_delete)]:
        want = {(seq, msg["key"], msg["value"], msg["ts"]) for seq, msg in accepted.items() if msg["topic"] == topic}
        assert rows(job(spark, folder)) == want


def test_change_rows_and_append_summary(spark, case):
    folder, m = case
    want = {(partition_of(c["resource"]), c["resource"], c["tx_ts"], c["seq"], c["op"], *c["quad"])
            for c in m.message_rows}
    assert rows(jobs.ingest_change_topics(spark, folder)) == want
    per_msg = Counter(c["seq"] for c in m.message_rows)
    summary = {(seq, partition_of(msg["key"]), msg["key"], msg["ts"], TOPICS[msg["topic"]][0], TOPICS[msg["topic"]][1],
                per_msg.get(seq, 0)) for seq, msg in _accepted_change_messages(m).items()}
    assert rows(jobs.append_changes(spark, folder)) == summary


def _tumbling(deliveries):
    groups = {}
    for seq, msg in deliveries:
        start = msg["ts"].replace(microsecond=0)
        g = groups.setdefault((msg["key"], start), [None, set()])
        if g[0] is None or (msg["ts"], seq) < (g[0][1]["ts"], g[0][0]):
            g[0] = (seq, msg)
        g[1].add(seq)
    return {(k, s, s + dt.timedelta(seconds=1), g[0][0], g[0][1]["value"], g[0][1]["ts"], len(g[1]))
            for (k, s), g in groups.items()}


def test_refresh_requests_and_notifications(spark, case):
    folder, m = case
    accepted = _accepted_change_messages(m)
    deliveries = [(r["seq"], r) for r in m.rows if r["seq"] in accepted]
    requests = _tumbling(deliveries)
    assert rows(jobs.coalesce_refresh_requests(spark, folder)) == requests
    known = m.resources()
    reqs = [(r[3], r[0], r[4]) for r in requests]
    reqs += [(seq, msg["key"], msg["value"]) for seq, msg in m.messages.items() if msg["topic"] == "cache-refresh"]
    want = set()
    for seq, key, value in reqs:
        if m.routable(key) and key in known and decode(value, str(seq))[0]:
            base = m.settings[partition_of(key)]["base_url"]
            url = base + key[5:] if key.startswith("repo:") else key
            want.add((key, url, "Update", seq))
    got = jobs.refresh_and_notify(spark, folder).collect()
    assert {(r.key, r.object_id, r.event_type, r.request_seq) for r in got} == want


def test_summaries(spark, case):
    folder, m = case
    meta = m.metadata()
    got = {r.resource: (r.interaction_model, list(r.types), r.inbox) for r in jobs.summarize_resources(spark, folder).collect()}
    assert got == {res: (v["interaction_model"], v["types"], v["inbox"]) for res, v in meta.items()}
    got = {r.resource: list(r.versions) for r in jobs.version_times(spark, folder).collect()}
    assert got == {res: v["versions"] for res, v in meta.items()}
