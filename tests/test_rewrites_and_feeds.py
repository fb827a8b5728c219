"""Takedowns, moves, corrections, containment faults and feeds, compared with brute force on the small and the odd tables."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter, defaultdict

import pytest

from quadcdc import jobs
from quadcdc.operators import corrections as corr
from quadcdc.operators import feed, replay
from quadcdc.plans import changelog as cl
from quadcdc.plans import cycles, rewrite
from quadcdc.plans import service as svc
from quadcdc.plans.store import Store
from tests.conftest import at, rows
from tests.model import CONTAINMENT, MEMBERSHIP, partition_of


@pytest.fixture(params=["small", "odd"])
def case(request, small_dir, odd_dir, small_model, odd_model):
    return (small_dir, small_model) if request.param == "small" else (odd_dir, odd_model)


def belongs(address, root):
    return address is not None and (address == root or address.startswith((root + "/", root + "#", root + "?")))


def addresses(c):
    s, p, o, kind, _, _, g = c["quad"]
    return [c["resource"], s, p, g, *([o] if kind == "iri" else [])]


def change_rows(changes):
    return Counter((partition_of(c["resource"]), c["resource"], c["tx_ts"], c["seq"], c["pos"], c["op"], *c["quad"]) for c in changes)


def stored(spark, folder, name):
    store = Store.create(spark, name)
    inputs = cl.open_inputs(spark, folder)
    svc.backfill(store, inputs)
    return store, inputs


def check_store(store, m, changes):
    """The snapshots and metadata of a rewritten store are those of a rebuild from its change rows."""
    assert Counter(map(tuple, jobs._stored_changes(store).collect())) == change_rows(changes)
    assert rows(store.read_table("snapshot").select(*replay.SNAPSHOT_COLUMNS)) == m.snapshot(changes)
    assert rows(store.read_table("resources"), "resource") == {(c["resource"],) for c in changes}


def test_erase_resources(spark, case):
    folder, m = case
    root = "repo:library/collections"
    old, _ = stored(spark, folder, "old")
    new = Store.create(spark, "new")
    rewrite.erase(old, new, root)
    check_store(new, m, [c for c in m.changes if not any(belongs(a, root) for a in addresses(c))])
    keys = {r.key for r in new.read_table("rejects").collect()}
    assert keys == {r.key for r in old.read_table("rejects").collect() if not belongs(r.key, root)}


def moved(c, old, new):
    def go(address):
        return new + address[len(old):] if belongs(address, old) else address

    s, p, o, kind, datatype, lang, g = c["quad"]
    return c | {"resource": go(c["resource"]), "quad": (go(s), go(p), go(o) if kind == "iri" else o, kind, datatype, lang, go(g))}


def test_move_resources(spark, case):
    folder, m = case
    old, inputs = stored(spark, folder, "old")
    new = Store.create(spark, "new")
    rewrite.move(old, new, "repo:lab", "repo:archive/lab", inputs.tenants)
    check_store(new, m, [moved(c, "repo:lab", "repo:archive/lab") for c in m.changes])


def member(seq, resource, target, topic="membership-add", seconds=None):
    quad = f"<{resource}> <http://www.w3.org/ns/ldp#member> <{target}> <{MEMBERSHIP}> .\n"
    return seq, topic, resource, quad, at(seq if seconds is None else seconds)


def test_moves_onto_taken_or_unknown_keys_fail(spark, tables):
    a, b = "repo:herbarium/a", "repo:herbarium/b"
    folder = tables([member(1, a, "x:1"), member(2, b, a), member(3, a + "2", a + "#part")])
    for target in (b, "repo:nowhere/a"):
        with pytest.raises(rewrite.MoveError):
            jobs.move_resources(spark, folder, a, target)
    got = rows(jobs.move_resources(spark, folder, a, "repo:herbarium/c"), "resource", "object")
    assert got == {("repo:herbarium/c", "x:1"), (b, "repo:herbarium/c"), (a + "2", "repo:herbarium/c#part")}


def last(changes, order):
    found = {}
    for c in changes:
        k = c["resource"], c["quad"]
        found[k] = max(found.get(k, c), c, key=order)
    return found


def test_arrival_order_conflicts(spark, case, tables):
    def expected(m):
        timed, arrived = last(m.message_rows, m.order), last(m.message_rows, lambda c: c["seq"])
        return {(partition_of(r), r, *q, t["op"] == "A", t["seq"], arrived[r, q]["seq"],
                 (t["tx_ts"] - arrived[r, q]["tx_ts"]) // dt.timedelta(microseconds=1))
                for (r, q), t in timed.items() if t["op"] != arrived[r, q]["op"]}

    folder, m = case
    assert rows(jobs.arrival_order_conflicts(spark, folder)) == expected(m)
    late = [member(1, "repo:herbarium/a", "x:1", seconds=5), member(2, "repo:herbarium/a", "x:1", "membership-delete", 3),
            member(3, "repo:herbarium/a", "x:2"), member(4, "repo:herbarium/a", "x:2", "membership-delete")]
    got = jobs.arrival_order_conflicts(spark, tables(late + late[:2])).collect()
    assert [(r.object, r.live, r.time_seq, r.arrival_seq, r.late_us) for r in got] == [("x:1", True, 1, 2, 2_000_000)]


def test_undo_changes(spark, case):
    folder, m = case
    start, end = dt.datetime(2026, 5, 6), dt.datetime(2026, 5, 7)
    sound = m.live([c for c in m.changes if not (partition_of(c["resource"]) == "library" and start <= c["tx_ts"] < end)])
    live = m.live()
    want = {(partition_of(r), r, "A" if q in sound[r] else "D", *q) for r in set(live) | set(sound) for q in live[r] ^ sound[r]}
    store, _ = stored(spark, folder, "undo")
    for _ in range(2):  # the second time as a retry
        assert rows(svc.undo(store, "undo", "library", "2026-05-06T00:00:00Z", "2026-05-07T00:00:00Z")) == want
    now = replay.live_quads(store.current_quads())
    assert rows(now) == {(partition_of(r), r, *q) for r, quads in sound.items() for q in quads}
    assert sorted(r.key for r in store.read_table("requests").collect()) == sorted({w[1] for w in want})
    assert corr.corrections(svc.read_changes(store), "library", "1999-01-01", "1999-01-02").isEmpty()


def faults(links):
    """Brute force: what each IRI reaches, step by step."""
    children, parents = defaultdict(set), defaultdict(set)
    for parent, iri in links:
        children[parent].add(iri)
        parents[iri].add(parent)
    reach = {}
    for start in set(children) | set(parents):
        seen, todo = set(), [start]
        while todo:
            new = children.get(todo.pop(), set()) - seen
            seen |= new
            todo += new
        reach[start] = seen
    found = set()
    for iri in parents:
        cycle = min(x for x in reach[iri] if iri in reach[x]) if iri in reach[iri] else None
        if len(parents[iri]) > 1 or cycle:
            found.add((iri, len(parents[iri]), cycle))
    return found


def test_containment_faults(spark, case):
    folder, m = case
    links = {(r, q[2]) for r, quads in m.live().items() for q in quads if q[6] == CONTAINMENT and q[3] == "iri"}
    assert rows(jobs.containment_faults(spark, folder)) == faults(links)


def test_cycles_of_any_length(spark):
    """A long cycle with a chain into and out of it, loops, linked cycles, and random links."""
    r = random.Random(3)
    links = {(f"a{i}", f"a{(i + 1) % 70}") for i in range(70)} | {(f"in{i}", f"in{i + 1}") for i in range(30)} | {("in30", "a5")}
    links |= {("a9", "out"), ("out", "deep"), ("s", "s"), ("s", "t"), ("b1", "b2"), ("b2", "b1"), ("b2", "c1"), ("c1", "c2"), ("c2", "c1"), ("c2", "c2")}
    links |= {(f"r{r.randrange(60)}", f"r{r.randrange(60)}") for _ in range(75)}
    for some in (links, set()):
        table = spark.createDataFrame(sorted(some), "parent string, iri string")
        assert rows(cycles.containment_faults(table, Store.create(spark, "cycles"))) == faults(some)


def test_change_feed(spark, case):
    folder, m = case
    events = {r.source_seq: r for r in jobs.build_notifications(spark, folder).collect()}
    want = {(i + 1, i // 100 + 1, seq, events[seq].object_id, "Update", m.messages[seq]["ts"]) for i, seq in enumerate(sorted(events))}
    got = jobs.change_feed(spark, folder, page_size=100)
    assert rows(got) == want
    entries = feed.numbered(jobs.build_notifications(spark, folder), 100, block=7)
    assert rows(entries, "position", "source_seq") == {(w[0], w[2]) for w in want}
    last_page = max(w[1] for w in want)
    pages = {r.page: json.loads(r.json) for r in feed.page_documents(entries, "urn:f", last_page).collect()}
    assert set(pages) == set(range(1, last_page + 1))
    for n, page in pages.items():
        assert (page.get("prev"), page.get("next")) == (f"urn:f/pages/{n - 1}" if n > 1 else None, f"urn:f/pages/{n + 1}" if n < last_page else None)
        assert page["orderedItems"] == [json.loads(events[seq].value) for seq in sorted(events)[(n - 1) * 100:n * 100]]
    entry = json.loads(feed.entry_document(spark, "urn:f", len(events), last_page).first().json)
    assert (entry["totalItems"], entry["last"]) == (len(events), f"urn:f/pages/{last_page}")


def test_deliver_to_inboxes(spark, case):
    folder, m = case
    inboxes = {r: x["inbox"] for r, x in m.metadata().items() if x["inbox"] is not None}
    want = {(r.request_seq, inboxes[r.key], r.key, r.object_id, r.value)
            for r in jobs.refresh_and_notify(spark, folder).collect() if r.key in inboxes}
    assert want
    assert rows(jobs.deliver_to_inboxes(spark, folder)) == want


def test_all_of_them_take_empty_tables(spark, tables):
    folder = tables()
    for job in (jobs.erase_resources, jobs.move_resources, jobs.undo_changes, jobs.arrival_order_conflicts,
                jobs.containment_faults, jobs.change_feed, jobs.deliver_to_inboxes):
        assert job(spark, folder).isEmpty(), job.__name__
