"""Behaviour cases on tiny tables built by each test (payloads and keys are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from quadcdc import jobs
from quadcdc.operators import coalesce as co
from quadcdc.operators.routing import SettingsError
from quadcdc.plans import changelog as cl
from quadcdc.plans import service as svc
from quadcdc.plans.store import Store
from tests.conftest import at, rows

R = "repo:herbarium/sheet-12"
LDP = "http://www.w3.org/ns/ldp#"
MEMBER = f"<{R}> <{LDP}member> <{R}/leaf> <{LDP}PreferMembership> ."
CONTAINER = f"<{R}> <{LDP}contains> <{R}/leaf> <{LDP}PreferContainment> ."
TRUNCATED = CONTAINER[: CONTAINER.index("PreferCont") + 4]


def child(n, graph="PreferContainment"):
    return f"<{R}> <{LDP}contains> <{R}/{n}> <{LDP}{graph}> ."


def live_objects(spark, folder):
    return {r.object for r in jobs.replay_changes(spark, folder).collect()}


def test_forwarding_of_the_four_flows(spark, tables):
    folder = tables([
        (1, "membership-add", R, MEMBER, at(0)),
        (2, "membership-delete", R, MEMBER, at(1)),
        (3, "containment-add", R, CONTAINER, at(2)),
        (4, "containment-delete", R, CONTAINER, at(3)),
    ])
    assert rows(jobs.membership_add(spark, folder), "seq", "value") == {(1, MEMBER)}
    assert rows(jobs.membership_delete(spark, folder), "seq") == {(2,)}
    assert rows(jobs.containment_add(spark, folder), "seq") == {(3,)}
    assert rows(jobs.containment_delete(spark, folder), "seq") == {(4,)}


def test_rejects_and_their_order(spark, tables):
    folder = tables([
        (1, "containment-add", "repo:foo/resource", CONTAINER, at(0)),
        (2, "containment-delete", R, TRUNCATED, at(1)),
        (3, "cache-refresh", "repo:herbarium/sheet-13", None, at(2)),
        (4, "containment-add", None, CONTAINER, at(3)),
        (5, "containment-add", "no-colon", CONTAINER, at(4)),
        (6, "containment-add", "https://elsewhere.example/herbarium/sheet-12", CONTAINER, at(5)),
        (7, "containment-add", R, CONTAINER + "\nnot a statement", at(6)),
        (8, "containment-add", R, None, at(7)),
        (9, "containment-add", R, "", at(8)),
        (10, "containment-add", R, "# comments only\n", at(9)),
        (11, "cache-refresh", R, CONTAINER, at(10)),
    ])
    got = {r.seq: r.reason for r in jobs.split_rejects(spark, folder).collect()}
    assert got == {
        1: "unknown_partition", 2: "malformed_payload", 3: "null_payload", 4: "bad_key", 5: "bad_key",
        6: "unknown_partition", 7: "malformed_payload", 8: "null_payload", 9: None, 10: None,
        11: "unknown_resource",
    }


def test_replay_rules(spark, tables):
    other = "repo:herbarium/other"
    folder = tables([
        (1, "containment-add", R, child("a"), at(0)),
        (2, "containment-delete", R, child("a"), at(1)),
        (3, "containment-add", R, child("a"), at(2)),
        (4, "containment-add", R, child("b"), at(3)),
        (5, "containment-add", R, child("b"), at(4)),
        (6, "containment-delete", R, child("b"), at(5)),
        (7, "containment-delete", R, child("c"), at(6)),
        (8, "containment-add", other, child("d"), at(7)),
        (9, "containment-add", R, child("d"), at(8)),
        (10, "containment-delete", other, child("d"), at(9)),
        (11, "membership-add", R, child("e"), at(10)),
    ])
    per_resource = {(r.resource, r.object) for r in jobs.replay_changes(spark, folder).collect()}
    assert per_resource == {(R, f"{R}/a"), (R, f"{R}/d")}


def test_delete_wins_an_exact_tie(spark, tables):
    header = 'H modified "2020-01-01T00:00:00Z"^^<http://www.w3.org/2001/XMLSchema#dateTimeStamp> .'
    later = "\n".join([header, "TX .", f"A {child('x')}", "TC .", header, "TX .", f"D {child('x')}",
                        f"A {child('x')}", "TC ."])
    folder = tables(journals=[("/j/1", R, later)])
    assert live_objects(spark, folder) == {f"{R}/x"}
    added = "\n".join([header, "TX .", f"A {child('t')}", "TC ."])
    deleted = "\n".join([header, "TX .", f"D {child('t')}", "TC ."])
    folder = tables(journals=[("/j/a", R, added), ("/j/b", R, deleted)])
    assert live_objects(spark, folder) == set()
    folder = tables(messages=[(1, "containment-add", R, child("y"), at(0)),
                              (1, "containment-add", R, child("y"), at(0))])
    assert live_objects(spark, folder) == {f"{R}/y"}


def journal(*transactions):
    """A journal of (time, lines) transactions, each line with its operation."""
    return "".join(
        f'H modified "{t}"^^<http://www.w3.org/2001/XMLSchema#dateTimeStamp> .\nTX .\n' + "".join(f"{x}\n" for x in lines) + "TC .\n"
        for t, lines in transactions)


def test_snapshot_and_metadata_of_a_described_container(spark, tables):
    """A container that is described, renamed, given an inbox and two children, one of which goes again."""
    rdf, rns = "http://www.w3.org/1999/02/22-rdf-syntax-ns#", "http://repo.example.org/ns#"
    user, label = f"<{rns}PreferUserManaged> .", f"<{R}> <http://www.w3.org/2004/02/skos/core#prefLabel>"
    body = journal(
        ("2021-03-04T08:00:00Z", [f"A <{R}> <{rdf}type> <{LDP}BasicContainer> <{rns}PreferServerManaged> .",
                                  f'A {label} "Betula"@la {user}']),
        ("2021-03-09T17:30:20Z", [f'D {label} "Betula"@la {user}', f'A {label} "Betula pendula"@la {user}',
                                  f"A <{R}> <{rdf}type> <https://plants.example/terms/Specimen> {user}"]),
        ("2021-04-01T06:15:00Z", [f"A <{R}> <{LDP}inbox> <https://plants.example/letters> {user}",
                                  f"A <{R}/box> <{rdf}type> <https://plants.example/terms/Box> {user}"]),
        ("2021-05-20T12:00:00Z", [f"A {child('leaf')}", f"A {child('bark')}"]),
        ("2021-05-21T12:00:00.25Z", [f"D {child('bark')}"]),
    )
    folder = tables(journals=[("/data/herbarium/12.rdfp", R, body)])
    snap = rows(jobs.backfill_resources(spark, folder), "subject", "predicate", "object")
    assert len(snap) == 7
    assert {o for _, p, o in snap if p.endswith(("prefLabel", "contains", "modified"))} == {
        "Betula pendula", f"{R}/leaf", "2021-05-21T12:00:00.250000Z"}
    (meta,) = jobs.resource_metadata(spark, folder).collect()
    assert (meta.interaction_model, list(meta.types), meta.inbox) == (
        f"{LDP}BasicContainer", ["https://plants.example/terms/Specimen"], "https://plants.example/letters")
    assert meta.modified == dt.datetime(2021, 5, 21, 12, 0, 0, 250_000)
    assert list(meta.versions) == [dt.datetime(2021, 3, 4, 8), dt.datetime(2021, 3, 9, 17, 30, 20), dt.datetime(2021, 4, 1, 6, 15)]


@pytest.mark.parametrize(("stray", "quarantined"), [("TC .", set()), ("TA .", set()), ("TX .", {"bad_line"})])
def test_a_stray_marker_costs_no_later_transaction(spark, tables, stray, quarantined):
    good = [journal((f"2021-01-0{i}T00:00:00Z", [f"A {child(i)}"])) for i in range(1, 5)]
    if stray == "TX .":  # inside the second transaction
        good[1] = good[1].replace("TC .", "TX .\nTC .")
    else:  # between the first two
        good[0] += stray + "\n"
    folder = tables(journals=[("/j", R, "".join(good))])
    lost = {f"{R}/2"} if quarantined else set()
    assert rows(jobs.import_patches(spark, folder), "object") == {(f"{R}/{i}",) for i in range(1, 5)} - {(x,) for x in lost}
    assert {r.reason for r in jobs.journal_quarantine(spark, folder).collect()} == quarantined


@pytest.mark.parametrize("separator", ["\x85", "\u2028", "\u2029"])
def test_only_line_feeds_end_a_line(spark, tables, separator):
    literal = f'<{R}> <{LDP}contains> "a{separator}b" <{LDP}PreferContainment> .'
    folder = tables([
        (1, "containment-add", R, f"{child(1)} # note{separator}more", at(0)),
        (2, "containment-add", R, literal, at(1)),
        (3, "containment-add", R, child(3) + separator, at(2)),
    ])
    assert {r.seq for r in jobs.decode_quads(spark, folder).collect()} == {1, 2}
    assert f"a{separator}b" in live_objects(spark, folder)


def test_stored_state_without_change_messages(spark, tables):
    folder = tables(journals=[("/j", R, journal(("2021-01-01T00:00:00Z", [f"A {child(1)}"])))])
    want = rows(jobs.backfill_resources(spark, folder))
    assert rows(jobs.upsert_snapshots(spark, folder)) == want == rows(jobs.compact_snapshots(spark, folder))


def test_transactions_are_cut_out_of_a_journal_within_its_row(spark, tables):
    stray = "TC .\nTA .\n"
    first = journal(("2021-01-01T00:00:00Z", [f"A {child(1)}", "", f"A {child(1)}", f"D {child(1)}"]))
    nested = journal(("2021-01-02T00:00:00Z", [f"A {child(2)}", "TX .", f"A {child(3)}"]))
    last = journal(("2021-01-03T00:00:00Z", [f"A {child(4)}"]))
    folder = tables(journals=[("/j", R, stray + first + stray + nested + last), ("/none", R, ""), ("/text", R, "TC .\nno journal")])
    got = jobs.import_patches(spark, folder)
    assert "Exchange" not in got._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.pos, r.op, r.tx_ts.day) for r in got.collect()) == [(5, "A", 1), (8, "D", 1), (20, "A", 3)]
    assert [(r.tx_line, r.reason) for r in jobs.journal_quarantine(spark, folder).collect()] == [(13, "bad_line")]


def test_journal_quarantine_reasons(spark, tables):
    h = 'H modified "{}"^^<http://www.w3.org/2001/XMLSchema#dateTimeStamp> .'
    body = "\r\n".join([
        h.format("2020-01-01T00:00:00Z"), "TX .", f"A {child(1)}", "TA .",
        h.format("2020-13-41T25:61:00Z"), "TX .", f"A {child(2)}", "TC .",
        "TX .", f"A {child(3)}", "TC .",
        h.format("2020-01-02T00:00:00Z"), "TX .", f"A {child(4)}", "A <broken", "TC .",
        h.format("2020-01-03T00:00:00Z"), "TX .", f"A {child(5)}", f"A {child(5)}", "", "TC .",
        h.format("2020-01-04T00:00:00Z"), "TX .", f"A {child(6)}",
    ])
    folder = tables(journals=[("/j", R, body), ("/orphan", None, body)])
    got = rows(jobs.journal_quarantine(spark, folder))
    defects = [(2, "aborted"), (6, "bad_header"), (9, "bad_header"), (13, "bad_line"), (24, "unterminated")]
    assert got == {(path, *d) for path in ("/j", "/orphan") for d in defects} | {("/orphan", None, "no_resource")}
    imported = rows(jobs.import_patches(spark, folder), "pos", "op", "object")
    assert imported == {(19, "A", f"{R}/5")}


def test_settings_must_be_consistent(spark, tables):
    folder = tables(messages=[(1, "containment-add", R, CONTAINER, at(0))],
                    settings=[("herbarium", "/d", "https://plants.example/"), ("seedbank", "/d2", None)])
    problems = {r.partition: r.problem for r in jobs.validate_partition_settings(spark, folder).collect()}
    assert problems == {"herbarium": None, "seedbank": "missing_base_url"}
    with pytest.raises(SettingsError):
        jobs.route_storage(spark, folder)
    folder = tables(settings=[("a", "/d", "http://x/"), ("a", "/e", "http://y/")])
    with pytest.raises(SettingsError):
        jobs.replay_changes(spark, folder)


def test_routing_and_public_urls(spark, tables):
    folder = tables(
        messages=[
            (1, "cache-refresh", R, None, at(0)),
            (2, "cache-refresh", "alt:herbarium/sheet-12", None, at(1)),
            (3, "cache-refresh", "https://elsewhere.example/herbarium/sheet-12", None, at(2)),
            (4, "cache-refresh", " repo:herbarium/x", None, at(3)),
            (5, "cache-refresh", "repo:Repository/x", None, at(4)),
        ])
    got = rows(jobs.external_iri(spark, folder), "key", "public_url")
    assert got == {(R, "https://plants.example/herbarium/sheet-12"),
                   ("alt:herbarium/sheet-12", "alt:herbarium/sheet-12"),
                   (" repo:herbarium/x", " repo:herbarium/x")}
    assert rows(jobs.route_storage(spark, folder), "seq") == {(1,), (2,), (4,)}


def test_notifications_need_a_valid_payload(spark, tables):
    folder = tables(messages=[
        (1, "cache-refresh", R, MEMBER, at(0)),
        (2, "cache-refresh", R, TRUNCATED, at(1)),
        (3, "cache-refresh", "alt:herbarium/sheet-12", CONTAINER, at(2)),
        (4, "cache-refresh", "https://elsewhere.example/herbarium/sheet-12", CONTAINER, at(3)),
        (5, "cache-refresh", R, "", at(4)),
    ])
    got = {r.source_seq: r for r in jobs.build_notifications(spark, folder).collect()}
    assert set(got) == {1, 3, 5}
    assert "https://plants.example/herbarium/sheet-12" in got[1].value
    assert got[3].object_id == "alt:herbarium/sheet-12"
    again = {r.source_seq: r.value for r in jobs.build_notifications(spark, folder).collect()}
    assert again == {k: v.value for k, v in got.items()}


def test_custom_events_drop_messages_without_quads(spark, tables):
    folder = tables(messages=[(1, "containment-add", R, CONTAINER, at(0)), (2, "cache-refresh", R, "", at(1)),
                              (3, "containment-add", R, TRUNCATED, at(2))])
    got = rows(jobs.custom_event_format(spark, folder), "key", "source_seq", "value")
    assert got == {(R, 1, "https://plants.example/herbarium/sheet-12 1")}


def test_merged_state_keeps_what_later_changes_decided(spark, tables):
    """A deletion stays in force after merging, also against an older addition that arrives late."""
    def messages(*rows):
        inputs = cl.open_inputs(spark, tables(messages=rows))
        return inputs.messages(), inputs.tenants

    store = Store.create(spark, "merge")
    svc.upsert(store, "a", *messages((1, "containment-add", R, child(1), at(1)), (2, "containment-add", R, child(2), at(1))))
    svc.upsert(store, "b", *messages((3, "containment-delete", R, child(1), at(5))))
    before = rows(store.current_snapshot())
    store.compact()
    assert store.part_count() == 1 and rows(store.current_snapshot()) == before
    svc.upsert(store, "late", *messages((4, "containment-add", R, child(1), at(3))))
    assert store.part_count() == 2 and rows(store.current_snapshot()) == before
    store.compact()
    assert store.part_count() == 1 and rows(store.current_snapshot()) == before
    assert [r.modified for r in store.current_resources().collect()] == [at(5).replace(tzinfo=None)]


def test_tumbling_windows_split_at_boundaries(spark, tables):
    folder = tables(messages=[
        (1, "containment-add", R, child(1), at(0.5)),
        (2, "containment-add", R, child(2), at(0.9)),
        (3, "containment-add", R, child(3), at(1.0)),
        (4, "containment-add", R, child(4), at(1.2)),
        (4, "containment-add", R, child(4), at(1.2)),
    ])
    got = rows(jobs.coalesce_tumbling(spark, folder), "window_start", "seq", "messages")
    assert got == {(at(0).replace(tzinfo=None), 1, 2), (at(1).replace(tzinfo=None), 3, 2)}
    assert len(jobs.coalesce_bypass(spark, folder).collect()) == 5
    requests = jobs.coalesce_refresh_requests(spark, folder, window_seconds=0).collect()
    assert len(requests) == 5 and all(r.window_start is None and r.messages == 1 for r in requests)


def test_late_rows_are_dropped_but_still_recorded(spark, tables):
    folder = tables(messages=[
        (1, "containment-add", R, child(1), at(10)),
        (2, "containment-add", R, child(2), at(20)),
        (3, "containment-add", R, child(3), at(5)),
        (4, "containment-add", R, child(4), at(20.5)),
    ])
    got = rows(jobs.drop_late(spark, folder), "seq", "messages")
    assert got == {(1, 1), (2, 2)}
    assert f"{R}/3" in live_objects(spark, folder)


def test_refresh_rebuilds_only_known_routable_resources(spark, tables):
    folder = tables(messages=[
        (1, "containment-add", R, child(1), at(0)),
        (2, "cache-refresh", R, None, at(1)),
        (3, "cache-refresh", "repo:herbarium/never", None, at(2)),
        (4, "cache-refresh", "repo:elsewhere/x", None, at(3)),
    ])
    snap = jobs.refresh_snapshots(spark, folder).collect()
    assert {r.resource for r in snap} == {R} and len(snap) == 2
    assert rows(jobs.known_resources(spark, folder), "seq") == {(2,)}
    events = jobs.refresh_and_notify(spark, folder).collect()
    assert [(e.request_seq, e.object_id) for e in events] == [(1, "https://plants.example/herbarium/sheet-12")]


def test_outputs_of_a_decoded_batch_are_split_anew(spark, tables):
    """However few partitions a batch comes in, its outputs read it in as many as its size asks for."""
    folder = tables([(i, "containment-add", R, child(i), at(i)) for i in range(1, 500)])
    inputs = cl.open_inputs(spark, folder)
    partitions = {}

    class Watched(Store):
        def write_batch(self, table, batch, df):
            if table == "dirty":
                partitions[table] = df.rdd.getNumPartitions()
            super().write_batch(table, batch, df)

    store = Watched.create(spark, "watched")
    kept = os.listdir(os.path.dirname(store.root))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        dirty = svc.apply_changes(store, "b", inputs.messages().coalesce(1), inputs.tenants)
        assert dirty.count() == 499
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert partitions["dirty"] > 1
    left = set(os.listdir(os.path.dirname(store.root))) - set(kept)
    assert left == {os.path.basename(store.root)}  # what was written for the outputs alone is gone


def test_late_messages_are_found_in_many_tasks(spark):
    n = 300_000
    messages = spark.range(n).select(
        F.col("id").alias("seq"), F.lit(R).alias("key"), F.lit("").alias("value"), F.timestamp_seconds("id").alias("ts"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        flagged = co.late_messages(messages).groupBy(F.spark_partition_id()).agg(
            F.count("*").alias("rows"), F.count_if("late").alias("late")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(r["rows"] for r in flagged) == n and not any(r["late"] for r in flagged)
    assert max(r["rows"] for r in flagged) < n
