"""Streaming queries: any cut into micro-batches, and a stop and restart, give the batch answer."""

from __future__ import annotations

import datetime as dt
import os
import time

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quadcdc import jobs
from quadcdc.operators import replay
from quadcdc.plans import changelog as cl
from quadcdc.plans import service as svc
from quadcdc.plans.store import Store
from quadcdc.sources.sinks import TopicSink
from quadcdc.sources.tables import MESSAGE_SCHEMA, TopicSource
from quadcdc.streaming import service as stream
from quadcdc.streaming.windows import PANE_SCHEMA, earliest_of_keys, start_coalescing
from tests.conftest import MESSAGE_TYPE, at, rows
from tests.model import CONTAINMENT


def split_messages(src_dir: str, dst, parts: int) -> str:
    """Copy the input tables, cutting the messages into ``parts`` files in arrival order."""
    dst.mkdir()
    table = pq.read_table(os.path.join(src_dir, "topic_messages.parquet"))
    folder = dst / "topic_messages.parquet"
    folder.mkdir()
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), folder / f"part-{i:03d}.parquet")
    for name in ("journals", "partition_settings"):
        pq.write_table(pq.read_table(os.path.join(src_dir, f"{name}.parquet")), dst / f"{name}.parquet")
    return str(dst)


def test_service_survives_restart_and_batch_cuts(spark, small_dir, tmp_path):
    folder = split_messages(small_dir, tmp_path / "cut", 4)
    inputs = cl.open_inputs(spark, folder)
    store = Store.create(spark, "restart")
    first = stream.start_ingest(inputs, store, max_files_per_trigger=1)
    first.processAllAvailable()
    first.stop()
    stream.run_service(inputs, store, window_seconds=1, max_files_per_trigger=1)
    stream.run_service(inputs, store, window_seconds=1, max_files_per_trigger=1)
    expected = rows(jobs.backfill_resources(spark, small_dir))
    assert rows(jobs._snapshot_columns(store.current_snapshot())) == expected


def test_members_stream_in_many_batches(spark, small_dir, tmp_path):
    folder = split_messages(small_dir, tmp_path / "members", 5)
    inputs = cl.open_inputs(spark, folder)
    members = Store.create(spark, "members-test")
    stream.start_members(inputs, members, max_files_per_trigger=1).awaitTermination()
    got = rows(replay.live_quads(members.current_quads()).drop("partition"))
    want = rows(jobs.current_members(spark, small_dir).drop("partition"))
    assert got == want
    assert members.part_count() == 5


def test_read_and_write_messages_keep_every_row(spark, small_dir):
    batch = rows(cl.open_inputs(spark, small_dir).messages())
    assert rows(jobs.read_messages(spark, small_dir)) == batch
    assert rows(jobs.read_messages(spark, small_dir, ["cache-refresh"])) == {r for r in batch if r[0] == "cache-refresh"}
    published = jobs.write_messages(spark, small_dir).collect()
    refresh = {(r[4], r[1], r[2]) for r in batch if r[0] == "cache-refresh"}
    assert {(r.seq, r.key, r.value) for r in published} == refresh
    assert len(published) == len({r[0] for r in refresh})


def changes_every_ten_seconds(key: str, n: int) -> list[tuple]:
    """Made-up messages for one key, each adding a child."""
    return [(i, "containment-add", key, f"<{key}> <http://www.w3.org/ns/ldp#contains> <{key}/{i}> <{CONTAINMENT}> .\n",
             at(10 * i)) for i in range(n)]


@pytest.mark.parametrize("seconds,notifications", [(1, 6), (3600, 1), (0, 6)])
def test_service_notifies_once_per_key_and_window(spark, tables, seconds, notifications):
    inputs = cl.open_inputs(spark, tables(changes_every_ten_seconds("repo:herbarium/ferns", 6)))
    store = stream.run_service(inputs, Store.create(spark, "windows"), seconds)
    assert store.read_table("notifications").count() == notifications
    assert store.current_snapshot().count() == 7


def test_event_time_refresh_keeps_direct_requests_and_folds_each_batch_once(spark, tables):
    key = "repo:herbarium/ferns"
    messages = changes_every_ten_seconds(key, 6) + [(90, "cache-refresh", key, "", at(0))]
    inputs = cl.open_inputs(spark, tables(messages))
    store = Store.create(spark, "event-time")
    stream.start_ingest(inputs, store).awaitTermination()
    stream.start_refresh_event_time(inputs, store, window_seconds=1).awaitTermination()
    sent = store.read_table("notifications")
    assert sent.count() == 6  # the last window stays open; the direct request comes beside the five closed ones
    assert store.batches("state") == store.batches("changes")
    assert store.current_snapshot().count() == 7


def test_event_time_windows_keep_late_rows_of_open_windows(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    # Made-up arrivals: 20 s comes after 50 s, while the window [0, 60) is open, and once more as a copy.
    for i, (seq, second) in enumerate([(1, 50), (2, 20), (2, 20), (3, 130), (4, 300)]):
        path = src / f"part-{i}.parquet"
        row = dict(seq=seq, topic="containment-add", key="a", value="", ts=at(second))
        pq.write_table(pa.Table.from_pylist([row], schema=MESSAGE_TYPE), path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
    source = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(str(src))
    out = str(tmp_path / "out")
    start_coalescing(source, out, str(tmp_path / "ckpt"), window_seconds=60).awaitTermination()
    assert rows(spark.read.parquet(out), "seq", "messages") == {(2, 2), (3, 1)}


def test_event_time_windows_drop_rows_of_closed_windows(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

    def batch(i, rows):
        recs = [dict(seq=s, topic="containment-add", key=k, value=f"v{s}", ts=t0 + dt.timedelta(seconds=sec))
                for s, k, sec in rows]
        path = src / f"part-{i}.parquet"
        pq.write_table(pa.Table.from_pylist(recs, schema=MESSAGE_TYPE), path)
        # The file source takes files in modification order; make that order explicit.
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))

    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    stream = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(str(src))
    # Made-up arrivals: key a twice in window [0,1), b in [1,2); then a row for the closed
    # window [0,1) arrives after the watermark moved to 5 s; the last row only moves time on.
    batch(0, [(1, "a", 0.2), (2, "a", 0.7), (3, "b", 1.5), (3, "b", 1.5)])
    batch(1, [(4, "c", 5.0)])
    batch(2, [(5, "a", 0.9)])
    batch(3, [(6, "d", 9.0)])
    query = start_coalescing(stream, out, ckpt, window_seconds=1, lateness_seconds=0)
    query.awaitTermination()
    dropped = sum(op.get("numRowsDroppedByWatermark", 0)
                  for p in query.recentProgress for op in p.get("stateOperators", []))
    got = {(r.key, r.seq, r.messages) for r in spark.read.parquet(out).collect()}
    assert got == {("a", 1, 2), ("b", 3, 1), ("c", 4, 1)}
    assert dropped >= 1


def test_both_queries_run_at_once_and_survive_a_stop(spark, small_dir, tmp_path):
    folder = split_messages(small_dir, tmp_path / "live", 4)
    inputs = cl.open_inputs(spark, folder)
    store = Store.create(spark, "live")
    svc.import_and_fold(store, inputs.journals())
    queries = [stream.start_refresh(inputs, store, processing_seconds=0),
               stream.start_ingest(inputs, store, processing_seconds=0, max_files_per_trigger=1)]
    while len(store.batches("state")) < 2:  # the refresh query folds what the other one has announced
        assert all(q.isActive for q in queries)
        time.sleep(0.1)
    for q in queries:
        q.stop()
    stream.run_service(inputs, store, max_files_per_trigger=1)
    assert rows(jobs._snapshot_columns(store.current_snapshot())) == rows(jobs.backfill_resources(spark, small_dir))
    sent = store.read_table("notifications")
    assert sent.count() == sent.select("request_seq", "batch").distinct().count() > 0
    assert sent.select("request_seq", "value").distinct().count() == sent.select("request_seq").distinct().count()


def test_a_new_checkpoint_overwrites_no_changes(spark, tables):
    first, second = (changes_every_ten_seconds(f"repo:herbarium/{name}", 3) for name in ("ferns", "mosses"))
    store = Store.create(spark, "checkpoints")
    for name, messages in (("ingest", first), ("ingest", second)):
        stream.start_ingest(cl.open_inputs(spark, tables([(m[0] + 10 * (messages is second), *m[1:]) for m in messages])),
                            Store(spark, store.root), name).awaitTermination()
        os.rename(store.path("_checkpoints"), store.path(f"_old-{len(store.batches('changes'))}"))
    assert store.read_table("changes").count() == 6 and len(store.batches("changes")) == 2


def test_topics_come_from_any_file_format_and_go_to_any(spark, small_dir, tmp_path):
    want = rows(cl.open_inputs(spark, small_dir).messages())
    for kind, options in (("parquet", {}), ("json", {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})):
        path = str(tmp_path / kind)
        spark.read.parquet(f"{small_dir}/topic_messages.parquet").write.format(kind).options(**options).save(path)
        inputs = cl.open_inputs(spark, small_dir, TopicSource(path, kind, options))
        assert rows(inputs.messages()) == want
        out = str(tmp_path / f"sent-{kind}")
        store = stream.run_service(inputs, Store.create(spark, kind), sink=TopicSink(out, kind))
        assert rows(jobs._snapshot_columns(store.current_snapshot())) == rows(jobs.backfill_resources(spark, small_dir))
        sent = spark.read.format(kind).load(out)
        assert sent.count() == sent.select("record_id").distinct().count() == store.read_table("notifications").count()


def test_a_retried_refresh_sends_nothing_twice(spark, tables):
    key = "repo:herbarium/ferns"
    inputs = cl.open_inputs(spark, tables(changes_every_ten_seconds(key, 3)))
    store = Store.create(spark, "retry")
    dirty = svc.apply_changes(store, "a", inputs.messages(), inputs.tenants)
    requests = svc.coalesced_requests(dirty, 1)
    sent = [rows(svc.refresh_and_notify(store, "r", requests, inputs.tenants, ["a"])) for _ in range(2)]
    assert sent[0] == sent[1] == rows(store.read_table("notifications").drop("batch")) and len(sent[0]) == 3


def test_refresh_requests_are_read_from_files_that_go_afterwards(spark, tables, monkeypatch, capsys):
    inputs = cl.open_inputs(spark, tables([(i, "cache-refresh", "repo:herbarium/ferns", "", at(i)) for i in range(3)]))
    store = Store.create(spark, "direct")
    for table in ("dirty", "announced"):
        os.makedirs(store.path(table))
    counts, kept = [], set(os.listdir(os.path.dirname(store.root)))

    def seen(store, batch, requests, tenants, changed):
        counts.append(requests.count())
        requests.explain()

    monkeypatch.setattr(svc, "refresh_and_notify", seen)
    stream.start_refresh(inputs, store).awaitTermination()
    plan = capsys.readouterr().out
    assert counts == [3] and "FileScan parquet" in plan and "InMemoryTableScan" not in plan
    assert set(os.listdir(os.path.dirname(store.root))) == kept


def test_panes_fire_after_their_delay(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()

    def arrive(i, *messages):
        recs = [dict(seq=seq, topic="containment-add", key=key, value=None, ts=at(second)) for seq, key, second in messages]
        pq.write_table(pa.Table.from_pylist(recs, schema=MESSAGE_TYPE), src / f"part-{i}.parquet")

    arrive(0, (2, "a", 5), (1, "a", 5), (3, "b", 1))
    store = Store.create(spark, "panes")
    source = spark.readStream.schema(MESSAGE_SCHEMA).parquet(str(src))
    query = stream.start_panes(source, store, delay_seconds=4)

    def fired(n):
        deadline = time.monotonic() + 60
        while time.monotonic() < deadline:
            found = rows(spark.read.schema(PANE_SCHEMA).parquet(store.path("requests"))) if os.path.exists(store.path("requests")) else ()
            if len(found) >= n:
                return found
            time.sleep(0.2)
        raise AssertionError(query.lastProgress)

    first = fired(2)
    arrive(1, (4, "a", 0))
    third, = fired(3) - first
    query.stop()
    assert {(r[0], r[1], r[4]) for r in first} == {("a", 1, 2), ("b", 3, 1)} and third[:2] == ("a", 4)
    assert all(r[6] - r[5] >= dt.timedelta(seconds=4) for r in [*first, third])


def test_messages_of_a_key_are_combined_before_they_are_dealt():
    columns = ["key", "seq", "value", "ts"]
    batches = [pd.DataFrame([("a", 3, "x", 5), ("a", 1, None, 5), ("b", 2, "y", 1), ("a", 4, "z", 9)], columns=columns),
               pd.DataFrame([("a", 5, "w", 2)], columns=columns), pd.DataFrame([], columns=columns)]
    got = [{tuple(r) for r in b.astype(object).itertuples(index=False)} for b in earliest_of_keys(batches)]
    assert got == [{("a", 1, None, 5, 3), ("b", 2, "y", 1, 1)}, {("a", 5, "w", 2, 1)}, set()]


def test_panes_of_the_dirty_stream(spark, small_dir):
    got = jobs.coalesce_triggered(spark, small_dir).collect()
    accepted = jobs.union_changes(spark, small_dir)
    assert {r.key for r in got} == {r.key for r in accepted.select("key").distinct().collect()}
    assert sum(r.deliveries for r in got) == accepted.count()


def test_members_stream_equals_the_batch_answer(spark, small_dir):
    assert rows(jobs.stream_current_members(spark, small_dir)) == rows(jobs.current_members(spark, small_dir))
