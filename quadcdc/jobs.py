"""Runnable jobs: each takes a Spark session and the folder holding the input tables.

The folder holds ``topic_messages``, ``journals`` and ``partition_settings``
as Parquet.  Every job checks the tenant settings before reading messages,
and returns a DataFrame; jobs that maintain stored tables write them under
the session's checkpoint folder first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadcdc.functions.keys import partition_of as partition_of_key
from quadcdc.functions.keys import public_url
from quadcdc.operators import coalesce as co
from quadcdc.operators import corrections as corr
from quadcdc.operators import export as ex
from quadcdc.operators import feed
from quadcdc.operators import history
from quadcdc.operators import journals as jr
from quadcdc.operators import messages as msg
from quadcdc.operators import notify as nt
from quadcdc.operators import rebuilds
from quadcdc.operators import replay
from quadcdc.operators import routing as rt
from quadcdc.plans import changelog as cl
from quadcdc.plans import cycles, hierarchy, rewrite
from quadcdc.plans import service as svc
from quadcdc.plans.store import Store
from quadcdc.session import materialize
from quadcdc.sources import tables
from quadcdc.streaming import service as stream
from quadcdc.streaming.windows import PANE_SCHEMA
from quadcdc.vocab import (
    ALL_TOPICS, CACHE_REFRESH, CHANGE_TOPICS, CONTAINMENT_ADD, CONTAINMENT_DELETE, MEMBERSHIP_ADD, MEMBERSHIP_DELETE,
    METADATA_CONTEXT, PREFER_CONTAINMENT, QUAD_COLUMNS, UNKNOWN_RESOURCE,
)

QUAD = list(QUAD_COLUMNS)


# --- Messages: decoding, routing, rejects -----------------------------------

def decoded_quads(inputs: cl.Inputs) -> DataFrame:
    decoded = msg.decode_messages(msg.distinct_messages(inputs.messages()))
    rows = decoded.where("nq_valid").select("seq", "topic", "key", "ts", F.explode_outer("nq_quads").alias("q"))
    rows = rows.where(F.col("q").isNotNull())
    return rows.select("seq", "topic", "key", "ts", F.col("q.pos").alias("pos"), *[F.col("q." + c).alias(c) for c in QUAD])


def decode_quads(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct decoded quad of every valid message payload."""
    return decoded_quads(cl.open_inputs(spark, data_dir))


def filter_graph(spark: SparkSession, data_dir: str, graph: str | None = PREFER_CONTAINMENT) -> DataFrame:
    """Decoded quads of one named graph (``None`` selects the default graph)."""
    quads = decoded_quads(cl.open_inputs(spark, data_dir))
    return quads.where(F.col("graph").isNull() if graph is None else F.col("graph") == F.lit(graph))


def distinct_quads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid message: number of statements and of distinct decoded quads."""
    inputs = cl.open_inputs(spark, data_dir)
    decoded = msg.decode_messages(msg.distinct_messages(inputs.messages()))
    return decoded.where("nq_valid").select(
        "seq", F.col("nq_statements").cast("bigint").alias("statements"),
        F.size("nq_quads").cast("bigint").alias("quads"))


def tag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operation, target graph and transaction time of every change message."""
    inputs = cl.open_inputs(spark, data_dir)
    return msg.tag_changes(inputs.messages(msg.CHANGE_TOPIC_NAMES))


def partition_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The partition name of every distinct key (a null key included once)."""
    keys = tables.read_messages(spark, data_dir).select("key").distinct()
    return keys.select("key", partition_of_key(F.col("key")).alias("partition"))


def external_iri(spark: SparkSession, data_dir: str) -> DataFrame:
    """Public URL of every distinct routable key."""
    inputs = cl.open_inputs(spark, data_dir)
    keys = inputs.messages().select("key").where(F.col("key").isNotNull()).distinct()
    routed = rt.with_route(keys, inputs.tenants, columns=("base_url",)).where("routable")
    return routed.select("key", "partition", "base_url", public_url(F.col("key"), F.col("base_url")).alias("public_url"))


def route_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data location of every routable message."""
    inputs = cl.open_inputs(spark, data_dir)
    return rt.route_storage(inputs.messages().select("seq", "key"), inputs.tenants)


def route_base_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Public base URL of every routable message."""
    inputs = cl.open_inputs(spark, data_dir)
    return rt.route_base_url(inputs.messages().select("seq", "key"), inputs.tenants)


def validate_partition_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first problem of each configured partition name, or null."""
    return rt.settings_problems(tables.read_settings(spark, data_dir))


def classified_all(inputs: cl.Inputs) -> DataFrame:
    """Every delivered row judged, ``unknown_resource`` included.

    Messages are decoded once: the judged rows are written to the checkpoint
    folder, the change log (journals + accepted change messages) is derived
    from them, and its resources settle the refresh requests.
    """
    judged = materialize(cl.classified(inputs).drop("data_path", "base_url"))
    changes = cl.journal_changes(inputs).unionByName(
        replay.from_messages(msg.change_rows_from_messages(judged)))
    return msg.with_unknown_resources(judged, cl.known_resources(changes))


def split_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message with ``accepted`` and its first reject reason; rejected ones are also written."""
    judged = classified_all(cl.open_inputs(spark, data_dir))
    Store.create(spark, "rejects").write_batch("rejects", "all", msg.rejects_table(judged, "change"))
    return msg.split_rejects(judged)


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and deliveries per topic and reject reason."""
    judged = classified_all(cl.open_inputs(spark, data_dir))
    per_message = judged.groupBy("topic", "reason", "seq").agg(F.count(F.lit(1)).alias("deliveries"))
    return per_message.groupBy("topic", "reason").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("deliveries").cast("bigint").alias("deliveries"))


def union_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted rows of the four change flows as delivered, duplicates kept."""
    inputs = cl.open_inputs(spark, data_dir)
    return msg.accepted_rows(cl.classified(inputs, msg.CHANGE_TOPIC_NAMES))


# --- Change flows ------------------------------------------------------------

def _flow(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """Apply one change topic: change rows, rejects and the dirty stream are written; forwarded rows returned."""
    return _apply_flow(spark, data_dir, topic)


def membership_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted membership-add messages, forwarded unchanged for refresh."""
    return _flow(spark, data_dir, MEMBERSHIP_ADD)


def membership_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted membership-delete messages, forwarded unchanged for refresh."""
    return _flow(spark, data_dir, MEMBERSHIP_DELETE)


def containment_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted containment-add messages, forwarded unchanged for refresh."""
    return _flow(spark, data_dir, CONTAINMENT_ADD)


def containment_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted containment-delete messages, forwarded unchanged for refresh."""
    return _flow(spark, data_dir, CONTAINMENT_DELETE)


def append_changes_summary(judged: DataFrame) -> DataFrame:
    accepted = msg.distinct_messages(judged.where(F.col("accepted") & F.col("topic").isin(list(CHANGE_TOPICS))))
    target = msg.topic_graph(F.col("topic"))
    return accepted.select(
        "seq", "partition", F.col("key").alias("resource"), F.col("ts").alias("tx_ts"),
        msg.topic_op(F.col("topic")).alias("op"), target.alias("graph"),
        F.size(F.filter("nq_quads", lambda q: q["graph"] == target)).cast("bigint").alias("quads"),
    )


# --- Journals ----------------------------------------------------------------

def import_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change rows of the kept transactions of every stored journal."""
    return jr.import_patches(tables.read_journals(spark, data_dir))


def journal_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journal transactions that cannot be imported, with the reason, written next to the imported rows."""
    store = Store.create(spark, "quarantine")
    svc.import_journals(store, tables.read_journals(spark, data_dir))
    return store.read_table("quarantine").drop("batch")


# --- Replay ------------------------------------------------------------------

def replay_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live quads of every resource, from journals and change messages."""
    return cl.replayed(cl.change_log(cl.open_inputs(spark, data_dir))).live()


def current_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live membership and containment quads, from the change messages alone."""
    changes = cl.change_log(cl.open_inputs(spark, data_dir), journals=False)
    return replay.live_quads(replay.quad_state(changes))


def last_modified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest change time of every resource and its literal."""
    return replay.last_modified(cl.change_log(cl.open_inputs(spark, data_dir)))


def summarize_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interaction model, user types and inbox of every resource."""
    state = cl.replayed(cl.change_log(cl.open_inputs(spark, data_dir)))
    return state.resources.select("partition", "resource", "interaction_model", "types", "inbox")


def version_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Times of the transactions that changed each resource's description."""
    return replay.version_lists(cl.change_log(cl.open_inputs(spark, data_dir)))


def resource_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-resource metadata table, written and read back."""
    metadata = cl.metadata(cl.change_log(cl.open_inputs(spark, data_dir)))
    return Store.create(spark, "metadata").publish("resources", "all", metadata)


def container_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of live children and members of every resource."""
    state = cl.replayed(cl.change_log(cl.open_inputs(spark, data_dir)))
    return state.resources.select(
        "partition", "resource", F.col("children").cast("bigint"), F.col("members").cast("bigint"))


def snapshot_as_of(spark: SparkSession, data_dir: str, as_of: str = "2026-05-07T00:00:00Z") -> DataFrame:
    """Every resource's snapshot as it stood at an instant."""
    changes = replay.as_of(cl.change_log(cl.open_inputs(spark, data_dir)), as_of)
    return cl.replayed(changes).snapshot()


def version_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every resource's snapshot at each of its version times, written clustered by resource and version."""
    changes = materialize(cl.change_log(cl.open_inputs(spark, data_dir)))
    versions = replay.version_snapshots(changes)
    return Store.create(spark, "versions").write_clustered("versions", versions, "resource", "version")


def net_changes_between(spark: SparkSession, data_dir: str, from_ts: str = "2026-05-06T00:00:00Z",
                        to_ts: str = "2026-05-08T00:00:00Z") -> DataFrame:
    """Quads that became live or stopped being live between two instants."""
    return replay.net_changes(cl.change_log(cl.open_inputs(spark, data_dir)), from_ts, to_ts)


def resource_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per resource and day: transactions, change rows, adds and deletes, from journals and messages.

    Shows which containers are hot and which producers send bursts, to size
    the coalescing window and to spot runaway clients.
    """
    return replay.resource_activity(cl.change_log(cl.open_inputs(spark, data_dir)))


def quad_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The temporal table: the periods in which each quad of each resource was live, written and read back."""
    periods = history.quad_history(cl.change_log(cl.open_inputs(spark, data_dir)))
    return Store.create(spark, "history").publish("periods", "all", periods)


def prune_history(spark: SparkSession, data_dir: str, horizon: str = "2026-05-07T00:00:00Z") -> DataFrame:
    """The change table without the changes that were obsolete by ``horizon``, written and read back.

    Every state since then can still be rebuilt from it.
    """
    changes = materialize(replay.distinct_changes(cl.change_log(cl.open_inputs(spark, data_dir))))
    kept = history.prune(changes, horizon).select("partition", "resource", "tx_ts", "seq", "pos", "op", *QUAD)
    return Store.create(spark, "pruned").publish("changes", "all", kept)


def _stored_changes(store: Store) -> DataFrame:
    return svc.read_changes(store).select("partition", "resource", "tx_ts", "seq", "pos", "op", *QUAD)


def erase_resources(spark: SparkSession, data_dir: str, root: str = "repo:library/collections") -> DataFrame:
    """Take down a resource, everything beneath it and every link to them; returns the remaining change table.

    The store is filled from the inputs and then rewritten: snapshots, metadata
    and rejected messages lose them as well.
    """
    inputs = cl.open_inputs(spark, data_dir)
    old, new = Store.create(spark, "before-takedown"), Store.create(spark, "takedown")
    svc.backfill(old, inputs)
    rewrite.erase(old, new, root)
    return _stored_changes(new)


def move_resources(spark: SparkSession, data_dir: str, from_root: str = "repo:lab",
                   to_root: str = "repo:archive/lab") -> DataFrame:
    """Move a tenant or container with all beneath it, its history and all references; returns the new change table.

    Raises :class:`quadcdc.plans.rewrite.MoveError` if a new key is taken or not routable.
    """
    inputs = cl.open_inputs(spark, data_dir)
    old, new = Store.create(spark, "before-move"), Store.create(spark, "moved")
    svc.backfill(old, inputs)
    rewrite.move(old, new, from_root, to_root, inputs.tenants)
    return _stored_changes(new)


def arrival_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quads whose present state differs when changes are ordered by producer time instead of arrival."""
    return corr.arrival_order_conflicts(cl.change_log(cl.open_inputs(spark, data_dir), journals=False))


def undo_changes(spark: SparkSession, data_dir: str, partition: str = "library", from_ts: str = "2026-05-06T00:00:00Z",
                 to_ts: str = "2026-05-07T00:00:00Z") -> DataFrame:
    """Cancel what a faulty producer did to one partition in a time range; returns the corrections.

    They are appended to the change table as one transaction after all others
    and folded into the state, and a refresh of each corrected resource is requested.
    """
    inputs = cl.open_inputs(spark, data_dir)
    store = Store.create(spark, "undo")
    svc.import_and_fold(store, inputs.journals())
    svc.upsert(store, "backfill", inputs.messages(msg.CHANGE_TOPIC_NAMES), inputs.tenants)
    return svc.undo(store, "undo", partition, from_ts, to_ts)


# --- Links between resources ---------------------------------------------------

def orphan_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live membership and containment quads that point to a resource for which nothing is recorded."""
    inputs = cl.open_inputs(spark, data_dir)
    quads = cl.replayed(cl.change_log(inputs)).shared_quads()
    return hierarchy.orphan_members(replay.live_quads(quads), cl.known_resources(quads), inputs.tenants)


def container_subtree(spark: SparkSession, data_dir: str, root: str = "repo:library/collections") -> DataFrame:
    """Everything beneath a container: what a recursive delete, move or export of it would reach."""
    quads = cl.replayed(cl.change_log(cl.open_inputs(spark, data_dir))).shared_quads()
    return hierarchy.container_subtree(
        replay.live_quads(quads), cl.known_resources(quads), root, Store.create(spark, "subtree"))


def containment_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resources that several containers hold, and containers that hold themselves, directly or through others."""
    live = cl.replayed(cl.change_log(cl.open_inputs(spark, data_dir))).live()
    return cycles.containment_faults(hierarchy.containment_links(live), Store.create(spark, "containment"))


# --- Coalescing --------------------------------------------------------------

def coalesce_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest message of every key and the number of its messages."""
    return co.coalesce_per_key(tables.read_messages(spark, data_dir))


def coalesce_tumbling(spark: SparkSession, data_dir: str, window_seconds: int = 1) -> DataFrame:
    """The earliest message per key and fixed window."""
    return co.coalesce_tumbling(tables.read_messages(spark, data_dir), window_seconds)


def accepted_change_rows(inputs: cl.Inputs) -> DataFrame:
    return msg.accepted_rows(cl.classified(inputs, msg.CHANGE_TOPIC_NAMES))


def coalesce_bypass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted change row relayed as a refresh request (window off), published as is."""
    requests = co.coalesce_bypass(accepted_change_rows(cl.open_inputs(spark, data_dir)))
    return Store.create(spark, "bypass").publish("requests", "all", requests)


def coalesce_refresh_requests(spark: SparkSession, data_dir: str, window_seconds: int = 1) -> DataFrame:
    """At most one refresh request per key and window (or every row when the window is off).

    The change topics are ingested as a stream first; the requests are made
    from the dirty stream that ingest wrote and published to the refresh table.
    """
    inputs = cl.open_inputs(spark, data_dir)
    store = Store.create(spark, "requests")
    stream.start_ingest(inputs, store).awaitTermination()
    dirty = store.read_table("dirty", svc.DIRTY_SCHEMA).drop("batch")
    return store.publish("requests", "all", co.coalesce_requests(dirty, window_seconds))


def drop_late(spark: SparkSession, data_dir: str, window_seconds: int = 1) -> DataFrame:
    """Coalescing with zero allowed lateness: rows whose window had closed are dropped.

    Every accepted message still records its change rows; the dropped rows
    are written to the ``late`` table, and their count to ``metrics``.
    """
    inputs = cl.open_inputs(spark, data_dir)
    store = Store.create(spark, "late")
    dirty = svc.apply_changes(store, "backfill", inputs.messages(msg.CHANGE_TOPIC_NAMES), inputs.tenants)
    flagged = materialize(co.late_messages(dirty, window_seconds))
    late = store.publish("late", "all", flagged.where("late").drop("late"))
    store.write_batch("metrics", "all", late.agg(F.count(F.lit(1)).alias("dropped_late_messages")))
    return co.coalesce_tumbling(flagged.where(~F.col("late")), window_seconds)


# --- Notifications and refresh ------------------------------------------------

def build_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """One change notification per routable message with a valid payload."""
    inputs = cl.open_inputs(spark, data_dir)
    return nt.build_notifications(inputs.messages(), inputs.tenants)


def compact_event(fields: dict) -> F.Column:
    """A compact event format: ``<object_id> <seq>``, dropped for messages without quads."""
    return F.when(F.size(fields["quads"]) > 0, F.concat_ws(" ", F.col(fields["object_id_col"]), fields["seq"].cast("string")))


def custom_event_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notifications rendered by a deployer-supplied serialiser (here a compact text form)."""
    inputs = cl.open_inputs(spark, data_dir)
    return nt.build_notifications(inputs.messages(), inputs.tenants, serializer=compact_event)


def change_feed(spark: SparkSession, data_dir: str, page_size: int = 1000,
                collection: str = "http://repo.example.org/changes") -> DataFrame:
    """All change notifications as one ordered collection in pages, for harvesters that were away.

    A document per page goes to ``pages``, and one with the total and the
    first and last page to ``entry``.
    """
    inputs = cl.open_inputs(spark, data_dir)
    store = Store.create(spark, "feed")
    events = store.publish("events", "all", nt.build_notifications(inputs.messages(), inputs.tenants, keep=("ts",)))
    entries = store.publish("entries", "all", feed.numbered(events, page_size))
    total, last = entries.agg(F.count(F.lit(1)), F.coalesce(F.max("page"), F.lit(0))).first()
    store.write_batch("pages", "all", feed.page_documents(entries, collection, last))
    store.write_batch("entry", "all", feed.entry_document(spark, collection, total, last))
    return entries.select("position", "page", "source_seq", "object_id", "event_type", F.col("ts").alias("published"))


def refresh_requests(inputs: cl.Inputs) -> DataFrame:
    """The distinct cache-refresh messages."""
    return msg.distinct_messages(inputs.messages((CACHE_REFRESH,)))


def known_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh requests for resources that have something stored; the others are rejected."""
    inputs = cl.open_inputs(spark, data_dir)
    known = cl.known_resources(cl.change_log(inputs)).select(F.col("resource").alias("key"), F.lit(True).alias("_known"))
    requests = materialize(refresh_requests(inputs).join(known, "key", "left"))
    dropped = requests.where(F.col("_known").isNull()).select(
        "topic", "key", "value", "ts", "seq", F.lit("refresh").alias("stage"), F.lit(UNKNOWN_RESOURCE).alias("reason"))
    Store.create(spark, "known").write_batch("rejects", "all", dropped)
    return requests.where(F.col("_known")).select("seq", "key", "ts")


def refresh_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the stored snapshots of the resources named by refresh requests.

    The store is first filled from journals and change messages; the requests
    then write the snapshots and metadata of their resources, from only those
    resources' folded quads.
    """
    inputs = cl.open_inputs(spark, data_dir)
    store = Store.create(spark, "refresh")
    svc.import_and_fold(store, inputs.journals())
    svc.upsert(store, "backfill", inputs.messages(msg.CHANGE_TOPIC_NAMES), inputs.tenants)
    requests = refresh_requests(inputs).select("topic", "seq", "key", "value", "ts")
    return _snapshot_columns(svc.refresh(store, "requests-0", requests, inputs.tenants))


def catch_up_refreshes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resources whose snapshot lacks recorded changes, after outages and failed rebuilds.

    One refresh request for each of them is written to the ``requests`` table.
    """
    inputs = cl.open_inputs(spark, data_dir)
    store = Store.create(spark, "catch-up")
    transactions = append_changes_summary(cl.classified(inputs, msg.CHANGE_TOPIC_NAMES))
    pending = store.publish("pending", "all", rebuilds.pending_refreshes(
        transactions, tables.read_rebuild_log(spark, data_dir)))
    store.write_batch("requests", "all", pending.select(
        F.lit(CACHE_REFRESH).alias("topic"), F.col("resource").alias("key"), F.lit(None).cast("string").alias("value")))
    return pending


def refresh_latency(spark: SparkSession, data_dir: str, window_seconds: int = 1) -> DataFrame:
    """Per refresh request, the time from its earliest change message to the rebuilt snapshot."""
    accepted = accepted_change_rows(cl.open_inputs(spark, data_dir)).select("seq", "key", "ts")
    return rebuilds.refresh_latency(accepted, tables.read_rebuild_log(spark, data_dir), window_seconds)


# --- Exports -----------------------------------------------------------------

def public_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current data for outside users: every snapshot under public URLs, written and read back."""
    inputs = cl.open_inputs(spark, data_dir)
    dump = ex.public_dump(backfilled(inputs).snapshot(), inputs.tenants)
    return Store.create(spark, "dump").publish("quads", "all", dump)


def backfilled(inputs: cl.Inputs) -> cl.Replayed:
    return cl.replayed(cl.change_log(inputs))


def export_nquads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every resource's snapshot as an N-Quads document, written one row per resource."""
    docs = ex.export_nquads(backfilled(cl.open_inputs(spark, data_dir)).snapshot())
    return Store.create(spark, "nquads").publish("documents", "nquads", docs)


def export_metadata(spark: SparkSession, data_dir: str, context: str = METADATA_CONTEXT) -> DataFrame:
    """Every resource's metadata as a JSON-LD document that names ``context``, written one row per resource."""
    docs = ex.export_metadata(cl.metadata(cl.change_log(cl.open_inputs(spark, data_dir))), context)
    return Store.create(spark, "jsonld").publish("documents", "jsonld", docs)


def export_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every resource's change rows as one RDF Patch journal, written one row per resource."""
    changes = replay.distinct_changes(cl.change_log(cl.open_inputs(spark, data_dir)))
    docs = jr.export_patches(replay.ordered(changes))
    return Store.create(spark, "patches").publish("documents", "patches", docs)


# --- Stored state: backfill, upserts, compaction ------------------------------

def _snapshot_columns(df: DataFrame) -> DataFrame:
    return df.select(*replay.SNAPSHOT_COLUMNS)


def backfill_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import journals and all change messages; write changes, snapshot, metadata, rejects and quarantine.

    Returns the stored snapshot, read back from the written tables.
    """
    inputs = cl.open_inputs(spark, data_dir)
    store = Store.create(spark, "backfill")
    svc.backfill(store, inputs)
    return _snapshot_columns(store.read_table("snapshot"))


def _seq_cut(messages: DataFrame, fraction: float) -> int:
    """A sequence number that splits the messages at roughly ``fraction``; 0 when there is none."""
    return int((messages.approxQuantile("seq", [fraction], 0.001) or [0])[0])


def upsert_snapshots(spark: SparkSession, data_dir: str, cut: int | None = None) -> DataFrame:
    """Build the store from journals and messages before ``cut``, then merge the later messages.

    The merge appends the later batch's change rows and their folded state, and
    reads nothing of what was stored before.  Running the merge a second time
    changes nothing.
    """
    inputs = cl.open_inputs(spark, data_dir)
    changes_topics = inputs.messages(msg.CHANGE_TOPIC_NAMES)
    cut = _seq_cut(changes_topics, 0.5) if cut is None else cut
    store = Store.create(spark, "upsert")
    svc.import_and_fold(store, inputs.journals())
    svc.upsert(store, "before", changes_topics.where(F.col("seq") < cut), inputs.tenants)
    svc.upsert(store, "after", changes_topics.where(F.col("seq") >= cut), inputs.tenants)
    return _snapshot_columns(store.current_snapshot())


def compact_snapshots(spark: SparkSession, data_dir: str, refreshes: int = 4) -> DataFrame:
    """Refresh the store in several batches (one part of the state each), then fold the parts into one."""
    inputs = cl.open_inputs(spark, data_dir)
    changes_topics = inputs.messages(msg.CHANGE_TOPIC_NAMES)
    bounds = [None, *[_seq_cut(changes_topics, i / refreshes) for i in range(1, refreshes)], None]
    store = Store.create(spark, "compact")
    svc.import_and_fold(store, inputs.journals())
    for i in range(refreshes):
        lo, hi = bounds[i], bounds[i + 1]
        part = changes_topics
        if lo is not None:
            part = part.where(F.col("seq") >= lo)
        if hi is not None:
            part = part.where(F.col("seq") < hi)
        svc.upsert(store, f"refresh-{i}", part, inputs.tenants)
    store.compact()
    return _snapshot_columns(store.current_snapshot())


def append_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record one transaction per accepted change message; a retried batch replaces its rows.

    Writes the change rows to the change table and returns one summary row
    per accepted message with the number of change rows it recorded.
    """
    inputs = cl.open_inputs(spark, data_dir)
    store = Store.create(spark, "append")
    judged = cl.classified(inputs, msg.CHANGE_TOPIC_NAMES)
    store.write_batch("changes", "batch-0", replay.from_messages(
        msg.change_rows_from_messages(judged).dropDuplicates(["seq", *QUAD])))
    return append_changes_summary(judged)


def _apply_flow(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    inputs = cl.open_inputs(spark, data_dir)
    store = Store.create(spark, topic)
    dirty = svc.apply_changes(store, "batch-0", inputs.messages((topic,)), inputs.tenants, {topic: CHANGE_TOPICS[topic]})
    return msg.distinct_messages(dirty).select("seq", "key", "value", "ts")


def refresh_and_notify(spark: SparkSession, data_dir: str, window_seconds: int = 1) -> DataFrame:
    """Rebuild every requested resource, then publish one notification per rebuilt request.

    Requests are the coalesced accepted change messages plus the distinct
    refresh-topic messages.
    """
    return _refreshed(cl.open_inputs(spark, data_dir), Store.create(spark, "refresh"), window_seconds)


def _refreshed(inputs: cl.Inputs, store: Store, window_seconds: int) -> DataFrame:
    svc.import_and_fold(store, inputs.journals())
    dirty = svc.apply_changes(store, "backfill", inputs.messages(msg.CHANGE_TOPIC_NAMES), inputs.tenants)
    requests = svc.coalesced_requests(dirty, window_seconds).unionByName(
        refresh_requests(inputs).select("seq", "key", "value", "ts"))
    return svc.refresh_and_notify(store, "requests-0", requests, inputs.tenants, ["backfill"])


def deliver_to_inboxes(spark: SparkSession, data_dir: str, window_seconds: int = 1) -> DataFrame:
    """The notifications of :func:`refresh_and_notify` addressed to the inbox that their resource names.

    They are written to the ``outbox`` table; a retry writes none again.
    """
    store = Store.create(spark, "deliveries")
    notifications = _refreshed(cl.open_inputs(spark, data_dir), store, window_seconds)
    store.write_once("outbox", "requests-0", feed.addressed(notifications, replay.inboxes(store.current_quads())))
    return store.read_batch("outbox", "requests-0")


# --- Streaming ----------------------------------------------------------------

def read_messages(spark: SparkSession, data_dir: str, topics=ALL_TOPICS) -> DataFrame:
    """The named topics read as a stream with a declared schema; every delivered row comes back unchanged."""
    inputs = cl.open_inputs(spark, data_dir)
    return stream.read_topics_as_stream(inputs, Store.create(spark, "read"), topics)


def write_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the refresh topic to an output folder; a reader sees each record (by seq) once."""
    inputs = cl.open_inputs(spark, data_dir)
    store = Store.create(spark, "publish")
    source = inputs.messages((CACHE_REFRESH,), stream=True).select("seq", "key", "value")
    stream.publish(source, store, "published", "publish").awaitTermination()
    out = spark.read.parquet(store.path("published"))
    return out.dropDuplicates(["seq"]).select("seq", "key", "value")


def ingest_change_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change topics into the change table (with rejects and the dirty stream)."""
    inputs = cl.open_inputs(spark, data_dir)
    store = Store.create(spark, "ingest")
    stream.start_ingest(inputs, store).awaitTermination()
    rows = svc.read_changes(store).dropDuplicates(["seq", *QUAD])
    return rows.select("partition", "resource", "tx_ts", "seq", "op", *QUAD)


def stream_current_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live membership and containment quads, kept up to date by a streaming query."""
    inputs = cl.open_inputs(spark, data_dir)
    members = Store.create(spark, "members")
    stream.start_members(inputs, members).awaitTermination()
    return replay.live_quads(members.current_quads())


def coalesce_triggered(spark: SparkSession, data_dir: str, delay_seconds: float = 1) -> DataFrame:
    """Refresh requests fired ``delay_seconds`` after a key's first message: one per key and pane, the earliest message."""
    inputs = cl.open_inputs(spark, data_dir)
    store = Store.create(spark, "triggered")
    stream.start_ingest(inputs, store).awaitTermination()
    stream.run_panes(store, delay_seconds)
    return spark.read.schema(PANE_SCHEMA).parquet(store.path("requests"))


def run_change_service(spark: SparkSession, data_dir: str, window_seconds: int = 1) -> DataFrame:
    """Run the whole service over the journals and the message stream; return the final snapshot."""
    inputs = cl.open_inputs(spark, data_dir)
    store = stream.run_service(inputs, Store.create(spark, "service"), window_seconds)
    return _snapshot_columns(store.current_snapshot())
