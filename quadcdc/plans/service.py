"""The service's write paths as batch steps that streaming queries and backfills share.

Each step takes one batch of rows (a micro-batch inside ``foreachBatch``, or
a whole table in a backfill), writes its outputs in the order change log →
known resources → rejects → dirty stream, then folded state → notifications, and
names every output folder after the batch, so a retried batch repeats nothing.
Of earlier batches only the numbers of messages and the names of resources are
read, never their changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadcdc.operators import coalesce as co
from quadcdc.operators import corrections as corr
from quadcdc.operators import journals as jr
from quadcdc.operators import messages as msg
from quadcdc.operators import notify as nt
from quadcdc.operators import replay
from quadcdc.operators.routing import Tenants, with_route
from quadcdc.plans import changelog as cl
from quadcdc.plans.store import Store
from quadcdc.functions.keys import has_partition
from quadcdc.session import written
from quadcdc.vocab import BAD_KEY, CACHE_REFRESH, QUAD_COLUMNS, UNKNOWN_PARTITION, UNKNOWN_RESOURCE

QUAD = list(QUAD_COLUMNS)
CHANGE_SCHEMA = (
    "partition string, resource string, tx_ts timestamp, seq bigint, pos int, tx_line int, "
    "journal_path string, src int, op string, " + ", ".join(f"{c} string" for c in QUAD)
)
DIRTY_SCHEMA = "topic string, seq bigint, key string, value string, ts timestamp"


def read_changes(store: Store) -> DataFrame:
    """The stored change log (all batches)."""
    return store.read_table("changes", CHANGE_SCHEMA).select(*replay.CHANGE_COLUMNS)


def apply_changes(store: Store, batch: str, messages: DataFrame, tenants: Tenants,
                  topics=msg.CHANGE_TOPICS, once: bool = False) -> DataFrame:
    """Apply one batch of change messages: change log, known resources, rejects, then the dirty stream.

    Returns the accepted rows (the dirty stream written for this batch).
    The batch is decoded once and written for its sinks.  With ``once``, folders
    that an earlier attempt completed stay as they are, because other queries
    may be reading them.
    """
    write = store.write_once if once else store.write_batch
    with written(msg.classify_messages(messages, tenants, route_columns=())) as judged:
        low = judged.agg(F.min("seq")).first()[0]
        rows = msg.change_rows_from_messages(judged, topics).dropDuplicates(["seq", *QUAD])
        write("changes", batch, first_time(store, "changes", batch, replay.from_messages(rows), low))
        remember_resources(store, batch)
        write("rejects", batch, first_time(store, "rejects", batch, msg.rejects_table(judged, "change"), low))
        write("dirty", batch, msg.accepted_rows(judged, topics))
    return store.read_batch("dirty", batch)


def first_time(store: Store, table: str, batch: str, rows: DataFrame, low: int | None) -> DataFrame:
    """Drop rows of messages that an earlier batch of ``table`` already recorded (redeliveries).

    Redelivered copies carry the sequence number of the original, so only
    stored rows at or above the batch's smallest ``seq`` (``low``) can match;
    the filter lets the scan skip older files by their statistics.  A table
    with no other batch yet needs no check.
    """
    if low is None or not any(b != batch for b in store.batches(table)):
        return rows
    earlier = store.read_table(table).where((F.col("batch") != batch) & (F.col("seq") >= low)).select("seq")
    return rows.join(earlier.distinct(), "seq", "left_anti")


def remember_resources(store: Store, batch: str) -> None:
    """Add the resources of one batch of the change log to the index of known ones, unless it holds them already."""
    found = store.read_batch("changes", batch).select("resource").distinct()
    if any(b != batch for b in store.batches("known")):
        earlier = store.read_table("known").where(F.col("batch") != batch).select("resource")
        found = found.join(earlier, "resource", "left_anti")
    store.write_batch("known", batch, found)


def known_resources(store: Store) -> DataFrame:
    """The resources that have change rows, from the index."""
    return store.read_table("known", "resource string").select("resource").distinct()


def import_journals(store: Store, journals: DataFrame) -> None:
    """Import stored journals into the change log, and quarantine what cannot be imported.

    The journals' transactions are cut out once and written for both outputs.
    """
    with written(jr.journal_transactions(journals)) as transactions:
        store.write_batch("changes", "journals", replay.from_journals(jr.change_rows(transactions)))
        store.write_batch("quarantine", "journals", jr.quarantined(transactions, journals))
    remember_resources(store, "journals")


def import_and_fold(store: Store, journals: DataFrame) -> None:
    """Import stored journals and add them to the state."""
    import_journals(store, journals)
    store.fold("journals")


def backfill(store: Store, inputs: cl.Inputs) -> None:
    """Import journals and the whole message history, fold them, and write every snapshot and its metadata."""
    import_and_fold(store, inputs.journals())
    upsert(store, "backfill", inputs.messages(msg.CHANGE_TOPIC_NAMES), inputs.tenants)
    store.write_batch("snapshot", "backfill", store.current_snapshot())
    store.write_batch("resources", "backfill", store.current_resources())


def upsert(store: Store, batch: str, messages: DataFrame, tenants: Tenants) -> None:
    """Merge one batch of change messages: append its change rows and fold them, and nothing else, into the state."""
    apply_changes(store, batch, messages, tenants)
    store.fold(batch)


def undo(store: Store, batch: str, partition: str, from_ts, to_ts) -> DataFrame:
    """Cancel the changes of a partition in ``[from_ts, to_ts)`` and return the corrections.

    They are appended to the change log as a transaction just after its latest
    one and folded into the state.  ``requests`` gets one refresh per corrected resource.
    A retry ignores what the attempt before it appended, and so appends the same.
    """
    changes = store.read_table("changes", f"{CHANGE_SCHEMA}, batch string").where(F.col("batch") != batch)
    corrected = store.publish("corrections", batch, corr.corrections(changes, partition, from_ts, to_ts))
    after = changes.agg((F.max("tx_ts") + F.expr("interval 1 microsecond")).alias("at"))
    at = after.select(F.unix_micros("at")).first()[0]
    store.write_batch("changes", batch, corr.as_changes(corrected, F.timestamp_micros(F.lit(at))))
    store.fold(batch)
    store.write_batch("requests", batch, corrected.select(
        F.lit(CACHE_REFRESH).alias("topic"), F.col("resource").alias("key"), F.lit(None).cast("string").alias("value")).distinct())
    return corrected


def judged_requests(store: Store, requests: DataFrame, tenants: Tenants) -> DataFrame:
    """Requests with ``routable``, the tenant's ``base_url`` and the ``reason`` why one can't be rebuilt, or null."""
    known = known_resources(store).select(F.col("resource").alias("_known_key"))
    routed = with_route(requests, tenants, columns=("base_url",))
    return routed.join(known, routed["key"] == known["_known_key"], "left").withColumn(
        "reason",
        F.when(~has_partition(F.col("key")), F.lit(BAD_KEY))
        .when(~F.col("routable"), F.lit(UNKNOWN_PARTITION))
        .when(F.col("_known_key").isNull(), F.lit(UNKNOWN_RESOURCE)),
    ).drop("_known_key")


def refresh_and_notify(store: Store, batch: str, requests: DataFrame, tenants: Tenants, changed: list[str],
                       serializer=nt.activity_stream_json) -> DataFrame:
    """Bring the state up to date with some batches of changes, then publish one notification per rebuilt request.

    ``requests`` holds ``seq, key, value, ts``, ``changed`` names the batches
    of the change log that they come from.  A request is rebuilt when its key
    is routable and the resource has change rows; the others go to the rejects
    table as ``bad_key``, ``unknown_partition`` or ``unknown_resource``.
    Notifications are written after the state, and only for requests whose
    payload is valid.
    """
    for b in changed:
        store.fold(b)
    with written(judged_requests(store, msg.decode_messages(requests), tenants)) as judged:
        failed = judged.where(F.col("reason").isNotNull()).withColumns(
            {"topic": F.lit(CACHE_REFRESH), "accepted": F.lit(False)})
        store.write_once("rejects", batch, msg.rejects_table(failed, "refresh"))
        store.write_once("notifications", batch, nt.notifications(
            judged.where(F.col("reason").isNull()), "request_seq", serializer))
    return store.read_batch("notifications", batch)


def coalesced_requests(dirty: DataFrame, window_seconds: int) -> DataFrame:
    """Refresh requests from dirty rows: per key and window, or every row when the window is off."""
    req = co.coalesce_requests(dirty, window_seconds)
    return req.select("seq", "key", "value", "ts")


def refresh(store: Store, batch: str, requests: DataFrame, tenants: Tenants) -> DataFrame:
    """Write the snapshots and metadata of the requested resources, ignoring payloads.

    A request is rebuilt when its key is routable and its resource has change
    rows; only those resources' folded quads are read.  Rejected requests go
    to the rejects table with their reason, rebuilt requests are forwarded
    unchanged to the ``refreshed`` table.  Returns the rebuilt snapshot rows.
    """
    with written(judged_requests(store, requests, tenants)) as judged:
        failed = judged.where(F.col("reason").isNotNull()).withColumn("accepted", F.lit(False))
        store.write_batch("rejects", batch, msg.rejects_table(failed, "refresh"))
        rebuilt = store.publish("refreshed", batch, judged.where(F.col("reason").isNull()).select(
            "topic", "seq", "key", "value", "ts"))
    asked = rebuilt.select(F.col("key").alias("resource"))
    store.write_batch("resources", batch, store.current_resources(asked))
    return store.publish("snapshot", batch, store.current_snapshot(asked))
