"""Structured Streaming queries of the change service.

Two queries make up the service and run side by side, linked only by tables, as
the change topics and refresh topic are linked in a message broker:

* **ingest** reads the four change topics and, per micro-batch, appends
  change rows, rejects and the dirty stream (:func:`plans.service.apply_changes`),
  then announces the batch in one small file;
* **refresh** reads the announcements and the refresh topic; per micro-batch it
  folds the announced changes into the state, keeps one request per key and
  window, and then publishes notifications.

Every micro-batch writes folders named after its query and number.  A retried one
leaves complete folders as they are, so a reader never loses or repeats rows, and a
new checkpoint writes new folders.  Progress is kept in checkpoints under the same
store, so a restarted query resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quadcdc.operators import messages as msg
from quadcdc.plans import changelog as cl
from quadcdc.plans import service as svc
from quadcdc.plans.store import Store
from quadcdc.session import written
from quadcdc.sources import tables
from quadcdc.sources.sinks import Sink
from quadcdc.streaming.windows import coalesce_panes, coalesce_windows
from quadcdc.vocab import CACHE_REFRESH

REQUEST_COLUMNS = ["seq", "key", "value", "ts"]


def _trigger(writer, processing_seconds: float | None):
    if processing_seconds is not None:
        return writer.trigger(processingTime=f"{int(processing_seconds * 1000)} milliseconds")
    return writer.trigger(availableNow=True)


def batch_name(name: str, batch: DataFrame, batch_id: int) -> str:
    """A name for what a micro-batch writes: the same when it is retried, another one under a new checkpoint."""
    query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{name}-{query}-{batch_id:08d}"


def start_ingest(inputs: cl.Inputs, store: Store, name: str = "ingest", processing_seconds: float | None = None,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the ingest query: change topics → change rows, rejects, the dirty stream and an announcement."""
    stream = inputs.messages(msg.CHANGE_TOPIC_NAMES, stream=True, max_files_per_trigger=max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        tag = batch_name(name, batch, batch_id)
        svc.apply_changes(store, tag, batch, inputs.tenants, once=True)
        store.write_once("announced", tag, store.spark.range(0, 1, 1, 1).select(F.lit(tag).alias("changes")))

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", store.path(f"_checkpoints/{name}"))
    return _trigger(writer, processing_seconds).start()


def dirty_stream(store: Store) -> DataFrame:
    """The accepted change rows written by the ingest query, as a stream."""
    return store.spark.readStream.schema(svc.DIRTY_SCHEMA).parquet(store.path("dirty", "*"))


def announced_stream(store: Store) -> DataFrame:
    """The names of the batches that the ingest query has completed, as a stream."""
    return store.spark.readStream.schema("changes string").parquet(store.path("announced", "*"))


def start_refresh(inputs: cl.Inputs, store: Store, name: str = "refresh", window_seconds: int = 1,
                  processing_seconds: float | None = None, sink: Sink | None = None) -> StreamingQuery:
    """Start the refresh query: announced batches and refresh topic → folded state → notifications.

    The dirty rows of the announced batches are coalesced to one request per
    key and window (the earliest message), or not at all when
    ``window_seconds`` is zero or less.  Direct refresh requests skip
    coalescing, as anything sent to the refresh topic does.  ``sink`` also
    gets each batch of notifications, once they are stored.
    """
    direct = inputs.messages((CACHE_REFRESH,), stream=True).select(*REQUEST_COLUMNS)
    source = announced_stream(store).unionByName(direct, allowMissingColumns=True)

    def each(batch: DataFrame, batch_id: int) -> None:
        with written(batch) as batch:
            changed = [r["changes"] for r in batch.where("changes IS NOT NULL").select("changes").distinct().collect()]
            requests = msg.distinct_messages(batch.where("changes IS NULL").select(*REQUEST_COLUMNS))
            if changed:
                dirty = store.spark.read.schema(svc.DIRTY_SCHEMA).parquet(*[store.path("dirty", b) for b in changed])
                requests = requests.unionByName(svc.coalesced_requests(dirty, window_seconds))
            tag = batch_name(name, batch, batch_id)
            sent = svc.refresh_and_notify(store, tag, requests, inputs.tenants, changed)
            if sink:
                sink(sent.select("key", "value", F.concat_ws("#", "key", "request_seq").alias("record_id")), tag)

    writer = source.writeStream.foreachBatch(each).option("checkpointLocation", store.path(f"_checkpoints/{name}"))
    return _trigger(writer, processing_seconds).start()


def start_refresh_event_time(inputs: cl.Inputs, store: Store, name: str = "refresh-windows",
                             window_seconds: int = 1, lateness_seconds: int = 0,
                             processing_seconds: float | None = None) -> StreamingQuery:
    """Refresh with event-time coalescing: one request per key and closed window.

    Windows close when the watermark (latest event time minus the allowed
    lateness) passes their end; dirty rows for a closed window are dropped
    from coalescing, though their changes are folded like all others.  Direct
    refresh requests skip coalescing.
    """
    windows = coalesce_windows(dirty_stream(store), window_seconds, lateness_seconds)
    direct = inputs.messages((CACHE_REFRESH,), stream=True)
    source = windows.select(*REQUEST_COLUMNS, F.lit(True).alias("coalesced")).unionByName(
        direct.select(*REQUEST_COLUMNS, F.lit(False).alias("coalesced"))).unionByName(
        announced_stream(store), allowMissingColumns=True)

    def each(batch: DataFrame, batch_id: int) -> None:
        with written(batch) as batch:
            changed = [r["changes"] for r in batch.where("changes IS NOT NULL").select("changes").distinct().collect()]
            requests = batch.where("changes IS NULL").dropDuplicates(["coalesced", "seq"]).select(*REQUEST_COLUMNS)
            svc.refresh_and_notify(store, batch_name(name, batch, batch_id), requests, inputs.tenants, changed)

    writer = source.writeStream.outputMode("append").foreachBatch(each).option(
        "checkpointLocation", store.path(f"_checkpoints/{name}"))
    return _trigger(writer, processing_seconds).start()


def run_service(inputs: cl.Inputs, store: Store, window_seconds: int = 1, max_files_per_trigger: int | None = None,
                import_journals: bool = True, sink: Sink | None = None) -> Store:
    """Run ingest and refresh at the same time until the input is consumed.

    The settings were checked when ``inputs`` was opened, before any data is
    read, and the stored journals are imported first.  A second call with the
    same store resumes both queries from their checkpoints.
    """
    if import_journals and "journals" not in store.batches("state"):
        svc.import_and_fold(store, inputs.journals())
    refresh = start_refresh(inputs, store, window_seconds=window_seconds, processing_seconds=0, sink=sink)
    try:
        start_ingest(inputs, store, max_files_per_trigger=max_files_per_trigger).awaitTermination()
        refresh.processAllAvailable()
    finally:
        refresh.stop()
    return store


def start_panes(source: DataFrame, store: Store, delay_seconds: float, name: str = "panes") -> StreamingQuery:
    """Start publishing one refresh request per key and pane; each fires ``delay_seconds`` after the key's first message."""
    writer = coalesce_panes(source, delay_seconds).writeStream.format("parquet").outputMode("append").option(
        "path", store.path("requests")).option("checkpointLocation", store.path(f"_checkpoints/{name}"))
    return _trigger(writer, max(delay_seconds / 2, 0.1)).start()


def run_panes(store: Store, delay_seconds: float) -> None:
    """Turn the dirty stream written so far into refresh requests, and wait until every pane has fired."""
    left = store.read_table("dirty", svc.DIRTY_SCHEMA).count()
    query, last = start_panes(dirty_stream(store), store, delay_seconds), -1
    try:
        while left > 0 or any(op["numRowsTotal"] for op in query.lastProgress["stateOperators"]):
            if query.awaitTermination(0.1):
                return
            for p in query.recentProgress:
                if p["batchId"] > last:
                    last, left = p["batchId"], left - p["numInputRows"]
    finally:
        query.stop()


def start_members(inputs: cl.Inputs, members: Store, name: str = "members", processing_seconds: float | None = None,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the live membership and containment quads up to date, one micro-batch at a time.

    Each batch appends its change rows and folds them into the state.  The
    change order, not the arrival order, decides what is live.
    """
    stream = inputs.messages(msg.CHANGE_TOPIC_NAMES, stream=True, max_files_per_trigger=max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        svc.upsert(members, batch_name(name, batch, batch_id), batch, inputs.tenants)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", members.path(f"_checkpoints/{name}"))
    return _trigger(writer, processing_seconds).start()


def publish(source: DataFrame, store: Store, table: str, name: str) -> StreamingQuery:
    """Publish a stream of records to a folder, exactly once per record across restarts.

    The file sink commits each micro-batch in its own log, so readers of the
    folder never see a batch twice or half of one.
    """
    return (source.writeStream.format("parquet")
            .option("path", store.path(table))
            .option("checkpointLocation", store.path(f"_checkpoints/{name}"))
            .trigger(availableNow=True).start())


def read_topics_as_stream(inputs: cl.Inputs, store: Store, topics) -> DataFrame:
    """Read the named topics as a stream into a folder and return what a reader of it sees."""
    stream = inputs.messages(topics, stream=True)
    publish(stream, store, "messages", "read_messages").awaitTermination()
    return inputs.spark.read.schema(tables.MESSAGE_SCHEMA).parquet(store.path("messages")).select(*tables.MESSAGE_COLUMNS)
