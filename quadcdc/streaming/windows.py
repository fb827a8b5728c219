"""Event-time coalescing on a stream: fixed windows with a watermark.

``coalesce_windows`` keeps one message per key and fixed window, the earliest
by ``(ts, seq)``, and counts the window's distinct messages.  The watermark
trails the greatest event time seen in earlier micro-batches by
``lateness_seconds``; a window is emitted (append mode) once the watermark
passes its end, and a row for a window that has already closed is dropped
and counted in the query's progress (``numRowsDroppedByWatermark``).  With
zero lateness this is the service's "allowed lateness 0" setting.

State per open window is one row per key and message, then one partial
aggregate per key; both are evicted when the window is emitted, so state stays
bounded by the messages within the lateness horizon.  Redelivered copies (same
``seq``) share a row, so counts are of messages, not deliveries.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

PANE_SCHEMA = "key string, seq bigint, value string, ts timestamp, deliveries bigint, opened_at timestamp, fired_at timestamp"


def coalesce_windows(stream: DataFrame, window_seconds: int = 1, lateness_seconds: int = 0) -> DataFrame:
    """One row per key and closed window: ``key, window_start, window_end, seq, value, ts, messages``."""
    if window_seconds <= 0:
        raise ValueError("window_seconds must be positive")
    watermarked = stream.where(F.col("key").isNotNull()).withWatermark("ts", f"{int(lateness_seconds)} seconds")
    # Copies go inside their window: removing them before it would drop every row behind the watermark.
    unique = watermarked.groupBy(F.window("ts", f"{int(window_seconds)} seconds").alias("w"), "key", "seq").agg(
        F.first("value").alias("value"), F.min("ts").alias("ts"))
    grouped = unique.groupBy("w", "key").agg(
        F.min_by(F.struct("seq", "value", "ts"), F.struct("ts", "seq")).alias("first"),
        F.count(F.lit(1)).alias("messages"),
    )
    return grouped.select(
        "key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "first.seq", "first.value", "first.ts", "messages",
    )


def earliest_of_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The earliest message of each key in each batch, with the number of the key's ``deliveries`` there."""
    for rows in batches:
        firsts = rows.sort_values(["ts", "seq"]).drop_duplicates("key")
        yield firsts.assign(deliveries=firsts["key"].map(rows["key"].value_counts()))


def coalesce_panes(stream: DataFrame, delay_seconds: float) -> DataFrame:
    """One row per key and pane, in :data:`PANE_SCHEMA`: the earliest message and the number of deliveries.

    A pane opens with its key's first message and fires ``delay_seconds`` of
    processing time later; the next message opens a new one.  State is one
    small row per open pane.  The messages of a key are combined before they are
    dealt by key, so a hot key doesn't send all of them to one task.
    """
    columns = ["key", "seq", "value", "ts", "deliveries", "opened_at", "fired_at"]
    wait = max(int(delay_seconds * 1000), 1)

    def pane(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        now = state.getCurrentProcessingTimeMs()
        opened = state.get if state.exists else None  # ts, seq, value, deliveries, opened
        if opened and now >= opened[4] + wait:
            ts, seq, value, deliveries, since = opened
            yield pd.DataFrame([(key[0], seq, value, ts, deliveries, since, now)], columns=columns)
            opened = None
        if state.hasTimedOut:
            if opened:  # the timer may run a little early
                state.setTimeoutDuration(max(opened[4] + wait - now, 1))
            else:
                state.remove()
            return
        ts, seq, value, deliveries, since = opened or (None, None, None, 0, now)
        for rows in batches:
            first = rows.sort_values(["ts", "seq"]).iloc[0]
            deliveries += int(rows["deliveries"].sum())
            if ts is None or (first["ts"], first["seq"]) < (ts, seq):
                ts, seq, value = int(first["ts"]), int(first["seq"]), first["value"]
        state.update((ts, seq, value, deliveries, since))
        state.setTimeoutDuration(max(since + wait - now, 1))

    rows = stream.where(F.col("key").isNotNull()).select("key", "seq", "value", F.unix_micros("ts").alias("ts"))
    firsts = rows.mapInPandas(earliest_of_keys, "key string, seq bigint, value string, ts bigint, deliveries bigint")
    panes = firsts.groupBy("key").applyInPandasWithState(
        pane, "key string, seq bigint, value string, ts bigint, deliveries bigint, opened_at bigint, fired_at bigint",
        "ts bigint, seq bigint, value string, deliveries bigint, opened bigint", "append", GroupStateTimeout.ProcessingTimeTimeout)
    return panes.withColumns({"ts": F.timestamp_micros("ts"), "opened_at": F.timestamp_millis("opened_at"),
                              "fired_at": F.timestamp_millis("fired_at")})


def start_coalescing(stream: DataFrame, path: str, checkpoint: str, window_seconds: int = 1,
                     lateness_seconds: int = 0, processing_seconds: int | None = None) -> StreamingQuery:
    """Publish closed windows to a Parquet folder (append mode, exactly once per window)."""
    writer = (coalesce_windows(stream, window_seconds, lateness_seconds).writeStream
              .format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if processing_seconds:
        writer = writer.trigger(processingTime=f"{int(processing_seconds)} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start()
