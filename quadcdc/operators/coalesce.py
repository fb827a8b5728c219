"""Coalescing refresh triggers: one request per key (and time window).

Bursts of changes to one resource should trigger one rebuild.  The surviving
message is the earliest by ``(ts, seq)``; payloads are never merged.  Counts
are of distinct messages, so redelivered copies are collapsed first by
``(key[, window], seq)``, which also spreads a hot key over many tasks before
the per-key aggregation, itself combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Late-row detection cuts the sequence into blocks of this many numbers; one task reads whole blocks, payloads included.
SEQ_BLOCK = 1 << 16


def _earliest(group_cols) -> list:
    pick = F.min_by(F.struct("seq", "value", "ts"), F.struct("ts", "seq"))
    return [pick.alias("first"), F.count(F.lit(1)).alias("messages")]


def _collapse(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``(keys, seq)``: redelivered copies are identical."""
    return df.groupBy(*keys, "seq").agg(F.first("value").alias("value"), F.min("ts").alias("ts"))


def coalesce_per_key(messages: DataFrame) -> DataFrame:
    """One row per non-null key: its earliest message (null payloads kept) and the message count."""
    df = _collapse(messages.where(F.col("key").isNotNull()), ["key"])
    out = df.groupBy("key").agg(*_earliest(["key"]))
    return out.select("key", "first.seq", "first.value", "first.ts", "messages")


def window_column(seconds: int):
    """Fixed event-time windows of ``seconds``, aligned to the epoch: ``[start, start + N)``."""
    return F.window("ts", f"{int(seconds)} seconds")


def coalesce_tumbling(messages: DataFrame, window_seconds: int = 1) -> DataFrame:
    """One row per key and fixed window holding one of its messages: the earliest one and the count."""
    if window_seconds <= 0:
        raise ValueError("window_seconds must be positive; use coalesce_bypass to relay every message")
    df = messages.where(F.col("key").isNotNull()).withColumn("w", window_column(window_seconds))
    df = _collapse(df, ["key", "w"])
    out = df.groupBy("key", "w").agg(*_earliest(["key", "w"]))
    return out.select(
        "key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "first.seq", "first.value", "first.ts", "messages",
    )


def coalesce_bypass(accepted: DataFrame) -> DataFrame:
    """Relay every delivered row unchanged (the coalescing window is off)."""
    return accepted.select("seq", "key", "value", "ts")


def coalesce_requests(accepted: DataFrame, window_seconds: int = 1) -> DataFrame:
    """Refresh requests: coalesced per key and window when the window is on, else every row."""
    if window_seconds > 0:
        return coalesce_tumbling(accepted, window_seconds)
    return accepted.select(
        "key", F.lit(None).cast("timestamp").alias("window_start"), F.lit(None).cast("timestamp").alias("window_end"),
        "seq", "value", "ts", F.lit(1).cast("bigint").alias("messages"),
    )


def late_messages(accepted: DataFrame, window_seconds: int = 1, block: int = SEQ_BLOCK) -> DataFrame:
    """Flag each message (distinct ``seq``) that arrives after its window closed.

    Messages arrive in ``seq`` order; a message is late when its window ends at
    or before the greatest ``ts`` of all earlier messages.  That running
    maximum is a prefix scan: the sequence is cut into blocks, each block's
    maximum is combined over earlier blocks (one small row per block), and
    within a block a running window finishes the scan, so no task ever holds
    more than one block.
    """
    msgs = accepted.select("seq", "key", "value", "ts").dropDuplicates(["seq"])
    msgs = msgs.withColumn("_block", F.floor(F.col("seq") / F.lit(block)))
    blocks = msgs.groupBy("_block").agg(F.max("ts").alias("_block_max"))
    prior = blocks.select(
        "_block",
        F.max("_block_max").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
    )
    in_block = Window.partitionBy("_block").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    msgs = msgs.withColumn("_running", F.max("ts").over(in_block)).join(prior, "_block")
    watermark = F.greatest(F.col("_before"), F.col("_running"))
    end = window_column(window_seconds).getField("end")
    return msgs.withColumn("late", F.coalesce(end <= watermark, F.lit(False))).drop(
        "_block", "_running", "_before")


def drop_late(accepted: DataFrame, window_seconds: int = 1) -> DataFrame:
    """Tumbling coalescing over the messages that were not late (late rows count nowhere)."""
    flagged = late_messages(accepted, window_seconds)
    return coalesce_tumbling(flagged.where(~F.col("late")), window_seconds)
