"""What the log of snapshot rebuilds says about pending changes and about the delay of refreshes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadcdc.operators.coalesce import SEQ_BLOCK, window_column


def pending_refreshes(transactions: DataFrame, rebuilds: DataFrame) -> DataFrame:
    """One row per resource with changes that no successful rebuild had read.

    ``transactions`` holds one row per message (``partition, resource, seq,
    tx_ts`` and ``quads``, its number of change rows).  A rebuild covers its
    resource's messages up to ``last_seq``.
    """
    covered = rebuilds.where(F.col("committed_at").isNotNull()).groupBy("resource").agg(
        F.max("last_seq").alias("covered_seq"))
    pending = transactions.where(F.col("quads") > 0).join(covered, "resource", "left").where(
        F.col("covered_seq").isNull() | (F.col("covered_seq") < F.col("seq")))
    return pending.groupBy("partition", "resource", "covered_seq").agg(
        F.count(F.lit(1)).alias("pending_messages"), F.sum("quads").alias("pending_changes"),
        F.min("tx_ts").alias("oldest_pending"))


def refresh_latency(accepted: DataFrame, rebuilds: DataFrame, window_seconds: int = 1, block: int = SEQ_BLOCK) -> DataFrame:
    """Per coalesced request the first rebuild that had read all its messages, and the time until it was committed.

    Requests and rebuilds of a key form one line ordered by sequence number,
    and each request takes the next rebuild on it.  The line is cut into
    blocks of sequence numbers: a request without a rebuild in the rest of its
    block takes the first one of the next block that has any, so no task
    holds a whole hot key.
    """
    if window_seconds <= 0:
        raise ValueError("window_seconds must be positive: without windows there are no requests to measure")
    requests = accepted.dropDuplicates(["seq"]).groupBy("key", window_column(window_seconds).alias("w")).agg(
        F.count(F.lit(1)).alias("messages"), F.min("ts").alias("first_ts"), F.max("seq").alias("at"))
    answers = rebuilds.where(F.col("committed_at").isNotNull() & F.col("last_seq").isNotNull()).groupBy(
        F.col("resource").alias("key"), F.col("last_seq").alias("at")).agg(
        F.min(F.struct("last_seq", "committed_at", "rebuild_id")).alias("rebuild"))
    line = requests.unionByName(answers, allowMissingColumns=True).withColumn("block", F.floor(F.col("at") / block))

    # Backwards, so that the next rebuild is the last one seen; a rebuild comes before requests of the same number.
    within = Window.partitionBy("key", "block").orderBy(F.desc("at"), F.col("rebuild").isNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    later = Window.partitionBy("key").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = line.groupBy("key", "block").agg(F.min("rebuild").alias("head")).select(
        "key", "block", F.last("head", ignorenulls=True).over(later).alias("next_head"))
    answered = line.withColumn("next", F.last("rebuild", ignorenulls=True).over(within)).where(
        F.col("w").isNotNull()).join(blocks, ["key", "block"])
    answer = F.coalesce("next", "next_head")
    return answered.select(
        "key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "messages", "first_ts",
        answer["rebuild_id"].alias("rebuild_id"), answer["committed_at"].alias("committed_at"),
        (F.unix_micros(answer["committed_at"]) - F.unix_micros("first_ts")).alias("latency_us"))
