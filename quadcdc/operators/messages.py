"""Operators on keyed change messages: decoding, tagging, rejects and change rows.

All of them are projections, filters and one left join against the (small,
checked) tenant lookup, so they run unchanged on streaming DataFrames.
Deduplicating redelivered messages by ``seq`` is the only shuffle, and it is
applied only where an output is counted per message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadcdc.functions.keys import has_partition
from quadcdc.functions.nquads import with_decoded_payload
from quadcdc.operators.routing import Tenants, with_route
from quadcdc.vocab import (
    BAD_KEY, CACHE_REFRESH, CHANGE_TOPICS, MALFORMED_PAYLOAD, NULL_PAYLOAD, QUAD_COLUMNS,
    UNKNOWN_PARTITION, UNKNOWN_RESOURCE,
)

CHANGE_TOPIC_NAMES = tuple(CHANGE_TOPICS)


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per message: rows with the same ``seq`` are redelivered copies."""
    return df.dropDuplicates(["seq"])


def topic_op(topic: Column, topics=CHANGE_TOPICS) -> Column:
    """``'A'`` or ``'D'`` for a change topic, null otherwise."""
    out = None
    for name, (op, _) in topics.items():
        out = (F.when if out is None else out.when)(topic == F.lit(name), F.lit(op))
    return out


def topic_graph(topic: Column, topics=CHANGE_TOPICS) -> Column:
    """The named graph a change topic writes, null otherwise."""
    out = None
    for name, (_, graph) in topics.items():
        out = (F.when if out is None else out.when)(topic == F.lit(name), F.lit(graph))
    return out


def tag_changes(messages: DataFrame, topics=CHANGE_TOPICS) -> DataFrame:
    """One row per change message: its operation, target graph and transaction time.

    The transaction time is the message's own ``ts``, so replaying the same
    messages gives the same times.  Keys and payloads are not checked.
    """
    df = distinct_messages(messages.where(F.col("topic").isin(list(topics))).select("seq", "key", "topic", "ts"))
    return df.select(
        "seq", "key", "topic",
        topic_op(F.col("topic"), topics).alias("op"),
        topic_graph(F.col("topic"), topics).alias("target_graph"),
        F.col("ts").alias("tx_ts"),
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add ``nq_valid``, ``nq_statements`` and ``nq_quads`` (the payload's set of quads).

    Blank nodes are scoped by the message's ``seq``.
    """
    return with_decoded_payload(messages, "value", F.col("seq").cast("string"))


def reject_reason(key: Column, routable: Column, value: Column, valid: Column,
                  topic: Column, known: Column | None) -> Column:
    """The first reject reason that applies, tested in order, or null when accepted."""
    reason = (
        F.when(~has_partition(key), F.lit(BAD_KEY))
        .when(~routable, F.lit(UNKNOWN_PARTITION))
        .when(value.isNull(), F.lit(NULL_PAYLOAD))
        .when(~valid, F.lit(MALFORMED_PAYLOAD))
    )
    if known is not None:
        reason = reason.when((topic == F.lit(CACHE_REFRESH)) & ~known, F.lit(UNKNOWN_RESOURCE))
    return reason


def classify_messages(messages: DataFrame, tenants: Tenants, resources: DataFrame | None = None,
                      route_columns=("data_path", "base_url")) -> DataFrame:
    """Decode, route and judge every delivered row.

    Adds the decoding columns, ``partition``, the tenant columns, ``routable``,
    ``reason`` and ``accepted``.  When ``resources`` (a one-column table of
    resources that have change rows) is given, refresh requests for other
    keys are rejected as ``unknown_resource``.
    """
    df = with_route(decode_messages(messages), tenants, columns=route_columns)
    reason = reject_reason(F.col("key"), F.col("routable"), F.col("value"), F.col("nq_valid"), F.col("topic"), None)
    df = df.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    return df if resources is None else with_unknown_resources(df, resources)


def with_unknown_resources(judged: DataFrame, resources: DataFrame) -> DataFrame:
    """Reject refresh requests whose resource has no change rows as ``unknown_resource``.

    Only refresh requests that passed every earlier test are joined with the
    resource list, so the other messages (most of them, and every message of
    a hot change key) are not shuffled for it.
    """
    pending = (F.col("topic") == F.lit(CACHE_REFRESH)) & F.col("reason").isNull()
    known = resources.select(F.col("resource").alias("_known_key")).distinct().withColumn("_known", F.lit(True))
    asked = judged.where(pending)
    asked = asked.join(known, asked["key"] == known["_known_key"], "left")
    asked = asked.withColumn("reason", F.when(F.col("_known").isNull(), F.lit(UNKNOWN_RESOURCE)))
    asked = asked.withColumn("accepted", F.col("reason").isNull()).drop("_known_key", "_known")
    return judged.where(~F.coalesce(pending, F.lit(False))).unionByName(asked)


def change_rows_from_messages(classified: DataFrame, topics=CHANGE_TOPICS) -> DataFrame:
    """Change rows of accepted change-topic messages: one per distinct quad in the topic's graph.

    Columns: ``partition, resource, tx_ts, seq, op`` and the quad.  Quads of
    other graphs, including the default graph, are ignored; a redelivered
    message yields the same rows again (harmless for replay, deduplicate by
    ``seq`` where rows are counted).
    """
    df = classified.where(F.col("accepted") & F.col("topic").isin(list(topics)))
    df = df.select(
        "partition", F.col("key").alias("resource"), F.col("ts").alias("tx_ts"), "seq",
        topic_op(F.col("topic"), topics).alias("op"),
        topic_graph(F.col("topic"), topics).alias("_target"),
        F.explode_outer("nq_quads").alias("q"),
    )
    df = df.where(F.col("q").isNotNull() & (F.col("q.graph") == F.col("_target")))
    return df.select("partition", "resource", "tx_ts", "seq", "op", *[F.col("q." + c).alias(c) for c in QUAD_COLUMNS])


def split_rejects(classified: DataFrame) -> DataFrame:
    """One row per message: its original fields, ``accepted`` and the first reject ``reason``."""
    return distinct_messages(classified).select("seq", "topic", "key", "value", "accepted", "reason")


def rejects_table(classified: DataFrame, stage: str) -> DataFrame:
    """Rejected messages with their stage and reason, one row per message."""
    return distinct_messages(classified.where(~F.col("accepted"))).select(
        "topic", "key", "value", "ts", "seq",
        F.when(F.col("topic") == CACHE_REFRESH, F.lit("refresh")).otherwise(F.lit(stage)).alias("stage"), "reason")


def accepted_rows(classified: DataFrame, topics=CHANGE_TOPICS) -> DataFrame:
    """Accepted rows of the change topics as delivered (redeliveries kept), with the original payload."""
    return classified.where(F.col("accepted") & F.col("topic").isin(list(topics))).select(
        "topic", "seq", "key", "value", "ts")
