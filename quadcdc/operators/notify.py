"""Change notifications: one activity-stream event per message, under the resource's public URL.

The serialiser is a column function, so a deployment can swap the event
format (an Arrow-batched ``pandas_udf`` works as well as built-in
expressions); an empty or null result drops the event.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadcdc.functions.keys import public_url
from quadcdc.functions.timefmt import instant_literal
from quadcdc.operators.messages import classify_messages, distinct_messages
from quadcdc.operators.routing import Tenants

ACTIVITY_STREAMS_CONTEXT = "https://www.w3.org/ns/activitystreams"
EVENT_TYPE = "Update"

# A serialiser receives the notification's fields and returns the event text.
Serializer = Callable[[dict], Column]


def activity_stream_json(fields: dict) -> Column:
    """The default event: Activity Streams 2.0 JSON naming the resource by its public URL.

    The event id is derived from the message, never generated, so replays
    publish identical events.
    """
    return F.to_json(F.struct(
        F.lit(ACTIVITY_STREAMS_CONTEXT).alias("@context"),
        F.concat(F.lit("urn:event:"), F.sha2(F.concat_ws("|", fields["key"], fields["seq"].cast("string")), 256)).alias("id"),
        F.lit(EVENT_TYPE).alias("type"),
        F.struct(F.col(fields["object_id_col"]).alias("id")).alias("object"),
        instant_literal(fields["ts"]).alias("published"),
    ))


def notifications(decoded: DataFrame, seq_col: str = "seq", serializer: Serializer = activity_stream_json,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Events for routed messages with a valid payload: ``key, object_id, event_type, <seq_col>, value``.

    ``decoded`` carries ``key, seq, ts, base_url, routable`` and ``nq_valid``;
    its columns named in ``keep`` follow.
    """
    df = decoded.where(F.col("routable") & F.col("nq_valid"))
    df = df.withColumn("object_id", public_url(F.col("key"), F.col("base_url")))
    fields = {"key": F.col("key"), "seq": F.col("seq"), "ts": F.col("ts"), "object_id_col": "object_id",
              "quads": F.col("nq_quads")}
    out = df.select(
        "key", "object_id", F.lit(EVENT_TYPE).alias("event_type"), F.col("seq").alias(seq_col),
        serializer(fields).alias("value"), *keep,
    )
    return out.where(F.col("value").isNotNull() & (F.col("value") != F.lit("")))


def build_notifications(messages: DataFrame, tenants: Tenants,
                        serializer: Serializer = activity_stream_json, keep: tuple[str, ...] = ()) -> DataFrame:
    """At most one event per message (distinct ``seq``), for routable keys with valid payloads."""
    decoded = classify_messages(distinct_messages(messages), tenants, route_columns=("base_url",))
    return notifications(decoded, "source_seq", serializer, keep)
