"""Change notifications for readers that were away: one ordered collection in pages, and an outbox by inbox."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadcdc.operators.coalesce import SEQ_BLOCK
from quadcdc.operators.notify import ACTIVITY_STREAMS_CONTEXT


def numbered(notifications: DataFrame, page_size: int, block: int = SEQ_BLOCK) -> DataFrame:
    """Notifications with ``position`` (1, 2, 3 and so on in the order of ``source_seq``) and ``page``.

    The sequence is cut into blocks.  Rows are numbered within their block and
    moved up by the counts of earlier blocks, so no task sorts more than one block.
    """
    if page_size < 1:
        raise ValueError("page_size must be positive")
    rows = notifications.withColumn("block", F.floor(F.col("source_seq") / F.lit(block)))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("block").agg(F.count(F.lit(1)).alias("rows")).select(
        "block", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("block").orderBy("source_seq"))
    placed = rows.withColumn("within", within).join(offsets, "block").withColumn("position", F.col("offset") + F.col("within"))
    page = F.floor((F.col("position") - 1) / F.lit(page_size)) + 1
    return placed.withColumn("page", page.cast("bigint")).drop("block", "within", "offset")


def entry_document(spark: SparkSession, collection: str, total: int, last_page: int) -> DataFrame:
    """One row ``json``: the collection with its number of events, its first and its last page."""
    document = {"@context": ACTIVITY_STREAMS_CONTEXT, "type": "OrderedCollection", "id": collection, "totalItems": total}
    if last_page:
        document |= {"first": f"{collection}/pages/1", "last": f"{collection}/pages/{last_page}"}
    return spark.createDataFrame([(json.dumps(document),)], "json string")


def page_documents(entries: DataFrame, collection: str, last_page: int) -> DataFrame:
    """``page, json``: one document per page with its events in order and the addresses of its neighbours.

    Events must be JSON texts, as the default serialiser writes them.
    """
    def address(page):
        return F.concat(F.lit(f"{collection}/pages/"), page.cast("string"))

    page = F.col("page")
    head = F.to_json(F.struct(
        F.lit(ACTIVITY_STREAMS_CONTEXT).alias("@context"), F.lit("OrderedCollectionPage").alias("type"),
        address(page).alias("id"), F.lit(collection).alias("partOf"), F.when(page > 1, address(page - 1)).alias("prev"),
        F.when(page < last_page, address(page + 1)).alias("next")))
    events = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "value"))), lambda e: e["value"]), ",")
    pages = entries.groupBy("page").agg(events.alias("events"))
    opened = F.regexp_replace(head, r"\}$", ',"orderedItems":[')
    return pages.select("page", F.concat(opened, F.col("events"), F.lit("]}")).alias("json"))


def addressed(notifications: DataFrame, inboxes: DataFrame) -> DataFrame:
    """Notifications of resources that name an inbox: ``request_seq, inbox, key, object_id, value``."""
    receivers = inboxes.select(F.col("resource").alias("key"), "inbox")
    return notifications.join(receivers, "key").select("request_seq", "inbox", "key", "object_id", "value")
