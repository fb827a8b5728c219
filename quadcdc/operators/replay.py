"""Replay of the change log into live quads, snapshots and per-resource metadata.

Change rows come from two places: stored journals and accepted change
messages.  They are ordered by ``ord = (source, tx_ts, seq or line, op)``:
journal rows first, then by time, then by message sequence or journal line,
and a delete wins an exact tie.  A quad is live in a resource when its last
change is an add.

The fold is two aggregations.  The first groups by ``(resource, quad)``, so a
resource with a huge number of quads still spreads over all tasks; the second
groups by resource and is combined map-side before its shuffle, so a hot
resource sends one partial row per task.  Nothing is collected per resource.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadcdc.functions.keys import partition_of
from quadcdc.functions.timefmt import instant_literal
from quadcdc.vocab import (
    DCTERMS_MODIFIED, DESCRIPTION_GRAPHS, LDP_INBOX, PREFER_CONTAINMENT, PREFER_MEMBERSHIP,
    PREFER_SERVER_MANAGED, PREFER_USER_MANAGED, QUAD_COLUMNS, RDF_TYPE, XSD_DATETIME,
)

QUAD = list(QUAD_COLUMNS)
CHANGE_COLUMNS = ["partition", "resource", "tx_ts", "seq", "pos", "tx_line", "journal_path", "src", "op", *QUAD]
SNAPSHOT_COLUMNS = ["partition", "resource", *QUAD]
JOURNAL_SOURCE, MESSAGE_SOURCE = 0, 1


def from_journals(imported: DataFrame) -> DataFrame:
    """Journal change rows (from :func:`quadcdc.operators.journals.import_change_rows`) in the change-log schema."""
    return imported.select(
        "partition", "resource", "tx_ts", F.lit(None).cast("bigint").alias("seq"),
        F.col("pos").cast("int").alias("pos"), F.col("tx_line").cast("int").alias("tx_line"),
        "journal_path", F.lit(JOURNAL_SOURCE).alias("src"), "op", *QUAD,
    )


def from_messages(rows: DataFrame) -> DataFrame:
    """Message change rows (from :func:`quadcdc.operators.messages.change_rows_from_messages`) in the change-log schema."""
    return rows.select(
        "partition", "resource", "tx_ts", F.col("seq").cast("bigint").alias("seq"),
        F.lit(None).cast("int").alias("pos"), F.lit(None).cast("int").alias("tx_line"),
        F.lit(None).cast("string").alias("journal_path"), F.lit(MESSAGE_SOURCE).alias("src"), "op", *QUAD,
    )


def change_order() -> Column:
    """The total order of changes within a resource; the greatest is the latest."""
    return F.struct(
        F.col("src"), F.col("tx_ts"),
        F.coalesce(F.col("seq"), F.col("pos").cast("bigint")).alias("k"),
        F.when(F.col("op") == "D", F.lit(1)).otherwise(F.lit(0)).alias("op_rank"),
    )


def transaction_key() -> Column:
    """Identity and order of the transaction a change row belongs to."""
    return F.struct(
        F.col("src"), F.col("tx_ts"),
        F.coalesce(F.col("seq"), F.col("tx_line").cast("bigint")).alias("k"),
        F.coalesce(F.col("journal_path"), F.lit("")).alias("path"),
    )


def distinct_changes(changes: DataFrame) -> DataFrame:
    """The change log without redelivered copies: one row per source row.

    The fold does not need this (a copy never changes the last op), so only
    jobs that count or render change rows pay for the shuffle.
    """
    return changes.dropDuplicates(["src", "resource", "seq", "journal_path", "pos", "op", *QUAD])


def ordered(changes: DataFrame) -> DataFrame:
    return changes.withColumns({"ord": change_order(), "tx": transaction_key()})


def quad_state(changes: DataFrame) -> DataFrame:
    """One row per ``(resource, quad)``: the last op and the latest change time.

    ``version`` is null; see :func:`versioned_state`.
    """
    state = changes.groupBy("resource", *QUAD).agg(F.max_by("op", change_order()).alias("last_op"), F.max("tx_ts").alias("last_tx"))
    return state.withColumns({"version": no_time(), "partition": partition_of(F.col("resource"))})


def versioned_state(changes: DataFrame) -> DataFrame:
    """:func:`quad_state`, and one row per resource and time at which one of its description graphs changed.

    The added rows have that time as ``version``, no quad and no last op.  A
    change of a description graph is grouped twice, by its quad and by its time, so
    one pass over the change log gives both and no quad carries a list of times.
    """
    described = F.col("graph").isin(list(DESCRIPTION_GRAPHS))
    both = F.when(described, F.array(no_time(), F.col("tx_ts"))).otherwise(F.array(no_time()))
    rows = changes.select("resource", "op", "tx_ts", change_order().alias("ord"), *QUAD, F.explode(both).alias("version"))
    is_quad = F.col("version").isNull()
    state = rows.withColumns({c: F.when(is_quad, F.col(c)) for c in QUAD}).groupBy("resource", *QUAD, "version").agg(
        F.max_by(F.when(is_quad, F.col("op")), "ord").alias("last_op"), F.max("tx_ts").alias("last_tx"))
    return state.withColumn("partition", partition_of(F.col("resource")))


STATE_SCHEMA = ("resource string, " + ", ".join(f"{c} string" for c in QUAD)
                + ", last struct<src: int, tx_ts: timestamp, k: bigint, op_rank: int>, last_tx timestamp")


def no_time() -> Column:
    return F.lit(None).cast("timestamp")


def folded(changes: DataFrame) -> DataFrame:
    """The latest change of each ``(resource, quad)`` among some change rows, and its latest change time.

    The greatest of several greatest changes is the greatest of all, so what
    is folded in parts can be folded again into the state of the whole log.
    """
    return changes.groupBy("resource", *QUAD).agg(F.max(change_order()).alias("last"), F.max("tx_ts").alias("last_tx"))


def folded_again(states: DataFrame) -> DataFrame:
    """One row per ``(resource, quad)`` from the rows of several parts."""
    return states.groupBy("resource", *QUAD).agg(F.max("last").alias("last"), F.max("last_tx").alias("last_tx"))


def state_of(states: DataFrame) -> DataFrame:
    """Folded rows with their last op, as :func:`quad_state` gives them."""
    op = F.when(F.col("last.op_rank") == 1, F.lit("D")).otherwise(F.lit("A"))
    return states.select("resource", *QUAD, op.alias("last_op"), "last_tx", no_time().alias("version"),
                         partition_of(F.col("resource")).alias("partition"))


def modified(quads: DataFrame) -> DataFrame:
    """Each resource's latest change time."""
    latest = quads.groupBy("resource").agg(F.max("last_tx").alias("modified"))
    return latest.withColumn("partition", partition_of(F.col("resource")))


def description_times(changes: DataFrame) -> DataFrame:
    """``resource, tx_ts``: the distinct times at which a description graph of a resource changed."""
    return changes.where(F.col("graph").isin(list(DESCRIPTION_GRAPHS))).select("resource", "tx_ts").distinct()


def version_lists(changes: DataFrame) -> DataFrame:
    """The sorted version times of each resource with change rows.

    Changes are reduced to distinct pairs of resource and time first; a pair
    without a time stands for the changes of other graphs.
    """
    described = F.when(F.col("graph").isin(list(DESCRIPTION_GRAPHS)), F.col("tx_ts"))
    pairs = changes.select("resource", described.alias("tx_ts")).distinct()
    lists = pairs.groupBy("resource").agg(F.array_sort(F.collect_list("tx_ts")).alias("versions"))
    return lists.select(partition_of(F.col("resource")).alias("partition"), "resource", "versions")


def metadata(quads: DataFrame) -> DataFrame:
    """The metadata row of each resource, from its quads and a row for each of its versions."""
    return resource_state(quads).select("partition", "resource", "interaction_model", "types", "inbox", "modified", "versions")


def with_times(quads: DataFrame, times: DataFrame) -> DataFrame:
    """Quads as :func:`quad_state` gives them, with a row for each distinct pair of ``times`` (resource, tx_ts)."""
    versions = times.select("resource", F.col("tx_ts").alias("version")).distinct()
    return quads.unionByName(versions, allowMissingColumns=True)


def _own(c: str, graph: str, predicate: str) -> Column:
    """The object of a live quad about the resource itself with this graph and predicate."""
    return F.when(
        (F.col("last_op") == "A") & (F.col("subject") == F.col("resource"))
        & (F.col("graph") == F.lit(graph)) & (F.col("predicate") == F.lit(predicate)),
        F.col(c),
    )


def resource_state(quads: DataFrame) -> DataFrame:
    """One row per resource with change rows: metadata fields and container sizes.

    ``interaction_model`` is the greatest server-managed ``rdf:type``,
    ``types`` the sorted user-managed ``rdf:type`` objects, ``inbox`` the
    greatest user-managed ``ldp:inbox``, all from live quads whose subject is
    the resource.  ``modified`` is the latest change time of any graph and
    ``versions`` the sorted times of changes to the description graphs, if
    ``quads`` has a row for each (see :func:`versioned_state`).
    """
    live = F.col("last_op") == "A"
    agg = quads.groupBy("resource").agg(
        F.max(_own("object", PREFER_SERVER_MANAGED, RDF_TYPE)).alias("interaction_model"),
        F.collect_set(_own("object", PREFER_USER_MANAGED, RDF_TYPE)).alias("types"),
        F.max(_own("object", PREFER_USER_MANAGED, LDP_INBOX)).alias("inbox"),
        F.max("last_tx").alias("modified"),
        F.array_sort(F.collect_list("version")).alias("versions"),
        F.count(F.when(live & (F.col("graph") == PREFER_CONTAINMENT), F.lit(1))).alias("children"),
        F.count(F.when(live & (F.col("graph") == PREFER_MEMBERSHIP), F.lit(1))).alias("members"),
    )
    return agg.select(
        partition_of(F.col("resource")).alias("partition"), "resource", "interaction_model",
        F.array_sort("types").alias("types"), "inbox", "modified",
        "versions", "children", "members",
    )


def inboxes(quads: DataFrame) -> DataFrame:
    """``resource, inbox`` of the resources whose metadata name an inbox."""
    inbox = _own("object", PREFER_USER_MANAGED, LDP_INBOX)
    return quads.where(inbox.isNotNull()).groupBy("resource").agg(F.max("object").alias("inbox"))


def live_quads(quads: DataFrame) -> DataFrame:
    """Rows of ``quad_state`` whose last change is an add, as snapshot rows."""
    return quads.where(F.col("last_op") == "A").select(*SNAPSHOT_COLUMNS)


def modified_quads(resources: DataFrame) -> DataFrame:
    """The server-managed ``dcterms:modified`` quad each snapshot carries."""
    return resources.select(
        "partition", "resource",
        F.col("resource").alias("subject"),
        F.lit(DCTERMS_MODIFIED).alias("predicate"),
        instant_literal(F.col("modified")).alias("object"),
        F.lit("literal").alias("object_kind"),
        F.lit(XSD_DATETIME).alias("datatype"),
        F.lit(None).cast("string").alias("lang"),
        F.lit(PREFER_SERVER_MANAGED).alias("graph"),
    )


def snapshot(quads: DataFrame, resources: DataFrame) -> DataFrame:
    """Every resource's live quads plus its ``dcterms:modified`` quad."""
    return live_quads(quads).unionByName(modified_quads(resources))


def last_modified(changes: DataFrame) -> DataFrame:
    """Latest change time of each resource, and that time as the snapshot's literal."""
    agg = changes.groupBy("resource").agg(F.max("tx_ts").alias("modified"))
    return agg.select(
        partition_of(F.col("resource")).alias("partition"), "resource", "modified",
        instant_literal(F.col("modified")).alias("literal"))


def as_of(changes: DataFrame, instant) -> DataFrame:
    """Change rows at or before an instant."""
    return changes.where(F.col("tx_ts") <= F.lit(instant).cast("timestamp"))


def net_changes(changes: DataFrame, from_ts, to_ts) -> DataFrame:
    """Quads live at ``to_ts`` but not at ``from_ts`` (``added``) and the reverse (``removed``).

    Both states come from one aggregation per ``(resource, quad)``: the last
    op among changes up to each instant.
    """
    t0, t1 = F.lit(from_ts).cast("timestamp"), F.lit(to_ts).cast("timestamp")
    upto = changes.where(F.col("tx_ts") <= t1)
    state = upto.groupBy("resource", *QUAD).agg(
        F.max_by("op", F.when(F.col("tx_ts") <= t0, change_order())).alias("op_from"),
        F.max_by("op", change_order()).alias("op_to"),
    )
    live_from = F.coalesce(F.col("op_from") == "A", F.lit(False))
    live_to = F.coalesce(F.col("op_to") == "A", F.lit(False))
    change = F.when(live_to & ~live_from, F.lit("added")).when(live_from & ~live_to, F.lit("removed"))
    return state.select(
        partition_of(F.col("resource")).alias("partition"), "resource", change.alias("change"), *QUAD,
    ).where(F.col("change").isNotNull())


def version_snapshots(changes: DataFrame) -> DataFrame:
    """Each resource's snapshot at each of its version times.

    The change history of every ``(resource, quad)`` is cut into validity
    intervals ``[start, end)`` per source (journal, messages), with ties at
    one instant collapsed to their last op; a quad is live at ``v`` when the
    interval of messages holding ``v`` is an add, or, before the quad's
    first message change, when the journal interval holding ``v`` is.  Only
    add intervals that overlap the resource's version span are joined with
    its versions.
    """
    per_instant = changes.groupBy("resource", *QUAD, "src", "tx_ts").agg(
        F.max_by("op", change_order()).alias("op"))
    w = Window.partitionBy("resource", *QUAD, "src").orderBy("tx_ts")
    intervals = per_instant.withColumns({
        "end": F.lead("tx_ts").over(w),
        "first_msg": F.min(F.when(F.col("src") == MESSAGE_SOURCE, F.col("tx_ts"))).over(
            Window.partitionBy("resource", *QUAD)),
    })
    versions = description_times(changes).withColumnRenamed("tx_ts", "version")
    span = versions.groupBy("resource").agg(F.min("version").alias("v0"), F.max("version").alias("v1"))
    adds = intervals.where(F.col("op") == "A").join(span, "resource").where(
        (F.col("tx_ts") <= F.col("v1")) & (F.col("end").isNull() | (F.col("end") > F.col("v0"))))
    pairs = adds.join(versions, "resource").where(
        (F.col("tx_ts") <= F.col("version"))
        & (F.col("end").isNull() | (F.col("version") < F.col("end")))
        & ((F.col("src") == MESSAGE_SOURCE) | F.col("first_msg").isNull() | (F.col("version") < F.col("first_msg")))
    )
    live = pairs.select("resource", "version", *QUAD).distinct()
    live = live.withColumn("partition", partition_of(F.col("resource")))
    modified = versions.select(
        partition_of(F.col("resource")).alias("partition"), "resource", "version",
        F.col("resource").alias("subject"), F.lit(DCTERMS_MODIFIED).alias("predicate"),
        instant_literal(F.col("version")).alias("object"), F.lit("literal").alias("object_kind"),
        F.lit(XSD_DATETIME).alias("datatype"), F.lit(None).cast("string").alias("lang"),
        F.lit(PREFER_SERVER_MANAGED).alias("graph"),
    )
    cols = ["partition", "resource", "version", *QUAD]
    return live.select(*cols).unionByName(modified.select(*cols))


def resource_activity(changes: DataFrame) -> DataFrame:
    """Per resource and UTC day: transactions, change rows, adds and deletes.

    Transactions are counted exactly in two steps: rows are first grouped by
    transaction (which spreads a hot resource over many tasks), then the
    per-transaction counts are summed per resource and day, combined map-side.
    """
    day = F.to_date(F.to_utc_timestamp(F.col("tx_ts"), F.current_timezone()))
    per_tx = distinct_changes(changes).groupBy("resource", day.alias("day"), transaction_key().alias("tx")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("op") == "A", F.lit(1))).alias("adds"),
        F.count(F.when(F.col("op") == "D", F.lit(1))).alias("deletes"),
    )
    per_day = per_tx.groupBy("resource", "day").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("rows").alias("change_rows"),
        F.sum("adds").alias("adds"),
        F.sum("deletes").alias("deletes"),
    )
    return per_day.select(
        partition_of(F.col("resource")).alias("partition"), "resource", "day", "transactions",
        F.col("change_rows").cast("bigint"), F.col("adds").cast("bigint"), F.col("deletes").cast("bigint"))
