"""Changes whose order or origin was wrong: what they altered, and what puts it right.

Both operators fold changes per ``(resource, quad)``, so a hot resource spreads
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadcdc.functions.keys import partition_of
from quadcdc.operators.replay import CHANGE_COLUMNS, MESSAGE_SOURCE, QUAD, change_order


def arrival_order_conflicts(changes: DataFrame) -> DataFrame:
    """Quads that are live by producer time but not by arrival, or the reverse.

    ``changes`` are message changes, which arrive in the order of ``seq``.
    ``live`` tells the state by time; ``time_seq`` and ``arrival_seq`` name the
    messages that decide, and ``late_us`` is how much older the one that
    arrived last is.
    """
    last = changes.groupBy("resource", *QUAD).agg(
        F.max(F.struct("tx_ts", "seq", "op")).alias("timed"), F.max(F.struct("seq", "tx_ts", "op")).alias("arrived"))
    return last.where(F.col("timed.op") != F.col("arrived.op")).select(
        partition_of(F.col("resource")).alias("partition"), "resource", *QUAD, (F.col("timed.op") == "A").alias("live"),
        F.col("timed.seq").alias("time_seq"), F.col("arrived.seq").alias("arrival_seq"),
        (F.unix_micros("timed.tx_ts") - F.unix_micros("arrived.tx_ts")).alias("late_us"))


def corrections(changes: DataFrame, partition: str, from_ts, to_ts) -> DataFrame:
    """The changes that cancel what a partition received in ``[from_ts, to_ts)``, keeping the effect of all others.

    One row per quad whose present state differs from the one without the
    faulty changes: ``op`` is ``A`` if it must become live, else ``D``.  Only the
    partition's own changes are read.
    """
    faulty = (F.col("tx_ts") >= F.lit(from_ts).cast("timestamp")) & (F.col("tx_ts") < F.lit(to_ts).cast("timestamp"))
    state = changes.where(F.col("partition") == partition).groupBy("partition", "resource", *QUAD).agg(
        F.max(change_order()).alias("last"), F.max(F.when(~faulty, change_order())).alias("sound"))
    live = F.col("last.op_rank") == 0
    ought = F.coalesce(F.col("sound.op_rank") == 0, F.lit(False))
    return state.where(live != ought).select("partition", "resource", F.when(ought, "A").otherwise("D").alias("op"), *QUAD)


def as_changes(corrected: DataFrame, tx_ts: Column) -> DataFrame:
    """Corrections as rows of the change log, all in one transaction at ``tx_ts``."""
    own = {"tx_ts": tx_ts, "src": F.lit(MESSAGE_SOURCE), "seq": F.lit(None).cast("bigint"),
           "pos": F.lit(None).cast("int"), "tx_line": F.lit(None).cast("int"), "journal_path": F.lit(None).cast("string")}
    return corrected.withColumns(own).select(*CHANGE_COLUMNS)
