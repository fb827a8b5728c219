"""Mix sources to target weights with hash thresholds, without sorting any documents.

Every source shares the mix by its weight.  A source gives whole passes over its
documents plus a part of them: the documents whose hash lies under a threshold.
The threshold comes from histograms of sizes by source and hash bucket.  The
bucket in which the budget ends is split again into finer buckets, and only
that one.  All of it is DataFrame aggregation on a narrow table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadcdc.llm.common import pack, written

#: Hash bits of each histogram; together they tell single documents apart.
LEVELS = (12, 14, 14)
#: Thresholds are broadcast up to so many sources; beyond, Spark joins by source.
MAX_BROADCAST_SOURCES = 100_000

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float = 1.0, max_repeat: float = 3.0) -> DataFrame:
    """``source, source_size, target`` from a table of ``source, source_size`` with a row per source.

    Sources in code-point order, null last, weigh 1, 2, 3, 1, ...  Together
    they get ``share`` of all words.  No target exceeds ``max_repeat`` times its
    source; what is over goes to the other sources by weight.  That is a common
    level per unit of weight: with sources in order of the level at which they
    fill up, it is the first at which all further ones still have room.
    """
    position = F.row_number().over(Window.orderBy(F.col("source").isNull(), F.col("source")))
    full = F.lit(float(max_repeat)) * F.col("source_size")
    everything = Window.partitionBy()
    order = Window.orderBy("fills_at", "position")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    weighed = sizes.withColumn("position", position).withColumn("weight", (F.col("position") - 1) % 3 + 1)
    weighed = weighed.withColumn("fills_at", full / F.col("weight")).withColumn(
        "total", F.sum("source_size").over(everything) * F.lit(float(share)))
    left = F.col("total") - F.coalesce(F.sum(full).over(before), F.lit(0.0))
    levels = weighed.withColumn("level", left / F.sum("weight").over(after))
    levels = levels.withColumn("common", F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(everything))
    return levels.select("source", "source_size", F.least(
        full, F.coalesce(F.col("common") * F.col("weight"), full)).alias("target"))


def _slice(hashed: Column, level: int) -> Column:
    """The bits of a hash that the histogram of a level counts."""
    return F.shiftrightunsigned(hashed, 64 - sum(LEVELS[:level + 1])).bitwiseAND((1 << LEVELS[level]) - 1)


def thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """``source, passes, threshold`` per source: documents are taken ``passes`` times, once more under the threshold.

    ``sized`` has ``source, size, hash``.  The threshold is compared with the
    hash's leading bits (see :func:`copies`).
    """
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = targets.select("source", passes.cast("int").alias("passes"), F.lit(0).cast("long").alias("prefix"),
                           (F.col("target") - passes * F.col("source_size")).alias("rest"))
    for level, bits in enumerate(LEVELS):
        state = written(state, "mixing-level")  # a row per source
        known = _small(state.select(F.col("source").alias("s"), "prefix", "rest"))
        inside = sized.join(known, F.col("s").eqNullSafe(F.col("source")))
        if level:  # only the bucket in which the budget ended
            inside = inside.where(F.shiftrightunsigned("hash", 64 - sum(LEVELS[:level])) == F.col("prefix"))
        counts = inside.groupBy("s", _slice(F.col("hash"), level).alias("bucket")).agg(
            F.sum("size").alias("words"), F.first("rest").alias("rest"))
        upto = F.sum("words").over(Window.partitionBy("s").orderBy("bucket"))
        ends = counts.withColumn("upto", upto).groupBy("s").agg(
            F.min(F.when(F.col("upto") > F.col("rest"), F.col("bucket"))).alias("over"),
            F.max(F.when(F.col("upto") <= F.col("rest"), F.col("upto"))).alias("used"),
            F.min(F.when(F.col("upto") > F.col("rest"), F.col("upto"))).alias("next"))
        last = F.col("rest") - F.coalesce("used", F.lit(0)) > F.col("next") - F.col("rest")  # nearer with it than without
        beyond = F.coalesce(last.cast("int"), F.lit(0)) if level == len(LEVELS) - 1 else F.lit(0)
        state = state.join(ends, F.col("s").eqNullSafe(F.col("source")), "left").select(
            "source", "passes",
            (F.col("prefix") * (1 << bits) + F.coalesce("over", F.lit(0)) + beyond).alias("prefix"),
            (F.col("rest") - F.coalesce("used", F.lit(0))).alias("rest"))
    return written(state.select("source", "passes", F.col("prefix").alias("threshold")), "mixing-thresholds")


def _small(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcasting if it has few rows."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_SOURCES else df


def copies(hashed: Column) -> Column:
    """How often the mix takes a document, given its source's ``passes`` and ``threshold``."""
    under = F.shiftrightunsigned(hashed, 64 - sum(LEVELS)) < F.col("threshold")
    return F.col("passes") + under.cast("int")


def document_hash(row: str = "") -> Column:
    """The hash that places a document (doc_id, text) in its source's mix; the same in every run."""
    return F.xxhash64(f"{row}doc_id", f"{row}text")


def plan_mix(documents: DataFrame, share: float = 1.0, max_repeat: float = 3.0) -> tuple[DataFrame, DataFrame]:
    """The sizes of all ``documents`` and, per source, its size, target, passes and threshold.

    Sizes are ``doc_id, source, size, hash``.  A null text has size 0, a null
    source is a source of its own, and an empty table gives two empty tables.
    """
    sized = written(documents.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                     document_hash().alias("hash")), "mixing-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = written(source_targets(totals, share, max_repeat), "mixing-targets")
    limits = thresholds(sized, targets).withColumnRenamed("source", "s")
    return sized, targets.join(limits, F.col("s").eqNullSafe(F.col("source"))).drop("s")


def mix_report(documents: DataFrame) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` per document: the words that the mix takes of it, repeats counted."""
    sized, plan = plan_mix(documents)
    plan = _small(plan.withColumnRenamed("source", "s"))
    return sized.join(plan, F.col("s").eqNullSafe(F.col("source"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies(F.col("hash"))).alias("taken"))


def mix(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that the mix takes, each as often as it takes them, with their own columns."""
    _, plan = plan_mix(documents)
    plan = _small(plan.select(F.col("source").alias("s"), "passes", "threshold"))
    rows = pack(documents).withColumn("hash", document_hash("row."))
    taken = rows.join(plan, F.col("s").eqNullSafe(F.col("row.source")))
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), copies(F.col("hash"))))).select("row.*")
