"""Containment that is not a tree: children with several parents, and containers that hold themselves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadcdc.plans.store import Store


def containment_faults(links: DataFrame, store: Store) -> DataFrame:
    """``iri, parents, cycle`` for each child with two or more parents or on a cycle.

    ``links`` holds distinct pairs of ``parent`` and ``iri``.  ``cycle`` is the
    smallest IRI of those that reach each other with this one, or null.
    """
    links = store.publish("links", "all", links)
    loops = links.where(F.col("parent") == F.col("iri")).select("iri", F.col("iri").alias("itself"))
    parents = links.groupBy("iri").agg(F.count(F.lit(1)).alias("parents"))
    named = parents.join(cycles(links, store), "iri", "left").join(loops, "iri", "left")
    return named.select("iri", "parents", F.coalesce("cycle", "itself").alias("cycle")).where(
        (F.col("parents") > 1) | F.col("cycle").isNotNull())


def cycles(links: DataFrame, store: Store) -> DataFrame:
    """``iri, cycle`` for every IRI on a cycle of two or more.

    In each pass, every IRI learns the first of all that reach it and the first
    of all that it reaches, in an order by hash.  Where both are the same one, it
    lies on a cycle with it.  Links between IRIs that learned different ones are on no
    cycle and go, as do those that lead from or to an end, so a forest is gone after the first passes.
    """
    found = links.sparkSession.createDataFrame([], "iri string, root string")
    work = links.where(F.col("parent") != F.col("iri"))
    turn = 0
    while True:
        inner = work.join(work.select(F.col("iri").alias("parent")).distinct(), "parent", "left_semi")
        inner = inner.join(work.select(F.col("parent").alias("iri")).distinct(), "iri", "left_semi")
        work = store.publish("inner_links", str(turn), inner.select("parent", "iri"))
        if work.isEmpty():
            break
        firsts = _firsts(work, store, turn)
        together = F.col("above") == F.col("below")
        found = found.unionByName(firsts.where(together).select("iri", F.col("above.iri").alias("root")))
        rest = firsts.where(~together).select("iri", "above", "below")
        ends = rest.select(F.col("iri").alias("parent"), F.col("above").alias("a"), F.col("below").alias("b"))
        work = work.join(rest, "iri").join(ends, "parent").where(
            (F.col("above") == F.col("a")) & (F.col("below") == F.col("b"))).select("parent", "iri")
        turn += 1
    groups = found.groupBy("root").agg(F.min("iri").alias("cycle"), F.count(F.lit(1)).alias("size"))
    return found.join(groups.where(F.col("size") > 1), "root").select("iri", "cycle")


def _place(iri: Column) -> Column:
    return F.struct(F.xxhash64(iri).alias("hash"), iri.alias("iri"))


def _firsts(links: DataFrame, store: Store, turn: int) -> DataFrame:
    """``iri, above, below``: the first IRI that reaches each one, and the first that it reaches, itself included.

    Each step asks the neighbours and also the first ones found so far, whose own
    findings lie further away, so that the steps grow with the logarithm of a cycle's length.
    """
    ends = links.select("iri").unionByName(links.select(F.col("parent").alias("iri"))).distinct()
    state = store.publish("firsts", f"{turn}-0", ends.select(
        "iri", _place(F.col("iri")).alias("above"), _place(F.col("iri")).alias("below"), F.lit(True).alias("moved")))
    nothing = F.lit(None).cast(state.schema["above"].dataType)
    step = 0
    while not state.where("moved").isEmpty():
        step += 1
        known = state.select(F.col("iri").alias("k"), F.col("above").alias("a"), F.col("below").alias("b"))
        own = state.select("iri", "above", "below", F.col("above").alias("was_above"), F.col("below").alias("was_below"))
        heard = [
            links.join(known, F.col("parent") == F.col("k")).select("iri", F.col("a").alias("above"), nothing.alias("below")),
            links.join(known, F.col("iri") == F.col("k")).select(
                F.col("parent").alias("iri"), nothing.alias("above"), F.col("b").alias("below")),
            state.join(known, F.col("above.iri") == F.col("k")).select("iri", F.col("a").alias("above"), nothing.alias("below")),
            state.join(known, F.col("below.iri") == F.col("k")).select("iri", nothing.alias("above"), F.col("b").alias("below")),
        ]
        for h in heard:
            own = own.unionByName(h, allowMissingColumns=True)
        best = own.groupBy("iri").agg(*[F.min(c).alias(c) for c in ("above", "below", "was_above", "was_below")])
        state = store.publish("firsts", f"{turn}-{step}", best.select("iri", "above", "below", (
            (F.col("above") != F.col("was_above")) | (F.col("below") != F.col("was_below"))).alias("moved")))
    return state.drop("moved")
