"""Groups of linked items: small ones inside a task, all of them with Spark."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadcdc.llm.common import written


def groups_between(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For a matrix of links between rows and columns: each one's group, -1 where it has no link.

    A group is named by the smallest row in it.
    """
    rows, cols = linked.any(1), linked.any(0)
    of_row, of_col = np.full(len(rows), -1), np.full(len(cols), -1)
    if rows.any():
        inside = linked[np.ix_(rows, cols)]
        names = np.flatnonzero(rows)
        none = len(linked)
        while True:
            by_col = np.where(inside, names[:, None], none).min(0)
            new = np.minimum(names, np.where(inside, by_col, none).min(1))
            if (new == names).all():
                break
            names = new
        of_row[rows], of_col[cols] = names, by_col
    return of_row, of_col


def connected(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (a, b: long): the smallest node that its links reach.

    Nodes are tied to smaller and smaller neighbours, alternately from above
    and from below, until every group is a star around its smallest node.  The
    number of rounds grows with the logarithm of a group's extent.  Minima are
    combined before each shuffle, so a node with very many links is no hot spot.
    """

    def ordered(df: DataFrame, a: str, b: str) -> DataFrame:
        return df.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct()

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = written(ordered(links, "a", "b"), "links")
    before = state(edges)
    while before[0]:
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        least = both.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
        from_above = both.where("b > a").join(least, F.col("a") == F.col("n")).select("b", F.least("a", "m").alias("m"))
        edges = written(ordered(from_above, "b", "m"), "links")
        least = edges.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
        joined = edges.join(least, F.col("a") == F.col("n"))
        from_below = joined.select("b", "m").union(least.select("n", "m"))
        edges = written(ordered(from_below, "b", "m"), "links")
        now = state(edges)
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
