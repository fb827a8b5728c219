"""Near-duplicate vectors: all pairs over a cosine threshold, by traversing two cover trees at once.

Vectors are compared on the unit sphere, where a cosine is a distance.  A cover
tree has levels of nodes with halving radii: every vector lies within a level's
radius of its node's centre, and the centres of one level stay centres on the
next.  Two nodes whose balls lie too far apart hold no pair, two that lie close
enough hold only pairs, and all other ones are compared again one level down.

The top level is Spark's: cells around centres found in a sample hold all
vectors, large cells are cut into parts, and pairs of cells that may hold a pair
are compared in tasks of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadcdc.llm.common import written
from quadcdc.llm.links import connected, groups_between
from quadcdc.llm.vectors import matrix, numbered, sample

#: Vectors in a part of a cell, about, and cells and sampled vectors at most.
PART_ROWS = 4096
MAX_CELLS = 512
SAMPLE_ROWS = 4096
#: Radii of a tree's levels.
RADII = (0.5, 0.25, 0.125, 0.0625)
#: Rounding room for distances taken from cosines.
ROOM = 1e-6


def distances(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def spread_out(points: np.ndarray, k: int) -> np.ndarray:
    """Up to k unit points, each the farthest from those before it: a prefix covers all within a shrinking radius."""
    chosen, nearest = [0], points @ points[0]
    while len(chosen) < min(k, len(points)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, points @ points[chosen[-1]])
    return points[chosen]


def build(points: np.ndarray) -> np.ndarray:
    """A cover tree of unit points: for each point and level, the position of its node's centre."""
    levels = np.empty((len(points), len(RADII)), np.int32)
    parent = np.zeros(len(points), np.int32)
    crowded = np.ones(len(points), bool)  # in a node with others; the rest are their own centres from here on
    for level, radius in enumerate(RADII):
        own = np.arange(len(points), dtype=np.int32)
        open_ = crowded.copy()
        # a node's centre first, so that it stays one
        order = np.flatnonzero(crowded)
        order = order[np.argsort(parent[order] != order, kind="stable")] if level else order
        for i in order:
            if open_[i]:
                rest = np.flatnonzero(open_ & (parent == parent[i]))
                near = rest[distances(points[rest] @ points[i]) <= radius]
                own[near] = i
                own[i] = i
                open_[near] = False
                open_[i] = False
        levels[:, level] = parent = own
        crowded = np.bincount(own, minlength=len(points))[own] > 1
    return levels


def compare(a: np.ndarray, tree_a: np.ndarray, b: np.ndarray, tree_b: np.ndarray,
            cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Node pairs of two trees that hold only links, level by level.

    Yields each level's nodes of the points of both trees, the nodes' centres
    and the matrix of linked nodes.
    """
    reach = float(np.sqrt(2 - 2 * cosine))
    above_a, above_b, unsure = np.zeros(len(a), int), np.zeros(len(b), int), np.ones((1, 1), bool)
    for level in range(len(RADII) + 1):
        sides = []
        for points, tree, above, alive in ((a, tree_a, above_a, unsure.any(1)), (b, tree_b, above_b, unsure.any(0))):
            inside = np.flatnonzero((above >= 0) & alive[above])
            names = tree[inside, level] if level < len(RADII) else inside
            centers, node = np.unique(names, return_inverse=True)
            radius = np.zeros(len(centers))
            np.maximum.at(radius, node, distances(np.einsum("ij,ij->i", points[inside], points[names])) * (names != inside))
            of = np.full(len(points), -1)
            of[inside] = node
            sides.append((centers, of, radius))
        (centers_a, of_a, radius_a), (centers_b, of_b, radius_b) = sides
        if not len(centers_a) or not len(centers_b):
            return
        near = a[centers_a] @ b[centers_b].T
        open_pairs = unsure[above_a[centers_a]][:, above_b[centers_b]] if unsure.size > 1 else True
        linked = near >= cosine
        wide_a, wide_b = radius_a > 0, radius_b > 0
        unsure = np.zeros(near.shape, bool)
        for rows, cols in ((wide_a, slice(None)), (~wide_a, wide_b)):  # single points are sure
            room = radius_a[rows, None] + radius_b[cols][None]
            gap = distances(near[rows][:, cols])
            all_linked = gap + room <= reach - ROOM
            unsure_here = ~all_linked & (gap - room <= reach + ROOM)
            if room.shape[1] and room.shape[0]:
                alone = room == 0
                block = np.ix_(np.flatnonzero(rows), np.arange(len(centers_b))[cols])
                linked[block] = np.where(alone, linked[block], all_linked)
                unsure[block] = unsure_here & ~alone
        yield of_a, of_b, centers_a, centers_b, linked & open_pairs
        unsure &= open_pairs
        above_a, above_b = of_a, of_b
        if not unsure.any():
            return


def links_between(nodes_a: np.ndarray, a: np.ndarray, tree_a: np.ndarray, nodes_b: np.ndarray, b: np.ndarray,
                  tree_b: np.ndarray, cosine: float) -> pd.DataFrame:
    """``node, links, linked_to``: how many links a vector has with the other side, and a vector that its group shares."""
    found = []
    for of_a, of_b, centers_a, centers_b, linked in compare(a, tree_a, b, tree_b, cosine):
        if not linked.any():
            continue
        group_a, group_b = groups_between(linked)
        for nodes, of, group, links in (
                (nodes_a, of_a, group_a, linked @ np.bincount(of_b[of_b >= 0], minlength=len(centers_b))),
                (nodes_b, of_b, group_b, np.bincount(of_a[of_a >= 0], minlength=len(centers_a)) @ linked)):
            inside = np.flatnonzero((of >= 0) & (group[of] >= 0))
            found.append(pd.DataFrame({"node": nodes[inside], "links": links[of[inside]],
                                       "linked_to": nodes_a[centers_a[group[of[inside]]]]}))
    return pd.concat(found) if found else pd.DataFrame({"node": [], "links": [], "linked_to": []}, dtype="int64")


def near_vectors(embeddings: DataFrame, cosine: float = 0.9) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` per row of ``embeddings`` (vec_id, embedding).

    Vectors that are null, zero or hold null or non-finite components have no
    links and stand for themselves.  Repeated rows are vectors of their own.
    All comparable vectors must have the same length.
    """
    rows = numbered(embeddings)
    usable = rows.where("vector IS NOT NULL")
    total = usable.count()
    if not total:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    some = sample(usable, SAMPLE_ROWS)
    centers = spread_out(some / np.linalg.norm(some, axis=1, keepdims=True), min(MAX_CELLS, -(-total // PART_ROWS)))

    @F.pandas_udf("vector binary, cell int, away double")
    def placed(vectors: pd.Series) -> pd.DataFrame:
        x = matrix(vectors)
        x = x / np.linalg.norm(x, axis=1, keepdims=True)
        near = x @ centers.T
        cell = near.argmax(1)
        return pd.DataFrame({"vector": [v.tobytes() for v in x], "cell": cell,
                             "away": distances(near[np.arange(len(x)), cell])})

    cells = written(usable.select("node", placed("vector").alias("at")).select("node", "at.*"), "cells")
    sizes = {r["cell"]: r for r in cells.groupBy("cell").agg(F.count("*").alias("n"), F.max("away").alias("radius")).collect()}
    parts = np.array([-(-sizes[c]["n"] // PART_ROWS) if c in sizes else 0 for c in range(len(centers))])
    radius = np.array([sizes[c]["radius"] if c in sizes else 0.0 for c in range(len(centers))])
    first = np.concatenate([[0], np.cumsum(parts)])
    may_link = distances(centers @ centers.T) - radius[:, None] - radius <= np.sqrt(2 - 2 * cosine) + ROOM

    def plant(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("node")
        return cell.assign(tree=[t.tobytes() for t in build(matrix(cell["vector"]))])[["node", "part", "vector", "tree"]]

    part = F.element_at(F.lit([int(x) for x in first]), F.col("cell") + 1) + F.pmod(
        F.xxhash64("node"), F.element_at(F.lit([max(1, int(x)) for x in parts]), F.col("cell") + 1)).cast("int")
    planted = written(cells.withColumn("part", part).groupBy("part").applyInPandas(
        plant, "node long, part int, vector binary, tree binary"), "cover-trees")
    cell_of = np.repeat(np.arange(len(centers)), parts)

    @F.pandas_udf("array<long>")
    def meetings(own: pd.Series) -> pd.Series:
        others = {p: np.flatnonzero(may_link[cell_of[p]][cell_of]) for p in own.unique()}
        return own.map(lambda p: np.minimum(p, others[p]) * len(cell_of) + np.maximum(p, others[p]))

    def link(meeting: pd.DataFrame) -> pd.DataFrame:
        sides = []
        for p in sorted(meeting["part"].unique()):
            side = meeting[meeting["part"] == p].sort_values("node")
            tree = np.frombuffer(b"".join(side["tree"]), np.int32).reshape(len(side), -1)
            sides.append((side["node"].to_numpy(), matrix(side["vector"]), tree))
        if meeting["meeting"].iloc[0] % (len(cell_of) + 1):  # two different parts
            return links_between(*sides[0], *sides[1], cosine) if len(sides) > 1 else links_between(
                *sides[0], *(x[:0] for x in sides[0]), cosine)
        found = links_between(*sides[0], *sides[0], cosine)
        found["links"] /= 2  # both sides report every link, and each vector's with itself
        return found

    met = planted.select("node", "part", "vector", "tree", F.explode(meetings("part")).alias("meeting"))
    found = written(met.groupBy("meeting").applyInPandas(link, "node long, links double, linked_to long"), "vector-links")
    degrees = found.groupBy("node").agg((F.sum("links") - 1).cast("long").alias("links"))
    groups = connected(found.select(F.col("node").alias("a"), F.col("linked_to").alias("b"))).withColumnRenamed("node", "g")
    named = rows.join(degrees, "node", "left").join(groups, F.col("node") == F.col("g"), "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "node").alias("component"))
    firsts = named.groupBy(F.col("component").alias("c")).agg(F.min("vec_id").alias("component_id"))
    return named.join(firsts, F.col("component") == F.col("c")).select(
        "vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))
