"""Approximate nearest neighbours by position on shifted space-filling curves.

Each curve orders all vectors by the Hilbert key of a random projection, shifted
by a random amount.  Near vectors are mostly near on some curve.  Every curve is
cut into key ranges of about equal size.  A query is compared with the vectors of
its own range and of those beside it, on every curve, and the nearest of all
these are returned with their exact distances.

The ranges are shares of all vectors, so recall doesn't depend on how many there
are.  How large a share must be depends on the vectors: the fewer directions they
vary in, the smaller.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadcdc.llm.common import written
from quadcdc.llm.vectors import matrix, numbered, sample

#: Vectors that the curves are fitted to, and vectors or queries compared in one task, at most (in expectation).
SAMPLE_ROWS = 8192
PART_ROWS = 8192


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions on a Hilbert curve of grid cells (rows of unsigned coordinates under 2**bits).

    The bits of a row's key, ``bits`` times the number of coordinates, must fit into 63.
    """
    x = [c.astype(np.int64) for c in cells.T]
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for i in range(len(x)):
            flip = (x[i] & bit) != 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & below)
            x[0] = np.where(flip, x[0] ^ below, x[0] ^ swap)
            x[i] = x[i] ^ swap if i else x[0]
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn = np.where(x[-1] & (1 << level), turn ^ ((1 << level) - 1), turn)
    x = [c ^ turn for c in x]
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for c in x:
            key = key << 1 | (c >> level) & 1
    return key


@dataclass(frozen=True)
class Curve:
    """One ordering: a projection, the grid's edges in each projected direction, and the keys between ranges."""

    projection: np.ndarray
    edges: np.ndarray
    cuts: np.ndarray
    bits: int

    def keys(self, points: np.ndarray) -> np.ndarray:
        flat = points @ self.projection
        return hilbert_keys(np.stack([np.searchsorted(e, x) for e, x in zip(self.edges, flat.T, strict=True)], 1), self.bits)

    def ranges(self, points: np.ndarray) -> np.ndarray:
        """The key range of each point.  Where one key fills several ranges, equal points take the first."""
        return np.searchsorted(self.cuts, self.keys(points))


def fit_curves(points: np.ndarray, curves: int, ranges: int, directions: int = 4, bits: int = 6, seed: int = 1) -> list[Curve]:
    """Curves fitted to sampled vectors: grid cells and key ranges hold about equally many of them."""
    r = np.random.default_rng(seed)
    fitted = []
    for _ in range(curves):
        projection = np.linalg.qr(r.normal(size=(points.shape[1], min(directions, points.shape[1]))))[0]
        # the data fill half of the grid, at a random place
        steps = np.arange(1, 1 << bits) / (1 << bits) * 2 - r.random(projection.shape[1])[:, None]
        flat = points @ projection
        edges = np.stack([np.where(s <= 0, -np.inf, np.where(s >= 1, np.inf, np.quantile(x, np.clip(s, 0, 1))))
                          for s, x in zip(steps, flat.T, strict=True)])
        curve = Curve(projection, edges, np.empty(0, np.int64), bits)
        keys = np.sort(curve.keys(points))
        fitted.append(Curve(projection, edges, keys[np.arange(1, ranges) * len(keys) // ranges], bits))
    return fitted


def nearest(queries: np.ndarray, query_nodes: np.ndarray, points: np.ndarray, nodes: np.ndarray, ids: np.ndarray,
            k: int) -> pd.DataFrame:
    """``query, node, vec_id, score`` of the k nearest points of each query, itself left out; ties go to smaller ids."""
    found = []
    length = np.einsum("ij,ij->i", points, points)
    for q, own in zip(queries, query_nodes, strict=True):
        rough = length - 2 * (points @ q)
        rough[nodes == own] = np.inf
        others = np.isfinite(rough).sum()
        if not others:
            continue
        edge = np.partition(rough, min(k, others) - 1)[min(k, others) - 1]
        near = np.flatnonzero(rough <= edge + 1e-9 * (1 + abs(edge) + q @ q))
        near = near[np.isfinite(rough[near])]
        score = np.sqrt(((points[near] - q) ** 2).sum(1))
        best = np.lexsort((ids[near], score))[:k]
        found.append(pd.DataFrame({"query": own, "node": nodes[near[best]], "vec_id": ids[near[best]], "score": score[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query": [], "node": [], "vec_id": [], "score": []})


def search(embeddings: DataFrame, is_query: Column, k: int = 10, curves: int = 16, ranges: int = 64,
           beside: int = 4) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id, rank, vec_id, score`` (Euclidean distance).

    ``is_query`` selects rows of ``embeddings`` (vec_id, embedding) by
    ``vec_id``; all rows but the query's own are candidates.  A query sees
    ``2 * beside + 1`` of the ``ranges`` of each curve.  Null, zero and
    non-finite vectors take no part; comparable ones must have the same length.
    """
    rows = numbered(embeddings).where("vector IS NOT NULL")
    points = sample(rows, SAMPLE_ROWS) if rows.head(1) else np.zeros((1, 1))
    fitted = fit_curves(points, curves, ranges)

    @F.pandas_udf("array<int>")
    def ranges_of(vectors: pd.Series) -> pd.Series:
        x = matrix(vectors)
        return pd.Series(list(np.stack([c.ranges(x) for c in fitted], 1).astype(np.int32)))

    placed = written(rows.select("node", "vec_id", "vector",
                                 F.coalesce(is_query, F.lit(False)).alias("is_query"), ranges_of("vector").alias("at")), "curves")
    on_curves = placed.select("node", "vec_id", "is_query", F.posexplode("at").alias("curve", "range"))
    window = F.sequence(F.greatest(F.col("range") - beside, F.lit(0)), F.least(F.col("range") + beside, F.lit(ranges - 1)))
    # A row for each range of each curve: into how many parts its vectors and the queries that see it are cut.
    seen = on_curves.where("is_query").select("curve", F.explode(window).alias("range")).groupBy("curve", "range").agg(
        F.ceil(F.count("*") / PART_ROWS).alias("query_parts"))
    parts = F.broadcast(on_curves.groupBy("curve", "range").agg(F.ceil(F.count("*") / PART_ROWS).alias("parts"))
                        .join(seen, ["curve", "range"]))
    spread = F.xxhash64("node")

    def upto(parts: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))

    exploded = placed.select("node", "vec_id", "vector", "is_query", F.posexplode("at").alias("curve", "range"))
    candidates = exploded.join(parts, ["curve", "range"]).select(
        "curve", "range", F.pmod(spread, "parts").alias("part"), upto("query_parts").alias("query_part"),
        "node", "vec_id", "vector", F.lit(False).alias("asks"))
    queries = exploded.where("is_query").withColumn("range", F.explode(window)).join(parts, ["curve", "range"]).select(
        "curve", "range", upto("parts").alias("part"), F.pmod(spread, "query_parts").alias("query_part"),
        "node", "vec_id", "vector", F.lit(True).alias("asks"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        asks, points = group[group["asks"]], group[~group["asks"]]
        ids = points["vec_id"].to_numpy()
        return nearest(matrix(asks["vector"]), asks["node"].to_numpy(), matrix(points["vector"]),
                       points["node"].to_numpy(), ids, k)

    found = candidates.union(queries).groupBy("curve", "range", "part", "query_part").applyInPandas(
        compare, "query long, node long, vec_id long, score double")
    order = Window.partitionBy("query").orderBy("score", "vec_id", "node")
    ranked = found.dropDuplicates(["query", "node"]).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = placed.where("is_query").select(F.col("node").alias("query"), F.col("vec_id").alias("query_id"))
    return ranked.join(names, "query").select("query_id", "rank", "vec_id", "score")
