"""Links between resources: dangling members and children, and everything beneath a container."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadcdc.operators.replay import SNAPSHOT_COLUMNS
from quadcdc.operators.routing import Tenants, with_route
from quadcdc.plans.store import Store
from quadcdc.vocab import INTERNAL_PREFIX, PREFER_CONTAINMENT, PREFER_MEMBERSHIP

LEVEL_SCHEMA = "iri string, depth int, parent string"


def orphan_members(live: DataFrame, known: DataFrame, tenants: Tenants) -> DataFrame:
    """Live membership and containment quads that point to a resource of this repository without any change.

    ``known`` holds each ``resource`` with change rows once.
    """
    links = live.where(F.col("graph").isin(PREFER_MEMBERSHIP, PREFER_CONTAINMENT)
                       & (F.col("object_kind") == "iri") & F.col("object").startswith(INTERNAL_PREFIX))
    routed = with_route(links, tenants, key="object", columns=(), partition_col="object_partition").where("routable")
    targets = known.select(F.col("resource").alias("target"))
    return routed.join(targets, F.col("object") == F.col("target"), "left_anti").select(*SNAPSHOT_COLUMNS)


def containment_links(live: DataFrame) -> DataFrame:
    """Distinct pairs of a container (``parent``) and an IRI that it holds (``iri``)."""
    return live.where((F.col("graph") == PREFER_CONTAINMENT) & (F.col("object_kind") == "iri")).select(
        F.col("resource").alias("parent"), F.col("object").alias("iri")).distinct()


def container_subtree(live: DataFrame, known: DataFrame, root: str, store: Store) -> DataFrame:
    """Every IRI beneath ``root``: ``iri, depth, parent, stored``.

    The tree is walked level by level.  Each level is written to ``store``, so
    plans stay short however deep the tree is; an IRI that an earlier level
    holds is not visited again, which ends cycles.  ``parent`` is the smallest
    one that is a level above.
    """
    spark = live.sparkSession
    edges = store.publish("edges", "all", containment_links(live))

    def write_level(depth: int, rows: DataFrame) -> DataFrame:
        return store.publish("levels", str(depth), rows.select("iri", F.lit(depth).alias("depth"), "parent"))

    depth = 0
    level = write_level(depth, spark.createDataFrame([(root, None)], "iri string, parent string"))
    while not level.isEmpty():
        depth += 1
        visited = spark.read.schema(LEVEL_SCHEMA).parquet(store.path("levels")).select("iri")
        children = edges.join(level.select(F.col("iri").alias("parent")), "parent", "left_semi")
        level = write_level(depth, children.join(visited, "iri", "left_anti").groupBy("iri").agg(
            F.min("parent").alias("parent")))
    found = spark.read.schema(LEVEL_SCHEMA).parquet(store.path("levels")).where(F.col("depth") > 0)
    stored = known.select(F.col("resource").alias("iri"), F.lit(True).alias("stored"))
    return found.join(stored, "iri", "left").select("iri", "depth", "parent", F.coalesce("stored", F.lit(False)).alias("stored"))
