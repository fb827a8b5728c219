"""Data for readers of the store: N-Quads snapshots, JSON-LD metadata and the public dump.

Each resource's document is assembled from its rows by one aggregation per
resource; the rows are rendered first, in parallel, so the per-resource step
only joins strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadcdc.functions.keys import partition_of, public_url
from quadcdc.functions.nquads import encode_quad
from quadcdc.functions.timefmt import instant_literal
from quadcdc.operators.routing import Tenants, with_route
from quadcdc.vocab import INTERNAL_PREFIX, METADATA_CONTEXT, QUAD_COLUMNS


def export_nquads(snapshot: DataFrame) -> DataFrame:
    """One N-Quads document per resource: ``resource, partition, quads, text``; every line ends in LF."""
    lines = snapshot.select(
        "resource", "partition", F.concat(encode_quad(*[F.col(c) for c in QUAD_COLUMNS]), F.lit("\n")).alias("line"))
    docs = lines.groupBy("resource", "partition").agg(
        F.count(F.lit(1)).alias("quads"),
        F.array_join(F.array_sort(F.collect_list("line")), "").alias("text"),
    )
    return docs.select("resource", "partition", "quads", "text")


def export_metadata(metadata: DataFrame, context: str = METADATA_CONTEXT) -> DataFrame:
    """One JSON-LD document per resource; null members are left out, empty lists kept."""
    doc = F.to_json(F.struct(
        F.lit(context).alias("@context"),
        F.col("resource").alias("@id"),
        F.col("interaction_model").alias("@type"),
        F.col("types").alias("type"),
        F.transform("versions", instant_literal).alias("generatedAtTime"),
        F.col("inbox").alias("inbox"),
        instant_literal(F.col("modified")).alias("modified"),
    ))
    return metadata.select("resource", "partition", doc.alias("json"))


def public_dump(snapshot: DataFrame, tenants: Tenants) -> DataFrame:
    """Snapshot rows of routable resources, with the IRIs of this repository replaced by public URLs.

    Each IRI goes under the base URL of its own partition.  IRIs of unknown
    partitions, other IRIs, blank nodes and literals stay as they are.
    """
    routed = with_route(snapshot, tenants, key="resource", columns=("base_url",)).where("routable")
    out = routed.withColumn("url", public_url(F.col("resource"), F.col("base_url")))
    for name in ("subject", "predicate", "object", "graph"):
        internal = F.col(name).startswith(INTERNAL_PREFIX)
        if name == "object":
            internal &= F.col("object_kind") == "iri"
        bases = tenants.lookup(F.col("base_url").alias("_base"))
        out = out.join(bases, F.when(internal, partition_of(F.col(name))) == F.col("_tenant"), "left")
        out = out.withColumn(name, F.when(F.col("_tenant").isNotNull(), public_url(F.col(name), F.col("_base")))
                             .otherwise(F.col(name))).drop("_tenant", "_base")
    return out.select("partition", "resource", "url", *QUAD_COLUMNS).distinct()
