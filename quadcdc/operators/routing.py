"""Tenant settings: validation at start-up, and routing of keys to their tenant.

The settings table is configuration: it is checked on the driver before any
message is read, and its row count is taken at the same time, so the lookup
is broadcast only when that count proves it small.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadcdc.functions.keys import partition_of

# The lookup is broadcast to every task only below this many tenants.
MAX_BROADCAST_TENANTS = 100_000


class SettingsError(ValueError):
    """The tenant settings are inconsistent; the service must not start."""


def _blank(c: Column) -> Column:
    return c.isNull() | (c == F.lit(""))


def settings_problems(settings: DataFrame) -> DataFrame:
    """One row per distinct partition name with its first problem, or a null problem.

    Problems, tested in order: ``duplicate`` (the name is on several rows),
    ``missing_data_path`` and ``missing_base_url`` (null or empty).  Names are
    compared exactly.
    """
    grouped = settings.groupBy("partition").agg(
        F.count(F.lit(1)).alias("rows"),
        F.first("data_path").alias("data_path"),
        F.first("base_url").alias("base_url"),
    )
    problem = (
        F.when(F.col("rows") > 1, F.lit("duplicate"))
        .when(_blank(F.col("data_path")), F.lit("missing_data_path"))
        .when(_blank(F.col("base_url")), F.lit("missing_base_url"))
    )
    return grouped.select("partition", "data_path", "base_url", problem.alias("problem"))


@dataclass(frozen=True)
class Tenants:
    """Validated tenant settings, with the row count that bounds their size."""

    df: DataFrame
    count: int

    @property
    def broadcastable(self) -> bool:
        return self.count <= MAX_BROADCAST_TENANTS

    def lookup(self, *columns: str) -> DataFrame:
        """The ``partition -> columns`` table, broadcast when its size allows."""
        table = self.df.select(F.col("partition").alias("_tenant"), *columns)
        return F.broadcast(table) if self.broadcastable else table


def load_tenants(settings: DataFrame) -> Tenants:
    """Check the settings and return them; raise :class:`SettingsError` on any problem.

    Every partition needs a data location and a public base URL and must be
    named once.  This runs on the settings table alone, before any message is read.
    """
    bad = (
        settings_problems(settings)
        .where(F.col("problem").isNotNull() | F.col("partition").isNull())
        .limit(20)
        .collect()
    )
    if bad:
        detail = ", ".join(f"{r['partition']!r}: {r['problem'] or 'null_name'}" for r in bad)
        raise SettingsError(f"inconsistent partition settings: {detail}")
    return Tenants(settings.select("partition", "data_path", "base_url"), settings.count())


def with_route(df: DataFrame, tenants: Tenants, key: str = "key", columns=("data_path", "base_url"),
               partition_col: str = "partition") -> DataFrame:
    """Add ``partition`` (partition_of(key)), the tenant's columns and ``routable``.

    A left join against the settings lookup: unknown partitions keep their
    row with null tenant columns and ``routable`` false.
    """
    lookup = tenants.lookup(*columns)
    with_part = df.withColumn(partition_col, partition_of(F.col(key)))
    joined = with_part.join(lookup, with_part[partition_col] == lookup["_tenant"], "left")
    return joined.withColumn("routable", F.col("_tenant").isNotNull()).drop("_tenant")


def route_storage(messages: DataFrame, tenants: Tenants) -> DataFrame:
    """One row per message whose key is routable, with its tenant's data location."""
    routed = with_route(messages.dropDuplicates(["seq"]), tenants, columns=("data_path",))
    return routed.where("routable").select("seq", "key", "partition", "data_path")


def route_base_url(messages: DataFrame, tenants: Tenants) -> DataFrame:
    """One row per message whose key is routable, with its tenant's public base URL."""
    routed = with_route(messages.dropDuplicates(["seq"]), tenants, columns=("base_url",))
    return routed.where("routable").select("seq", "key", "partition", "base_url")
