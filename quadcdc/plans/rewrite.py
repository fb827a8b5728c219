"""Rewriting the stored history: taking resources down, and moving them to another address.

The result is a new store.  Its change log is written whole, because any row may
link to what goes or moves; snapshots and metadata are rebuilt only for resources
whose rows changed, and copied for all others.  Readers switch to the new store once
it is complete, and the old one can then be dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadcdc.operators import addresses
from quadcdc.operators.routing import Tenants, with_route
from quadcdc.plans import service as svc
from quadcdc.plans.store import Store


class MoveError(ValueError):
    """Resources can't be moved: a new key is taken, or its partition is unknown."""


def erase(old: Store, new: Store, root: str) -> None:
    """Write ``old`` to ``new`` without ``root``, all beneath it, and every link to them.

    Rejected messages for them go too.
    """
    changes, gone = svc.read_changes(old), addresses.refers_to(root)
    _replace(old, new, changes.where(~gone), changes.where(gone).select("resource"))
    rejects = old.read_table("rejects").drop("batch")
    new.write_batch("rejects", "kept", rejects.where(~addresses.belongs(F.col("key"), root)))


def move(old: Store, new: Store, from_root: str, to_root: str, tenants: Tenants) -> None:
    """Write ``old`` to ``new`` with ``from_root`` and all beneath it at ``to_root``, references included.

    Raises :class:`MoveError` before anything is written if a new key belongs
    to no known partition or to a resource that stays.
    """
    changes = svc.read_changes(old)
    _check_new_keys(svc.known_resources(old), from_root, to_root, tenants)
    named = changes.where(addresses.refers_to(from_root)).select("resource").distinct()
    after = named.select(addresses.moved_address(F.col("resource"), from_root, to_root).alias("resource"))
    _replace(old, new, addresses.moved_changes(changes, from_root, to_root), named.unionByName(after))
    new.write_batch("rejects", "kept", old.read_table("rejects").drop("batch"))


def _check_new_keys(resources: DataFrame, from_root: str, to_root: str, tenants: Tenants) -> None:
    moves = addresses.belongs(F.col("resource"), from_root)
    moving = resources.where(moves).select(addresses.moved_address(F.col("resource"), from_root, to_root).alias("key"))
    unknown = with_route(moving, tenants, columns=()).where(~F.col("routable")).select("key").first()
    if unknown:
        raise MoveError(f"no partition is configured for {unknown['key']!r}")
    taken = moving.join(resources.where(~moves).select(F.col("resource").alias("key")), "key", "left_semi").first()
    if taken:
        raise MoveError(f"{taken['key']!r} exists already")


def _replace(old: Store, new: Store, changes: DataFrame, touched: DataFrame) -> None:
    """Write ``changes`` as the history of ``new``; rebuild what is stored of ``touched`` resources, copy the rest."""
    new.write_batch("changes", "rewritten", changes)
    svc.remember_resources(new, "rewritten")
    new.fold("rewritten")
    touched = new.publish("touched", "rewritten", touched.distinct())
    for table, rebuilt in (("snapshot", new.current_snapshot(touched)), ("resources", new.current_resources(touched))):
        kept = old.read_table(table).drop("batch").join(touched, "resource", "left_anti")
        new.write_batch(table, "rewritten", kept.unionByName(rebuilt))
