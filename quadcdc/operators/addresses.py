"""Everything at or beneath an address: which change rows refer to it, and the rows after it moved."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadcdc.functions.keys import partition_of


def belongs(address: Column, root: str) -> Column:
    """Whether an address is ``root`` or lies beneath it, after a ``/``, ``#`` or ``?``.  False for null."""
    beneath = [address.startswith(root + sign) for sign in "/#?"]
    return F.coalesce(reduce(or_, beneath, address == F.lit(root)), F.lit(False))


def _addresses() -> dict[str, Column]:
    """The columns of a change row that hold addresses; an object does only where it is an IRI."""
    columns = {name: F.col(name) for name in ("resource", "subject", "predicate", "graph")}
    return columns | {"object": F.when(F.col("object_kind") == "iri", F.col("object"))}


def refers_to(root: str) -> Column:
    """Whether a change row is about ``root`` or something beneath it, or links there."""
    return reduce(or_, [belongs(address, root) for address in _addresses().values()])


def moved_address(address: Column, from_root: str, to_root: str) -> Column:
    """The address after ``from_root`` became ``to_root``."""
    rest = F.substring(address, F.lit(len(from_root) + 1), F.length(address))
    return F.when(belongs(address, from_root), F.concat(F.lit(to_root), rest)).otherwise(address)


def moved_changes(changes: DataFrame, from_root: str, to_root: str) -> DataFrame:
    """The same change rows with every address moved; literals stay as they are."""
    moved = {name: F.coalesce(moved_address(address, from_root, to_root), F.col(name))
             for name, address in _addresses().items()}
    return changes.withColumns(moved).withColumn("partition", partition_of(F.col("resource")))
