"""Column functions on resource keys: partition name and public URL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadcdc.vocab import INTERNAL_PREFIX


def partition_of(key: Column) -> Column:
    """The text after the first ':' up to the next '/' (or the end).

    Null when the key is null or has no ':'.  The scheme is not checked, nothing
    is trimmed and case is kept, so ``http://h/x`` gives the empty string.
    """
    colon = F.instr(key, ":")
    rest = F.substring(key, colon + 1, F.greatest(F.length(key) - colon, F.lit(0)))
    return F.when(colon > 0, F.substring_index(rest, "/", 1))


def has_partition(key: Column) -> Column:
    """A key that names a partition at all: not null and with a ':'."""
    return key.isNotNull() & (F.instr(key, ":") > 0)


def public_url(key: Column, base_url: Column, prefix: str = INTERNAL_PREFIX) -> Column:
    """The base URL followed by the key without the internal prefix; other keys unchanged.

    The partition name stays in the URL and slashes are not normalised.
    """
    return F.when(
        key.startswith(prefix),
        F.concat(base_url, F.substring(key, len(prefix) + 1, F.greatest(F.length(key) - len(prefix), F.lit(0)))),
    ).otherwise(key)
