"""Vectors as the operators on embeddings read them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadcdc.llm.common import written


def comparable() -> Column:
    """Whether ``embedding`` can be compared: present, not zero, and without null or non-finite components."""
    return F.expr("""embedding IS NOT NULL AND exists(embedding, x -> x <> 0)
        AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))""").eqNullSafe(True)


def numbered(embeddings: DataFrame) -> DataFrame:
    """``node, vec_id, vector`` per row: a number of its own, and its components in binary (double), null if not comparable."""

    @F.pandas_udf("binary")
    def packed(vectors: pd.Series) -> pd.Series:
        return vectors.map(lambda v: None if v is None else np.asarray(v, "<f8").tobytes())

    rows = embeddings.select(F.monotonically_increasing_id().alias("node"), F.col("vec_id").cast("long").alias("vec_id"),
                             packed(F.when(comparable(), F.col("embedding"))).alias("vector"))
    return written(rows, "vectors")


def matrix(vectors: pd.Series) -> np.ndarray:
    """Packed vectors as the rows of a matrix."""
    return np.frombuffer(b"".join(vectors), "<f8").reshape(len(vectors), -1)


def sample(rows: DataFrame, size: int) -> np.ndarray:
    """At most about ``size`` vectors, spread over all rows by a hash of their numbers, always the same ones."""
    total = max(1, rows.count())
    place = F.pmod(F.xxhash64("node"), F.lit(1 << 30)) / (1 << 30)
    found = rows.where(place <= size / total).orderBy("node").select("vector").limit(2 * size).toPandas()["vector"]
    return matrix(found) if len(found) else matrix(rows.limit(size).toPandas()["vector"])
