"""What the operators of this subpackage share: tables, written intermediates and files on shared storage."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from quadcdc.session import run_folder, table_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in the shared folder.

    It cuts the lineage: what follows reads the written rows, so a lost
    executor costs no recomputation and several readers cost one computation.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's URI and the folder's path in it; works in any task."""
    return fs.FileSystem.from_uri(uri)


def pack(df: DataFrame) -> DataFrame:
    """All columns of ``df`` in one struct ``row``, so that helper columns beside it clash with none."""
    from pyspark.sql import functions as F

    return df.select(F.struct(*[df[f"`{c}`"] for c in df.columns]).alias("row"))
