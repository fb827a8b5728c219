"""The stored state of the service on plain Parquet: change log, folded state, side tables.

Layout under one root folder (on shared storage)::

    changes/batch=<name>/     change rows
    state/batch=<name>/       the latest change of each quad of each resource among those of one batch
    versions/batch=<name>/    times at which resources' descriptions changed
    known/batch=<name>/       resources that have change rows
    merged/batch=<name>/      which parts of the state a merged part replaces
    rejects/, quarantine/, notifications/, dirty/, requests/   side tables, one folder per batch

The state is a log-structured merge: a batch adds a part that holds its own
changes only, so its cost follows the batch, whatever has been stored before.
Folding keeps the greatest change, so parts can be folded again in any order and
more than once: readers fold all of them, and :meth:`Store.compact` replaces them
by one.  A late or repeated part changes nothing that a later change decided.

Folders are named after their batch.  :meth:`Store.write_batch` replaces what an
earlier attempt wrote; :meth:`Store.write_once` leaves a complete folder alone, for
tables that other queries read while they grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadcdc.operators import replay
from quadcdc.session import run_folder


class Store:
    """Read and write the service's tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def create(cls, spark: SparkSession, name: str) -> "Store":
        """A new store in a fresh folder under the session's checkpoint folder."""
        return cls(spark, run_folder(spark, name))

    def path(self, table: str, batch: str | None = None) -> str:
        return f"{self.root}/{table}" if batch is None else f"{self.root}/{table}/batch={batch}"

    # --- batch-partitioned tables --------------------------------------------

    def write_batch(self, table: str, batch: str, df: DataFrame) -> None:
        """Write (or rewrite) one batch folder of an append-only table."""
        df.write.mode("overwrite").parquet(self.path(table, batch))

    def write_once(self, table: str, batch: str, df: DataFrame) -> None:
        """Write one batch folder unless an earlier attempt completed it."""
        if not self._exists(f"{self.path(table, batch)}/_SUCCESS"):
            self.write_batch(table, batch, df)

    def publish(self, table: str, batch: str, df: DataFrame) -> DataFrame:
        """Write one batch of a table and return what a reader of that batch sees."""
        self.write_batch(table, batch, df)
        return self.read_batch(table, batch)

    def read_batch(self, table: str, batch: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table, batch))

    def write_clustered(self, table: str, df: DataFrame, *keys: str) -> DataFrame:
        """Write a table clustered by ``keys``: range-partitioned and sorted, so each key's rows are
        contiguous in few files while a key with very many rows still spans several files."""
        df.repartitionByRange(*keys).sortWithinPartitions(*keys).write.mode("overwrite").parquet(self.path(table))
        return self.spark.read.parquet(self.path(table))

    def read_table(self, table: str, schema: str | None = None) -> DataFrame:
        """All batches of a table, or an empty frame of ``schema`` when none was written yet."""
        path = self.path(table)
        if not self._exists(path):
            if schema is None:
                raise FileNotFoundError(path)
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(path)

    def batches(self, table: str) -> list[str]:
        """Names of the batches written so far (the names of folders, not their files)."""
        fs, path = self._file_system(self.path(table))
        names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
        return sorted(n.removeprefix("batch=") for n in names if n.startswith("batch="))

    def _file_system(self, path: str):
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()), hadoop_path

    def _exists(self, path: str) -> bool:
        fs, path = self._file_system(path)
        return fs.exists(path)

    # --- folded state --------------------------------------------------------

    def fold(self, batch: str) -> None:
        """Add one batch of the change log to the state: only that batch is read."""
        changes = self.read_batch("changes", batch)
        self.write_once("versions", batch, replay.description_times(changes))
        self.write_once("state", batch, replay.folded(changes))

    def compact(self) -> None:
        """Fold all parts of the state into one; readers use it once the list of what it replaces is written."""
        parts = self._parts()
        name = f"merged-{len(self.batches('merged')):06d}"
        self.write_batch("state", name, replay.folded_again(self._states(parts)))
        self.write_batch("merged", name, self.spark.createDataFrame([(p,) for p in parts], "part string"))

    def _parts(self) -> list[str]:
        """The parts of the state that no merged part replaces."""
        merged = self.batches("merged")
        replaced = {r["part"] for r in self.read_table("merged", "part string").select("part").collect()} if merged else set()
        return [b for b in self.batches("state") if b not in replaced and (b in merged or not b.startswith("merged-"))]

    def _states(self, parts: list[str]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], replay.STATE_SCHEMA)
        return self.spark.read.schema(replay.STATE_SCHEMA).parquet(*[self.path("state", p) for p in parts])

    def part_count(self) -> int:
        return len(self._parts())

    def current_quads(self, resources: DataFrame | None = None) -> DataFrame:
        """The latest change of each quad, of some resources or of all, as :func:`quadcdc.operators.replay.quad_state`."""
        return replay.state_of(replay.folded_again(_only(self._states(self._parts()), resources)))

    def current_snapshot(self, resources: DataFrame | None = None) -> DataFrame:
        """The live quads of each resource and its ``dcterms:modified`` quad."""
        quads = self.current_quads(resources)
        return replay.snapshot(quads, replay.modified(quads))

    def current_resources(self, resources: DataFrame | None = None) -> DataFrame:
        """The metadata of each resource."""
        times = _only(self.read_table("versions", "resource string, tx_ts timestamp"), resources)
        return replay.metadata(replay.with_times(self.current_quads(resources), times))


def _only(rows: DataFrame, resources: DataFrame | None) -> DataFrame:
    """The rows of some resources, or all."""
    return rows if resources is None else rows.join(resources.select("resource").distinct(), "resource", "left_semi")
