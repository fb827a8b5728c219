"""The service's inputs and the change log derived from them.

``open_inputs`` checks the tenant settings before any message is read; the
change log is the union of journal change rows and message change rows,
from which every snapshot, metadata row and version is replayed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadcdc.operators import journals as jr
from quadcdc.operators import messages as msg
from quadcdc.operators import replay
from quadcdc.operators.routing import Tenants, load_tenants
from quadcdc.session import materialize
from quadcdc.sources import tables
from quadcdc.vocab import ALL_TOPICS


#: Session setting: in how many partitions to decode batch inputs.  Unset, the splits of their files decide.
INPUT_PARTITIONS = "spark.quadcdc.inputPartitions"


@dataclass
class Inputs:
    """Where the service's inputs live, with the tenant settings already checked."""

    spark: SparkSession
    data_dir: str
    tenants: Tenants
    topics: tables.TopicSource

    def messages(self, topics=ALL_TOPICS, stream: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
        df = self.topics.read(self.spark, topics, stream, max_files_per_trigger)
        return df if stream else self._dealt(df)

    def journals(self) -> DataFrame:
        return self._dealt(tables.read_journals(self.spark, self.data_dir))

    def _dealt(self, df: DataFrame) -> DataFrame:
        """Decoding is CPU-bound, and a file with one row group gives one task: the session may ask for more."""
        partitions = self.spark.conf.get(INPUT_PARTITIONS, None)
        return df.repartition(int(partitions)) if partitions else df


def open_inputs(spark: SparkSession, data_dir: str, topics: tables.TopicSource | None = None) -> Inputs:
    """Check the tenant settings (raising before any data is read) and describe the inputs.

    Messages come from ``topics``, by default the table ``topic_messages`` of the folder.
    """
    tenants = load_tenants(tables.read_settings(spark, data_dir))
    return Inputs(spark, data_dir, tenants, topics or tables.TopicSource(tables.table_path(data_dir, "topic_messages")))


def classified(inputs: Inputs, topics=ALL_TOPICS, resources: DataFrame | None = None) -> DataFrame:
    """Every delivered row of ``topics``, decoded, routed and judged."""
    return msg.classify_messages(inputs.messages(topics), inputs.tenants, resources)


def message_changes(inputs: Inputs) -> DataFrame:
    """Change rows made from accepted change-topic messages, in the change-log schema."""
    rows = msg.change_rows_from_messages(classified(inputs, msg.CHANGE_TOPIC_NAMES))
    return replay.from_messages(rows)


def journal_changes(inputs: Inputs) -> DataFrame:
    """Change rows imported from the stored journals, in the change-log schema."""
    return replay.from_journals(jr.import_change_rows(inputs.journals()))


def change_log(inputs: Inputs, journals: bool = True) -> DataFrame:
    """All change rows: journals (optionally) and accepted change messages."""
    changes = message_changes(inputs)
    return journal_changes(inputs).unionByName(changes) if journals else changes


def known_resources(changes: DataFrame) -> DataFrame:
    """The resources that have at least one change row."""
    return changes.select("resource").distinct()


class Replayed:
    """The replayed state of every resource: per-quad state and per-resource state.

    The per-quad state feeds both the snapshot (its live quads) and the
    per-resource state (modified time, metadata).  When more than one of
    them is used, it is materialised once with a reliable checkpoint in the
    session's checkpoint folder, so the change log is decoded and folded only
    once instead of once per consumer.
    """

    def __init__(self, quads: DataFrame):
        self._quads = quads
        self._stored: DataFrame | None = None

    @property
    def quads(self) -> DataFrame:
        return self._quads

    def shared_quads(self) -> DataFrame:
        if self._stored is None:
            self._stored = materialize(self._quads)
        return self._stored

    @property
    def resources(self) -> DataFrame:
        """Per-resource state; computed from the shared per-quad state."""
        return replay.resource_state(self.shared_quads() if self._stored is not None else self._quads)

    def snapshot(self) -> DataFrame:
        quads = self.shared_quads()
        return replay.snapshot(quads, replay.modified(quads))

    def live(self) -> DataFrame:
        return replay.live_quads(self._quads)


def replayed(changes: DataFrame) -> Replayed:
    return Replayed(replay.quad_state(changes))


def metadata(changes: DataFrame) -> DataFrame:
    """The metadata row of every resource with change rows."""
    return replay.metadata(replay.versioned_state(changes))
