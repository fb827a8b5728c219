"""Readers for the service's inputs, each with a declared schema.

Schemas are declared, never inferred, so that a batch backfill and a
streaming query over the same folder see the same columns and types.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadcdc.vocab import ALL_TOPICS

MESSAGE_SCHEMA = "seq bigint, topic string, key string, value string, ts timestamp"
MESSAGE_COLUMNS = ("topic", "key", "value", "ts", "seq")
JOURNAL_SCHEMA = "journal_path string, resource string, body string"
SETTINGS_SCHEMA = "partition string, data_path string, base_url string"
REBUILD_SCHEMA = "rebuild_id bigint, resource string, last_seq bigint, started_at timestamp, committed_at timestamp"


def table_path(data_dir: str, name: str) -> str:
    """Where a table lives in a data folder: ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


@dataclass(frozen=True)
class TopicSource:
    """Where the topics are read from: a Spark format with its options.

    File formats hold the columns of ``MESSAGE_SCHEMA`` under ``path``; the
    format ``kafka`` takes the brokers from its options.  Whatever the format,
    rows come back unchanged (redeliveries, null keys and values, white space
    and CR characters included), with the columns ``topic, key, value, ts, seq``.
    """

    path: str | None = None
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, topics=ALL_TOPICS, stream: bool = False,
             max_files_per_trigger: int | None = None) -> DataFrame:
        """The named topics as a table or as a stream; all topics for ``None``."""
        if self.format == "kafka":
            return read_kafka_topics(spark, topics or ALL_TOPICS, stream, self.options)
        reader = (spark.readStream if stream else spark.read).format(self.format).schema(MESSAGE_SCHEMA).options(**self.options)
        if stream and max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        df = reader.load(stream_path(self.path) if stream else self.path)
        if topics is not None:
            df = df.where(F.col("topic").isin(list(topics)))
        return df.select(*MESSAGE_COLUMNS)


def stream_path(path: str) -> str:
    """A path the file stream source accepts for a table stored as one file or as a folder.

    The stream source lists a folder; an exact-match glob on the last path
    element lets it follow a single file as well as a folder of part files.
    """
    head, _, tail = path.rstrip("/").rpartition("/")
    if any(ch in tail for ch in "*?[{"):
        return path
    return f"{head}/{{{tail}}}"


def read_kafka_topics(spark: SparkSession, topics, stream: bool, options: dict[str, str]) -> DataFrame:
    """Read the same message schema from Kafka topics (needs the Kafka connector on the classpath).

    Keys and values are decoded as UTF-8 text; the partition offset becomes
    ``seq`` only when producers do not supply one, so prefer a producer
    sequence carried in a header for exactly-once replays.
    """
    reader = spark.readStream if stream else spark.read
    raw = reader.format("kafka").options(**options).option("subscribe", ",".join(topics)).load()
    return raw.select(
        F.col("topic"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("ts"),
        F.col("offset").alias("seq"),
    )


def read_messages(spark: SparkSession, data_dir: str, topics=ALL_TOPICS, stream: bool = False,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The ``topic_messages`` table of a data folder."""
    return TopicSource(table_path(data_dir, "topic_messages")).read(spark, topics, stream, max_files_per_trigger)


def read_journals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``journals`` table: one stored journal file (RDF Patch text) per row."""
    return spark.read.schema(JOURNAL_SCHEMA).parquet(table_path(data_dir, "journals"))


def read_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``partition_settings`` table: one configured tenant per row."""
    return spark.read.schema(SETTINGS_SCHEMA).parquet(table_path(data_dir, "partition_settings"))


def read_rebuild_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``rebuild_log`` table: one entry per snapshot rebuild; a failed one has no ``committed_at``."""
    return spark.read.schema(REBUILD_SCHEMA).parquet(table_path(data_dir, "rebuild_log"))
