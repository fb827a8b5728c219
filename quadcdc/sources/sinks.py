"""Writers that send keyed records to a topic, in any format Spark can write."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sends one named batch of records; sending a batch again must give a reader no further record.
Sink = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class TopicSink:
    """Sends ``key, value, record_id`` to a topic: a folder of a file format, or ``kafka`` with its options.

    A folder holds one subfolder per batch, which a retry replaces.  Kafka may
    deliver a retried batch twice; its readers tell copies by the header
    ``record-id``, which is derived from the message and never generated.
    """

    path: str | None = None
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)

    def __call__(self, records: DataFrame, batch: str) -> None:
        if self.format == "kafka":
            header = F.struct(F.lit("record-id").alias("key"), F.col("record_id").cast("binary").alias("value"))
            records.select("key", "value", F.array(header).alias("headers")).write.format("kafka").options(**self.options).save()
        else:
            records.write.mode("overwrite").format(self.format).options(**self.options).save(f"{self.path}/batch={batch}")
