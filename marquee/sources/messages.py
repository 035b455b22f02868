"""The movie message topic: one message per movie record, as a Kafka source delivers them.

A topic is either a Kafka topic or, where no broker is available, a folder of Parquet files
with the same columns (``key``, ``value``, ``topic``, ``partition``, ``offset``, ``timestamp``,
``timestampType``). Jobs read it as a stream from the first message.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Topic:
    """A message topic: ``kafka`` (broker options in ``options``) or ``files`` at ``path``."""

    name: str
    path: str | None = None
    kind: str = "files"
    options: dict = field(default_factory=dict, repr=False)
    # For file topics: files added per micro-batch (None = all available at once).
    files_per_batch: int | None = None
    # For file topics: only files whose name matches this glob (e.g. one landed table).
    file_pattern: str | None = None

    def files(self) -> str:
        return f"{self.path}/{self.file_pattern}" if self.file_pattern else self.path

    def size_bytes(self, spark: SparkSession) -> int | None:
        """Bytes currently in a file topic (None for Kafka, whose size is not known here)."""
        if self.kind == "kafka":
            return None
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.files())
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return fs.getContentSummary(path).getLength() if fs.exists(path) else 0


def read_stream(spark: SparkSession, topic: Topic) -> DataFrame:
    """Subscribe to ``topic`` from its first message."""
    if topic.kind == "kafka":
        return (
            spark.readStream.format("kafka")
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
            .options(**topic.options)
            .load()
        )
    schema = spark.read.parquet(topic.files()).schema
    reader = spark.readStream.schema(schema)
    if topic.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(topic.files_per_batch))
    if topic.file_pattern:
        reader = reader.option("pathGlobFilter", topic.file_pattern)
    return reader.parquet(topic.path)


def read_batch(spark: SparkSession, topic: Topic) -> DataFrame:
    """The whole topic as a bounded DataFrame."""
    if topic.kind == "kafka":
        return (
            spark.read.format("kafka")
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
            .options(**topic.options)
            .load()
        )
    return spark.read.parquet(topic.files())


def publish(messages: DataFrame, topic: Topic, partitions: int = 8) -> None:
    """Append ``messages`` (binary ``key`` and ``value``) to the topic.

    Kafka assigns partitions and offsets itself. A file topic hashes the key to one of
    ``partitions`` log partitions and gives each message an offset unique within the publish
    call; every call adds new files.
    """
    if topic.kind == "kafka":
        messages.select("key", "value").write.format("kafka").option("topic", topic.name).options(
            **topic.options
        ).save()
        return
    out = messages.select(
        "key",
        "value",
        F.lit(topic.name).alias("topic"),
        F.pmod(F.hash("key"), F.lit(partitions)).cast("int").alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    out.write.mode("append").parquet(topic.path)
