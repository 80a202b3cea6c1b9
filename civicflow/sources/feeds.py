"""Message feeds: read a topic as a stream, publish rows to topics.

Production feeds come from Kafka (the connector package must be on the
classpath). Landed feeds - Parquet files holding the same columns - are read
with the file stream source, which is also how the jobs are tested offline.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.sources.tables import FEED_SCHEMA


@dataclass(frozen=True)
class FeedSource:
    """Where a feed comes from.

    ``kind='kafka'``: ``location`` is the bootstrap server list, ``topic`` the
    topic. ``kind='files'``: ``location`` is a folder of Parquet files with
    the feed columns, ``pattern`` an optional file-name glob.
    """

    kind: str
    location: str
    topic: str | None = None
    pattern: str | None = None
    max_files_per_trigger: int | None = None
    options: dict = field(default_factory=dict)
    keyed_by_origin: bool = False   # Kafka message keys carry the original "partition:offset"

    @staticmethod
    def landed(folder: str, table: str) -> "FeedSource":
        """A feed landed as ``<folder>/<table>.parquet`` (one file or a dataset folder)."""
        return FeedSource("files", f"{folder.rstrip('/')}/{table}.parquet")


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def _file_location(spark: SparkSession, source: FeedSource) -> tuple[str, str | None]:
    """Folder to read and optional file-name filter.

    The file stream source needs a folder, so a single landed file is read
    as its folder filtered to that file's name.
    """
    if source.pattern or _is_directory(spark, source.location):
        return source.location, source.pattern
    parent, name = source.location.rstrip("/").rsplit("/", 1)
    return parent, name


def read_feed_stream(spark: SparkSession, source: FeedSource) -> DataFrame:
    """Streaming DataFrame with the feed columns of ``FEED_SCHEMA``."""
    if source.kind == "kafka":
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", source.location)
                  .option("subscribe", source.topic)
                  .option("startingOffsets", "earliest")
                  .option("failOnDataLoss", "false"))
        for k, v in source.options.items():
            reader = reader.option(k, v)
        return from_kafka_rows(reader.load(), source.keyed_by_origin)
    location, pattern = _file_location(spark, source)
    reader = spark.readStream.schema(FEED_SCHEMA)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if source.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", source.max_files_per_trigger)
    for k, v in source.options.items():
        reader = reader.option(k, v)
    return reader.parquet(location)


def from_kafka_rows(raw: DataFrame, keyed_by_origin: bool = False) -> DataFrame:
    """Feed columns from Kafka source rows.

    With ``keyed_by_origin`` the message key ``"<partition>:<offset>"``
    written by :func:`publish` restores the key of the original feed row, so
    consumers of a routed topic keep the original identity.
    """
    partition, offset = F.col("partition"), F.col("offset")
    if keyed_by_origin:
        key = F.col("key").cast("string")
        partition = F.coalesce(F.split_part(key, F.lit(":"), F.lit(1)).try_cast("int"), partition)
        offset = F.coalesce(F.split_part(key, F.lit(":"), F.lit(2)).try_cast("bigint"), offset)
    return raw.select(partition.alias("kafka_partition"), offset.alias("kafka_offset"),
                      F.col("timestamp").alias("kafka_ts"), "topic",
                      F.col("value").cast("string").alias("value"))


def to_kafka_rows(messages: DataFrame) -> DataFrame:
    """``(key, topic, value)`` for the Kafka sink; the key names the origin row."""
    key = (F.concat_ws(":", F.col("kafka_partition").cast("string"), F.col("kafka_offset").cast("string"))
           if {"kafka_partition", "kafka_offset"} <= set(messages.columns) else F.lit(None).cast("string"))
    return messages.select(key.cast("binary").alias("key"), "topic",
                           F.col("value").cast("binary").alias("value"))


def read_feed(spark: SparkSession, source: FeedSource) -> DataFrame:
    """The same feed read as a batch (a bounded backfill)."""
    if source.kind == "kafka":
        raw = (spark.read.format("kafka").option("kafka.bootstrap.servers", source.location)
               .option("subscribe", source.topic).option("startingOffsets", "earliest").load())
        return from_kafka_rows(raw, source.keyed_by_origin)
    reader = spark.read.schema(FEED_SCHEMA)
    if source.pattern:
        reader = reader.option("pathGlobFilter", source.pattern)
    for k, v in source.options.items():
        reader = reader.option(k, v)
    return reader.parquet(source.location)


@dataclass(frozen=True)
class TopicSink:
    """Where published messages go.

    ``kind='kafka'``: ``location`` is the bootstrap server list.
    ``kind='files'``: ``location`` is a folder; each topic is a sub-folder of
    Parquet files with the feed columns, readable again as a ``FeedSource``.
    """

    kind: str
    location: str
    options: dict = field(default_factory=dict)

    def topic_folder(self, topic: str) -> str:
        return f"{self.location.rstrip('/')}/{topic}"


def publish(messages: DataFrame, sink: TopicSink, batch_id: int | None = None) -> None:
    """Publish ``(topic, value)`` rows, plus the source key when present.

    Kafka delivery is at-least-once. The file sink writes one folder per topic
    and micro-batch (``batch=<id>``), overwritten when a batch is replayed.
    """
    if sink.kind == "kafka":
        writer = to_kafka_rows(messages).write.format("kafka").option("kafka.bootstrap.servers",
                                                                       sink.location)
        for k, v in sink.options.items():
            writer = writer.option(k, v)
        writer.save()
        return
    cols = [c for c in ["kafka_partition", "kafka_offset", "kafka_ts"] if c in messages.columns]
    tag = "batch" if batch_id is None else f"batch={batch_id}"
    rows = messages.select(*cols, "topic", "value")
    for (topic,) in rows.select("topic").distinct().collect():
        (rows.where(F.col("topic") == topic).write.mode("overwrite")
         .parquet(f"{sink.topic_folder(topic)}/{tag}"))
