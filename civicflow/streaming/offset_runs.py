"""Which feed offsets a stream has taken in, kept as unbroken runs.

A feed's offsets mostly follow each other, so millions of them are one run. Each micro-batch reads
the runs that the batch before left, finds copies of earlier messages with them, and writes the
runs that it leaves itself. A replayed batch starts from the same runs as the first time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.sources.dimensions import broadcast_if_small
from civicflow.streaming.batches import located, path_exists

SCHEMA = ("kafka_partition int, first_offset bigint, last_offset bigint, accepted bigint, rejected bigint, "
          "copies bigint, first_ts timestamp, last_ts timestamp")
#: Offsets are joined to runs in pieces of this many first, so that no task gets a whole partition.
PIECE = 100_000


def _joined(runs: DataFrame) -> DataFrame:
    """Runs that touch or overlap made one; their counts add up."""
    order = Window.partitionBy("kafka_partition").orderBy("first_offset", "last_offset")
    reached = F.max("last_offset").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(reached.isNull() | (F.col("first_offset") > reached + 1), 1).otherwise(0)
    numbered = runs.withColumn("_starts", starts).withColumn("_run", F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy("kafka_partition", "_run")
            .agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"),
                 *[F.sum(c).alias(c) for c in ("accepted", "rejected", "copies")],
                 F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")).drop("_run"))


class OffsetRuns:
    """The runs of one stream below ``path``, one version per micro-batch."""

    def __init__(self, path: str):
        self.path, self.newest = path, None

    def _before(self, spark: SparkSession, batch_id: int | None) -> int | None:
        """The latest version before ``batch_id``. The folder is listed only after a restart."""
        if self.newest is not None and (batch_id is None or self.newest < batch_id):
            return self.newest
        if not path_exists(spark, self.path):
            return None
        folder, files = located(spark, self.path)
        names = [s.getPath().getName() for s in files.listStatus(folder)]
        # A version counts once it is written whole.
        found = sorted((int(n.partition("=")[2]) for n in names if n.startswith("batch_id=")), reverse=True)
        return next((v for v in found if (batch_id is None or v < batch_id)
                     and path_exists(spark, f"{self.path}/batch_id={v}/_SUCCESS")), None)

    def current(self, spark: SparkSession, batch_id: int | None = None) -> DataFrame:
        """The runs before ``batch_id``, or after the last batch."""
        version = self._before(spark, batch_id)
        if version is None:
            return spark.createDataFrame([], SCHEMA)
        return spark.read.schema(SCHEMA).parquet(f"{self.path}/batch_id={version}")

    def marked(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """One row per offset of ``batch``, with rows, first_ts, last_ts, and ``known``: whether an
        earlier batch had it."""
        each = batch.groupBy("kafka_partition", "kafka_offset").agg(
            F.first("value").alias("value"), F.first("kafka_ts").alias("kafka_ts"), F.count(F.lit(1)).alias("rows"),
            F.min("kafka_ts").alias("first_ts"), F.max("kafka_ts").alias("last_ts"))
        runs = self.current(batch.sparkSession, batch_id).select(F.col("kafka_partition").alias("_p"), "first_offset", "last_offset")
        inside = (F.col("kafka_partition") == F.col("_p")) & F.col("kafka_offset").between(F.col("first_offset"), F.col("last_offset"))
        return (each.join(broadcast_if_small(runs), inside, "left").withColumn("known", F.col("_p").isNotNull())
                .drop("_p", "first_offset", "last_offset"))

    def record(self, validated: DataFrame, batch_id: int) -> None:
        """Write the runs after a batch; ``validated`` are its marked rows with their ``reason``."""
        order = Window.partitionBy("kafka_partition", "_piece").orderBy("kafka_offset")
        new = ~F.col("known")
        pieces = (validated.withColumn("_piece", F.floor(F.col("kafka_offset") / PIECE))
                  .withColumn("_run", F.col("kafka_offset") - F.row_number().over(order))
                  .groupBy("kafka_partition", "_piece", "_run")
                  .agg(F.min("kafka_offset").alias("first_offset"), F.max("kafka_offset").alias("last_offset"),
                       F.count_if(new & F.col("reason").isNull()).alias("accepted"),
                       F.count_if(new & F.col("reason").isNotNull()).alias("rejected"),
                       (F.sum("rows") - F.count_if(new)).alias("copies"),
                       F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")).drop("_piece", "_run"))
        runs = self.current(validated.sparkSession, batch_id).unionByName(pieces)
        _joined(runs).coalesce(1).write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")
        self.newest = batch_id


def delivery_audit(runs: DataFrame) -> DataFrame:
    """The runs with ``missing_before``: how many offsets are missing since the partition's last run."""
    before = F.lag("last_offset").over(Window.partitionBy("kafka_partition").orderBy("first_offset"))
    return runs.select("kafka_partition", "first_offset", "last_offset", (F.col("first_offset") - before - 1).alias("missing_before"),
                       "accepted", "rejected", "copies", "first_ts", "last_ts")
