"""Meter feed stream: ledger, rejects, usage alerts and the monthly table.

One ``foreachBatch`` handler does, per micro-batch and in this order:

1. validate the batch's messages and drop copies of the same feed key, both
   inside the batch and against the offsets that earlier batches took in,
   which are kept as a few unbroken runs;
2. write rejected rows to the quarantine table and accepted readings'
   ledger rows to the ledger table (each batch in its own replaceable
   folder, so replaying a batch adds nothing);
3. after the ledger commit, record the batch's offsets, write the batch's alerts to the outbox and hand
   new, undelivered alerts to the chat sender;
4. keep the monthly carbon table current incrementally: the batch's
   per-month totals are stored as a replaceable delta, households new to a
   month are found against a small (month, household) table, and only the
   months this batch touched are re-summed from their deltas and overwritten.
   A late reading therefore costs work proportional to the batch, not to
   the size of the month it lands in.

The stream's checkpoint records which feed offsets were processed, so a
restart continues where the last committed batch ended.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from civicflow.operators import metering as ops
from civicflow.sources.feeds import FeedSource, read_feed_stream
from civicflow.sources.outbox import deliver
from civicflow.streaming.batches import (log_attempt, stored_rows, table_exists, undelivered,
                                        write_batch)
from civicflow.streaming.offset_runs import OffsetRuns

MONTHLY_SCHEMA = ("energy_type string, ledger_rows bigint, households bigint, total_amount double, "
                  "total_emission double, usage_date date")


@dataclass
class MeterOutputs:
    """Table locations of the meter stream (``None`` = output not produced)."""

    ledger: str
    rejects: str
    outbox: str | None = None
    deliveries: str | None = None
    monthly: str | None = None
    messages: str | None = None

    @property
    def offsets(self) -> str:
        return f"{self.ledger}_offsets"

    @staticmethod
    def under(root: str, alerts: bool = True, monthly: bool = True) -> "MeterOutputs":
        return MeterOutputs(ledger=f"{root}/ledger", rejects=f"{root}/rejects",
                            outbox=f"{root}/outbox" if alerts else None,
                            deliveries=f"{root}/deliveries" if alerts else None,
                            monthly=f"{root}/monthly" if monthly else None)

    @property
    def monthly_deltas(self) -> str:
        return f"{self.monthly}_deltas"

    @property
    def month_households(self) -> str:
        return f"{self.monthly}_households"


class MeterBatchHandler:
    """The per-micro-batch work of the meter stream (see module docstring)."""

    def __init__(self, outputs: MeterOutputs, sender: Callable | None = None):
        self.out = outputs
        self.sender = sender
        self.offsets = OffsetRuns(outputs.offsets)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        every = ops.validate_readings(self.offsets.marked(batch, batch_id)).persist(StorageLevel.MEMORY_AND_DISK)
        validated = every.where(~F.col("known"))
        try:
            write_batch(ops.rejects_from(validated), self.out.rejects, batch_id)
            readings = ops.readings_from(validated)
            write_batch(ops.carbon_ledger(readings), self.out.ledger, batch_id, ["usage_date"])
            self.offsets.record(every, batch_id)
            if self.out.outbox:
                self._alerts(spark, readings, batch_id)
            if self.out.monthly:
                self._monthly(spark, readings, batch_id)
        finally:
            every.unpersist()

    def _alerts(self, spark: SparkSession, readings: DataFrame, batch_id: int) -> None:
        alerts = ops.usage_alerts(readings)
        write_batch(alerts, self.out.outbox, batch_id)
        if self.sender is None or self.out.deliveries is None:
            return
        outbox = spark.read.schema(alerts.schema).parquet(f"{self.out.outbox}/batch_id={batch_id}")
        pending = undelivered(spark, self.out.deliveries, batch_id, outbox)
        log_attempt(deliver(pending, self.sender, "message"), self.out.deliveries, batch_id)

    def _monthly(self, spark: SparkSession, readings: DataFrame, batch_id: int) -> None:
        """Readings outside the calendar (year 0, for one) form a month of their own, NULL."""
        months = [r["usage_date"] for r in readings.select("usage_date").distinct().collect()]
        if not months:
            return
        month = F.col("usage_date")
        touched = month.isin([m for m in months if m is not None])
        if None in months:
            touched = touched | month.isNull()
        mine = readings.select("usage_date", "household_id", *ops.MEASURES)
        pairs = mine.where(F.col("household_id").isNotNull()).select("usage_date", "household_id").distinct()
        if table_exists(spark, self.out.month_households):
            seen = (stored_rows(spark, self.out.month_households, "household_id bigint, usage_date date")
                    .where((F.col("batch_id") < batch_id) & touched)
                    .select(month.alias("_month"), F.col("household_id").alias("_household")))
            pairs = pairs.join(seen, month.eqNullSafe(F.col("_month"))
                               & (F.col("household_id") == F.col("_household")), "left_anti")
        write_batch(pairs, self.out.month_households, batch_id, ["usage_date"], keyed=False)
        fresh = (spark.read.schema("household_id bigint, usage_date date")
                 .parquet(f"{self.out.month_households}/batch_id={batch_id}")
                 .groupBy(month.alias("_month")).agg(F.count(F.lit(1)).alias("new_households")))
        delta = (ops.per_type_totals(["usage_date"], mine, [F.lit(0).alias("households")])
                 .drop("households").join(fresh, month.eqNullSafe(F.col("_month")), "left")
                 .withColumn("households", F.coalesce("new_households", F.lit(0)).cast("bigint"))
                 .drop("new_households", "_month"))
        write_batch(delta, self.out.monthly_deltas, batch_id, ["usage_date"], keyed=False)
        current = (stored_rows(spark, self.out.monthly_deltas, MONTHLY_SCHEMA).where(touched)
                   .groupBy("usage_date", "energy_type")
                   .agg(F.sum("ledger_rows").alias("ledger_rows"), F.sum("households").alias("households"),
                        F.sum("total_amount").alias("total_amount"),
                        F.sum("total_emission").alias("total_emission")))
        (current.hint("rebalance", "usage_date").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("usage_date").parquet(self.out.monthly))


def start_meter_stream(spark: SparkSession, source: FeedSource, outputs: MeterOutputs,
                       checkpoint: str, sender: Callable | None = None,
                       available_now: bool = True):
    """Start the meter stream; ``available_now`` drains what is there and stops."""
    stream = read_feed_stream(spark, source)
    writer = (stream.writeStream.foreachBatch(MeterBatchHandler(outputs, sender))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_meter_stream(spark: SparkSession, source: FeedSource, outputs: MeterOutputs,
                     checkpoint: str, sender: Callable | None = None) -> MeterOutputs:
    """Drain the feed once (``availableNow``) and wait for the stream to stop."""
    query = start_meter_stream(spark, source, outputs, checkpoint, sender)
    query.awaitTermination()
    return outputs
