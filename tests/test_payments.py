"""Payments: routing, alerts, receipts, stamps and summary against reference SQL."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F


def _feed(spark, values, ts=dt.datetime(2023, 12, 31, 15, 0, 0)):
    rows = [(0, i, ts, "payments", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, kafka_ts timestamp, topic string, value string")


def test_kafka_rows_keep_the_origin_key(spark):
    from civicflow.sources.feeds import from_kafka_rows, to_kafka_rows
    msgs = spark.createDataFrame([(3, 77, "fraud_payments", '{"PAYMENT_TYPE": "BITCOIN"}')],
                                 "kafka_partition int, kafka_offset long, topic string, value string")
    out = to_kafka_rows(msgs)
    # shaped like the Kafka source: new partition and offset on the routed topic
    raw = out.select("key", "value", "topic", F.lit(0).alias("partition"), F.lit(5).cast("bigint").alias("offset"),
                     F.current_timestamp().alias("timestamp"))
    back = from_kafka_rows(raw, keyed_by_origin=True).first()
    assert (back["kafka_partition"], back["kafka_offset"], back["value"]) == (3, 77, '{"PAYMENT_TYPE": "BITCOIN"}')
    plain = from_kafka_rows(raw).first()
    assert (plain["kafka_partition"], plain["kafka_offset"]) == (0, 5)
