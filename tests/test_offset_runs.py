"""Runs of taken-in offsets: equal to SQL over the whole feed, whatever the batches."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from civicflow.plans import metering as plans
from civicflow.streaming import offset_runs
from civicflow.streaming.meter import MeterBatchHandler, MeterOutputs

from .conftest import assert_same

SECONDS = "SELECT * REPLACE (CAST(epoch(first_ts) AS DOUBLE) AS first_ts, CAST(epoch(last_ts) AS DOUBLE) AS last_ts) FROM ({})"
FEED = "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, topic string, value string"


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_audit_matches_reference_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    audit = plans.meter_delivery_audit(spark, folder)
    seconds = audit.withColumns({c: F.col(c).cast("double") for c in ("first_ts", "last_ts")})
    assert_same(seconds, folder, SECONDS.format(plans.METER_DELIVERY_AUDIT_SQL))


def feed(spark, offsets):
    # Made-up messages; odd offsets are deliberately broken.
    good = '{"household_id":1,"year":2020,"month":2,"power":1,"water":1,"heating":1}'
    return spark.createDataFrame([(0, o, None, "t", good if o % 2 == 0 else "{") for o in offsets], FEED)


def test_late_messages_close_gaps_and_copies_count_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(offset_runs, "PIECE", 4)
    outputs = MeterOutputs.under(str(tmp_path), alerts=False, monthly=False)
    handler = MeterBatchHandler(outputs)
    state = lambda: [tuple(r)[1:7] for r in offset_runs.delivery_audit(handler.offsets.current(spark)).orderBy("first_offset").collect()]
    handler(feed(spark, [4, 5, 5, 9]), 0)
    assert state() == [(4, 5, None, 1, 1, 1), (9, 9, 3, 0, 1, 0)]
    handler(feed(spark, [8, 7, 6, 4]), 1)
    assert state() == [(4, 9, None, 3, 3, 2)]
    handler = MeterBatchHandler(outputs)                     # a restart that replays the last batch
    handler(feed(spark, [8, 7, 6, 4]), 1)
    assert state() == [(4, 9, None, 3, 3, 2)]
    assert spark.read.parquet(outputs.ledger).count() == 9 and spark.read.parquet(outputs.rejects).count() == 3


def test_order_of_arrival_changes_nothing(spark, tmp_path):
    draw, offsets = random.Random(3), [o for o in range(60) if o % 11] + [7, 8, 8]
    draw.shuffle(offsets)
    runs = offset_runs.OffsetRuns(str(tmp_path / "runs"))
    for batch in range(4):
        marked = runs.marked(feed(spark, offsets[batch::4]), batch).withColumn("reason", F.lit(None).cast("string"))
        runs.record(marked, batch)
    got = [tuple(r)[1:7] for r in offset_runs.delivery_audit(runs.current(spark)).orderBy("first_offset").collect()]
    copies = lambda a: 3 if a == 1 else 0
    assert got == [(a, min(a + 9, 59), None if a == 1 else 1, min(10, 60 - a), 0, copies(a)) for a in range(1, 60, 11)]
