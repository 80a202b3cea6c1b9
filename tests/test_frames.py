"""Chunked series frames equal plain per-series windows, whatever the chunk."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from civicflow.operators import prices as ops
from civicflow.operators.sequences_frames import ordered_frames


def _panel(spark):
    rng = random.Random(7)
    rows = []
    for market in (1, 2, 3):
        day = dt.date(2021, 12, 1)
        for _ in range(120 if market != 3 else 4):
            day += dt.timedelta(days=rng.choice([1, 1, 1, 2, 5, 40]))
            copies = 2 if rng.random() < 0.05 else 1       # a repeated date
            for _ in range(copies):
                rows.append((market, day, rng.choice([None, rng.random()]), rng.random(),
                             rng.random(), rng.random()))
    return spark.createDataFrame(rows, "market_id long, date date, CER double, natural_gas double, coal double, wti double")


@pytest.mark.parametrize("unit", ["day", "week", "month", "year"])
def test_frames_match_plain_windows(spark, unit):
    panel = _panel(spark)
    size = 10
    w = Window.partitionBy("market_id").orderBy(*ops.panel_order_columns())
    row = F.struct(*[F.col(c) for c in ops.SERIES])
    plain = panel.select("market_id", "date", *ops.SERIES, (F.row_number().over(w) - 1).alias("pos"),
                         F.collect_list(row).over(w.rowsBetween(-size, -1)).alias("prev"))
    chunked = ordered_frames(panel, "market_id", ops.panel_order_columns(), "date", ops.SERIES, size, unit)
    key = lambda r: (r[0], r[1]) + tuple((x is None, x) for x in r[2:6])
    a = sorted(((r["market_id"], r["date"], *[r[c] for c in ops.SERIES], r["pos"],
                 [tuple(x) for x in r["prev"]]) for r in plain.collect()), key=key)
    b = sorted(((r["market_id"], r["date"], *[r[c] for c in ops.SERIES], r["_pos"],
                 [tuple(x) for x in r["_prev"]]) for r in chunked.collect()), key=key)
    assert a == b


def test_differences_with_daily_chunks(spark):
    panel = _panel(spark)
    w = Window.partitionBy("market_id").orderBy(*ops.panel_order_columns())
    plain = panel.select("market_id", "date", *[(F.col(s) - F.lag(s).over(w)).alias(s) for s in ops.SERIES])
    got = ops.first_difference(panel, unit="day")
    norm = lambda df: sorted(map(tuple, df.collect()), key=str)
    assert norm(got) == norm(plain)
