"""The refitted fare model: months taken in one by one or together, and what refitting gains."""

from __future__ import annotations

import datetime

import numpy as np
import pytest

from civicflow.operators import fare_refit


def trips(month: int, count: int = 400) -> list[tuple]:
    """Made-up trips: a fare by distance, and zone 7 costs ten more."""
    draw = np.random.default_rng(month)
    rows = []
    for _ in range(count):
        miles, zone = float(draw.exponential(4) + 0.1), int(draw.choice([1, 2, 7]))
        rows.append((float(draw.integers(1, 4)), zone, int(draw.integers(1, 5 + month)), miles,
                     3 + month * 0.5 + 2.5 * miles + 10 * (zone == 7) + float(draw.normal()), datetime.date(2021, month, 1)))
    return rows


SCHEMA = "passenger_count double, pickup_location_id long, dropoff_location_id long, trip_distance double, total_amount double, month date"


def test_months_one_by_one_or_together(spark, tmp_path):
    months = [spark.createDataFrame(trips(m), SCHEMA) for m in range(1, 5)]
    together = months[0]
    for m in months[1:]:
        together = together.unionByName(m)
    want = fare_refit.take_in(together, str(tmp_path / "together"), 500).orderBy("month").collect()
    for m in months:
        got = fare_refit.take_in(m, str(tmp_path / "single"), 500)
    got = got.orderBy("month").collect()
    assert [r["month"].month for r in want] == [3, 4] and [(r["trained_trips"], r["trips"]) for r in want] == [(800, 400), (1200, 400)]
    for a, b in zip(got, want, strict=True):
        assert tuple(a)[:3] == tuple(b)[:3] and tuple(a)[3:] == pytest.approx(tuple(b)[3:], rel=1e-9)
    assert all(r["model_error"] < r["baseline_error"] / 3 for r in want)
    assert want[0]["model_error"] == want[0]["first_model_error"] and want[1]["model_error"] < want[1]["first_model_error"]


def test_line_equals_least_squares(spark):
    rows = spark.createDataFrame(trips(1, 900), SCHEMA)
    totals = fare_refit.monthly_sums(rows).groupBy("month").sum(*fare_refit.SUMS).toDF("month", *fare_refit.SUMS).first().asDict()
    _, _, intercept, *inputs = fare_refit._line(totals)
    table = rows.selectExpr(*fare_refit.INPUTS.values(), "total_amount").toPandas().to_numpy(float)
    x, y = np.column_stack([np.ones(len(table)), table[:, :-1]]), table[:, -1]
    exact = x @ np.linalg.lstsq(x, y, rcond=None)[0]
    mean, scale, slope = np.array(inputs).reshape(-1, 3).T
    assert intercept + (table[:, :-1] - mean) / scale @ slope == pytest.approx(exact, abs=1e-6)
