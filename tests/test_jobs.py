"""Whole jobs: yearly statement, usage forecast, payment service, later fares, walk-forward, SQL report."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicflow.plans import fares, metering, prices
from civicflow.sources.tables import FEED_SCHEMA
from tests.conftest import assert_same, duck


@pytest.mark.parametrize("part", ["sf0.01", "odd"])
def test_annual_statement_matches_sql(spark, sf_dir, odd_dir, part):
    folder = sf_dir if part == "sf0.01" else odd_dir
    assert_same(metering.annual_carbon_statement(spark, folder), folder, metering.ANNUAL_CARBON_STATEMENT_SQL)


def test_usage_forecast_beats_last_year_and_ignores_later_readings(spark, sf_dir):
    rows = metering.usage_forecast_job(spark, sf_dir).toPandas()
    assert not rows.duplicated(["household_id", "energy_type", "usage_date"]).any()
    assert len(rows) == 36 * rows.household_id.nunique()
    assert np.isfinite(rows.forecast).all() and (rows.forecast >= 0).all()
    both = rows.dropna(subset=["actual", "last_year"])
    assert len(both) >= 1000
    assert (both.forecast - both.actual).abs().mean() < (both.last_year - both.actual).abs().mean()


def test_walk_forward_matches_plain_least_squares(spark, tiny_dir):
    panel = prices.panel(spark, tiny_dir).toPandas().dropna()
    panel["month"] = panel.date.map(lambda d: d.replace(day=1))
    expected = {}
    for (market, month), now in panel.groupby(["market_id", "month"]):
        past = panel[(panel.market_id == market) & (panel.month < month)]
        if len(past) < 30:
            continue
        design = [np.column_stack([np.ones(len(t)), t[["natural_gas", "coal", "wti"]]]) for t in (past, now)]
        fit, _, rank, _ = np.linalg.lstsq(design[0], past.CER, rcond=None)
        assert rank == 4
        expected[market, month] = (len(past), len(now), np.sqrt(np.mean((now.CER - design[1] @ fit) ** 2)),
                                   np.sqrt(np.mean((now.CER - past.CER.mean()) ** 2)))
    got = {(r.market_id, r.month): tuple(r)[2:] for r in prices.price_walk_forward(spark, tiny_dir).collect()}
    assert got.keys() == expected.keys() and got
    for key, values in expected.items():
        assert got[key] == pytest.approx(values, rel=1e-7), key


def test_walk_forward_without_unique_coefficients(spark):
    from civicflow.operators import walk_forward
    panel = spark.sql("""SELECT 1L AS market_id, date'2022-01-01' + CAST(id AS INT) AS date, CAST(id AS DOUBLE) AS CER,
                                5.0D AS natural_gas, id * 2.0D AS coal, sqrt(id) AS wti FROM range(59)""")
    rows = walk_forward.complete_rows(panel)
    (row,) = walk_forward.monthly_errors(rows, walk_forward.fit_months(walk_forward.monthly_moments(rows))).collect()
    assert (row.train_rows, row.test_rows, row.rmse) == (31, 28, None)
    assert row.baseline_rmse == pytest.approx(np.sqrt(np.mean((np.arange(31, 59) - 15.0) ** 2)))


def test_later_fares(spark, tiny_dir):
    rows = fares.fare_scoring_job(spark, tiny_dir).toPandas()
    want = duck(tiny_dir).sql("""
        SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS month, count(*) AS trips
        FROM yellow_trips WHERE total_amount > 0 AND total_amount < 5000 AND trip_distance > 0
          AND trip_distance < 500 AND passenger_count < 4 AND tpep_pickup_datetime >= '2021-08-01'
          AND tpep_pickup_datetime < '2023-01-01' GROUP BY 1""").fetchall()
    assert dict(zip(rows.month, rows.trips)) == dict(want)
    large = rows[rows.trips >= 100]
    assert (large.model_error < large.baseline_error).all()


def _land(spark, folder, values, first):
    """Payments made up for the test, landed as one more file of a feed."""
    rows = [(0, first + i, None, "payments", v) for i, v in enumerate(values)]
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
