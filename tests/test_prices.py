"""Prices: parsing, panel, scaling, differences, windows and splits."""

from __future__ import annotations

import datetime as dt

import pytest

from civicflow.operators import prices as ops
from civicflow.plans import prices as plans
from tests.conftest import assert_same, rows_of, sql_rows

CASES = [
    ("parse_quote_dates", plans.PARSE_QUOTE_DATES_SQL),
    ("price_panel_prep", plans.PRICE_PANEL_SQL),
    ("price_ranges", plans.PRICE_RANGES_SQL),
    ("scaled_prices", plans.SCALED_PRICES_SQL),
    ("unscaled_prices", plans.PRICE_PANEL_SQL),
    ("log_prices", plans.LOG_PRICES_SQL),
    ("price_input_correlation", plans.PRICE_INPUT_CORRELATION_SQL),
    ("price_first_difference", plans.PRICE_FIRST_DIFFERENCE_SQL),
    ("scaled_log_difference", plans.SCALED_LOG_DIFFERENCE_SQL),
    ("chronological_split", plans.CHRONOLOGICAL_SPLIT_SQL),
    ("scaled_scenarios", plans.SCALED_SCENARIOS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, name, sql):
    assert_same(getattr(plans, name)(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_tables(spark, odd_dir, name, sql):
    assert_same(getattr(plans, name)(spark, odd_dir), odd_dir, sql)


def test_quote_date_forms(spark):
    texts = ["2022- 01- 05", "2022- 1- 5", "Jan 05, 2022", "jan 5, 2022", "JAN  5,  2022 ",
             "2022-01-05", "Feb 30, 2022", "", "n/a", None]
    df = spark.createDataFrame([(1, "CER", t) for t in texts], "market_id long, instrument string, quote_date string")
    got = [r["parsed_date"] for r in ops.parse_quote_dates(df).collect()]
    d = dt.date(2022, 1, 5)
    assert got == [d, d, d, d, d, None, None, None, None, None]


def _panel(spark, n, market=1):
    rows = [(market, dt.date(2022, 1, 1) + dt.timedelta(days=i), float(i), 5.0, 100.0 + i % 7, None if i == 3 else 70.0 + i)
            for i in range(n)]
    return spark.createDataFrame(rows, "market_id long, date date, CER double, natural_gas double, coal double, wti double")


def test_constant_series_scales_to_zero_and_back(spark):
    p = _panel(spark, 30)
    ranges = ops.ranges_wide(p)
    scaled = ops.minmax_scale(p, ranges)
    assert {r[0] for r in scaled.select("natural_gas").collect()} == {0.0}
    back = ops.minmax_unscale(scaled, ranges)
    assert rows_of(back) == rows_of(p)
    for s in ops.SERIES:
        vals = [r[0] for r in scaled.select(s).collect() if r[0] is not None]
        assert min(vals) >= 0.0 and max(vals) <= 1.0


@pytest.mark.parametrize("rows,expected", [(110, (59, 31, 10)), (210, (118, 62, 20)), (10, (0, 0, 0))])
def test_window_counts_and_split_sizes(spark, rows, expected):
    samples = ops.sliding_samples(_panel(spark, rows), ops.SERIES, ops.SERIES, 10, "2022-01-01")
    assert samples.count() == max(rows - 10, 0)
    split = ops.chronological_split(samples)
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert (counts.get("train", 0), counts.get("validation", 0), counts.get("test", 0)) == expected


def test_windows_hold_previous_rows_not_the_target(spark):
    p = _panel(spark, 15)
    samples = {r["sample_index"]: r for r in ops.sliding_samples(p, ops.SERIES, ops.SERIES).collect()}
    s0 = samples[0]
    assert [row[0] for row in s0["window"]] == [float(i) for i in range(10)]
    assert s0["target"][0] == 10.0
    assert s0["window"][3][3] is None          # NULLs stay inside the arrays
    single = {r["sample_index"]: r for r in ops.sliding_samples(p, ["natural_gas", "coal", "wti"], "CER").collect()}
    assert single[4]["target"] == 14.0 and len(single[4]["window"][0]) == 3


def test_panel_windows_match_sql(spark, sf_dir):
    got = {(r[0], r[1]): (r[2], r[4]) for r in plans.panel_windows(spark, sf_dir).collect()}
    split = {(r[0], r[1]): r[2] for r in sql_rows(sf_dir, plans.CHRONOLOGICAL_SPLIT_SQL)}
    assert set(got) == set(split)
    assert all(got[k][0] == split[k] for k in got)


def test_panel_shuffles_each_quote_once(spark, sf_dir):
    plan = plans.panel(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 4
    assert plan.count("EqualTo(instrument,") == 4


def test_panel_windows_match_pandas_rolling(spark, sf_dir):
    """Windows rebuilt row by row from the scaled panel in pandas."""
    import numpy as np
    scaled = plans.scaled_prices(spark, sf_dir).toPandas()
    scaled = scaled[scaled["date"] >= dt.date(2022, 1, 1)]
    got = {(r[0], r[1]): r for r in plans.panel_windows(spark, sf_dir).collect()}
    n_want = 0
    for market, g in scaled.groupby("market_id"):
        g = g.sort_values(["date"] + ops.SERIES, na_position="first").reset_index(drop=True)
        vals = g[ops.SERIES].to_numpy(float)
        for t in range(10, len(g)):
            n_want += 1
            r = got[(market, t - 10)]
            w = np.array([[np.nan if v is None else v for v in row] for row in r["window"]])
            assert np.allclose(w, vals[t - 10:t], equal_nan=True)
            assert np.allclose([np.nan if v is None else v for v in r["target"]], vals[t], equal_nan=True)
            assert r["date"] == g["date"][t]
    assert n_want == len(got)


def test_correlation_by_hand(spark):
    day = lambda y, i: dt.date(y, 1, 1 + i)
    rows = [(1, day(2022, i), float(i + 1), 10.0 * i, 3.0 - i, 5.0) for i in range(3)]
    rows += [(1, day(2023, 0), 1.0, 1.0, None, 1.0), (1, day(2023, 1), None, 2.0, 2.0, 2.0), (1, day(2023, 2), 2.0, None, 3.0, 0.0)]
    panel = spark.createDataFrame(rows, "market_id long, date date, CER double, natural_gas double, coal double, wti double")
    got = {r["year"]: tuple(r)[2:] for r in ops.input_correlation(panel).collect()}
    assert got[2022] == (3, pytest.approx(1.0), pytest.approx(-1.0), None)      # wti is constant
    assert got[2023] == (3, None, None, pytest.approx(-1.0))


def test_scaling_and_splitting_never_shuffle_the_panel_by_market(spark):
    panel = _panel(spark, 30)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        samples = ops.sliding_samples(panel, ops.SERIES, "CER").select("market_id", "sample_index", "date").checkpoint()
        for df in (ops.scale_within_markets(panel), ops.chronological_split(samples)):
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
