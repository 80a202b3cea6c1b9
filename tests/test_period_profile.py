"""Period profiles from daily sketches against exact statistics of the trips."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicflow.operators import period_profile
from civicflow.operators.trips import PROFILE_COLUMNS, profile_source
from civicflow.plans import trips as plans
from civicflow.sources.tables import YELLOW_TRIP_COLUMNS, read_yellow_trips


def check(row, values: np.ndarray) -> None:
    """``values`` are the column's non-null values in the row's period."""
    assert row.non_null == len(values)
    if not len(values):
        assert (row.mean_value, row.distinct_values, row.median_value, row.p99_value) == (None,) * 4
        return
    ordered = np.sort(values)                                   # puts NaN last
    assert row.mean_value == pytest.approx(values.mean(), rel=1e-9, nan_ok=True)
    assert row.distinct_values == pytest.approx(len(np.unique(values)), rel=0.05)
    for share, got in ((0.5, row.median_value), (0.99, row.p99_value)):
        places = np.flatnonzero(np.isnan(ordered) if math.isnan(got) else ordered == got) + 1
        assert len(places)
        assert np.abs(places - math.ceil(share * len(values))).min() <= max(1, 0.0025 * len(values))


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_profiles_equal_exact_statistics(spark, request, folder):
    folder = request.getfixturevalue(folder)
    table = read_yellow_trips(spark, folder).select(
        F.to_date("tpep_pickup_datetime").alias("day"), *[profile_source(c).cast("double").alias(c) for c in PROFILE_COLUMNS]).toPandas()
    rows = plans.period_trip_profile(spark, folder).collect()
    days = table["day"]
    periods = {(r.period_start, r.period_end) for r in rows}
    assert len(rows) == 10 * len(periods)
    assert len(periods) == len({(d.year, d.month) for d in days}) + len({d.year for d in days})
    for start, end in periods:
        inside = table[(days >= start) & (days < end)]
        for row in (r for r in rows if (r.period_start, r.period_end) == (start, end)):
            assert row.trips == len(inside)
            check(row, inside[row.column_name].dropna().to_numpy())


def test_nan_zero_and_missing_values(spark):
    names = [n for n, _ in YELLOW_TRIP_COLUMNS]
    values = [float("nan"), -0.0, 0.0, 1.0, None]
    trips = spark.createDataFrame([(v,) for v in values], "trip_distance double")
    trips = trips.select(*[F.col(n) if n == "trip_distance" else F.lit("2021-03-05 10:00:00" if t == "timestamp_ntz" else None).cast(t).alias(n)
                           for n, t in YELLOW_TRIP_COLUMNS])
    assert trips.columns == names
    summaries = period_profile.daily_summaries(trips)
    got = {r.column_name: r for r in period_profile.period_profile(summaries, period_profile.calendar_periods(summaries)).collect()
           if r.period_end.month == 4}
    row = got["trip_distance"]
    assert (row.trips, row.non_null, row.distinct_values, row.median_value) == (5, 4, 3, 0.0)
    assert math.isnan(row.p99_value) and math.isnan(row.mean_value)
    assert got["fare_amount"].median_value is None and got["fare_amount"].trips == 5
