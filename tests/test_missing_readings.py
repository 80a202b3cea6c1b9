"""Missing meter readings against SQL, and by hand for flats without an id."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from civicflow.operators.missing_readings import missing_months, reported_months
from civicflow.plans import metering as plans

from .conftest import assert_same


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_same(plans.missing_readings(spark, folder), folder, plans.MISSING_READINGS_SQL)


def test_runs_of_a_few_households(spark):
    # Made-up readings, some deliberately broken.
    def said(year, month, power=1, **home):
        return json.dumps({"year": year, "month": month, "power": power, "water": 1, "heating": 1, **home})

    texts = [said(2020, 1, household_id=1), said(2020, 1, household_id=1), said(2020, 4, household_id=1), said(2020, 2, "x", household_id=1),
             said(2018, 5, household_id=2), said(2020, 3, building_number=7, floor=2, unit=1), said(2021, 1, household_id=4),
             said(99999999999999999, 1, household_id=5)]
    feed = spark.createDataFrame([(0, i, None, "t", t) for i, t in enumerate(texts)],
                                 "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, topic string, value string")
    households = spark.createDataFrame([(i, 1 if i != 4 else 99, 2, i) for i in (1, 2, 3, 4, 5)] + [(6, 1, 2, 1)],
                                       "household_id long, building_id long, floor int, unit int")
    buildings = spark.createDataFrame([(1, 7)], "building_id long, building_number int")
    got = missing_months(reported_months(feed), households, buildings, dt.date(2020, 1, 1), dt.date(2020, 5, 1)).collect()
    runs = sorted((r.household_id, r.first_month.month, r.last_month.month, r.missing_months, r.rejected_readings) for r in got)
    # Household 1 has unit 1 too, so the reading without an id counts for it and for 6.
    assert runs == [(1, 2, 2, 1, 1), (1, 5, 5, 1, 0), (2, 1, 5, 5, 0), (3, 1, 5, 5, 0), (6, 4, 5, 2, 0)]
