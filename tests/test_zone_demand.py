"""Zone demand: counts against SQL, and the laws of the forecast."""

from __future__ import annotations

import datetime as dt
from civicflow.plans import trips as plans

from .conftest import sql_rows

CLEAN = """SELECT pulocationid, count(*) FILTER (WHERE tpep_pickup_datetime >= TIMESTAMP '2022-07-25'),
  count(*) FILTER (WHERE tpep_pickup_datetime < TIMESTAMP '2022-07-25' AND tpep_pickup_datetime >= TIMESTAMP '2022-07-18')
FROM yellow_trips WHERE total_amount > 0 AND trip_distance < 100 AND passenger_count < 5
  AND tpep_pickup_datetime >= TIMESTAMP '2021-01-01' AND tpep_pickup_datetime < TIMESTAMP '2022-08-01'
GROUP BY 1 HAVING min(tpep_pickup_datetime) < TIMESTAMP '2022-07-25'"""


def test_forecast_on_the_tables(spark, sf_dir):
    rows = plans.zone_demand_forecast_job(spark, sf_dir).toPandas()
    assert list(rows.columns) == ["pulocationid", "hour_start", "trips", "last_week", "forecast"]
    sums = rows.groupby("pulocationid")[["trips", "last_week"]].sum()
    assert sorted((z, *map(int, v)) for z, v in zip(sums.index, sums.to_numpy())) == sql_rows_by_zone(sf_dir)
    assert (rows.groupby("pulocationid")["hour_start"].nunique() == 168).all() and rows["forecast"].ge(0).all()
    assert rows["hour_start"].min() == dt.datetime(2022, 7, 25) and rows["hour_start"].max() == dt.datetime(2022, 7, 31, 23)
    assert ((rows.forecast - rows.trips) ** 2).mean() < ((rows.last_week - rows.trips) ** 2).mean()


def sql_rows_by_zone(folder):
    return sorted(sql_rows(folder, CLEAN))
