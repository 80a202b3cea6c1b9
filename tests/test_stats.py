"""Generic column profile and split sizes on small tables built here."""

from __future__ import annotations

import datetime as dt

import pytest

from civicflow.operators.stats import profile, split_sizes


def test_profile_types(spark):
    df = spark.createDataFrame(
        [(1, 2.0, "b", dt.date(2022, 1, 1)), (3, None, "a", dt.date(2022, 1, 2)), (None, 4.0, None, None)],
        "a long, b double, zone string, d date")
    got = {r["column_name"]: r for r in profile(df).collect()}
    assert set(got) == {"a", "b", "zone"}
    assert got["a"]["non_null"] == 2 and got["a"]["mean_value"] == 2.0
    assert got["a"]["stddev_value"] == pytest.approx(2 ** 0.5)
    assert (got["a"]["min_value"], got["a"]["max_value"]) == ("1.0", "3.0")
    assert got["zone"]["mean_value"] is None and (got["zone"]["min_value"], got["zone"]["max_value"]) == ("a", "b")
    one = profile(df.limit(1), ["b"]).first()
    assert one["stddev_value"] is None


def test_split_sizes(spark):
    df = spark.createDataFrame([("train",), ("train",), ("test",)], "split string")
    assert {r[0]: r[1] for r in split_sizes(df).collect()} == {"train": 2, "test": 1}
