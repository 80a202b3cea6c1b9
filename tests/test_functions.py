"""Column functions against plain Python on generated values."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from civicflow.functions import json_fields as J
from civicflow.functions.dates import MONTH_ABBREVIATIONS, parse_quote_date

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


def python_quote_date(text):
    """The two quote-date forms read with the standard library."""
    if text is None:
        return None
    t = re.sub(r"\s+", " ", text).strip()
    m = re.fullmatch(r"(\d{4})- (\d{1,2})- (\d{1,2})", t)
    if m:
        y, mo, d = (int(g) for g in m.groups())
    else:
        m = re.fullmatch(r"([A-Za-z]{3}) (\d{1,2}), (\d{4})", t)
        if not m or m.group(1).lower() not in MONTH_ABBREVIATIONS:
            return None
        y, mo, d = int(m.group(3)), MONTH_ABBREVIATIONS.index(m.group(1).lower()) + 1, int(m.group(2))
    try:
        return dt.date(y, mo, d)
    except ValueError:
        return None


space = st.sampled_from([" ", "  ", "\t", " \t "])
iso_like = st.builds(lambda y, m, d, s1, s2: f"{y}-{s1}{m}-{s2}{d}",
                     st.integers(1990, 2030), st.integers(0, 13).map(str), st.integers(0, 32).map(str),
                     space, space)
named = st.builds(lambda mo, d, y, s: f"{mo}{s}{d},{s}{y}",
                  st.sampled_from(MONTH_ABBREVIATIONS + ["Foo", "JAN", "Sep", "sept"]).map(
                      lambda m: m.capitalize() if m.islower() else m),
                  st.integers(0, 32).map(lambda d: f"{d:02d}" if d % 2 else str(d)),
                  st.integers(1990, 2030), space)
junk = st.one_of(st.just(""), st.just("n/a"), st.just("2022-01-05"), st.text(max_size=12))


@SETTINGS
@given(st.lists(st.one_of(iso_like, named, junk), min_size=1, max_size=80))
def test_quote_dates_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_quote_date(F.col("t"))).collect()]
    assert got == [python_quote_date(t) for t in texts]


@SETTINGS
@given(st.lists(st.one_of(st.integers(0, 10_000_000).map(float),
                          st.integers(0, 20_000_000).map(lambda i: i / 2),
                          st.floats(0, 1e6, allow_nan=False).map(lambda x: round(x, 3)),
                          st.floats(1e-3, 1e15, allow_nan=False)),
                min_size=1, max_size=80))
def test_float_text_is_python_repr(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(J.float_text(F.col("x"))).collect()]
    assert got == [repr(v) for v in values]


def python_receipt(text):
    """The receipt line computed from the decoded message in plain Python."""
    import json
    d = json.loads(text)
    kind = d.get("PAYMENT_TYPE")
    if kind in ("VISA", "MASTERCARD"):
        return f"[{kind}] payment to: {d.get('TO')} - {d.get('AMOUNT')}"
    return "[ALERT] unable to process payments"


field = st.one_of(st.none(), st.integers(-1000, 10**12), st.text(max_size=6),
                  st.sampled_from(["mom", "Mom ", "고객센터", " x "]),
                  st.integers(0, 400).map(lambda i: i / 4), st.booleans())


@SETTINGS
@given(st.lists(st.text(alphabet=",ab 1\r", max_size=20), min_size=1, max_size=60),
       st.integers(0, 7))
def test_split_field_matches_python_split(spark, lines, index):
    from civicflow.functions.text import split_field
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r[0] for r in df.select(split_field(F.col("line"), ",", index)).collect()]
    want = [x.split(",")[index] if len(x.split(",")) > index else None for x in lines]
    assert got == want


def test_messages_must_be_one_json_value(spark):
    from civicflow.functions import json_fields as J
    # Made-up messages, some deliberately broken.
    cases = {'{"A":1} xyz': (False, "None"), '{"A":1}{"B":2}': (False, "None"), '{"A":1},"#end#"': (False, "None"),
             '{"A":12345678901234567890}': (True, "12345678901234567890"), ' {"A":2.50}\n': (True, "2.5"), "[1]": (False, "None")}
    rows = spark.createDataFrame([(v,) for v in cases], "v string")
    parsed = J.parse(rows, F.col("v"))
    got = rows.select("v", J.is_object(F.col("v"), parsed), J.python_text(F.col("v"), parsed, "A")).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == cases


def test_small_measures_keep_all_digits(spark):
    values = [1.5e-7, -2.25e-5, 1e-05, 12345678.125, 123456789012345.6, 0.00012345678901234567]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(J.float_text(F.col("x"))).collect()]
    assert list(map(float, got)) == values and not any("e" in t.lower() for t in got)


def test_only_the_error_code_tells_a_missing_table(spark):
    from civicflow.sources import jdbc

    def failure(text, state):
        error = RuntimeError(text)
        error.java_exception = spark._jvm.java.lang.RuntimeException("wrapped", spark._jvm.java.sql.SQLException(text, state))
        return error

    assert jdbc._is_missing_table(spark, failure('relation "ledger" is unknown', "42P01"))
    assert not jdbc._is_missing_table(spark, failure('database "ledger" does not exist', "3D000"))
    assert not jdbc._is_missing_table(spark, failure("Host not found", "08001"))
    assert not jdbc._is_missing_table(spark, RuntimeError("table not found"))


def test_seoul_time_does_not_depend_on_the_session_zone(spark):
    from civicflow.functions.dates import seoul_wall_clock
    row = spark.range(1).select(F.timestamp_micros(F.lit(1699165800123456)).alias("t"))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = row.select(seoul_wall_clock(F.col("t")).cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == "2023-11-05 15:30:00.123456"
