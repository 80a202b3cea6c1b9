"""Date and time column functions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: English three-letter month abbreviations, January first.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec"]

#: Weekday names in report order, Sunday first (sort_dow 0 to 6).
WEEKDAYS_FROM_SUNDAY = ["Sunday", "Monday", "Tuesday", "Wednesday",
                        "Thursday", "Friday", "Saturday"]


def as_date(value) -> _dt.date:
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def day_start(value) -> Column:
    """Midnight of a date as a wall-clock timestamp literal.

    Comparing a timestamp with this literal keeps range filters on the raw
    column, where Parquet pushdown can use them.
    """
    # a DATE literal cast to TIMESTAMP_NTZ is midnight with no time-zone step,
    # whatever the session or Python process time zone
    return F.lit(as_date(value)).cast("timestamp_ntz")


def in_date_range(ts: Column, start, end) -> Column:
    """``start <= to_date(ts) < end`` written on the timestamp itself."""
    return (ts >= day_start(start)) & (ts < day_start(end))


def date_of(ts: Column) -> Column:
    """Calendar date of a wall-clock timestamp, no zone shift."""
    return F.to_date(ts)


def hour_of(ts: Column) -> Column:
    return F.hour(ts).cast("int")


def weekday_name(d: Column) -> Column:
    """Full English weekday name ('Monday')."""
    return F.date_format(d, "EEEE")


def month_start(ts: Column) -> Column:
    """First day of the month of a timestamp or date, as a date."""
    return F.trunc(F.to_date(ts), "month")


def sunday_first_index(day_name: Column) -> Column:
    """0 for Sunday up to 6 for Saturday; NULL for anything else."""
    mapping = F.create_map(*[x for i, name in enumerate(WEEKDAYS_FROM_SUNDAY)
                             for x in (F.lit(name), F.lit(i))])
    return F.try_element_at(mapping, day_name)


def parse_quote_date(text: Column) -> Column:
    """Read quote date text in either of its two forms as a date.

    White-space runs collapse to one space and the ends are trimmed. Accepted:
    ``2022- 01- 05`` / ``2022- 1- 5`` and ``Jan 05, 2022`` in any letter case.
    Anything else, and impossible dates such as ``Feb 30, 2022``, give NULL.
    """
    t = F.trim(F.regexp_replace(text, r"\s+", " "))
    iso_like = r"^(\d{4})- (\d{1,2})- (\d{1,2})$"
    named = r"^([A-Za-z]{3}) (\d{1,2}), (\d{4})$"
    months = F.create_map(*[x for i, m in enumerate(MONTH_ABBREVIATIONS)
                            for x in (F.lit(m), F.lit(str(i + 1)))])

    def build(year: Column, month: Column, day: Column) -> Column:
        return F.try_to_date(F.concat_ws("-", year, month, day), "yyyy-M-d")

    first = build(F.regexp_extract(t, iso_like, 1), F.regexp_extract(t, iso_like, 2),
                  F.regexp_extract(t, iso_like, 3))
    second = build(F.regexp_extract(t, named, 3),
                   F.try_element_at(months, F.lower(F.regexp_extract(t, named, 1))),
                   F.regexp_extract(t, named, 2))
    return (F.when(t.rlike(iso_like), first)
            .when(t.rlike(named), second))


def seoul_wall_clock(instant: Column, zone: str = "Asia/Seoul") -> Column:
    """Wall-clock time in ``zone`` of an instant (timestamp), as timestamp_ntz."""
    # built from the instant itself, so the session's own zone never matters
    utc = F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.lit("1970-01-01").cast("timestamp_ntz"))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)
