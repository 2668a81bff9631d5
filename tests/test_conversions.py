"""Typed conversions against plain-Python models of the same rules."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterflow.functions.conversions import (
    date_text, decimal_text, integer_text, narrow_int, time_text, utc_midnight,
)

UTC = dt.timezone.utc


def model_integer(text, bits=64):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def model_time(text):
    """Micros since epoch by the time rule, or None."""
    if text is None:
        return None
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]+))?)?"
                     r"(Z|[+-][0-9]{2}:[0-9]{2})?", text.strip(" "))
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), tzinfo=UTC)
    except ValueError:
        return None
    micros = int((frac or "").ljust(6, "0")[:6] or 0)
    offset = 0
    if zone and zone != "Z":
        zh, zm = int(zone[1:3]), int(zone[4:6])
        if zh > 18 or zm > 59 or (zh == 18 and zm > 0):
            return None
        offset = (1 if zone[0] == "+" else -1) * (zh * 60 + zm)
    epoch = dt.datetime(1970, 1, 1, tzinfo=UTC)
    return (base - epoch) // dt.timedelta(microseconds=1) + micros - offset * 60_000_000


def _eval(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_fixture_integers(spark):
    values = [" 12 ", "", "x", "1e3", "12.7", "N/A", "-5", "+7", "１２", "99999999999999999999", None]
    assert _eval(spark, values, integer_text) == [model_integer(v) for v in values]
    assert _eval(spark, ["2147483648", "-2147483648"], lambda c: integer_text(c, "int")) == [None, -(2 ** 31)]


def test_narrow_int_never_wraps(spark):
    df = spark.createDataFrame([(4294967297,), (5,), (-(2 ** 31) - 1,), (None,)], "x long")
    assert [r[0] for r in df.select(narrow_int("x")).collect()] == [None, 5, None, None]


def test_fixture_decimals(spark):
    values = ["1e3", " 1 ", "", "1,5", "NaN?", "NaN", "-0.25", ".5", "1.", "0x1F", None]
    assert _eval(spark, values, decimal_text) == [1000.0, 1.0, None, None, None, None, -0.25, 0.5, 1.0, None, None]


def test_fixture_times(spark):
    got = _eval(spark, ["2020-01-01T05:06:07.1234567Z", "1/2/2020", "20200101", "2020-02-30"],
                lambda c: F.unix_micros(time_text(c)))
    assert got == [model_time("2020-01-01T05:06:07.1234567Z"), None, None, None]
    assert _eval(spark, ["2020-01-01T23:30:00-08:00", "2020-01-15"], date_text) == [dt.date(2020, 1, 2), dt.date(2020, 1, 15)]


def test_dates_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = _eval(spark, ["2020-01-01T23:30:00-08:00", "2019-12-31T20:00:00Z"],
                    lambda c: F.unix_micros(utc_midnight(date_text(c))))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [model_time("2020-01-02"), model_time("2019-12-31")]


time_texts = st.one_of(
    st.builds(lambda y, mo, d, sep, h, mi, s, frac, zone: f"{y:04d}-{mo:02d}-{d:02d}"
              + (f"{sep}{h:02d}:{mi:02d}:{s:02d}{frac}" if sep else "") + zone,
              st.integers(1900, 2100), st.integers(0, 13), st.integers(0, 32), st.sampled_from(["", "T", " "]),
              st.integers(0, 25), st.integers(0, 60), st.integers(0, 60),
              st.sampled_from(["", ".1", ".123456", ".1234567", ".5"]),
              st.sampled_from(["", "Z", "+05:30", "-08:00", "+00:00", "z", "+5:30"])),
    st.text(alphabet="0123456789-:TZ +./", max_size=30),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(time_texts, min_size=1, max_size=40))
def test_time_rule_matches_python_model(spark, values):
    assert _eval(spark, values, lambda c: F.unix_micros(time_text(c))) == [model_time(v) for v in values]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.integers(-2 ** 70, 2 ** 70).map(str),
                          st.text(alphabet="0123456789 +-.e", max_size=24)), min_size=1, max_size=40))
def test_integer_rule_matches_python_model(spark, values):
    assert _eval(spark, values, integer_text) == [model_integer(v) for v in values]
