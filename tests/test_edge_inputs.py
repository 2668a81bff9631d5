"""Inputs at the edge of what the readers and rules accept.  All values are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterflow.functions import conversions as C
from meterflow.operators.interval import filter_reporting_interval, request_interval
from meterflow.plans.snapshot import PublishedVersionError, SnapshotStore
from meterflow.sources.requests import decode_requests, rejected_polls
from meterflow.sources.usage_text import classify_usage_lines


def _one(spark, column):
    return spark.range(1).select(column).first()[0]


@pytest.mark.parametrize("rule,text", [
    (C.integer_text, "12\n"), (C.decimal_text, "1.5\n"), (C.decimal_text, "1e999"), (C.time_text, "2020-01-01\n")])
def test_texts_that_are_no_values(spark, rule, text):
    assert _one(spark, rule(F.lit(text))) is None


def test_last_instant_keeps_its_day(spark):
    assert _one(spark, C.date_text(F.lit("9999-12-31T23:59:59.9999999Z"))) == dt.date(9999, 12, 31)


def test_two_values_in_one_text(spark):
    lines = spark.createDataFrame(
        [('{"AccountId":"1"}{"AccountId":"2"}',), ('{"AccountId":"}x"}',), ('{"AccountId":"1"}',)], "line string")
    assert [r[0] for r in classify_usage_lines(lines).select("_reason").collect()] == ["not_object", None, None]
    polls = spark.createDataFrame([(1, '[{"Id":"1"}][{"Id":"2"}]'), (2, '[{"Id":"3"}]')], "poll_id long, body string")
    assert [r.Id for r in decode_requests(polls).collect()] == ["3"]
    assert [r.poll_id for r in rejected_polls(polls).collect()] == [1]


@pytest.mark.parametrize("unit", ["Day", "Week", "Month", "Year"])
def test_endless_interval_harms_no_other(spark, unit):
    asks = spark.createDataFrame([("2020-01-01", unit, d) for d in ("1", "999999999", "9000000000000000000")],
                                 "ReportingIntervalStart string, ReportingTimeIntervalType string, ReportingIntervalDuration string")
    ends = [r for r in request_interval(asks).select("_interval_ok", F.year("_end").alias("y")).collect()]
    assert all(r._interval_ok for r in ends) and ends[0].y <= 2021 and {r.y for r in ends[1:]} == {10000}


def test_unknown_unit_is_an_error(spark):
    with pytest.raises(ValueError):
        filter_reporting_interval(spark.range(1), "2020-01-01", "Quarter", 1)


def test_unreadable_log_stops_a_refresh(spark, scratch_dir):
    store = SnapshotStore(spark, scratch_dir)
    assert store.next_version("2020010100") == 1
    with open(f"{scratch_dir}/publications", "w") as log:
        log.write("no table")
    with pytest.raises(Exception):
        store.next_version("2020010100")


def test_published_version_stays(spark, scratch_dir):
    store = SnapshotStore(spark, scratch_dir)
    store.publish("2020010100", 1)
    with pytest.raises(PublishedVersionError):
        store.write(spark.range(1), "2020010100", 1)
