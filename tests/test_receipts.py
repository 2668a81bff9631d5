"""Receipts to progress, undelivered chunks and statuses."""

import datetime as dt

from meterflow.operators.receipts import delivery_progress, request_status, undelivered_chunks

T0 = dt.datetime(2020, 1, 1)


def _receipts(spark):
    rows = [
        ("a", 0, 1, T0, 5000, False, "timeout"), ("a", 0, 2, T0 + dt.timedelta(seconds=5), 5000, True, None),
        ("a", 0, 2, T0 + dt.timedelta(seconds=5), 5000, True, None),  # logged twice
        ("a", 1, 1, T0 + dt.timedelta(seconds=1), None, True, None),
        ("b", 0, 1, T0, 10, False, "e1"), ("b", 0, 2, T0 + dt.timedelta(seconds=9), 10, False, "e2"),
        ("b", 1, 1, T0, 3, True, None),
        ("z", 0, 1, T0, 1, True, None),
    ]
    return spark.createDataFrame(rows, "RequestId string, chunk_no long, attempt int, sent_at timestamp, "
                                       "row_count long, ok boolean, error string")


def test_progress_and_undelivered(spark):
    p = {r.RequestId: r for r in delivery_progress(_receipts(spark)).collect()}
    assert (p["a"].chunks_ok, p["a"].rows_delivered, p["a"].failed_attempts) == (2, 5000, 1)
    assert (p["b"].chunks_ok, p["b"].rows_delivered, p["b"].failed_attempts) == (1, 3, 2)
    u = [(r.RequestId, r.chunk_no, r.attempts, r.last_error) for r in undelivered_chunks(_receipts(spark)).collect()]
    assert u == [("b", 0, 2, "e2")]


def test_status(spark):
    msgs = spark.createDataFrame(
        [(1, 1, "a", "SubscriptionId", "1"), (1, 2, "b", "AccountId", "2"), (1, 3, "c", "Tenant", "3"),
         (2, 1, "d", "AccountId", "4"), (0, 1, "c", "AccountId", "5")],
        "poll_id long, msg_no int, RequestId string, RequestIdentityType string, Id string")
    got = {r.RequestId: (r.status, r.reason) for r in request_status(msgs, _receipts(spark)).collect()}
    assert got == {"a": ("SUCCESS", None), "b": ("FAILURE", "undelivered"), "c": ("SUCCESS", None),
                   "d": ("SUCCESS", None)}
