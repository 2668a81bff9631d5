"""Poll bodies to messages, request handles and validation."""

import hashlib
import json

from meterflow.operators.routing import invalid_requests
from meterflow.sources.requests import (
    attach_map_id, decode_requests, encode_requests, rejected_polls, request_ledger,
)

# Made-up poll bodies for the test, including broken ones.
BODIES = [
    (1, '[{"RequestId":"r1","RequestIdentityType":"SubscriptionId","Id":"7"},'
        '{"RequestId":"r2","RequestIdentityType":"AccountId","Id":" 10 ","Extra":{"x":1}}]'),
    (2, "[]"),
    (3, '{"RequestId":"r3"}'),
    (4, '[{"RequestId":"r4","Id":12.5}'),
    (5, ""),
    (6, ' \n [1, {"RequestId":"r5","RequestIdentityType":"enrollmentid","Id":"1"}, null,'
        ' {"RequestId":"r6","RequestIdentityType":"AccountId","Id":"1 OR 1=1"}] \n'),
    (7, '[{"RequestId":"r1","RequestIdentityType":"SubscriptionId","Id":"7","ReportingIntervalDuration":3}]'),
]


def _polls(spark):
    return spark.createDataFrame([(p, b) for p, b in BODIES], "poll_id long, body string").selectExpr(
        "poll_id", "timestamp'2020-01-01 00:00:00' AS received_at", "body")


def test_decode_positions_and_values(spark):
    rows = {(r.poll_id, r.msg_no): r for r in decode_requests(_polls(spark)).collect()}
    assert set(rows) == {(1, 1), (1, 2), (6, 2), (6, 4), (7, 1)}
    assert rows[(1, 2)].Id == " 10 " and rows[(1, 1)].ReportingIntervalStart is None
    assert rows[(7, 1)].ReportingIntervalDuration == "3"
    assert sorted(r.poll_id for r in rejected_polls(_polls(spark)).collect()) == [3, 4, 5]


def test_map_id_is_md5_prefix(spark):
    got = {r.RequestId: r.map_id for r in attach_map_id(decode_requests(_polls(spark))).collect()}
    assert got == {k: int(hashlib.md5(k.encode("utf-8")).hexdigest()[:15], 16) for k in ["r1", "r2", "r5", "r6"]}


def test_encode_round_trip(spark):
    msgs = decode_requests(_polls(spark))
    fields = ["RequestId", "RequestIdentityType", "Id", "ReportingIntervalStart", "ReportingTimeIntervalType",
              "ReportingIntervalDuration"]
    decoded = {(r.poll_id, r.msg_no): r for r in msgs.collect()}
    for r in encode_requests(msgs).collect():
        parsed = json.loads(r.request_json)
        assert all(parsed.get(f) == decoded[(r.poll_id, r.msg_no)][f] for f in fields)
    ledger = request_ledger(msgs).collect()
    assert len(ledger) == len(decoded) and all(r.map_id is not None for r in ledger)


def test_invalid_requests(spark):
    got = {(r.poll_id, r.msg_no): r.reason for r in invalid_requests(decode_requests(_polls(spark))).collect()}
    assert got == {(6, 2): "unknown_identity_type", (6, 4): "invalid_id"}
