"""Raw usage text lines: accepted, rejected with a reason, or blank."""

import json

from meterflow.schema import RAW_FIELDS
from meterflow.sources.usage_text import classify_usage_lines, rejected_lines, scan_usage_lines

KINDS = {n: t.simpleString() for n, t in RAW_FIELDS}


def model_classify(line):
    """Plain-Python model of the acceptance rule."""
    t = line.strip(" \t\r\n")
    if not t:
        return "blank"
    def no_constants(name):
        raise ValueError(f"{name} is not JSON")

    try:
        obj = json.loads(t, parse_constant=no_constants)
    except ValueError:
        return "not_object"
    if not isinstance(obj, dict):
        return "not_object"
    for k, v in obj.items():
        kind = KINDS.get(k)
        if kind is None or v is None:
            continue
        if kind == "bigint" and not (type(v) is int and -2 ** 63 <= v < 2 ** 63):
            return "bad_type"
        if kind == "double" and not (type(v) in (int, float)):
            return "bad_type"
        if kind == "boolean" and type(v) is not bool:
            return "bad_type"
        if kind == "string" and isinstance(v, (dict, list)):
            return "bad_type"
    return None


# Made-up usage lines for the test, including deliberately broken ones.
LINES = [
    '{"AccountId":"1","SubscriptionId":"7","TotalCharges":1.5,"BillableItemId":3,"IsMonetaryCommitmentService":true}',
    '  {"AccountId": "2", "Unknown": {"deep": [1, 2]}, "ConsumedServiceId": 9}  ',
    '{"TotalCharges":"12.5"}',
    '{"BillableItemId":"3000000079190"}',
    '{"BillableItemId":12.0}',
    '{"BillableItemId":99999999999999999999}',
    '{"IsMonetaryCommitmentService":"true"}',
    '{"Tags":{"k":"v"}}',
    '{"AdditionalInfo":"{\\"Tags\\": {\\"x\\": 1}}"}',
    '{"AccountId":"\\u00e9t\\u00e9","InstanceName":"été"}',
    '{"AccountId":"1"',
    "{'AccountId': 1}",
    "[1,2,3]",
    "null",
    '"text"',
    "<html>",
    "\x1f\x8b\x08 binary",
    "",
    "   ",
    '{"AccountId":"1"} trailing',
    '{"resourceUnits":3}',
    '{"resourceUnits":NaN}',
    "{}",
]


def test_classification_matches_python_model(spark):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(LINES)], "line_no long, line string")
    got = {r["line_no"]: r["_reason"] for r in classify_usage_lines(df).select("line_no", "_reason").collect()}
    assert got == {i: model_classify(line) for i, line in enumerate(LINES)}


def test_accepted_values_and_untouched_rejects(spark):
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(LINES)],
                               "file_path string, line_no long, line string")
    acc = {r["line_no"]: r for r in scan_usage_lines(df).collect()}
    assert acc[0]["TotalCharges"] == 1.5 and acc[0]["BillableItemId"] == 3
    assert acc[1]["ConsumedServiceId"] == 9 and acc[1]["AccountId"] == "2"
    assert acc[9]["AccountId"] == acc[9]["InstanceName"] == "été"
    assert acc[20]["resourceUnits"] == 3.0
    rej = {r["line_no"]: r for r in rejected_lines(classify_usage_lines(df), keep=["line_no"]).collect()}
    assert rej[16]["line"] == LINES[16]
    assert len(acc) + len(rej) + 2 == len(LINES)


def test_inferred_schema_read(spark):
    from meterflow.sources.usage_text import read_usage_json_inferred

    # Made-up lines for the test: two objects with different fields, and junk.
    lines = spark.createDataFrame(
        [("f", 1, '{"AccountId":"1","TotalCharges":2.5,"Extra":{"k":[1,2]}}'), ("f", 2, '{"AccountId":"2","Qty":3}'),
         ("f", 3, "not json"), ("f", 4, "[1,2]")], "file_path string, line_no long, line string")
    df = read_usage_json_inferred(lines)
    assert set(df.columns) == {"file_path", "line_no", "AccountId", "TotalCharges", "Extra", "Qty"}
    rows = {r.line_no: r for r in df.collect()}
    assert set(rows) == {1, 2}
    assert rows[1].TotalCharges == 2.5 and rows[1].Extra.k == [1, 2] and rows[2].Qty == 3
