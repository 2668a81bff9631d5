"""Preference formatting and revisit resolution.  Conversations and records are made up for the tests."""

from meterflow.llm.preferences import preference_pairs, turn_lists
from meterflow.llm.revisits import canonical_url, resolve_revisits


def test_preference_pairs(spark):
    turns = spark.createDataFrame(
        [(1, 1, "user", "hi"), (1, 2, "assistant", "good"), (2, 1, "user", "hi"), (2, 2, "assistant", "bad"), (2, 3, "user", None)],
        "conv_id long, turn long, role string, text string")
    lists = {r.conv_id: r.turns for r in turn_lists(turns).collect()}
    turn = "array<struct<turn:long,role:string,text:string>>"
    pairs = spark.createDataFrame([(1, lists[1], lists[2]), (2, lists[1], lists[1]), (3, None, lists[1])],
                                  f"pair_id long, chosen {turn}, rejected {turn}")
    got = {r.pair_id: r for r in preference_pairs(pairs).collect()}
    assert got[1].prompt == "<|user|>\nhi<|end|>\n" and got[1].chosen == "<|assistant|>\ngood<|end|>\n"
    assert [(s.text, s.learn) for s in got[1].rejected_segments] == [
        ("<|assistant|>\n", 0), ("bad<|end|>\n", 1), ("<|user|>\n", 0), ("<|end|>\n", 0)]
    assert got[2].shared_turns == 2 and got[2].chosen == got[2].rejected == ""
    assert got[3].prompt == "" and got[3].chosen == "" and got[3].shared_turns == 0
    assert preference_pairs(pairs.limit(0)).count() == 0


def test_revisits(spark):
    rows = [(1, "http://www.a.org/x/?b=2&a=1#top", "2020-01-01 00:00:00", 200, {"etag": "1", "content-type": "t"}, "old"),
            (2, "https://A.org/x?a=1&b=2&utm_source=z", "2020-02-01 00:00:00", 200, {"etag": "2", "content-type": "t"}, "new"),
            (3, "a.org/x?a=1&b=2", "2020-01-15 00:00:00", 304, {"etag": "1", "date": "d", "content-length": "0"}, None),
            (4, "http://a.org/x?a=1&b=2", "2020-02-01 00:00:00", 304, {"etag": "1"}, None),
            (5, "http://a.org/x?a=1&b=2", "2019-01-01 00:00:00", 304, None, None), (6, None, None, 304, None, None)]
    records = spark.createDataFrame(rows, "record_id long, url string, at string, status int, headers map<string,string>, body string")
    records = records.selectExpr("*", "cast(at as timestamp) as captured_at")
    got = {r.record_id: r for r in resolve_revisits(records.union(records)).collect()}
    assert {i: r.outcome for i, r in got.items()} == {3: "resolved", 4: "changed", 5: "missing", 6: "missing"}
    assert got[3].body == "old" and got[3].headers == {"etag": "1", "content-type": "t", "date": "d"} and got[4].full_id == 2
    assert len({r[0] for r in records.where("url is not null").select(canonical_url(records.url)).collect()}) == 1
    assert resolve_revisits(records.limit(0)).count() == 0
