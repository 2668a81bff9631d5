"""Physical plans: pruned scans, one fact scan per batch, no Python in the data path."""

from pyspark.sql import functions as F

from meterflow.operators.normalize import normalize_usage
from meterflow.operators.resolvers import account_resolver, enrollment_resolver
from meterflow.operators.routing import route_requests
from meterflow.sources.requests import decode_requests
from meterflow.sources.tables import read_table
from tests.compare import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_resolver_reads_two_columns(spark):
    raw = read_table(spark, data_dir("sf0.001"), "usage_records")
    plan = _plan(enrollment_resolver(normalize_usage(raw)))
    assert "ReadSchema: struct<EnrollmentId:string,SubscriptionId:string>" in plan


def test_routing_scans_fact_once_without_python(spark):
    folder = data_dir("sf0.001")
    raw = read_table(spark, folder, "usage_records")
    fact = normalize_usage(raw)
    msgs = decode_requests(read_table(spark, folder, "request_polls"))
    routed = route_requests(msgs, fact, enrollment_resolver(fact), account_resolver(fact))
    plan = _plan(routed)
    assert sum("FileScan" in line and "usage_records" in line for line in plan.splitlines()) == 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_filters_reach_the_scan(spark):
    raw = read_table(spark, data_dir("sf0.001"), "usage_records")
    plan = _plan(raw.where(F.col("run_id") == "2020010100").select("SubscriptionId"))
    assert "PushedFilters: [IsNotNull(run_id), EqualTo(run_id,2020010100)]" in plan
