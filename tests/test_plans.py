"""Physical plans: no Python on the row path, broadcast rate lookup, filters at the scan,
and the shuffled rate-grid path gives the same rows as the broadcast one."""

import datetime as dt

from adlytics import Settings
from adlytics.operators import currency
from adlytics.plans.models import Models
from helpers import rows_of_spark


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_models_have_no_python_and_no_nested_loops(spark, sf001):
    m = Models(spark, sf001)
    for df in (m.staged, m.normalized, m.daily, m.campaign_summary, m.audience, m.campaign_dimension, m.ad_dimension):
        text = plan(df)
        assert "Python" not in text and "ArrowEval" not in text and "BatchEval" not in text
        assert "NestedLoop" not in text and "CartesianProduct" not in text


def test_rate_lookup_is_broadcast_and_filters_reach_scan(spark, sf001):
    m = Models(spark, sf001)
    df = m.normalized
    text = plan(df)
    assert "BroadcastHashJoin" in text
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PushedFilters: [IsNotNull(date), IsNotNull(account_id), IsNotNull(campaign_id), IsNotNull(ad_id), " \
           "GreaterThanOrEqual(date,2024-01-01)]" in formatted


def test_shuffled_rate_grid_matches_broadcast(spark, sf001):
    broadcast = Models(spark, sf001, Settings(loaded_at=dt.datetime(2025, 1, 1)))
    shuffled = Models(spark, sf001, Settings(loaded_at=dt.datetime(2025, 1, 1), broadcast_rate_rows=0))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(shuffled.normalized)
        assert "BroadcastHashJoin" not in text
        cols = shuffled.normalized.columns
        assert sorted(rows_of_spark(shuffled.normalized, cols), key=str) == sorted(
            rows_of_spark(broadcast.normalized, cols), key=str)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_result_does_not_depend_on_partitioning(spark, sf001):
    m = Models(spark, sf001, Settings(loaded_at=dt.datetime(2025, 1, 1)))
    cols = m.campaign_summary.columns
    first = sorted(rows_of_spark(m.campaign_summary, cols), key=str)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        m2 = Models(spark, sf001, Settings(loaded_at=dt.datetime(2025, 1, 1)))
        assert sorted(rows_of_spark(m2.campaign_summary, cols), key=str) == first
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
