"""Landing days, load stamps and lags do not depend on the session time zone."""

import datetime as dt

from adlytics import Settings
from adlytics.operators import profiling
from adlytics.plans import loads
from adlytics.plans.models import Models
from helpers import rows_of_spark


def test_results_same_in_another_session_zone(spark, sf0001):
    s = Settings(loaded_at=dt.datetime(2025, 1, 1))

    def snapshot():
        raw = Models(spark, sf0001, s).raw_insights
        lag = profiling.late_arrival_report(raw)
        replay = loads.replay_incremental(raw, s).select("insights_key", "spend", "_loaded_at")
        replay = replay.selectExpr("insights_key", "spend", "unix_micros(_loaded_at) AS stamp")
        return (sorted(rows_of_spark(lag, lag.columns), key=str),
                sorted(rows_of_spark(replay, replay.columns), key=str))

    utc = snapshot()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert snapshot() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
