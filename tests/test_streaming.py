"""Streaming ingest ends equal to the batch staging, whatever the micro-batch split
(rows made up for the tests)."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from adlytics import Settings
from adlytics.operators import staging
from adlytics.streaming import ingest
from rows import insights
from test_loads import HISTORY

S = Settings()


def staged_keys(df):
    return sorted((r.insights_key, r.spend, r.impressions) for r in df.collect())


@pytest.mark.parametrize("files_per_trigger", [1, 100])
def test_stream_equals_batch(spark, files_per_trigger):
    root = tempfile.mkdtemp(prefix="adlytics-stream-")
    raw = insights(spark, HISTORY)
    ingest.land_by_sync_day(raw, os.path.join(root, "landing"))
    q = ingest.stream_staged_insights(spark, os.path.join(root, "landing"), os.path.join(root, "staged"),
                                      os.path.join(root, "checkpoint"), S, files_per_trigger=files_per_trigger)
    q.awaitTermination()
    got = spark.read.parquet(os.path.join(root, "staged"))
    assert staged_keys(got) == staged_keys(staging.staged_insights(raw, S))


def test_restart_from_checkpoint(spark):
    root = tempfile.mkdtemp(prefix="adlytics-restart-")
    raw = insights(spark, HISTORY)
    first, second = raw.where("synced_at < '2024-01-04'"), raw.where("synced_at >= '2024-01-04'")
    landing = os.path.join(root, "landing")
    first.write.parquet(os.path.join(landing, "sync_day=2024-01-03"))
    args = (spark, landing, os.path.join(root, "staged"), os.path.join(root, "checkpoint"), S)
    ingest.stream_staged_insights(*args).awaitTermination()
    second.write.parquet(os.path.join(landing, "sync_day=2024-01-06"))
    ingest.stream_staged_insights(*args).awaitTermination()
    got = spark.read.parquet(os.path.join(root, "staged"))
    assert staged_keys(got) == staged_keys(staging.staged_insights(raw, S))


def test_state_is_kept_on_disk_and_holds_columns_once(spark):
    root = tempfile.mkdtemp(prefix="adlytics-state-")
    landing, setting = os.path.join(root, "landing"), "spark.sql.streaming.stateStore.providerClass"
    ingest.land_by_sync_day(insights(spark, HISTORY), landing)
    before = spark.conf.get(setting)
    query = ingest.stream_staged_insights(spark, landing, os.path.join(root, "staged"), os.path.join(root, "checkpoint"), S)
    query.awaitTermination()
    assert spark.conf.get(setting) == before
    assert any("rocksdb" in name for state in query.lastProgress.stateOperators for name in state.customMetrics)
    best = ingest.grain_winners(insights(spark, HISTORY)).schema["_best"].dataType
    assert not any(field.dataType.typeName() == "struct" for field in best)


def test_landed_files_stay_small_when_more_rows_land(spark, monkeypatch):
    monkeypatch.setattr(ingest, "ROWS_A_FILE", 2)
    landing = os.path.join(tempfile.mkdtemp(prefix="adlytics-landing-"), "landing")
    ingest.land_by_sync_day(insights(spark, [dict(ad_id=str(i)) for i in range(9)]), landing)
    files = spark.read.parquet(landing).groupBy(F.input_file_name()).count().collect()
    assert sum(r["count"] for r in files) == 9 and max(r["count"] for r in files) == 2
