"""Incremental loads, replay, backfill and refresh keep their laws (rows made up for the tests)."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from adlytics import Settings
from adlytics.operators import contracts, staging
from adlytics.plans import loads
from adlytics.sources import catalogue
from adlytics.sources.readers import SchemaMismatch
from adlytics.sources.schemas import SOURCES
from rows import UTC, demographics, insights

D = dt.date
S = Settings(loaded_at=dt.datetime(2025, 1, 1))


def ts(day, hour=6):
    return dt.datetime(2024, 1, day, hour, tzinfo=UTC)


HISTORY = [
    # day 1 lands days 1-2
    {"date": D(2024, 1, 1), "ad_id": "1", "spend": 10.0, "synced_at": ts(2)},
    {"date": D(2024, 1, 2), "ad_id": "1", "spend": 11.0, "synced_at": ts(2)},
    {"date": D(2024, 1, 2), "ad_id": "2", "spend": 5.0, "synced_at": ts(2)},
    # day 3 lands day 3, a restatement of day 2 ad 2 (higher spend) and a late day 1 row
    {"date": D(2024, 1, 3), "ad_id": "1", "spend": 12.0, "synced_at": ts(3)},
    {"date": D(2024, 1, 2), "ad_id": "2", "spend": 9.0, "synced_at": ts(3)},
    {"date": D(2024, 1, 1), "ad_id": "3", "spend": 4.0, "synced_at": ts(3)},
    # day 5 lands day 5 and a restatement of day 3 that is invalid (clicks above impressions)
    {"date": D(2024, 1, 5), "ad_id": "1", "spend": 13.0, "synced_at": ts(5)},
    {"date": D(2024, 1, 3), "ad_id": "1", "spend": 30.0, "clicks": 99999, "synced_at": ts(5)},
    # day 6 lands a late day 4 row and an out-of-scope December row
    {"date": D(2024, 1, 4), "ad_id": "2", "spend": 7.0, "synced_at": ts(6)},
    {"date": D(2023, 12, 30), "ad_id": "9", "spend": 7.0, "synced_at": ts(6)},
]


def scratch(label):
    return tempfile.mkdtemp(prefix=f"adlytics-{label}-")


def table(spark, path):
    return spark.read.parquet(path).select(*staging.STAGED_COLUMNS)


def named(spark, label):
    return f"{catalogue.new_database(spark, label)}.staged_insights"


def keyed(df):
    return sorted((r.insights_key, r.spend, r._loaded_at) for r in df.collect())


@pytest.mark.parametrize("lookback", [0, 3])
def test_batch_loop_equals_replay(spark, lookback):
    raw = insights(spark, HISTORY)
    looped = loads.load_batches(spark, raw, named(spark, "loop"), S, lookback_days=lookback)
    replayed = loads.replay_incremental(raw, S, lookback_days=lookback)
    assert keyed(looped) == keyed(replayed)
    assert keyed(loads.load_history(spark, raw, named(spark, "history"), S, lookback_days=lookback)) == keyed(replayed)
    spends = {(r.date_day, r.ad_id): r.spend for r in looped.collect()}
    if lookback == 0:
        # late and restated rows for days at or before the bound never load
        assert spends == {(D(2024, 1, 1), "1"): 10.0, (D(2024, 1, 2), "1"): 11.0, (D(2024, 1, 2), "2"): 5.0,
                          (D(2024, 1, 3), "1"): 12.0, (D(2024, 1, 5), "1"): 13.0}
    else:
        # lookback reloads recent days: the restatement replaces day 2, the late rows load,
        # and the invalid day-3 winner leaves the stored row in place
        assert spends[(D(2024, 1, 2), "2")] == 9.0 and spends[(D(2024, 1, 3), "1")] == 12.0
        assert (D(2024, 1, 1), "3") in spends and (D(2024, 1, 4), "2") in spends


def test_rerun_and_restart_change_nothing(spark):
    raw = insights(spark, HISTORY)
    full, part = named(spark, "full"), named(spark, "part")
    before = keyed(loads.load_batches(spark, raw, full, S))
    assert keyed(loads.load_batches(spark, raw, full, S)) == before
    loads.load_batches(spark, raw.where(F.col("synced_at") < F.lit(ts(4))), part, S)
    assert keyed(loads.load_batches(spark, raw, part, S)) == before
    # Rows that land later on a day loaded before still count.
    late = named(spark, "late")
    loads.load_batches(spark, raw.where((F.col("synced_at") < F.lit(ts(5))) | (F.col("date") == F.lit(D(2024, 1, 3)))), late, S)
    loads.load_batches(spark, raw.where(F.col("synced_at") < F.lit(ts(5, 20))), late, S)
    assert keyed(loads.load_batches(spark, raw, late, S)) == before


def test_schema_change_fails(spark):
    raw = insights(spark, HISTORY[:3])
    name = named(spark, "schema")
    loads.load_batches(spark, raw, name, S)
    bad = staging.staged_insights(raw, S).withColumn("spend", F.col("spend").cast("string"))
    with pytest.raises(SchemaMismatch):
        catalogue.upsert(bad, name, ["2024-01-01"])


def test_empty_target_gets_full_load(spark):
    raw = insights(spark, HISTORY)
    loaded = loads.load_batch(spark, raw, named(spark, "one"), D(2024, 2, 1), S)
    want = staging.staged_insights(raw, S)
    assert sorted(r.insights_key for r in loaded.collect()) == sorted(r.insights_key for r in want.collect())


def test_backfill_equals_full_stage_and_resumes(spark):
    raw = insights(spark, HISTORY)
    want = sorted((r.insights_key, r.spend) for r in staging.staged_insights(raw, S).collect())
    path = os.path.join(scratch("backfill"), "staged")
    loads.backfill_by_day(spark, raw.where(F.col("date") <= F.lit(D(2024, 1, 2))), path, S, parallel_days=2)
    loads.backfill_by_day(spark, raw, path, S, parallel_days=2)
    loads.backfill_by_day(spark, raw, path, S, parallel_days=2)
    got = sorted((r.insights_key, r.spend) for r in table(spark, path).collect())
    assert got == want


def test_a_refresh_counts_tables_while_it_writes_them(spark):
    # Made-up exports: two ad days and one audience row; the other tables have no rows.
    source, target = catalogue.new_database(spark, "exports"), catalogue.new_database(spark, "counted")
    exports = {"ad_insights": insights(spark, HISTORY[:2]), "audience_demographics": demographics(
        spark, [(D(2024, 1, 1), "1", "25-34", "female", 1, 10, 5, 2.0)])}
    for kind, schema in SOURCES.items():
        catalogue.publish(exports.get(kind, spark.createDataFrame([], schema)), f"{source}.{kind}")
    for _ in range(2):  # the second run finds the tables of the first
        written = loads.refresh_reporting_tables(spark, source, target, S)
        read = written.inputFiles()
        assert read and all("/staged_insights__" in f for f in read)
        assert {r.table_name: r.row_count for r in written.collect()} == {
            name: spark.table(f"{target}.{name}").count() for name in contracts.TABLES}
