"""Work on large insight tables: rows are shuffled once, and nothing is sorted or grouped in memory before
(rows made up for the tests)."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from adlytics import Settings
from adlytics.operators import contracts, staging
from adlytics.plans import jobs, loads
from adlytics.sources import catalogue
from rows import insights
from test_loads import HISTORY


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ["ctr_only_tier", "staged_insights", "duplicate_insight_grains", "report_maturity"])
def test_rows_are_only_read_before_the_first_shuffle(spark, sf0001, job):
    before = plan(getattr(jobs, job)(spark, sf0001)).rsplit("Exchange hashpartitioning", 1)[1]
    assert "FileScan" in before
    assert not any(step in before for step in ("Sort", "Aggregate", "WindowGroupLimit"))


@pytest.mark.parametrize("lookback_days", [0, 3])
def test_history_replay_shuffles_rows_by_day_only(spark, lookback_days):
    replay = plan(loads.replay_incremental(insights(spark, HISTORY), Settings(), lookback_days))
    assert "Exchange hashpartitioning(date" in replay and "Exchange hashpartitioning(insights_key" not in replay


def test_staged_days_lie_together_for_day_partitions(spark, sf0001, monkeypatch):
    raw = spark.read.parquet(f"{sf0001}/ad_insights.parquet")
    rows = staging.staged_insights(raw, by_day=True)
    tasks = rows.select("date_day", F.spark_partition_id().alias("task")).distinct().groupBy("date_day").count()
    assert tasks.agg(F.max("count")).first()[0] == 1
    monkeypatch.setattr(staging, "SLICE_ROWS", 100)  # days of very large inputs are split
    keys = lambda df: sorted(r[0] for r in df.select("insights_key").collect())
    assert keys(staging.staged_insights(raw, by_day=True)) == keys(staging.staged_insights(raw))


def test_backfill_steps_read_their_own_day_only(spark, monkeypatch):
    read, stage = {}, staging.staged_insights

    def watched(rows, *args, **kwargs):
        read[len(read)] = rows.inputFiles()
        return stage(rows, *args, **kwargs)

    monkeypatch.setattr(staging, "staged_insights", watched)
    path = os.path.join(tempfile.mkdtemp(prefix="adlytics-backfill-"), "staged")
    raw = insights(spark, HISTORY)
    loads.backfill_by_day(spark, raw, path, Settings())
    days = {r[0] for r in raw.select("date").distinct().collect() if r[0] and r[0] >= dt.date(2024, 1, 1)}
    folders = [{f.rsplit("/", 2)[1] for f in files} for files in read.values() if files]
    assert sorted(map(sorted, folders)) == sorted([f"date={d}"] for d in days)


def test_quality_report_builds_the_marts_once(spark, sf0001):
    assert not any("ad_insights" in f for f in jobs.data_quality_report(spark, sf0001).inputFiles())


def test_marts_of_the_same_rows_share_the_shuffle_of_their_kpi_ranges(spark, sf0001):
    found = jobs.metric_consistency(spark, sf0001)
    found.collect()
    ran = plan(found).split("Initial Plan")[0]
    assert sum("HashAggregate" in line and "partial_max" in line for line in ran.splitlines()) == 1


@pytest.mark.parametrize("by_day", [False, True])
def test_tasks_stay_small_when_tables_grow(spark, sf0001, monkeypatch, by_day):
    monkeypatch.setattr(staging, "SLICE_ROWS", 20)
    raw = spark.read.parquet(f"{sf0001}/ad_insights.parquet")
    copies = raw.crossJoin(spark.range(4)).withColumn("ad_id", F.concat_ws("-", "ad_id", "id")).drop("id")
    tasks = [staging.staged_insights(rows, by_day=by_day).rdd.getNumPartitions() for rows in (raw, copies)]
    assert tasks[0] > 8 and tasks[1] > 3 * tasks[0]


def test_copying_a_table_reads_little_a_task(spark, monkeypatch):
    seen, name = [], f"{catalogue.new_database(spark, 'small_reads')}.copied"
    real = catalogue.session_settings
    monkeypatch.setattr(catalogue, "session_settings", lambda s, values: seen.append(values) or real(s, values))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    staged = staging.staged_insights(insights(spark, HISTORY))
    catalogue.publish(staged, name, "date_day", gathered=True)
    assert seen == [catalogue.SMALL_READS] and spark.conf.get("spark.sql.files.maxPartitionBytes") == before


@pytest.mark.parametrize("most", [0, 100])
def test_repeated_keys_are_found_by_short_numbers(spark, monkeypatch, most):
    monkeypatch.setattr(contracts, "MOST_REPEATED", most)
    # Null and "a" in either order share a number but are different keys.
    rows = [("a", None), (None, "a"), ("b", "c"), ("b", "c"), (None, None), (None, None), ("d", "e")]
    found = contracts.repeated_keys(spark.createDataFrame(rows, "x string, y string"), ["x", "y"])
    assert {(r.x, r.y, r["count"]) for r in found.collect()} == {("b", "c", 2), (None, None, 2)}
    unique = spark.range(9).select(F.col("id").cast("string").alias("x"))
    assert contracts.repeated_keys(unique, ["x"]).count() == 0
