"""Repairs of stored tables, campaign history and the effect of run settings."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from adlytics.operators import currency, history, marts, metrics, settings_impact, staging
from adlytics.plans import jobs, loads, repairs
from adlytics.settings import DEFAULT
from adlytics.sources import catalogue, readers
from helpers import assert_same_rows, duck
from rows import UTC, insights, rates


def rows(df):
    return sorted(map(str, df.drop("_loaded_at").collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_the_repair_reports_and_removes_all_differences(spark, data_dir, folder):
    folder = f"{data_dir}/{folder}"
    raw = readers.Tables(spark, folder).insights
    table = f"{catalogue.new_database(spark, 'repair')}.staged_insights"
    loads.load_history(spark, raw, table)
    before = spark.table(table).inputFiles()
    found = repairs.repair_staged_insights(spark, raw, table)
    assert assert_same_rows(found, duck(folder), repairs.STAGED_INSIGHTS_REPAIR_SQL) > 0
    assert found.where("source_rows <> stored_rows + missing_rows - obsolete_rows").count() == 0
    assert rows(spark.table(table)) == rows(staging.staged_insights(raw))
    wrong = {str(d) for d, in found.select("date_day").collect()}
    kept = {f for f in before if f.split("date_day=")[1][:10] not in wrong}
    assert kept and kept <= set(spark.table(table).inputFiles())
    assert repairs.repair_staged_insights(spark, raw, table).count() == 0


def test_a_stopped_refresh_is_finished_by_the_next(spark, sf0001, monkeypatch):
    tables, database = readers.Tables(spark, sf0001), catalogue.new_database(spark, "partial")
    raw, rated = tables.insights, tables.rates()
    known = raw.where("synced_at < timestamp'2024-12-01 00:00:00'")
    repairs.refresh_changed_days(spark, known, rated.where("exchange_rate_date < '2024-11-01'"), database)
    untouched = {f for f in spark.table(f"{database}.daily_metrics").inputFiles() if "date_day=2024-03" in f}
    real, calls = catalogue._switch, []

    def stop_at_the_third(*args):
        calls.append(args)
        if len(calls) == 3:
            raise RuntimeError("the job was stopped")
        real(*args)

    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(catalogue, "_switch", stop_at_the_third)
        repairs.refresh_changed_days(spark, raw, rated, database)
    found = repairs.refresh_changed_days(spark, raw, rated, database)
    assert found.count() > 30 and found.where("rows_after <> rows_before + added_rows - removed_rows").count() == 0
    daily = metrics.daily_metrics(currency.currency_normalized(staging.staged_insights(raw), currency.forward_fill_rates(rated)))
    for name, want in (("daily_metrics", daily), ("base_spend", marts.base_spend(daily)),
                       ("ad_performance_daily", marts.ad_performance_daily(daily)), ("campaign_summary", marts.campaign_summary(daily))):
        assert rows(spark.table(f"{database}.{name}")) == rows(want), name
    changed = {str(d) for d, in found.select("date_day").collect()}
    kept = {f for f in untouched if f.split("date_day=")[1][:10] not in changed}
    assert kept and kept <= set(spark.table(f"{database}.daily_metrics").inputFiles())
    assert repairs.refresh_changed_days(spark, raw, rated, database).count() == 0


def test_a_partial_refresh_computes_and_writes_the_metrics_once(spark, monkeypatch):
    # Rows made up for the test: the late ones change one day, lose against a stored row, or lack a key.
    day, late = dt.date(2024, 1, 15), dt.datetime(2024, 2, 1, tzinfo=UTC)
    known = insights(spark, [{}, {"ad_id": "2"}, {"date": day + dt.timedelta(1)}, {"date": day + dt.timedelta(1)},
                             {"date": day + dt.timedelta(2), "account_currency": None}, {"date": None}])
    added = insights(spark, [{"ad_id": "3", "synced_at": late}, {"date": None, "synced_at": late}, {"synced_at": None, "ad_id": "4"},
                             {"date": day + dt.timedelta(1), "spend": 1.0, "synced_at": late}])
    landing = tempfile.mkdtemp(prefix="adlytics-landing-")
    known.write.parquet(f"{landing}/1")
    known.union(added).write.parquet(f"{landing}/2")
    rated, database = rates(spark, [(day, "EUR", 0.9, "bank")]), catalogue.new_database(spark, "once")
    table, read, write = f"{database}.daily_metrics", [], catalogue.write_version

    def watched(df, name, *args, **kwargs):
        read.extend([df.inputFiles()] if name == table else [])
        return write(df, name, *args, **kwargs)

    monkeypatch.setattr(catalogue, "write_version", watched)
    repairs.refresh_changed_days(spark, spark.read.parquet(f"{landing}/1"), rated, database)
    before = set(spark.table(table).inputFiles())
    found = repairs.refresh_changed_days(spark, spark.read.parquet(f"{landing}/2"), rated, database)
    assert len(read) == 2 and all(any(landing in f for f in files) for files in read)  # not copied from another table
    assert [(r.date_day, r.rows_before, r.rows_after, r.added_rows) for r in found.collect()] == [(day, 2, 3, 1)]
    assert {f for f in before if f"={day}" not in f} == {f for f in spark.table(table).inputFiles() if f"={day}" not in f}
    assert spark.table(table).count() == 5 and spark.table(f"{database}.base_spend").count() == 5


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_campaign_history_matches_sql(spark, data_dir, folder):
    folder = f"{data_dir}/{folder}"
    assert assert_same_rows(jobs.campaign_change_history(spark, folder), duck(folder), history.CAMPAIGN_CHANGE_HISTORY_SQL) > 0


def test_campaign_history_grows_by_dates(spark, data_dir):
    snapshots = readers.Tables(spark, f"{data_dir}/odd").raw("campaign_snapshots")
    table = f"{catalogue.new_database(spark, 'history')}.h"
    for until in ("2023-11-01", "2024-02-10", "2024-02-11", "2024-07-01", "2024-07-01", "2025-01-01"):
        history.extend_campaign_history(spark, snapshots.where(F.col("date") <= until), table)
    whole = history.campaign_change_history(snapshots)
    assert rows(spark.table(table)) == rows(whole)
    assert rows(history.campaign_change_history(snapshots.union(snapshots))) == rows(whole)


def test_settings_impact_equals_separate_runs(spark, sf0001):
    database = catalogue.new_database(spark, "raw")
    for kind in ("ad_insights", "exchange_rates"):
        catalogue.publish(spark.read.parquet(f"{sf0001}/{kind}.parquet"), f"{database}.{kind}")
    found = {r.setting: r for r in jobs.run_settings_impact(spark, database, table=f"{database}.impact").collect()}
    assert found.keys() == settings_impact.scenarios().keys() and spark.table(f"{database}.impact").count() == len(found)
    for name, settings in settings_impact.scenarios().items():
        daily = jobs.daily_metrics(spark, sf0001, settings)
        want = daily.agg(F.count("*"), F.count_distinct("account_id"), F.count_distinct("account_id", "campaign_id"),
                         F.sum("spend_usd"), F.sum("conversion_value_usd")).first()
        assert tuple(found[name])[1:6] == pytest.approx(tuple(want))
    assert found["default"].spend_change_pct == 0 and found["with_tests"].rows > found["default"].rows > found["min_spend_1"].rows
    later = DEFAULT.__class__(start_date=dt.date(2024, 6, 1))
    assert jobs.staged_insights(spark, database, later).agg(F.min("date_day")).first()[0] >= later.start_date
