"""Runnable jobs: each takes a Spark session, the place of the raw exports (a folder, or a database
of the catalogue) and the run ``Settings``, and returns the job's result as a ``DataFrame``.

These are the entry points a scheduler calls; they only wire the operators to the tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from adlytics.operators import (analytics, audits, benchmarks, budgets, checks, contracts, currency, history, journeys, marts,
                                profiling, prospects, rejections, reports, settings_impact, staging)
from adlytics.plans import loads, repairs
from adlytics.plans.models import Models
from adlytics.settings import DEFAULT, Settings
from adlytics.sources import catalogue, writers
from adlytics.streaming import conversions, ingest

# Day the raw-data window checks and the freshness report are evaluated on.
AS_OF = dt.date(2025, 1, 10)

# Time from which the purchase forecast looks ahead.
FORECAST_FROM = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)

# Landed files per streaming micro-batch (results do not depend on it).
FILES_PER_TRIGGER = 128

# Report days the backfill stages concurrently (each day is its own step and partition).
BACKFILL_PARALLEL_DAYS = 8

STREAMING_SUMMARY_COLUMNS = (*marts.CAMPAIGN, *marts.VOLUME, *marts.KPI, "performance_tier", "efficiency_score",
                             "total_ads")


def _m(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> Models:
    return Models(spark, source, settings)


# ------------------------------------------------------------------ models

def staged_insights(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    return _m(spark, source, settings).staged


def forward_filled_rates(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    return _m(spark, source, settings).filled_rates


def currency_normalized(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    return _m(spark, source, settings).normalized


def daily_metrics(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    return _m(spark, source, settings).daily


def base_spend(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    return _m(spark, source, settings).base_spend


def ad_performance_daily(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    return _m(spark, source, settings).ad_performance


def campaign_summary(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    return _m(spark, source, settings).campaign_summary


def audience_metrics(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    return _m(spark, source, settings).audience


def campaign_dimension(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    return _m(spark, source, settings).campaign_dimension.select(*staging.CAMPAIGN_DIMENSION_COLUMNS)


def ad_dimension(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    return _m(spark, source, settings).ad_dimension


# ------------------------------------------------------------------ audits of the marts

def row_count_reconciliation(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    m = _m(spark, source, settings)
    return audits.row_count_reconciliation(m.base_spend, m.ad_performance)


def spend_reconciliation(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    m = _m(spark, source, settings)
    return audits.spend_reconciliation(m.base_spend, m.ad_performance)


def key_reconciliation(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    m = _m(spark, source, settings)
    return audits.key_reconciliation(m.base_spend, m.ad_performance)


def metric_consistency(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    m = _m(spark, source, settings)
    return audits.metric_consistency(m.base_spend, m.ad_performance)


def rollup_reconciliation(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    m = _m(spark, source, settings)
    return audits.rollup_reconciliation(m.ad_performance, m.campaign_summary)


def mart_quality_audit(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    m = _m(spark, source, settings)
    return audits.mart_quality_audit({
        "base_spend": m.base_spend, "ad_performance_daily": m.ad_performance,
        "campaign_summary": m.campaign_summary, "audience_metrics": m.audience})


def business_rule_audit(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    m = _m(spark, source, settings)
    return audits.business_rule_audit(m.base_spend, m.ad_performance)


def data_quality_report(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    m = _m(spark, source, settings)
    m.use_daily(writers.stored(m.ad_performance, "ad_performance"))  # it has all columns of both marts; the report reads it often
    return audits.data_quality_report(m.base_spend, m.ad_performance)


def tier_distribution(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    return audits.tier_distribution(_m(spark, source, settings).ad_performance)


def invalid_tier_rows(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    return checks.invalid_tier_rows(_m(spark, source, settings).campaign_summary)


def orphan_insights(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    m = _m(spark, source, settings)
    return checks.orphan_insights(m.ad_performance, m.ad_dimension, m.campaign_dimension)


def duplicate_ad_ids(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    return checks.duplicate_ad_ids(_m(spark, source, settings).ad_dimension)


# ------------------------------------------------------------------ raw checks

def missing_key_insights(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    return checks.missing_key_insights(_m(spark, source, settings).raw_insights)


def unaccepted_objectives(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    return checks.unaccepted_objectives(_m(spark, source, settings).raw_insights)


def insight_date_out_of_range(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    return checks.insight_date_out_of_range(_m(spark, source, settings).raw_insights, settings.start_date, AS_OF)


def reach_exceeds_impressions(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    return checks.reach_exceeds_impressions(_m(spark, source, settings).raw_insights)


def duplicate_insight_grains(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    return checks.duplicate_insight_grains(_m(spark, source, settings).raw_insights)


def ctr_out_of_range(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    return checks.ctr_out_of_range(_m(spark, source, settings).raw_insights)


def clicks_exceed_impressions(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    return checks.clicks_exceed_impressions(_m(spark, source, settings).raw_insights)


def spend_without_activity(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    return checks.spend_without_activity(_m(spark, source, settings).raw_insights)


def insight_rejections(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    """Rejected raw rows with the stage and reason, written as the quarantine table."""
    m = _m(spark, source, settings)
    return catalogue.publish(rejections.insight_rejections(m.raw_insights, m.filled_rates, settings),
                             f"{catalogue.new_database(spark, 'quarantine')}.insight_rejections")


def currency_rate_gaps(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    m = _m(spark, source, settings)
    return currency.currency_rate_gaps(m.staged, m.filled_rates, settings)


# ------------------------------------------------------------------ profiles

def column_profile(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    return profiling.column_profile(_m(spark, source, settings).raw_insights)


def coverage_profile(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    return profiling.coverage_profile(_m(spark, source, settings).raw_insights, settings)


def approx_coverage_profile(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    return profiling.coverage_profile(_m(spark, source, settings).raw_insights, settings, approx=True)


def account_profile(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    return profiling.account_profile(_m(spark, source, settings).raw_insights, settings).orderBy(
        "total_spend", ascending=False)


def raw_quality_profile(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    return profiling.raw_quality_profile(_m(spark, source, settings).raw_insights, settings)


def objective_profile(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    return profiling.objective_profile(_m(spark, source, settings).raw_insights, settings)


def source_freshness(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    return profiling.source_freshness(_m(spark, source, settings).raw_insights, AS_OF)


def late_arrival_report(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    return profiling.late_arrival_report(_m(spark, source, settings).raw_insights)


# ------------------------------------------------------------------ reports

def account_report(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    return reports.account_report(_m(spark, source, settings).daily)


def campaign_report(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    return reports.campaign_report(_m(spark, source, settings).daily)


def ad_report(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    return reports.ad_report(_m(spark, source, settings).daily)


def ctr_only_tier(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    return reports.ctr_only_tier(_m(spark, source, settings).staged)


def account_week_over_week(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    return reports.account_week_over_week(_m(spark, source, settings).daily)


def top_campaigns_by_roas(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    return reports.top_campaigns_by_roas(_m(spark, source, settings).daily)


def audience_segment_totals(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    return reports.audience_segment_totals(_m(spark, source, settings).audience)


def demographic_impression_share(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    return reports.demographic_impression_share(_m(spark, source, settings).audience)


def alert_counts_by_account(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    return reports.alert_counts_by_account(_m(spark, source, settings).ad_performance)


def ad_performance_enriched(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    m = _m(spark, source, settings)
    return reports.ad_performance_enriched(m.ad_performance, m.campaign_dimension, m.ad_dimension)


def ad_status_summary(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    return reports.ad_status_summary(_m(spark, source, settings).ad_dimension)


def campaign_summary_usd(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    return reports.campaign_summary_usd(_m(spark, source, settings).daily)


def portfolio_daily_spend_usd(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    return reports.portfolio_daily_spend_usd(_m(spark, source, settings).daily)


def campaign_lifetime_totals(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    return reports.campaign_lifetime_totals(_m(spark, source, settings).daily)


def campaign_budget_pacing(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    m = _m(spark, source, settings)
    return reports.campaign_budget_pacing(m.campaign_dimension, m.daily)


def creative_type_performance(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    m = _m(spark, source, settings)
    return reports.creative_type_performance(m.daily, m.ad_dimension)


def objective_monthly_performance(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    return reports.objective_monthly_performance(_m(spark, source, settings).daily)


def campaign_rolling_7day(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    return reports.campaign_rolling_7day(_m(spark, source, settings).daily)


def approx_kpi_percentiles(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    return reports.approx_kpi_percentiles(_m(spark, source, settings).ad_performance)


# ------------------------------------------------------------------ loads and streams

def _staged_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*staging.STAGED_COLUMNS)


def incremental_insights_load(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    """The staged table after loading every landing day in order, each adding only newer report days."""
    return loads.load_history(spark, _m(spark, source, settings).raw_insights,
                              f"{catalogue.new_database(spark, 'staging')}.staged_insights", settings)


def incremental_insights_load_lookback(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    """As the incremental load, reprocessing the last three staged days on every batch."""
    return loads.load_history(spark, _m(spark, source, settings).raw_insights,
                              f"{catalogue.new_database(spark, 'staging')}.staged_insights", settings, lookback_days=3)


def staged_insights_repair(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    """The days on which the incrementally loaded table differs from its source, and their replacement."""
    raw, table = _m(spark, source, settings).raw_insights, f"{catalogue.new_database(spark, 'staging')}.staged_insights"
    loads.load_history(spark, raw, table, settings)
    return repairs.repair_staged_insights(spark, raw, table, settings)


def campaign_change_history(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    """Each campaign's periods of equal name, status and budgets, written as a named table."""
    return history.extend_campaign_history(spark, _m(spark, source, settings).tables.raw("campaign_snapshots"),
                                           f"{catalogue.new_database(spark, 'history')}.campaign_change_history")


def run_settings_impact(spark: SparkSession, source: str, settings: Settings = DEFAULT, table: str | None = None) -> DataFrame:
    """What each run setting keeps out of the reports, written as the named ``table``."""
    m = _m(spark, source, settings)
    impact = settings_impact.run_settings_impact(m.raw_insights, m.filled_rates, settings_impact.scenarios(settings))
    return catalogue.publish(impact, table or f"{catalogue.new_database(spark, 'reporting')}.run_settings_impact")


def insights_backfill_by_day(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    path = writers.new_scratch(spark, "staged_insights_backfill")
    loads.backfill_by_day(spark, _m(spark, source, settings).raw_insights, path, settings, parallel_days=BACKFILL_PARALLEL_DAYS)
    return _staged_table(spark, path)


def refresh_reporting_tables(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    return loads.refresh_reporting_tables(spark, source, catalogue.new_database(spark, "reporting"), settings)


def _landed(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> str:
    landing = writers.new_scratch(spark, "landing")
    ingest.land_by_sync_day(_m(spark, source, settings).raw_insights, landing)
    return landing


def streaming_insights_ingest(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    landing = _landed(spark, source, settings)
    target = writers.new_scratch(spark, "staged_stream")
    query = ingest.stream_staged_insights(spark, landing, target, writers.new_scratch(spark, "checkpoint"), settings,
                                          files_per_trigger=FILES_PER_TRIGGER)
    query.awaitTermination()
    return _staged_table(spark, target)


def streaming_campaign_summary(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    m = _m(spark, source, settings)
    landing = _landed(spark, source, settings)
    staged_path = writers.new_scratch(spark, "staged_stream")
    summary_path = writers.new_scratch(spark, "summary_stream")
    rates_path = writers.new_scratch(spark, "rates")
    writers.write_table(m.filled_rates, rates_path, None)
    rates = spark.read.parquet(rates_path)

    def on_batch(days: DataFrame, batch_id: int) -> None:
        ingest.refresh_summary_days(spark, staged_path, rates, summary_path, days, settings)

    query = ingest.stream_staged_insights(spark, landing, staged_path, writers.new_scratch(spark, "checkpoint"),
                                          settings, on_batch=on_batch, files_per_trigger=FILES_PER_TRIGGER)
    query.awaitTermination()
    return spark.read.parquet(summary_path).select(*STREAMING_SUMMARY_COLUMNS)


def streaming_account_freshness(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    landing = _landed(spark, source, settings)
    target = writers.new_scratch(spark, "account_freshness")
    query = ingest.stream_account_freshness(spark, landing, target, writers.new_scratch(spark, "checkpoint"),
                                            files_per_trigger=FILES_PER_TRIGGER)
    query.awaitTermination()
    return spark.read.parquet(target)


def streaming_conversion_feed(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    """Each sale with the paid-social click that led to it, from streams of both, written as a table."""
    tables = _m(spark, source, settings).tables
    landings = {}
    for name, time in (("touchpoints", "touched_at"), ("purchases", "purchased_at")):
        landings[name] = f"{writers.new_scratch(spark, 'landing')}/{name}"
        conversions.land_by_day(tables.raw(name), time, landings[name])
    target = writers.new_scratch(spark, "conversion_feed")
    conversions.stream_conversion_feed(spark, landings["touchpoints"], landings["purchases"], target,
                                       writers.new_scratch(spark, "checkpoint"), FILES_PER_TRIGGER).awaitTermination()
    feed = conversions.latest_click(conversions.matched_clicks(tables.raw("touchpoints"), tables.raw("purchases")))
    return writers.read_table(feed, target).select(*conversions.FEED_COLUMNS)


def contract_report(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    """Build and write the nine tables, then evaluate every declared check on what was written."""
    database = catalogue.new_database(spark, "reporting")
    loads.refresh_reporting_tables(spark, source, database, settings)
    tables = {name: spark.table(f"{database}.{name}") for name in contracts.TABLES}
    return contracts.contract_report(spark, tables, AS_OF)


# ------------------------------------------------------------------ analyses

def daily_spend_forecast(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    return analytics.daily_spend_forecast(_m(spark, source, settings).daily)


def spend_anomaly_detection(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    return analytics.spend_anomaly_detection(_m(spark, source, settings).daily)


def creative_ab_test(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    m = _m(spark, source, settings)
    return analytics.creative_ab_test(m.daily, m.ad_dimension)


def audience_targeting_recommendations(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    t = _m(spark, source, settings).tables
    return analytics.audience_targeting_recommendations(t.raw("audience_demographics"), t.raw("audience_locations"),
                                                        settings)


def spend_forecast_backtest(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    return analytics.spend_forecast_backtest(_m(spark, source, settings).daily)


def currency_exposure_monthly(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    return reports.currency_exposure_monthly(_m(spark, source, settings).daily)


def budget_reallocation(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    m = _m(spark, source, settings)
    return budgets.budget_reallocation(m.daily, m.campaign_dimension)


def account_peer_benchmark(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    return benchmarks.account_peer_benchmark(_m(spark, source, settings).daily)


def creative_fatigue(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    return benchmarks.creative_fatigue(_m(spark, source, settings).daily)


def report_maturity(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    return benchmarks.report_maturity(_m(spark, source, settings).raw_insights, settings)


# ------------------------------------------------------------------ people across channels

def market_expansion(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    t = _m(spark, source, settings).tables
    return prospects.market_expansion(t.raw("touchpoints"), t.raw("purchases"))


def purchase_propensity(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    t = _m(spark, source, settings).tables
    return prospects.purchase_propensity(t.raw("touchpoints"), t.raw("purchases"), FORECAST_FROM)


def campaign_reach_frequency(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    return journeys.campaign_reach_frequency(_m(spark, source, settings).tables.raw("touchpoints"))


def cross_channel_attribution(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    t = _m(spark, source, settings).tables
    return journeys.cross_channel_attribution(t.raw("touchpoints"), t.raw("purchases"))


def conversion_reconciliation(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    return journeys.conversion_reconciliation(daily_metrics(spark, source, settings), cross_channel_attribution(spark, source, settings))


def lifetime_value(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    m = _m(spark, source, settings)
    return journeys.lifetime_value(m.tables.raw("touchpoints"), m.tables.raw("purchases"), m.daily)


def audience_overlap(spark: SparkSession, source: str, settings: Settings = DEFAULT) -> DataFrame:
    return journeys.audience_overlap(_m(spark, source, settings).tables.raw("touchpoints"))
