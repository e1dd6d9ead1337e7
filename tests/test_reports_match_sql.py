"""Checks, profiles, audits and reports equal their plain-SQL statements evaluated by DuckDB."""

import pytest

from adlytics.operators import audits, benchmarks, checks, currency, profiling, prospects, rejections, reports, staging
from adlytics.plans import jobs, loads
from adlytics.streaming import conversions
from helpers import assert_same_rows, duck

CASES = [
    ("missing_key_insights", checks.MISSING_KEY_INSIGHTS_SQL),
    ("unaccepted_objectives", checks.UNACCEPTED_OBJECTIVES_SQL),
    ("insight_date_out_of_range", checks.INSIGHT_DATE_OUT_OF_RANGE_SQL),
    ("reach_exceeds_impressions", checks.REACH_EXCEEDS_IMPRESSIONS_SQL),
    ("clicks_exceed_impressions", checks.CLICKS_EXCEED_IMPRESSIONS_SQL),
    ("spend_without_activity", checks.SPEND_WITHOUT_ACTIVITY_SQL),
    ("ctr_out_of_range", checks.CTR_OUT_OF_RANGE_SQL),
    ("duplicate_insight_grains", checks.DUPLICATE_INSIGHT_GRAINS_SQL),
    ("coverage_profile", profiling.COVERAGE_PROFILE_SQL),
    ("account_profile", profiling.ACCOUNT_PROFILE_SQL),
    ("raw_quality_profile", profiling.RAW_QUALITY_PROFILE_SQL),
    ("objective_profile", profiling.OBJECTIVE_PROFILE_SQL),
    ("source_freshness", profiling.SOURCE_FRESHNESS_SQL),
    ("late_arrival_report", profiling.LATE_ARRIVAL_REPORT_SQL),
    ("account_report", reports.ACCOUNT_REPORT_SQL),
    ("ad_report", reports.AD_REPORT_SQL),
    ("portfolio_daily_spend_usd", reports.PORTFOLIO_DAILY_SPEND_USD_SQL),
    ("top_campaigns_by_roas", reports.TOP_CAMPAIGNS_BY_ROAS_SQL),
    ("campaign_rolling_7day", reports.CAMPAIGN_ROLLING_7DAY_SQL),
    ("ctr_only_tier", reports.CTR_ONLY_TIER_SQL),
    ("tier_distribution", audits.TIER_DISTRIBUTION_SQL),
    ("row_count_reconciliation", audits.ROW_COUNT_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, data_dir, folder_name, name, sql):
    folder = f"{data_dir}/{folder_name}"
    df = getattr(jobs, name)(spark, folder)
    assert_same_rows(df, duck(folder), sql)

MORE = [
    ("campaign_report", reports.CAMPAIGN_REPORT_SQL),
    ("audience_segment_totals", reports.AUDIENCE_SEGMENT_TOTALS_SQL),
    ("demographic_impression_share", reports.DEMOGRAPHIC_IMPRESSION_SHARE_SQL),
    ("alert_counts_by_account", reports.ALERT_COUNTS_BY_ACCOUNT_SQL),
    ("campaign_summary_usd", reports.CAMPAIGN_SUMMARY_USD_SQL),
    ("objective_monthly_performance", reports.OBJECTIVE_MONTHLY_PERFORMANCE_SQL),
    ("account_week_over_week", reports.ACCOUNT_WEEK_OVER_WEEK_SQL),
    ("campaign_lifetime_totals", reports.CAMPAIGN_LIFETIME_TOTALS_SQL),
    ("currency_rate_gaps", currency.CURRENCY_RATE_GAPS_SQL),
    ("ad_dimension", staging.AD_DIMENSION_SQL),
    ("duplicate_ad_ids", checks.DUPLICATE_AD_IDS_SQL),
    ("orphan_insights", checks.ORPHAN_INSIGHTS_SQL),
    ("metric_consistency", audits.METRIC_CONSISTENCY_SQL),
    ("rollup_reconciliation", audits.ROLLUP_RECONCILIATION_SQL),
    ("business_rule_audit", audits.BUSINESS_RULE_AUDIT_SQL),
    ("data_quality_report", audits.DATA_QUALITY_REPORT_SQL),
    ("ad_status_summary", reports.AD_STATUS_SUMMARY_SQL),
    ("creative_type_performance", reports.CREATIVE_TYPE_PERFORMANCE_SQL),
    ("campaign_budget_pacing", reports.CAMPAIGN_BUDGET_PACING_SQL),
    ("ad_performance_enriched", reports.AD_PERFORMANCE_ENRICHED_SQL),
    ("insight_rejections", rejections.INSIGHT_REJECTIONS_SQL),
    ("incremental_insights_load", loads.INCREMENTAL_INSIGHTS_LOAD_SQL),
    ("incremental_insights_load_lookback", loads.INCREMENTAL_INSIGHTS_LOAD_LOOKBACK_SQL),
    ("account_peer_benchmark", benchmarks.ACCOUNT_PEER_BENCHMARK_SQL),
    ("creative_fatigue", benchmarks.CREATIVE_FATIGUE_SQL),
    ("market_expansion", prospects.MARKET_EXPANSION_SQL),
    ("streaming_conversion_feed", conversions.STREAMING_CONVERSION_FEED_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", MORE, ids=[c[0] for c in MORE])
def test_more_reports_match_sql(spark, data_dir, folder_name, name, sql):
    folder = f"{data_dir}/{folder_name}"
    df = getattr(jobs, name)(spark, folder)
    assert_same_rows(df, duck(folder), sql)


@pytest.mark.parametrize("lookback,sql", [(0, loads.INCREMENTAL_INSIGHTS_LOAD_SQL),
                                          (3, loads.INCREMENTAL_INSIGHTS_LOAD_LOOKBACK_SQL)])
def test_replay_load_stamps_match_sql(spark, data_dir, lookback, sql):
    folder = f"{data_dir}/sf0.01"
    df = loads.replay_incremental(jobs._m(spark, folder).raw_insights, lookback_days=lookback)
    assert_same_rows(df, duck(folder), sql, ignore=())


def test_refresh_counts_and_freshness_match_sql(spark, data_dir):
    from adlytics.streaming import ingest

    folder = f"{data_dir}/sf0.001"
    assert_same_rows(jobs.refresh_reporting_tables(spark, folder), duck(folder), loads.REFRESH_REPORTING_TABLES_SQL)
    assert_same_rows(jobs.streaming_account_freshness(spark, folder), duck(folder),
                     ingest.STREAMING_ACCOUNT_FRESHNESS_SQL)
