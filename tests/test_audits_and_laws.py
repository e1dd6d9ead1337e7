"""Audits catch planted faults; laws of the quarantine, tiers and approximate profiles hold."""

import pytest
from pyspark.sql import functions as F

from adlytics.operators import audits, checks, profiling, rejections, reports
from adlytics.plans.models import Models


@pytest.fixture(scope="module")
def models(spark, sf001):
    return Models(spark, sf001)


def test_rejections_plus_metrics_equal_raw(models):
    rejected = rejections.insight_rejections(models.raw_insights, models.filled_rates)
    assert rejected.count() + models.daily.count() == models.raw_insights.count()
    stages = {r.stage for r in rejected.select("stage").distinct().collect()}
    assert stages <= {"keys", "duplicate", "staging", "currency", "metrics"}
    assert {"keys", "duplicate", "staging", "currency", "metrics"} <= stages


def test_healthy_marts_reconcile(models):
    base, perf = models.base_spend, models.ad_performance
    assert audits.spend_reconciliation(base, perf).count() == 0
    assert audits.key_reconciliation(base, perf).count() == 0
    assert audits.row_count_reconciliation(base, perf).where("validation_status = 'FAIL'").count() == 0


def test_damaged_marts_fail_audits(models):
    base, perf = models.base_spend, models.ad_performance
    day = base.agg(F.min("date_day")).first()[0]
    # Damage made up for the test: drop one day from base_spend and inflate spend on another.
    damaged = base.where(F.col("date_day") != F.lit(day)).withColumn(
        "spend", F.when(F.col("date_day") == F.date_add(F.lit(day), 1), F.col("spend") + 5.0).otherwise(F.col("spend")))
    rows = audits.row_count_reconciliation(damaged, perf).where("validation_status = 'FAIL'").collect()
    assert [r.date_day for r in rows] == [day]
    spend = audits.spend_reconciliation(damaged, perf).collect()
    assert {r.issue_description for r in spend} == {"Spend totals do not match"}
    keys = audits.key_reconciliation(damaged, perf).collect()
    assert keys and {r.issue_type for r in keys} == {"Missing from base_spend"}
    worse = damaged.withColumn("click_through_rate", F.col("click_through_rate") + 1.0)
    assert audits.metric_consistency(worse, perf).where(F.col("issue_description").contains("CTR mismatch")).count() > 0
    summary = models.campaign_summary.withColumn("clicks", F.col("clicks") + 5)
    assert audits.rollup_reconciliation(perf, summary).count() > 0
    negative = perf.withColumn("spend", F.lit(-1.0))
    out = audits.mart_quality_audit({"ad_performance_daily": negative}).first()
    assert out.negative_spend_records == out.total_records
    rules = {r.rule_name for r in audits.business_rule_audit(damaged, negative).collect()}
    assert "negative_spend" in rules


def test_tier_counts_add_up(models):
    s = models.campaign_summary
    bad = s.where(F.col("high_performer_ads") + F.col("good_performer_ads") + F.col("average_performer_ads")
                  + F.col("poor_performer_ads") + F.col("no_spend_ads") != F.col("total_ads"))
    assert bad.count() == 0
    dist = audits.tier_distribution(models.ad_performance).agg(F.sum("tier_count")).first()[0]
    assert dist == models.ad_performance.where(F.col("performance_tier").isNotNull()).count()
    assert checks.invalid_tier_rows(s).count() == 0


def test_approximate_coverage_within_three_percent(models):
    exact = profiling.coverage_profile(models.raw_insights).first()
    approx = profiling.coverage_profile(models.raw_insights, approx=True).first()
    for col in ("unique_accounts", "unique_campaigns", "unique_ads"):
        assert abs(approx[col] - exact[col]) <= 0.03 * exact[col]
    assert approx.total_rows == exact.total_rows and approx.total_spend == exact.total_spend


def test_percentiles_within_one_percent_rank(models):
    perf = models.ad_performance
    got = reports.approx_kpi_percentiles(perf).collect()
    values = perf.withColumn("month", F.trunc("date_day", "month")).groupBy("month", "campaign_objective").agg(
        F.sort_array(F.collect_list("cost_per_click")).alias("cpc")).collect()
    by_group = {(v.month, v.campaign_objective): v.cpc for v in values}
    for g in got:
        vals = by_group[(g.month, g.campaign_objective)]
        if not vals:
            assert g.cpc_p50 is None
            continue
        n = len(vals)
        for q, est in ((0.5, g.cpc_p50), (0.9, g.cpc_p90)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(1.0, 0.01 * n) + 1


def test_only_names_with_differing_kpis_are_compared_row_by_row(spark):
    # Made-up marts: many rows share a healthy name, two rows of another name disagree.
    metrics = ("click_through_rate", "cost_per_click", "return_on_ad_spend", "cost_per_conversion")
    rows = [("healthy", 1.0)] * 50 + [("mixed", 1.0), ("mixed", 1.5), ("missing", None), ("missing", 0.005)]
    mart = spark.createDataFrame(rows, "ad_name string, x double").select(
        F.lit("2024-01-01").alias("date_day"), F.lit("a").alias("account_id"), F.lit("c").alias("campaign_name"),
        "ad_name", *[F.col("x").alias(m) for m in metrics])
    assert [r.ad_name for r in audits.names_in_doubt(mart, mart).collect()] == ["mixed"]
    found = audits.metric_consistency(mart, mart).collect()
    assert sorted(r.ctr_difference for r in found) == [-0.5, 0.5]
