"""Reporting marts built from ad-day metrics, and the audience table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlytics.functions import sqltext as q
from adlytics.functions import vocab
from adlytics.functions.expressions import efficiency_score, performance_metrics, performance_tier
from adlytics.functions.numeric import exact_sum, ratio, round_half_away
from adlytics.operators.metrics import DAILY_METRICS_SQL_CTES
from adlytics.operators.staging import loaded_at
from adlytics.settings import DEFAULT, Settings

CAMPAIGN = ("date_day", "account_id", "account_name", "campaign_id", "campaign_name", "campaign_objective",
            "campaign_status")
VOLUME = ("impressions", "clicks", "spend", "reach", "frequency", "conversions", "conversion_value")
KPI = ("click_through_rate", "cost_per_click", "cost_per_mille", "conversion_rate", "return_on_ad_spend",
       "cost_per_conversion")

BASE_SPEND_COLUMNS = ("date_day", "campaign_name", "ad_name", "impressions", "clicks", "spend", "conversions",
                      "objective", "account_id", "click_through_rate", "cost_per_click", "cost_per_conversion",
                      "return_on_ad_spend")


def base_spend(daily: DataFrame) -> DataFrame:
    """Narrow spend table by campaign and ad name; amounts in account currency."""
    return daily.withColumnRenamed("campaign_objective", "objective").select(*BASE_SPEND_COLUMNS)


AD_PERFORMANCE_COLUMNS = (*CAMPAIGN, "ad_id", "ad_name", *VOLUME, *KPI, "performance_tier", "metric_alert_flag")


def ad_performance_daily(daily: DataFrame) -> DataFrame:
    """One row per ad and day with volumes, KPIs, tier and alert label."""
    return daily.select(*AD_PERFORMANCE_COLUMNS)


TIER_COUNT_COLUMNS = {
    vocab.HIGH: "high_performer_ads",
    vocab.GOOD: "good_performer_ads",
    vocab.AVERAGE: "average_performer_ads",
    vocab.POOR: "poor_performer_ads",
    vocab.NO_SPEND: "no_spend_ads",
}

CAMPAIGN_SUMMARY_COLUMNS = (
    *CAMPAIGN, *VOLUME, *KPI, "performance_tier", "efficiency_score", "active_ads_count", "total_ads",
    "high_performer_ads", "good_performer_ads", "average_performer_ads", "poor_performer_ads", "no_spend_ads",
    "high_performer_pct", "good_performer_pct", "average_performer_pct", "poor_performer_pct",
    "ads_with_alerts", "alert_rate_pct",
)


def campaign_totals(daily: DataFrame) -> DataFrame:
    """Sums, ad counts and tier mix per campaign day (one aggregate, partial before the shuffle)."""
    tier = F.col("performance_tier")
    return daily.groupBy(*CAMPAIGN).agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        exact_sum("spend").alias("spend"),
        F.sum("reach").alias("reach"),
        F.sum("conversions").alias("conversions"),
        exact_sum("conversion_value").alias("conversion_value"),
        F.count_distinct("ad_id").alias("active_ads_count"),
        F.count(F.lit(1)).alias("total_ads"),
        *[F.count_if(tier == label).alias(name) for label, name in TIER_COUNT_COLUMNS.items()],
        F.count_if(F.col("metric_alert_flag") != vocab.NORMAL_ALERT).alias("ads_with_alerts"),
    )


def campaign_summary(daily: DataFrame) -> DataFrame:
    """Campaign-day totals with ratio-of-sums KPIs, tier, efficiency score and ad mix.

    Groups on names, objective and status as well as ids, so a campaign renamed
    or re-statused within a day has several rows that day.
    """
    totals = campaign_totals(daily)
    kpis = performance_metrics("impressions", "clicks", "spend", "conversions", "conversion_value")
    with_kpis = totals.withColumns({
        "frequency": ratio("impressions", "reach", when_zero=0.0),
        **kpis,
    })
    scored = with_kpis.withColumns({
        "performance_tier": performance_tier("click_through_rate", "conversion_rate", "return_on_ad_spend",
                                             "spend"),
        "efficiency_score": efficiency_score("click_through_rate", "conversion_rate", "return_on_ad_spend"),
        **{name.replace("_ads", "_pct"): round_half_away(F.col(name) / F.col("total_ads") * 100.0, 2)
           for name in TIER_COUNT_COLUMNS.values() if name != "no_spend_ads"},
        "alert_rate_pct": round_half_away(F.col("ads_with_alerts") / F.col("total_ads") * 100.0, 2),
    })
    rounded = scored.withColumns({k: round_half_away(k, 4) for k in ("frequency", *KPI)})
    return rounded.select(*CAMPAIGN_SUMMARY_COLUMNS)


# ---------------------------------------------------------------- audiences

AUDIENCE_COLUMNS = ("date_day", "audience_type", "primary_segment", "secondary_segment", "impressions", "clicks",
                    "reach", "frequency", "click_through_rate", "calculated_frequency", "data_quality_flag",
                    "_loaded_at")


def _audience_rows(df: DataFrame, audience_type: str, primary: str, secondary: str,
                   settings: Settings, keep_account: bool = False) -> DataFrame:
    c = F.col
    return df.where(c("date") >= F.lit(settings.start_date)).select(
        *([c("account_id")] if keep_account else []),
        c("date").alias("date_day"),
        F.lit(audience_type).alias("audience_type"),
        F.coalesce(c(primary), F.lit("")).alias("primary_segment"),
        F.coalesce(c(secondary), F.lit("")).alias("secondary_segment"),
        F.coalesce(c("impressions"), F.lit(0)).alias("impressions"),
        F.coalesce(c("clicks"), F.lit(0)).alias("clicks"),
        F.coalesce(c("reach"), F.lit(0)).alias("reach"),
        F.coalesce(c("frequency"), F.lit(0.0)).alias("frequency"),
    )


def stack_audiences(demographics: DataFrame, locations: DataFrame, settings: Settings = DEFAULT,
                    keep_account: bool = False) -> DataFrame:
    """Age/gender rows as ``Demographics`` and country/region rows as ``Location``, stacked."""
    return _audience_rows(demographics, "Demographics", "age", "gender", settings, keep_account).unionByName(
        _audience_rows(locations, "Location", "country", "region", settings, keep_account))


def segment_quality() -> F.Column:
    c = F.col
    return (
        F.when((c("impressions") < 0) | (c("clicks") < 0) | (c("reach") < 0), F.lit("Negative Metrics"))
        .when((c("clicks") > c("impressions")) & (c("impressions") > 0), F.lit("Invalid CTR"))
        .when(c("frequency") < 0, F.lit("Invalid Frequency"))
        .when((c("primary_segment") == "") & (c("secondary_segment") == ""), F.lit("Missing Segments"))
        .otherwise(F.lit("Valid"))
    )


def audience_metrics(demographics: DataFrame, locations: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Stacked audience delivery with CTR, recomputed frequency and a quality gate.  No dedup."""
    c = F.col
    stacked = stack_audiences(demographics, locations, settings)
    flagged = stacked.withColumns({
        "click_through_rate": ratio("clicks", "impressions", 100.0, when_zero=0.0),
        "calculated_frequency": F.when(c("reach") > 0, c("impressions") / c("reach")).otherwise(c("frequency")),
        "data_quality_flag": segment_quality(),
        "_loaded_at": loaded_at(settings),
    })
    kept = flagged.where((c("data_quality_flag") == "Valid") & (c("impressions") >= settings.min_impressions))
    rounded = kept.withColumns({k: round_half_away(k, 4)
                                for k in ("frequency", "click_through_rate", "calculated_frequency")})
    return rounded.select(*AUDIENCE_COLUMNS)


# ---------------------------------------------------------------- the same tables in plain SQL

# Narrow spend table: one row per ad-day metrics row.
BASE_SPEND_SQL = f"""WITH {DAILY_METRICS_SQL_CTES}
SELECT {", ".join("campaign_objective AS objective" if c == "objective" else c for c in BASE_SPEND_COLUMNS)}
FROM daily"""

# Ad-day performance: the metrics row's campaign fields, volumes, KPIs, tier and alert.
AD_PERFORMANCE_DAILY_SQL = f"""WITH {DAILY_METRICS_SQL_CTES}
SELECT {", ".join(AD_PERFORMANCE_COLUMNS)} FROM daily"""

_TIER_COUNTS_SQL = ", ".join(
    f"CAST(count_if(performance_tier = '{label}') AS BIGINT) AS {name}" for label, name in TIER_COUNT_COLUMNS.items())

# Campaign-day rollup: sums, ratio-of-sums KPIs, tier, efficiency score and the ad mix.
CAMPAIGN_SUMMARY_SQL = f"""WITH {DAILY_METRICS_SQL_CTES},
totals AS (
  SELECT {", ".join(CAMPAIGN)},
    CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks, {q.exact_sum("spend")} AS spend,
    CAST(sum(reach) AS BIGINT) AS reach, CAST(sum(conversions) AS BIGINT) AS conversions,
    {q.exact_sum("conversion_value")} AS conversion_value,
    CAST(count(DISTINCT ad_id) AS BIGINT) AS active_ads_count, CAST(count(*) AS BIGINT) AS total_ads,
    {_TIER_COUNTS_SQL},
    CAST(count_if(metric_alert_flag <> 'Normal') AS BIGINT) AS ads_with_alerts
  FROM daily GROUP BY ALL
),
summary_kpis AS (
  SELECT *, {q.ratio("impressions", "reach", "", "0.0")} AS frequency,
    {q.ratio("clicks", "impressions", " * 100.0", "0.0")} AS ctr,
    {q.ratio("spend", "clicks")} AS cpc,
    {q.ratio("spend", "impressions", " * 1000.0")} AS cpm,
    {q.ratio("conversions", "clicks", " * 100.0", "0.0")} AS cvr,
    {q.ratio("conversion_value", "spend")} AS roas,
    {q.ratio("spend", "conversions")} AS cpa
  FROM totals
)
SELECT {", ".join(CAMPAIGN)}, impressions, clicks, spend, reach, {q.round_away("frequency", 4)} AS frequency,
  conversions, conversion_value,
  {q.round_away("ctr", 4)} AS click_through_rate, {q.round_away("cpc", 4)} AS cost_per_click,
  {q.round_away("cpm", 4)} AS cost_per_mille, {q.round_away("cvr", 4)} AS conversion_rate,
  {q.round_away("roas", 4)} AS return_on_ad_spend, {q.round_away("cpa", 4)} AS cost_per_conversion,
  {q.tier("ctr", "cvr", "roas", "spend")} AS performance_tier,
  {q.round_away("ctr * 0.3 + cvr * 0.3 + roas * 0.4", 2)} AS efficiency_score,
  active_ads_count, total_ads, high_performer_ads, good_performer_ads, average_performer_ads, poor_performer_ads,
  no_spend_ads,
  {", ".join(q.round_away(f"CAST({n} AS DOUBLE) / total_ads * 100.0", 2) + f" AS {n.replace('_ads', '_pct')}"
             for n in TIER_COUNT_COLUMNS.values() if n != "no_spend_ads")},
  ads_with_alerts, {q.round_away("CAST(ads_with_alerts AS DOUBLE) / total_ads * 100.0", 2)} AS alert_rate_pct
FROM summary_kpis"""

_AUDIENCE_ROWS_SQL = """
  SELECT date AS date_day, '{kind}' AS audience_type, coalesce({a}, '') AS primary_segment,
    coalesce({b}, '') AS secondary_segment, CAST(coalesce(impressions, 0) AS BIGINT) AS impressions,
    CAST(coalesce(clicks, 0) AS BIGINT) AS clicks, CAST(coalesce(reach, 0) AS BIGINT) AS reach,
    coalesce(frequency, 0.0) AS frequency
  FROM {table} WHERE date >= {start}"""

# Audience table: demographics and locations stacked, CTR, recomputed frequency, quality gate.
AUDIENCE_METRICS_SQL = f"""WITH stacked AS (
{_AUDIENCE_ROWS_SQL.format(kind="Demographics", a="age", b="gender", table="audience_demographics", start=q.START_DATE)}
  UNION ALL
{_AUDIENCE_ROWS_SQL.format(kind="Location", a="country", b="region", table="audience_locations", start=q.START_DATE)}
),
flagged AS (
  SELECT *, {q.ratio("clicks", "impressions", " * 100.0", "0.0")} AS ctr,
    CASE WHEN reach > 0 THEN CAST(impressions AS DOUBLE) / reach ELSE frequency END AS calc_freq,
    CASE WHEN impressions < 0 OR clicks < 0 OR reach < 0 THEN 'Negative Metrics'
         WHEN clicks > impressions AND impressions > 0 THEN 'Invalid CTR'
         WHEN frequency < 0 THEN 'Invalid Frequency'
         WHEN primary_segment = '' AND secondary_segment = '' THEN 'Missing Segments'
         ELSE 'Valid' END AS data_quality_flag
  FROM stacked
)
SELECT date_day, audience_type, primary_segment, secondary_segment, impressions, clicks, reach,
  {q.round_away("frequency", 4)} AS frequency, {q.round_away("ctr", 4)} AS click_through_rate,
  {q.round_away("calc_freq", 4)} AS calculated_frequency, data_quality_flag,
  TIMESTAMP '2025-01-10 00:00:00' AS _loaded_at
FROM flagged WHERE data_quality_flag = 'Valid' AND impressions >= 1"""
