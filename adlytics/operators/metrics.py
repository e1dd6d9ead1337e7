"""Ad-day metrics: recomputed KPIs, consistency gate, alerts and performance tiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlytics.functions.expressions import metric_alert, metric_quality, performance_metrics, performance_tier
from adlytics.functions.numeric import round_half_away
from adlytics.functions import sqltext as q
from adlytics.operators.currency import CURRENCY_NORMALIZED_SQL_CTES, MONEY
from adlytics.settings import DEFAULT, Settings

KPIS = ("click_through_rate", "cost_per_click", "cost_per_mille", "conversion_rate",
        "return_on_ad_spend", "cost_per_conversion")
STAGING_RATIOS = ("cost_per_mille", "cost_per_click", "click_through_rate", "cost_per_conversion",
                  "return_on_ad_spend")

DAILY_COLUMNS = (
    "insights_key", "date_day", "account_id", "account_name", "campaign_id", "campaign_name",
    "campaign_objective", "campaign_status", "ad_id", "ad_name", "impressions", "clicks", "spend",
    "reach", "frequency", "conversions", "conversion_value", *KPIS, "account_currency",
    "exchange_rate", "exchange_rate_date", "exchange_rate_source", "exchange_rate_quality_flag",
    *[f"{m}_original_currency" for m in MONEY], *[f"{m}_usd" for m in MONEY],
    *[f"staging_{r}" for r in STAGING_RATIOS], "enhanced_data_quality_flag", "metric_alert_flag",
    "performance_tier", "_loaded_at",
)


def flag_daily_metrics(normalized: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Recomputed KPIs with the consistency flag, alert and tier, all unrounded, no filter."""
    moved = normalized.withColumnsRenamed({r: f"staging_{r}" for r in STAGING_RATIOS})
    kpis = performance_metrics("impressions", "clicks", "spend", "conversions", "conversion_value")
    with_kpis = moved.drop("enhanced_data_quality_flag").withColumns(kpis)
    return with_kpis.withColumns({
        "enhanced_data_quality_flag": metric_quality(settings.frequency_tolerance),
        "metric_alert_flag": metric_alert(),
        "performance_tier": performance_tier("click_through_rate", "conversion_rate", "return_on_ad_spend",
                                             "spend"),
    })


def round_report_values(df: DataFrame, places: int = 4) -> DataFrame:
    """KPIs, USD amounts and staging ratios rounded half away from zero."""
    targets = [*KPIS, *[f"{m}_usd" for m in MONEY], *[f"staging_{r}" for r in STAGING_RATIOS]]
    return df.withColumns({t: round_half_away(t, places) for t in targets if t in df.columns})


def daily_metrics(normalized: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Valid ad-day rows with recomputed, rounded KPIs, alert label and performance tier."""
    flagged = flag_daily_metrics(normalized, settings)
    kept = flagged.where(F.col("enhanced_data_quality_flag") == "Valid")
    return round_report_values(kept).select(*DAILY_COLUMNS)


# ---------------------------------------------------------------- the same table in plain SQL

_KPI_SQL = {
    "click_through_rate": q.ratio("clicks", "impressions", " * 100.0", "0.0"),
    "cost_per_click": q.ratio("spend", "clicks"),
    "cost_per_mille": q.ratio("spend", "impressions", " * 1000.0"),
    "conversion_rate": q.ratio("conversions", "clicks", " * 100.0", "0.0"),
    "return_on_ad_spend": q.ratio("conversion_value", "spend"),
    "cost_per_conversion": q.ratio("spend", "conversions"),
}

# Ad-day metrics: recomputed KPIs, the consistency gate, alert, tier, then 4-place rounding.
DAILY_METRICS_SQL_CTES = f"""{CURRENCY_NORMALIZED_SQL_CTES},
kpis AS (
  SELECT * EXCLUDE ({", ".join(STAGING_RATIOS)}, enhanced_data_quality_flag),
    {", ".join(f"{r} AS staging_{r}" for r in STAGING_RATIOS)},
    {", ".join(f"{v} AS {k}" for k, v in _KPI_SQL.items())}
  FROM normalized
),
flagged AS (
  SELECT *,
    CASE WHEN data_quality_flag <> 'Valid' THEN data_quality_flag
         WHEN click_through_rate > 100 THEN 'Invalid CTR'
         WHEN cost_per_click < 0 THEN 'Negative CPC'
         WHEN cost_per_mille < 0 THEN 'Negative CPM'
         WHEN conversion_rate > 100 THEN 'Invalid Conversion Rate'
         WHEN return_on_ad_spend < 0 THEN 'Negative ROAS'
         WHEN cost_per_conversion < 0 THEN 'Negative Cost Per Conversion'
         WHEN clicks > impressions AND impressions > 0 THEN 'Clicks Exceed Impressions'
         WHEN reach > 0 AND impressions > 0 AND frequency <> CAST(impressions AS DOUBLE) / reach
           THEN 'Frequency Calculation Error'
         ELSE 'Valid' END AS enhanced_data_quality_flag,
    CASE WHEN click_through_rate > 50 THEN 'High CTR' WHEN cost_per_click > 10 THEN 'High CPC'
         WHEN conversion_rate > 20 THEN 'High Conversion Rate' WHEN return_on_ad_spend > 20 THEN 'High ROAS'
         WHEN frequency > 10 THEN 'High Frequency' ELSE 'Normal' END AS metric_alert_flag,
    {q.tier("click_through_rate", "conversion_rate", "return_on_ad_spend", "spend")} AS performance_tier
  FROM kpis
),
daily AS (
  SELECT {", ".join(
      q.round_away(c, 4) + f" AS {c}" if c in _KPI_SQL or c.endswith("_usd") or c.startswith("staging_") else c
      for c in DAILY_COLUMNS)}
  FROM flagged WHERE enhanced_data_quality_flag = 'Valid'
)"""

DAILY_METRICS_SQL = f"WITH {DAILY_METRICS_SQL_CTES}\nSELECT * FROM daily"
