"""Quarantine: every raw insight row that does not reach the ad-day metrics table,
with the stage and reason it was dropped.

The raw row's report columns ride along as one struct through the same steps
that build the metrics table, so each reason is the one the real step applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlytics.functions import sqltext as q
from adlytics.operators.currency import _FILLED_RATES_CTES, rate_checked
from adlytics.operators.metrics import flag_daily_metrics
from adlytics.operators.staging import (
    _COERCED_SELECT_SQL,
    _STAGING_REASON_SQL,
    GRAIN,
    TIEBREAK,
    coerce_insights,
    staging_reason,
    winner_order,
)
from adlytics.settings import DEFAULT, Settings

REPORT_COLUMNS = ("date", "account_id", "campaign_id", "ad_id", "ad_name", "spend", "impressions", "synced_at")


def insight_rejections(raw: DataFrame, filled_rates: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """All rejected raw rows in one pass: one scan, one grain shuffle, one broadcast rate join."""
    missing = F.lit(False)
    for k in GRAIN:
        missing = missing | F.col(k).isNull()
    # Rows with a NULL key are rejected before ranking; spreading them by a hash of the whole
    # row keeps a flood of such rows (which would share one NULL grain) out of a single task.
    spread = F.when(missing, F.xxhash64(*raw.columns)).otherwise(F.lit(0))
    ranked = raw.withColumns({
        "_raw": F.struct(*REPORT_COLUMNS),
        "_missing": missing,
        "_rn": F.row_number().over(Window.partitionBy(*GRAIN, spread).orderBy(*winner_order())),
    })
    coerced = coerce_insights(ranked, settings, carry=[F.col("_raw"), F.col("_missing"), F.col("_rn")])
    reasoned = coerced.withColumn("_staging", staging_reason(settings))
    checked = rate_checked(reasoned, filled_rates, settings).withColumnRenamed(
        "enhanced_data_quality_flag", "_currency")
    flagged = flag_daily_metrics(checked.withColumn("enhanced_data_quality_flag", F.col("_currency")), settings)
    c = F.col
    stage = (F.when(c("_missing"), F.lit("keys")).when(c("_rn") > 1, F.lit("duplicate"))
             .when(c("_staging").isNotNull(), F.lit("staging")).when(c("_currency") != "Valid", F.lit("currency"))
             .when(c("enhanced_data_quality_flag") != "Valid", F.lit("metrics")))
    reason = (F.when(c("_missing"), F.lit("Missing Key Fields")).when(c("_rn") > 1, F.lit("Duplicate"))
              .when(c("_staging").isNotNull(), c("_staging")).when(c("_currency") != "Valid", c("_currency"))
              .otherwise(c("enhanced_data_quality_flag")))
    return (flagged.select(*[c(f"_raw.{k}").alias(k) for k in REPORT_COLUMNS], stage.alias("stage"),
                           reason.alias("reason"))
            .where(c("stage").isNotNull()))


# ---------------------------------------------------------------- the same quarantine in plain SQL

# Every raw row that does not reach the ad-day metrics, with the first stage and reason that drop it.
INSIGHT_REJECTIONS_SQL = f"""WITH {_FILLED_RATES_CTES},
ranked AS (
  SELECT *, date IS NULL OR account_id IS NULL OR campaign_id IS NULL OR ad_id IS NULL AS missing,
    row_number() OVER (PARTITION BY date, account_id, campaign_id, ad_id
      ORDER BY coalesce(spend, 0) DESC, coalesce(impressions, 0) DESC, ad_name DESC NULLS LAST,
               synced_at DESC NULLS LAST, {", ".join(f"{c} DESC NULLS LAST" for c in TIEBREAK)}) AS rn,
    struct_pack({", ".join(f"raw_{c} := {c}" for c in REPORT_COLUMNS)}) AS raw
  FROM ad_insights
),
coerced AS ({_COERCED_SELECT_SQL}, missing, rn, raw FROM ranked),
reasoned AS (SELECT *, {_STAGING_REASON_SQL} AS staging_reason FROM coerced),
rated AS (
  SELECT s.*, coalesce(r.usd_exchange_rate, r.filled_exchange_rate, 1.0) AS exchange_rate,
    CASE WHEN s.account_currency = 'USD' THEN 'No Conversion Needed'
         WHEN r.usd_exchange_rate IS NOT NULL THEN 'Direct Rate Match'
         WHEN r.filled_exchange_rate IS NOT NULL THEN 'Forward Filled Rate' ELSE 'No Rate Available' END AS rate_flag
  FROM reasoned s ASOF LEFT JOIN filled_rates r
    ON s.account_currency = r.currency_code AND s.date_day >= r.exchange_rate_date
),
checked AS (
  SELECT *,
    CASE WHEN account_currency IS NULL THEN 'Invalid - Missing Currency'
         WHEN length({q.strip("account_currency")}) <> 3 THEN 'Invalid - Bad Currency Code'
         WHEN upper(account_currency) NOT IN ({q.currency_list()}) THEN 'Invalid - Unsupported Currency'
         WHEN rate_flag = 'No Rate Available' THEN 'Invalid - No Exchange Rate' ELSE 'Valid' END AS currency_flag,
    {q.ratio("clicks", "impressions", " * 100.0", "0.0")} AS ctr, {q.ratio("spend", "clicks")} AS cpc,
    {q.ratio("spend", "impressions", " * 1000.0")} AS cpm, {q.ratio("conversions", "clicks", " * 100.0", "0.0")} AS cvr,
    {q.ratio("conversion_value", "spend")} AS roas, {q.ratio("spend", "conversions")} AS cpa
  FROM rated
),
flagged AS (
  SELECT *,
    CASE WHEN ctr > 100 THEN 'Invalid CTR' WHEN cpc < 0 THEN 'Negative CPC' WHEN cpm < 0 THEN 'Negative CPM'
         WHEN cvr > 100 THEN 'Invalid Conversion Rate' WHEN roas < 0 THEN 'Negative ROAS'
         WHEN cpa < 0 THEN 'Negative Cost Per Conversion'
         WHEN clicks > impressions AND impressions > 0 THEN 'Clicks Exceed Impressions'
         WHEN reach > 0 AND impressions > 0 AND frequency <> CAST(impressions AS DOUBLE) / reach
           THEN 'Frequency Calculation Error' ELSE 'Valid' END AS metric_flag
  FROM checked
),
staged AS (
  SELECT raw, CASE WHEN missing THEN 'keys' WHEN rn > 1 THEN 'duplicate' WHEN staging_reason IS NOT NULL THEN 'staging'
                   WHEN currency_flag <> 'Valid' THEN 'currency' WHEN metric_flag <> 'Valid' THEN 'metrics' END AS stage,
    CASE WHEN missing THEN 'Missing Key Fields' WHEN rn > 1 THEN 'Duplicate' WHEN staging_reason IS NOT NULL THEN staging_reason
         WHEN currency_flag <> 'Valid' THEN currency_flag ELSE metric_flag END AS reason
  FROM flagged
)
SELECT {", ".join(f"raw.raw_{c} AS {c}" for c in REPORT_COLUMNS)}, stage, reason FROM staged WHERE stage IS NOT NULL"""
