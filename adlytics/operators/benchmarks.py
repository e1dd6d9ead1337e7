"""Comparisons of accounts with their peers, of ads with their own past, and of reports with their final state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlytics.functions.numeric import MONEY_DECIMAL, exact_sum, ratio
from adlytics.operators import staging
from adlytics.operators.metrics import DAILY_METRICS_SQL_CTES
from adlytics.operators.profiling import utc_day
from adlytics.settings import DEFAULT, Settings


def account_peer_benchmark(daily: DataFrame) -> DataFrame:
    """Each account's monthly CTR, cost per click and ROAS, and the share of its peers that it beats.

    Peers are the other accounts that had ads with the same objective in that month; an equal value counts
    half.  The ranking sorts one row per account, month and objective, not the ad-days behind it."""
    c = F.col
    group = ["month", "campaign_objective"]
    sums = daily.groupBy(F.trunc("date_day", "month").alias("month"), "campaign_objective", "account_id").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
        *[F.coalesce(exact_sum(m), F.lit(0.0)).alias(m) for m in ("spend_usd", "conversion_value_usd")])
    kpis = sums.select(*group, "account_id",
                       ratio("clicks", "impressions", 100.0, when_zero=0.0).alias("click_through_rate"),
                       ratio("spend_usd", "clicks").alias("cost_per_click_usd"),
                       ratio("conversion_value_usd", "spend_usd").alias("return_on_ad_spend"))

    def beaten(kpi: str, worst_first: F.Column) -> F.Column:
        worse = F.rank().over(Window.partitionBy(*group).orderBy(worst_first)) - 1
        equal = F.count(kpi).over(Window.partitionBy(*group, kpi)) - 1
        peers = F.count(kpi).over(Window.partitionBy(*group)) - 1
        return F.when(c(kpi).isNotNull() & (peers > 0), (worse + equal / 2) / peers * 100)

    return kpis.select(
        *group, "account_id", (F.count(F.lit(1)).over(Window.partitionBy(*group)) - 1).alias("peers"),
        "click_through_rate", "cost_per_click_usd", "return_on_ad_spend",
        beaten("click_through_rate", c("click_through_rate").asc_nulls_last()).alias("ctr_percentile"),
        beaten("cost_per_click_usd", c("cost_per_click_usd").desc_nulls_last()).alias("cpc_percentile"),
        beaten("return_on_ad_spend", c("return_on_ad_spend").asc_nulls_last()).alias("roas_percentile"))


def creative_fatigue(daily: DataFrame) -> DataFrame:
    """Each ad's trend in click-through rate over the days it ran, and whether it wears off.

    The slope of the line through the daily rates, weighted by impressions, and its test for trend.  Both
    come from whole-number sums, so one aggregate finds them exactly for ads of any length."""
    c = F.col
    day = F.datediff("date_day", F.lit("2020-01-01").cast("date")).cast("decimal(10,0)")
    whole = lambda x: F.sum(x.cast("decimal(28,0)"))
    ads = daily.groupBy("account_id", "campaign_id", "ad_id").agg(
        F.min("date_day").alias("first_day"), F.max("date_day").alias("last_day"),
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
        whole(c("impressions") * day).alias("n_day"), whole(c("clicks") * day).alias("clicks_day"),
        whole(c("impressions") * day * day).alias("n_day2"))
    n, clicks = c("impressions").cast("decimal(19,0)"), c("clicks").cast("decimal(19,0)")
    # Both times n: the excess of clicks on later days, and the spread of the days.
    sums = ads.withColumns({"excess": (n * c("clicks_day") - clicks * c("n_day")).cast("double"),
                            "spread": (n * c("n_day2") - c("n_day") * c("n_day")).cast("double")})
    noise = F.sqrt(c("clicks").cast("double") * (c("impressions") - c("clicks")) * c("spread") / c("impressions"))
    return sums.select(
        "account_id", "campaign_id", "ad_id", "first_day", "last_day", "impressions", "clicks",
        ratio("clicks", "impressions", 100.0).alias("click_through_rate"),
        ratio("excess", "spread", 700.0).alias("ctr_change_per_week"),
        ratio("excess", noise).alias("trend_z")).withColumn("is_fatigued", F.coalesce(c("trend_z") < -1.96, F.lit(False)))


def report_maturity(raw: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """How much of each account's final spend and conversions was reported so many days after the report day.

    A row's lag is its landing day less its report day.  Each ad-day's best row so far changes at few lags;
    only these changes are added up, so no lag's table is built as a whole.  Figures can fall or pass 100%,
    as a later row can replace or void an earlier one."""
    c = F.col
    known = staging.scope_raw_insights(raw, settings).where(
        (c("account_id") != "") & (c("campaign_id") != "") & (c("ad_id") != ""))
    known = known.repartition(*staging.GRAIN)  # most groups below have one row, so there is nothing to add up before a shuffle
    order = F.struct(F.coalesce("spend", F.lit(0.0)).alias("by_spend"), F.coalesce("impressions", F.lit(0)).alias("by_impressions"),
                     c("ad_name").alias("by_ad_name"), c("synced_at").alias("by_landing"),
                     *[c(t).alias(f"by_{t}") for t in staging.TIEBREAK])
    rows = staging.coerce_insights(known, settings, carry=(
        order.alias("order"), F.datediff(utc_day("synced_at"), "date").alias("days_after")))
    staged = staging.staging_reason(settings).isNull()
    amounts = {"ad_days": F.lit(1), "spend": c("spend").cast(MONEY_DECIMAL), "conversions": c("conversions")}
    ad_day = ["date_day", "account_id", "campaign_id", "ad_id"]
    best = rows.groupBy(*ad_day, "days_after").agg(F.max(F.struct("order", *[
        F.when(staged, v).otherwise(F.lit(0)).alias(k) for k, v in amounts.items()])).alias("best"))
    by_lag = Window.partitionBy(*ad_day).orderBy("days_after")
    so_far = best.select(*ad_day, "days_after", F.max("best").over(by_lag).alias("best"))
    before = F.lag("best").over(by_lag)
    changes = so_far.select("account_id", "days_after", *[
        (c(f"best.{k}") - F.coalesce(before[k], F.lit(0))).alias(k) for k in amounts])
    steps = changes.groupBy("account_id", "days_after").agg(*[F.sum(k).alias(k) for k in amounts])
    account = Window.partitionBy("account_id")
    until = account.orderBy("days_after").rowsBetween(Window.unboundedPreceding, 0)
    sums = steps.select("account_id", "days_after", F.sum("ad_days").over(until).alias("ad_days"),
                        *[F.sum(k).over(until).cast(t).alias(k) for k, t in (("spend", "double"), ("conversions", "bigint"))],
                        *[F.sum(k).over(account).cast("double").alias(f"final_{k}") for k in ("spend", "conversions")])
    share = lambda k: F.when(c(f"final_{k}") != 0, c(k) / c(f"final_{k}") * 100).alias(f"{k}_pct")
    return sums.select("account_id", "days_after", "ad_days", "spend", "conversions", share("spend"), share("conversions"))


# ---------------------------------------------------------------- the same tables in plain SQL

# Monthly account KPIs per objective, with the share of peers beaten by comparing all of them.
ACCOUNT_PEER_BENCHMARK_SQL = f"""WITH {DAILY_METRICS_SQL_CTES},
sums AS (
  SELECT CAST(date_trunc('month', date_day) AS DATE) AS month, campaign_objective, account_id,
    sum(impressions) AS n, sum(clicks) AS k, CAST(sum(CAST(spend_usd AS DECIMAL(38,9))) AS DOUBLE) AS cost,
    CAST(sum(CAST(conversion_value_usd AS DECIMAL(38,9))) AS DOUBLE) AS value
  FROM daily GROUP BY ALL
),
own AS (
  SELECT month, campaign_objective, account_id,
    CASE WHEN n > 0 THEN CAST(k AS DOUBLE) / CAST(n AS DOUBLE) * 100.0 ELSE 0.0 END AS click_through_rate,
    CASE WHEN k > 0 THEN coalesce(cost, 0) / CAST(k AS DOUBLE) END AS cost_per_click_usd,
    CASE WHEN cost > 0 THEN coalesce(value, 0) / cost END AS return_on_ad_spend
  FROM sums
)
SELECT a.month, a.campaign_objective, a.account_id, CAST(count(b.account_id) AS BIGINT) AS peers,
  a.click_through_rate, a.cost_per_click_usd, a.return_on_ad_spend,
  100 * avg(CASE WHEN b.click_through_rate < a.click_through_rate THEN 1.0
                 WHEN b.click_through_rate = a.click_through_rate THEN 0.5
                 WHEN b.click_through_rate > a.click_through_rate THEN 0.0 END) AS ctr_percentile,
  100 * avg(CASE WHEN b.cost_per_click_usd > a.cost_per_click_usd THEN 1.0
                 WHEN b.cost_per_click_usd = a.cost_per_click_usd THEN 0.5
                 WHEN b.cost_per_click_usd < a.cost_per_click_usd THEN 0.0 END) AS cpc_percentile,
  100 * avg(CASE WHEN b.return_on_ad_spend < a.return_on_ad_spend THEN 1.0
                 WHEN b.return_on_ad_spend = a.return_on_ad_spend THEN 0.5
                 WHEN b.return_on_ad_spend > a.return_on_ad_spend THEN 0.0 END) AS roas_percentile
FROM own a LEFT JOIN own b
  ON a.month = b.month AND a.campaign_objective = b.campaign_objective AND a.account_id <> b.account_id
GROUP BY ALL"""

# Trend of each ad's click-through rate, from the distances to its mean day.
CREATIVE_FATIGUE_SQL = f"""WITH {DAILY_METRICS_SQL_CTES},
ads AS (
  SELECT account_id, campaign_id, ad_id, min(date_day) AS first_day, max(date_day) AS last_day,
    sum(impressions) AS n, sum(clicks) AS k FROM daily GROUP BY ALL
),
days AS (
  SELECT a.*, d.impressions AS day_n, d.clicks AS day_k, date_diff('day', a.first_day, d.date_day) AS day,
    CAST(a.k AS DOUBLE) / a.n AS p
  FROM daily d JOIN ads a USING (account_id, campaign_id, ad_id)
),
centred AS (
  SELECT *, sum(day_n * day) OVER (PARTITION BY account_id, campaign_id, ad_id) / CAST(n AS DOUBLE) AS m FROM days
),
trends AS (
  SELECT account_id, campaign_id, ad_id, first_day, last_day, n, k, p,
    sum((day_k - day_n * p) * (day - m)) AS s, sum(day_n * (day - m) * (day - m)) AS v
  FROM centred GROUP BY ALL
),
tested AS (
  SELECT *, CASE WHEN v > 0 AND p > 0 AND p < 1 THEN s / sqrt(p * (1 - p) * v) END AS trend_z FROM trends
)
SELECT account_id, campaign_id, ad_id, first_day, last_day, CAST(n AS BIGINT) AS impressions, CAST(k AS BIGINT) AS clicks,
  CAST(k AS DOUBLE) / n * 100 AS click_through_rate, CASE WHEN v > 0 THEN s / v * 700 END AS ctr_change_per_week,
  trend_z, coalesce(trend_z < -1.96, false) AS is_fatigued
FROM tested"""
