"""Analytical reports over ad-day metrics, dimensions and audiences.

All are grouped aggregates or windows over keys that spread the data (ids and
days), so Spark aggregates partially before each shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlytics.functions import sqltext as q
from adlytics.functions import vocab
from adlytics.functions.expressions import ctr_tier, performance_tier, standardize_status
from adlytics.operators.marts import AUDIENCE_METRICS_SQL
from adlytics.operators.metrics import DAILY_METRICS_SQL_CTES
from adlytics.operators.staging import AD_DIMENSION_SQL, CAMPAIGN_DIMENSION_SQL, STAGED_INSIGHTS_SQL_CTES
from adlytics.functions.numeric import MONEY_DECIMAL, exact_sum, nonzero_ratio, ratio

MONEY_COLUMNS = {"spend", "conversion_value", "spend_usd", "conversion_value_usd"}


def _sum(c: str, window=None) -> F.Column:
    """Sum of a volume; money is summed exactly (see ``exact_sum``)."""
    if c in MONEY_COLUMNS:
        summed = F.sum(F.col(c).cast(MONEY_DECIMAL))
        return (summed.over(window) if window is not None else summed).cast("double")
    return F.sum(c).over(window) if window is not None else F.sum(c)


SUMMED = ("impressions", "clicks", "spend", "reach", "conversions", "conversion_value")


def _cost_metrics(df: DataFrame) -> DataFrame:
    """CPC, CTR, CPM, frequency, CPA and ROAS, NULL when a denominator is 0."""
    return df.withColumns({
        "cost_per_click": nonzero_ratio("spend", "clicks"),
        "click_through_rate": nonzero_ratio("clicks", "impressions", 100.0),
        "cost_per_mille": nonzero_ratio("spend", "impressions", 1000.0),
        "frequency": nonzero_ratio("impressions", "reach"),
        "cost_per_conversion": nonzero_ratio("spend", "conversions"),
        "return_on_ad_spend": nonzero_ratio("conversion_value", "spend"),
    })


COST_METRICS = ("cost_per_click", "click_through_rate", "cost_per_mille", "frequency", "cost_per_conversion",
                "return_on_ad_spend")


def account_report(daily: DataFrame) -> DataFrame:
    keys = ("date_day", "account_id", "account_name")
    sums = daily.groupBy(*keys).agg(*[_sum(c).alias(c) for c in SUMMED])
    return _cost_metrics(sums).select(*keys, *SUMMED, *COST_METRICS)


def campaign_report(daily: DataFrame) -> DataFrame:
    keys = ("date_day", "account_id", "campaign_id", "campaign_name", "campaign_objective", "campaign_status_clean")
    sums = (daily.withColumn("campaign_status_clean", standardize_status("campaign_status"))
            .groupBy(*keys).agg(*[_sum(c).alias(c) for c in SUMMED]))
    return _cost_metrics(sums).select(*keys, *SUMMED, *COST_METRICS)


def ad_report(daily: DataFrame) -> DataFrame:
    keys = ("date_day", "account_id", "campaign_id", "ad_id", "ad_name")
    return _cost_metrics(daily.select(*keys, *SUMMED)).select(*keys, *SUMMED, *COST_METRICS)


def ctr_only_tier(staged: DataFrame) -> DataFrame:
    ctr = ratio("clicks", "impressions", 100.0, when_zero=0.0)
    return staged.select("insights_key", ctr.alias("click_through_rate"),
                         ctr_tier(ctr, F.col("spend")).alias("ctr_tier"))


def _month(col: str = "date_day") -> F.Column:
    return F.trunc(F.col(col), "month")


def account_week_over_week(daily: DataFrame) -> DataFrame:
    week = F.date_trunc("week", F.col("date_day")).cast("date")
    weekly = daily.groupBy("account_id", week.alias("week_start")).agg(
        exact_sum("spend_usd").alias("spend_usd"), exact_sum("conversion_value_usd").alias("conversion_value_usd"))
    prior = weekly.select("account_id", F.date_add("week_start", 7).alias("week_start"),
                          F.col("spend_usd").alias("prior_week_spend_usd"))
    joined = weekly.join(prior, ["account_id", "week_start"], "left")
    return joined.select(
        "account_id", "week_start", "spend_usd", "conversion_value_usd",
        ratio("conversion_value_usd", "spend_usd").alias("return_on_ad_spend"),
        "prior_week_spend_usd",
        F.when(F.col("prior_week_spend_usd") > 0,
               (F.col("spend_usd") - F.col("prior_week_spend_usd")) / F.col("prior_week_spend_usd") * 100.0)
        .alias("spend_change_pct"))


def top_campaigns_by_roas(daily: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-returning campaigns of each account and month (a top-k report)."""
    monthly = daily.groupBy("account_id", _month().alias("month"), "campaign_id").agg(
        exact_sum("spend").alias("spend"), exact_sum("conversion_value").alias("conversion_value"))
    qualified = monthly.where(F.col("spend") > 0).withColumn(
        "return_on_ad_spend", F.col("conversion_value") / F.col("spend"))
    w = Window.partitionBy("account_id", "month").orderBy(
        F.col("return_on_ad_spend").desc(), F.col("spend").desc(), F.col("campaign_id").asc())
    ranked = qualified.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("account_id", "month", "rank", "campaign_id", "spend", "conversion_value",
                         "return_on_ad_spend")


def audience_segment_totals(audience: DataFrame) -> DataFrame:
    keys = ("audience_type", "primary_segment", "secondary_segment")
    sums = audience.groupBy(*keys).agg(
        F.count_distinct("date_day").alias("days"), F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"), F.sum("reach").alias("reach"))
    return sums.withColumn("click_through_rate", ratio("clicks", "impressions", 100.0, when_zero=0.0))


def demographic_impression_share(audience: DataFrame) -> DataFrame:
    demo = audience.where(F.col("audience_type") == "Demographics")
    cells = demo.groupBy("date_day", "primary_segment", "secondary_segment").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
    day = Window.partitionBy("date_day")
    return cells.withColumns({
        "impression_share_pct": nonzero_ratio(F.col("impressions") * 100.0, F.sum("impressions").over(day)),
        "click_share_pct": nonzero_ratio(F.col("clicks") * 100.0, F.sum("clicks").over(day)),
    })


def alert_counts_by_account(perf: DataFrame) -> DataFrame:
    keys = ("date_day", "account_id", "metric_alert_flag")
    counts = perf.groupBy(*keys).agg(F.count(F.lit(1)).alias("alert_rows"),
                                     F.count_distinct("campaign_id").alias("campaigns"))
    account_day = Window.partitionBy("date_day", "account_id")
    shares = counts.withColumn("alert_share_pct", F.col("alert_rows") * 100.0 / F.sum("alert_rows").over(account_day))
    return shares.where(F.col("metric_alert_flag") != vocab.NORMAL_ALERT)


def ad_status_summary(ad_dim: DataFrame) -> DataFrame:
    return ad_dim.groupBy("account_id", "ad_status_clean", "is_test_ad", "creative_content_type").agg(
        F.count_distinct("ad_id").alias("ads"), F.count(F.lit(1)).alias("rows"))


def ad_performance_enriched(perf: DataFrame, campaign_dim: DataFrame, ad_dim: DataFrame) -> DataFrame:
    """Each ad-day row with campaign budget/status and ad creative attributes (none dropped or repeated).

    Several ad rows may share an ad id; the fact takes the one whose account matches, then the
    greatest ad set.  The choice is made among the ad rows, one per ad and account and one per ad to
    fall back on, so the facts are only joined.
    """
    camp = campaign_dim.select("account_id", "campaign_id", "budget_type", "campaign_status_clean",
                               "is_test_campaign")
    facts = perf.select("date_day", "account_id", "campaign_id", "ad_id", "spend", "click_through_rate",
                        "performance_tier")
    attributes = ("ad_status_clean", "creative_content_type", "has_destination_url")
    own = ad_dim.groupBy("ad_id", "account_id").agg(
        F.max(F.struct("adset_id", "account_id", *attributes)).alias("_own"))
    any_account = own.groupBy("ad_id").agg(F.max("_own").alias("_any"))
    joined = (facts.join(camp, ["account_id", "campaign_id"], "left").join(own, ["ad_id", "account_id"], "left")
              .join(any_account, "ad_id", "left").withColumn("_ad", F.coalesce("_own", "_any")))
    return joined.select("date_day", "account_id", "campaign_id", "ad_id", "spend", "click_through_rate",
                         "performance_tier", "budget_type", "campaign_status_clean", "is_test_campaign",
                         *[F.col(f"_ad.{name}") for name in attributes])


def _usd_kpis(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "click_through_rate": ratio("clicks", "impressions", 100.0, when_zero=0.0),
        "conversion_rate": ratio("conversions", "clicks", 100.0, when_zero=0.0),
        "return_on_ad_spend": ratio("conversion_value_usd", "spend_usd"),
    })


def campaign_summary_usd(daily: DataFrame) -> DataFrame:
    keys = ("date_day", "account_id", "campaign_id")
    sums = daily.groupBy(*keys).agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
        F.sum("conversions").alias("conversions"), exact_sum("spend_usd").alias("spend_usd"),
        exact_sum("conversion_value_usd").alias("conversion_value_usd"),
        F.count_if(F.col("spend_usd").isNull() | F.col("conversion_value_usd").isNull()).alias("usd_missing_rows"))
    out = _usd_kpis(sums.withColumns({
        "cost_per_click_usd": ratio("spend_usd", "clicks"),
        "cost_per_mille_usd": ratio("spend_usd", "impressions", 1000.0),
        "cost_per_conversion_usd": ratio("spend_usd", "conversions"),
    }))
    return out.select(*keys, "impressions", "clicks", "conversions", "spend_usd", "conversion_value_usd",
                      "cost_per_click_usd", "cost_per_mille_usd", "cost_per_conversion_usd", "click_through_rate",
                      "conversion_rate", "return_on_ad_spend", "usd_missing_rows")


def portfolio_daily_spend_usd(daily: DataFrame) -> DataFrame:
    """Daily totals over all accounts.  The first step leaves one row per day, account and campaign; an
    ad has one row a day in each, so its rows count the ads."""
    c = F.col
    campaigns = daily.groupBy("date_day", "account_id", "campaign_id").agg(
        F.count(F.lit(1)).alias("ads"),
        *[F.sum(c(m).cast(MONEY_DECIMAL)).alias(m) for m in ("spend_usd", "conversion_value_usd")])
    sums = campaigns.groupBy("date_day").agg(
        F.count_distinct("account_id").alias("active_accounts"),
        F.count_distinct("campaign_id").alias("active_campaigns"), F.sum("ads").alias("active_ads"),
        *[F.sum(m).cast("double").alias(m) for m in ("spend_usd", "conversion_value_usd")])
    return sums.withColumn("return_on_ad_spend", ratio("conversion_value_usd", "spend_usd"))


def currency_exposure_monthly(daily: DataFrame) -> DataFrame:
    """Monthly spend per account currency, its US-dollar value and the share valued at a carried-forward rate."""
    c = F.col
    carried = F.when(c("exchange_rate_quality_flag") == "Forward Filled Rate", c("spend"))
    sums = daily.withColumns({"carried": carried, "unconverted": F.when(c("spend_usd").isNull(), c("spend"))}).groupBy(
        F.trunc("date_day", "month").alias("month"), "account_currency").agg(
        F.count_distinct("account_id").alias("accounts"),
        *[F.coalesce(exact_sum(m), F.lit(0.0)).alias(m) for m in ("spend", "spend_usd", "unconverted", "carried")])
    return sums.select("month", "account_currency", "accounts", "spend", "spend_usd",
                       c("unconverted").alias("unconverted_spend"),
                       F.when(c("spend") != 0, c("carried") / c("spend") * 100.0).alias("forward_filled_pct"))


def campaign_lifetime_totals(daily: DataFrame) -> DataFrame:
    keys = ("account_id", "campaign_id")
    sums = daily.groupBy(*keys).agg(
        F.max(F.struct("date_day", "campaign_name")).getField("campaign_name").alias("latest_campaign_name"),
        F.min("date_day").alias("first_day"), F.max("date_day").alias("last_day"),
        F.count_distinct("date_day").alias("active_days"),
        *[_sum(c).alias(c) for c in ("impressions", "clicks", "spend", "conversions", "conversion_value")])
    kpis = sums.withColumns({
        "click_through_rate": ratio("clicks", "impressions", 100.0, when_zero=0.0),
        "conversion_rate": ratio("conversions", "clicks", 100.0, when_zero=0.0),
        "return_on_ad_spend": ratio("conversion_value", "spend"),
    })
    return kpis.withColumn("performance_tier", performance_tier(
        "click_through_rate", "conversion_rate", "return_on_ad_spend", "spend"))


def campaign_budget_pacing(campaign_dim: DataFrame, daily: DataFrame) -> DataFrame:
    spend = daily.groupBy("account_id", "campaign_id").agg(
        exact_sum("spend").alias("reported_spend"), F.count_distinct("date_day").alias("spend_days"))
    joined = campaign_dim.select("account_id", "campaign_id", "budget_type", "campaign_daily_budget",
                                 "campaign_lifetime_budget").join(spend, ["account_id", "campaign_id"], "left")
    c = F.col
    filled = joined.withColumns({"reported_spend": F.coalesce(c("reported_spend"), F.lit(0.0)),
                                 "spend_days": F.coalesce(c("spend_days"), F.lit(0))})
    avg = ratio("reported_spend", "spend_days")
    return filled.withColumn("avg_daily_spend", avg).withColumns({
        "daily_pacing_pct": F.when(c("campaign_daily_budget") > 0,
                                   c("avg_daily_spend") / c("campaign_daily_budget") * 100.0),
        "lifetime_used_pct": F.when(c("campaign_lifetime_budget") > 0,
                                    c("reported_spend") / c("campaign_lifetime_budget") * 100.0),
    })


CONTENT_TYPE_ORDER = ("Title and Body", "Title Only", "Body Only", "No Title or Body")


def ad_content_types(ad_dim: DataFrame) -> DataFrame:
    """One creative content type per ad id; disagreeing rows resolve by ``CONTENT_TYPE_ORDER``."""
    rank = F.coalesce(*[F.when(F.col("creative_content_type") == t, F.lit(i))
                        for i, t in enumerate(CONTENT_TYPE_ORDER)], F.lit(len(CONTENT_TYPE_ORDER)))
    return (ad_dim.groupBy("ad_id").agg(F.min(F.struct(rank.alias("r"), F.col("creative_content_type").alias("t")))
                                        .getField("t").alias("creative_content_type")))


def creative_type_performance(daily: DataFrame, ad_dim: DataFrame) -> DataFrame:
    typed = daily.join(ad_content_types(ad_dim), "ad_id", "left").withColumn(
        "creative_content_type", F.coalesce(F.col("creative_content_type"), F.lit("Unknown")))
    sums = typed.groupBy(_month().alias("month"), "creative_content_type").agg(
        F.count_distinct("account_id", "campaign_id", "ad_id").alias("ads"),
        *[_sum(c).alias(c) for c in ("impressions", "clicks", "conversions", "spend_usd", "conversion_value_usd")])
    return _usd_kpis(sums)


def objective_monthly_performance(daily: DataFrame) -> DataFrame:
    sums = daily.groupBy(_month().alias("month"), "campaign_objective").agg(
        F.count_distinct("account_id", "campaign_id").alias("campaigns"),
        *[_sum(c).alias(c) for c in ("impressions", "clicks", "conversions", "spend_usd", "conversion_value_usd")])
    out = _usd_kpis(sums.withColumns({
        "cost_per_click_usd": ratio("spend_usd", "clicks"),
        "cost_per_mille_usd": ratio("spend_usd", "impressions", 1000.0),
    }))
    return out.select("month", "campaign_objective", "campaigns", "impressions", "clicks", "conversions",
                      "spend_usd", "conversion_value_usd", "cost_per_click_usd", "cost_per_mille_usd",
                      "click_through_rate", "conversion_rate", "return_on_ad_spend")


def campaign_rolling_7day(daily: DataFrame) -> DataFrame:
    """Trailing seven calendar days per campaign, for every day it delivered.

    Days are first summed per campaign, so the range window walks one row per
    campaign day; the window is keyed by campaign, whose days are few even for
    an always-on campaign."""
    keys = ("account_id", "campaign_id")
    per_day = daily.groupBy(*keys, "date_day").agg(
        *[_sum(c).alias(c) for c in ("impressions", "clicks", "spend", "conversions", "conversion_value")])
    w = (Window.partitionBy(*keys).orderBy(F.unix_date(F.col("date_day")))
         .rangeBetween(-6, 0))
    rolled = per_day.select(
        *keys, "date_day", F.count(F.lit(1)).over(w).alias("days_in_window"),
        *[_sum(c, w).alias(f"{c}_7d") for c in ("impressions", "clicks", "spend", "conversions",
                                                      "conversion_value")])
    return rolled.withColumns({
        "click_through_rate_7d": ratio("clicks_7d", "impressions_7d", 100.0, when_zero=0.0),
        "conversion_rate_7d": ratio("conversions_7d", "clicks_7d", 100.0, when_zero=0.0),
        "return_on_ad_spend_7d": ratio("conversion_value_7d", "spend_7d"),
    })


def approx_kpi_percentiles(perf: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Monthly median and 90th percentile of CPC and CTR per objective (rank error <= 1/accuracy)."""
    return perf.groupBy(_month().alias("month"), "campaign_objective").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("cost_per_click", 0.5, accuracy).alias("cpc_p50"),
        F.percentile_approx("cost_per_click", 0.9, accuracy).alias("cpc_p90"),
        F.percentile_approx("click_through_rate", 0.5, accuracy).alias("ctr_p50"),
        F.percentile_approx("click_through_rate", 0.9, accuracy).alias("ctr_p90"),
    )


# ---------------------------------------------------------------- the same reports in plain SQL

def _nz(num: str, den: str, scale: str = "") -> str:
    return f"(CASE WHEN {den} <> 0 THEN CAST({num} AS DOUBLE) / {den}{scale} END)"


_COST_SQL = f"""{_nz("spend", "clicks")} AS cost_per_click, {_nz("clicks", "impressions", " * 100.0")} AS click_through_rate,
  {_nz("spend", "impressions", " * 1000.0")} AS cost_per_mille, {_nz("impressions", "reach")} AS frequency,
  {_nz("spend", "conversions")} AS cost_per_conversion, {_nz("conversion_value", "spend")} AS return_on_ad_spend"""


def _sums_sql(cols) -> str:
    return ", ".join(q.exact_sum(c) + f" AS {c}" if c in MONEY_COLUMNS else f"CAST(sum({c}) AS BIGINT) AS {c}"
                     for c in cols)


# Daily account totals with cost metrics (NULL on a zero denominator).
ACCOUNT_REPORT_SQL = f"""WITH {DAILY_METRICS_SQL_CTES},
acct AS (SELECT date_day, account_id, account_name, {_sums_sql(SUMMED)} FROM daily GROUP BY ALL)
SELECT *, {_COST_SQL} FROM acct"""

# Ad-day rows with cost metrics.
AD_REPORT_SQL = f"""WITH {DAILY_METRICS_SQL_CTES}
SELECT date_day, account_id, campaign_id, ad_id, ad_name, {", ".join(SUMMED)}, {_COST_SQL} FROM daily"""

# Daily portfolio totals in US dollars.
PORTFOLIO_DAILY_SPEND_USD_SQL = f"""WITH {DAILY_METRICS_SQL_CTES},
days AS (
  SELECT date_day, CAST(count(DISTINCT account_id) AS BIGINT) AS active_accounts,
    CAST(count(DISTINCT campaign_id) AS BIGINT) AS active_campaigns,
    CAST(count(DISTINCT (account_id, campaign_id, ad_id)) AS BIGINT) AS active_ads,
    {q.exact_sum("spend_usd")} AS spend_usd, {q.exact_sum("conversion_value_usd")} AS conversion_value_usd
  FROM daily GROUP BY date_day)
SELECT *, {q.ratio("conversion_value_usd", "spend_usd")} AS return_on_ad_spend FROM days"""

# Ten best-returning campaigns per account and month.
TOP_CAMPAIGNS_BY_ROAS_SQL = f"""WITH {DAILY_METRICS_SQL_CTES},
monthly AS (
  SELECT account_id, date_trunc('month', date_day)::DATE AS month, campaign_id,
    {q.exact_sum("spend")} AS spend, {q.exact_sum("conversion_value")} AS conversion_value
  FROM daily GROUP BY ALL),
top_ranked AS (
  SELECT *, conversion_value / spend AS return_on_ad_spend,
    CAST(row_number() OVER (PARTITION BY account_id, month
      ORDER BY conversion_value / spend DESC, spend DESC, campaign_id) AS INTEGER) AS rank
  FROM monthly WHERE spend > 0)
SELECT account_id, month, rank, campaign_id, spend, conversion_value, return_on_ad_spend FROM top_ranked WHERE rank <= 10"""

# Trailing seven-day campaign trend.
CAMPAIGN_ROLLING_7DAY_SQL = f"""WITH {DAILY_METRICS_SQL_CTES},
per_day AS (
  SELECT account_id, campaign_id, date_day, {_sums_sql(("impressions", "clicks", "spend", "conversions", "conversion_value"))}
  FROM daily GROUP BY ALL),
rolled AS (
  SELECT a.account_id, a.campaign_id, a.date_day, CAST(count(*) AS BIGINT) AS days_in_window,
    CAST(sum(b.impressions) AS BIGINT) AS impressions_7d, CAST(sum(b.clicks) AS BIGINT) AS clicks_7d,
    {q.exact_sum("b.spend")} AS spend_7d, CAST(sum(b.conversions) AS BIGINT) AS conversions_7d,
    {q.exact_sum("b.conversion_value")} AS conversion_value_7d
  FROM per_day a JOIN per_day b ON a.account_id = b.account_id AND a.campaign_id = b.campaign_id
    AND b.date_day BETWEEN a.date_day - INTERVAL 6 DAY AND a.date_day
  GROUP BY a.account_id, a.campaign_id, a.date_day)
SELECT *, {q.ratio("clicks_7d", "impressions_7d", " * 100.0", "0.0")} AS click_through_rate_7d,
  {q.ratio("conversions_7d", "clicks_7d", " * 100.0", "0.0")} AS conversion_rate_7d,
  {q.ratio("conversion_value_7d", "spend_7d")} AS return_on_ad_spend_7d
FROM rolled"""

# CTR-only tier of each staged row.
CTR_ONLY_TIER_SQL = f"""WITH {STAGED_INSIGHTS_SQL_CTES}
SELECT insights_key, {q.ratio("clicks", "impressions", " * 100.0", "0.0")} AS click_through_rate,
  CASE WHEN {q.ratio("clicks", "impressions", " * 100.0", "0.0")} >= 2 THEN 'High Performer'
       WHEN {q.ratio("clicks", "impressions", " * 100.0", "0.0")} >= 1 THEN 'Good Performer'
       WHEN {q.ratio("clicks", "impressions", " * 100.0", "0.0")} >= 0.5 THEN 'Average Performer'
       WHEN spend > 0 THEN 'Poor Performer' ELSE 'No Spend' END AS ctr_tier
FROM staged"""

# Daily campaign totals by standardized status, with cost metrics.
CAMPAIGN_REPORT_SQL = f"""WITH {DAILY_METRICS_SQL_CTES},
camp AS (SELECT date_day, account_id, campaign_id, campaign_name, campaign_objective,
           {q.status_class("campaign_status")} AS campaign_status_clean, {_sums_sql(SUMMED)}
         FROM daily GROUP BY ALL)
SELECT *, {_COST_SQL} FROM camp"""

# Whole-period delivery per audience segment.
AUDIENCE_SEGMENT_TOTALS_SQL = f"""WITH aud AS ({AUDIENCE_METRICS_SQL}),
seg AS (SELECT audience_type, primary_segment, secondary_segment, CAST(count(DISTINCT date_day) AS BIGINT) AS days,
          CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
          CAST(sum(reach) AS BIGINT) AS reach FROM aud GROUP BY ALL)
SELECT *, {q.ratio("clicks", "impressions", " * 100.0", "0.0")} AS click_through_rate FROM seg"""

# Each age/gender cell's share of the day's demographic impressions and clicks.
DEMOGRAPHIC_IMPRESSION_SHARE_SQL = f"""WITH aud AS ({AUDIENCE_METRICS_SQL}),
cells AS (SELECT date_day, primary_segment, secondary_segment, CAST(sum(impressions) AS BIGINT) AS impressions,
            CAST(sum(clicks) AS BIGINT) AS clicks FROM aud WHERE audience_type = 'Demographics' GROUP BY ALL)
SELECT *, {_nz("impressions * 100.0", "sum(impressions) OVER (PARTITION BY date_day)")} AS impression_share_pct,
  {_nz("clicks * 100.0", "sum(clicks) OVER (PARTITION BY date_day)")} AS click_share_pct FROM cells"""

# Ad-days per alert label, account and day.
ALERT_COUNTS_BY_ACCOUNT_SQL = f"""WITH {DAILY_METRICS_SQL_CTES},
counts AS (SELECT date_day, account_id, metric_alert_flag, CAST(count(*) AS BIGINT) AS alert_rows,
             CAST(count(DISTINCT campaign_id) AS BIGINT) AS campaigns FROM daily GROUP BY ALL),
shares AS (SELECT *, alert_rows * 100.0 / sum(alert_rows) OVER (PARTITION BY date_day, account_id) AS alert_share_pct
           FROM counts)
SELECT * FROM shares WHERE metric_alert_flag <> 'Normal'"""

_USD_KPI_SQL = f"""{q.ratio("clicks", "impressions", " * 100.0", "0.0")} AS click_through_rate,
  {q.ratio("conversions", "clicks", " * 100.0", "0.0")} AS conversion_rate,
  {q.ratio("conversion_value_usd", "spend_usd")} AS return_on_ad_spend"""

# Campaign-day totals in US dollars.
CAMPAIGN_SUMMARY_USD_SQL = f"""WITH {DAILY_METRICS_SQL_CTES},
sums AS (SELECT date_day, account_id, campaign_id, CAST(sum(impressions) AS BIGINT) AS impressions,
           CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(conversions) AS BIGINT) AS conversions,
           {q.exact_sum("spend_usd")} AS spend_usd, {q.exact_sum("conversion_value_usd")} AS conversion_value_usd,
           CAST(count_if(spend_usd IS NULL OR conversion_value_usd IS NULL) AS BIGINT) AS usd_missing_rows
         FROM daily GROUP BY ALL)
SELECT date_day, account_id, campaign_id, impressions, clicks, conversions, spend_usd, conversion_value_usd,
  {q.ratio("spend_usd", "clicks")} AS cost_per_click_usd, {q.ratio("spend_usd", "impressions", " * 1000.0")} AS cost_per_mille_usd,
  {q.ratio("spend_usd", "conversions")} AS cost_per_conversion_usd, {_USD_KPI_SQL}, usd_missing_rows FROM sums"""

# Monthly benchmark per objective in US dollars.
OBJECTIVE_MONTHLY_PERFORMANCE_SQL = f"""WITH {DAILY_METRICS_SQL_CTES},
sums AS (SELECT date_trunc('month', date_day)::DATE AS month, campaign_objective,
           CAST(count(DISTINCT (account_id, campaign_id)) AS BIGINT) AS campaigns,
           CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
           CAST(sum(conversions) AS BIGINT) AS conversions, {q.exact_sum("spend_usd")} AS spend_usd,
           {q.exact_sum("conversion_value_usd")} AS conversion_value_usd FROM daily GROUP BY ALL)
SELECT month, campaign_objective, campaigns, impressions, clicks, conversions, spend_usd, conversion_value_usd,
  {q.ratio("spend_usd", "clicks")} AS cost_per_click_usd, {q.ratio("spend_usd", "impressions", " * 1000.0")} AS cost_per_mille_usd,
  {_USD_KPI_SQL} FROM sums"""

# Weekly US-dollar spend per account against the previous week.
ACCOUNT_WEEK_OVER_WEEK_SQL = f"""WITH {DAILY_METRICS_SQL_CTES},
weekly AS (SELECT account_id, date_trunc('week', date_day)::DATE AS week_start, {q.exact_sum("spend_usd")} AS spend_usd,
             {q.exact_sum("conversion_value_usd")} AS conversion_value_usd FROM daily GROUP BY ALL)
SELECT w.account_id, w.week_start, w.spend_usd, w.conversion_value_usd,
  {q.ratio("w.conversion_value_usd", "w.spend_usd")} AS return_on_ad_spend, p.spend_usd AS prior_week_spend_usd,
  CASE WHEN p.spend_usd > 0 THEN (w.spend_usd - p.spend_usd) / p.spend_usd * 100.0 END AS spend_change_pct
FROM weekly w LEFT JOIN weekly p ON w.account_id = p.account_id AND p.week_start = w.week_start - INTERVAL 7 DAY"""

# Whole-flight campaign totals and tier.
CAMPAIGN_LIFETIME_TOTALS_SQL = f"""WITH {DAILY_METRICS_SQL_CTES},
life AS (SELECT account_id, campaign_id, arg_max(campaign_name, (date_day, campaign_name)) AS latest_campaign_name,
           min(date_day) AS first_day, max(date_day) AS last_day, CAST(count(DISTINCT date_day) AS BIGINT) AS active_days,
           {_sums_sql(("impressions", "clicks", "spend", "conversions", "conversion_value"))} FROM daily GROUP BY ALL),
kpi AS (SELECT *, {q.ratio("clicks", "impressions", " * 100.0", "0.0")} AS click_through_rate,
          {q.ratio("conversions", "clicks", " * 100.0", "0.0")} AS conversion_rate,
          {q.ratio("conversion_value", "spend")} AS return_on_ad_spend FROM life)
SELECT *, {q.tier("click_through_rate", "conversion_rate", "return_on_ad_spend", "spend")} AS performance_tier FROM kpi"""

# Ads per account, status, test flag and creative type.
AD_STATUS_SUMMARY_SQL = f"""WITH dim AS ({AD_DIMENSION_SQL})
SELECT account_id, ad_status_clean, is_test_ad, creative_content_type, CAST(count(DISTINCT ad_id) AS BIGINT) AS ads,
  CAST(count(*) AS BIGINT) AS rows FROM dim GROUP BY ALL"""

# Monthly delivery and returns per creative content type.
CREATIVE_TYPE_PERFORMANCE_SQL = f"""WITH {DAILY_METRICS_SQL_CTES},
dim AS ({AD_DIMENSION_SQL}),
types AS (SELECT ad_id, arg_min(creative_content_type, CASE creative_content_type
            {" ".join(f"WHEN '{t}' THEN {i}" for i, t in enumerate(CONTENT_TYPE_ORDER))} ELSE {len(CONTENT_TYPE_ORDER)} END)
            AS creative_content_type FROM dim GROUP BY ad_id),
typed AS (SELECT d.*, coalesce(t.creative_content_type, 'Unknown') AS content_type FROM daily d
          LEFT JOIN types t ON d.ad_id = t.ad_id),
sums AS (SELECT date_trunc('month', date_day)::DATE AS month, content_type AS creative_content_type,
           CAST(count(DISTINCT (account_id, campaign_id, ad_id)) AS BIGINT) AS ads,
           CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
           CAST(sum(conversions) AS BIGINT) AS conversions, {q.exact_sum("spend_usd")} AS spend_usd,
           {q.exact_sum("conversion_value_usd")} AS conversion_value_usd FROM typed GROUP BY ALL)
SELECT *, {_USD_KPI_SQL} FROM sums"""

# Configured budgets against reported spend per campaign.
CAMPAIGN_BUDGET_PACING_SQL = f"""WITH {DAILY_METRICS_SQL_CTES},
dim AS ({CAMPAIGN_DIMENSION_SQL}),
spend AS (SELECT account_id, campaign_id, {q.exact_sum("spend")} AS reported_spend,
            CAST(count(DISTINCT date_day) AS BIGINT) AS spend_days FROM daily GROUP BY ALL),
j AS (SELECT d.account_id, d.campaign_id, d.budget_type, d.campaign_daily_budget, d.campaign_lifetime_budget,
        coalesce(s.reported_spend, 0.0) AS reported_spend, coalesce(s.spend_days, 0) AS spend_days
      FROM dim d LEFT JOIN spend s ON d.account_id = s.account_id AND d.campaign_id = s.campaign_id)
SELECT *, {q.ratio("reported_spend", "spend_days")} AS avg_daily_spend,
  CASE WHEN campaign_daily_budget > 0 THEN {q.ratio("reported_spend", "spend_days")} / campaign_daily_budget * 100.0 END
    AS daily_pacing_pct,
  CASE WHEN campaign_lifetime_budget > 0 THEN reported_spend / campaign_lifetime_budget * 100.0 END AS lifetime_used_pct
FROM j"""

# Ad-day performance widened with campaign and ad attributes.
AD_PERFORMANCE_ENRICHED_SQL = f"""WITH {DAILY_METRICS_SQL_CTES},
camps AS ({CAMPAIGN_DIMENSION_SQL}),
ads AS ({AD_DIMENSION_SQL}),
j AS (
  SELECT d.date_day, d.account_id, d.campaign_id, d.ad_id, d.spend, d.click_through_rate, d.performance_tier,
    c.budget_type, c.campaign_status_clean, c.is_test_campaign, a.ad_status_clean, a.creative_content_type,
    a.has_destination_url,
    row_number() OVER (PARTITION BY d.date_day, d.account_id, d.campaign_id, d.ad_id
                       ORDER BY (a.account_id = d.account_id) DESC NULLS LAST, a.adset_id DESC NULLS LAST) AS rn
  FROM daily d
  LEFT JOIN camps c ON d.account_id = c.account_id AND d.campaign_id = c.campaign_id
  LEFT JOIN ads a ON d.ad_id = a.ad_id)
SELECT * EXCLUDE (rn) FROM j WHERE rn = 1"""
