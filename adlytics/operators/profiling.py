"""Profiles of the raw insight export: columns, coverage, accounts, quality, objectives,
freshness and landing delay."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlytics.functions import sqltext as q
from adlytics.functions.text import parse_double
from adlytics.functions.numeric import exact_sum
from adlytics.settings import DEFAULT, Settings


def column_profile(raw: DataFrame) -> DataFrame:
    """Each column's position, Spark SQL type, nullability and NULL count (one scan)."""
    fields = raw.schema.fields
    counts = raw.agg(*[F.count_if(F.col(f.name).isNull()).alias(f"c{i}") for i, f in enumerate(fields)])
    meta = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("ordinal_position"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.lit("YES" if f.nullable else "NO").alias("is_nullable"),
                 F.col(f"c{i}").alias("null_count"))
        for i, f in enumerate(fields)])
    return counts.select(F.inline(meta))


def _in_scope(raw: DataFrame, settings: Settings) -> DataFrame:
    return raw.where(F.col("date") >= F.lit(settings.start_date))


def _coverage_measures(approx: bool = False, rsd: float = 0.01):
    distinct = (lambda c: F.approx_count_distinct(c, rsd)) if approx else F.count_distinct
    return [
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("total_rows"),
        distinct("campaign_id").alias("unique_campaigns"), distinct("ad_id").alias("unique_ads"),
        F.sum("impressions").alias("total_impressions"), F.sum("clicks").alias("total_clicks"),
        exact_sum("spend").alias("total_spend"),
    ]


def coverage_profile(raw: DataFrame, settings: Settings = DEFAULT, approx: bool = False) -> DataFrame:
    """One row: date range, rows, distinct accounts, campaigns and ads, volume totals."""
    distinct = (lambda c: F.approx_count_distinct(c, 0.01)) if approx else F.count_distinct
    out = _in_scope(raw, settings).agg(
        F.lit("Data Coverage Analysis").alias("analysis_type"), *_coverage_measures(approx),
        distinct("account_id").alias("unique_accounts"))
    if approx:
        out = out.select("analysis_type", "first_date", "last_date", "total_rows", "unique_accounts",
                         "unique_campaigns", "unique_ads", "total_impressions", "total_clicks", "total_spend")
    return out


def account_profile(raw: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    out = _in_scope(raw, settings).groupBy("account_id", "account_name").agg(*_coverage_measures())
    return out.select("account_id", "account_name",
                      F.concat(F.lit("Account: "), F.col("account_name")).alias("analysis_type"),
                      "first_date", "last_date", "total_rows", "unique_campaigns", "unique_ads",
                      "total_impressions", "total_clicks", "total_spend")


def raw_quality_profile(raw: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    c = F.col
    return _in_scope(raw, settings).agg(
        F.lit("Quality Issues Summary").alias("check_type"),
        F.count_if(c("account_id").isNull()).alias("missing_account_ids"),
        F.count_if(c("campaign_id").isNull()).alias("missing_campaign_ids"),
        F.count_if(c("date").isNull()).alias("missing_dates"),
        F.count_if(c("clicks") > c("impressions")).alias("logical_errors"),
        F.count_if(c("spend") < 0).alias("negative_spends"),
        F.count_if(c("impressions") < 0).alias("negative_impressions"),
        F.count_if(F.lower(c("campaign")).contains("test")).alias("test_campaigns"),
        F.count_if(F.lower(c("ad_name")).contains("test")).alias("test_ads"),
        F.count(F.lit(1)).alias("total_rows_checked"),
    )


def objective_profile(raw: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    scoped = _in_scope(raw, settings).where(F.col("campaign_objective").isNotNull())
    return scoped.groupBy("campaign_objective").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("campaign_id").alias("unique_campaigns"),
        F.count_distinct("account_id").alias("unique_accounts"),
        exact_sum("spend").alias("total_spend"),
        F.avg(parse_double(F.col("ctr"))).alias("avg_ctr"),
        F.avg("cpc").alias("avg_cpc"),
    )


def source_freshness(raw: DataFrame, as_of: dt.date, warn_after: int = 7, error_after: int = 14) -> DataFrame:
    """Age of the newest report day: pass, warn after ``warn_after`` days, error after ``error_after``."""
    newest = raw.agg(F.max("date").alias("newest_date"))
    age = F.datediff(F.lit(as_of), F.col("newest_date"))
    return newest.select(
        "newest_date", age.alias("age_days"),
        F.when(age.isNull() | (age > error_after), F.lit("error"))
        .when(age > warn_after, F.lit("warn")).otherwise(F.lit("pass")).alias("status"))


def utc_day(ts) -> F.Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000.0)).cast("int"))


def late_arrival_report(raw: DataFrame) -> DataFrame:
    """Per report day, how many rows landed more than 1 and 7 days late, and the worst lag."""
    lag = F.datediff(utc_day("synced_at"), F.col("date"))
    return (raw.where(F.col("date").isNotNull()).withColumn("_lag", lag).groupBy("date").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("_lag") > 1).alias("rows_lag_over_1"),
        F.count_if(F.col("_lag") > 7).alias("rows_lag_over_7"),
        F.max("_lag").alias("max_lag_days")))




# ---------------------------------------------------------------- the same profiles in plain SQL

_SCOPE_SQL = f"FROM ad_insights WHERE date >= {q.START_DATE}"
_COVERAGE_SQL = f"""min(date) AS first_date, max(date) AS last_date, CAST(count(*) AS BIGINT) AS total_rows,
  CAST(count(DISTINCT campaign_id) AS BIGINT) AS unique_campaigns, CAST(count(DISTINCT ad_id) AS BIGINT) AS unique_ads,
  CAST(sum(impressions) AS BIGINT) AS total_impressions, CAST(sum(clicks) AS BIGINT) AS total_clicks,
  {q.exact_sum("spend")} AS total_spend"""

# Date range, size, entity counts and totals of raw insights from the start date on.
COVERAGE_PROFILE_SQL = f"""SELECT 'Data Coverage Analysis' AS analysis_type, {_COVERAGE_SQL},
  CAST(count(DISTINCT account_id) AS BIGINT) AS unique_accounts {_SCOPE_SQL}"""

# The same per account id and name.
ACCOUNT_PROFILE_SQL = f"""SELECT account_id, account_name, 'Account: ' || account_name AS analysis_type, {_COVERAGE_SQL}
{_SCOPE_SQL} GROUP BY account_id, account_name"""

# Counts of missing keys, logical errors, negatives and test-looking names.
RAW_QUALITY_PROFILE_SQL = f"""SELECT 'Quality Issues Summary' AS check_type,
  CAST(count_if(account_id IS NULL) AS BIGINT) AS missing_account_ids,
  CAST(count_if(campaign_id IS NULL) AS BIGINT) AS missing_campaign_ids,
  CAST(count_if(date IS NULL) AS BIGINT) AS missing_dates,
  CAST(count_if(clicks > impressions) AS BIGINT) AS logical_errors,
  CAST(count_if(spend < 0) AS BIGINT) AS negative_spends,
  CAST(count_if(impressions < 0) AS BIGINT) AS negative_impressions,
  CAST(count_if(contains(lower(campaign), 'test')) AS BIGINT) AS test_campaigns,
  CAST(count_if(contains(lower(ad_name), 'test')) AS BIGINT) AS test_ads,
  CAST(count(*) AS BIGINT) AS total_rows_checked {_SCOPE_SQL}"""

# Rows, entities, spend and mean reported CTR and CPC per raw objective.
OBJECTIVE_PROFILE_SQL = f"""SELECT campaign_objective, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(DISTINCT campaign_id) AS BIGINT) AS unique_campaigns,
  CAST(count(DISTINCT account_id) AS BIGINT) AS unique_accounts, {q.exact_sum("spend")} AS total_spend,
  avg({q.parse_double("ctr")}) AS avg_ctr, avg(cpc) AS avg_cpc
{_SCOPE_SQL} AND campaign_objective IS NOT NULL GROUP BY campaign_objective"""

# Age of the newest raw report day on 2025-01-10.
SOURCE_FRESHNESS_SQL = """SELECT newest_date, CAST(DATE '2025-01-10' - newest_date AS INTEGER) AS age_days,
  CASE WHEN newest_date IS NULL OR DATE '2025-01-10' - newest_date > 14 THEN 'error'
       WHEN DATE '2025-01-10' - newest_date > 7 THEN 'warn' ELSE 'pass' END AS status
FROM (SELECT max(date) AS newest_date FROM ad_insights)"""

# Landing delay per report day.
LATE_ARRIVAL_REPORT_SQL = """SELECT date, CAST(count(*) AS BIGINT) AS total_rows,
  CAST(count_if(lag > 1) AS BIGINT) AS rows_lag_over_1, CAST(count_if(lag > 7) AS BIGINT) AS rows_lag_over_7,
  CAST(max(lag) AS INTEGER) AS max_lag_days
FROM (SELECT date, CAST(synced_at AT TIME ZONE 'UTC' AS DATE) - date AS lag FROM ad_insights WHERE date IS NOT NULL)
GROUP BY date"""
