"""What each run setting keeps out of the reports."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlytics.functions.expressions import looks_like_test
from adlytics.functions.numeric import MONEY_DECIMAL, nonzero_ratio
from adlytics.operators import currency, metrics, staging
from adlytics.settings import DEFAULT, Settings

#: The setting that the others are compared with.
BASIS = "default"
FIRST_DAY = dt.date(1970, 1, 1)


def scenarios(settings: Settings = DEFAULT) -> dict[str, Settings]:
    """The run's own settings, and each of them with one value changed."""
    return {
        BASIS: settings,
        "all_dates": replace(settings, start_date=FIRST_DAY),
        "with_tests": replace(settings, exclude_tests=False),
        "min_spend_1": replace(settings, min_spend=1.0),
        "min_impressions_100": replace(settings, min_impressions=100),
    }


def run_settings_impact(raw: DataFrame, filled_rates: DataFrame, cases: dict[str, Settings]) -> DataFrame:
    """Per case the ad-day metrics it keeps: ``setting, rows, accounts, campaigns, spend_usd, conversion_value_usd,
    spend_change_pct`` (against the case ``default``).

    The settings only choose among staged rows, so the metrics are built once, with the loosest value of each
    setting, and every row is marked with the cases that keep it."""
    values = [*cases.values()]
    loosest = replace(values[0], start_date=min(s.start_date for s in values), exclude_tests=all(s.exclude_tests for s in values),
                      min_spend=min(s.min_spend for s in values), min_impressions=min(s.min_impressions for s in values))
    daily = metrics.daily_metrics(currency.currency_normalized(staging.staged_insights(raw, loosest), filled_rates, loosest), loosest)

    def keeps(s: Settings):
        kept = (F.col("date_day") >= F.lit(s.start_date)) & (F.col("spend") >= s.min_spend) & (F.col("impressions") >= s.min_impressions)
        if s.exclude_tests:
            kept &= ~looks_like_test(F.col("campaign_name"), s.test_words) & ~looks_like_test(F.col("ad_name"), s.test_words)
        return kept

    marked = daily.select("account_id", "campaign_id", "spend_usd", "conversion_value_usd", F.explode(F.array_compact(F.array(
        *(F.when(keeps(s), F.lit(name)) for name, s in cases.items())))).alias("setting"))
    money = lambda c: F.coalesce(F.sum(F.col(c).cast(MONEY_DECIMAL)), F.lit(0)).alias(c)
    campaigns = marked.groupBy("setting", "account_id", "campaign_id").agg(
        F.count(F.lit(1)).alias("rows"), money("spend_usd"), money("conversion_value_usd"))
    counted = campaigns.groupBy("setting").agg(
        F.sum("rows").alias("rows"), F.count_distinct("account_id").alias("accounts"), F.count(F.lit(1)).alias("campaigns"),
        money("spend_usd"), money("conversion_value_usd"))
    names = raw.sparkSession.createDataFrame([(name,) for name in cases], "setting string")
    # One row per case from here on.
    full = names.join(counted, "setting", "left").select("setting", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in (
        "rows", "accounts", "campaigns")), *(F.coalesce(c, F.lit(0)).cast("double").alias(c) for c in ("spend_usd", "conversion_value_usd")))
    basis = F.max(F.when(F.col("setting") == BASIS, F.col("spend_usd"))).over(Window.partitionBy(F.lit(1)))
    return full.withColumn("spend_change_pct", nonzero_ratio(F.col("spend_usd") - basis, basis, 100.0))
