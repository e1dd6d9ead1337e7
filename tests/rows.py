"""Builders of small raw tables for unit tests.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from adlytics.sources.schemas import AD_INSIGHTS, AUDIENCE_DEMOGRAPHICS, AUDIENCE_LOCATIONS, EXCHANGE_RATES

UTC = dt.timezone.utc

BASE = dict(
    date=dt.date(2024, 1, 15), account_id="1", account_name="Acct", account_currency="USD", campaign_id="10",
    campaign="Spring Push", campaign_objective="CONVERSIONS", campaign_status="ACTIVE", ad_id="100",
    ad_name="Hero Image", impressions=10500, clicks=250, spend=125.5, reach=8500, frequency=10500 / 8500,
    cpm=11.95, cpc=0.5, ctr="2.38", actions_purchase="15", action_values_purchase="750.0",
    synced_at=dt.datetime(2024, 1, 16, 6, 0, tzinfo=UTC),
)


def insight(**overrides) -> tuple:
    row = {**BASE, **overrides}
    return tuple(row[f.name] for f in AD_INSIGHTS.fields)


def insights(spark, rows: list[dict]):
    return spark.createDataFrame([insight(**r) for r in rows], AD_INSIGHTS)


def rates(spark, rows: list[tuple]):
    """Rows of (date, currency_code, usd_exchange_rate, source), renamed as the reader does."""
    df = spark.createDataFrame(rows, EXCHANGE_RATES)
    return df.selectExpr("currency_code", "date AS exchange_rate_date", "usd_exchange_rate",
                         "source AS exchange_rate_source")


def demographics(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, AUDIENCE_DEMOGRAPHICS)


def locations(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, AUDIENCE_LOCATIONS)
