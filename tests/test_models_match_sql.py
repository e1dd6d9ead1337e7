"""Each model and mart equals its plain-SQL statement evaluated by DuckDB on the same tables."""

import datetime as dt

import pytest

from adlytics import Settings
from adlytics.operators import currency, marts, metrics, staging
from adlytics.plans.models import Models
from helpers import assert_same_rows, duck

FIXED = Settings(loaded_at=dt.datetime(2025, 1, 10))

CASES = [
    ("staged", staging.STAGED_INSIGHTS_SQL),
    ("filled_rates", currency.FORWARD_FILLED_RATES_SQL),
    ("normalized", currency.CURRENCY_NORMALIZED_SQL),
    ("daily", metrics.DAILY_METRICS_SQL),
    ("base_spend", marts.BASE_SPEND_SQL),
    ("ad_performance", marts.AD_PERFORMANCE_DAILY_SQL),
    ("campaign_summary", marts.CAMPAIGN_SUMMARY_SQL),
    ("audience", marts.AUDIENCE_METRICS_SQL),
    ("campaign_dimension", staging.CAMPAIGN_DIMENSION_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("attr,sql", CASES, ids=[c[0] for c in CASES])
def test_model_matches_sql(spark, data_dir, folder_name, attr, sql):
    folder = f"{data_dir}/{folder_name}"
    models = Models(spark, folder, FIXED)
    df = getattr(models, attr)
    if attr == "campaign_dimension":
        df = df.select(*staging.CAMPAIGN_DIMENSION_COLUMNS)
    n = assert_same_rows(df, duck(folder), sql)
    assert n > 0
