"""The reporting tables as one lazily built graph over a landing folder.

Each property is a ``DataFrame`` built from the raw exports; nothing runs until
an action.  Marts share the ad-day metrics plan; a caller that writes several
marts in one run can write the metrics table once and hand it back with
``Models.use_daily`` so staging and conversion are not repeated per mart.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from adlytics.operators import currency, marts, metrics, staging
from adlytics.settings import DEFAULT, Settings
from adlytics.sources.readers import Tables


class Models:
    def __init__(self, spark: SparkSession, source: str, settings: Settings = DEFAULT):
        self.spark, self.settings = spark, settings
        self.tables = Tables(spark, source)
        self._daily_override: DataFrame | None = None

    # sources
    @cached_property
    def raw_insights(self) -> DataFrame:
        return self.tables.raw("ad_insights")

    @cached_property
    def filled_rates(self) -> DataFrame:
        return currency.forward_fill_rates(self.tables.rates())

    # staging and intermediate
    @cached_property
    def staged(self) -> DataFrame:
        return staging.staged_insights(self.raw_insights, self.settings)

    @cached_property
    def normalized(self) -> DataFrame:
        return currency.currency_normalized(self.staged, self.filled_rates, self.settings)

    @property
    def daily(self) -> DataFrame:
        if self._daily_override is not None:
            return self._daily_override
        return self._daily

    @cached_property
    def _daily(self) -> DataFrame:
        return metrics.daily_metrics(self.normalized, self.settings)

    def use_daily(self, daily: DataFrame) -> None:
        """Build the marts from an already materialized ad-day metrics table."""
        self._daily_override = daily

    # marts
    @property
    def base_spend(self) -> DataFrame:
        return marts.base_spend(self.daily)

    @property
    def ad_performance(self) -> DataFrame:
        return marts.ad_performance_daily(self.daily)

    @property
    def campaign_summary(self) -> DataFrame:
        return marts.campaign_summary(self.daily)

    @cached_property
    def audience(self) -> DataFrame:
        return marts.audience_metrics(self.tables.raw("audience_demographics"),
                                      self.tables.raw("audience_locations"), self.settings)

    # dimensions
    @cached_property
    def campaign_dimension(self) -> DataFrame:
        return staging.campaign_dimension(self.tables.raw("campaign_snapshots"), self.settings)

    @cached_property
    def ad_dimension(self) -> DataFrame:
        return staging.ad_dimension(self.tables.raw("ad_snapshots"), self.settings)
