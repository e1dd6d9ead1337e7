"""Declared schemas of the raw exports and the rate file.

Reads impose these types; a missing column is an error, extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, DT, TS = T.StringType(), T.LongType(), T.DoubleType(), T.DateType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_INSIGHT_COLUMNS = (
    ("date", DT), ("account_id", S), ("account_name", S), ("account_currency", S),
    ("campaign_id", S), ("campaign", S), ("campaign_objective", S), ("campaign_status", S),
    ("ad_id", S), ("ad_name", S), ("impressions", L), ("clicks", L), ("spend", D), ("reach", L),
    ("frequency", D), ("cpm", D), ("cpc", D), ("ctr", S), ("actions_purchase", S),
    ("action_values_purchase", S),
)

AD_INSIGHTS = _schema(*_INSIGHT_COLUMNS, ("synced_at", TS))

CAMPAIGN_SNAPSHOTS = _schema(
    *_INSIGHT_COLUMNS[:3], ("account_status", S), *_INSIGHT_COLUMNS[3:],
    ("objective", S), ("campaign_bid_strategy", S), ("campaign_buying_type", S),
    ("campaign_configured_status", S), ("campaign_effective_status", S),
    ("campaign_special_ad_category", S), ("campaign_daily_budget", D), ("campaign_lifetime_budget", D),
    ("campaign_budget_remaining", D), ("campaign_spend_cap", D), ("totalcost", D),
    ("campaign_created_time", TS), ("campaign_start_time", TS), ("campaign_stop_time", TS),
)

AD_SNAPSHOTS = _schema(
    ("actor_id", S), ("ad_created_time", TS), ("ad_id", S), ("ad_name", S), ("ad_object_type", S),
    ("adset_id", S), ("status", S), ("title", S), ("body", S), ("link", S), ("link_url", S),
    ("thumbnail_url", S), ("facebook_permalink_url", S), ("instagram_permalink_url", S),
    ("website_destination_url", S), ("desktop_feed_standard_preview_url", S),
    ("facebook_story_mobile_preview_url", S), ("instagram_standard_preview_url", S),
    ("instagram_story_preview_url", S), ("url_tags", S), ("source_instagram_media_id", S),
    ("instagram_actor_id", S),
)

AUDIENCE_DEMOGRAPHICS = _schema(
    ("date", DT), ("account_id", S), ("age", S), ("gender", S),
    ("clicks", L), ("impressions", L), ("reach", L), ("frequency", D),
)

AUDIENCE_LOCATIONS = _schema(
    ("date", DT), ("account_id", S), ("country", S), ("region", S),
    ("clicks", L), ("impressions", L), ("reach", L), ("frequency", D),
)

EXCHANGE_RATES = _schema(("date", DT), ("currency_code", S), ("usd_exchange_rate", D), ("source", S))

TOUCHPOINTS = _schema(
    ("touch_id", L), ("person_id", L), ("touched_at", TS), ("channel", S), ("kind", S), ("account_id", S),
    ("campaign_id", S), ("ad_id", S), ("age", S), ("country", S),
)

PURCHASES = _schema(("purchase_id", L), ("person_id", L), ("account_id", S), ("purchased_at", TS), ("value_usd", D))

SOURCES = {
    "ad_insights": AD_INSIGHTS,
    "campaign_snapshots": CAMPAIGN_SNAPSHOTS,
    "ad_snapshots": AD_SNAPSHOTS,
    "audience_demographics": AUDIENCE_DEMOGRAPHICS,
    "audience_locations": AUDIENCE_LOCATIONS,
    "exchange_rates": EXCHANGE_RATES,
    "touchpoints": TOUCHPOINTS,
    "purchases": PURCHASES,
}
