"""Staging: raw exports to clean, typed, deduplicated rows.

``staged_insights`` keeps one validated row per report day, account, campaign
and ad.  Deduplication runs before the quality rules, so a grain whose best row
is invalid disappears even when a valid runner-up exists.  The dimension
builders collapse campaign and ad snapshots, taking each attribute's own maximum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlytics.functions import vocab
from adlytics.functions.expressions import (
    clean_name,
    clean_text,
    looks_like_test,
    name_quality,
    row_quality,
    standardize_objective,
    standardize_status,
    surrogate_key,
)
from adlytics.functions.text import parse_double, parse_long, upper_code
from adlytics.functions import sqltext as q
from adlytics.functions.numeric import exact_sum
from adlytics.settings import DEFAULT, Settings

GRAIN = ("date", "account_id", "campaign_id", "ad_id")
INSIGHT_KEYS = GRAIN

STAGED_COLUMNS = (
    "insights_key", "date_day", "account_id", "account_name", "account_currency", "campaign_id",
    "campaign_name", "campaign_objective", "campaign_status", "ad_id", "ad_name", "impressions",
    "clicks", "spend", "reach", "frequency", "cost_per_mille", "cost_per_click", "click_through_rate",
    "conversions", "conversion_value", "cost_per_conversion", "return_on_ad_spend",
    "data_quality_flag", "_loaded_at",
)


def require_keys(df: DataFrame, cols, allow_empty: bool = False) -> DataFrame:
    """Drop rows with a NULL key, and with an empty-string key unless ``allow_empty``.

    Whitespace-only keys survive."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
        if not allow_empty and dict(df.dtypes)[c] == "string":
            cond = cond & (F.col(c) != "")
    return df.where(cond)


# Columns that settle ties left after spend, impressions, ad name and landing time, so the
# winner never depends on how rows happen to be partitioned.
TIEBREAK = ("account_name", "account_currency", "campaign", "campaign_objective", "campaign_status", "clicks",
            "reach", "frequency", "cpm", "cpc", "ctr", "actions_purchase", "action_values_purchase")


def winner_order() -> list[Column]:
    """Order that picks a grain's best row: highest spend, then impressions (NULL as 0),
    then greatest ad name (NULL last); later landings, then the remaining columns
    (greatest first, NULL last) break remaining ties."""
    return [
        F.coalesce(F.col("spend"), F.lit(0.0)).desc(),
        F.coalesce(F.col("impressions"), F.lit(0)).desc(),
        F.col("ad_name").desc_nulls_last(),
        F.col("synced_at").desc_nulls_last(),
        *[F.col(c).desc_nulls_last() for c in TIEBREAK],
    ]


#: About as many rows as one task gets, so that it can sort them in memory however large the table is.
SLICE_ROWS = 150_000


def spread(raw: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``raw``, which has about ``rows`` rows, shuffled by ``keys`` into tasks of about ``SLICE_ROWS`` rows.

    Sizes of shuffled data say little about memory, because repetitive rows shrink a lot on their way."""
    if rows <= SLICE_ROWS:
        return raw.repartition(*keys)
    return raw.repartition(max(1 + rows // SLICE_ROWS, raw.sparkSession.sparkContext.defaultParallelism), *keys)


def gather_days(raw: DataFrame, day_rows: DataFrame | None = None) -> DataFrame:
    """The rows with each report day in one task, so that a table partitioned by day needs no second shuffle.

    Adds ``_slice``, which splits days of more than ``SLICE_ROWS`` rows; the rows of a grain share it.
    ``day_rows`` says in ``count`` about how many rows each day has; without it they are counted."""
    ids = F.xxhash64(F.concat_ws("-", "account_id", "campaign_id", "ad_id"))
    counted = raw.groupBy("date").count() if day_rows is None else day_rows
    rows, busiest = counted.agg(F.sum("count"), F.max("count")).first()
    slices = 1 + (busiest or 0) // SLICE_ROWS
    return spread(raw.withColumn("_slice", F.pmod(ids, F.lit(slices)).cast("int")), rows or 0, "date", "_slice")


def dedupe_insights(raw: DataFrame, grain=GRAIN, extra_partition=(), rows: int | None = None) -> DataFrame:
    """One row per grain, the best by ``winner_order``.

    Rows are shuffled before they are ranked, by grain or as ``gather_days`` left them.  Few grains come twice,
    so ranking each input file's rows first would sort whole files and leave hardly fewer rows to shuffle.
    ``rows`` is about how many there are; without it they are counted.
    """
    if "_slice" in raw.columns:
        extra_partition = (*extra_partition, "_slice")
    else:
        raw = spread(raw, raw.count() if rows is None else rows, *grain)
    order = [o for o, name in zip(winner_order(), ("spend", "impressions", "ad_name", "synced_at", *TIEBREAK))
             if name in raw.columns]
    # Ranked in the order in which tables are written, so that writing needs no other sort.
    w = Window.partitionBy(*grain, *extra_partition).orderBy(*order)
    return raw.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def loaded_at(settings: Settings) -> Column:
    if settings.loaded_at is None:
        return F.current_timestamp()
    return F.lit(settings.loaded_at).cast("timestamp")


def coerce_insights(deduped: DataFrame, settings: Settings = DEFAULT, stamp: Column | None = None,
                    carry=()) -> DataFrame:
    """Typed, defaulted staged columns plus ``data_quality_flag``, in one projection.

    The staging ratios and the quality flag read the raw values, not the
    defaulted ones beside them, so this must stay a single ``select``.
    """
    c = F.col
    purchases = parse_long(c("actions_purchase"))
    value = parse_double(c("action_values_purchase"))
    return deduped.select(
        F.md5(F.concat_ws("-", *[c(k).cast("string") for k in GRAIN])).alias("insights_key"),
        c("date").alias("date_day"),
        c("account_id"),
        F.coalesce(c("account_name"), F.lit("")).alias("account_name"),
        upper_code(c("account_currency"), "USD").alias("account_currency"),
        c("campaign_id"),
        F.coalesce(c("campaign"), F.lit("")).alias("campaign_name"),
        standardize_objective(c("campaign_objective")).alias("campaign_objective"),
        F.coalesce(c("campaign_status"), F.lit("Unknown")).alias("campaign_status"),
        c("ad_id"),
        F.coalesce(c("ad_name"), F.lit("")).alias("ad_name"),
        F.coalesce(c("impressions"), F.lit(0)).alias("impressions"),
        F.coalesce(c("clicks"), F.lit(0)).alias("clicks"),
        F.coalesce(c("spend"), F.lit(0.0)).alias("spend"),
        F.coalesce(c("reach"), F.lit(0)).alias("reach"),
        F.coalesce(c("frequency"), F.lit(0.0)).alias("frequency"),
        F.coalesce(c("cpm"), F.lit(0.0)).alias("cost_per_mille"),
        F.coalesce(c("cpc"), F.lit(0.0)).alias("cost_per_click"),
        F.coalesce(parse_double(c("ctr")), F.lit(0.0)).alias("click_through_rate"),
        F.coalesce(purchases, F.lit(0)).alias("conversions"),
        F.coalesce(value, F.lit(0.0)).alias("conversion_value"),
        F.when(F.coalesce(purchases, F.lit(0)) > 0, c("spend") / purchases).alias("cost_per_conversion"),
        F.when(F.coalesce(c("spend"), F.lit(0.0)) > 0, value / c("spend")).alias("return_on_ad_spend"),
        row_quality("date", "account_id", "campaign_id", "ad_id", "impressions", "clicks", "spend",
                    "frequency").alias("data_quality_flag"),
        (stamp if stamp is not None else loaded_at(settings)).alias("_loaded_at"),
        *carry,
    )


def staging_reason(settings: Settings = DEFAULT) -> Column:
    """Why a coerced row is not staged (NULL when it is kept); first match wins."""
    c = F.col
    empty = F.lit(False)
    for col in ("account_id", "campaign_id", "ad_id", "campaign_name", "ad_name"):
        empty = empty | (c(col) == "")
    test = F.lit(False)
    if settings.exclude_tests:
        test = looks_like_test(c("campaign_name"), settings.test_words) | looks_like_test(
            c("ad_name"), settings.test_words)
    return (
        F.when(c("data_quality_flag") != "Valid", c("data_quality_flag"))
        .when(c("date_day") < F.lit(settings.start_date), F.lit("Before Start Date"))
        .when(empty, F.lit("Empty Id Or Name"))
        .when(test, F.lit("Test Entity"))
        .when((c("spend") < settings.min_spend) | (c("impressions") < settings.min_impressions),
              F.lit("Below Threshold"))
    )


def scope_raw_insights(raw: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Key and start-date filters that may run before deduplication.

    The date is part of the grain, so filtering it first changes no winner and
    lets the filter reach the Parquet scan."""
    return require_keys(raw, GRAIN, allow_empty=True).where(F.col("date") >= F.lit(settings.start_date))


def staged_insights(raw: DataFrame, settings: Settings = DEFAULT, stamp: Column | None = None,
                    by_day: bool = False, day_rows: DataFrame | None = None) -> DataFrame:
    """Raw insights to one clean, validated row per (day, account, campaign, ad).

    With ``by_day`` each day's rows lie together, ready for a table partitioned by day (see ``gather_days``)."""
    scoped = scope_raw_insights(raw, settings)
    # All rows are counted, also those out of scope: files tell their number without being read.
    deduped = dedupe_insights(gather_days(scoped, day_rows)) if by_day else dedupe_insights(scoped, rows=raw.count())
    coerced = coerce_insights(deduped, settings, stamp)
    return coerced.where(staging_reason(settings).isNull()).select(*STAGED_COLUMNS)


# ---------------------------------------------------------------- dimensions

CAMPAIGN_ATTRIBUTES = (
    "campaign", "campaign_bid_strategy", "campaign_budget_remaining", "campaign_buying_type",
    "campaign_configured_status", "campaign_created_time", "campaign_daily_budget",
    "campaign_effective_status", "campaign_lifetime_budget", "campaign_objective",
    "campaign_special_ad_category", "campaign_spend_cap", "campaign_start_time", "campaign_stop_time",
    "objective",
)


def collapse_campaigns(raw: DataFrame) -> DataFrame:
    """One row per account and campaign: each attribute's own maximum, spend sums."""
    keyed = require_keys(raw, ("account_id", "campaign_id"))
    return keyed.groupBy("account_id", "campaign_id").agg(
        *[F.max(a).alias(a) for a in CAMPAIGN_ATTRIBUTES],
        exact_sum("spend").alias("spend"),
        exact_sum("totalcost").alias("totalcost"),
    )


def budget_type(daily: Column, lifetime: Column) -> Column:
    d, l_ = F.coalesce(daily, F.lit(0.0)), F.coalesce(lifetime, F.lit(0.0))
    return (
        F.when((d > 0) & (l_ == 0), F.lit("Daily Budget"))
        .when((l_ > 0) & (d == 0), F.lit("Lifetime Budget"))
        .when((d > 0) & (l_ > 0), F.lit("Both Budgets"))
        .otherwise(F.lit("No Budget Set"))
    )


CAMPAIGN_DIMENSION_COLUMNS = (
    "campaign_key", "account_key", "campaign_id", "account_id", "campaign_name_clean",
    "campaign_name_raw", "campaign_objective_clean", "campaign_objective_raw", "campaign_status_clean",
    "campaign_effective_status", "campaign_configured_status", "campaign_bid_strategy",
    "campaign_buying_type", "campaign_special_ad_category", "campaign_daily_budget",
    "campaign_lifetime_budget", "campaign_budget_remaining", "campaign_spend_cap", "amount_spent",
    "total_cost", "campaign_created_time", "campaign_start_time", "campaign_stop_time",
    "is_test_campaign", "campaign_name_quality_flag", "budget_type",
)


def campaign_dimension(raw: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Campaign snapshots to one cleaned row per (account_id, campaign_id)."""
    c = F.col
    collapsed = collapse_campaigns(raw)
    objective_raw = F.coalesce(c("campaign_objective"), c("objective"))
    return collapsed.select(
        surrogate_key("campaign_id").alias("campaign_key"),
        surrogate_key("account_id").alias("account_key"),
        c("campaign_id"),
        c("account_id"),
        clean_name(c("campaign"), "Campaign").alias("campaign_name_clean"),
        c("campaign").alias("campaign_name_raw"),
        standardize_objective(objective_raw, vocab.LEGACY_OBJECTIVES).alias("campaign_objective_clean"),
        objective_raw.alias("campaign_objective_raw"),
        standardize_status(F.coalesce(c("campaign_effective_status"), c("campaign_configured_status")))
        .alias("campaign_status_clean"),
        F.coalesce(c("campaign_effective_status"), F.lit("Unknown")).alias("campaign_effective_status"),
        F.coalesce(c("campaign_configured_status"), F.lit("Unknown")).alias("campaign_configured_status"),
        c("campaign_bid_strategy"),
        c("campaign_buying_type"),
        c("campaign_special_ad_category"),
        F.coalesce(c("campaign_daily_budget"), F.lit(0.0)).alias("campaign_daily_budget"),
        F.coalesce(c("campaign_lifetime_budget"), F.lit(0.0)).alias("campaign_lifetime_budget"),
        F.coalesce(c("campaign_budget_remaining"), F.lit(0.0)).alias("campaign_budget_remaining"),
        F.coalesce(c("campaign_spend_cap"), F.lit(0.0)).alias("campaign_spend_cap"),
        F.coalesce(c("spend"), c("totalcost"), F.lit(0.0)).alias("amount_spent"),
        F.coalesce(c("totalcost"), c("spend"), F.lit(0.0)).alias("total_cost"),
        c("campaign_created_time"),
        c("campaign_start_time"),
        c("campaign_stop_time"),
        looks_like_test(c("campaign"), settings.test_words).alias("is_test_campaign"),
        name_quality(c("campaign")).alias("campaign_name_quality_flag"),
        budget_type(c("campaign_daily_budget"), c("campaign_lifetime_budget")).alias("budget_type"),
    )


AD_ATTRIBUTES = (
    "ad_created_time", "ad_name", "ad_object_type", "status", "title", "body", "link", "link_url",
    "thumbnail_url", "facebook_permalink_url", "instagram_permalink_url", "website_destination_url",
    "desktop_feed_standard_preview_url", "facebook_story_mobile_preview_url",
    "instagram_standard_preview_url", "instagram_story_preview_url", "url_tags",
    "source_instagram_media_id", "instagram_actor_id",
)


def collapse_ads(raw: DataFrame) -> DataFrame:
    """One row per (actor, ad set, ad); a NULL ad set is its own group."""
    keyed = require_keys(raw, ("actor_id", "ad_id"))
    return keyed.groupBy("actor_id", "adset_id", "ad_id").agg(*[F.max(a).alias(a) for a in AD_ATTRIBUTES])


def creative_content_type(title: Column, body: Column) -> Column:
    return (
        F.when(title.isNotNull() & body.isNotNull(), F.lit("Title and Body"))
        .when(title.isNotNull(), F.lit("Title Only"))
        .when(body.isNotNull(), F.lit("Body Only"))
        .otherwise(F.lit("No Title or Body"))
    )


AD_DIMENSION_COLUMNS = (
    "ad_key", "adset_key", "account_key", "ad_id", "adset_id", "account_id", "ad_name_clean",
    "ad_name_raw", "ad_status_clean", "ad_status_raw", "ad_object_type", "ad_created_time",
    "ad_title_clean", "ad_title_raw", "ad_body_clean", "ad_body_raw", "ad_link_url",
    "website_destination_url", "url_tags", "is_test_ad", "ad_name_quality_flag",
    "creative_content_type", "has_destination_url", "has_social_permalink", "has_thumbnail",
    "ad_link", "ad_thumbnail_url", "facebook_permalink_url", "instagram_permalink_url",
    "desktop_feed_standard_preview_url", "facebook_story_mobile_preview_url",
    "instagram_standard_preview_url", "instagram_story_preview_url", "source_instagram_media_id",
    "instagram_actor_id",
)


def ad_dimension(raw: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Ad snapshots to one cleaned row per (account, ad set, ad)."""
    c = F.col
    collapsed = collapse_ads(raw)
    return collapsed.select(
        surrogate_key("ad_id").alias("ad_key"),
        surrogate_key("adset_id").alias("adset_key"),
        surrogate_key("actor_id").alias("account_key"),
        c("ad_id"),
        c("adset_id"),
        c("actor_id").alias("account_id"),
        clean_name(c("ad_name"), "Ad").alias("ad_name_clean"),
        c("ad_name").alias("ad_name_raw"),
        standardize_status(c("status")).alias("ad_status_clean"),
        F.coalesce(c("status"), F.lit("Unknown")).alias("ad_status_raw"),
        c("ad_object_type"),
        c("ad_created_time"),
        clean_text(c("title")).alias("ad_title_clean"),
        c("title").alias("ad_title_raw"),
        clean_text(c("body")).alias("ad_body_clean"),
        c("body").alias("ad_body_raw"),
        c("link_url").alias("ad_link_url"),
        c("website_destination_url"),
        c("url_tags"),
        looks_like_test(c("ad_name"), settings.test_words).alias("is_test_ad"),
        name_quality(c("ad_name")).alias("ad_name_quality_flag"),
        creative_content_type(c("title"), c("body")).alias("creative_content_type"),
        (c("link_url").isNotNull() | c("website_destination_url").isNotNull()).alias("has_destination_url"),
        (c("facebook_permalink_url").isNotNull() | c("instagram_permalink_url").isNotNull())
        .alias("has_social_permalink"),
        c("thumbnail_url").isNotNull().alias("has_thumbnail"),
        c("link").alias("ad_link"),
        c("thumbnail_url").alias("ad_thumbnail_url"),
        c("facebook_permalink_url"),
        c("instagram_permalink_url"),
        c("desktop_feed_standard_preview_url"),
        c("facebook_story_mobile_preview_url"),
        c("instagram_standard_preview_url"),
        c("instagram_story_preview_url"),
        c("source_instagram_media_id"),
        c("instagram_actor_id"),
    )


# ---------------------------------------------------------------- the same tables in plain SQL


_RANKED_INSIGHTS_SQL = f"""
  SELECT *, row_number() OVER (
    PARTITION BY date, account_id, campaign_id, ad_id
    ORDER BY coalesce(spend, 0) DESC, coalesce(impressions, 0) DESC, ad_name DESC NULLS LAST,
             synced_at DESC NULLS LAST, {", ".join(f"{c} DESC NULLS LAST" for c in TIEBREAK)}) AS rn
  FROM ad_insights
  WHERE date IS NOT NULL AND account_id IS NOT NULL AND campaign_id IS NOT NULL AND ad_id IS NOT NULL
"""

_COERCED_SELECT_SQL = f"""
  SELECT
    md5(concat_ws('-', strftime(date, '%Y-%m-%d'), account_id, campaign_id, ad_id)) AS insights_key,
    date AS date_day, account_id, coalesce(account_name, '') AS account_name,
    upper({q.strip("coalesce(account_currency, 'USD')")}) AS account_currency,
    campaign_id, coalesce(campaign, '') AS campaign_name,
    {q.objective_label("campaign_objective")} AS campaign_objective,
    coalesce(campaign_status, 'Unknown') AS campaign_status,
    ad_id, coalesce(ad_name, '') AS ad_name,
    CAST(coalesce(impressions, 0) AS BIGINT) AS impressions, CAST(coalesce(clicks, 0) AS BIGINT) AS clicks,
    coalesce(spend, 0.0) AS spend, CAST(coalesce(reach, 0) AS BIGINT) AS reach,
    coalesce(frequency, 0.0) AS frequency, coalesce(cpm, 0.0) AS cost_per_mille,
    coalesce(cpc, 0.0) AS cost_per_click, coalesce({q.parse_double("ctr")}, 0.0) AS click_through_rate,
    coalesce({q.parse_long("actions_purchase")}, 0) AS conversions,
    coalesce({q.parse_double("action_values_purchase")}, 0.0) AS conversion_value,
    CASE WHEN coalesce({q.parse_long("actions_purchase")}, 0) > 0
         THEN spend / {q.parse_long("actions_purchase")} END AS cost_per_conversion,
    CASE WHEN coalesce(spend, 0) > 0 THEN {q.parse_double("action_values_purchase")} / spend END
      AS return_on_ad_spend,
    CASE WHEN date IS NULL OR account_id IS NULL OR campaign_id IS NULL OR ad_id IS NULL THEN 'Missing Key Fields'
         WHEN spend < 0 OR clicks < 0 OR impressions < 0 THEN 'Negative Metrics'
         WHEN clicks > impressions AND impressions > 0 THEN 'Invalid CTR'
         WHEN frequency < 0 THEN 'Invalid Frequency'
         ELSE 'Valid' END AS data_quality_flag,
    TIMESTAMP '2025-01-10 00:00:00' AS _loaded_at"""

_COERCED_INSIGHTS_SQL = _COERCED_SELECT_SQL + "\n  FROM ranked WHERE rn = 1\n"

_STAGING_REASON_SQL = f"""CASE WHEN data_quality_flag <> 'Valid' THEN data_quality_flag
    WHEN date_day < {q.START_DATE} THEN 'Before Start Date'
    WHEN account_id = '' OR campaign_id = '' OR ad_id = '' OR campaign_name = '' OR ad_name = '' THEN 'Empty Id Or Name'
    WHEN {q.looks_like_test("campaign_name")} OR {q.looks_like_test("ad_name")} THEN 'Test Entity'
    WHEN spend < 0 OR impressions < 1 THEN 'Below Threshold' END"""

# Staged insights: the best row per grain, typed and defaulted, kept when valid and in scope.
STAGED_INSIGHTS_SQL_CTES = f"""
ranked AS ({_RANKED_INSIGHTS_SQL}),
coerced AS ({_COERCED_INSIGHTS_SQL}),
staged AS (
  SELECT * FROM coerced
  WHERE data_quality_flag = 'Valid' AND date_day >= {q.START_DATE}
    AND account_id <> '' AND campaign_id <> '' AND ad_id <> '' AND campaign_name <> '' AND ad_name <> ''
    AND NOT {q.looks_like_test("campaign_name")} AND NOT {q.looks_like_test("ad_name")}
    AND spend >= 0 AND impressions >= 1
)"""

STAGED_INSIGHTS_SQL = f"WITH {STAGED_INSIGHTS_SQL_CTES}\nSELECT * FROM staged"

# Campaign dimension: each attribute's own maximum per (account, campaign), cleaned.
CAMPAIGN_DIMENSION_SQL = f"""
WITH collapsed AS (
  SELECT account_id, campaign_id,
    {", ".join(f"max({a}) AS {a}" for a in CAMPAIGN_ATTRIBUTES)},
    sum(spend) AS spend, sum(totalcost) AS totalcost
  FROM campaign_snapshots
  WHERE account_id IS NOT NULL AND account_id <> '' AND campaign_id IS NOT NULL AND campaign_id <> ''
  GROUP BY account_id, campaign_id
)
SELECT md5(campaign_id) AS campaign_key, md5(account_id) AS account_key, campaign_id, account_id,
  CASE WHEN campaign IS NULL OR {q.strip("campaign")} = '' THEN 'Unknown Campaign'
       WHEN regexp_full_match({q.strip("campaign")}, '[0-9]+') THEN 'Campaign ' || {q.strip("campaign")}
       ELSE {q.collapse("campaign")} END AS campaign_name_clean,
  campaign AS campaign_name_raw,
  {q.objective_label("coalesce(campaign_objective, objective)", vocab.LEGACY_OBJECTIVES)} AS campaign_objective_clean,
  coalesce(campaign_objective, objective) AS campaign_objective_raw,
  {q.status_class("coalesce(campaign_effective_status, campaign_configured_status)")} AS campaign_status_clean,
  coalesce(campaign_effective_status, 'Unknown') AS campaign_effective_status,
  coalesce(campaign_configured_status, 'Unknown') AS campaign_configured_status,
  campaign_bid_strategy, campaign_buying_type, campaign_special_ad_category,
  coalesce(campaign_daily_budget, 0.0) AS campaign_daily_budget,
  coalesce(campaign_lifetime_budget, 0.0) AS campaign_lifetime_budget,
  coalesce(campaign_budget_remaining, 0.0) AS campaign_budget_remaining,
  coalesce(campaign_spend_cap, 0.0) AS campaign_spend_cap,
  coalesce(spend, totalcost, 0.0) AS amount_spent, coalesce(totalcost, spend, 0.0) AS total_cost,
  campaign_created_time, campaign_start_time, campaign_stop_time,
  {q.looks_like_test("campaign")} AS is_test_campaign,
  CASE WHEN campaign IS NULL OR {q.strip("campaign")} = '' THEN 'Missing Name'
       WHEN regexp_full_match({q.strip("campaign")}, '[0-9]+') THEN 'Numeric Only'
       WHEN length({q.strip("campaign")}) < 3 THEN 'Too Short' ELSE 'Valid' END AS campaign_name_quality_flag,
  CASE WHEN coalesce(campaign_daily_budget, 0) > 0 AND coalesce(campaign_lifetime_budget, 0) = 0 THEN 'Daily Budget'
       WHEN coalesce(campaign_lifetime_budget, 0) > 0 AND coalesce(campaign_daily_budget, 0) = 0 THEN 'Lifetime Budget'
       WHEN coalesce(campaign_daily_budget, 0) > 0 AND coalesce(campaign_lifetime_budget, 0) > 0 THEN 'Both Budgets'
       ELSE 'No Budget Set' END AS budget_type
FROM collapsed
"""

# Ad dimension: each attribute's own maximum per (actor, ad set, ad), cleaned.
AD_DIMENSION_SQL = f"""
WITH collapsed AS (
  SELECT actor_id, adset_id, ad_id, {", ".join(f"max({a}) AS {a}" for a in AD_ATTRIBUTES)}
  FROM ad_snapshots
  WHERE actor_id IS NOT NULL AND actor_id <> '' AND ad_id IS NOT NULL AND ad_id <> ''
  GROUP BY actor_id, adset_id, ad_id
)
SELECT md5(ad_id) AS ad_key, md5(coalesce(adset_id, '{vocab.NULL_KEY_SENTINEL}')) AS adset_key,
  md5(actor_id) AS account_key, ad_id, adset_id, actor_id AS account_id,
  CASE WHEN ad_name IS NULL OR {q.strip("ad_name")} = '' THEN 'Unknown Ad'
       WHEN regexp_full_match({q.strip("ad_name")}, '[0-9]+') THEN 'Ad ' || {q.strip("ad_name")}
       ELSE {q.collapse("ad_name")} END AS ad_name_clean,
  ad_name AS ad_name_raw, {q.status_class("status")} AS ad_status_clean, coalesce(status, 'Unknown') AS ad_status_raw,
  ad_object_type, ad_created_time,
  CASE WHEN title IS NULL OR {q.strip("title")} = '' THEN NULL ELSE {q.collapse("title")} END AS ad_title_clean,
  title AS ad_title_raw,
  CASE WHEN body IS NULL OR {q.strip("body")} = '' THEN NULL ELSE {q.collapse("body")} END AS ad_body_clean,
  body AS ad_body_raw, link_url AS ad_link_url, website_destination_url, url_tags,
  {q.looks_like_test("ad_name")} AS is_test_ad,
  CASE WHEN ad_name IS NULL OR {q.strip("ad_name")} = '' THEN 'Missing Name'
       WHEN regexp_full_match({q.strip("ad_name")}, '[0-9]+') THEN 'Numeric Only'
       WHEN length({q.strip("ad_name")}) < 3 THEN 'Too Short' ELSE 'Valid' END AS ad_name_quality_flag,
  CASE WHEN title IS NOT NULL AND body IS NOT NULL THEN 'Title and Body' WHEN title IS NOT NULL THEN 'Title Only'
       WHEN body IS NOT NULL THEN 'Body Only' ELSE 'No Title or Body' END AS creative_content_type,
  (link_url IS NOT NULL OR website_destination_url IS NOT NULL) AS has_destination_url,
  (facebook_permalink_url IS NOT NULL OR instagram_permalink_url IS NOT NULL) AS has_social_permalink,
  thumbnail_url IS NOT NULL AS has_thumbnail, link AS ad_link, thumbnail_url AS ad_thumbnail_url,
  facebook_permalink_url, instagram_permalink_url, desktop_feed_standard_preview_url,
  facebook_story_mobile_preview_url, instagram_standard_preview_url, instagram_story_preview_url,
  source_instagram_media_id, instagram_actor_id
FROM collapsed"""
