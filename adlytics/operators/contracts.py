"""Declared column checks of the nine reporting tables, evaluated as one report.

Each table's checks are data (``CONTRACTS``); evaluation runs one aggregate of
``count_if`` per table for the row-level checks and one search for repeated
keys per uniqueness key, then stacks one row per check: model, check, column, failures
and status.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.functions import vocab
from adlytics.operators.checks import expression_violation, range_violation

FACT_OBJECTIVE_LABELS = (*vocab.FACT_OBJECTIVES.values(), "Unknown")
LEGACY_OBJECTIVE_LABELS = (*vocab.LEGACY_OBJECTIVES.values(), "Unknown")
STATUS_CLASSES = tuple(dict.fromkeys((*vocab.STATUS_CLASSES.values(), vocab.UNKNOWN_STATUS)))
ROW_FLAGS = ("Valid", "Missing Key Fields", "Negative Metrics", "Invalid CTR", "Invalid Frequency")
METRIC_FLAGS = ("Valid", "Missing Key Fields", "Negative Metrics", "Invalid CTR", "Negative CPC", "Negative CPM",
                "Invalid Conversion Rate", "Negative ROAS", "Negative Cost Per Conversion",
                "Clicks Exceed Impressions", "Frequency Calculation Error", "CPC Calculation Mismatch",
                "CPM Calculation Mismatch")
ALERTS = (*[a[0] for a in vocab.ALERT_RULES], vocab.NORMAL_ALERT)
NAME_FLAGS = ("Missing Name", "Numeric Only", "Too Short", "Valid")
BUDGET_TYPES = ("Daily Budget", "Lifetime Budget", "Both Budgets", "No Budget Set")
CONTENT_TYPES = ("Title and Body", "Title Only", "Body Only", "No Title or Body")
ID_GRAIN = ("date_day", "account_id", "campaign_id", "ad_id")


def _round4(x: str) -> str:
    """Spark SQL text of the models' half-away-from-zero rounding to 4 places."""
    return f"(signum({x}) * floor(abs({x}) * 10000D + 0.5D) / 10000D + 0D)"


@dataclass(frozen=True)
class Check:
    kind: str            # not_null, unique, accepted, range, expression, grain
    column: str          # column, or a name for expressions and grains
    arg: object = None   # accepted values, (lo, hi), SQL predicate, or grain columns


def _not_null(*cols):
    return [Check("not_null", c) for c in cols]


def _at_least_0(*cols):
    return [Check("range", c, (0, None)) for c in cols]


def _percent(*cols):
    return [Check("range", c, (0, 100)) for c in cols]


CLICKS_WITHIN = Check("expression", "clicks_within_impressions", "clicks <= impressions OR impressions = 0")
REACH_WITHIN = Check("expression", "reach_within_impressions",
                     "reach <= impressions OR reach = 0 OR impressions = 0")
NON_NEGATIVE = Check("expression", "non_negative_volumes", "spend >= 0 AND clicks >= 0 AND impressions >= 0")
MART_CLICKS = Check("expression", "clicks_within_impressions", ("clicks <= impressions", "impressions > 0"))
MART_CTR = Check("expression", "ctr_at_most_100", "click_through_rate <= 100")


def _contracts(as_of: dt.date) -> dict[str, list[Check]]:
    staged = [
        *_not_null("insights_key", "date_day", "account_id", "account_name", "account_currency", "campaign_id",
                   "campaign_name", "campaign_objective", "campaign_status", "ad_id", "ad_name", "impressions",
                   "clicks", "spend", "reach", "frequency", "cost_per_mille", "cost_per_click",
                   "click_through_rate", "conversions", "conversion_value", "data_quality_flag", "_loaded_at"),
        Check("unique", "insights_key"),
        Check("range", "date_day", (dt.date(2020, 1, 1), as_of)),
        Check("accepted", "campaign_objective", FACT_OBJECTIVE_LABELS),
        Check("accepted", "campaign_status", ("ACTIVE", "PAUSED", "ARCHIVED", "DELETED", "Unknown")),
        Check("accepted", "data_quality_flag", ROW_FLAGS),
        *_at_least_0("impressions", "clicks", "spend", "reach", "frequency", "cost_per_mille", "cost_per_click",
                     "conversions", "conversion_value", "cost_per_conversion", "return_on_ad_spend"),
        *_percent("click_through_rate"),
        CLICKS_WITHIN, REACH_WITHIN, NON_NEGATIVE,
        Check("expression", "frequency_at_least_1", "frequency >= 1 OR frequency = 0 OR reach = 0"),
        Check("expression", "ctr_at_most_100", "click_through_rate <= 100"),
        Check("expression", "cpa_present_with_conversions",
              "(conversions = 0 AND cost_per_conversion IS NULL) OR (conversions > 0 AND cost_per_conversion IS NOT NULL)"),
        Check("expression", "roas_matches_value_over_spend",
              "return_on_ad_spend IS NULL OR (spend > 0 AND conversion_value IS NOT NULL "
              "AND abs(return_on_ad_spend - conversion_value / spend) < 0.01)"),
        Check("expression", "cpa_non_negative", "cost_per_conversion IS NULL OR (cost_per_conversion >= 0 AND conversions > 0)"),
        Check("expression", "roas_non_negative", "return_on_ad_spend IS NULL OR (return_on_ad_spend >= 0 AND spend > 0)"),
        Check("expression", "row_is_valid", "data_quality_flag = 'Valid'"),
        Check("grain", "id_grain", ID_GRAIN),
    ]
    campaigns = [
        *_not_null("campaign_key", "account_key", "campaign_id", "account_id", "campaign_name_clean",
                   "campaign_name_raw", "campaign_objective_clean", "campaign_objective_raw", "campaign_status_clean",
                   "campaign_effective_status", "campaign_configured_status", "campaign_bid_strategy",
                   "campaign_buying_type", "campaign_daily_budget", "campaign_lifetime_budget",
                   "campaign_budget_remaining", "campaign_spend_cap", "amount_spent", "total_cost",
                   "campaign_created_time", "is_test_campaign", "campaign_name_quality_flag", "budget_type",
                   "_loaded_at"),
        Check("unique", "campaign_key"), Check("unique", "campaign_id"),
        Check("accepted", "campaign_objective_clean", LEGACY_OBJECTIVE_LABELS),
        Check("accepted", "campaign_status_clean", STATUS_CLASSES),
        Check("accepted", "campaign_name_quality_flag", NAME_FLAGS),
        Check("accepted", "budget_type", BUDGET_TYPES),
        *_at_least_0("campaign_daily_budget", "campaign_lifetime_budget", "campaign_budget_remaining",
                     "campaign_spend_cap", "amount_spent", "total_cost"),
        Check("expression", "account_id_not_empty", "account_id <> ''"),
        Check("expression", "remaining_within_budget",
              "campaign_budget_remaining <= greatest(campaign_daily_budget, campaign_lifetime_budget) "
              "OR (campaign_daily_budget = 0 AND campaign_lifetime_budget = 0)"),
        Check("expression", "start_before_stop", "campaign_start_time <= campaign_stop_time"),
        Check("expression", "spend_totals_non_negative", "amount_spent >= 0 AND total_cost >= 0"),
        Check("expression", "test_flag_is_boolean", "is_test_campaign IN (true, false)"),
        Check("grain", "campaign_grain", ("campaign_id",)),
    ]
    ads = [
        *_not_null("ad_key", "adset_key", "account_key", "ad_id", "adset_id", "account_id", "ad_name_clean",
                   "ad_name_raw", "ad_status_clean", "ad_status_raw", "is_test_ad", "ad_name_quality_flag",
                   "creative_content_type", "has_destination_url", "has_social_permalink", "has_thumbnail",
                   "_loaded_at"),
        Check("unique", "ad_key"), Check("unique", "ad_id"),
        Check("accepted", "ad_status_clean", STATUS_CLASSES),
        Check("accepted", "ad_name_quality_flag", NAME_FLAGS),
        Check("accepted", "creative_content_type", CONTENT_TYPES),
        Check("expression", "account_id_not_empty", "account_id <> ''"),
        Check("expression", "adset_id_not_empty", "adset_id IS NOT NULL AND adset_id <> ''"),
        *[Check("expression", f"{f}_is_boolean", f"{f} IN (true, false)")
          for f in ("is_test_ad", "has_destination_url", "has_social_permalink", "has_thumbnail")],
        Check("grain", "ad_grain", ("ad_id",)),
    ]
    normalized = [
        *_not_null("insights_key", "date_day", "account_id", "account_name", "campaign_id", "campaign_name",
                   "campaign_objective", "campaign_status", "ad_id", "ad_name", "impressions", "clicks", "spend",
                   "reach", "frequency", "conversions", "conversion_value", "cost_per_mille", "cost_per_click",
                   "click_through_rate", "data_quality_flag", "account_currency", "currency_validation_flag",
                   "enhanced_data_quality_flag", "exchange_rate", "exchange_rate_date", "exchange_rate_source",
                   "exchange_rate_quality_flag", "spend_original_currency", "conversion_value_original_currency",
                   "cost_per_click_original_currency", "cost_per_mille_original_currency", "spend_usd",
                   "conversion_value_usd", "_loaded_at"),
        Check("unique", "insights_key"),
        *_at_least_0("impressions", "clicks", "spend", "reach", "frequency", "conversions", "conversion_value",
                     "cost_per_mille", "cost_per_click", "cost_per_conversion", "return_on_ad_spend",
                     "spend_original_currency", "conversion_value_original_currency",
                     "cost_per_click_original_currency", "cost_per_mille_original_currency",
                     "cost_per_conversion_original_currency", "spend_usd", "conversion_value_usd",
                     "cost_per_click_usd", "cost_per_mille_usd", "cost_per_conversion_usd"),
        *_percent("click_through_rate"),
        Check("accepted", "data_quality_flag", ("Valid",)),
        Check("accepted", "currency_validation_flag", ("Valid Currency",)),
        Check("accepted", "enhanced_data_quality_flag", ("Valid",)),
        Check("accepted", "exchange_rate_quality_flag",
              ("No Conversion Needed", "Direct Rate Match", "Forward Filled Rate")),
        Check("range", "exchange_rate", (0, None, False)),
        Check("expression", "currency_has_3_characters", "length(account_currency) = 3"),
        Check("expression", "currency_flag_valid", "currency_validation_flag = 'Valid Currency'"),
        Check("expression", "row_flag_valid", "enhanced_data_quality_flag = 'Valid'"),
        *[Check("expression", f"{m}_copied", f"{m}_original_currency <=> {m}")
          for m in ("spend", "conversion_value", "cost_per_click", "cost_per_mille", "cost_per_conversion")],
        CLICKS_WITHIN, REACH_WITHIN,
        Check("grain", "id_grain", ID_GRAIN),
    ]
    daily = [
        *_not_null("insights_key", "date_day", "account_id", "account_name", "campaign_id", "campaign_name",
                   "campaign_objective", "campaign_status", "ad_id", "ad_name", "impressions", "clicks", "spend",
                   "reach", "frequency", "conversions", "conversion_value", "click_through_rate", "conversion_rate",
                   "account_currency", "exchange_rate", "exchange_rate_date", "exchange_rate_source",
                   "exchange_rate_quality_flag", "spend_original_currency", "conversion_value_original_currency",
                   "spend_usd", "conversion_value_usd", "enhanced_data_quality_flag", "metric_alert_flag",
                   "performance_tier", "_loaded_at"),
        Check("unique", "insights_key"),
        *_at_least_0("impressions", "clicks", "spend", "reach", "frequency", "conversions", "conversion_value",
                     "cost_per_click", "cost_per_mille", "return_on_ad_spend", "cost_per_conversion"),
        *_percent("click_through_rate", "conversion_rate"),
        Check("accepted", "enhanced_data_quality_flag", METRIC_FLAGS),
        Check("accepted", "metric_alert_flag", ALERTS),
        Check("accepted", "performance_tier", vocab.TIERS),
        CLICKS_WITHIN, REACH_WITHIN, NON_NEGATIVE,
        Check("expression", "ctr_matches_formula",
              "click_through_rate = " + _round4("CASE WHEN impressions > 0 THEN clicks / impressions * 100D ELSE 0D END")),
        Check("expression", "cvr_matches_formula",
              "conversion_rate = " + _round4("CASE WHEN clicks > 0 THEN conversions / clicks * 100D ELSE 0D END")),
        Check("expression", "cpc_matches_formula", "abs(cost_per_click - try_divide(spend, clicks)) < 0.0001"),
        Check("expression", "cpm_matches_formula",
              "abs(cost_per_mille - try_divide(spend, impressions) * 1000) < 0.0001"),
        Check("expression", "roas_matches_formula",
              "abs(return_on_ad_spend - try_divide(conversion_value, spend)) < 0.0001"),
        Check("expression", "cpa_matches_formula",
              "abs(cost_per_conversion - try_divide(spend, conversions)) < 0.0001"),
        Check("expression", "row_flag_valid", "enhanced_data_quality_flag = 'Valid'"),
        Check("grain", "id_grain", ID_GRAIN),
    ]
    base = [
        *_not_null("date_day", "campaign_name", "ad_name", "spend", "account_id"),
        *_at_least_0("impressions", "clicks", "spend", "conversions"),
        Check("accepted", "objective", LEGACY_OBJECTIVE_LABELS),
        MART_CLICKS,
        Check("grain", "name_grain", ("date_day", "account_id", "campaign_name", "ad_name")),
    ]
    perf = [
        *_not_null("date_day", "account_id", "campaign_id", "ad_id"),
        *_at_least_0("impressions", "clicks", "spend", "reach", "frequency", "conversions", "conversion_value",
                     "cost_per_click", "cost_per_mille", "return_on_ad_spend", "cost_per_conversion"),
        *_percent("click_through_rate", "conversion_rate"),
        Check("accepted", "performance_tier", vocab.TIERS),
        MART_CLICKS, MART_CTR,
        Check("grain", "id_grain", ID_GRAIN),
    ]
    summary = [
        *_not_null("date_day", "account_id", "campaign_id", "spend"),
        *_at_least_0("impressions", "clicks", "spend", "reach", "frequency", "conversions", "conversion_value",
                     "cost_per_click", "cost_per_mille", "return_on_ad_spend", "cost_per_conversion",
                     "efficiency_score", "active_ads_count", "total_ads", "high_performer_ads", "good_performer_ads",
                     "average_performer_ads", "poor_performer_ads", "no_spend_ads", "ads_with_alerts"),
        *_percent("click_through_rate", "conversion_rate", "high_performer_pct", "good_performer_pct",
                  "average_performer_pct", "poor_performer_pct", "alert_rate_pct"),
        Check("accepted", "performance_tier", vocab.TIERS),
        MART_CLICKS, MART_CTR,
        Check("expression", "cvr_at_most_100", "conversion_rate <= 100"),
        Check("expression", "tier_counts_add_up",
              "high_performer_ads + good_performer_ads + average_performer_ads + poor_performer_ads + no_spend_ads"
              " = total_ads"),
        Check("expression", "active_within_total", "active_ads_count <= total_ads"),
        Check("grain", "campaign_day_grain", ("date_day", "campaign_id")),
    ]
    audience = [
        *_not_null("date_day", "audience_type", "primary_segment", "secondary_segment"),
        Check("accepted", "audience_type", ("Demographics", "Location")),
        Check("accepted", "data_quality_flag", ("Valid",)),
        *_at_least_0("impressions", "clicks", "reach", "frequency", "calculated_frequency"),
        *_percent("click_through_rate"),
        MART_CLICKS, MART_CTR,
        Check("grain", "segment_day_grain", ("date_day", "audience_type", "primary_segment", "secondary_segment")),
    ]
    return {
        "staged_insights": staged, "campaign_dimension": campaigns, "ad_dimension": ads,
        "currency_normalized": normalized, "daily_metrics": daily, "base_spend": base,
        "ad_performance_daily": perf, "campaign_summary": summary, "audience_metrics": audience,
    }


def _row_condition(check: Check):
    c = F.col(check.column) if check.kind != "expression" else None
    if check.kind == "not_null":
        return c.isNull()
    if check.kind == "accepted":
        return F.coalesce(~c.isin(*check.arg), F.lit(False))
    if check.kind == "range":
        lo, hi, *inclusive = check.arg
        return range_violation(check.column, lo, hi, inclusive[0] if inclusive else True)
    if check.kind == "expression":
        predicate, *scope = (check.arg,) if isinstance(check.arg, str) else check.arg
        return expression_violation(predicate, scope[0] if scope else None)
    raise ValueError(check.kind)


#: Up to so many numbers of repeated keys are sent to all tasks.
MOST_REPEATED = 100_000


def repeated_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """The keys that several rows share.

    Rows are first counted by a number made from their key, which is much shorter to shuffle.  Only rows whose
    number repeats are then grouped by the key itself, as different keys may share a number."""
    number = F.xxhash64(*keys).alias("_number")
    numbers = df.groupBy(number).count().where("count > 1").select("_number").limit(MOST_REPEATED + 1).collect()
    if len(numbers) <= MOST_REPEATED:
        few = df.sparkSession.createDataFrame(numbers, "_number bigint")
        df = df.select(*keys, number).join(F.broadcast(few), "_number", "left_semi")
    return df.groupBy(*keys).count().where(F.col("count") > 1)


def evaluate(df: DataFrame, model: str, checks: list[Check]) -> DataFrame:
    """One row per check with its failure count; checks on absent columns report MISSING COLUMN."""
    spark = df.sparkSession
    present = set(df.columns)
    rows, parts = [], []
    row_checks = []
    for i, ch in enumerate(checks):
        needed = [ch.column] if ch.kind in ("not_null", "accepted", "range", "unique") else list(
            ch.arg) if ch.kind == "grain" else []
        if any(n not in present for n in needed):
            rows.append((model, ch.kind, ch.column, None, "MISSING COLUMN"))
        elif ch.kind in ("unique", "grain"):
            keys = [ch.column] if ch.kind == "unique" else list(ch.arg)
            grouped = df.where(F.col(ch.column).isNotNull()) if ch.kind == "unique" else df
            parts.append(repeated_keys(grouped, keys).agg(
                F.lit(model).alias("model_name"), F.lit(ch.kind).alias("check_type"),
                F.lit(ch.column).alias("check_name"), F.count(F.lit(1)).alias("failures")))
        else:
            row_checks.append((i, ch))
    if row_checks:
        wide = df.agg(*[F.count_if(_row_condition(ch)).alias(f"c{i}") for i, ch in row_checks])
        meta = F.array(*[F.struct(F.lit(ch.kind).alias("check_type"), F.lit(ch.column).alias("check_name"),
                                  F.col(f"c{i}").alias("failures")) for i, ch in row_checks])
        parts.append(wide.select(F.lit(model).alias("model_name"), F.inline(meta)).select(
            "model_name", "check_type", "check_name", "failures"))
    if rows:
        parts.append(spark.createDataFrame(
            [r[:4] for r in rows], "model_name string, check_type string, check_name string, failures bigint"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", F.when(F.col("failures").isNull(), F.lit("MISSING COLUMN"))
                          .when(F.col("failures") == 0, F.lit("PASS")).otherwise(F.lit("FAIL")))


TABLES = ("staged_insights", "campaign_dimension", "ad_dimension", "currency_normalized", "daily_metrics",
          "base_spend", "ad_performance_daily", "campaign_summary", "audience_metrics")


def contract_report(spark: SparkSession, tables: dict[str, DataFrame], as_of: dt.date) -> DataFrame:
    """Every declared check on the given built tables (keyed by table name)."""
    out = None
    for model, checks in _contracts(as_of).items():
        if model not in tables:
            continue
        part = evaluate(tables[model], model, checks)
        out = part if out is None else out.unionByName(part)
    return out
