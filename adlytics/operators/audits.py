"""Audits that compare the published marts with each other and summarize their health.

Most return only problems, so a healthy build gives empty results; the tier
distribution and row-count comparison return every group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlytics.functions import sqltext as q
from adlytics.functions import vocab
from adlytics.functions.numeric import exact_sum, round_half_away
from adlytics.operators.metrics import DAILY_METRICS_SQL_CTES

NAME_GRAIN = ("date_day", "account_id", "campaign_name", "ad_name")
ID_GRAIN = ("date_day", "account_id", "campaign_id", "ad_id")


def _unpivot_counts(df: DataFrame, counts: dict[str, Column], key: str, value: str) -> DataFrame:
    """One aggregate pass computing every count, then one row per count."""
    wide = df.agg(*[cnt.alias(name) for name, cnt in counts.items()], F.count(F.lit(1)).alias("_total"))
    return wide.unpivot("_total", list(counts), key, value)


def row_count_reconciliation(base: DataFrame, perf: DataFrame) -> DataFrame:
    b = base.groupBy("date_day").agg(F.count(F.lit(1)).alias("base_spend_row_count"))
    p = perf.groupBy("date_day").agg(F.count(F.lit(1)).alias("ad_performance_row_count"))
    joined = b.join(p, "date_day", "full").fillna(0, ["base_spend_row_count", "ad_performance_row_count"])
    diff = F.col("base_spend_row_count") - F.col("ad_performance_row_count")
    return joined.select(
        "date_day", "base_spend_row_count", "ad_performance_row_count", diff.alias("row_count_difference"),
        F.when(diff == 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("validation_status"))


def spend_reconciliation(base: DataFrame, perf: DataFrame) -> DataFrame:
    keys = ("date_day", "account_id")
    b = base.groupBy(*keys).agg(exact_sum("spend").alias("base_spend_total"),
                                F.count(F.lit(1)).alias("base_spend_records"))
    p = perf.groupBy(*keys).agg(exact_sum("spend").alias("ad_performance_total"),
                                F.count(F.lit(1)).alias("ad_performance_records"))
    # NULL account ids are a group of their own on each side, so match them null-safely.
    joined = b.alias("b").join(
        p.alias("p"),
        (F.col("b.date_day") == F.col("p.date_day")) & F.col("b.account_id").eqNullSafe(F.col("p.account_id")),
        "full")
    sums = joined.select(
        F.coalesce("b.date_day", "p.date_day").alias("date_day"),
        F.when(F.col("b.date_day").isNotNull(), F.col("b.account_id")).otherwise(F.col("p.account_id"))
        .alias("account_id"),
        F.coalesce("b.base_spend_total", F.lit(0.0)).alias("base_spend_total"),
        F.coalesce("p.ad_performance_total", F.lit(0.0)).alias("ad_performance_total"),
        F.coalesce("b.base_spend_records", F.lit(0)).alias("base_spend_records"),
        F.coalesce("p.ad_performance_records", F.lit(0)).alias("ad_performance_records"),
    )
    diff = round_half_away(F.col("base_spend_total") - F.col("ad_performance_total"), 2)
    spend_bad = F.abs(F.col("spend_difference")) >= 0.01
    return (sums.withColumn("spend_difference", diff)
            .where(spend_bad | (F.col("base_spend_records") != F.col("ad_performance_records")))
            .select("date_day", "account_id", "base_spend_total", "ad_performance_total", "spend_difference",
                    "base_spend_records", "ad_performance_records",
                    F.when(spend_bad, F.lit("FAIL")).otherwise(F.lit("PASS")).alias("validation_status"),
                    F.when(spend_bad, F.lit("Spend totals do not match")).otherwise(F.lit("Record counts differ"))
                    .alias("issue_description")))


def key_reconciliation(base: DataFrame, perf: DataFrame, keys=NAME_GRAIN) -> DataFrame:
    """Name-grain keys on one side only; keys with a NULL part never match."""
    b = base.select(*keys).distinct()
    p = perf.select(*keys).distinct()
    missing_perf = b.join(p, list(keys), "left_anti").withColumn(
        "issue_type", F.lit("Missing from ad_performance_daily"))
    missing_base = p.join(b, list(keys), "left_anti").withColumn("issue_type", F.lit("Missing from base_spend"))
    return missing_perf.unionByName(missing_base).withColumn("validation_status", F.lit("FAIL"))


METRIC_PAIRS = (("click_through_rate", "ctr", "CTR mismatch"), ("cost_per_click", "cpc", "CPC mismatch"),
                ("return_on_ad_spend", "roas", "ROAS mismatch"), ("cost_per_conversion", "cpconv", "CPConv mismatch"))


def _kpi_ranges(mart: DataFrame, keys: tuple[str, ...], side: str) -> DataFrame:
    """The least and greatest value of each KPI per name; a missing KPI reads as 0.

    Columns are put in one order first: marts built from the same rows then share one shuffle."""
    values = mart.select(*keys, *[F.coalesce(m, F.lit(0.0)).alias(m) for m, _, _ in METRIC_PAIRS])
    return values.groupBy(*keys).agg(*[f(m).alias(f"{side}_{name}_{m}") for m, _, _ in METRIC_PAIRS
                                       for name, f in (("least", F.min), ("most", F.max))])


def names_in_doubt(base: DataFrame, perf: DataFrame, keys=NAME_GRAIN) -> DataFrame:
    """The names on both sides whose KPI ranges lie far enough apart for some two rows to disagree."""
    ranges = _kpi_ranges(base, keys, "bs").join(_kpi_ranges(perf, keys, "ap"), list(keys))
    apart = [F.greatest(F.col(f"bs_most_{m}") - F.col(f"ap_least_{m}"), F.col(f"ap_most_{m}") - F.col(f"bs_least_{m}")) > 0.01
             for m, _, _ in METRIC_PAIRS]
    return ranges.where(reduce(Column.__or__, apart)).select(*keys)


def metric_consistency(base: DataFrame, perf: DataFrame, keys=NAME_GRAIN) -> DataFrame:
    """Inner join on the name grain (many-to-many for shared names); rows whose KPIs disagree.

    Only names in doubt are joined row by row, so healthy names form no pairs however many rows share them."""
    metrics = [m for m, _, _ in METRIC_PAIRS]
    base = base.join(names_in_doubt(base, perf, keys), list(keys), "left_semi")
    b = base.select(*keys, *[F.col(m).alias(f"bs_{m}") for m in metrics])
    p = perf.select(*keys, *[F.col(m).alias(f"ap_{m}") for m in metrics])
    joined = b.join(p, list(keys), "inner")
    diffs = {
        f"{short}_difference": round_half_away(
            F.coalesce(F.col(f"bs_{m}"), F.lit(0.0)) - F.coalesce(F.col(f"ap_{m}"), F.lit(0.0)), 4)
        for m, short, _ in METRIC_PAIRS
    }
    with_diffs = joined.withColumns(diffs)
    bad = {short: F.abs(F.col(f"{short}_difference")) > 0.01 for _, short, _ in METRIC_PAIRS}
    any_bad = bad["ctr"] | bad["cpc"] | bad["roas"] | bad["cpconv"]
    description = F.concat_ws(" ", *[F.when(bad[short], F.lit(label)) for _, short, label in METRIC_PAIRS])
    cols = [*keys]
    for m, short, _ in METRIC_PAIRS:
        cols += [f"bs_{m}", f"ap_{m}", f"{short}_difference"]
    return with_diffs.where(any_bad).select(
        *cols, F.lit("FAIL").alias("validation_status"), description.alias("issue_description"))


def rollup_reconciliation(perf: DataFrame, summary: DataFrame) -> DataFrame:
    detail = perf.groupBy("date_day", "campaign_id").agg(
        F.sum("impressions").alias("detail_impressions"), F.sum("clicks").alias("detail_clicks"),
        exact_sum("spend").alias("detail_spend"), F.sum("conversions").alias("detail_conversions"))
    s = summary.select("date_day", "campaign_id", "campaign_name", "campaign_status",
                       F.col("impressions").alias("summary_impressions"), F.col("clicks").alias("summary_clicks"),
                       F.col("spend").alias("summary_spend"), F.col("conversions").alias("summary_conversions"))
    joined = s.join(detail, ["date_day", "campaign_id"], "inner")
    c = F.col
    bad = ((F.abs(c("summary_impressions") - c("detail_impressions")) > 1)
           | (F.abs(c("summary_clicks") - c("detail_clicks")) > 1)
           | (F.abs(c("summary_spend") - c("detail_spend")) > 0.01))
    return joined.where(bad).select(
        "date_day", "campaign_id", "campaign_name", "campaign_status", "summary_impressions", "detail_impressions",
        "summary_clicks", "detail_clicks", "summary_spend", "detail_spend", "summary_conversions",
        "detail_conversions")


def _mart_quality(df: DataFrame, name: str) -> DataFrame:
    c = F.col
    has_spend = "spend" in df.columns
    return df.agg(
        F.lit(name).alias("model_name"),
        F.count(F.lit(1)).alias("total_records"),
        (F.count_if(c("spend") < 0) if has_spend else F.lit(0).cast("bigint")).alias("negative_spend_records"),
        F.count_if((c("clicks") > c("impressions")) & (c("impressions") > 0)).alias("invalid_ctr_records"),
        F.count_if((c("clicks") < 0) | (c("impressions") < 0)).alias("negative_metric_records"),
    )


def mart_quality_audit(marts: dict[str, DataFrame]) -> DataFrame:
    parts = [_mart_quality(df, name) for name, df in marts.items()]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    c = F.col
    return stacked.where((c("negative_spend_records") > 0) | (c("invalid_ctr_records") > 0)
                         | (c("negative_metric_records") > 0))


def _near(a: Column, b: Column, tol: float) -> Column:
    return F.abs(a - b) > tol


def base_spend_rules() -> dict[str, Column]:
    c = F.col
    return {
        "clicks_exceed_impressions": (c("clicks") > c("impressions")) & (c("impressions") > 0),
        "negative_spend": c("spend") < 0,
        "conversions_exceed_clicks": (c("conversions") > c("clicks")) & (c("clicks") > 0),
        "invalid_ctr_calculation": (c("impressions") > 0) & _near(
            c("click_through_rate"), F.try_divide(c("clicks") * 100.0, c("impressions").cast("double")), 1.0),
        "invalid_cpc_calculation": (c("clicks") > 0) & _near(
            c("cost_per_click"), F.try_divide(c("spend"), c("clicks").cast("double")), 0.01),
        "extremely_high_roas": c("return_on_ad_spend") > 50,
        "invalid_cpconv_calculation": (c("conversions") > 0) & _near(
            c("cost_per_conversion"), F.try_divide(c("spend"), c("conversions").cast("double")), 0.01),
    }


def ad_performance_rules() -> dict[str, Column]:
    c = F.col
    return {
        "clicks_exceed_impressions": (c("clicks") > c("impressions")) & (c("impressions") > 0),
        "negative_spend": c("spend") < 0,
        "conversions_exceed_clicks": (c("conversions") > c("clicks")) & (c("clicks") > 0),
        "invalid_ctr_range": (c("click_through_rate") < 0) | (c("click_through_rate") > 100),
        "invalid_frequency": (c("reach") > 0) & (c("frequency") < 1),
        "reach_exceeds_impressions": (c("reach") > c("impressions")) & (c("impressions") > 0),
        "invalid_cpm_calculation": (c("impressions") > 0) & _near(
            c("cost_per_mille"), F.try_divide(c("spend") * 1000.0, c("impressions").cast("double")), 0.01),
        "invalid_conversion_rate": (c("conversion_rate") < 0) | (c("conversion_rate") > 100),
        "invalid_performance_tier": c("performance_tier").isNotNull() & ~c("performance_tier").isin(*vocab.TIERS),
    }


def _rule_counts(df: DataFrame, model: str, rules: dict[str, Column]) -> DataFrame:
    counts = {name: F.count_if(F.coalesce(cond, F.lit(False))) for name, cond in rules.items()}
    return (_unpivot_counts(df, counts, "rule_name", "violation_count")
            .select(F.lit(model).alias("model_name"), "rule_name", "violation_count",
                    F.col("_total").alias("total_records")))


def business_rule_audit(base: DataFrame, perf: DataFrame) -> DataFrame:
    """One FAIL row per violated rule: count, total rows and share (2 places)."""
    stacked = _rule_counts(base, "base_spend", base_spend_rules()).unionByName(
        _rule_counts(perf, "ad_performance_daily", ad_performance_rules()))
    return stacked.where(F.col("violation_count") > 0).select(
        "model_name", "rule_name", "violation_count", "total_records",
        round_half_away(F.col("violation_count") * 100.0 / F.col("total_records"), 2).alias("violation_percentage"),
        F.lit("FAIL").alias("validation_status"))


def tier_distribution(perf: DataFrame) -> DataFrame:
    counts = perf.where(F.col("performance_tier").isNotNull()).groupBy("performance_tier").agg(
        F.count(F.lit(1)).alias("tier_count"))
    # The window runs over the handful of tier rows only.
    total = F.sum("tier_count").over(Window.partitionBy())
    return counts.select("performance_tier", "tier_count",
                         round_half_away(F.col("tier_count") * 100.0 / total, 2).alias("tier_percentage"))


DESCRIPTIONS = (("duplicates", "Duplicate records found"), ("null", "Null values in required fields"),
                ("negative", "Negative values in spend field"), ("ratio", "Clicks exceed impressions"),
                ("ctr", "Invalid CTR values"))


def _duplicate_groups(df: DataFrame, keys, name: str) -> DataFrame:
    return (df.groupBy(*keys).count().where(F.col("count") > 1)
            .agg(F.count(F.lit(1)).alias("issue_count")).select(F.lit(name).alias("validation_type"), "issue_count"))


def data_quality_report(base: DataFrame, perf: DataFrame) -> DataFrame:
    c = F.col
    base_checks = _unpivot_counts(base, {
        "base_spend_null_spend_values": F.count_if(c("spend").isNull()),
        "base_spend_negative_spend_values": F.count_if(c("spend") < 0),
        "base_spend_invalid_click_impression_ratio": F.count_if((c("clicks") > c("impressions")) & (c("impressions") > 0)),
    }, "validation_type", "issue_count").drop("_total")
    perf_checks = _unpivot_counts(perf, {
        "ad_performance_daily_null_required_ids": F.count_if(
            c("account_id").isNull() | c("campaign_id").isNull() | c("ad_id").isNull()),
        "ad_performance_daily_invalid_click_impression_ratio": F.count_if(
            (c("clicks") > c("impressions")) & (c("impressions") > 0)),
        "ad_performance_daily_invalid_ctr_values": F.count_if(
            (c("click_through_rate") < 0) | (c("click_through_rate") > 100)),
    }, "validation_type", "issue_count").drop("_total")
    checks = (_duplicate_groups(base, NAME_GRAIN, "base_spend_duplicates")
              .unionByName(_duplicate_groups(perf, ID_GRAIN, "ad_performance_duplicates"))
              .unionByName(base_checks).unionByName(perf_checks))
    description = None
    for word, text in DESCRIPTIONS:
        cond = c("validation_type").contains(word)
        description = F.when(cond, F.lit(text)) if description is None else description.when(cond, F.lit(text))
    failed = checks.where(c("issue_count") > 0).select(
        "validation_type", "issue_count", F.lit("FAIL").alias("validation_status"),
        description.alias("issue_description"))
    tiers = tier_distribution(perf)
    total = F.sum("tier_count").over(Window.partitionBy())
    info = tiers.select(
        F.lit("performance_tier_distribution").alias("validation_type"),
        c("tier_count").alias("issue_count"),
        F.lit("INFO").alias("validation_status"),
        F.concat(c("performance_tier"), F.lit(" ("),
                 F.format_string("%.2f", round_half_away(c("tier_count") * 100.0 / total, 2)), F.lit("%)")).alias("issue_description"))
    return failed.unionByName(info)


# ---------------------------------------------------------------- the same audits in plain SQL

# Ad-day rows per performance tier and each tier's share.
TIER_DISTRIBUTION_SQL = f"""WITH {DAILY_METRICS_SQL_CTES},
tiers AS (SELECT performance_tier, CAST(count(*) AS BIGINT) AS tier_count FROM daily
          WHERE performance_tier IS NOT NULL GROUP BY performance_tier)
SELECT performance_tier, tier_count,
  {q.round_away("tier_count * 100.0 / sum(tier_count) OVER ()", 2)} AS tier_percentage FROM tiers"""

# Daily row counts of the two spend marts (both are projections of the ad-day rows).
ROW_COUNT_RECONCILIATION_SQL = f"""WITH {DAILY_METRICS_SQL_CTES},
b AS (SELECT date_day, CAST(count(*) AS BIGINT) AS n FROM daily GROUP BY date_day),
p AS (SELECT date_day, CAST(count(*) AS BIGINT) AS n FROM daily GROUP BY date_day)
SELECT coalesce(b.date_day, p.date_day) AS date_day, coalesce(b.n, 0) AS base_spend_row_count,
  coalesce(p.n, 0) AS ad_performance_row_count, coalesce(b.n, 0) - coalesce(p.n, 0) AS row_count_difference,
  CASE WHEN coalesce(b.n, 0) - coalesce(p.n, 0) = 0 THEN 'PASS' ELSE 'FAIL' END AS validation_status
FROM b FULL JOIN p ON b.date_day = p.date_day"""

# Name-grain pairs of the two spend marts whose KPIs disagree (both marts project the ad-day rows).
METRIC_CONSISTENCY_SQL = f"""WITH {DAILY_METRICS_SQL_CTES},
j AS (
  SELECT b.date_day, b.account_id, b.campaign_name, b.ad_name,
    {", ".join(f"b.{m} AS bs_{m}, p.{m} AS ap_{m}" for m, _, _ in METRIC_PAIRS)}
  FROM daily b JOIN daily p ON b.date_day = p.date_day AND b.account_id = p.account_id
    AND b.campaign_name = p.campaign_name AND b.ad_name = p.ad_name
),
d AS (
  SELECT *, {", ".join(q.round_away(f"coalesce(bs_{m}, 0.0) - coalesce(ap_{m}, 0.0)", 4) + f" AS {s}_difference"
                       for m, s, _ in METRIC_PAIRS)}
  FROM j
)
SELECT date_day, account_id, campaign_name, ad_name,
  {", ".join(f"bs_{m}, ap_{m}, {s}_difference" for m, s, _ in METRIC_PAIRS)}, 'FAIL' AS validation_status,
  concat_ws(' ', {", ".join(f"CASE WHEN abs({s}_difference) > 0.01 THEN '{label}' END" for _, s, label in METRIC_PAIRS)})
    AS issue_description
FROM d WHERE {" OR ".join(f"abs({s}_difference) > 0.01" for _, s, _ in METRIC_PAIRS)}"""

def marts_summary_select() -> str:
    """Campaign-day sums over the ``daily`` statement (the summary's totals)."""
    return (f"SELECT date_day, account_id, account_name, campaign_id, campaign_name, campaign_objective, "
            f"campaign_status, CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks, "
            f"{q.exact_sum('spend')} AS spend, CAST(sum(conversions) AS BIGINT) AS conversions FROM daily GROUP BY ALL")


# Campaign summary rows whose totals differ from the sum of their ad-day rows.
ROLLUP_RECONCILIATION_SQL = f"""WITH {DAILY_METRICS_SQL_CTES},
summary AS ({marts_summary_select()}),
detail AS (SELECT date_day, campaign_id, CAST(sum(impressions) AS BIGINT) AS detail_impressions,
             CAST(sum(clicks) AS BIGINT) AS detail_clicks, {q.exact_sum("spend")} AS detail_spend,
             CAST(sum(conversions) AS BIGINT) AS detail_conversions FROM daily GROUP BY ALL)
SELECT s.date_day, s.campaign_id, s.campaign_name, s.campaign_status, s.impressions AS summary_impressions,
  d.detail_impressions, s.clicks AS summary_clicks, d.detail_clicks, s.spend AS summary_spend, d.detail_spend,
  s.conversions AS summary_conversions, d.detail_conversions
FROM summary s JOIN detail d ON s.date_day = d.date_day AND s.campaign_id = d.campaign_id
WHERE abs(s.impressions - d.detail_impressions) > 1 OR abs(s.clicks - d.detail_clicks) > 1
   OR abs(s.spend - d.detail_spend) > 0.01"""

_RULES_SQL = {
    "base_spend": {
        "clicks_exceed_impressions": "clicks > impressions AND impressions > 0",
        "negative_spend": "spend < 0",
        "conversions_exceed_clicks": "conversions > clicks AND clicks > 0",
        "invalid_ctr_calculation": "impressions > 0 AND abs(click_through_rate - clicks * 100.0 / impressions) > 1.0",
        "invalid_cpc_calculation": "clicks > 0 AND abs(cost_per_click - spend / clicks) > 0.01",
        "extremely_high_roas": "return_on_ad_spend > 50",
        "invalid_cpconv_calculation": "conversions > 0 AND abs(cost_per_conversion - spend / conversions) > 0.01",
    },
    "ad_performance_daily": {
        "clicks_exceed_impressions": "clicks > impressions AND impressions > 0",
        "negative_spend": "spend < 0",
        "conversions_exceed_clicks": "conversions > clicks AND clicks > 0",
        "invalid_ctr_range": "click_through_rate < 0 OR click_through_rate > 100",
        "invalid_frequency": "reach > 0 AND frequency < 1",
        "reach_exceeds_impressions": "reach > impressions AND impressions > 0",
        "invalid_cpm_calculation": "impressions > 0 AND abs(cost_per_mille - spend * 1000.0 / impressions) > 0.01",
        "invalid_conversion_rate": "conversion_rate < 0 OR conversion_rate > 100",
        "invalid_performance_tier": "performance_tier IS NOT NULL AND performance_tier NOT IN ("
                                    + ", ".join(f"'{t}'" for t in vocab.TIERS) + ")",
    },
}

# Violated business rules of the two spend marts with counts and shares.
BUSINESS_RULE_AUDIT_SQL = f"""WITH {DAILY_METRICS_SQL_CTES},
counts AS (
{chr(10).join(
    ("  UNION ALL " if i else "  ") + f"SELECT '{model}' AS model_name, '{rule}' AS rule_name, "
    f"CAST(count_if(coalesce({cond}, false)) AS BIGINT) AS violation_count, CAST(count(*) AS BIGINT) AS total_records "
    f"FROM daily"
    for i, (model, rule, cond) in enumerate((m, r, c) for m, rules in _RULES_SQL.items() for r, c in rules.items()))}
)
SELECT model_name, rule_name, violation_count, total_records,
  {q.round_away("violation_count * 100.0 / total_records", 2)} AS violation_percentage, 'FAIL' AS validation_status
FROM counts WHERE violation_count > 0"""

# Failed duplicate, NULL, negative and range checks of the spend marts, plus the tier distribution.
DATA_QUALITY_REPORT_SQL = f"""WITH {DAILY_METRICS_SQL_CTES},
checks AS (
  SELECT 'base_spend_duplicates' AS validation_type, CAST(count(*) AS BIGINT) AS issue_count
  FROM (SELECT 1 FROM daily GROUP BY date_day, account_id, campaign_name, ad_name HAVING count(*) > 1)
  UNION ALL SELECT 'ad_performance_duplicates', CAST(count(*) AS BIGINT)
  FROM (SELECT 1 FROM daily GROUP BY date_day, account_id, campaign_id, ad_id HAVING count(*) > 1)
  UNION ALL SELECT 'base_spend_null_spend_values', CAST(count_if(spend IS NULL) AS BIGINT) FROM daily
  UNION ALL SELECT 'base_spend_negative_spend_values', CAST(count_if(spend < 0) AS BIGINT) FROM daily
  UNION ALL SELECT 'base_spend_invalid_click_impression_ratio',
    CAST(count_if(clicks > impressions AND impressions > 0) AS BIGINT) FROM daily
  UNION ALL SELECT 'ad_performance_daily_null_required_ids',
    CAST(count_if(account_id IS NULL OR campaign_id IS NULL OR ad_id IS NULL) AS BIGINT) FROM daily
  UNION ALL SELECT 'ad_performance_daily_invalid_click_impression_ratio',
    CAST(count_if(clicks > impressions AND impressions > 0) AS BIGINT) FROM daily
  UNION ALL SELECT 'ad_performance_daily_invalid_ctr_values',
    CAST(count_if(click_through_rate < 0 OR click_through_rate > 100) AS BIGINT) FROM daily
),
tiers AS (SELECT performance_tier, CAST(count(*) AS BIGINT) AS n FROM daily WHERE performance_tier IS NOT NULL
          GROUP BY performance_tier)
SELECT validation_type, issue_count, 'FAIL' AS validation_status,
  CASE {" ".join(f"WHEN contains(validation_type, '{w}') THEN '{t}'" for w, t in DESCRIPTIONS)} END AS issue_description
FROM checks WHERE issue_count > 0
UNION ALL
SELECT 'performance_tier_distribution', n, 'INFO',
  performance_tier || ' (' || printf('%.2f', {q.round_away("n * 100.0 / sum(n) OVER ()", 2)}) || '%)' FROM tiers"""
