"""Data-quality assertions.  Each returns the failing rows; an empty result is a pass.

Generic checks (not NULL, unique, accepted values, ranges, expressions, grain,
relationships) take any table; the named raw checks apply them to the raw
insight export with the report columns users look at.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlytics.functions import sqltext as q
from adlytics.functions import vocab
from adlytics.functions.text import parse_double
from adlytics.operators.metrics import DAILY_METRICS_SQL_CTES
from adlytics.operators.staging import AD_DIMENSION_SQL, CAMPAIGN_DIMENSION_SQL

RAW_ID = ("date", "account_id", "campaign_id", "ad_id", "synced_at")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit_or_expr(v) -> Column:
    """A bound: a Column, a Python value, an ISO date text, or other text as a SQL expression."""
    if isinstance(v, Column):
        return v
    if isinstance(v, str):
        if re.fullmatch(r"\d{4}-\d{2}-\d{2}", v):
            return F.lit(v).cast("date")
        return F.expr(v)
    return F.lit(v)


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values seen more than once, with their counts."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1))


def check_accepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Values outside ``values`` (exact comparison), with counts; NULL passes."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))
            .groupBy(col).agg(F.count(F.lit(1)).alias("row_count")))


def range_violation(col, lo=None, hi=None, inclusive: bool = True) -> Column:
    """True when a non-NULL value lies outside the bounds (numbers, dates or SQL text)."""
    c = _col(col)
    bad = F.lit(False)
    if lo is not None:
        bad = bad | ((c < _lit_or_expr(lo)) if inclusive else (c <= _lit_or_expr(lo)))
    if hi is not None:
        bad = bad | ((c > _lit_or_expr(hi)) if inclusive else (c >= _lit_or_expr(hi)))
    return F.coalesce(bad, F.lit(False))


def check_range(df: DataFrame, col: str, lo=None, hi=None, inclusive: bool = True) -> DataFrame:
    return df.where(range_violation(col, lo, hi, inclusive))


def expression_violation(expr, where=None) -> Column:
    """True when a row in scope makes the predicate false (NULL passes)."""
    pred = F.expr(expr) if isinstance(expr, str) else expr
    scope = F.lit(True) if where is None else (F.expr(where) if isinstance(where, str) else where)
    return F.coalesce(scope & ~pred, F.lit(False))


def check_expression(df: DataFrame, expr, where=None) -> DataFrame:
    return df.where(expression_violation(expr, where))


def check_unique_grain(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Column combinations (NULL equal to NULL) seen more than once."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)


def check_ctr_range(df: DataFrame, col: str = "click_through_rate", lo: float = 0.0, hi: float = 100.0):
    c = F.col(col)
    return df.where(c.isNotNull() & ~c.between(lo, hi))


def check_clicks_within_impressions(df: DataFrame, clicks: str = "clicks", impressions: str = "impressions"):
    return df.where((F.col(clicks) > F.col(impressions)) & (F.col(impressions) > 0))


def check_spend_has_activity(df: DataFrame, spend: str = "spend", impressions: str = "impressions",
                             clicks: str = "clicks") -> DataFrame:
    return df.where((F.col(spend) > 0) & (F.col(impressions) == 0) & (F.col(clicks) == 0))


def check_tier_valid(df: DataFrame, col: str = "performance_tier") -> DataFrame:
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(*vocab.TIERS))


def check_relationships(child: DataFrame, parent: DataFrame, keys: Sequence[str] | dict) -> DataFrame:
    """Child rows whose key has no parent row (exact match; NULL never matches)."""
    mapping = dict(keys) if isinstance(keys, dict) else {k: k for k in keys}
    parent_keys = parent.select(*[F.col(p).alias(f"_p_{c}") for c, p in mapping.items()]).distinct()
    cond = F.lit(True)
    for c in mapping:
        cond = cond & (child[c] == parent_keys[f"_p_{c}"])
    return child.join(parent_keys, cond, "left_anti")


# ---------------------------------------------------------------- raw insight checks

def missing_key_insights(raw: DataFrame) -> DataFrame:
    """One row per raw row and NULL key column (date, account, campaign, ad)."""
    checked = ("date", "account_id", "campaign_id", "ad_id")
    missing = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in checked]), lambda x: x.isNotNull())
    cond = F.lit(False)
    for c in checked:
        cond = cond | F.col(c).isNull()
    return raw.where(cond).select(*RAW_ID, F.explode(missing).alias("column_name"))


def unaccepted_objectives(raw: DataFrame) -> DataFrame:
    """Raw objective values that are not an exact known code, with row counts."""
    return check_accepted_values(raw, "campaign_objective", list(vocab.FACT_OBJECTIVES))


def insight_date_out_of_range(raw: DataFrame, start_date, as_of) -> DataFrame:
    return check_range(raw, "date", F.lit(start_date), F.lit(as_of)).select(*RAW_ID)


def reach_exceeds_impressions(raw: DataFrame) -> DataFrame:
    c = F.col
    return raw.where((c("impressions") > 0) & (c("reach") > c("impressions"))).select(*RAW_ID, "impressions", "reach")


def duplicate_insight_grains(raw: DataFrame) -> DataFrame:
    """Grains delivered more than once, with row count and distinct versions (ignoring landing time)."""
    grain = ("date", "account_id", "campaign_id", "ad_id")
    version = F.struct(*[c for c in raw.columns if c not in ("synced_at", *grain)])
    # Nearly every row is a version of its own, so counting before the shuffle would only fill the tasks' memory.
    return (raw.repartition(*grain).groupBy(*grain)
            .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(version).alias("distinct_versions"))
            .where(F.col("row_count") > 1))


def ctr_out_of_range(raw: DataFrame) -> DataFrame:
    value = parse_double(F.col("ctr"))
    return (raw.withColumn("ctr_value", value)
            .where(F.col("ctr_value").isNotNull() & ((F.col("ctr_value") < 0) | (F.col("ctr_value") > 100)))
            .select(*RAW_ID, "ctr", "ctr_value"))


def clicks_exceed_impressions(raw: DataFrame) -> DataFrame:
    return check_clicks_within_impressions(raw).select(*RAW_ID, "impressions", "clicks")


def spend_without_activity(raw: DataFrame) -> DataFrame:
    return check_spend_has_activity(raw).select(*RAW_ID, "spend", "impressions", "clicks")


def invalid_tier_rows(summary: DataFrame) -> DataFrame:
    return check_tier_valid(summary).select("date_day", "account_id", "campaign_id", "performance_tier")


def duplicate_ad_ids(ad_dim: DataFrame) -> DataFrame:
    return check_unique(ad_dim, "ad_id")


def orphan_insights(facts: DataFrame, ad_dim: DataFrame, campaign_dim: DataFrame) -> DataFrame:
    """One row per fact and missing parent ('ad' or 'campaign')."""
    keys = ("date_day", "account_id", "campaign_id", "ad_id")
    no_ad = check_relationships(facts, ad_dim, ["ad_id"]).select(*keys, F.lit("ad").alias("missing_parent"))
    no_campaign = check_relationships(facts, campaign_dim, ["campaign_id"]).select(
        *keys, F.lit("campaign").alias("missing_parent"))
    return no_ad.unionByName(no_campaign)


# ---------------------------------------------------------------- the same checks in plain SQL

_RAW_ID_SQL = ", ".join(RAW_ID)

# Raw rows missing a key field, one row per missing field.
MISSING_KEY_INSIGHTS_SQL = "\nUNION ALL\n".join(
    f"SELECT {_RAW_ID_SQL}, '{c}' AS column_name FROM ad_insights WHERE {c} IS NULL"
    for c in ("date", "account_id", "campaign_id", "ad_id"))

# Raw objective values outside the known codes, with row counts.
UNACCEPTED_OBJECTIVES_SQL = f"""
SELECT campaign_objective, CAST(count(*) AS BIGINT) AS row_count FROM ad_insights
WHERE campaign_objective IS NOT NULL AND campaign_objective NOT IN ({", ".join(f"'{k}'" for k in vocab.FACT_OBJECTIVES)})
GROUP BY campaign_objective"""

# Raw rows dated outside 2024-01-01 .. 2025-01-10.
INSIGHT_DATE_OUT_OF_RANGE_SQL = f"""
SELECT {_RAW_ID_SQL} FROM ad_insights WHERE date < DATE '2024-01-01' OR date > DATE '2025-01-10'"""

REACH_EXCEEDS_IMPRESSIONS_SQL = f"""
SELECT {_RAW_ID_SQL}, impressions, reach FROM ad_insights WHERE impressions > 0 AND reach > impressions"""

CLICKS_EXCEED_IMPRESSIONS_SQL = f"""
SELECT {_RAW_ID_SQL}, impressions, clicks FROM ad_insights WHERE impressions > 0 AND clicks > impressions"""

SPEND_WITHOUT_ACTIVITY_SQL = f"""
SELECT {_RAW_ID_SQL}, spend, impressions, clicks FROM ad_insights
WHERE spend > 0 AND impressions = 0 AND clicks = 0"""

# Raw rows whose CTR text is a number outside 0..100.
CTR_OUT_OF_RANGE_SQL = f"""
SELECT * FROM (SELECT {_RAW_ID_SQL}, ctr, {q.parse_double("ctr")} AS ctr_value FROM ad_insights)
WHERE ctr_value < 0 OR ctr_value > 100"""

# Grains delivered more than once: rows and distinct versions ignoring the landing time.
DUPLICATE_INSIGHT_GRAINS_SQL = f"""
WITH counts AS (
  SELECT date, account_id, campaign_id, ad_id, CAST(count(*) AS BIGINT) AS row_count
  FROM ad_insights GROUP BY ALL HAVING count(*) > 1
),
versions AS (
  SELECT date, account_id, campaign_id, ad_id, CAST(count(*) AS BIGINT) AS distinct_versions
  FROM (SELECT DISTINCT * EXCLUDE (synced_at) FROM ad_insights) GROUP BY ALL
)
SELECT c.date, c.account_id, c.campaign_id, c.ad_id, c.row_count, v.distinct_versions
FROM counts c JOIN versions v
  ON c.date IS NOT DISTINCT FROM v.date AND c.account_id IS NOT DISTINCT FROM v.account_id
 AND c.campaign_id IS NOT DISTINCT FROM v.campaign_id AND c.ad_id IS NOT DISTINCT FROM v.ad_id"""

# Ad ids on more than one ad-dimension row.
DUPLICATE_AD_IDS_SQL = f"""WITH dim AS ({AD_DIMENSION_SQL})
SELECT ad_id, CAST(count(*) AS BIGINT) AS row_count FROM dim WHERE ad_id IS NOT NULL GROUP BY ad_id HAVING count(*) > 1"""

# Ad-day facts whose ad or campaign has no dimension row.
ORPHAN_INSIGHTS_SQL = f"""WITH {DAILY_METRICS_SQL_CTES},
ads AS ({AD_DIMENSION_SQL}),
camps AS ({CAMPAIGN_DIMENSION_SQL})
SELECT date_day, account_id, campaign_id, ad_id, 'ad' AS missing_parent FROM daily d
WHERE NOT EXISTS (SELECT 1 FROM ads a WHERE a.ad_id = d.ad_id)
UNION ALL
SELECT date_day, account_id, campaign_id, ad_id, 'campaign' AS missing_parent FROM daily d
WHERE NOT EXISTS (SELECT 1 FROM camps c WHERE c.campaign_id = d.campaign_id)"""
