"""Currency: rate cleansing, as-of rate lookup, currency validation, US-dollar amounts.

The rate table is small and does not grow with the facts, so the as-of lookup
is an equi-join against a per-currency, per-day rate grid (see ``attach_rates``),
broadcast when the grid's checked row count allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlytics.functions import vocab
from adlytics.functions.text import strip_ws, upper_code
from adlytics.functions import sqltext as q
from adlytics.operators.staging import STAGED_INSIGHTS_SQL_CTES
from adlytics.functions.numeric import exact_sum
from adlytics.settings import DEFAULT, Settings

RATE_COLUMNS = ("currency_code", "exchange_rate_date", "usd_exchange_rate", "exchange_rate_source",
                "filled_exchange_rate")
MONEY = ("spend", "conversion_value", "cost_per_click", "cost_per_mille", "cost_per_conversion")

NORMALIZED_COLUMNS = (
    "insights_key", "date_day", "account_id", "account_name", "campaign_id", "campaign_name",
    "campaign_objective", "campaign_status", "ad_id", "ad_name", "account_currency", "impressions",
    "clicks", "spend", "reach", "frequency", "conversions", "conversion_value", "cost_per_click",
    "cost_per_mille", "click_through_rate", "cost_per_conversion", "return_on_ad_spend",
    "data_quality_flag", "currency_validation_flag", "enhanced_data_quality_flag", "exchange_rate",
    "exchange_rate_date", "exchange_rate_source", "exchange_rate_quality_flag",
    *[f"{m}_original_currency" for m in MONEY], *[f"{m}_usd" for m in MONEY], "_loaded_at",
)


def forward_fill_rates(rates: DataFrame) -> DataFrame:
    """One rate per (upper-trimmed code, day), with the last known rate carried over gaps.

    A day's rate is its highest non-NULL rate (source: that row's, ties and
    all-NULL days the smallest).  ``filled_exchange_rate`` is the latest non-NULL
    rate of the code on or before the day.  No days are added.
    """
    c = F.col
    pick = F.min(F.struct(
        c("usd_exchange_rate").isNull().alias("k0"),
        (-c("usd_exchange_rate")).alias("k1"),
        c("exchange_rate_source").alias("k2"),
        c("usd_exchange_rate").alias("rate"),
    ))
    daily = (
        rates.withColumn("currency_code", upper_code(c("currency_code")))
        .groupBy("currency_code", "exchange_rate_date")
        .agg(pick.alias("_pick"))
        .select("currency_code", "exchange_rate_date",
                c("_pick.rate").alias("usd_exchange_rate"), c("_pick.k2").alias("exchange_rate_source"))
    )
    w = (Window.partitionBy("currency_code").orderBy("exchange_rate_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("filled_exchange_rate", F.last("usd_exchange_rate", ignorenulls=True).over(w))


#: Copies of the last day's rates among which later facts are spread where rates are joined by a shuffle.
LAST_RATE_COPIES = 64


def rate_ranges(filled: DataFrame) -> DataFrame:
    """Each rate row with the day its validity ends (the code's next rate day, exclusive)."""
    w = Window.partitionBy("currency_code").orderBy("exchange_rate_date")
    return filled.withColumn("_valid_to", F.lead("exchange_rate_date").over(w))


def attach_rates(facts: DataFrame, filled: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Left as-of join: each fact takes its currency's latest rate row on or before its day.

    Adds ``exchange_rate`` (own rate, else filled, else 1.0), the rate row's day
    and source, and ``exchange_rate_quality_flag``.

    Each rate row's validity range is expanded to one row per currency and day,
    up to the last rate day of the file, and facts join on (currency, day) with
    their day clamped to that last day, so every fact finds at most one row by
    hash lookup.  The grid has one row per currency and calendar day, which does
    not grow with the facts; it is broadcast when its row count, computed first
    from the ranges, is within ``settings.broadcast_rate_rows``, and otherwise
    joined by a shuffle on (currency, day), which spreads evenly over days.  Facts
    after the last rate day all need that day's rate; in the shuffle they are spread
    over ``LAST_RATE_COPIES`` copies of it.
    """
    ranges = rate_ranges(filled)
    # One small action on the rate table: the last rate day and the grid's row count
    # (each currency spans from its first rate day to the last rate day of the file).
    per_code = ranges.groupBy("currency_code").agg(F.min("exchange_rate_date").alias("_first"),
                                                   F.max("exchange_rate_date").alias("_last"))
    last_day, codes, first_days = per_code.agg(
        F.max("_last"), F.count(F.lit(1)), F.sum(F.unix_date(F.col("_first")))).first()
    f = facts.alias("f")
    code = F.upper(strip_ws(F.col("f.account_currency")))
    if last_day is None:
        return f.select("f.*", F.lit(1.0).alias("exchange_rate"),
                        F.lit(None).cast("date").alias("exchange_rate_date"),
                        F.lit(None).cast("string").alias("exchange_rate_source"),
                        F.when(F.col("f.account_currency") == "USD", F.lit("No Conversion Needed"))
                        .otherwise(F.lit("No Rate Available")).alias("exchange_rate_quality_flag"))
    grid_rows = codes * (last_day.toordinal() - 719_162 + 1) - first_days
    span_end = F.coalesce(F.date_sub(F.col("_valid_to"), 1), F.lit(last_day))
    grid = ranges.select(
        F.col("currency_code").alias("_code"), "exchange_rate_date", "usd_exchange_rate", "exchange_rate_source",
        "filled_exchange_rate", F.explode(F.sequence(F.col("exchange_rate_date"), span_end)).alias("_day"))
    key_day = F.least(F.col("f.date_day"), F.lit(last_day))
    if grid_rows <= settings.broadcast_rate_rows:
        r = F.broadcast(grid).alias("r")
        same_rate = (code == F.col("r._code")) & (key_day == F.col("r._day"))
    else:
        copies = F.when(F.col("_day") == F.lit(last_day), F.sequence(F.lit(0), F.lit(LAST_RATE_COPIES - 1)))
        r = grid.withColumn("_copy", F.explode(F.coalesce(copies, F.array(F.lit(0))))).alias("r")
        spread = F.xxhash64(*[f"f.{k}" for k in ("date_day", "account_id", "ad_id") if k in facts.columns])
        copy = F.when(F.col("f.date_day") >= F.lit(last_day), F.pmod(spread, F.lit(LAST_RATE_COPIES)).cast("int")).otherwise(0)
        same_rate = (code == F.col("r._code")) & (key_day == F.col("r._day")) & (copy == F.col("r._copy"))
    joined = f.join(r, same_rate, "left")
    rate = F.col("r.usd_exchange_rate")
    filled_rate = F.col("r.filled_exchange_rate")
    return joined.select(
        "f.*",
        F.coalesce(rate, filled_rate, F.lit(1.0)).alias("exchange_rate"),
        F.col("r.exchange_rate_date"),
        F.col("r.exchange_rate_source"),
        F.when(F.col("f.account_currency") == "USD", F.lit("No Conversion Needed"))
        .when(rate.isNotNull(), F.lit("Direct Rate Match"))
        .when(filled_rate.isNotNull(), F.lit("Forward Filled Rate"))
        .otherwise(F.lit("No Rate Available")).alias("exchange_rate_quality_flag"),
    )


def validate_currency(df: DataFrame) -> DataFrame:
    """Adds ``currency_validation_flag`` and the combined ``enhanced_data_quality_flag``."""
    cur = F.col("account_currency")
    bad_len = F.length(strip_ws(cur)) != 3
    unsupported = ~F.upper(cur).isin(*vocab.SUPPORTED_CURRENCIES)
    return df.withColumns({
        "currency_validation_flag": F.when(cur.isNull(), F.lit("Missing Currency"))
        .when(bad_len, F.lit("Invalid Currency Code"))
        .when(unsupported, F.lit("Unsupported Currency"))
        .otherwise(F.lit("Valid Currency")),
        "enhanced_data_quality_flag": F.when(cur.isNull(), F.lit("Invalid - Missing Currency"))
        .when(bad_len, F.lit("Invalid - Bad Currency Code"))
        .when(unsupported, F.lit("Invalid - Unsupported Currency"))
        .when(F.col("exchange_rate_quality_flag") == "No Rate Available", F.lit("Invalid - No Exchange Rate"))
        .otherwise(F.lit("Valid")),
    })


def convert_to_usd(df: DataFrame) -> DataFrame:
    """Copies money to ``*_original_currency`` and adds ``*_usd`` = amount / rate (rate > 0)."""
    usd = F.col("account_currency") == "USD"
    rate = F.col("exchange_rate")
    cols = {f"{m}_original_currency": F.col(m) for m in MONEY}
    cols.update({
        f"{m}_usd": F.when(usd, F.col(m)).when(rate.isNotNull() & (rate > 0), F.col(m) / rate)
        for m in MONEY
    })
    return df.withColumns(cols)


def rate_checked(staged: DataFrame, filled: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Staged rows with rate lookup, flags and USD amounts, before the validity filter."""
    return convert_to_usd(validate_currency(attach_rates(staged, filled, settings)))


def currency_normalized(staged: DataFrame, filled: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Staged rows with a valid currency and rate, with US-dollar amounts.  Nothing is rounded."""
    checked = rate_checked(staged, filled, settings)
    return checked.where(F.col("enhanced_data_quality_flag") == "Valid").select(*NORMALIZED_COLUMNS)


def currency_rate_gaps(staged: DataFrame, filled: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Staged rows and spend lost per day and currency to an invalid code or missing rate."""
    checked = attach_rates(staged, filled, settings).transform(validate_currency)
    return (
        checked.where(F.col("enhanced_data_quality_flag") != "Valid")
        .groupBy("date_day", "account_currency", "enhanced_data_quality_flag")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("account_id").alias("accounts"),
             exact_sum("spend").alias("spend"))
    )


# ---------------------------------------------------------------- the same tables in plain SQL


_FILLED_RATES_CTES = f"""
rate_rows AS (
  SELECT upper({q.strip("currency_code")}) AS currency_code, date AS exchange_rate_date,
         usd_exchange_rate, source AS exchange_rate_source
  FROM exchange_rates
),
rate_days AS (
  SELECT currency_code, exchange_rate_date, usd_exchange_rate, exchange_rate_source FROM rate_rows
  QUALIFY row_number() OVER (PARTITION BY currency_code, exchange_rate_date
                             ORDER BY usd_exchange_rate DESC NULLS LAST, exchange_rate_source) = 1
),
filled_rates AS (
  SELECT *, last_value(usd_exchange_rate IGNORE NULLS) OVER (
    PARTITION BY currency_code ORDER BY exchange_rate_date
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled_exchange_rate
  FROM rate_days
)"""

# One rate per currency and day, the last known rate carried over gaps.
FORWARD_FILLED_RATES_SQL = f"WITH {_FILLED_RATES_CTES}\nSELECT * FROM filled_rates"

# Staged rows with the as-of rate (an ASOF join), currency checks and US-dollar amounts.
CURRENCY_NORMALIZED_SQL_CTES = f"""{STAGED_INSIGHTS_SQL_CTES},
{_FILLED_RATES_CTES},
with_rates AS (
  SELECT s.*, coalesce(r.usd_exchange_rate, r.filled_exchange_rate, 1.0) AS exchange_rate,
    r.exchange_rate_date, r.exchange_rate_source,
    CASE WHEN s.account_currency = 'USD' THEN 'No Conversion Needed'
         WHEN r.usd_exchange_rate IS NOT NULL THEN 'Direct Rate Match'
         WHEN r.filled_exchange_rate IS NOT NULL THEN 'Forward Filled Rate'
         ELSE 'No Rate Available' END AS exchange_rate_quality_flag
  FROM staged s ASOF LEFT JOIN filled_rates r
    ON s.account_currency = r.currency_code AND s.date_day >= r.exchange_rate_date
),
checked AS (
  SELECT *,
    CASE WHEN account_currency IS NULL THEN 'Missing Currency'
         WHEN length({q.strip("account_currency")}) <> 3 THEN 'Invalid Currency Code'
         WHEN upper(account_currency) NOT IN ({q.currency_list()}) THEN 'Unsupported Currency'
         ELSE 'Valid Currency' END AS currency_validation_flag,
    CASE WHEN account_currency IS NULL THEN 'Invalid - Missing Currency'
         WHEN length({q.strip("account_currency")}) <> 3 THEN 'Invalid - Bad Currency Code'
         WHEN upper(account_currency) NOT IN ({q.currency_list()}) THEN 'Invalid - Unsupported Currency'
         WHEN exchange_rate_quality_flag = 'No Rate Available' THEN 'Invalid - No Exchange Rate'
         ELSE 'Valid' END AS enhanced_data_quality_flag
  FROM with_rates
),
normalized AS (
  SELECT *,
    {", ".join(f"{m} AS {m}_original_currency" for m in MONEY)},
    {", ".join(f"CASE WHEN account_currency = 'USD' THEN {m} WHEN exchange_rate > 0 THEN {m} / exchange_rate END AS {m}_usd" for m in MONEY)}
  FROM checked WHERE enhanced_data_quality_flag = 'Valid'
)"""

CURRENCY_NORMALIZED_SQL = f"WITH {CURRENCY_NORMALIZED_SQL_CTES}\nSELECT * FROM normalized"

# Staged rows lost per day, currency and reason to an invalid code or a missing rate.
CURRENCY_RATE_GAPS_SQL = f"""WITH {CURRENCY_NORMALIZED_SQL_CTES}
SELECT date_day, account_currency, enhanced_data_quality_flag, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT account_id) AS BIGINT) AS accounts, {q.exact_sum("spend")} AS spend
FROM checked WHERE enhanced_data_quality_flag <> 'Valid' GROUP BY ALL"""
