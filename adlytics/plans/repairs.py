"""Bringing stored tables up to date by rewriting only the report days whose rows differ.

Both jobs first narrow the days down cheaply, then compare rows by key on these days alone, and replace the days
that differ in one step.  The report of differences is stored before anything is replaced.  A job that stops
before the replacement finds the same differences when it runs again."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.functions.numeric import MONEY_DECIMAL, round_half_away
from adlytics.operators import currency, marts, metrics, staging
from adlytics.plans.loads import CLUSTER, INCREMENTAL_INSIGHTS_LOAD_SQL, MART_LAYOUT
from adlytics.settings import DEFAULT, Settings
from adlytics.sources import catalogue
from adlytics.sources.writers import stored


def _on_days(column: str, days: Sequence[dt.date]) -> Column:
    return F.col(column).isin(list(days)) if days else F.lit(False)


def day_differences(before: DataFrame, after: DataFrame, compared: Sequence[str], amount: str) -> DataFrame:
    """Per ``date_day`` with any difference: ``rows_before, rows_after, added_rows, removed_rows, changed_rows, change``.

    A row is changed when both sides have its ``insights_key`` and any ``compared`` column differs; ``change`` is
    the sum of ``amount`` after less that before."""
    side = lambda df, name: df.select("date_day", "insights_key", F.struct(*compared).alias(name),
                                      F.col(amount).cast(MONEY_DECIMAL).alias(f"{name}_amount"))
    both = side(before, "old").join(side(after, "new"), ["date_day", "insights_key"], "full")
    old, new = F.col("old").isNotNull(), F.col("new").isNotNull()
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    return both.groupBy("date_day").agg(
        F.count_if(old).alias("rows_before"), F.count_if(new).alias("rows_after"),
        F.count_if(~old).alias("added_rows"), F.count_if(~new).alias("removed_rows"),
        F.count_if(old & new & (F.col("old") != F.col("new"))).alias("changed_rows"),
        (total("new_amount") - total("old_amount")).cast("double").alias("change"),
    ).where("added_rows + removed_rows + changed_rows > 0")


# ------------------------------------------------------------------ staged insights against their source

REPAIRED = ("spend", "impressions", "ad_name")


def _differing_days(one: DataFrame, other: DataFrame) -> list[dt.date]:
    """Days on which the two staged tables differ, by an order-free hash of each day's rows."""
    digest = lambda df, name: df.groupBy("date_day").agg(F.struct(
        F.count(F.lit(1)), F.bit_xor(F.xxhash64("insights_key", *REPAIRED))).alias(name))
    both = digest(one, "one").join(digest(other, "other"), "date_day", "full")
    return [d for d, in both.where(~F.col("one").eqNullSafe(F.col("other"))).select("date_day").collect()]


def repair_staged_insights(spark: SparkSession, raw: DataFrame, table: str, settings: Settings = DEFAULT) -> DataFrame:
    """Replace the days on which the named staged table differs from its source; returns the differences found.

    Incremental loads skip late rows and restatements of days already staged; this job brings them in.  Columns:
    ``date_day, stored_rows, source_rows, missing_rows, obsolete_rows, changed_rows, spend_change``.  A second run
    returns no rows."""
    source = stored(staging.staged_insights(raw, settings, by_day=True), "source")
    days = _differing_days(spark.table(table), source)
    source = source.where(_on_days("date_day", days))
    found = stored(day_differences(spark.table(table).where(_on_days("date_day", days)), source, REPAIRED, "spend").select(
        "date_day", F.col("rows_before").alias("stored_rows"), F.col("rows_after").alias("source_rows"),
        F.col("added_rows").alias("missing_rows"), F.col("removed_rows").alias("obsolete_rows"), "changed_rows",
        F.col("change").alias("spend_change")), "repair")
    wrong = [d for d, in found.select("date_day").collect()]
    if wrong:
        catalogue.publish(source.where(_on_days("date_day", wrong)), table, "date_day", CLUSTER, map(str, wrong), gathered=True,
                          noted={k: v for k, v in catalogue.notes(spark, table).items() if k != "version"})
    return found


# Days on which the incrementally loaded table differs from the source, with the differences.
STAGED_INSIGHTS_REPAIR_SQL = f"""
WITH stored AS ({INCREMENTAL_INSIGHTS_LOAD_SQL}),
source AS ({staging.STAGED_INSIGHTS_SQL}),
matched AS (
  SELECT coalesce(s.date_day, t.date_day) AS date_day, t.insights_key IS NOT NULL AS is_stored,
    s.insights_key IS NOT NULL AS is_source, t.spend AS old_spend, s.spend AS new_spend,
    t.spend <> s.spend OR t.impressions <> s.impressions OR t.ad_name <> s.ad_name AS differs
  FROM source s FULL JOIN stored t ON s.insights_key = t.insights_key
)
SELECT date_day, count(*) FILTER (is_stored) AS stored_rows, count(*) FILTER (is_source) AS source_rows,
  count(*) FILTER (NOT is_stored) AS missing_rows, count(*) FILTER (NOT is_source) AS obsolete_rows,
  count(*) FILTER (differs) AS changed_rows,
  CAST(coalesce(sum(CAST(new_spend AS DECIMAL(38,9))), 0) - coalesce(sum(CAST(old_spend AS DECIMAL(38,9))), 0) AS DOUBLE)
    AS spend_change
FROM matched GROUP BY date_day HAVING missing_rows + obsolete_rows + changed_rows > 0"""


# ------------------------------------------------------------------ reporting tables after late rows and rates

def _landings(raw: DataFrame) -> DataFrame:
    """Rows and newest landing (microseconds) per report day and currency: all that the choice of days needs to know."""
    return raw.where("synced_at is not null").groupBy("date", "account_currency").agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.unix_micros("synced_at")).alias("landed"))


def _rate_days(landings: DataFrame, old: DataFrame, new: DataFrame, settings: Settings) -> DataFrame:
    """Days on which some currency in use has another exchange rate than before."""
    used = landings.select(F.col("date").alias("date_day"), F.coalesce("account_currency", F.lit("USD")).alias("account_currency")).where(
        "date_day is not null").distinct()
    rated = lambda filled, name: currency.attach_rates(used, filled, settings).select(
        "date_day", "account_currency", F.struct("exchange_rate", "exchange_rate_date", "exchange_rate_quality_flag").alias(name))
    both = rated(old, "old").join(rated(new, "new"), ["date_day", "account_currency"])
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select("date_day")


def refresh_changed_days(spark: SparkSession, raw: DataFrame, rates: DataFrame, database: str,
                         settings: Settings = DEFAULT) -> DataFrame:
    """Bring the ad-day metrics and the three spend marts in ``database`` up to date; returns the changed days.

    Only days with rows that landed since the last run, or with another exchange rate, are computed again; only
    those whose figures changed are replaced.  Missing tables, and metrics from another job, are compared on all
    days.  Columns: ``date_day, rows_before, rows_after, added_rows, removed_rows, changed_rows, spend_usd_change``."""
    name = lambda table: f"{database}.{table}"
    landings = stored(_landings(raw), "landings")
    landed = landings.agg(F.max("landed")).first()[0]
    raw = raw.where(F.col("synced_at") <= F.timestamp_micros(F.lit(landed or 0)))  # rows that land from now on are for the next run
    filled = stored(currency.forward_fill_rates(rates), "rates")
    known, has_metrics = catalogue.notes(spark, name("daily_metrics")).get("landed"), catalogue.exists(spark, name("daily_metrics"))
    days = None
    if known is not None and catalogue.exists(spark, name("filled_rates")):
        late = landings.where(F.col("landed") > int(known)).select(F.col("date").alias("date_day")).where("date_day is not null")
        days = [d for d, in late.union(_rate_days(landings, spark.table(name("filled_rates")), filled, settings)).distinct().collect()]
        raw, landings = raw.where(_on_days("date", days)), landings.where(_on_days("date", days))
    day_rows = landings.where(F.col("date") >= F.lit(settings.start_date)).groupBy("date").agg(F.sum("rows").alias("count"))
    daily = metrics.daily_metrics(currency.currency_normalized(
        staging.staged_insights(raw, settings, by_day=True, day_rows=day_rows), filled, settings), settings)
    # Written once, as the next version of the metrics table: compared first, then read by the marts, then shown.
    version = catalogue.write_version(daily, name("daily_metrics"), "date_day", CLUSTER, gathered=True)
    after = spark.read.schema(daily.schema).parquet(version).select(*daily.columns)
    before = spark.table(name("daily_metrics")) if has_metrics else after.limit(0)
    if days is not None:
        before = before.where(_on_days("date_day", days))
    found = stored(day_differences(before, after, ("ad_name", "impressions", "spend", "exchange_rate", "exchange_rate_date"),
                                    "spend_usd").select("date_day", "rows_before", "rows_after", "added_rows", "removed_rows", "changed_rows",
                                                        round_half_away("change", 4).alias("spend_usd_change")), "changes")
    changed = [d for d, in found.select("date_day").collect()]
    fresh, replaced = after.where(_on_days("date_day", changed)), [*map(str, changed)]
    # The metrics and the rates come last: until they are replaced, another run finds the same changes.
    if changed:
        for table, build in (("base_spend", marts.base_spend), ("ad_performance_daily", marts.ad_performance_daily),
                             ("campaign_summary", marts.campaign_summary)):
            partition_by, cluster_by = MART_LAYOUT[table]
            catalogue.publish(build(fresh), name(table), partition_by, cluster_by, replaced, gathered=table != "campaign_summary")
    catalogue.show_version(spark, version, daily.schema, name("daily_metrics"), "date_day", replaced, {"landed": str(landed or 0)})
    catalogue.publish(filled, name("filled_rates"))
    return found
