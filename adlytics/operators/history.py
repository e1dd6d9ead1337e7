"""Dated history of campaigns: one row per period in which name, status and budgets stayed the same."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlytics.functions import sqltext as q
from adlytics.functions.expressions import standardize_status
from adlytics.functions.vocab import UNKNOWN_STATUS
from adlytics.operators.staging import require_keys
from adlytics.sources import catalogue

CAMPAIGN = ("account_id", "campaign_id")
TRACKED = ("campaign_name", "campaign_status", "campaign_daily_budget", "campaign_lifetime_budget")


def _daily_values(snapshots: DataFrame) -> DataFrame:
    """One row per campaign and snapshot date with each tracked value, NULL where the date has none."""
    status = F.coalesce(F.max("campaign_effective_status"), F.max("campaign_configured_status"))
    return require_keys(snapshots, CAMPAIGN).where("date is not null").groupBy(*CAMPAIGN, F.col("date").alias("valid_from")).agg(
        F.max("campaign").alias("campaign_name"),
        F.when(status.isNotNull(), standardize_status(status)).alias("campaign_status"),
        F.max("campaign_daily_budget").alias("campaign_daily_budget"),
        F.max("campaign_lifetime_budget").alias("campaign_lifetime_budget"))


def _periods(values: DataFrame) -> DataFrame:
    """Dated values of each campaign to periods; a value lasts until another one is known."""
    by_date = Window.partitionBy(*CAMPAIGN).orderBy("valid_from")
    known = values.select(*CAMPAIGN, "valid_from", *(F.last(t, ignorenulls=True).over(by_date).alias(t) for t in TRACKED))
    known = known.fillna(UNKNOWN_STATUS, ["campaign_status"])
    now = F.struct(*TRACKED)
    changed = known.withColumn("_before", F.lag(now).over(by_date)).where(~now.eqNullSafe(F.col("_before")))
    ends = F.lead("valid_from").over(by_date)
    return changed.select(*CAMPAIGN, "valid_from", F.date_sub(ends, 1).alias("valid_to"), *TRACKED, ends.isNull().alias("is_current"))


def campaign_change_history(snapshots: DataFrame) -> DataFrame:
    """The periods of every campaign over all snapshot dates; the last one of each is open."""
    return _periods(_daily_values(snapshots))


def extend_campaign_history(spark: SparkSession, snapshots: DataFrame, table: str) -> DataFrame:
    """Add snapshot dates newer than those in the named history table; returns the table.

    Open periods go on or are closed; closed ones stay.  The result is that of all dates at once.  A table that
    doesn't exist yet gets every date."""
    through = catalogue.notes(spark, table).get("through")
    newest = snapshots.agg(F.max("date")).first()[0]
    if through is None:
        history = campaign_change_history(snapshots)
    else:
        stored = spark.table(table)
        new = snapshots.where(F.col("date") > F.lit(dt.date.fromisoformat(through)))
        # An open period stands for all dates before the new ones.
        going_on = stored.where("is_current").select(*CAMPAIGN, "valid_from", *TRACKED)
        history = stored.where("not is_current").unionByName(_periods(going_on.unionByName(_daily_values(new))))
    noted = max(filter(None, (through, newest and newest.isoformat())), default=None)
    return catalogue.publish(history, table, noted={"through": noted} if noted else {})


# Campaign periods, from all snapshot dates.
CAMPAIGN_CHANGE_HISTORY_SQL = f"""
WITH dated AS (
  SELECT account_id, campaign_id, date, max(campaign) AS n, max(campaign_daily_budget) AS d, max(campaign_lifetime_budget) AS l,
    coalesce(max(campaign_effective_status), max(campaign_configured_status)) AS s
  FROM campaign_snapshots
  WHERE account_id <> '' AND campaign_id <> '' AND date IS NOT NULL GROUP BY ALL
),
known AS (
  SELECT account_id, campaign_id, date, last_value(n IGNORE NULLS) OVER w AS campaign_name,
    {q.status_class("last_value(s IGNORE NULLS) OVER w")} AS campaign_status,
    last_value(d IGNORE NULLS) OVER w AS campaign_daily_budget, last_value(l IGNORE NULLS) OVER w AS campaign_lifetime_budget
  FROM dated WINDOW w AS (PARTITION BY account_id, campaign_id ORDER BY date)
),
marked AS (
  SELECT *, row({", ".join(TRACKED)}) IS DISTINCT FROM lag(row({", ".join(TRACKED)})) OVER (
    PARTITION BY account_id, campaign_id ORDER BY date) AS starts
  FROM known
)
SELECT account_id, campaign_id, date AS valid_from,
  CAST(lead(date) OVER w - INTERVAL 1 DAY AS DATE) AS valid_to, {", ".join(TRACKED)}, lead(date) OVER w IS NULL AS is_current
FROM marked WHERE starts WINDOW w AS (PARTITION BY account_id, campaign_id ORDER BY date)"""
