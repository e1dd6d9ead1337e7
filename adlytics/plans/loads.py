"""Loading the staged insight table: incremental batches, history replay, day backfill,
and the daily refresh of every reporting table.

Incremental rule: before a batch, the bound is the newest staged day; the batch
keeps rows dated after ``bound - lookback_days`` (all rows when the table is
empty), applies every staging rule to those rows alone, and upserts by
``insights_key``.  Tables are published in one step, together with a note of the
batch, so a load that failed half-way has changed nothing and is simply rerun.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from adlytics.functions import sqltext as q
from adlytics.operators import currency, marts, metrics, staging
from adlytics.operators.profiling import utc_day
from adlytics.settings import DEFAULT, Settings
from adlytics.sources import catalogue, writers
from adlytics.sources.readers import Tables

DAY_MICROS = 86_400_000_000

CLUSTER = ("account_id", "campaign_id")


def midnight_after(day: Column) -> Column:
    """Midnight UTC at the end of ``day`` (a date column), independent of the session zone."""
    return F.timestamp_micros((F.unix_date(day).cast("bigint") + 1) * DAY_MICROS)


def sync_day(raw: DataFrame) -> DataFrame:
    """Adds ``_batch``: the UTC landing day, which groups raw rows into load batches."""
    return raw.withColumn("_batch", utc_day("synced_at"))


# ------------------------------------------------------------------ stateful loader

def incremental_slice(spark: SparkSession, raw: DataFrame, table: str, batch_day: dt.date,
                      lookback_days: int = 0) -> tuple[DataFrame, dt.date | None]:
    """Rows of ``raw`` newer than the table's bound less ``lookback_days`` (all rows when nothing
    is stored yet), with that bound: the newest staged day before this batch.

    A batch that runs again, perhaps with rows that landed since, keeps the bound of its first run.
    The bound is a literal, so the filter reaches the scan and prunes date partitions of a partitioned source."""
    noted = catalogue.notes(spark, table)
    if noted.get("batch_day") == batch_day.isoformat() and "bound" in noted:
        bound = dt.date.fromisoformat(noted["bound"]) if noted["bound"] else None
    else:
        bound = spark.table(table).agg(F.max("date_day")).first()[0] if noted else None
    if bound is None:
        return raw, None
    return raw.where(F.col("date") > F.lit(bound - dt.timedelta(days=lookback_days))), bound


def load_batch(spark: SparkSession, batch: DataFrame, table: str, batch_day: dt.date,
               settings: Settings = DEFAULT, lookback_days: int = 0, stamp: Column | None = None) -> DataFrame:
    """Stage one landed batch onto the named table; returns the table.

    ``stamp`` is the load time of its rows, by default the end of the landing day.

    Rows dated after ``bound - lookback_days`` are deduplicated and validated on
    their own; surviving winners replace stored rows with the same key."""
    rows, bound = incremental_slice(spark, batch, table, batch_day, lookback_days)
    stamp, noted = midnight_after(F.lit(batch_day)) if stamp is None else stamp, {"batch_day": batch_day.isoformat(), "bound": str(bound or "")}
    if not catalogue.exists(spark, table):
        return catalogue.publish(staging.staged_insights(rows, settings, stamp, by_day=True), table, "date_day", CLUSTER,
                                 noted=noted, gathered=True)
    days = [str(d) for d, in rows.select("date").where(F.col("date") >= F.lit(settings.start_date)).distinct().collect()]
    return catalogue.upsert(staging.staged_insights(rows, settings, stamp), table, days, noted=noted)


def load_batches(spark: SparkSession, raw: DataFrame, table: str, settings: Settings = DEFAULT,
                 lookback_days: int = 0) -> DataFrame:
    """Load every landing day of ``raw`` in order; returns the table.

    Resumes with the newest batch loaded before, because more rows may have landed on its day."""
    done = catalogue.notes(spark, table).get("batch_day")
    with_day = sync_day(raw)
    days = [d for d, in with_day.select("_batch").distinct().orderBy("_batch").collect()]
    for day in days:
        if done is None or day.isoformat() >= done:
            # Literal times reach the scan, so a batch reads only files that hold its day.
            start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
            landed = raw.where((F.col("synced_at") >= F.lit(start)) & (F.col("synced_at") < F.lit(start + dt.timedelta(days=1))))
            load_batch(spark, landed, table, day, settings, lookback_days)
    return spark.table(table)


def load_history(spark: SparkSession, raw: DataFrame, table: str, settings: Settings = DEFAULT, lookback_days: int = 0,
                 single_batches: int = 2) -> DataFrame:
    """Bring the named table up to date with everything that has landed; returns the table.

    A table that doesn't exist yet gets all landing days but the newest ``single_batches`` in one job; these,
    and on later runs all that landed since, are loaded one by one."""
    if not catalogue.exists(spark, table):
        landed = sync_day(raw).select("_batch").distinct().orderBy(F.desc("_batch")).limit(single_batches + 1).collect()
        if len(landed) > single_batches:
            last = landed[-1][0]
            known = replay_incremental(raw.where(F.col("synced_at") < midnight_after(F.lit(last))), settings, lookback_days)
            catalogue.publish(known, table, "date_day", CLUSTER, gathered=True,
                              noted={"batch_day": (last + dt.timedelta(days=1)).isoformat()})
    return load_batches(spark, raw, table, settings, lookback_days)


# ------------------------------------------------------------------ whole-history replay

def replay_incremental(raw: DataFrame, settings: Settings = DEFAULT, lookback_days: int = 0) -> DataFrame:
    """The staged table that loading ``raw`` batch by batch (by landing day) would leave.

    Computed as one job instead of one job per batch.  Within a batch a grain's
    rows share a date, so the batch winner does not depend on the bound; a batch
    raises the bound to the newest day among its valid winners, so the bound
    before each batch is a running maximum over earlier batches.  A winner is
    loaded when its day is after that bound less the lookback, and a key keeps
    the row of the last batch that loaded it.  Both choices are made where the
    rows of a report day lie together, so rows are shuffled once.
    """
    c = F.col
    scoped = staging.gather_days(staging.scope_raw_insights(sync_day(raw), settings))
    deduped = staging.dedupe_insights(scoped, extra_partition=("_batch",))
    coerced = staging.coerce_insights(deduped, settings, midnight_after(c("_batch")), carry=[c("_batch"), c("_slice")])
    valid = coerced.where(staging.staging_reason(settings).isNull())
    # One row per landing day; bounded by the number of calendar days in the history.
    newest = valid.groupBy("_batch").agg(F.max("date_day").alias("_newest"))
    before = Window.orderBy("_batch").rowsBetween(Window.unboundedPreceding, -1)
    bounds = newest.select("_batch", F.max("_newest").over(before).alias("_bound"))
    loaded = valid.join(F.broadcast(bounds), "_batch", "left").where(
        c("_bound").isNull() | (c("date_day") > F.date_sub(c("_bound"), lookback_days)))
    latest = Window.partitionBy("date_day", "_slice", "insights_key").orderBy(c("_batch").desc())
    return (loaded.withColumn("_rn", F.row_number().over(latest)).where(c("_rn") == 1)
            .select(*staging.STAGED_COLUMNS))


# ------------------------------------------------------------------ backfill by report day

def backfill_by_day(spark: SparkSession, raw: DataFrame, path: str, settings: Settings = DEFAULT,
                    parallel_days: int = 4) -> None:
    """Write the staged table one report day per step, resumably.

    Each step stages all raw rows of one day and replaces exactly that day's
    partition folder, then leaves a marker.  Up to ``parallel_days`` days run as
    concurrent Spark jobs, on a copy of the rows with a folder per day, so that no step
    searches the whole input.  A restart resumes after the newest day up to which
    every day is marked; a day rewritten on restart is replaced, never duplicated.
    """
    log = f"{path.rstrip('/')}_days_done"
    days = [r[0] for r in raw.where(F.col("date").isNotNull()).select("date").distinct().orderBy("date").collect()]
    marked = writers.done_markers(spark, log)
    resume_after = None
    for d in days:
        if d.isoformat() not in marked:
            break
        resume_after = d
    todo = [d for d in days if resume_after is None or d > resume_after]
    probe = staging.staged_insights(raw.limit(0), settings)
    writers.check_schema(spark, probe, path, "date_day")

    with writers.scratch_folder(spark, "report_days") as split:
        if any(d >= settings.start_date for d in todo):
            writers.write_table(raw.where(F.col("date") >= F.lit(max(todo[0], settings.start_date))), split, "date")

        def step(day: dt.date) -> dt.date:
            if day >= settings.start_date:
                rows = spark.read.schema(raw.drop("date").schema).parquet(f"{split}/date={day.isoformat()}")
                staged = staging.staged_insights(rows.withColumn("date", F.lit(day)), settings)
                writers.write_partition(staged, path, "date_day", day.isoformat(), CLUSTER)
            writers.mark_done(spark, log, day.isoformat())
            return day

        with ThreadPoolExecutor(max_workers=max(1, parallel_days)) as pool:
            for _ in pool.map(step, todo):
                pass


# ------------------------------------------------------------------ daily refresh

MART_LAYOUT = {
    "base_spend": ("date_day", ()),
    "ad_performance_daily": ("date_day", ("account_id", "campaign_id")),
    "campaign_summary": ("date_day", ("account_id", "campaign_id")),
    "audience_metrics": ("date_day", ("audience_type",)),
}


def refresh_reporting_tables(spark: SparkSession, source: str, database: str,
                             settings: Settings = DEFAULT) -> DataFrame:
    """Stage new insights, rebuild dimensions and marts, and publish every table in ``database``.

    ``source`` is the folder or the database of the raw exports.  The rate table is written first.  Ad-day
    metrics are written once and the three marts read that table, so staging and conversion run once.  Each
    table is replaced in one step, so readers always find a complete one, and a stopped refresh is completed by
    the next.  Returns (table_name, row_count) per table, counted while it was written."""
    tables = Tables(spark, source)
    counts: dict[str, Observation] = {}

    def publish(name: str, df: DataFrame, partition_by=None, cluster_by=(), gathered=False):
        counts[name] = Observation()
        return catalogue.publish(df, f"{database}.{name}", partition_by, cluster_by, gathered=gathered, counted=counts[name])

    # The cleaned rate lookup is written first; it is an input of the tables, not one of them.
    rates = catalogue.publish(currency.forward_fill_rates(tables.rates()), f"{database}.filled_rates")
    # Every published table carries the time of this load.
    stamp = staging.loaded_at(settings)
    staged = load_batch(
        spark, tables.insights, f"{database}.staged_insights", dt.datetime.now(dt.timezone.utc).date(), settings, stamp=stamp)
    publish("campaign_dimension", staging.campaign_dimension(tables.raw("campaign_snapshots"), settings)
            .select(*staging.CAMPAIGN_DIMENSION_COLUMNS).withColumn("_loaded_at", stamp))
    publish("ad_dimension", staging.ad_dimension(tables.raw("ad_snapshots"), settings).withColumn("_loaded_at", stamp))
    normalized = publish("currency_normalized", currency.currency_normalized(staged, rates, settings), "date_day", CLUSTER,
                         gathered=True)
    daily = publish("daily_metrics", metrics.daily_metrics(normalized, settings), "date_day", CLUSTER, gathered=True)
    publish("base_spend", marts.base_spend(daily), *MART_LAYOUT["base_spend"], gathered=True)
    publish("ad_performance_daily", marts.ad_performance_daily(daily), *MART_LAYOUT["ad_performance_daily"], gathered=True)
    publish("campaign_summary", marts.campaign_summary(daily), *MART_LAYOUT["campaign_summary"])
    publish("audience_metrics", marts.audience_metrics(tables.raw("audience_demographics"),
                                                      tables.raw("audience_locations"), settings),
            *MART_LAYOUT["audience_metrics"])
    others = spark.createDataFrame([(name, rows.get.get("rows", 0)) for name, rows in counts.items()],
                                   "table_name string, row_count bigint")
    # A batch may have written some days of the staged table only, so its rows are counted in the table.
    return staged.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("staged_insights").alias("table_name"), "row_count").unionByName(others)


# ------------------------------------------------------------------ the replay in plain SQL

def _replay_sql(lookback_days: int) -> str:
    """The staged table left by loading ad_insights batch by batch (UTC landing day), with a
    ``lookback_days`` reprocessing window, as one SQL statement."""
    return f"""WITH batched AS (
  SELECT *, CAST(synced_at AT TIME ZONE 'UTC' AS DATE) AS batch FROM ad_insights
  WHERE date IS NOT NULL AND account_id IS NOT NULL AND campaign_id IS NOT NULL AND ad_id IS NOT NULL
    AND date >= {q.START_DATE}
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY batch, date, account_id, campaign_id, ad_id
    ORDER BY coalesce(spend, 0) DESC, coalesce(impressions, 0) DESC, ad_name DESC NULLS LAST,
             synced_at DESC NULLS LAST, {", ".join(f"{c} DESC NULLS LAST" for c in staging.TIEBREAK)}) AS rn
  FROM batched
),
coerced AS ({staging._COERCED_SELECT_SQL}, batch FROM ranked WHERE rn = 1),
valid AS (SELECT * FROM coerced WHERE ({staging._STAGING_REASON_SQL}) IS NULL),
bounds AS (
  SELECT batch, max(newest) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS bound
  FROM (SELECT batch, max(date_day) AS newest FROM valid GROUP BY batch)
),
loaded AS (
  SELECT v.* FROM valid v JOIN bounds b ON v.batch = b.batch
  WHERE b.bound IS NULL OR v.date_day > b.bound - INTERVAL {lookback_days} DAY
)
SELECT * EXCLUDE (batch, _loaded_at),
  CAST(batch + INTERVAL 1 DAY AS TIMESTAMP) AT TIME ZONE 'UTC' AS _loaded_at
FROM loaded QUALIFY row_number() OVER (PARTITION BY insights_key ORDER BY batch DESC) = 1"""


# Staged table after loading every landing day in order, strict bound.
INCREMENTAL_INSIGHTS_LOAD_SQL = _replay_sql(0)

# The same with a three-day lookback.
INCREMENTAL_INSIGHTS_LOAD_LOOKBACK_SQL = _replay_sql(3)


def _count_sql(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})"


# Row counts of the nine tables a refresh writes onto an empty store.
REFRESH_REPORTING_TABLES_SQL = "\nUNION ALL\n".join(_count_sql(n, s) for n, s in (
    ("staged_insights", staging.STAGED_INSIGHTS_SQL),
    ("campaign_dimension", staging.CAMPAIGN_DIMENSION_SQL),
    ("ad_dimension", staging.AD_DIMENSION_SQL),
    ("currency_normalized", currency.CURRENCY_NORMALIZED_SQL),
    ("daily_metrics", metrics.DAILY_METRICS_SQL),
    ("base_spend", marts.BASE_SPEND_SQL),
    ("ad_performance_daily", marts.AD_PERFORMANCE_DAILY_SQL),
    ("campaign_summary", marts.CAMPAIGN_SUMMARY_SQL),
    ("audience_metrics", marts.AUDIENCE_METRICS_SQL),
))
