"""Structured Streaming jobs over landed insight files.

Per-grain state lives in Spark's state store: a streaming aggregation keeps, for
each (date, account, campaign, ad), the best row seen so far under the staging
order (``max`` of an ordering struct, which is commutative, so the result does
not depend on how rows are split into micro-batches).  No watermark is set:
late rows and restatements of any age still replace an earlier winner.  Each
micro-batch receives only the grains whose winner changed and upserts them into
the published table; grains whose new winner fails a staging rule are removed.
Progress and state are checkpointed under the shared checkpoint folder, so a
restarted query resumes without losing or double-counting rows.  State grows with
the grains, so it is kept in RocksDB: on disk, with a bounded share of memory.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlytics.operators import currency, marts, metrics, staging
from adlytics.operators.profiling import utc_day
from adlytics.settings import DEFAULT, Settings
from adlytics.sources import writers
from adlytics.sources.schemas import AD_INSIGHTS

PAYLOAD = [f.name for f in AD_INSIGHTS.fields]

#: State on each executor's disk; all its stores together hold at most ``maxMemoryUsageMB`` in memory.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "150",
}

#: Rows of a landed file at most, so that a micro-batch of so many files stays as small when more rows land.
ROWS_A_FILE = 20_000


@contextmanager
def state_on_disk(spark: SparkSession):
    """Queries started inside keep their state on disk; the session's own settings return afterwards."""
    with writers.session_settings(spark, STATE_ON_DISK):
        yield


def land_by_sync_day(raw: DataFrame, landing: str) -> None:
    """Write raw rows as files per UTC landing day, the shape a connector delivers."""
    raw.withColumn("sync_day", utc_day("synced_at")).hint("rebalance", "sync_day").write.mode("overwrite").option(
        "maxRecordsPerFile", ROWS_A_FILE).partitionBy("sync_day").parquet(landing)


def read_landing(spark: SparkSession, landing: str, files_per_trigger: int = 64) -> DataFrame:
    schema = T.StructType([*AD_INSIGHTS.fields, T.StructField("sync_day", T.DateType())])
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_trigger).parquet(landing).drop("sync_day"))


def grain_winners(stream: DataFrame) -> DataFrame:
    """Streaming aggregation: the best row per grain so far (keys with a NULL part never stage).

    ``_best`` holds every column but the grain once, in the order in which they decide."""
    c = F.col
    keyed = stream.where(c("date").isNotNull() & c("account_id").isNotNull() & c("campaign_id").isNotNull()
                         & c("ad_id").isNotNull())
    order = F.struct(
        F.coalesce(c("spend"), F.lit(0.0)).alias("o_spend"),
        F.coalesce(c("impressions"), F.lit(0)).alias("o_impressions"),
        "ad_name", "synced_at", *staging.TIEBREAK, "impressions", "spend",
    )
    return keyed.groupBy(*staging.GRAIN).agg(F.max(order).alias("_best"))


def changed_staged_rows(winners: DataFrame, settings: Settings) -> tuple[DataFrame, DataFrame]:
    """(valid staged rows, keys and days of every changed grain) from the changed winning raw rows."""
    coerced = staging.coerce_insights(winners, settings)
    valid = coerced.where(staging.staging_reason(settings).isNull()).select(*staging.STAGED_COLUMNS)
    changed = coerced.select("insights_key", "date_day")
    return valid, changed


def stream_staged_insights(spark: SparkSession, landing: str, target: str, checkpoint: str,
                           settings: Settings = DEFAULT, on_batch=None, files_per_trigger: int = 64):
    """Start the ingest query; returns the ``StreamingQuery`` (run until the landing is drained)."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Materialize the changed winners once (overwrite keeps a retried batch idempotent).
        changed_path = f"{checkpoint.rstrip('/')}_changed/batch={batch_id}"
        batch.select(*[c if c in staging.GRAIN else f"_best.{c}" for c in PAYLOAD]).write.mode("overwrite").parquet(changed_path)
        winners = spark.read.parquet(changed_path)
        valid, changed = changed_staged_rows(winners, settings)
        writers.upsert(spark, valid, target, delete_keys=changed)
        if on_batch is not None:
            on_batch(changed.select("date_day").distinct(), batch_id)

    with state_on_disk(spark):
        return (grain_winners(read_landing(spark, landing, files_per_trigger)).writeStream
                .outputMode("update").option("checkpointLocation", checkpoint)
                .foreachBatch(publish).trigger(availableNow=True).start())


def refresh_summary_days(spark: SparkSession, staged_path: str, rates: DataFrame, summary_path: str,
                         days: DataFrame, settings: Settings = DEFAULT) -> None:
    """Rebuild the campaign-day summary for the touched report days from the staged table."""
    staged = spark.read.parquet(staged_path).join(days, "date_day", "left_semi")
    daily = metrics.daily_metrics(currency.currency_normalized(staged, rates, settings), settings)
    summary = marts.campaign_summary(daily)
    touched = [str(r[0]) for r in days.where("date_day is not null").distinct().collect()]
    writers.write_table(summary, summary_path, "date_day", ("account_id", "campaign_id"), days=touched)


def stream_account_freshness(spark: SparkSession, landing: str, target: str, checkpoint: str,
                             files_per_trigger: int = 64):
    """Per account: newest report day, latest landing time and rows landed (state per account)."""
    stream = read_landing(spark, landing, files_per_trigger)
    agg = stream.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.max("date").alias("newest_date"), F.max("synced_at").alias("last_synced_at"),
        F.count(F.lit(1)).alias("total_rows"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    return (agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
            .foreachBatch(publish).trigger(availableNow=True).start())


# Per account: newest report day, latest landing time and rows landed, in plain SQL.
STREAMING_ACCOUNT_FRESHNESS_SQL = """SELECT account_id, max(date) AS newest_date, max(synced_at) AS last_synced_at,
  CAST(count(*) AS BIGINT) AS total_rows FROM ad_insights WHERE account_id IS NOT NULL GROUP BY account_id"""
