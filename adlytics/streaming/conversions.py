"""A feed of sales with the paid-social click that led to each, kept current while both arrive.

Clicks and sales are two streams, joined by person, advertiser and time.  Either may land first: Spark's
join state holds both sides, and a later-landed but more recent click replaces the one in the feed.  Each
micro-batch merges its matches into the day partitions it touches, and merging a match again changes
nothing, so a restarted feed neither loses nor repeats a sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.functions.text import strip_ws
from adlytics.operators.profiling import utc_day
from adlytics.sources import writers
from adlytics.sources.schemas import PURCHASES, TOUCHPOINTS

CLICK_HOURS = 168
SALE = ("purchase_id", "person_id", "account_id", "purchased_at", "value_usd")
CLICK = ("touched_at", "touch_id", "campaign_id", "ad_id")
FEED_COLUMNS = (*SALE, "touch_id", "touched_at", "campaign_id", "ad_id")


def matched_clicks(touchpoints: DataFrame, purchases: DataFrame, keep_state: str | None = None) -> DataFrame:
    """Every sale with each paid-social click of the same person on the same advertiser's ads in the week before.

    ``keep_state`` (like ``"30 days"``) bounds the streams' state: rows that land later than that behind the
    newest are then ignored.  By default rows of any age still count."""
    c = F.col
    sales = purchases.where((c("value_usd") > 0) & c("purchased_at").isNotNull() & c("person_id").isNotNull()
                            & (c("account_id") != "")).select(*SALE)
    paid = F.lower(strip_ws("channel")) == "paid_social"
    clicks = touchpoints.where((c("kind") == "click") & paid & c("touched_at").isNotNull() & c("person_id").isNotNull()
                               & (c("account_id") != "")).select(
        "touched_at", "touch_id", F.nullif("campaign_id", F.lit("")).alias("campaign_id"), F.nullif("ad_id", F.lit("")).alias("ad_id"),
        c("person_id").alias("clicker"), c("account_id").alias("clicked_account"))
    if keep_state:
        sales, clicks = sales.withWatermark("purchased_at", keep_state), clicks.withWatermark("touched_at", keep_state)
    return sales.join(clicks, (c("person_id") == c("clicker")) & (c("account_id") == c("clicked_account"))
                      & (c("touched_at") <= c("purchased_at"))
                      & (c("touched_at") >= c("purchased_at") - F.expr(f"interval {CLICK_HOURS} hours"))).select(*SALE, *CLICK)


def latest_click(matches: DataFrame) -> DataFrame:
    """One row per sale, with its latest click (the highest ``touch_id`` of several at once)."""
    best = matches.groupBy(*SALE).agg(F.max(F.struct(*CLICK)).alias("click"))
    return best.select(*SALE, "click.touch_id", "click.touched_at", "click.campaign_id", "click.ad_id",
                       utc_day("purchased_at").alias("sale_day"))


def land_by_day(rows: DataFrame, time: str, landing: str) -> None:
    """Write rows as one folder of files per UTC day of ``time``, the shape a connector delivers."""
    rows.withColumn("landing_day", utc_day(time)).hint("rebalance", "landing_day").write.partitionBy("landing_day").parquet(landing)


def stream_conversion_feed(spark: SparkSession, touch_landing: str, purchase_landing: str, target: str, checkpoint: str,
                           files_per_trigger: int = 64, keep_state: str | None = None):
    """Start the feed over both landing folders into the table at ``target``; runs until they are drained."""

    def landed(schema, landing: str) -> DataFrame:
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(landing)

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Write the matches once, so that the join's state is read once; a retried batch writes them anew.
        found = f"{checkpoint.rstrip('/')}_matches/batch={batch_id}"
        latest_click(batch).write.mode("overwrite").parquet(found)
        new = spark.read.parquet(found)
        stored = writers.read_table(new, target).join(new.select("sale_day", "purchase_id"), ["sale_day", "purchase_id"], "left_semi")
        writers.upsert(spark, latest_click(new.unionByName(stored)), target, "purchase_id", "sale_day", ("account_id",))

    matches = matched_clicks(landed(TOUCHPOINTS, touch_landing), landed(PURCHASES, purchase_landing), keep_state)
    return (matches.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
            .foreachBatch(publish).trigger(availableNow=True).start())


# The feed after all rows, in plain SQL.
STREAMING_CONVERSION_FEED_SQL = """SELECT p.purchase_id, p.person_id, p.account_id, p.purchased_at, p.value_usd,
  t.touch_id, t.touched_at, nullif(t.campaign_id, '') AS campaign_id, nullif(t.ad_id, '') AS ad_id
FROM (SELECT DISTINCT * FROM purchases WHERE value_usd > 0 AND account_id <> '') p JOIN touchpoints t
  ON p.person_id = t.person_id AND p.account_id = t.account_id AND t.kind = 'click' AND lower(trim(t.channel)) = 'paid_social'
  AND t.touched_at BETWEEN p.purchased_at - INTERVAL 168 HOUR AND p.purchased_at
QUALIFY row_number() OVER (PARTITION BY p.purchase_id ORDER BY t.touched_at DESC, t.touch_id DESC) = 1"""
