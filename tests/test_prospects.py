"""Purchase forecasts on later purchases, and the conversion feed across restarts."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from adlytics.operators import prospects
from adlytics.plans import jobs
from adlytics.plans.models import Models
from adlytics.sources.schemas import PURCHASES, TOUCHPOINTS
from adlytics.streaming import conversions

UTC = dt.timezone.utc


def separation(rows, score: str) -> float:
    """Chance that a buyer scores above someone who didn't buy, equal scores counting half."""
    ranks, bought = rows[score].rank(), rows.bought
    n = bought.sum()
    return (ranks[bought].sum() - n * (n + 1) / 2) / (n * (len(rows) - n))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_buyers_score_higher(spark, data_dir, folder):
    t = Models(spark, f"{data_dir}/{folder}").tables
    touches, sales = t.raw("touchpoints"), t.raw("purchases")
    scores = jobs.purchase_propensity(spark, f"{data_dir}/{folder}")
    bought = sales.where("value_usd > 0 and purchased_at >= '2024-10-01' and purchased_at < '2024-10-31'").select(
        "account_id", "person_id", F.lit(True).alias("bought")).distinct()
    latest = touches.where("touched_at < '2024-10-01'").groupBy("account_id", "person_id").agg(
        F.unix_micros(F.max("touched_at")).alias("latest"))
    rows = scores.join(bought, ["account_id", "person_id"], "left").join(latest, ["account_id", "person_id"]).fillna(False).toPandas()
    found, recency = separation(rows, "purchase_probability"), separation(rows, "latest")
    share, mean = rows.bought.mean(), rows.purchase_probability.mean()
    print("separation", found, recency, "mean", mean, share, "buyers", rows.bought.sum())
    assert found >= 0.75 and found > recency and share / 2 < mean < share * 2
    assert not rows.duplicated(["account_id", "person_id"]).any() and rows.purchase_probability.between(0, 1).all()


def test_later_rows_do_not_change_forecasts(spark, data_dir):
    t = Models(spark, f"{data_dir}/odd").tables
    cutoff = dt.datetime(2024, 10, 1, tzinfo=UTC)
    touches, sales = t.raw("touchpoints"), t.raw("purchases")
    scored = lambda a, b: {(r.account_id, r.person_id): r.purchase_probability
                           for r in prospects.purchase_propensity(a, b, cutoff).collect()}
    whole = scored(touches, sales)
    past = scored(touches.where("touched_at < '2024-10-01'"), sales.where("purchased_at < '2024-10-01'"))
    assert whole.keys() == past.keys() and all(whole[k] == pytest.approx(past[k], abs=1e-6) for k in whole)
    assert set(scored(touches.limit(0), sales)) == set()


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour, tzinfo=UTC)


def test_feed_takes_the_latest_click_whatever_lands_first(spark):
    # Contacts and sales made up for the test.
    click = lambda i, when, person=1, channel="paid_social", kind="click": (i, person, when, channel, kind, "a", "c", "", None, None)
    touches = [[click(1, at(3)), click(2, at(1))],
               [click(5, at(8)), click(4, at(8)), click(6, at(9), kind="impression"), click(7, at(12), 2, " Paid_Social ")],
               [click(8, at(20), 3, "email")]]
    sales = [[(1, 1, "a", at(10), 5.0), (2, 1, "a", at(10), -5.0), (4, 3, "a", at(21), 1.0)],
             [(1, 1, "a", at(10), 5.0), (3, 2, "a", at(19), 7.0)], [(5, 2, "a", at(19, 1), 7.0)]]
    root = tempfile.mkdtemp(prefix="adlytics-feed-")
    place = lambda name: os.path.join(root, name)
    seen = []
    for part in range(3):
        spark.createDataFrame(touches[part], TOUCHPOINTS).coalesce(1).write.mode("append").parquet(place("touches"))
        spark.createDataFrame(sales[part], PURCHASES).coalesce(1).write.mode("append").parquet(place("sales"))
        conversions.stream_conversion_feed(spark, place("touches"), place("sales"), place("feed"), place("checkpoint")).awaitTermination()
        seen.append(sorted((r.purchase_id, r.touch_id, r.campaign_id, r.ad_id) for r in spark.read.parquet(place("feed")).collect()))
    assert seen == [[(1, 1, "c", None)], [(1, 5, "c", None), (3, 7, "c", None)], [(1, 5, "c", None), (3, 7, "c", None)]]
