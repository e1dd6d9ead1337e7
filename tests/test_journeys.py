"""Attribution, reach and customer value on small tables made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adlytics.operators import journeys
from adlytics.sources.schemas import PURCHASES, TOUCHPOINTS

UTC = dt.timezone.utc


def at(day: int, month: int = 1) -> dt.datetime:
    return dt.datetime(2024, month, day, 12, tzinfo=UTC)


@pytest.fixture(scope="module")
def touches(spark):
    def touch(i, person, when, channel, campaign=None, kind="click", account="a"):
        return (i, person, when, channel, kind, account, campaign, None, None, None)

    return spark.createDataFrame([
        touch(1, 1, at(1), " EMAIL "), touch(2, 1, at(10), "paid_social", "c1"), touch(2, 1, at(10), "paid_social", "c1"),
        touch(3, 1, at(12), "paid_social", "c2", "impression"), touch(4, 1, at(14), "paid_social", "c1", "impression"),
        touch(5, 2, at(1), "direct"), touch(6, None, at(1), "display"), touch(7, 3, None, None, "c1", "impression"),
        touch(8, 3, at(3), None, "", "impression"), touch(9, 3, at(3), "display", account=None),
    ], TOUCHPOINTS)


@pytest.fixture(scope="module")
def purchases(spark):
    return spark.createDataFrame([
        (1, 1, "a", at(15), 90.0), (1, 1, "a", at(15), 90.0),  # email, and paid social three times
        (2, 1, "a", at(16), -30.0),                            # a refund
        (3, 2, "a", at(20, 3), 10.0),                          # the only contact is too old
        (4, None, "a", at(20), 5.0), (5, 3, "a", at(4), None), (6, 9, None, at(4), 1.0), (7, 1, "a", at(5), 8.0),
    ], PURCHASES)


def test_purchases_are_credited_to_contacts_of_the_last_30_days(touches, purchases):
    found = {(r.month.month, r.account_id, r.channel): r for r in journeys.cross_channel_attribution(touches, purchases).collect()}
    last = {k: (r.last_touch_conversions, r.last_touch_value_usd) for k, r in found.items()}
    assert last == {(1, "a", "email"): (1, 8), (1, "a", "paid_social"): (1, 60), (1, "a", "unattributed"): (1, 5),
                    (3, "a", "unattributed"): (1, 10), (1, "a", "other"): (1, 0), (1, None, "unattributed"): (1, 1)}
    assert found[1, "a", "email"].linear_conversions == pytest.approx(1.25)
    assert found[1, "a", "paid_social"].linear_value_usd == pytest.approx(45)


def test_reach_counts_each_person_once_per_campaign(touches):
    found = {(r.campaign_id, r.impressions_seen): r for r in journeys.campaign_reach_frequency(touches).collect()}
    assert {k: (r.people, r.clickers, r.reach_pct) for k, r in found.items()} == {
        ("c1", 1): (2, 1, 100.0), ("c2", 1): (1, 0, 100.0)}


def test_overlap_counts_shared_people(touches):
    (pair,) = journeys.audience_overlap(touches).collect()
    assert (pair.campaign_id, pair.people, pair.other_people, pair.shared_people) == ("c1", 2, 1, 1)


def test_small_overlaps_of_large_campaigns_are_exact(spark):
    person = F.col("id")
    rows = spark.range(200_000).select(person.alias("person_id"), F.explode(F.when(person < 3, F.array(
        F.lit("c1"), F.lit("c2"))).when(person % 2 == 0, F.array(F.lit("c1"))).otherwise(F.array(F.lit("c2")))).alias("campaign_id"))
    table = rows.select(F.monotonically_increasing_id().alias("touch_id"), "person_id", "campaign_id",
                        F.lit("a").alias("account_id"), F.lit("display").alias("channel"))
    (pair,) = journeys.audience_overlap(table).collect()
    assert (pair.people, pair.other_people, pair.shared_people) == (100_001, 100_002, 3)


def test_customer_value_and_reconciliation(spark, touches, purchases):
    daily = spark.createDataFrame([(dt.date(2024, 1, 5), "a", "c1", 20.0, 3, 50.0), (dt.date(2024, 2, 5), "b", "c9", 7.0, 0, None)],
                                  "date_day date, account_id string, campaign_id string, spend_usd double, conversions long, conversion_value_usd double")
    later = purchases.where("purchase_id != 7")
    value = {r.campaign_id: r for r in journeys.lifetime_value(touches, later, daily).collect()}
    assert (value["c1"].customers, value["c1"].lifetime_value_usd, value["c1"].acquisition_cost_usd) == (1, 60.0, 20.0)
    assert value["c9"].customers == 0 and value["c9"].acquisition_cost_usd is None
    both = journeys.conversion_reconciliation(daily, journeys.cross_channel_attribution(touches, purchases))
    found = {(r.month.month, r.account_id): r for r in both.collect()}
    assert set(found) == {(1, "a"), (2, "b"), (3, "a")}
    assert (found[1, "a"].reported_to_social, found[1, "a"].total_conversions) == (3.0, 4.0)
    assert found[3, "a"].reported_conversions == 0 and found[2, "b"].reported_to_social is None


def test_tables_without_rows(touches, purchases):
    none, unsold = touches.limit(0), purchases.limit(0)
    assert journeys.cross_channel_attribution(touches, unsold).count() == 0
    assert {r.channel for r in journeys.cross_channel_attribution(none, purchases).collect()} == {"unattributed"}
    assert journeys.audience_overlap(none).count() == journeys.campaign_reach_frequency(none).count() == 0
