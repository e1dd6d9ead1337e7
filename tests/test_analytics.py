"""Analyses checked against brute-force recomputation and held-out data."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from adlytics.operators import analytics
from adlytics.plans.models import Models


@pytest.fixture(scope="module")
def daily(spark, sf001):
    return Models(spark, sf001).daily


def test_anomaly_scores_match_brute_force(daily):
    got = analytics.spend_anomaly_detection(daily).toPandas()
    per_day = (daily.groupBy("account_id", "campaign_id", "date_day").agg(F.sum("spend").alias("spend"))
               .toPandas())
    per_day["date_day"] = pd.to_datetime(per_day["date_day"])
    checked = 0
    for (acct, camp), g in per_day.groupby(["account_id", "campaign_id"]):
        g = g.set_index("date_day").sort_index()
        for day, row in g.iterrows():
            window = g[(g.index >= day - pd.Timedelta(days=28)) & (g.index < day)]["spend"]
            want_z = None
            if len(window) >= 2 and window.std(ddof=1) > 0:
                want_z = (row["spend"] - window.mean()) / window.std(ddof=1)
            match = got[(got.account_id == acct) & (got.campaign_id == camp)
                        & (pd.to_datetime(got.date_day) == day)].iloc[0]
            assert int(match.baseline_days) == len(window)
            if want_z is None:
                assert match.spend_z is None or math.isnan(match.spend_z)
            else:
                assert match.spend_z == pytest.approx(want_z, rel=1e-6, abs=1e-9)
                flagged = len(window) >= 7 and abs(want_z) > 3.0
                assert bool(match.spend_anomaly) == flagged
            checked += 1
    assert checked == len(got)


def test_ab_test_against_brute_force(daily, spark, sf001):
    ads = Models(spark, sf001).ad_dimension
    got = analytics.creative_ab_test(daily, ads).toPandas()
    sums = daily.groupBy("account_id", "campaign_id", "ad_id").agg(
        F.sum("impressions").alias("i"), F.sum("clicks").alias("c")).toPandas()
    for _, r in got.iterrows():
        camp = sums[(sums.account_id == r.account_id) & (sums.campaign_id == r.campaign_id)]
        me = camp[camp.ad_id == r.ad_id].iloc[0]
        rest_i, rest_c = camp.i.sum() - me.i, camp.c.sum() - me.c
        if me.i > 0 and rest_i > 0:
            p = (me.c + rest_c) / (me.i + rest_i)
            se = math.sqrt(p * (1 - p) * (1 / me.i + 1 / rest_i))
            if se > 0:
                assert r.ctr_z == pytest.approx((me.c / me.i - rest_c / rest_i) / se, rel=1e-9)
                p_two = math.erfc(abs(r.ctr_z) / math.sqrt(2))
                assert r.ctr_p_value == pytest.approx(p_two, abs=1e-6)
    winners = got[got.winner]
    assert (winners.groupby(["account_id", "campaign_id"]).size() <= 1).all()


def test_forecast_beats_flat_zero_on_held_out_days(daily):
    last = daily.agg(F.max("date_day")).first()[0]
    cut = F.date_sub(F.lit(last), 14)
    history = daily.where(F.col("date_day") <= cut)
    actual = (daily.where(F.col("date_day") > cut).groupBy("account_id", "date_day")
              .agg(F.sum("spend").alias("actual")))
    fc = analytics.daily_spend_forecast(history, horizon_days=14).withColumnRenamed("forecast_date", "date_day")
    joined = fc.join(actual, ["account_id", "date_day"], "inner").toPandas()
    assert len(joined) > 0
    model_error = (joined.spend_forecast - joined.actual).abs().sum()
    zero_error = joined.actual.abs().sum()
    # Held-out check: the fitted forecast is far closer than predicting no spend.
    assert model_error < 0.6 * zero_error
    assert (joined.spend_forecast >= 0).all()


def test_targeting_lift_against_brute_force(spark, sf001):
    m = Models(spark, sf001)
    t = m.tables
    got = analytics.audience_targeting_recommendations(t.raw("audience_demographics"), t.raw("audience_locations"))
    rows = got.toPandas()
    assert (rows["rank"] <= 3).all() and (rows.ctr_lift > 1.0).all()
    for _, r in rows.iterrows():
        assert r.ctr_lift == pytest.approx(r.click_through_rate / r.account_click_through_rate, rel=1e-12)


def test_high_lift_beats_mere_volume(spark):
    # Made-up segments of one account: a large average one, a small strong one, and a large weak one.
    rows = [("a", "25-34", 1_000_000, 10_100), ("a", "35-44", 2_000, 40), ("a", "45-54", 1_000_000, 9_900)]
    people = spark.createDataFrame(rows, "account_id string, age string, impressions long, clicks long").selectExpr(
        "account_id", "age", "'female' as gender", "impressions", "clicks", "impressions as reach", "1.0D as frequency",
        "date'2024-02-01' as date", "timestamp'2024-02-01' as synced_at")
    places = people.withColumnsRenamed({"age": "country", "gender": "region"}).limit(0)
    found = analytics.audience_targeting_recommendations(people, places).orderBy("rank").collect()
    assert [r.primary_segment for r in found] == ["35-44", "25-34"]
    assert all(1 < r.score < r.ctr_lift for r in found)


def test_creative_is_that_of_the_account_and_newest_ad_set(spark):
    # Made-up ads: two accounts use the same ad id, one of them in two ad sets.
    daily = spark.createDataFrame([("a", "c", "1", 100, 5, 1, 1.0, 1.0), ("b", "c", "1", 100, 5, 1, 1.0, 1.0)],
                                  "account_id string, campaign_id string, ad_id string, impressions long, clicks long, "
                                  "conversions long, spend double, conversion_value double")
    ads = spark.createDataFrame([("a", "s1", "1", 1, "Title and Body", "Old"), ("a", "s2", "1", 2, "Body Only", "New"),
                                 ("b", "s3", "1", 1, "Title Only", "Other")],
                                "account_id string, adset_id string, ad_id string, ad_created_time long, "
                                "creative_content_type string, ad_name_clean string")
    found = {r.account_id: (r.ad_name, r.creative_content_type) for r in analytics.creative_ab_test(daily, ads).collect()}
    assert found == {"a": ("New", "Body Only"), "b": ("Other", "Title Only")}


def test_ab_test_of_a_campaign_without_clicks(spark):
    daily = spark.createDataFrame([("a", "1", ad, 100, 0, 0, 1.0, 0.0) for ad in "12"],
                                  "account_id string, campaign_id string, ad_id string, impressions long, clicks long, "
                                  "conversions long, spend double, conversion_value double")
    ads = spark.createDataFrame([("a", "s1", "1", 1, "Title Only", "New")],
                                "account_id string, adset_id string, ad_id string, ad_created_time long, "
                                "creative_content_type string, ad_name_clean string")
    rows = analytics.creative_ab_test(daily, ads).collect()
    assert sorted((r.ad_id, r.ctr_z, r.cvr_z, r.winner) for r in rows) == [("1", None, None, False), ("2", None, None, False)]


def spending(spark, rows):
    """Ad-days of (account, first day of 2024, last day, spend a day), made up for the tests."""
    days = spark.createDataFrame(rows, "account_id string, a int, b int, spend double")
    return days.select("account_id", F.expr("explode(sequence(a, b))").alias("d"), "spend").selectExpr(
        "account_id", "date_add(date'2023-12-31', d) as date_day", "spend", "spend as spend_usd", "1L as conversions")


def test_forecast_invents_no_days_and_starts_from_one_date(spark):
    rows = analytics.daily_spend_forecast(spending(spark, [("new", 97, 100, 100.0), ("old", 1, 100, 70.0), ("gone", 1, 30, 50.0)])).collect()
    found = {(r.account_id, r.horizon_day): r for r in rows}
    assert len(found) == 42 and len({r.forecast_date for r in rows if r.horizon_day == 1}) == 1
    assert all(found["new", k].spend_forecast == pytest.approx(100) for k in range(1, 15))
    assert all(found["old", k].conversions_forecast == pytest.approx(1) for k in range(1, 15))
    assert all(found["gone", k].spend_forecast < 3 for k in range(1, 15))


def test_backtest_of_steady_short_and_new_accounts(spark):
    found = {r.account_id: r for r in analytics.spend_forecast_backtest(
        spending(spark, [("steady", 1, 40, 10.0), ("short", 1, 15, 10.0), ("new", 1, 9, 10.0)])).collect()}
    for name, days in (("steady", 26), ("short", 1)):
        r = found[name]
        assert (r.history_days, r.actual_spend_usd) == (days, 140.0)
        assert r.forecast_spend_usd == pytest.approx(140) and r.mean_absolute_error == pytest.approx(0, abs=1e-9)
        assert r.baseline_mean_absolute_error == pytest.approx(0, abs=1e-9)
    new = found["new"]
    assert (new.history_days, new.actual_spend_usd, new.forecast_spend_usd, new.mean_absolute_error) == (0, 90.0, None, None)


def test_forecast_beats_the_same_weekday_average(daily):
    rows = analytics.spend_forecast_backtest(daily).where("history_days > 0").toPandas()
    print(rows.sum(numeric_only=True))
    assert rows.mean_absolute_error.sum() < rows.baseline_mean_absolute_error.sum()
    assert ((rows.forecast_spend_usd - rows.actual_spend_usd).abs() <= 14 * rows.mean_absolute_error + 1e-6).all()
