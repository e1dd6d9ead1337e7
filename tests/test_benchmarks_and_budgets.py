"""Fatigue, report maturity, rate spreading and budgets, against brute force and held-out days."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adlytics import Settings
from adlytics.operators import benchmarks, budgets, currency, staging
from adlytics.operators.profiling import utc_day
from adlytics.plans.models import Models
from rows import insights, rates


def test_fatigue_does_not_depend_on_the_calendar(spark):
    # Made-up ads: one wears off, one is steady, one ran for a day.
    rows = [("worn", d, 1000, 100 - 8 * d) for d in range(10)] + [("steady", d, 1000, 50) for d in range(10)] + [("new", 3, 10, 1)]
    daily = spark.createDataFrame(rows, "ad_id string, day int, impressions long, clicks long")
    found = {}
    for start in ("2024-01-01", "2031-05-05"):
        dated = daily.selectExpr("'a' account_id", "'c' campaign_id", "ad_id", "impressions", "clicks",
                                 f"date_add(date'{start}', day) date_day")
        found[start] = {r.ad_id: r[5:] for r in benchmarks.creative_fatigue(dated).collect()}
    first = found["2024-01-01"]
    assert first == found["2031-05-05"]
    assert first["worn"][3] == pytest.approx(-5.6) and first["worn"][-1]
    assert first["steady"][3:] == (0.0, 0.0, False) and first["new"][3:] == (None, None, False)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_maturity_equals_staging_what_had_landed(spark, data_dir, folder):
    raw = Models(spark, f"{data_dir}/{folder}").raw_insights
    used = staging.scope_raw_insights(raw).where("account_id <> '' and campaign_id <> '' and ad_id <> ''").withColumn(
        "lag", F.datediff(utc_day("synced_at"), "date"))
    lags = used.select("account_id", F.col("lag").alias("days_after")).distinct()
    landed = used.join(lags, "account_id").where("lag <= days_after")
    best = staging.coerce_insights(staging.dedupe_insights(landed, extra_partition=("days_after",)), carry=("days_after",))
    staged = best.where(staging.staging_reason().isNull()).groupBy("account_id", "days_after").agg(
        F.count("*").alias("n"), F.sum("spend").alias("spend"), F.sum("conversions").alias("conversions"))
    want = {(r.account_id, r.days_after): (r.n or 0, r.spend or 0, r.conversions or 0)
            for r in lags.join(staged, ["account_id", "days_after"], "left").collect()}
    got = {(r.account_id, r.days_after): r for r in benchmarks.report_maturity(raw.union(raw)).collect()}
    assert got.keys() == want.keys()
    for key, (n, spend, conversions) in want.items():
        r = got[key]
        assert (r.ad_days, r.conversions) == (n, conversions) and r.spend == pytest.approx(spend)
    last = {a: max(d for b, d in got if a == b) for a, _ in got}
    assert {got[k].spend_pct for k in last.items()} <= {100.0, None}


def test_rates_joined_by_a_shuffle_equal_those_broadcast(spark):
    day = lambda k: dt.date(2024, 1, k)
    filled = currency.forward_fill_rates(rates(spark, [(day(2), "EUR", 0.9, "x"), (day(4), "EUR", 0.8, "x"), (day(5), "USD", 1.0, "x")]))
    raw = insights(spark, [dict(date=day(k), ad_id=str(a), account_currency=code)
                           for k in range(1, 9) for a in range(20) for code in ("EUR",)])
    staged = staging.staged_insights(raw, Settings(loaded_at=dt.datetime(2024, 2, 1)))
    found = [sorted(map(str, currency.attach_rates(staged, filled, Settings(broadcast_rate_rows=n)).collect())) for n in (1000, 0)]
    assert found[0] == found[1] and len(found[0]) == 160


def made_up_days(spark):
    """Two campaigns of one account whose value grows with the square root of spend, one four times as strongly."""
    days = spark.range(60).selectExpr("cast(id as int) as d", "50.0 + 10 * (id % 7) as spend_usd")
    return days.selectExpr("'a' account_id", "inline(array(named_struct('campaign_id', 'strong', 'k', 40.0D), "
                           "named_struct('campaign_id', 'weak', 'k', 10.0D)))", "spend_usd", "d").selectExpr(
        "account_id", "campaign_id", "date_add(date'2024-01-01', d) date_day", "cast(spend_usd as double) spend_usd",
        "k * sqrt(spend_usd) conversion_value_usd")


def test_budget_moves_to_the_stronger_campaign(spark):
    described = spark.createDataFrame([("a", "strong", "S", "ACTIVE")], "account_id string, campaign_id string, "
                                      "campaign_name_clean string, campaign_status_clean string")
    plan = {r.campaign_id: r for r in budgets.budget_reallocation(made_up_days(spark), described).collect()}
    strong, weak = plan["strong"], plan["weak"]
    assert strong.planned_daily_spend + weak.planned_daily_spend == pytest.approx(strong.current_daily_spend + weak.current_daily_spend)
    assert strong.planned_daily_spend > strong.current_daily_spend and weak.planned_daily_spend >= weak.current_daily_spend / 2
    assert strong.planned_daily_value + weak.planned_daily_value > strong.expected_daily_value + weak.expected_daily_value
    paused = described.withColumn("campaign_status_clean", F.lit("PAUSED"))
    (only,) = budgets.budget_reallocation(made_up_days(spark), paused).collect()
    assert only.campaign_id == "weak" and only.change_pct == pytest.approx(0)
    assert budgets.budget_reallocation(made_up_days(spark).limit(0), described).count() == 0


def test_curves_predict_later_days_better_than_average_return(spark, data_dir):
    days = budgets.campaign_days(Models(spark, f"{data_dir}/sf0.1").daily).checkpoint()
    past, later = days.where("date_day < '2024-10-01'"), days.where("date_day >= '2024-10-01'")
    average = past.groupBy("account_id", "campaign_id").agg((F.sum("value") / F.sum("spend")).alias("roas"))
    both = later.join(budgets.return_curves(past), ["account_id", "campaign_id"]).join(average, ["account_id", "campaign_id"])
    # Both predict a mean, and many days have no value at all, so squared errors are compared.
    miss = lambda expected: F.sum(F.pow(F.col("value") - expected, 2.0))
    curve, flat, n = both.agg(miss(F.col("scale") * F.pow("spend", "elasticity")), miss(F.col("roas") * F.col("spend")), F.count("*")).first()
    print("held-out error", curve, flat, n)
    assert n > 100 and curve < flat
