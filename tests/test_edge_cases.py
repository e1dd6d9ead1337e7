"""Hand-worked cases for staging, currency, metrics, tiers and marts (rows made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from adlytics import Settings
from adlytics.functions import expressions as X
from adlytics.functions.numeric import round_half_away
from adlytics.operators import currency, marts, metrics, staging
from rows import demographics, insights, locations, rates

D = dt.date


def staged(spark, rows, settings=Settings()):
    return staging.staged_insights(insights(spark, rows), settings)


def daily(spark, rows, rate_rows=(), settings=Settings()):
    r = rates(spark, list(rate_rows) or [(D(2024, 1, 1), "EUR", 0.91, "ecb")])
    normalized = currency.currency_normalized(staged(spark, rows, settings), currency.forward_fill_rates(r), settings)
    return metrics.daily_metrics(normalized, settings)


def one(df):
    got = df.collect()
    assert len(got) == 1, got
    return got[0]


def test_base_row_kpis_and_labels(spark):
    r = one(daily(spark, [{}]))
    assert (r.click_through_rate, r.cost_per_click, r.cost_per_mille) == (2.381, 0.502, 11.9524)
    assert (r.conversion_rate, r.return_on_ad_spend, r.cost_per_conversion) == (6.0, 5.9761, 8.3667)
    assert r.performance_tier == "High Performer" and r.metric_alert_flag == "Normal"


def test_single_ad_campaign_summary(spark):
    s = one(marts.campaign_summary(daily(spark, [{}])))
    assert (s.frequency, s.efficiency_score, s.high_performer_pct) == (1.2353, 4.9, 100.0)


def test_documented_frequency_drops_row_in_metrics_only(spark):
    rows = [{"frequency": 1.24}]
    assert staged(spark, rows).count() == 1
    assert daily(spark, rows).count() == 0
    assert daily(spark, rows, settings=Settings(frequency_tolerance=0.01)).count() == 1


def test_eur_conversion_keeps_mart_spend_in_account_currency(spark):
    r = one(daily(spark, [{"account_currency": " eur "}]))
    assert r.account_currency == "EUR" and r.exchange_rate_quality_flag == "Direct Rate Match"
    assert r.spend_usd == 137.9121 and r.spend == 125.5


def test_dedupe_keeps_highest_spend(spark):
    rows = [{"spend": 10.0}, {"spend": 20.0}, {"spend": None}]
    assert one(staged(spark, rows)).spend == 20.0


def test_invalid_winner_removes_grain(spark):
    rows = [{"spend": 50.0, "clicks": 20000}, {"spend": 10.0}]
    assert staged(spark, rows).count() == 0


def test_purchase_text_parsing(spark):
    for text in ("n/a", "", "3.0"):
        assert one(staged(spark, [{"actions_purchase": text}])).conversions == 0
    assert one(staged(spark, [{"actions_purchase": " 7 "}])).conversions == 7


def test_currency_codes(spark):
    rows = [{"ad_id": "1", "account_currency": None}, {"ad_id": "2", "account_currency": " eur "},
            {"ad_id": "3", "account_currency": ""}, {"ad_id": "4", "account_currency": "NZD"}]
    r = rates(spark, [(D(2024, 1, 1), "EUR", 0.9, "ecb"), (D(2024, 1, 1), "NZD", 1.6, "ecb")])
    checked = currency.rate_checked(staged(spark, rows), currency.forward_fill_rates(r))
    got = {x.ad_id: (x.account_currency, x.currency_validation_flag) for x in checked.collect()}
    assert got == {"1": ("USD", "Valid Currency"), "2": ("EUR", "Valid Currency"),
                   "3": ("", "Invalid Currency Code"), "4": ("NZD", "Unsupported Currency")}


def test_staging_ratios_versus_recomputed(spark):
    rows = [{"spend": 10.0, "action_values_purchase": "n/a"}]
    assert one(staged(spark, rows)).return_on_ad_spend is None
    assert one(daily(spark, rows)).return_on_ad_spend == 0.0


def test_objective_labels(spark):
    df = spark.createDataFrame([(" traffic ",), ("custom",), ("",), (None,), ("OUTCOME_SALES",)], "o string")
    facts = [r[0] for r in df.select(X.standardize_objective("o")).collect()]
    dims = [r[0] for r in df.select(X.standardize_objective("o", staging.vocab.LEGACY_OBJECTIVES)).collect()]
    assert facts == ["Traffic", "custom", "", "Unknown", "Outcome Sales"]
    assert dims[-1] == "OUTCOME_SALES"


def test_status_classes(spark):
    df = spark.createDataFrame([("learning limited",), ("PENDING_REVIEW",), (None,), (" paused ",)], "s string")
    assert [r[0] for r in df.select(X.standardize_status("s")).collect()] == ["ACTIVE", "UNKNOWN", "UNKNOWN", "PAUSED"]


def test_names_and_quality(spark):
    df = spark.createDataFrame([(" 42 ",), ("ab",), (None,), ("  Big \tSale  ",)], "n string")
    got = df.select(X.clean_name("n", "Ad"), X.name_quality("n")).collect()
    assert [tuple(r) for r in got] == [("Ad 42", "Numeric Only"), ("ab", "Too Short"), ("Unknown Ad", "Missing Name"),
                                       ("Big Sale", "Valid")]


def test_test_names_excluded_by_substring(spark):
    assert staged(spark, [{"campaign": "Latest Offers"}]).count() == 0
    assert staged(spark, [{"campaign": "Latest Offers"}], Settings(exclude_tests=False)).count() == 1


def test_budget_type_negative_lifetime(spark):
    df = spark.createDataFrame([(10.0, -1.0)], "d double, l double")
    assert df.select(staging.budget_type(F.col("d"), F.col("l"))).first()[0] == "No Budget Set"


def test_forward_filled_rate(spark):
    rows = [{"date": D(2024, 2, 10), "account_currency": "EUR"}]
    rate_rows = [(D(2024, 1, 1), "EUR", 0.9, "ecb"), (D(2024, 2, 1), "EUR", None, "ecb")]
    r = one(daily(spark, rows, rate_rows))
    assert (r.exchange_rate, r.exchange_rate_date, r.exchange_rate_quality_flag) == (
        0.9, D(2024, 2, 1), "Forward Filled Rate")


def test_fact_before_first_rate(spark):
    rows = [{"ad_id": "1", "account_currency": "EUR"}, {"ad_id": "2", "account_currency": "USD"}]
    got = daily(spark, rows, [(D(2024, 3, 1), "EUR", 0.9, "ecb")]).collect()
    assert [(g.ad_id, g.exchange_rate, g.exchange_rate_date) for g in got] == [("2", 1.0, None)]


def test_zero_rate_keeps_row_without_usd(spark):
    r = one(daily(spark, [{"account_currency": "MXN"}], [(D(2024, 1, 1), "MXN", 0.0, "x")]))
    assert r.spend_usd is None and r.spend == 125.5


def test_zero_clicks_with_conversions(spark):
    r = one(daily(spark, [{"clicks": 0, "actions_purchase": "2"}]))
    assert r.cost_per_click is None and r.conversion_rate == 0.0


def test_tiers_and_score_without_spend(spark):
    df = spark.createDataFrame([(3.0, 0.0, None, 0.0)], "ctr double, cvr double, roas double, spend double")
    r = df.select(X.performance_tier("ctr", "cvr", "roas", "spend"), X.ctr_tier("ctr", "spend"),
                  X.efficiency_score("ctr", "cvr", "roas")).first()
    assert tuple(r) == ("No Spend", "High Performer", None)


def test_tier_uses_unrounded_ctr(spark):
    df = spark.createDataFrame([(1.99996, 2.0, 3.0, 1.0)], "ctr double, cvr double, roas double, spend double")
    r = df.select(round_half_away("ctr", 4), X.performance_tier("ctr", "cvr", "roas", "spend")).first()
    assert tuple(r) == (2.0, "Good Performer")


def test_alert_first_match(spark):
    df = spark.createDataFrame([(60.0, 11.0, 0.0, 0.0, 1.0)], "a double, b double, c double, d double, e double")
    assert df.select(X.metric_alert("a", "b", "c", "d", "e")).first()[0] == "High CTR"


def test_two_statuses_make_two_summary_rows(spark):
    rows = [{"ad_id": "1"}, {"ad_id": "2", "campaign_status": "PAUSED"}]
    assert marts.campaign_summary(daily(spark, rows)).count() == 2


def test_audience_samples_and_segments(spark):
    demo = demographics(spark, [(D(2024, 1, 15), "1", "25-34", "female", 150, 5000, 2380, 2.1),
                                (D(2024, 1, 15), "1", None, "male", 10, 100, 50, 2.0),
                                (D(2024, 1, 15), "1", None, None, 10, 100, 50, 2.0)])
    loc = locations(spark, [(D(2024, 1, 15), "1", "US", "US-CA", 200, 6500, 3610, 1.8)])
    got = {(r.audience_type, r.primary_segment): r for r in marts.audience_metrics(demo, loc).collect()}
    assert len(got) == 3
    assert (got[("Demographics", "25-34")].click_through_rate, got[("Demographics", "25-34")].calculated_frequency) == (3.0, 2.1008)
    assert (got[("Location", "US")].click_through_rate, got[("Location", "US")].calculated_frequency) == (3.0769, 1.8006)


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(1.005,), (-2.5,), (0.00004,), (float("nan"),), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_away("x", 2)).collect()]
    assert got[1] == -2.5 and got[2] == 0.0 and got[4] is None
