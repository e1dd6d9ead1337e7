"""Forward-looking and comparative analyses: spend forecast, anomaly flags,
creative experiments and audience targeting.

All run as grouped aggregates and windows keyed by account, campaign or
segment; no group is collected to the driver or to a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlytics.functions.numeric import exact_sum, ratio
from adlytics.operators.marts import stack_audiences
from adlytics.operators.reports import _sum
from adlytics.settings import DEFAULT, Settings
from adlytics.sources.writers import work_dir


def _normal_cdf(z: Column) -> Column:
    """Standard normal CDF (Abramowitz-Stegun 7.1.26 on erf, error below 1.5e-7)."""
    x = F.abs(z) / F.sqrt(F.lit(2.0))
    t = 1.0 / (1.0 + 0.3275911 * x)
    poly = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429))))
    erf = 1.0 - poly * F.exp(-x * x)
    return F.when(z >= 0, 0.5 * (1.0 + erf)).otherwise(0.5 * (1.0 - erf))


# ------------------------------------------------------------------ forecast

#: A day counts half as much towards an account's level after so many days, and towards its weekdays' shape.
LEVEL_HALF_LIFE = 14
SHAPE_HALF_LIFE = 56


def _weight_of_days(days: Column, half_life: float, every: int = 1) -> Column:
    """Summed weight of ``days`` days, the newest of weight 1, each ``every`` days before the next."""
    fade = 0.5 ** (every / half_life)
    return (1.0 - F.pow(F.lit(fade), days)) / (1.0 - fade)


def _weekday_place(weekday: int, end: Column, days: Column) -> tuple[Column, Column]:
    """How long before ``end`` a weekday last came, and how often it came in the ``days`` days up to it."""
    back = F.pmod(F.dayofweek(end) - F.lit(weekday), F.lit(7))
    return back, F.greatest(F.floor((days - 1 - back) / 7) + 1, F.lit(0))


def _weekday_forecasts(measure: str, first: Column, end: Column) -> Column:
    """Aggregate over an account's days: the expected ``measure`` on each weekday (Sunday first) after ``end``.

    The recent level times the weekday's share of it, from all days between ``first`` and ``end``; days
    without rows count as zero without being made."""
    age, days = F.datediff(end, F.col("date_day")), F.datediff(end, first) + 1
    value = F.when(age >= 0, F.col(measure).cast("double"))
    faded = lambda half_life: value * F.pow(F.lit(0.5), age / half_life)
    total = lambda x: F.coalesce(F.sum(x), F.lit(0.0))
    last_day, last_span = F.max(end), F.max(days)
    level = total(faded(LEVEL_HALF_LIFE)) / _weight_of_days(last_span, LEVEL_HALF_LIFE)
    mean = total(faded(SHAPE_HALF_LIFE)) / _weight_of_days(last_span, SHAPE_HALF_LIFE)
    expected = []
    for weekday in range(1, 8):
        back, times = _weekday_place(weekday, last_day, last_span)
        weight = F.pow(F.lit(0.5), back / SHAPE_HALF_LIFE) * _weight_of_days(times, SHAPE_HALF_LIFE, 7)
        own = total(F.when(F.dayofweek("date_day") == weekday, faded(SHAPE_HALF_LIFE)))
        share = F.when(mean > 0, (own + mean) / (weight + 1.0) / mean).otherwise(1.0)  # one average day steadies it
        expected.append(F.greatest(level * share, F.lit(0.0)))
    return F.when(last_span > 0, F.array(*expected))


def daily_spend_forecast(daily: DataFrame, horizon_days: int = 14) -> DataFrame:
    """Each account's daily spend and conversions for the ``horizon_days`` days after the newest day of all.

    An account's recent level (older days fade, none is left out) times the weekday's usual share of it.
    An account's history starts with its first row; days without rows after that count as zero, so an
    account that stopped long ago is expected to stay at nothing."""
    c = F.col
    per_day = daily.groupBy("account_id", "date_day").agg(_sum("spend").alias("spend"),
                                                          _sum("conversions").alias("conversions"))
    # One row per account and day, read twice below: materialize it once (reliable
    # checkpoint in the shared checkpoint folder) instead of recomputing the staging chain.
    work_dir(daily.sparkSession)
    per_day = per_day.checkpoint()
    newest = per_day.agg(F.max("date_day")).first()[0]
    accounts = per_day.withColumns({"first_day": F.min("date_day").over(Window.partitionBy("account_id")),
                                    "last_day": F.lit(newest).cast("date")})
    fitted = accounts.groupBy("account_id").agg(
        F.max("last_day").alias("last_day"), F.min("date_day").alias("first_day"),
        *[_weekday_forecasts(m, c("first_day"), c("last_day")).alias(m) for m in ("spend", "conversions")])
    ahead = fitted.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("horizon_day"))
    ahead = ahead.withColumn("forecast_date", F.date_add("last_day", c("horizon_day")))
    return ahead.select("account_id", "forecast_date", "horizon_day", *[
        F.element_at(m, F.dayofweek("forecast_date")).alias(f"{m}_forecast") for m in ("spend", "conversions")],
        (F.datediff("last_day", "first_day") + 1).alias("history_days"))


def spend_forecast_backtest(daily: DataFrame, holdout_days: int = 14) -> DataFrame:
    """How far the forecast's method misses each account's last ``holdout_days`` days, given only the days before.

    The baseline expects each day to be like the mean of earlier days on its weekday."""
    c = F.col
    account = Window.partitionBy("account_id")
    per_day = daily.groupBy("account_id", "date_day").agg(exact_sum("spend_usd").alias("spend")).fillna(0.0, ["spend"])
    dated = per_day.withColumns({"first_day": F.min("date_day").over(account),
                                 "history_end": F.date_sub(F.max("date_day").over(account), holdout_days)})
    ahead = F.datediff("date_day", "history_end")
    past = lambda test: F.coalesce(F.sum(F.when((ahead <= 0) & test, c("spend"))), F.lit(0.0))
    fitted = dated.groupBy("account_id", "first_day", "history_end").agg(
        _weekday_forecasts("spend", c("first_day"), c("history_end")).alias("expected"),
        F.array(*[F.coalesce(F.sum(F.when(ahead == k, c("spend"))), F.lit(0.0))
                  for k in range(1, holdout_days + 1)]).alias("actual"),
        past(F.lit(True)).alias("past_spend"),
        F.array(*[past(F.dayofweek("date_day") == d) for d in range(1, 8)]).alias("weekday_spend"))
    days = F.greatest(F.datediff("history_end", "first_day") + 1, F.lit(0))
    fitted = fitted.withColumn("history_days", days.cast("bigint"))
    times = F.array(*[_weekday_place(d, c("history_end"), c("history_days"))[1] for d in range(1, 8)])
    usual = F.when(c("history_days") > 0, F.transform(F.arrays_zip(c("weekday_spend").alias("spend"), times.alias("times")),
                   lambda d: F.when(d["times"] > 0, d["spend"] / d["times"]).otherwise(c("past_spend") / c("history_days"))))
    fitted = fitted.withColumn("usual", usual)
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
    on_day = lambda by_weekday, k: F.element_at(by_weekday, F.dayofweek(F.date_add("history_end", k + 1)))
    miss = lambda by_weekday: total(F.transform("actual", lambda y, k: F.abs(y - on_day(by_weekday, k)))) / holdout_days
    return fitted.select(
        "account_id", F.date_add("history_end", 1).alias("holdout_start"), "history_days",
        total(c("actual")).alias("actual_spend_usd"),
        total(F.transform("actual", lambda y, k: on_day(c("expected"), k))).alias("forecast_spend_usd"),
        miss(c("expected")).alias("mean_absolute_error"), miss(c("usual")).alias("baseline_mean_absolute_error"))


# ------------------------------------------------------------------ anomalies

def spend_anomaly_detection(daily: DataFrame, lookback_days: int = 28, min_history: int = 7,
                            threshold: float = 3.0) -> DataFrame:
    """Campaign-days whose spend or ROAS departs from the campaign's trailing pattern.

    Baseline: mean and standard deviation over the previous ``lookback_days``
    calendar days with rows (the day itself excluded).  A day is flagged when
    its z-score exceeds ``threshold``.  A perfectly flat baseline has no z-score; there a
    day is flagged when it is off by more than ``threshold`` times 5% of the mean.  Days
    with fewer than ``min_history`` baseline days are labelled ``Not Judged``.
    """
    c = F.col
    keys = ("account_id", "campaign_id")
    per_day = daily.groupBy(*keys, "date_day").agg(_sum("spend").alias("spend"),
                                                   _sum("conversion_value").alias("conversion_value"))
    per_day = per_day.withColumn("return_on_ad_spend", ratio("conversion_value", "spend"))
    w = Window.partitionBy(*keys).orderBy(F.unix_date(c("date_day"))).rangeBetween(-lookback_days, -1)
    stats = per_day.select(
        "*", F.count(F.lit(1)).over(w).alias("baseline_days"),
        F.avg("spend").over(w).alias("baseline_spend"), F.stddev_samp("spend").over(w).alias("spend_sd"),
        F.avg("return_on_ad_spend").over(w).alias("baseline_roas"),
        F.stddev_samp("return_on_ad_spend").over(w).alias("roas_sd"))
    def z(v, mean, sd):
        return F.when(c(sd) > 0, (c(v) - c(mean)) / c(sd))

    scored = stats.withColumns({"spend_z": z("spend", "baseline_spend", "spend_sd"),
                                "roas_z": z("return_on_ad_spend", "baseline_roas", "roas_sd")})
    enough = c("baseline_days") >= min_history

    def unusual(v, mean, sd, score):
        off_flat = (c(sd) == 0) & (F.abs(c(v) - c(mean)) > threshold * 0.05 * F.abs(c(mean)))
        return F.coalesce(enough & (F.coalesce(F.abs(c(score)) > threshold, F.lit(False)) | off_flat), F.lit(False))

    return scored.withColumns({
        "spend_anomaly": unusual("spend", "baseline_spend", "spend_sd", "spend_z"),
        "roas_anomaly": unusual("return_on_ad_spend", "baseline_roas", "roas_sd", "roas_z"),
    }).withColumn("anomaly_type", F.when(c("spend_anomaly") & c("roas_anomaly"), F.lit("Spend and ROAS"))
                  .when(c("spend_anomaly"), F.when(c("spend") > c("baseline_spend"), F.lit("Spend Spike")).otherwise(F.lit("Spend Drop")))
                  .when(c("roas_anomaly"), F.when(c("return_on_ad_spend") > c("baseline_roas"), F.lit("ROAS Spike")).otherwise(F.lit("ROAS Drop")))
                  .when(~enough, F.lit("Not Judged")).otherwise(F.lit("Normal")))


# ------------------------------------------------------------------ creative experiments

def creative_ab_test(daily: DataFrame, ad_dim: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Each ad of a campaign tested against the rest of that campaign (one versus rest).

    Two-proportion z-tests on CTR (clicks per impression) and conversion rate
    (conversions per click), from whole-period sums.  An ad ``wins`` when its
    CTR is significantly above the rest of its campaign and it has the best CTR
    among the campaign's ads that pass.  The allowed error is shared among the campaign's
    ads, so that many ads do not make a false winner likely.  Comparing against the rest
    keeps the work linear in ads: no pairs of ads are formed.
    """
    c = F.col
    campaign = ("account_id", "campaign_id")
    ads = daily.groupBy(*campaign, "ad_id").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
        F.sum("conversions").alias("conversions"), _sum("spend").alias("spend"),
        _sum("conversion_value").alias("conversion_value"))
    w = Window.partitionBy(*campaign)
    totals = ads.select("*", *[F.sum(m).over(w).alias(f"campaign_{m}") for m in ("impressions", "clicks", "conversions")],
                        F.count(F.lit(1)).over(w).alias("ads_in_campaign"))
    rest = {m: c(f"campaign_{m}") - c(m) for m in ("impressions", "clicks", "conversions")}
    tested = totals.withColumns({
        "click_through_rate": ratio("clicks", "impressions", 100.0, when_zero=0.0),
        "rest_click_through_rate": ratio(rest["clicks"], rest["impressions"], 100.0, when_zero=0.0),
        "conversion_rate": ratio("conversions", "clicks", 100.0, when_zero=0.0),
        "rest_conversion_rate": ratio(rest["conversions"], rest["clicks"], 100.0, when_zero=0.0),
    })

    def z_test(x1, n1, x2, n2):
        # Spark may compute repeated terms before it looks at the condition, so none may fail on a zero.
        pooled = F.try_divide(x1 + x2, n1 + n2)
        se = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1.0), n1) + F.try_divide(F.lit(1.0), n2)))
        return F.when((n1 > 0) & (n2 > 0) & (se > 0), F.try_divide(F.try_divide(x1, n1) - F.try_divide(x2, n2), se))

    tested = tested.withColumns({
        "ctr_z": z_test(c("clicks"), c("impressions"), rest["clicks"], rest["impressions"]),
        "cvr_z": z_test(c("conversions"), c("clicks"), rest["conversions"], rest["clicks"]),
    }).withColumns({
        "ctr_p_value": 2.0 * (1.0 - _normal_cdf(F.abs(c("ctr_z")))),
        "cvr_p_value": 2.0 * (1.0 - _normal_cdf(F.abs(c("cvr_z")))),
    })
    significant = F.coalesce(c("ctr_p_value") < (1.0 - confidence) / c("ads_in_campaign"), F.lit(False))
    tested = tested.withColumn("ctr_significant", significant)
    best = F.max(F.when(c("ctr_significant"), c("click_through_rate"))).over(w)
    out = tested.withColumn("winner", F.coalesce(
        c("ctr_significant") & (c("ctr_z") > 0) & (c("click_through_rate") == best), F.lit(False)))
    # An ad that was in several ad sets is described by the one it was created in last.
    newest = F.max(F.struct("ad_created_time", "adset_id", "creative_content_type", "ad_name_clean"))
    creative = ad_dim.groupBy("account_id", "ad_id").agg(newest.alias("newest")).select(
        "account_id", "ad_id", "newest.creative_content_type", c("newest.ad_name_clean").alias("ad_name"))
    return out.join(creative, ["account_id", "ad_id"], "left").select(
        *campaign, "ad_id", "ad_name", "creative_content_type", "ads_in_campaign", "impressions", "clicks",
        "conversions", "spend", "click_through_rate", "rest_click_through_rate", "ctr_z", "ctr_p_value",
        "conversion_rate", "rest_conversion_rate", "cvr_z", "cvr_p_value", "ctr_significant", "winner")


# ------------------------------------------------------------------ audience targeting

def audience_targeting_recommendations(demographics: DataFrame, locations: DataFrame,
                                       settings: Settings = DEFAULT, min_impressions: int = 1000,
                                       top_n: int = 3) -> DataFrame:
    """Per account and audience type, the ``top_n`` segments to target next (a top-k report).

    Segments are scored by CTR lift over the account's own CTR for that
    audience type, shrunk toward 1 by impression volume (``(lift * n + k) / (n + k)``
    with k = ``min_impressions``), so thin segments do not win on noise.  Only
    valid cleaned rows count, as in the audience table.
    """
    c = F.col
    rows = stack_audiences(demographics, locations, settings, keep_account=True)
    valid = rows.where((c("impressions") >= settings.min_impressions) & (c("impressions") >= 0) & (c("clicks") >= 0)
                       & (c("reach") >= 0) & ~((c("clicks") > c("impressions")) & (c("impressions") > 0))
                       & (c("frequency") >= 0) & ~((c("primary_segment") == "") & (c("secondary_segment") == "")))
    keys = ("account_id", "audience_type")
    seg = valid.groupBy(*keys, "primary_segment", "secondary_segment").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
    w = Window.partitionBy(*keys)
    scored = seg.withColumns({
        "click_through_rate": ratio("clicks", "impressions", 100.0, when_zero=0.0),
        "account_click_through_rate": ratio(F.sum("clicks").over(w), F.sum("impressions").over(w), 100.0,
                                            when_zero=0.0),
    }).withColumn("ctr_lift", ratio("click_through_rate", "account_click_through_rate"))
    scored = scored.withColumn(
        "score", (c("ctr_lift") * c("impressions") + min_impressions) / (c("impressions") + min_impressions))
    rank_w = Window.partitionBy(*keys).orderBy(c("score").desc_nulls_last(), c("impressions").desc(),
                                               c("primary_segment"), c("secondary_segment"))
    ranked = scored.where(c("ctr_lift") > 1.0).withColumn(
        "rank", F.row_number().over(rank_w))
    return ranked.where(c("rank") <= top_n).withColumn(
        "recommendation", F.concat(F.lit("Target "), c("primary_segment"), F.lit(" / "), c("secondary_segment"),
                                   F.lit(": CTR "), F.format_number(c("ctr_lift"), 2), F.lit("x account average")))
