"""How each account can move its budget between campaigns to earn more from the same spend.

More spend on a campaign's day brings more value, but less and less: ``value = scale * spend ^ elasticity``
with an elasticity below 1.  Days of high and low spend show the elasticity, which an account's campaigns
share; the scale is each campaign's own.  The best split of a budget then has a closed form: it gives every
campaign the same return on its next dollar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlytics.functions.numeric import exact_sum, ratio
from adlytics.sources.writers import work_dir

#: Elasticity assumed without data, and the summed squared relative change in spend at which the account's own counts as much.
USUAL_ELASTICITY = 0.8
ELASTICITY_WEIGHT = 20.0
#: Days of the account's average campaign that are added to each campaign's own when its scale is fitted.
SCALE_DAYS = 7
STOPPED = ("PAUSED", "ARCHIVED", "REJECTED", "COMPLETED")


def campaign_days(daily: DataFrame) -> DataFrame:
    """US-dollar spend and conversion value of each campaign on each day with spend."""
    return daily.groupBy("account_id", "campaign_id", "date_day").agg(
        exact_sum("spend_usd").alias("spend"), F.coalesce(exact_sum("conversion_value_usd"), F.lit(0.0)).alias("value")
    ).where(F.col("spend") > 0)


def return_curves(days: DataFrame) -> DataFrame:
    """Each campaign's ``elasticity`` (from 0.1 to 0.9, one per account) and ``scale``, from its ``campaign_days``."""
    c = F.col
    # How value changes with spend, both relative to the campaign's means, so that days without value count too.
    n, spend, value = F.count(F.lit(1)), F.avg("spend"), F.avg("value")
    campaigns = days.groupBy("account_id", "campaign_id").agg(
        F.when(value > 0, F.covar_pop("spend", "value") * n / (spend * value)).alias("together"),
        F.when(value > 0, F.var_pop("spend") * n / (spend * spend)).alias("spread"))
    fitted = (F.coalesce(F.sum("together"), F.lit(0.0)) + USUAL_ELASTICITY * ELASTICITY_WEIGHT) / (
        F.coalesce(F.sum("spread"), F.lit(0.0)) + ELASTICITY_WEIGHT)
    accounts = campaigns.groupBy("account_id").agg(
        F.least(F.greatest(fitted, F.lit(0.1)), F.lit(0.9)).alias("elasticity"))
    sums = days.join(accounts, "account_id").groupBy("account_id", "campaign_id", "elasticity").agg(
        F.sum("value").alias("value"), F.sum(F.pow("spend", "elasticity")).alias("effort"), F.count(F.lit(1)).alias("n"))
    account = Window.partitionBy("account_id")
    usual = lambda name: F.sum(name).over(account) / F.sum("n").over(account) * SCALE_DAYS
    return sums.select("account_id", "campaign_id", "elasticity",
                       ((c("value") + usual("value")) / (c("effort") + usual("effort"))).alias("scale"))


def budget_reallocation(daily: DataFrame, campaigns: DataFrame, recent_days: int = 28, max_shift: float = 0.5) -> DataFrame:
    """A planned daily budget for every running campaign; each account's total stays as it is.

    Running campaigns are those that spent in the ``recent_days`` days up to the newest day of all and that the
    campaign dimension doesn't show as stopped.  The plan goes ``max_shift`` of the way from the recent daily
    spend to the best split, so no campaign loses more than that share of its budget at once.  All amounts are
    US dollars a day."""
    c = F.col
    work_dir(daily.sparkSession)
    days = campaign_days(daily).checkpoint()  # read for the curves and for the recent spend
    newest = days.agg(F.max("date_day").alias("newest"))
    recent = days.join(F.broadcast(newest), c("date_day") > F.date_sub("newest", recent_days)).groupBy(
        "account_id", "campaign_id").agg((F.sum("spend") / recent_days).alias("current_daily_spend"))
    described = campaigns.select("account_id", "campaign_id", c("campaign_name_clean").alias("campaign_name"),
                                 c("campaign_status_clean").alias("campaign_status"))
    running = recent.join(described, ["account_id", "campaign_id"], "left").where(
        ~F.coalesce(c("campaign_status").isin(*STOPPED), F.lit(False))).join(return_curves(days), ["account_id", "campaign_id"])
    account = Window.partitionBy("account_id")
    # Equal returns on the next dollar: budgets in proportion to scale ^ (1 / (1 - elasticity)).
    strength = F.when(c("scale") > 0, F.ln("scale") / (1 - c("elasticity")))
    weighed = running.withColumn("strength", strength).withColumn(
        "weight", F.coalesce(F.exp(c("strength") - F.max("strength").over(account)), F.lit(0.0)))
    total, weights = F.sum("current_daily_spend").over(account), F.sum("weight").over(account)
    best = F.when(weights > 0, total * c("weight") / weights).otherwise(c("current_daily_spend"))
    planned = weighed.withColumn("planned_daily_spend", c("current_daily_spend") * (1 - max_shift) + best * max_shift)
    value = lambda spend: c("scale") * F.pow(spend, "elasticity")
    return planned.select(
        "account_id", "campaign_id", "campaign_name", "current_daily_spend", "planned_daily_spend",
        ((ratio("planned_daily_spend", "current_daily_spend") - 1) * 100).alias("change_pct"),
        (value("current_daily_spend") * c("elasticity") / c("current_daily_spend")).alias("return_on_next_dollar"),
        value("current_daily_spend").alias("expected_daily_value"),
        value("planned_daily_spend").alias("planned_daily_value"))
