"""People's contacts with an advertiser's marketing, and the purchases that follow them.

Contacts (``touchpoints``) and sales records (``purchases``) share a person id across channels.
Each person's contacts and purchases with one advertiser are read in order of time, once; no pairs of
contacts and purchases are formed, so a device shared by many people costs no more per row than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlytics.functions.numeric import exact_sum, ratio
from adlytics.operators.profiling import utc_day

#: A contact is credited with purchases of the following days.
CREDIT_DAYS = 30
UNATTRIBUTED = "unattributed"


def _filled(name: str) -> F.Column:
    return F.coalesce(F.trim(name) != "", F.lit(False))


def clean_touchpoints(touchpoints: DataFrame) -> DataFrame:
    """Contacts of known people with known advertisers, each once, with tidy channel names."""
    c = F.col
    return (touchpoints.where(c("person_id").isNotNull() & _filled("account_id"))
            .dropDuplicates(["touch_id"])
            .withColumn("channel", F.coalesce(F.nullif(F.lower(F.trim("channel")), F.lit("")), F.lit("unknown"))))


def campaign_reach_frequency(touchpoints: DataFrame) -> DataFrame:
    """How many people saw each campaign how often, and how many of them clicked."""
    c = F.col
    campaign = ["account_id", "campaign_id"]
    known = touchpoints.where(c("person_id").isNotNull() & (c("account_id") != "") & (c("campaign_id") != "")
                              & c("kind").isin("impression", "click")).dropDuplicates(["touch_id"])
    people = known.groupBy(*campaign, "person_id").agg(
        F.count_if(c("kind") == "impression").alias("impressions_seen"),
        F.bool_or(c("kind") == "click").alias("clicked"))
    counts = people.groupBy(*campaign, "impressions_seen").agg(
        F.count(F.lit(1)).alias("people"), F.count_if("clicked").alias("clickers"))
    reach = F.sum("people").over(Window.partitionBy(*campaign))
    return counts.select(*campaign, "impressions_seen", "people", "clickers",
                         (c("clickers") / c("people") * 100.0).alias("click_pct"),
                         (c("people") / reach * 100.0).alias("reach_pct"))


def credited_purchases(touchpoints: DataFrame, purchases: DataFrame, credit_days: int = CREDIT_DAYS) -> DataFrame:
    """Every purchase once, with the last contact in the ``credit_days`` before it and the contacts per channel.

    Adds ``last_touch`` (channel, campaign_id; NULL without a contact) and ``touches`` (channel -> number of
    contacts in that time; empty without one)."""
    c = F.col
    person = ["account_id", "person_id"]
    sold = purchases.dropDuplicates(["purchase_id"])
    touches = clean_touchpoints(touchpoints)
    known = c("person_id").isNotNull() & _filled("account_id") & c("purchased_at").isNotNull()
    # The running counts at the purchase, less those when its credited time began, are the counts between.
    edge = F.explode(F.array(F.struct(c("purchased_at").alias("at"), F.lit(2).alias("step")),
                             F.struct((c("purchased_at") - F.expr(f"interval {credit_days} days")).alias("at"),
                                      F.lit(0).alias("step"))))
    edges = sold.where(known).select(*person, "purchase_id", edge.alias("edge")).select(
        *person, "edge.at", "edge.step", "purchase_id")
    events = edges.unionByName(touches.where("touched_at is not null").select(
        *person, c("touched_at").alias("at"), F.lit(1).alias("step"), "channel", "campaign_id", "touch_id"),
        allowMissingColumns=True)
    so_far = Window.partitionBy(*person).orderBy("at", "step", "touch_id").rowsBetween(Window.unboundedPreceding, 0)
    is_touch = c("step") == 1
    channels = ("paid_social", "paid_search", "organic_search", "email", "display", "affiliate", "direct")
    named = {**{k: c("channel") == k for k in channels}, "other": ~c("channel").isin(*channels)}
    running = events.select(
        "purchase_id", "step", "at",
        F.last(F.when(is_touch, F.struct("channel", "campaign_id", c("at").alias("touched_at"))), True)
        .over(so_far).alias("last_touch"),
        *[F.count_if(is_touch & test).over(so_far).alias(k) for k, test in named.items()]).where(~is_touch)
    at_sale = c("step") == 2
    between = running.groupBy("purchase_id").agg(
        F.max(F.when(at_sale, c("last_touch"))).alias("last_touch"), F.min("at").alias("credited_from"),
        *[(F.max(F.when(at_sale, c(k))) - F.max(F.when(~at_sale, c(k)))).alias(k) for k in named])
    counts = F.map_filter(F.create_map(*[x for k in named for x in (F.lit(k), c(k))]), lambda k, n: n > 0)
    found = between.select("purchase_id", counts.alias("touches"), F.when(
        c("last_touch.touched_at") >= c("credited_from"), c("last_touch")).alias("last_touch"))
    return sold.join(found, "purchase_id", "left").withColumn(
        "touches", F.coalesce("touches", F.expr("cast(map() as map<string, bigint>)")))


def cross_channel_attribution(touchpoints: DataFrame, purchases: DataFrame) -> DataFrame:
    """Purchases per month, advertiser and channel, credited in two ways.

    ``last_touch`` gives a purchase to the last contact in the 30 days before it, ``linear`` shares it evenly
    among all contacts of that time.  Purchases without one are ``unattributed``.  Refunds lower the value but
    are no conversions.  Channels that are not among the known ones count as ``other``."""
    c = F.col
    credited = credited_purchases(touchpoints, purchases).withColumns({
        "month": F.trunc(utc_day("purchased_at"), "month"), "value": F.coalesce("value_usd", F.lit(0.0)),
        "sale": F.when(c("value_usd") < 0, 0.0).otherwise(1.0), "n": F.aggregate(
            F.map_values("touches"), F.lit(0).cast("bigint"), lambda a, b: a + b)})
    last = F.when(F.map_contains_key("touches", c("last_touch.channel")), c("last_touch.channel")).otherwise(F.lit("other"))
    winner = F.when(c("last_touch").isNull(), UNATTRIBUTED).otherwise(last)
    shares = F.when(c("n") > 0, F.transform(F.map_entries("touches"), lambda t: F.struct(
        t["key"].alias("channel"), (t["value"] / c("n")).alias("linear"),
        (t["key"] == winner).cast("double").alias("last")))).otherwise(
        F.array(F.struct(F.lit(UNATTRIBUTED).alias("channel"), F.lit(1.0).alias("linear"), F.lit(1.0).alias("last"))))
    rows = credited.select("month", "account_id", "sale", "value", F.inline(shares))
    return rows.groupBy("month", "account_id", "channel").agg(*[
        F.sum(c(amount) * c(how)).alias(f"{name}_{label}")
        for name, how in (("last_touch", "last"), ("linear", "linear"))
        for label, amount in (("conversions", "sale"), ("value_usd", "value"))])


def conversion_reconciliation(daily: DataFrame, attribution: DataFrame) -> DataFrame:
    """Conversions that the ad platform reports beside those in the advertiser's own sales records.

    One row per month from January 2024 and advertiser known to either side; a missing side is 0."""
    c = F.col
    key = ["month", "account_id"]
    reported = daily.groupBy(F.trunc("date_day", "month").alias("month"), "account_id").agg(
        F.sum("conversions").alias("reported_conversions"),
        exact_sum("conversion_value_usd").alias("reported_value_usd"))
    social = c("channel") == "paid_social"
    own = attribution.where("account_id is not null").groupBy(*key).agg(*[
        F.sum(F.when(test, c(f"last_touch_{m}")).otherwise(0.0)).alias(f"{side}_{m}")
        for side, test in (("social", social), ("total", F.lit(True))) for m in ("conversions", "value_usd")])
    both = reported.join(own, key, "full").where(c("month") >= "2024-01-01").fillna(0)
    return both.select(*key, "reported_conversions", "reported_value_usd", "social_conversions", "social_value_usd",
                       "total_conversions", "total_value_usd",
                       ratio("reported_conversions", "social_conversions").alias("reported_to_social"))


def lifetime_value(touchpoints: DataFrame, purchases: DataFrame, daily: DataFrame) -> DataFrame:
    """What the customers won by each campaign have spent so far, and what winning one cost.

    A customer belongs to the paid-social campaign of the last contact in the 30 days before the first
    purchase from that advertiser; all later purchases and refunds count towards that customer's value."""
    c = F.col
    credited = credited_purchases(touchpoints, purchases).where(
        c("person_id").isNotNull() & _filled("account_id") & c("purchased_at").isNotNull())
    customers = credited.groupBy("account_id", "person_id").agg(
        F.min(F.when(F.coalesce(c("value_usd") >= 0, F.lit(True)), F.struct(
            "purchased_at", "purchase_id", c("last_touch.campaign_id").alias("campaign_id")))).alias("first"),
        F.sum(F.coalesce("value_usd", F.lit(0.0))).alias("value"),
        F.count_if(F.coalesce(c("value_usd") >= 0, F.lit(True))).alias("purchases"))
    won = customers.where(_filled("first.campaign_id")).groupBy(
        "account_id", c("first.campaign_id").alias("campaign_id")).agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(c("purchases") > 1).alias("returning_customers"),
        F.sum("value").alias("revenue_usd"))
    cost = daily.groupBy("account_id", "campaign_id").agg(exact_sum("spend_usd").alias("spend_usd"))
    both = cost.join(won, ["account_id", "campaign_id"], "full").fillna(
        0, ["customers", "returning_customers", "revenue_usd", "spend_usd"])
    return both.withColumns({"lifetime_value_usd": ratio("revenue_usd", "customers"),
                             "acquisition_cost_usd": ratio("spend_usd", "customers"),
                             "value_to_cost": ratio("revenue_usd", "spend_usd")})


def audience_overlap(touchpoints: DataFrame) -> DataFrame:
    """People reached by both of two campaigns of an advertiser, for each pair that shares any.

    People reached by the same campaigns are counted first, so that pairs are formed once for each
    different set of campaigns and not for each person."""
    c = F.col
    reached = clean_touchpoints(touchpoints).where(_filled("campaign_id")).groupBy("account_id", "person_id").agg(
        F.sort_array(F.collect_set("campaign_id")).alias("campaigns"))
    alike = reached.groupBy("account_id", "campaigns").agg(F.count(F.lit(1)).alias("n"))
    first = alike.select("account_id", "campaigns", "n", F.posexplode("campaigns").alias("place", "campaign_id"))
    pairs = first.select("account_id", "campaign_id", "n", F.explode(F.slice(
        "campaigns", c("place") + 2, F.size("campaigns"))).alias("other_campaign_id")).groupBy(
        "account_id", "campaign_id", "other_campaign_id").agg(F.sum("n").alias("shared_people"))
    people = first.groupBy("account_id", "campaign_id").agg(F.sum("n").alias("people"))
    other = people.select("account_id", c("campaign_id").alias("other_campaign_id"), c("people").alias("other_people"))
    return pairs.join(people, ["account_id", "campaign_id"]).join(other, ["account_id", "other_campaign_id"]).select(
        "account_id", "campaign_id", "other_campaign_id", "people", "other_people", "shared_people",
        (c("shared_people") / c("people") * 100.0).alias("shared_pct"),
        (c("shared_people") / c("other_people") * 100.0).alias("other_shared_pct"))
