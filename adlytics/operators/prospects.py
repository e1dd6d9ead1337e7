"""Who could still be won: people not reached yet in each country, and people likely to buy soon."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlytics.functions.numeric import MONEY_DECIMAL, ratio
from adlytics.functions.text import strip_ws
from adlytics.sources.writers import work_dir

PAIR = ("account_id", "person_id")


def _known(rows: DataFrame, key: str) -> DataFrame:
    """Each row of a known person and advertiser once."""
    return rows.where(F.col("person_id").isNotNull() & (F.col("account_id") != "")).dropDuplicates([key])


# ------------------------------------------------------------------ markets

def market_expansion(touchpoints: DataFrame, purchases: DataFrame) -> DataFrame:
    """For each advertiser and country, the people not reached yet and what they could be worth.

    People live where their latest contact with a country places them.  Those not reached are valued at what
    other advertisers there sell per person reached.  Refunds lower sales."""
    c = F.col
    touches, sold = _known(touchpoints, "touch_id"), _known(purchases, "purchase_id")
    country = F.upper(strip_ws("country"))
    homes = touches.where(c("touched_at").isNotNull() & (country != "")).groupBy("person_id").agg(
        F.max_by(country, F.struct("touched_at", "touch_id")).alias("country"))
    amount = F.coalesce(c("value_usd").cast(MONEY_DECIMAL), F.lit(0).cast(MONEY_DECIMAL))
    reached = touches.select(*PAIR, F.lit(True).alias("touched"), F.lit(0).cast(MONEY_DECIMAL).alias("sales")).unionByName(
        sold.select(*PAIR, F.lit(False).alias("touched"), amount.alias("sales"))).groupBy(*PAIR).agg(
        F.bool_or("touched").alias("touched"), F.sum("sales").alias("sales")).where("touched").join(homes, "person_id")
    own = reached.groupBy("account_id", "country").agg(F.count(F.lit(1)).alias("people"), F.sum("sales").alias("sales"))
    all_own = own.groupBy("country").agg(F.sum("people").alias("all_people"), F.sum("sales").alias("all_sales"))
    countries = homes.groupBy("country").agg(F.count(F.lit(1)).alias("population")).join(all_own, "country")
    # The result itself has every advertiser in every country; there are few countries.
    markets = own.select("account_id").distinct().crossJoin(countries).join(own, ["account_id", "country"], "left").fillna(
        0, ["people"]).withColumn("sales", F.coalesce("sales", F.lit(0).cast(MONEY_DECIMAL)))
    return markets.select(
        "account_id", "country", "people", (c("population") - c("people")).alias("unreached_people"),
        c("sales").cast("double").alias("sales_usd"), ratio("sales", "people").alias("sales_per_person_usd"),
        ratio(c("all_sales") - c("sales"), c("all_people") - c("people")).alias("peer_sales_per_person_usd")).withColumn(
        "opportunity_usd", c("unreached_people") * c("peer_sales_per_person_usd"))


# ------------------------------------------------------------------ likely buyers

#: Contacts and purchases fade with these half-lives, in days, so that recent and lasting interest both count.
HALF_LIVES = (5, 30, 180)
FEATURES = [f"{what}_{days}" for what in ("contacts", "clicks", "purchases") for days in HALF_LIVES]


def interest_at(events: DataFrame, times: list[dt.datetime], days_ahead: int) -> DataFrame:
    """Each pair's past interest at each of ``times``, and whether it ``bought`` in the ``days_ahead`` days from then.

    One grouping of the events serves all times.  A pair is there from its first contact on."""
    c = F.col

    def at(time: dt.datetime) -> F.Column:
        now = F.lit(time).cast("timestamp")
        age = (F.unix_micros(now) - F.unix_micros("at")) / 86_400e6
        kinds = {"contacts": c("is_touch"), "clicks": c("is_click"), "purchases": c("is_sale")}
        faded = [F.log(F.coalesce(F.sum(F.when((age > 0) & kind, F.pow(F.lit(0.5), age / days))), F.lit(0.0)) + 0.01)
                 .alias(f"{what}_{days}") for what, kind in kinds.items() for days in HALF_LIVES]
        return F.struct(now.alias("time"), F.coalesce(F.bool_or((age > 0) & c("is_touch")), F.lit(False)).alias("known"),
                        F.coalesce(F.bool_or(c("is_sale") & (age <= 0) & (age > -days_ahead)), F.lit(False))
                        .cast("double").alias("bought"), *faded)

    pairs = events.groupBy(*PAIR).agg(F.array(*[at(t) for t in times]).alias("times"))
    return pairs.select(*PAIR, F.inline("times")).where("known")


def purchase_propensity(touchpoints: DataFrame, purchases: DataFrame, cutoff: dt.datetime, days_ahead: int = 30,
                        past_periods: int = 3) -> DataFrame:
    """How likely each person is to buy from each advertiser that reached them, in the ``days_ahead`` days from ``cutoff``.

    A logistic regression on how many contacts, clicks and purchases there were and how long ago, trained on
    the ``past_periods`` periods before the cutoff.  Rows from the cutoff on are not used.  Without any pair
    known before these periods end there is nothing to learn from, and everyone scores 0."""
    c = F.col
    spark, before = touchpoints.sparkSession, F.lit(cutoff).cast("timestamp")
    work_dir(spark)
    touches = _known(touchpoints.where(c("touched_at") < before), "touch_id").select(
        *PAIR, c("touched_at").alias("at"), F.lit(True).alias("is_touch"),
        F.coalesce(c("kind") == "click", F.lit(False)).alias("is_click"), F.lit(False).alias("is_sale"))
    sales = _known(purchases.where((c("purchased_at") < before) & (c("value_usd") > 0)), "purchase_id").select(
        *PAIR, c("purchased_at").alias("at"), F.lit(False).alias("is_touch"), F.lit(False).alias("is_click"),
        F.lit(True).alias("is_sale"))
    times = [cutoff - dt.timedelta(days=days_ahead * k) for k in range(past_periods + 1)]
    interest = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        interest_at(touches.unionByName(sales), times, days_ahead)).select(*PAIR, "time", "bought", "features").checkpoint()
    past, now = interest.where(c("time") < before), interest.where(c("time") == before)
    if past.isEmpty():
        return now.select(*PAIR, F.lit(0.0).alias("purchase_probability"))
    model = LogisticRegression(labelCol="bought", regParam=1e-4, maxIter=50).fit(past)
    return model.transform(now).select(*PAIR, F.get(vector_to_array("probability"), F.lit(1)).alias("purchase_probability"))


# ---------------------------------------------------------------- markets in plain SQL

# People reached and not reached per advertiser and country, with sales per person beside those of the others.
MARKET_EXPANSION_SQL = """WITH touches AS (
  SELECT DISTINCT * FROM touchpoints WHERE person_id IS NOT NULL AND account_id <> ''
),
homes AS (
  SELECT person_id, upper(trim(country)) AS country FROM touches WHERE touched_at IS NOT NULL AND trim(country) <> ''
  QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY touched_at DESC, touch_id DESC) = 1
),
reached AS (SELECT DISTINCT t.account_id, t.person_id, h.country FROM touches t JOIN homes h USING (person_id)),
sold AS (
  SELECT account_id, person_id, sum(CAST(value_usd AS DECIMAL(38,9))) AS sales
  FROM (SELECT DISTINCT * FROM purchases WHERE person_id IS NOT NULL AND account_id <> '') GROUP BY ALL
),
own AS (
  SELECT account_id, country, count(*) AS people, coalesce(sum(sales), 0) AS sales
  FROM reached LEFT JOIN sold USING (account_id, person_id) GROUP BY ALL
),
markets AS (
  SELECT a.account_id, h.country, h.population, coalesce(o.people, 0) AS people, coalesce(o.sales, 0) AS sales,
    (SELECT sum(people) FROM own p WHERE p.country = h.country AND p.account_id <> a.account_id) AS peer_people,
    (SELECT sum(sales) FROM own p WHERE p.country = h.country AND p.account_id <> a.account_id) AS peer_sales
  FROM (SELECT DISTINCT account_id FROM own) a CROSS JOIN (SELECT country, count(*) AS population FROM homes GROUP BY ALL) h
  LEFT JOIN own o ON o.account_id = a.account_id AND o.country = h.country
)
SELECT account_id, country, CAST(people AS BIGINT) AS people, CAST(population - people AS BIGINT) AS unreached_people,
  CAST(sales AS DOUBLE) AS sales_usd, CASE WHEN people > 0 THEN CAST(sales AS DOUBLE) / people END AS sales_per_person_usd,
  CASE WHEN peer_people > 0 THEN CAST(peer_sales AS DOUBLE) / peer_people END AS peer_sales_per_person_usd,
  (population - people) * CASE WHEN peer_people > 0 THEN CAST(peer_sales AS DOUBLE) / peer_people END AS opportunity_usd
FROM markets"""
