"""Reusable column builders: keys, labels, KPIs, tiers and row-quality flags.

Each function returns a Spark ``Column`` so the table-level steps stay single
projections that whole-stage code generation can fuse.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlytics.functions import vocab
from adlytics.functions.numeric import ratio, round_half_away
from adlytics.functions.text import DIGITS_ONLY, collapse_ws, is_blank, strip_ws, upper_code


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _map_literal(mapping: Mapping[str, str]) -> Column:
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))


def surrogate_key(*cols) -> Column:
    """Lower-hex MD5 of the values as text joined by ``-``; NULL becomes a sentinel.

    Dates render as ``yyyy-MM-dd``.  The sentinel keeps ``concat_ws`` from
    skipping NULLs, which would let different keys collide.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit(vocab.NULL_KEY_SENTINEL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def standardize_objective(c, codes: Mapping[str, str] = vocab.FACT_OBJECTIVES) -> Column:
    """Report label of an objective code; unmapped text passes through, NULL is ``Unknown``."""
    c = _col(c)
    label = F.try_element_at(_map_literal(codes), upper_code(c, ""))
    return F.coalesce(label, c, F.lit("Unknown"))


def standardize_status(c) -> Column:
    """Fold a delivery status into one of the status classes (default ``UNKNOWN``)."""
    c = _col(c)
    folded = F.try_element_at(_map_literal(vocab.STATUS_CLASSES), upper_code(c))
    return F.coalesce(folded, F.lit(vocab.UNKNOWN_STATUS))


def clean_name(c, noun: str) -> Column:
    """``Unknown <noun>`` if blank, ``<noun> <digits>`` if all digits, else collapsed text."""
    c = _col(c)
    stripped = strip_ws(c)
    return (
        F.when(is_blank(c), F.lit(f"Unknown {noun}"))
        .when(stripped.rlike(DIGITS_ONLY), F.concat(F.lit(f"{noun} "), stripped))
        .otherwise(collapse_ws(c))
    )


def clean_text(c) -> Column:
    """Creative text: blank gives NULL, otherwise whitespace collapsed and stripped."""
    c = _col(c)
    return F.when(~is_blank(c), collapse_ws(c))


def name_quality(c) -> Column:
    c = _col(c)
    stripped = strip_ws(c)
    return (
        F.when(is_blank(c), F.lit("Missing Name"))
        .when(stripped.rlike(DIGITS_ONLY), F.lit("Numeric Only"))
        .when(F.length(stripped) < 3, F.lit("Too Short"))
        .otherwise(F.lit("Valid"))
    )


def looks_like_test(c, words: Sequence[str] = vocab.TEST_WORDS) -> Column:
    """True when the lower-cased text contains any test word; NULL gives false."""
    lowered = F.lower(_col(c))
    hit = F.lit(False)
    for w in words:
        hit = hit | lowered.contains(w)
    return F.coalesce(hit, F.lit(False))


def row_quality(date, account, campaign, ad, impressions, clicks, spend, frequency=None) -> Column:
    """Row-level validity label of a fact: keys, signs, clicks vs impressions, frequency."""
    date, account, campaign, ad = map(_col, (date, account, campaign, ad))
    impressions, clicks, spend = map(_col, (impressions, clicks, spend))
    flag = F.when(
        date.isNull() | account.isNull() | campaign.isNull() | ad.isNull(), F.lit("Missing Key Fields")
    ).when((spend < 0) | (clicks < 0) | (impressions < 0), F.lit("Negative Metrics"))
    flag = flag.when((clicks > impressions) & (impressions > 0), F.lit("Invalid CTR"))
    if frequency is not None:
        flag = flag.when(_col(frequency) < 0, F.lit("Invalid Frequency"))
    return flag.otherwise(F.lit("Valid"))


def performance_metrics(impressions, clicks, spend, conversions=None, value=None) -> dict[str, Column]:
    """CTR, CPC and CPM; CVR, CPA and ROAS only when both conversion columns are given.

    CTR and CVR are 0.0 without a positive denominator, the others NULL.
    """
    out = {
        "click_through_rate": ratio(clicks, impressions, 100.0, when_zero=0.0),
        "cost_per_click": ratio(spend, clicks),
        "cost_per_mille": ratio(spend, impressions, 1000.0),
    }
    if conversions is not None and value is not None:
        out["conversion_rate"] = ratio(conversions, clicks, 100.0, when_zero=0.0)
        out["return_on_ad_spend"] = ratio(value, spend)
        out["cost_per_conversion"] = ratio(spend, conversions)
    return out


def performance_tier(ctr, cvr, roas, spend) -> Column:
    """Tier on unrounded CTR, conversion rate and ROAS (all three must clear a tier)."""
    ctr, cvr, roas, spend = map(_col, (ctr, cvr, roas, spend))
    tier = None
    for label, min_ctr, min_cvr, min_roas in vocab.TIER_THRESHOLDS:
        cond = (ctr >= min_ctr) & (cvr >= min_cvr) & (roas >= min_roas)
        tier = F.when(cond, F.lit(label)) if tier is None else tier.when(cond, F.lit(label))
    return tier.when(spend > 0, F.lit(vocab.POOR)).otherwise(F.lit(vocab.NO_SPEND))


def ctr_tier(ctr, spend) -> Column:
    """Tier by CTR alone, the form used when conversion data is absent."""
    ctr, spend = _col(ctr), _col(spend)
    tier = None
    for label, min_ctr, _, _ in vocab.TIER_THRESHOLDS:
        tier = F.when(ctr >= min_ctr, F.lit(label)) if tier is None else tier.when(ctr >= min_ctr, F.lit(label))
    return tier.when(spend > 0, F.lit(vocab.POOR)).otherwise(F.lit(vocab.NO_SPEND))


def efficiency_score(ctr, cvr, roas, spend=None) -> Column:
    """``round(CTR*0.3 + CVR*0.3 + ROAS*0.4, 2)``; NULL when any input is NULL or spend is 0."""
    ctr, cvr, roas = map(_col, (ctr, cvr, roas))
    score = round_half_away(ctr * F.lit(0.3) + cvr * F.lit(0.3) + roas * F.lit(0.4), 2)
    if spend is not None:
        score = F.when(_col(spend) != 0, score)
    return score


def metric_alert(ctr="click_through_rate", cpc="cost_per_click", cvr="conversion_rate",
                 roas="return_on_ad_spend", frequency="frequency") -> Column:
    cols = dict(zip(
        ("click_through_rate", "cost_per_click", "conversion_rate", "return_on_ad_spend", "frequency"),
        map(_col, (ctr, cpc, cvr, roas, frequency)),
    ))
    flag = None
    for label, name, limit in vocab.ALERT_RULES:
        cond = cols[name] > limit
        flag = F.when(cond, F.lit(label)) if flag is None else flag.when(cond, F.lit(label))
    return flag.otherwise(F.lit(vocab.NORMAL_ALERT))


def metric_quality(frequency_tolerance: float = 0.0, upstream="data_quality_flag") -> Column:
    """Consistency label of recomputed ad-day KPIs; first match wins.

    Expects the recomputed KPI columns and the volumes by their report names.
    With ``frequency_tolerance`` 0 the reported frequency must equal
    impressions / reach exactly.
    """
    c = F.col
    recomputed_freq = F.try_divide(c("impressions").cast("double"), c("reach").cast("double"))
    if frequency_tolerance > 0:
        freq_bad = F.abs(c("frequency") - recomputed_freq) > frequency_tolerance
    else:
        freq_bad = c("frequency") != recomputed_freq
    flag = F.when(c(upstream) != "Valid", c(upstream)) if upstream else None
    rules = [
        (c("click_through_rate") > 100, "Invalid CTR"),
        (c("cost_per_click") < 0, "Negative CPC"),
        (c("cost_per_mille") < 0, "Negative CPM"),
        (c("conversion_rate") > 100, "Invalid Conversion Rate"),
        (c("return_on_ad_spend") < 0, "Negative ROAS"),
        (c("cost_per_conversion") < 0, "Negative Cost Per Conversion"),
        ((c("clicks") > c("impressions")) & (c("impressions") > 0), "Clicks Exceed Impressions"),
        ((c("reach") > 0) & (c("impressions") > 0) & freq_bad, "Frequency Calculation Error"),
        ((c("spend") > 0) & c("cost_per_click").isNotNull()
         & (F.abs(c("cost_per_click") - F.try_divide(c("spend"), c("clicks").cast("double"))) > 0.01),
         "CPC Calculation Mismatch"),
        ((c("spend") > 0) & c("cost_per_mille").isNotNull()
         & (F.abs(c("cost_per_mille") - F.try_divide(c("spend"), c("impressions").cast("double")) * 1000.0)
            > 0.01), "CPM Calculation Mismatch"),
    ]
    for cond, label in rules:
        flag = F.when(cond, F.lit(label)) if flag is None else flag.when(cond, F.lit(label))
    return flag.otherwise(F.lit("Valid"))
