"""Vocabularies and label sets used by the cleansing, metric and audit steps."""

from __future__ import annotations

# Campaign objective codes and their report labels.  The first sixteen are the
# legacy codes accepted everywhere; the six OUTCOME_ codes are labelled on facts
# only (the campaign dimension passes them through unchanged).
LEGACY_OBJECTIVES = {
    "LEAD_GENERATION": "Lead Generation",
    "CONVERSIONS": "Conversions",
    "TRAFFIC": "Traffic",
    "BRAND_AWARENESS": "Brand Awareness",
    "REACH": "Reach",
    "VIDEO_VIEWS": "Video Views",
    "MESSAGES": "Messages",
    "APP_INSTALLS": "App Installs",
    "EVENT_RESPONSES": "Event Responses",
    "LINK_CLICKS": "Link Clicks",
    "LOCAL_AWARENESS": "Local Awareness",
    "OFFER_CLAIMS": "Offer Claims",
    "PAGE_LIKES": "Page Likes",
    "POST_ENGAGEMENT": "Post Engagement",
    "PRODUCT_CATALOG_SALES": "Product Catalog Sales",
    "STORE_VISITS": "Store Visits",
}
OUTCOME_OBJECTIVES = {
    "OUTCOME_APP_PROMOTION": "Outcome App Promotion",
    "OUTCOME_AWARENESS": "Outcome Awareness",
    "OUTCOME_ENGAGEMENT": "Outcome Engagement",
    "OUTCOME_LEADS": "Outcome Leads",
    "OUTCOME_SALES": "Outcome Sales",
    "OUTCOME_TRAFFIC": "Outcome Traffic",
}
FACT_OBJECTIVES = {**LEGACY_OBJECTIVES, **OUTCOME_OBJECTIVES}

# Delivery statuses (upper-cased, trimmed, spelled with spaces) and the class each
# folds into; anything else, or NULL, is UNKNOWN.
STATUS_CLASSES = {
    "ACTIVE": "ACTIVE",
    "LEARNING": "ACTIVE",
    "LEARNING LIMITED": "ACTIVE",
    "PAUSED": "PAUSED",
    "ARCHIVED": "ARCHIVED",
    "DELETED": "ARCHIVED",
    "UNDER REVIEW": "UNDER_REVIEW",
    "PENDING REVIEW": "UNDER_REVIEW",
    "IN REVIEW": "UNDER_REVIEW",
    "REJECTED": "REJECTED",
    "DISAPPROVED": "REJECTED",
    "SCHEDULED": "SCHEDULED",
    "DRAFT": "DRAFT",
    "COMPLETED": "COMPLETED",
    "ERROR": "ERROR",
    "NO DELIVERY": "ERROR",
    "NOT DELIVERING": "ERROR",
    "LIMITED DELIVERY": "ERROR",
}
UNKNOWN_STATUS = "UNKNOWN"

# Currency codes the conversion step accepts (104 codes; NZD, ARS, CLP and COP
# are deliberately absent).
SUPPORTED_CURRENCIES = (
    "USD EUR GBP CAD AUD JPY CNY INR BRL MXN KRW SGD HKD NOK SEK DKK CHF PLN CZK HUF "
    "RON BGN HRK RUB TRY ZAR ILS AED SAR QAR KWD BHD OMR JOD LBP EGP MAD TND DZD NGN "
    "GHS KES UGX TZS ETB XOF XAF ZMW BWP SZL LSL NAD MWK MZN AOA CDF RWF BIF DJF ERN "
    "STD CVE GMD GNF LRD SLL SHP MVR SCR MUR KMF MGA YER AFN PKR LKR BDT BTN NPR MMK "
    "LAK KHR VND THB MYR IDR PHP TWD MNT KZT UZS KGS TJS TMT AZN GEL AMD MDL UAH BYN "
    "RSD MKD ALL BAM"
).split()

# Performance tiers, best first, and their inclusive minimum CTR, conversion
# rate and ROAS.
HIGH, GOOD, AVERAGE, POOR, NO_SPEND = (
    "High Performer",
    "Good Performer",
    "Average Performer",
    "Poor Performer",
    "No Spend",
)
TIER_THRESHOLDS = ((HIGH, 2.0, 2.0, 3.0), (GOOD, 1.0, 1.0, 2.0), (AVERAGE, 0.5, 0.5, 1.0))
TIERS = (HIGH, GOOD, AVERAGE, POOR, NO_SPEND)

# Metric alert labels, first match wins: (label, column, threshold exceeded).
ALERT_RULES = (
    ("High CTR", "click_through_rate", 50.0),
    ("High CPC", "cost_per_click", 10.0),
    ("High Conversion Rate", "conversion_rate", 20.0),
    ("High ROAS", "return_on_ad_spend", 20.0),
    ("High Frequency", "frequency", 10.0),
)
NORMAL_ALERT = "Normal"

# Words that mark a test campaign or ad, matched as lower-case substrings.
TEST_WORDS = ("test", "demo", "sample", "trial")

# Sentinel that stands for NULL inside a hashed surrogate key.
NULL_KEY_SENTINEL = "_dbt_utils_surrogate_key_null_"
