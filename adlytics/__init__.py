"""adlytics: reporting tables and data-quality audits for paid-social advertising data, built on Spark.

Raw ad-platform exports (daily ad insights, campaign and ad snapshots, audience
delivery) and a currency-rate file become clean, deduplicated, currency-checked
reporting tables, with KPIs, performance tiers, campaign rollups, incremental
loads and audits.  Every transformation is a ``DataFrame -> DataFrame`` function
built from Spark's own expressions, so Catalyst plans and distributes the work.
"""

from adlytics.settings import Settings

__all__ = ["Settings"]
