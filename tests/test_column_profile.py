"""The column profile counts NULLs over all rows, copies included (rows made up for the test)."""

from adlytics.operators import profiling
from adlytics.sources.schemas import AD_INSIGHTS
from rows import insights


def test_nulls_are_counted_in_schema_order(spark):
    raw = insights(spark, [dict(spend=None), dict(spend=None), dict(ad_id=""), dict(ad_id=None, ctr=None)])
    found = profiling.column_profile(raw).orderBy("ordinal_position").collect()
    assert [r.column_name for r in found] == AD_INSIGHTS.names
    assert [r.ordinal_position for r in found] == list(range(1, len(found) + 1))
    assert {r.column_name: r.null_count for r in found if r.null_count} == {"spend": 2, "ad_id": 1, "ctr": 1}
    types = {r.column_name: r.data_type for r in found}
    assert (types["date"], types["spend"], types["impressions"]) == ("date", "double", "bigint")
    assert profiling.column_profile(raw.limit(0)).where("null_count <> 0").count() == 0
