"""Generic data checks on small made-up tables: each returns exactly the failing rows."""

import datetime as dt

from adlytics.operators import checks


def test_not_null_unique_accepted(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", None), (None, "z")], "k string, v string")
    assert checks.check_not_null(df, "v").count() == 1
    assert [(r.k, r.row_count) for r in checks.check_unique(df, "k").collect()] == [("a", 2)]
    assert sorted((r.v, r.row_count) for r in checks.check_accepted_values(df, "v", ["x", "y"]).collect()) == [("z", 1)]


def test_range_expression_and_grain(spark):
    df = spark.createDataFrame(
        [(1, dt.date(2019, 12, 31), 5, 3), (2, dt.date(2020, 1, 1), 2, 3), (2, None, None, 1)],
        "id int, d date, clicks int, impressions int")
    assert [r.id for r in checks.check_range(df, "d", "2020-01-01", dt.date(2030, 1, 1)).collect()] == [1]
    assert [r.id for r in checks.check_range(df, "clicks", 0, 4, inclusive=False).collect()] == [1]
    assert [r.id for r in checks.check_expression(df, "clicks <= impressions", where="impressions > 2").collect()] == [1]
    assert [r.id for r in checks.check_unique_grain(df, ["id"]).collect()] == [2]


def test_named_metric_checks(spark):
    df = spark.createDataFrame(
        [(1, 120.0, 0, 0, 150.0, "High Performer"), (2, 0.0, 10, 5, 2.0, "Great"), (3, 1.0, 0, 0, None, None)],
        "id int, spend double, impressions int, clicks int, click_through_rate double, performance_tier string")
    assert [r.id for r in checks.check_ctr_range(df).collect()] == [1]
    assert [r.id for r in checks.check_clicks_within_impressions(df).collect()] == []
    assert sorted(r.id for r in checks.check_spend_has_activity(df).collect()) == [1, 3]
    assert [r.id for r in checks.check_tier_valid(df).collect()] == [2]


def test_relationships(spark):
    child = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id int, k string")
    parent = spark.createDataFrame([("a",)], "k string")
    assert sorted(r.id for r in checks.check_relationships(child, parent, ["k"]).collect()) == [2, 3]
