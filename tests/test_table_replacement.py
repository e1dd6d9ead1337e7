"""Tables kept over time: vanished and emptied days, empty results, interrupted loads, reordered files."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adlytics.operators import analytics, staging
from adlytics.plans import loads
from adlytics.sources import catalogue, readers, writers
from adlytics.sources.schemas import EXCHANGE_RATES

SCHEMA = "date_day date, insights_key string, n long"


def table(spark, *rows):
    return spark.createDataFrame([(dt.date(2024, 1, d), k, n) for d, k, n in rows], SCHEMA)


def held(spark, path):
    return sorted((r.date_day.day, r.insights_key, r.n) for r in spark.read.parquet(path).collect())


def test_a_rebuild_removes_vanished_days(spark, tmp_path):
    path = str(tmp_path / "t")
    writers.write_table(table(spark, (1, "a", 1), (2, "b", 1), (3, "c", 1)), path)
    writers.write_table(table(spark, (2, "b", 5)), path)
    assert held(spark, path) == [(2, "b", 5)]
    writers.write_table(table(spark, (3, "c", 7)), path, days=["2024-01-03"])
    assert held(spark, path) == [(2, "b", 5), (3, "c", 7)]
    writers.write_table(table(spark), path)
    assert held(spark, path) == []


def test_an_upsert_empties_a_day_that_lost_its_rows(spark, tmp_path):
    path = str(tmp_path / "t")
    table(spark, (1, "a", 1), (2, "b", 1)).write.partitionBy("date_day").parquet(path)  # as another process left it
    writers.upsert(spark, table(spark), path, cluster_by=(),
                   delete_keys=table(spark, (1, "a", 0)).select("insights_key", "date_day"))
    assert held(spark, path) == [(2, "b", 1)]


def test_a_table_without_rows_can_be_read(spark, tmp_path):
    path = str(tmp_path / "t")
    writers.write_table(table(spark), path)
    assert writers.read_table(table(spark), path).count() == 0


def stopped(*_):
    raise RuntimeError("the job was stopped")


def test_a_first_load_that_stopped_half_way_is_completed(spark, sf0001, monkeypatch):
    raw = readers.Tables(spark, sf0001).insights
    whole, broken = (f"{catalogue.new_database(spark, 'first')}.staged" for _ in range(2))
    day = dt.date(2024, 3, 1)
    batch = raw.where(F.col("date").between("2024-02-20", "2024-02-22"))
    keys = lambda t: sorted(r[0] for r in t.select("insights_key").collect())
    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(catalogue, "_switch", stopped)
        loads.load_batch(spark, batch, broken, day)
    assert not catalogue.exists(spark, broken)
    assert keys(loads.load_batch(spark, batch, broken, day)) == keys(loads.load_batch(spark, batch, whole, day))


def test_readers_keep_the_old_table_until_the_new_one_is_complete(spark, monkeypatch):
    name = f"{catalogue.new_database(spark, 'gap')}.t"
    rows = lambda: sorted((r.date_day.day, r.insights_key, r.n) for r in spark.table(name).collect())
    catalogue.publish(table(spark, (1, "a", 1), (2, "b", 1), (3, "c", 1)), name, "date_day")
    files = set(spark.table(name).where("date_day = '2024-01-01'").inputFiles())
    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(catalogue, "_switch", stopped)
        catalogue.publish(table(spark, (2, "b", 5)), name, "date_day", days=["2024-01-02", "2024-01-03"])
    assert rows() == [(1, "a", 1), (2, "b", 1), (3, "c", 1)]
    # The run after it replaces one day, drops the one without rows and leaves the other's files alone.
    catalogue.publish(table(spark, (2, "b", 5)), name, "date_day", days=["2024-01-02", "2024-01-03"])
    assert rows() == [(1, "a", 1), (2, "b", 5)]
    assert files <= set(spark.table(name).inputFiles())
    # A table may be rewritten from itself.
    catalogue.publish(spark.table(name).withColumn("n", F.col("n") + 1), name, "date_day")
    assert rows() == [(1, "a", 2), (2, "b", 6)]
    catalogue.publish(table(spark), name, "date_day")
    assert rows() == []


def test_sources_can_be_named_tables(spark, sf0001):
    database = catalogue.new_database(spark, "raw")
    rates = spark.read.parquet(f"{sf0001}/exchange_rates.parquet")
    catalogue.publish(rates.withColumn("extra", F.lit(1)), f"{database}.exchange_rates")
    by_name, by_path = (readers.Tables(spark, source).rates() for source in (database, sf0001))
    assert by_name.schema == by_path.schema and by_name.exceptAll(by_path).count() == 0 and by_name.count() == by_path.count()
    with pytest.raises(readers.SchemaMismatch):
        catalogue.publish(rates.drop("source"), f"{database}.ad_insights")
        readers.Tables(spark, database).insights


def test_scratch_must_be_shared_on_a_cluster():
    assert writers.is_local("local[8]") and writers.is_local("local")
    assert not writers.is_local("spark://host:7077") and not writers.is_local("local-cluster[2,1,1024]")


def test_csv_columns_are_found_by_name(spark, tmp_path):
    (tmp_path / "rates.csv").write_text("source,extra,usd_exchange_rate,date,currency_code\nbank,x,0.9,2024-01-02,EUR\n")
    row = readers.read_with_schema(spark, str(tmp_path / "rates.csv"), EXCHANGE_RATES, "csv").first()
    assert (row["date"], row["currency_code"], row["usd_exchange_rate"], row["source"]) == (dt.date(2024, 1, 2), "EUR", 0.9, "bank")
    (tmp_path / "short.csv").write_text("source,date\nbank,2024-01-02\n")
    with pytest.raises(readers.SchemaMismatch):
        readers.read_with_schema(spark, str(tmp_path / "short.csv"), EXCHANGE_RATES, "csv")


def test_a_jump_after_flat_spend_is_an_anomaly(spark):
    spend = [100.0] * 30 + [10_000.0]
    rows = [("a", "c", dt.date(2024, 1, 1) + dt.timedelta(days=i), s, s) for i, s in enumerate(spend)]
    daily = spark.createDataFrame(rows, "account_id string, campaign_id string, date_day date, spend double, conversion_value double")
    found = [r.anomaly_type for r in analytics.spend_anomaly_detection(daily).orderBy("date_day").collect()]
    assert found == ["Not Judged"] * 7 + ["Normal"] * 23 + ["Spend Spike"]


def test_staged_columns_survive_an_empty_source(spark, sf0001):
    empty = readers.Tables(spark, sf0001).insights.limit(0)
    loaded = loads.load_batch(spark, empty, f"{catalogue.new_database(spark, 'none')}.staged", dt.date(2024, 1, 1))
    assert loaded.count() == 0 and loaded.columns == staging.staged_insights(empty).columns
