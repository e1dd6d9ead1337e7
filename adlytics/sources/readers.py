"""Scans of the raw exports with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlytics.sources.schemas import EXCHANGE_RATES, SOURCES


class SchemaMismatch(ValueError):
    """A table lacks a declared column or a stored table's schema changed."""


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (``<name>.parquet`` if present)."""
    candidate = os.path.join(folder, f"{name}.parquet")
    if "://" in folder or os.path.exists(candidate):
        return candidate
    return os.path.join(folder, name)


def read_with_schema(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read ``path`` imposing ``schema``; raise if a declared column is missing.

    With ``fmt`` "table", ``path`` is a name in the catalogue, whose columns are cast to the declared types."""
    if fmt == "table":
        table = spark.table(path)
        missing = [f.name for f in schema.fields if f.name not in table.columns]
        if missing:
            raise SchemaMismatch(f"{path} lacks declared columns {missing}")
        return table.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields))
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    found = reader.load(path).columns
    missing = [f.name for f in schema.fields if f.name not in found]
    if missing:
        raise SchemaMismatch(f"{path} lacks declared columns {missing}")
    if fmt == "csv":  # files may order their columns differently; the header tells
        schema_by_name = {f.name: f for f in schema.fields}
        ordered = T.StructType([schema_by_name.get(name, T.StructField(name, T.StringType())) for name in found])
        return reader.schema(ordered).load(path).select(*schema.fieldNames())
    return reader.schema(schema).load(path).select(*schema.fieldNames())


def read_source(spark: SparkSession, kind: str, location: str, fmt: str = "parquet") -> DataFrame:
    """One of the raw exports by kind: ad_insights, campaign_snapshots, ad_snapshots,
    audience_demographics, audience_locations or exchange_rates."""
    if kind not in SOURCES:
        raise KeyError(f"unknown source {kind!r}; expected one of {sorted(SOURCES)}")
    return read_with_schema(spark, location, SOURCES[kind], fmt)


def read_rates(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """The currency-rate file with the rate day and source renamed for joining."""
    rates = read_with_schema(spark, location, EXCHANGE_RATES, fmt)
    return rates.select(
        F.col("currency_code"),
        F.col("date").alias("exchange_rate_date"),
        F.col("usd_exchange_rate"),
        F.col("source").alias("exchange_rate_source"),
    )


class Tables:
    """The raw tables of one landing folder or catalogue database, read lazily with declared schemas.

    A source without a slash is a database."""

    def __init__(self, spark: SparkSession, source: str):
        self.spark, self.source = spark, source

    def _place(self, kind: str) -> tuple[str, str]:
        if "/" in self.source:
            return table_path(self.source, kind), "parquet"
        return f"{self.source}.{kind}", "table"

    def raw(self, kind: str) -> DataFrame:
        return read_source(self.spark, kind, *self._place(kind))

    def rates(self) -> DataFrame:
        return read_rates(self.spark, *self._place("exchange_rates"))

    @property
    def insights(self) -> DataFrame:
        return self.raw("ad_insights")
