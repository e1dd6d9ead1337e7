"""Named tables that readers never see half-written.

A table is a view over its newest version.  Publishing writes new files, registers them as a version of their
own and then points the view at it, in one step of the catalogue.  Until that step readers get the old rows,
after it the new ones; a job that stops before it has changed nothing, and the next run starts afresh.

Tables partitioned by day can replace single days: the new version takes over the other days' folders as they
are.  Old versions stay registered under ``<table>__<version>``, and their files in place, until they are
dropped by whoever looks after the catalogue.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adlytics.sources.readers import SchemaMismatch
from adlytics.sources.writers import new_scratch, same_schema, session_settings, subfolders

#: Tasks that copy rows from table to table sort what they read, so they read little enough for their memory.
SMALL_READS = {"spark.sql.files.maxPartitionBytes": "16m", "spark.sql.files.openCostInBytes": "1m"}

#: Keys are hexadecimal digits, which this codec stores in half the space.
CODEC = "zstd"

#: Days registered with one statement.
DAYS_A_STATEMENT = 500


def new_database(spark: SparkSession, label: str) -> str:
    """A database of its own in the session's shared scratch space, for a run that names no target."""
    name = f"{label}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{new_scratch(spark, label)}'")
    return name


def exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def notes(spark: SparkSession, name: str) -> dict[str, str]:
    """What was noted with the table's newest version; nothing for a table that doesn't exist."""
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()} if exists(spark, name) else {}


def check_schema(incoming: DataFrame, name: str) -> None:
    """Raise when the stored table's columns or types differ from ``incoming``."""
    if exists(incoming.sparkSession, name):
        stored = incoming.sparkSession.table(name)
        if sorted(stored.columns) != sorted(incoming.columns) or not same_schema(
                stored.select(*incoming.columns).schema, incoming.schema):
            raise SchemaMismatch(f"schema of {name} differs from the incoming rows: "
                                 f"{stored.schema.simpleString()} vs {incoming.schema.simpleString()}")


def _day_folders(spark: SparkSession, name: str, partition_by: str) -> dict[str, str]:
    """The folder of each partition that has rows."""
    folders = {f.rsplit("/", 1)[0] for f in spark.table(name).inputFiles()}
    return {f.rsplit(f"/{partition_by}=", 1)[1]: f for f in folders if f"/{partition_by}=" in f}


def publish(df: DataFrame, name: str, partition_by: str | None = None, cluster_by: Iterable[str] = (),
            days: Iterable[str] | None = None, noted: dict[str, str] | None = None, gathered: bool = False,
            counted: Observation | None = None) -> DataFrame:
    """Make ``name`` (``database.table``) hold exactly the rows of ``df``; returns the table.

    With ``days`` (texts like 2024-01-31), ``df`` stands for these partitions only: they are replaced, those it
    has no rows for vanish, and all others keep their files.  ``df`` may read the table itself.  ``noted`` is
    stored with the new version, in the same step.  ``gathered`` says that the rows of a partition already lie
    together, as when they come from a table with the same partitions, and need no shuffle.  ``counted`` gets the
    number of rows written, as ``rows``."""
    folder = write_version(df, name, partition_by, cluster_by, gathered, counted)
    return show_version(df.sparkSession, folder, df.schema, name, partition_by, days, noted)


def write_version(df: DataFrame, name: str, partition_by: str | None = None, cluster_by: Iterable[str] = (),
                  gathered: bool = False, counted: Observation | None = None) -> str:
    """Write the rows of ``df`` as a version of ``name`` that readers don't see before ``show_version``; returns its folder."""
    spark = df.sparkSession
    check_schema(df, name)
    database, table = name.rsplit(".", 1)
    folder = f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/{table}__{uuid.uuid4().hex[:12]}"
    # Adaptive execution splits a heavy day over several tasks.
    rows = df.hint("rebalance", partition_by) if partition_by and not gathered else df
    if counted is not None:  # after the last shuffle, where a task that runs again isn't counted twice
        rows = rows.observe(counted, F.count(F.lit(1)).alias("rows"))
    if partition_by:
        with session_settings(spark, SMALL_READS):
            rows.sortWithinPartitions(partition_by, *cluster_by).write.partitionBy(partition_by).parquet(folder, compression=CODEC)
    else:
        rows.write.parquet(folder, compression=CODEC)
    return folder


def show_version(spark: SparkSession, folder: str, schema: StructType, name: str, partition_by: str | None = None,
                 days: Iterable[str] | None = None, noted: dict[str, str] | None = None) -> DataFrame:
    """Make ``name`` hold the rows that ``write_version`` left in ``folder``; returns the table.

    With ``days`` only these partitions are taken from there, and all others keep their files."""
    database, version = name.rsplit(".", 1)[0], folder.rsplit("/", 1)[1]
    kept = _day_folders(spark, name, partition_by) if days is not None and exists(spark, name) else {}
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    spark.sql(f"CREATE TABLE {database}.{version} ({columns}) USING parquet "
              + (f"PARTITIONED BY ({partition_by}) " if partition_by else "") + f"LOCATION '{folder}'")
    if partition_by:
        written = {f.split("=", 1)[1]: f"{folder}/{f}" for f in subfolders(spark, folder) if f.startswith(f"{partition_by}=")}
        if days is not None:
            replaced = set(days)
            written = {d: f for d, f in kept.items() if d not in replaced} | {d: f for d, f in written.items() if d in replaced}
        parts = [f"PARTITION ({partition_by} = '{d}') LOCATION '{f}'" for d, f in sorted(written.items())]
        for k in range(0, len(parts), DAYS_A_STATEMENT):
            spark.sql(f"ALTER TABLE {database}.{version} ADD " + " ".join(parts[k:k + DAYS_A_STATEMENT]))
    _switch(spark, name, version, schema.names, noted or {})
    return spark.table(name)


def _switch(spark: SparkSession, name: str, version: str, columns: list[str], noted: dict[str, str]) -> None:
    """Point the table's view at a version."""
    properties = ", ".join(f"'{k}' = '{v}'" for k, v in {"version": version, **noted}.items())
    spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ({properties}) AS "
              f"SELECT {', '.join(f'`{c}`' for c in columns)} FROM {name.rsplit('.', 1)[0]}.{version}")


def upsert(batch: DataFrame, name: str, days: Iterable[str], key: str = "insights_key", partition_by: str = "date_day",
           cluster_by: Iterable[str] = ("account_id", "campaign_id"), noted: dict[str, str] | None = None) -> DataFrame:
    """Replace rows of ``name`` whose ``key`` is in ``batch``, and add the others; returns the table.

    ``days`` holds every day of the batch's rows; only these days are read and written again."""
    spark = batch.sparkSession
    if not exists(spark, name):
        return publish(batch, name, partition_by, cluster_by, noted=noted)
    check_schema(batch, name)
    days = sorted(set(days))
    stored = spark.table(name).where(F.col(partition_by).isin([F.lit(d).cast("date") for d in days]) if days else F.lit(False))
    both = stored.select(*batch.columns, F.lit(0).alias("_newer")).unionByName(batch.withColumn("_newer", F.lit(1)))
    first = Window.partitionBy(partition_by, key).orderBy(F.desc("_newer"))
    merged = both.withColumn("_place", F.row_number().over(first)).where("_place = 1").select(*batch.columns)
    return publish(merged, name, partition_by, cluster_by, days, noted)
