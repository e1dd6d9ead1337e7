"""Table writes: day-partitioned replaces, key upserts and progress records.

Tables are plain Parquet folders partitioned by ``date_day``.  Replacing uses
dynamic partition overwrite, so a job only swaps the day folders it produced,
at commit; a job that fails before commit leaves the published days readable.
Days that the new result no longer holds are then overwritten without rows.
Upserts stage the merged days in a scratch folder first, because Spark cannot
overwrite the partitions it is reading from in the same job.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from adlytics.sources.readers import SchemaMismatch

CHECKPOINT_DIR = "spark.checkpoint.dir"

def work_dir(spark: SparkSession) -> str:
    """Shared scratch root: the session's ``spark.checkpoint.dir``.

    When the setting is unset in a local session, a fresh folder under the system
    temp directory is made and registered as the checkpoint directory.  On a cluster
    executors would each write to a folder of their own, so there it has to be set."""
    configured = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        if not is_local(spark.sparkContext.master):
            raise ValueError(f"set {CHECKPOINT_DIR} to a folder that the driver and all executors share")
        import tempfile

        configured = tempfile.mkdtemp(prefix="adlytics-")
        spark.conf.set(CHECKPOINT_DIR, configured)
    spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def is_local(master: str) -> bool:
    """Whether driver and executors are one process."""
    return master == "local" or master.startswith("local[")


def new_scratch(spark: SparkSession, label: str) -> str:
    """A folder name under the shared scratch root that no other run uses."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_folder(spark: SparkSession, label: str):
    """A new folder under the shared scratch root that is gone after the ``with`` block."""
    path = new_scratch(spark, label)
    try:
        yield path
    finally:
        fs, p = _fs(spark, path)
        fs.delete(p, True)


@contextmanager
def session_settings(spark: SparkSession, values: dict[str, str]):
    """The session has these settings inside the ``with`` block; its own return afterwards."""
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows of ``df``, written to a new scratch folder once and read from there."""
    path = new_scratch(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def read_table(like: DataFrame, path: str) -> DataFrame:
    """The table at ``path`` with the columns of ``like``; no rows if nothing was ever written to it."""
    if not table_exists(like.sparkSession, path):
        return like.limit(0)
    return like.sparkSession.read.schema(like.schema).parquet(path).select(*like.columns)


def _day_files(spark: SparkSession, path: str, partition_by: str) -> dict[str, str]:
    """Each data file of a partitioned table with its partition's value."""
    if not table_exists(spark, path):
        return {}
    return {f: f.split(f"/{partition_by}=", 1)[1].split("/")[0] for f in spark.read.parquet(path).inputFiles()
            if f"/{partition_by}=" in f}


def empty_days(like: DataFrame, path: str, partition_by: str, days) -> None:
    """Overwrite the given days of a table without rows."""
    for day in sorted(days):
        write_partition(like.limit(0), path, partition_by, day)


def same_schema(a, b) -> bool:
    return [(f.name, f.dataType) for f in a.fields] == [(f.name, f.dataType) for f in b.fields]


def check_schema(spark: SparkSession, incoming: DataFrame, path: str, partition_by: str | None) -> None:
    """Raise when the stored table's columns or types differ from ``incoming``."""
    if not table_exists(spark, path):
        return
    stored = spark.read.parquet(path)
    order = incoming.columns
    if sorted(stored.columns) != sorted(order) or not same_schema(stored.select(*order).schema, incoming.schema):
        raise SchemaMismatch(f"schema of {path} differs from the incoming rows: "
                             f"{stored.schema.simpleString()} vs {incoming.schema.simpleString()}")


def write_table(df: DataFrame, path: str, partition_by: str | None = "date_day", cluster_by=(),
                mode: str = "overwrite", days=None) -> None:
    """Write a table that afterwards holds exactly the rows of ``df``.

    With ``days`` (texts like 2024-01-31), ``df`` stands for these days of a partitioned
    table only, and all other days stay as they are.

    Rows are rebalanced on the partition column (adaptive execution splits a
    heavy day across tasks) and sorted by ``cluster_by`` inside files, so
    Parquet min/max statistics can skip row groups on those columns."""
    writer_df = df
    if partition_by:
        writer_df = df.hint("rebalance", partition_by)
        writer_df = writer_df.sortWithinPartitions(partition_by, *cluster_by)
        writer = (writer_df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
                  .partitionBy(partition_by))
        before = _day_files(df.sparkSession, path, partition_by) if mode == "overwrite" else {}
        writer.parquet(path)
        if before:
            # A day whose files are still there got no rows from this write.
            stale = {day for f, day in _day_files(df.sparkSession, path, partition_by).items() if f in before}
            empty_days(df, path, partition_by, stale if days is None else stale & set(days))
        return
    else:
        if cluster_by:
            writer_df = writer_df.sortWithinPartitions(*cluster_by)
        writer = writer_df.write.mode(mode)
    writer.parquet(path)


def upsert(spark: SparkSession, batch: DataFrame, path: str, key: str = "insights_key",
           partition_by: str = "date_day", cluster_by=("account_id", "campaign_id"),
           delete_keys: DataFrame | None = None) -> None:
    """Merge ``batch`` into the table at ``path`` by ``key``.

    Present keys are replaced, new keys appended; keys in ``delete_keys`` (a
    frame with ``key`` and ``partition_by``) are removed.  Only the days touched
    by the batch are rewritten.  Raises ``SchemaMismatch`` when the stored
    schema differs.  Rerunning the same batch gives the same table."""
    if not table_exists(spark, path):
        write_table(batch, path, partition_by, cluster_by)
        return
    check_schema(spark, batch, path, partition_by)
    stored = spark.read.parquet(path).select(*batch.columns)
    touched = batch.select(partition_by)
    removed = batch.select(key, partition_by)
    if delete_keys is not None:
        touched = touched.unionByName(delete_keys.select(partition_by))
        removed = removed.unionByName(delete_keys.select(key, partition_by))
    touched = touched.distinct()
    # The semi join on the partition column lets dynamic partition pruning skip untouched days.
    kept = stored.join(touched, partition_by, "left_semi").join(removed, [key, partition_by], "left_anti")
    merged = kept.unionByName(batch)
    staging_path = f"{path.rstrip('/')}_staging/{uuid.uuid4().hex[:12]}"
    merged.write.mode("overwrite").parquet(staging_path)
    staged = spark.read.schema(merged.schema).parquet(staging_path)
    # One value per touched day; a day whose rows were all deleted ends without rows.
    write_table(staged, path, partition_by, cluster_by, days=[str(r[0]) for r in touched.collect()])
    # The merged copy was made by this call; remove it once the table holds its rows.
    fs, staging_dir = _fs(spark, staging_path)
    fs.delete(staging_dir, True)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def mark_done(spark: SparkSession, log_dir: str, name: str) -> None:
    """Record a finished step as an empty marker file (one small metadata write)."""
    fs, p = _fs(spark, f"{log_dir.rstrip('/')}/{name}")
    fs.create(p, True).close()


def done_markers(spark: SparkSession, log_dir: str) -> set[str]:
    fs, p = _fs(spark, log_dir)
    if not fs.exists(p):
        return set()
    return {s.getPath().getName() for s in fs.listStatus(p)}


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly in ``path``."""
    fs, p = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def write_partition(df: DataFrame, path: str, partition_by: str, value, cluster_by=()) -> None:
    """Replace one partition folder (``<path>/<column>=<value>``) with ``df``'s rows."""
    out = df.drop(partition_by)
    if cluster_by:
        out = out.sortWithinPartitions(*cluster_by)
    out.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{partition_by}={value}")
