"""Embedding columns as packed vectors, and global ranks along an order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlytics.llm.storage import stored


def vectors_by_length(table: DataFrame, vector: str = "embedding") -> list[DataFrame]:
    """``vec_id, data``: usable vectors as 64-bit numbers in bytes, one table for each length that occurs.

    Null and zero vectors and those with null or non-finite components are left out.  The vectors are written
    once.  Without any, there is one empty table."""
    value = F.col(vector).cast("array<double>")
    finite = F.forall(value, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)) & ~F.isnan(v))
    good = table.select("vec_id", value.alias("v")).where(
        F.col("vec_id").isNotNull() & finite & F.exists(value, lambda v: v != 0))

    def run(batches):
        for batch in batches:
            yield pa.record_batch({"vec_id": batch.column("vec_id"), "data": pa.array(
                [np.array(v.values.to_numpy(zero_copy_only=False), "<f8").tobytes() for v in batch.column("v")], pa.binary())})

    packed = stored(good.mapInArrow(run, "vec_id bigint, data binary"), "vectors")
    size = F.octet_length("data")
    lengths = sorted(n for n, in packed.select(size).distinct().collect())
    return [packed.where(size == n) for n in lengths] if len(lengths) > 1 else [packed]


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a packed column as rows."""
    return np.frombuffer(b"".join(column.to_pylist()), "<f8").reshape(len(column), -1)


def ranked(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``rank``, their place from 0 in the order of the columns named.

    Rows are range-partitioned and sorted; only the partitions' row counts reach the driver.  End the
    order with a unique column, so that equal keys spread over partitions."""
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("rank", F.monotonically_increasing_id()), "ranked")
    part: Column = F.shiftright("rank", 33)
    counts = sorted(placed.groupBy(part.alias("part")).count().collect())
    before = np.cumsum([0, *(c for _, c in counts)]).tolist()
    offsets = rows.sparkSession.createDataFrame(
        [(p, b) for (p, _), b in zip(counts, before)], "part bigint, before bigint")
    return placed.withColumn("part", part).join(F.broadcast(offsets), "part").withColumn(
        "rank", F.col("before") + F.col("rank") % 2**33).drop("part", "before")
