"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

Vectors of length one are projected on many random lines.  On each line two vectors collide when one
lies within a window around the other; the difference of a pair at distance d is normally distributed
with deviation d, so the number of collisions of a pair tells its distance.  Pairs at the similarity
threshold reach ``least_collisions`` with probability ``recall``; only pairs that reach it are verified
with their exact cosine.

The order along the first line cuts the vectors into blocks, and blocks farther apart than the window
are never compared.  Windows have to be wide to keep the recall, so the comparisons still grow with the
square of the number of different vectors; they are operations on single bytes.  Equal vectors count as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import comb, erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlytics.llm.components import connected_components, merge_labels
from adlytics.llm.storage import stored
from adlytics.llm.vectors import matrix, ranked, vectors_by_length

LINES = 32
#: The window's half width, in deviations of the difference of a pair at the threshold.
DEVIATIONS = 2.5
BLOCK = 4096
#: Steps per unit of the projections' byte form, which covers 4.25 on either side of zero.
STEPS = 30
OUT = "kind int, a bigint, b bigint"


def least_collisions(recall: float, lines: int = LINES) -> int:
    """The count that a pair at the threshold reaches with probability ``recall``."""
    hit, reached, n = erf(DEVIATIONS / sqrt(2)), 0.0, lines + 1
    while reached < recall:
        n -= 1
        reached += comb(lines, n) * hit**n * (1 - hit) ** (lines - n)
    return n


def projections(x: np.ndarray) -> np.ndarray:
    """Each vector's place on every line, in bytes; one row per line."""
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    lines = np.random.default_rng(7).normal(size=(x.shape[1], LINES))
    return np.ascontiguousarray(np.clip((unit @ lines) * STEPS + 128, 0, 255).astype(np.uint8).T)


def colliding_pairs(left: np.ndarray, right: np.ndarray, window: int, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of rows whose projections collide on at least ``least`` lines."""
    rows = max(1, 2**17 // max(1, left.shape[1]))
    for at in range(0, right.shape[1], rows):
        part = right[:, at:at + rows]
        count = np.zeros((part.shape[1], left.shape[1]), np.uint8)
        apart, near = np.empty_like(count), np.empty(count.shape, bool)
        for a, b in zip(left, part):
            # The distance from the window's lower end; below it the bytes wrap around to large numbers.
            low, high = np.maximum(b, window) - window, np.minimum(b, 255 - window) + window
            np.subtract(a[None, :], low[:, None], out=apart)
            np.less_equal(apart, (high - low)[:, None], out=near)
            count += near
        j, i = np.nonzero(count >= least)
        yield i, j + at


def _compare(similarity: float, recall: float):
    """Rows sorted by task and side: the task's own block first, then all vectors from there on within reach.

    Returns kind 0: a vector and how many others (copies counted) it links with; kind 1: links."""
    window = int(np.ceil(DEVIATIONS * sqrt(2 - 2 * similarity) * STEPS)) + 1
    least = least_collisions(recall)

    def compare(left: dict, right: dict, same: bool) -> Iterator[pa.RecordBatch]:
        n = len(left["id"])
        labels, links = np.arange(n + len(right["id"])), np.zeros(n + len(right["id"]), np.int64)
        for i, j in colliding_pairs(left["lines"], right["lines"], window, least):
            if same:
                i, j = i[i < j], j[i < j]
            for at in range(0, len(i), 2**15):
                a, b = i[at:at + 2**15], j[at:at + 2**15]
                linked = (left["unit"][a] * right["unit"][b]).sum(axis=1) >= similarity
                a, b = a[linked], b[linked]
                np.add.at(links, a, right["copies"][b])
                np.add.at(links, n + b, left["copies"][a])
                labels = merge_labels(labels, a, n + b)
        ids = np.concatenate([left["id"], right["id"]])
        counted, moved = np.flatnonzero(links), np.flatnonzero(labels != np.arange(len(labels)))
        yield pa.record_batch({"kind": np.repeat(np.int32([0, 1]), [len(counted), len(moved)]),
                               "a": np.concatenate([ids[counted], ids[moved]]),
                               "b": np.concatenate([links[counted], ids[labels[moved]]])})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, own = None, []
        for batch in batches:
            tasks, sides = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("task", "side"))
            cut = np.flatnonzero((tasks[1:] != tasks[:-1]) | (sides[1:] != sides[:-1])) + 1
            for a, b in zip([0, *cut], [*cut, len(tasks)]):
                if a == b:
                    continue
                part = batch.slice(a, b - a)
                x = matrix(part.column("data"))
                rows = {"id": part.column("vec_id").to_numpy(), "copies": part.column("copies").to_numpy(),
                        "lines": projections(x), "unit": x / np.linalg.norm(x, axis=1, keepdims=True)}
                if tasks[a] != task:
                    task, own = tasks[a], []
                if sides[a] == 0:
                    for earlier in own:
                        yield from compare(earlier, rows, False)
                    yield from compare(rows, rows, True)
                    own.append(rows)
                else:
                    for block in own:
                        yield from compare(block, rows, False)

    return run


def near_duplicate_vectors(table: DataFrame, similarity: float = 0.9, recall: float = 0.999) -> DataFrame:
    """Every row's links and component: ``vec_id, n_links, component_id, kept``.

    ``table`` has ``vec_id`` and ``embedding``.  Rows link at a cosine of ``similarity`` or more;
    ``component_id`` is the smallest vec_id reachable over links, and ``kept`` marks that row.  Vectors link only
    with those of their own length, and unusable ones (see ``vectors_by_length``) with nothing.  An empty table
    gives an empty result."""
    known = reduce(DataFrame.unionByName, (_linked(v, similarity, recall) for v in vectors_by_length(table)))
    return table.select("vec_id").join(known.dropDuplicates(["vec_id"]), "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"))


def _linked(vectors: DataFrame, similarity: float, recall: float) -> DataFrame:
    """``vec_id, n_links, component_id`` of vectors of one length."""
    distinct = stored(vectors.groupBy("data").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "distinct")
    member = vectors.join(distinct.select("data", F.col("vec_id").alias("first"), "copies"), "data").select(
        "vec_id", "first", "copies")

    def first_line(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("place", pa.array(projections(matrix(batch.column("data")))[0].astype(np.int32)))

    placed = ranked(distinct.mapInArrow(first_line, "data binary, vec_id bigint, copies bigint, place int"), "place", "vec_id")
    placed = placed.withColumn("block", F.floor(F.col("rank") / BLOCK))
    # Two numbers per block reach the driver: where it starts and ends on the first line.
    edges = placed.groupBy("block").agg(F.min("place").alias("low"), F.max("place").alias("high")).orderBy("block").collect()
    window = 2 * DEVIATIONS * sqrt(2 - 2 * similarity) * STEPS + 2  # one miss must not decide, so twice as wide
    first = np.searchsorted([e["high"] for e in edges], [e["low"] - window for e in edges]).tolist()
    reach = vectors.sparkSession.createDataFrame([(e["block"], f) for e, f in zip(edges, first)], "block bigint, nearest bigint")
    dealt = placed.join(F.broadcast(reach), "block").select(
        "vec_id", "copies", "data", "block", F.explode(F.sequence("nearest", "block")).alias("task"))
    dealt = dealt.withColumn("side", F.when(F.col("task") == F.col("block"), 0).otherwise(1))
    found = stored(dealt.select("task", "side", "vec_id", "copies", "data").repartition("task")
                   .sortWithinPartitions("task", "side", "vec_id").mapInArrow(_compare(similarity, recall), OUT), "pairs")
    links = found.where("kind = 0").groupBy(F.col("a").alias("first")).agg(F.sum("b").alias("links"))
    groups = connected_components(found.where("kind = 1").select("a", "b")).withColumnRenamed("node", "first")
    return member.join(links, "first", "left").join(groups, "first", "left").select(
        "vec_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"))
