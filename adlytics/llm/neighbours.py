"""Nearest neighbours by inner product along shifted space-filling curves.

Vectors are projected at random to a few dimensions, shifted, and ordered along a Hilbert curve, which
keeps many near vectors close in one dimension; each of several curves finds others.  Spark range-
partitions every ordering and cuts it into stretches of equal size.  The queries of a stretch meet all vectors
within a window around it on each curve, batch by batch; exact inner products rank them, and only the best that a
query met on a curve leave the task.

An extra coordinate gives all vectors the same length, which turns the largest inner product into the
smallest distance.  The window is fitted: over a sample of queries with known neighbours, it is the
narrowest that holds the wished share of them on at least one curve.  How far it has to reach depends on
the vectors: few hundred places if they lie near a surface of few dimensions, a good part of the curve
if they fill the whole space, as no ordering can then keep neighbours together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlytics.llm.storage import stored
from adlytics.llm.vectors import matrix, ranked, vectors_by_length

DIMENSIONS, BITS = 8, 7
#: Places on a curve whose queries are searched together.
STRETCH = 2**16
FOUND = "query_id bigint, vec_id bigint, score double"


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions on a Hilbert curve of points with integer coordinates below ``2**bits``, one per row.

    Skilling's transform: undo the rotations from the highest bit on, Gray-encode, interleave."""
    x = [c.astype(np.int64) for c in cells.T]
    for b in range(bits - 1, 0, -1):
        low = (1 << b) - 1
        for i in range(len(x)):
            flip = (x[i] >> b & 1).astype(bool)
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(flip, x[0] ^ low, x[0] ^ swap)
            x[i] = x[i] ^ swap if i else x[0]
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> b & 1, (1 << b) - 1, 0)
    keys = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for c in x:
            keys = keys << 1 | (c ^ turn) >> b & 1
    return keys


def _curve_keys(curves: int, longest: float):
    """Each vector's key on every curve; queries are stretched to the greatest length, others lifted to it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x, asks = matrix(batch.column("data")), batch.column("asks").to_numpy(zero_copy_only=False)
            norm = np.linalg.norm(x, axis=1)
            lift = np.where(asks, 0.0, np.sqrt(np.maximum(longest**2 - norm**2, 0.0)))
            points = np.column_stack([x / np.where(asks, norm, longest)[:, None], lift / longest])
            for curve in range(curves):
                random = np.random.default_rng(curve)
                turn = random.normal(size=(points.shape[1], DIMENSIONS)) * np.sqrt(x.shape[1])
                shifted = points @ turn / np.sqrt(x.shape[1]) + random.uniform(-0.5, 0.5, DIMENSIONS)
                # Coordinates of unit vectors follow a normal distribution; 4 on either side covers them.
                cells = np.clip((shifted + 4.5) / 9 * 2**BITS, 0, 2**BITS - 1)
                yield pa.record_batch({"curve": pa.array([curve] * len(x), pa.int32()), "key": hilbert_keys(cells),
                                       "vec_id": batch.column("vec_id"), "asks": batch.column("asks")})

    return run


class Nearest:
    """The ``k`` best vectors that each query has met, itself left out, ties to smaller ids."""

    def __init__(self, ids: np.ndarray, x: np.ndarray, k: int):
        self.ids, self.x, self.k = ids, x, k
        self.least = np.full(len(ids), -np.inf)  # what a vector has to reach to be among them
        self.query, self.found, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def meet(self, ids: np.ndarray, x: np.ndarray) -> None:
        parts = [(self.query, self.found, self.score)]
        for at in range(0, len(self.x), 256):
            own, least = self.x[at:at + 256], self.least[at:at + 256]
            scores = own @ x.T
            scores[self.ids[at:at + 256, None] == ids] = -np.inf
            if np.isinf(least).any():
                n = min(self.k, len(ids))
                least = np.maximum(least, np.partition(scores, -n, axis=1)[:, -n])
            query, near = np.nonzero((scores >= (least - 1e-9 * np.abs(least) - 1e-12)[:, None]) & (scores > -np.inf))
            # Summed one by one, equal vectors get equal scores whatever batch they came in.
            parts.append((query + at, ids[near], (x[near] * own[query]).sum(axis=1)))
        query, found, score = map(np.concatenate, zip(*parts))
        order = np.lexsort([found, -score, query])
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kept = order[place < self.k]
        self.query, self.found, self.score = query[place < self.k], found[kept], score[kept]
        self.least[query[place == self.k - 1]] = score[order[place == self.k - 1]]

    def rows(self) -> pa.RecordBatch:
        return pa.record_batch({"query_id": self.ids[self.query], "vec_id": self.found, "score": self.score})


def _search_stretches(k: int):
    """Rows sorted by curve, stretch and role: the queries of a stretch come first, then the vectors they meet."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretch, ids, held, nearest = None, [], [], None
        for batch in batches:
            keys = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("curve", "stretch", "asks")])
            edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
            for a, b in zip(edges, edges[1:]):
                if a == b:
                    continue
                part, own = batch.slice(a, b - a), tuple(keys[a, :2])
                if own != stretch:
                    if nearest:
                        yield nearest.rows()
                    stretch, ids, held, nearest = own, [], [], None
                part_ids, x = part.column("vec_id").to_numpy(), matrix(part.column("data"))
                if keys[a, 2]:
                    ids.append(part_ids)
                    held.append(x)
                elif held:
                    nearest = nearest or Nearest(np.concatenate(ids), np.concatenate(held), k)
                    nearest.meet(part_ids, x)
        if nearest:
            yield nearest.rows()

    return run


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_neighbours(table: DataFrame, is_query: F.Column, k: int = 20, curves: int = 4, recall: float = 0.96,
                       sample: int = 200) -> DataFrame:
    """The ``k`` nearest rows found for each query row: ``query_id, rank, vec_id, score``.

    ``table`` has ``vec_id`` and ``embedding``; ``is_query`` chooses the queries among its rows, which are
    searched like all others except by themselves.  Nearest means the largest inner product, ties going to
    the smaller vec_id.  Vectors are compared with those of their own length, and unusable ones (see
    ``vectors_by_length``) take no part; no queries give no rows.  The window is fitted on ``sample`` queries to
    find the share ``recall`` of their true neighbours."""
    return reduce(DataFrame.unionByName, (_nearest(v, is_query, k, curves, recall, sample) for v in vectors_by_length(table)))


def _nearest(vectors: DataFrame, is_query: F.Column, k: int, curves: int, recall: float, sample: int) -> DataFrame:
    # Of equal vectors, no query can need more than the k + 1 smallest ids.
    copies = Window.partitionBy("data").orderBy("vec_id")
    items = stored(vectors.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
                   .select("vec_id", "data"), "items")
    queries = stored(vectors.where(is_query), "queries")

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch({"n": [float(np.linalg.norm(matrix(batch.column("data")), axis=1).max())]})

    longest = items.mapInArrow(lengths, "n double").agg(F.max("n")).first()[0]
    both = items.withColumn("asks", F.lit(False)).unionByName(queries.withColumn("asks", F.lit(True)))
    if longest is None:
        return both.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    places = ranked(both.mapInArrow(_curve_keys(curves, longest), "curve int, key bigint, vec_id bigint, asks boolean"),
                    "curve", "key", "vec_id", "asks")
    window = _fit_window(items, queries, places, k, recall, sample)

    # Ranks run on from curve to curve; stretches start anew on each.
    starts = places.groupBy("curve").agg(F.min("rank").alias("start"))
    at = places.join(F.broadcast(starts), "curve").withColumn("at", F.col("rank") - F.col("start"))
    stretch = lambda place: F.floor(place / STRETCH)
    reach = F.sequence(stretch(F.greatest(F.col("at") - window, F.lit(0))), stretch(F.col("at") + window))
    asked = at.where("asks").select("vec_id", "curve", "asks", stretch(F.col("at")).alias("stretch"))
    met = at.where("not asks").select("vec_id", "curve", "asks", F.explode(reach).alias("stretch")).join(
        asked.select("curve", "stretch").distinct(), ["curve", "stretch"], "left_semi")
    columns = ("curve", "stretch", "asks", "vec_id", "data")
    dealt = queries.join(asked, "vec_id").select(*columns).unionByName(items.join(met, "vec_id").select(*columns))
    found = (dealt.repartition("curve", "stretch").sortWithinPartitions("curve", "stretch", F.desc("asks"), "vec_id")
             .mapInArrow(_search_stretches(k), FOUND))
    return _best(found, k).select("query_id", "rank", "vec_id", "score")


def _fit_window(items: DataFrame, queries: DataFrame, places: DataFrame, k: int, recall: float, sample: int) -> int:
    chosen = queries.orderBy(F.xxhash64("vec_id")).limit(sample).collect()
    if not chosen:
        return 0
    ids, x = np.array([r["vec_id"] for r in chosen]), np.array([np.frombuffer(r["data"], "<f8") for r in chosen])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = Nearest(ids, x, k)
        for batch in batches:
            if batch.num_rows:
                nearest.meet(batch.column("vec_id").to_numpy(), matrix(batch.column("data")))
        yield nearest.rows()

    true = _best(items.mapInArrow(scan, FOUND), k).select("query_id", "vec_id")
    asked = places.where("asks").select(F.col("vec_id").alias("query_id"), "curve", F.col("rank").alias("own"))
    apart = (places.where("not asks").join(true, "vec_id").join(asked, ["query_id", "curve"])
             .groupBy("query_id", "vec_id").agg(F.min(F.abs(F.col("rank") - F.col("own"))).alias("apart")))
    return int(apart.agg(F.percentile("apart", F.lit(recall))).first()[0] or 0) + 1
