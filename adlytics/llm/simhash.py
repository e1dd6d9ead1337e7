"""SimHash near-duplicate detection with bit-sliced comparison.

A document's 64-bit fingerprint has bit b set when over half of its word shingles' hashes have it
set.  Near copies differ in a few bits.  Fingerprints that can be close share at least two of
``max_bits + 2`` blocks of bits, so only those that share two blocks are compared.  The comparison
keeps the bits of a block of fingerprints as vertical planes: one bitwise operation advances 64
distances at once, carry-save counters add up the differing bits, and rows whose distances are all
beyond the radius drop out before the last plane.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlytics.llm.components import connected_components, merge_labels
from adlytics.llm.storage import stored

#: Fingerprints compared at once; larger groups are dealt out as pairs of such chunks.
CHUNK = 4096
#: A-Z in lower case, ASCII white space as a space.
_SPACED_LOWER = bytes(32 if c in b" \t\n\r\x0b\x0c" else c for c in bytes(range(256)).lower())


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The unsigned fingerprint of one text; 0 for null or a text without words.

    A-Z are lower-cased, words are parted by ASCII white space, and a text with fewer words than a
    shingle is hashed as a whole."""
    joined = (text or "").encode().translate(_SPACED_LOWER)
    if b"  " in joined or joined[:1] == b" " or joined[-1:] == b" ":
        joined = b" ".join(joined.split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32).tolist()
    starts, ends = [0, *(g + 1 for g in gaps)], [*gaps, len(joined)]
    ends = ends[min(shingle_words, len(ends)) - 1:]
    digest, counts, n = xxhash.xxh64_digest, np.zeros(64, np.int64), len(ends)
    for at in range(0, n, 65_025):  # 255 * 255 rows: sums of 255 rows fit a byte
        h = np.frombuffer(b"".join([digest(joined[s:e], 42) for s, e in zip(starts[at:], ends[at:at + 65_025])]), ">u8")
        bits = np.unpackbits(h.astype(np.uint64).view(np.uint8), bitorder="little").reshape(-1, 64)
        whole = len(bits) // 255 * 255
        if whole:
            counts += bits[:whole].reshape(-1, 255, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
        counts += bits[whole:].sum(axis=0, dtype=np.uint8)
    return int(np.packbits(counts * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprint_column(text: Column, shingle_words: int = 3) -> Column:
    """``fingerprint`` of a text column as a signed 64-bit integer, never null."""
    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        # One text at a time becomes a Python string.
        return pa.array(np.array([fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64).view(np.int64))

    return of(text)


def close_rows(prints: np.ndarray, max_bits: int, rows: int = 256) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (i, j), i < j, of 64-bit fingerprints at ``max_bits`` or fewer differing bits."""
    n = len(prints)
    width = -(-n // 64)
    bits = np.unpackbits(prints.view(np.uint8), bitorder="little").reshape(n, 64)
    padded = np.zeros((64, width * 64), np.uint8)
    padded[:, :n] = bits.T
    planes = np.packbits(padded, axis=1, bitorder="little").view(np.uint64)
    full = np.uint64(2**64 - 1)
    digits = (max_bits + 1).bit_length()
    start = 2**digits - max_bits - 1  # the counter overflows at the first bit beyond the radius
    for first in range(0, n, rows):
        query = np.arange(first, min(n, first + rows))
        # Rows up to the query itself count as beyond the radius, as does the padding.
        past = np.packbits((np.arange(width * 64) <= query[:, None]) | (np.arange(width * 64) >= n),
                           axis=1, bitorder="little").view(np.uint64)
        counter = [np.full_like(past, full if start >> d & 1 else 0) for d in range(digits)]
        for b in range(64):
            carry = planes[b] ^ np.where(bits[query, b], full, np.uint64(0))[:, None]
            for d in range(digits):
                carry, counter[d] = counter[d] & carry, counter[d] ^ carry
            past |= carry
            if b % 8 == 7:
                alive = (past != full).any(axis=1)
                if not alive.all():
                    query, past, counter = query[alive], past[alive], [c[alive] for c in counter]
                if not len(query):
                    break
        if len(query):
            i, j = np.nonzero(np.unpackbits(~past.view(np.uint8), axis=1, bitorder="little"))
            yield query[i], j


def _link_blocks(max_bits: int):
    """Turns rows ``tile, fingerprint`` sorted by tile into links from each fingerprint to its smallest fellow."""
    def links(prints: np.ndarray) -> pa.RecordBatch:
        prints = np.unique(prints)
        labels = np.arange(len(prints))
        for i, j in close_rows(prints.view(np.uint64), max_bits):
            labels = merge_labels(labels, i, j)
        moved = np.flatnonzero(labels != np.arange(len(prints)))
        return pa.record_batch({"a": prints[moved], "b": prints[labels[moved]]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, tile = [], 0, None
        for batch in batches:
            if not batch.num_rows:
                continue
            tiles = batch.column("tile").to_numpy(zero_copy_only=False)
            prints = batch.column("fingerprint").to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.concatenate([[tiles[0] != tile], tiles[1:] != tiles[:-1]]))
            done = 0
            for s in starts:  # whole tiles are compared together, as many as make a block
                if size + s - done >= CHUNK // 4:
                    yield links(np.concatenate([*held, prints[done:s]]))
                    held, size, done = [], 0, s
            held.append(prints[done:])
            size, tile = size + len(prints) - done, tiles[-1]
        if held:
            yield links(np.concatenate(held))

    return run


def link_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links that join all distinct fingerprints within ``max_bits`` of each other, one chain at a time.

    ``prints`` has one bigint column ``fingerprint`` without repeats.  Returns pairs ``a, b``."""
    blocks, base = max_bits + 2, 64 // (max_bits + 2)
    spans = [(k * base, base if k < blocks - 1 else 64 - k * base) for k in range(blocks)]
    part = lambda k: F.shiftrightunsigned("fingerprint", spans[k][0]).bitwiseAND(F.lit(2 ** spans[k][1] - 1))
    keyed = prints.select("fingerprint", F.explode(F.array(*(
        F.xxhash64(F.lit(i), F.lit(j), part(i), part(j)) for i, j in combinations(range(blocks), 2)))).alias("key"))
    sizes = keyed.groupBy("key").count().where("count > 1")
    # A large group is dealt into chunks; every pair of chunks is a tile, compared by one task at a time.
    chunks = F.ceil(F.col("count") / CHUNK).cast("int")
    mine = F.pmod(F.xxhash64("fingerprint", F.lit("chunk")), chunks).cast("int")
    tiles = keyed.join(sizes, "key").select("fingerprint", "key", mine.alias("mine"), F.explode(
        F.sequence(F.lit(0), chunks - 1)).alias("other"))
    tiles = tiles.select("fingerprint", F.xxhash64("key", F.least("mine", "other"), F.greatest("mine", "other"))
                         .alias("tile"))
    return (tiles.repartition("tile").sortWithinPartitions("tile")
            .mapInArrow(_link_blocks(max_bits), "a bigint, b bigint"))


def fingerprint_groups(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """``fingerprint, group`` for every distinct value of ``prints.fingerprint``: fingerprints that
    reach each other over steps of at most ``max_bits`` differing bits share ``group``."""
    distinct = stored(prints.select("fingerprint").distinct(), "fingerprints")
    found = connected_components(link_fingerprints(distinct, max_bits))
    return distinct.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("group"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Every row's fingerprint and near-duplicate component.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row per row of
    ``docs``: ``doc_id, fingerprint`` (16 hex digits)``, component_id``, the smallest doc_id reachable
    over near copies, itself included.  Null and blank texts have fingerprint zero and are linked like
    others.  A null doc_id keeps its row and never becomes a component's id unless all its ids are null.
    An empty table gives an empty result."""
    prints = stored(docs.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("fingerprint")),
                    "prints")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    groups = stored(fingerprint_groups(prints, max_bits).join(first, "fingerprint"), "groups")
    lowest = groups.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    named = groups.join(lowest, "group").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate component, that with the smallest doc_id.

    Rows without a doc_id come last; among repeated rows any one stays, as they are equal."""
    own = [F.col(c).alias(f"c{k}") for k, c in enumerate(docs.columns)]  # no clash with the columns added here
    id_at, text_at = (docs.columns.index(c) for c in ("doc_id", "text"))
    marked = stored(docs.select(*own, fingerprint_column(F.col("text"), shingle_words).alias("fingerprint")), "marked")
    groups = fingerprint_groups(marked, max_bits)
    order = Window.partitionBy("group").orderBy(F.col(f"c{id_at}").asc_nulls_last(), F.xxhash64(f"c{text_at}"))
    kept = marked.join(groups, "fingerprint").withColumn("place", F.row_number().over(order)).where("place = 1")
    return kept.select(*(F.col(f"c{k}").alias(c) for k, c in enumerate(docs.columns)))
