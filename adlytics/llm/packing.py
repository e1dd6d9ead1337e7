"""Packing tokenized documents into training sequences: best fit, improved by a local search.

Documents longer than a sequence are cut so that only their first piece is short; full pieces are
sequences of their own.  The short pieces are dealt into groups of bounded size.  Each group starts
from a best-fit packing; then moves, one-for-one and two-for-one exchanges between underfull bins
raise the sum of squared fills until bins run empty.  Each group's emptiest bin is packed again with
those of other groups, so that few underfull sequences remain over the whole corpus.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlytics.llm.storage import stored

#: Short pieces packed in one task, and underfull bins that meet in one task of a later round.
GROUP_PIECES = 20_000
GROUP_BINS = 16
#: How byte-level tokenizers split a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Shorter texts hold no run of blanks that tiktoken's splitting cannot take.
SHORT_TEXT = 100_000


def _byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """The vocabulary with tokens as bytes; each byte is written as one printable character."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(map(byte_of.__getitem__, t)): i for t, i in vocabulary.items() if all(c in byte_of for c in t)}


@lru_cache(1)
def byte_tokenizer(definition: str):
    """A function from a text to its token ids as little-endian 32-bit bytes; one per Python worker.

    ``definition`` is the JSON of a byte-level BPE tokenizer; its special tokens' strings are ordinary
    text.  Where the tokenizer splits words in the usual way and numbers its tokens in the order of their
    merges, tiktoken finds the same ids in a fraction of the time; the rest is left to tokenizers."""
    import tiktoken
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    parts = json.loads(definition)
    split, vocabulary = parts["pre_tokenizer"], parts["model"]["vocab"]
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in parts["model"]["merges"]]
    usual = (parts["normalizer"] is None and split["type"] == "ByteLevel" and split["use_regex"]
             and not split["add_prefix_space"] and merged == sorted(merged))
    fast = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=_byte_ranks(vocabulary),
                             special_tokens={}) if usual else None
    long_blank = re.compile(r"\s{%d}" % SHORT_TEXT).search

    def ids(text: str) -> bytes:
        if fast and (len(text) < SHORT_TEXT or not long_blank(text)):
            return fast.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    return ids


def token_pieces(docs: DataFrame, tokenizer_json: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """The token pieces of every document: ``doc_id, piece, start, length, ids``.

    A document's ids are those of its whole text (null: empty) followed by ``end_id``.  One of more than
    ``length`` ids is cut into pieces of that many, the first of which may be shorter.  ``ids`` holds a
    piece's ids as little-endian 32-bit numbers.  ``tokenizer_json`` is the tokenizer file's path."""
    with open(tokenizer_json, encoding="utf-8") as f:
        definition = json.dumps(json.load(f))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = byte_tokenizer(definition), np.array([end_id], "<u4").tobytes()
        rows, held = [], 0
        pack = lambda: pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
            ["doc_id", "piece", "start", "length", "ids"])
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encode(text.as_py() or "") + end
                n = len(ids) // 4
                edges = [0, *range((n - 1) % length + 1, n + 1, length)]
                for k, (a, b) in enumerate(zip(edges, edges[1:])):
                    rows.append((doc_id, k, a, b - a, ids[4 * a:4 * b]))
                held += len(ids)
                if held > 2**24:
                    yield pack()
                    rows, held = [], 0
        if rows:
            yield pack()

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        cut, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of indices: longest first, each into the fullest bin that still has room."""
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]  # bins by free space
    open_rooms, bins = 0, []
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        n = lengths[i]
        if fitting := open_rooms >> n:
            free = n + (fitting & -fitting).bit_length() - 1
            b = rooms[free].pop()
            if not rooms[free]:
                open_rooms ^= 1 << free
        else:
            free, b = capacity, len(bins)
            bins.append([])
        bins[b].append(i)
        rooms[free - n].append(b)
        open_rooms |= 1 << free - n
    return bins


def improve(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Fewer bins by local search; stops at the lower bound or when no exchange helps.

    The emptiest bin gives up length: a document moves to another underfull bin, or is exchanged for a
    shorter one or for two shorter ones there, or two of its documents for a single shorter one.  Every
    step raises the sum of squared fills, so the search ends."""
    least = -(-sum(lengths) // capacity)
    size = np.asarray(lengths, np.int64)
    bins = [b for b in bins if b]
    n, never = len(size), 4 * capacity
    fill = np.array([size[b].sum() for b in bins], np.int64)
    settled = np.zeros(len(bins), bool)  # no exchange emptied the bin since it last changed
    # What a bin can give back for a document: one document, it and the next longer one, or nothing.
    back = np.concatenate([size, np.full(n, never), np.zeros(len(bins), np.int64)])
    target = np.concatenate([np.zeros(2 * n, np.int64), np.arange(len(bins))])
    longer: dict[int, int] = {}

    def enter(b: int) -> None:
        own = sorted(bins[b], key=lengths.__getitem__)
        for i, j in zip(own, [*own[1:], None]):
            target[i] = target[n + i] = b
            longer[i], back[n + i] = j, never if j is None else size[i] + size[j]

    for b in range(len(bins)):
        enter(b)
    while (fill > 0).sum() > least:
        todo = np.flatnonzero((fill > 0) & (fill < capacity) & ~settled)
        if not len(todo):
            break
        t = int(todo[fill[todo].argmin()])
        room = np.minimum(capacity - fill, never)[target]
        at_least = (fill[t] - fill)[target]
        room[target == t] = 0
        best, step = 0, None
        for gift in [(i,) for i in bins[t]] + [(i, longer[i]) for i in bins[t] if longer[i] is not None]:
            gain = sum(lengths[i] for i in gift) - back
            gain[(gain > room) | (gain <= at_least)] = 0
            k = int(gain.argmax())
            if gain[k] > best:
                best, step = int(gain[k]), (gift, k)
        if step is None:
            settled[t] = True
            continue
        gift, k = step
        b = int(target[k])
        returned = () if k >= 2 * n else (k,) if k < n else (k - n, longer[k - n])
        bins[t] = [i for i in bins[t] if i not in gift] + [*returned]
        bins[b] = [i for i in bins[b] if i not in returned] + [*gift]
        fill[t] -= best
        fill[b] += best
        enter(t)
        enter(b)
        settled[[t, b]] = False
    return [b for b in bins if b]


def _pack_group(capacity: int):
    def run(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values("piece_key", ignore_index=True)  # the same bins if the task runs again
        lengths = pieces["length"].tolist()
        bins = improve(best_fit(lengths, capacity), lengths, capacity)
        order = np.concatenate(bins)
        counts = [len(b) for b in bins]
        fills = [sum(lengths[i] for i in b) for b in bins]
        own = pieces["length"].to_numpy()[order]
        before = np.cumsum(own) - own
        first = np.repeat(before[np.cumsum(counts) - counts], counts)
        emptiest = np.repeat(np.arange(len(bins)) == int(np.argmin(fills)), counts)
        return pd.DataFrame({"piece_key": pieces["piece_key"].to_numpy()[order], "length": own,
                             "bin": np.repeat(np.arange(len(bins)), counts), "offset": before - first,
                             "emptiest": emptiest, "pack": int(key[0])})

    return run


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: sequences of at most ``capacity`` without gaps.

    ``pieces`` needs a column ``length`` of 1 to ``capacity``; columns named like the two added ones are
    replaced.  Repeated rows are packed each for itself; no rows give no rows."""
    own = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    # Written once, the row numbers stay the same whenever a later task runs again.
    keyed = stored(pieces.select(F.struct(*(F.col(f"`{c}`") for c in own)).alias("row"),
                                 F.monotonically_increasing_id().alias("piece_key")), "pieces")
    length = F.col("row.length").cast("bigint")
    full = keyed.where(length == capacity).select(
        "piece_key", (-1 - F.col("piece_key")).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    open_pieces = keyed.where(length < capacity).select("piece_key", length.alias("length"))
    groups = -(-open_pieces.count() // GROUP_PIECES)
    dealt = open_pieces.withColumn("pack", F.pmod(F.xxhash64("piece_key"), F.lit(max(groups, 1))))
    done, level = [full], 0
    while groups:
        packed = stored(dealt.groupBy("pack").applyInPandas(
            _pack_group(capacity), "piece_key bigint, length bigint, bin int, offset bigint, emptiest boolean, pack bigint"),
            "packed")
        final = packed if groups == 1 else packed.where("not emptiest")
        number = (F.lit(level * 2**38) + F.col("pack")) * 2**16 + F.col("bin")  # a group has under 2**16 bins
        done.append(final.select("piece_key", number.alias("sequence_id"), "offset"))
        if groups == 1:
            break
        groups, level = -(-groups // GROUP_BINS), level + 1
        dealt = packed.where("emptiest").select("piece_key", "length", (F.col("pack") % groups).alias("pack"))
    return keyed.join(reduce(DataFrame.unionByName, done), "piece_key").select("row.*", "sequence_id", "offset")


def training_sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence of ``pack(token_pieces(...))``: ``sequence_id, length, ids, doc_ids``."""
    parts = packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), F.sort_array(F.collect_list(
        F.struct("offset", "ids", "doc_id"))).alias("parts"))
    joined = F.aggregate("parts", F.lit(b""), lambda a, p: F.concat(a, p["ids"]))
    return parts.select("sequence_id", "length", joined.alias("ids"), F.col("parts.doc_id").alias("doc_ids"))
