"""Token ids in compact binary files: canonical Huffman codes of limited length.

The ids' counts over the whole corpus give one code for all files.  Documents are encoded where their ids lie
and only then routed to files, by ranges of doc_id.  A file holds blocks that can be read on their own, then a
footer with the code.  A block notes how many bits every 256 ids take, so decoding starts at all of these
places at once and looks the ids up in a table.

File: ``HUFFIDS1``; blocks; then zlib-compressed parts (document ids and their numbers of ids, code lengths by
id, block sizes); then the parts' three sizes as 64-bit numbers.  Block: the number of portions; the ids of each;
the bits of each stretch of 256 ids (the last of a portion may be shorter); the portions' codes, each from a new
64-bit word on.  Numbers are little-endian, the words big-endian.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlytics.llm.storage import stored

MAGIC = b"HUFFIDS1"
#: Longest code in bits; more only where the ids in use need it.
MAX_BITS = 20
#: Ids of a stretch, of a block or a document's portion at most, and those meant for one file.
STRETCH, BLOCK_IDS, FILE_IDS = 256, 2**18, 2**23
#: Bytes of ids that a reading task hands to Spark at once.
BATCH_BYTES = 2**24
PORTION = "part int, doc_id bigint, row_id bigint, portion int, n bigint, stretches binary, codes binary"
INDEX = "part bigint, file string, documents bigint, ids bigint, bytes bigint"


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Bits of each id's code, 0 for ids without a count, by merging packages level by level.

    No code of at most ``max_bits`` needs fewer bits in all."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = level = counts[order].astype(np.int64)
    is_leaf = [np.ones(len(leaves), bool)]
    for _ in range(max(max_bits, int(len(used) - 1).bit_length()) - 1):
        both = np.concatenate([leaves, level[:len(level) // 2 * 2].reshape(-1, 2).sum(1)])
        places = np.argsort(both, kind="stable")
        is_leaf.append(places < len(leaves))
        level = both[places]
    take = 2 * len(leaves) - 2
    for leaf in reversed(is_leaf):
        n = int(leaf[:take].sum())
        lengths[order[:n]] += 1
        take = 2 * (take - n)
    return lengths


class Code:
    """The canonical code that the lengths stand for: shorter codes first, equal ones by id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.bits = max(int(lengths.max(initial=0)), 1)
        self.order = np.flatnonzero(lengths)
        self.order = self.order[np.argsort(lengths[self.order], kind="stable")]
        self.spans = 1 << (self.bits - lengths[self.order].astype(np.int64))  # table entries of each code
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[self.order] = (np.cumsum(self.spans) - self.spans) // self.spans

    def table(self) -> np.ndarray:
        """For every ``bits`` bits, the id that they start with times 64, plus its length."""
        entries = np.repeat(self.order << 6 | self.lengths[self.order], self.spans)
        return np.append(entries, np.ones((1 << self.bits) - len(entries), np.int64))

    def encode(self, portions: list[np.ndarray]) -> list[tuple[bytes, bytes]]:
        """Of each portion, the bits of its stretches and its codes."""
        ids, n = np.concatenate(portions).astype(np.int64), np.array([*map(len, portions)])
        size = self.lengths.take(ids)
        so_far = np.zeros(len(ids) + 1, np.int64)
        np.cumsum(size, out=so_far[1:])
        last = np.cumsum(n)
        bits = so_far[last] - so_far[last - n]
        words = -(-bits // 64)
        word_ends = np.cumsum(words)
        moved = (word_ends - words) * 64 - so_far[last - n]  # portions start at whole words
        starts = so_far[:-1] + np.repeat(moved, n)
        word, after = starts >> 6, ((starts & 63) + size).astype(np.uint64)
        over = np.flatnonzero(after > 64)  # the code's last bits stand in the next word
        code = self.codes.take(ids)
        head = code << (np.uint64(64) - np.minimum(after, np.uint64(64)))
        rest = after[over] - np.uint64(64)
        head[over] = code[over] >> rest
        stream = np.zeros(int(words.sum()), np.uint64)
        if len(ids):
            first = np.append(0, np.flatnonzero(word[1:] != word[:-1]) + 1)
            stream[word[first]] = np.bitwise_or.reduceat(head, first)
        stream[word[over] + 1] |= code[over] << (np.uint64(64) - rest)
        data = stream.astype(">u8").tobytes()
        stretches = [np.diff(so_far[[*range(b - k, b, STRETCH), b]]).astype("<u2").tobytes() for k, b in zip(n.tolist(), last.tolist())]
        return [(s, data[8 * (b - k):8 * b]) for s, k, b in zip(stretches, words.tolist(), word_ends.tolist())]


def decode(block: bytes, table: np.ndarray, bits: int) -> np.ndarray:
    """The ids of a block.  All stretches advance together, one id at a time."""
    portions = int(np.frombuffer(block, "<u4", 1)[0])
    n = np.frombuffer(block, "<u4", portions, 4).astype(np.int64)
    stretches = -(-n // STRETCH)
    begun = 4 + 4 * portions
    size = np.frombuffer(block, "<u2", int(stretches.sum()), begun).astype(np.int64)
    before = np.cumsum(size) - size
    last = np.cumsum(stretches)
    own = before[last - stretches]  # bits before each portion
    words = -(-np.diff(np.append(own, size.sum())) // 64)
    at = (before + np.repeat((np.cumsum(words) - words) * 64 - own, stretches))
    length = np.full(len(size), STRETCH)
    length[last - 1] = n - STRETCH * (stretches - 1)
    half = np.frombuffer(block, ">u4", offset=begun + 2 * len(size)).astype(np.int64)
    half = np.append(half, np.zeros(STRETCH, np.int64))  # short stretches read on
    window, mask = half[:-1] << 32 | half[1:], (1 << bits) - 1
    out = np.empty((STRETCH, len(size)), np.uint32)
    for k in range(STRETCH):
        entry = table.take(window.take(at >> 5) >> (64 - bits - (at & 31)) & mask)
        out[k] = entry >> 6
        at += entry & 63
    return out.T[np.arange(STRETCH) < length[:, None]]


def id_counts(tokens: DataFrame) -> np.ndarray:
    """How often each id occurs in the column ``ids`` of all rows; one number per id reaches the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            ids = np.frombuffer(b"".join(v or b"" for v in batch.column("ids").to_pylist()), "<u4")
            own = np.bincount(ids, minlength=len(total))
            own[:len(total)] += total
            total = own
        used = np.flatnonzero(total)
        yield pa.record_batch({"id": pa.array(used, pa.int64()), "n": pa.array(total[used], pa.int64())})

    rows = tokens.select("ids").mapInArrow(run, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 0, np.int64)
    counts[rows["id"]] = rows["n"]
    return counts


def _portions(lengths: np.ndarray, bounds: list[int]):
    """Encodes documents in portions; ``part`` is the file that each belongs to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, rows, portions = Code(lengths), [], []

        def encoded() -> pa.RecordBatch:
            part, doc_id, row_id, portion = zip(*rows)
            stretches, codes = zip(*code.encode(portions))
            columns = part, doc_id, row_id, portion, [*map(len, portions)], stretches, codes
            kinds = pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary()
            names = [field.split()[0] for field in PORTION.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

        for batch in batches:
            held = 0
            for doc_id, row_id, data in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "row_id", "ids"))):
                ids = np.frombuffer(data or b"", "<u4")
                part = 0 if doc_id is None else int(np.searchsorted(bounds, doc_id))
                for k in range(0, max(len(ids), 1), BLOCK_IDS):
                    rows.append((part, doc_id, row_id, k // BLOCK_IDS))
                    portions.append(ids[k:k + BLOCK_IDS])
                    held += len(portions[-1])
                    if held >= BLOCK_IDS:
                        yield encoded()
                        rows, portions, held = [], [], 0
            if rows:
                yield encoded()
                rows, portions = [], []

    return run


def _write_file(path: str, rows: pa.Table, lengths: np.ndarray) -> dict:
    """Write the encoded documents of one file in order; returns its index row."""
    order = [(c, "ascending") for c in ("doc_id", "row_id", "portion")]
    rows = rows.take(pc.sort_indices(rows, order, null_placement="at_start"))
    doc_ids, first = rows["doc_id"].combine_chunks(), np.flatnonzero(rows["portion"].to_numpy() == 0)
    n = rows["n"].to_numpy()
    docs, sizes = doc_ids.take(pa.array(first)), np.add.reduceat(n, first)
    system, name = fs.FileSystem.from_uri(path)
    system.create_dir(name.rsplit("/", 1)[0], recursive=True)
    blocks, filled = [], np.flatnonzero(n)
    edges = np.flatnonzero(np.diff(np.cumsum(n[filled]) // BLOCK_IDS, prepend=-1)).tolist()
    with system.open_output_stream(name, compression=None) as out:
        out.write(MAGIC)
        for a, b in zip(edges, [*edges[1:], len(filled)]):
            own = filled[a:b]
            part = rows.slice(own[0], own[-1] + 1 - own[0])
            block = b"".join([np.array([len(own), *n[own]], "<u4").tobytes(), *part["stretches"].to_pylist(), *part["codes"].to_pylist()])
            out.write(block)
            blocks.append(len(block))
        footer = [zlib.compress(p, 1) for p in (
            docs.is_null().to_numpy(False).astype("u1").tobytes() + docs.fill_null(0).to_numpy().astype("<i8").tobytes()
            + sizes.astype("<i8").tobytes(), lengths.tobytes(), np.array(blocks, "<i8").tobytes())]
        out.write(b"".join(footer) + np.array([*map(len, footer)], "<i8").tobytes())
        size = out.tell()
    return {"part": rows["part"][0].as_py(), "file": path, "documents": len(docs), "ids": int(n.sum()), "bytes": size}


def write_files(tokens: DataFrame, folder: str) -> DataFrame:
    """Write ``doc_id, ids`` to files in ``folder``, a place that all executors share; returns their index.

    ``ids`` are little-endian 32-bit numbers; null counts as empty.  The files follow each other in ascending
    order of doc_id, and so do the documents in a file, null first; rows with one id stay rows of their own.
    The index is written beside the files.  A task that runs again writes a new file, and only those of
    finished tasks are in the index; no rows give an empty index."""
    # Written once, the row numbers stay the same whenever a later task runs again.
    rows = stored(tokens.select(F.col("doc_id").cast("bigint").alias("doc_id"), "ids",
                                F.monotonically_increasing_id().alias("row_id")), "token_ids")
    counts = id_counts(rows)
    lengths = code_lengths(counts)
    files = max(1, -(-int(counts.sum()) // FILE_IDS))
    cuts = [k / files for k in range(1, files)]
    bounds = rows.agg(F.percentile_approx("doc_id", cuts, 100 * files)).first()[0] if cuts else []

    def write(group: pa.Table) -> pa.Table:
        task = TaskContext.get()
        path = f"{folder}/ids-{group['part'][0].as_py():06d}-{task.taskAttemptId()}.huff"
        return pa.Table.from_pylist([_write_file(path, group, lengths)])

    encoded = rows.mapInArrow(_portions(lengths, bounds or []), PORTION)
    encoded.groupBy("part").applyInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return tokens.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


def read_file(path: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """Every document of a file with its ids; one block is held at a time."""
    system, name = fs.FileSystem.from_uri(path)
    with system.open_input_file(name) as f:
        size = f.size()
        if f.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError(f"{path} holds no token ids of this format")
        parts, at = [], size - 24 - int(np.frombuffer(f.read_at(24, size - 24), "<i8").sum())
        for n in np.frombuffer(f.read_at(24, size - 24), "<i8").tolist():
            parts.append(zlib.decompress(f.read_at(n, at)))
            at += n
        n = len(parts[0]) // 17
        unknown, docs, sizes = (np.frombuffer(parts[0], t, n, k * n) for t, k in (("u1", 0), ("<i8", 1), ("<i8", 9)))
        code = Code(np.frombuffer(parts[1], np.uint8))
        table, at, held = code.table(), len(MAGIC), np.zeros(0, np.uint32)
        blocks = iter(np.frombuffer(parts[2], "<i8").tolist())
        for none, doc_id, size in zip(unknown.tolist(), docs.tolist(), sizes.tolist()):
            if len(held) < size:
                more, have = [held], len(held)
                while have < size:
                    n = next(blocks)
                    more.append(decode(f.read_at(n, at), table, code.bits))
                    at, have = at + n, have + len(more[-1])
                held = np.concatenate(more)
            yield None if none else doc_id, held[:size]
            held = held[size:]


def read_files(index: DataFrame) -> DataFrame:
    """``doc_id, start, ids`` of all documents in the files of an index; ``start`` counts the ids before.

    Of the index, one row per file reaches the driver."""
    spark = index.sparkSession
    files = sorted(index.select("part", "file", "ids").collect())
    before = np.cumsum([0, *(f["ids"] for f in files)]).tolist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        pack = lambda: pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary()))], ["doc_id", "start", "ids"])
        for batch in batches:
            for path, start in zip(batch.column("file").to_pylist(), batch.column("before").to_pylist()):
                for doc_id, ids in read_file(path):
                    rows.append((doc_id, start, ids.astype("<u4").tobytes()))
                    start, held = start + len(ids), held + 4 * len(ids)
                    if held > BATCH_BYTES:
                        yield pack()
                        rows, held = [], 0
        if rows:
            yield pack()

    found = spark.createDataFrame([(f["file"], b) for f, b in zip(files, before)], "file string, before bigint")
    return found.repartition(max(1, len(files))).mapInArrow(run, "doc_id bigint, start bigint, ids binary")

