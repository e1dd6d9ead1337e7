"""WARC archives as seekable Zstandard bundles.

Records are grouped into independent compressed frames; a skippable last frame lists the sizes of all
frames, so a reader finds any frame from the end of the file and decompresses nothing else.  An index
maps each record's id to its file, frame and offset within the frame.  Any WARC reader that accepts
Zstandard reads the files from start to end.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlytics.sources.writers import new_scratch

#: Uncompressed bytes from which on a frame, and a file, is closed.
FRAME_BYTES = 2**18
FILE_BYTES = 2**30
#: Magic numbers of skippable frames and of seek tables in the Zstandard seekable format.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "record_id string, file string, frame int, frame_offset bigint, frame_bytes bigint, record_offset bigint, record_bytes bigint"
RECORD = "record_id string, url string, record_type string, refers_to string, payload binary, payload_bytes bigint, payload_digest string"


def record_bytes(record_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One record.  A revisit keeps the HTTP header, with the payload's length, and leaves the payload out."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:record:{quote(record_id, safe='')}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="%/:?#[]@!$&'()*+,;=") if url else None,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Refers-To": None if refers_to is None else f"<urn:record:{quote(refers_to, safe='')}>",
        "WARC-Profile": None if refers_to is None else REVISIT_PROFILE,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple]:
    """The records of a decompressed frame, as rows of ``RECORD``."""
    at = 0
    own = lambda v: None if v is None else unquote(v.removeprefix("<urn:record:").removesuffix(">"))
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        start, stop = end + 4, end + 4 + int(fields["Content-Length"])
        body = data.index(b"\r\n\r\n", start) + 4
        http = dict(line.split(": ", 1) for line in data[start:body - 4].decode().split("\r\n")[1:])
        kind = fields["WARC-Type"]
        yield (own(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), kind, own(fields.get("WARC-Refers-To")),
               data[body:stop] if kind == "response" else None, int(http["Content-Length"]),
               base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex())
        at = stop + 4


class BundleWriter:
    """Writes one file frame by frame; ``close`` appends the seek table."""

    def __init__(self, path: str):
        system, name = fs.FileSystem.from_uri(path)
        system.create_dir(name.rsplit("/", 1)[0], recursive=True)
        self.path, self.out, self.offset, self.sizes = path, system.open_output_stream(name, compression=None), 0, []
        self.held, self.size, self.total = [], 0, 0

    def add(self, record_id: str, record: bytes) -> list[tuple]:
        """Index rows of the frame that this record completed, if it did."""
        self.held.append((record_id, record))
        self.size += len(record)
        return self.flush() if self.size >= FRAME_BYTES else []

    def flush(self) -> list[tuple]:
        if not self.held:
            return []
        data = zstandard.ZstdCompressor(level=3).compress(b"".join(r for _, r in self.held))
        self.out.write(data)
        rows, at = [], 0
        for record_id, record in self.held:
            rows.append((record_id, self.path, len(self.sizes), self.offset, len(data), at, len(record)))
            at += len(record)
        self.sizes.append((len(data), self.size))
        self.offset, self.total, self.held, self.size = self.offset + len(data), self.total + self.size, [], 0
        return rows

    def close(self) -> list[tuple]:
        rows = self.flush()
        table = b"".join(struct.pack("<II", *s) for s in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()
        return rows


def _rows(rows: list[tuple], ddl: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary()}
    fields = [f.split() for f in ddl.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kinds[t]) for k, (_, t) in enumerate(fields)],
                                      [n for n, _ in fields])


def write_bundles(records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``records`` to files in ``folder``, a place that all executors share; returns the index.

    ``records`` has ``record_id, url, payload, payload_digest`` (hexadecimal SHA-1) and ``refers_to``, the id
    of the record with the same payload or null.  A null payload counts as empty.  The index is written
    beside the files and read back.  A task that runs again writes new files, and only those of finished
    tasks are in the index; no rows give an empty index."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, files, bundle, rows = TaskContext.get(), 0, None, []
        for batch in batches:
            for k in range(batch.num_rows):
                r = {n: c[k].as_py() for n, c in zip(batch.schema.names, batch.columns)}
                if bundle is None:
                    bundle = BundleWriter(f"{folder}/records-{task.partitionId():05d}-{task.taskAttemptId()}-{files}.warc.zst")
                    files += 1
                rows += bundle.add(r["record_id"], record_bytes(
                    r["record_id"], r["url"], r["payload"] or b"", r["payload_digest"], r["refers_to"], date))
                if bundle.total >= FILE_BYTES:
                    rows, bundle = rows + bundle.close(), None
                if len(rows) >= 10_000:
                    yield _rows(rows, INDEX)
                    rows = []
        if bundle is not None:
            rows += bundle.close()
        if rows:
            yield _rows(rows, INDEX)

    columns = ("record_id", "url", "payload", "payload_digest", "refers_to")
    records.select(*columns).mapInArrow(run, INDEX).write.parquet(f"{folder}/index")
    return records.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


def seek_table(path: str) -> list[tuple[int, int]]:
    """Offset and compressed size of each frame, from the end of the file."""
    system, name = fs.FileSystem.from_uri(path)
    with system.open_input_file(name) as f:
        size = f.size()
        n, _, magic = struct.unpack("<IBI", f.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        entries = struct.iter_unpack("<II", f.read_at(8 * n, size - 9 - 8 * n))
    frames, at = [], 0
    for compressed, _ in entries:
        frames.append((at, compressed))
        at += compressed
    return frames


def read_frame(path: str, offset: int, size: int) -> bytes:
    system, name = fs.FileSystem.from_uri(path)
    with system.open_input_file(name) as f:
        return zstandard.ZstdDecompressor().decompress(f.read_at(size, offset))


def read_bundles(files: DataFrame) -> DataFrame:
    """All records of the archives in column ``file``, as rows of ``RECORD``; frames are read in parallel."""
    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("file").to_pylist():
                yield _rows([(path, *f) for f in seek_table(path)], "file string, at bigint, size bigint")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for frame in zip(*(batch.column(c).to_pylist() for c in ("file", "at", "size"))):
                yield _rows([*parse_records(read_frame(*frame))], RECORD)

    found = files.select("file").distinct().mapInArrow(frames, "file string, at bigint, size bigint")
    return found.repartition("file", "at").mapInArrow(records, RECORD)


def read_records(index: DataFrame) -> DataFrame:
    """Only the records of the given index rows: each needs one frame, and its own bytes of that."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                data = read_frame(r["file"], r["frame_offset"], r["frame_bytes"])
                yield _rows([*parse_records(data[r["record_offset"]:r["record_offset"] + r["record_bytes"]])], RECORD)

    return index.mapInArrow(run, RECORD)


def page_records(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Records for ``write_bundles`` from ``page_id, url, html``.

    Of pages with equal payloads of at least ``least_bytes``, that with the largest page_id holds the
    payload and the others refer to it.  A null html is an empty payload.  Rows that repeat the largest
    page_id all hold the payload; a null page_id refers to one that isn't null, and gets an empty id."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("payload_digest"))
    large = F.octet_length("payload") >= least_bytes
    shared = (rows.where(large).groupBy("payload_digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("n"))
              .where("n > 1").select(F.col("payload_digest").alias("same"), "holder"))
    # Short payloads match nothing; a key of their own spreads them over the tasks.
    key = F.when(large, F.col("payload_digest")).otherwise(F.concat_ws("-", F.lit("short"), "page_id"))
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder")).cast("string")
    return rows.withColumn("same", key).join(shared, "same", "left").select(
        F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("record_id"), "url", "payload", "payload_digest",
        refers.alias("refers_to"))


def archive_folder(spark) -> str:
    """A new folder for archives in the session's shared scratch space."""
    return new_scratch(spark, "warc")
