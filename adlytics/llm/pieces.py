"""SentencePiece encoding that knows where every piece came from, and decoding.

A text is normalised here, not by the library: the model's compiled character map is read into its
rules, the longest rule that starts at a character replaces it, and every normalised byte keeps the
position of its source.  The library then only segments the normalised text, and the pieces' lengths
lead through the recorded positions to byte spans of the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from adlytics.llm.wordcache import WordCache

SPACE = "▁"
#: Token ids in one batch that goes back to Spark.
BATCH_IDS = 2**21


def character_rules(compiled: bytes) -> dict[str, str]:
    """The replacements of a compiled character map: a double-array trie, then null-ended strings."""
    if not compiled:
        return {}
    size = int(np.frombuffer(compiled, "<u4", 1)[0])
    units, strings = np.frombuffer(compiled, "<u4", size // 4, 4).astype(np.int64), compiled[4 + size:]
    below = lambda at: at ^ (units[at] >> 10 << ((units[at] & 512) >> 6))
    labels, rules, todo = np.arange(1, 256), {}, [(0, b"")]
    while todo:
        at, key = todo.pop()
        base = int(below(at))
        if key and units[at] >> 8 & 1:
            start = int(units[base] & 0x7FFFFFFF)
            rules[key.decode()] = strings[start:strings.index(b"\0", start)].decode()
        children = base ^ labels
        inside = children < len(units)
        inside[inside] = units[children[inside]] & 0x800000FF == labels[inside]
        todo += [(int(c), key + bytes([int(b)])) for c, b in zip(children[inside], labels[inside])]
    return rules


class Normaliser:
    """The text that a model segments, with the source position of each of its bytes."""

    def __init__(self, spec):
        self.rules = character_rules(spec.precompiled_charsmap)
        self.longest = max(map(len, self.rules), default=0)
        first = "".join(map(re.escape, sorted({k[0] for k in self.rules})))
        self.first = re.compile(f"[{first}]") if first else None
        self.prefix, self.squeeze = spec.add_dummy_prefix, spec.remove_extra_whitespaces

    def _mapped(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        data, end = [], 0
        source, at = [], 0  # at: bytes before character number end
        for m in self.first.finditer(text) if self.first else ():
            if m.start() < end:
                continue
            for n in range(min(self.longest, len(text) - m.start()), 0, -1):
                if (new := self.rules.get(text[m.start():m.start() + n])) is not None:
                    plain, new = text[end:m.start()].encode(), new.encode()
                    data += [plain, new]
                    source += [np.arange(at, at + len(plain)), np.full(len(new), at + len(plain))]
                    end = m.start() + n
                    at += len(plain) + len(text[m.start():end].encode())
                    break
        rest = text[end:].encode()
        source += [np.arange(at, at + len(rest) + 1)]
        return np.frombuffer(b"".join([*data, rest]), np.uint8), np.concatenate(source)

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        data, source = self._mapped(text)
        if self.squeeze:
            blank = data == 32
            keep = ~(blank & np.concatenate([[True], blank[:-1]])) if len(data) else blank
            last = len(data) - int(np.argmin(blank[::-1])) if len(data) and not blank.all() else 0
            keep[last:] = False  # spaces at the end
            data, source = data[keep], np.append(source[:-1][keep], source[last])
        if self.prefix and len(data):
            data, source = np.append(np.uint8(32), data), np.append(source[0], source)
        source = np.repeat(source, np.append(np.where(data == 32, 3, 1), 1))  # a space becomes three bytes
        return data.tobytes().decode().replace(" ", SPACE), source


class PieceEncoder:
    """Ids of a text's pieces with the first and last source byte of each."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        if proto.trainer_spec.treat_whitespace_as_suffix or not proto.normalizer_spec.escape_whitespaces:
            raise ValueError("only models that mark a space before each word are supported")
        self.normalise = Normaliser(proto.normalizer_spec)
        spec = proto.normalizer_spec
        spec.precompiled_charsmap, spec.add_dummy_prefix, spec.remove_extra_whitespaces = b"", False, False
        self.segment = SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.width = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in proto.pieces])
        self.unknown = self.segment.unk_id()
        self.led = np.array([p.piece.startswith(SPACE) for p in proto.pieces])
        # Words are segmented one by one unless some piece spans the space between two words.
        apart = not any(re.search(f"[^{SPACE}]{SPACE}", p.piece) for p in proto.pieces)
        self.words = WordCache(self._words, SPACE, f"(?<=[^{SPACE}]){SPACE}", f"$|{SPACE}") if apart else None

    def _pieces(self, text: str) -> np.ndarray:
        """Rows of id and length in normalised bytes."""
        ids = np.array(self.segment.encode(text), np.int32).reshape(-1)
        width = self.width[ids]
        if (ids == self.unknown).any():
            width = [len(p.encode()) for p in self.segment.encode(text, out_type=str)]
        return np.column_stack([ids, width]).astype(np.int32)

    def _words(self, found: list[str]) -> list[bytes]:
        rows = self._pieces("".join([SPACE + w for w in found]))
        starts = np.flatnonzero(self.led[rows[:, 0]])
        if len(starts) != len(found):
            return [self._pieces(SPACE + w).tobytes() for w in found]
        data, edges = rows.tobytes(), (8 * starts).tolist()
        return [data[i:j] for i, j in zip(edges, [*edges[1:], len(data)])]

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        plain, source = self.normalise(text)
        if self.words and plain.startswith(SPACE):
            rows = np.frombuffer(self.words(plain[1:]), np.int32).reshape(-1, 2)
        else:
            rows = self._pieces(plain)
        edges = np.concatenate([[0], np.cumsum(rows[:, 1])])
        at = source[edges].astype(np.int32)
        return rows[:, 0], at[:-1], at[1:]


@lru_cache(1)
def piece_encoder(model: bytes) -> PieceEncoder:
    """One encoder per Python worker, so that its known words serve all tasks."""
    return PieceEncoder(model)


def _with(df: DataFrame, *fields: T.StructField) -> tuple[DataFrame, T.StructType]:
    own = df.drop(*(f.name for f in fields))
    return own, T.StructType([*own.schema.fields, *fields])


def encode(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """``docs`` with ``piece_ids, piece_starts, piece_ends``: every piece of the whole text and its span
    in the text's UTF-8 bytes.  Null and empty texts have no pieces; columns of these names are replaced.
    Ids have no begin or end marks."""
    with open(model_file, "rb") as f:
        model = f.read()
    names = ("piece_ids", "piece_starts", "piece_ends")
    own, schema = _with(docs, *(T.StructField(n, T.ArrayType(T.IntegerType())) for n in names))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for batch in batches:
            first, held, size = 0, [], 0
            for k, value in enumerate(batch.column(text), 1):
                held.append(encoder(value.as_py() or ""))
                size += len(held[-1][0])
                if size > BATCH_IDS or k == batch.num_rows:
                    edges = pa.array(np.cumsum([0, *(len(h[0]) for h in held)]), pa.int32())
                    lists = [pa.ListArray.from_arrays(edges, pa.array(np.concatenate(c))) for c in zip(*held)]
                    part = batch.slice(first, k - first)
                    yield pa.RecordBatch.from_arrays([*part.columns, *lists], [*batch.schema.names, *names])
                    first, held, size = k, [], 0

    return own.mapInArrow(run, schema)


def decode(df: DataFrame, model_file: str, ids: str = "piece_ids") -> DataFrame:
    """``df`` with ``decoded_text``, the text that the ids in column ``ids`` stand for; null for null."""
    with open(model_file, "rb") as f:
        model = f.read()
    own, schema = _with(df, T.StructField("decoded_text", T.StringType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=model)
        for batch in batches:
            texts = [None if v.values is None else processor.decode(v.values.to_numpy().tolist()) for v in batch.column(ids)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded_text"])

    return own.mapInArrow(run, schema)
