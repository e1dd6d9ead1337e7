"""Passages that repeat themselves: runs of consecutive words with a short period.

A run keeps one period for at least four repetitions and six words.  Words are read once, from first to
last.  Every active lag (a diagonal in the matrix of all pairs of words) compares the new word with the one
that many words before; equal words lengthen its match, and the first different word ends the diagonal, which
gives out its run at once if that was long enough.

Frequent words have very many earlier occurrences, and nearly all start diagonals that never become runs.  A
run of period q repeats its last m >= q words exactly q words before, and no closer.  So a lag becomes active
only when the last 4, 8, 16, ... words occurred before within as many words, and the closest such place counts.
Looking for m words at every (m/2)th word finds every run before it can end; the match is then followed back to
its start.  Only few lags are active at a time, and the work stays near-linear in the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORD = r"[^\x20\x09-\x0D]+"
#: Shortest run in words, and in repetitions of its period.
LEAST_WORDS, LEAST_REPEATS = 6, 4
#: Characters of text that a task hands to Spark at once.
BATCH_CHARS = 2**24
RUN = T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")])


def _numbered(words: list[str]) -> tuple[list[int], bytes]:
    """Each word as a number, and all numbers from last to first, four bytes each.

    Only the first byte of a number has its high bit set, so a search never matches between two numbers."""
    known: dict[str, int] = {}
    numbers = [known.setdefault(w, len(known)) for w in words]
    spelled = [bytes((128 | k >> 21, k >> 14 & 127, k >> 7 & 127, k & 127)) for k in range(len(known))]
    return numbers, b"".join([spelled[k] for k in reversed(numbers)])


def word_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """All runs as start, length and period, in this order.  No run can be extended by a word on either side."""
    n, found = len(words), []
    if n < LEAST_WORDS:
        return found
    numbers, backwards = _numbered(words)
    active: dict[int, int] = {}  # lag: words matched so far

    def end(lag: int, stop: int) -> None:
        length = lag + active.pop(lag)
        if length >= max(LEAST_WORDS, LEAST_REPEATS * lag):
            found.append((stop - length, length, lag))

    for i, word in enumerate(numbers):
        if active:
            for lag in [*active]:
                if numbers[i - lag] == word:
                    active[lag] += 1
                else:
                    end(lag, i)
        span = 4
        # Every other word looks for the last 4 words, every fourth for the last 8, and so on.
        while i % (span // 2) == 0 and span <= i:
            at = 4 * (n - 1 - i)
            place = backwards.find(backwards[at:at + 4 * span], at + 4, at + 8 * span)
            lag = (place - at) // 4
            if place >= 0 and lag not in active:
                start = i
                while start > lag and numbers[start - 1] == numbers[start - 1 - lag]:
                    start -= 1
                active[lag] = i + 1 - start
            span *= 2
    for lag in [*active]:
        end(lag, n)
    return sorted(found, key=lambda run: (run[0], run[2]))


def without_repeats(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    """The words that no run holds after its first period, joined by spaces."""
    keep = bytearray(b"\1") * len(words)
    for start, length, period in runs:
        keep[start + period:start + length] = bytes(length - period)
    return " ".join(compress(words, keep))


def with_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``runs``, an array of start, length and period by start, and ``collapsed_text``.

    Words are numbered from 0.  Null and empty texts have no runs and an empty collapsed text; columns of
    these two names are replaced."""
    own = docs.drop("runs", "collapsed_text")
    schema = T.StructType([*own.schema.fields, T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed_text", T.StringType())])
    kinds = pa.list_(pa.struct([(f.name, pa.int64()) for f in RUN])), pa.string()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_of = re.compile(WORD).findall
        for batch in batches:
            first, held, size = 0, [], 0
            for k, value in enumerate(batch.column(text), 1):
                words = words_of(value.as_py() or "")
                runs = word_runs(words)
                held.append((runs, without_repeats(words, runs)))
                size += len(held[-1][1])
                if size > BATCH_CHARS or k == batch.num_rows:
                    part = batch.slice(first, k - first)
                    added = [pa.array(c, t) for c, t in zip(zip(*held), kinds)]
                    yield pa.RecordBatch.from_arrays([*part.columns, *added], [*part.schema.names, "runs", "collapsed_text"])
                    first, held, size = k, [], 0

    return own.mapInArrow(run, schema)


def strongest_run(runs: str = "runs") -> Column:
    """The run with the most repetitions, compared exactly; the first of equal ones, or null."""
    more = lambda best, r: r["length"] * best["period"] > best["length"] * r["period"]
    none = F.lit(None).cast(RUN)
    return F.aggregate(runs, none, lambda best, r: F.when(best.isNull() | more(best, r), r).otherwise(best))
