"""Collocations: phrases of two to five words that occur together more often than their parts suggest.

Every word starts a suffix: itself and the next words of its piece of text, up to the longest phrase.  Tasks
cut suffixes at the first word that is too rare for any phrase, count equal ones, and route them by their two
leading words, so that all occurrences of a phrase meet in one task.  There a multikey quicksort parts pointers
to the suffixes three ways by one word after another.  The sizes of the equal parts are the phrases' counts,
and parts smaller than the least count are abandoned unsorted.

Pairs of very common words could fill a task, so their suffixes are routed by three words and count only for
longer phrases; the pairs themselves are counted beforehand and travel as suffixes of two words.

Words are compared by 64-bit hashes that include the language.  Most words of any text are among a few
thousand usual ones, so these travel as numbers of two bytes and only the others as hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlytics.llm.storage import stored

#: Longest phrase in words.
LONGEST = 5
#: Text bytes taken apart at once, and suffixes meant for one task.
CHUNK_BYTES, GROUP_SUFFIXES = 2**23, 2**20
#: A word is very common from this share of all words on; there can be no more than 1,000 of them.
COMMON_SHARE = 1000
#: Bits of the filter that knows the frequent words (8 MB, whatever their number).
FILTER_BITS = 2**26
#: Words that travel as two-byte numbers at most; the largest number stands for any other word.
USUAL_WORDS, OTHER = 65_000, 2**16 - 1
#: Capital letters become small ones, tabs spaces, and characters that end a piece line ends.
PLAIN = bytes(range(256)).translate(bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9))


def words_of(texts: pa.StringArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of the texts in order, with the number of the piece that each stands in."""
    edges = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(bytes(texts.buffers()[2] or b"")[edges[0]:edges[-1]].translate(PLAIN), np.uint8)
    first = edges[:-1][np.diff(edges) > 0] - edges[0]  # where texts start
    inside = (data != 32) & (data != 10)
    before = np.append(False, inside[:-1])[:len(data)]
    before[first] = False
    starts = np.flatnonzero(inside & ~before)
    breaks = data == 10
    breaks[first] = True
    pieces = np.cumsum(breaks, dtype=np.int32)[starts]
    sizes = np.cumsum(inside, dtype=np.int32)
    offsets = np.append(sizes[starts] - 1, sizes[-1:]).astype(np.int32) if len(data) else np.zeros(1, np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[inside]))
    return words.dictionary_encode(), pieces


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.StringArray]]:
    """The texts of one language at a time, in portions of bounded size; a longer text comes alone."""
    for batch in batches:
        size = pc.cumulative_sum(pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64())).to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(size // CHUNK_BYTES)) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            part = batch.slice(a, b - a)
            for lang in pc.unique(part.column("lang")).to_pylist():
                yield lang, part.column("text").filter(pc.equal(part.column("lang"), lang))


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang, word, n`` of all words in ``lang, text``; neither may be null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _chunks(batches):
            words, _ = words_of(texts)
            n = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
            yield pa.record_batch({"lang": pa.array([lang] * len(n), pa.string()), "word": words.dictionary, "n": pa.array(n, pa.int64())})

    return docs.mapInArrow(run, "lang string, word string, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def word_filter(frequent: DataFrame) -> np.ndarray:
    """A Bloom filter of the hashes in column ``hash``: 2,048 rows of bits at most reach the driver."""
    places = frequent.select(F.explode(F.array(*(F.pmod(h, F.lit(FILTER_BITS)) for h in (
        F.col("hash"), F.shiftrightunsigned("hash", 32))))).alias("at"))
    rows = places.groupBy(F.shiftright("at", 15).alias("part")).agg(F.bitmap_construct_agg(F.col("at") % 2**15).alias("bits"))
    bits = np.zeros((FILTER_BITS // 2**15, 2**12), np.uint8)
    for part, found in rows.collect():
        bits[part] = np.frombuffer(found, np.uint8)
    return bits.reshape(-1)


def _mixed(*columns: np.ndarray) -> np.ndarray:
    """One well-spread number from several hashes."""
    h = np.zeros(len(columns[0]), np.uint64)
    for c in columns:
        h = (h ^ c) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
    return h


def suffixes(texts: pa.StringArray, lang: str, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different suffixes of two to five frequent words, as columns of hashes (0 after the end), and their counts."""
    words, pieces = words_of(texts)
    seed = xxhash.xxh64_intdigest(lang, 42)
    hashes = np.array([xxhash.xxh64_intdigest(w, seed) for w in words.dictionary.to_pylist()], np.uint64)
    known = np.ones(len(hashes), bool)
    for at in (hashes % np.uint64(FILTER_BITS), (hashes >> np.uint64(32)) % np.uint64(FILTER_BITS)):
        known &= bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 == 1
    number = np.where(known, np.cumsum(known), 0)  # 0: too rare
    own = number[words.indices.to_numpy()]
    follows = np.append(pieces[1:] == pieces[:-1], False) if len(own) else np.zeros(0, bool)
    columns = [own]
    for k in range(1, LONGEST):  # the word k places on, if all before it go on
        after = np.append(columns[-1][1:], 0)[:len(own)]
        columns.append(np.where(follows & (own > 0), after, 0))
    start = np.flatnonzero(columns[1])
    c = np.array([column[start] for column in columns], np.int64).reshape(LONGEST, -1)
    base = int(known.sum()) + 1
    order = np.lexsort((c[4], c[2] * base + c[3], c[0] * base + c[1]))
    c = c[:, order]
    new = np.flatnonzero(np.append(True, (c[:, 1:] != c[:, :-1]).any(0))[:c.shape[1]])
    return np.append(np.uint64(0), hashes[known])[c[:, new]], np.diff(np.append(new, c.shape[1]))


def packed(codes: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Suffixes as bytes: the words' numbers, the counts, then the hashes of words without a number."""
    return zstandard.compress(codes.tobytes() + counts.astype(np.int64).tobytes() + keys[codes == OTHER].tobytes(), 1)


def unpacked(data: bytes, n: int, usual: np.ndarray) -> np.ndarray:
    """The ``n`` suffixes of ``packed``: a row per place, and their counts as the last row."""
    data, at = zstandard.decompress(data), 2 * LONGEST * n
    codes = np.frombuffer(data[:at], np.uint16)
    keys = usual[np.minimum(codes, len(usual) - 1)]
    keys[codes == OTHER] = np.frombuffer(data[at + 8 * n:], np.uint64)
    return np.append(keys, np.frombuffer(data[at:at + 8 * n], np.uint64)).reshape(LONGEST + 1, n)


def routed(texts: pa.StringArray, lang: str, bits: np.ndarray, common: np.ndarray, usual: np.ndarray, groups: int) -> pa.RecordBatch:
    """The suffixes by group, each group's packed.  Groups from ``groups`` on are routed by three words.

    ``usual`` holds the hashes of the usual words and 0, in order."""
    keys, counts = suffixes(texts, lang, bits)
    hot = np.isin(keys[0], common) & np.isin(keys[1], common)
    by_two = _mixed(keys[0], keys[1]) % np.uint64(groups)
    long = hot & (keys[2] > 0)
    by_three = np.uint64(groups) + _mixed(*keys[:3]) % np.uint64(groups)
    # Suffixes are in order, so equal pairs stand together.
    hot_at = np.flatnonzero(hot)
    first = hot_at[np.append(True, (keys[:2, hot_at[1:]] != keys[:2, hot_at[:-1]]).any(0))[:len(hot_at)]]
    pairs = keys[:, first].copy()
    pairs[2:] = 0
    in_pair = np.add.reduceat(np.where(hot, counts, 0), first) if len(first) else counts[:0]
    cold = ~hot
    keys = np.concatenate([keys[:, cold], keys[:, long], pairs], 1)
    counts = np.concatenate([counts[cold], counts[long], in_pair])
    group = np.concatenate([by_two[cold], by_three[long], by_two[first]]).astype(np.int64)
    order = np.argsort(group, kind="stable")
    keys, counts, group = keys[:, order], counts[order], group[order]
    edges = np.append(np.flatnonzero(np.diff(group, prepend=-1)), len(group)).tolist()
    place = np.minimum(np.searchsorted(usual, keys), len(usual) - 1)
    codes = np.where(usual[place] == keys, place, OTHER).astype(np.uint16)
    data = [packed(codes[:, a:b], keys[:, a:b], counts[a:b]) for a, b in zip(edges, edges[1:])]
    return pa.record_batch({"group": pa.array(group[edges[:-1]], pa.int64()), "rows": pa.array(np.diff(edges), pa.int64()),
                            "data": pa.array(data, pa.binary())})


def frequent_prefixes(keys: np.ndarray, counts: np.ndarray, least: int, shortest: int) -> list[tuple[list[int], int]]:
    """Phrases of ``shortest`` words or more that at least ``least`` suffixes start with, and their counts.

    ``keys`` has a row per place in the suffix.  Each step parts pointers by the word at one place."""
    found, todo = [], [(np.arange(keys.shape[1]), 0)]
    while todo:
        pointers, place = todo.pop()
        if counts[pointers].sum() < least:
            continue
        words = keys[place, pointers]
        sample = words[::max(1, len(words) // 32)]
        pivot = np.partition(sample, len(sample) // 2)[len(sample) // 2]
        equal = pointers[words == pivot]
        if len(equal) < len(pointers):
            todo += [(pointers[words < pivot], place), (pointers[words > pivot], place)]
        n = int(counts[equal].sum())
        if pivot == 0 or n < least:
            continue
        if place + 1 >= shortest:
            found.append((keys[:place + 1, equal[0]].astype(np.int64).tolist(), n))
        if place + 1 < LONGEST:
            todo.append((equal, place + 1))
    return found


def phrase_counts(docs: DataFrame, bits: np.ndarray, common: list[int], usual: list[int], groups: int, least: int) -> DataFrame:
    """``words, n``: phrases of two words or more, as hashes, that occur at least ``least`` times.

    ``common`` and ``usual`` are hashes of very common words and of those that travel as numbers."""
    as_hashes = lambda words: np.unique(np.array(words, np.int64).astype(np.uint64))
    shared = docs.sparkSession.sparkContext.broadcast((bits, as_hashes(common), as_hashes([0, *usual])))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _chunks(batches):
            yield routed(texts, lang, *shared.value, groups)

    def count(table: pa.Table) -> pa.Table:
        parts = [unpacked(d, n, shared.value[2]) for d, n in zip(table["data"].to_pylist(), table["rows"].to_pylist())]
        rows = np.concatenate(parts, 1)
        found = frequent_prefixes(rows[:-1], rows[-1].astype(np.int64), least, 2 if table["group"][0].as_py() < groups else 3)
        return pa.table({"words": pa.array([w for w, _ in found], pa.list_(pa.int64())), "n": pa.array([n for _, n in found], pa.int64())})

    return docs.mapInArrow(route, "group bigint, rows bigint, data binary").groupBy("group").applyInArrow(count, "words array<bigint>, n bigint")


def collocations(docs: DataFrame, least: int = 100, best: int = 2000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's ``best`` phrases that occur ``least`` times or more.

    ``a`` counts the phrase, ``l`` and ``r`` its parts at the cut that scores lowest, ``n`` all words of the
    language; the score is 1000 * a * n / (l * r), rounded down.  Phrases that always stand in a longer one are
    left out.  A null language is ``und``; null texts count as empty, and no words give no rows."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counted = stored(word_counts(texts).withColumn("hash", F.xxhash64("lang", "word")), "words")
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = counted.where(F.col("n") >= least)
    total = counted.agg(F.sum("n")).first()[0] or 0
    common = [h for h, in frequent.where(F.col("n") > total // COMMON_SHARE).select("hash").collect()]
    usual = [h for h, in frequent.orderBy(F.desc("n"), "hash").limit(USUAL_WORDS).select("hash").collect()]
    phrases = stored(phrase_counts(texts, word_filter(frequent), common, usual, 1 + total // GROUP_SUFFIXES, least), "phrases")

    single = frequent.select(F.array("hash").alias("words"), "n")
    known = phrases.unionByName(single)
    size = F.size("words")
    # A phrase that occurs no more often than one a word longer around it always stands in that.
    longer = phrases.where(size > 2).select("n", F.explode(F.array(
        F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1))).alias("words"))
    kept = phrases.join(longer, ["words", "n"], "left_anti")

    cuts = kept.select("words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    part = lambda name: known.select(F.col("words").alias(f"{name}_words"), F.col("n").alias(name))
    split = (cuts.withColumn("l_words", F.slice("words", F.lit(1), F.col("k")))
             .withColumn("r_words", F.slice("words", F.col("k") + 1, size)).join(part("l"), "l_words").join(part("r"), "r_words"))
    spelled = kept.select("words", F.posexplode("words").alias("at", "hash")).join(
        frequent.select("hash", "lang", "word"), "hash").groupBy("words").agg(
        F.first("lang").alias("lang"), F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    exact = lambda *names: " * ".join(f"cast({n} as decimal(18, 0))" for n in names)
    scored = (split.join(spelled, "words").join(totals, "lang")
              .withColumn("score", F.expr(f"(1000 * ({exact('a', 'total')})) div ({exact('l', 'r')})"))
              .groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
