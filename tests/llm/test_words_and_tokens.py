"""Runs of repeated words, collocations and token files of small made-up documents, against plain Python."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlytics.llm import jobs, packing, phrases, runs, tokenfiles

SCHEMA = "doc_id long, text string, lang string, runs string, n string, ids string, word string"


def docs(spark, texts, langs=("en",)):
    """Rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, langs[i % len(langs)], "a", "b", "c", "d") for i, t in enumerate(texts)], SCHEMA)


def plain_runs(words):
    found, n = {}, len(words)
    for q in range(1, n // 4 + 1):
        i = q
        while i < n:
            j = i
            while j < n and words[j] == words[j - q]:
                j += 1
            start, length = i - q, j - i + q
            if length >= max(6, 4 * q) and not any(all(words[k] == words[k - p] for k in range(start + p, start + length))
                                                   for p in range(1, q)):
                found[start, q] = length
            i = j + 1
    return [(s, found[s, q], q) for s, q in sorted(found)]


def test_runs_match_brute_force():
    rng = random.Random(7)
    for _ in range(3000):
        words = [str(rng.randrange(rng.choice((1, 2, 3, 5)))) for _ in range(rng.randrange(70))]
        for _ in range(rng.randrange(3) if words else 0):
            start, period = rng.randrange(len(words)), rng.randrange(1, 14)
            for i in range(start + period, min(len(words), start + rng.randrange(60))):
                words[i] = words[i - period]
        assert runs.word_runs(words) == plain_runs(words)


def test_runs_of_very_long_texts():
    assert runs.word_runs(["a"] * 200_000) == [(0, 200_000, 1)]
    assert runs.word_runs([str(i % 30_000) for i in range(130_000)]) == [(0, 130_000, 30_000)]


def test_texts_without_repeats(spark):
    found = runs.with_runs(docs(spark, [None, "", "x " + "a b " * 5 + "c", "one two"])).withColumn("best", runs.strongest_run())
    assert [(r.collapsed_text, [tuple(x) for x in r.runs], r.best and r.best.period) for r in found.orderBy("doc_id").collect()] == [
        ("", [], None), ("", [], None), ("x a b c", [(1, 10, 2)], 2), ("one two", [], None)]
    assert found.where("n = 'b' and word = 'd'").count() == 4
    assert runs.with_runs(docs(spark, ["a"]).limit(0)).count() == 0


def plain_collocations(rows, least, best):
    counts, total, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + 5, len(words)) + 1))
    for lang, f in counts.items():
        known = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inside = {p[i:j] for p, a in known.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and a >= f[p[i:j]]}
        rows = []
        for p, a in known.items():
            if p not in inside:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:best], 1)]
    return sorted(out)


@pytest.mark.parametrize("least,best", [(3, 10_000), (10, 50)])
def test_collocations_match_plain_counts(spark, monkeypatch, least, best):
    monkeypatch.setattr(phrases, "GROUP_SUFFIXES", 5000)
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 2000)
    monkeypatch.setattr(phrases, "USUAL_WORDS", best // 10)  # in one case some words travel as hashes
    rng = random.Random(2)
    words = ["The", "cat", "Sat", "on", "é", "mat,", "of.", "a\tdog", "end\n", "日本", "x\x1cy"]
    texts = [None, "", " ", "...", "one"] + [" ".join(rng.choices(words, range(11, 0, -1), k=rng.randrange(80))) for _ in range(300)]
    texts += ["a line that many texts share word by word"] * 40
    table = docs(spark, texts, ("en", None, "de"))
    found = phrases.collocations(table, least, best)
    assert sorted(map(tuple, found.collect())) == plain_collocations([(r.lang, r.text) for r in table.collect()], least, best)


def test_no_words_give_no_collocations(spark):
    assert phrases.collocations(docs(spark, ["", None])).count() == 0
    assert phrases.collocations(docs(spark, ["a"]).limit(0)).count() == 0


def test_code_lengths_are_the_best_within_the_limit():
    counts = np.array([0, 1, 1, 2, 3, 5, 8, 13, 21, 34])  # unlimited codes would have up to 8 bits
    lengths = tokenfiles.code_lengths(counts, 5)
    assert lengths[0] == 0 and lengths.max() == 5 and (0.5 ** lengths[1:]).sum() == 1
    best = min(sum(c * n for c, n in zip(counts[:0:-1], own)) for own in _kraft(9, 5))
    assert (counts * lengths).sum() == best


def _kraft(n, longest, least=1, room=32):
    """All ascending lists of ``n`` code lengths that fit together."""
    if n == 0:
        yield ()
        return
    for k in range(least, longest + 1):
        if room >= n * 2 ** (5 - longest) and room >= 2 ** (5 - k):
            for rest in _kraft(n - 1, longest, k, room - 2 ** (5 - k)):
                yield (k, *rest)


def test_token_files_return_every_document(spark, tmp_path, monkeypatch):
    for name, value in (("BLOCK_IDS", 1000), ("FILE_IDS", 5000)):
        monkeypatch.setattr(tokenfiles, name, value)
    rng = np.random.default_rng(4)
    rows = [(None, b""), (7, None), (7, np.arange(3000, dtype="<u4").tobytes()), (7, np.arange(2500, dtype="<u4").tobytes())]
    rows += [(int(i), rng.geometric(0.01, rng.integers(0, 900)).astype("<u4").tobytes()) for i in rng.permutation(60) + 100]
    index = tokenfiles.write_files(spark.createDataFrame(rows, "doc_id long, ids binary"), str(tmp_path / "t"))
    assert index.count() > 3
    found = sorted(tokenfiles.read_files(index).collect(), key=lambda r: (r.start, len(r.ids)))
    assert sorted((r.doc_id or 0, bytes(r.ids)) for r in found) == sorted((i or 0, d or b"") for i, d in rows)
    assert [r.doc_id or 0 for r in found] == sorted(i or 0 for i, _ in rows)
    assert [r.start for r in found] == np.cumsum([0, *(len(r.ids) // 4 for r in found[:-1])]).tolist()
    none = tokenfiles.write_files(spark.createDataFrame([], "doc_id long, ids binary"), str(tmp_path / "none"))
    assert tokenfiles.read_files(none).count() == 0


def test_tokens_of_documents_survive_the_files(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    table = spark.read.parquet(f"{folder}/documents.parquet")
    plain = packing.token_pieces(table, jobs.tokenizer_file("byte_bpe_50k.json"), length=2**40, end_id=2)
    want = {tuple(r) for r in plain.select("doc_id", "length", F.crc32("ids")).collect()}
    assert {(r.doc_id, r.n_tokens, r.ids_crc32) for r in jobs.document_token_files(spark, folder).collect()} == want
