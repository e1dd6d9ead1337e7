"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts become lower-case letters with single spaces between words; every run of two to four
characters is hashed into one of ``BUCKETS`` counters.  Spark sums the counters per language over the
training rows, the driver turns the sums (languages x buckets, whatever the corpus size) into a
matrix of log probabilities, and tasks score whole texts against it in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 2**16
ORDERS = (2, 3, 4)
UNDETERMINED = "und"
#: Most cells of the broadcast matrix: 256 MB of 64-bit numbers.
MAX_CELLS = 2**25
_PIECE = 2**20


@lru_cache(1)
def _letters() -> np.ndarray:
    """For each code point the lower-case letter it stands for, or a space."""
    table = np.full(0x110000, 32, np.uint32)
    for c in range(0x110000):
        if (s := chr(c)).isalpha():
            table[c] = ord(s.lower()[0])
    return table


def ngram_buckets(text: str, buckets: int = BUCKETS) -> Iterator[np.ndarray]:
    """Bucket numbers of a text's n-grams, piece by piece so that memory stays bounded."""
    table, longest = _letters(), max(ORDERS)
    for at in range(0, len(text), _PIECE):
        points = np.frombuffer(text[at:at + _PIECE + longest - 1].encode("utf-32-le", "replace"), np.uint32)
        letters = table[np.concatenate([[32], points, [32]])]
        letters = letters[np.concatenate([[True], (letters[1:] != 32) | (letters[:-1] != 32)])]
        mixed = letters * np.uint32(0x9E3779B1)
        for n in range(2, longest + 1):
            mixed = (mixed[:-1] ^ (mixed[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + letters[n - 1:]
            if n in ORDERS and len(mixed):
                h = mixed * np.uint32(0xC2B2AE35)
                yield (h ^ (h >> np.uint32(16))) % np.uint32(buckets)


def has_letter(text: str | None) -> bool:
    return bool(text) and any(c.isalpha() for c in text)


def _count(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), (t.as_py() for t in batch.column("text"))):
                own = sums.setdefault(lang, np.zeros(buckets, np.int64))
                for found in ngram_buckets(text, buckets):
                    own += np.bincount(found, minlength=buckets)
        for lang, own in sums.items():
            at = np.flatnonzero(own)
            yield pa.record_batch({"lang": pa.array([lang] * len(at), pa.string()), "bucket": at.astype(np.int32),
                                   "n": own[at]})

    return run


class LanguageModel:
    """Log probabilities per language and bucket (``weights``), and the languages' log priors."""

    def __init__(self, languages: list[str], weights: np.ndarray, priors: np.ndarray):
        self.languages, self.weights, self.priors = languages, weights, priors

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most probable language and its posterior probability; ``und`` and 0 without a letter."""
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0
        score = self.priors.copy()
        for found in ngram_buckets(text, self.weights.shape[1]):
            for at in range(0, len(found), 2**16):
                score += self.weights.take(found[at:at + 2**16], axis=1).sum(axis=1)
        odds = np.exp(score - score.max())
        best = int(score.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def train(docs: DataFrame, rows_per_language: int = 20_000, buckets: int = BUCKETS,
          smoothing: float = 0.01) -> LanguageModel:
    """Fit on the rows of ``docs`` that have ``text`` and ``lang``.

    ``rows_per_language`` bounds the expected number of texts read per language: a language with more
    labelled rows is sampled by a hash of the text, a rarer one is used whole; priors count all rows.
    No labelled rows give a model without languages, which answers ``und``."""
    labelled = docs.where("lang is not null and text is not null").select("lang", "text")
    sizes = dict(labelled.groupBy("lang").count().collect())  # one row per language
    if len(sizes) * buckets > MAX_CELLS:
        raise ValueError(f"{len(sizes)} labels in lang: the matrix would exceed {MAX_CELLS} cells; use fewer buckets")
    large = {k: v for k, v in sizes.items() if v > rows_per_language}
    if large:
        share = F.create_map(*(F.lit(x) for k, v in large.items() for x in (k, int(1e6 * rows_per_language / v))))
        labelled = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.coalesce(
            F.element_at(share, F.col("lang")), F.lit(1_000_000)))
    counts = (labelled.mapInArrow(_count(buckets), "lang string, bucket int, n bigint")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(sizes)
    table = np.full((len(languages), buckets), smoothing)
    table[pd.Categorical(counts["lang"], languages).codes, counts["bucket"]] += counts["n"]
    total = np.array([sizes[k] for k in languages], float)
    return LanguageModel(languages, np.log(table / table.sum(axis=1, keepdims=True)), np.log(total / total.sum()))


def with_language(docs: DataFrame, model: LanguageModel, language: str = "lang_pred", score: str = "score") -> DataFrame:
    """``docs`` with the predicted language of each whole text and its probability.

    Null texts and texts without a letter get ``und`` and 0.  Columns of these names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.weights, model.priors))

    @F.arrow_udf("language string, score double")
    def of(texts: pa.Array) -> pa.Array:
        fitted = LanguageModel(*shared.value)
        found = [fitted.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())], ["language", "score"])

    found = [c for c in docs.columns if c not in (language, score)]
    guess = "_language_guess"  # marked nondeterministic below, so that a later filter does not run it twice
    return docs.select(*(F.col(f"`{c}`") for c in found), of.asNondeterministic()("text").alias(guess)).select(
        *(F.col(f"`{c}`") for c in found), F.col(f"{guess}.language").alias(language), F.col(f"{guess}.score").alias(score))
