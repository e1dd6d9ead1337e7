"""From raw documents to training sequences: language, near duplicates, personal data, packing.

Each stage takes (spark, docs, folder) and returns a DataFrame; it is written and read again before
the next stage.  All but the last return the columns of ``documents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.llm import jobs, language, packing, privacy, simhash
from adlytics.llm.storage import corpus_table, stored


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a recognisable language, which becomes their ``lang``; the others go.

    Stops with an error if documents exist but none has a label to learn from."""
    model = language.train(docs.where(~jobs.is_held_out()))
    if not model.languages and not docs.isEmpty():
        raise ValueError("no document has both a text and a lang, so no language can be learnt")
    found = language.with_language(docs, model, "lang_found", "lang_score").where(
        F.col("lang_found") != language.UNDETERMINED)
    return found.withColumn("lang", F.col("lang_found")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def remove_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data and the terms that reveal it replaced in their texts."""
    clean = privacy.sanitise(docs).select("row.*", "clean_text")
    return clean.withColumn("text", F.col("clean_text")).withColumn(
        "n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each document's token pieces lie in training sequences of 2048 tokens."""
    pieces = packing.token_pieces(docs, jobs.tokenizer_file("byte_bpe_50k.json"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = corpus_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
