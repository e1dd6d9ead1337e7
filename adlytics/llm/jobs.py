"""One function per corpus job: (spark, folder of tables) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.llm import collisions, language, neighbours, packing, phrases, pieces, privacy, simhash, tokenfiles, urls, warc
from adlytics.llm.storage import corpus_table
from adlytics.sources.writers import new_scratch


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def is_held_out(doc_id: str = "doc_id") -> F.Column:
    """A fifth of the documents, by a checksum of the id, never takes part in training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document, by SimHash of three-word shingles within two bits."""
    return simhash.near_duplicates(corpus_table(spark, folder, "documents"), shingle_words=3, max_bits=2)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, from a model fitted on the documents not held out."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text", "lang", is_held_out().alias("held_out"))
    model = language.train(docs.where("not held_out"))
    return language.with_language(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def document_privacy(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the personal data and revealing terms in every document."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    found = privacy.sanitise(docs)
    base = F.filter("spans", lambda s: s["kind"] != "term")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("row.doc_id", *map(count, privacy.KINDS), F.sha2(privacy.listed(base), 256).alias("base_sha256"),
                        privacy.listed(F.col("spans")).alias("spans"), F.sha2(F.coalesce("clean_text", F.lit("")), 256).alias("clean_sha256"))


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's token pieces in training sequences of 2048 tokens."""
    cut = packing.token_pieces(corpus_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return packing.pack(cut.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


#: The rules that page urls are judged by.
BLOCKED_URLS = ("net/", "example.com/de/")
ALLOWED_URLS = ("example.net/en/", "org/fr/")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and by which rule."""
    blocked, allowed = (spark.createDataFrame([(r,) for r in rules], "key string") for rules in (BLOCKED_URLS, ALLOWED_URLS))
    pages = corpus_table(spark, folder, "pages").select("page_id", "url")
    return urls.judge_urls(pages, blocked, allowed).select("row.page_id", "host", "path", "rule", "verdict")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to, with the number of
    bytes that the pieces' spans cover."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = pieces.encode(corpus_table(spark, folder, "documents").select("doc_id", "text"), model)
    covered = F.coalesce(F.try_element_at("piece_ends", F.lit(-1)) - F.try_element_at("piece_starts", F.lit(1)), F.lit(0))
    return pieces.decode(encoded.select("doc_id", "piece_ids", covered.alias("covered_bytes")), model).select(
        "doc_id", F.size("piece_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"), "covered_bytes")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page after a round trip through WARC archives, with the record that holds its payload."""
    pages = corpus_table(spark, folder, "pages").select("page_id", "url", "html")
    index = warc.write_bundles(warc.page_records(pages), warc.archive_folder(spark))
    read = warc.read_bundles(index)
    digest = F.when(F.col("payload").isNotNull(), F.sha1("payload")).otherwise(F.col("payload_digest"))
    size = F.coalesce(F.octet_length("payload").cast("bigint"), "payload_bytes")
    return read.select(F.expr("try_cast(record_id as bigint)").alias("page_id"), size.alias("payload_bytes"),
                       digest.alias("payload_digest"), "record_type", F.col("refers_to").cast("bigint").alias("refers_to"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, by inner product."""
    table = corpus_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=20).select(
        F.col("query_id").cast("bigint"), "rank", "vec_id", "score")


def vector_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.9 or more."""
    return collisions.near_duplicate_vectors(corpus_table(spark, folder, "embeddings"), similarity=0.9)


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the corpus's token files, with a checksum of its ids, from reading the files back."""
    ids = packing.token_pieces(corpus_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"),
                               length=2**62, end_id=2)  # whole documents
    index = tokenfiles.write_files(ids.select("doc_id", "ids"), new_scratch(spark, "tokens"))
    return tokenfiles.read_files(index).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language, among phrases of two to five words."""
    return phrases.collocations(corpus_table(spark, folder, "documents"), least=100, best=2000)
