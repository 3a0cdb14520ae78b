"""The operators of this package applied to a folder of tables.

Every job takes the session and the folder and returns a DataFrame. Folder and
file names of tokenizers come from ``TOKENIZER_DIR`` unless they are given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varzea.llm import alignment, exact_dedup, jaccard_join, language, licenses, packing, paragraphs, tokens, topk, toxicity, warc
from varzea.sources.workspace import work_dir

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
# Ends a document in a packed sequence.
END_ID = 2
TOXIC_FROM = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(path: str | None = None, name: str = WORD_TOKENIZER) -> str:
    """Path of a tokenizer, the word tokenizer by default, in the folder ``TOKENIZER_DIR`` names unless given."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int):
    """Fold number of a document, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of every document, and which of them stays."""
    return exact_dedup.exact_groups(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, from a model fitted on three quarters of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    held_out = _fold(4) == 2
    model = toxicity.fit_toxicity(docs.select("doc_id", "text"), _table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, from models fitted on four fifths of the documents."""
    docs = _table(spark, data_dir, "documents")
    held_out = _fold(5) == 0
    models = language.fit_languages(docs.where(~held_out))
    return language.predict_language(docs.select("doc_id", "text"), models).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_digests(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return tokens.round_trip_digests(_table(spark, data_dir, "documents"), tokenizer_file(tokenizer_path))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_file(tokenizer_path), END_ID)


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence names, notices and texts found in every document."""
    return licenses.license_report(_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of similar texts of every document, and how many similar ones there are."""
    return jaccard_join.similar_texts(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long paragraphs that occur more than once in the documents, and which occurrence stays."""
    return paragraphs.repeated_paragraphs(_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, store equal payloads once, and list the records of the final archive."""
    crawled, shared = work_dir(spark, "crawled-pages"), work_dir(spark, "archived-pages")
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    records = _table(spark, data_dir, "pages").select(
        F.concat(F.lit("urn:page:"), F.col("page_id").cast("string")).alias("record_id"),
        F.lit("response").alias("record_type"),
        F.col("url").alias("uri"),
        F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        F.lit(None).cast("string").alias("refers_to"),
        F.sha1(F.coalesce("html", F.lit(""))).alias("payload_digest"),
        F.col("html").alias("payload"),
    )
    warc.write_archive(records, crawled)
    warc.deduplicate_archive(spark, crawled, shared, order=_page_id("record_id"))
    return warc.resolve_revisits(warc.read_archive(spark, shared, payloads=False)).select(
        _page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        _page_id("refers_to").alias("refers_to"),
    )


def _page_id(uri: str):
    return F.substring_index(uri, ":", -1).cast("long")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product with each twentieth vector."""
    return topk.top_k(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def token_alignments(spark: SparkSession, data_dir: str, byte_path: str | None = None, piece_path: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common the pairs they link are."""
    paths = tokenizer_file(byte_path, BYTE_TOKENIZER), tokenizer_file(piece_path, PIECE_TOKENIZER)
    aligned = alignment.align_texts(_table(spark, data_dir, "documents"), *paths)
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    found = alignment.link_statistics(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return found.withColumn("n_groups", F.col("n_links")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
