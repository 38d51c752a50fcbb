"""Corpus jobs over a folder of tables, each taking the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm import (alignment, language, line_dedup, mixing, ngram_join, personal_data, pieces, quality, top_scores,
                           vector_codes, wrappers)
from fraudlens.llm.common import cut_lineage, word_count
from fraudlens.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"


def read(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def piece_model_path() -> str:
    """The public piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources at weights 3, 1, 2 takes of each document."""
    sizes = cut_lineage(read(spark, folder).select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return mixing.mix(sizes, F.col("size")).select("doc_id", "size", "source_size", "target", "taken", "finish_time")


def rated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of each document."""
    return quality.rate(read(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document; a third of the documents, chosen by a checksum of the id, is held out."""
    documents = read(spark, folder).withColumn("held_out", F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1, F.lit(False)))
    model = language.train(documents.where(~F.col("held_out")))
    return language.identify(documents, model).select("doc_id", "held_out", "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of each document."""
    return ngram_join.near_duplicates(read(spark, folder))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's piece ids and of the text decoded from them."""
    return pieces.round_trip(read(spark, folder), piece_model_path())


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page."""
    pages = wrappers.extract(read(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps after lines that at least three documents share went from all but one."""
    kept = line_dedup.drop_shared_lines(read(spark, folder).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in each document."""
    return personal_data.scan(read(spark, folder))


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in each document."""
    byte_level = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_LEVEL_TOKENIZER)
    return alignment.link_counts(read(spark, folder), byte_level, piece_model_path())


def coded_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Eight-digit codes of all embeddings and what they lose."""
    return vector_codes.encode(read(spark, folder, "embeddings"))


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings with the highest inner product for every fiftieth one."""
    return top_scores.search(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
