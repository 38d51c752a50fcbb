"""Pipeline from raw documents to token ids: language, shared lines, near duplicates, mix, pieces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm import language, line_dedup, mixing, ngram_join, pieces, queries
from fraudlens.llm.common import small_batches, word_count
from fraudlens.session import fresh_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised; `lang` becomes that language.

    Texts that are null, empty or without a letter have none and go. Repeated rows fare alike.
    """
    small_batches(spark)
    known = language.identify(docs, language.train(docs)).where(F.col("lang_pred") != language.UNKNOWN)
    return known.withColumn("lang", F.col("lang_pred")).select(COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that others share; those of which nothing is left go.

    Null and empty texts stay, as empty ones. Repeated rows count as documents each.
    """
    small_batches(spark)
    kept = line_dedup.drop_shared_lines(docs).where((F.col("n_dropped") == 0) | (F.col("text") != ""))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group.

    Null and empty texts are like no other and stay, and so do rows without an id. Rows that
    repeat the smallest id all stay.
    """
    small_batches(spark)
    groups = ngram_join.near_duplicates(docs)
    copies = groups.where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the mix takes, each as often as it begins to read it.

    Texts without words, null ones included, are never read and go. A null source is a source of
    its own. Repeated rows are read each.
    """
    mixed = mixing.mix(docs.select(COLUMNS), word_count(F.col("text"))).where("taken > 0")
    times = F.ceil(F.col("taken") / F.col("size")).cast("int")
    return mixed.withColumn("_time", F.explode(F.sequence(F.lit(1), times))).select(COLUMNS)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document; of a null or empty text only the end id. Repeated rows are encoded each."""
    small_batches(spark)
    ids = pieces.encode_documents(docs.select("doc_id", "lang", "source", "text"), queries.piece_model_path())
    return ids.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("language", keep_known_languages),
    ("shared lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("source mix", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of `sf_dir`; each result is written and read again before the next."""
    docs = queries.read(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
