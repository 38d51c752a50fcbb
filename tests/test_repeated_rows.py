"""Oversampling with repeated rows, and sources with unknown columns."""

from pyspark.sql import functions as F
from fraudlens.sources.tables import read_card_txns


def test_card_transactions_keep_new_columns(spark, tmp_path):
    path = str(tmp_path / "card_txns.parquet")
    spark.range(3).withColumn("brand_new", F.lit("x")).write.parquet(path)
    assert read_card_txns(spark, path).dtypes == [("id", "bigint"), ("brand_new", "string")]
