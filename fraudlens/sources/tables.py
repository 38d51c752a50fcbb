"""Readers of the input tables.

Tables with declared columns are read with these alone; further columns in the files are
ignored. Card transactions are read as they are.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlens import schemas


def table_path(root: str, name: str) -> str:
    """Location of table `name` under a folder of Parquet tables."""
    return os.path.join(root, f"{name}.parquet")


def read_purchases(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.PURCHASES).parquet(path)


def read_purchase_feed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.PURCHASE_FEED).parquet(path)


def read_ip_ranges(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.IP_RANGES).parquet(path)


def read_card_txns(spark: SparkSession, path: str) -> DataFrame:
    """Card transactions with every column that the files hold, under its own name and type."""
    return spark.read.parquet(path)


def read_model_coefficients(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.MODEL_COEFFICIENTS).parquet(path)


def load_ip_ranges(ranges: DataFrame) -> DataFrame:
    """IP ranges with integer bounds: the lower bound truncated toward zero, rows kept as they are."""
    return ranges.select(
        F.col("lower_bound_ip_address").try_cast("bigint").alias("lower_bound_ip_address"),
        F.col("upper_bound_ip_address").cast("bigint").alias("upper_bound_ip_address"),
        F.col("country"),
    )


def read_text_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Headed CSV files with every field as text, as it was written; empty fields are null.

    Line breaks inside quotes belong to their field, so each file is read by one task: write large exports
    as many files. All files have the same columns in the same order.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (spark.read.schema(schema).option("header", True).option("multiLine", True).option("escape", '"').option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


class Tables:
    """The input tables of one folder, each read with its schema."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def purchases(self) -> DataFrame:
        return read_purchases(self.spark, table_path(self.root, "purchases"))

    def purchase_feed(self) -> DataFrame:
        return read_purchase_feed(self.spark, table_path(self.root, "purchase_feed"))

    def ip_ranges(self) -> DataFrame:
        return read_ip_ranges(self.spark, table_path(self.root, "ip_ranges"))

    def card_txns(self) -> DataFrame:
        return read_card_txns(self.spark, table_path(self.root, "card_txns"))

    def model_coefficients(self) -> DataFrame:
        return read_model_coefficients(self.spark, table_path(self.root, "model_coefficients"))
