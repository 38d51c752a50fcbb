"""Writers and read-back of job outputs: CSV export, Parquet tables and split storage."""

from __future__ import annotations

import json
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

# CSV options that round-trip values exactly: microsecond timestamps, spaces kept,
# null written unquoted-empty and the empty string written as "".
CSV_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "escape": '"',
    "quote": '"',
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").options(**CSV_OPTIONS).option("emptyValue", '""').csv(path)


# A quoted empty field and an unquoted one both compare equal to nullValue after
# parsing, so quoted empties are read as this marker and turned back into "".
_EMPTY_MARK = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    raw = (spark.read.schema(schema).options(**CSV_OPTIONS).option("emptyValue", _EMPTY_MARK)
           .option("mode", "FAILFAST").csv(path))
    return raw.select(*[
        F.when(F.col(f"`{f.name}`") == _EMPTY_MARK, F.lit("")).otherwise(F.col(f"`{f.name}`")).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
        for f in schema.fields])


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write a headed CSV folder, then read it back with the same schema."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> DataFrame:
    """Write Parquet (optionally partitioned) and return the table read back from storage."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_feature_names(spark: SparkSession, names: list[str], path: str) -> None:
    """Ordered feature names, stored as a one-file JSON table beside the rows."""
    rows = [(i, n) for i, n in enumerate(names)]
    spark.createDataFrame(rows, "position int, feature_name string").coalesce(1).write.mode(
        "errorifexists").json(path)


def read_feature_names(spark: SparkSession, path: str) -> list[str]:
    rows = spark.read.schema("position int, feature_name string").json(path).orderBy("position").collect()
    return [r["feature_name"] for r in rows]


def write_summary(spark: SparkSession, summary: dict, path: str) -> None:
    """A small run summary as one JSON line (counts, parameters, chosen model)."""
    spark.createDataFrame([(json.dumps(summary, sort_keys=True),)], "summary string").coalesce(1).write.mode(
        "errorifexists").text(path)
    log.info("summary %s: %s", os.path.basename(path), summary)


def read_summary(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(path).first()[0])
