"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.session import checkpoint_root

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
ASCII_SPACE = " \t\n\x0b\x0c\r"
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def cut_lineage(df: DataFrame) -> DataFrame:
    """`df` stored in the shared checkpoint folder, so that lost executors reread it.

    Spark's cleaner removes the files once no plan refers to them. Meant for narrow rows:
    ids, counts and sketches, not texts.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once per row, even if `body` uses it inside lambdas."""
    return F.transform(F.array(value), body)[0]


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Lets Python workers get at most `rows` rows at a time from now on in this session.

    Spark's own 10,000 is meant for short rows. As many texts take hundreds of megabytes in each worker.
    """
    if not 0 < int(spark.conf.get(BATCH_ROWS)) <= rows:
        spark.conf.set(BATCH_ROWS, rows)
