"""Distributed order statistics shared by cleaning, profiling and case selection.

Exact medians are computed from per-value counts: a partial (map-side) count by
(group, value) shrinks the data to its distinct values, and a running sum over
those counts, one window partition per group, finds the two middle ranks. Windows
sort and spill, so a group with many distinct values degrades gracefully instead
of holding one in-memory buffer. The approximate form uses percentile_approx,
whose sketch has a fixed size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def long_form(df: DataFrame, columns: Sequence[str], value_type: str = "double",
              key: str = "column_name", value: str = "value") -> DataFrame:
    """One row per input row and column: (column name, value cast to `value_type`)."""
    pairs = F.array(*[
        F.struct(F.lit(c).alias(key), F.col(f"`{c}`").cast(value_type).alias(value)) for c in columns
    ])
    return df.select(F.inline(pairs))


def exact_median_by(df: DataFrame, group_cols: Sequence[str], value_col: str,
                    out_col: str = "median") -> DataFrame:
    """Exact interpolated median of `value_col` per group; nulls are ignored.

    With n values and 0-based ranks, the median is the mean of the values at ranks
    (n - 1) div 2 and n div 2. A sketch, wrong by at most one rank in 10,000, gives bounds around
    them; values below and above are only counted, as one value each, and those between are ranked.
    """
    groups = list(group_cols)
    values = df.where(F.col(value_col).isNotNull()).select(*groups, F.col(value_col).alias(value_col))
    # NaN is above all numbers, which the sketch does not know.
    plain = F.when(F.isnan(value_col), float("inf")).otherwise(F.col(value_col))
    bounds = values.groupBy(*groups).agg(F.percentile_approx(plain, [0.499, 0.501], 10_000).alias("_b"))
    top = F.when(F.col("_b")[1] == float("inf"), float("nan")).otherwise(F.col("_b")[1])
    near = F.when(F.col(value_col) < F.col("_b")[0], float("-inf")).when(F.col(value_col) > top, float("nan")).otherwise(F.col(value_col))
    bounds = F.broadcast(bounds)
    counts = ((values.join(bounds, groups) if groups else values.crossJoin(bounds))
              .withColumn(value_col, near).groupBy(*groups, value_col).agg(F.count(F.lit(1)).alias("_cnt")))
    by_group = Window.partitionBy(*groups) if groups else Window.partitionBy()
    running = by_group.orderBy(value_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (counts
              .withColumn("_hi", F.sum("_cnt").over(running))
              .withColumn("_n", F.sum("_cnt").over(by_group))
              .withColumn("_lo", F.col("_hi") - F.col("_cnt")))
    r1 = F.floor((F.col("_n") - 1) / 2)
    r2 = F.floor(F.col("_n") / 2)

    def at(rank: Column) -> Column:
        return F.when((F.col("_lo") <= rank) & (rank < F.col("_hi")), F.col(value_col))

    return (ranked.where(at(r1).isNotNull() | at(r2).isNotNull())
            .groupBy(*groups)
            .agg(((F.max(at(r1)) + F.max(at(r2))) / 2).alias(out_col)))


def column_medians(df: DataFrame, columns: Sequence[str], exact: bool = True,
                   accuracy: int = 10_000) -> dict[str, float | None]:
    """Median of each column as a small dict; columns with no value map to None.

    Only one number per column reaches the driver.
    """
    if exact:
        rows = exact_median_by(long_form(df, columns), ["column_name"], "value").collect()
        found = {r["column_name"]: r["median"] for r in rows}
    else:
        row = df.agg(*[
            F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(c) for c in columns
        ]).first()
        found = row.asDict()
    return {c: found.get(c) for c in columns}


def column_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Most frequent non-null value of each text column; ties go to the smallest value.

    Counting is a distributed group-by on (column, value) with map-side combine, so a
    column of near-unique values never lands in one buffer; only the winners are collected.
    """
    counts = (long_form(df, columns, "string")
              .where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt")))
    best = counts.groupBy("column_name").agg(
        F.min(F.struct((-F.col("cnt")).alias("neg"), F.col("value"))).alias("best"))
    found = {r["column_name"]: r["best"]["value"] for r in best.collect()}
    return {c: found.get(c) for c in columns}


def null_safe_fill(col: str, value, cast: str | None = None) -> Column:
    """`col` with nulls replaced by a literal; a None fill keeps the nulls."""
    c = F.col(f"`{col}`")
    if cast:
        c = c.cast(cast)
    if value is None:
        return c.alias(col)
    return F.coalesce(c, F.lit(value).cast(cast) if cast else F.lit(value)).alias(col)


def value_counts(df: DataFrame, numeric: Sequence[str], text: Sequence[str]) -> DataFrame:
    """Rows per (column, non-null value) for numeric and text columns in one group-by.

    Columns: column_name, num (double, numeric columns), text (string, text columns), cnt.
    """
    return value_counts_by(df, numeric, text)


def value_counts_by(df: DataFrame, numeric: Sequence[str], text: Sequence[str], *groups: str) -> DataFrame:
    """`value_counts` within groups, whose columns come first."""
    items = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("double").alias("num"),
                      F.lit(None).cast("string").alias("text")) for c in numeric]
    items += [F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("double").alias("num"),
                       F.col(f"`{c}`").cast("string").alias("text")) for c in text]
    long = df.select(*groups, F.inline(F.array(*items))).where(F.col("num").isNotNull() | F.col("text").isNotNull())
    return long.groupBy(*groups, "column_name", "num", "text").agg(F.count(F.lit(1)).alias("cnt"))


def medians_from_counts(counts: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Exact medians from (column_name, num, cnt) rows: running sums find the middle ranks."""
    by_col = Window.partitionBy("column_name")
    running = by_col.orderBy("num").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (counts.withColumn("_hi", F.sum("cnt").over(running)).withColumn("_n", F.sum("cnt").over(by_col))
              .withColumn("_lo", F.col("_hi") - F.col("cnt")))
    r1, r2 = F.floor((F.col("_n") - 1) / 2), F.floor(F.col("_n") / 2)

    def at(rank: Column) -> Column:
        return F.when((F.col("_lo") <= rank) & (rank < F.col("_hi")), F.col("num"))

    rows = (ranked.where(at(r1).isNotNull() | at(r2).isNotNull()).groupBy("column_name")
            .agg(((F.max(at(r1)) + F.max(at(r2))) / 2).alias("median")).collect())
    found = {r["column_name"]: r["median"] for r in rows}
    return {c: found.get(c) for c in columns}


def modes_from_counts(counts: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Most frequent text per column from (column_name, text, cnt) rows; ties to the smallest."""
    best = counts.groupBy("column_name").agg(
        F.min(F.struct((-F.col("cnt")).alias("neg"), F.col("text"))).alias("best")).collect()
    found = {r["column_name"]: r["best"]["text"] for r in best}
    return {c: found.get(c) for c in columns}
