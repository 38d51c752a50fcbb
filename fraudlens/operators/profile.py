"""Profiles and grouped fraud rates over purchase tables.

All of these are one scan plus a partial and final hash aggregate. Several
columns are profiled in one pass by turning columns into rows (inline of an array
of structs), so the scan is shared rather than repeated per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions import time as tf
from fraudlens.operators.stats import long_form


def quality_profile(raw: DataFrame, enriched: DataFrame, approximate: bool = False,
                    rsd: float = 0.005) -> DataFrame:
    """Per column: type, null and distinct counts; plus row, duplicate and country totals.

    Distinct counts are exact (a distributed distinct on (column, value)) unless
    `approximate`, where HyperLogLog++ with relative error `rsd` is used and the
    duplicate count, which needs a whole-row distinct, is left out.
    """
    spark = raw.sparkSession
    cols = raw.columns
    types = {f.name: f.dataType.simpleString() for f in raw.schema.fields}
    type_rows = spark.createDataFrame([(c, types[c], i) for i, c in enumerate(cols)],
                                      "column_name string, data_type string, position int")
    nulls = raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in cols])
    null_long = nulls.select("total_rows", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("null_count")) for c in cols])))
    values = long_form(raw, cols, "string").where(F.col("value").isNotNull())
    if approximate:
        distinct = values.groupBy("column_name").agg(
            F.approx_count_distinct("value", rsd).alias("distinct_count"))
        n_countries = enriched.agg(F.approx_count_distinct("country", rsd)).first()[0]
    else:
        distinct = values.distinct().groupBy("column_name").agg(
            F.count(F.lit(1)).alias("distinct_count"))
        n_countries = enriched.agg(F.count_distinct("country")).first()[0]
    out = (type_rows.join(null_long, "column_name", "left")
           .join(distinct, "column_name", "left")
           .withColumn("distinct_count", F.coalesce("distinct_count", F.lit(0)).cast("bigint")))
    keep = ["column_name", "data_type", F.col("null_count").cast("bigint").alias("null_count"),
            "distinct_count", F.col("total_rows").cast("bigint").alias("total_rows")]
    if not approximate:
        distinct_rows = raw.dropDuplicates().count()
        keep.append((F.col("total_rows") - F.lit(distinct_rows)).cast("bigint").alias("duplicate_rows"))
    keep.append(F.lit(n_countries).cast("bigint").alias("distinct_countries"))
    return out.orderBy("position").select(*keep)


def class_distribution(df: DataFrame, target_col: str = "class") -> DataFrame:
    """Rows per class, with imbalance ratio (2 decimals) and fraud percentage (3 decimals).

    Counts skip null labels; the percentage divides by all rows.
    """
    counts = df.groupBy(target_col).agg(F.count(F.lit(1)).alias("count"))
    everything = Window.partitionBy()
    labelled = F.col(target_col).isNotNull()
    with_totals = counts.select(
        "*",
        F.sum("count").over(everything).alias("_all"),
        F.sum(F.when(F.col(target_col) == 1, F.col("count")).otherwise(0)).over(everything).alias("_fraud"),
        F.max(F.when(labelled, F.col("count"))).over(everything).alias("_max"),
        F.min(F.when(labelled, F.col("count"))).over(everything).alias("_min"))
    return (with_totals.where(labelled)
            .select(F.col(target_col), F.col("count").cast("bigint"),
                    F.round(F.col("_max") / F.col("_min"), 2).alias("imbalance_ratio"),
                    F.round(F.lit(100.0) * F.col("_fraud") / F.col("_all"), 3).alias("fraud_pct")))


def country_fraud_stats(enriched: DataFrame, target_col: str = "class") -> DataFrame:
    """Per country: purchases, fraud count (sum of label) and fraud rate (mean of label)."""
    return enriched.groupBy("country").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum(F.col(target_col).cast("double")).alias("fraud_count"),
        F.avg(F.col(target_col).cast("double")).alias("fraud_rate"))


def ranked_top(df: DataFrame, order: Sequence, n: int, rank_col: str = "rank") -> DataFrame:
    """First n rows by `order` with rank 1..n; planned as TakeOrderedAndProject."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_countries_by_count(stats: DataFrame, top_n: int = 15) -> DataFrame:
    return ranked_top(stats, [F.desc("fraud_count"), F.asc("country")], top_n)


def top_countries_by_rate(stats: DataFrame, min_transactions: int = 100, top_n: int = 15) -> DataFrame:
    kept = stats.where(F.col("total_transactions") >= min_transactions)
    return ranked_top(kept, [F.desc("fraud_rate"), F.asc("country")], top_n)


def fraud_rate_by_columns(df: DataFrame, columns: Sequence[str], target_col: str = "class") -> DataFrame:
    """Mean label per (column, value) for several columns in one scan; null values are skipped."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"),
                               F.col(target_col).cast("double").alias("_y")) for c in columns])
    return (df.select(F.inline(pairs)).where(F.col("value").isNotNull())
            .groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("_y").alias("fraud_rate")))


def fraud_rate_by_time(df: DataFrame, time_col: str = "purchase_time", target_col: str = "class") -> DataFrame:
    """Mean label by hour of day and by weekday, both from one scan."""
    ts = F.col(time_col)
    pairs = F.array(
        F.struct(F.lit("hour_of_day").alias("dimension"), tf.hour_of_day(ts).alias("value")),
        F.struct(F.lit("day_of_week").alias("dimension"), tf.day_of_week(ts).alias("value")))
    return (df.select(F.col(target_col).cast("double").alias("_y"), F.inline(pairs))
            .where(F.col("value").isNotNull())
            .groupBy("dimension", "value")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("_y").alias("fraud_rate")))


def fraud_rate_by_velocity(features: DataFrame, velocity_col: str = "txn_count_24h",
                           target_col: str = "class", n: int = 10) -> DataFrame:
    """Mean label for the n smallest distinct velocity values."""
    grouped = (features.where(F.col(velocity_col).isNotNull()).groupBy(velocity_col)
               .agg(F.count(F.lit(1)).alias("rows"), F.avg(F.col(target_col).cast("double")).alias("fraud_rate")))
    return grouped.orderBy(velocity_col).limit(n)


def top_category_values(df: DataFrame, columns: Sequence[str], n: int = 8) -> DataFrame:
    """The n most frequent values per column, ties by value, with rank 1..n."""
    counts = (long_form(df, columns, "string").where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count")))
    w = Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc("value"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n).select("column_name", "rank", "value", "count"))


def class_histogram(features: DataFrame, variables: Sequence[tuple[str, object, int]],
                    target_col: str = "class") -> DataFrame:
    """Equal-width histograms per class and variable, empty bins included.

    `variables` holds (name, column expression, bins). Each class has its own edges
    from its min and max (widened by 0.5 each way when equal); the last bin is closed.
    Edges are a tiny aggregate joined back by broadcast; binning is arithmetic.
    """
    pairs = F.array(*[
        F.struct(F.lit(name).alias("variable"), F.lit(bins).alias("bins"), expr.cast("double").alias("x"))
        for name, expr, bins in variables])
    long = features.select(F.col(target_col).alias("class"), F.inline(pairs)).where(F.col("x").isNotNull())
    edges = long.groupBy("variable", "class", "bins").agg(
        F.min("x").alias("mn"), F.max("x").alias("mx"), F.count(F.lit(1)).alias("class_rows"))
    edges = edges.select(
        "variable", "class", "bins", "class_rows",
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"))
    edges = edges.withColumn("width", (F.col("hi") - F.col("lo")) / F.col("bins"))
    guess = F.floor((F.col("x") - F.col("lo")) / F.col("width"))
    raw_bin = (F.when(F.col("x") < F.col("lo") + guess * F.col("width"), guess - 1)
               .when(F.col("x") >= F.col("lo") + (guess + 1) * F.col("width"), guess + 1)
               .otherwise(guess)).cast("int")
    binned = (long.join(F.broadcast(edges.select("variable", "class", "lo", "width", "bins")),
                        ["variable", "class", "bins"])
              .select("variable", "class", F.least(raw_bin, F.col("bins") - 1).alias("bin"))
              .groupBy("variable", "class", "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = edges.select("variable", "class", "lo", "width", "class_rows",
                        F.explode(F.sequence(F.lit(0), F.col("bins") - 1)).alias("bin"))
    out = grid.join(binned, ["variable", "class", "bin"], "left").fillna(0, ["count"])
    return out.select(
        "variable", "class", F.col("bin").cast("int"),
        (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_start"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("width")).alias("bin_end"),
        F.col("count").cast("bigint"),
        (F.col("count") / (F.col("class_rows") * F.col("width"))).alias("density"))
