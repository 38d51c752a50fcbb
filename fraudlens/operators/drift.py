"""How far the values of new rows have moved from those of older rows, feature by feature."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.operators import metrics, stats


def feature_drift(old: DataFrame, new: DataFrame, numeric: Sequence[str], text: Sequence[str]) -> DataFrame:
    """One row per feature with `drift` from 0 (equal distributions) to 1 (nothing in common).

    For numbers it is the largest difference between the shares of rows up to a value, which is the largest gap
    between the true and false positive rates of telling new rows by that value; so the running sums are those of
    ROC curves. For text it is half the sum of the differences between each value's shares. Nulls are left out;
    without values on one side, drift is null.
    """
    label = lambda rows, side: rows.withColumn("label", F.lit(side))
    both = label(old.select(*numeric, *text), 0).unionByName(label(new.select(*numeric, *text), 1))
    counts = stats.value_counts_by(both, numeric, text, "label")
    sizes = counts.groupBy("column_name").agg(*[F.sum(F.when(F.col("label") == side, F.col("cnt")).otherwise(0)).alias(name)
                                                for side, name in ((0, "history_rows"), (1, "new_rows"))])
    numbers = counts.where(F.col("num").isNotNull()).select(F.col("column_name").alias("model_name"), F.col("num").alias("score"), "label", "cnt")
    gaps = (metrics.roc_curve(metrics.threshold_table(numbers, weight_col="cnt"))
            .groupBy(F.col("model_name").alias("column_name")).agg(F.max(F.abs(F.col("tpr") - F.col("fpr"))).alias("drift")))
    share = lambda side, rows: F.sum(F.when(F.col("label") == side, F.col("cnt")).otherwise(0)) / F.first(rows)
    moved = (counts.where(F.col("text").isNotNull()).join(F.broadcast(sizes.where("history_rows > 0 and new_rows > 0")), "column_name")
             .groupBy("column_name", "text").agg(F.abs(share(0, "history_rows") - share(1, "new_rows")).alias("moved"))
             .groupBy("column_name").agg((F.sum("moved") / 2).alias("drift")))
    features = old.sparkSession.createDataFrame([(c,) for c in (*numeric, *text)], "feature string")
    drifts = sizes.join(gaps.unionByName(moved), "column_name", "left").withColumnRenamed("column_name", "feature")
    return features.join(drifts, "feature", "left").select(
        "feature", "drift", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("history_rows", "new_rows")])
