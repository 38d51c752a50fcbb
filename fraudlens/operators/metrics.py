"""Binary classification metrics over scored rows, one result row per model.

Threshold curves need running sums over distinct scores in descending order. A
window ordered by score alone would run in one task, so the sums are taken in two
phases: approximate score quantiles (a fixed-size sketch) cut the score range into
ordered buckets, assigned by a compiled binary search; per-bucket totals (models x
buckets rows) give each bucket's offset; and the running sum is finished inside
each (model, bucket) window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucket_of(value: Column, splits: list[float]) -> Column:
    """Number of splits <= value, as a balanced tree of comparisons (log2 depth)."""
    def build(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(value >= F.lit(splits[mid - 1]), build(mid, hi)).otherwise(build(lo, mid - 1))
    return build(0, len(splits))


def score_splits(scored: DataFrame, buckets: int = 256, score_col: str = "score") -> list[float]:
    probs = [i / buckets for i in range(1, buckets)]
    row = scored.agg(F.percentile_approx(score_col, probs, 10_000).alias("q")).first()
    qs = row["q"] or []
    return sorted(set(float(q) for q in qs if q is not None))


def threshold_table(scored: DataFrame, buckets: int = 256, model_col: str = "model_name",
                    score_col: str = "score", label_col: str = "label", weight_col: str | None = None) -> DataFrame:
    """Per model and distinct score s: pos/neg at s, TP/FP with score >= s, and totals P, N.

    With `weight_col`, each row stands for that many.
    """
    times = F.lit(1) if weight_col is None else F.col(weight_col)
    splits = score_splits(scored, buckets, score_col)
    counts = (scored.groupBy(model_col, score_col).agg(
        F.sum(F.when(F.col(label_col) == 1, times).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col(label_col) == 0, times).otherwise(0)).alias("neg"))
        .withColumn("_bkt", bucket_of(F.col(score_col), splits)))
    per_bucket = counts.groupBy(model_col, "_bkt").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    above = Window.partitionBy(model_col).orderBy(F.desc("_bkt")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(model_col)
    offsets = per_bucket.select(
        model_col, "_bkt",
        F.coalesce(F.sum("_bp").over(above), F.lit(0)).alias("_op"),
        F.coalesce(F.sum("_bn").over(above), F.lit(0)).alias("_on"),
        F.sum("_bp").over(whole).alias("P"), F.sum("_bn").over(whole).alias("N"))
    inner = (Window.partitionBy(model_col, "_bkt").orderBy(F.desc(score_col))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (counts.join(F.broadcast(offsets), [model_col, "_bkt"])
            .select(model_col, score_col, "pos", "neg", "P", "N",
                    (F.col("_op") + F.sum("pos").over(inner)).alias("tp"),
                    (F.col("_on") + F.sum("neg").over(inner)).alias("fp")))


def roc_curve(table: DataFrame, model_col: str = "model_name") -> DataFrame:
    return table.select(
        model_col, F.col("score").alias("threshold"),
        F.when(F.col("N") > 0, F.col("fp") / F.col("N")).alias("fpr"),
        F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("tpr"))


def pr_curve(table: DataFrame, model_col: str = "model_name") -> DataFrame:
    return table.select(
        model_col, F.col("score").alias("threshold"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("recall"))


def area_metrics(table: DataFrame, model_col: str = "model_name") -> DataFrame:
    """ROC area (ties count one half) and average precision per model."""
    roc_term = F.col("neg") * (F.col("tp") - F.col("pos") + F.col("pos") / 2.0)
    ap_term = F.col("pos") * (F.col("tp") / (F.col("tp") + F.col("fp")))
    agg = table.groupBy(model_col).agg(
        F.sum(roc_term).alias("_roc"), F.sum(ap_term).alias("_ap"),
        F.first("P").alias("P"), F.first("N").alias("N"))
    return agg.select(
        model_col,
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_roc") / (F.col("P") * F.col("N"))).alias("roc_auc"),
        F.when(F.col("P") > 0, F.col("_ap") / F.col("P")).alias("average_precision"))


def confusion_counts(scored: DataFrame, model_col: str = "model_name", label_col: str = "label",
                     pred_col: str = "prediction") -> DataFrame:
    y, p = F.col(label_col), F.col(pred_col)
    return scored.groupBy(model_col).agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 1) & (p == 1)).alias("tp"))


def f1_from_counts(tp: Column, fp: Column, fn: Column) -> Column:
    denom = F.lit(2) * tp + fp + fn
    return F.when(denom > 0, (F.lit(2.0) * tp) / denom).otherwise(F.lit(0.0))


def f1_scores(confusion: DataFrame, model_col: str = "model_name") -> DataFrame:
    return confusion.select(model_col, f1_from_counts(F.col("tp"), F.col("fp"), F.col("fn")).alias("f1"))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def classification_report(confusion: DataFrame, model_col: str = "model_name") -> DataFrame:
    """Five rows per model: classes '0' and '1', accuracy, macro and weighted means."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    f0 = _ratio(2 * p0 * r0, p0 + r0)
    f1 = _ratio(2 * p1 * r1, p1 + r1)
    s0, s1 = tn + fp, fn + tp

    def row(lab: str, p: Column, r: Column, f: Column, s: Column) -> Column:
        return F.struct(F.lit(lab).alias("row_label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        s.cast("bigint").alias("support"))

    rows = F.array(
        row("0", p0, r0, f0, s0), row("1", p1, r1, f1, s1),
        row("accuracy", F.lit(None), F.lit(None), _ratio(tn + tp, n), n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", _ratio(p0 * s0 + p1 * s1, n), _ratio(r0 * s0 + r1 * s1, n),
            _ratio(f0 * s0 + f1 * s1, n), n))
    return confusion.select(model_col, F.inline(rows))


def evaluate(scored: DataFrame, model_col: str = "model_name") -> DataFrame:
    """auc_roc, auc_pr, f1 and confusion counts per model from one scoring."""
    conf = confusion_counts(scored, model_col)
    areas = area_metrics(threshold_table(scored, model_col=model_col), model_col)
    return (conf.join(areas, model_col, "left")
            .select(model_col, F.col("roc_auc").alias("auc_roc"), F.col("average_precision").alias("auc_pr"),
                    f1_from_counts(F.col("tp"), F.col("fp"), F.col("fn")).alias("f1"),
                    "tn", "fp", "fn", "tp"))


def compare_models(evaluation: DataFrame, model_col: str = "model_name") -> DataFrame:
    return evaluation.select(model_col, F.round("auc_pr", 4).alias("auc_pr"), F.round("f1", 4).alias("f1"),
                             F.round("auc_roc", 4).alias("roc_auc"))


def select_best_model(evaluation: DataFrame, model_col: str = "model_name") -> DataFrame:
    """Highest auc_pr; ties to the smallest name; null never wins unless all are null."""
    return (evaluation.orderBy(F.desc_nulls_last("auc_pr"), F.asc(model_col)).limit(1)
            .select(model_col, "auc_pr"))
