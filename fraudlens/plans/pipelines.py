"""The three batch pipelines, talking through stored tables and models.

preprocess: raw tables -> cleaned, enriched, featurized, split, scaled and SMOTE-
    balanced rows, stored with the fill values, vocabulary and scaler.
training: stored splits -> logistic and boosted models, cross-validation, hold-out
    scores, comparison and choice of the best.
explanation: stored best model and hold-out rows -> cases, attributions and the
    summary, force, waterfall, importance and top-driver tables.

Every result is stored under <spark.checkpoint.dir>/pipelines as soon as it is there, keyed
by the input files and its own settings. A job asks for just the results that it needs, and
a run that was interrupted goes on after the last stored one.
"""

from __future__ import annotations

import hashlib
import json
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens import schemas
from fraudlens.operators import (boosting, cleaning, explain, feed, features, geo, logistic, metrics, profile, resampling,
                                 sampling, scaling, treeshap)
from fraudlens.operators.boosting import Boosting
from fraudlens.plans.modeling import stored_split
from fraudlens.session import checkpoint_root, materialize, path_exists
from fraudlens.sources import sinks
from fraudlens.sources.tables import Tables

CLEAN = schemas.PURCHASE_COLUMNS
MODEL_NAMES = ("logistic_regression", "boosted_trees")
#: Raise this when code changes what is stored, so that older results are not read.
STORED_VERSION = 2


def _mark_done(spark: SparkSession, path: str) -> None:
    spark.createDataFrame([("done",)], "state string").coalesce(1).write.mode("overwrite").text(
        os.path.join(path, "DONE"))


def _fingerprint(spark: SparkSession, root: str, tables=("purchases", "ip_ranges")) -> list:
    """Sizes and modification times of the input files (file-system metadata only)."""
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    out = []
    for t in tables:
        p = jvm.org.apache.hadoop.fs.Path(os.path.join(root, f"{t}.parquet"))
        fs = p.getFileSystem(conf)
        if not fs.exists(p):
            out.append((t, None))
            continue
        files = fs.listFiles(p, True)
        entries = []
        while files.hasNext():
            f = files.next()
            entries.append((f.getPath().getName(), f.getLen(), f.getModificationTime()))
        out.append((t, sorted(entries)))
    return out


def stage_dir(spark: SparkSession, root: str, stage: str, params: dict) -> str:
    """Folder of one stage's outputs, keyed by the input files and every parameter of the stage,
    so stored results are reused only for the same inputs and settings."""
    key_src = json.dumps({"root": os.path.abspath(root), "files": _fingerprint(spark, root), "params": params, "version": STORED_VERSION},
                         sort_keys=True, default=str)
    key = hashlib.sha1(key_src.encode()).hexdigest()[:16]
    return os.path.join(checkpoint_root(spark), "pipelines", f"{stage}-{key}")


# preprocessing -----------------------------------------------------------------------------
def _pre_params(seed: int = 42, test_size: float = 0.2) -> dict:
    return {"seed": seed, "test_size": test_size, "neighbours": 5}


def run_preprocess(spark: SparkSession, root: str, seed: int = 42, test_size: float = 0.2) -> str:
    out = stage_dir(spark, root, "preprocess", _pre_params(seed, test_size))
    if path_exists(spark, os.path.join(out, "DONE")):
        return out
    t = Tables(spark, root)
    raw = t.purchases()
    fills = cleaning.fit_cleaning(raw)
    clean = cleaning.apply_cleaning(raw, fills)
    before = [r.asDict() for r in profile.class_distribution(clean).collect()]
    enriched = sinks.write_table(geo.enrich_with_country(clean, t.ip_ranges()),
                                 os.path.join(out, "enriched"), mode="overwrite")
    vocab = features.fit_vocabulary(enriched)
    fm = materialize(features.labelled_base(enriched)).withColumn("features", vocab.feature_array())
    scaled, scaler = scaling.standard_scale(stored_split(fm, vocab, test_size, seed), width=len(vocab.feature_names))
    rows = scaled.select(*CLEAN, "split", "label", "scaled")
    stored = sinks.write_table(rows, os.path.join(out, "splits"), partition_by=["split"], mode="overwrite")
    train = stored.where(F.col("split") == "train").drop("split")
    balanced = resampling.smote(train.select(*CLEAN, "label", "scaled"), "label", "scaled", seed=seed, stored=True)
    balanced = sinks.write_table(balanced, os.path.join(out, "balanced"), mode="overwrite")
    after = [r.asDict() for r in profile.class_distribution(balanced, "label").collect()]
    spark.createDataFrame(vocab.rows(), "position int, feature_name string, column_name string, level string") \
        .coalesce(1).write.mode("overwrite").parquet(os.path.join(out, "vocabulary"))
    spark.createDataFrame(scaler.rows(), "position int, mean double, std double") \
        .coalesce(1).write.mode("overwrite").parquet(os.path.join(out, "scaler"))
    spark.createDataFrame(fills.to_rows(), "kind string, column_name string, value string") \
        .coalesce(1).write.mode("overwrite").parquet(os.path.join(out, "fill_values"))
    counts = {f"{r['split']}_{r['label']}": r["n"] for r in
              stored.groupBy("split", "label").agg(F.count(F.lit(1)).alias("n")).collect()}
    sinks.write_summary(spark, {"class_counts_clean": before, "class_counts_balanced": after,
                                "split_counts": counts, "features": len(vocab.feature_names)},
                        os.path.join(out, "summary_" + os.urandom(4).hex()))
    _mark_done(spark, out)
    return out


def feature_names(spark: SparkSession, pre: str) -> list[str]:
    rows = spark.read.parquet(os.path.join(pre, "vocabulary")).orderBy("position").collect()
    return [r["feature_name"] for r in rows]


def preprocess_job(spark: SparkSession, root: str) -> DataFrame:
    """Run (or reuse) preprocessing; rows per stage, split and label of what was stored."""
    pre = run_preprocess(spark, root)
    splits = spark.read.parquet(os.path.join(pre, "splits")).groupBy("split", "label").agg(
        F.count(F.lit(1)).alias("rows")).withColumn("stage", F.lit("split"))
    bal = spark.read.parquet(os.path.join(pre, "balanced")).groupBy("label").agg(
        F.count(F.lit(1)).alias("rows")).withColumn("split", F.lit("train")).withColumn("stage", F.lit("balanced"))
    return splits.unionByName(bal).select("stage", "split", "label", F.col("rows").cast("bigint"))


# training ------------------------------------------------------------------------------------
def balanced_rows(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(os.path.join(run_preprocess(spark, root), "balanced")).select("scaled", "label")


def split_part(spark: SparkSession, root: str, split: str) -> DataFrame:
    """Stored rows of the training or the hold-out split."""
    rows = spark.read.parquet(os.path.join(run_preprocess(spark, root), "splits"))
    return rows.where(F.col("split") == split).select(*CLEAN, "label", "scaled")


def _fit_linear(rows: DataFrame) -> logistic.LinearModel:
    return logistic.fit(rows.select(F.col("scaled").alias("features"), "label", F.lit(0).alias("period")), [1])[0]


def linear_model(spark: SparkSession, root: str) -> logistic.LinearModel:
    """The logistic model of the balanced training rows, fitted once and then read from storage."""
    out = stage_dir(spark, root, "logistic", _pre_params())
    if not path_exists(spark, os.path.join(out, "model", "_SUCCESS")):
        logistic.save(spark, _fit_linear(balanced_rows(spark, root)), os.path.join(out, "model"))
    return logistic.load(spark, os.path.join(out, "model"))


def boosted_nodes(spark: SparkSession, root: str, plan: Boosting = Boosting()) -> DataFrame:
    """Nodes of the boosted trees of the balanced training rows; stored steps are not repeated."""
    out = stage_dir(spark, root, "boosted", {**_pre_params(), **plan.settings()})
    return boosting.train(balanced_rows(spark, root), os.path.join(out, "trees"), plan)


def scored(spark: SparkSession, root: str, name: str, rows: DataFrame, plan: Boosting = Boosting()) -> DataFrame:
    """Adds `score` by the stored model of that name."""
    if name == "boosted_trees":
        return boosting.probability(rows, boosted_nodes(spark, root, plan))
    return rows.withColumn("score", linear_model(spark, root).probability(F.col("scaled")))


def hold_out_scores(spark: SparkSession, root: str, plan: Boosting = Boosting()) -> DataFrame:
    """Scores of both models for the hold-out rows, as they were when the models were stored."""
    out = os.path.join(stage_dir(spark, root, "hold-out", {**_pre_params(), **plan.settings()}), "scores")
    if not path_exists(spark, os.path.join(out, "_SUCCESS")):
        test = split_part(spark, root, "test")
        tables = [scored(spark, root, n, test, plan).select(F.lit(n).alias("model_name"), *CLEAN, "label", "score") for n in MODEL_NAMES]
        reduce(DataFrame.unionByName, tables).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).withColumn("prediction", (F.col("score") >= 0.5).cast("int"))


def balanced_without(folds: DataFrame, fold: int, keys: list[str], seed: int) -> DataFrame:
    """Rows of the other stored folds, balanced with synthetic rows between neighbours among themselves."""
    others = folds.where(F.col("fold") != fold).select(*keys, "label", "scaled")
    return materialize(resampling.smote(others, "label", "scaled", seed=seed, stored=True).select("scaled", "label"))


def evaluate_fold(spark: SparkSession, folds: DataFrame, fold: int, out: str, plan: Boosting) -> DataFrame:
    """Fits both models to the other folds, balanced among themselves, and scores this fold's own rows."""
    path = os.path.join(out, f"fold={fold}")
    if not path_exists(spark, os.path.join(path, "metrics", "_SUCCESS")):
        balanced = balanced_without(folds, fold, CLEAN, plan.seed)
        rows = folds.where(F.col("fold") == fold).select("scaled", "label")
        nodes = boosting.train(balanced, os.path.join(path, "trees"), plan)
        both = (rows.withColumn("score", _fit_linear(balanced).probability(F.col("scaled"))).withColumn("model_name", F.lit(MODEL_NAMES[0]))
                .unionByName(boosting.probability(rows, nodes).withColumn("model_name", F.lit(MODEL_NAMES[1]))))
        found = metrics.evaluate(materialize(both.withColumn("prediction", (F.col("score") >= 0.5).cast("int"))))
        found.coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "metrics"))
    return spark.read.parquet(os.path.join(path, "metrics"))


def cross_validation(spark: SparkSession, root: str, k: int = 5, plan: Boosting = Boosting()) -> DataFrame:
    """Mean and deviation over k folds of the training rows.

    Folds are cut before balancing, so no synthetic row descends from a row that it is judged on. All folds
    are fitted at the same time; those that an interrupted run has finished are read from storage.
    """
    out = stage_dir(spark, root, "folds", {**_pre_params(), **plan.settings(), "k": k})
    rows = os.path.join(out, "rows")
    if not path_exists(spark, os.path.join(rows, "_SUCCESS")):
        sampling.stratified_folds(split_part(spark, root, "train"), "label", k, plan.seed).write.mode("overwrite").parquet(rows)
    folds = spark.read.parquet(rows)
    with ThreadPoolExecutor(k) as pool:
        found = [*pool.map(lambda fold: evaluate_fold(spark, folds, fold, out, plan), range(k))]
    return reduce(DataFrame.unionByName, found).groupBy("model_name").agg(
        F.avg("auc_pr").alias("ap_mean"), F.stddev_pop("auc_pr").alias("ap_std"),
        F.avg("f1").alias("f1_mean"), F.stddev_pop("f1").alias("f1_std")).orderBy("model_name")


def best_model_name(scores: DataFrame) -> str:
    """The model with the highest average precision."""
    return metrics.select_best_model(metrics.evaluate(scores)).first()["model_name"]


def training_job(spark: SparkSession, root: str, plan: Boosting = Boosting()) -> DataFrame:
    """Fit, store, cross-validate and compare both models on the hold-out rows; the best is flagged.

    The best is chosen by the hold-out scores themselves, so its own score is optimistic.
    """
    run_preprocess(spark, root)
    with ThreadPoolExecutor(2) as pool:  # the folds leave cores idle that the final fits can use
        validated = pool.submit(cross_validation, spark, root, plan=plan)
        scores = hold_out_scores(spark, root, plan)
        evaluation = materialize(metrics.evaluate(scores))
        best = metrics.select_best_model(evaluation).first()["model_name"]
        return (metrics.compare_models(evaluation).join(validated.result(), "model_name", "left")
                .withColumn("best", F.col("model_name") == F.lit(best)).orderBy("model_name"))


def boosted_tree_table(spark: SparkSession, root: str) -> DataFrame:
    """Weight, nodes and leaves of each boosted tree; tree 0 is the constant that the others start from."""
    return boosted_nodes(spark, root).groupBy("tree").agg(
        F.first("weight").alias("weight"), F.count("*").alias("nodes"), F.count_if(F.col("left") < 0).alias("leaves")).orderBy("tree")


def gain_ranking(spark: SparkSession, root: str, top_n: int = 10) -> DataFrame:
    """Features by the total gain of their splits in the boosted trees."""
    return boosting.gain_importance(boosted_nodes(spark, root), feature_names(spark, run_preprocess(spark, root)), top_n)


# attributions ----------------------------------------------------------------------------------
def tree_attributions(rows: DataFrame, nodes: DataFrame, features: int) -> DataFrame:
    """Rows plus base_value, log_odds and shap (array in feature order).

    The compiled trees are the size of the model and go to every task, which explains its own rows.
    """
    context = rows.sparkSession.sparkContext
    trees = context.broadcast(treeshap.compile_trees([r.asDict() for r in nodes.collect()], features))

    @F.pandas_udf("base_value double, log_odds double, shap array<double>")
    def explained(vectors: pd.Series) -> pd.DataFrame:
        phi = treeshap.shap_values(trees.value, np.vstack(vectors.to_numpy())) if len(vectors) else np.zeros((0, features))
        base = trees.value.base_value
        return pd.DataFrame({"base_value": base, "log_odds": base + phi.sum(axis=1), "shap": list(phi)})

    # A stored split may be one small file, but each of its rows takes long.
    spread = rows.repartition(context.defaultParallelism) if rows.rdd.getNumPartitions() < context.defaultParallelism else rows
    return spread.withColumn("_explained", explained("scaled")).select(*rows.columns, "_explained.*")


def linear_model_attributions(model: logistic.LinearModel, rows: DataFrame) -> DataFrame:
    """coefficient * (x - mean over the rows), in log-odds, for a fitted logistic model."""
    weights = model.weights / model.deviations
    means = np.array(rows.agg(Summarizer.mean(array_to_vector("scaled"))).first()[0].toArray())
    base = float(model.intercept + weights @ (means - model.means))
    terms = F.array(*[F.struct(F.lit(w).alias("w"), F.lit(m).alias("m")) for w, m in zip(weights.tolist(), means.tolist())])
    shap = F.zip_with("scaled", terms, lambda x, t: t["w"] * (x - t["m"]))
    return rows.withColumn("base_value", F.lit(base)).withColumn("shap", shap).withColumn(
        "log_odds", F.lit(base) + F.aggregate(F.col("shap"), F.lit(0.0), lambda a, b: a + b))


def hold_out_shap_values(spark: SparkSession, root: str) -> DataFrame:
    """Tree attributions of the boosted model for every hold-out row."""
    names = feature_names(spark, run_preprocess(spark, root))
    return tree_attributions(split_part(spark, root, "test"), boosted_nodes(spark, root), len(names)) \
        .select(*CLEAN, "label", "base_value", "log_odds", "shap")


def run_explanation(spark: SparkSession, root: str, top_n: int = 5) -> str:
    pre = run_preprocess(spark, root)
    out = stage_dir(spark, root, "explanation", {**_pre_params(), **Boosting().settings(), "top_n": top_n})
    if path_exists(spark, os.path.join(out, "DONE")):
        return out
    names = feature_names(spark, pre)
    best = best_model_name(hold_out_scores(spark, root))
    test = split_part(spark, root, "test")
    if best == "boosted_trees":
        attributed = tree_attributions(test, boosted_nodes(spark, root), len(names))
    else:
        attributed = linear_model_attributions(linear_model(spark, root), test)
    attributed = sinks.write_table(
        attributed.withColumn("score", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("log_odds"))))
        .withColumn("model_name", F.lit(best)), os.path.join(out, "attributions"), mode="overwrite")
    name_arr = F.array(*[F.lit(n) for n in names])
    long = attributed.select(
        "model_name", *CLEAN, "score", "label", "base_value", "log_odds",
        F.posexplode(F.arrays_zip(F.col("scaled").alias("feature_value"), F.col("shap").alias("attribution")))
        .alias("pos", "z"))
    long = long.select("model_name", *CLEAN, "score", "label", "base_value", "log_odds",
                       F.element_at(name_arr, F.col("pos") + 1).alias("feature"),
                       F.col("z.feature_value").alias("feature_value"),
                       F.col("z.attribution").alias("attribution"))
    ranking = explain.top_features(long, len(names))
    ranking.write.mode("overwrite").parquet(os.path.join(out, "importance"))
    ranking.where(F.col("rank") <= top_n).write.mode("overwrite").parquet(os.path.join(out, "top_drivers"))
    explain.shap_summary(long, 20).write.mode("overwrite").parquet(os.path.join(out, "summary"))
    cases = explain.case_selection(attributed, ["purchase_time", "user_id"] + [
        c for c in CLEAN if c not in ("purchase_time", "user_id")], ["score", "label"])
    keys = cases.select("model_name", "case_type", *CLEAN)
    force = long.join(F.broadcast(keys), ["model_name", *CLEAN]).select(
        "model_name", "case_type", "feature", "feature_value", "attribution", "base_value", "score")
    force = sinks.write_table(force, os.path.join(out, "force"), mode="overwrite")
    explain.waterfall_table(force).write.mode("overwrite").parquet(os.path.join(out, "waterfall"))
    if best == "boosted_trees":
        boosting.gain_importance(boosted_nodes(spark, root), names, 20).write.mode("overwrite").parquet(os.path.join(out, "gain"))
    _mark_done(spark, out)
    return out


def explain_job(spark: SparkSession, root: str) -> DataFrame:
    """Run (or reuse) the explanation; the best model's top drivers by mean |attribution|."""
    out = run_explanation(spark, root)
    return spark.read.parquet(os.path.join(out, "top_drivers")).orderBy("rank")


@dataclass
class Bundle:
    """What scoring needs besides the classifiers, read from storage."""

    fills: cleaning.FillValues
    vocabulary: features.Vocabulary
    scaler: scaling.Scaler

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> Bundle:
        read = lambda name: spark.read.parquet(os.path.join(run_preprocess(spark, root), name))
        rows = read("vocabulary").orderBy("position").collect()
        vocabulary = features.Vocabulary([r["feature_name"] for r in rows if r["level"] is None],
                                         [(r["column_name"], r["level"]) for r in rows if r["level"] is not None])
        scaler = read("scaler").orderBy("position").collect()
        return cls(cleaning.FillValues.from_rows([tuple(r) for r in read("fill_values").collect()]), vocabulary,
                   scaling.Scaler([r["mean"] for r in scaler], [r["std"] for r in scaler]))


def stored_model_check(spark: SparkSession, root: str, plan: Boosting = Boosting()) -> DataFrame:
    """Scores the hold-out rows anew, from raw purchases and everything that was stored, and compares.

    Per model: the rows scored, those that were stored, and the largest difference from the scores that were
    stored with the models. A damaged or exchanged file shows as a difference.
    """
    before = hold_out_scores(spark, root, plan).withColumnRenamed("score", "stored_score")
    bundle, tables = Bundle.load(spark, root), Tables(spark, root)
    enriched = geo.enrich_with_country(cleaning.apply_cleaning(tables.purchases(), bundle.fills), tables.ip_ranges())
    rows = features.feature_matrix(enriched, bundle.vocabulary)[0].select(*CLEAN, bundle.scaler.scale(F.col("features")).alias("scaled"))
    rows = materialize(rows.join(split_part(spark, root, "test").select(*CLEAN), CLEAN, "left_semi"))
    again = reduce(DataFrame.unionByName, [scored(spark, root, n, rows, plan).select(F.lit(n).alias("model_name"), *CLEAN, "score") for n in MODEL_NAMES])
    return before.join(again, ["model_name", *CLEAN], "left").groupBy("model_name").agg(
        F.count("score").alias("rows"), F.count("*").alias("stored_rows"),
        F.max(F.abs(F.col("score") - F.col("stored_score"))).alias("max_score_difference"))


def score_new_purchases(spark: SparkSession, root: str, plan: Boosting = Boosting()) -> DataFrame:
    """Uploaded purchases that the history doesn't hold, scored by the stored models.

    Nulls are filled with the history's values, and purchases of the last 24 hours are counted over history and new
    rows together. The logistic model is the one of all history rows; the boosted one that of the balanced training rows.
    """
    pre, bundle, tables = run_preprocess(spark, root), Bundle.load(spark, root), Tables(spark, root)
    stored = stage_dir(spark, root, "history-logistic", _pre_params())
    if not path_exists(spark, os.path.join(stored, "model", "_SUCCESS")):
        logistic.save(spark, _fit_linear(spark.read.parquet(os.path.join(pre, "splits"))), os.path.join(stored, "model"))
    history = spark.read.parquet(os.path.join(pre, "enriched"))
    lines = feed.accepted_lines(feed.judge_feed(tables.purchase_feed())).select(*CLEAN)
    new = cleaning.apply_cleaning(lines, bundle.fills).join(history.select(*CLEAN), CLEAN, "left_anti")
    new = geo.enrich_with_country(new, tables.ip_ranges()).withColumn("_new", F.lit(True))
    both = new.unionByName(history.select(*CLEAN, "country").withColumn("_new", F.lit(False)))
    rows = features.add_base_features(both).where("_new").withColumn("scaled", bundle.scaler.scale(bundle.vocabulary.feature_array()))
    rows = rows.withColumn("logistic_score", logistic.load(spark, os.path.join(stored, "model")).probability(F.col("scaled")))
    return (boosting.probability(rows, boosted_nodes(spark, root, plan), score="boosted_score")
            .select(*CLEAN, "country", "txn_count_24h", "logistic_score", "boosted_score", (F.col("boosted_score") >= 0.5).cast("int").alias("prediction")))
