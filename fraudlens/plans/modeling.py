"""Feature, split, scaling, scoring, evaluation and explanation jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens import schemas
from fraudlens.operators import explain, features, logistic, metrics, profile, rules, sampling, scaling, scoring
from fraudlens.plans.preparation import cleaned, enriched
from fraudlens.session import materialize
from fraudlens.sources.tables import Tables

CLEAN_COLUMNS = schemas.PURCHASE_COLUMNS
FEATURE_MATRIX_COLUMNS = CLEAN_COLUMNS + ["country", "label", "features"]


def base_rows(spark: SparkSession, root: str) -> DataFrame:
    """Enriched rows with label and the numeric feature columns.

    The rows are checkpointed: every consumer reads them more than once (fits,
    quantiles, medians and the final pass), and scoring on top is a projection.
    """
    return materialize(features.labelled_base(enriched(spark, root)))


def feature_rows(spark: SparkSession, root: str) -> tuple[DataFrame, features.Vocabulary]:
    """`base_rows` with the feature array, which is put together when it is read: it is many times as large as its row."""
    rows = base_rows(spark, root)
    vocab = features.fit_vocabulary(rows)
    return rows.withColumn("features", vocab.feature_array()), vocab


def feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    fm, _ = feature_rows(spark, root)
    return fm.select(*FEATURE_MATRIX_COLUMNS)


def feature_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    vocab = features.fit_vocabulary(enriched(spark, root))
    return spark.createDataFrame(vocab.rows(),
                                 "position int, feature_name string, column_name string, level string")


def risk_flags(spark: SparkSession, root: str) -> DataFrame:
    return rules.risk_rule_flags(enriched(spark, root)).drop("country")


def class_histograms(spark: SparkSession, root: str) -> DataFrame:
    rows = base_rows(spark, root)
    variables = [
        ("purchase_value", F.col("purchase_value"), 40),
        ("age", F.col("age"), 40),
        ("hours_since_signup", F.col("time_since_signup") / 3600.0, 50),
        ("txn_count_24h", F.col("txn_count_24h"), 20),
    ]
    return profile.class_histogram(rows, variables)


def velocity_fraud_rates(spark: SparkSession, root: str) -> DataFrame:
    return profile.fraud_rate_by_velocity(base_rows(spark, root))


def sampled_purchases(spark: SparkSession, root: str, n: int = 5000, seed: int = 42) -> DataFrame:
    return sampling.sample_rows(cleaned(spark, root), n, seed)


def stored_split(fm: DataFrame, vocab: features.Vocabulary, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Feature rows with their split, stored without the feature array, which is only made once for the rows' hashes."""
    drawn = materialize(fm.withColumn("_draw", sampling.row_hash(FEATURE_MATRIX_COLUMNS, seed)).drop("features"))
    split = sampling.stratified_split(drawn, "label", test_size, seed, draw_col="_draw").drop("_draw")
    return materialize(split).withColumn("features", vocab.feature_array())


def split_features(spark: SparkSession, root: str, seed: int = 42) -> tuple[DataFrame, features.Vocabulary]:
    fm, vocab = feature_rows(spark, root)
    return stored_split(fm, vocab, seed=seed), vocab


def split_rows(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Feature rows with their split."""
    return split_features(spark, root, seed)[0]


def split_feature_rows(spark: SparkSession, root: str) -> DataFrame:
    return split_rows(spark, root).select(*CLEAN_COLUMNS, "label", "split")


def split_counts(spark: SparkSession, root: str) -> DataFrame:
    return split_rows(spark, root).groupBy("split", "label").agg(F.count(F.lit(1)).alias("rows"))


def training_folds(spark: SparkSession, root: str, k: int = 5, seed: int = 42) -> DataFrame:
    train = split_rows(spark, root).where(F.col("split") == "train").select(*CLEAN_COLUMNS, "label")
    return sampling.stratified_folds(train, "label", k, seed)


def scaled_rows(spark: SparkSession, root: str) -> tuple[DataFrame, scaling.Scaler]:
    """Split rows scaled with training statistics."""
    split, vocab = split_features(spark, root)
    out, scaler = scaling.standard_scale(split, width=len(vocab.feature_names))
    return out.select(*CLEAN_COLUMNS, "split", "label", "scaled"), scaler


def scaled_splits(spark: SparkSession, root: str) -> DataFrame:
    return scaled_rows(spark, root)[0]


def scored_rows(spark: SparkSession, root: str, threshold: float = 0.5,
                extra: tuple[str, ...] = ()) -> tuple[DataFrame, list[scoring.LinearScorer], DataFrame]:
    """Every base row scored by every stored scorer; also returns the scorers and base rows."""
    rows = base_rows(spark, root)
    scorers = scoring.load_scorers(Tables(spark, root).model_coefficients())
    keep = CLEAN_COLUMNS + list(extra)
    return scoring.score_rows(rows, scorers, keep, threshold), scorers, rows


def scored_purchases(spark: SparkSession, root: str) -> DataFrame:
    return scored_rows(spark, root)[0]


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    table = metrics.threshold_table(scored_purchases(spark, root))
    return metrics.area_metrics(table).select("model_name", "roc_auc")


def average_precision(spark: SparkSession, root: str) -> DataFrame:
    table = metrics.threshold_table(scored_purchases(spark, root))
    return metrics.area_metrics(table).select("model_name", "average_precision")


def f1_scores(spark: SparkSession, root: str) -> DataFrame:
    return metrics.f1_scores(metrics.confusion_counts(scored_purchases(spark, root)))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return metrics.confusion_counts(scored_purchases(spark, root))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    return metrics.classification_report(metrics.confusion_counts(scored_purchases(spark, root)))


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    return metrics.roc_curve(metrics.threshold_table(scored_purchases(spark, root)))


def pr_curve(spark: SparkSession, root: str) -> DataFrame:
    return metrics.pr_curve(metrics.threshold_table(scored_purchases(spark, root)))


def evaluation(spark: SparkSession, root: str) -> DataFrame:
    return metrics.evaluate(scored_purchases(spark, root))


def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    return metrics.compare_models(evaluation(spark, root))


def best_model(spark: SparkSession, root: str) -> DataFrame:
    return metrics.select_best_model(evaluation(spark, root))


CASE_ORDER = ["purchase_time", "user_id", "signup_time", "purchase_value", "device_id", "source",
              "browser", "sex", "age", "ip_address", "class"]
CASE_COLUMNS = ["model_name", "case_type", "threshold", "fallback"] + CLEAN_COLUMNS + ["score", "label"]
_CASE_CARRY = ["score", "label", "country", "margin"] + [
    n for n in schemas.NUMERIC_FEATURES if n not in CLEAN_COLUMNS]


def scored_cases(spark: SparkSession, root: str) -> tuple[DataFrame, list[scoring.LinearScorer], DataFrame]:
    """The cases to explain, with the scorers and base rows that they come from."""
    scored, scorers, rows = scored_rows(spark, root, extra=tuple(["country"] + [
        n for n in schemas.NUMERIC_FEATURES if n not in CLEAN_COLUMNS]))
    return explain.case_selection(scored, CASE_ORDER, _CASE_CARRY), scorers, rows


def case_rows(spark: SparkSession, root: str) -> DataFrame:
    return scored_cases(spark, root)[0].select(*CASE_COLUMNS)


ATTRIBUTION_KEEP = CLEAN_COLUMNS


def attribution_rows(spark: SparkSession, root: str) -> DataFrame:
    scorers = scoring.load_scorers(Tables(spark, root).model_coefficients())
    return explain.linear_attributions(base_rows(spark, root), scorers, ATTRIBUTION_KEEP)


def attribution_table(spark: SparkSession, root: str) -> DataFrame:
    out = attribution_rows(spark, root)
    return out.select("model_name", *CLEAN_COLUMNS, "feature", "feature_value", "attribution", "base_value")


def feature_ranking(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return explain.top_features(attribution_rows(spark, root), n)


def attribution_summary(spark: SparkSession, root: str, max_display: int = 20) -> DataFrame:
    out = explain.shap_summary(attribution_rows(spark, root), max_display)
    return out.select("model_name", *CLEAN_COLUMNS, "feature", "feature_value", "attribution")


def _force(spark: SparkSession, root: str) -> DataFrame:
    cases, scorers, rows = scored_cases(spark, root)
    return explain.force_table(cases, scorers, explain.feature_means(rows, scorers))


def force_rows(spark: SparkSession, root: str) -> DataFrame:
    return _force(spark, root)


def waterfall_rows(spark: SparkSession, root: str, max_display: int = 15) -> DataFrame:
    return explain.waterfall_table(_force(spark, root), max_display)


def top_drivers(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The n strongest drivers of the scorer with the highest average precision."""
    scored, scorers, rows = scored_rows(spark, root)
    best = metrics.select_best_model(metrics.evaluate(scored)).first()
    chosen = [s for s in scorers if best is not None and s.name == best["model_name"]]
    return explain.top_features(explain.linear_attributions(rows, chosen, []), n).orderBy("rank")


def balanced_training_rows(spark: SparkSession, root: str, approximate: bool = False) -> DataFrame:
    """Scaled training rows plus SMOTE rows of the minority label."""
    from fraudlens.operators import resampling
    scaled, _ = scaled_rows(spark, root)
    train = scaled.where(F.col("split") == "train")
    return resampling.smote(train.select(*CLEAN_COLUMNS, "label", "scaled"), "label", "scaled",
                            approximate=approximate)


def smote_rows(spark: SparkSession, root: str) -> DataFrame:
    return balanced_training_rows(spark, root)


def smote_rows_approximate(spark: SparkSession, root: str) -> DataFrame:
    return balanced_training_rows(spark, root, approximate=True)


def balanced_class_distribution(spark: SparkSession, root: str) -> DataFrame:
    return profile.class_distribution(smote_rows(spark, root), "label")


def logistic_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Class-balanced L2 logistic regression on all feature rows, standardized over them."""
    fm, vocab = feature_rows(spark, root)
    [model] = logistic.fit(fm.select("features", "label", F.lit(0).alias("period")), [1])
    rows = [*zip(vocab.feature_names, model.weights.tolist()), ("intercept", model.intercept)]
    return spark.createDataFrame(rows, "feature string, coefficient double")
