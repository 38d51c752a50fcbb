"""Stored linear scorers: coefficients table to margins, scores and decisions.

The coefficients table is model-sized; it is collected once. A model's weights for the levels
of a column become one constant lookup, so its expression does not grow with the levels. Every
model scores every row in a single projection, and `inline` emits one row per (model, row), so
no join against the coefficient table is needed.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens import schemas
from fraudlens.functions.constants import constant_array, place_among

INTERCEPT = "intercept"


@dataclass
class LinearScorer:
    name: str
    intercept: float
    terms: list[tuple[str, float]]


def feature_value(feature: str) -> Column:
    """Unscaled value of a named feature: numeric column, exact-match dummy, or 0."""
    if feature in schemas.NUMERIC_FEATURES:
        return F.col(feature).cast("double")
    column, sep, level = feature.partition("_")
    if sep and column in schemas.CATEGORICAL_FEATURES:
        return F.when(F.col(column) == F.lit(level), F.lit(1.0)).otherwise(F.lit(0.0))
    return F.lit(0.0)


def load_scorers(coefficients: DataFrame) -> list[LinearScorer]:
    """Collect the coefficient table into scorers, sorted by name."""
    by_model: dict[str, LinearScorer] = {}
    for r in coefficients.collect():
        s = by_model.setdefault(r["model_name"], LinearScorer(r["model_name"], 0.0, []))
        if r["feature"] == INTERCEPT:
            s.intercept += float(r["coefficient"])
        else:
            s.terms.append((r["feature"], float(r["coefficient"])))
    for s in by_model.values():
        s.terms.sort()
    return [by_model[k] for k in sorted(by_model)]


def _level_column(feature: str) -> str | None:
    """Column that a dummy feature belongs to; None for other features."""
    column, sep, _ = feature.partition("_")
    return column if sep and column in schemas.CATEGORICAL_FEATURES and feature not in schemas.NUMERIC_FEATURES else None


def margin_expr(scorer: LinearScorer) -> Column:
    """Intercept plus weighted features; the terms of a name that occurs more than once add up."""
    total = F.lit(scorer.intercept)
    for column, terms in groupby(scorer.terms, key=lambda term: _level_column(term[0])):
        if column is None:
            for feature, coef in terms:
                total = total + F.lit(coef) * feature_value(feature)
            continue
        weights: dict[str, float] = {}
        for feature, coef in terms:
            level = feature.partition("_")[2]
            weights[level] = weights.get(level, 0.0) + coef
        place = place_among(F.col(column), [*weights])
        total = total + F.coalesce(F.get(constant_array([*weights.values()], "double"), place - 1), F.lit(0.0))
    return total


def score_rows(features: DataFrame, scorers: list[LinearScorer], keep: list[str],
               threshold: float = 0.5, label_col: str = "class") -> DataFrame:
    """One row per (model, input row): kept columns, label, margin, score and prediction."""
    per_model = F.array(*[
        F.struct(F.lit(s.name).alias("model_name"), margin_expr(s).alias("margin")) for s in scorers])
    scored = features.select(*[F.col(f"`{c}`") for c in keep],
                             F.col(label_col).cast("double").alias("label"), F.inline(per_model))
    score = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin")))
    return (scored.withColumn("score", score)
            .withColumn("prediction", (F.col("score") >= threshold).cast("int"))
            .select("model_name", *[F.col(f"`{c}`") for c in keep], "label", "margin", "score", "prediction"))
