"""Stored models: damage shows, new purchases are scored, folds keep their rows to themselves."""

import os

import pytest
from pyspark.sql import functions as F
from fraudlens.plans import pipelines


@pytest.mark.parametrize("fold", [0, 1])
def test_no_synthetic_row_descends_from_the_fold_it_is_judged_on(spark, fold):
    # Rows of fold 1 lie far away, so any row between them and others would, too.
    rows = [(i, float(i % 5 == 0), [i % 2 * 1000.0 + i / 100, 1.0], i % 2) for i in range(200)]
    folds = spark.createDataFrame(rows, "id long, label double, scaled array<double>, fold int")
    made = pipelines.balanced_without(folds, fold, ["id"], 42)
    far = made.where(F.col("scaled")[0] > 500).count()
    assert made.count() == 160 and far == (160 if fold == 0 else 0)
