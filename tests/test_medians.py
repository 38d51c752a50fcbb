"""Medians are exact however many values there are."""

import numpy as np
from pyspark.sql import functions as F

from fraudlens.operators.stats import exact_median_by


def test_median_of_many_values_is_exact(spark):
    rows = spark.range(100_000).select((F.col("id") % 2).alias("g"), F.sqrt("id").alias("x"))
    found = {r["g"]: r["median"] for r in exact_median_by(rows, ["g"], "x").collect()}
    for g in (0, 1):
        assert found[g] == np.median(np.sqrt(np.arange(g, 100_000, 2)))
