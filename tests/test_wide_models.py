"""Columns with very many levels, and scorers with very many coefficients."""

from pyspark.sql import functions as F

from fraudlens.operators import features, scoring


def test_a_column_with_more_than_ten_thousand_levels(spark):
    df = spark.range(10_002).select(F.format_string("%05d", "id").alias("c"), F.col("id").alias("n"))
    vocabulary = features.fit_vocabulary(df, categorical=["c"], numeric=["n"])
    assert len(vocabulary.levels) == 10_001
    some = df.where("n in (0, 1, 10001)").union(spark.sql("select null, 7"))
    rows = {int(r[0]): r[0:] for (r,) in some.select(vocabulary.feature_array()).collect()}
    assert {n: [i for i, x in enumerate(r[1:], 1) if x] for n, r in rows.items()} == {0: [], 1: [1], 10_001: [10_001], 7: []}
    assert {len(r) for r in rows.values()} == {10_002}


def test_a_scorer_with_more_than_a_hundred_thousand_coefficients(spark):
    weights = spark.range(100_001).select(F.lit("wide").alias("model_name"), F.format_string("country_%06d", "id").alias("feature"),
                                          (F.col("id") / 8).alias("coefficient"))
    others = spark.createDataFrame([("wide", "intercept", 0.5), ("wide", "age", 2.0), ("wide", "country_000008", 1.0)], weights.schema)
    rows = spark.createDataFrame([("100000", 1), ("000008", 0), ("elsewhere", 3), (None, 0)], "country string, age int").withColumn("class", F.lit(0))
    scored = scoring.score_rows(rows, scoring.load_scorers(weights.union(others)), ["country"])
    assert dict(scored.select("country", "margin").collect()) == {"100000": 12_502.5, "000008": 2.5, "elsewhere": 6.5, None: 0.5}
