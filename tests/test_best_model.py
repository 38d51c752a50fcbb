"""The best model is the one that ranks the frauds best."""

from pyspark.sql import functions as F

from fraudlens.plans import pipelines


def test_best_model_has_the_highest_average_precision(spark):
    rows = [(name, label, score) for name, scores in (("good", (0.9, 0.8, 0.2, 0.1)), ("bad", (0.1, 0.2, 0.8, 0.9)))
            for label, score in zip((1, 1, 0, 0), scores, strict=True)]
    scored = spark.createDataFrame(rows, "model_name string, label int, score double").withColumn("prediction", (F.col("score") >= 0.5).cast("int"))
    assert pipelines.best_model_name(scored) == "good"
