"""Trailing counts: boundaries against a plain count, and one very busy user."""

import random

from pyspark.sql import functions as F

from fraudlens.operators.features import trailing_count

SCHEMA = "user_id long, at timestamp_ntz, n int"


def test_counts_equal_a_plain_count(spark):
    rng = random.Random(6)
    times = [(rng.choice([1, 1, 2, None]), rng.choice([None, *range(-30, 60)]), i) for i in range(400)]
    rows = spark.createDataFrame(times, "user_id long, second int, n int")
    stamped = rows.select("user_id", (F.lit("2026-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=F.col("second"))).alias("at"), "n")
    got = {r["n"]: r["txn_count"] for r in trailing_count(stamped, 10_000_000, time_col="at").collect()}
    assert got == {n: sum(u is not None and u == v and t is not None and s is not None and t - 10 <= s < t for v, s, _ in times) for u, t, n in times}


def test_a_million_purchases_of_one_user_in_a_day(spark):
    start = F.lit("2026-01-01 12:00:00").cast("timestamp_ntz")
    rows = spark.range(1_000_000).select(F.lit(1).alias("user_id"), (start + F.make_dt_interval(secs=F.col("id") / 20)).alias("at"), "id")
    counted = trailing_count(rows, 86_400_000_000, time_col="at")
    assert counted.where("txn_count <> id").count() == 0
