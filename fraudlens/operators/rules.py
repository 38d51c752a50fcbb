"""Review rules on purchases: fast signup, purchase bursts and night hours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.functions import time as tf
from fraudlens.operators.features import trailing_count

FAST_SIGNUP_SECONDS = 1800
BURST_MIN_OTHERS = 3
NIGHT_LAST_HOUR = 4


def risk_rule_flags(df: DataFrame, user_col: str = "user_id", time_col: str = "purchase_time",
                    signup_col: str = "signup_time") -> DataFrame:
    """Adds fast_signup, burst, night and rules_hit (0 to 3)."""
    counted = trailing_count(df, tf.MICROS_PER_HOUR, user_col, time_col, "_recent")
    tss = tf.time_since_signup(F.col(signup_col), F.col(time_col))
    hour = tf.hour_of_day(F.col(time_col))
    flags = counted.select(
        *[F.col(f"`{c}`") for c in df.columns],
        F.coalesce(tss < FAST_SIGNUP_SECONDS, F.lit(False)).alias("fast_signup"),
        (F.col("_recent") >= BURST_MIN_OTHERS).alias("burst"),
        F.coalesce(hour <= NIGHT_LAST_HOUR, F.lit(False)).alias("night"))
    hits = sum(F.col(c).cast("int") for c in ("fast_signup", "burst", "night"))
    return flags.withColumn("rules_hit", hits.cast("int"))
