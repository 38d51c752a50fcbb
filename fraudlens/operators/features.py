"""Time, velocity and one-hot features, and the model feature matrix.

Velocity is a trailing count per user. A window partitioned by user alone would put a
bulk buyer's whole history in one task, so rows are partitioned by (user, time bucket)
with the bucket as wide as the window, and each row is also sent, with only its key and
time, to the next bucket, where it leaves the count one window later. The count is then
a running sum over a partition, whose cost grows with its rows however many purchases
a window holds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens import schemas
from fraudlens.functions import time as tf
from fraudlens.functions.constants import constant_array, place_among


def add_time_features(df: DataFrame, time_col: str = "purchase_time") -> DataFrame:
    return df.withColumns({
        "hour_of_day": tf.hour_of_day(F.col(time_col)),
        "day_of_week": tf.day_of_week(F.col(time_col)),
    })


def add_time_since_signup(df: DataFrame, signup_col: str = "signup_time",
                          time_col: str = "purchase_time") -> DataFrame:
    return df.withColumn("time_since_signup",
                         tf.time_since_signup(F.col(signup_col), F.col(time_col)))


def trailing_count(df: DataFrame, window_micros: int, key_col: str = "user_id",
                   time_col: str = "purchase_time", out_col: str = "txn_count") -> DataFrame:
    """Count, for each row at time t, the other rows of its key with time in [t - w, t).

    A row exactly w earlier counts; rows at the same microsecond do not. A null key
    or time matches nothing and gets 0. Row count and columns are kept.
    """
    micros = tf.epoch_micros(F.col(time_col))
    bucket = F.floor(micros / F.lit(window_micros))
    cols = df.columns
    own = F.struct(*[F.col(f"`{c}`") for c in cols], micros.alias("_t"), bucket.alias("_b"),
                   F.lit(True).alias("_own"))
    copy = F.struct(*[F.col(f"`{c}`") if c == key_col else F.lit(None).cast(df.schema[c].dataType).alias(c)
                      for c in cols], (micros + window_micros).alias("_t"), (bucket + 1).alias("_b"), F.lit(False).alias("_own"))
    has_copy = micros.isNotNull() & F.col(key_col).isNotNull()
    # One pass over the input: each row is emitted as itself and, when it has a key and a
    # time, as a copy in the next bucket that marks when it leaves the window (other columns null).
    both = df.select(F.inline(F.when(has_copy, F.array(own, copy)).otherwise(F.array(own))))
    whole = Window.partitionBy(key_col, "_b")
    before = whole.orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    # All rows of the bucket before, and since then one more for each own row and one less for each that left.
    inside = F.count_if(~F.col("_own")).over(whole) + F.coalesce(F.sum(F.when(F.col("_own"), 1).otherwise(-1)).over(before), F.lit(0))
    counted = both.withColumn(
        out_col,
        F.when(F.col("_t").isNull() | F.col(key_col).isNull(), F.lit(0))
        .otherwise(inside).cast("bigint"))
    return counted.where(F.col("_own")).drop("_t", "_b", "_own")


def add_transaction_velocity(df: DataFrame, window_hours: int = 24, user_col: str = "user_id",
                             time_col: str = "purchase_time") -> DataFrame:
    """Adds txn_count_{h}h: same-user rows in the preceding `window_hours` hours."""
    return trailing_count(df, window_hours * tf.MICROS_PER_HOUR, user_col, time_col,
                          f"txn_count_{window_hours}h")


def select_model_columns(enriched: DataFrame, target_col: str = "class") -> DataFrame:
    """Drop raw times and identifiers present in the table; the label becomes `label`."""
    keep = [c for c in enriched.columns if c not in schemas.NON_MODEL_COLUMNS and c != target_col]
    return enriched.select(*[F.col(f"`{c}`") for c in keep], F.col(target_col).alias("label"))


@dataclass
class Vocabulary:
    """Ordered feature names: numeric features, then one dummy per kept categorical level."""

    numeric: list[str]
    levels: list[tuple[str, str]]

    @property
    def feature_names(self) -> list[str]:
        return self.numeric + [f"{c}_{v}" for c, v in self.levels]

    def rows(self) -> list[tuple[int, str, str, str | None]]:
        out = [(i, n, n, None) for i, n in enumerate(self.numeric)]
        base = len(self.numeric)
        out += [(base + j, f"{c}_{v}", c, v) for j, (c, v) in enumerate(self.levels)]
        return out

    def feature_array(self) -> Column:
        """Numeric features, then for each column zeros with a one at the place of the row's level."""
        parts = [F.array(*[F.col(f"`{n}`").cast("double") for n in self.numeric]).cast("array<double>")]
        for column, pairs in groupby(self.levels, key=itemgetter(0)):
            levels = [v for _, v in pairs]
            n = len(levels)
            # A window of n numbers over zeros with a single one among them; for other values the one is just left of it.
            around = constant_array([0.0] * n + [1.0] + [0.0] * n, "double")
            parts.append(F.slice(around, n + 2 - place_among(F.col(f"`{column}`"), levels), F.lit(n)))
        return F.concat(*parts)


def fit_vocabulary(df: DataFrame, categorical: Sequence[str] = schemas.CATEGORICAL_FEATURES,
                   numeric: Sequence[str] = schemas.NUMERIC_FEATURES) -> Vocabulary:
    """Sorted distinct levels per categorical column, the first dropped.

    The distinct step is a distributed group-by; only the vocabulary is collected. It is as
    long as the feature array of a single row, so it fits wherever a batch of rows does.
    """
    present = [c for c in categorical if c in df.columns]
    pairs = F.array(*[F.struct(F.lit(c).alias("k"), F.col(f"`{c}`").cast("string").alias("v"))
                      for c in present])
    found = df.select(F.inline(pairs)).where(F.col("v").isNotNull()).distinct().collect()
    levels: list[tuple[str, str]] = []
    for c in present:
        vals = sorted(r["v"] for r in found if r["k"] == c)
        levels += [(c, v) for v in vals[1:]]
    return Vocabulary([n for n in numeric], levels)


def add_base_features(enriched: DataFrame, window_hours: int = 24) -> DataFrame:
    """Elapsed time, calendar parts and velocity, in one shuffle (the velocity window)."""
    with_time = add_time_features(add_time_since_signup(enriched))
    return add_transaction_velocity(with_time, window_hours)


def labelled_base(enriched: DataFrame, target_col: str = "class") -> DataFrame:
    """Enriched rows plus `label` and the numeric features: all that a feature array is made of."""
    return add_base_features(enriched).select(
        *[F.col(f"`{c}`") for c in enriched.columns],
        F.col(target_col).cast("double").alias("label"),
        *[F.col(n) for n in schemas.NUMERIC_FEATURES if n not in enriched.columns],
    )


def feature_matrix(enriched: DataFrame, vocabulary: Vocabulary | None = None,
                   target_col: str = "class") -> tuple[DataFrame, Vocabulary]:
    """Enriched rows plus `label` and an array<double> `features` in vocabulary order."""
    vocabulary = vocabulary or fit_vocabulary(enriched)
    return labelled_base(enriched, target_col).withColumn("features", vocabulary.feature_array()), vocabulary
