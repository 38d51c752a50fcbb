"""Seeded sampling, stratified splits and folds that give exact counts.

Randomness comes from a seeded 64-bit hash of the whole row, never from a random
stream, so a row's draw is the same under any partitioning and on task retries.
Ranks within a class are computed in two phases: the hash's top bits cut each
class into ordered buckets, per-bucket totals (a tiny table) give each bucket's
starting offset, and only then is a row_number taken inside each (class, bucket).
No window ever spans a whole class: the number of buckets is sized from the class
counts so a bucket holds about a million rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def row_hash(columns: Sequence[str], seed: int) -> Column:
    """Seeded xxhash64 of the given columns."""
    return F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in columns])


def sample_rows(df: DataFrame, n: int = 5000, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) distinct rows, each equally likely; a top-n by seeded hash.

    Planned as TakeOrderedAndProject: each task keeps its n smallest, then one merge.
    """
    cols = df.columns
    key = row_hash(cols, seed)
    return (df.withColumn("_h", key)
            .orderBy("_h", *[F.col(f"`{c}`") for c in cols]).limit(n).drop("_h"))


ROWS_PER_BUCKET = 1_000_000


def bucket_bits_for(largest_group: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Hash bits so that a group's largest bucket holds about `rows_per_bucket` rows (8 to 30 bits)."""
    bits = 8
    while bits < 30 and (largest_group >> bits) > rows_per_bucket:
        bits += 1
    return bits


def largest_remainder(counts: dict, total: int) -> dict:
    """Share `total` among groups in proportion to `counts` by largest remainder."""
    n = sum(counts.values())
    if n == 0:
        return {k: 0 for k in counts}
    exact = {k: total * v / n for k, v in counts.items()}
    out = {k: math.floor(x) for k, x in exact.items()}
    left = total - sum(out.values())
    order = sorted(counts, key=lambda k: (-(exact[k] - out[k]), str(k)))
    for k in order[:left]:
        out[k] += 1
    return out


def ranked_within(df: DataFrame, group_col: str, seed: int, bucket_bits: int | None = None,
                  rank_col: str = "_rank") -> DataFrame:
    """0-based rank of each row within its group, by (seeded hash, row), in two phases.

    Without `bucket_bits`, the bucket count is sized from the largest group.
    """
    cols = [c for c in df.columns]
    if bucket_bits is None:
        bucket_bits = bucket_bits_for(max(class_counts(df, group_col).values(), default=0))
    h = row_hash(cols, seed)
    keyed = df.withColumn("_h", h).withColumn("_bkt", F.shiftright("_h", 64 - bucket_bits))
    totals = keyed.groupBy(group_col, "_bkt").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(group_col).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_cnt").over(before), F.lit(0))).drop("_cnt")
    inner = Window.partitionBy(group_col, "_bkt").orderBy("_h", *[F.col(f"`{c}`") for c in cols])
    ranked = (keyed.join(F.broadcast(offsets), [group_col, "_bkt"])
              .withColumn(rank_col, F.col("_off") + F.row_number().over(inner) - 1))
    return ranked.select(*[F.col(f"`{c}`") for c in cols], rank_col)


def class_counts(df: DataFrame, label_col: str) -> dict:
    return {r[label_col]: r["n"] for r in
            df.groupBy(label_col).agg(F.count(F.lit(1)).alias("n")).collect()}


def stratified_split(df: DataFrame, label_col: str = "label", test_size: float = 0.2,
                     seed: int = 42, split_col: str = "split", bucket_bits: int | None = None,
                     draw_col: str | None = None) -> DataFrame:
    """80/20 split keeping class shares: ceil(test_size * n) test rows by largest remainder.

    Rows are drawn by a hash of the whole row, or by the one that `draw_col` holds.

    Only the class counts reach the driver. Rows in a bucket wholly below or above a
    class's cut are decided by a broadcast join of the bucket table; only rows in the
    one boundary bucket per class are ranked by a window.
    """
    counts = class_counts(df, label_col)
    n = sum(counts.values())
    quotas = largest_remainder(counts, math.ceil(test_size * n))
    if bucket_bits is None:
        bucket_bits = bucket_bits_for(max(counts.values(), default=0))
    spark = df.sparkSession
    cols = df.columns
    keyed = df.withColumn("_h", F.col(draw_col) if draw_col else row_hash(cols, seed)).withColumn("_bkt", F.shiftright("_h", 64 - bucket_bits))
    totals = keyed.groupBy(label_col, "_bkt").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(label_col).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    quota_df = spark.createDataFrame([(k, int(v)) for k, v in quotas.items()],
                                     f"{label_col} {df.schema[label_col].dataType.simpleString()}, _quota bigint")
    plan = (totals.withColumn("_off", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
            .join(F.broadcast(quota_df), label_col)
            .select(label_col, "_bkt", "_off", "_quota",
                    F.when(F.col("_off") + F.col("_cnt") <= F.col("_quota"), F.lit("test"))
                    .when(F.col("_off") >= F.col("_quota"), F.lit("train"))
                    .alias("_decided")))
    joined = keyed.join(F.broadcast(plan), [label_col, "_bkt"])
    decided = joined.where(F.col("_decided").isNotNull()).withColumn(split_col, F.col("_decided"))
    inner = Window.partitionBy(label_col, "_bkt").orderBy("_h", *[F.col(f"`{c}`") for c in cols])
    boundary = (joined.where(F.col("_decided").isNull())
                .withColumn("_r", F.col("_off") + F.row_number().over(inner) - 1)
                .withColumn(split_col, F.when(F.col("_r") < F.col("_quota"), "test").otherwise("train")))
    out_cols = [F.col(f"`{c}`") for c in cols] + [F.col(split_col)]
    return decided.select(*out_cols).unionByName(boundary.select(*out_cols))


def stratified_folds(df: DataFrame, label_col: str = "label", k: int = 5, seed: int = 42,
                     fold_col: str = "fold", bucket_bits: int | None = None) -> DataFrame:
    """Fold = rank within class modulo k, so fold sizes per class differ by at most one."""
    ranked = ranked_within(df, label_col, seed, bucket_bits)
    return ranked.withColumn(fold_col, (F.col("_rank") % k).cast("int")).drop("_rank")
