"""What a stream looks up about lines that arrived earlier.

Both operators take all lines of a batch at once, as grouped Spark jobs next to the lines stored so far,
so that their cost does not depend on the number of purchases or users.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlens import schemas
from fraudlens.functions import time as tf

FEED_ORDER = ["received_at", "upload_id", "line_no"]
LINES_PER_GROUP = 200_000


def first_arrivals(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """The first arrival (earliest received_at, upload_id, line_no; nulls last) of each purchase that is not stored yet."""
    arrival = F.struct(*[part for c in FEED_ORDER for part in (F.col(c).isNull().alias(f"_no_{c}"), F.col(c))])
    new = lines.select(*schemas.PURCHASE_COLUMNS, F.lit(False).alias("_known"), arrival.alias("_arrival"))
    old = stored.select(*schemas.PURCHASE_COLUMNS, F.lit(True).alias("_known"), arrival.alias("_arrival"))
    found = new.unionByName(old).groupBy(*schemas.PURCHASE_COLUMNS).agg(
        F.bool_or("_known").alias("_known"), F.min("_arrival").alias("_arrival"))
    return found.where(~F.col("_known")).select("_arrival.*", *schemas.PURCHASE_COLUMNS).select(*lines.columns)


def counted_below(values: np.ndarray, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """For each i, how many of values[low[i]:high[i]] are less than limit[i]; all are whole numbers from 0.

    Values are dealt out by one bit after another, the highest first (a wavelet matrix), so that the cost
    grows with the number of values however many of them lie between low and high.
    """
    total = np.zeros(len(limit), np.int64)
    for bit in reversed(range(int(max(values.max(initial=0), limit.max(initial=0))).bit_length())):
        ones = values >> bit & 1 == 1
        zeros = np.concatenate([[0], np.cumsum(~ones)])
        left, right, up = zeros[low], zeros[high], limit >> bit & 1 == 1
        total += np.where(up, right - left, 0)
        low, high = np.where(up, zeros[-1] + low - left, left), np.where(up, zeros[-1] + high - right, right)
        values = np.concatenate([values[~ones], values[ones]])
    return total


def _count_trailing(lines: pa.Table, window: int) -> np.ndarray:
    """For each line with `_asked`: the others of its user and bucket with t in [t - window, t), received no later."""
    user, bucket, t, received = (lines.column(c).to_numpy() for c in ("user_id", "_b", "_t", "_r"))
    asked = lines.column("_asked").to_numpy()
    order = np.lexsort((bucket, user))
    starts = (np.diff(user[order]) != 0) | (np.diff(bucket[order]) != 0)
    group = np.empty(len(order), np.int64)
    group[order] = np.concatenate([[0], np.cumsum(starts)])
    # A group spans two windows, so groups that are set four windows apart can be searched as one sorted array.
    place = group * (4 * window) + t - bucket * window
    known = np.flatnonzero(~asked)
    known = known[np.argsort(place[known])]
    times, rank = np.unique(received[known], return_inverse=True)
    end = place[asked]
    return counted_below(rank, np.searchsorted(place[known], end - window), np.searchsorted(place[known], end),
                         np.searchsorted(times, received[asked], "right"))


def trailing_counts(lines: DataFrame, stored: DataFrame, window_micros: int, out_col: str) -> DataFrame:
    """`lines` plus the number of stored lines of the same user in the window before, received no later.

    `stored` holds all lines so far, those of this batch too. They are counted in groups of users and time buckets
    as wide as the window; each stored line also goes to the next bucket, so a group holds two buckets of a user.
    """
    micros = tf.epoch_micros(F.col("purchase_time"))
    bucket = F.floor(micros / F.lit(window_micros)).cast("long")
    keys = [micros.alias("_t"), tf.epoch_micros(F.col("received_at")).alias("_r")]
    asked = lines.select("*", *keys, bucket.alias("_b"), F.lit(True).alias("_asked"))
    known = stored.select("user_id", *keys, F.explode(F.array(bucket, bucket + 1)).alias("_b"), F.lit(False).alias("_asked"))
    groups = max(lines.sparkSession.sparkContext.defaultParallelism, stored.count() // LINES_PER_GROUP)
    both = asked.unionByName(known, allowMissingColumns=True).withColumn("_g", F.pmod(F.xxhash64("user_id", "_b"), F.lit(groups)))
    columns = lines.columns

    def count(group: pa.Table) -> pa.Table:
        found = pa.array(_count_trailing(group, window_micros), pa.int64())
        return group.filter(group.column("_asked")).select(columns).append_column(out_col, found)

    return both.groupBy("_g").applyInArrow(count, T.StructType([*lines.schema.fields, T.StructField(out_col, T.LongType())]))
