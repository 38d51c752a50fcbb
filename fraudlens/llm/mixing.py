"""Mixing of sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, and may be read again up to
`max_repeats` times. A document's virtual finish time is the number of words its source has
served once it is through, divided by the source's target. The queues merge in the order of
these times. All sources reach time 1 together, just when the total budget is spent, so the
merged queue is cut there: every source gives exactly its target, rounded to a word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Documents of one source that share a window partition.
QUEUE_ROWS = 50_000


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """`weights` given in turn to the rows of `sources` in code point order of `source`, null last."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Adds `target`, the words that each row of `sources` (source, source_size, weight) gives.

    The targets divide `share` times all words in proportion to the weights. None exceeds
    `max_repeats` times its source's size; the excess is divided among the others likewise.
    With the sources sorted by the level at which they are full, a source is full if the
    budget suffices to raise all later ones to that level too. One row per source goes
    through the unpartitioned windows.
    """
    limit = F.col("source_size") * F.lit(float(max_repeats))
    level = Window.orderBy(F.col("_limit") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    full = F.col("_limit") / F.col("weight") * F.col("_weights_left") + F.col("_filled") <= F.col("_budget")
    spare = F.sum(F.when(~F.col("_full"), F.col("weight"))).over(everything)
    spent = F.coalesce(F.sum(F.when(F.col("_full"), F.col("_limit"))).over(everything), F.lit(0.0))
    return (sources.withColumn("_limit", limit)
            .withColumn("_budget", F.sum("source_size").over(everything) * F.lit(float(share)))
            .withColumn("_weights_left", F.sum("weight").over(level.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("_filled", F.coalesce(F.sum("_limit").over(level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
            .withColumn("_full", full)
            .withColumn("target", F.when(F.col("_full"), F.col("_limit"))
                        .otherwise(F.least("_limit", (F.col("_budget") - spent) / spare * F.col("weight"))))
            .drop("_limit", "_budget", "_weights_left", "_filled", "_full"))


def mix(documents: DataFrame, size: Column, weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5,
        max_repeats: int = 2, seed: int = 17) -> DataFrame:
    """All rows of `documents` with what the mix takes of them, as one queue sorted by finish time.

    Needs doc_id and source; `size` gives a row's words. Adds `size`, `source_size`, `target`,
    `taken` (words, repeats counted, at most `max_repeats` times the size) and `finish_time`
    (of the first reading; null if the source is empty), replacing columns of these names.
    Null sources form a source, null ids are shuffled as one id, repeated rows count each.
    Rows that the mix does not reach stay with `taken` 0. The order is a hash of the id, so
    reruns agree. Queues are cut into slices of about QUEUE_ROWS rows, whose totals are summed
    first: no source, however large, is ordered in one task.
    """
    added = ["size", "source_size", "target", "taken", "finish_time"]
    rows = documents.drop(*[c for c in added if c != "size"]).withColumn("size", size)
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_rows"))
    sources = targets(cyclic_weights(sources, weights), share, max_repeats).select(
        F.col("source").alias("_source"), "source_size", "target", "_rows")
    place = F.xxhash64(F.lit(seed), "doc_id")
    queued = (rows.join(sources, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_place", place)
              .withColumn("_slice", F.floor((F.col("_place") / F.lit(2.0 ** 64) + 0.5) * F.ceil(F.col("_rows") / QUEUE_ROWS)))
              .drop("_rows", "_source"))
    slices = queued.groupBy("source", "_slice").agg(F.sum("size").alias("_words"))
    before = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(F.col("source").alias("_source"), F.col("_slice").alias("_of"),
                           F.coalesce(F.sum("_words").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("source", "_slice").orderBy("_place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    queued = (queued.withColumn("_served", F.sum("size").over(within))
              .join(slices, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_slice") == F.col("_of")))
              .withColumn("_served", F.col("_served") + F.col("_offset")))
    start = F.col("_served") - F.col("size")
    budget = F.round("target").cast("long")
    taken = sum((F.greatest(F.lit(0), F.least(F.col("size"), budget - F.col("source_size") * k - start))
                 for k in range(max_repeats)), F.lit(0))
    return (queued.withColumn("taken", taken.cast("long"))
            .withColumn("finish_time", F.when(F.col("target") > 0, F.col("_served") / F.col("target")))
            .drop("_place", "_slice", "_served", "_source", "_of", "_offset")
            .orderBy("finish_time"))
