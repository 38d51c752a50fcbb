"""The best inner products of query vectors with all vectors, by MaxScore.

A component is a term, and the values of all candidates in it are its postings. What a term can add to a
score is bounded by its postings' extremes. For each query, the terms with the smallest bounds are not
essential: candidates are found in the postings of the others alone, and the rest is looked up only for
candidates that can still reach the best scores found so far. Each shard of candidates gives its best for
each query; these are merged.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.llm.vectors import LARGEST, finite_vectors, whole_numbers, width

#: Most vectors of a shard and of a block of queries.
SHARD = 1 << 16
#: Candidates whose postings are searched at a time, with bounds of their own.
BLOCK = 1 << 12


class Block(NamedTuple):
    """Postings (term, candidate) of candidates in order of their ids."""

    ids: np.ndarray
    postings: np.ndarray
    low: np.ndarray
    high: np.ndarray


def blocks(ids: np.ndarray, vectors: np.ndarray) -> list[Block]:
    order = np.argsort(ids, kind="stable")
    cuts = [order[i:i + BLOCK] for i in range(0, len(order), BLOCK)]
    return [Block(ids[c], np.ascontiguousarray(vectors[c].T), vectors[c].min(0), vectors[c].max(0)) for c in cuts]


def best(query: np.ndarray, own: int, shard: list[Block], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the k best candidates but `own`, best first, equal scores by id."""
    scores, ids = query[:0], np.zeros(0, np.int64)
    for block in shard:
        bounds = np.maximum(query * block.low, query * block.high)
        order = np.argsort(np.abs(bounds))
        rising = np.cumsum(np.abs(bounds)[order])
        # Later candidates have greater ids, so they must exceed the last of the best. With the other terms' bounds at
        # half of that, most candidates are out after the essential terms.
        full = len(scores) == k
        others = int(np.sum(2 * rising <= scores[-1])) if full else 0
        essential, rest = order[others:], bounds[order[:others]].sum()
        found = query[essential] @ block.postings[essential]
        alive = np.flatnonzero(found + rest > scores[-1]) if full else np.arange(len(found))
        found = found[alive]
        for term in order[:others][::-1]:
            if not len(alive):
                break
            rest = rest - bounds[term]
            found = found + query[term] * block.postings[term, alive]
            stay = found + rest > scores[-1]
            alive, found = alive[stay], found[stay]
        other = block.ids[alive] != own
        scores, ids = np.concatenate([scores, found[other]]), np.concatenate([ids, block.ids[alive][other]])
        top = np.argsort(-scores, kind="stable")[:k]
        scores, ids = scores[top], ids[top]
    return scores, ids


def search(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k best rows for every row that `is_query` selects, as query_id, rank, vec_id and score.

    Scores are inner products of floor(scale * x). A query is no candidate of its own; equal scores go by the smaller
    vec_id. With fewer candidates, all are returned. Vectors that are null or hold nulls, NaN or infinities take no part,
    nor do rows without an id; shorter vectors end with zeros. Repeated rows are candidates each, and rows that repeat a
    query's id are one query. Scores beyond a long are given as the nearest long. Other columns are left out.

    Queries and candidates meet in blocks of at most SHARD rows, so no task holds more than two of them.
    """
    kept = finite_vectors(vectors.where(F.col(id).isNotNull()), vector)
    asked = kept.where(is_query).select(F.col(id).alias("query_id"), F.col(vector).alias("vector")).dropDuplicates(["query_id"])
    kept = kept.select(F.col(id).alias("vec_id"), F.col(vector).alias("vector"))
    components, rows, queries = width(kept, "vector"), kept.count(), asked.count()
    shards = max(-(-rows // SHARD), min(2 * vectors.sparkSession.sparkContext.defaultParallelism, -(-rows // BLOCK)), 1)
    parts = max(-(-queries // SHARD), 1)
    spread = lambda key, n: F.pmod(F.xxhash64(key, "vector"), F.lit(n))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = asked.select("*", spread("query_id", parts).alias("part"), each(shards).alias("shard"))
    right = kept.select("*", spread("vec_id", shards).alias("shard"), each(parts).alias("part"))
    # Below this, products and their sums are exact in floating point, where they are fastest.
    safe = 2**26 / max(components, 1) ** 0.5

    def meet(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        a, b = (whole_numbers(t.column("vector"), scale, components, safe) for t in (queries, candidates))
        if a.dtype == b.dtype == np.int64:
            a, b = a.astype(np.float64), b.astype(np.float64)
        else:
            a, b = a.astype(object), b.astype(object)
        shard = blocks(candidates.column("vec_id").to_numpy(), b) if len(b) else []
        owners = queries.column("query_id").to_numpy()
        found = [best(q, own, shard, k) for q, own in zip(a, owners)]
        scores = [max(-LARGEST, min(LARGEST, int(s))) for s, _ in found for s in s]
        ids = np.concatenate([np.zeros(0, np.int64), *(i for _, i in found)])
        return pa.table({"query_id": pa.array(np.repeat(owners, [len(i) for _, i in found]), pa.int64()),
                         "vec_id": pa.array(ids, pa.int64()), "score": pa.array(scores, pa.int64())})

    keys = "part", "shard"
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(meet, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
