"""Laws of the sampling, splitting, resampling, model and attribution operators."""

import itertools
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fraudlens.operators import  sampling
from fraudlens.plans import modeling, preparation, storage


def labelled(spark, n=400, pos_every=7):
    rows = [(i, float(i % 13), 1.0 if i % pos_every == 0 else 0.0) for i in range(n)]
    return spark.createDataFrame(rows, "id bigint, x double, label double")


def test_split_counts_exact_and_stable_under_repartition(spark):
    df = labelled(spark)
    a = sampling.stratified_split(df, "label", 0.2, 42)
    b = sampling.stratified_split(df.repartition(7), "label", 0.2, 42)
    counts = {(r["split"], r["label"]): r["n"] for r in a.groupBy("split", "label").agg(F.count("*").alias("n")).collect()}
    n, pos = 400, len([i for i in range(400) if i % 7 == 0])
    q = math.ceil(0.2 * n)
    assert counts[("test", 1.0)] + counts[("test", 0.0)] == q
    assert abs(counts[("test", 1.0)] - q * pos / n) < 1
    assert a.count() == n and a.select("id").distinct().count() == n
    assert sorted(map(tuple, a.select("id", "split").collect())) == sorted(map(tuple, b.select("id", "split").collect()))


def test_folds_balanced_per_class(spark):
    df = labelled(spark, 403)
    folded = sampling.stratified_folds(df, "label", 5, 42)
    per = folded.groupBy("label", "fold").agg(F.count("*").alias("n")).collect()
    for lab in (0.0, 1.0):
        sizes = [r["n"] for r in per if r["label"] == lab]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1
    assert folded.count() == 403


def test_sample_rows_exact_distinct_and_repeatable(spark):
    df = labelled(spark, 1000)
    a = sampling.sample_rows(df, 100, 42)
    b = sampling.sample_rows(df.repartition(5), 100, 42)
    assert a.count() == 100 and a.distinct().count() == 100
    assert sorted(r["id"] for r in a.collect()) == sorted(r["id"] for r in b.collect())
    assert sampling.sample_rows(df.limit(30), 100, 42).count() == 30


def test_largest_remainder():
    assert sampling.largest_remainder({0: 7, 1: 3}, 3) == {0: 2, 1: 1}
    assert sum(sampling.largest_remainder({0: 5, 1: 5, 2: 5}, 4).values()) == 4


def _brute_force_shapley(tree_nodes, x, n_features):
    """Shapley values of v(S) = path-dependent expectation of one tree, by enumeration."""
    nodes = {n["id"]: n for n in tree_nodes}

    def expect(nid, S):
        n = nodes[nid]
        if n["left"] < 0:
            return n["prediction"]
        f = n["feature"]
        if f in S:
            return expect(n["left"] if x[f] <= n["threshold"] else n["right"], S)
        lc, rc = nodes[n["left"]]["count"], nodes[n["right"]]["count"]
        return (lc * expect(n["left"], S) + rc * expect(n["right"], S)) / n["count"]

    root = min(nodes)
    phi = np.zeros(n_features)
    players = list(range(n_features))
    for i in players:
        others = [p for p in players if p != i]
        for k in range(len(others) + 1):
            for S in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(n_features - k - 1) / math.factorial(n_features)
                phi[i] += w * (expect(root, set(S) | {i}) - expect(root, set(S)))
    return phi


def test_csv_round_trip_is_exact(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    enriched = preparation.enriched(spark, root).cache()
    back = storage.csv_round_trip(spark, root)
    assert enriched.exceptAll(back).count() == 0 and back.exceptAll(enriched).count() == 0


def test_feed_lines_are_accepted_or_rejected_once(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    accepted = storage.ingest_feed(spark, root)
    rejected = storage.feed_rejects(spark, root)
    total = storage.typed_feed(spark, root)
    assert accepted.count() + rejected.count() == total.count()
    assert accepted.join(rejected, ["upload_id", "line_no"]).count() == 0


def test_history_merge_is_idempotent(spark, data_root):
    merged = storage.merged_history(spark, os.path.join(data_root, "sf0.001"))
    assert merged.count() == merged.distinct().count()


def test_stored_splits_read_back_by_partition(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    out = storage.stored_splits(spark, root)
    assert out.where(F.col("split") == "test").count() + out.where(F.col("split") == "train").count() == out.count()


def test_linear_attributions_add_up_to_margin(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    attr = modeling.attribution_rows(spark, root)
    scored = modeling.scored_purchases(spark, root)
    keys = modeling.CLEAN_COLUMNS
    sums = attr.groupBy("model_name", *keys).agg((F.first("base_value") + F.sum("attribution")).alias("total"))
    joined = sums.join(scored, ["model_name", *keys])
    worst = joined.agg(F.max(F.abs(F.col("total") - F.col("margin")))).first()[0]
    assert joined.count() > 0 and worst < 1e-9
