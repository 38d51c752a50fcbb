"""Exact values on small hand-built inputs, including the known traps of each operator."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlens import schemas
from fraudlens.functions.ip import ip_to_int
from fraudlens.functions.parse import parse_decimal, parse_timestamp
from fraudlens.functions.text import strip_ws
from fraudlens.operators import cleaning, features, geo, metrics, profile
from fraudlens.operators.stats import column_medians, column_modes

D = datetime


def purchases_df(spark, rows):
    """Rows of (user_id, signup, purchase, value, ip, class) padded to the purchases schema."""
    full = [(u, s, p, v, "DEV", "SEO", "Chrome", "M", 30, ip, c) for (u, s, p, v, ip, c) in rows]
    return spark.createDataFrame(full, schemas.PURCHASES)


def ranges_df(spark, rows):
    return spark.createDataFrame([(float(lo), hi, c) for lo, hi, c in rows], schemas.IP_RANGES)


def test_ip_text_rules(spark):
    texts = ["192.168.1.1", "16777217.0", "16777217.5", "300.20.1.9", " 1. 2 .3.4 ", "unknown", "", "10.0.0",
             "1.2.3.4.5", "1e9x", "1d", "-7.9", None, "1e3"]
    df = spark.createDataFrame([(t,) for t in texts], "ip string")
    got = dict(df.select("ip", ip_to_int(F.col("ip")).alias("n")).collect())
    assert got["192.168.1.1"] == 3232235777
    assert got["16777217.0"] == 16777217 and got["16777217.5"] == 16777217
    assert got["300.20.1.9"] == 300 * 16777216 + 20 * 65536 + 1 * 256 + 9
    assert got[" 1. 2 .3.4 "] == 16909060
    for junk in ["unknown", "", "10.0.0", "1.2.3.4.5", "1e9x", "1d", None]:
        assert got[junk] is None
    assert got["-7.9"] == -7 and got["1e3"] == 1000


def test_strip_keeps_inner_text_and_case(spark):
    # Made-up values padded with tab, no-break space and em space.
    df = spark.createDataFrame([("\t Chrome ",), (" in ner ",), ("   ",), (None,)], "s string")
    got = [r[0] for r in df.select(strip_ws(F.col("s"))).collect()]
    assert got == ["Chrome", "in ner", "", None]


def test_strict_parsers(spark):
    df = spark.createDataFrame([("2026-01-05 10:30:00",), ("2026-01-05T10:30:00.123456",), ("01/05/2026 10:30",),
                                ("2026-02-30 10:00:00",), ("2026-1-5 10:30:00",), ("NaN",)], "t string")
    got = [r[0] for r in df.select(parse_timestamp(F.col("t"))).collect()]
    assert got[0] == D(2026, 1, 5, 10, 30) and got[1] == D(2026, 1, 5, 10, 30, 0, 123456)
    assert got[2:] == [None, None, None, None]
    nums = spark.createDataFrame([("12.50",), ("1e400",), ("NaN",), ("Infinity",), ("5.",), ("abc",)], "t string")
    vals = [r[0] for r in nums.select(parse_decimal(F.col("t"))).collect()]
    assert vals == [12.5, None, None, None, 5.0, None]


def test_median_and_mode_fill(spark):
    rows = [(1, D(2020, 1, 1), D(2020, 1, 10), 100.0, "16777217.0", 0),
            (2, D(2020, 1, 2), D(2020, 1, 11), 200.0, "16777472.0", 0),
            (3, D(2020, 1, 3), D(2020, 1, 12), 150.0, "16778000.0", 1),
            (4, D(2020, 1, 4), D(2020, 1, 13), None, "16780000.0", 0),
            (5, D(2020, 1, 5), D(2020, 1, 14), 300.0, "50331648.0", 1)]
    df = purchases_df(spark, rows)
    assert column_medians(df, ["purchase_value"])["purchase_value"] == 175.0
    assert column_medians(df, ["purchase_value"], exact=False)["purchase_value"] in (150.0, 200.0)
    filled = cleaning.impute_median(df)
    assert filled.where(F.col("purchase_value").isNull()).count() == 0
    assert filled.where(F.col("user_id") == 4).first()["purchase_value"] == 175.0
    modes = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "c string")
    assert column_modes(modes, ["c"])["c"] == "a"


def test_all_null_numeric_column_stays_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    assert column_medians(df, ["x"])["x"] is None


def test_duplicates(spark):
    a = spark.createDataFrame([(1, 3), (1, 3), (2, 4)], "a bigint, b bigint")
    assert cleaning.remove_duplicates(a).count() == 2
    b = spark.createDataFrame([(1,), (2,), (3,)], "a bigint")
    assert cleaning.remove_duplicates(b).count() == 3


def test_drop_incomplete_keeps_nan_and_empty(spark):
    df = spark.createDataFrame([(1.0, "x"), (float("nan"), ""), (None, "y"), (2.0, None)], "v double, s string")
    assert cleaning.drop_incomplete(df).count() == 2


def test_class_distribution_fixture(spark):
    df = spark.createDataFrame([(0,), (0,), (0,), (1,), (1,)], "class int")
    got = {r["class"]: r for r in profile.class_distribution(df).collect()}
    assert got[0]["count"] == 3 and got[1]["count"] == 2
    assert got[0]["imbalance_ratio"] == 1.5 and got[0]["fraud_pct"] == 40.0


def test_range_join_fixture(spark):
    rows = [(1, D(2020, 1, 1), D(2020, 1, 10), 100.0, "16777217.0", 0),
            (2, D(2020, 1, 2), D(2020, 1, 11), 200.0, "16777472.0", 0),
            (3, D(2020, 1, 3), D(2020, 1, 12), 150.0, "16778000.0", 1),
            (4, D(2020, 1, 4), D(2020, 1, 13), 120.0, "16780000.0", 0),
            (5, D(2020, 1, 5), D(2020, 1, 14), 300.0, "50331648.0", 1),
            (6, D(2020, 1, 5), D(2020, 1, 14), 300.0, "999999999.0", 1),
            (7, D(2020, 1, 5), D(2020, 1, 14), 300.0, "16777216.0", 1)]
    ranges = ranges_df(spark, [(16777216, 16777471, "Australia"), (16777472, 16778239, "China"),
                               (16778240, 16779263, "Australia"), (50331648, 50397183, "USA")])
    got = dict(geo.geo_range_join(purchases_df(spark, rows), ranges).select("user_id", "country").collect())
    assert got == {1: "Australia", 2: "China", 3: "China", 4: "Unknown", 5: "USA", 6: "Unknown", 7: "Australia"}


def test_range_join_nested_empty_and_null_ranges(spark):
    ranges = ranges_df(spark, [(5, 100, "first"), (20, 30, "second"), (200, 150, "empty"), (300, 400, None),
                               (300, 350, "shorter"), (500, 600, "a"), (500, 600, "b")])
    ips = [1, 10, 30, 50, 210, 120, 320, 550]
    rows = [(i, D(2020, 1, 1), D(2020, 1, 2), 1.0, str(ip), 0) for i, ip in enumerate(ips)]
    got = dict(geo.geo_range_join(purchases_df(spark, rows), ranges).select("ip_int", "country").collect())
    assert got == {1: "Unknown", 10: "first", 30: "second", 50: "Unknown", 210: "Unknown", 120: "Unknown",
                   320: "Unknown", 550: "b"}


def test_range_join_plans_hash_join(spark):
    ranges = ranges_df(spark, [(5, 100, "first"), (200, 300, "second")])
    rows = [(1, D(2020, 1, 1), D(2020, 1, 2), 1.0, "50", 0)]
    plan = geo.geo_range_join(purchases_df(spark, rows), ranges)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_time_features_fixture(spark):
    rows = [(1, D(2020, 1, 1), D(2020, 1, 5, 10, 30), 50.0, "1.1.1.1", 0),
            (1, D(2020, 1, 1), D(2020, 1, 5, 22, 45), 80.0, "1.1.1.1", 1),
            (2, D(2020, 2, 1), D(2020, 2, 3, 8, 0), 120.0, "1.1.1.1", 0),
            (2, D(2020, 2, 1), D(2020, 2, 3, 9, 0), 40.0, "1.1.1.1", 0)]
    df = features.add_base_features(purchases_df(spark, rows))
    got = sorted((r["purchase_time"], r["hour_of_day"], r["day_of_week"], r["time_since_signup"], r["txn_count_24h"])
                 for r in df.collect())
    assert [g[1:] for g in got] == [(10, 6, 383400.0, 0), (22, 6, 427500.0, 1), (8, 0, 201600.0, 0), (9, 0, 205200.0, 1)]


def test_time_since_signup_floor_and_nulls(spark):
    rows = [(1, D(2020, 1, 2), D(2020, 1, 1), 1.0, "1", 0), (2, None, D(2020, 1, 1), 1.0, "1", 0),
            (3, D(2020, 1, 1), D(2020, 1, 1, 0, 0, 1, 500000), 1.0, "1", 0)]
    got = dict(features.add_time_since_signup(purchases_df(spark, rows)).select("user_id", "time_since_signup").collect())
    assert got == {1: 0.0, 2: None, 3: 1.5}


def test_velocity_boundaries(spark):
    t = D(2026, 3, 1, 12)
    times = [t, t, t + timedelta(hours=24), t + timedelta(hours=24, microseconds=1), None]
    df = spark.createDataFrame([(7, x, i) for i, x in enumerate(times)], "user_id bigint, purchase_time timestamp_ntz, i int")
    got = dict(features.add_transaction_velocity(df).select("i", "txn_count_24h").collect())
    assert got == {0: 0, 1: 0, 2: 2, 3: 1, 4: 0}


def test_velocity_across_many_buckets_matches_brute_force(spark):
    base = D(2026, 1, 1)
    times = [base + timedelta(minutes=37 * i) for i in range(300)] + [base + timedelta(hours=30)] * 3
    df = spark.createDataFrame([(1 + (i % 2), x, i) for i, x in enumerate(times)],
                               "user_id bigint, purchase_time timestamp_ntz, i int")
    got = dict(features.add_transaction_velocity(df).select("i", "txn_count_24h").collect())
    rows = [(1 + (i % 2), x, i) for i, x in enumerate(times)]
    for u, x, i in rows:
        want = sum(1 for (u2, y, j) in rows if u2 == u and x - timedelta(hours=24) <= y < x)
        assert got[i] == want


def test_one_hot_levels_and_nulls(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",), ("c",)], "c string")
    vocab = features.fit_vocabulary(df, categorical=["c"], numeric=[])
    assert vocab.feature_names == ["c_b", "c_c"]
    rows = [r[0] for r in df.select(vocab.feature_array()).collect()]
    assert rows == [[1.0, 0.0], [0.0, 0.0], [0.0, 0.0], [0.0, 1.0]]


def test_ranking_metrics_four_rows(spark):
    df = spark.createDataFrame([("m", 0.1, 0.0), ("m", 0.4, 0.0), ("m", 0.35, 1.0), ("m", 0.8, 1.0)],
                               "model_name string, score double, label double")
    got = metrics.area_metrics(metrics.threshold_table(df)).first()
    assert got["roc_auc"] == pytest.approx(0.75)
    assert got["average_precision"] == pytest.approx(0.8333333, abs=1e-6)


def test_ranking_metrics_ties_and_one_class(spark):
    df = spark.createDataFrame([("t", 0.5, 1.0), ("t", 0.5, 0.0), ("u", 0.3, 0.0), ("u", 0.6, 0.0)],
                               "model_name string, score double, label double")
    got = {r["model_name"]: r for r in metrics.area_metrics(metrics.threshold_table(df)).collect()}
    assert got["t"]["roc_auc"] == pytest.approx(0.5)
    assert got["t"]["average_precision"] == pytest.approx(0.5)
    assert got["u"]["roc_auc"] is None and got["u"]["average_precision"] is None


def test_classification_report_zero_division(spark):
    df = spark.createDataFrame([("m", 0.0, 0), ("m", 0.0, 0), ("m", 1.0, 0)],
                               "model_name string, label double, prediction int")
    rep = {r["row_label"]: r for r in metrics.classification_report(metrics.confusion_counts(df)).collect()}
    assert rep["1"]["precision"] == 0.0 and rep["1"]["f1"] == 0.0
    assert rep["accuracy"]["f1"] == pytest.approx(2 / 3) and rep["accuracy"]["precision"] is None


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0, 1.0), (0, 2.0), (0, 3.0), (1, 5.0)], "class int, x double")
    out = profile.class_histogram(df, [("x", F.col("x"), 2)])
    got = {(r["class"], r["bin"]): r for r in out.collect()}
    assert got[(0, 0)]["count"] == 1 and got[(0, 1)]["count"] == 2
    assert got[(1, 0)]["bin_start"] == 4.5 and got[(1, 1)]["count"] == 1


_ = T
