"""Lookups of streams among lines that arrived earlier; all lines are made up for the tests."""

import datetime as dt

import numpy as np

from fraudlens.streaming.feed_streams import TYPED_FEED
from fraudlens.streaming.state import counted_below, first_arrivals, trailing_counts

START = dt.datetime(2024, 1, 1)


def line(upload, number, received, user, minute, device="d"):
    at = START + dt.timedelta(minutes=minute)
    return (upload, number, START + dt.timedelta(days=received), user, None, at, 5.0, device, None, "b", "F", 30, "1.2.3.4", 0)


def test_each_new_purchase_comes_out_once_with_its_earliest_line(spark):
    batch = spark.createDataFrame([line(2, 1, 3, 7, 0), line(1, 9, 2, 7, 0), line(1, 8, 2, 7, 0), line(3, 1, 4, 8, 0), line(3, 2, 4, 9, 0)], TYPED_FEED)
    stored = spark.createDataFrame([line(9, 1, 9, 8, 0)], TYPED_FEED)
    found = first_arrivals(batch, stored)
    assert found.schema.names == TYPED_FEED.names
    assert sorted((r.user_id, r.upload_id, r.line_no) for r in found.collect()) == [(7, 1, 8), (9, 3, 2)]
    assert first_arrivals(batch, stored.limit(0)).count() == 3


def test_counts_below_a_limit_match_brute_force():
    random = np.random.default_rng(1)
    values = random.integers(0, 50, 300)
    low, high = np.sort(random.integers(0, 301, (2, 500)), axis=0)
    limit = random.integers(0, 70, 500)
    assert counted_below(values, low, high, limit).tolist() == [int((values[a:b] < x).sum()) for a, b, x in zip(low, high, limit)]


def test_trailing_counts_match_brute_force(spark):
    random = np.random.default_rng(2)
    lines = [line(int(r), i, int(r), int(u), int(m)) for i, (r, u, m) in
             enumerate(zip(random.integers(0, 5, 400), random.integers(1, 4, 400), random.integers(-3000, 5000, 400)))]
    stored = spark.createDataFrame(lines, TYPED_FEED)
    batch = stored.where("upload_id >= 2")
    day = dt.timedelta(days=1)
    want = {x[1]: sum(y[3] == x[3] and x[5] - day <= y[5] < x[5] and y[2] <= x[2] for y in lines) for x in lines if x[0] >= 2}
    found = trailing_counts(batch.select("line_no", "user_id", "purchase_time", "received_at"), stored, 86_400_000_000, "n")
    assert {r.line_no: r.n for r in found.collect()} == want
