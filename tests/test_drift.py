"""Drift between two tables against a plain comparison, with ties and nulls."""

import random
from collections import Counter

import pytest

from fraudlens.operators.drift import feature_drift

SCHEMA = "amount double, kind string, empty double"


def test_drift_equals_plain_comparison(spark):
    rng = random.Random(3)
    old, new = ([(rng.choice([None, float(rng.randrange(top))]), rng.choice([None, "a", "A", f"k{rng.randrange(top)}"]), 1.0 if top == 9 else None)
                 for _ in range(300)] for top in (9, 14))
    got = {r["feature"]: r for r in feature_drift(spark.createDataFrame(old, SCHEMA), spark.createDataFrame(new, SCHEMA), ["amount", "empty"], ["kind"]).collect()}
    numbers, texts = ([[r[i] for r in rows if r[i] is not None] for rows in (old, new)] for i in (0, 1))
    upto = lambda values, v: sum(x <= v for x in values) / len(values)
    assert got["amount"]["drift"] == pytest.approx(max(abs(upto(numbers[0], v) - upto(numbers[1], v)) for v in range(15)))
    a, b = (Counter(t) for t in texts)
    assert got["kind"]["drift"] == pytest.approx(sum(abs(a[k] / a.total() - b[k] / b.total()) for k in a | b) / 2)
    assert (got["kind"]["history_rows"], got["kind"]["new_rows"]) == (a.total(), b.total())
    assert tuple(got["empty"]) == ("empty", None, 300, 0)


def test_equal_and_disjoint_tables(spark):
    frame = lambda kind: spark.createDataFrame([(1.0, kind, 1.0), (2.0, kind, 1.0)], SCHEMA)
    drift = lambda a, b: {r["feature"]: r["drift"] for r in feature_drift(a, b, ["amount"], ["kind"]).collect()}
    assert drift(frame("x"), frame("x")) == {"amount": 0.0, "kind": 0.0}
    assert drift(frame("x"), frame("y")) == {"amount": 0.0, "kind": 1.0}
