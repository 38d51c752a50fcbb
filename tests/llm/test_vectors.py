"""Vector codes and top scores against plain integer arithmetic; all vectors are made up here."""

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from fraudlens.llm import top_scores, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"
ODD = [(900, None, 1, "x"), (901, [0.5] * 15 + [None], 1, "x"), (902, [float("nan")] * 16, None, "x"), (903, [float("inf")] * 16, 2, "x")]


def vectors(n, length=16, seed=1):
    rng = random.Random(seed)
    made = [[rng.gauss(0, 1) for _ in range(length)] for _ in range(n)]
    return [(i * 3, made[i % (n * 3 // 4)], i % 4 or None, "x") for i in range(n)]


def plain_codes(rows, parts=8, entries=16, rounds=6):
    kept = sorted((i, [math.floor(4096 * x) for x in v], l) for i, v, l, _ in rows)
    size = len(kept[0][1]) // parts
    cut = lambda v, p: v[p * size:(p + 1) * size]
    books = [[cut(v, p) for _, v, _ in kept[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    near = lambda v, p: min(range(len(books[p])), key=lambda e: (far(cut(v, p), books[p][e]), e))
    for _ in range(rounds):
        new = []
        for p in range(parts):
            own = [[cut(v, p) for _, v, _ in kept if near(v, p) == e] for e in range(len(books[p]))]
            new.append([[sum(c) // len(o) for c in zip(*o)] if o else books[p][e] for e, o in enumerate(own)])
        books = new
    coded = {i: ([near(v, p) for p in range(parts)], l, v) for i, v, l in kept}
    errors = {i: sum(far(cut(v, p), books[p][e]) for p, e in enumerate(code)) for i, (code, _, v) in coded.items()}
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    long = lambda x: min(x, 2**63 - 1)
    return {i: (bytes(code).hex(), long(errors[i]), long(sum(errors[j] for j in coded if coded[j][1] == l)), digest)
            for i, (code, l, _) in coded.items()}


@pytest.mark.parametrize("n, length, scale", [(200, 24, 1), (5, 16, 1), (60, 16, 1e5)])
def test_codes_equal_plain_arithmetic(spark, n, length, scale):
    frame = spark.createDataFrame([(i, [x * scale for x in v], l, c) for i, v, l, c in vectors(n, length)] + ODD, SCHEMA)
    rows = [tuple(r) for r in frame.where("vec_id < 900").collect()]
    got = vector_codes.encode(frame.repartition(5)).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == plain_codes(rows) and len(got) == n


def test_best_scores_equal_plain_arithmetic(spark, monkeypatch):
    monkeypatch.setattr(top_scores, "SHARD", 150)
    monkeypatch.setattr(top_scores, "BLOCK", 40)
    for scale in (1, 1e5):
        rows = [(i, [x * scale for x in v], l, c) for i, v, l, c in vectors(600, 8)]
        frame = spark.createDataFrame(rows + ODD, SCHEMA)
        ints = {r[0]: [math.floor(256 * x) for x in r[1]] for r in frame.collect()
                if r[1] and all(x is not None and math.isfinite(x) for x in r[1])}
        want = set()
        for q in (i for i in ints if i % 2 == 0):
            scores = sorted((-sum(a * b for a, b in zip(ints[q], v)), i) for i, v in ints.items() if i != q)[:5]
            want |= {(q, rank, i, max(-2**63 + 1, min(2**63 - 1, -s))) for rank, (s, i) in enumerate(scores, 1)}
        assert {tuple(r) for r in top_scores.search(frame, F.col("vec_id") % 2 == 0).collect()} == want


def test_few_and_no_vectors(spark):
    rows = vectors(3)
    assert top_scores.search(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).count() == 2
    empty = spark.createDataFrame(ODD, SCHEMA)
    assert top_scores.search(empty, F.lit(True)).count() == 0
    assert vector_codes.encode(empty).count() == 0
