"""Account rings against union-find, and one device that very many accounts share."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from fraudlens.operators.rings import account_rings


def test_rings_equal_union_find(spark):
    rng = random.Random(2)
    rows = [(rng.randrange(150), rng.choice([None, "", " ", f"d{rng.randrange(120)}", f" D{rng.randrange(120)} "]), rng.choice([0, 1, None]), i % 90) for i in range(260)]
    rows += rows[:20]
    leader = {u: u for u, *_ in rows}

    def find(u):
        while leader[u] != u:
            u = leader[u]
        return u

    first = {}
    for user, device, *_ in rows:
        if device and device.strip():
            a, b = find(user), find(first.setdefault(device.strip(), user))
            leader[max(a, b)] = min(a, b)
    rings, distinct = defaultdict(set), set(rows)
    for user in leader:
        rings[find(user)].add(user)
    want = {(u, ring, len(users), sum(r[0] in users for r in distinct), sum(r[0] in users and r[2] == 1 for r in distinct))
            for ring, users in rings.items() if len(users) > 1 for u in users}
    got = account_rings(spark.createDataFrame(rows, "user_id long, device_id string, class int, n int")).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 20


def test_a_device_of_a_hundred_thousand_accounts(spark):
    rows = spark.range(100_000).select(F.col("id").alias("user_id"), F.lit("shared").alias("device_id"), F.lit(0).alias("class"))
    found = account_rings(rows).groupBy("ring_id", "ring_accounts").count().collect()
    assert [tuple(r) for r in found] == [(0, 100_000, 100_000)]
