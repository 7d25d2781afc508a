"""Exact clustering against a plain version. All vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random

from millrace.llm import clusters


def _expected(rows, k, rounds, dims, seed):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"{seed}:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in first[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    found = [(i, *nearest(v)) for i, v in kept]
    return sorted((str(i), n, d, sum(x[1] for x in found if x[2] == n), sum(x[1] for x in found),
                   hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest()) for i, d, n in found)


def test_every_row_equals_the_plain_version(spark):
    rnd = random.Random(8)
    for dims, k, n in ((5, 6, 300), (2, 9, 4)):
        rows = [(i, [rnd.choice([0.0, -0.013, 0.5, rnd.gauss(0, 1)]) for _ in range(dims)]) for i in range(n)]
        rows += rows[:3] * 20 + [(None, [0.25] * dims), (900, None), (901, []), (902, [0.1] * (dims + 1)),
                                 (903, [None] * dims), (904, [math.nan] * dims), (905, [math.inf] + [0.0] * (dims - 1))]
        table = spark.createDataFrame([(*r, 1, "x") for r in rows],
                                      "vec_id long, embedding array<double>, cluster int, n string").repartition(4)
        found = clusters.cluster_vectors(table, "vec_id", "embedding", k, 4, dims, seed=2).collect()
        assert sorted((str(r[0]), *r[1:]) for r in found) == _expected(rows, k, 4, dims, 2)


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert clusters.cluster_vectors(empty, "vec_id", "embedding", 3, 2, 4).count() == 0
