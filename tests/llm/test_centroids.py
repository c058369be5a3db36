"""Centroid clustering against a plain version with Python's unbounded integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from statline.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows, clusters, rounds):
    usable = [(i, v) for i, v in rows if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    vectors = [(i, [math.floor(64 * float(np.float32(x))) for x in v]) for i, v in usable]
    centres = [v for i, v in sorted(vectors, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:clusters]]
    for last in [False] * rounds + [True]:
        chosen = [min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centres)) for _, v in vectors]
        if last:
            return sorted((i, k, d) for (i, _), (d, k) in zip(vectors, chosen, strict=True)), centres
        for k in range(len(centres)):
            own = [v for (_, v), (_, c) in zip(vectors, chosen, strict=True) if c == k]
            centres[k] = [sum(x) // len(own) for x in zip(*own, strict=True)] if own else centres[k]


def test_clusters_equal_plain_arithmetic(spark):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(i % 3, 1) * 10 ** (i % 4) for _ in range(64)]) for i in range(40)]
    rows += [(40 + i, [0.5] * 64) for i in range(20)]  # equal vectors
    rows += [(70, None), (71, []), (72, [1.0] * 63), (73, [1.0] * 63 + [None]), (74, [1.0] * 63 + [math.nan]), (75, [math.inf] * 64)]
    data = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(4)
    for clusters in (5, 100):
        members, centres = centroids.cluster_vectors(data, clusters, rounds=2)
        expected, expected_centres = plain_clusters(rows, clusters, 2)
        assert sorted(tuple(r) for r in members.collect()) == expected
        assert centres.tolist() == expected_centres


def test_no_usable_vectors_give_no_clusters(spark):
    members, centres = centroids.cluster_vectors(spark.createDataFrame([(1, [1.0], "x"), (2, None, None)], SCHEMA))
    assert members.count() == 0 and len(centres) == 0


def test_planes_hold_the_vectors():
    rng = np.random.default_rng(1)
    for span in (1, 2, 100, centroids.LIMIT):
        values = rng.integers(-span, span, (9, 64), endpoint=True)
        planes = centroids.bit_planes(values)
        assert (centroids.from_planes(planes) == values).all()
        others = rng.integers(-3, 3, (4, 64))
        assert (centroids.dot_products(planes, centroids.bit_planes(others)) == values @ others.T).all()
        assert (centroids.squared_lengths(planes) == (values**2).sum(axis=1)).all()
