"""The operators on vectors against brute-force versions in plain Python."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from casavista.llm import centroids, hard_negatives, queries

FIELDS = "vec_id long, embedding array<float>, label int, score string, id string, vector int"


def _vectors(width: int) -> list[tuple]:
    """Vectors around a few directions, with equal ones, and odd rows."""
    draw = random.Random(5)
    middles = [[draw.gauss(0, 1) for _ in range(width)] for _ in range(4)]
    rows = []
    for i in range(420):
        middle = draw.choice(middles)
        rows.append((i, [round(m + draw.gauss(0, 0.4), 2) for m in middle], draw.randrange(3)))
    rows += [(1000 + i, rows[i % 7][1], 1) for i in range(30)]
    rows += [(2000, None, 1), (2100, [1.0] * width, None), (2200, [None] + [1.0] * (width - 1), 1),
             (2300, [math.inf] * width, 2), (2400, [math.nan] * width, 0), (2500, [0.0] * width, 0)]
    return [(*r, "x", "y", 3) for r in rows]


def _whole(rows: list[tuple]) -> dict[int, tuple[list[int], int]]:
    return {r[0]: ([math.floor(256 * float(np.float32(x))) for x in r[1]], r[2]) for r in rows
            if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])}


@pytest.mark.parametrize("shape", [(1, 1, 1), (70, 64, 130), (33, 35, 37), (0, 4, 5), (129, 100, 65)])
@pytest.mark.parametrize("size", [1000, 2**30])
def test_products_are_exact(shape, size):
    m, k, n = shape
    draw = np.random.default_rng(1)
    a, b = draw.integers(-size, size, (m, k)), draw.integers(-size, size, (k, n))
    assert np.array_equal(hard_negatives.multiply(a, b), a @ b)


@pytest.mark.parametrize("block_anchors", [16_384, 3])
def test_hard_negatives_are_those_of_a_full_search(spark, block_anchors):
    rows = _vectors(40)
    whole = {i: v for i, v in _whole(rows).items() if v[1] is not None}
    expected = set()
    for a, (x, label) in whole.items():
        if a % 50:
            continue
        scored = sorted((-sum(p * q for p, q in zip(x, y)), i, other == label) for i, (y, other) in whole.items())
        for p, positive, _ in [s for s in scored if s[2] and s[1] != a][:5]:
            inside = [(n, i) for n, i, same in scored if not same and -30 * p <= -100 * n <= -90 * p]
            expected |= {(a, positive, k + 1, i, -p, -n) for k, (n, i) in enumerate(inside[:10])}
    docs = spark.createDataFrame(rows, FIELDS).repartition(3)
    found = hard_negatives.mine_hard_negatives(docs, docs.vec_id % 50 == 0, block_anchors=block_anchors).collect()
    assert len(found) == len(expected) > 100
    assert {tuple(r) for r in found} == expected


def _cluster(whole: dict[int, list[int]], clusters: int, rounds: int):
    first = sorted(whole, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:clusters]
    middles = [whole[i] for i in first]
    for last in range(rounds + 1):
        near = {i: min((sum((p - q) ** 2 for p, q in zip(x, c)), k) for k, c in enumerate(middles))
                for i, x in whole.items()}
        if last == rounds:
            return near, middles
        for k in range(len(middles)):
            members = [whole[i] for i, (_, c) in near.items() if c == k]
            if members:
                middles[k] = [sum(column) // len(members) for column in zip(*members)]


def test_clusters_are_those_of_a_full_search(spark):
    rows = _vectors(6) + [(3000, [1.0] * 5, 1, "x", "y", 3), (3001, [], 1, "x", "y", 3)]
    whole = {i: x for i, (x, _) in _whole(rows).items() if len(x) == 6}
    near, middles = _cluster(whole, 12, 3)
    assigned, found = centroids.cluster_vectors(spark.createDataFrame(rows, FIELDS).repartition(3), clusters=12,
                                                rounds=3, width=6)
    assert {r.vec_id: (r.distance, r.cluster) for r in assigned.collect()} == near
    for r in found.collect():
        inside = [d for d, k in near.values() if k == r.cluster]
        assert (r.centroid, r.size, r.inertia) == (middles[r.cluster], len(inside), sum(inside))
        assert r.total_inertia == sum(d for d, _ in near.values())


def test_tables_without_vectors_give_empty_results(spark):
    nothing = spark.createDataFrame([], FIELDS)
    odd = spark.createDataFrame([(100, None, 1, "x", "y", 3)], FIELDS)
    for rows in (nothing, odd):
        assert hard_negatives.mine_hard_negatives(rows, rows.vec_id % 100 == 0).count() == 0
        assert [part.count() for part in centroids.cluster_vectors(rows)] == [0, 0]


def test_queries_return_the_documented_columns(spark, odd):
    whole = {r.vec_id: [math.floor(256 * x) for x in r.embedding] for r in spark.read.parquet(f"{odd}/embeddings.parquet")
             .dropDuplicates(["vec_id"]).collect()
             if r.embedding is not None and len(r.embedding) == 64
             and all(x is not None and math.isfinite(x) for x in r.embedding)}
    got = queries.embedding_clusters(spark, odd).collect()
    assert {r.vec_id for r in got} == set(whole)
    assert {r.inertia for r in got} == {sum(r.distance for r in got)}
    negatives = queries.embedding_negatives(spark, odd)
    assert negatives.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert negatives.count() > 0
