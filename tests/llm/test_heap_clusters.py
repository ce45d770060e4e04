"""Clusters against plain rounds over all vectors, on vectors that the test makes up."""

import hashlib
import math
import random

import numpy as np

from eventide.llm import heap_clusters

ROWS = "vec_id bigint, embedding array<float>, label int, cluster string"


def plain(vectors, centroids, rounds):
    """Every vector compared with every centroid in every round, in whole numbers of any size."""
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))[::-1]
    for _ in range(rounds):
        own = [near(v)[0] for v in vectors]
        groups = [[v for v, o in zip(vectors, own) if o == i] for i in range(len(centroids))]
        centroids = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    return [near(v) for v in vectors], centroids


def test_embeddings_equal_plain_rounds(spark, tables):
    r = random.Random(5)
    middles = [[r.uniform(-1, 1) for _ in range(64)] for _ in range(12)]
    near = lambda: [float(np.float32(x + r.gauss(0, 0.3))) for x in r.choice(middles)]
    rows = [(i, near(), 1, "clash") for i in range(900)]
    rows += [(i, rows[i % 7][1], 1, "clash") for i in range(900, 1000)]
    odd = [None, [], [1.0] * 63, [1.0] * 65, [math.nan] * 64, [1.0] * 63 + [math.inf], [None] + [1.0] * 63]
    left_out = [(2000 + i, v, None, None) for i, v in enumerate(odd)]
    found = {x["vec_id"]: x for x in heap_clusters.embedding_clusters(spark, tables(embeddings=spark.createDataFrame(rows + left_out, ROWS))).collect()}

    numbers = [[math.floor(64 * x) for x in v] for _, v, *_ in rows]
    first = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"1:{rows[i][0]}".encode()).hexdigest())[:16]
    want, centroids = plain(numbers, [numbers[i] for i in first], 3)
    assert {i: (x["cluster"], x["distance"]) for i, x in found.items()} == {row[0]: w for row, w in zip(rows, want)}
    for i, (cluster, _) in enumerate(want[:50]):
        x = found[i]
        assert x["inertia"] == sum(d for _, d in want) and x["cluster_inertia"] == sum(d for c, d in want if c == cluster)
        assert x["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[cluster])).encode()).hexdigest()


def test_only_vectors_near_a_border_are_looked_at_again(spark, monkeypatch):
    r = np.random.default_rng(1)
    numbers = np.concatenate([r.normal(m, 20, (300, 8)) for m in (-500, 0, 500)]).astype(np.int32)
    centroids = np.array([[-450] * 8, [10] * 8, [520] * 8])
    own, gap = heap_clusters.nearest(numbers, centroids)
    heaps = [sorted(zip(gap[own == c].tolist(), np.flatnonzero(own == c).tolist())) for c in range(3)]
    seen = []
    looked = heap_clusters.nearest
    monkeypatch.setattr(heap_clusters, "nearest", lambda v, c: seen.append(len(v)) or looked(v, c))
    heap_clusters.settled(numbers, heaps, centroids + 5, np.full(3, 30.0))
    assert sum(seen) == 0
    heap_clusters.settled(numbers, heaps, centroids + 5, np.full(3, 1e9))
    assert sum(seen) == 900


def test_few_large_and_no_vectors(spark, tables):
    rows = [(1, [1e30] * 64, 1, ""), (2, [-1e30] * 64, 1, ""), (None, [0.5] * 64, 1, ""), (2, [-1e30] * 64, 1, "")]
    found = heap_clusters.embedding_clusters(spark, tables(embeddings=spark.createDataFrame(rows, ROWS))).collect()
    assert len(found) == 4 and all(x["distance"] == 0 for x in found)


def test_empty_table(spark, tables):
    assert heap_clusters.embedding_clusters(spark, tables(embeddings=spark.createDataFrame([], ROWS))).count() == 0
