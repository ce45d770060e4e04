"""Centroid clustering that looks again only at vectors whose cluster may have changed.

For each vector the gap is known between its distance to its own centroid and that to the next
one. When centroids move, the gap shrinks by at most the way of its own centroid and the
longest way of another one. Every cluster adds these ways up as its drift. A vector enters its
cluster's heap with its gap plus the drift so far, and stays in its cluster until the drift
reaches that number: only such vectors are popped, compared with all centroids and pushed again.

Vectors lie in chunks, one row each, with a heap per cluster. A round is one pass over the
chunks; its sums of the vectors that changed their cluster give the new centroids. The driver
holds the centroids and nothing that grows with the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import stored
from eventide.session import read_table

# Vectors in one chunk.
CHUNK = 4096
# Larger whole numbers count as this one, so that squared distances of up to 128 components stay within 64 bits.
LARGEST = 1 << 27
# Distances are exact whole numbers; their roots are not. Gaps are taken as smaller by this part.
SLACK = 1e-12


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of each vector to each centroid, as exact whole numbers."""
    out = np.empty((len(vectors), len(centroids)), dtype=np.int64)
    for i, centroid in enumerate(centroids):
        apart = vectors.astype(np.int64) - centroid
        out[:, i] = np.einsum("ij,ij->i", apart, apart)
    return out


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid, the smallest on a tie, and the gap to the next one."""
    found = distances(vectors, centroids)
    own = found.argmin(axis=1)
    rows = np.arange(len(vectors))
    near = np.sqrt(found[rows, own])
    found[rows, own] = np.iinfo(np.int64).max
    far = np.sqrt(found.min(axis=1)) if len(centroids) > 1 else np.full(len(vectors), np.inf)
    return own, far - near - SLACK * (far + near) if len(centroids) > 1 else far


def packed_heaps(heaps: list[list[tuple[float, int]]]) -> dict[str, bytes]:
    """Heaps one after the other: expiry and place of each entry, and the number in each heap."""
    entries = [entry for heap in heaps for entry in heap]
    return {"sizes": np.array([len(h) for h in heaps], np.int32).tobytes(), "expiry": np.array([e for e, _ in entries], np.float64).tobytes(),
            "place": np.array([p for _, p in entries], np.int32).tobytes()}


def unpacked_heaps(row: dict) -> list[list[tuple[float, int]]]:
    ends = np.cumsum(np.frombuffer(row["sizes"], np.int32))[:-1]
    parts = (np.split(np.frombuffer(row[c], t), ends) for c, t in (("expiry", np.float64), ("place", np.int32)))
    return [list(zip(e.tolist(), p.tolist())) for e, p in zip(*parts)]


def settled(vectors: np.ndarray, heaps: list, centroids: np.ndarray, drift: np.ndarray) -> np.ndarray:
    """Bring the heaps up to date; returns what the clusters' sums and sizes change by."""
    changes = np.zeros((len(centroids), vectors.shape[1] + 1), dtype=np.int64)
    popped = []
    for cluster, heap in enumerate(heaps):
        while heap and heap[0][0] <= drift[cluster]:
            popped.append((heappop(heap)[1], cluster))
    if popped:
        places, before = np.array(popped).T
        own, gap = nearest(vectors[places], centroids)
        for place, cluster, expiry in zip(places.tolist(), own.tolist(), (gap + drift[own]).tolist()):
            heappush(heaps[cluster], (expiry, place))
        moved = own != before
        ones = np.column_stack([vectors[places[moved]].astype(np.int64), np.ones(moved.sum(), np.int64)])
        np.add.at(changes, own[moved], ones)
        np.subtract.at(changes, before[moved], ones)
    return changes


def whole(vectors: pa.Array, scale: float, size: int) -> np.ndarray:
    """Scaled and rounded down, in the smallest type that holds them."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    numbers = np.clip(np.floor(values * scale), -LARGEST, LARGEST)
    most = np.abs(numbers).max(initial=0)
    return numbers.astype(np.int8 if most < 128 else np.int16 if most < 32768 else np.int32)


def chunk_schema(kind: str) -> str:
    return f"keys array<{kind}>, vectors binary, width int, sizes binary, expiry binary, place binary, changes array<bigint>"


def as_batch(keys: pa.Array, vectors: np.ndarray, heaps: list, changes: np.ndarray) -> pa.RecordBatch:
    row = {"vectors": vectors.tobytes(), "width": vectors.itemsize} | packed_heaps(heaps)
    columns = [pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys)]
    columns += [pa.array([v], pa.int32() if isinstance(v, int) else pa.binary()) for v in row.values()]
    return pa.RecordBatch.from_arrays([*columns, pa.array([changes.ravel().tolist()], pa.list_(pa.int64()))], ["keys", *row, "changes"])


def chunks_of(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple]:
    """Keys, vectors and heaps of stored chunks."""
    for batch in batches:
        for i, row in enumerate(batch.drop_columns(["keys", "changes"]).to_pylist()):
            vectors = np.frombuffer(row["vectors"], np.dtype(f"i{row['width']}")).reshape(-1, size)
            yield batch["keys"][i].values, vectors, unpacked_heaps(row)


def totals(chunks: DataFrame, size: int) -> np.ndarray:
    """What all chunks together change the clusters' sums and sizes by."""
    each = chunks.select(F.posexplode("changes").alias("at", "change")).where("change <> 0")
    out = np.zeros(size, dtype=object)
    for at, change in each.groupBy("at").agg(F.sum(F.col("change").cast("decimal(38,0)"))).collect():
        out[at] = int(change)
    return out


def clustered(vectors: DataFrame, centroids: np.ndarray, rounds: int, scale: float = 1.0) -> tuple[DataFrame, np.ndarray]:
    """Clusters after ``rounds`` rounds: ``key``, ``cluster`` and squared ``distance`` of each vector, and the centroids.

    ``vectors`` has ``key``, of any type, and ``vector``, an array as long as a centroid of finite
    numbers. These are multiplied by ``scale`` and rounded down; beyond 2**27 they count as 2**27.
    A round assigns each vector to the nearest centroid, the first on a tie, and replaces every
    centroid that has vectors by their mean, rounded down. At the end the vectors are assigned
    once more. Keys may be null or repeated.
    """
    kind, (count, size) = vectors.schema["key"].dataType.simpleString(), centroids.shape
    schema = chunk_schema(kind)

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), CHUNK):
                part = batch.slice(first, CHUNK)
                numbers = whole(part["vector"], scale, size)
                own, gap = nearest(numbers, start)
                heaps = [sorted(zip(gap[own == c].tolist(), np.flatnonzero(own == c).tolist())) for c in range(count)]
                changes = np.zeros((count, size + 1), dtype=np.int64)
                np.add.at(changes, own, np.column_stack([numbers.astype(np.int64), np.ones(len(numbers), np.int64)]))
                yield as_batch(part["key"], numbers, heaps, changes)

    start, drift = centroids, np.zeros(count)
    chunks = stored(vectors.select("key", "vector").mapInArrow(begin, schema), "chunks")
    state = np.zeros((count, size + 1), dtype=object)
    for number in range(rounds):
        if number:
            chunks = stored(chunks.mapInArrow(onward(centroids, drift, size), schema), "chunks")
        state = state + totals(chunks, count * (size + 1)).reshape(count, size + 1)
        moved = np.array([row[:-1] // row[-1] if row[-1] else old for row, old in zip(state, centroids)], dtype=np.int64).reshape(count, size)
        ways = np.sqrt(((moved - centroids).astype(np.float64) ** 2).sum(axis=1))
        longest = np.array([np.delete(ways, c).max(initial=0) for c in range(count)])
        centroids, drift = moved, drift + ways + longest

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, numbers, heaps in chunks_of(batches, size):
            if rounds:
                settled(numbers, heaps, centroids, drift)
            own, apart = np.zeros(len(numbers), np.int32), np.zeros(len(numbers), np.int64)
            for cluster, heap in enumerate(heaps):
                places = [place for _, place in heap]
                own[places], apart[places] = cluster, distances(numbers[places], centroids[cluster:cluster + 1])[:, 0]
            yield pa.RecordBatch.from_arrays([keys, pa.array(own), pa.array(apart)], ["key", "cluster", "distance"])

    return chunks.mapInArrow(finish, f"key {kind}, cluster int, distance bigint"), centroids


def onward(centroids: np.ndarray, drift: np.ndarray, size: int):
    """One round over stored chunks."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, numbers, heaps in chunks_of(batches, size):
            changes = settled(numbers, heaps, centroids, drift)
            yield as_batch(keys, numbers, heaps, changes)
    return step


def finite(vector: Column, size: int) -> Column:
    """Whether a vector has ``size`` components, none of them null, infinite or not a number."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce((F.size(vector) == size) & fine, F.lit(False))


def seeds(vectors: DataFrame, count: int, scale: float, size: int, salt: str) -> np.ndarray:
    """The vectors whose keys have the smallest hashes, as first centroids. There are fewer if there are fewer vectors."""
    order = F.sha2(F.concat(F.lit(salt), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(order, "vector").limit(count).select("vector").collect()
    return whole(pa.array([r["vector"] for r in first], pa.list_(pa.float64())), scale, size).astype(np.int64)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 64-component embedding with its cluster of 16 after three rounds, and how close the clusters are."""
    rows = read_table(spark, data_dir, "embeddings").where(finite(F.col("embedding"), 64)).select(
        F.col("vec_id").alias("key"), F.col("embedding").cast("array<double>").alias("vector"))
    found, centroids = clustered(rows, seeds(rows, 16, 64.0, 64, "1:"), rounds=3, scale=64.0)
    found = stored(found, "clusters")
    digests = [(i, sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    # One row per cluster.
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(
        F.broadcast(spark.createDataFrame(digests, "cluster int, centroid_sha256 string")), "cluster")
    every = found.agg(F.sum("distance").alias("inertia"))
    return found.join(F.broadcast(sums.join(F.broadcast(every))), "cluster").select(
        F.col("key").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
