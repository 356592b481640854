"""Exact k-means on whole-number vectors that rescans only vectors whose nearest centroid may have changed.

When a vector is compared with all centroids, the gap between the second nearest and the nearest distance
is noted. Centroids then move; a vector can only change cluster once the moves since then add up to its
gap. Each cluster therefore keeps a heap of its vectors' gaps, raised by the cluster's drift so far, and a
round pops those that the drift has passed and compares only these with all centroids. Centroids are exact,
so results equal those of comparing every vector in every round.

Vectors are packed in blocks of ``BLOCK``, a row each, with the heaps of their own. Spark keeps the blocks on
the executors from one round to the next and rebuilds lost ones from the source. A round sends back the sums
of the vectors that changed cluster, at most one row for each cluster and block, and Spark adds them up.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK = 1024
#: Vector components beyond this are set to it, so that squared distances fit 64 bits.
LARGEST = 1 << 27
#: Up to this size double precision holds every product and sum exactly.
EXACT = 1 << 21
#: Gaps are rounded; one this close to the drift is checked.
SLACK = 1e-6


class Centroids(NamedTuple):
    """The centroids of a round and, for each cluster, the drift that gaps are measured against."""

    values: np.ndarray
    drift: np.ndarray

    def moved(self, values: np.ndarray) -> Centroids:
        """New values; every gap of a cluster shrinks by its own move and the largest of the others."""
        step = np.sqrt(((values - self.values).astype(float) ** 2).sum(1))
        order = np.argsort(step)
        others = np.full(len(step), step[order[-1]])
        others[order[-1]] = step[order[-2]] if len(step) > 1 else 0
        return Centroids(values, self.drift + step + others)


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of every vector to every centroid."""
    if max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)) <= EXACT and vectors.shape[1] <= 512:
        v, c = vectors.astype(float), centroids.astype(float)
        return ((v * v).sum(1)[:, None] - 2 * (v @ c.T) + (c * c).sum(1)).astype(np.int64)
    return np.stack([((vectors - c) ** 2).sum(1) for c in centroids], axis=1)


class Block:
    """Some vectors, the cluster of each, and the heaps: one list of (gap, place) for each cluster."""

    def __init__(self, vectors: np.ndarray, clusters: np.ndarray, heaps: list[list[tuple[float, int]]]):
        self.vectors, self.clusters, self.heaps = vectors, clusters, heaps

    @classmethod
    def start(cls, vectors: np.ndarray, k: int) -> Block:
        """A block whose vectors have no cluster yet and all wait in the first heap."""
        return cls(vectors, np.full(len(vectors), -1, np.int32),
                   [[(-np.inf, i) for i in range(len(vectors))], *([] for _ in range(k - 1))])

    def advance(self, centroids: Centroids) -> np.ndarray:
        """Move vectors to their nearest centroid; the places of those that were compared."""
        expired = []
        for heap, drift in zip(self.heaps, centroids.drift):
            limit = drift + SLACK * (1 + drift)
            while heap and heap[0][0] <= limit:
                expired.append(heapq.heappop(heap)[1])
        places = np.array(expired, np.int64)
        if len(places):
            far = distances(self.vectors[places], centroids.values)
            own = far.argmin(1)
            nearest = np.sqrt(np.take_along_axis(far, own[:, None], 1)[:, 0])
            np.put_along_axis(far, own[:, None], np.iinfo(np.int64).max, 1)
            gaps = np.sqrt(far.min(1)) - nearest + centroids.drift[own]
            self.clusters[places] = own
            for cluster, gap, place in zip(own.tolist(), gaps.tolist(), expired):
                heapq.heappush(self.heaps[cluster], (gap, place))
        return places

    def changes(self, before: np.ndarray, places: np.ndarray) -> list[dict[str, object]]:
        """For each cluster, the number and sum of the vectors it won, less those it lost."""
        moved = places[before[places] != self.clusters[places]]
        count, total = np.zeros(len(self.heaps), np.int64), np.zeros((len(self.heaps), self.vectors.shape[1]), np.int64)
        for clusters, sign in ((self.clusters[moved], 1), (before[moved], -1)):
            real = clusters >= 0
            np.add.at(count, clusters[real], sign)
            np.add.at(total, clusters[real], sign * self.vectors[moved[real]])
        touched = np.unique(np.concatenate([self.clusters[moved], before[moved]]))
        return [{"cluster": int(c), "n": int(count[c]), "total": total[c].tolist()} for c in touched if c >= 0]


CHANGE = pa.list_(pa.struct([("cluster", pa.int32()), ("n", pa.int64()), ("total", pa.list_(pa.int64()))]))
CHANGE_TYPE = "array<struct<cluster:int,n:bigint,total:array<bigint>>>"
STATE = ["ids", "vectors", "clusters", "gaps", "places", "sizes", "changes"]


def _pack(ids: pa.Array, block: Block, changes: list[dict[str, object]]) -> pa.RecordBatch:
    entries = [entry for heap in block.heaps for entry in heap]
    arrays = [block.vectors.astype(np.int32), block.clusters, np.array([gap for gap, _ in entries], np.float64),
              np.array([place for _, place in entries], np.int32), np.array([len(h) for h in block.heaps], np.int32)]
    return pa.RecordBatch.from_arrays(
        [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
         *(pa.array([a.tobytes()], pa.binary()) for a in arrays), pa.array([changes], CHANGE)], names=STATE)


def _unpack(batch: pa.RecordBatch, dims: int) -> Iterator[tuple[pa.Array, Block]]:
    for i in range(batch.num_rows):
        vectors, clusters, gaps, places, sizes = (
            np.frombuffer(batch.column(j)[i].as_buffer(), kind)
            for j, kind in enumerate((np.int32, np.int32, np.float64, np.int32, np.int32), 1))
        ends = np.cumsum(sizes)
        entries = list(zip(gaps.tolist(), places.tolist()))
        yield batch.column(0)[i].values, Block(
            vectors.reshape(-1, dims).astype(np.int64), clusters.copy(),
            [entries[end - size: end] for size, end in zip(sizes.tolist(), ends.tolist())])


def whole_vectors(rows: DataFrame, vec_id: str, vector: str, dims: int) -> DataFrame:
    """(id, vector) of the rows whose vector has ``dims`` components, none of them null or non-finite."""
    return rows.select(F.col(vec_id).alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(
        (F.size("vector") == dims) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))


def to_whole(flat: np.ndarray, scale: int) -> np.ndarray:
    """The floor of every component times ``scale``."""
    return np.clip(np.floor(flat * scale), -LARGEST, LARGEST).astype(np.int64)


def first_centroids(rows: DataFrame, k: int, seed: int, scale: int) -> np.ndarray:
    """The vectors of the ``k`` ids with the smallest hash; rows without an id come last."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    picked = rows.orderBy(order.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    return to_whole(np.array([r.vector for r in picked], float), scale)


def cluster_vectors(rows: DataFrame, k: int = 40, rounds: int = 5, dims: int = 64, vec_id: str = "vec_id",
                    vector: str = "embedding", scale: int = 256, seed: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Each usable vector's id, cluster and squared distance, and the final centroids.

    Vectors count in units of 1 / ``scale``, rounded down; centroids are rounded down to whole units too.
    Ties go to the smaller cluster. A cluster that loses all its vectors keeps its centroid. Repeated rows
    count each, and fewer than ``k`` vectors give as many clusters. Rows whose vector is null, of another
    length or not finite are left out. The result reads blocks that Spark keeps until its session ends.
    """
    usable = whole_vectors(rows, vec_id, vector, dims)
    start = first_centroids(usable, k, seed, scale)
    k = len(start)
    id_type = usable.schema["id"].dataType
    found = T.StructType([T.StructField("id", id_type), T.StructField("cluster", T.IntegerType()),
                          T.StructField("distance", T.LongType())])
    if not k:
        return rows.sparkSession.createDataFrame([], found), start
    centroids = Centroids(start, np.zeros(k))
    state_type = T.StructType([T.StructField("ids", T.ArrayType(id_type)),
                               *(T.StructField(name, T.BinaryType()) for name in STATE[1:-1]),
                               T.StructField("changes", T.DataType.fromDDL(CHANGE_TYPE))])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = to_whole(batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, dims), scale)
            for i in range(0, len(flat), BLOCK):
                yield _pack(batch.column(0)[i: i + BLOCK], Block.start(flat[i: i + BLOCK], k), [])

    state, sums, counts = usable.mapInArrow(pack, state_type), np.zeros((k, dims), object), np.zeros(k, object)
    for step in range(rounds + 1):
        before, state = state, _advance(state, state_type, centroids, dims).persist(StorageLevel.MEMORY_AND_DISK)
        for row in _sum_changes(state, dims).collect():
            counts[row.cluster] += row.n
            sums[row.cluster] += np.array(row.total, object)
        before.unpersist()
        if step < rounds:
            new = [total // n if n else old for total, n, old in zip(sums, counts, centroids.values)]
            centroids = centroids.moved(np.array(new, np.int64))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, block in _unpack(batch, dims):
                far = ((block.vectors - centroids.values[block.clusters]) ** 2).sum(1)
                yield pa.RecordBatch.from_arrays([ids, pa.array(block.clusters), pa.array(far)], names=found.names)

    return state.mapInArrow(measure, found), centroids.values


def _advance(state: DataFrame, state_type: T.StructType, centroids: Centroids, dims: int) -> DataFrame:
    def advance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, block in _unpack(batch, dims):
                before = block.clusters.copy()
                places = block.advance(centroids)
                yield _pack(ids, block, block.changes(before, places))

    return state.mapInArrow(advance, state_type)


def _sum_changes(state: DataFrame, dims: int) -> DataFrame:
    """(cluster, n, total) over all blocks."""
    change = state.select(F.inline("changes"))
    total: Column = F.array(*(F.sum(F.col("total")[i]) for i in range(dims)))
    return change.groupBy("cluster").agg(F.sum("n").alias("n"), total.alias("total"))


def cluster_report(rows: DataFrame) -> DataFrame:
    """The cluster of every usable embedding, with the summed distances and a digest of its centroid."""
    found, centroids = cluster_vectors(rows)
    sums = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    clusters = rows.sparkSession.createDataFrame(
        [(i, inertia, sum(sums.values()), hashlib.sha256(",".join(map(str, centroids[i])).encode()).hexdigest())
         for i, inertia in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
