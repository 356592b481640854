"""Find nearest vectors by inner product through randomly rotated one-bit codes.

Vectors are rotated at random into ``CODE_BITS`` dimensions and only the signs are kept, with the vector's
length and the inner product of the code and the rotated vector. Queries are rotated alike and rounded to
four bits a dimension. Bit counts of packed words then estimate each inner product, with a bound on the
error that holds with high probability. Only vectors whose upper bound reaches the best lower bounds are
compared in double precision, so every returned score is exact.

All vectors are scanned where they lie; queries are sent to them in blocks of bounded size, and each task
returns its best for each query. Vectors that are null, zero, of another length than most, or that hold
null or non-finite components take no part. Equal scores go to the smaller id. Queries repeating an id are
answered once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legacyshift.session import checkpoint_root

CODE_BITS = 256
QUERY_BITS = 4
#: Standard deviations that the error bound covers.
SURENESS = 3.0
QUERY_BLOCK = 8_192
FOUND = "query_id long, vec_id long, score double"


def rotation(dims: int, bits: int, seed: int = 3) -> np.ndarray:
    """A random matrix with orthonormal rows of ``bits`` entries, one for each dimension."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(bits, dims)))[0].T


def pack(signs: np.ndarray) -> np.ndarray:
    return np.packbits(signs, axis=-1, bitorder="little").view(np.uint64)


class Queries:
    """A block of queries, rotated and rounded for comparison with codes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.bits = max(CODE_BITS, -(-vectors.shape[1] // 64) * 64)
        self.turn = rotation(vectors.shape[1], self.bits)
        self.norms = np.linalg.norm(vectors, axis=1)
        turned = (vectors / self.norms[:, None]) @ self.turn
        self.low = turned.min(1)
        self.step = (turned.max(1) - self.low) / (2 ** QUERY_BITS - 1) + 1e-12
        rounded = np.floor((turned - self.low[:, None]) / self.step[:, None]
                           + np.random.default_rng(4).random(turned.shape)).astype(np.uint8)
        self.planes = np.stack([pack((rounded >> b) & 1) for b in range(QUERY_BITS)], 1)
        self.total = rounded.sum(1, dtype=np.int64)

    def bounds(self, at: slice, codes: np.ndarray, ones: np.ndarray, fit: np.ndarray, norms: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray]:
        """Estimated inner products of some queries with all codes, and how far they may be off."""
        both = np.zeros((len(self.ids[at]), len(codes)), np.int32)
        for b in range(QUERY_BITS):
            for w in range(codes.shape[1]):
                both += np.bitwise_count(codes[:, w] & self.planes[at, b, w][:, None]).astype(np.int32) << b
        root, low, step = np.sqrt(self.bits), self.low[at][:, None], self.step[at][:, None]
        dot = (2 * step * both + 2 * low * ones - step * self.total[at][:, None] - self.bits * low) / root
        size = norms * self.norms[at][:, None]
        off = np.sqrt(np.maximum(1 - fit ** 2, 0) / (self.bits - 1)) + step / 2
        return dot / fit * size, SURENESS * off / fit * size

    def search(self, blocks: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """The k best (ids, scores) of each query among all vectors in ``blocks``."""
        best = [(np.zeros(0, np.int64), np.zeros(0)) for _ in self.ids]
        for ids, vectors in blocks:
            norms = np.linalg.norm(vectors, axis=1)
            turned = (vectors / norms[:, None]) @ self.turn
            codes = pack(turned > 0)
            ones = np.bitwise_count(codes).sum(1, dtype=np.int64)
            fit = np.abs(turned).sum(1) / np.sqrt(self.bits)
            for start in range(0, len(self.ids), 64):
                at = slice(start, start + 64)
                about, off = self.bounds(at, codes, ones, fit, norms)
                # one place more, as the query itself may be among the vectors
                place = max(len(ids) - self.k - 1, 0)
                sure = np.partition(about - off, place, axis=1)[:, place] if len(ids) > self.k else \
                    np.full(len(about), -np.inf)
                for row, limit in enumerate(sure):
                    q = start + row
                    old_ids, old = best[q]
                    if len(old) == self.k:
                        limit = max(limit, old[-1])
                    near = np.flatnonzero(about[row] + off[row] >= limit)
                    near = near[ids[near] != self.ids[q]]
                    if len(near):
                        score = np.append(old, (vectors[near] * self.vectors[q]).sum(1))
                        own = np.append(old_ids, ids[near])
                        order = np.lexsort((own, -score))[: self.k]
                        best[q] = own[order], score[order]
        for q, (own, score) in enumerate(best):
            yield q, own, score


def usable(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """(vec_id, vector) of the rows that can be compared: vectors of the usual length, finite and not zero."""
    value = F.col(vector).cast("array<double>")
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), value.alias("vector")).where(
        F.col("vec_id").isNotNull() & (F.size("vector") > 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual[0] if usual else 0))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding",
            query_block: int = QUERY_BLOCK) -> DataFrame:
    """For each row that ``is_query`` picks, its ``k`` nearest other rows: query_id, rank, vec_id, score."""
    rows = usable(vectors, vec_id, vector)
    found = [_search(rows, block, k) for block in _query_blocks(rows.where(is_query), query_block)]
    if len(found) > 1:
        checkpoint_root(vectors.sparkSession)
        found = [part.checkpoint() for part in found]
    every = found[0] if found else vectors.sparkSession.createDataFrame([], FOUND)
    for part in found[1:]:
        every = every.unionAll(part)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return every.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _query_blocks(queries: DataFrame, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    ids, vectors = [], []
    for key, vector in queries.dropDuplicates(["vec_id"]).toLocalIterator():
        ids.append(key)
        vectors.append(np.array(vector))
        if len(ids) == size:
            yield np.array(ids), np.array(vectors)
            ids, vectors = [], []
    if ids:
        yield np.array(ids), np.array(vectors)


def _search(rows: DataFrame, block: tuple[np.ndarray, np.ndarray], k: int) -> DataFrame:
    sent = rows.sparkSession.sparkContext.broadcast(block)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = Queries(*sent.value, k)

        def parts() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for batch in batches:
                flat = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                for i in range(0, batch.num_rows, 4096):
                    yield batch.column(0).to_numpy(zero_copy_only=False)[i: i + 4096], flat[i: i + 4096]

        for q, ids, score in queries.search(parts()):
            if len(ids):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), queries.ids[q])), pa.array(ids), pa.array(score)],
                    names=["query_id", "vec_id", "score"])

    return rows.mapInArrow(search, FOUND)
