"""Exact k-means over vectors of whole numbers, stored as dictionaries of subvectors.

The vectors of a batch are cut into blocks of a few dimensions. Each block keeps its
distinct subvectors once, and a vector is a row of codes that name them, so nothing is
lost. A round computes the distance of every distinct subvector to the same block of
every centroid once; a vector's distance is the sum of its codes' entries. Centroid sums
are taken from the dictionaries in the same way, by how often each code occurs.

All numbers are whole, so the result does not depend on partitions or reruns. Only the
centroids and their sums pass through Spark's driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.session import materialise
from millrace.sources.tables import read_table

BLOCK_DIMS = 2
# Squared distances of up to 1,024 components within this range fit 64 bits.
LARGEST = 1 << 25


def whole_vectors(vectors: DataFrame, vec_id: str, embedding: str, dims: int, scale: int) -> DataFrame:
    """``vec_id, vector``: ``floor(scale * x)`` of each component, of vectors that have ``dims``
    components, none of them null, infinite or not a number."""
    # NaN is larger than any number.
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return (vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).alias("vector"))
            .filter((F.size("vector") == dims) & finite)
            .select("vec_id", F.transform("vector", lambda x: F.floor(x.cast("double") * scale)).alias("vector")))


def _codes(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows of ``block`` and the number of each row among them."""
    key = np.zeros(len(block), np.int64)
    for column in block.T:
        values, code = np.unique(column, return_inverse=True)
        _, first, key = np.unique(key * len(values) + code, return_index=True, return_inverse=True)
    return block[first], key


def encode(vectors: DataFrame, dims: int) -> DataFrame:
    """Batches of ``vec_id, vector`` as ``ids, codes, sizes, entries``, one row per batch.

    ``entries`` holds the distinct subvectors of all blocks and ``sizes`` their numbers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if b.num_rows):
            table = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
            if np.abs(table).max() > LARGEST:
                raise ValueError(f"a component is beyond {LARGEST}; distances would not fit 64 bits")
            blocks = [_codes(table[:, at:at + BLOCK_DIMS]) for at in range(0, dims, BLOCK_DIMS)]
            codes = np.stack([code for _, code in blocks]).astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(0)),
                 pa.array([codes.tobytes()]), pa.array([[len(entries) for entries, _ in blocks]], pa.list_(pa.int64())),
                 pa.array([b"".join(entries.tobytes() for entries, _ in blocks)])],
                ["ids", "codes", "sizes", "entries"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(run, f"ids array<{kind}>, codes binary, sizes array<long>, entries binary")


class Encoded:
    """One encoded batch: for each block its distinct subvectors and the vectors' codes."""

    def __init__(self, codes: bytes, sizes: list[int], entries: bytes, dims: int) -> None:
        self.codes = np.frombuffer(codes, np.uint32).reshape(len(sizes), -1)
        self.blocks, values = [], np.frombuffer(entries, np.int64)
        for number, size in enumerate(sizes):
            width = min(BLOCK_DIMS, dims - number * BLOCK_DIMS)
            self.blocks.append(values[:size * width].reshape(size, width))
            values = values[size * width:]

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid of each vector, the smaller one if equal, and the distance."""
        total = np.zeros((self.codes.shape[1], len(centroids)), np.int64)
        for number, (entries, codes) in enumerate(zip(self.blocks, self.codes)):
            at = number * BLOCK_DIMS
            apart = entries[:, None, :] - centroids[None, :, at:at + entries.shape[1]]
            total += (apart * apart).sum(2)[codes]
        cluster = total.argmin(1)
        return cluster, total[np.arange(len(total)), cluster]

    def sums(self, cluster: np.ndarray, k: int) -> np.ndarray:
        """Sum of the vectors of each cluster."""
        parts = []
        for entries, codes in zip(self.blocks, self.codes):
            often = np.bincount(cluster * len(entries) + codes, minlength=k * len(entries))
            parts.append(often.reshape(k, -1) @ entries)
        return np.concatenate(parts, axis=1)


def _batches(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[tuple[pa.Array, Encoded]]:
    for batch in batches:
        for ids, codes, sizes, entries in zip(*batch.columns):
            yield ids.values, Encoded(codes.as_py(), sizes.as_py(), entries.as_py(), dims)


def _moved(encoded: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the floor of each cluster's mean. Empty ones stay."""
    k, dims = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(k, np.int64), np.zeros((k, dims), np.int64)
        for _, batch in _batches(batches, dims):
            cluster, _ = batch.nearest(centroids)
            count += np.bincount(cluster, minlength=k)
            total += batch.sums(cluster, k)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(k), pa.int32()), pa.array(count), pa.array(total.tolist(), pa.list_(pa.int64()))],
            ["cluster", "n", "total"])

    sums = encoded.mapInArrow(run, "cluster int, n long, total array<long>").groupBy("cluster").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.get("total", F.lit(d))) for d in range(dims)]).alias("total"))
    moved = centroids.copy()
    for row in sums.filter("n > 0").collect():
        moved[row.cluster] = [value // row.n for value in row.total]
    return moved


def cluster_vectors(vectors: DataFrame, vec_id: str, embedding: str, k: int, rounds: int, dims: int,
                    scale: int = 256, seed: int = 0) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` per vector.

    Vectors without exactly ``dims`` finite components are left out. Components are
    multiplied by ``scale`` and rounded down. The first centroids are the ``k`` vectors
    with the smallest SHA-256 of ``<seed>:<vec_id>``, a missing id being empty text; fewer
    vectors give fewer centroids. ``distance`` is squared. ``cluster_inertia`` and
    ``inertia`` are its sums over the cluster and over all vectors.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, vec_id, embedding, dims, scale)
    encoded = materialise(encode(whole, dims), "cluster-vectors")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = whole.select("vector").orderBy(draw, "vector").limit(k).collect()
    centroids = np.array([row.vector for row in first], np.int64).reshape(-1, dims)
    for _ in range(rounds if first else 0):
        centroids = _moved(encoded, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, batch in _batches(batches, dims):
            cluster, distance = batch.nearest(centroids)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    kind = whole.schema["vec_id"].dataType.simpleString()
    assigned = materialise(
        encoded.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long"), "cluster-assigned")
    digests = spark.createDataFrame(
        [(number, hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
         for number, centroid in enumerate(centroids.tolist())], "cluster int, centroid_sha256 string")
    totals = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    # One row per centroid, so the window and the broadcast are bounded by k.
    clusters = totals.join(digests, "cluster").withColumn(
        "inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    return assigned.join(F.broadcast(clusters), "cluster").select(
        F.col("vec_id").alias(vec_id), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings in 40 clusters after five rounds."""
    vectors = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"])
    return cluster_vectors(vectors, "vec_id", "embedding", k=40, rounds=5, dims=64, seed=2)
