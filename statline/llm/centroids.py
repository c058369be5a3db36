"""Exact centroid clustering of small integer vectors by counting bits.

A vector of 64 integers is kept as bit planes: one 64-bit word holds the lowest
bit of every component, the next word the second bit, and so on up to the sign.
The dot product of two vectors is then a weighted sum of how many bits their
planes have in common. Nothing is rounded, so every run and every partitioning
gives the same clusters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statline.session import new_work_root
from statline.sources.tables import read_table

SIZE = 64
SCALE = 64
# Components beyond this count as this, so that squared distances fit 64 bits.
LIMIT = 1 << 27


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Planes of integer vectors (rows of 64), lowest bit first, the sign last."""
    depth = 1 + int(np.maximum(values, ~values).max(initial=0)).bit_length()
    bits = values[:, None, :] >> np.arange(depth)[:, None] & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view("<u8")[:, :, 0]


def from_planes(planes: np.ndarray) -> np.ndarray:
    """The integer vectors again."""
    bits = np.unpackbits(planes[:, :, None].astype("<u8").view(np.uint8), axis=2, bitorder="little")
    return np.tensordot(plane_weights(planes.shape[1]), bits.astype(np.int64), axes=(0, 1))


def plane_weights(depth: int) -> np.ndarray:
    """What a set bit of each plane is worth; the sign's plane counts negative."""
    weights = np.int64(1) << np.arange(depth, dtype=np.int64)
    weights[-1] *= -1
    return weights


def dot_products(planes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Dot product of each vector with each of the others, all given as planes."""
    total = np.zeros((len(planes), len(others)), np.int64)
    for i, w in enumerate(plane_weights(planes.shape[1])):
        for j, v in enumerate(plane_weights(others.shape[1])):
            total += w * v * np.bitwise_count(planes[:, i, None] & others[None, :, j]).astype(np.int64)
    return total


def squared_lengths(planes: np.ndarray) -> np.ndarray:
    """Dot product of each vector with itself."""
    weights = plane_weights(planes.shape[1])
    shared = np.bitwise_count(planes[:, :, None] & planes[:, None, :]).astype(np.int64)
    return (shared * np.multiply.outer(weights, weights)).sum(axis=(1, 2))


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid (of equally near ones the first)
    and the squared distance to it; centroids are integer vectors."""
    others = bit_planes(centroids)
    apart = squared_lengths(planes)[:, None] + squared_lengths(others) - 2 * dot_products(planes, others)
    cluster = apart.argmin(axis=1)
    return cluster, apart[np.arange(len(planes)), cluster]


def _plane_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each non-empty batch with its planes as one array; rows with fewer planes repeat their sign."""
    for batch in batches:
        if not len(batch):
            continue
        column = batch["planes"]
        flat, ends = column.flatten().to_numpy().view(np.uint64), np.cumsum(column.value_lengths().to_numpy())
        depths = np.diff(ends, prepend=0)
        at = np.minimum(np.arange(depths.max()), depths[:, None] - 1) + (ends - depths)[:, None]
        yield batch, flat[at]


def integer_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id and planes of every vector, each component times ``scale`` rounded down.

    Left out are vectors that are null, that have not exactly 64 components, or
    that have a null, NaN or infinite one. Scaled components beyond 2**27 count as 2**27.
    """
    id_type = vectors.schema["vec_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["embedding"].flatten().to_numpy(zero_copy_only=False).reshape(-1, SIZE).astype(np.float64)
            good = np.isfinite(values).all(axis=1)
            whole = np.floor(np.clip(values[good] * scale, -LIMIT, LIMIT)).astype(np.int64)
            planes = bit_planes(whole)
            offsets = pa.array(np.arange(len(planes) + 1) * planes.shape[1], pa.int32())
            words = pa.ListArray.from_arrays(offsets, pa.array(planes.reshape(-1).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch["vec_id"].filter(pa.array(good)), words], ["vec_id", "planes"])

    whole = (F.size("embedding") == SIZE) & F.forall("embedding", lambda x: x.isNotNull())
    return vectors.where(whole).select("vec_id", "embedding").mapInArrow(run, f"vec_id {id_type}, planes array<long>")


def first_centroids(stored: DataFrame, clusters: int, seed: str) -> np.ndarray:
    """The vectors whose seeded id hashes lowest, in that order."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = stored.orderBy(digest, "planes").limit(clusters).collect()
    vectors = [from_planes(np.array([r["planes"]], np.int64).view(np.uint64))[0] for r in rows]
    return np.array(vectors, np.int64).reshape(-1, SIZE)


def moved_centroids(stored: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the mean of the vectors nearest to it, rounded down; one without vectors stays.

    Every task adds up its own vectors, so only a row for each task and cluster is shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), SIZE + 1), np.int64)
        for _, planes in _plane_blocks(batches):
            cluster, _ = nearest(planes, centroids)
            counted = np.pad(from_planes(planes), ((0, 0), (0, 1)), constant_values=1).astype(np.float64)
            own = (cluster == np.arange(len(centroids))[:, None]).astype(np.float64)
            sums += (own @ counted).astype(np.int64)  # exact: a batch's sums stay far below 2**53
        cluster, place = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(place), pa.array(sums[cluster, place])], ["cluster", "place", "total"])

    parts = stored.mapInArrow(run, "cluster long, place long, total long")
    exact = F.sum(F.col("total").cast(T.DecimalType(38, 0)))
    totals = np.zeros((len(centroids), SIZE + 1), object)
    for cluster, place, total in parts.groupBy("cluster", "place").agg(exact).collect():  # 65 rows for each cluster
        totals[cluster, place] = int(total)
    moved = [[t // row[-1] for t in row[:-1]] if row[-1] else old for row, old in zip(totals, centroids.tolist(), strict=True)]
    return np.array(moved, np.int64).reshape(-1, SIZE)


def cluster_vectors(
    vectors: DataFrame, clusters: int = 16, rounds: int = 3, scale: int = SCALE, seed: str = "1"
) -> tuple[DataFrame, np.ndarray]:
    """Clusters of ``vectors`` (vec_id, embedding), and the final centroids.

    The first centroids are ``clusters`` of the vectors, picked by a hash of
    ``seed`` and vec_id. After ``rounds`` rounds of moving them, the frame has one
    row for each usable vector (see :func:`integer_vectors`): vec_id, cluster and
    the squared distance to its centroid. With fewer vectors than ``clusters``,
    each starts a cluster; an empty table gives no rows. Equal vectors share a
    cluster, repeated rows count each time, and other columns are ignored.
    """
    spark = vectors.sparkSession
    stage = f"{new_work_root(spark, 'centroids')}/planes"
    integer_vectors(vectors, scale).write.parquet(stage)  # a quarter of the size, read in every round
    stored = spark.read.parquet(stage)
    centroids = first_centroids(stored, clusters, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved_centroids(stored, centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, planes in _plane_blocks(batches):
            cluster, distance = nearest(planes, centroids)
            columns = [batch["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    id_type = stored.schema["vec_id"].dataType.simpleString()
    return stored.mapInArrow(run, f"vec_id {id_type}, cluster int, distance long"), centroids


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cluster of every embedding among 16, with each cluster's and the whole
    clustering's summed distances and a digest of the centroid."""
    members, centroids = cluster_vectors(read_table(spark, sf_dir, "embeddings"))
    digests = [(k, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in enumerate(centroids.tolist())]
    named = spark.createDataFrame(digests, "cluster int, centroid_sha256 string")
    inertia = members.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    whole = inertia.agg(F.try_sum("cluster_inertia").alias("inertia"))
    summary = inertia.join(named, "cluster").crossJoin(whole)  # one row for each cluster
    return members.join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
