"""Clustering vectors around centroids, with zone maps along a space-filling curve.

Vectors are sorted along a Hilbert curve through all their components and cut
into blocks, so near vectors share a block.  A block's smallest and largest
components form a box.  A centroid that is farther from the nearest point of the
box than another one is from its farthest point can't win any vector of the
block; only the others are compared with the vectors themselves.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedcast.llm.storage import staged
from bedcast.llm.vectors import means, squared_distances, sum_rows, sums_by_group, usable, whole_numbers

#: Bits of each component that place a vector on the curve.
CURVE_BITS = 4
BLOCK_VECTORS = 1024


def hilbert_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """Place on the Hilbert curve of each row of ``cells``, whole numbers below 2 ** bits; keys sort as bytes.

    Coordinates are turned and reflected from the highest bit down, as in
    Skilling's method, for all rows at once.
    """
    axes = cells.T.astype(np.uint32)
    zero = np.uint32(0)
    for low in [np.uint32((1 << b) - 1) for b in range(bits - 1, 0, -1)]:
        for axis in axes:
            set_ = axis & (low + np.uint32(1)) != 0
            swap = np.where(set_, zero, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(set_, low, swap)
            axis ^= swap
    axes = np.bitwise_xor.accumulate(axes, 0)
    turn = np.zeros(axes.shape[1], np.uint32)
    for low in [np.uint32((1 << b) - 1) for b in range(bits - 1, 0, -1)]:
        turn ^= np.where(axes[-1] & (low + np.uint32(1)) != 0, low, zero)
    axes ^= turn
    planes = [(axes >> np.uint32(b)) & np.uint32(1) for b in range(bits - 1, -1, -1)]
    return [row.tobytes() for row in np.packbits(np.concatenate(planes).T.astype(np.uint8), axis=1)]


def curve_blocks(vectors: DataFrame, width: int) -> DataFrame:
    """Blocks of neighbouring vectors: their ids and components, and the box around them."""
    component = [F.col("vector")[i] for i in range(width)]
    nothing = F.lit(0.0)
    box = vectors.agg(*[F.array(*[F.coalesce(f(c), nothing) for c in component]) for f in (F.min, F.max)]).first()
    low, high = (whole_numbers(np.array(side), width)[0] for side in box)
    cell = np.maximum((high - low + 1) / (1 << CURVE_BITS), 1)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = whole_numbers(batch.column("vector").flatten().to_numpy(zero_copy_only=False), width)
            cells = np.minimum((points - low) // cell, (1 << CURVE_BITS) - 1)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id"), "curve": pa.array(hilbert_keys(cells, CURVE_BITS), pa.binary()),
                "points": pa.array([p.tobytes() for p in points.astype("<i4")], pa.binary())})

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_VECTORS):
                part = batch.slice(first, BLOCK_VECTORS)
                raw = b"".join(part.column("points").to_pylist())
                points = np.frombuffer(raw, "<i4").reshape(-1, width)
                yield pa.RecordBatch.from_pydict({
                    "vec_ids": pa.array([part.column("vec_id")], pa.list_(pa.int64())),
                    "points": pa.array([raw], pa.binary()),
                    "low": pa.array([points.min(0)], pa.list_(pa.int64())),
                    "high": pa.array([points.max(0)], pa.list_(pa.int64()))})

    placed = vectors.mapInArrow(place, "vec_id long, curve binary, points binary")
    # Equal vectors have one place on the curve; their ids keep them from all going to one task.
    tie = F.xxhash64("vec_id")
    return (placed.repartitionByRange("curve", tie).sortWithinPartitions("curve", tie)
            .mapInArrow(cut, "vec_ids array<bigint>, points binary, low array<bigint>, high array<bigint>"))


def candidates(low: np.ndarray, high: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Numbers of the centres that can be nearest to a vector within the box from ``low`` to ``high``."""
    nearest = np.square(np.maximum(np.maximum(low - centres, centres - high), 0)).sum(1)
    farthest = np.square(np.maximum(np.abs(centres - low), np.abs(centres - high))).sum(1)
    return np.flatnonzero(nearest <= farthest.min())


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, width: int = 64,
                    seed: int = 3) -> tuple[DataFrame, DataFrame]:
    """k-means: each vector's cluster, and the clusters.

    ``vectors`` has vec_id and embedding; vectors that are null, have another
    ``width`` or a null or non-finite component are left out.  Components count as
    whole steps of 1/1024.  The first centroids are the k vectors whose ids hash
    lowest with ``seed`` (rows that repeat an id: by their components).  Each of
    ``rounds`` assigns every vector to the nearest centroid, the first of equally
    near ones, and replaces centroids by the mean of their vectors, rounded down;
    one without vectors stays.  With fewer than k vectors there are fewer
    clusters.  Other columns are ignored.

    Returns (vec_id, cluster, distance) and (cluster, inertia, centroid);
    distances are squared, and a cluster's inertia is their sum.
    """
    kept = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                           F.col("embedding").cast("array<double>").alias("vector"))
            .where((F.size("vector") == width) & usable(F.col("vector"))))
    # k rows, whatever the number of vectors.
    chosen = kept.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256), "vector").limit(k)
    centres = whole_numbers(np.array([row.vector for row in chosen.collect()], float), width)
    blocks = staged(curve_blocks(kept, width), "curve-blocks")

    def nearest(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            for row in range(batch.num_rows):
                points = np.frombuffer(batch.column("points")[row].as_buffer(), "<i4").reshape(-1, width).astype(np.int64)
                low, high = (batch.column(side)[row].values.to_numpy() for side in ("low", "high"))
                near = candidates(low, high, centres)
                distances = squared_distances(points, centres[near])
                best = distances.argmin(1)
                yield batch.column("vec_ids")[row].values, points, near[best], distances[np.arange(len(best)), best]

    def task_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = np.zeros(len(centres), np.int64), np.zeros(centres.shape, np.int64)
        for _, points, cluster, _ in nearest(batches):
            more = sums_by_group(points, cluster, len(centres))
            n, sums = n + more[0], sums + more[1]
        yield pa.RecordBatch.from_pydict(sum_rows(n, sums))

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for vec_ids, _, cluster, distance in nearest(batches):
            yield pa.RecordBatch.from_pydict({"vec_id": vec_ids, "cluster": pa.array(cluster, pa.int32()),
                                              "distance": pa.array(distance, pa.int64())})

    for _ in range(rounds):
        moved = centres.copy()
        for (number,), centre in means(blocks.mapInArrow(task_sums, "number int, n long, sums array<bigint>"),
                                       ["number"], width).items():
            moved[number] = centre
        if (moved == centres).all():
            break
        centres = moved
    members = staged(blocks.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clustered")
    final = vectors.sparkSession.createDataFrame(list(enumerate(centres.tolist())), "cluster int, centroid array<bigint>")
    inertia = members.groupBy("cluster").agg(F.sum("distance").alias("inertia"))
    return members, final.join(inertia, "cluster", "left").select("cluster", F.coalesce("inertia", F.lit(0)).alias("inertia"),
                                                                  "centroid")
