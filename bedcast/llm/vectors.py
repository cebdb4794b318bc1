"""Vectors as whole numbers: sums and distances are exact, however Spark groups the rows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Steps in one unit of a component.
STEPS = 1024
#: Larger components count as this many steps, so that distances of up to 64 components fit 64 bits.
LARGEST = 1 << 27
#: Up to this size, products of components are exact as floating-point numbers too.
_EXACT = 1 << 21


def usable(vector: Column) -> Column:
    """Whether a vector is there, has components, and all of them are finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def whole_numbers(values: np.ndarray, width: int) -> np.ndarray:
    """One row for each vector of ``width`` components, rounded down to whole steps."""
    steps = np.floor(values.astype(np.float64) * STEPS)
    return np.clip(steps, -LARGEST, LARGEST).astype(np.int64).reshape(-1, width)


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every centre."""
    if max(np.abs(points).max(initial=0), np.abs(centres).max(initial=0)) < _EXACT:
        a, b = points.astype(np.float64), centres.astype(np.float64)
        return ((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)).astype(np.int64)
    return np.stack([np.square(points - centre).sum(1) for centre in centres], 1)


def sums_by_group(points: np.ndarray, groups: np.ndarray, n_groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of points and sum of each component for every group."""
    n, sums = np.bincount(groups, minlength=n_groups), np.zeros((n_groups, points.shape[1]), np.int64)
    if len(points):
        order = np.argsort(groups, kind="stable")
        sums[n > 0] = np.add.reduceat(points[order], (np.cumsum(n) - n)[n > 0])
    return n, sums


def sum_rows(n: np.ndarray, sums: np.ndarray) -> dict[str, pa.Array]:
    """``number``, ``n`` and ``sums`` of the groups that have points, as ``means`` expects them."""
    full = np.flatnonzero(n)
    return {"number": pa.array(full, pa.int32()), "n": pa.array(n[full], pa.int64()),
            "sums": pa.array(list(sums[full]), pa.list_(pa.int64()))}


def means(parts: DataFrame, keys: Sequence[str], width: int) -> dict[tuple, np.ndarray]:
    """Mean vector, rounded down, of each group; ``parts`` has the sums of every task.

    There are as many groups as centres, whatever the number of vectors.  Sums of
    fewer than ``width`` components are filled up with zeros.
    """
    sums = [F.sum(F.coalesce(F.get("sums", F.lit(i)), F.lit(0))) for i in range(width)]
    totals = parts.groupBy(*keys).agg(F.sum("n").alias("n"), F.array(*sums).alias("sums"))
    return {tuple(row[k] for k in keys): np.array(row.sums, np.int64) // row.n for row in totals.collect()}
