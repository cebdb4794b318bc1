"""Short codes for vectors: each part of a vector becomes the number of the nearest entry in that part's codebook.

The codebooks are fitted by Lloyd's rounds over cover trees.  Every block of
vectors has one tree for each part.  A node covers all points within its radius;
if its centre is nearer to one entry than to any other by more than twice the
radius, the triangle inequality gives that entry to the whole subtree, whose sum
is a difference of two cumulative sums.  Only where no node is clear are points
compared with the entries one by one.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedcast.llm.storage import staged
from bedcast.llm.vectors import means, squared_distances, sum_rows, sums_by_group, usable, whole_numbers

#: Vectors of one block, and the points of it that become centres of nodes.
BLOCK_VECTORS, TREE_CENTRES = 4096, 128


class CoverTree:
    """Points in tree order and the nodes of all levels, from the root down.

    The centres of a level lie more than half the distance of the level above
    apart, and each is a centre of all levels below it.
    """

    def __init__(self, order: np.ndarray, points: np.ndarray, level: np.ndarray, start: np.ndarray,
                 centre: np.ndarray, radius: np.ndarray):
        self.order, self.points = order, points.astype(np.int64)
        self.level, self.start, self.centre, self.radius = level, start, centre, radius

    @classmethod
    def build(cls, points: np.ndarray) -> CoverTree:
        # The point farthest from all centres is the next one, so centres come in order of their distance.
        chosen, gaps = [0], [0]
        near, owner = squared_distances(points, points[:1])[:, 0], np.zeros(len(points), np.int64)
        while len(chosen) < TREE_CENTRES and near.max() > 0:
            chosen.append(int(near.argmax()))
            gaps.append(int(near[chosen[-1]]))
            distance = squared_distances(points, points[chosen[-1:]])[:, 0]
            owner[distance < near] = len(chosen) - 1
            near = np.minimum(near, distance)
        levels = np.zeros(len(chosen), np.int64)
        levels[1:] = 1 + np.floor(np.log2(gaps[1] / np.array(gaps[1:])) / 2) if len(chosen) > 1 else 0
        between = squared_distances(points[chosen], points[chosen])
        ancestors = [owner]
        for level in range(levels.max(), 0, -1):
            above = np.flatnonzero(levels < level)
            up = np.where(levels < level, np.arange(len(chosen)), above[between[:, above].argmin(1)])
            ancestors.append(up[ancestors[-1]])
        order = np.lexsort(ancestors)
        place, points, nodes = np.argsort(order), points[order], []
        for level, owner in enumerate(reversed(ancestors)):
            owner = owner[order]
            start = np.flatnonzero(np.diff(owner, prepend=-1))
            centre = place[np.array(chosen)[owner]]
            radius = np.sqrt(np.maximum.reduceat(np.square(points - points[centre]).sum(1), start))
            nodes.append((np.full(len(start), level), start, centre[start], radius))
        return cls(order, points, *map(np.concatenate, zip(*nodes, strict=True)))

    def assign(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each point's entry in the original order, and number and sum of the points of every entry."""
        # Of equal entries only the first can be chosen.
        distinct = np.sort(np.unique(entries, axis=0, return_index=True)[1])
        n_points, own = len(self.points), entries[distinct]
        found = np.full(n_points, -1)
        running = np.vstack([np.zeros((1, self.points.shape[1]), np.int64), np.cumsum(self.points, 0)])
        n, sums = np.zeros(len(own), np.int64), np.zeros(own.shape, np.int64)
        for level in range(self.level.max() + 1):
            nodes = self.level == level
            start, centre, radius = self.start[nodes], self.centre[nodes], self.radius[nodes]
            end = np.append(start[1:], n_points)
            open_ = found[start] < 0
            start, end, centre, radius = start[open_], end[open_], centre[open_], radius[open_]
            if not len(start):
                break
            distances = np.sqrt(squared_distances(self.points[centre], own))
            best = distances.argmin(1)
            first = distances[np.arange(len(best)), best]
            distances[np.arange(len(best)), best] = np.inf
            # The small allowance covers rounding of the roots; equally near entries always descend.
            clear = distances.min(1) - first > 2 * radius + 1e-6 * (1 + first)
            start, end, best = start[clear], end[clear], best[clear]
            sizes = end - start
            within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            found[within + np.repeat(start, sizes)] = np.repeat(best, sizes)
            np.add.at(n, best, sizes)
            np.add.at(sums, best, running[end] - running[start])
        rest = np.flatnonzero(found < 0)
        if len(rest):
            found[rest] = squared_distances(self.points[rest], own).argmin(1)
            more = sums_by_group(self.points[rest], found[rest], len(own))
            n, sums = n + more[0], sums + more[1]
        codes = np.empty(n_points, np.int64)
        codes[self.order] = distinct[found]
        all_n, all_sums = np.zeros(len(entries), np.int64), np.zeros(entries.shape, np.int64)
        all_n[distinct], all_sums[distinct] = n, sums
        return codes, all_n, all_sums


def encode(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4,
           keep: tuple[str, ...] = ()) -> tuple[DataFrame, list[np.ndarray]]:
    """Fit one codebook for each part of the vectors and encode them.

    ``vectors`` has vec_id and embedding.  Left out are vectors that are null or
    empty, have a null or non-finite component, or another length than the kept
    vector with the smallest id.  Components count as whole steps of 1/1024.  A
    codebook begins with that part of the vectors with the smallest ids (rows that
    repeat an id: by their components); fewer vectors give fewer entries.  Each round assigns every part to
    the nearest entry, the first of equally near ones, and replaces entries by
    the mean of their parts, rounded down; unused ones stay.

    Returns (vec_id, codes, error and the columns in ``keep``) and the codebooks;
    ``error`` is the squared distance between a vector and what its codes stand for.
    """
    columns = ["vec_id", *keep]
    kept = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), *keep,
                           F.col("embedding").cast("array<double>").alias("vector")).where(usable(F.col("vector"))))
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select(F.size("vector")).first()
    width = first[0] if first else parts
    kept = kept.where(F.size("vector") == width)
    # As many rows as a codebook has entries.
    start = kept.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select("vector").limit(entries).collect()
    cuts = [i * width // parts for i in range(parts + 1)]
    spans = [slice(a, b) for a, b in zip(cuts, cuts[1:], strict=False)]
    seeds = whole_numbers(np.array([row.vector for row in start], float), width)
    books = [seeds[:, span] for span in spans]

    def grow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, BLOCK_VECTORS):
                block = batch.slice(begin, BLOCK_VECTORS)
                points = whole_numbers(block.column("vector").flatten().to_numpy(zero_copy_only=False), width)
                file, arrays = io.BytesIO(), {}
                for part, span in enumerate(spans):
                    arrays |= {f"{name}{part}": value for name, value in vars(CoverTree.build(points[:, span])).items()}
                np.savez(file, **arrays)
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, block.num_rows], pa.int32()), block.column(c)) for c in columns]
                    + [pa.array([file.getvalue()], pa.binary())], [*columns, "trees"])

    types = {c: kept.schema[c].dataType.simpleString() for c in columns}
    trees = staged(kept.mapInArrow(grow, ", ".join(f"`{c}` array<{t}>" for c, t in types.items()) + ", trees binary"), "trees")

    def load(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[CoverTree]]]:
        for batch in batches:
            for row in range(batch.num_rows):
                arrays = np.load(io.BytesIO(batch.column("trees")[row].as_py()))
                names = ("order", "points", "level", "start", "centre", "radius")
                yield batch.slice(row, 1), [CoverTree(*(arrays[f"{n}{part}"] for n in names)) for part in range(parts)]

    def task_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [[np.zeros(len(book), np.int64), np.zeros(book.shape, np.int64)] for book in books]
        for _, grown in load(batches):
            for total, tree, book in zip(totals, grown, books, strict=True):
                _, n, sums = tree.assign(book)
                total[0] += n
                total[1] += sums
        for part, (n, sums) in enumerate(totals):
            rows = sum_rows(n, sums)
            yield pa.RecordBatch.from_pydict({"part": pa.array([part] * len(rows["n"]), pa.int32())} | rows)

    def final(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, grown in load(batches):
            codes = np.stack([tree.assign(book)[0] for tree, book in zip(grown, books, strict=True)], 1)
            error = np.zeros(len(codes), np.int64)
            for part, (tree, book) in enumerate(zip(grown, books, strict=True)):
                error[tree.order] += np.square(tree.points - book[codes[tree.order, part]]).sum(1)
            yield pa.RecordBatch.from_arrays(
                [row.column(c)[0].values for c in columns]
                + [pa.array(list(codes), pa.list_(pa.int32())), pa.array(error, pa.int64())], [*columns, "codes", "error"])

    for _ in range(rounds):
        moved = [book.copy() for book in books]
        found = trees.mapInArrow(task_sums, "part int, number int, n long, sums array<bigint>")
        for (part, number), entry in means(found, ["part", "number"], width).items():
            moved[part][number] = entry[:moved[part].shape[1]]
        if all((a == b).all() for a, b in zip(moved, books, strict=True)):
            break
        books = moved
    schema = ", ".join(f"`{c}` {t}" for c, t in types.items()) + ", codes array<int>, error long"
    return trees.mapInArrow(final, schema), books
