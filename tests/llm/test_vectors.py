"""Clusters and codes of vectors against brute-force versions, on made-up vectors with odd rows."""

from __future__ import annotations

import hashlib
import itertools
import math
import random

import numpy as np
import pytest

from bedcast.llm.centroids import candidates, cluster_vectors, hilbert_keys
from bedcast.llm.vector_codes import CoverTree, encode
from bedcast.llm.vectors import squared_distances

SCHEMA = "vec_id long, embedding array<float>, label string, cluster int, vector string"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(3)
    centres = [[rng.uniform(-1, 1) for _ in range(8)] for _ in range(6)]
    near = [[x + rng.gauss(0, 0.1) for x in rng.choice(centres)] for _ in range(300)]
    vectors = near + [near[0]] * 200 + [[0.0] * 8, [5000.0] + [0.0] * 7, None, [], [1.0] * 7, [1.0] * 7 + [None],
                                        [math.nan] * 8, [math.inf] + [0.0] * 7]
    ids = [*range(10, 10 + len(vectors) - 1), 10]
    return [(i, v, rng.choice(["a", "b", None]), 7, "x") for i, v in zip(ids, vectors, strict=True)]


def kept(rows: list[tuple]) -> list[tuple[int, np.ndarray]]:
    good = [r for r in rows if r[1] and len(r[1]) == 8 and all(x is not None and math.isfinite(x) for x in r[1])]
    return [(r[0], np.floor(np.array(r[1], np.float32).astype(float) * 1024).astype(np.int64)) for r in good]


def lloyd(points: np.ndarray, centres: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    for turn in range(rounds + 1):
        distances = np.square(points[:, None] - centres).sum(-1)
        found = distances.argmin(1)
        if turn < rounds:
            centres = np.array([points[found == c].sum(0) // (found == c).sum() if (found == c).any() else old
                                for c, old in enumerate(centres)])
    return found, distances.min(1), centres


def test_clusters_equal_a_plain_search(spark, rows):
    good = kept(rows)
    members, clusters = cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), k=5, rounds=4, width=8)
    first = sorted(good, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1].tolist()))[:5]
    found, distance, centres = lloyd(np.array([p for _, p in good]), np.array([p for _, p in first]), 4)
    assert sorted(map(tuple, members.collect())) == sorted(
        (i, int(c), int(d)) for (i, _), c, d in zip(good, found, distance, strict=True))
    assert {r.cluster: (r.inertia, r.centroid) for r in clusters.collect()} == {
        c: (distance[found == c].sum(), centre.tolist()) for c, centre in enumerate(centres)}


def test_codes_equal_a_plain_search(spark, rows):
    good = kept(rows)
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    coded, books = encode(frame, parts=4, entries=20, rounds=3, keep=("label",))
    points = np.array([p for _, p in good])
    first = np.array([p for _, p in sorted(good, key=lambda r: (r[0], r[1].tolist()))[:20]])
    want = [lloyd(points[:, a:a + 2], first[:, a:a + 2], 3) for a in range(0, 8, 2)]
    assert all((book == w[2]).all() for book, w in zip(books, want, strict=True))
    labels = {r[0]: r[2] for r in rows[:-1]}
    assert sorted((r.vec_id, r.codes, r.error, str(r.label)) for r in coded.collect()) == sorted(
        (i, [int(w[0][n]) for w in want], int(sum(w[1][n] for w in want)), str(labels[i])) for n, (i, _) in enumerate(good))


def test_tables_without_usable_vectors_give_no_rows(spark, rows):
    for part in ([], [r for r in rows if not r[1]]):
        frame = spark.createDataFrame(part, SCHEMA)
        members, clusters = cluster_vectors(frame)
        coded, books = encode(frame)
        assert members.count() == clusters.count() == coded.count() == 0
        assert [len(book) for book in books] == [0] * 4


def test_neighbours_on_the_curve_touch():
    for dims, bits in ((2, 3), (3, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dims)))
        keys = hilbert_keys(cells, bits)
        assert len(set(keys)) == len(cells)
        path = cells[np.argsort(keys)]
        assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_boxes_spare_only_centres_that_cannot_win():
    rng = np.random.default_rng(1)
    spared = 0
    for _ in range(50):
        points = rng.integers(-50, 50, 3) + rng.integers(-9, 9, (30, 3))
        centres = rng.integers(-60, 60, (9, 3))
        near = candidates(points.min(0), points.max(0), centres)
        assert set(squared_distances(points, centres).argmin(1)) <= set(near)
        spared += len(centres) - len(near)
    assert spared > 100


def test_cover_trees_assign_like_a_plain_search():
    rng = np.random.default_rng(2)
    for spread in (1, 30, 1 << 19):
        points = (rng.integers(-4, 4, (700, 3)) * 40 + rng.integers(0, 5, (700, 3))) * spread
        entries = np.vstack([points[:30], points[:3]])
        codes, n, sums = CoverTree.build(points).assign(entries)
        want = squared_distances(points, entries).argmin(1)
        assert (codes == want).all() and (n == np.bincount(want, minlength=len(entries))).all()
        assert all((sums[e] == points[want == e].sum(0)).all() for e in range(len(entries)))
