import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from adoptly.operators import neighbors


def brute_neighbors(points, k):
    out = {}
    for pid, (lab, x) in points.items():
        cands = [(math.dist(x, y), qid) for qid, (l2, y) in points.items() if l2 == lab and qid != pid]
        out[pid] = [q for _, q in sorted(cands)[:k]]
    return out


@pytest.mark.parametrize("cell_rows", [3, 2048])
def test_neighbors_match_brute_force(spark, cell_rows):
    rng = np.random.default_rng(5)
    points = {}
    for i in range(60):
        # Small integer grid: many exact ties and some duplicate points.
        points[f"p{i:02d}"] = (int(i % 3), [float(v) for v in rng.integers(0, 4, 3)])
    points["solo"] = (9, [1.0, 1.0, 1.0])
    df = spark.createDataFrame([(k, v[0], v[1]) for k, v in points.items()], "PetID string, label int, x array<double>")
    got = neighbors.nearest_neighbors(df, "PetID", "x", ["label"], 4, cell_rows).collect()
    by_id = {}
    for r in sorted(got, key=lambda r: (r.PetID, r.rank)):
        by_id.setdefault(r.PetID, []).append(r.neighbor)
    want = brute_neighbors(points, 4)
    assert {k: v for k, v in want.items() if v} == by_id


def test_exact_block_distances_resolve_ties():
    q = np.array([[1e8, 0.0], [0.0, 0.0]])
    c = np.array([[1e8 + 1, 0.0], [1e8 - 1, 0.0], [0.0, 3.0], [0.0, 3.0]])
    d = neighbors.exact_block_distances(q, c, 2)
    assert d[0, 0] == d[0, 1] == 1.0
    assert d[1, 2] == d[1, 3] == 3.0


def test_repeated_points_and_unusable_vectors(spark):
    rows = [(f"r{i:03d}", 0, [1.0, 2.0]) for i in range(40)] + [("far", 0, [9.0, 2.0]), ("none", 0, None),
            ("nan", 0, [float("nan"), 1.0]), ("gap", 0, [None, 1.0]), ("r000", 0, [1.0, 2.0])]
    df = spark.createDataFrame(rows, "PetID string, label int, x array<double>").dropDuplicates()
    got = {}
    for r in neighbors.nearest_neighbors(df, "PetID", "x", ["label"], 3).orderBy("PetID", "rank").collect():
        got.setdefault(r.PetID, []).append((r.neighbor, r.distance))
    assert len(got) == 41
    assert got["r000"] == [("r001", 0.0), ("r002", 0.0), ("r003", 0.0)]
    assert got["r020"] == [("r000", 0.0), ("r001", 0.0), ("r002", 0.0)]
    assert got["far"] == [("r000", 8.0), ("r001", 8.0), ("r002", 8.0)]
    assert neighbors.nearest_neighbors(df.limit(0), "PetID", "x", ["label"], 3).count() == 0


def test_compared_pairs_grow_far_slower_than_the_square(spark):
    def pairs(n):
        rng = np.random.default_rng(n)
        df = spark.createDataFrame([(str(i), 0, x.tolist()) for i, x in enumerate(rng.normal(size=(n, 3)))],
                                   "PetID string, label int, x array<double>")
        row = neighbors.compared_pairs(df, "PetID", "x", ["label"], 5, cell_rows=64).first()
        assert row.points == n
        return row.pairs

    few, many = pairs(1000), pairs(8000)
    assert many < 16 * few < 64 * few / 2 and many < 8000 * 8000 / 20
