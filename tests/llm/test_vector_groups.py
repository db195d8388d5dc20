"""Vector groups against all pairs, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import types as T

from voyage.llm import vector_groups
from voyage.llm.vector_groups import CoverTree, counted, near_groups

SCHEMA = T.StructType().add("vec_id", "long").add("embedding", T.ArrayType(T.FloatType())).add("label", "integer").add("n_links", "string")


def expected(rows, cosine=0.98):
    """Links and components from the full matrix."""
    vectors = []
    for _, x, label, _ in rows:
        fine = x is not None and label is not None and len(x) and None not in x and np.isfinite(x).all() and np.any(x)
        vectors.append(np.array(x, float) / np.linalg.norm(np.array(x, float)) if fine else None)
    size = len(rows)
    near = np.zeros((size, size), bool)
    for i in range(size):
        for j in range(size):
            if i != j and vectors[i] is not None and vectors[j] is not None and rows[i][2] == rows[j][2]:
                near[i, j] = vectors[i] @ vectors[j] >= cosine
    root = np.arange(size)
    for _ in range(size):
        root = np.array([min([root[i], *root[near[i]]]) for i in range(size)])
    ids = np.array([r[0] for r in rows])
    least = {r: ids[root == r].min() for r in set(root)}
    return sorted((r[0], int(near[i].sum()), int(least[root[i]])) for i, r in enumerate(rows))


def made_up(n=300, dims=8, seed=3):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, dims))
    x = centres[rng.integers(0, 12, n)] + rng.normal(size=(n, dims)) * rng.choice([0, 0.03, 0.1, 0.5], n)[:, None]
    rows = [(i, [float(np.float32(v)) for v in x[i]], int(rng.integers(0, 3)), "kept aside") for i in range(n)]
    return rows + [(1000, None, 1, ""), (1001, [0.0] * dims, 1, ""), (1002, [float("nan")] * dims, 1, ""), (1003, [None] * dims, 1, ""), (1004, rows[0][1], None, ""), rows[5], rows[5]]


@pytest.mark.parametrize("slice_rows", [8192, 20])
def test_equals_all_pairs(spark, monkeypatch, slice_rows):
    """Also where cells and slices have to be cut."""
    monkeypatch.setattr(vector_groups, "SLICE_ROWS", slice_rows)
    rows = made_up()
    found = near_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["vec_id"], r["n_links"], r["component_id"]) for r in found) == expected(rows)
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found)


def test_empty_table(spark):
    assert near_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_cover_tree_covers_and_keeps_all_points():
    points = np.random.default_rng(1).normal(size=(500, 6))
    points /= np.linalg.norm(points, axis=1)[:, None]
    points[100:150] = points[0]
    tree = CoverTree(points)
    leaves = [m for m, parts in zip(tree.members, tree.parts, strict=True) if parts is None]
    assert sorted(np.concatenate(leaves)) == list(range(500))
    for centre, radius, members in zip(tree.centre, tree.radius, tree.members, strict=True):
        assert np.linalg.norm(points[members] - points[centre], axis=1).max() <= radius + 1e-12


def test_distant_vectors_have_no_links():
    x = np.random.default_rng(2).normal(size=(4000, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    _, n, _ = counted([(i, True, True, v, 1) for i, v in enumerate(x)], True, 0.98)
    assert n.sum() == 0


def test_many_copies_are_compared_once(spark, monkeypatch):
    """3,000 equal vectors beside one near and one distant vector; labels of a type of their own."""
    monkeypatch.setattr(vector_groups, "SLICE_ROWS", 50)
    rows = [(i, [1.0, 0.0]) for i in range(3000)] + [(3000, [1.0, 0.05]), (3001, [0.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "cast(1 as smallint) as label")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_groups(df).collect()}
    assert {found[i] for i in range(3001)} == {(3000, 0)} and found[3001] == (0, 3001)
