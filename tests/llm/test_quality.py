"""The quality discriminant: its formula, held-out accuracy and odd rows, on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from voyage.llm import quality


def made_up(n=600):
    """Prose with label 1, and shouted, repeated junk with label 0."""
    rng = random.Random(8)
    rows = []
    for i in range(n):
        words = ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(rng.randrange(20, 90))]
        good = rng.random() < 0.6
        text = " ".join(words) + "." if good else " ".join(w.upper() + "!!!" for w in words[:6] * 5)
        rows.append((i, text, int(good)))
    return rows


def test_held_out_accuracy(spark):
    rows = made_up()
    docs = spark.createDataFrame(rows, "doc_id long, text string, answer int")
    model = quality.fit(docs.drop("answer"), docs.selectExpr("doc_id", "answer quality"))
    held = quality.scored(docs.where(quality.held_out("doc_id")), model, "found").collect()
    assert len(held) > 100
    assert np.mean([(r["found"]["score"] >= 0.5) == (r["answer"] == 1) for r in held]) > 0.97


def test_labels_of_held_out_rows_are_not_used(spark):
    docs = spark.createDataFrame(made_up(), "doc_id long, text string, quality int")
    turned = docs.selectExpr("doc_id", "quality").withColumn("quality", quality.F.when(quality.held_out("doc_id"), 1 - docs["quality"]).otherwise(docs["quality"]))
    one, two = (quality.fit(docs.drop("quality"), labels) for labels in (docs.select("doc_id", "quality"), turned))
    assert one.share == two.share
    assert np.allclose(one.means, two.means)
    assert np.allclose(one.factors, two.factors)


def test_score_is_the_gap_of_log_densities():
    rng = np.random.default_rng(1)
    x = [rng.normal(k, 1 + k, (200, 3)) for k in (0, 1)]
    model = quality.fitted(np.array([200.0, 200.0]), np.array([v.sum(axis=0) for v in x]), np.array([v.T @ v for v in x]), common=0, sphere=0)
    points = rng.normal(0, 2, (20, 3))

    def density(v):
        gap, cov = points - v.mean(axis=0), np.cov(v.T, bias=True) + 1e-6 * np.eye(3)
        return -0.5 * (np.log(np.linalg.det(cov)) + np.einsum("ij,jk,ik->i", gap, np.linalg.inv(cov), gap))

    assert np.allclose(model.score(points), 1 / (1 + np.exp(density(x[0]) - density(x[1]))))


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, None), (77, 0), (2, 5)], [(1, 0), (1, 1), (2, 1), (2, 1)]])
def test_odd_rows_and_few_labels(spark, labels):
    texts = [(1, "some words"), (2, None), (3, ""), (3, ""), (None, "x" * 300_000), (5, "\n\n")]
    docs = spark.createDataFrame([(*t, "kept") for t in texts], "doc_id long, text string, found string")
    model = quality.fit(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    scores = [r["score_"]["score"] for r in quality.scored(docs, model, "score_").collect()]
    assert len(scores) == len(texts)
    assert all(0 <= s <= 1 for s in scores)
    assert quality.good_only(docs, spark.createDataFrame(labels, "doc_id long, quality int")).columns == docs.columns
