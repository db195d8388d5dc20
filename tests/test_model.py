"""The fitted model against a brute-force Newton solution of the same likelihood."""

from __future__ import annotations

import numpy as np
import pytest
from voyage.plans import passengers


def newton_logistic(X: np.ndarray, y: np.ndarray, iters: int = 50) -> np.ndarray:
    """Maximum-likelihood logistic regression (intercept first) by Newton's method."""
    A = np.column_stack([np.ones(len(X)), X])
    scale = A.std(axis=0)
    scale[0] = 1.0
    Z = A / scale
    w = np.zeros(Z.shape[1])
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-(Z @ w)))
        g = Z.T @ (y - p)
        H = (Z * (p * (1 - p))[:, None]).T @ Z
        step = np.linalg.solve(H, g)
        w += step
        if np.max(np.abs(step)) < 1e-13:
            break
    return w / scale


@pytest.fixture(scope="module")
def usable(spark, sf001):
    rows = passengers.model_rows(spark, sf001).toPandas()
    return rows


def _design(rows):
    male_count = (rows["Sex"] == "male").sum()
    female_count = (rows["Sex"] == "female").sum()
    level = "male" if male_count > female_count else "female"
    X = np.column_stack([
        rows["Pclass"], (rows["Sex"] == level).astype(float), rows["Age"],
        rows["SibSp"], rows["Parch"], rows["Fare"],
    ]).astype(float)
    names = ["intercept", "Pclass", f"Sex={level}", "Age", "SibSp", "Parch", "Fare"]
    return X, rows["Survived"].to_numpy(dtype=float), names


def test_logistic_fit_is_the_optimum(spark, sf001, usable):
    X, y, names = _design(usable)
    want = dict(zip(names, newton_logistic(X, y)))
    got = {r["term"]: r["coefficient"] for r in passengers.logistic_fit(spark, sf001).collect()}
    assert set(got) == set(want)
    for term, value in want.items():
        assert abs(got[term] - value) <= max(1e-3 * abs(value), 1e-5), term
    assert got["Pclass"] < 0 and got["Sex=male"] < 0


def test_logistic_fit_counts_rows(spark, sf001, usable):
    n = {r["n_rows"] for r in passengers.logistic_fit(spark, sf001).collect()}
    assert n == {len(usable)}


def test_score_matches_optimum(spark, sf001, usable):
    X, y, names = _design(usable)
    w = newton_logistic(X, y)
    margin = np.column_stack([np.ones(len(X)), X]) @ w
    want = sorted(zip(usable["PassengerId"], np.round(1 / (1 + np.exp(-margin)), 6)))
    got_rows = passengers.score(spark, sf001).collect()
    got = sorted((r["PassengerId"], round(r["probability"], 6)) for r in got_rows)
    assert len(got) == len(want)
    for (ga, gp), (wa, wp) in zip(got, want):
        assert ga == wa and abs(gp - wp) <= 1e-3 * max(wp, 1e-9) + 1e-6
    for r in got_rows:
        assert r["prediction"] == (1.0 if r["probability"] > 0.5 else 0.0)


def test_unlabeled_predictions_only_unlabeled(spark, sf001, usable):
    rows = passengers.unlabeled_predictions(spark, sf001).collect()
    ids = {r["PassengerId"] for r in rows}
    people = spark.read.parquet(f"{sf001}/passengers.parquet")
    unlabeled = {r["PassengerId"] for r in people.where("Survived IS NULL").select("PassengerId").collect()}
    assert ids and ids <= unlabeled
    X, y, names = _design(usable)
    w = dict(zip(names, newton_logistic(X, y)))
    inputs = people.where("Survived IS NULL").toPandas()
    inputs["Sex"] = inputs["Sex"].str.strip().str.lower()
    want = set()
    for p in inputs.to_dict("records"):
        terms = [p.get(t, float("Sex=" + str(p["Sex"]) == t)) for t in names[1:]]
        margin = w["intercept"] + sum(w[t] * v for t, v in zip(names[1:], terms))
        want.add((p["PassengerId"], round(float(1 / (1 + np.exp(-margin))), 4)))
    near = {(i, round(p + d, 4)) for i, p in want for d in (-1e-4, 0, 1e-4)}
    assert {(r["PassengerId"], round(r["probability"], 4)) for r in rows} <= near


def test_one_hot_single_category_fails(spark):
    from voyage.operators import encode

    df = spark.createDataFrame([("a",), ("a",)], "k string")
    with pytest.raises(Exception):
        encode.one_hot(df, "k", "i", "v").collect()


def test_one_hot_last_category_is_zeros(spark):
    from voyage.operators import encode

    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "k string")
    got = {r["k"]: (r["i"], r["v"]) for r in encode.one_hot(df, "k", "i", "v", keep=["k"]).collect()}
    assert got == {"c": (0.0, [1.0, 0.0]), "a": (1.0, [0.0, 1.0]), "b": (2.0, [0.0, 0.0])}
