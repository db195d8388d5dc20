"""Runs fitted together against a plain fit of each run alone."""

from __future__ import annotations

import hashlib
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from voyage.operators.model import FeatureSpec
from voyage.plans import experiments, passengers


def plain_fit(rows: pd.DataFrame, label: str, features: list[str], categorical: list[str]) -> dict[str, float | None]:
    """Terms by a fit of one run on its own: drop one-label categories, then minimise over a full-rank basis."""
    found: dict[str, float | None] = {}
    left = rows
    while True:
        bad = [(c, v) for c in categorical for v in sorted(set(rows[c])) if f"{c}={v}" not in found and left[left[c] == v][label].nunique() < 2]
        if not bad:
            break
        for c, v in bad:
            found[f"{c}={v}"] = None
            left = left[left[c] != v]
    names, columns = ["intercept"], [np.ones(len(left))]
    for f in features:
        if f in categorical:
            counts = left[f].value_counts()
            order = sorted(counts.index, key=lambda v: (-counts[v], v))
            new = [(f"{f}={v}", (left[f] == v).to_numpy(float)) for v in order[:-1]]
        else:
            new = [(f, left[f].to_numpy(float))]
        for name, column in new:
            basis = np.column_stack(columns)
            rest = column - basis @ np.linalg.lstsq(basis, column, rcond=None)[0]
            if np.abs(rest).max() < 1e-7 * max(1, np.abs(column).max()):
                found[name] = 0.0
            else:
                names.append(name)
                columns.append(column)
    x, y = np.column_stack(columns), left[label].to_numpy(float)
    scale = np.abs(x).max(axis=0)
    x, w = x / scale, np.zeros(len(names))
    for _ in range(40):
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.lstsq((x * (p * (1 - p))[:, None]).T @ x, x.T @ (y - p), rcond=None)[0]
    return found | dict(zip(names, w / scale, strict=True))


def assert_close(got: dict, want: dict) -> None:
    assert set(got) == set(want)
    for term, value in want.items():
        assert got[term] == (None if value is None else pytest.approx(value, rel=1e-3, abs=1e-5)), term


def test_planned_run_coefficients(spark, sf001):
    """Every fifth run against the plain fit, with the split recomputed in Python."""
    found = experiments.planned_run_coefficients(spark, sf001).toPandas()
    rows = passengers.model_rows(spark, sf001).toPandas()
    runs = {r["run_id"]: r for r in spark.read.parquet(f"{sf001}/run_plans.parquet").collect()}
    seeded = {i for i, r in runs.items() if r["split_salt"] is not None and "Boat" not in r["feature_cols"]}
    assert set(found["run_id"]) == seeded
    for run_id in sorted(seeded)[::5]:
        run = runs[run_id]
        share = run["train_weight"] / (run["train_weight"] + run["test_weight"])
        draw = rows["PassengerId"].map(lambda k: int(hashlib.md5(f"split{run['split_salt']}:{k}".encode()).hexdigest()[:8], 16))
        train = rows[draw / 2**32 < share]
        own = found[found["run_id"] == run_id]
        assert set(own["n_train"]) == {len(train)}
        got = {t: None if np.isnan(c) else c for t, c in zip(own["term"], own["coefficient"], strict=True)}
        assert_close(got, plain_fit(train, run["label_col"], list(run["feature_cols"]), list(run["categorical_cols"])))


@pytest.fixture(scope="module")
def made_up(spark):
    """Rows made up so that category c has one label, d only occurs with c, and z = 2 x + 1."""
    rng = np.random.default_rng(5)
    x, kind = rng.integers(0, 5, 600).astype(float), rng.choice(["a", "b", "e"], 600)
    y = (rng.random(600) < 1 / (1 + np.exp(1 - 0.5 * x))).astype(int)
    frame = pd.DataFrame({"x": x, "z": 2 * x + 1, "kind": kind, "other": "u", "y": y})
    frame.loc[frame.index % 2 == 0, "other"] = "v"
    frame.loc[:9, "kind"], frame.loc[:9, "y"] = "c", 1
    frame.loc[:4, "other"] = "d"
    frame["key"] = range(600)
    frame["no"] = 0
    return frame
