"""Hold-out experiments, planned runs with restart, and the manifest upsert."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

import pytest
from pyspark.sql import functions as F

from voyage.operators.upsert import upsert_by_key
from voyage.plans import experiments
from voyage.sources.tables import read_table


def test_keyed_experiment_learns(spark, sf001):
    r = experiments.keyed_experiment(spark, sf001).collect()[0]
    assert r["n_train"] + r["n_test"] >= 1500
    assert r["auc_score"] >= 0.72 and 0.5 < r["auc"] <= r["auc_score"] + 0.1


def test_passengers_experiment_split_share(spark, sf001):
    r = experiments.passengers_experiment(spark, sf001).collect()[0]
    assert abs(r["n_train"] / (r["n_train"] + r["n_test"]) - 0.7) <= 0.04
    assert r["auc_score"] >= 0.72 and r["auc"] >= 0.62


def test_single_generated_experiment_is_noise(spark, sf001):
    r = experiments.single_experiment(spark, sf001).collect()[0]
    n = r["n_train"] + r["n_test"]
    assert abs(r["n_train"] / n - 0.7) <= 4 * math.sqrt(0.21 / n)
    for v in (r["auc"], r["auc_score"]):
        assert abs(v - 0.5) <= 3 / math.sqrt(r["n_test"])


def test_repeated_experiments_are_separate_runs(spark, sf0001):
    rows = experiments.repeated_experiments(spark, sf0001, runs=3).collect()
    people = read_table(spark, sf0001, "passengers").select("PassengerId").distinct().count()
    assert [r["experiment"] for r in rows] == [1, 2, 3]
    assert all(r["n_train"] + r["n_test"] == people for r in rows)
    assert len({r["auc_score"] for r in rows}) == 3


def test_a_failed_run_stops_the_rest(spark, sf0001, monkeypatch):
    started, make = [], experiments._generated_input

    def failing(spark, made, csv_path, table):
        started.append(table)
        if len(started) == 2:
            raise ValueError("made-up failure")
        return make(spark, made, csv_path, table)

    monkeypatch.setattr(experiments, "_generated_input", failing)
    with pytest.raises(ValueError, match="made-up"):
        experiments.repeated_experiments(spark, sf0001, runs=20)
    assert len(started) == 2


def _plans(spark):
    # Made-up plan table: a seeded run, an unseeded one, one naming an unknown column.
    t = dt.datetime(2025, 12, 1)
    base = ["Pclass", "Sex", "Age", "SibSp", "Parch", "Fare"]
    rows = [
        (1, 1, 1, 11, 0.7, 0.3, "Survived", base, ["Sex"], t),
        (2, 1, 2, None, 0.7, 0.3, "Survived", base, ["Sex"], t),
        (3, 2, 1, 12, 7.0, 3.0, "Survived", base + ["Embarked", "Title", "FamilySize", "IsAlone", "Deck"],
         ["Sex", "Embarked", "Title", "Deck"], t),
        (4, 3, 1, 13, 0.8, 0.2, "Survived", base + ["Boat"], ["Sex"], t),
        (4, 3, 1, 13, 0.8, 0.2, "Survived", base + ["Boat"], ["Sex"], t),
    ]
    schema = ("run_id bigint, plan_id bigint, run_no int, split_salt bigint, train_weight double, "
              "test_weight double, label_col string, feature_cols array<string>, "
              "categorical_cols array<string>, created_at timestamp")
    return spark.createDataFrame(rows, schema)


def test_planned_runs_and_restart(spark, sf001):
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    people = read_table(spark, sf001, "passengers")
    first = {r["run_id"]: r for r in experiments.run_planned(spark, _plans(spark), people, state).collect()}
    assert set(first) == {1, 2, 3, 4}
    assert first[4]["status"] == "invalid" and first[4]["n_train"] is None
    for i in (1, 2, 3):
        assert first[i]["status"] == "ok" and first[i]["auc_score"] >= 0.72
        terms = {t["term"]: t["coefficient"] for t in first[i]["terms"]}
        assert terms["Pclass"] < 0
    again = {r["run_id"]: r for r in experiments.run_planned(spark, _plans(spark), people, state).collect()}
    # A restart skips recorded runs: the unseeded run keeps its drawn salt and result.
    assert again[2]["split_salt"] == first[2]["split_salt"] and again[2]["auc"] == first[2]["auc"]


def test_planned_runs_follow_their_input(spark, sf001):
    """Changed passengers, a changed plan and a removed run each give new results."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    people = read_table(spark, sf001, "passengers")
    plans = _plans(spark).where("run_id in (1, 4)")

    def results(people=None, plans=None):
        for name, table in (("passengers", people), ("run_plans", plans)):
            if table is not None:
                table.write.mode("overwrite").parquet(f"{root}/{name}.parquet")
        return {r["run_id"]: r for r in experiments.planned_experiments(spark, root).collect()}

    first = results(people, plans)
    assert results() == first
    half = results(people.where("PassengerId % 2 = 0"))
    assert half[1]["n_train"] < 0.7 * first[1]["n_train"]
    even = results(plans=plans.withColumn("train_weight", F.lit(0.3)))
    assert even[1]["n_train"] < 0.9 * half[1]["n_train"]
    assert results(plans=plans.where("run_id = 4")).keys() == {4}


def test_upsert_latest_record_wins(spark):
    # Made-up manifest and export records.
    cols = ("PassengerId bigint, Survived int, Pclass int, Name string, Sex string, Age double, "
            "SibSp int, Parch int, Ticket string, Fare double, Cabin string, Embarked string")
    table = spark.createDataFrame([
        (1, 1, 1, "A", "male", 30.0, 0, 0, "T1", 10.0, None, "S"),
        (1, 1, 1, "A", "male", 30.0, 0, 0, "T1", 10.0, None, "S"),
        (2, 0, 3, "B", "female", 20.0, 1, 0, "T2", 5.0, "C1", "Q"),
        (3, 0, 2, "C", "male", 40.0, 0, 0, "T3", 7.0, None, "S"),
        (3, 0, 2, "C", "male", 41.0, 0, 0, "T3", 7.0, None, "S"),
    ], cols)
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    full = ["PassengerId", "Survived", "Pclass", "Name", "Sex", "Age", "SibSp", "Parch",
            "Ticket", "Fare", "Cabin", "Embarked"]
    no_label = [c for c in full if c != "Survived"]
    recs = spark.createDataFrame([
        ("f1", 2, 1, 1, 1, "A", "male", 31.0, 0, 0, "T1", 10.0, None, "S", t1, full),
        ("f2", 5, 1, None, 1, "A2", "male", 32.0, 0, 0, "T1", 10.0, None, "S", t2, no_label),
        ("f2", 6, 3, None, 2, "C", "male", 42.0, 0, 0, "T3", 7.0, None, "S", t2, no_label),
        ("f2", 7, 9, None, 3, "N", "female", 5.0, 0, 1, "T9", 1.0, None, "C", t1, no_label),
    ], "source_file string, line_no bigint, " + cols + ", received_at timestamp, header_names array<string>")
    out = {(r["PassengerId"], r["origin"]): r for r in upsert_by_key(table, recs).collect()}
    assert len(out) == 4
    assert out[(1, "export")]["Name"] == "A2" and out[(1, "export")]["Survived"] == 1
    assert out[(3, "export")]["Age"] == 42.0 and out[(3, "export")]["Survived"] is None
    assert out[(9, "export")]["Survived"] is None
    assert out[(2, "manifest")]["updated_at"] is None
