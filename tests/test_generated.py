"""Generated rows, CSV round trips and hash splits: domains, laws and reproducibility."""

from __future__ import annotations

import math
import tempfile

from pyspark.sql import functions as F

from conftest import rows_of_spark
from voyage.plans import generated, passengers


def test_synthetic_domains_and_shares(spark, sf001):
    df = generated.synthetic_table(spark, sf001, seed=3).toPandas()
    ids = spark.read.parquet(f"{sf001}/passengers.parquet").select("PassengerId").distinct().count()
    n = len(df)
    assert n == ids and df["PassengerId"].is_unique
    assert df.isna().sum().sum() == 0
    for col, values in (("Survived", [0, 1]), ("Pclass", [1, 2, 3]), ("Sex", ["male", "female"]),
                        ("Embarked", ["S", "C", "Q"]), ("Cabin", list("ABCDEFG")),
                        ("SibSp", [1, 2, 3, 4, 5]), ("Parch", [1, 2, 3, 4, 5])):
        shares = df[col].value_counts(normalize=True)
        assert set(shares.index) <= set(values)
        for v in values:
            assert abs(shares.get(v, 0.0) - 1 / len(values)) <= 3 / math.sqrt(n), (col, v)
    assert df["Age"].between(1, 89).all() and df["Fare"].between(10, 1000).all()
    assert abs(df["Age"].mean() - 45) <= 3 * (88 / math.sqrt(12)) / math.sqrt(n)
    assert abs(df["Fare"].mean() - 505) <= 3 * (990 / math.sqrt(12)) / math.sqrt(n)
    assert df["Ticket"].str.fullmatch(r"[A-Z0-9]{8}").all()
    assert df["Name"].str.fullmatch(r"\S+ [A-Z]\. \S+").all()
    assert not df["Name"].str.contains(r"Mr\.|Mrs\.|Miss\.").any()


def test_csv_sink_round_trip(spark, sf001):
    got = rows_of_spark(generated.csv_sink(spark, sf001))
    people = spark.read.parquet(f"{sf001}/passengers.parquet")
    want = rows_of_spark(people.replace("", None))
    assert rows_of_spark(generated.csv_sink(spark, sf001).replace("", None)) == want
    assert len(got) == people.count()


def test_csv_keeps_line_breaks(spark):
    """Both jobs read back every row of a table with line breaks, quotes and commas (made up)."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    people = spark.createDataFrame(
        [(1, 1, 1, 'A\nB, "C"', "male", 3.5, 0, 0, "1", 1.5, None, "S"), (2, 0, 2, "D", "male", 4.0, 1, 0, "2", 2.0, "C1\n\nC2", "Q")],
        "PassengerId bigint, Survived int, Pclass int, Name string, Sex string, Age double, SibSp int, Parch int, "
        "Ticket string, Fare double, Cabin string, Embarked string",
    )
    people.write.parquet(f"{root}/passengers.parquet")
    assert rows_of_spark(generated.csv_sink(spark, root)) == rows_of_spark(people)
    assert {r["rows"] for r in generated.csv_scan(spark, root).collect()} == {2}


def test_csv_scan_types(spark, sf001):
    got = {r["column_name"]: r["inferred_type"] for r in generated.csv_scan(spark, sf001).collect()}
    assert got["PassengerId"] in ("int", "bigint")
    assert {got[c] for c in ("Survived", "Pclass", "SibSp", "Parch")} == {"int"}
    assert got["Age"] == "double" and got["Fare"] == "double"
    assert {got[c] for c in ("Name", "Sex", "Ticket", "Cabin", "Embarked")} == {"string"}


def test_generated_prepare_laws(spark, sf001):
    df = generated.generated_prepare(spark, sf001).toPandas()
    assert (df["Title"] == "Other").all() and (df["IsAlone"] == 0).all()
    assert df["FamilySize"].between(3, 11).all() and (df["Deck"] == df["Cabin"]).all()


def test_train_test_split_share(spark, sf001):
    df = passengers.train_test_split(spark, sf001).toPandas()
    n = len(df)
    share = (df["split"] == "train").mean()
    assert abs(share - 0.7) <= 3 * math.sqrt(0.21 / n)
    labeled = passengers.drop_incomplete(spark, sf001).select("PassengerId", "Survived").toPandas()
    merged = df.assign(i=range(n)).merge(labeled.drop_duplicates("PassengerId"), on="PassengerId")
    for _, group in merged.groupby("Survived"):
        g = (group["split"] == "train").mean()
        assert abs(g - 0.7) <= 3 * math.sqrt(0.21 / len(group))
