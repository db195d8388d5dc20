"""Merging and history compute their records once, however often their plans need them."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from voyage.operators import upsert
from voyage.operators.history import versions
from voyage.operators.upsert import upsert_by_key

COLUMNS = ["PassengerId", "Survived", "Name"]


def counted(spark, n: int):
    """``n`` records of as many keys, and an accumulator of how many were computed."""
    seen = spark.sparkContext.accumulator(0)

    def count(name: str) -> str:
        seen.add(1)
        return name

    rows = [(i, None, f"n{i}", datetime.datetime(2026, 1, 1), "f", i, ["PassengerId", "Name"]) for i in range(n)]
    schema = "PassengerId bigint, Survived int, Name string, received_at timestamp, source_file string, line_no bigint, header_names array<string>"
    return spark.createDataFrame(rows, schema).withColumn("Name", F.udf(count, "string")("Name")), seen


def test_upsert_computes_records_once(spark):
    records, seen = counted(spark, 50)
    table = spark.createDataFrame([(1, 1, "old"), (90, 0, "kept")], "PassengerId bigint, Survived int, Name string")
    found = {r["PassengerId"]: (r["Survived"], r["Name"], r["origin"]) for r in upsert_by_key(table, records, columns=COLUMNS).collect()}
    assert found[1] == (1, "n1", "export") and found[2] == (None, "n2", "export") and found[90] == (0, "kept", "manifest")
    assert len(found) == 51 and seen.value == 50


def test_upsert_carries_only_the_columns_that_a_file_lacks(spark, monkeypatch):
    written = []
    monkeypatch.setattr(upsert, "stored", lambda df, job: written.append(df) or df)
    records, _ = counted(spark, 2)
    table = spark.createDataFrame([(1, 1, "old")], "PassengerId bigint, Survived int, Name string")
    upsert_by_key(table, records, columns=COLUMNS)
    assert [r["lacks"] for r in written[0].collect()] == [["Survived"]] * 2
    assert "header_names" not in written[0].columns


def test_history_computes_records_once(spark):
    records, seen = counted(spark, 50)
    found = versions(records, "PassengerId", COLUMNS[1:], ["received_at", "source_file", "line_no"], "header_names").collect()
    assert {(r["PassengerId"], r["version"], r["Name"]) for r in found} == {(i, 1, f"n{i}") for i in range(50)}
    assert seen.value == 50
