"""Laws of the preparation jobs on the manifest tables."""

from __future__ import annotations

import pytest

from voyage.plans import passengers


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_dropped_plus_kept_is_all(spark, request, folder):
    root = request.getfixturevalue(folder)
    total = spark.read.parquet(f"{root}/passengers.parquet").count()
    kept = passengers.drop_incomplete(spark, root).count()
    reasons = {r["column_name"]: r for r in passengers.drop_reasons(spark, root).collect()}
    assert reasons["*"]["null_rows"] + kept == total
    assert reasons["*"]["only_cause"] == sum(r["only_cause"] for c, r in reasons.items() if c != "*")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_string_index_is_dense_and_ordered(spark, request, folder):
    root = request.getfixturevalue(folder)
    by_column = {}
    for r in passengers.string_index(spark, root).collect():
        by_column.setdefault(r["column_name"], []).append((r["index"], r["frequency"]))
    assert set(by_column) == {"Sex", "Embarked", "Title", "Deck"}
    for rows in by_column.values():
        rows.sort()
        assert [i for i, _ in rows] == [float(k) for k in range(len(rows))]
        freqs = [f for _, f in rows]
        assert freqs == sorted(freqs, reverse=True)


def test_prepared_rows_keep_cabin(spark, sf001):
    decks = {r["Deck"] for r in passengers.passengers_prepare(spark, sf001).select("Deck").collect()}
    assert "Unknown" not in decks
