"""Curve order and the law of equal shards, on made-up rows."""

from __future__ import annotations

from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from voyage.llm import shards


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3)])
def test_curve_visits_neighbours(spark, dimensions, bits):
    """Each cell comes once, and one step changes one coordinate by one."""
    side, names = 1 << bits, [f"c{i}" for i in range(dimensions)]
    cells = spark.range(side**dimensions).select("id", *[(F.floor(F.col("id") / side**i) % side).cast("int").alias(c) for i, c in enumerate(names)])
    copies = [F.col(c).alias(f"x{i}") for i, c in enumerate(names)]
    rows = shards.curve_index(cells.select("*", *copies), names, bits, "curve").orderBy("curve").collect()
    assert [r["curve"] for r in rows] == list(range(side**dimensions))
    for a, b in pairwise(rows):
        assert sum(abs(a[f"x{i}"] - b[f"x{i}"]) for i in range(dimensions)) == 1


def test_equal_counts_without_gaps(spark):
    """Half of the rows are equal, some values are null, and a column is named like a helper."""
    rows = [(i % 50 if i % 2 else 7, None if i % 9 == 0 else "ab"[i % 4 // 2], float(i % 13) if i % 2 else None, i) for i in range(1003)]
    df = spark.createDataFrame(rows, "id long, lang string, size double, mark long").repartition(5)
    found = shards.curve_shards(df, ["lang", "size"], "id", 8).collect()
    assert sorted(r["mark"] for r in found) == list(range(1003))
    slots = [sorted(r["slot"] for r in found if r["shard"] == s) for s in range(8)]
    assert all(s == list(range(len(s))) for s in slots)
    assert {len(s) for s in slots} == {125, 126}
    order = [r["curve"] for r in sorted(found, key=lambda r: (r["shard"], r["slot"]))]
    assert order == sorted(order)


def test_shards_span_narrow_ranges(spark):
    df = spark.range(4096).select("id", (F.col("id") % 64).alias("x"), F.floor(F.col("id") / 64).alias("y"))
    found = shards.shard_ranges(shards.curve_shards(df, ["x", "y"], "id", 16), ["x", "y"]).collect()
    assert all(r["max_x"] - r["min_x"] < 20 and r["max_y"] - r["min_y"] < 20 for r in found)


def test_empty_table(spark):
    df = spark.createDataFrame([], "id long, x double")
    assert shards.curve_shards(df, ["x"], "id", 8).collect() == []


def test_strings_are_ordered_by_their_full_value(spark):
    """Made-up sources that differ only behind a long common prefix get cells of their own, in order; nulls come lowest."""
    names = [f"common_crawl_part_{c}" for c in "abcd"]
    df = spark.createDataFrame([(i, [*names, None][i % 5]) for i in range(500)], "id long, source string")
    cells = shards.quantised(df, ["source"], 4, ["cell"]).select("source", "cell").distinct().collect()
    found = {r["source"]: r["cell"] for r in cells}
    assert len(cells) == 5 and found[names[0]] == found[None] == 0
    assert [found[n] for n in names] == sorted({found[n] for n in names})


def test_cuts_of_strings_equal_sorted_places(spark):
    """Against a plain sort, with one value that holds half of all rows."""
    values = ["même"] * 500 + [f"v{i * 7919 % 500:03d}" for i in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "x string").repartition(7)
    shares = [i / 16 for i in range(1, 16)]
    ordered = sorted(values, key=str.encode)
    assert shards.text_cuts(df, "x", shares) == [ordered[-int(-s * 1000 // 1) - 1] for s in shares]
