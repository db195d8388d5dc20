"""Targets, taken words and training order on made-up sources."""

from __future__ import annotations

from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from voyage.llm import curriculum


def plain_targets(sizes: list[int], weights: list[int], share: float, most: float) -> list[float]:
    """Share out by weight; fix sources above their limit and share out again what they leave."""
    fixed: dict[int, float] = {}
    while True:
        free = [i for i in range(len(sizes)) if i not in fixed]
        rest = sum(sizes) * share - sum(fixed.values())
        targets = fixed | {i: rest * weights[i] / sum(weights[j] for j in free) for i in free}
        above = [i for i in free if targets[i] > most * sizes[i]]
        if not above:
            return [targets[i] for i in range(len(sizes))]
        fixed |= {i: most * sizes[i] for i in above}


@pytest.mark.parametrize(("sizes", "weights"), [([10, 10, 10], [3, 1, 2]), ([5, 100, 7, 0, 30, 9], [3, 1, 2, 3, 1, 2]), ([4], [3]), ([1000, 1, 1, 1], [3, 1, 2, 3])])
def test_targets_equal_repeated_sharing(spark, sizes, weights):
    rows = spark.createDataFrame([(f"s{i}", n, w) for i, (n, w) in enumerate(zip(sizes, weights, strict=True))], "source string, source_size long, weight int")
    found = [r["target"] for r in curriculum.with_targets(rows, 1.5, 2.0).orderBy("source").collect()]
    assert found == pytest.approx(plain_targets(sizes, weights, 1.5, 2.0))


def test_due_turns_the_integral_around(spark):
    schedule = [4.0, 0.0, 1.0, 3.0]
    ends = [0, *accumulate(schedule)]
    parts = [i / 97 for i in range(98)]
    rows = spark.createDataFrame([(p, schedule) for p in parts], "part double, schedule array<double>")
    for part, time in rows.select("part", curriculum.due(F.col("part"), F.col("schedule"))).collect():
        phase = min(int(time * 4), 3)
        assert ends[phase] + (time * 4 - phase) * schedule[phase] == pytest.approx(part * 8)


def test_mix_meets_targets_and_schedules(spark):
    """One source holds most rows, one row is repeated a hundred times, some sizes are 0, one source and one key are null."""
    sizes = [(i, "big" if i % 4 else "small", i % 23) for i in range(3000)] + [(7, "big", 50)] * 100 + [(i, None, 3) for i in range(3000, 3100)] + [(None, "big", 5)]
    rows = spark.createDataFrame(sizes, "key long, source string, size long").repartition(7)
    schedules = {"big": [3.0, 1.0], "small": [0.0, 2.0], None: [1.0, 1.0]}
    totals = {s: sum(n for _, of, n in sizes if of == s) for s in schedules}
    wanted = {"big": 0.4 * totals["big"], "small": 1.7 * totals["small"], None: 2.0 * totals[None]}
    sources = spark.createDataFrame([(s, totals[s], wanted[s], schedules[s]) for s in schedules], "source string, source_size long, target double, schedule array<double>")
    mix = curriculum.mixed(rows, sources)
    found = mix.collect()
    assert sorted((r["key"] or -1, r["size"]) for r in found) == sorted((k or -1, n) for k, _, n in sizes)
    for row in found:
        assert len(row["copies"]) <= 2 and all(0 < c["words"] <= row["size"] and 0 <= c["position"] <= 1 for c in row["copies"])
    order = curriculum.training_order(mix).collect()
    assert all(a["position"] <= b["position"] for a, b in pairwise(order))
    for source, schedule in schedules.items():
        own = [r for r in order if r["source"] == source]
        assert sum(r["words"] for r in own) == round(wanted[source])
        early = sum(r["words"] for r in own if r["position"] < 0.5)
        assert early == pytest.approx(wanted[source] * schedule[0] / sum(schedule), abs=50)
    again = curriculum.mixed(rows.repartition(3), sources).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, found))


def test_documents(spark, odd):
    rows = curriculum.mix_documents(spark, odd).collect()
    docs = {r["doc_id"]: r for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    sources = sorted({r["source"] for r in docs.values()}, key=lambda s: (s is None, s))
    size = {d: len([w for w in (r["text"] or "").replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if w]) for d, r in docs.items()}
    total = {s: sum(size[d] for d, r in docs.items() if r["source"] == s) for s in sources}
    targets = plain_targets([total[s] for s in sources], [(3, 1, 2)[i % 3] for i in range(len(sources))], 1.5, 2.0)
    assert len(rows) == len(docs)
    for row in rows:
        source = docs[row["doc_id"]]["source"]
        assert (row["size"], row["source_size"]) == (size[row["doc_id"]], total[source]) and 0 <= row["taken"] <= 2 * row["size"]
        assert row["target"] == pytest.approx(targets[sources.index(source)])


def test_empty_table(spark):
    rows = spark.createDataFrame([], "key long, source string, size long")
    sources = spark.createDataFrame([], "source string, source_size long, weight int, schedule array<double>")
    assert curriculum.mixed(rows, curriculum.with_targets(sources, 1.5, 2.0)).collect() == []
