"""Benchmark overlap against a plain search of every window, on made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from voyage.llm import overlap


def words(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    """Words, hit words, item ids and longest common run."""
    own, hit, names, longest = words(text), set(), set(), 0
    for name, other in items:
        theirs = words(other)
        size = min(13, len(theirs))
        places = {tuple(theirs[i : i + size]) for i in range(len(theirs) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if size and tuple(own[i : i + size]) in places:
                hit.update(range(i, i + size))
                names.add(str(name if name is not None else ""))
                for j in range(len(theirs) - size + 1):
                    n = 0
                    while i + n < len(own) and j + n < len(theirs) and own[i + n] == theirs[j + n]:
                        n += 1
                    longest = max(longest, n if n >= size else 0)
    return len(own), len(hit), sorted(names), longest


@pytest.mark.parametrize("limit", [16 << 20, 300])
def test_equals_plain_search(spark, monkeypatch, limit):
    """The second case spreads the benchmark over several blocks."""
    monkeypatch.setattr(overlap, "BLOCK_BYTES", limit)
    monkeypatch.setattr(overlap.blocks, "__defaults__", (limit,))
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(30)] + ["Über", "漢字", "A1"]
    items = [(i % 17, " ".join(rng.choices(vocabulary, k=rng.choice([1, 3, 12, 13, 14, 30])))) for i in range(2, 20)]
    items = [(k, t) for k, t in items if len(t.split()) > 1] + [(50, None), (51, " - "), (None, "null id here"), (52, "a a a a a a a a a a a a a a a")]
    texts = [None, "", "a " * 40, "null ID, here!"]
    for _ in range(80):
        parts = []
        for _ in range(rng.randrange(4)):
            parts += rng.choices(vocabulary, k=rng.randrange(30))
            other = words(rng.choice(items)[1])
            at = rng.randrange(len(other) + 1)
            parts += other[at : at + rng.randrange(40)]
        texts.append("; ".join(parts).upper())
    docs = spark.createDataFrame(list(enumerate(texts)), "items long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = overlap.with_matches(docs, benchmark, "found").collect()
    assert len(rows) == len(texts)
    for r in rows:
        f = r["found"]
        assert (f["n_words"], f["n_hit"], f["items"], f["longest"]) == expected(r["text"], items)


def test_empty_tables_and_kept_columns(spark):
    docs = spark.createDataFrame([(1, "one two three", 5), (2, "other", None)], "doc_id long, text string, matches0 int")
    benchmark = spark.createDataFrame([("a", "Two three")], "item_id string, text string")
    assert [tuple(r) for r in overlap.without_benchmark(docs, benchmark).collect()] == [(2, "other", None)]
    assert overlap.without_benchmark(docs, benchmark.limit(0)).count() == 2
    assert overlap.without_benchmark(docs.limit(0), benchmark).columns == docs.columns
