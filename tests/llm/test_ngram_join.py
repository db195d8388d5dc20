"""The n-gram join against all pairs of sets, on made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Row

from voyage.llm import ngram_join


def expected(rows, length, percent):
    """Set size and smallest linked id of each row, from the sets of all pairs."""
    sets = []
    for _, text in rows:
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + length]) for i in range(max(1, len(words) - length + 1))} if words else set())
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = sorted((root[i], root[j]))[::-1]
                root = [new if r == old else r for r in root]
    least = {}
    for (key, _), r in zip(rows, root, strict=True):
        least[r] = min(key, least.get(r, key))
    return sorted((key, len(s), least[r]) for (key, _), s, r in zip(rows, sets, root, strict=True))


def made_up(seed=5):
    """Texts of all lengths with near copies, a chain of them, and one passage that many share."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(3000)]
    texts = ["", None, " \n", "one", "One", "one two", "one two three", "a b a b a b a b"]
    passage = rng.choices(words, k=40)
    for size in [4, 6, 9, 12, 15, 19, 25, 40, 80, 200]:
        for _ in range(5):
            text = rng.choices(words, k=size)
            if rng.random() < 0.4:
                text += passage
            texts.append(" ".join(text))
            for _ in range(rng.randrange(5)):
                for _ in range(rng.randrange(1, 2 + size // 40)):
                    text[rng.randrange(len(text))] = rng.choice(words)
                texts.append(" ".join(text).title())
    rng.shuffle(texts)
    return [(i * 3 + 1, t) for i, t in enumerate(texts)] + [(1, texts[0])]


@pytest.mark.parametrize(("length", "percent", "slice_size"), [(3, 90, 3_000_000), (5, 80, 3_000_000), (2, 80, 300)])
def test_equals_all_pairs(spark, monkeypatch, length, percent, slice_size):
    """The last case cuts blocks into slices."""
    monkeypatch.setattr(ngram_join, "SLICE_SHINGLES", slice_size)
    rows = made_up()
    found = ngram_join.similar(spark.createDataFrame(rows, "doc_id long, text string"), length=length, percent=percent).collect()
    assert sorted(tuple(r) for r in found) == expected(rows, length, percent)


def test_one_row_of_each_group_stays(spark):
    """The first id stands for two texts."""
    rows = [(i, text, "own") for i, text in made_up()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = ngram_join.first_of_each(docs)
    assert kept.columns == docs.columns
    numbered = sorted(rows, key=lambda r: r[0])
    firsts = {n for n, _, least in expected([(n, r[1]) for n, r in enumerate(numbered)], 5, 80) if n == least}
    assert sorted(map(repr, kept.collect())) == sorted(repr(Row(doc_id=r[0], text=r[1], component_id=r[2])) for n, r in enumerate(numbered) if n in firsts)


def test_ids_that_repeat_or_are_missing(spark):
    """Copies go whatever their ids; a text stays although another one of its id is a copy."""
    text, other, lone = (" ".join(f"{c}{i}" for i in range(30)) for c in "abc")
    rows = [(1, text), (1, text), (2, text), (2, other), (None, text), (None, lone), (None, lone), (3, None), (3, None), (None, "")]
    kept = ngram_join.first_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    left = [(1, text), (2, other), (None, lone), (3, None), (3, None), (None, "")]
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, left))


def test_empty_table(spark):
    assert ngram_join.similar(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_common_passage_joins_no_block():
    """Long texts that only share a passage have no key in common, near copies of them do. The words are made up."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(50_000)]
    passage = rng.choices(words, k=60)
    texts = [rng.choices(words, k=300) + passage + rng.choices(words, k=300) for _ in range(60)]
    copies = [[*t[:200], *rng.choices(words, k=12), *t[212:]] for t in texts]
    sets = ngram_join.Sets(pa.array([" ".join(t) for t in texts + copies]), 5)
    classes, sharing = ngram_join.Classes(80), {}
    text_of = {int(seat): i for kind in range(60) for i, seat in enumerate(classes.seats(sets.nodes, np.full(len(sets.n), kind)))}
    for keys, seats in classes.keys(sets, np.ones(len(sets.n), bool)):
        for key, seat in zip(keys.tolist(), seats.tolist(), strict=True):
            sharing.setdefault(key, set()).add(text_of[seat])
    groups = {tuple(sorted(found)) for found in sharing.values() if len(found) > 1}
    assert groups == {(i, i + len(texts)) for i in range(len(texts))}
