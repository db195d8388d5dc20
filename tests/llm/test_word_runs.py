"""Runs of words against plain versions."""

from __future__ import annotations

import time

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from voyage.llm import word_runs


def plain_runs(words: list[str], shortest: int) -> list[tuple[int, int, int]]:
    found, n = [], len(words)
    for q in range(1, n // 2 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j + q - i
            smallest = all(words[i : i + length - r] != words[i + r : i + length] for r in range(1, q))
            if length >= max(shortest, 2 * q) and smallest:
                found.append((i, length, q))
            i = j + 1
    return sorted(found)


def plain_collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


@given(st.lists(st.integers(1, 3), max_size=14))
@settings(max_examples=300, deadline=None)
def test_longest_lyndon_words(values):
    """A Lyndon word is smaller than each of its own endings."""
    ranks = [sorted(set(values)).index(v) + 1 for v in values]
    found = word_runs.lyndon_lengths(np.array([0, *ranks, 0])).tolist()[1:-1]
    for i, length in enumerate(found):
        lyndon = [n for n in range(1, len(ranks) - i + 1) if all(ranks[i : i + n] < ranks[i + k : i + n] for k in range(1, n))]
        assert length == max(lyndon)


@given(st.lists(st.lists(st.sampled_from("abA"), max_size=30), max_size=4), st.integers(2, 12))
@settings(max_examples=300, deadline=None)
def test_all_runs_of_any_words(texts, shortest):
    hashes = np.array([ord(w) for words in texts for w in words], np.uint64)
    owner = np.repeat(np.arange(len(texts)), [len(words) for words in texts])
    begins = np.cumsum([0, *map(len, texts)])
    expected = [(begins[i] + s, n, q) for i, words in enumerate(texts) for s, n, q in plain_runs(words, shortest)]
    assert [tuple(run) for run in word_runs.find_runs(hashes, owner, shortest).tolist()] == expected


#: Made-up texts with repeats: one word, a phrase, two cases of a word, a nested repeat, odd white space.
TEXTS = [None, "", " \n ", "one", "no " * 11, "no " * 12, " a  b\tc\n" * 9 + "end", "No no " * 7, ("x x x y " * 4 + "z ") * 3, "é\x00 – " * 8, "a b c d e f g"]


def test_rows_with_nulls_repeats_and_clashing_names(spark):
    rows = [(i, t, "own") for i, t in enumerate([*TEXTS, TEXTS[6]])]
    docs = spark.createDataFrame([*rows, (None, "b " * 20, None)], "doc_id long, text string, found string")
    made = word_runs.word_runs(docs, "found_")
    assert made.columns == ["doc_id", "text", "found", "found_"]
    for row in made.collect():
        words = (row["text"] or "").split()
        runs = plain_runs(words, 12)
        assert [tuple(r) for r in row["found_"]["runs"]] == runs
        assert row["found_"]["collapsed"] == plain_collapsed(words, runs)
    report = {r["doc_id"]: r for r in word_runs.run_report(docs).collect()}
    assert len(report) == len(rows) + 1
    assert (report[5]["start"], report[5]["length"], report[5]["period"], report[5]["exponent_milli"]) == (0, 12, 1, 12000)
    assert report[4]["n_runs"] == 0 and report[4]["start"] is None and report[0]["collapsed_sha256"] == report[1]["collapsed_sha256"]


def test_empty_table(spark):
    assert word_runs.run_report(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_long_texts_take_linear_time():
    """Half a million equal words, and as many with a period of a thousand."""
    start = time.monotonic()
    for period in (1, 1000):
        hashes = np.tile(np.arange(period, dtype=np.uint64), 500_000 // period)
        assert word_runs.find_runs(hashes, np.zeros(len(hashes), int), 12).tolist() == [[0, 500_000, period]]
    assert time.monotonic() - start < 60
