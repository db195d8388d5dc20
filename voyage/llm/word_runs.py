"""Stretches of a text that repeat themselves: all maximal runs of words, and the text without the repeats.

A run is a stretch of words with a smallest period q (words q apart are the same) that holds at least
two periods and that no neighbouring word extends. Crawled pages are full of them: menus, stuck
templates, generated loops.

Every run contains a Lyndon word as long as its period, and that word is the longest Lyndon word at
its place under the order of words or under the reverse order. So the search takes three steps:

1. ``lyndon_lengths`` finds the longest Lyndon word at each place. It refines groups of suffixes as
   the first phase of Baier's suffix sorter does; the groups' common beginnings are these words.
2. Each Lyndon word is a candidate for a period. ``Extension`` tells how far the words before and
   behind it repeat at that distance.
3. Candidates that reach two periods and the minimum length are runs; equal ones are found once.

A run of L words repeats at least L / 2 of them at a distance of one period, so every word of it lies
in a passage of that many words that occurs twice in the text. Words outside such passages can't
belong to a run; they are set aside by one sort before the search, which loses nothing.

Spark deals out the rows; a task works on one slice of texts at a time, so memory is bounded by the
slice or the longest text. Null texts count as empty and have no runs. Repeated rows are treated
alike. An empty table gives an empty result. Extra columns stay, whatever their names.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voyage.llm.texts import EXACT, annotated, free_name, mix, text_bytes, words

RUN = T.StructType().add("start", "long").add("length", "long").add("period", "long")
FOUND = T.StructType().add("runs", T.ArrayType(RUN)).add("collapsed", "string")
STEP = np.uint64(0xD6E8FEB86659FD93)


def lyndon_lengths(symbols: np.ndarray) -> np.ndarray:
    """The length of the longest Lyndon word that starts at each place.

    ``symbols`` are numbers from 0 without gaps; 0 stands between texts, and its own lengths stay 0.
    All suffixes start in the group of their first symbol. From the highest group down, each member
    points to the nearest place before it whose group is lower. A place that l members point to is
    followed by l copies of the group's word, so it moves to a new group, just above its old one,
    whose word is longer by these copies.
    """
    lengths = np.zeros(len(symbols), np.int64)
    group = symbols.tolist()
    current = max(group, default=0)
    size = [1] * (current + 1)
    below, above = list(range(-1, current)), list(range(1, current + 2))
    members: list[list[int]] = [[] for _ in size]
    for i, symbol in enumerate(group):
        members[symbol].append(i)
    gaps = set(members[0])
    # open_at[i + 1] is i + 1, or leads to the nearest earlier place whose group is not done yet; 0 is none.
    open_at = list(range(len(group) + 1))
    while current > 0:
        own = [i for i in members[current] if group[i] == current]
        members[current] = []
        for i in own:
            open_at[i + 1] = i
        copies: dict[int, int] = {}
        for j in own:
            while open_at[j] != j:
                open_at[j] = j = open_at[open_at[j]]
            copies[j - 1] = copies.get(j - 1, 0) + 1
        lengths[own] = size[current]
        moved: dict[tuple[int, int], list[int]] = {}
        for j, n in copies.items():
            if j >= 0 and j not in gaps:
                moved.setdefault((n, group[j]), []).append(j)
        for n, old in sorted(moved, reverse=True):
            new = len(size)
            size.append(size[old] + n * size[current])
            members.append(moved[n, old])
            for j in members[new]:
                group[j] = new
            below.append(old)
            above.append(above[old])
            below[above[old]] = new
            above[old] = new
        current = below[current]
    return lengths


class Extension:
    """How far two places of a sequence agree, forwards and backwards.

    Stretches of 1, 2, 4, ... symbols are numbered so that equal ones share a number. ``names`` must
    differ at all gaps and begin and end with one, so that no stretch reaches across.
    """

    def __init__(self, names: np.ndarray, longest: int) -> None:
        self.levels = [names]
        while 1 << len(self.levels) <= longest:
            half = 1 << (len(self.levels) - 1)
            second = np.zeros(len(names), np.int64)
            second[:-half] = self.levels[-1][half:]
            pairs = self.levels[-1] * np.int64(len(names) + 1) + second
            self.levels.append(np.unique(pairs, return_inverse=True)[1].astype(np.int32))

    def forwards(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of equal symbols from ``a`` and from ``b`` on."""
        length = np.zeros(len(a), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            same = self.levels[k][a + length] == self.levels[k][b + length]
            length += same.astype(np.int64) << k
        return length

    def backwards(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of equal symbols that end just before ``a`` and ``b``."""
        length = np.zeros(len(a), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            i, j = a - length - (1 << k), b - length - (1 << k)
            same = (i > 0) & (self.levels[k][np.maximum(i, 0)] == self.levels[k][np.maximum(j, 0)])
            length += same.astype(np.int64) << k
        return length


def covered(begin: np.ndarray, end: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places lie in any of the ranges."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, begin, 1)
    np.add.at(change, end, -1)
    return np.cumsum(change[:-1]) > 0


def repeated_passages(hashes: np.ndarray, owner: np.ndarray, length: int) -> np.ndarray:
    """Which words lie in a passage of ``length`` words that their text holds twice or more."""
    n = len(hashes) - length + 1
    if n < 2:
        return np.zeros(len(hashes), bool)
    passage = mix(owner[:n].astype(np.uint64) + np.uint64(1))
    for k in range(length):
        passage = passage * STEP + hashes[k : n + k]
    inside = np.flatnonzero(owner[:n] == owner[length - 1 :])
    passage = passage[inside]
    ordered = np.sort(passage)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(again):
        return np.zeros(len(hashes), bool)
    at = np.minimum(np.searchsorted(again, passage), len(again) - 1)
    begin = inside[again[at] == passage]
    return covered(begin, begin + length, len(hashes))


def find_runs(hashes: np.ndarray, owner: np.ndarray, shortest: int) -> np.ndarray:
    """Begin, length and period of every run of at least ``shortest`` words, in this order.

    ``hashes`` are the words of all texts, one text after the other; ``owner`` numbers the texts.
    """
    kept = np.flatnonzero(repeated_passages(hashes, owner, (shortest + 1) // 2))
    if not len(kept):
        return np.zeros((0, 3), np.int64)
    # Unbroken passages, with a gap before, between and behind them.
    new = np.append(True, (np.diff(kept) > 1) | (np.diff(owner[kept]) > 0))
    place = np.arange(len(kept)) + np.cumsum(new)
    symbols = np.zeros(place[-1] + 2, np.int64)
    symbols[place] = np.unique(hashes[kept], return_inverse=True)[1] + 1
    gaps = np.flatnonzero(symbols == 0)
    names = symbols.copy()
    names[gaps] = symbols.max() + 1 + np.arange(len(gaps))
    extension = Extension(names, int(np.diff(gaps).max()))
    found = []
    for ranks in (symbols, np.where(symbols > 0, symbols.max() + 1 - symbols, 0)):
        period = lyndon_lengths(ranks)[place]
        before = extension.backwards(place, place + period)
        length = before + period + extension.forwards(place, place + period)
        enough = length >= np.maximum(shortest, 2 * period)
        found.append(np.stack([kept - before, length, period], axis=1)[enough])
    return np.unique(np.concatenate(found), axis=0)


def without_repeats(data: np.ndarray, begin: np.ndarray, end: np.ndarray, first: np.ndarray, keep: np.ndarray) -> pa.Array:
    """The words to keep of each text, joined by single spaces."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[begin[keep]] += 1
    # A word takes the byte behind it along, which becomes the space, unless it is the last one kept.
    kept = np.concatenate([[0], np.cumsum(keep)])
    last = kept[1:] == np.repeat(kept[first[1:]], np.diff(first))
    stop = end + ~last
    inside[stop[keep]] -= 1
    inside = np.cumsum(inside[:-2], dtype=np.int8) > 0
    inside[end[keep & ~last]] = True
    out = data.copy()
    out[end[keep & ~last]] = 0x20
    # Bytes kept before each word; a text without words adds none.
    size = np.where(keep, stop - begin, 0)
    offsets = np.concatenate([[0], np.cumsum(size)])[first]
    return pa.LargeStringArray.from_buffers(len(first) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out[inside]))


def _search(column: pa.Array, shortest: int) -> dict[str, object]:
    data, at = text_bytes(column)
    begin, end, hashes, first = words(data, at, EXACT)
    owner = np.repeat(np.arange(len(column)), np.diff(first))
    runs = find_runs(hashes, owner, shortest)
    start, length, period = runs.T
    keep = ~covered(start + period, start + length, len(begin))
    of_text = owner[start]
    values = [start - first[of_text], length, period]
    structs = pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in values], names=RUN.names)
    ends = np.searchsorted(of_text, np.arange(len(column) + 1))
    return {
        "runs": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), structs),
        "collapsed": without_repeats(data, begin, end, first, keep),
    }


def word_runs(docs: DataFrame, name: str, text: str = "text", shortest: int = 12) -> DataFrame:
    """``docs`` with a struct column ``name`` of ``runs`` and ``collapsed``.

    ``runs`` lists every run of at least ``shortest`` words by start and period; words count from 0
    and end at white space. ``collapsed`` is the text without the words that follow a run's first
    period, joined by single spaces.
    """
    return annotated(docs, partial(_search, shortest=shortest), FOUND, name, text)


def longest_run(runs: Column) -> Column:
    """The longest of ``runs``, the first one among equals; null if there is none."""
    order = F.transform(runs, lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period")))
    return F.array_min(order)


def run_report(docs: DataFrame, key: str = "doc_id", text: str = "text", shortest: int = 12) -> DataFrame:
    """For each row, the number of runs, the longest one, and digests of all runs and of the collapsed text.

    ``exponent_milli`` is the longest run's number of periods in thousandths. The digest of runs is
    taken over a line ``start,length,period`` for each.
    """
    found, top = free_name(docs), free_name(docs, "top")
    rows = word_runs(docs.select(key, text), found, text, shortest)
    runs = F.col(found)["runs"]
    line = F.array_join(F.transform(runs, lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    lines = F.when(F.size(runs) > 0, F.concat(line, F.lit("\n"))).otherwise("")
    length, period = -F.col(top)["shorter"], F.col(top)["period"]
    return rows.withColumn(top, longest_run(runs)).select(
        key,
        F.size(runs).cast("long").alias("n_runs"),
        F.col(top)["start"].alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(length * 1000 / period).cast("long").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2(F.col(found)["collapsed"], 256).alias("collapsed_sha256"),
    )
