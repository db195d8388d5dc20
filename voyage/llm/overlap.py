"""Benchmark passages in training documents, found through suffix arrays.

Each slice of documents is a shard with its own suffix array over words. It holds the suffixes that
can matter: those whose next words all occur in the benchmark. Every suffix of every benchmark text
is looked up by binary search with its first 13 words (a shorter text with all of them), which gives
all places of that window. Places that continue each other make the longest verbatim matches.

Words are runs of letters, digits and characters beyond ASCII; A-Z count as a-z. Documents are read
once and never move. The benchmark goes to the tasks in blocks of bounded size, one pass for each
block, so it may be of any size itself. Null texts have no words. Repeated benchmark ids count as
one item; a null id is written as an empty string. An empty benchmark matches nothing.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voyage.llm.texts import ALPHANUMERIC, annotated, free_name, text_bytes, words
from voyage.sources.tables import read_table

WINDOW = 13
BLOCK_BYTES = 16 << 20

MATCHES = (
    T.StructType()
    .add("n_words", "long")
    .add("items", T.ArrayType(T.StringType()))
    .add("longest", "long")
    .add("spans", T.ArrayType(T.StructType().add("start", "long").add("end", "long")))
)


def ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from ``low[i]`` to below ``high[i]``, one range after the other, and each one's ``i``."""
    sizes = high - low
    of = np.repeat(np.arange(len(low)), sizes)
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[of], of


def heads(codes: np.ndarray, places: np.ndarray, window: int) -> np.ndarray:
    """The next ``window`` codes from each place up to the first 0, as strings that sort alike."""
    padded = np.concatenate([codes, np.zeros(window, codes.dtype)])
    rows = padded[places[:, None] + np.arange(window)]
    rows *= np.logical_and.accumulate(rows > 0, axis=1)
    return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * window}").ravel()


class Windows:
    """The windows of a block of benchmark texts, ready to be looked up in suffix arrays."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW) -> None:
        self.window = window
        self.names = [name for name, _ in items]
        data, at = text_bytes(pa.array([text for _, text in items], pa.string()))
        _, _, hashes, first = words(data, at, ALPHANUMERIC)
        self.vocabulary, codes = np.unique(hashes, return_inverse=True)
        n = np.diff(first)
        size = np.minimum(n, window)
        of = np.flatnonzero(n)
        starts, which = ranges(first[of], first[of + 1] - size[of] + 1)
        item = of[which]
        apart = np.zeros(len(hashes) + len(n), np.int64)  # a 0 ends each text
        apart[np.arange(len(hashes)) + np.repeat(np.arange(len(n)), n)] = codes + 1
        self.places = starts + item
        self.keys, self.key_of = np.unique(heads(apart, self.places, window), return_inverse=True)
        self.sizes = np.zeros(len(self.keys), np.int64)
        self.sizes[self.key_of] = size[item]
        order = np.argsort(self.key_of, kind="stable")
        self.by_key = np.searchsorted(self.key_of[order], np.arange(len(self.keys) + 1))
        self.places, self.items = self.places[order], item[order]
        # A short window's matches end behind everything that begins with it.
        self.last = np.array([k.ljust(4 * s, b"\0") + b"\xff" * 4 * (window - s) for k, s in zip(self.keys.tolist(), self.sizes.tolist(), strict=True)], f"S{4 * window}")

    def match(self, column: pa.Array) -> dict[str, object]:
        """Word count, matched items, longest match and covered spans of words for each text."""
        data, at = text_bytes(column)
        _, _, hashes, first = words(data, at, ALPHANUMERIC)
        n = np.diff(first)
        out = {"n_words": n, "items": [[] for _ in n], "longest": np.zeros(len(n), np.int64), "spans": [[] for _ in n]}
        if not len(self.keys) or not len(hashes):
            return out
        near = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        offset = first[:-1] + np.arange(len(n))  # where each text begins in codes, with a 0 after each
        codes = np.zeros(len(hashes) + len(n), np.int64)
        codes[np.arange(len(hashes)) + np.repeat(np.arange(len(n)), n)] = np.where(self.vocabulary[near] == hashes, near + 1, 0)
        least = int(self.sizes.min())
        known = np.concatenate([[0], np.cumsum(codes > 0)])
        suffixes = np.flatnonzero(known[least:] - known[: len(known) - least] == least)
        keys = heads(codes, suffixes, self.window)
        order = np.argsort(keys, kind="stable")
        keys, suffixes = keys[order], suffixes[order]
        low, high = np.searchsorted(keys, self.keys, "left"), np.searchsorted(keys, self.last, "right")
        found, key = ranges(low, high)
        if not len(found):
            return out
        place, size = suffixes[found], self.sizes[key]
        edges = np.bincount(place, minlength=len(codes) + 1) - np.bincount(place + size, minlength=len(codes) + 1)
        covered = np.cumsum(edges) > 0
        begin = np.flatnonzero(covered & ~np.concatenate([[False], covered[:-1]]))
        end = np.flatnonzero(covered[:-1] & ~covered[1:]) + 1
        for i, b, e in zip((np.searchsorted(offset, begin, "right") - 1).tolist(), begin.tolist(), end.tolist(), strict=True):
            out["spans"][i].append({"start": b - int(offset[i]), "end": e - int(offset[i])})
        # Matches that continue each other lie on one diagonal of text place and benchmark place.
        there, which = ranges(self.by_key[key], self.by_key[key + 1])
        place, size, theirs = place[which], size[which], self.places[there]
        text = np.searchsorted(offset, place, "right") - 1
        order = np.lexsort((place, place - theirs))
        place, size, theirs, text_ = place[order], size[order], theirs[order], text[order]
        new = np.concatenate([[True], (np.diff(place) != 1) | (np.diff(theirs) != 1)])
        start = np.flatnonzero(new)
        length = np.diff(np.append(start, len(place))) - 1 + size[start]
        np.maximum.at(out["longest"], text_[start], length)
        pairs = np.unique(text * len(self.names) + self.items[there])
        for i, k in zip(*np.divmod(pairs, len(self.names)), strict=True):
            out["items"][i].append(self.names[k])
        out["items"] = [sorted(set(x)) for x in out["items"]]
        return out


def blocks(benchmark: DataFrame, key: str, text: str, limit: int = BLOCK_BYTES) -> list[Windows]:
    """The benchmark's windows in blocks of about ``limit`` bytes of text."""
    rows = benchmark.select(F.coalesce(F.col(key).cast("string"), F.lit("")).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    count = math.ceil((rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / limit) or 1
    part = F.pmod(F.xxhash64("key", "text"), F.lit(count))
    return [Windows([tuple(r) for r in rows.where(part == i).collect()]) for i in range(count)]


def with_matches(docs: DataFrame, benchmark: DataFrame, name: str, text: str = "text", keep: list[str] | None = None, key: str = "item_id") -> DataFrame:
    """``docs`` with the struct column ``name`` of what their texts share with the benchmark.

    It holds ``n_words``, ``n_hit`` (words inside any occurrence of a window), ``items`` (ids with
    occurring windows, sorted as strings), ``longest`` (words of the longest verbatim match) and
    ``spans`` (covered words, from and to, numbered from 0).
    """
    kept = docs.columns if keep is None else keep
    found = []
    parts = blocks(benchmark, key, text)
    for windows in parts:
        found.append(free_name(docs, f"matches{len(found)}"))
        more = [*kept, *found[:-1], *([text] if text not in kept else [])]
        docs = annotated(docs, windows.match, MATCHES, found[-1], text, more)
    one = docs[found[0]]
    items, longest, spans = one["items"], one["longest"], one["spans"]
    if len(found) > 1:
        items = F.sort_array(F.array_distinct(F.flatten(F.array(*[docs[f]["items"] for f in found]))))
        longest = F.greatest(*[docs[f]["longest"] for f in found])
        spans = united(F.flatten(F.array(*[docs[f]["spans"] for f in found])))
    n_hit = F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    result = F.struct(one["n_words"].alias("n_words"), n_hit.alias("n_hit"), items.alias("items"), longest.alias("longest"), spans.alias("spans"))
    return docs.select(*kept, result.alias(name))


def united(spans: Column) -> Column:
    """Spans that overlap or touch joined into one, in order."""

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        joins = (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= span["start"])
        return F.when(joins, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.sort_array(spans), F.slice(spans, 1, 0), add)


def contaminated(matches: Column) -> Column:
    """Whether a twentieth of a text's words or more comes from the benchmark."""
    return (matches["n_hit"] > 0) & (matches["n_hit"] * 20 >= matches["n_words"])


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with their columns as they were."""
    name = free_name(docs)
    rows = with_matches(docs, benchmark, name)
    return rows.where(~contaminated(rows[name])).drop(name)


def match_documents(spark: SparkSession, root: str) -> DataFrame:
    """What each row of ``documents`` shares with ``benchmark``, and whether that contaminates it."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    rows = with_matches(docs, read_table(spark, root, "benchmark"), "found", keep=["doc_id"])
    found = rows["found"]
    return rows.select(
        "doc_id",
        found["n_words"].alias("n_words"),
        found["n_hit"].alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(found["items"], ","), 256).alias("items_sha256"),
        contaminated(found).alias("contaminated"),
        found["longest"].alias("longest"),
    )
