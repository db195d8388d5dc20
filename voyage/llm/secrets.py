"""Credentials in texts: by pattern, and by formats learned from those that patterns find.

Patterns find assigned passwords and tokens, access keys and long hexadecimal strings. A sample of
them, and one of all other long strings, ordinary words too, are spelled in character classes. Each sample gives
a prefix tree with counts, whose states are merged while their outgoing frequencies agree, which
leaves a small probabilistic automaton. Every other candidate string of the corpus is then scored by
the two automata, and those that look like a credential are reported as well.

Null texts count as empty. Without any credential or any other string to learn from, the patterns
alone decide. Repeated rows and extra columns of any name don't matter.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voyage.config import materialize
from voyage.llm.texts import annotated, free_name, runs, text_bytes
from voyage.sources.tables import read_table

KINDS = ("assign", "access", "hex", "format")
LEAST = {"assign": 12, "access": 18, "hex": 16, "format": 12}
PATTERNS = {
    "assign": re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII),
    "access": re.compile(r"(AKIA[A-Z0-9]+)"),
    "hex": re.compile(r"([0-9a-f]{16,})"),  # a whole run, since it takes all that it can
}
#: Texts that don't match this have no match of any pattern that is long enough.
ANY = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]|AKIA[A-Z0-9]{14}|[0-9a-f]{16}"""

CREDENTIAL = np.zeros(256, bool)
CREDENTIAL[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-")] = True
#: Character classes: hexadecimal and other letters by case, digits; punctuation stands for itself.
CLASSES = str.maketrans({**dict.fromkeys("abcdef", "a"), **dict.fromkeys("ghijklmnopqrstuvwxyz", "g"), **dict.fromkeys("ABCDEF", "A"), **dict.fromkeys("GHIJKLMNOPQRSTUVWXYZ", "G"), **dict.fromkeys("0123456789", "0")})
SYMBOLS = 11  # the classes above, + / _ . = and -

SPANS = T.ArrayType(T.StructType().add("kind", "string").add("start", "integer").add("end", "integer"))


def by_pattern(text: str) -> list[tuple[int, int, int]]:
    """Begin, number of the kind and end of each pattern match that is long enough."""
    found = []
    for k, (kind, pattern) in enumerate(PATTERNS.items()):
        found += [(m.start(), k, m.end()) for m in pattern.finditer(text) if len(m[1]) >= LEAST[kind]]
    return sorted(found)


@dataclass
class State:
    """How many strings came here, how many ended, and where the others went."""

    visits: int = 0
    ends: int = 0
    moves: dict[str, int] = field(default_factory=dict)
    taken: Counter = field(default_factory=Counter)


class Automaton:
    """A probabilistic automaton inferred from strings by merging compatible prefix-tree states."""

    def __init__(self, strings: Iterable[str], doubt: float = 0.05) -> None:
        self.states = [State()]
        self.bound = math.sqrt(0.5 * math.log(2 / doubt))
        for s in strings:
            at = self.states[0]
            for c in s:
                at.visits += 1
                at.taken[c] += 1
                if c not in at.moves:
                    at.moves[c] = len(self.states)
                    self.states.append(State())
                at = self.states[at.moves[c]]
            at.visits += 1
            at.ends += 1
        self.infer()

    def differ(self, a: int, n: int, b: int, m: int) -> bool:
        """Hoeffding's test on two frequencies."""
        return n > 0 and m > 0 and abs(a / n - b / m) > self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))

    def compatible(self, p: int, q: int) -> bool:
        """Whether two states, and all that follow them alike, have like frequencies."""
        waiting = [(p, q)]
        while waiting:
            i, j = waiting.pop()
            x, y = self.states[i], self.states[j]
            if self.differ(x.ends, x.visits, y.ends, y.visits):
                return False
            for c in x.taken.keys() | y.taken.keys():
                if self.differ(x.taken[c], x.visits, y.taken[c], y.visits):
                    return False
                if c in x.moves and c in y.moves and x.moves[c] != y.moves[c] and self.states[y.moves[c]].visits > 4:
                    waiting.append((x.moves[c], y.moves[c]))
        return True

    def fold(self, p: int, q: int) -> None:
        """Add the counts of the tree below ``q`` to ``p`` and what follows it."""
        waiting = [(p, q)]
        while waiting:
            i, j = waiting.pop()
            x, y = self.states[i], self.states[j]
            x.visits += y.visits
            x.ends += y.ends
            x.taken.update(y.taken)
            for c, to in y.moves.items():
                if c in x.moves:
                    waiting.append((x.moves[c], to))
                else:
                    x.moves[c] = to

    def infer(self) -> None:
        kept, at = [0], 0
        while True:
            edge = next(((p, c, q) for p in kept[at:] for c, q in sorted(self.states[p].moves.items()) if q not in kept), None)
            if edge is None:
                return
            p, c, q = edge
            match = next((r for r in kept if self.compatible(r, q)), None)
            if match is None:
                kept.append(q)
            else:
                self.states[p].moves[c] = match
                self.fold(match, q)

    def likelihood(self, s: str) -> float:
        """Natural log of the probability of ``s`` and its end; unseen steps have small ones."""
        at, total = 0, 0.0
        for c in s:
            state = self.states[at]
            total += math.log((state.taken[c] + 0.1) / (state.visits + 0.1 * (SYMBOLS + 1)))
            at = state.moves.get(c, 0)
        state = self.states[at]
        return total + math.log((state.ends + 0.1) / (state.visits + 0.1 * (SYMBOLS + 1)))


@dataclass
class Formats:
    """Automata of credentials and of other strings."""

    secret: Automaton
    other: Automaton
    margin: float = 0.1
    known: dict[str, bool] = field(default_factory=dict)

    def suspicious(self, value: str) -> bool:
        """Whether ``value`` is likelier a credential, by ``margin`` a character."""
        shape = value.translate(CLASSES)
        if shape not in self.known:
            if len(self.known) > 100_000:
                self.known.clear()
            gain = self.secret.likelihood(shape) - self.other.likelihood(shape)
            self.known[shape] = gain > self.margin * len(shape)
        return self.known[shape]


def candidates(column: pa.Array) -> list[list[tuple[int, int, int, str]]]:
    """For each text, its pattern matches and its other strings of 12 credential characters or more.

    Each has begin, number of the kind and end in code points, and its characters.
    """
    texts = column.to_pylist()
    out = [[] for _ in texts]
    for i in np.flatnonzero(pc.fill_null(pc.match_substring_regex(column, ANY), False).to_numpy(zero_copy_only=False)):
        out[i] = [(b, k, e, texts[i][b:e]) for b, k, e in by_pattern(texts[i])]
    data, at = text_bytes(column)
    begin, end, first = runs(CREDENTIAL[data], at)
    long = np.flatnonzero(end - begin >= LEAST["format"])
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)])
    of = np.searchsorted(first, long, side="right") - 1
    low = points[begin[long]] - points[at[of]]
    high = points[end[long]] - points[at[of]]
    format_ = KINDS.index("format")
    # Pattern matches in order of their beginnings, with the furthest end so far: one look tells whether a string meets any.
    starts = [[x[0] for x in spans] for spans in out]
    reach = [list(accumulate((x[2] for x in spans), max)) for spans in out]
    for i, b, e in zip(of.tolist(), low.tolist(), high.tolist(), strict=True):
        before = bisect_left(starts[i], e)
        if not before or reach[i][before - 1] <= b:
            out[i].append((b, format_, e, texts[i][b:e]))
    return out


def learned(docs: DataFrame, text: str = "text", sample: int = 2000, characters: int = 200_000) -> Formats | None:
    """Automata from the credentials that patterns find in ``docs`` and from other strings.

    The driver learns from a sample alone, chosen by hash from the whole corpus: of each sort, up to
    ``sample`` distinct strings that have up to ``characters`` characters together. A string of any length may
    be among them; one that no longer fits is passed over.
    """

    def compute(column: pa.Array) -> dict[str, object]:
        rows = []
        for spans in candidates(column):
            values = {(k != 3, PATTERNS["assign"].sub(r"\1", v) if k == 0 else v) for _, k, _, v in spans}
            rows.append([{"secret": s, "value": v} for s, v in sorted(values)])
        return {"values": rows}

    fields = T.StructType().add("values", T.ArrayType(T.StructType().add("secret", "boolean").add("value", "string")))
    found = annotated(docs.select(F.col(text).alias("text")), compute, fields, "found", keep=[])
    values = found.select(F.explode("found.values").alias("v")).select("v.*", F.xxhash64("v.value").alias("id"))
    values = materialize(values.distinct())
    strings = {}
    for secret in (True, False):
        sort = values.where(F.col("secret") == secret)
        left, chosen = characters, []
        for r in sort.select("id", F.length("value").alias("n")).orderBy("id", "n").limit(sample).collect():
            if r["n"] <= left:
                left -= r["n"]
                chosen.append(r["id"])
        fitting = sort.where(F.col("id").isin(chosen) & (F.length("value") <= characters)).orderBy("id", "value")
        strings[secret] = [r["value"].translate(CLASSES) for r in fitting.collect()]
    return Formats(Automaton(strings[True]), Automaton(strings[False])) if all(strings.values()) else None


def found_secrets(column: pa.Array, formats: Formats | None) -> list[list[tuple[int, int, int]]]:
    """For each text, begin, number of the kind and end of each credential, in order."""
    last = KINDS.index("format")
    return [
        sorted((b, k, e) for b, k, e, v in spans if k != last or (formats and formats.suspicious(v)))
        for spans in candidates(column)
    ]


def with_secrets(docs: DataFrame, formats: Formats | None, name: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the struct column ``name``: ``spans`` of all credentials, in code points, end exclusive."""

    def compute(column: pa.Array) -> dict[str, object]:
        return {"spans": [[{"kind": KINDS[k], "start": b, "end": e} for b, k, e in row] for row in found_secrets(column, formats)]}

    return annotated(docs, compute, T.StructType().add("spans", SPANS), name, text, keep)


def redacted(docs: DataFrame, text: str = "text", put: str = "[secret]") -> DataFrame:
    """``docs`` with ``put`` in place of every credential in column ``text``; null stays null."""
    formats = learned(docs, text)

    def compute(column: pa.Array) -> dict[str, object]:
        out = []
        for value, spans in zip(column.to_pylist(), found_secrets(column, formats), strict=True):
            parts, at = [], 0
            for b, _, e in spans:
                if e > at:
                    parts += [value[at:b], put] if b >= at else []
                    at = e
            out.append("".join([*parts, value[at:]]) if parts else value)
        return {"text": out}

    name = free_name(docs)
    rows = annotated(docs, compute, T.StructType().add("text", "string"), name, text)
    return rows.withColumn(text, rows[name]["text"]).drop(name)


def written(spans: Column) -> Column:
    """Spans as text: ``kind:start:end`` with commas between."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def scan_documents(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in each row of ``documents``: counts by pattern, digest of pattern spans, all spans."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    spans = F.col("found.spans")
    kinds = F.transform(spans, lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    base = F.filter(spans, lambda x: x["kind"] != "format")
    rows = with_secrets(docs, learned(docs), "found", keep=["doc_id"])
    return rows.select("doc_id", *counts[:-1], F.sha2(written(base), 256).alias("base_sha256"), written(spans).alias("spans"), counts[-1])
