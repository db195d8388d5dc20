"""Token counts by merging many pre-tokens at once.

The distinct pre-tokens of a slice of texts are held as ragged arrays: a matrix for each length, one
row a pre-token. In each round every row finds its lowest-rank adjacent pair (the leftmost among
equals), all rows merge theirs at once and so move on to the matrix that is one symbol narrower;
rows without a mergeable pair are done and their width is their count. A pre-token of more than 64
characters would take a round for each merge; an agenda of its pairs counts it in near-linear time.

Null texts count as empty: no bytes, no tokens. Repeated rows and extra columns of any name are fine.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voyage.llm.pieces import merged
from voyage.llm.texts import annotated
from voyage.llm.vocabulary import model_bytes, vocabulary
from voyage.sources.tables import read_table

LONG = 64
NEVER = np.int32(2**31 - 1)
KEPT_PRETOKENS = 400_000
COUNTS = T.StructType().add("n_bytes", "long").add("n_tokens", "long")


class Ranks:
    """Which symbol pairs merge, in which order and into what."""

    def __init__(self, model: bytes) -> None:
        self.vocabulary = vocabulary(model)
        scores = self.vocabulary.scores
        names = [*scores, *sorted({c for piece in scores for c in piece} - scores.keys())]
        self.symbols = {name: i + 1 for i, name in enumerate(names)}
        order = {s: i for i, s in enumerate(sorted(set(scores.values()), reverse=True))}
        pairs = sorted(
            (self.symbols[p[:k]] * (len(names) + 1) + self.symbols[p[k:]], order[score], self.symbols[p])
            for p, score in scores.items()
            for k in range(1, len(p))
            if p[:k] in self.symbols and p[k:] in self.symbols
        )
        self.width = len(names) + 1
        self.keys, ranks, self.into = (np.array(x) for x in zip(*pairs, strict=True))
        self.ranks = ranks.astype(np.int32)
        self.counts: dict[str, int] = {}

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank of each pair, NEVER if it doesn't merge, and its place in the table."""
        keys = left.astype(np.int64) * self.width + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NEVER), at

    def extra(self, characters: str) -> int:
        """Tokens that characters outside the vocabulary take beyond one each: their bytes."""
        return sum(len(c.encode()) - 1 for c in characters if c not in self.vocabulary.ids)

    def count(self, words: list[str]) -> list[int]:
        """How many tokens each pre-token becomes."""
        by_length = defaultdict(list)
        for i, word in enumerate(words):
            by_length[len(word)].append(i)
        out = np.zeros(len(words), np.int64)
        codes = self.symbols.get
        rows, held = np.zeros(0, np.int64), None
        for length in range(max((n for n in by_length if n <= LONG), default=0), 0, -1):
            own = by_length.get(length, [])
            fresh = np.array([codes(c, 0) for i in own for c in words[i]], np.int32).reshape(len(own), length)
            ranks = self.look_up(fresh[:, :-1], fresh[:, 1:])[0]
            if held is not None:
                fresh, ranks = np.concatenate([held[0], fresh]), np.concatenate([held[1], ranks])
            rows = np.concatenate([rows, np.array(own, np.int64)])
            if length == 1:
                out[rows] = 1
                break
            best = ranks.argmin(axis=1)
            going = ranks[np.arange(len(rows)), best] != NEVER
            out[rows[~going]] = length
            rows, held = rows[going], self.narrower(fresh[going], ranks[going], best[going])
        for length in (n for n in by_length if n > LONG):
            for i in by_length[length]:
                out[i] = len(merged(words[i], self.vocabulary.scores))
        known = self.vocabulary.ids
        return [int(n) + (0 if all(c in known for c in word) else self.extra(word)) for n, word in zip(out, words, strict=True)]

    def narrower(self, symbols: np.ndarray, ranks: np.ndarray, best: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All rows after the merge of the pair that begins at ``best``; each loses one symbol."""
        n, width = symbols.shape
        row = np.arange(n)
        _, at = self.look_up(symbols[row, best], symbols[row, best + 1])
        symbols[row, best] = self.into[at]
        stay = np.ones((n, width), bool)
        stay[row, best + 1] = False
        symbols = symbols[stay].reshape(n, width - 1)
        stay = np.ones((n, width - 1), bool)
        stay[row, best] = False
        ranks = ranks[stay].reshape(n, width - 2)
        for shift in (-1, 0):  # the pairs before and behind the merged symbol
            i = best + shift
            some = (i >= 0) & (i < width - 2)
            ranks[row[some], i[some]] = self.look_up(symbols[row[some], i[some]], symbols[row[some], i[some] + 1])[0]
        return symbols, ranks

    def of_texts(self, texts: list[str | None]) -> list[int]:
        """The number of tokens of each whole text."""
        cut = [self.vocabulary.segments(t or "") for t in texts]
        if len(self.counts) > KEPT_PRETOKENS:
            self.counts = {}
        new = [w for w in set().union(*cut) if w not in self.counts]
        self.counts.update(zip(new, self.count(new), strict=True))
        return [sum(map(self.counts.__getitem__, words)) for words in cut]


_RANKS: dict[bytes, Ranks] = {}


def ranks(model: bytes) -> Ranks:
    """The merge ranks of a model, one table in each Python process."""
    if model not in _RANKS:
        _RANKS[model] = Ranks(model)
    return _RANKS[model]


def token_counts(docs: DataFrame, model: bytes, name: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the struct column ``name``: UTF-8 bytes and tokens of the whole text."""

    def compute(column: pa.Array) -> dict[str, object]:
        return {"n_bytes": pc.fill_null(pc.binary_length(column), 0).cast(pa.int64()), "n_tokens": ranks(model).of_texts(column.to_pylist())}

    return annotated(docs, compute, COUNTS, name, text, keep)


def count_documents(spark: SparkSession, root: str, model: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of each row of ``documents``, and whether it has more than ``limit`` tokens."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    counted = token_counts(docs, model_bytes(model), "found", keep=["doc_id"]).select("doc_id", "found.*")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
