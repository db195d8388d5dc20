"""SentencePiece encoding and decoding with a score-ordered agenda.

A text is cut into segments that no piece crosses. Within a segment, all adjacent symbol pairs that
form a piece wait in an agenda ordered by score, then by position; the best pair merges and its new
neighbours enter the agenda, until none is left. Each distinct segment is encoded once per task and
compared with the sentencepiece library, a batch at a time; a difference stops the job.

Null texts count as empty and have no ids. Repeated rows are encoded alike. Extra columns, also such
as are named like a result, don't matter: results come in a struct column of a free name.
"""

from __future__ import annotations

import hashlib
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from voyage.llm.texts import annotated, free_name
from voyage.llm.vocabulary import SPACE, Vocabulary, model_bytes, vocabulary
from voyage.sources.tables import read_table

#: Segments whose codes a task keeps between slices; a full table starts anew.
KEPT_SEGMENTS = 200_000
#: Text bytes cut into segments at a time; as Python strings, they take many times that.
SLICE_BYTES = 1 << 20
#: Up to so many characters, a plain list is a faster agenda than a heap.
SHORT = 48
NO_PIECE = float("-inf")

IDS = T.StructType().add("ids", T.ArrayType(T.IntegerType()))
DIGESTS = T.StructType().add("n_tokens", "long").add("ids_sha256", "string").add("decoded_sha256", "string")


def merged(segment: str, scores: dict[str, float]) -> list[str]:
    """The symbols of a segment after all merges, best score first and leftmost among equals."""
    symbols = list(segment)
    if len(symbols) <= SHORT:
        return merged_short(symbols, scores)
    agenda = []
    for i in range(len(symbols) - 1):
        pair = symbols[i] + symbols[i + 1]
        if pair in scores:
            agenda.append((-scores[pair], i, i + 1, pair))
    if not agenda:
        return symbols
    heapify(agenda)
    after = list(range(1, len(symbols) + 1))
    before = list(range(-1, len(symbols) - 1))
    while agenda:
        _, left, right, pair = heappop(agenda)
        if not symbols[left] or not symbols[right] or len(symbols[left]) + len(symbols[right]) != len(pair):
            continue  # one of the two has merged otherwise
        symbols[left], symbols[right] = pair, ""
        follower = after[left] = after[right]
        if follower < len(symbols):
            before[follower] = left
            joined = pair + symbols[follower]
            if joined in scores:
                heappush(agenda, (-scores[joined], left, follower, joined))
        leader = before[left]
        if leader >= 0:
            joined = symbols[leader] + pair
            if joined in scores:
                heappush(agenda, (-scores[joined], leader, left, joined))
    return [s for s in symbols if s]


def merged_short(symbols: list[str], scores: dict[str, float]) -> list[str]:
    """The same for few symbols: the agenda holds the score of each adjacent pair, in the order of the text."""
    agenda = [scores.get(a + b, NO_PIECE) for a, b in zip(symbols, symbols[1:])]
    while agenda:
        best = max(agenda)
        if best == NO_PIECE:
            break
        i = agenda.index(best)
        symbols[i] += symbols.pop(i + 1)
        del agenda[i]
        if i < len(agenda):
            agenda[i] = scores.get(symbols[i] + symbols[i + 1], NO_PIECE)
        if i:
            agenda[i - 1] = scores.get(symbols[i - 1] + symbols[i], NO_PIECE)
    return symbols


class Codec:
    """Encodes and decodes texts; remembers segments."""

    def __init__(self, model: bytes) -> None:
        self.vocabulary: Vocabulary = vocabulary(model)
        self.names = {i: piece for piece, i in self.vocabulary.ids.items()}
        self.byte_of = {i: b for b, i in self.vocabulary.bytes.items()}
        self.written: dict[str, str] = {}  # the ids of each segment, with commas between
        self.known: dict[str, list[int]] = {}  # the same as numbers

    def decode(self, ids: list[int]) -> str:
        """The text of ids, with the space that encoding puts before it."""
        out = bytearray()
        for i in ids:
            if i in self.byte_of:
                out.append(self.byte_of[i])
            else:
                out += self.names[i].replace(SPACE, " ").encode()
        return out.decode(errors="replace")

    def learn(self, segments: set[str]) -> None:
        """Encode segments not seen so far and compare their ids with the library's."""
        if len(self.written) > KEPT_SEGMENTS:
            self.written, self.known = {}, {}
        new = [s for s in segments if s not in self.written]
        spelled, scores = self.vocabulary.spelled, self.vocabulary.scores
        # The library puts a space before each text. Segments that begin otherwise follow a line feed.
        lead = self.vocabulary.library.encode("\n")
        texts = [s[1:] if s[0] == SPACE else "\n" + s for s in new]
        for s, theirs in zip(new, self.vocabulary.library.encode(texts, num_threads=1), strict=True):
            ids = [i for symbol in merged(s, scores) for i in spelled(symbol)]
            if s != SPACE and theirs != (ids if s[0] == SPACE else lead + ids):
                raise ValueError(f"ids differ from the library's for {s[:80]!r}")
            self.written[s] = ",".join(map(str, ids))
            self.known[s] = ids

    def segments(self, texts: list[str | None]) -> list[list[str]]:
        """The segments of each text, all of them learned."""
        cut = [self.vocabulary.segments(t or "") for t in texts]
        self.learn(set().union(*cut))
        return cut


_CODECS: dict[bytes, Codec] = {}


def codec(model: bytes) -> Codec:
    """The codec of a model, one in each Python process."""
    if model not in _CODECS:
        _CODECS[model] = Codec(model)
    return _CODECS[model]


def forget() -> None:
    """Drop the codecs of this process."""
    _CODECS.clear()


def encoded(docs: DataFrame, model: bytes, name: str, text: str = "text") -> DataFrame:
    """``docs`` with the struct column ``name``, which holds ``ids``: the token ids of the whole text."""

    def compute(column: pa.Array) -> dict[str, object]:
        own = codec(model)
        written = [",".join(map(own.written.__getitem__, cut)) for cut in own.segments(column.to_pylist())]
        ends = np.cumsum([0, *(w.count(",") + 1 if w else 0 for w in written)])
        ids = np.fromstring(",".join(filter(None, written)), np.int32, sep=",")
        return {"ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))}

    # The task's process lives on; later jobs need its memory more than the table of segments.
    return annotated(docs, compute, IDS, name, text, limit=SLICE_BYTES, done=forget)


def decoded(rows: DataFrame, model: bytes, ids: str, name: str) -> DataFrame:
    """``rows`` with the string column ``name``: the text of the token ids in column ``ids``; null gives null."""

    def run(batches):
        for batch in batches:
            texts = [None if x is None else codec(model).decode(x)[1:] for x in batch.column(ids).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, name])

    return rows.mapInArrow(run, T.StructType([*rows.schema, T.StructField(name, T.StringType())]))


def digests(docs: DataFrame, model: bytes, name: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the struct column ``name``: token count, digest of the ids, digest of the text that the library decodes from them.

    Ids are written in decimal with commas between; digests are SHA-256 in lowercase hex.
    """

    def digest(s: str) -> str:
        return hashlib.sha256(s.encode()).hexdigest()

    def compute(column: pa.Array) -> dict[str, object]:
        own, counts, written, texts = codec(model), [], [], []
        for cut in own.segments(column.to_pylist()):
            ids = list(chain.from_iterable(map(own.known.__getitem__, cut)))
            counts.append(len(ids))
            written.append(digest(",".join(map(own.written.__getitem__, cut))))
            texts.append(digest(own.vocabulary.library.decode(ids) if ids else ""))
        return {"n_tokens": counts, "ids_sha256": written, "decoded_sha256": texts}

    return annotated(docs, compute, DIGESTS, name, text, keep, SLICE_BYTES)


def encode_documents(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text for each row of ``documents``."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return digests(docs, model_bytes(model), "found", keep=["doc_id"]).select("doc_id", "found.*")


def with_token_ids(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with one more column, ``token_ids`` or the next free name: the ids of the whole text."""
    name, column = free_name(docs), free_name(docs, "token_ids")
    rows = encoded(docs, model, name)
    return rows.withColumn(column, rows[name]["ids"]).drop(name)
