"""Whole texts of Arrow batches as byte arrays, and their words as 64-bit hashes.

Operators that need more than column expressions run inside ``mapInArrow``: Spark partitions the
rows, and each task sees its texts as one byte array per slice of rows, so numpy works on millions
of words at once and memory is bounded by the slice (or by the longest single text).
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

SLICE_BYTES = 4 << 20
SLICE_ROWS = 4096
CHUNK_BYTES = 1 << 18
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64

Compute = Callable[[pa.Array], dict[str, object]]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finalizer of splitmix64)."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_codes(word_bytes: Iterable[int], fold: bool = True) -> np.ndarray:
    """A code for each byte that belongs to a word, 0 for others; with ``fold``, A-Z get the codes of a-z."""
    folded = np.arange(256, dtype=np.uint64)
    if fold:
        folded[65:91] += np.uint64(32)
    codes = mix(folded + np.uint64(BASE)) | np.uint64(1)
    inside = np.zeros(256, dtype=bool)
    inside[list(word_bytes)] = True
    return np.where(inside, codes, np.uint64(0))


#: Words end at white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACED = byte_codes(b for b in range(256) if b != 0x20 and not 0x09 <= b <= 0x0D)
#: The same words, with upper and lower case told apart.
EXACT = byte_codes((b for b in range(256) if b != 0x20 and not 0x09 <= b <= 0x0D), fold=False)
#: Words are letters, digits and everything beyond ASCII.
ALPHANUMERIC = byte_codes(b for b in range(256) if b >= 0x80 or chr(b).isalnum())


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each begins (one more than texts); null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def slices(batches: Iterable[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` text bytes and SLICE_ROWS rows; a longer text stands alone."""
    for batch in batches:
        _, at = text_bytes(batch.column(text))
        begin = 0
        while begin < batch.num_rows:
            end = max(begin + 1, int(np.searchsorted(at, at[begin] + limit, side="right")) - 1)
            end = min(end, begin + SLICE_ROWS)
            yield batch.slice(begin, end - begin)
            begin = end


def _powers(n: int, factor: int) -> np.ndarray:
    steps = np.full(n, factor, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


_TABLES = [np.zeros(0, np.uint64), np.zeros(0, np.uint64)]


def _tables(n: int) -> list[np.ndarray]:
    if len(_TABLES[0]) < n:
        _TABLES[:] = _powers(n, BASE), _powers(n, pow(BASE, -1, 1 << 64))
    return _TABLES


def runs(inside: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of every unbroken run of true bytes, and where each text's runs begin.

    Runs never cross texts.
    """
    firsts = at[:-1][at[1:] > at[:-1]]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[firsts] = inside[firsts]
    ends[:-1] &= ~inside[1:]
    lasts = np.append(firsts[1:], len(inside))[: len(firsts)] - 1
    ends[lasts] = inside[lasts]
    begin = np.flatnonzero(begins)
    return begin, np.flatnonzero(ends) + 1, np.searchsorted(begin, at)


def words(data: np.ndarray, at: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and hash of every word, and where each text's words begin.

    Words are runs of bytes that have a code. Equal lower-cased words have equal hashes; two
    different words share a 64-bit hash with a probability of about 2**-64.
    """
    begin, end, first = runs((codes != 0)[data], at)
    hashes = np.empty(len(begin), np.uint64)
    done = 0
    while done < len(begin):
        low = begin[done]
        stop = max(done + 1, int(np.searchsorted(begin, low + CHUNK_BYTES)))
        high = end[stop - 1]
        forth, back = _tables(int(high - low))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(codes[data[low:high]] * forth[: high - low], out=sums[1:])
        b, e = begin[done:stop] - low, end[done:stop] - low
        hashes[done:stop] = mix((sums[e] - sums[b]) * back[b] + (e - b).astype(np.uint64))
        done = stop
    return begin, end, hashes, first


def totals(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The sum of ``values`` over each range ``at[i]:at[i + 1]``."""
    if values.dtype == bool:
        values = values.astype(np.int64)
    sums = np.add.reduceat(np.append(values, values.dtype.type(0)), at[:-1]) if len(at) > 1 else values[:0]
    return np.where(np.diff(at) > 0, sums, values.dtype.type(0))


def give_back() -> None:
    """Return freed memory to the system: Python workers live on and share their executor's limit."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def free_name(docs: DataFrame, name: str = "found") -> str:
    """``name``, with underscores behind it until no column of ``docs`` has it in any case."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def as_array(values: object, kind: pa.DataType) -> pa.Array:
    """``values`` as an Arrow array of the given type."""
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, type=kind)


def annotated(docs: DataFrame, compute: Compute, fields: T.StructType, name: str, text: str = "text", keep: Sequence[str] | None = None, limit: int = SLICE_BYTES, done: Callable[[], None] | None = None) -> DataFrame:
    """``docs`` with a struct column ``name`` of what ``compute`` returns for a slice of texts.

    ``compute`` gets the text column of a slice and returns an array for each of ``fields``.
    ``keep`` names the columns to return besides (all by default), ``limit`` bounds the bytes of a slice.
    ``done`` is called at the end of each task. No row moves between tasks.
    """
    keep = docs.columns if keep is None else list(keep)
    kinds = {f.name: to_arrow_type(f.dataType) for f in fields}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text, limit):
            made = compute(part.column(text))
            found = pa.StructArray.from_arrays([as_array(made[k], kind) for k, kind in kinds.items()], names=list(kinds))
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), found], names=[*keep, name])
        if done:
            done()
        give_back()

    schema = T.StructType([*(docs.schema[c] for c in keep), T.StructField(name, fields)])
    needed = docs.select(*dict.fromkeys([*keep, text]))
    return needed.mapInArrow(run, schema)
