"""Texts reordered for fill-in-the-middle training: a model reads both ends and learns to write the middle.

Two cuts, drawn from a row's key, part a text into prefix, middle and suffix. The output puts the
middle last: ``<P>prefix<S>suffix<M>middle`` (form ``psm``) or ``<S>suffix<P>prefix<M>middle`` (form
``spm``). Some rows stay as they are (form ``plain``), among them every text that holds a marker, so
the text can always be read back.

Cuts fall between characters, but texts are stored as UTF-8, where a character takes one to four
bytes. ``RankIndex`` finds the byte of any character: straight segments follow the offsets of all
characters with a bounded error, and the error of each character is stored in one byte. A cut is then
predicted by its segment and corrected exactly.

Spark deals out the rows; a task holds one slice of texts at a time, or one longer text. Null texts
count as empty and stay plain. A null key draws like the key ''. Repeated rows get equal results. An
empty table gives an empty result. Extra columns stay, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voyage.llm.texts import free_name, give_back, slices, text_bytes
from voyage.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bytes indexed at a time. Their offsets take eight bytes each only while segments are fitted.
BLOCK_BYTES = 1 << 20
#: The largest distance of an offset from its segment.
ERROR = 127


class RankIndex:
    """The byte offset of each character of a UTF-8 byte array.

    ``first`` (character), ``offset`` (its byte) and ``slope`` (bytes a character) describe the
    segments; ``residual`` is what each character's offset differs from its segment by.
    """

    def __init__(self, data: np.ndarray) -> None:
        first, offset, slope, residual = [], [], [], []
        self.n = 0
        for begin in range(0, len(data), BLOCK_BYTES):
            # Bytes 10xxxxxx continue a character.
            offsets = np.flatnonzero((data[begin : begin + BLOCK_BYTES] & 0xC0) != 0x80) + begin
            if not len(offsets):
                continue
            starts, slopes, errors = self._fit(offsets)
            first.append(starts + self.n)
            offset.append(offsets[starts])
            slope.append(slopes)
            residual.append(errors)
            self.n += len(offsets)
        self.first, self.offset = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (first, offset))
        self.slope = np.concatenate([np.zeros(0), *slope])
        self.residual = np.concatenate([np.zeros(0, np.int8), *residual])
        self.end = len(data)

    @staticmethod
    def _fit(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, slopes and errors of segments; those with too large an error are halved until none is left.

        A segment of 64 characters is always close enough.
        """
        ranks = np.arange(len(offsets))
        starts = np.zeros(1, np.int64)
        while True:
            ends = np.append(starts[1:], len(offsets))
            slopes = (offsets[ends - 1] - offsets[starts]) / np.maximum(ends - 1 - starts, 1)
            lengths = ends - starts
            line = np.repeat(offsets[starts], lengths) + np.rint((ranks - np.repeat(starts, lengths)) * np.repeat(slopes, lengths)).astype(np.int64)
            errors = offsets - line
            far = np.maximum.reduceat(np.abs(errors), starts) > ERROR
            if not far.any():
                return starts, slopes, errors.astype(np.int8)
            starts = np.sort(np.concatenate([starts, (starts + lengths // 2)[far]]))

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        """The byte where each of the given characters begins; behind the last one, the end."""
        if not self.n:
            return np.full(len(ranks), self.end)
        inside = np.minimum(ranks, self.n - 1)
        segment = np.searchsorted(self.first, inside, side="right") - 1
        predicted = self.offset[segment] + np.rint((inside - self.first[segment]) * self.slope[segment]).astype(np.int64)
        return np.where(ranks < self.n, predicted + self.residual[inside], self.end)

    def ranks(self, offsets: np.ndarray) -> np.ndarray:
        """The number of characters before each of the given bytes, which must begin one or be the end."""
        low, high = np.zeros(len(offsets), np.int64), np.full(len(offsets), self.n)
        while (low < high).any():
            middle = (low + high) // 2
            before = self.offsets(middle) < offsets
            low, high = np.where(before & (low < high), middle + 1, low), np.where(before, high, middle)
        return low


def draws(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32: the first groups of eight digits of the SHA-256 of ``seed:key``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def reordered(docs: DataFrame, key: str, name: str, text: str = "text", seed: int = 1, plain: int = 10, spm: int = 20) -> DataFrame:
    """``docs`` with a struct column ``name`` of ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``plain`` percent of the rows stay as they are, ``spm`` percent of the others put the suffix
    first. ``n`` counts the text's characters; the other counts are null for plain rows.
    """
    whole = F.coalesce(text, F.lit(""))
    h1, h2, h3, h4 = draws(F.col(key), seed)
    n = F.char_length(whole).cast("long")
    marked = [F.contains(whole, F.lit(m)) for m in (PREFIX, SUFFIX, MIDDLE)]
    stays = (n == 0) | marked[0] | marked[1] | marked[2] | (h3 % 100 >= 100 - plain)
    form = F.when(stays, "plain").when(h4 % 100 < spm, "spm").otherwise("psm")
    cuts = F.when(~stays, F.struct(F.least(h1 % (n + 1), h2 % (n + 1)).alias("a"), F.greatest(h1 % (n + 1), h2 % (n + 1)).alias("b")))
    cut, output = free_name(docs, "cut"), free_name(docs, "output")
    rows = docs.withColumn(cut, F.struct(n.alias("n"), form.alias("form"), cuts["a"].alias("a"), cuts["b"].alias("b")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            made = _outputs(part.column(text), part.column(cut))
            yield pa.RecordBatch.from_arrays([*part.columns, made], names=[*part.schema.names, output])
        give_back()

    rows = rows.mapInArrow(run, T.StructType([*rows.schema, T.StructField(output, T.StringType())]))
    a, b = F.col(cut)["a"], F.col(cut)["b"]
    found = F.struct(F.col(cut)["n"].alias("n"), F.col(cut)["form"].alias("form"), a.alias("prefix_chars"), (b - a).alias("middle_chars"), F.col(output).alias("output"))
    return rows.withColumn(name, found).drop(cut, output)


def _outputs(texts: pa.Array, cuts: pa.StructArray) -> pa.Array:
    """Each text with its parts in the order of its form."""
    data, at = text_bytes(texts)
    index = RankIndex(data)
    begin = index.ranks(at[:-1])
    forms = cuts.field("form").to_pylist()
    first, second = (index.offsets(begin + cuts.field(c).fill_null(0).to_numpy(zero_copy_only=False)) for c in ("a", "b"))
    raw = memoryview(data)
    made = []
    for form, low, a, b, high in zip(forms, at[:-1].tolist(), first.tolist(), second.tolist(), at[1:].tolist(), strict=True):
        prefix, middle, suffix = raw[low:a], raw[a:b], raw[b:high]
        if form == "plain":
            made.append(bytes(raw[low:high]))
        elif form == "psm":
            made.append(b"".join([PREFIX.encode(), prefix, SUFFIX.encode(), suffix, MIDDLE.encode(), middle]))
        else:
            made.append(b"".join([SUFFIX.encode(), suffix, PREFIX.encode(), prefix, MIDDLE.encode(), middle]))
    return pa.array(made, pa.binary()).cast(pa.string())


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    def between(left: str, right: str) -> Column:
        return F.split_part(F.split_part(output, F.lit(left), F.lit(2)), F.lit(right), F.lit(1))

    middle = F.split_part(output, F.lit(MIDDLE), F.lit(2))
    psm = F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE))
    spm = F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX))
    return F.when(form == "plain", output).when(form == "psm", psm).otherwise(spm)


def cut_documents(spark: SparkSession, root: str) -> DataFrame:
    """Form, part lengths and digests of output and restored text for each row of ``documents``."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = reordered(docs, "doc_id", "found").select("doc_id", "found.*")
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
