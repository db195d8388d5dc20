"""Text quality by a regularised quadratic discriminant over document statistics.

Each whole text gives a few statistics (shares of character kinds, word and line lengths, repeats),
transformed to be roughly normal. Labelled rows give a mean and a covariance for each class, summed
up in one pass over all of them. Covariances shrink towards the classes' common one and towards a
sphere, and are kept as Cholesky factors. A text's score is the logistic of the difference of its
two log densities, which are Mahalanobis distances under these factors.

Null texts count as empty; empty texts have a score as well. Labels that are null, or of rows that
don't exist, are left out; a row with several labels counts once for each different one. If a class
has no labelled rows, every text gets the labels' share of ones (one half if there are none).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voyage.llm.texts import SLICE_BYTES, SPACED, annotated, free_name, text_bytes, totals, words
from voyage.sources.tables import read_table

KINDS = ("lower", "upper", "digit", "high", "space", "line", "stop", "mark", "symbol")
FEATURES = (*KINDS, "bytes", "word_length", "word_spread", "distinct", "repeats", "line_length", "runs")


def _kinds() -> np.ndarray:
    """The kind of each byte: letters, digits, bytes beyond ASCII, white space, punctuation and symbols."""
    kinds = np.full(256, KINDS.index("symbol"), np.uint8)
    for kind, members in {
        "lower": range(97, 123), "upper": range(65, 91), "digit": range(48, 58), "high": range(128, 256),
        "space": b" \t", "line": b"\r\n", "stop": b".,;:'-", "mark": b"!?",
    }.items():
        kinds[list(members)] = KINDS.index(kind)
    return kinds


BYTE_KINDS = _kinds()


def statistics(column: pa.Array) -> np.ndarray:
    """One row for each text, one column for each of FEATURES."""
    data, at = text_bytes(column)
    n = len(column)
    sizes = np.diff(at)
    kinds = BYTE_KINDS[data]
    row = np.repeat(np.arange(n, dtype=np.int64) * len(KINDS), sizes)
    counts = np.bincount(row + kinds, minlength=n * len(KINDS)).reshape(n, -1)
    begin, end, hashes, first = words(data, at, SPACED)
    n_words = np.diff(first)
    some = np.maximum(n_words, 1)
    length = (end - begin).astype(float)
    mean = totals(length, first) / some
    spread = np.sqrt(np.maximum(totals(length**2, first) / some - mean**2, 0))
    of = np.repeat(np.arange(n, dtype=np.uint64), n_words)
    different = np.unique((of << np.uint64(40)) | (hashes >> np.uint64(24)))
    distinct = np.bincount((different >> np.uint64(40)).astype(np.int64), minlength=n)
    again = np.zeros(len(begin), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])
    same = np.zeros(len(data), bool)
    same[1:] = (data[1:] == data[:-1]) & (kinds[1:] >= KINDS.index("stop"))
    lines = counts[:, KINDS.index("line")] + 1
    return np.column_stack([
        np.log((counts + 0.5) / (sizes[:, None] + 10)),
        np.log1p(sizes), np.log1p(mean), np.log1p(spread), distinct / some,
        np.log((totals(again, first) + 0.5) / (n_words + 10)), np.log1p(sizes / lines),
        np.log((totals(same, at) + 0.5) / (sizes + 10)),
    ])


@dataclass(frozen=True)
class Discriminant:
    """Means and inverse Cholesky factors of both classes, and the share of ones."""

    share: float
    means: np.ndarray | None = None
    factors: np.ndarray | None = None
    shift: float = 0.0

    def score(self, x: np.ndarray) -> np.ndarray:
        """Between 0 and 1 for each row; higher where label 1 is likelier."""
        if self.means is None:
            return np.full(len(x), self.share)
        zero, one = ((((x - m) @ f.T) ** 2).sum(axis=1) for m, f in zip(self.means, self.factors, strict=True))
        return 1 / (1 + np.exp(np.clip(-(self.shift + (zero - one) / 2), -700, 700)))


def fitted(n: np.ndarray, sums: np.ndarray, products: np.ndarray, common: float = 0.6, sphere: float = 0.3) -> Discriminant:
    """The discriminant of two classes from their row counts, sums and sums of products.

    ``common`` is the weight of the pooled covariance, ``sphere`` that of independent features with
    their pooled variances.
    """
    share = float((n[1] + 1) / (n.sum() + 2))
    if n.min() < 1:
        return Discriminant(share)
    means = sums / n[:, None]
    scatter = products - n[:, None, None] * means[:, :, None] * means[:, None, :]
    pooled = scatter.sum(axis=0) / n.sum()
    own = scatter / n[:, None, None]
    round_ = np.diag(np.diag(pooled) + 1e-6)
    shrunk = (1 - common - sphere) * own + common * pooled + sphere * round_ + 1e-6 * np.eye(len(pooled))
    lower = np.linalg.cholesky(shrunk)
    logs = np.log(np.diagonal(lower, axis1=1, axis2=2)).sum(axis=1)
    return Discriminant(share, means, np.linalg.inv(lower), float(np.log(n[1] / n[0]) + logs[0] - logs[1]))


def held_out(key: str) -> Column:
    """Whether a row is kept from training: one in three, by the checksum of its key."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality", text: str = "text", limit: int = SLICE_BYTES) -> Discriminant:
    """Fit on all labelled rows of ``docs`` that ``held_out`` doesn't keep back.

    Texts stay where they are; only their statistics are joined with the labels. The driver gets
    the classes' sums, whose number depends on the number of features alone.
    """
    d = len(FEATURES)
    fields = T.StructType().add("x", T.ArrayType(T.DoubleType()))
    rows = docs.where(~held_out(key)).select(F.col(key).alias("key"), F.col(text).alias("text"))
    found = annotated(rows, lambda column: {"x": list(statistics(column))}, fields, "found", keep=["key"], limit=limit)
    marks = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).distinct()

    def moments(batches):
        total = np.zeros((2, 1 + d + d * d))
        for batch in batches:
            x = np.array(batch.column("x").to_pylist(), float).reshape(-1, d)
            y = batch.column("label").to_numpy(zero_copy_only=False)
            for k in (0, 1):
                own = x[y == k]
                total[k] += np.concatenate([[len(own)], own.sum(axis=0), (own.T @ own).ravel()])
        label_, place = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(label_.ravel(), pa.int32()), pa.array(place.ravel(), pa.int32()), pa.array(total.ravel())], names=["label", "place", "value"])

    sums = found.join(marks, "key").select("label", "found.x").mapInArrow(moments, "label int, place int, value double")
    total = np.zeros((2, 1 + d + d * d))
    for row in sums.groupBy("label", "place").agg(F.sum("value").alias("value")).collect():
        total[row["label"], row["place"]] = row["value"]
    return fitted(total[:, 0], total[:, 1 : 1 + d], total[:, 1 + d :].reshape(2, d, d))


def scored(docs: DataFrame, model: Discriminant, name: str, text: str = "text", keep: list[str] | None = None, limit: int = SLICE_BYTES) -> DataFrame:
    """``docs`` with the struct column ``name``, which holds ``score``. A task works on ``limit`` text bytes at a time."""
    return annotated(docs, lambda column: {"score": model.score(statistics(column))}, T.StructType().add("score", "double"), name, text, keep, limit)


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and predicted label of each row of ``documents``, learned from ``labels``."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = fit(docs, read_table(spark, root, "labels"))
    rows = scored(docs, model, "found", keep=["doc_id"]).select("doc_id", held_out("doc_id").alias("held_out"), "found.score")
    return rows.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def good_only(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose predicted label is 1, with their columns as they were.

    All columns pass through the tasks, so these take smaller slices of texts.
    """
    name = free_name(docs)
    rows = scored(docs, fit(docs, labels, limit=SLICE_BYTES // 4), name, limit=SLICE_BYTES // 4)
    return rows.where(rows[name]["score"] >= 0.5).drop(name)
