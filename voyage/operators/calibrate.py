"""Scores corrected so that they match observed labels: isotonic regression for many groups at once.

The corrected value is the non-decreasing function of the score that is closest to the labels. It is
constant over blocks of neighbouring scores, and each block has the mean of its labels: wherever a
block's mean isn't above that of the block before, the two are merged.

Merging inside parts of the score range first and across their borders afterwards gives the same
blocks. So the distinct scores are sorted over the whole cluster, every task merges its own part, and
only the blocks that are left go to one task for each group. Their means rise strictly and are
fractions of whole numbers, so n rows leave no more than about n ** (2/3) blocks in each part.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from voyage.config import materialize
from voyage.operators.metrics import score_counts, usable_scores


def merged_blocks(positives: list[int], rows: list[int]) -> list[int]:
    """Where each block begins, given the label counts of consecutive scores."""
    begins: list[int] = []
    pos: list[int] = []
    size: list[int] = []
    for i, (p, n) in enumerate(zip(positives, rows, strict=True)):
        begin = i
        # Whole numbers: means are compared exactly.
        while begins and pos[-1] * n >= p * size[-1]:
            begin, p, n = begins.pop(), p + pos.pop(), n + size.pop()
        begins.append(begin)
        pos.append(p)
        size.append(n)
    return begins


def pooled(points: DataFrame, group: str, score: str) -> DataFrame:
    """``points`` (``group``, ``score``, ``pos``, ``rows``) with ``block``, the first score of the block, and its totals.

    Each partition must be sorted by group and score; blocks don't cross partitions.
    """
    added = [("block", points.schema[score].dataType), ("block_pos", T.LongType()), ("block_rows", T.LongType())]
    kinds = {n: to_arrow_type(t) for n, t in added}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = list(batches)
        if not part:
            return
        table = pa.Table.from_batches(part)
        groups, scores = table[group].to_pylist(), table[score].to_pylist()
        pos, rows = table["pos"].to_pylist(), table["rows"].to_pylist()
        block, block_pos, block_rows, low = [], [], [], 0
        while low < len(groups):
            high = low + 1
            while high < len(groups) and groups[high] == groups[low]:
                high += 1
            begins = [low + b for b in merged_blocks(pos[low:high], rows[low:high])]
            for a, b in zip(begins, [*begins[1:], high], strict=True):
                block += [scores[a]] * (b - a)
                block_pos += [sum(pos[a:b])] * (b - a)
                block_rows += [sum(rows[a:b])] * (b - a)
            low = high
        for name, values in (("block", block), ("block_pos", block_pos), ("block_rows", block_rows)):
            table = table.append_column(name, pa.array(values, kinds[name]))
        yield from table.to_batches(max_chunksize=10_000)

    return points.mapInArrow(run, T.StructType([*points.schema, *[T.StructField(n, t) for n, t in added]]))


def calibrated(rows: DataFrame, group: str, score: str, label: str) -> DataFrame:
    """``rows`` with a number as score, and ``calibrated``: the isotonic fit of the 0/1 ``label`` within the group."""
    usable = usable_scores(rows, score)
    counts = score_counts(usable, [group], score, label).select(group, score, "pos", (F.col("pos") + F.col("neg")).alias("rows"))
    parts = counts.repartitionByRange(group, score).sortWithinPartitions(group, score)
    first = materialize(pooled(parts, group, score))
    blocks = first.where(F.col(score) == F.col("block")).select(group, score, F.col("block_pos").alias("pos"), F.col("block_rows").alias("rows"))
    whole = pooled(blocks.repartition(group).sortWithinPartitions(group, score), group, score)
    values = whole.select(group, F.col(score).alias("block"), (F.col("block_pos") / F.col("block_rows")).alias("calibrated"))
    of_score = first.select(group, score, "block").join(values, [group, "block"]).drop("block")
    return usable.join(of_score, [group, score])
