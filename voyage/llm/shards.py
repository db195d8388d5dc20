"""Rows sorted along a Hilbert curve over several metadata columns and cut into equal shards.

Each column is quantised into cells that hold about equally many rows. The Hilbert curve visits all
combinations of cells so that neighbours on the curve are near each other in every column. A shard
is a run of the curve, so its files span a narrow range of all columns at once, and a reader that
filters on any of them skips most files by their minimum and maximum.

Everything is a DataFrame expression. Ties on the curve are broken by the key and then by the row's
place in the input, so a cell that holds a third of all rows is spread over many tasks. Nulls fall
into the lowest cell. An empty table gives an empty result. Repeated rows get places of their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voyage.config import materialize
from voyage.llm.texts import free_name
from voyage.sources.tables import read_table

DIMENSIONS = ("lang", "source", "n_chars")


def text_cuts(rows: DataFrame, column: str, shares: Sequence[float]) -> list[str]:
    """The strings up to which each of ``shares`` of the column's values lies, compared in full.

    Distinct values are counted first, then sorted in ranges; a row for each range gives what comes before it.
    """
    values = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    values = materialize(values.repartitionByRange("value").withColumn("part", F.spark_partition_id()))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = values.groupBy("part").agg(F.sum("n").alias("size"))
    sizes = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"), F.sum("size").over(Window.partitionBy()).alias("total"))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("part").orderBy("value"))
    placed = values.join(F.broadcast(sizes), "part").select("value", (upto / F.col("total")).alias("upto"))
    cuts = placed.agg(*[F.min(F.when(F.col("upto") >= share, F.col("value"))) for share in shares]).first()
    return [cut for cut in cuts if cut is not None]


def curve_index(rows: DataFrame, cells: Sequence[str], bits: int, name: str) -> DataFrame:
    """``rows`` with the place ``name`` of their cells on the Hilbert curve, instead of ``cells``.

    Each cell number has ``bits`` bits. The steps undo the curve's rotations from the highest bit
    down, then take the Gray code; each step reads the columns of the step before.
    """
    first, last = cells[0], cells[-1]
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for cell in cells:
            x, y = F.col(first), F.col(cell)
            upper = y.bitwiseAND(bit) != 0
            swap = x.bitwiseXOR(y).bitwiseAND(below)
            turned = {first: F.when(upper, x.bitwiseXOR(F.lit(below))).otherwise(x.bitwiseXOR(swap))}
            if cell != first:
                turned[cell] = F.when(upper, y).otherwise(y.bitwiseXOR(swap))
            rows = rows.withColumns(turned)
    for before, cell in zip(cells, cells[1:], strict=False):
        rows = rows.withColumn(cell, F.col(cell).bitwiseXOR(F.col(before)))
    flip = F.lit(0)
    for level in range(bits - 1, 0, -1):
        flip = flip.bitwiseXOR(F.when(F.col(last).bitwiseAND(1 << level) != 0, (1 << level) - 1).otherwise(0))
    flipped = free_name(rows, "flip")
    rows = rows.withColumn(flipped, flip)
    index = F.lit(0).cast("long")
    for level in range(bits - 1, -1, -1):
        for cell in cells:
            bit = F.shiftright(F.col(cell).bitwiseXOR(F.col(flipped)), level).bitwiseAND(1)
            index = F.shiftleft(index, 1).bitwiseOR(bit.cast("long"))
    return rows.withColumn(name, index).drop(*cells, flipped)


def quantised(rows: DataFrame, dimensions: Sequence[str], bits: int, names: Sequence[str]) -> DataFrame:
    """``rows`` with a cell number from 0 to ``2**bits - 1`` for each dimension, cut at its quantiles."""
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    texts = [d for d in dimensions if isinstance(rows.schema[d].dataType, T.StringType)]
    values = {d: F.col(d) if d in texts else F.col(d).cast("double") for d in dimensions}
    cuts = {d: text_cuts(rows, d, shares) for d in texts}
    numbers = [d for d in dimensions if d not in texts]
    if numbers:
        found = rows.agg(*[F.percentile_approx(values[d], shares, 10_000) for d in numbers]).first()
        cuts |= {d: at or [] for d, at in zip(numbers, found, strict=True)}
    cells = {}
    for name, (dimension, value) in zip(names, values.items(), strict=True):
        above = [F.when(value > cut, 1).otherwise(0) for cut in cuts[dimension]]
        cells[name] = sum(above, F.lit(0))
    return rows.withColumns(cells)


def curve_shards(rows: DataFrame, dimensions: Sequence[str], key: str, shards: int, bits: int = 4) -> DataFrame:
    """``rows`` with ``curve`` (place on the curve), ``shard`` and ``slot`` (from 0, without gaps).

    Row counts of shards are at most one apart. ``rows`` must not have columns of these names.
    """
    names = [free_name(rows, f"cell{i}") for i in range(len(dimensions))]
    placed = curve_index(quantised(rows, dimensions, bits, names), names, bits, "curve")
    tie, mark = free_name(placed, "tie"), free_name(placed, "mark")
    order = ["curve", key, tie]
    placed = placed.withColumn(tie, F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    # The mark holds the number of the sorted partition and the row's place in it (the lower 33 bits).
    placed = materialize(placed.drop(tie).withColumn(mark, F.monotonically_increasing_id()))
    part, n, before = free_name(placed, "part"), free_name(placed, "n"), free_name(placed, "before")
    placed = placed.withColumn(part, F.shiftright(mark, 33))
    # One row for each partition, so a single task can add them up.
    sizes = placed.groupBy(part).agg(F.count("*").alias(n))
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    total = Window.partitionBy()
    sizes = sizes.select(part, F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(before), F.sum(n).over(total).alias(n))
    placed = placed.join(F.broadcast(sizes), part)
    position = F.col(before) + F.col(mark).bitwiseAND((1 << 33) - 1)
    placed = placed.withColumn(before, position).withColumn("shard", F.expr(f"cast(`{before}` * {shards} div `{n}` as int)"))
    first = F.expr(f"(cast(shard as bigint) * `{n}` + {shards - 1}) div {shards}")
    return placed.withColumn("slot", F.col(before) - first).drop(mark, part, n, before)


def shard_ranges(placed: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Rows, minimum and maximum of each dimension per shard: what a reader prunes files by."""
    ends = [f(d).alias(f"{p}_{d}") for d in dimensions for p, f in (("min", F.min), ("max", F.max))]
    return placed.groupBy("shard").agg(F.count("*").alias("n_rows"), *ends)


def shard_documents(spark: SparkSession, root: str, shards: int = 8) -> DataFrame:
    """Shard and slot of each row of ``documents``, in curve order over language, source and length.

    ``size`` is the UTF-8 length plus one and ``text_crc32`` the checksum of the text; a null text
    counts as empty. The law is ``rows``: row counts of shards are at most one apart.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), *DIMENSIONS
    )
    return curve_shards(docs, DIMENSIONS, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve"
    )
