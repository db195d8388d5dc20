"""Sources mixed to target sizes, each at its own pace over the course of training.

A source's weight may change during training: a schedule gives its weight in each of several equal
phases. The words it has to supply up to any time are the integral of its schedule, scaled to its
target. Turned around, that demand tells when each word is due: documents take their source's words
in a random but fixed order, and each gets the time at which its own words are due as its position
between 0 and 1. Sorted by position, the documents are the training order.

A target above the size of its source starts the source anew, so documents repeat. The last document
taken supplies only the words still missing, so every source meets its target to the word.

Everything is a DataFrame expression. Running sums are taken over sorted ranges of rows, never over a
whole source, so a source may hold any share of them. Only the table of sources, one row for each, is
ordered in one task. Null texts have no words; documents without words are never taken. A null source
is a source like any other, the last one. Equal rows share out what they get in any order. An empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voyage.config import materialize
from voyage.sources.tables import read_table

#: Weights of sources in their order, repeating, and how each weight's share moves over training.
WEIGHTS = (3, 1, 2)
SCHEDULES = ((4, 3, 2, 1), (1, 1, 1, 1), (1, 2, 3, 4))


def word_count(text: Column) -> Column:
    """Words end at space, tab, line feed, vertical tab, form feed and carriage return; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def by_turns(values: Sequence[object], number: Column) -> Column:
    """The value for each ``number`` from 0, in turns."""
    return F.get(F.array(*[F.array(*map(F.lit, v)) if isinstance(v, tuple) else F.lit(v) for v in values]), number % len(values))


def with_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """``sources`` (``source_size``, ``weight`` above 0) with ``target``: its words in the mix.

    Targets are in proportion to the weights and add up to ``share`` times all sizes, but none is
    above ``most`` times its source's size. What such a source can't supply falls to the others by
    weight. With the sources sorted by the weight at which they run out, the words for one unit of
    weight follow from the totals of those before and after.
    """
    limit = F.col("source_size") * F.lit(float(most))
    order = Window.orderBy((limit / F.col("weight")).asc(), "source")
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    rest = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0))
    unit = sources.withColumn("unit", rest / F.sum("weight").over(later))
    return unit.withColumn("target", F.least(limit, F.max("unit").over(everything) * F.col("weight"))).drop("unit")


def due(part: Column, schedule: Column) -> Column:
    """When a source has supplied ``part`` of its words, from 0 to 1, if its weight follows ``schedule``.

    The integral of the weights is a line within each phase, so each phase is turned around by itself.
    """
    asked = part * F.aggregate(schedule, F.lit(0.0), lambda total, w: total + w)
    start = F.struct(F.lit(0.0).alias("before"), F.lit(0.0).alias("time"))

    def phase(state: Column, weight: Column) -> Column:
        inside = asked - state["before"]
        # Phases that are over count whole, also those without weight.
        done = F.when(inside >= weight, 1.0).when(inside <= 0, 0.0).otherwise(inside / weight)
        return F.struct((state["before"] + weight).alias("before"), (state["time"] + done).alias("time"))

    return F.least(F.aggregate(schedule, start, phase)["time"] / F.size(schedule), F.lit(1.0))


def with_words_before(rows: DataFrame, seed: int) -> DataFrame:
    """``rows`` (``key``, ``source``, ``size``) with ``before``: the words of the source's earlier rows in a random order.

    Rows are sorted over the whole cluster by source, then by a hash of the key. Each sorted
    partition adds up its own rows; the totals of earlier partitions are added to that.
    """
    order = ["source", "draw", "key", "size", "tie"]
    drawn = rows.withColumn("draw", F.xxhash64(F.lit(seed), "key")).withColumn("tie", F.monotonically_increasing_id())
    # The mark holds the number of the sorted partition and the row's place in it (the lower 33 bits).
    placed = drawn.repartitionByRange(*order).sortWithinPartitions(*order).drop("draw", "tie")
    placed = materialize(placed.withColumn("mark", F.monotonically_increasing_id())).withColumn("part", F.shiftright("mark", 33))
    # One row for each partition and source that meet.
    parts = placed.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("source").alias("of"), F.col("part").alias("at"), F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("part", "source").orderBy("mark").rowsBetween(Window.unboundedPreceding, -1)
    summed = placed.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    joined = summed.join(parts, (F.col("part") == F.col("at")) & F.col("source").eqNullSafe(F.col("of")))
    return joined.withColumn("before", F.col("before") + F.col("offset")).drop("mark", "part", "at", "of", "offset")


def mixed(rows: DataFrame, sources: DataFrame, seed: int = 1) -> DataFrame:
    """``rows`` (``key``, ``source``, ``size``) with what the mix takes of them, in training order.

    ``sources`` has one row for each source: ``source``, ``source_size``, ``target`` and
    ``schedule``. ``copies`` lists each time that a row comes up: its ``position`` and the ``words``
    taken. Rows are sorted by the first position; those never taken have no copies and come last.
    """
    plan = sources.select(F.col("source").alias("of"), "source_size", "target", "schedule")
    found = with_words_before(rows, seed).join(plan, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    quota = F.round("target").cast("long")
    rounds = F.when((F.col("size") > 0) & (quota > 0), F.sequence(F.lit(0).cast("long"), F.ceil(quota / F.col("source_size")).cast("long")))

    def copy(number: Column) -> Column:
        begin = number * F.col("source_size") + F.col("before")
        words = F.greatest(F.least(quota - begin, F.col("size")), F.lit(0))
        return F.struct(due((begin + words / 2) / quota, F.col("schedule")).alias("position"), words.alias("words"))

    copies = F.filter(F.transform(F.coalesce(rounds, F.array().cast("array<bigint>")), copy), lambda c: c["words"] > 0)
    found = found.withColumn("copies", copies).drop("before", "schedule").withColumn("position", F.get("copies", F.lit(0))["position"])
    order = [F.col("position").asc_nulls_last(), "key"]
    return found.repartitionByRange(*order).sortWithinPartitions(*order)


def training_order(mix: DataFrame) -> DataFrame:
    """One row for each copy of a row of ``mix``, with ``position`` and ``words``, sorted by position."""
    copies = mix.drop("position").withColumn("copy", F.explode("copies")).drop("copies")
    return copies.select("*", "copy.*").drop("copy").repartitionByRange("position", "key").sortWithinPartitions("position", "key")


def mix_documents(spark: SparkSession, root: str, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """What a mix of 1.5 times all words takes of each row of ``documents``, in training order.

    In alphabetical order, sources weigh 3, 1 and 2 in turns; those of weight 3 fade out over
    training and those of weight 2 fade in. No source is used more than twice.
    """
    docs = read_table(spark, root, "documents")
    sized = materialize(docs.select(F.col("doc_id").alias("key"), "source", word_count(F.col("text")).alias("size")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sources.withColumn("number", number).select("source", "source_size", by_turns(WEIGHTS, F.col("number")).alias("weight"), by_turns(SCHEDULES, F.col("number")).alias("schedule"))
    found = mixed(sized, materialize(with_targets(sources, share, most)))
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda total, c: total + c["words"])
    return found.select(F.col("key").alias("doc_id"), "size", "source_size", "target", taken.alias("taken"), "source", "copies")
