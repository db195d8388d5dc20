"""Missing model inputs filled with values learned from complete ones."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voyage.config import materialize
from voyage.operators.running import running_totals


def medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """The exact median of each column's values that are neither null nor NaN; the mean of the middle two if even in number.

    Equal values are counted first, then the counts are added up in order over the cluster, so no
    task sorts a whole column. A column without values has no entry.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in columns])
    values = df.select(F.explode(pairs).alias("p")).select("p.*").where("value is not null and not isnan(value)")
    counts = materialize(values.groupBy("name", "value").agg(F.count("*").alias("n")))
    placed = running_totals(counts, ["name"], "value", {"below": "n"}).join(counts.groupBy("name").agg(F.sum("n").alias("all")), "name")
    # The middle places, numbered from 0; they are the same if the number is odd.
    low, high = F.expr("(all - 1) div 2"), F.expr("all div 2")
    held = [F.max(F.when((F.col("below") <= at) & (at < F.col("below") + F.col("n")), F.col("value"))) for at in (low, high)]
    return {r["name"]: (r["low"] + r["high"]) / 2 for r in placed.groupBy("name").agg(held[0].alias("low"), held[1].alias("high")).collect()}


def filled(df: DataFrame, values: Mapping[str, object], name: str) -> DataFrame:
    """``df`` with null and NaN replaced by ``values``, and the array column ``name`` of the columns it happened to."""
    floats = {f.name for f in df.schema if f.dataType.typeName() in ("double", "float")}

    def missing(c: str) -> Column:
        return F.col(c).isNull() | F.isnan(c) if c in floats else F.col(c).isNull()

    told = F.array_compact(F.array(*[F.when(missing(c), F.lit(c)) for c in values]))
    return df.withColumns({name: told} | {c: F.when(missing(c), F.lit(v)).otherwise(F.col(c)) for c, v in values.items()})


def lacking(records: DataFrame, provided: str, columns: Sequence[str]) -> list[str]:
    """Those of ``columns`` that some record does not bring, by its array of column names ``provided``.

    Only these need values from elsewhere. ``records`` is read once, and only for that array.
    """
    brought = records.select(provided).distinct().agg(*[F.bool_and(F.coalesce(F.array_contains(provided, c), F.lit(False))).alias(c) for c in columns])
    return [c for c, always in brought.first().asDict().items() if always is False]
