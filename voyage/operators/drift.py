"""How far the values of many groups of rows are from those of one reference table.

For numbers the distance is the largest difference between the two shares of values up to x, over all
x. It is reached at one of the group's own values or just below one, because between them the group's
share doesn't change. So no group is compared with the whole reference: each of its distinct values
looks up how much of the reference lies below and at it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voyage.config import materialize
from voyage.operators.running import running_totals


def _long(df: DataFrame, columns: Sequence[str], sql_type: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row for each row and column: ``feature`` and ``value``; NaN becomes null."""
    values = [F.col(c).cast(sql_type) for c in columns]
    if sql_type == "double":
        values = [F.when(~F.isnan(v), v) for v in values]
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), v.alias("value")) for c, v in zip(columns, values)])
    return df.select(*keep, F.explode(pairs).alias("_p")).select(*keep, "_p.*")


def _counts(long: DataFrame, by: Sequence[str], name: str) -> DataFrame:
    return long.where("value IS NOT NULL").groupBy(*by, "value").agg(F.count("*").alias(name))


def number_distance(df: DataFrame, reference: DataFrame, group: str, columns: Sequence[str]) -> DataFrame:
    """``group``, ``feature``, ``distance`` of number columns, for pairs with values on both sides."""
    own = materialize(_counts(_long(df, columns, "double", [group]), [group, "feature"], "n"))
    theirs = _counts(_long(reference, columns, "double"), ["feature"], "m")
    # Values that only groups have count 0 in the reference, which gives them a place in its order.
    values = theirs.unionByName(own.select("feature", "value", F.lit(0).cast("bigint").alias("m")).distinct())
    values = materialize(values.groupBy("feature", "value").agg(F.sum("m").alias("m")))
    below = running_totals(values, ["feature"], "value", {"m_below": "m"})
    totals = own.groupBy(group, "feature").agg(F.sum("n").alias("n_all")).join(values.groupBy("feature").agg(F.sum("m").alias("m_all")), "feature")
    placed = running_totals(own, [group, "feature"], "value", {"n_below": "n"}).join(below, ["feature", "value"]).join(totals, [group, "feature"])
    before = F.abs(F.col("n_below") / F.col("n_all") - F.col("m_below") / F.col("m_all"))
    at = F.abs((F.col("n_below") + F.col("n")) / F.col("n_all") - (F.col("m_below") + F.col("m")) / F.col("m_all"))
    return placed.where("m_all > 0").groupBy(group, "feature").agg(F.max(F.greatest(before, at)).alias("distance"))


def text_distance(df: DataFrame, reference: DataFrame, group: str, columns: Sequence[str]) -> DataFrame:
    """The same for text columns: half the sum of all differences in share.

    Reference values that a group lacks add their whole share, which is what its own values leave.
    """
    own = _counts(_long(df, columns, "string", [group]), [group, "feature"], "n")
    theirs = materialize(_counts(_long(reference, columns, "string"), ["feature"], "m"))
    totals = own.groupBy(group, "feature").agg(F.sum("n").alias("n_all")).join(theirs.groupBy("feature").agg(F.sum("m").alias("m_all")), "feature")
    shares = own.join(theirs, ["feature", "value"], "left").join(totals, [group, "feature"])
    p, q = F.col("n") / F.col("n_all"), F.coalesce("m", F.lit(0)) / F.col("m_all")
    # Shared values are counted in whole numbers, so that equal distributions give exactly 0.
    common = F.sum(F.coalesce("m", F.lit(0)))
    return shares.groupBy(group, "feature").agg(((F.sum(F.abs(p - q)) + 1 - common / F.first("m_all")) / 2).alias("distance"))


def drift(df: DataFrame, reference: DataFrame, group: str, numbers: Sequence[str], texts: Sequence[str]) -> DataFrame:
    """One row for each group and column: ``records``, ``missing`` (null or NaN) and ``distance`` from the reference.

    The distance lies between 0 (equal shares) and 1; it is null if either side has no values.
    """
    # Missing numbers and texts are counted by one aggregation to a row for each group.
    missing = {c: F.col(c).isNull() for c in (*numbers, *texts)}
    missing |= {c: missing[c] | F.isnan(F.col(c).cast("double")) for c in numbers}
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"_{c}").alias("missing")) for c in missing])
    sizes = df.groupBy(group).agg(F.count("*").alias("records"), *[F.count_if(m).alias(f"_{c}") for c, m in missing.items()])
    sizes = sizes.select(group, "records", F.explode(pairs).alias("_p")).select(group, "_p.feature", "records", "_p.missing")
    distances = number_distance(df, reference, group, numbers).unionByName(text_distance(df, reference, group, texts))
    return sizes.join(distances, [group, "feature"], "left")
