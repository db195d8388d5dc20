"""Every version of each key's record with its period of validity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voyage.config import materialize
from voyage.operators.fill import lacking
from voyage.operators.ordered import MARK, PART, in_order, with_earlier


def versions(records: DataFrame, key: str, columns: Sequence[str], order: Sequence[str], provided: str) -> DataFrame:
    """``key``, ``version`` from 1, ``valid_from``, ``valid_to`` and ``columns`` of each version.

    Records of a key follow each other by ``order``, whose first column is the time a record is valid
    from. ``provided`` is an array column that names the columns a record brings; others keep the
    value of the record before. A record equal to the one before (null and NaN equal themselves)
    starts no version. The latest version has a null ``valid_to``. Keys must not be null.
    """
    rows = in_order(records.select(key, *columns, *order, provided), [key], order)
    gaps = lacking(rows, provided, columns)
    # A value in a struct can be null and still count as brought.
    brought = {f"_last_{c}": F.when(F.array_contains(provided, c), F.struct(F.col(c).alias("v"))) for c in gaps}
    filled = with_earlier(rows, [key], last=brought) if gaps else rows
    before = {c: F.when(F.array_contains(provided, c), F.col(c)).otherwise(F.col(f"_last_{c}")["v"]) for c in gaps}
    whole = [before.get(c, F.col(c)).alias(c) for c in columns]
    rows = materialize(filled.select(key, PART, MARK, *order, F.struct(*whole).alias("_now")))
    changed = with_earlier(rows, [key], last={"_before": F.col("_now")}).where(~F.col("_now").eqNullSafe(F.col("_before")))
    changed = materialize(changed.drop("_before"))
    numbered = with_earlier(changed, [key], sums={"version": F.lit(1)}).select(
        key, (F.col("version") + 1).cast("int").alias("version"), F.col(order[0]).alias("valid_from"), "_now"
    )
    numbered = materialize(numbered)
    following = numbered.select(key, (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return numbered.join(following, [key, "version"], "left").select(key, "version", "valid_from", "valid_to", "_now.*")
