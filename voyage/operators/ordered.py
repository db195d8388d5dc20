"""What comes before each row in the order of its group, however large the group is.

A window over a group puts the whole group in one task. Here the table is sorted once over the whole
cluster by group and order, so a large group spreads over several sorted parts. Windows stay inside
the parts. Only a group that continues into a later part needs more: what its earlier parts add up
to. There is at most one such group at the end of each part, so that table has no more rows than
there are parts and is sent to every task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voyage.config import materialize, stored

PART, MARK = "_part", "_mark"


def in_order(df: DataFrame, by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``df`` sorted by group and ``order`` and written, with the number of each row's part and its mark there.

    ``df`` is written first: finding the bounds of the parts reads it once more than sorting does.
    """
    keys = [*by, *order]
    rows = stored(df, "in_order").repartitionByRange(*keys).sortWithinPartitions(*keys)
    # The upper bits of these numbers tell the partition, the lower 33 the row's place in it.
    return materialize(rows.withColumn(MARK, F.monotonically_increasing_id()).withColumn(PART, F.shiftright(MARK, 33)))


def with_earlier(
    rows: DataFrame, by: Sequence[str], last: Mapping[str, Column] | None = None, sums: Mapping[str, Column] | None = None
) -> DataFrame:
    """``rows`` of ``in_order`` with new columns over the group's strictly earlier rows.

    ``last`` gives the latest value that is not null, ``sums`` the sum (0 over no rows). Group
    columns must not be null. ``rows`` is read twice, so callers pass a written table.
    """
    last, sums = dict(last or {}), dict(sums or {})
    inside = Window.partitionBy(*by, PART).orderBy(MARK).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*by).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)

    ends = rows.groupBy(PART).agg(F.max(F.struct(*by)).alias("end")).select("end.*").distinct()
    totals = [F.max_by(v, F.when(v.isNotNull(), F.col(MARK))).alias(n) for n, v in last.items()]
    totals += [F.sum(v).alias(n) for n, v in sums.items()]
    spread = rows.join(F.broadcast(ends), list(by), "left_semi").groupBy(*by, PART).agg(*totals)
    carried = [F.last(n, ignorenulls=True).over(earlier).alias(f"_of_{n}") for n in last]
    carried += [F.sum(n).over(earlier).alias(f"_of_{n}") for n in sums]
    offsets = spread.select(*by, PART, F.row_number().over(Window.partitionBy(*by).orderBy(PART)).alias("_nth"), *carried)

    found = rows.withColumns({n: F.last(v, ignorenulls=True).over(inside) for n, v in last.items()} | {n: F.sum(v).over(inside) for n, v in sums.items()})
    joined = found.join(F.broadcast(offsets.where("_nth > 1").drop("_nth")), [*by, PART], "left")
    whole = {n: F.coalesce(F.col(n), F.col(f"_of_{n}")) for n in last}
    whole |= {n: F.coalesce(F.col(n), F.lit(0)) + F.coalesce(F.col(f"_of_{n}"), F.lit(0)) for n in sums}
    return joined.withColumns(whole).drop(*[f"_of_{n}" for n in whole])
