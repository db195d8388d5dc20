"""Merging newer records into a table by key (latest record wins).

Without a table format that supports MERGE, the merge is an aggregation and
two joins: the winning record per key is found with ``max_by`` (a partial
aggregate, so a key with millions of records costs no single task more than
its share), kept rows are the table's distinct rows whose key has no winner
(anti join), and the two are unioned.  Winners are written once, since both
joins need them and the records may be costly to compute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voyage.config import stored
from voyage.sources.exports import RECORD_COLUMNS


def upsert_by_key(
    table: DataFrame, recs: DataFrame, key: str = "PassengerId", columns=RECORD_COLUMNS
) -> DataFrame:
    """``table`` rows with origin 'manifest', replaced per ``key`` by the latest record.

    ``recs`` carries ``received_at`` (first delivery), ``source_file``,
    ``line_no`` and ``header_names`` (the columns its file provides).  Ties
    on ``received_at`` go to the larger (source_file, line_no).  A column the
    record's file lacks keeps the table's value when the key has exactly one
    distinct table row, else it is null.
    """
    others = [c for c in columns if c != key]
    order = F.struct("received_at", "source_file", "line_no")
    # The few columns that a file lacks are carried on instead of the many that it has.
    every = F.array(*map(F.lit, others))
    lacks = F.coalesce(F.array_except(every, "header_names"), every).alias("lacks")
    payload = F.struct(*[F.col(c) for c in others], lacks, "received_at")
    winners = stored(recs.groupBy(key).agg(F.max_by(payload, order).alias("w")).select(key, "w.*"), "upsert")

    distinct_rows = table.select(*columns).distinct()
    single = distinct_rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("_versions"),
        F.first(F.struct(*[F.col(c) for c in others])).alias("_row"),
    )
    merged = winners.join(single, on=key, how="left")
    gaps = {r[0] for r in winners.select(F.explode("lacks")).distinct().collect()}
    filled = []
    for c in others:
        kept = F.when(F.col("_versions") == 1, F.col(f"_row.{c}"))
        filled.append(F.when(F.array_contains("lacks", c), kept).otherwise(F.col(c)).alias(c) if c in gaps else F.col(c))
    exported = merged.select(
        key, *filled, F.lit("export").alias("origin"), F.col("received_at").alias("updated_at")
    )
    kept_rows = distinct_rows.join(winners.select(key), on=key, how="left_anti").select(
        *columns, F.lit("manifest").alias("origin"),
        F.lit(None).cast(recs.schema["received_at"].dataType).alias("updated_at"),
    )
    return exported.select(*columns, "origin", "updated_at").unionByName(kept_rows)
