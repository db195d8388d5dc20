"""Jobs on generated stand-in rows and on CSV round trips of the manifest.

Stand-in rows follow the workflow's column domains with every column drawn
independently, one row per distinct PassengerId of the manifest, so the
amount of generated data grows with the manifest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voyage import config
from voyage.operators import prepare
from voyage.plans.experiments import generated_prepare_rows, generated_rows, round_trip
from voyage.sources import csv as csv_io
from voyage.sources.synthetic import passenger_names
from voyage.sources.tables import read_table

COLUMN_TYPES = "position int, column_name string, inferred_type string, rows bigint"


def synthetic_table(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Stand-in passenger rows, one per distinct manifest PassengerId."""
    return generated_rows(spark, root, seed)


def synthetic_names(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """A generated 'Given X. Last' name per distinct manifest PassengerId."""
    ids = read_table(spark, root, "passengers").select("PassengerId").distinct()
    return passenger_names(ids, seed)


def csv_sink(spark: SparkSession, root: str) -> DataFrame:
    """Write the manifest as a CSV folder with a header; return it read back typed."""
    people = read_table(spark, root, "passengers").select(*prepare.MANIFEST_COLUMNS)
    path = f"{config.fresh_dir(spark, 'csv_sink')}/manifest_csv"
    csv_io.write_csv(people, path)
    return csv_io.read_csv(spark, path, schema=people.schema, multi_line=True)


def _column_report(spark: SparkSession, df: DataFrame, with_non_null: bool) -> DataFrame:
    """Per column of ``df``: position, name, type, rows (and non-null values).

    One aggregation pass over ``df``; the report itself is one row per column.
    """
    counts = [F.count(F.lit(1)).alias("_rows")]
    if with_non_null:
        counts += [F.count(F.col(f"`{c}`")).alias(f"_nn{i}") for i, c in enumerate(df.columns)]
    totals = df.agg(*counts).collect()[0]
    rows = []
    for i, f in enumerate(df.schema.fields):
        row = [i + 1, f.name, csv_io.type_name(f.dataType), int(totals["_rows"])]
        if with_non_null:
            row.append(int(totals[f"_nn{i}"]))
        rows.append(tuple(row))
    schema = COLUMN_TYPES + (", non_null bigint" if with_non_null else "")
    return spark.createDataFrame(rows, schema)


def csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Types a header-and-inference CSV read gives to the manifest written as CSV."""
    people = read_table(spark, root, "passengers").select(*prepare.MANIFEST_COLUMNS)
    path = f"{config.fresh_dir(spark, 'csv_scan')}/manifest_csv"
    back = round_trip(spark, people, path)
    return _column_report(spark, back, with_non_null=False)


def generated_csv_round_trip(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Types the CSV write and inferring read give to generated passenger rows."""
    path = f"{config.fresh_dir(spark, 'generated_csv_round_trip')}/generated"
    back = round_trip(spark, generated_rows(spark, root, seed), path)
    return _column_report(spark, back, with_non_null=True)


def generated_prepare(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Generated rows after a CSV round trip, prepared as the manifest is."""
    path = f"{config.fresh_dir(spark, 'generated_prepare')}/generated"
    return generated_prepare_rows(spark, generated_rows(spark, root, seed), path)


__all__ = [
    "synthetic_table", "synthetic_names", "csv_sink", "csv_scan",
    "generated_csv_round_trip", "generated_prepare",
]
