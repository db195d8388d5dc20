"""Column selection, the completeness filter and full preparation.

Preparation keeps the model-relevant columns, drops rows with a missing value
(null, or NaN in a floating-point column) and appends the derived features.
Rows are filtered after projection and before derivation, so a missing Ticket
never drops a row while a missing Name, Cabin or Embarked does.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voyage.functions.derived import clean_sex, derived_columns

KEY = "PassengerId"
# The ten model-relevant columns, in the order the workflow keeps them.
MODEL_COLUMNS = (
    "Survived", "Pclass", "Name", "Sex", "Age", "SibSp", "Parch", "Fare", "Cabin", "Embarked",
)
# The twelve manifest columns in table order.
MANIFEST_COLUMNS = (
    "PassengerId", "Survived", "Pclass", "Name", "Sex", "Age", "SibSp", "Parch",
    "Ticket", "Fare", "Cabin", "Embarked",
)
SEXES = ("male", "female")


def select_columns(df: DataFrame, columns: Sequence[str] = MODEL_COLUMNS) -> DataFrame:
    return df.select(*columns)


def _float_columns(df: DataFrame, columns: Sequence[str]) -> set[str]:
    kinds = (T.DoubleType, T.FloatType)
    return {f.name for f in df.schema.fields if f.name in columns and isinstance(f.dataType, kinds)}


def missing(df: DataFrame, column: str) -> Column:
    """True where ``column`` is null, or NaN for a floating-point column."""
    c = F.col(column)
    if column in _float_columns(df, [column]):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def complete(df: DataFrame, columns: Sequence[str] = MODEL_COLUMNS) -> Column:
    """Predicate: none of ``columns`` is null or NaN.

    Written as plain ``IS NOT NULL`` terms (rather than ``dropna``) so the
    null checks are pushed into the Parquet scan.
    """
    floats = _float_columns(df, columns)
    terms = [F.col(c).isNotNull() for c in columns]
    terms += [~F.isnan(F.col(c)) for c in columns if c in floats]
    return reduce(lambda a, b: a & b, terms)


def drop_incomplete(
    df: DataFrame, columns: Sequence[str] = MODEL_COLUMNS, keep: Sequence[str] = (KEY,)
) -> DataFrame:
    """Rows with every one of ``columns`` present; ``keep`` columns ride along."""
    return df.select(*keep, *columns).where(complete(df, columns))


def drop_reasons(df: DataFrame, columns: Sequence[str] = MODEL_COLUMNS) -> DataFrame:
    """Per column: rows it makes incomplete (null, NaN) and rows it alone removes.

    One aggregation pass over the table (partial aggregation per task, a
    single final row) followed by an unpivot of that one row.
    """
    floats = _float_columns(df, columns)
    miss = {c: missing(df, c).cast("int") for c in columns}
    n_missing = reduce(lambda a, b: a + b, miss.values())
    aggs = []
    for i, c in enumerate(columns):
        isnan = F.isnan(F.col(c)) if c in floats else F.lit(False)
        aggs += [
            F.sum(F.col(c).isNull().cast("long")).alias(f"n{i}"),
            F.sum(isnan.cast("long")).alias(f"a{i}"),
            F.sum(((miss[c] == 1) & (n_missing == 1)).cast("long")).alias(f"o{i}"),
        ]
    any_nan = reduce(lambda a, b: a | b, [F.isnan(F.col(c)) for c in floats], F.lit(False))
    aggs += [
        F.sum((n_missing > 0).cast("long")).alias("nall"),
        F.sum(any_nan.cast("long")).alias("aall"),
        F.sum((n_missing == 1).cast("long")).alias("oall"),
    ]
    totals = df.agg(*aggs)
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_rows"),
                 F.col(f"a{i}").alias("nan_rows"), F.col(f"o{i}").alias("only_cause"))
        for i, c in enumerate(columns)
    ]
    rows.append(F.struct(F.lit("*").alias("column_name"), F.col("nall").alias("null_rows"),
                         F.col("aall").alias("nan_rows"), F.col("oall").alias("only_cause")))
    out = totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return out.select(
        "column_name",
        F.coalesce("null_rows", F.lit(0)).cast("bigint").alias("null_rows"),
        F.coalesce("nan_rows", F.lit(0)).cast("bigint").alias("nan_rows"),
        F.coalesce("only_cause", F.lit(0)).cast("bigint").alias("only_cause"),
    )


def with_derived(df: DataFrame) -> DataFrame:
    """Append Title, FamilySize, AgeGroup, Deck and IsAlone in one projection."""
    return df.withColumns(derived_columns())


def prepare(
    df: DataFrame, columns: Sequence[str] = MODEL_COLUMNS, keep: Sequence[str] = (KEY,)
) -> DataFrame:
    """Select, drop incomplete rows, then derive the five features."""
    return with_derived(drop_incomplete(df, columns, keep))


def usable_for_model(df: DataFrame, sex: str = "Sex") -> DataFrame:
    """Rows whose Sex, trimmed and lower-cased, is male or female; Sex replaced by that."""
    cleaned = clean_sex(sex)
    return df.withColumn(sex, cleaned).where(F.col(sex).isin(*SEXES))
