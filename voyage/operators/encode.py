"""Category indexes, one-hot slots and feature lists as table columns.

``frequency_index`` reports the index MLlib's ``StringIndexer`` learns
(``frequencyDesc``: most frequent value 0, ties by value) together with each
value's frequency.  ``one_hot`` and ``assemble`` run the MLlib stages
themselves and expose their vectors as ``array<double>`` columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voyage.operators import model as M


def frequency_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per (column, distinct value): frequency and frequency-rank index.

    Values are exact strings (case, spaces and empty strings are categories
    of their own).  The table is one aggregation (partial per task) over an
    unpivot of the columns; the ranking window then runs over distinct values
    only, one partition per column.
    """
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns
    ])
    long = df.select(F.explode(pairs).alias("p")).select("p.*").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("frequency"))
    rank = Window.partitionBy("column_name").orderBy(F.col("frequency").desc(), F.col("value").asc())
    return counts.select(
        "column_name", "value", F.col("frequency").cast("bigint").alias("frequency"),
        (F.row_number().over(rank) - 1).cast("double").alias("index"),
    )


def one_hot(
    df: DataFrame, column: str, index_col: str, vec_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """MLlib index and one-hot encoding of ``column``; k - 1 slots for k categories.

    The last category is the reference level and encodes as all zeros.  A
    column with a single category makes the encoder fail, as MLlib does.
    """
    spec = M.FeatureSpec(label="", features=(column,), categorical=(column,))
    fitted = Pipeline(stages=M.encoders(spec)).fit(df.select(column))
    size = fitted.stages[-1].categorySizes[0]
    if size < 2:
        raise ValueError(f"{column} has {size} category; one-hot encoding needs at least two")
    out = fitted.transform(df.select(*keep) if column in keep else df.select(*keep, column))
    return out.select(
        *keep,
        F.col(M.index_col(column)).alias(index_col),
        vector_to_array(M.vec_col(column)).alias(vec_col),
    )


def assemble(df: DataFrame, spec: M.FeatureSpec, keep: Sequence[str] = ()) -> DataFrame:
    """The assembled feature vector of ``spec`` as ``features: array<double>``."""
    stages = [*M.encoders(spec), M.assembler(spec)]
    fitted = Pipeline(stages=stages).fit(M.model_input(df, spec))
    out = fitted.transform(M.model_input(df, spec, keep))
    return out.select(*keep, vector_to_array("features").alias("features"))
