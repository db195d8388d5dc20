"""Encoding, fitting and scoring the survival model with Spark MLlib.

The model is an MLlib ``Pipeline``: a ``StringIndexer`` and a
``OneHotEncoder`` for all categorical inputs (most frequent category first, last
category dropped as the reference level), a ``VectorAssembler`` and an
unregularised binomial ``LogisticRegression``.  Every stage is fitted on the
rows it is given, so fitting on training rows keeps test rows out of the
encoders.  Scores come back as plain double columns (margin, probability,
prediction) via ``vector_to_array``.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeatureSpec:
    """Label, model inputs in order, and which of them are categorical."""

    label: str = "Survived"
    features: tuple[str, ...] = ("Pclass", "Sex", "Age", "SibSp", "Parch", "Fare")
    categorical: tuple[str, ...] = ("Sex",)
    # Solver settings: no penalty; a tight tolerance so the result is the
    # maximum-likelihood optimum rather than an early stop near it.
    max_iter: int = 200
    tol: float = 1e-10
    # What the indexers do with a category not seen when fitting: "error"
    # fails the job, "skip" leaves the row unscored.
    unseen: str = "error"

    @property
    def numeric(self) -> tuple[str, ...]:
        return tuple(f for f in self.features if f not in self.categorical)


SURVIVAL_MODEL = FeatureSpec()


def index_col(c: str) -> str:
    return f"{c}__index"


def vec_col(c: str) -> str:
    return f"{c}__vec"


def code_col(c: str) -> str:
    return f"{c}__code"


def encoders(spec: FeatureSpec) -> list:
    """Indexer and one-hot stages for the categorical inputs."""
    cats = list(spec.categorical)
    if not cats:
        return []
    stages = [
        StringIndexer(
            inputCols=cats, outputCols=[index_col(c) for c in cats], stringOrderType="frequencyDesc",
            handleInvalid=spec.unseen,
        )
    ]
    # The indexers attach their labels as column metadata, and the encoder
    # would name its slots after them; an empty-string category (a valid
    # value here) is not a valid slot name.  Plain copies of the index
    # columns carry no labels, so the encoder counts categories from the data.
    copies = ", ".join(f"`{index_col(c)}` + 0.0 AS `{code_col(c)}`" for c in cats)
    stages.append(SQLTransformer(statement=f"SELECT *, {copies} FROM __THIS__"))
    stages.append(
        OneHotEncoder(
            inputCols=[code_col(c) for c in cats],
            outputCols=[vec_col(c) for c in cats],
            dropLast=True,
            handleInvalid="error",
        )
    )
    return stages


def assembler(spec: FeatureSpec) -> VectorAssembler:
    inputs = [vec_col(f) if f in spec.categorical else f for f in spec.features]
    return VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="error")


def classifier(spec: FeatureSpec) -> LogisticRegression:
    return LogisticRegression(
        featuresCol="features", labelCol=spec.label, family="binomial",
        regParam=0.0, elasticNetParam=0.0, fitIntercept=True, standardization=True,
        maxIter=spec.max_iter, tol=spec.tol,
    )


def build_pipeline(spec: FeatureSpec = SURVIVAL_MODEL) -> Pipeline:
    return Pipeline(stages=[*encoders(spec), assembler(spec), classifier(spec)])


def model_input(df: DataFrame, spec: FeatureSpec, keep: Sequence[str] = ()) -> DataFrame:
    """Only the columns the model reads (numeric inputs as double), plus ``keep``."""
    cols = [F.col(f).cast("double").alias(f) if f in spec.numeric else F.col(f) for f in spec.features]
    label = [F.col(spec.label)] if spec.label in df.columns else []
    extra = [F.col(k) for k in keep if k not in spec.features and k != spec.label]
    return df.select(*extra, *label, *cols)


def fit(df: DataFrame, spec: FeatureSpec = SURVIVAL_MODEL) -> PipelineModel:
    """Fit the whole pipeline on ``df`` (training rows only).

    A solver that used up its iterations may not have reached the optimum; that is logged.
    """
    fitted = build_pipeline(spec).fit(model_input(df, spec).where(F.col(spec.label).isNotNull()))
    steps = fitted.stages[-1].summary.totalIterations
    if steps >= spec.max_iter:
        log.warning("%s on %s: no convergence after %d iterations", spec.label, ", ".join(spec.features), steps)
    return fitted


def category_labels(model: PipelineModel, spec: FeatureSpec) -> dict[str, list[str]]:
    """The categories of each categorical input, most frequent first."""
    indexers = [s for s in model.stages if isinstance(s, StringIndexerModel)]
    return {c: list(v) for i in indexers for c, v in zip(spec.categorical, i.labelsArray)}


def term_names(model: PipelineModel, spec: FeatureSpec) -> list[str]:
    """Names of the fitted coefficients, in vector order.

    A numeric input is named by its column; a categorical input gives one
    ``Column=value`` term per kept indicator (all but the last category).
    """
    labels = category_labels(model, spec)
    names = []
    for f in spec.features:
        if f in spec.categorical:
            names += [f"{f}={v}" for v in labels[f][:-1]]
        else:
            names.append(f)
    return names


def coefficients(model: PipelineModel, spec: FeatureSpec) -> list[tuple[str, float]]:
    """(term, coefficient) pairs, intercept first."""
    lr: LogisticRegressionModel = model.stages[-1]
    names = term_names(model, spec)
    values = list(lr.coefficients.toArray())
    if len(names) != len(values):
        raise RuntimeError(f"{len(names)} term names for {len(values)} coefficients")
    return [("intercept", float(lr.intercept)), *zip(names, map(float, values))]


def score(model: PipelineModel, df: DataFrame, spec: FeatureSpec, keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns plus margin, probability of class 1 and the 0/1 prediction.

    The prediction is 1.0 exactly when the probability exceeds 0.5.
    """
    scored = model.transform(model_input(df, spec, keep))
    raw = vector_to_array("rawPrediction")
    prob = vector_to_array("probability")
    label = [spec.label] if spec.label in df.columns else []
    return scored.select(
        *[k for k in keep if k != spec.label], *label,
        raw[1].alias("margin"), prob[1].alias("probability"), F.col("prediction"),
    )
