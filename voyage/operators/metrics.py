"""Exact and binned ROC statistics, confusion counts and AUC summaries.

All metrics are grouped (typically by run) and computed from per-(group,
score) label counts, so ties are handled by construction and each group's
work is spread over tasks by ``running_totals``.  The exact area is

    sum over positives of (negatives scored below + half the negatives scored equal)
    ----------------------------------------------------------------------------
                         positives * negatives

kept in integer arithmetic (twice the numerator) until one final division,
so the result does not depend on summation order.  A group without negatives
gives 1.0 and one without positives 0.0, as MLlib's evaluator reports them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voyage.config import materialize
from voyage.operators.running import running_totals


def _grouped(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """``df`` and its group columns; a constant group when there are none."""
    if by:
        return df, list(by)
    return df.withColumn("_group", F.lit(0)), ["_group"]


def usable_scores(df: DataFrame, score: str) -> DataFrame:
    """Rows whose score is a number (not null, not NaN)."""
    return df.where(F.col(score).isNotNull() & ~F.isnan(F.col(score)))


def score_counts(df: DataFrame, by: Sequence[str], score: str, label: str) -> DataFrame:
    """One row per (group, distinct score): positives and negatives at that score."""
    return df.groupBy(*by, score).agg(
        F.sum((F.col(label) == 1).cast("long")).alias("pos"),
        F.sum((F.col(label) == 0).cast("long")).alias("neg"),
    )


def _auc_value(pos: Column, neg: Column, twice_num: Column) -> Column:
    return (
        F.when(neg == 0, F.lit(1.0))
        .when(pos == 0, F.lit(0.0))
        .otherwise(twice_num.cast("double") / (F.lit(2.0) * pos.cast("double") * neg.cast("double")))
    )


def auc_from_counts(counts: DataFrame, by: Sequence[str], score: str) -> DataFrame:
    """Group, positives, negatives and exact area from per-score counts."""
    below = running_totals(counts, by, score, {"neg_below": "neg"})
    grouped = below.groupBy(*by) if by else below.groupBy()
    out = grouped.agg(
        F.sum("pos").cast("bigint").alias("positives"),
        F.sum("neg").cast("bigint").alias("negatives"),
        # Decimals: with billions of rows on each side, the product exceeds a bigint.
        F.sum(
            F.col("pos").cast("decimal(19,0)")
            * (F.lit(2) * F.col("neg_below") + F.col("neg")).cast("decimal(19,0)")
        ).alias("_twice"),
    )
    return out.select(
        *by, "positives", "negatives",
        _auc_value(F.col("positives"), F.col("negatives"), F.col("_twice")).alias("auc"),
    )


def roc_auc(df: DataFrame, score: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Exact area under the ROC curve of ``score`` against a 0/1 ``label``, per group.

    Rows with a null or NaN score are left out.
    """
    counts = materialize(score_counts(usable_scores(df, score), by, score, label))
    return auc_from_counts(counts, by, score)


def roc_auc_binned(
    df: DataFrame, score: str, label: str, by: Sequence[str] = (), bins: int = 1000
) -> DataFrame:
    """Area under a ROC curve reduced to about ``bins`` points per group.

    Distinct scores are ranked from the highest down and consecutive ones are
    grouped ``D // bins`` at a time for D distinct scores, as MLlib's
    evaluator does; with fewer than ``2 * bins`` distinct scores nothing is
    grouped and the area is exact.
    """
    df, keys = _grouped(df, by)
    counts = materialize(score_counts(usable_scores(df, score), keys, score, label))
    ranked = running_totals(counts, keys, score, {"_rank": F.lit(1)}, descending=True)
    sizes = counts.groupBy(*keys).agg(F.count(F.lit(1)).alias("_distinct"))
    per = F.floor(F.col("_distinct") / F.lit(bins))
    joined = ranked.join(sizes, on=keys, how="inner")
    binned = joined.withColumn(
        "_bin", F.when(per < 2, F.col("_rank")).otherwise(F.floor(F.col("_rank") / per))
    )
    rebinned = binned.groupBy(*keys, "_bin").agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg")
    ).withColumn("_bin_score", -F.col("_bin"))
    return auc_from_counts(materialize(rebinned), keys, "_bin_score").select(*by, "auc")


def roc_curve(df: DataFrame, score: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Per group and distinct score t: share of positives and of negatives scored >= t."""
    df, keys = _grouped(df, by)
    counts = materialize(score_counts(usable_scores(df, score), keys, score, label))
    below = running_totals(counts, keys, score, {"pos_below": "pos", "neg_below": "neg"})
    totals = counts.groupBy(*keys).agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    joined = below.join(totals, on=keys, how="inner")
    tpr = F.when(F.col("_P") > 0, (F.col("_P") - F.col("pos_below")).cast("double") / F.col("_P"))
    fpr = F.when(F.col("_N") > 0, (F.col("_N") - F.col("neg_below")).cast("double") / F.col("_N"))
    return joined.select(*by, F.col(score).alias("threshold"), fpr.alias("fpr"), tpr.alias("tpr"))


def confusion_counts(df: DataFrame, prediction: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """tp, fn, fp, tn and the derived ratios (null when a denominator is zero)."""
    y, p = F.col(label), F.col(prediction)
    counts = df.groupBy(*by).agg(
        F.sum(((y == 1) & (p == 1.0)).cast("long")).alias("tp"),
        F.sum(((y == 1) & (p == 0.0)).cast("long")).alias("fn"),
        F.sum(((y == 0) & (p == 1.0)).cast("long")).alias("fp"),
        F.sum(((y == 0) & (p == 0.0)).cast("long")).alias("tn"),
        F.count(F.lit(1)).alias("_rows"),
    )

    def ratio(num: Column, den: Column) -> Column:
        return F.when(den > 0, num.cast("double") / den.cast("double"))

    tp, fn, fp, tn = (F.col(c) for c in ("tp", "fn", "fp", "tn"))
    return counts.select(
        *by,
        *[F.col(c).cast("bigint").alias(c) for c in ("tp", "fn", "fp", "tn")],
        ratio(tp + tn, F.col("_rows")).alias("accuracy"),
        ratio(tp, tp + fn).alias("recall"),
        ratio(tn, tn + fp).alias("specificity"),
        ratio(tp, tp + fp).alias("precision"),
    )


def balanced_auc(df: DataFrame, prediction: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Area under the ROC curve of a 0/1 prediction: (TPR + TNR) / 2.

    A 0/1 score has a single inner ROC point, so its area is the balanced
    accuracy; without negatives it is 1.0 and without positives 0.0.
    """
    return confusion_counts(df, prediction, label, by).select(*by, balanced_area().alias("auc"))


def balanced_area() -> Column:
    """The same area, from the columns of ``confusion_counts``."""
    pos = F.col("tp") + F.col("fn")
    neg = F.col("tn") + F.col("fp")
    return (
        F.when(neg == 0, F.lit(1.0))
        .when(pos == 0, F.lit(0.0))
        .otherwise((F.col("tp") / pos + F.col("tn") / neg) / F.lit(2.0))
    )


def score_areas(scored: DataFrame, by: str) -> DataFrame:
    """For each run of scored rows (``label``, ``probability``): ``n_test``, ``positives``, ``negatives``,
    ``auc`` of the 0/1 prediction and ``auc_score`` of the probability."""
    counts = materialize(score_counts(scored, [by], "probability", "label"))
    exact = auc_from_counts(counts, [by], "probability").withColumnRenamed("auc", "auc_score")
    hit, yes, no = F.col("probability") > 0.5, F.col("pos"), F.col("neg")
    table = counts.groupBy(by).agg(
        F.sum(F.when(hit, yes).otherwise(0)).alias("tp"), F.sum(F.when(hit, 0).otherwise(yes)).alias("fn"),
        F.sum(F.when(hit, no).otherwise(0)).alias("fp"), F.sum(F.when(hit, 0).otherwise(no)).alias("tn"),
    )
    exact = exact.withColumn("n_test", F.col("positives") + F.col("negatives"))
    return exact.join(table.select(by, balanced_area().alias("auc")), by)


def series_summary(runs: DataFrame, by: Sequence[str], value: str, prefix: str = "") -> list[Column]:
    """Aggregations summarising a series of per-run values."""
    v = F.col(value)
    return [
        F.mean(v).alias(f"mean_{prefix}{value}"),
        F.stddev_samp(v).alias(f"sd_{prefix}{value}"),
        F.min(v).alias(f"min_{prefix}{value}"),
        F.max(v).alias(f"max_{prefix}{value}"),
    ]


def evaluator_auc(df: DataFrame, score: str, label: str) -> float:
    """Exact area under the ROC curve of one scored table, from MLlib's evaluator.

    ``numBins=0`` turns off the evaluator's down-sampling of the curve.
    """
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0
    )
    return float(evaluator.evaluate(df.select(F.col(score).cast("double"), F.col(label).cast("double"))))
