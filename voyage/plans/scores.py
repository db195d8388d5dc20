"""Jobs over scored hold-out rows of past runs (``holdout_scores``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voyage.operators import calibrate, metrics, quality
from voyage.sources.tables import read_table

SCORES = "holdout_scores"
RUN_PLANS = "run_plans"


def distinct_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scored rows with repeated score_ids (exact copies) counted once."""
    return read_table(spark, root, SCORES).dropDuplicates(["score_id"])


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact per-run area under the ROC curve of the stored probability."""
    return metrics.roc_auc(distinct_scores(spark, root), "probability", "Survived", ["run_id"])


def roc_auc_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Per-run area under the ROC curve of the 0/1 prediction (balanced accuracy)."""
    return metrics.balanced_auc(distinct_scores(spark, root), "prediction", "Survived", ["run_id"])


def roc_auc_binned(spark: SparkSession, root: str, bins: int = 1000) -> DataFrame:
    """Per-run area with the curve reduced to about ``bins`` points."""
    return metrics.roc_auc_binned(
        distinct_scores(spark, root), "probability", "Survived", ["run_id"], bins
    )


def confusion_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per-run confusion counts of the stored prediction with the derived ratios."""
    return metrics.confusion_counts(distinct_scores(spark, root), "prediction", "Survived", ["run_id"])


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """Per-run true and false positive rates at every distinct probability."""
    return metrics.roc_curve(distinct_scores(spark, root), "probability", "Survived", ["run_id"])


def score_validation(spark: SparkSession, root: str) -> DataFrame:
    """Scored rows that cannot enter an evaluation, with the first problem found."""
    return quality.score_validation(read_table(spark, root, SCORES))


def calibrated_scores(spark: SparkSession, root: str) -> DataFrame:
    """Stored probabilities with the value that each run's observed survival corrects them to."""
    found = calibrate.calibrated(distinct_scores(spark, root), "run_id", "probability", "Survived")
    return found.select("score_id", "run_id", "probability", "calibrated")


def auc_series_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per plan: run count, mean, spread and extremes of the runs' AUC."""
    scores = distinct_scores(spark, root)
    by_prob = metrics.roc_auc(scores, "probability", "Survived", ["run_id"]).select("run_id", "auc")
    by_pred = metrics.balanced_auc(scores, "prediction", "Survived", ["run_id"]).select(
        "run_id", F.col("auc").alias("auc_prediction")
    )
    plans = quality.distinct_runs(read_table(spark, root, RUN_PLANS)).select("run_id", "plan_id")
    runs = by_prob.join(by_pred, "run_id", "full_outer").join(plans, "run_id", "inner")
    auc = F.col("auc")
    return runs.groupBy("plan_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("runs"),
        F.mean(auc).alias("mean_auc"),
        F.stddev_samp(auc).alias("sd_auc"),
        F.min(auc).alias("min_auc"),
        F.max(auc).alias("max_auc"),
        F.mean("auc_prediction").alias("mean_auc_prediction"),
    )


def plan_validation(spark: SparkSession, root: str) -> DataFrame:
    """Per planned run: copies, validity, unknown columns, train share, seeded."""
    return quality.plan_validation(read_table(spark, root, RUN_PLANS))


# --- reference SQL (DuckDB, tables registered as views under their names) -------------

_DISTINCT_SCORES = "SELECT DISTINCT * FROM holdout_scores"
_COUNTS = f"""
SELECT run_id, probability,
       sum(CASE WHEN Survived = 1 THEN 1 ELSE 0 END) AS pos,
       sum(CASE WHEN Survived = 0 THEN 1 ELSE 0 END) AS neg
FROM ({_DISTINCT_SCORES}) WHERE probability IS NOT NULL AND NOT isnan(probability)
GROUP BY run_id, probability
"""
_BELOW = f"""
SELECT *, coalesce(sum(pos) OVER w, 0) AS pos_below, coalesce(sum(neg) OVER w, 0) AS neg_below
FROM ({_COUNTS})
WINDOW w AS (PARTITION BY run_id ORDER BY probability ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

ROC_AUC_SQL = f"""
SELECT run_id, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       CASE WHEN sum(neg) = 0 THEN CAST(1 AS DOUBLE) WHEN sum(pos) = 0 THEN CAST(0 AS DOUBLE)
            ELSE CAST(sum(pos * (2 * neg_below + neg)) AS DOUBLE)
                 / (CAST(2 AS DOUBLE) * CAST(sum(pos) AS DOUBLE) * CAST(sum(neg) AS DOUBLE)) END AS auc
FROM ({_BELOW}) GROUP BY run_id
"""

_CONFUSION = f"""
SELECT run_id,
       CAST(sum(CASE WHEN Survived = 1 AND prediction = 1 THEN 1 ELSE 0 END) AS BIGINT) AS tp,
       CAST(sum(CASE WHEN Survived = 1 AND prediction = 0 THEN 1 ELSE 0 END) AS BIGINT) AS fn,
       CAST(sum(CASE WHEN Survived = 0 AND prediction = 1 THEN 1 ELSE 0 END) AS BIGINT) AS fp,
       CAST(sum(CASE WHEN Survived = 0 AND prediction = 0 THEN 1 ELSE 0 END) AS BIGINT) AS tn,
       CAST(count(*) AS BIGINT) AS n
FROM ({_DISTINCT_SCORES}) GROUP BY run_id
"""

CONFUSION_COUNTS_SQL = f"""
SELECT run_id, tp, fn, fp, tn,
       CASE WHEN n > 0 THEN CAST(tp + tn AS DOUBLE) / CAST(n AS DOUBLE) END AS accuracy,
       CASE WHEN tp + fn > 0 THEN CAST(tp AS DOUBLE) / CAST(tp + fn AS DOUBLE) END AS recall,
       CASE WHEN tn + fp > 0 THEN CAST(tn AS DOUBLE) / CAST(tn + fp AS DOUBLE) END AS specificity,
       CASE WHEN tp + fp > 0 THEN CAST(tp AS DOUBLE) / CAST(tp + fp AS DOUBLE) END AS precision
FROM ({_CONFUSION})
"""

ROC_AUC_PREDICTION_SQL = f"""
SELECT run_id,
       CASE WHEN tn + fp = 0 THEN CAST(1 AS DOUBLE) WHEN tp + fn = 0 THEN CAST(0 AS DOUBLE)
            ELSE (CAST(tp AS DOUBLE) / CAST(tp + fn AS DOUBLE) + CAST(tn AS DOUBLE) / CAST(tn + fp AS DOUBLE))
                 / CAST(2 AS DOUBLE) END AS auc
FROM ({_CONFUSION})
"""

ROC_CURVE_SQL = f"""
WITH b AS ({_BELOW}),
t AS (SELECT run_id, sum(pos) AS P, sum(neg) AS N FROM b GROUP BY run_id)
SELECT b.run_id, b.probability AS threshold,
       CASE WHEN t.N > 0 THEN CAST(t.N - b.neg_below AS DOUBLE) / CAST(t.N AS DOUBLE) END AS fpr,
       CASE WHEN t.P > 0 THEN CAST(t.P - b.pos_below AS DOUBLE) / CAST(t.P AS DOUBLE) END AS tpr
FROM b JOIN t USING (run_id)
"""

SCORE_VALIDATION_SQL = f"""
SELECT score_id, run_id, reason FROM (
  SELECT score_id, run_id,
         CASE WHEN Survived IS NULL OR Survived NOT IN (0, 1) THEN 'bad_label'
              WHEN probability IS NULL THEN 'null_probability'
              WHEN isnan(probability) THEN 'nan_probability'
              WHEN probability < 0 OR probability > 1 THEN 'out_of_range'
              WHEN prediction IS NULL OR prediction <> (CASE WHEN probability > 0.5 THEN 1.0 ELSE 0.0 END)
                   THEN 'prediction_mismatch' END AS reason
  FROM ({_DISTINCT_SCORES})) WHERE reason IS NOT NULL
"""

AUC_SERIES_SUMMARY_SQL = f"""
WITH a AS ({ROC_AUC_SQL}), p AS ({ROC_AUC_PREDICTION_SQL}),
plans AS (SELECT DISTINCT run_id, plan_id FROM run_plans),
r AS (SELECT coalesce(a.run_id, p.run_id) AS run_id, a.auc, p.auc AS auc_prediction
      FROM a FULL OUTER JOIN p ON a.run_id = p.run_id)
SELECT plans.plan_id, CAST(count(*) AS BIGINT) AS runs, avg(r.auc) AS mean_auc, stddev_samp(r.auc) AS sd_auc,
       min(r.auc) AS min_auc, max(r.auc) AS max_auc, avg(r.auc_prediction) AS mean_auc_prediction
FROM r JOIN plans USING (run_id) GROUP BY plans.plan_id
"""

_KNOWN = (
    "['PassengerId', 'Survived', 'Pclass', 'Name', 'Sex', 'Age', 'SibSp', 'Parch', 'Ticket', 'Fare', "
    "'Cabin', 'Embarked', 'Title', 'FamilySize', 'AgeGroup', 'Deck', 'IsAlone']"
)
PLAN_VALIDATION_SQL = f"""
WITH d AS (SELECT run_id, any_value(plan_id) AS plan_id, CAST(count(*) AS BIGINT) AS copies,
                  any_value(label_col) AS label_col, any_value(feature_cols) AS feature_cols,
                  any_value(categorical_cols) AS categorical_cols, any_value(train_weight) AS tw,
                  any_value(test_weight) AS sw, any_value(split_salt) AS split_salt
           FROM run_plans GROUP BY run_id),
n AS (SELECT *, list_filter(list_concat([label_col], feature_cols, categorical_cols),
                            lambda x: NOT list_contains({_KNOWN}, x)) AS unk FROM d),
u AS (SELECT *, list_filter(unk, lambda x, i: NOT list_contains(unk[1:i - 1], x)) AS unknown_columns FROM n)
SELECT run_id, plan_id, copies,
       len(unknown_columns) = 0 AND tw > 0 AND sw > 0
         AND len(list_filter(categorical_cols, lambda c: NOT list_contains(feature_cols, c))) = 0 AS valid,
       unknown_columns,
       CASE WHEN tw > 0 AND sw > 0 THEN tw / (tw + sw) END AS train_share,
       split_salt IS NOT NULL AS seeded
FROM u
"""
