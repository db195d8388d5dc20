"""Jobs over raw CSV export lines (``manifest_lines``).

Ingest parses every file by its own header into typed passenger records and
writes them, with a quarantine of lines that do not parse, as tables in the
job folder.  The other jobs summarise files, find late lines, infer column
types, merge records into the manifest and score unlabeled exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voyage import config
from voyage.operators import grouped_fit, metrics, model, prepare
from voyage.operators.drift import drift
from voyage.operators.fill import filled, medians
from voyage.operators.history import versions
from voyage.operators.upsert import upsert_by_key
from voyage.sources import exports as X
from voyage.sources.tables import read_table

LINES = "manifest_lines"
DRIFT_NUMBERS = ("Pclass", "Age", "SibSp", "Parch", "Fare")


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LINES)


def ingest(lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write good records and quarantined lines to the new folder ``out_dir`` in one
    pass, a subfolder for each kind; returns both tables as written."""
    classified = X.classify_lines(lines)
    good = F.col("kind") == X.GOOD
    classified.where(F.col("kind").isin(X.GOOD, X.BAD)).select(
        "kind", "source_file", "line_no", "reason", F.when(~good, F.col("line")).alias("line"),
        *[F.when(good, F.col(c)).alias(c) for c in X.RECORD_COLUMNS],
    ).write.partitionBy("kind").parquet(out_dir)
    tables = {X.GOOD: X.records(classified), X.BAD: X.quarantine(classified)}
    written = [config.read_or_empty(lines.sparkSession, f"{out_dir}/kind={k}", t.schema) for k, t in tables.items()]
    return written[0], written[1]


def manifest_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed passenger records of every good export line (written as a table)."""
    records, _ = ingest(_lines(spark, root), config.fresh_dir(spark, "manifest_ingest"))
    return records


def manifest_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Export lines that are data but do not parse, with the reason."""
    return X.quarantine(X.classify_lines(_lines(spark, root)))


def manifest_file_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per export file: headers, skipped, good and bad lines, re-deliveries, arrivals."""
    return X.file_summary(_lines(spark, root))


def manifest_late_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines that arrived more than an hour after a later line of the same file."""
    return X.late_lines(_lines(spark, root))


def manifest_infer_schema(spark: SparkSession, root: str) -> DataFrame:
    """Per export file and column: the type a CSV reader would infer."""
    return X.inferred_types(_lines(spark, root))


def manifest_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The manifest with the latest export record per PassengerId merged in.

    Each run writes a new version; earlier ones stay as they are.
    """
    classified = X.classify_lines(_lines(spark, root))
    recs = X.records(classified, extra=["received_at", "header_names"]).where(
        F.col("PassengerId").isNotNull()
    )
    merged = upsert_by_key(read_table(spark, root, "passengers"), recs)
    out = config.fresh_dir(spark, "manifest_upsert")
    merged.write.parquet(out)
    return spark.read.parquet(out)


def export_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Survival predictions for records of unlabeled export files (written as a table)."""
    people = read_table(spark, root, "passengers")
    labeled = prepare.usable_for_model(prepare.drop_incomplete(people))
    fitted = model.fit(labeled, model.SURVIVAL_MODEL)

    classified = X.classify_lines(_lines(spark, root))
    unlabeled = X.records(classified, extra=["header_names"]).where(
        ~F.array_contains("header_names", "Survived")
    )
    inputs = [c for c in prepare.MODEL_COLUMNS if c != "Survived"]
    usable = prepare.usable_for_model(
        prepare.drop_incomplete(unlabeled, inputs, keep=["source_file", "line_no", "PassengerId"])
    )
    scored = model.score(fitted, usable, model.SURVIVAL_MODEL, keep=["source_file", "line_no", "PassengerId"])
    out = config.fresh_dir(spark, "export_predictions")
    scored.select("source_file", "line_no", "PassengerId", "probability", "prediction").write.parquet(out)
    return spark.read.parquet(out)


def manifest_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each passenger's exported record with its period of validity (written as a table)."""
    recs = X.records(X.classify_lines(_lines(spark, root)), extra=["received_at", "header_names"])
    columns = [c for c in X.RECORD_COLUMNS if c != "PassengerId"]
    found = versions(recs.where("PassengerId IS NOT NULL"), "PassengerId", columns, ["received_at", "source_file", "line_no"], "header_names")
    out = config.fresh_dir(spark, "manifest_history")
    found.write.parquet(out)
    return spark.read.parquet(out)


def refresh_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Survival of every passenger still without a label, after merging the exports and refitting the model.

    Missing inputs are filled with the labelled rows' medians and more frequent sex, so every row is
    used. The merged manifest, the model with its fill values and the predictions are written as tables.
    """
    spec = model.SURVIVAL_MODEL
    sex = F.lower(F.trim("Sex"))
    read = F.when(sex.isin("m", "male"), "male").when(sex.isin("f", "female"), "female")
    people = config.materialize(manifest_upsert(spark, root).select("PassengerId", spec.label, *spec.numeric, read.alias("Sex")))
    labelled = people.where(F.col(spec.label).isNotNull())
    middle = medians(labelled, spec.numeric)
    counts = {r["Sex"]: r["count"] for r in labelled.groupBy("Sex").count().collect()}
    common = "male" if counts.get("male", 0) > counts.get("female", 0) else "female"
    values = {f: common if f == "Sex" else middle.get(f, 0.0) for f in spec.features}

    rows = filled(people, values, "filled")
    train = config.materialize(rows.where(F.col(spec.label).isNotNull()).withColumn("train", F.array(F.lit(True))))
    fit = grouped_fit.fit_together(train, [spec], "train")[0]
    out = config.fresh_dir(spark, "refresh_predictions")
    terms = [("coefficient", t, c, None) for t, c in fit.terms_against_rarest()] + [("fill", f, None, str(v)) for f, v in values.items()]
    spark.createDataFrame(terms, "kind string, name string, coefficient double, value string").coalesce(1).write.parquet(f"{out}/model")
    scored = rows.where(F.col(spec.label).isNull()).select("PassengerId", "filled", fit.probability().alias("probability"))
    scored.withColumn("prediction", (F.col("probability") > 0.5).cast("double")).write.parquet(f"{out}/predictions")
    return spark.read.parquet(f"{out}/predictions")


def export_backtest(spark: SparkSession, root: str) -> DataFrame:
    """For each month of export records: the survival model fitted on all earlier ones, tested on the month's.

    Every month is a run over the same table, and all are fitted together. Areas are null if the
    earlier or the month's records lack one of the labels.
    """
    spec = model.SURVIVAL_MODEL
    recs = X.records(X.classify_lines(_lines(spark, root)), extra=["received_at"])
    usable = prepare.usable_for_model(prepare.drop_incomplete(recs, keep=["received_at"]))
    month = F.trunc(F.col("received_at").cast("date"), "month")
    rows = config.materialize(usable.select(month.alias("month"), spec.label, *spec.features))
    sizes = {r["month"]: r["count"] for r in rows.groupBy("month").count().orderBy("month").collect()}
    schema = "run int, month date, n_train bigint, n_test bigint, fitted boolean"
    side = F.transform(F.array(*map(F.lit, sizes)), lambda m: F.when(F.col("month") < m, True).when(F.col("month") == m, False))
    if not sizes:
        return spark.createDataFrame([], "month date, n_train bigint, n_test bigint, auc double, auc_score double")
    rows = config.materialize(rows.withColumn("train", side))
    fits = grouped_fit.fit_together(rows, [spec] * len(sizes), "train")
    told = [(i, m, f.n_train, n, f.fitted) for i, ((m, n), f) in enumerate(zip(sizes.items(), fits))]
    areas = metrics.score_areas(grouped_fit.score_together(rows, fits, "train"), "run").drop("n_test")
    known = F.col("fitted") & (F.col("positives") > 0) & (F.col("negatives") > 0)
    return spark.createDataFrame(told, schema).join(areas, "run", "left").select(
        "month", "n_train", "n_test", F.when(known, F.col("auc")).alias("auc"), F.when(known, F.col("auc_score")).alias("auc_score")
    )


def export_drift(spark: SparkSession, root: str) -> DataFrame:
    """Distance of each export file's model features from those of the manifest."""
    recs = config.materialize(X.records(X.classify_lines(_lines(spark, root))).select("source_file", *DRIFT_NUMBERS, "Sex"))
    return drift(recs, read_table(spark, root, "passengers"), "source_file", DRIFT_NUMBERS, ["Sex"])


# --- reference SQL (DuckDB, tables registered as views under their names) -------------

MANIFEST_LATE_LINES_SQL = """
WITH f AS (SELECT source_file, line_no, min(received_at) AS received_at FROM manifest_lines GROUP BY 1, 2),
g AS (SELECT *,
             min(received_at) OVER (PARTITION BY source_file ORDER BY line_no DESC
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS later_min,
             min(line_no) OVER (PARTITION BY source_file) AS header_no
      FROM f)
SELECT source_file, line_no, received_at,
       CAST((epoch_us(received_at) - epoch_us(later_min)) // 1000000 AS BIGINT) AS lag_seconds,
       line_no = header_no AS is_header
FROM g
WHERE later_min IS NOT NULL AND epoch_us(received_at) - epoch_us(later_min) > 3600000000
"""
