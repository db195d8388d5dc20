"""Hold-out experiments: one run, repeated runs on generated data, planned runs.

A run splits prepared rows by a hash draw (a narrow filter), fits the MLlib
pipeline on the training side only, scores the test side and reports the
area under the ROC curve of the 0/1 prediction (``auc``, the workflow's
reported figure) and of the probability (``auc_score``).  Only counts,
metrics and coefficients reach the driver.

Planned and repeated runs are fitted together: each pass over the table serves
all of them (``voyage.operators.grouped_fit``).  Finished planned runs are recorded in the job folder under their full definition, so a
restarted job skips them, while a changed plan or table gives new results.
"""

from __future__ import annotations

import hashlib
import json
import logging
import secrets
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from voyage import config
from voyage.functions.draws import draw32
from voyage.operators import grouped_fit, metrics, model, prepare, split
from voyage.operators.quality import distinct_runs, plan_validation
from voyage.sources import csv as csv_io
from voyage.sources.synthetic import passenger_rows
from voyage.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

RESULT_SCHEMA = "n_train bigint, n_test bigint, auc double, auc_score double"


@dataclass
class RunResult:
    n_train: int
    n_test: int
    auc: float | None
    auc_score: float | None
    terms: list[tuple[str, float]]


def holdout(
    rows: DataFrame,
    spec: model.FeatureSpec,
    weights: Sequence[float] = (0.7, 0.3),
    salt: str = "split42",
    key: str | Sequence[str] | None = "PassengerId",
) -> RunResult:
    """One hold-out run over ``rows`` (already prepared and persisted by the caller).

    The area of the 0/1 prediction follows from its confusion counts.  That of
    the probability comes from MLlib's evaluator with binning switched off, so
    it is exact (tied scores count half); its sort is range-partitioned, so a
    large test side is spread over the cluster.
    """
    train, test = split.split(rows, weights, salt, key)
    n_train = train.count()
    fitted = model.fit(train, spec)
    scored = model.score(fitted, test, spec, keep=[spec.label]).persist()
    try:
        counts = metrics.confusion_counts(scored, "prediction", spec.label)
        n_test, auc = counts.select(F.expr("tp + fn + fp + tn"), metrics.balanced_area()).first()
        auc_score = metrics.evaluator_auc(scored, "probability", spec.label) if n_test else None
    finally:
        scored.unpersist()
    return RunResult(
        n_train=int(n_train), n_test=int(n_test or 0), auc=auc, auc_score=auc_score,
        terms=model.coefficients(fitted, spec),
    )


def _one_row(spark: SparkSession, r: RunResult) -> DataFrame:
    return spark.createDataFrame([(r.n_train, r.n_test, r.auc, r.auc_score)], RESULT_SCHEMA)


def run_persisted(rows: DataFrame, body: Callable[[DataFrame], object]):
    """Run ``body`` over ``rows`` kept in memory (spilling to disk), then release them."""
    kept = rows.persist()
    try:
        return body(kept)
    finally:
        kept.unpersist()


# --- experiments on the manifest ------------------------------------------------


def _model_rows(spark: SparkSession, root: str, spec: model.FeatureSpec) -> DataFrame:
    prepared = prepare.usable_for_model(prepare.prepare(read_table(spark, root, "passengers")))
    return prepared.select("PassengerId", spec.label, *dict.fromkeys(spec.features))


def keyed_experiment(spark: SparkSession, root: str) -> DataFrame:
    """Hash-keyed 70/30 split on PassengerId, survival model, exact test AUCs."""
    spec = model.SURVIVAL_MODEL
    rows = _model_rows(spark, root, spec)
    result = run_persisted(rows, lambda r: holdout(r, spec, (0.7, 0.3), "split42", "PassengerId"))
    return _one_row(spark, result)


def passengers_experiment(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Prepare, split 70/30 (seeded), fit on training rows, evaluate on test rows."""
    spec = model.SURVIVAL_MODEL
    rows = _model_rows(spark, root, spec)
    result = run_persisted(
        rows, lambda r: holdout(r, spec, (0.7, 0.3), split.seed_salt(seed), "PassengerId")
    )
    return _one_row(spark, result)


DERIVED_SPEC = model.FeatureSpec(
    features=("Pclass", "Sex", "Age", "SibSp", "Parch", "Fare",
              "Embarked", "Title", "FamilySize", "IsAlone", "Deck"),
    categorical=("Sex", "Embarked", "Title", "Deck"),
    unseen="skip",
)


def experiment_derived(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Hold-out run with embarkation and the derived features as model inputs too."""
    spec = DERIVED_SPEC
    rows = _model_rows(spark, root, spec)
    result = run_persisted(
        rows, lambda r: holdout(r, spec, (0.7, 0.3), split.seed_salt(seed), "PassengerId")
    )
    return _one_row(spark, result)


# --- planned runs ---------------------------------------------------------------------

PLANNED_COLUMNS = (
    "run_id bigint", "plan_id bigint", "run_no int", "status string", "split_salt bigint",
    "n_train bigint", "n_test bigint", "auc double", "auc_score double",
    "terms array<struct<term:string,coefficient:double>>", "definition string",
)
PLANNED_SCHEMA = ", ".join(PLANNED_COLUMNS)


def _definition(run: Row) -> str:
    """A digest of all that a planned run is told to do."""
    told = {k: v for k, v in run.asDict().items() if k not in ("copies", "created_at")}
    return hashlib.sha256(json.dumps(told, sort_keys=True).encode()).hexdigest()[:32]


def planned_rows(people: DataFrame, specs: Sequence[model.FeatureSpec], splits: Sequence[tuple[str, Sequence[float]]]) -> DataFrame:
    """Complete rows with the columns that any run needs and ``train``, which tells for each run whether the row trains."""
    needed = sorted({c for s in specs for c in [s.label, *s.features]})
    prepared = prepare.usable_for_model(prepare.prepare(people))
    return config.materialize(prepared.select(*needed, grouped_fit.in_training("PassengerId", splits).alias("train")))


def _spec(run: Row) -> model.FeatureSpec:
    return model.FeatureSpec(label=run["label_col"], features=tuple(run["feature_cols"]), categorical=tuple(run["categorical_cols"]))


def _split(run: Row, salt: int) -> tuple[str, tuple[float, float]]:
    return f"split{salt}", (run["train_weight"], run["test_weight"])


def run_planned(
    spark: SparkSession,
    plans: DataFrame,
    people: DataFrame,
    state_dir: str,
    together: int = 128,
) -> DataFrame:
    """Run every distinct planned run not yet recorded under ``state_dir``.

    Up to ``together`` runs are fitted and scored in the same passes over the table; then their
    records are written, so a stopped job restarts where it left off.  A run whose definition
    changed counts as a new one.  Returns the records of the runs in ``plans``;
    ``state_dir`` must belong to one version of ``people``.
    """
    records_dir = f"{state_dir}/runs"
    checked = plan_validation(plans).select("run_id", "valid")
    runs = distinct_runs(plans).join(checked, "run_id").orderBy("run_id").collect()
    told = [(_definition(r), r["run_id"]) for r in runs]

    records = config.read_or_empty(spark, records_dir, PLANNED_SCHEMA)
    done = {r["definition"] for r in records.select("definition").collect()}
    todo = [r for r in runs if _definition(r) not in done]
    invalid = [(r["run_id"], r["plan_id"], r["run_no"], "invalid", r["split_salt"], *[None] * 5, _definition(r)) for r in todo if not r["valid"]]
    if invalid:
        spark.createDataFrame(invalid, PLANNED_SCHEMA).coalesce(1).write.mode("append").parquet(records_dir)

    valid = [r for r in todo if r["valid"]]
    for begin in range(0, len(valid), together):
        group = valid[begin : begin + together]
        # Unseeded plan: draw a fresh salt, recorded with the result.
        salts = [secrets.randbits(31) if r["split_salt"] is None else r["split_salt"] for r in group]
        specs = [_spec(r) for r in group]
        rows = planned_rows(people, specs, [_split(r, salt) for r, salt in zip(group, salts)])
        fits = grouped_fit.fit_together(rows, specs, "train")
        made = [
            (i, r["run_id"], r["plan_id"], r["run_no"], "ok", salt, f.n_train, f.terms_against_rarest(), _definition(r))
            for i, (r, salt, f) in enumerate(zip(group, salts, fits))
        ]
        fitted = spark.createDataFrame(made, (
            "run int, run_id bigint, plan_id bigint, run_no int, status string, split_salt bigint, n_train bigint, "
            "terms array<struct<term:string,coefficient:double>>, definition string"
        ))
        areas = metrics.score_areas(grouped_fit.score_together(rows, fits, "train"), "run").drop("positives", "negatives")
        records = fitted.join(areas, "run", "left").fillna(0, ["n_test"])
        config.in_one_part(records.select(*[f.split()[0] for f in PLANNED_COLUMNS])).write.mode("append").parquet(records_dir)

    wanted = spark.createDataFrame(told, "definition string, run_id bigint")
    return config.read_or_empty(spark, records_dir, PLANNED_SCHEMA).join(F.broadcast(wanted), ["definition", "run_id"], "left_semi")


def _planned_state(spark: SparkSession, root: str) -> str:
    people = table_path(root, "passengers")
    return config.job_dir(spark, "planned_experiments", people, config.input_version(spark, people))


def planned_experiments(spark: SparkSession, root: str) -> DataFrame:
    """One result row per distinct run of run_plans; invalid runs flagged."""
    records = run_planned(
        spark, read_table(spark, root, "run_plans"), read_table(spark, root, "passengers"),
        _planned_state(spark, root),
    )
    return records.select(
        "run_id", "plan_id", "run_no", "status", "n_train", "n_test", "auc", "auc_score"
    )


def coefficient_series(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients of every valid planned run, named by column and category."""
    records = run_planned(
        spark, read_table(spark, root, "run_plans"), read_table(spark, root, "passengers"),
        _planned_state(spark, root),
    )
    return records.where(F.col("status") == "ok").select(
        "run_id", F.explode("terms").alias("t")
    ).select("run_id", "t.term", "t.coefficient")


def planned_run_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Exact coefficients of every valid planned run with a salt; null where a category has no finite one.

    The rarest category with a finite coefficient is its column's reference level and has no row.
    """
    plans = read_table(spark, root, "run_plans")
    checked = plan_validation(plans).where("valid AND seeded").select("run_id")
    runs = distinct_runs(plans).join(checked, "run_id").orderBy("run_id").collect()
    schema = "run_id bigint, term string, coefficient double, n_train bigint"
    if not runs:
        return spark.createDataFrame([], schema)
    specs = [_spec(r) for r in runs]
    rows = planned_rows(read_table(spark, root, "passengers"), specs, [_split(r, r["split_salt"]) for r in runs])
    fits = grouped_fit.fit_together(rows, specs, "train")
    return spark.createDataFrame([(r["run_id"], t, c, f.n_train) for r, f in zip(runs, fits) for t, c in f.terms()], schema)


def penalty_selection(spark: SparkSession, root: str, penalties: Sequence[float] = (0.0, 0.01, 0.1), folds: int = 3) -> DataFrame:
    """Hold-out figures of the survival model for each penalty and fold, and which penalty has the least log-loss.

    Folds are drawn from the passenger, so all rows of one share a fold. The model is refitted with
    the chosen penalty on all rows and written as a table of terms.
    """
    spec = model.SURVIVAL_MODEL
    fold = draw32("PassengerId", "fold") % folds
    runs = [(p, k) for p in penalties for k in range(folds)]
    # The last runs, one for each penalty, train on all rows.
    sides = F.array(*[fold != k for _, k in runs], *[F.lit(True) for _ in penalties])
    rows = config.materialize(_model_rows(spark, root, spec).withColumn("train", sides))
    fits = grouped_fit.fit_together(rows, [spec] * (len(runs) + len(penalties)), "train", [*(p for p, _ in runs), *penalties])
    scored = config.materialize(grouped_fit.score_together(rows, fits, "train"))
    y, p = F.col("label"), F.col("probability")
    loss = scored.groupBy("run").agg(F.avg(-F.when(y == 1, F.log(p)).otherwise(F.log(1 - p))).alias("log_loss"))
    found = {r["run"]: r for r in metrics.score_areas(scored, "run").join(loss, "run").collect()}
    means = [sum(found[i]["log_loss"] for i, run in enumerate(runs) if run[0] == p and i in found) for p in penalties]
    best = means.index(min(means))
    terms = fits[len(runs) + best].terms()
    spark.createDataFrame(terms, "term string, coefficient double").coalesce(1).write.parquet(config.fresh_dir(spark, "penalty_selection"))
    return spark.createDataFrame(
        [(p, k, found[i]["n_test"], found[i]["auc_score"], found[i]["log_loss"], p == penalties[best]) for i, (p, k) in enumerate(runs) if i in found],
        "penalty double, fold int, n_test bigint, auc_score double, log_loss double, chosen boolean",
    )


# --- experiments on generated rows -----------------------------------------------------

def generated_rows(spark: SparkSession, root: str, seed: int) -> DataFrame:
    """Stand-in rows, one per distinct PassengerId of the manifest."""
    ids = read_table(spark, root, "passengers").select("PassengerId").distinct()
    return passenger_rows(ids, seed)


def round_trip(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV with a header (replacing ``path``) and read it back inferring types."""
    csv_io.write_csv(df, path)
    return csv_io.read_csv(spark, path, multi_line=True)


def generated_prepare_rows(spark: SparkSession, made: DataFrame, path: str) -> DataFrame:
    """Generated rows ``made`` after a CSV round trip through ``path``, prepared."""
    back = round_trip(spark, made, path)
    return prepare.prepare(back).withColumn("PassengerId", F.col("PassengerId").cast("bigint"))


def _generated_holdout(rows: DataFrame, seed: int) -> RunResult:
    spec = model.SURVIVAL_MODEL
    return run_persisted(rows, lambda r: holdout(r, spec, (0.7, 0.3), split.seed_salt(seed), "PassengerId"))


def _generated_input(spark: SparkSession, made: DataFrame, csv_path: str, table: str) -> DataFrame:
    """Generated rows round-tripped through ``csv_path``, prepared, and written to
    ``table`` so later reads no longer depend on the (replaceable) CSV folder."""
    spec = model.SURVIVAL_MODEL
    rows = generated_prepare_rows(spark, made, csv_path).select(
        "PassengerId", spec.label, *spec.features
    )
    rows.write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


def single_experiment(spark: SparkSession, root: str, seed: int = 1) -> DataFrame:
    """Generate, CSV round trip, prepare, split 70/30, fit, score, both AUCs."""
    base = config.fresh_dir(spark, "single_experiment")
    made = generated_rows(spark, root, seed)
    rows = _generated_input(spark, made, f"{base}/generated", f"{base}/prepared")
    return _one_row(spark, _generated_holdout(rows, seed))


def repeated_experiments(spark: SparkSession, root: str, runs: int = 30, seed: int = 42) -> DataFrame:
    """``runs`` experiments on freshly generated rows; one row per run, numbered from 1.

    Runs write their generated rows one after another into the same CSV
    folder, each replacing the previous output.  Once a run's rows are read
    back and prepared they are written to the run's own part of one table;
    then all runs are fitted and scored together.  The first failing run
    stops the remaining ones.
    """
    base = config.fresh_dir(spark, "repeated_experiments")
    read_table(spark, root, "passengers").select("PassengerId").distinct().write.parquet(f"{base}/ids")
    ids = spark.read.parquet(f"{base}/ids")
    start = time.monotonic()
    told = []
    for i in range(1, runs + 1):
        run_seed = seed * 1000 + i
        _generated_input(spark, passenger_rows(ids, run_seed), f"{base}/generated", f"{base}/prepared/run={i}")
        told.append(F.struct(F.lit(i).alias("run"), F.lit(split.seed_salt(run_seed)).alias("salt")))

    cut = split.threshold32(split.train_share((0.7, 0.3)))
    train = F.transform(F.array(*told), lambda t: F.when(t["run"] == F.col("run"), draw32("PassengerId", t["salt"]) < cut))
    rows = config.materialize(spark.read.parquet(f"{base}/prepared").withColumn("train", train))
    fits = grouped_fit.fit_together(rows, [model.SURVIVAL_MODEL] * runs, "train")
    areas = metrics.score_areas(grouped_fit.score_together(rows, fits, "train"), "run")
    sizes = spark.createDataFrame([(i, i + 1, f.n_train) for i, f in enumerate(fits)], "run int, experiment int, n_train bigint")
    found = config.materialize(sizes.join(areas, "run", "left").select(
        "experiment", "n_train", F.coalesce("n_test", F.lit(0).cast("bigint")).alias("n_test"), "auc", "auc_score"
    ))
    log.info("%d experiments took %.2f s", runs, time.monotonic() - start)
    return found
