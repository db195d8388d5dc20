"""Streaming preparation and scoring of manifest rows, and live per-run AUC.

* ``prepare_stream``: each arriving row is selected, filtered and derived on
  its own (no state), appended to a Parquet table.
* ``score_stream``: a model fitted beforehand on the batch table is saved
  once, loaded once, and applied to each arriving usable row.
* ``auc_stream``: scored hold-out rows are de-duplicated by score_id and
  counted per (run, probability) in Spark's state store; after each batch
  the exact per-run AUC is recomputed from those counts and the result table
  replaced.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voyage import config
from voyage.config import read_or_empty
from voyage.operators import metrics, model, prepare
from voyage.sources.tables import read_table, table_path
from voyage.streaming.common import batch_path, read_stream, run


def prepare_stream(source: DataFrame, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Start appending prepared rows of the ``source`` stream to ``<out_dir>/table``."""
    prepared = prepare.prepare(source)
    return (
        prepared.writeStream.format("parquet")
        .option("path", f"{out_dir}/table")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def fitted_model(spark: SparkSession, batch: DataFrame, path: str) -> PipelineModel:
    """The model recorded at ``path``; fitted on ``batch`` and recorded there the first time.

    The record names the model's folder and is written last, so a stop while
    saving leaves no half model behind, and a model once recorded is kept.
    """
    saved = read_or_empty(spark, path, "folder string").first()
    if saved is None:
        rows = prepare.usable_for_model(prepare.drop_incomplete(batch))
        folder = f"{path}-{uuid.uuid4().hex}"
        model.fit(rows, model.SURVIVAL_MODEL).write().save(folder)
        spark.createDataFrame([(folder,)], "folder string").coalesce(1).write.mode("append").parquet(path)
        saved = (folder,)
    return PipelineModel.load(saved[0])


def score_stream(
    source: DataFrame, fitted: PipelineModel, out_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start appending margin, probability and prediction of usable arriving rows."""
    rows = prepare.usable_for_model(prepare.drop_incomplete(source))
    scored = model.score(fitted, rows, model.SURVIVAL_MODEL, keep=["PassengerId", "Survived"])
    return (
        scored.select("PassengerId", "Survived", "margin", "probability", "prediction")
        .writeStream.format("parquet")
        .option("path", f"{out_dir}/table")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def auc_stream(source: DataFrame, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Start keeping ``<out_dir>/auc/batch=<id>`` current with exact per-run AUC.

    The state store holds the seen score_ids and the label counts per (run,
    probability); each batch writes the AUC of every run from those counts.
    """
    counts = (
        source.dropDuplicates(["score_id"])
        .where(F.col("probability").isNotNull() & ~F.isnan("probability"))
        .groupBy("run_id", "probability")
        .agg(
            F.sum((F.col("Survived") == 1).cast("long")).alias("pos"),
            F.sum((F.col("Survived") == 0).cast("long")).alias("neg"),
        )
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # The counts feed several branches of the AUC plan; keep them so the
        # stateful part of the batch runs once.
        kept = batch.persist()
        try:
            auc = metrics.auc_from_counts(kept, ["run_id"], "probability")
            auc.write.mode("overwrite").parquet(batch_path(f"{out_dir}/auc", batch_id))
        finally:
            kept.unpersist()

    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


AUC_SCHEMA = "run_id bigint, positives bigint, negatives bigint, auc double"


def latest_batch(spark: SparkSession, base: str, schema: str = AUC_SCHEMA) -> DataFrame:
    """The newest ``batch=<id>`` folder under ``base`` (empty before the first batch)."""
    every = read_or_empty(spark, base, f"{schema}, batch int")
    last = every.agg(F.max("batch")).collect()[0][0]
    return every.where(F.col("batch") == last).drop("batch")


# --- jobs over a table folder ----------------------------------------------------------


def stream_prepare(spark: SparkSession, root: str) -> DataFrame:
    """The manifest read as a stream and prepared row by row; the appended table."""
    schema = read_table(spark, root, "passengers").schema
    out = config.job_dir(spark, "stream_prepare", table_path(root, "passengers"))
    run(prepare_stream(read_stream(spark, table_path(root, "passengers"), schema), out))
    return spark.read.parquet(f"{out}/table")


def stream_score(spark: SparkSession, root: str) -> DataFrame:
    """The manifest read as a stream and scored by a model fitted once on the batch table."""
    people = read_table(spark, root, "passengers")
    out = config.job_dir(spark, "stream_score", table_path(root, "passengers"))
    fitted = fitted_model(spark, people, f"{out}/model")
    run(score_stream(read_stream(spark, table_path(root, "passengers"), people.schema), fitted, out))
    return spark.read.parquet(f"{out}/table")


def stream_auc(spark: SparkSession, root: str) -> DataFrame:
    """Scored hold-out rows read as a stream; the current exact AUC per run."""
    schema = read_table(spark, root, "holdout_scores").schema
    out = config.job_dir(spark, "stream_auc", table_path(root, "holdout_scores"))
    run(auc_stream(read_stream(spark, table_path(root, "holdout_scores"), schema), out))
    return latest_batch(spark, f"{out}/auc")
