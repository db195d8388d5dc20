"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes the documents that the stage before kept and returns them with its decisions
carried out. Between stages, documents are written as Parquet under the session's shared folder, so
a stage that fails or is repeated starts from the last written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voyage.config import fresh_dir
from voyage.llm import ngram_join, overlap, pieces, quality, secrets
from voyage.llm.vocabulary import model_bytes
from voyage.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier, learned from ``labels``, takes for good ones."""
    return quality.good_only(docs, read_table(spark, root, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group whose sets of five-word shingles have a similarity of 0.8 or more."""
    return ngram_join.first_of_each(docs, length=5, percent=80)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents of which less than a twentieth comes from ``benchmark``."""
    return overlap.without_benchmark(docs, read_table(spark, root, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with a placeholder for each credential and the length that results."""
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return secrets.redacted(docs).withColumn("n_chars", length)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents with the token ids of their text."""
    return pieces.with_token_ids(docs, model_bytes())


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_texts),
    ("secrets", hide_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents`` of the table folder ``root``; returns the encoded corpus."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"corpus/{name}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
