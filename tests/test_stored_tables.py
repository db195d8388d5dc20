"""Intermediates written as tables: the same rows and types, and no setting left changed."""

from __future__ import annotations

from pyspark.sql import functions as F

from voyage import config


def test_stored_rows_read_back_and_setting_is_put_back(spark):
    before = spark.conf.get(config._FREE_SHUFFLES)
    rows = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).agg(F.collect_set("id").alias("ids"), F.max(F.lit(None).cast("int")).alias("none"))
    kept = config.stored(rows, "stored_rows")
    assert kept.dtypes == rows.dtypes
    assert {r["k"]: sorted(r["ids"]) for r in kept.collect()} == {k: list(range(k, 1000, 7)) for k in range(7)}
    assert rows.count() == 7  # the source can run again after its shuffle files are gone
    assert config.stored(rows.limit(0), "stored_rows").count() == 0
    assert spark.conf.get(config._FREE_SHUFFLES) == before


def test_steps_before_a_single_file_stay_spread_out(spark, tmp_path):
    rows = config.in_one_part(spark.range(0, 100, 1, 4).withColumn("task", F.spark_partition_id()))
    rows.write.parquet(str(tmp_path / "one"))
    assert len(list((tmp_path / "one").glob("part-*"))) == 1
    assert {r["task"] for r in spark.read.parquet(str(tmp_path / "one")).collect()} == {0, 1, 2, 3}
