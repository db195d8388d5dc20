"""Streaming jobs: results equal the batch jobs, across a stop and restart.

Each test cuts a table into several Parquet files, streams the first part,
stops, adds the rest and restarts from the same checkpoint.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from conftest import rows_of_spark
from voyage.operators import metrics
from voyage.plans import exports, passengers, scores
from voyage.sources.tables import read_table
from voyage.streaming import common
from voyage.streaming import exports as stream_exports
from voyage.streaming import passengers as stream_passengers


def _chunks(df, column, parts):
    """Cut ``df`` into ``parts`` slices by the rank of ``column`` (test helper)."""
    lo, hi = df.agg(F.min(column), F.max(column)).collect()[0]
    step = (hi - lo + parts) // parts
    return [df.where((F.col(column) >= lo + i * step) & (F.col(column) < lo + (i + 1) * step))
            for i in range(parts)]


def _feed(spark, chunks, source, out, start, schema, max_files=1):
    """Write chunks as files and run ``start`` once over each half of them."""
    half = len(chunks) // 2
    for i, c in enumerate(chunks[:half]):
        c.coalesce(1).write.parquet(f"{source}/part={i:03d}")
    common.run(start(common.read_stream(spark, source, schema, max_files), out))
    for i, c in enumerate(chunks[half:], start=half):
        c.coalesce(1).write.parquet(f"{source}/part={i:03d}")
    common.run(start(common.read_stream(spark, source, schema, max_files), out))


def test_stream_prepare_equals_batch(spark, sf001):
    people = read_table(spark, sf001, "passengers")
    # Shuffle arrival order: cut by a hash of the row rather than by id.
    keyed = people.withColumn("_h", F.abs(F.xxhash64(*people.columns)) % 1000)
    chunks = [c.drop("_h") for c in _chunks(keyed, "_h", 4)]
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _feed(spark, chunks, f"{base}/source", f"{base}/out",
          lambda s, o: stream_passengers.prepare_stream(s, o), people.schema)
    got = rows_of_spark(spark.read.parquet(f"{base}/out/table"))
    want = rows_of_spark(passengers.passengers_prepare(spark, sf001))
    assert got == want


def test_stream_auc_equals_batch_with_repeats(spark, sf001):
    scored = read_table(spark, sf001, "holdout_scores")
    chunks = _chunks(scored, "score_id", 4)
    # Send the first slice again at the end: repeated score_ids must be ignored.
    chunks.append(chunks[0])
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _feed(spark, chunks, f"{base}/source", f"{base}/out",
          lambda s, o: stream_passengers.auc_stream(s, o), scored.schema)
    got = rows_of_spark(stream_passengers.latest_batch(spark, f"{base}/out/auc"))
    want = rows_of_spark(scores.roc_auc(spark, sf001))
    assert got == want


def test_stream_score_equals_batch(spark, sf001):
    people = read_table(spark, sf001, "passengers")
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    fitted = stream_passengers.fitted_model(spark, people, f"{base}/model")
    chunks = _chunks(people, "PassengerId", 3)
    _feed(spark, chunks, f"{base}/source", f"{base}/out",
          lambda s, o: stream_passengers.score_stream(s, fitted, o), people.schema)
    got = {(r[0], round(r[3], 6)) for r in spark.read.parquet(f"{base}/out/table").collect()}
    got_n = spark.read.parquet(f"{base}/out/table").count()
    want_rows = passengers.score(spark, sf001).collect()
    assert got_n == len(want_rows)
    want = {(r[0], round(r[3], 6)) for r in want_rows}
    assert len(got ^ want) <= 0.001 * len(want)


def test_manifest_stream_equals_batch(spark, sf001):
    lines = read_table(spark, sf001, "manifest_lines")
    chunks = _chunks(lines, "line_id", 6)
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    holder = {}

    def start(source, out):
        query, processor = stream_exports.ingest_stream(source, out)
        holder["p"] = processor
        return query

    _feed(spark, chunks, f"{base}/source", f"{base}/out", start, lines.schema, max_files=2)
    p = holder["p"]
    assert rows_of_spark(p.records(spark)) == rows_of_spark(exports.manifest_ingest(spark, sf001))
    assert rows_of_spark(p.quarantine(spark)) == rows_of_spark(exports.manifest_quarantine(spark, sf001))
    assert rows_of_spark(p.summary(spark)) == rows_of_spark(exports.manifest_file_summary(spark, sf001))


def test_lines_wait_for_a_late_header(spark):
    """Made-up file whose header arrives after its data: lines are held, then all parsed once."""
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = "line_id long, source_file string, line_no long, line string, received_at timestamp_ntz"
    at = dt.datetime(2026, 1, 1)
    parts = [[(1, "f", 2, "7,Ann", at), (2, "f", 3, "x,Bob", at)], [(3, "f", 4, "8,Cy", at)],
             [(4, "f", 1, "PassengerId,Name", at), (5, "f", 2, "7,Ann", at)]]
    seen = []
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{base}/source/part={i}")
        source = common.read_stream(spark, f"{base}/source", spark.createDataFrame([], schema).schema)
        query, p = stream_exports.ingest_stream(source, f"{base}/out")
        common.run(query)
        held = spark.read.parquet(f"{base}/out/held/batch={i}").count()
        seen.append((held, sorted(r["PassengerId"] for r in p.records(spark).collect())))
    assert seen == [(2, []), (3, []), (0, [7, 8])]
    assert [r["line_no"] for r in p.quarantine(spark).collect()] == [3]
    total = p.summary(spark).first()
    assert (total["lines"], total["good"], total["bad"], total["redelivered"]) == (4, 2, 1, 1)


def test_auc_ties_count_half(spark):
    # Positives 0.9, 0.8, 0.4; negatives 0.6, 0.4, 0.2, 0.1: one tie at 0.4.
    df = spark.createDataFrame(
        [(1, 0.9), (1, 0.8), (1, 0.4), (0, 0.6), (0, 0.4), (0, 0.2), (0, 0.1)], "label int, p double"
    )
    got = metrics.roc_auc(df, "p", "label").collect()[0]
    assert abs(got["auc"] - 0.875) < 1e-12
    binary = df.withColumn("d", (F.col("p") > 0.5).cast("double"))
    assert abs(metrics.roc_auc(binary, "d", "label").collect()[0]["auc"] - (2 / 3 + 3 / 4) / 2) < 1e-12
    assert abs(metrics.balanced_auc(binary, "d", "label").collect()[0]["auc"] - (2 / 3 + 3 / 4) / 2) < 1e-12
    assert abs(metrics.roc_auc_binned(df, "p", "label").collect()[0]["auc"] - 0.875) < 1e-12


def test_ingest_keeps_only_what_later_steps_need(spark, sf001):
    found = {}

    class Watching(stream_exports.ExportLinesProcessor):
        def _merge_summary(self, spark, raw, new_lines, fresh_headers, classified, batch_id):
            found.update(raw=raw.is_cached, columns=classified.columns)
            super()._merge_summary(spark, raw, new_lines, fresh_headers, classified, batch_id)

    lines = read_table(spark, sf001, "manifest_lines").limit(200)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    Watching(out, lines.schema["received_at"].dataType.simpleString())(lines, 0)
    assert not found["raw"] and not {"_fields", "header_names"} & set(found["columns"])
