"""Streaming ingest of CSV export lines, with held lines and per-file counts.

Lines arrive in any order: a file's data lines may come before its header,
lines may be delivered again.  Each micro-batch (``foreachBatch``):

1. drops deliveries of lines already seen (anti join with the seen-lines
   table) and records the new distinct lines;
2. records new headers (line number 1 of a file: export files number their
   lines from 1, the header first);
3. classifies the new lines together with lines held from the previous batch
   against every known header, writing good records and quarantined ones;
   lines of files without a known header are held for the next batch;
4. merges this batch's per-file counts into the running file summary.

Every table is written to a ``batch=<id>`` folder, so a replayed batch
rewrites the same folders and a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voyage import config
from voyage.config import read_or_empty
from voyage.sources import exports as X
from voyage.sources.tables import read_table, table_path
from voyage.streaming.common import batch_path, read_stream, run

SEEN_SCHEMA = "source_file string, line_no bigint"
LINE_SCHEMA = (
    "source_file string, line_no bigint, line string, received_at timestamp_ntz, "
    "last_received_at timestamp_ntz, deliveries bigint"
)
HEADER_SCHEMA = "source_file string, header string, header_line_no bigint, header_names array<string>"
KIND_SCHEMA = "source_file string, line_no bigint, kind string"
SUMMARY_SCHEMA = (
    "source_file string, lines bigint, headers bigint, skipped bigint, good bigint, bad bigint, "
    "deliveries bigint, labeled boolean, first_received timestamp_ntz, last_received timestamp_ntz"
)
RECORD_SCHEMA = (
    "source_file string, line_no bigint, PassengerId bigint, Survived int, Pclass int, Name string, "
    "Sex string, Age double, SibSp int, Parch int, Ticket string, Fare double, Cabin string, "
    "Embarked string"
)
DAY_SCHEMA = "day date, received bigint, arrived bigint, good bigint, bad bigint, released bigint"
QUARANTINE_SCHEMA = "source_file string, line_no bigint, reason string, line string"


class ExportLinesProcessor:
    """``foreachBatch`` function keeping the ingest tables under ``out_dir``."""

    def __init__(self, out_dir: str, ts_type: str = "timestamp_ntz"):
        self.out = out_dir
        self.ts_type = ts_type

    def path(self, table: str, batch_id: int | None = None) -> str:
        base = f"{self.out}/{table}"
        return base if batch_id is None else batch_path(base, batch_id)

    def _schema(self, schema: str) -> str:
        return schema.replace("timestamp_ntz", self.ts_type)

    def _read(self, spark: SparkSession, table: str, schema: str, batch_id: int | None = None) -> DataFrame:
        return read_or_empty(spark, self.path(table, batch_id), self._schema(schema))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Not kept: the counts at the end read two of its columns again, which takes less than storing all lines.
        self._process(spark, batch.select("source_file", "line_no", "line", "received_at"), batch_id)

    def _process(self, spark: SparkSession, raw: DataFrame, batch_id: int) -> None:
        # Tables are read up to this batch only, so a replayed batch sees
        # exactly what its first attempt saw.
        seen = self._read(spark, "seen", SEEN_SCHEMA + ", batch int").where(
            F.col("batch") < batch_id
        ).select("source_file", "line_no")
        new_lines = X.first_deliveries(raw).join(seen, ["source_file", "line_no"], "left_anti").persist()
        try:
            self._classify(spark, raw, new_lines, batch_id)
        finally:
            new_lines.unpersist()

    def _classify(self, spark: SparkSession, raw: DataFrame, new_lines: DataFrame, batch_id: int) -> None:
        new_lines.select("source_file", "line_no").write.mode("overwrite").parquet(
            self.path("seen", batch_id)
        )
        # Headers: line 1 of each file.
        fresh_headers = new_lines.where(F.col("line_no") == 1).select(
            "source_file", F.col("line").alias("header"), F.col("line_no").alias("header_line_no"),
            X.fields(F.col("line")).alias("header_names"),
        )
        fresh_headers.write.mode("overwrite").parquet(self.path("headers", batch_id))
        headers = self._read(spark, "headers", HEADER_SCHEMA + ", batch int").where(
            F.col("batch") <= batch_id
        ).select("source_file", "header", "header_line_no", "header_names")

        held = self._read(spark, "held", LINE_SCHEMA, batch_id - 1) if batch_id > 0 else None
        candidates = new_lines.select(*[c.split()[0] for c in LINE_SCHEMA.split(", ")])
        if held is not None:
            candidates = candidates.unionByName(held)
        candidates.join(headers.select("source_file"), "source_file", "left_anti").write.mode(
            "overwrite"
        ).parquet(self.path("held", batch_id))
        # The fields and column names of each line take more room than all the rest, and nothing below needs them.
        classified = X.classify(candidates, headers).drop("header_names", "_fields", "last_received_at", "deliveries").persist()
        try:
            X.records(classified).write.mode("overwrite").parquet(self.path("records", batch_id))
            X.quarantine(classified).write.mode("overwrite").parquet(self.path("quarantine", batch_id))
            self._merge_summary(spark, raw, new_lines, fresh_headers, classified, batch_id)
        finally:
            classified.unpersist()

    def _merge_summary(self, spark, raw, new_lines, fresh_headers, classified, batch_id) -> None:
        kind = F.col("kind")
        kinds = classified.groupBy("source_file").agg(
            *[F.sum((kind == k).cast("long")).alias(n) for k, n in
              ((X.HEADER, "headers"), (X.SKIPPED, "skipped"), (X.GOOD, "good"), (X.BAD, "bad"))]
        )
        deliveries = raw.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        labeled = fresh_headers.select(
            "source_file", F.array_contains("header_names", "Survived").alias("labeled")
        )
        delta = deliveries.join(kinds, "source_file", "full_outer").join(labeled, "source_file", "left")
        prev = (
            self._read(spark, "summary", SUMMARY_SCHEMA, batch_id - 1) if batch_id > 0
            else spark.createDataFrame([], self._schema(SUMMARY_SCHEMA))
        )
        p, d = prev.alias("p"), delta.alias("d")
        merged = p.join(d, "source_file", "full_outer")

        def add(c: str):
            return (F.coalesce(F.col(f"p.{c}"), F.lit(0)) + F.coalesce(F.col(f"d.{c}"), F.lit(0))).cast("bigint")

        out = merged.select(
            "source_file",
            (add("headers") + add("skipped") + add("good") + add("bad")).alias("lines"),
            add("headers").alias("headers"), add("skipped").alias("skipped"),
            add("good").alias("good"), add("bad").alias("bad"),
            add("deliveries").alias("deliveries"),
            F.coalesce(F.col("p.labeled"), F.col("d.labeled")).alias("labeled"),
            F.least(F.col("p.first_received"), F.col("d.first_received")).alias("first_received"),
            F.greatest(F.col("p.last_received"), F.col("d.last_received")).alias("last_received"),
        )
        out.write.mode("overwrite").parquet(self.path("summary", batch_id))

    # --- results ---------------------------------------------------------------

    def records(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "records", RECORD_SCHEMA).select(*[c.split()[0] for c in RECORD_SCHEMA.split(", ")])

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "quarantine", QUARANTINE_SCHEMA).select(
            "source_file", "line_no", "reason", "line"
        )

    def summary(self, spark: SparkSession) -> DataFrame:
        every = self._read(spark, "summary", SUMMARY_SCHEMA + ", batch int")
        last = every.agg(F.max("batch")).collect()[0][0]
        cur = every.where(F.col("batch") == last) if last is not None else every
        seen = self._read(spark, "seen", SEEN_SCHEMA).groupBy("source_file").agg(
            F.count(F.lit(1)).alias("_distinct")
        )
        return cur.join(seen, "source_file", "left").select(
            "source_file", "lines", "headers", "skipped", "good", "bad",
            (F.col("deliveries") - F.coalesce(F.col("_distinct"), F.lit(0))).cast("bigint").alias("redelivered"),
            "labeled", "first_received", "last_received",
        )


class DailyLinesProcessor(ExportLinesProcessor):
    """Keeps counts by day instead of the file summary.

    Batches hold whole days, in order. A line reaches its table on the day of its own first
    delivery or on that of its file's header, whichever is later.
    """

    def _merge_summary(self, spark, raw, new_lines, fresh_headers, classified, batch_id) -> None:
        line = F.col("line")
        waits = (line != "") & ~line.startswith("#")  # other lines need no header
        received = raw.groupBy(utc_day(raw).alias("day")).agg(F.count("*").alias("received"))
        arrived = new_lines.where(waits).groupBy(utc_day(new_lines).alias("day")).agg(F.count("*").alias("arrived"))
        # Headers of earlier batches came on earlier days than any line here.
        header_days = new_lines.where("line_no = 1").select("source_file", utc_day(new_lines).alias("header_day"))
        reached = classified.join(header_days, "source_file", "left")
        reached = reached.groupBy(F.greatest(utc_day(classified), "header_day").alias("day")).agg(
            F.count_if(F.col("kind") == X.GOOD).alias("good"),
            F.count_if(F.col("kind") == X.BAD).alias("bad"),
            F.count_if(waits).alias("released"),
        )
        counts = received.unionByName(arrived, True).unionByName(reached, True)
        config.in_one_part(counts).write.mode("overwrite").parquet(self.path("days", batch_id))

    def days(self, spark: SparkSession) -> DataFrame:
        """One row for each day: lines received, records that reached the tables, lines held at its end."""
        counts = self._read(spark, "days", DAY_SCHEMA).groupBy("day").agg(
            *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("received", "good", "bad", "arrived", "released")]
        )
        held = F.sum(F.col("arrived") - F.col("released")).over(Window.orderBy("day"))
        return counts.select("day", "received", "good", "bad", held.alias("held"))


def utc_day(lines: DataFrame) -> Column:
    """The UTC date of ``received_at``."""
    return F.date_from_unix_date(F.floor(X.epoch_micros(lines, "received_at") / 86_400_000_000).cast("int"))


def ingest_daily(spark: SparkSession, lines: DataFrame, out_dir: str, days: int = 1) -> DailyLinesProcessor:
    """Ingest ``lines`` as a stream in the order of their days, ``days`` of them in each batch.

    The lines are first laid out in a folder for each day. Each batch is a run of the stream over the
    folders of its days; a run that was stopped goes on where it was. The counts don't depend on ``days``.
    """
    columns = ["source_file", "line_no", "line", "received_at"]
    schema = lines.select(columns).schema
    staged, plan = f"{out_dir}/staged", f"{out_dir}/plan"
    if read_or_empty(spark, plan, "day date").isEmpty():
        lines.select(*columns, utc_day(lines).alias("day")).write.mode("overwrite").partitionBy("day").parquet(staged)
        # Written last: it tells that all days are in place.
        config.in_one_part(lines.select(utc_day(lines).alias("day")).distinct()).write.mode("overwrite").parquet(plan)
    order = [str(r["day"]) for r in read_or_empty(spark, plan, "day date").orderBy("day").collect()]
    processor = DailyLinesProcessor(out_dir, schema["received_at"].dataType.simpleString())
    done = str(processor._read(spark, "days", DAY_SCHEMA).agg(F.max("day")).first()[0] or "")
    for first in range(0, len(order), days):
        group = order[first : first + days]
        if group[-1] < done:
            continue
        folders = f"{staged}/day={{{','.join(group)}}}"
        source = spark.readStream.schema(schema).parquet(folders)
        run(ingest_stream(source, out_dir, processor=processor)[0])
    return processor


def ingest_stream(
    source: DataFrame, out_dir: str, trigger: dict | None = None, processor: ExportLinesProcessor | None = None
) -> tuple[StreamingQuery, ExportLinesProcessor]:
    """Start ingesting the ``source`` stream of export lines into ``out_dir``."""
    ts_type = source.schema["received_at"].dataType.simpleString()
    processor = processor or ExportLinesProcessor(out_dir, ts_type)
    query = (
        source.writeStream.foreachBatch(processor)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    return query, processor


def _run_ingest(spark: SparkSession, root: str, job: str) -> ExportLinesProcessor:
    path = table_path(root, "manifest_lines")
    schema = read_table(spark, root, "manifest_lines").schema
    out = config.job_dir(spark, job, path)
    query, processor = ingest_stream(read_stream(spark, path, schema), out)
    run(query)
    return processor


def manifest_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Export lines ingested as a stream; the typed records written so far."""
    return _run_ingest(spark, root, "manifest_stream_ingest").records(spark)


def stream_manifest_summary(spark: SparkSession, root: str) -> DataFrame:
    """Export lines ingested as a stream; the running per-file summary."""
    return _run_ingest(spark, root, "manifest_stream_ingest").summary(spark)


def stream_late_headers(spark: SparkSession, root: str, days: int = 31) -> DataFrame:
    """Export lines ingested in the order of their days; per day, what arrived, was read and waits for a header.

    This replays the whole history, so a batch takes ``days`` days at once; a daily job takes one.
    """
    path = table_path(root, "manifest_lines")
    out = config.job_dir(spark, "stream_late_headers", path, config.input_version(spark, path))
    return ingest_daily(spark, read_table(spark, root, "manifest_lines"), out, days).days(spark)
