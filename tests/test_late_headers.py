"""Export lines ingested day by day, with headers that arrive after their data."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from voyage.sources import exports as X
from voyage.streaming.exports import DailyLinesProcessor, ingest_daily, stream_late_headers

HEADER = "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
GOOD = '7,1,2,"Doe, Mrs. Ann",female,30,0,0,1,9.5,,S'
SCHEMA = "source_file string, line_no long, line string, received_at timestamp_ntz"


def made_up():
    """Three made-up files: the header first, two days late, and with a copy that comes before it."""
    def at(day, hour=1):
        return datetime(2026, 3, 1) + timedelta(days=day, hours=hour)

    return [
        ("a", 1, HEADER, at(0)), ("a", 2, GOOD, at(0, 2)), ("a", 3, "short,row", at(1)), ("a", 2, GOOD, at(3)),
        ("b", 2, GOOD + "\r", at(0)), ("b", 3, "# note", at(0)), ("b", 4, "", at(1)), ("b", 5, "x,y", at(1)),
        ("b", 1, HEADER + "\r", at(2)), ("b", 6, GOOD, at(2, 23)), ("b", 1, HEADER, at(5)),
        ("c", 9, HEADER, at(1)), ("c", 2, GOOD, at(3)), ("c", 1, HEADER, at(5)),
    ]


def expected(rows):
    """The same counts by replaying each day in plain Python."""
    first, out = {}, []
    for file, no, line, at in sorted(rows, key=lambda r: r[3]):
        first.setdefault((file, no), (at.date(), line.rstrip("\r")))
    for day in sorted({r[3].date() for r in rows}):
        good = bad = held = 0
        for (file, _), (arrived, line) in first.items():
            opened = first[file, 1][0]
            if line == "" or line.startswith("#") or arrived > day:
                continue
            held += opened > day
            if max(arrived, opened) == day and line != HEADER:
                good += line == GOOD
                bad += line != GOOD
        out.append((day, sum(r[3].date() == day for r in rows), good, bad, held))
    return out


def test_days_equal_a_plain_replay(spark, tmp_path):
    """One day a batch, and all at once; a second run after the end adds nothing."""
    rows = made_up()
    lines = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for days in (1, 9):
        for _ in range(2):
            found = ingest_daily(spark, lines, str(tmp_path / str(days)), days)
            assert [tuple(r) for r in found.days(spark).orderBy("day").collect()] == expected(rows)
            assert found.records(spark).count() == 4 and found.quarantine(spark).count() == 2
    assert expected(rows)[2] == (date(2026, 3, 3), 2, 2, 1, 1)


def test_a_run_stopped_inside_a_batch_goes_on(spark, tmp_path, monkeypatch):
    """The third day's batch fails after its records are written; the next run repeats it and ends alike."""
    rows = made_up()
    lines = spark.createDataFrame(rows, SCHEMA)
    plain = DailyLinesProcessor._merge_summary

    def fail(self, *args):
        if args[-1] == 2:
            raise OSError("stopped for the test")
        plain(self, *args)

    monkeypatch.setattr(DailyLinesProcessor, "_merge_summary", fail)
    with pytest.raises(StreamingQueryException):
        ingest_daily(spark, lines, str(tmp_path))
    monkeypatch.setattr(DailyLinesProcessor, "_merge_summary", plain)
    found = ingest_daily(spark, lines, str(tmp_path))
    assert [tuple(r) for r in found.days(spark).orderBy("day").collect()] == expected(rows)
    assert found.records(spark).count() == 4


def test_sums_equal_the_batch_ingest(spark, sf0001):
    """Good and bad records of all days are those of the batch job, and no line is held in the end."""
    found = stream_late_headers(spark, sf0001, days=60).orderBy("day").collect()
    kinds = X.classify_lines(spark.read.parquet(f"{sf0001}/manifest_lines.parquet")).groupBy("kind").agg(F.count("*")).collect()
    kinds = dict(map(tuple, kinds))
    assert sum(r["good"] for r in found) == kinds["good"] and sum(r["bad"] for r in found) == kinds["bad"]
    assert found[-1]["held"] == 0 and max(r["held"] for r in found) > 0
