"""Export-line jobs against a brute-force parse with Python's csv module."""

from __future__ import annotations

import csv
import math
import re
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from pyspark.sql import functions as F

from conftest import normalize
from voyage.operators import prepare
from voyage.plans import exports, passengers
from voyage.sources import exports as X

INT = re.compile(r"^[+-]?[0-9]+$")
DEC = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
TYPES = dict(X.RECORD_TYPES)


def _int_ok(v: str, bits: int) -> bool:
    return bool(INT.match(v)) and -(2 ** (bits - 1)) <= int(v) < 2 ** (bits - 1)


def _dec_ok(v: str) -> bool:
    return bool(DEC.match(v)) or v == "NaN"


def brute_force(root: str):
    lines = pd.read_parquet(f"{root}/manifest_lines.parquet")
    lines["line"] = lines["line"].str.replace(r"\r$", "", regex=True)
    first = lines.sort_values("received_at").groupby(["source_file", "line_no"], as_index=False).first()
    counts = lines.groupby(["source_file", "line_no"]).size()
    header = first.sort_values("line_no").groupby("source_file").first()["line"].to_dict()
    good, bad, kinds = {}, {}, defaultdict(lambda: defaultdict(int))
    for r in first.itertuples():
        h = header[r.source_file]
        names = next(csv.reader([h]))
        if r.line == h:
            kinds[r.source_file]["headers"] += 1
            continue
        if r.line == "" or r.line.startswith("#"):
            kinds[r.source_file]["skipped"] += 1
            continue
        fields = next(csv.reader([r.line]))
        key = (r.source_file, r.line_no)
        if len(fields) != len(names):
            bad[key] = ("field_count", r.line)
            kinds[r.source_file]["bad"] += 1
            continue
        values = dict(zip(names, fields))
        rec, ok = {}, True
        for c, t in X.RECORD_TYPES:
            v = values.get(c)
            v = v if v not in (None, "") else None
            if v is not None and t == "int":
                ok &= _int_ok(v, 32)
            elif v is not None and t == "bigint":
                ok &= _int_ok(v, 64)
            elif v is not None and t == "double":
                ok &= _dec_ok(v)
            rec[c] = v
        if not ok:
            bad[key] = ("bad_number", r.line)
            kinds[r.source_file]["bad"] += 1
            continue
        typed = []
        for c, t in X.RECORD_TYPES:
            v = rec[c]
            if v is None:
                typed.append(None)
            elif t in ("int", "bigint"):
                typed.append(int(v))
            elif t == "double":
                typed.append(float(v))
            else:
                typed.append(v)
        good[key] = tuple(typed)
        kinds[r.source_file]["good"] += 1
    return lines, first, counts, header, good, bad, kinds


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(request):
    root = request.getfixturevalue(request.param)
    return root, brute_force(root)


def test_ingest_matches_csv_module(spark, case):
    root, (_, _, _, _, good, _, _) = case
    got = {(r["source_file"], r["line_no"]): tuple(normalize(v) for v in list(r)[2:])
           for r in exports.manifest_ingest(spark, root).collect()}
    want = {k: tuple(normalize(v) for v in vals) for k, vals in good.items()}
    assert got.keys() == want.keys()
    assert got == want


def test_quarantine_matches_csv_module(spark, case):
    root, (_, _, _, _, _, bad, _) = case
    got = {(r["source_file"], r["line_no"]): (r["reason"], r["line"])
           for r in exports.manifest_quarantine(spark, root).collect()}
    assert got == bad


def test_file_summary_counts(spark, case):
    root, (lines, first, counts, header, _, _, kinds) = case
    got = {r["source_file"]: r for r in exports.manifest_file_summary(spark, root).collect()}
    assert set(got) == set(header)
    for f, r in got.items():
        k = kinds[f]
        assert (r["headers"], r["skipped"], r["good"], r["bad"]) == (
            k["headers"], k["skipped"], k["good"], k["bad"])
        assert r["lines"] == r["headers"] + r["skipped"] + r["good"] + r["bad"]
        assert r["redelivered"] == int((counts[f] - 1).sum())
        assert r["labeled"] == ("Survived" in next(csv.reader([header[f]])))


def test_every_data_line_lands_once(spark, case):
    root, (_, first, _, header, good, bad, _) = case
    assert not (set(good) & set(bad))
    data = {(r.source_file, r.line_no) for r in first.itertuples()
            if r.line != header[r.source_file] and r.line != "" and not r.line.startswith("#")}
    assert set(good) | set(bad) == data


def test_infer_schema_matches_csv_module(spark, case):
    root, (_, first, _, header, _, _, _) = case
    cells = defaultdict(list)
    for r in first.itertuples():
        names = next(csv.reader([header[r.source_file]]))
        if r.line == header[r.source_file] or r.line == "" or r.line.startswith("#"):
            continue
        fields = next(csv.reader([r.line]))
        if len(fields) == len(names):
            for i, v in enumerate(fields):
                cells[r.source_file, i].append(v)
    want = {}
    for f, h in header.items():
        for i, name in enumerate(next(csv.reader([h]))):
            values = [v for v in cells[f, i] if v != ""]
            kind = "string"
            if values and all(_int_ok(v, 32) for v in values):
                kind = "int"
            elif values and all(_int_ok(v, 64) for v in values):
                kind = "bigint"
            elif values and all(_dec_ok(v) for v in values):
                kind = "double"
            want[f, i + 1] = (name, kind, len(values))
    got = {(r["source_file"], r["position"]): (r["column_name"], r["inferred_type"], r["non_empty"])
           for r in exports.manifest_infer_schema(spark, root).collect()}
    assert got == want


def test_fields_match_csv_module(spark):
    """Made-up lines: quotes in odd places, empty fields, quotes never closed."""
    lines = ['"ab"cd,2', '"a""b",""', 'a"b,"c,d"', '"open,2', '"open""', '"x"y"z",', ',,', '""', 'a', '"a"",b",c', "é,\"ü,\"\"\""]
    df = spark.createDataFrame([(t,) for t in lines], "line string")
    got = {r["line"]: r["v"] for r in df.select("line", X.fields(df["line"]).alias("v")).collect()}
    assert got == {t: next(csv.reader([t])) for t in lines}


def test_lines_are_cut_once(spark, sf001):
    """A filter on the kind must not repeat the field expression in the plan."""
    plan = exports.manifest_quarantine(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    # One cut for the lines and one for the headers.
    assert plan.count("regexp_extract_all(") == 2


def test_export_predictions_match_the_manifest_model(spark, case):
    """Probabilities equal the optimum on the manifest, for complete records of unlabeled files only."""
    root, (_, _, _, header, good, _, _) = case
    names = [c for c, _ in X.RECORD_TYPES]
    weights = {r["term"]: r["coefficient"] for r in passengers.logistic_fit(spark, root).collect()}
    want = {}
    for key, values in good.items():
        if "Survived" in next(csv.reader([header[key[0]]])):
            continue
        row = dict(zip(names, values))
        row["Sex"] = (row["Sex"] or "").strip().lower()
        inputs = [row[c] for c in prepare.MODEL_COLUMNS if c != "Survived"]
        if any(v is None or v != v for v in inputs):
            continue
        margin = weights["intercept"] + sum(
            w * (float(row[t]) if "=" not in t else row[t.split("=")[0]] == t.split("=", 1)[1])
            for t, w in weights.items() if t != "intercept"
        )
        want[key] = (row, 1 / (1 + math.exp(-margin)))
    got = {(r["source_file"], r["line_no"]): r for r in exports.export_predictions(spark, root).collect()}
    usable = {k for k, (row, _) in want.items() if row["Sex"] in ("male", "female")}
    assert usable and set(got) == usable
    for key, r in got.items():
        row, p = want[key]
        assert r["PassengerId"] == row["PassengerId"] and abs(r["probability"] - p) < 1e-6
        assert r["prediction"] == float(r["probability"] > 0.5)


def test_history_keeps_every_version(spark, case):
    root, (lines, first, _, header, good, _, _) = case
    names = [c for c, _ in X.RECORD_TYPES]
    received = lines.groupby(["source_file", "line_no"])["received_at"].min().to_dict()
    want, last = [], {}
    for key, values in sorted(good.items(), key=lambda item: (received[item[0]], item[0])):
        row = dict(zip(names, values))
        brought = next(csv.reader([header[key[0]]]))
        before = last.get(row["PassengerId"])
        now = tuple(normalize(row[c]) if c in brought else before and before[i] for i, c in enumerate(names))
        if row["PassengerId"] is None or now == before:
            continue
        last[row["PassengerId"]] = now
        want.append((now, received[key]))
    versions = defaultdict(list)
    for now, start in want:
        versions[now[0]].append((now, start))
    found = exports.manifest_history(spark, root).collect()
    assert len(found) == len(want) and any(len(v) > 1 for v in versions.values())
    for r in found:
        own = versions[r["PassengerId"]]
        now, start = own[r["version"] - 1]
        end = own[r["version"]][1] if r["version"] < len(own) else None
        assert tuple(normalize(r[c]) for c in names) == now and r["valid_from"] == start and r["valid_to"] == end


def test_drift_of_each_file(spark, case):
    """Distances recomputed for each file over all values of both sides."""
    root, (_, _, _, _, good, _, _) = case
    people = pd.read_parquet(f"{root}/passengers.parquet")
    names = [c for c, _ in X.RECORD_TYPES]
    frame = pd.DataFrame([(k[0], *v) for k, v in good.items()], columns=["source_file", *names])
    found = {(r["source_file"], r["feature"]): r for r in exports.export_drift(spark, root).collect()}
    assert len(found) == 6 * frame["source_file"].nunique()
    for (name, feature), r in found.items():
        own, theirs = frame.loc[frame["source_file"] == name, feature], people[feature].dropna()
        assert (r["records"], r["missing"]) == (len(own), own.isna().sum())
        own = own.dropna()
        if own.empty:
            assert r["distance"] is None
        elif feature == "Sex":
            shares = own.value_counts(normalize=True).sub(theirs.value_counts(normalize=True), fill_value=0)
            assert r["distance"] == pytest.approx(shares.abs().sum() / 2)
        else:
            own, theirs = np.sort(own.astype(float)), np.sort(theirs.astype(float))
            x = np.unique(np.concatenate([own, theirs]))
            gap = np.searchsorted(own, x, "right") / len(own) - np.searchsorted(theirs, x, "right") / len(theirs)
            assert r["distance"] == pytest.approx(np.abs(gap).max())


def test_only_one_carriage_return_is_taken_off(spark):
    """Made-up lines with two carriage returns at the end and with one inside a quoted number."""
    df = spark.createDataFrame([("a\r\r",), ("b\r",), ("c",), ("d\r\n",)], "line string")
    assert [r[0] for r in df.select(X.strip_cr(df["line"])).collect()] == ["a\r", "b", "c", "d\r\n"]
    numbers = spark.createDataFrame([("12",), ("12\r",), ("1.5\n",)], "v string")
    assert [tuple(r) for r in numbers.select(X.is_int_text(numbers["v"], "int"), X.is_decimal_text(numbers["v"])).collect()] == [(True, True), (False, False), (False, False)]


def test_columns_are_looked_up_for_each_file(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/manifest_lines.parquet")
    plan = X.records(X.classify_lines(lines))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("array_position(") == len(X.RECORD_COLUMNS)


def test_lines_with_and_without_quotes_give_the_same_fields(spark):
    plain = ["", ",", "a,,b", ",a,", " a , b ", "1,x.y,|,$"]
    quoted = [",".join(f'"{f}"' for f in line.split(",")) for line in plain]
    rows = spark.createDataFrame(list(zip(plain, quoted)), "plain string, quoted string")
    found = rows.select(X.fields(F.col("plain")).alias("p"), X.fields(F.col("quoted")).alias("q"), "plain")
    assert all(r["p"] == r["q"] == r["plain"].split(",") for r in found.collect())
    # The plain cut comes without a pattern for quoted fields.
    assert "split(" in found._jdf.queryExecution().analyzed().toString()


def test_quotes_around_a_whole_field(spark):
    lines = ['"a, b",1', '"",x', '"a ""b"" c",2', '"a"b,3', '"open, 4', '"é, ü"', '""""', '"']
    found = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    found = [r["f"] for r in found.select("i", X.fields(F.col("line")).alias("f")).orderBy("i").collect()]
    assert found == [["a, b", "1"], ["", "x"], ['a "b" c', "2"], ["ab", "3"], ["open, 4"], ["é, ü"], ['"'], [""]]


def test_values_of_columns_are_compiled(spark, sf001):
    """Functions over arrays are not compiled by Spark; only the fields of quoted lines need one."""
    lines = spark.read.parquet(f"{sf001}/manifest_lines.parquet")
    plan = X.classify_lines(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert "transform(regexp_extract_all" in plan and "transform(_places" not in plan
