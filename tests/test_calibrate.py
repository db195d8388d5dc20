"""Isotonic fits and ordered sums against plain versions, with groups that spread over several parts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from voyage.operators import calibrate
from voyage.operators.ordered import PART, in_order, with_earlier
from voyage.plans import scores


def plain_isotonic(score: np.ndarray, label: np.ndarray) -> dict[float, float]:
    """The fit at each score: the largest mean from below of the smallest mean to above."""
    values, at = np.unique(score, return_inverse=True)
    n = np.concatenate([[0], np.cumsum(np.bincount(at))])
    pos = np.concatenate([[0], np.cumsum(np.bincount(at, label))])
    k = len(values)
    mean = np.array([[(pos[b + 1] - pos[a]) / (n[b + 1] - n[a]) if b >= a else np.inf for b in range(k)] for a in range(k)])
    return {v: max(mean[a, i:].min() for a in range(i + 1)) for i, v in enumerate(values)}


@pytest.fixture
def many_parts(spark):
    """Small shuffles stay spread over all partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_blocks_merge_across_parts(spark, many_parts):
    """Made-up groups: most rows in one, one with falling labels, one row, one label; null and NaN scores."""
    draw = random.Random(3)
    rows = [(0, s / 200, int(draw.random() < s / 200)) for s in (draw.randrange(200) for _ in range(3000))]
    rows += [(1, s / 50, int(s < 25)) for s in range(50)] + [(2, 0.5, 1)] + [(3, s / 9, 0) for s in range(9)]
    df = spark.createDataFrame([*rows, (0, None, 1), (0, float("nan"), 0)], "g int, s double, y int")
    found = calibrate.calibrated(df, "g", "s", "y").collect()
    assert len(found) == len(rows)
    want = {g: plain_isotonic(np.array([s for h, s, _ in rows if h == g]), np.array([y for h, _, y in rows if h == g])) for g in range(4)}
    for r in found:
        assert r["calibrated"] == pytest.approx(want[r["g"]][r["s"]])


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_calibrated_scores(spark, request, table):
    root = request.getfixturevalue(table)
    rows = spark.read.parquet(f"{root}/holdout_scores.parquet").toPandas().drop_duplicates("score_id").dropna(subset=["probability"])
    found = scores.calibrated_scores(spark, root).toPandas()
    assert sorted(found["score_id"]) == sorted(rows["score_id"])
    own = dict(zip(found["score_id"], found["calibrated"], strict=True))
    for _, run in rows.groupby("run_id"):
        want = plain_isotonic(run["probability"].to_numpy(), run["Survived"].to_numpy())
        assert [own[i] for i in run["score_id"]] == pytest.approx([want[p] for p in run["probability"]])


def test_earlier_rows_across_parts(spark, many_parts):
    """One group holds most rows and so spreads over several parts."""
    data = [(0 if i % 5 else i, i, i % 3 if i % 4 == 0 else None) for i in range(2000)]
    rows = in_order(spark.createDataFrame(data, "g long, o long, v int").repartition(5), ["g"], ["o"])
    assert rows.where("g = 0").select(PART).distinct().count() > 2
    found = with_earlier(rows, ["g"], last={"last": F.col("v")}, sums={"n": F.lit(1), "sum": F.coalesce("v", F.lit(0))}).orderBy("g", "o").collect()
    seen: dict[int, list[int | None]] = {}
    for r in found:
        before = seen.setdefault(r["g"], [])
        values = [v for v in before if v is not None]
        assert (r["last"], r["n"], r["sum"]) == (values[-1] if values else None, len(before), sum(values))
        before.append(r["v"])
    assert len(found) == 2000
