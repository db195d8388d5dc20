"""Laws tying the per-run score metrics together on the scored hold-out rows."""

from __future__ import annotations

from collections import defaultdict

from voyage.plans import scores


def test_binned_auc_close_to_exact(spark, sf001):
    exact = {r["run_id"]: r["auc"] for r in scores.roc_auc(spark, sf001).collect()}
    binned = {r["run_id"]: r["auc"] for r in scores.roc_auc_binned(spark, sf001).collect()}
    assert exact.keys() == binned.keys()
    for run, value in exact.items():
        assert abs(binned[run] - value) <= 0.005


def test_roc_curve_laws(spark, sf001):
    exact = {r["run_id"]: r["auc"] for r in scores.roc_auc(spark, sf001).collect()}
    curves = defaultdict(list)
    for r in scores.roc_curve(spark, sf001).collect():
        curves[r["run_id"]].append((r["threshold"], r["fpr"], r["tpr"]))
    assert curves.keys() == exact.keys()
    for run, points in curves.items():
        points.sort(reverse=True)
        fprs = [p[1] for p in points]
        tprs = [p[2] for p in points]
        assert fprs == sorted(fprs) and tprs == sorted(tprs)
        assert fprs[-1] == 1.0 and tprs[-1] == 1.0
        area, x0, y0 = 0.0, 0.0, 0.0
        for _, x, y in points:
            area += (x - x0) * (y + y0) / 2
            x0, y0 = x, y
        assert abs(area - exact[run]) < 1e-9


def test_confusion_counts_cover_every_score_id(spark, sf001):
    counts = {r["run_id"]: r["tp"] + r["fn"] + r["fp"] + r["tn"] for r in scores.confusion_counts(spark, sf001).collect()}
    exact = {r["run_id"]: r["n"] for r in spark.read.parquet(f"{sf001}/holdout_scores.parquet")
             .dropDuplicates(["score_id"]).groupBy("run_id").count().withColumnRenamed("count", "n").collect()}
    assert counts == exact
