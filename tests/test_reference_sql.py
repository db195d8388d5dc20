"""Each query with reference SQL gives the same rows as DuckDB over the same tables.

Run over the sf0.01 tables and over the small table copy with nulls, repeated
rows and repeated keys.
"""

from __future__ import annotations

import pytest

from conftest import duckdb_views, rows_of_duckdb, rows_of_spark
from voyage.plans import exports, passengers, scores

PAIRS = {
    "select_columns": (passengers.select_columns, passengers.SELECT_COLUMNS_SQL),
    "drop_incomplete": (passengers.drop_incomplete, passengers.DROP_INCOMPLETE_SQL),
    "drop_reasons": (passengers.drop_reasons, passengers.DROP_REASONS_SQL),
    "title": (passengers.title, passengers.TITLE_SQL),
    "family_size": (passengers.family_size, passengers.FAMILY_SIZE_SQL),
    "age_group": (passengers.age_group, passengers.AGE_GROUP_SQL),
    "deck": (passengers.deck, passengers.DECK_SQL),
    "is_alone": (passengers.is_alone, passengers.IS_ALONE_SQL),
    "derived_columns": (passengers.derived_columns, passengers.DERIVED_COLUMNS_SQL),
    "passengers_prepare": (passengers.passengers_prepare, passengers.PASSENGERS_PREPARE_SQL),
    "keyed_split": (passengers.keyed_split, passengers.KEYED_SPLIT_SQL),
    "train_test_split": (passengers.train_test_split, passengers.TRAIN_TEST_SPLIT_SQL),
    "survival_by_group": (passengers.survival_by_group, passengers.SURVIVAL_BY_GROUP_SQL),
    "passenger_key_conflicts": (passengers.passenger_key_conflicts, passengers.PASSENGER_KEY_CONFLICTS_SQL),
    "string_index": (passengers.string_index, passengers.STRING_INDEX_SQL),
    "one_hot": (passengers.one_hot, passengers.ONE_HOT_SQL),
    "one_hot_embarked": (passengers.one_hot_embarked, passengers.ONE_HOT_EMBARKED_SQL),
    "assemble_features": (passengers.assemble_features, passengers.ASSEMBLE_FEATURES_SQL),
    "roc_auc": (scores.roc_auc, scores.ROC_AUC_SQL),
    "roc_auc_prediction": (scores.roc_auc_prediction, scores.ROC_AUC_PREDICTION_SQL),
    "confusion_counts": (scores.confusion_counts, scores.CONFUSION_COUNTS_SQL),
    "roc_curve": (scores.roc_curve, scores.ROC_CURVE_SQL),
    "score_validation": (scores.score_validation, scores.SCORE_VALIDATION_SQL),
    "auc_series_summary": (scores.auc_series_summary, scores.AUC_SERIES_SUMMARY_SQL),
    "plan_validation": (scores.plan_validation, scores.PLAN_VALIDATION_SQL),
    "manifest_late_lines": (exports.manifest_late_lines, exports.MANIFEST_LATE_LINES_SQL),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    job, sql = PAIRS[name]
    got = rows_of_spark(job(spark, root))
    want = rows_of_duckdb(duckdb_views(root), sql)
    assert len(got) == len(want)
    assert got == want
