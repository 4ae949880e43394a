"""Rank-history jobs against their DuckDB statements, on generated and odd-row tables."""

import pytest

from chartpulse.plans import ranks as jobs
from tests.oracle import assert_same

CASES = [
    ("position_changes", jobs.position_changes, jobs.POSITION_CHANGES_SQL),
    ("rank_history", jobs.rank_history, jobs.RANK_HISTORY_SQL),
    ("video_targets", jobs.video_targets, jobs.VIDEO_TARGETS_SQL),
    ("trend_endpoints", jobs.trend_endpoints, jobs.TREND_ENDPOINTS_SQL),
    ("trend_dynamics", jobs.trend_dynamics, jobs.TREND_DYNAMICS_SQL),
    ("trend_series", jobs.trend_series, jobs.TREND_SERIES_SQL),
    ("trend_series_points", jobs.trend_series_points, jobs.TREND_SERIES_POINTS_SQL),
    ("series_labels", jobs.series_labels, jobs.SERIES_LABELS_SQL),
    ("observation_quality", jobs.observation_quality, jobs.OBSERVATION_QUALITY_SQL),
    ("rank_band_hours", jobs.rank_band_hours, jobs.RANK_BAND_HOURS_SQL),
    ("baseline_accuracy", jobs.baseline_accuracy, jobs.BASELINE_ACCURACY_SQL),
    ("baseline_confusion_matrix", jobs.baseline_confusion_matrix, jobs.BASELINE_CONFUSION_MATRIX_SQL),
    ("baseline_classification_report", jobs.baseline_classification_report,
     jobs.BASELINE_CLASSIFICATION_REPORT_SQL),
    ("baseline_roc_curve", jobs.baseline_roc_curve, jobs.BASELINE_ROC_CURVE_SQL),
    ("baseline_roc_auc", jobs.baseline_roc_auc, jobs.BASELINE_ROC_AUC_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_job_matches_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    n = assert_same(job(spark, data_dir), data_dir, sql)
    assert n > 0
