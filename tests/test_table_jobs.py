"""Channel, media and modelling-table jobs against their DuckDB statements."""

import pytest

from chartpulse.plans import channels, media, modelling
from tests.oracle import assert_same

CASES = [
    ("latest_channel_stats", channels.latest_channel_stats, channels.LATEST_CHANNEL_STATS_SQL),
    ("latest_channel_stats_unique", channels.latest_channel_stats_unique, channels.LATEST_CHANNEL_STATS_UNIQUE_SQL),
    ("channel_age_days", channels.channel_age_days, channels.CHANNEL_AGE_DAYS_SQL),
    ("channel_features", channels.channel_features, channels.CHANNEL_FEATURES_SQL),
    ("channel_growth", channels.channel_growth, channels.CHANNEL_GROWTH_SQL),
    ("channel_trend_summary", channels.channel_trend_summary, channels.CHANNEL_TREND_SUMMARY_SQL),
    ("category_trend_summary", channels.category_trend_summary, channels.CATEGORY_TREND_SUMMARY_SQL),
    ("clean_titles", media.clean_titles, media.CLEAN_TITLES_SQL),
    ("downloadable_thumbnails", media.downloadable_thumbnails, media.DOWNLOADABLE_THUMBNAILS_SQL),
    ("thumbnail_import", media.thumbnail_import, media.THUMBNAIL_IMPORT_SQL),
    ("thumbnails_missing", media.thumbnails_missing, media.THUMBNAILS_MISSING_SQL),
    ("thumbnails_extra", media.thumbnails_extra, media.THUMBNAILS_EXTRA_SQL),
    ("request_validation", media.request_validation, media.REQUEST_VALIDATION_SQL),
    ("visual_table", modelling.visual_table, modelling.VISUAL_TABLE_SQL),
    ("multimodal_merge", modelling.multimodal_merge, modelling.MULTIMODAL_MERGE_SQL),
    ("modelling_table", modelling.modelling_table, modelling.MODELLING_TABLE_SQL),
    ("null_profile", modelling.null_profile, modelling.NULL_PROFILE_SQL),
    ("label_distribution", modelling.label_distribution, modelling.LABEL_DISTRIBUTION_SQL),
    ("class_weights", modelling.class_weights, modelling.CLASS_WEIGHTS_SQL),
    ("feature_defaults", modelling.feature_defaults, modelling.FEATURE_DEFAULTS_SQL),
    ("cluster_summary", modelling.cluster_summary, modelling.CLUSTER_SUMMARY_SQL),
    ("cluster_report", modelling.cluster_report, modelling.CLUSTER_REPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_job_matches_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)
