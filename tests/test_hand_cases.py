"""Small hand-built inputs with expected values worked out by hand, covering the edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chartpulse.functions.bands import percent_text, potential_band
from chartpulse.functions.text import clean_title
from chartpulse.operators import channels as ch
from chartpulse.operators import ranks
from chartpulse.operators import requests as rq
from chartpulse.schemas import CHANNEL_STATISTICS_LOG, CHANNELS, VIDEO_STATS, VIDEOS


def ts(day, hh=0, mm=0):
    return dt.datetime(2025, 1, day, hh, mm)


OBS = {
    "A": [((1, 0), 30), ((1, 6), 30), ((1, 12), 20), ((3, 0), 8), ((4, 0), 8), ((5, 0), 15)],
    "B": [((1, 0), 3), ((2, 0), 25), ((4, 0), 12)],
    "C": [((1, 0), 5), ((2, 0), 5)],
    "D": [((1, 0), 40)],
    "_E": [((1, 23), 40), ((2, 1), 35), ((2, 1, 20), 11)],
    "F": [((1, 0), 12), ((1, 1), None), ((1, 2), None), ((1, 3), 10)],
}


@pytest.fixture(scope="module")
def rank_input(spark):
    rows = []
    for vid, obs in OBS.items():
        for k, (t, pos) in enumerate(obs):
            at = ts(*t)
            rows.append((vid, pos, at, None, None, None, at + dt.timedelta(minutes=5)))
            if k == 0:
                rows.append((vid, pos, at, None, None, None, at + dt.timedelta(minutes=5)))  # whole-row repeat
    stats = spark.createDataFrame(rows, VIDEO_STATS).repartition(3)
    videos = spark.createDataFrame([("A", "Title A", "c1", "10", None, None), ("B", None, "c1", "24", None, None),
                                    ("C", "", "c2", None, None, None)], VIDEOS)
    return stats, videos


def test_position_changes_hand_case(rank_input):
    stats, videos = rank_input
    got = sorted((r["video_id"], r["change_timestamp"], r["new_position"], r["previous_position"],
                  r["previous_timestamp"], r["hours_since_last_change"], r["title"])
                 for r in ranks.position_changes(stats, videos, bucket_seconds=86_400).collect())
    want = sorted([
        ("A", ts(1, 12), 20, 30, ts(1, 0), 12.0, "Title A"), ("A", ts(3), 8, 20, ts(1, 12), 36.0, "Title A"),
        ("A", ts(5), 15, 8, ts(3), 48.0, "Title A"),
        ("B", ts(2), 25, 3, ts(1), 24.0, ranks.NO_TITLE), ("B", ts(4), 12, 25, ts(2), 48.0, ranks.NO_TITLE),
        ("_E", ts(2, 1), 35, 40, ts(1, 23), 2.0, ranks.NO_TITLE),
        ("_E", ts(2, 1, 20), 11, 35, ts(2, 1), 0.33, ranks.NO_TITLE),
        ("F", ts(1, 1), None, 12, ts(1, 0), 1.0, ranks.NO_TITLE),
        ("F", ts(1, 2), None, None, ts(1, 1), 1.0, ranks.NO_TITLE),
        ("F", ts(1, 3), 10, None, ts(1, 2), 1.0, ranks.NO_TITLE),
    ], key=lambda r: (r[0], r[1]))
    assert sorted(got, key=lambda r: (r[0], r[1])) == want


@pytest.mark.parametrize("bucket_seconds", [3600, 86_400, 10_000_000, None])
def test_targets_hand_case_any_bucket_width(rank_input, bucket_seconds):
    stats, _ = rank_input
    got = {r["video_id"]: (r["start_position"], r["end_position"], r["peak_position"], r["trend_duration"],
                           r["time_to_peak"], r["did_it_reach_the_top10"])
           for r in ranks.video_targets(ranks.change_history(stats, bucket_seconds)).collect()}
    assert got == {"A": (30, 15, 8, 3, 0, 1), "B": (3, 12, 3, 2, 1, 1), "_E": (40, 11, 11, 2, 0, 0),
                   "F": (12, 10, 10, 3, 0, 1)}


def test_dynamics_hand_case(rank_input):
    stats, _ = rank_input
    a = [r for r in ranks.trend_dynamics(ranks.change_history(stats)).collect() if r["video_id"] == "A"][0]
    assert (a["net_change"], a["total_hours"], a["total_rise_steps"], a["total_fall_steps"]) == (15, 96.0, 22, 7)
    assert a["avg_rise_speed"] == pytest.approx(22 / 48) and a["avg_fall_speed"] == pytest.approx(7 / 48)


def test_rank_band_hours_hand_case(rank_input):
    stats, _ = rank_input
    got = {(r["video_id"], r["band"]): (r["hours"], r["runs"])
           for r in ranks.rank_band_hours(ranks.change_history(stats)).collect()}
    assert got[("A", "11_50")] == (48.0, 2) and got[("A", "top_10")] == (48.0, 1)
    assert got[("F", "unranked")] == (2.0, 2) and got[("F", "11_50")] == (1.0, 1)
    assert ("C", "top_10") not in got


def test_series_and_labels(rank_input):
    stats, videos = rank_input
    series = {r["video_id"]: r for r in ranks.trend_series(stats, videos).collect()}
    assert "D" not in series or series["D"]["n_points"] >= 2
    assert series["A"]["n_points"] == 7 and [p["current_position"] for p in series["A"]["points"]][:3] == [30, 30, 30]
    labels = {r["video_id"]: r for r in ranks.series_labels(stats, videos).collect()}
    assert labels["_E"]["file_stem"] == "_E_trend" and labels["C"]["caption"] == ""


TITLES = [
    ("İSTANBUL'da Işık Şöleni!", "istanbulda ik leni"),
    ("  Watch https://x.test/a?b=1   NOW  ", "watch now"),
    ("awwww yes", "a yes"),
    ("2-1 (4K)", "21 4k"),
    ("a\xa0b", "ab"),
    ("a\x1cb", "a b"),
    ("http://x\xa0y z", "y z"),
    ("🔥🔥", ""),
    (None, ""),
]


def test_clean_title_examples(spark):
    df = spark.createDataFrame([(t,) for t, _ in TITLES], "title string")
    got = [r[0] for r in df.select(clean_title(F.col("title"))).collect()]
    assert got == [w for _, w in TITLES]


def test_channel_ages_and_latest(spark):
    channels = spark.createDataFrame([("c1", "one", "2025-02-27 12:00:00", "TR"), ("c2", None, "2025-03-01 06:00:00", None),
                                      ("c3", "three", "unknown", "TR"), ("c4", "four", "2025-01-30T00:00:00Z", "DE"),
                                      ("c5", "five", "2025-01-30T03:00:00+03:00", "TR")], CHANNELS)
    def at(m, d):
        return dt.datetime(2025, m, d)
    log = spark.createDataFrame([("c1", 100, 10, 1, at(1, 1)), ("c1", 1000, 50, 5, at(2, 1)),
                                 ("c2", 500, 0, 2, at(2, 1)), ("c3", 10, 5, 1, at(2, 1)), ("c3", 20, 5, 1, at(2, 1)),
                                 ("c3", 20, 5, 1, at(2, 1)), ("c9", 1, 1, 1, None)], CHANNEL_STATISTICS_LOG)
    feats = ch.channel_features(channels, ch.latest_channel_stats(log)).collect()
    by = {}
    for r in feats:
        by.setdefault(r["channel_id"], []).append(r)
    assert [r["channel_age_days"] for r in by["c1"]] == [1]
    assert by["c2"][0]["channel_age_days"] is None and by["c2"][0]["channel_views_per_subscriber"] is None
    assert sorted(r["channel_views_per_subscriber"] for r in by["c3"]) == [2.0, 4.0]
    assert by["c4"][0]["channel_age_days"] == 30 and by["c4"][0]["channel_total_view_count"] is None
    assert by["c5"][0]["channel_age_days"] == 30
    assert by["c1"][0]["channel_views_per_subscriber"] == 20.0 and by["c1"][0]["channel_videos_per_subscriber"] == 0.1
    unique = {r["channel_id"]: r for r in ch.latest_channel_stats_unique(log).collect()}
    assert unique["c3"]["channel_total_view_count"] == 20 and "c9" not in unique


def test_bands(spark):
    df = spark.createDataFrame([(0.40,), (0.41,), (0.65,), (0.66,), (None,), (float("nan"),)], "p double")
    got = [(r[0], r[1]) for r in df.select(potential_band(F.col("p")), percent_text(F.col("p"))).collect()]
    assert [g[0] for g in got] == ["low", "medium", "medium", "high", None, None]
    assert got[1][1] == "41.00%"


def test_request_validation(spark):
    # Made-up requests for the test.
    rows = [(1, None, "Good title", "a.JPG", b"\xff\xd8\xff\x00", 10, 10, 10),
            (2, None, "   ", "a.png", b"x", 1, 1, 1),
            (3, None, "ok", "a.gif", b"x", 1, 1, 1),
            (4, None, "ok", "a.jpeg", b"", 1, -1, None)]
    df = spark.createDataFrame(rows, "request_id long, received_at timestamp, title string, filename string, "
                                     "image binary, subscriber_count long, channel_view_count long, "
                                     "channel_video_count long")
    got = {r["request_id"]: r for r in rq.request_validation(df).collect()}
    assert got[1]["is_valid"] and got[1]["reason"] is None
    assert not got[2]["is_valid"] and "title" in got[2]["reason"]
    assert not got[3]["is_valid"] and "image type" in got[3]["reason"]
    assert "negative" in got[4]["reason"] and "missing" in got[4]["reason"]


def test_adaptive_buckets_split_a_long_video(spark):
    # Made-up history: one video polled 2,000 times, rank cycling, plus a short one.
    start = dt.datetime(2025, 1, 1)
    rows = [("hot", 1 + (i // 7) % 5, start + dt.timedelta(minutes=30 * i), None, None, None,
             start + dt.timedelta(minutes=30 * i + 1)) for i in range(2000)]
    rows += [("cold", p, start + dt.timedelta(hours=h), None, None, None, start + dt.timedelta(hours=h))
             for h, p in ((0, 9), (5, 4), (9, 4))]
    stats = spark.createDataFrame(rows, VIDEO_STATS)
    tagged = ranks.with_time_buckets(stats, None, target_rows=100)
    per = {r["video_id"]: r["n"] for r in tagged.groupBy("video_id").agg(F.count_distinct("_bucket").alias("n")).collect()}
    assert per["hot"] >= 15 and per["cold"] == 1
    fixed = ranks.change_history(stats, 86_400)
    adaptive = ranks.change_history(stats, None)
    assert sorted(fixed.collect()) == sorted(adaptive.collect())


def test_ranks_lost_twice_at_one_time_keep_the_first_rank(spark):
    rows = [("V", 5, ts(1), 1, None, None, ts(1)), ("V", None, ts(2), 7, None, None, ts(2)), ("V", None, ts(2), 3, None, None, ts(2)),
            ("V", 90, ts(3), 9, None, None, ts(3))]
    history = ranks.change_history(spark.createDataFrame(rows, VIDEO_STATS))
    got = ranks.video_targets(history).first()
    assert (got.start_position, got.end_position, got.peak_position, got.did_it_reach_the_top10) == (5, 90, 5, 1)
    assert ranks.trend_dynamics(history).first().net_change == -85
