"""Rank-change properties on generated histories, against a plain-Python loop over sorted observations."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from chartpulse.operators import ranks
from chartpulse.schemas import VIDEO_STATS

START = dt.datetime(2025, 1, 1)

observation = st.tuples(
    st.sampled_from(["a", "b", "_c"]),
    st.one_of(st.none(), st.integers(1, 4)),
    st.one_of(st.none(), st.integers(0, 200)),  # hours after START; NULL time on some rows
    st.integers(0, 3),  # ingest delay in hours
)


def brute_force(rows):
    """Changes by walking each video's de-duplicated observations in order."""
    out = []
    by_video = {}
    for vid, pos, at, ing in set(rows):
        by_video.setdefault(vid, []).append((at, ing, pos))

    def key(r):
        at, ing, pos = r
        return (at is None, at or START, ing, pos is None, pos or 0)

    for vid, obs in by_video.items():
        obs.sort(key=key)
        heads = []
        for i, (at, ing, pos) in enumerate(obs):
            if i == 0 or pos is None or obs[i - 1][2] != pos:
                heads.append((at, pos))
        for (p_at, p_pos), (at, pos) in zip(heads, heads[1:]):
            out.append((vid, at, pos, p_pos, p_at))
    return sorted(out, key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(observation, min_size=1, max_size=40), st.sampled_from([3600, 86_400, None]))
def test_changes_match_brute_force(spark, obs, bucket_seconds):
    rows = []
    for vid, pos, hours, delay in obs:
        at = START + dt.timedelta(hours=hours) if hours is not None else None
        ing = START + dt.timedelta(hours=(hours or 0) + delay)
        rows.append((vid, pos, at, ing))
    rows += rows[:3]  # whole-row repeats
    df = spark.createDataFrame([(v, p, a, None, None, None, i) for v, p, a, i in rows], VIDEO_STATS).repartition(3)
    got = sorted(((r["video_id"], r["change_timestamp"], r["new_position"], r["previous_position"],
                   r["previous_timestamp"]) for r in ranks.change_history(df, bucket_seconds).collect()), key=repr)
    assert got == brute_force(rows)


def test_chain_and_step_laws(spark, sf_mid):
    stats = spark.read.parquet(f"{sf_mid}/video_stats.parquet")
    history = ranks.change_history(stats).collect()
    by_video = {}
    for r in history:
        by_video.setdefault(r["video_id"], []).append(r)
    for rows in by_video.values():
        rows.sort(key=lambda r: (r["change_timestamp"] is None, r["change_timestamp"] or START,
                                 r["_ingested_at"], r["new_position"] is None, r["new_position"] or 0))
        for prev, cur in zip(rows, rows[1:]):
            assert cur["previous_position"] == prev["new_position"]
            assert cur["previous_timestamp"] == prev["change_timestamp"]
    dyn = {r["video_id"]: r for r in ranks.trend_dynamics(ranks.change_history(stats)).collect()}
    for vid, rows in by_video.items():
        if all(r["new_position"] is not None and r["previous_position"] is not None for r in rows):
            d = dyn[vid]
            assert d["total_rise_steps"] - d["total_fall_steps"] == d["net_change"]


def test_order_and_partitioning_do_not_matter(spark, sf_mid):
    stats = spark.read.parquet(f"{sf_mid}/video_stats.parquet")
    videos = spark.read.parquet(f"{sf_mid}/videos.parquet")
    a = sorted(ranks.position_changes(stats, videos).collect(), key=repr)
    b = sorted(ranks.position_changes(stats.repartition(11).sortWithinPartitions("ingested_at"), videos).collect(),
               key=repr)
    assert a == b


def test_long_series_matches_array_series(spark, odd_dir):
    stats = spark.read.parquet(f"{odd_dir}/video_stats.parquet")
    videos = spark.read.parquet(f"{odd_dir}/videos.parquet")
    arrays = {r["video_id"]: [(p["updated_at"], p["current_position"]) for p in r["points"]]
              for r in ranks.trend_series(stats, videos).collect()}
    long = {}
    for r in ranks.trend_series_points(stats, bucket_seconds=None).collect():
        long.setdefault(r["video_id"], []).append((r["point_index"], r["updated_at"], r["current_position"]))
    for vid, pts in long.items():
        pts.sort(key=lambda p: p[0])
        assert [p[0] for p in pts] == list(range(len(pts)))
        if len(pts) >= 2:
            assert [(p[1], p[2]) for p in pts] == arrays[vid]
    assert set(arrays) == {v for v, pts in long.items() if len(pts) >= 2}
