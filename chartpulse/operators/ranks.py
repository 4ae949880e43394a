"""Rank-history operators: from raw chart observations to per-video targets.

Observation order within a video is ``updated_at`` ascending (NULL last), then
``ingested_at``, then ``current_position`` (NULL last). A *run* is a maximal
stretch of consecutive observations with the same non-NULL rank; a NULL rank is
never equal to anything, so each NULL observation is a run of its own. Every
run but a video's first is a *change*: it records the new rank, the rank of the
run before and when that previous run began.

Scale: one video may hold a large share of all observations (a video that stays
on the chart for months). A plain window over ``video_id`` would put that whole
video in one task, so the run detection works on (video, time slice) window
partitions, with each video's slice width chosen from its row count so a slice
holds a bounded number of rows, and hands each slice the last row of the
video's previous slice through a small per-slice summary. Whole-row repeats sit next to each other in
observation order, so they are removed by comparing each row with the one
before it, in the same window and without a separate shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Title used when a video has no metadata row or a NULL title ("No title").
NO_TITLE = "Başlık Yok"

DAY_MICROS = 86_400_000_000
HOUR_MICROS = 3_600_000_000

# Slices of observations without a time start here, so they order last.
_NO_TIME = 1 << 61


def observation_order(updated: str = "updated_at", ingested: str = "ingested_at",
                      position: str = "current_position") -> list[Column]:
    """Sort expressions of observation order."""
    return [F.col(updated).asc_nulls_last(), F.col(ingested).asc_nulls_last(),
            F.col(position).asc_nulls_last()]


def observation_key(updated: str = "updated_at", ingested: str = "ingested_at",
                    position: str = "current_position") -> Column:
    """A struct whose ascending order is observation order (NULLs last)."""
    u, i, p = F.col(updated), F.col(ingested), F.col(position)
    return F.struct(u.isNull().alias("u_null"), u.alias("u"), i.isNull().alias("i_null"), i.alias("i"),
                    p.isNull().alias("p_null"), p.alias("p"))


def _time_bucket(width: Column) -> Column:
    """Slice of ``width`` microseconds (NULL: one slice); rows without a time are sliced by ``ingested_at``, last."""
    def part(at: Column) -> Column:
        return F.when(width.isNull(), F.lit(0)).otherwise(F.floor(at / width)).cast("long")
    at, ingested = F.unix_micros(F.col("updated_at")), F.unix_micros(F.col("ingested_at"))
    late = F.when(ingested.isNotNull(), part(ingested)).otherwise(F.lit(_NO_TIME))
    return F.when(at.isNotNull(), part(at)).otherwise(F.lit(_NO_TIME) + late)


def with_time_buckets(obs: DataFrame, bucket_seconds: int | None = None,
                      target_rows: int = 1_000_000, min_seconds: int = 3_600) -> DataFrame:
    """Add ``_bucket``: a time slice of each video, ordered like observation time.

    With ``bucket_seconds`` every video is cut into slices of that width. With
    ``bucket_seconds=None`` the width is chosen per video from its row count and
    time span so that a slice holds about ``target_rows`` rows (never narrower
    than ``min_seconds``): a video with a third of all rows is cut into as many
    slices as it needs, while videos of up to ``target_rows`` rows stay in one.
    Only the widths of larger videos are looked up, at most one for every
    ``target_rows`` observations, so they are broadcast; a shuffled lookup would
    leave all slices of a video in one task. Observations
    without a time form the last slices, cut by ``ingested_at``.
    """
    if bucket_seconds is not None:
        return obs.withColumn("_bucket", _time_bucket(F.lit(int(bucket_seconds) * 1_000_000)))
    micros = F.unix_micros(F.coalesce("updated_at", "ingested_at"))
    per_video = obs.groupBy("video_id").agg(F.count(F.lit(1)).alias("_n"), F.min(micros).alias("_lo"),
                                            F.max(micros).alias("_hi"))
    span = F.coalesce(F.col("_hi") - F.col("_lo"), F.lit(0)) + F.lit(1)
    width = F.greatest(F.lit(int(min_seconds) * 1_000_000),
                       F.ceil(span.cast("double") * F.lit(float(target_rows)) / F.col("_n")).cast("long"))
    widths = per_video.where(F.col("_n") > target_rows).select("video_id", width.alias("_width"))
    return (obs.join(F.broadcast(widths), "video_id", "left")
               .withColumn("_bucket", _time_bucket(F.col("_width")))
               .drop("_width"))


def _carry_from_previous_bucket(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Per (video_id, _bucket): ``value`` on the last row of the video's previous bucket.

    ``df`` carries ``_last`` (true on the last row of each bucket, found by the
    same window that ordered it), so the summary reuses the window's shuffle
    instead of scanning and aggregating again. It has one row per (video,
    bucket), so the window over a video's buckets stays small even for the
    largest video.
    """
    last = df.where(F.col("_last")).select("video_id", "_bucket", value.alias("_v"))
    w = Window.partitionBy("video_id").orderBy("_bucket")
    return last.select("video_id", "_bucket", F.lag("_v").over(w).alias(name))


def change_history(stats: DataFrame, bucket_seconds: int | None = None) -> DataFrame:
    """Rank changes of every video, without titles.

    Columns: video_id, change_timestamp, new_position, previous_position,
    previous_timestamp, ``_ingested_at`` (the ingest time of the change's first
    row) and ``_rest`` (what tells rows without a rank apart), kept so later steps
    can order changes exactly as observations.
    One shuffle by (video, bucket) feeds both windows; the per-bucket
    hand-over rows are small side tables joined back. ``bucket_seconds=None``
    sizes the buckets per video (see ``with_time_buckets``). Rows repeated whole
    count once, whichever columns ``stats`` has.
    """
    named = ["video_id", "current_position", "updated_at", "ingested_at"]
    others = [c for c in stats.columns if c not in named]
    # Equal ranks are one run anyway, so only rows without a rank are told apart by their other columns.
    rest = F.when(F.col("current_position").isNull(), F.xxhash64(F.lit(0), *others, *[F.isnull(c) for c in others]))
    obs = with_time_buckets(stats.select(*named, rest.alias("_rest")).where(F.col("video_id").isNotNull()), bucket_seconds)
    in_bucket = Window.partitionBy("video_id", "_bucket").orderBy(*observation_order(), "_rest")
    is_last = F.lead(F.lit(1)).over(in_bucket).isNull()

    # Plain column lags (not a lag of one struct) keep this shuffle identical to the
    # one under the hand-over summary, so Spark reuses a single scan and exchange.
    first = F.row_number().over(in_bucket) == 1
    obs = (obs.withColumn("_first", first)
              .withColumn("_p_pos", F.lag("current_position").over(in_bucket))
              .withColumn("_p_at", F.lag("updated_at").over(in_bucket))
              .withColumn("_p_ing", F.lag("ingested_at").over(in_bucket))
              .withColumn("_p_rest", F.lag("_rest").over(in_bucket))
              .withColumn("_last", is_last))
    carry = _carry_from_previous_bucket(obs, F.col("current_position"), "_carry_position")
    obs = obs.join(carry, ["video_id", "_bucket"], "left")

    repeat = (~F.col("_first")
              & F.col("_p_pos").eqNullSafe(F.col("current_position"))
              & F.col("_p_at").eqNullSafe(F.col("updated_at"))
              & F.col("_p_ing").eqNullSafe(F.col("ingested_at"))
              & F.col("_p_rest").eqNullSafe(F.col("_rest")))
    prev_position = F.when(~F.col("_first"), F.col("_p_pos")).otherwise(F.col("_carry_position"))
    same_run = F.coalesce(F.col("current_position") == prev_position, F.lit(False))
    heads = obs.where(~repeat & ~same_run).select("video_id", "_bucket", "current_position",
                                                   "updated_at", "ingested_at", "_rest")

    head = F.struct(F.col("current_position").alias("position"), F.col("updated_at").alias("at"))
    heads = heads.withColumn("_prev_head", F.lag(head).over(in_bucket)).withColumn("_last", is_last)
    carry2 = _carry_from_previous_bucket(heads, head, "_carry_head")
    heads = heads.join(carry2, ["video_id", "_bucket"], "left")
    prev_head = F.coalesce(F.col("_prev_head"), F.col("_carry_head"))
    return (heads.withColumn("_ph", prev_head)
                 .where(F.col("_ph").isNotNull())
                 .select("video_id",
                         F.col("updated_at").alias("change_timestamp"),
                         F.col("current_position").alias("new_position"),
                         F.col("_ph.position").alias("previous_position"),
                         F.col("_ph.at").alias("previous_timestamp"),
                         F.col("ingested_at").alias("_ingested_at"), "_rest"))


def hours_rounded(later: Column, earlier: Column) -> Column:
    """Hours between two times, rounded to 2 decimals with halves up (exact, in microseconds)."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return F.floor((micros + F.lit(HOUR_MICROS // 200)) / F.lit(HOUR_MICROS // 100)) / F.lit(100.0)


def attach_titles(df: DataFrame, videos: DataFrame) -> DataFrame:
    """Left-join each row's video title; a missing row or NULL title becomes ``NO_TITLE``."""
    titles = videos.select("video_id", F.col("title").alias("_title"))
    return (df.join(titles, "video_id", "left")
              .withColumn("title", F.coalesce(F.col("_title"), F.lit(NO_TITLE)))
              .drop("_title"))


def position_changes(stats: DataFrame, videos: DataFrame, bucket_seconds: int | None = None) -> DataFrame:
    """One row per rank change with the previous rank and the hours it was held."""
    changes = attach_titles(change_history(stats, bucket_seconds), videos)
    return changes.select(
        "video_id", "title", "change_timestamp", "new_position", "previous_position", "previous_timestamp",
        hours_rounded(F.col("change_timestamp"), F.col("previous_timestamp")).alias("hours_since_last_change"))


def rank_history(stats: DataFrame, videos: DataFrame) -> DataFrame:
    """Every observation with its video's title attached; no rows dropped or added."""
    return attach_titles(stats, videos).select("video_id", "title", "current_position", "updated_at",
                                               "ingested_at")


def _change_order() -> Column:
    return F.struct(observation_key("change_timestamp", "_ingested_at", "new_position").alias("key"), F.col("_rest").alias("rest"))


def trend_endpoints(history: DataFrame, videos: DataFrame) -> DataFrame:
    """Per video that moved: title, rank before its first change and after its last."""
    order = _change_order()
    ends = history.groupBy("video_id").agg(
        F.min_by("previous_position", order).alias("start_position"),
        F.max_by("new_position", order).alias("end_position"))
    return attach_titles(ends, videos).select("video_id", "title", "start_position", "end_position")


def video_targets(history: DataFrame, threshold: int = 10) -> DataFrame:
    """Per video that moved: start, end and best rank, number of changes, days to peak, 0/1 label.

    All of it is one partial-aggregated ``groupBy``, so a video with a huge
    history is combined map-side before the shuffle.
    """
    order = _change_order()
    new, prev_ts = F.col("new_position"), F.col("previous_timestamp")
    agg = history.groupBy("video_id").agg(
        F.min_by("previous_position", order).alias("start_position"),
        F.max_by("new_position", order).alias("end_position"),
        F.min("new_position").alias("_best_new"),
        F.count_distinct(prev_ts).alias("trend_duration"),
        F.min(prev_ts).alias("_first_seen"),
        F.min(F.when(new.isNotNull(), F.struct(new.alias("p"), prev_ts.isNull().alias("n"), prev_ts.alias("t"))))
         .alias("_peak_change"))
    peak = F.least(F.col("_best_new"), F.col("start_position"))
    to_peak = F.when(F.col("_peak_change.t").isNotNull() & F.col("_first_seen").isNotNull(),
                     F.floor((F.unix_micros(F.col("_peak_change.t")) - F.unix_micros(F.col("_first_seen")))
                             / F.lit(DAY_MICROS)).cast("long"))
    return agg.select(
        "video_id", "start_position", "end_position",
        peak.cast("int").alias("peak_position"),
        F.col("trend_duration").cast("long").alias("trend_duration"),
        to_peak.alias("time_to_peak"),
        top_n_label(peak, threshold).alias("did_it_reach_the_top10"))


def top_n_label(peak: Column, threshold: int = 10) -> Column:
    """1 when the peak rank is at or under ``threshold``, else 0 (also 0 for a NULL peak)."""
    return F.when(peak <= F.lit(threshold), F.lit(1)).otherwise(F.lit(0)).cast("int")


def trend_dynamics(history: DataFrame) -> DataFrame:
    """Per video that moved: net climb, hours covered, hourly change, rise and fall steps and speeds.

    Hours are unrounded and summed as whole microseconds, so the result does not
    depend on the order rows are added in.
    """
    order = _change_order()
    step = F.col("previous_position") - F.col("new_position")
    micros = F.unix_micros(F.col("change_timestamp")) - F.unix_micros(F.col("previous_timestamp"))
    agg = history.groupBy("video_id").agg(
        F.min_by("previous_position", order).alias("_start"),
        F.max_by("new_position", order).alias("_end"),
        F.max("change_timestamp").alias("_last_change"),
        F.min("previous_timestamp").alias("_first_seen"),
        F.sum(F.when(step > 0, step)).alias("_rise"),
        F.sum(F.when(step < 0, -step)).alias("_fall"),
        F.sum(F.when(step > 0, micros)).alias("_rise_micros"),
        F.sum(F.when(step < 0, micros)).alias("_fall_micros"))
    hours = (F.unix_micros(F.col("_last_change")) - F.unix_micros(F.col("_first_seen"))) / F.lit(float(HOUR_MICROS))
    net = (F.col("_start") - F.col("_end")).cast("int")
    rise = F.coalesce(F.col("_rise"), F.lit(0)).cast("long")
    fall = F.coalesce(F.col("_fall"), F.lit(0)).cast("long")

    def speed(steps: Column, micros_col: str) -> Column:
        h = F.col(micros_col) / F.lit(float(HOUR_MICROS))
        return F.when(F.col(micros_col) != 0, steps.cast("double") / h)

    return (agg.withColumn("total_hours", hours)
               .select("video_id", net.alias("net_change"), "total_hours",
                       F.when(F.col("total_hours") != 0, net.cast("double") / F.col("total_hours"))
                        .alias("avg_hourly_change"),
                       rise.alias("total_rise_steps"), fall.alias("total_fall_steps"),
                       speed(F.col("_rise"), "_rise_micros").alias("avg_rise_speed"),
                       speed(F.col("_fall"), "_fall_micros").alias("avg_fall_speed")))


def trend_series(stats: DataFrame, videos: DataFrame) -> DataFrame:
    """Time-ordered (updated_at, current_position) series of every video observed at least twice.

    Repeats are kept (they are what a chart plots). Each video's points become
    one array, so that row is as large as the video's history; use
    ``trend_series_points`` for the long form when histories are very large.
    """
    key = observation_key()
    series = (stats.where(F.col("video_id").isNotNull())
                   .groupBy("video_id")
                   .agg(F.count(F.lit(1)).alias("n_points"),
                        F.sort_array(F.collect_list(F.struct(key.alias("k"), F.col("updated_at"),
                                                             F.col("current_position")))).alias("_pts"))
                   .where(F.col("n_points") >= 2))
    points = F.transform(F.col("_pts"), lambda p: F.struct(p["updated_at"].alias("updated_at"),
                                                          p["current_position"].alias("current_position")))
    return attach_titles(series, videos).select("video_id", "title", F.col("n_points").cast("long"),
                                                points.alias("points"))


def trend_series_points(stats: DataFrame, bucket_seconds: int | None = None) -> DataFrame:
    """Long form of ``trend_series``: one row per point with its 0-based index within the video.

    The index comes from per-(video, bucket) row numbers plus the counts of the
    video's earlier buckets, so no task ever holds a whole video.
    """
    obs = with_time_buckets(stats.select("video_id", "updated_at", "ingested_at", "current_position")
                                 .where(F.col("video_id").isNotNull()), bucket_seconds)
    w = Window.partitionBy("video_id", "_bucket").orderBy(*observation_order())
    obs = obs.withColumn("_rn", F.row_number().over(w))
    counts = obs.groupBy("video_id", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    wb = Window.partitionBy("video_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("video_id", "_bucket", F.coalesce(F.sum("_n").over(wb), F.lit(0)).alias("_off"))
    return (obs.join(offsets, ["video_id", "_bucket"])
               .select("video_id", (F.col("_off") + F.col("_rn") - 1).alias("point_index"),
                       "updated_at", "current_position"))


def series_labels(stats: DataFrame, videos: DataFrame, width: int = 80) -> DataFrame:
    """Chart caption and file stem per observed video."""
    ids = stats.where(F.col("video_id").isNotNull()).select("video_id").distinct()
    t = F.col("title")
    caption = F.when(F.length(t) > width, F.concat(F.substring(t, 1, width), F.lit("..."))).otherwise(t)
    stem = F.concat(F.regexp_replace(F.col("video_id"), r"[^\p{L}\p{N}]", "_"), F.lit("_trend"))
    return attach_titles(ids, videos).select("video_id", caption.alias("caption"), stem.alias("file_stem"))


def observation_quality(stats: DataFrame) -> DataFrame:
    """One-row health report of the raw observations.

    One grouping by (video_id, updated_at) yields every figure: the hottest
    video is spread over its many poll times, and the final aggregate is a
    partial-aggregated global sum.
    """
    pos = F.col("current_position")
    rest = F.struct("current_position", "view_count", "like_count", "comment_count", "ingested_at")
    groups = stats.groupBy("video_id", "updated_at").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_distinct(rest).alias("_distinct"),
        F.count_if(pos.isNull()).alias("_null_pos"),
        F.count_distinct(pos).alias("_values"))
    has_time = F.col("updated_at").isNotNull()
    conflict = has_time & ((F.col("_values") + (F.col("_null_pos") > 0).cast("int")) >= 2)
    report = groups.agg(
        F.sum("_n").alias("total_rows"),
        F.sum("_distinct").alias("distinct_rows"),
        F.count_distinct("video_id").alias("distinct_videos"),
        F.sum("_null_pos").alias("null_position_rows"),
        F.sum(F.when(~has_time, F.col("_n"))).alias("null_time_rows"),
        F.count_if(conflict).alias("conflicting_time_pairs"))
    return report.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
                           ("total_rows", "distinct_rows", "distinct_videos", "null_position_rows",
                            "null_time_rows", "conflicting_time_pairs")])


# Rank bands for time-in-band reports: (name, best rank, worst rank) in chart order.
RANK_BANDS = (("top_10", 1, 10), ("11_50", 11, 50), ("51_200", 51, 200))


def rank_band(position: Column) -> Column:
    """Band name of a rank; 'unranked' when the rank is NULL, 'other' outside every band."""
    expr = F.when(position.isNull(), F.lit("unranked"))
    for name, lo, hi in RANK_BANDS:
        expr = expr.when((position >= lo) & (position <= hi), F.lit(name))
    return expr.otherwise(F.lit("other"))


def rank_band_hours(history: DataFrame) -> DataFrame:
    """Per video and rank band: hours spent there over completed runs, and how many runs.

    Each change closes the run before it, which held ``previous_position`` from
    ``previous_timestamp`` to ``change_timestamp``; a video's last run has no
    end yet and is not counted. Hours are summed as whole microseconds.
    """
    micros = F.unix_micros(F.col("change_timestamp")) - F.unix_micros(F.col("previous_timestamp"))
    per = (history.withColumn("band", rank_band(F.col("previous_position")))
                  .groupBy("video_id", "band")
                  .agg(F.sum(micros).alias("_micros"), F.count(F.lit(1)).alias("runs")))
    return per.select("video_id", "band", (F.col("_micros") / F.lit(float(HOUR_MICROS))).alias("hours"),
                      F.col("runs").cast("long"))
