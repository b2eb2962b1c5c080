"""Queries for dashboard metrics and panels, over each athlete's default date range or each view's selected range."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from liftledger.jobs.dashboard import HEADLINE_COLUMNS, RangePanels, run_dashboard
from liftledger.operators import frequency, latest, panels, ranges, trends
from liftledger.plans.scratch import new_scratch_folder
from liftledger.queries import sql_fragments as sql
from liftledger.sources.datasets import read_dataset

_DEFAULT_RANGE_SETS = "(FROM stored_sets QUALIFY start_time <= (max(start_time) OVER (PARTITION BY athlete_id))::DATE)"
_DELTA_LABEL = """CASE WHEN prev_month > 0 THEN printf('%.1f%%', (past_month - prev_month) / prev_month * 100)
    WHEN past_month > 0 THEN '100% up' ELSE '0%' END"""


def _period_counts_sql(today: str, past_also: str = "true") -> str:
    return f"""count(DISTINCT workout_id) FILTER (start_time >= {today} - 30 AND {past_also}) AS past_month,
        count(DISTINCT workout_id) FILTER (start_time BETWEEN {today} - 60 AND {today} - 30) AS prev_month"""


def _read_stored_sets(spark: SparkSession, folder: str) -> DataFrame:
    return read_dataset(spark, folder, "stored_sets")


def period_counts(
    spark: SparkSession, folder: str, today: dt.date = dt.date(2025, 10, 1)
) -> DataFrame:
    """Count workouts in the past 30 days and the preceding 30 days, with a percent change label."""
    return frequency.period_counts(_read_stored_sets(spark, folder), today)


PERIOD_COUNTS_SQL = f"""
SELECT athlete_id, {_period_counts_sql("DATE '2025-10-01'")}, {_DELTA_LABEL} AS delta_label
FROM stored_sets GROUP BY athlete_id
"""


def period_counts_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return both rolling 30-day workout counts as of every day in each athlete's history."""
    return frequency.period_counts_history(_read_stored_sets(spark, folder))


PERIOD_COUNTS_HISTORY_SQL = f"""
SELECT athlete_id, as_of, {_period_counts_sql("as_of", past_also="start_time < as_of + 1")}
FROM (SELECT athlete_id,
             unnest(generate_series(min(start_time)::DATE, max(start_time)::DATE, INTERVAL 1 DAY))::DATE AS as_of
      FROM stored_sets GROUP BY athlete_id)
JOIN (SELECT DISTINCT athlete_id, workout_id, start_time FROM stored_sets) USING (athlete_id)
GROUP BY athlete_id, as_of
"""


def weekly_workouts(spark: SparkSession, folder: str) -> DataFrame:
    """Count workouts per calendar year and ISO week."""
    return frequency.weekly_workouts(_read_stored_sets(spark, folder))


WEEKLY_WORKOUTS_SQL = """
SELECT athlete_id, year(start_time)::INTEGER AS start_year, week(start_time)::INTEGER AS iso_week,
       count(DISTINCT workout_id) AS workouts
FROM stored_sets WHERE start_time IS NOT NULL GROUP BY ALL
"""


def avg_weekly_workouts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean number of workouts per active week."""
    return frequency.avg_weekly_workouts(_read_stored_sets(spark, folder))


AVG_WEEKLY_WORKOUTS_SQL = f"""
SELECT athlete_id, count(workouts) AS active_weeks, {sql.rounded("sum(workouts) / count(workouts)", 10)} AS avg_weekly
FROM (SELECT DISTINCT athlete_id FROM stored_sets) LEFT JOIN ({WEEKLY_WORKOUTS_SQL}) USING (athlete_id)
GROUP BY athlete_id
"""


def latest_workout(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ID, start time and end time of each athlete's latest workout."""
    return latest.latest_workouts(
        latest.workout_starts(_read_stored_sets(spark, folder))
    )


LATEST_WORKOUT_SQL = """
SELECT athlete_id, workout_id, start_time AS latest_start, end_time AS latest_end FROM stored_sets
QUALIFY row_number() OVER (
    PARTITION BY athlete_id ORDER BY start_time DESC NULLS LAST, workout_id, end_time DESC NULLS LAST) = 1
"""


def latest_workout_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sets of the latest workout, with its start and end times formatted as strings."""
    sets = _read_stored_sets(spark, folder)
    return latest.workout_sets(
        latest.latest_workouts(latest.workout_starts(sets)), sets
    )


LATEST_WORKOUT_SETS_SQL = f"""
SELECT {sql.KEY}, strftime(latest_start, '%m/%d/%Y %I.%M %p') AS starttime,
       strftime(latest_end, '%m/%d/%Y %I.%M %p') AS endtime,
       exercise_index, exercise_notes, set_weight_lbs, workout_type, workout_duration
FROM stored_sets JOIN ({LATEST_WORKOUT_SQL}) USING (athlete_id, workout_id)
"""


def latest_workout_card(spark: SparkSession, folder: str) -> DataFrame:
    """Build the latest workout card: a local-time heading and numbered sets under each exercise."""
    sets = _read_stored_sets(spark, folder)
    return latest.workout_cards(
        latest.latest_workouts(latest.workout_starts(sets)), sets
    )


LATEST_WORKOUT_CARD_SQL = f"""
WITH lines AS (
    SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY exercise_index, exercise_title, set_index) AS line
    FROM stored_sets JOIN ({LATEST_WORKOUT_SQL}) USING (athlete_id, workout_id))
SELECT athlete_id, workout_id,
       arg_min(workout_type, line) OVER (PARTITION BY athlete_id) || ' on ' || strftime(
           latest_start AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York', '%-m/%-d/%Y at %-I:%M %p') AS heading,
       dense_rank() OVER (PARTITION BY athlete_id ORDER BY first_line)::INTEGER AS exercise_position,
       exercise_title, set_number,
       'Set ' || set_number || ': ' || round_even(set_weight_lbs, 0)::BIGINT || ' lbs' AS set_label
FROM (SELECT *, min(line) OVER exercise AS first_line, (row_number() OVER exercise)::INTEGER AS set_number
      FROM lines WINDOW exercise AS (PARTITION BY athlete_id, exercise_title ORDER BY line))
"""


def date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return each athlete's default date range: their earliest and latest start dates."""
    return ranges.compute_default_ranges(_read_stored_sets(spark, folder))


DATE_BOUNDS_SQL = """
SELECT athlete_id, min(start_time)::DATE AS first_date, max(start_time)::DATE AS last_date
FROM stored_sets WHERE start_time IS NOT NULL GROUP BY ALL
"""


def _default_range_daily_totals(
    spark: SparkSession, folder: str, *group_cols: str
) -> DataFrame:
    return ranges.days_in_default_range(
        panels.compute_daily_totals(_read_stored_sets(spark, folder), *group_cols)
    )


def daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total volume lifted per day."""
    return panels.compute_daily_metrics(
        _default_range_daily_totals(spark, folder)
    ).drop("avg_duration")


DAILY_VOLUME_SQL = f"""
SELECT athlete_id, start_time::DATE AS workout_date, {sql.TOTAL_VOLUME} AS total_volume FROM {_DEFAULT_RANGE_SETS} GROUP BY ALL
"""


def daily_avg_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean workout duration per day."""
    return panels.compute_daily_metrics(
        _default_range_daily_totals(spark, folder)
    ).drop("total_volume")


DAILY_AVG_DURATION_SQL = f"""
SELECT athlete_id, start_time::DATE AS workout_date, avg(workout_duration) AS avg_duration FROM {_DEFAULT_RANGE_SETS} GROUP BY ALL
"""


def volume_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean, total and share of volume per workout type."""
    return panels.volume_by_type(
        _default_range_daily_totals(spark, folder, "workout_type")
    )


VOLUME_BY_TYPE_SQL = f"""
SELECT athlete_id, workout_type, avg(volume) AS avg_volume, {sql.TOTAL_VOLUME} AS total_volume,
       total_volume / nullif(round(sum(total_volume) OVER (PARTITION BY athlete_id), 2), 0) AS share
FROM {_DEFAULT_RANGE_SETS} GROUP BY athlete_id, workout_type
"""


def avg_volume_by_exercise(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean set volume per exercise."""
    return panels.volume_by_exercise(
        ranges.sets_in_default_range(_read_stored_sets(spark, folder))
    )


AVG_VOLUME_BY_EXERCISE_SQL = f"""
SELECT athlete_id, exercise_title, count(*) AS set_count, avg(volume) AS avg_volume FROM {_DEFAULT_RANGE_SETS} GROUP BY ALL
"""


def duration_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Build a histogram of workout duration with 20 equal-width bins."""
    return panels.build_default_histograms(_read_stored_sets(spark, folder))


DURATION_HISTOGRAM_SQL = f"""
SELECT athlete_id, bin, lo + bin * (hi - lo) / 20 AS bin_low, lo + (bin + 1) * (hi - lo) / 20 AS bin_high,
       count(*) AS set_count
FROM (SELECT athlete_id, min(workout_duration) OVER athlete AS lo, max(workout_duration) OVER athlete AS hi,
             CASE WHEN lo = hi THEN 0 ELSE least(floor((workout_duration - lo) * 20 / (hi - lo)), 19) END::INTEGER
                 AS bin
      FROM {_DEFAULT_RANGE_SETS} WHERE workout_duration IS NOT NULL WINDOW athlete AS (PARTITION BY athlete_id))
GROUP BY ALL
"""


def exercise_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count sets per exercise."""
    return trends.count_sets_by_exercise(
        ranges.sets_in_default_range(_read_stored_sets(spark, folder))
    )


EXERCISE_COUNTS_SQL = f"SELECT athlete_id, exercise_title, count(*) AS set_count FROM {_DEFAULT_RANGE_SETS} GROUP BY ALL"


def top_exercises(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most frequent exercises by set count."""
    return trends.get_top_exercises(
        ranges.sets_in_default_range(_read_stored_sets(spark, folder))
    )


TOP_EXERCISES_SQL = f"""
SELECT athlete_id, exercise_title,
       row_number() OVER (PARTITION BY athlete_id ORDER BY set_count DESC, exercise_title)::INTEGER AS exercise_rank,
       set_count
FROM ({EXERCISE_COUNTS_SQL}) QUALIFY exercise_rank <= 5
"""


def top_exercise_progression(spark: SparkSession, folder: str) -> DataFrame:
    """Return every set of the five most frequent exercises, for the weight progression chart."""
    sets = _read_stored_sets(spark, folder)
    return trends.get_progression_points(
        sets,
        trends.get_top_exercises(ranges.sets_in_default_range(sets), ranges.RANGE_KEY),
    )


TOP_EXERCISE_PROGRESSION_SQL = f"""
SELECT {sql.KEY}, start_time, set_weight_lbs, exercise_rank, set_count
FROM {_DEFAULT_RANGE_SETS} JOIN ({TOP_EXERCISES_SQL}) USING (athlete_id, exercise_title)
"""


def weight_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a least-squares trend line of weight over time for each of the five most frequent exercises."""
    return trends.fit_weight_trends(
        ranges.sets_in_default_range(_read_stored_sets(spark, folder))
    )


WEIGHT_TREND_SQL = f"""
SELECT athlete_id, exercise_title, count(*) AS set_count,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope_per_day,
       avg(y) - slope_per_day * avg(x) AS intercept,
       CASE WHEN min(x) = max(x) THEN NULL WHEN min(y) = max(y) THEN 1 ELSE regr_r2(y, x) END AS r_squared,
       intercept + slope_per_day * min(x) AS fitted_first, intercept + slope_per_day * max(x) AS fitted_last
FROM (SELECT athlete_id, exercise_title, epoch_us(start_time) / 86400e6 AS x, set_weight_lbs AS y
      FROM ({TOP_EXERCISE_PROGRESSION_SQL}))
GROUP BY athlete_id, exercise_title
"""


def trend_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the trend line by forecasting each training day's weight from the preceding days."""
    return trends.backtest_trends(_read_stored_sets(spark, folder))


TREND_BACKTEST_SQL = """
WITH points AS (
    SELECT athlete_id, exercise_title, start_time::DATE AS day, epoch_us(start_time) / 86400e6 AS x, set_weight_lbs AS y
    FROM stored_sets WHERE start_time IS NOT NULL),
days AS (
    SELECT athlete_id, exercise_title, day AS workout_date, min(x) AS first_x, avg(y) AS actual_lbs,
           lag(avg(y)) OVER (PARTITION BY athlete_id, exercise_title ORDER BY day) AS previous_lbs
    FROM points GROUP BY athlete_id, exercise_title, day)
SELECT athlete_id, exercise_title, workout_date, count(*) AS train_sets,
       regr_intercept(y, x - first_x) AS forecast_lbs, actual_lbs, previous_lbs
FROM days JOIN points USING (athlete_id, exercise_title) WHERE day < workout_date
GROUP BY ALL HAVING count(DISTINCT day) >= 3
"""


def personal_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days on which an athlete set a new best weight for an exercise."""
    return trends.find_personal_records(_read_stored_sets(spark, folder))


PERSONAL_RECORDS_SQL = """
SELECT *, max(best_weight_lbs) OVER (
              PARTITION BY athlete_id, exercise_title ORDER BY workout_date
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_best_lbs
FROM (SELECT athlete_id, exercise_title, start_time::DATE AS workout_date, max(set_weight_lbs) AS best_weight_lbs
      FROM stored_sets WHERE start_time IS NOT NULL GROUP BY ALL)
QUALIFY previous_best_lbs IS NULL OR best_weight_lbs > previous_best_lbs
"""


def dashboard_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the dashboard job, which writes every panel for every view, and return each view's headline metrics."""
    views = read_dataset(spark, folder, "dashboard_views")
    output_path = new_scratch_folder(spark, "dashboard").path
    return run_dashboard(views, _read_stored_sets(spark, folder), output_path)[
        "headlines"
    ].select(*HEADLINE_COLUMNS)


# Join each view to the sets in its date range.
VIEWED_SETS_SQL = f"""
SELECT view_id, s.*
FROM dashboard_views JOIN ({DATE_BOUNDS_SQL}) USING (athlete_id) JOIN stored_sets s USING (athlete_id)
WHERE start_time BETWEEN coalesce(start_date, first_date) AND coalesce(end_date, last_date)
"""
DASHBOARD_RUN_SQL = f"""
WITH viewed AS ({VIEWED_SETS_SQL})
SELECT view_id, athlete_id, coalesce({sql.workout_count("count_status", "count_body")}, 0) AS total_workouts,
       past_month, prev_month, {_DELTA_LABEL} AS delta_label, avg_weekly, workout_id AS latest_workout_id,
       coalesce(sets, 0) AS range_sets, coalesce(total, 0) AS range_volume, exercise_title AS top_exercise
FROM dashboard_views
JOIN (SELECT view_id, {_period_counts_sql("viewed_at::DATE")}
      FROM dashboard_views LEFT JOIN stored_sets USING (athlete_id) GROUP BY view_id) USING (view_id)
LEFT JOIN ({AVG_WEEKLY_WORKOUTS_SQL}) USING (athlete_id)
LEFT JOIN ({LATEST_WORKOUT_SQL}) USING (athlete_id)
LEFT JOIN (SELECT view_id, count(*) AS sets, {sql.TOTAL_VOLUME} AS total FROM viewed GROUP BY ALL) USING (view_id)
LEFT JOIN (SELECT view_id, exercise_title FROM viewed GROUP BY view_id, exercise_title
           QUALIFY row_number() OVER (PARTITION BY view_id ORDER BY count(*) DESC, exercise_title) = 1) USING (view_id)
"""


def _range_panels(spark: SparkSession, folder: str) -> RangePanels:
    return RangePanels(
        read_dataset(spark, folder, "dashboard_views"), _read_stored_sets(spark, folder)
    )


def dashboard_view_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most frequent exercises in each view's date range, with their weight trend lines."""
    range_panels = _range_panels(spark, folder)
    return range_panels.per_view(range_panels.trends())


DASHBOARD_VIEW_TRENDS_SQL = f"""
SELECT view_id, athlete_id, exercise_title,
       row_number() OVER (PARTITION BY view_id ORDER BY count(*) DESC, exercise_title)::INTEGER AS exercise_rank,
       count(*) AS set_count, CASE WHEN max(x) > 0 THEN regr_slope(y, x) END AS slope_per_day,
       avg(y) - slope_per_day * (avg(x) + epoch_us(min(start_time)) / 86400e6) AS intercept,
       CASE WHEN max(x) = 0 THEN NULL WHEN min(y) = max(y) THEN 1 ELSE regr_r2(y, x) END AS r_squared,
       avg(y) - slope_per_day * avg(x) AS fitted_first, fitted_first + slope_per_day * max(x) AS fitted_last
FROM (SELECT *, date_diff('microsecond', min(start_time) OVER exercise, start_time) / 86400e6 AS x, set_weight_lbs AS y
      FROM ({VIEWED_SETS_SQL}) WINDOW exercise AS (PARTITION BY view_id, exercise_title))
GROUP BY view_id, athlete_id, exercise_title QUALIFY exercise_rank <= 5
"""


def dashboard_view_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Build a histogram of workout duration with 20 equal-width bins for each view's date range."""
    range_panels = _range_panels(spark, folder)
    return range_panels.per_view(range_panels.histogram())


DASHBOARD_VIEW_HISTOGRAM_SQL = f"""
SELECT view_id, athlete_id, bin, lo + bin * (hi - lo) / 20 AS bin_low, lo + (bin + 1) * (hi - lo) / 20 AS bin_high,
       count(*) AS set_count
FROM (SELECT view_id, athlete_id, min(workout_duration) OVER v AS lo, max(workout_duration) OVER v AS hi,
             if(lo = hi, 0, least(floor((workout_duration - lo) * 20 / (hi - lo)), 19))::INTEGER AS bin
      FROM ({VIEWED_SETS_SQL}) WHERE workout_duration IS NOT NULL WINDOW v AS (PARTITION BY view_id))
GROUP BY ALL
"""


def dashboard_view_panels(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate set count, volume and duration in each view's date range by day, by workout type and by exercise."""
    range_panels = _range_panels(spark, folder)
    return range_panels.per_view(range_panels.labelled_figures())


DASHBOARD_VIEW_PANELS_SQL = f"""
SELECT view_id, athlete_id, panel, label, count(*) AS set_count, {sql.TOTAL_VOLUME} AS total_volume,
       avg(volume) AS avg_volume, if(panel = 'day', avg(workout_duration), NULL) AS avg_duration,
       if(panel = 'type', total_volume, NULL)
           / nullif(round(sum(total_volume) OVER (PARTITION BY view_id, panel), 2), 0) AS share
FROM (SELECT *, unnest(['day', 'type', 'exercise']) AS panel,
             unnest([start_time::DATE::VARCHAR, workout_type, exercise_title]) AS label
      FROM ({VIEWED_SETS_SQL}))
GROUP BY view_id, athlete_id, panel, label
"""
