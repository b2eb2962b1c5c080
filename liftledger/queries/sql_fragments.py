"""DuckDB SQL fragments shared by the queries' ``*_SQL`` statements."""

from liftledger.schemas import CLEAN_SETS, RAW_SETS, SET_KEY

KEY = ", ".join(SET_KEY)
RAW_COLUMNS = ", ".join(RAW_SETS.names)
CLEAN_COLUMNS = ", ".join(CLEAN_SETS.names)

KNOWN_WEIGHT = "CASE WHEN NOT isnan(set_weight_lbs) THEN set_weight_lbs END"
TOTAL_VOLUME = "coalesce(sum(volume::DECIMAL(20, 2)), 0)::DOUBLE"
SET_COUNT = "coalesce(list_sum([len(e.sets) FOR e IN exercises]), 0)::BIGINT"
WORKOUT_SUMMARY_COLUMNS = f"title, start_time, end_time, coalesce(len(exercises), 0) AS exercise_count, {SET_COUNT} AS set_count"
WORKOUT_TYPE = """CASE
    WHEN lower(workout_title) LIKE '%lower%' OR lower(workout_title) LIKE '%leg%' THEN 'Lower'
    WHEN lower(workout_title) LIKE '%upper%' THEN 'Upper'
    WHEN lower(workout_title) LIKE '%pull%' THEN 'Pull'
    WHEN lower(workout_title) LIKE '%push%' THEN 'Push'
    WHEN lower(workout_title) LIKE '%full%' THEN 'Full Body'
    ELSE 'Other' END"""
FENCES = "q1 - 1.5e0 * (q3 - q1) AS low_fence, q3 + 1.5e0 * (q3 - q1) AS high_fence"
INSIDE_FENCES = "set_weight_lbs BETWEEN low_fence - 1e-9 AND high_fence + 1e-9"
LATEST_DOCUMENTS = """(
    FROM workout_docs QUALIFY row_number() OVER (PARTITION BY athlete_id, id ORDER BY fetched_at DESC) = 1
)"""
PAGE_WORKOUTS = """CASE WHEN json_valid(body) THEN from_json(body, '{"workouts": [{
    "id": "VARCHAR", "title": "VARCHAR", "start_time": "VARCHAR", "end_time": "VARCHAR",
    "exercises": [{"index": "INTEGER", "title": "VARCHAR", "notes": "VARCHAR",
                   "sets": [{"index": "INTEGER", "weight_kg": "DOUBLE", "reps": "INTEGER"}]}]}]}').workouts END"""


def rounded(value: str, scale: int = 100) -> str:
    """Build SQL that rounds ``value`` half to even, to a multiple of ``1 / scale``."""
    return f"(round_even(({value}) * {scale}, 0) / {scale} + 0e0)"


def score(window: str) -> str:
    """Build SQL for a weight's z-score within a window, rounded to two decimals."""
    z_score = f"(set_weight_lbs - avg(set_weight_lbs) OVER {window}) / stddev_samp(set_weight_lbs) OVER {window}"
    return f"(round_even(round({z_score} * 100, 7), 0) / 100 + 0e0)"


def wall_clock(text: str) -> str:
    """Build SQL that parses an ISO 8601 string as a timestamp, ignoring its UTC offset."""
    pattern = r"^(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)(Z|[+-]\d\d:\d\d)?$"
    return f"TRY_CAST(regexp_extract({text}, '{pattern}', 1) AS TIMESTAMP)"


def utc(text: str) -> str:
    """Build SQL that converts an ISO 8601 string to a UTC timestamp."""
    offset_minutes = f"({text}[-6] || '1')::INTEGER * ({text}[-5:-4]::INTEGER * 60 + {text}[-2:]::INTEGER)"
    has_offset = rf"regexp_matches({text}, '[+-]\d\d:\d\d$')"
    return f"({wall_clock(text)} - to_minutes(CASE WHEN {has_offset} THEN {offset_minutes} ELSE 0 END))"


def minutes_between(start: str, end: str) -> str:
    """Build SQL for the fractional minutes between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6 / 60)"


def workout_count(status: str, body: str) -> str:
    """Build SQL that parses the workout count from a successful count response."""
    return f"CASE WHEN {status} = 200 AND json_valid({body}) THEN ({body} ->> 'workout_count')::BIGINT END"


def flattened(workouts: str, passthrough_columns: str = "athlete_id") -> str:
    """Build a subquery that flattens nested workouts into raw sets."""
    return f"""(
        SELECT {passthrough_columns}, id AS workout_id, title AS workout_title, start_time, end_time,
               e.index AS exercise_index, e.title AS exercise_title, e.notes AS exercise_notes,
               s.index AS set_index, {rounded("s.weight_kg * 2.205e0")} AS set_weight_lbs, s.reps AS set_reps
        FROM (SELECT *, unnest(e.sets) AS s FROM (SELECT * EXCLUDE (exercises), unnest(exercises) AS e FROM {workouts}))
    )"""


def filled(raw: str = "raw_sets", owner: str = "athlete_id") -> str:
    """Build a subquery that imputes missing weights with the mean per ``owner`` and exercise, where one exists.

    All rows are kept, and ``was_missing`` flags those that originally had no weight.
    """
    mean = f"sum(round({KNOWN_WEIGHT} * 100)::BIGINT) OVER g / (count({KNOWN_WEIGHT}) OVER g * 100e0)"
    return f"""(
        SELECT * REPLACE (
                   coalesce({KNOWN_WEIGHT}, CASE WHEN exercise_title IS NOT NULL THEN {mean} END) AS set_weight_lbs),
               ({KNOWN_WEIGHT}) IS NULL AS was_missing
        FROM {raw} WINDOW g AS (PARTITION BY {owner}, exercise_title)
    )"""


def with_fences(raw: str = "raw_sets", owner: str = "athlete_id") -> str:
    """Build a subquery that adds weight quartiles and IQR fences per ``owner`` and exercise.

    Sets with no exercise title, or no weight after imputation, are dropped.
    """
    return f"""(
        SELECT *, {FENCES} FROM (
            SELECT *, quantile_cont(set_weight_lbs, 0.25) OVER g AS q1, quantile_cont(set_weight_lbs, 0.75) OVER g AS q3
            FROM {filled(raw, owner)} WHERE set_weight_lbs IS NOT NULL AND exercise_title IS NOT NULL
            WINDOW g AS (PARTITION BY {owner}, exercise_title))
    )"""


def cleaned(raw: str = "raw_sets", owner: str = "athlete_id") -> str:
    """Build a subquery that cleans raw sets, retaining the input and intermediate columns."""
    return f"""(
        SELECT *, {WORKOUT_TYPE} AS workout_type, {rounded("set_weight_lbs * set_reps")} AS volume,
               {rounded(minutes_between("start_time", "end_time"))} AS workout_duration,
               CASE WHEN min(set_weight_lbs) OVER g < max(set_weight_lbs) OVER g THEN {score("g")} ELSE 0 END
                   AS weight_score
        FROM (SELECT * REPLACE ({utc("start_time")} AS start_time, {utc("end_time")} AS end_time)
              FROM {with_fences(raw, owner)} WHERE {INSIDE_FENCES})
        WINDOW g AS (PARTITION BY {owner}, exercise_title)
    )"""


def deduplicated(batch: str, order_by: str = "exercise_index") -> str:
    """Build a subquery that deduplicates a batch by key as a load would, dropping rows with a null ``set_index``."""
    return f"""(
        FROM {batch} WHERE set_index IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY {order_by}, {CLEAN_COLUMNS}) = 1
    )"""


IMPUTED = f"(FROM {filled()} WHERE set_weight_lbs IS NOT NULL)"

# CTEs: ``pulls`` records where each pull's pagination stopped, and ``listings`` holds the workouts it read.
PULLS = f"""
sized AS (
    SELECT pull_id, athlete_id, pulled_at, {workout_count("status", "body")} AS workout_count,
           coalesce(ceil(workout_count / 10), 0)::BIGINT AS expected_pages
    FROM api_counts),
responses AS (SELECT pull_id, page, status, {PAGE_WORKOUTS} AS workouts FROM (SELECT DISTINCT * FROM api_pages)),
stops AS (
    SELECT pull_id, min(page) AS stopped_at,
           arg_min(CASE WHEN status IS NULL THEN 'page_missing' WHEN status <> 200 THEN 'page_failed'
                        ELSE 'page_unreadable' END, page) AS fault
    FROM (SELECT pull_id, unnest(generate_series(1, expected_pages)) AS page FROM sized)
    LEFT JOIN responses USING (pull_id, page) WHERE workouts IS NULL OR status <> 200 GROUP BY pull_id),
pulls AS (SELECT *, coalesce(stopped_at - 1, expected_pages) AS pages_read FROM sized LEFT JOIN stops USING (pull_id)),
listings AS (
    SELECT * EXCLUDE (workout), workout.* FROM (
        SELECT pull_id, athlete_id, pulled_at, page, generate_subscripts(workouts, 1) AS position,
               unnest(workouts) AS workout
        FROM pulls JOIN responses USING (pull_id) WHERE page BETWEEN 1 AND pages_read))"""
