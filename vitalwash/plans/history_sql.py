"""Reference SQL (DuckDB) for the history jobs of ``vitalwash.plans.history``.

Each constant states, over ``readings_history``, what one job returns.  The
positions and running maxima that the jobs compute block-wise are plain
window functions here.
"""

from __future__ import annotations

from vitalwash.columns import READING_FIELDS
from vitalwash.plans.feed_sql import READINGS_CTE, _clean

_YMD = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"
_PRESENT = " + ".join(f"CAST({c} IS NOT NULL AS INTEGER)" for c in READING_FIELDS)

# Parsed date and hour, and the rows with a valid event hour.
TIMED_CTE = f"""
WITH v AS (
  SELECT *,
    CASE WHEN regexp_matches(date, '{_YMD}') THEN TRY_CAST(
      regexp_extract(date, '{_YMD}', 1) || '-' || lpad(regexp_extract(date, '{_YMD}', 2), 2, '0') || '-'
      || lpad(regexp_extract(date, '{_YMD}', 3), 2, '0') AS DATE) END AS date_value,
    CASE WHEN hour IS NULL OR isnan(hour) THEN NULL
         WHEN hour > -2147483649 AND hour < 2147483648 THEN TRY_CAST(trunc(hour) AS INTEGER) END AS hour_value
  FROM readings_history
), t AS (
  SELECT *, date_value + to_hours(hour_value) AS time
  FROM v WHERE date_value IS NOT NULL AND NOT isnan(hour) AND hour > -1 AND hour < 24
), cut AS (
  SELECT min(time) AS first_time FROM t WHERE calories IS NOT NULL AND NOT isnan(calories)
), trimmed AS (
  SELECT t.* FROM t, cut WHERE t.time >= cut.first_time
)
"""

SELECT_READING_COLUMNS_SQL = f"SELECT {', '.join(READING_FIELDS)} FROM readings_history"

NORMALIZE_HISTORY_DATE_HOUR_SQL = TIMED_CTE + "SELECT row_index, date_value, hour_value FROM v"

DISTINCT_HISTORY_HOURS_SQL = TIMED_CTE + """
SELECT time, readings, count(*) OVER () AS n_hours
FROM (SELECT time, count(*) AS readings FROM t GROUP BY time)"""

FIRST_REPORTED_HOUR_SQL = TIMED_CTE + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, min(time) FILTER (WHERE {c} IS NOT NULL AND NOT isnan({c})) AS first_time FROM t "
    for c in ("temperature", "calories", "distance", "bpm", "steps"))

TRIM_BEFORE_FIRST_CALORIES_SQL = TIMED_CTE + "SELECT row_index, time FROM trimmed"

SORT_HISTORY_BY_TIME_SQL = TIMED_CTE + """
SELECT row_number() OVER (ORDER BY date_value ASC NULLS LAST, hour_value ASC NULLS LAST, row_index) - 1
  AS position, row_index FROM v"""

HISTORY_ROW_ORDINAL_SQL = TIMED_CTE + """
SELECT row_number() OVER (ORDER BY time, row_index) - 1 AS ordinal, row_index, time FROM trimmed"""

LATE_HISTORY_ROWS_SQL = TIMED_CTE + """
SELECT row_index, time, lead_time, date_diff('hour', time, lead_time) AS hours_behind FROM (
  SELECT row_index, time, max(time) OVER (ORDER BY row_index
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lead_time FROM t)
WHERE time < lead_time"""

_COLUMNS = (("row_index", True), ("id", False), ("temperature", True), ("date", False),
            ("hour", True), ("calories", True), ("distance", True), ("bpm", True), ("steps", True),
            ("age", False), ("gender", False), ("bmi", False), ("resting_hr", True), ("spo2", True),
            ("mood", False), ("device_note", False))


def _present(c: str, numeric: bool) -> str:
    if numeric and c != "row_index":
        return f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT isnan({c}))"
    return f"count({c})"


HISTORY_COLUMN_COMPLETENESS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_present(c, n)} AS present, count(*) AS total, "
    f"{_present(c, n)} >= 0.3 * count(*) AS kept FROM readings_history "
    for c, n in _COLUMNS)

# History rows as the hourly feed carries them, after the sparse-row filter.
_FEED_READINGS_CTE = TIMED_CTE + f"""
, carried AS (
  SELECT row_index, COALESCE(id, '"NaN"') AS id,
    CASE WHEN NOT isnan(temperature) THEN temperature END AS temperature,
    date_value AS date, CAST(hour_value AS DOUBLE) AS hour,
    CASE WHEN NOT isnan(calories) THEN calories END AS calories,
    CASE WHEN NOT isnan(distance) THEN distance END AS distance,
    CASE WHEN NOT isnan(bpm) THEN bpm END AS bpm,
    CASE WHEN NOT isnan(steps) AND steps > -2147483649 AND steps < 2147483648 THEN trunc(steps) END AS steps,
    COALESCE(age, '"NaN"') AS age, COALESCE(gender, '"NaN"') AS gender, COALESCE(bmi, '"NaN"') AS bmi,
    time
  FROM trimmed
), readings AS (
  SELECT * FROM carried WHERE ({_PRESENT}) >= 5
)
"""

CLEAN_HISTORY_DAILY_SQL = _clean("date", rows_cte=_FEED_READINGS_CTE, keys="row_index")
CLEAN_HISTORY_HOURLY_SQL = _clean("time", rows_cte=_FEED_READINGS_CTE, keys="row_index")

FEED_HISTORY_GAPS_SQL = READINGS_CTE + TIMED_CTE.replace("WITH v AS", ", v AS", 1) + """
, sent AS (SELECT time, count(*) AS history_readings FROM trimmed GROUP BY time)
, got AS (SELECT time, count(*) AS feed_readings FROM readings WHERE time IS NOT NULL GROUP BY time)
SELECT COALESCE(s.time, g.time) AS time, COALESCE(s.history_readings, 0) AS history_readings,
  COALESCE(g.feed_readings, 0) AS feed_readings,
  CASE WHEN g.time IS NULL THEN 'feed' ELSE 'history' END AS missing_from
FROM sent s FULL OUTER JOIN got g ON s.time = g.time
WHERE s.time IS NULL OR g.time IS NULL"""

SUBJECT_HEART_RATE_TREND_SQL = TIMED_CTE + """
, d AS (SELECT id, date_value AS date, median(bpm) AS day_bpm FROM v
        WHERE id <> '' AND date_value IS NOT NULL AND isfinite(bpm) GROUP BY ALL)
, w AS (SELECT a.id, a.date, a.day_bpm,
    avg(b.day_bpm) FILTER (WHERE a.date - b.date < 7) AS week_bpm, count(*) FILTER (WHERE a.date - b.date < 7) AS week_days,
    avg(b.day_bpm) FILTER (WHERE a.date - b.date >= 7) AS before_bpm, count(*) FILTER (WHERE a.date - b.date >= 7) AS before_days
  FROM d a JOIN d b ON a.id = b.id AND a.date - b.date BETWEEN 0 AND 34 GROUP BY ALL)
SELECT *, week_bpm / NULLIF(before_bpm, 0) AS ratio FROM w"""

_MEASURES = ("temperature", "calories", "distance", "bpm", "steps")


def _on_the_line(c: str) -> str:
    """The hour's own mean, or the value between the nearest hours that have one."""
    near = (f"(SELECT {{0}} FROM m WHERE m.id = e.id AND m.{c} IS NOT NULL AND m.time {{1}} e.time "
            f"ORDER BY m.time {{2}} LIMIT 1)")
    t0, v0 = near.format("m.time", "<", "DESC"), near.format(f"m.{c}", "<", "DESC")
    t1, v1 = near.format("m.time", ">", "ASC"), near.format(f"m.{c}", ">", "ASC")
    return (f"COALESCE(m0.{c}, CASE WHEN {t1} - {t0} <= INTERVAL 24 HOUR THEN {v0} + ({v1} - {v0}) * "
            f"epoch(e.time - {t0}) / epoch({t1} - {t0}) END) AS {c}")


SUBJECT_HOURLY_SERIES_SQL = TIMED_CTE + f"""
, r AS (SELECT * FROM t WHERE id <> '')
, m AS (SELECT id, time, count(*) AS readings, {", ".join(f"avg({c}) FILTER (WHERE isfinite({c})) AS {c}" for c in _MEASURES)}
        FROM r GROUP BY id, time)
, n AS (SELECT id, time, lead(time) OVER (PARTITION BY id ORDER BY time) AS after FROM m)
, e AS (SELECT id, unnest(CASE WHEN after - time <= INTERVAL 24 HOUR
          THEN generate_series(time, after - INTERVAL 1 HOUR, INTERVAL 1 HOUR) ELSE [time] END) AS time FROM n)
SELECT e.id, e.time, COALESCE(m0.readings, 0) AS readings, {", ".join(map(_on_the_line, _MEASURES))},
  {", ".join(f"(SELECT r.{c} FROM r WHERE r.id = e.id AND r.time <= e.time AND r.{c} <> '' ORDER BY r.time DESC, r.row_index DESC LIMIT 1) AS {c}" for c in ("age", "gender", "bmi"))}
FROM e LEFT JOIN m m0 ON m0.id = e.id AND m0.time = e.time"""

REFERENCE_SQL = {
    "subject_heart_rate_trend": SUBJECT_HEART_RATE_TREND_SQL,
    "subject_hourly_series": SUBJECT_HOURLY_SERIES_SQL,
    "select_reading_columns": SELECT_READING_COLUMNS_SQL,
    "normalize_history_date_hour": NORMALIZE_HISTORY_DATE_HOUR_SQL,
    "distinct_history_hours": DISTINCT_HISTORY_HOURS_SQL,
    "first_reported_hour": FIRST_REPORTED_HOUR_SQL,
    "trim_before_first_calories": TRIM_BEFORE_FIRST_CALORIES_SQL,
    "sort_history_by_time": SORT_HISTORY_BY_TIME_SQL,
    "history_row_ordinal": HISTORY_ROW_ORDINAL_SQL,
    "late_history_rows": LATE_HISTORY_ROWS_SQL,
    "history_column_completeness": HISTORY_COLUMN_COMPLETENESS_SQL,
    "clean_history_daily": CLEAN_HISTORY_DAILY_SQL,
    "clean_history_hourly": CLEAN_HISTORY_HOURLY_SQL,
    "feed_history_gaps": FEED_HISTORY_GAPS_SQL,
}
