"""Reference SQL (DuckDB) for the feed jobs of ``vitalwash.plans.feed``.

Each constant states, over the ``feed_messages`` table, what one job returns;
the tests run it in DuckDB and compare.  Where a rule is open (ties of a
mode, which category the draw picks) the SQL fixes it the way the jobs do:
ties go to the present, smallest value, and the draw takes the value with the
smallest seeded MD5.
"""

from __future__ import annotations

from vitalwash.columns import MEASURES, READING_FIELDS

# Seed of the category draw, as in the jobs.
DRAW_SEED = "vitalwash"

_NUM = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"
_INF = r"^\s*[+-]?(?i:inf|infinity)\s*$"
_DATE = r"(?s)^\s*([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2}))?)?(?:[T ].*)?$"


_SMALL = r"^(-?)0\.(0*)([1-9])([0-9]*)$"


def _text_field(f: str) -> str:
    """A JSON field as text: a bare NaN becomes the quoted sentinel, and a
    number below 0.001 is printed the way the JVM prints doubles
    (``4.88E-4``), as the jobs return it."""
    path = f"'$.\"{f}\"'"
    x = f"json_extract_string(e, {path})"
    small = (f"regexp_extract({x}, '{_SMALL}', 1) || regexp_extract({x}, '{_SMALL}', 3) || '.' || "
             f"COALESCE(NULLIF(regexp_extract({x}, '{_SMALL}', 4), ''), '0') || 'E-' || "
             f"CAST(length(regexp_extract({x}, '{_SMALL}', 2)) + 1 AS VARCHAR)")
    return (f"CASE WHEN json_type(e, {path}) = 'DOUBLE' AND lower({x}) LIKE '%nan%' THEN '\"NaN\"' "
            f"WHEN json_type(e, {path}) = 'DOUBLE' AND regexp_matches({x}, '^-?0\\.000') "
            f"AND regexp_matches({x}, '{_SMALL}') THEN {small} "
            f"ELSE {x} END AS {f}")


def _dbl(x: str) -> str:
    return (f"(CASE WHEN regexp_extract({x}, '{_NUM}', 1) <> '' "
            f"THEN TRY_CAST(regexp_extract({x}, '{_NUM}', 1) AS DOUBLE) "
            f"WHEN regexp_matches({x}, '{_INF}') THEN CASE WHEN ltrim({x}) LIKE '-%' "
            f"THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END END)")


def _steps(x: str) -> str:
    v = _dbl(x)
    return f"(CASE WHEN {v} > -2147483649 AND {v} < 2147483648 THEN trunc({v}) END)"


def _date(x: str) -> str:
    y = f"regexp_extract({x}, '{_DATE}', 1)"
    m = f"regexp_extract({x}, '{_DATE}', 2)"
    d = f"regexp_extract({x}, '{_DATE}', 3)"
    mm = f"lpad(CASE WHEN {m} = '' THEN '1' ELSE {m} END, 2, '0')"
    dd = f"lpad(CASE WHEN {d} = '' THEN '1' ELSE {d} END, 2, '0')"
    return f"(CASE WHEN {y} <> '' THEN TRY_CAST({y} || '-' || {mm} || '-' || {dd} AS DATE) END)"


_PRESENT = " + ".join(f"CAST({c} IS NOT NULL AS INTEGER)" for c in READING_FIELDS)
_FIELDS = ", ".join(READING_FIELDS)

# Typed records (one per array element) and the filtered readings with time.
READINGS_CTE = f"""
WITH msg AS (
  SELECT message_id, topic, produced_at, decode(value) AS txt FROM feed_messages WHERE value IS NOT NULL
), arr AS (
  SELECT message_id,
    CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN '[' || txt || ']'
         WHEN json_valid(txt) AND json_type(txt) = 'ARRAY' THEN txt END AS a
  FROM msg
), els AS (
  SELECT message_id, json_extract(a, '$[*]') AS items FROM arr WHERE a IS NOT NULL
), okay AS (
  SELECT * FROM els
  WHERE len(items) > 0 AND list_bool_and(list_transform(items, lambda x: json_type(x) = 'OBJECT'))
), rec AS (
  SELECT message_id, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS record_no,
         unnest(items) AS e
  FROM okay
), decoded AS (
  SELECT message_id, record_no, {", ".join(_text_field(f) for f in READING_FIELDS)} FROM rec
), typed AS (
  SELECT message_id, record_no, id, {_dbl('temperature')} AS temperature, {_date('date')} AS date,
    {_dbl('hour')} AS hour, {_dbl('calories')} AS calories, {_dbl('distance')} AS distance,
    {_dbl('bpm')} AS bpm, {_steps('steps')} AS steps, age, gender, bmi
  FROM decoded
), flagged AS (
  SELECT *, ({_PRESENT}) < 5 AS is_sparse,
    ({_PRESENT}) >= 5 AND (id IS NULL OR date IS NULL OR hour IS NULL) AS no_key,
    CASE WHEN hour >= 0 AND hour < 24 THEN date + to_hours(CAST(floor(hour) AS INTEGER)) END AS time
  FROM typed
), readings AS (
  SELECT message_id, record_no, {_FIELDS}, time FROM flagged WHERE NOT is_sparse AND NOT no_key
)
"""

_READING_COLS = f"message_id, record_no, {_FIELDS}, time"

DECODE_FEED_RECORDS_SQL = READINGS_CTE + f"SELECT message_id, record_no, {_FIELDS} FROM decoded"
CAST_READING_FIELDS_SQL = READINGS_CTE + f"SELECT message_id, record_no, {_FIELDS} FROM typed"
BLANK_CATEGORIES_TO_NULL_SQL = READINGS_CTE + """
SELECT message_id, record_no, id, temperature, date, hour, calories, distance, bpm, steps,
  NULLIF(age, '') AS age, NULLIF(gender, '') AS gender, NULLIF(bmi, '') AS bmi FROM typed"""
DROP_SPARSE_READINGS_SQL = READINGS_CTE + f"SELECT message_id, record_no, {_FIELDS} FROM flagged WHERE NOT is_sparse"
REQUIRE_READING_KEYS_SQL = READINGS_CTE + f"SELECT message_id, record_no, {_FIELDS} FROM readings"
DERIVE_EVENT_HOUR_SQL = READINGS_CTE + f"SELECT {_READING_COLS} FROM readings"

BATCH_ROW_COUNTS_SQL = READINGS_CTE + """
SELECT m.message_id, m.topic, COALESCE(c.raw_rows, 0) AS raw_rows, COALESCE(c.rows, 0) AS rows
FROM feed_messages m LEFT JOIN (
  SELECT message_id, count(*) AS raw_rows, count(*) FILTER (WHERE NOT is_sparse AND NOT no_key) AS rows
  FROM flagged GROUP BY message_id) c ON m.message_id = c.message_id"""

EXACT_QUARTILES_PER_MESSAGE_SQL = READINGS_CTE + " UNION ALL ".join(
    f"""SELECT message_id, '{c}' AS column_name, count({c}) AS n_values,
  quantile_disc({c}, 0.25) AS q1, quantile_disc({c}, 0.75) AS q3 FROM readings GROUP BY message_id """
    for c in ("calories", "distance", "steps"))

BPM_MEAN_STDDEV_PER_MESSAGE_SQL = READINGS_CTE + """
SELECT message_id, n_values, bpm_mean, bpm_stddev, bpm_mean - 3 * bpm_stddev AS lower,
  bpm_mean + 3 * bpm_stddev AS upper
FROM (SELECT message_id, count(bpm) AS n_values, avg(bpm) AS bpm_mean, stddev_samp(bpm) AS bpm_stddev
      FROM readings GROUP BY message_id)"""

MEASURE_MEANS_PER_MESSAGE_SQL = READINGS_CTE + """
SELECT message_id, COALESCE(avg(temperature), 0) AS temperature, COALESCE(avg(calories), 0) AS calories,
  COALESCE(avg(distance), 0) AS distance, COALESCE(avg(bpm), 0) AS bpm, COALESCE(avg(steps), 0) AS steps
FROM readings GROUP BY message_id"""

_COUNTS = """
, counts AS (
  SELECT message_id, 'gender' AS column_name, gender AS value, count(*) AS n FROM readings GROUP BY 1, 3
  UNION ALL SELECT message_id, 'age', age, count(*) FROM readings GROUP BY 1, 3
  UNION ALL SELECT message_id, 'bmi', bmi, count(*) FROM readings GROUP BY 1, 3
)
"""

CATEGORY_VALUE_COUNTS_SQL = READINGS_CTE + _COUNTS + "SELECT message_id, column_name, value, n FROM counts"


def _modes(voting: str) -> str:
    return READINGS_CTE + _COUNTS + f"""
, modes AS (
  SELECT message_id, column_name,
    first(value ORDER BY n DESC, value IS NULL, value) AS mode
  FROM counts WHERE {voting} GROUP BY message_id, column_name
)
SELECT b.message_id,
  COALESCE(max(mode) FILTER (WHERE column_name = 'gender'), 'MALE') AS gender_mode,
  COALESCE(max(mode) FILTER (WHERE column_name = 'age'), '<30') AS age_mode,
  COALESCE(max(mode) FILTER (WHERE column_name = 'bmi'), '<30') AS bmi_mode
FROM (SELECT DISTINCT message_id FROM readings) b LEFT JOIN modes m ON b.message_id = m.message_id
GROUP BY b.message_id"""


CATEGORY_MODES_PER_MESSAGE_SQL = _modes("TRUE")
CATEGORY_MODES_PRESENT_ONLY_SQL = _modes("value IS NOT NULL AND value NOT IN ('', '\"NaN\"')")

DISTINCT_BMI_POOL_SQL = READINGS_CTE + """
SELECT DISTINCT message_id, bmi FROM readings WHERE bmi IS NOT NULL AND bmi <> '"NaN"'"""

TOP_CATEGORY_VALUES_SQL = READINGS_CTE + _COUNTS + """
SELECT message_id, column_name, CAST(rank AS INTEGER) AS rank, value, n FROM (
  SELECT *, row_number() OVER (PARTITION BY message_id, column_name
                               ORDER BY n DESC, value ASC NULLS LAST) AS rank FROM counts)
WHERE rank <= 3"""


def _fences(scope: str, rows: str = "readings") -> str:
    """Per-scope fences from the uncapped values of ``rows``."""
    return f"""
, fences AS (
  SELECT {scope},
    quantile_disc(calories, 0.25) AS c1, quantile_disc(calories, 0.75) AS c3,
    quantile_disc(distance, 0.25) AS d1, quantile_disc(distance, 0.75) AS d3,
    quantile_disc(steps, 0.25) AS s1, quantile_disc(steps, 0.75) AS s3,
    avg(bpm) AS bm, stddev_samp(bpm) AS bs
  FROM {rows} GROUP BY {scope}
)
"""


def _cap(col: str, lo: str, hi: str) -> str:
    return f"CASE WHEN {col} > {hi} THEN {hi} WHEN {col} < {lo} THEN {lo} ELSE {col} END"


_CAP_IQR = {
    "calories": _cap("r.calories", "f.c1 - 3 * (f.c3 - f.c1)", "f.c3 + 3 * (f.c3 - f.c1)"),
    "distance": _cap("r.distance", "f.d1 - 3 * (f.d3 - f.d1)", "f.d3 + 3 * (f.d3 - f.d1)"),
    "steps": _cap("r.steps", "f.s1 - 3 * (f.s3 - f.s1)", "f.s3 + 3 * (f.s3 - f.s1)"),
}
_CAP_BPM = _cap("r.bpm", "f.bm - 3 * f.bs", "f.bm + 3 * f.bs")


def _capped_select(iqr: bool, sigma: bool, keys: str = "message_id, record_no",
                   tail: str = ", r.time") -> str:
    cols = []
    for c in ("id", "temperature", "date", "hour", "calories", "distance", "bpm", "steps",
              "age", "gender", "bmi"):
        if iqr and c in _CAP_IQR:
            cols.append(f"{_CAP_IQR[c]} AS {c}")
        elif sigma and c == "bpm":
            cols.append(f"{_CAP_BPM} AS bpm")
        else:
            cols.append(f"r.{c}")
    key_cols = ", ".join(f"r.{k.strip()}" for k in keys.split(","))
    return f"SELECT {key_cols}, {', '.join(cols)}{tail}"


def _join(scope: str) -> str:
    conds = " AND ".join(f"r.{k.strip()} IS NOT DISTINCT FROM f.{k.strip()}" for k in scope.split(","))
    return f"FROM readings r JOIN fences f ON {conds}"


CLIP_IQR_MEASURES_SQL = (READINGS_CTE + _fences("message_id") + _capped_select(True, False)
                         + " " + _join("message_id"))
CLIP_BPM_SIGMA_SQL = (READINGS_CTE + _fences("message_id") + _capped_select(False, True)
                      + " " + _join("message_id"))
CLIP_OUTLIERS_COMBINED_SQL = (READINGS_CTE + _fences("message_id") + _capped_select(True, True)
                              + " " + _join("message_id"))


def _clean(scope: str, *, rows_cte: str = READINGS_CTE, keys: str = "message_id, record_no",
           blank: bool = False, fill_modes: bool = True,
           fill_measures: bool = True, draw: bool = True, sentinel_mode: bool = True,
           age_fallback: str = "<30") -> str:
    """The whole cleaning per ``scope`` in SQL."""
    on = " AND ".join(f"c.{k.strip()} IS NOT DISTINCT FROM s.{k.strip()}" for k in scope.split(","))
    scope_text = ", ".join(f"CAST({k.strip()} AS VARCHAR)" for k in scope.split(","))
    if blank:
        pool_filter = "TRUE"
        draw_target = "c.bmi IS NULL"
    else:
        pool_filter = "value IS NOT NULL AND value <> '\"NaN\"'"
        draw_target = "c.bmi = '\"NaN\"'"
    mode_missing = "{c} IS NULL OR {c} = '\"NaN\"'" if sentinel_mode else "{c} IS NULL"
    g_missing = mode_missing.format(c="c.gender")
    a_missing = mode_missing.format(c="c.age")
    return rows_cte + _fences(scope) + f"""
, capped AS ({_capped_select(True, True, keys=keys)}
             {_join(scope)})
, means AS (
  SELECT {scope}, COALESCE(avg(temperature), 0) AS mt, COALESCE(avg(calories), 0) AS mc,
    COALESCE(avg(distance), 0) AS md, COALESCE(avg(bpm), 0) AS mb, COALESCE(avg(steps), 0) AS ms
  FROM capped GROUP BY {scope}
)
, cat AS (
  SELECT {scope}, 'gender' AS column_name, gender AS value, count(*) AS n FROM readings GROUP BY ALL
  UNION ALL SELECT {scope}, 'age', age, count(*) FROM readings GROUP BY ALL
  UNION ALL SELECT {scope}, 'bmi', bmi, count(*) FROM readings GROUP BY ALL
)
, choice AS (
  SELECT {scope},
    COALESCE(first(value ORDER BY n DESC, value IS NULL, value) FILTER (WHERE column_name = 'gender'), 'MALE') AS mg,
    COALESCE(first(value ORDER BY n DESC, value IS NULL, value) FILTER (WHERE column_name = 'age'), '{age_fallback}') AS ma,
    first(value ORDER BY md5(concat_ws(chr(31), '{DRAW_SEED}', {scope_text}, COALESCE(value, chr(0) || 'null'))))
      FILTER (WHERE column_name = 'bmi' AND {pool_filter}) AS dr
  FROM cat GROUP BY {scope}
)
, stats AS (SELECT m.*, ch.mg, ch.ma, ch.dr FROM means m JOIN choice ch ON {" AND ".join(f"m.{k.strip()} IS NOT DISTINCT FROM ch.{k.strip()}" for k in scope.split(","))})
SELECT {", ".join("c." + k.strip() for k in keys.split(","))}, c.id,
  {"COALESCE(c.temperature, s.mt)" if fill_measures else "c.temperature"} AS temperature, c.date, c.hour,
  {"COALESCE(c.calories, s.mc)" if fill_measures else "c.calories"} AS calories,
  {"COALESCE(c.distance, s.md)" if fill_measures else "c.distance"} AS distance,
  {"COALESCE(c.bpm, s.mb)" if fill_measures else "c.bpm"} AS bpm,
  {"COALESCE(c.steps, s.ms)" if fill_measures else "c.steps"} AS steps,
  {f"CASE WHEN {a_missing} THEN s.ma ELSE c.age END" if fill_modes else "c.age"} AS age,
  {f"CASE WHEN {g_missing} THEN s.mg ELSE c.gender END" if fill_modes else "c.gender"} AS gender,
  {f"CASE WHEN {draw_target} AND s.dr IS NOT NULL THEN s.dr ELSE c.bmi END" if draw else "c.bmi"} AS bmi,
  c.time
FROM capped c JOIN stats s ON {on}"""


CLEAN_FEED_BATCH_EXACT_SQL = _clean("message_id")
CLEAN_FEED_BY_EVENT_HOUR_SQL = _clean("time")
IMPUTE_MEASURE_MEANS_SQL = _clean("message_id", fill_modes=False, draw=False)

# The blank profile: empty categories become NULL before the sparse-row filter.
_BLANK_READINGS_CTE = READINGS_CTE.replace(
    """), flagged AS (
  SELECT *,""", """), blanked AS (
  SELECT message_id, record_no, id, temperature, date, hour, calories, distance, bpm, steps,
    NULLIF(age, '') AS age, NULLIF(gender, '') AS gender, NULLIF(bmi, '') AS bmi FROM typed
), flagged AS (
  SELECT *,""").replace("  FROM typed\n), readings", "  FROM blanked\n), readings")

CLEAN_FEED_BATCH_BLANK_EXACT_SQL = _clean("message_id", rows_cte=_BLANK_READINGS_CTE, blank=True,
                                          sentinel_mode=False, age_fallback="less30")


def _modes_only(target: str) -> str:
    """Gender and age with NULL (``target='null'``) or the sentinel
    (``'sentinel'``) replaced by the message mode, NULL voting."""
    cond = {"null": "r.{c} IS NULL", "sentinel": "r.{c} = '\"NaN\"'"}[target]
    return READINGS_CTE + _COUNTS + f"""
, modes AS (
  SELECT message_id,
    COALESCE(first(value ORDER BY n DESC, value IS NULL, value) FILTER (WHERE column_name = 'gender'), 'MALE') AS mg,
    COALESCE(first(value ORDER BY n DESC, value IS NULL, value) FILTER (WHERE column_name = 'age'), '<30') AS ma
  FROM counts GROUP BY message_id
)
SELECT r.message_id, r.record_no, r.id, r.temperature, r.date, r.hour, r.calories, r.distance,
  r.bpm, r.steps,
  CASE WHEN {cond.format(c="age")} THEN m.ma ELSE r.age END AS age,
  CASE WHEN {cond.format(c="gender")} THEN m.mg ELSE r.gender END AS gender,
  r.bmi, r.time
FROM readings r JOIN modes m ON r.message_id = m.message_id"""


IMPUTE_CATEGORY_MODES_SQL = _modes_only("null")
REPLACE_CATEGORY_SENTINEL_SQL = _modes_only("sentinel")


def _draw_only(blank: bool) -> str:
    rows = "blanked_readings" if blank else "readings"
    pool = "TRUE" if blank else "bmi IS NOT NULL AND bmi <> '\"NaN\"'"
    target = "r.bmi IS NULL" if blank else "r.bmi = '\"NaN\"'"
    return READINGS_CTE + f"""
, blanked_readings AS (
  SELECT message_id, record_no, id, temperature, date, hour, calories, distance, bpm, steps,
    NULLIF(age, '') AS age, NULLIF(gender, '') AS gender, NULLIF(bmi, '') AS bmi, time FROM readings
)
, draws AS (
  SELECT message_id,
    first(bmi ORDER BY md5(concat_ws(chr(31), '{DRAW_SEED}', CAST(message_id AS VARCHAR),
                                     COALESCE(bmi, chr(0) || 'null')))) FILTER (WHERE {pool}) AS dr
  FROM (SELECT DISTINCT message_id, bmi FROM {rows}) GROUP BY message_id
)
SELECT r.message_id, r.record_no, r.id, r.temperature, r.date, r.hour, r.calories, r.distance,
  r.bpm, r.steps, r.age, r.gender,
  CASE WHEN {target} AND d.dr IS NOT NULL THEN d.dr ELSE r.bmi END AS bmi, r.time
FROM {rows} r JOIN draws d ON r.message_id = d.message_id"""


IMPUTE_BMI_SENTINEL_DRAW_SQL = _draw_only(False)
IMPUTE_BMI_NULL_DRAW_SQL = _draw_only(True)

OUTLIER_FENCE_REPORT_SQL = READINGS_CTE + _fences("message_id") + """
, f2 AS (
  SELECT message_id,
    NULLIF(c1 - 3 * (c3 - c1), 'NaN') AS lo_c, NULLIF(c3 + 3 * (c3 - c1), 'NaN') AS hi_c,
    NULLIF(d1 - 3 * (d3 - d1), 'NaN') AS lo_d, NULLIF(d3 + 3 * (d3 - d1), 'NaN') AS hi_d,
    NULLIF(s1 - 3 * (s3 - s1), 'NaN') AS lo_s, NULLIF(s3 + 3 * (s3 - s1), 'NaN') AS hi_s,
    NULLIF(bm - 3 * bs, 'NaN') AS lo_b, NULLIF(bm + 3 * bs, 'NaN') AS hi_b
  FROM fences
)
""" + " UNION ALL ".join(
    f"""SELECT r.message_id, '{name}' AS column_name, count(r.{name}) AS n_values,
  any_value(f.lo_{k}) AS lower, any_value(f.hi_{k}) AS upper,
  count(*) FILTER (WHERE r.{name} < f.lo_{k}) AS n_low, count(*) FILTER (WHERE r.{name} > f.hi_{k}) AS n_high
FROM readings r JOIN f2 f ON r.message_id = f.message_id GROUP BY r.message_id """
    for name, k in (("calories", "c"), ("distance", "d"), ("steps", "s"), ("bpm", "b")))

QUARANTINE_UNPARSED_MESSAGES_SQL = READINGS_CTE + """
SELECT m.message_id, m.topic, m.topic_partition, m.topic_offset, m.produced_at,
  CAST(octet_length(m.value) AS INTEGER) AS n_bytes,
  CASE WHEN m.value IS NULL THEN 'null_value'
       WHEN regexp_matches(decode(m.value), '^\\s*$') THEN 'empty'
       WHEN e.items IS NOT NULL AND len(e.items) = 0 AND json_type(decode(m.value)) = 'ARRAY' THEN 'empty_array'
       ELSE 'malformed' END AS reason
FROM feed_messages m LEFT JOIN els e ON m.message_id = e.message_id
WHERE m.message_id NOT IN (SELECT message_id FROM okay)"""

DEDUPE_RESENT_MESSAGES_SQL = """
SELECT message_id, topic, topic_partition, topic_offset, produced_at, value, copies FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, value ORDER BY topic_partition, topic_offset) AS rn,
         count(*) OVER (PARTITION BY topic, value) AS copies
  FROM feed_messages WHERE value IS NOT NULL) WHERE rn = 1
UNION ALL
SELECT message_id, topic, topic_partition, topic_offset, produced_at, value, 1 AS copies
FROM feed_messages WHERE value IS NULL"""

LATE_FEED_MESSAGES_SQL = READINGS_CTE + """
, hours AS (
  SELECT message_id, first(time ORDER BY n DESC, time) AS event_hour
  FROM (SELECT message_id, time, count(*) AS n FROM readings WHERE time IS NOT NULL GROUP BY 1, 2)
  GROUP BY message_id
), led AS (
  SELECT m.message_id, m.topic, m.topic_partition, m.topic_offset, m.produced_at, h.event_hour,
    max(h.event_hour) OVER (PARTITION BY m.topic, m.topic_partition ORDER BY m.topic_offset
                            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lead_hour
  FROM feed_messages m JOIN hours h ON m.message_id = h.message_id
)
SELECT message_id, topic, topic_partition, topic_offset, produced_at, event_hour, lead_hour,
  date_diff('hour', event_hour, lead_hour) AS hours_behind
FROM led WHERE event_hour < lead_hour"""

FEED_QUALITY_REPORT_SQL = READINGS_CTE + f"""
, per AS (
  SELECT message_id, count(*) AS raw_rows,
    count(*) FILTER (WHERE is_sparse) AS dropped_sparse,
    count(*) FILTER (WHERE no_key) AS dropped_keys,
    count(*) FILTER (WHERE NOT is_sparse AND NOT no_key) AS kept_rows,
    count(*) FILTER (WHERE NOT is_sparse AND NOT no_key AND time IS NULL) AS null_time,
    COALESCE(sum({" + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in READING_FIELDS)})
      FILTER (WHERE NOT is_sparse AND NOT no_key), 0) AS null_values,
    COALESCE(sum({" + ".join(f"CAST(COALESCE({c} = '\"NaN\"', FALSE) AS INTEGER)" for c in ("id", "age", "gender", "bmi"))})
      FILTER (WHERE NOT is_sparse AND NOT no_key), 0) AS sentinel_values,
    COALESCE(sum({" + ".join(f"CAST(COALESCE({c} = '', FALSE) AS INTEGER)" for c in ("id", "age", "gender", "bmi"))})
      FILTER (WHERE NOT is_sparse AND NOT no_key), 0) AS empty_values
  FROM flagged GROUP BY message_id
)
SELECT m.message_id, COALESCE(raw_rows, 0) AS raw_rows, COALESCE(dropped_sparse, 0) AS dropped_sparse,
  COALESCE(dropped_keys, 0) AS dropped_keys, COALESCE(kept_rows, 0) AS kept_rows,
  COALESCE(null_time, 0) AS null_time, COALESCE(null_values, 0) AS null_values,
  COALESCE(sentinel_values, 0) AS sentinel_values, COALESCE(empty_values, 0) AS empty_values
FROM feed_messages m LEFT JOIN per p ON m.message_id = p.message_id"""

DUPLICATE_SUBJECT_HOURS_SQL = READINGS_CTE + f"""
SELECT id, time, count(*) AS readings, count(DISTINCT message_id) AS messages,
  count(DISTINCT ({_FIELDS})) = 1 AS identical
FROM readings WHERE time IS NOT NULL GROUP BY id, time HAVING count(*) > 1"""

HOURLY_FEED_COVERAGE_SQL = READINGS_CTE + """
SELECT r.time, count(DISTINCT r.message_id) AS messages, count(DISTINCT m.topic) AS topics,
  count(*) AS readings, count(DISTINCT r.id) AS subjects,
  min(m.produced_at) AS first_produced, max(m.produced_at) AS last_produced
FROM readings r JOIN feed_messages m ON r.message_id = m.message_id
WHERE r.time IS NOT NULL GROUP BY r.time"""

CLEANING_CHANGE_COUNTS_SQL = CLEAN_FEED_BATCH_EXACT_SQL.replace(
    "SELECT c.message_id, c.record_no, c.id,", ", cleaned AS (SELECT c.message_id, c.record_no, c.id,", 1
) + ")" + "\n" + " UNION ALL ".join(
    f"""SELECT r.message_id, '{c}' AS column_name,
  count(*) FILTER (WHERE r.{c} IS NOT NULL AND CAST(r.{c} AS VARCHAR) <> '"NaN"' AND r.{c} IS DISTINCT FROM k.{c}) AS n_capped,
  count(*) FILTER (WHERE (r.{c} IS NULL OR CAST(r.{c} AS VARCHAR) = '"NaN"') AND r.{c} IS DISTINCT FROM k.{c}) AS n_filled
FROM readings r JOIN cleaned k ON r.message_id = k.message_id AND r.record_no = k.record_no
GROUP BY r.message_id """
    for c in ("temperature", "calories", "distance", "bpm", "steps", "age", "gender", "bmi"))

SUBJECT_DAILY_SUMMARY_SQL = ("WITH cleaned AS (" + CLEAN_FEED_BATCH_EXACT_SQL + "), sent AS ("
                             + DEDUPE_RESENT_MESSAGES_SQL + """)
SELECT id, date, count(*) AS readings, count(DISTINCT time) AS hours, avg(bpm) AS mean_bpm,
  max(bpm) AS max_bpm, avg(temperature) AS mean_temperature, sum(steps) AS steps,
  sum(distance) AS distance, sum(calories) AS calories
FROM cleaned WHERE id <> '"NaN"' AND message_id IN (SELECT message_id FROM sent) GROUP BY id, date""")

FEED_FIELD_INVENTORY_SQL = READINGS_CTE + f"""
, keys AS (SELECT message_id, record_no, e, unnest(list_distinct(json_keys(e))) AS field FROM rec)
, kinds AS (
  SELECT message_id, field, json_type(e, '$."' || field || '"') AS kind,
    json_extract_string(e, '$."' || field || '"') AS x FROM keys)
, named AS (
  SELECT message_id, field, CASE WHEN kind = 'DOUBLE' AND lower(x) LIKE '%nan%' THEN 'nan'
    WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('NULL', 'BOOLEAN', 'OBJECT', 'ARRAY') THEN lower(kind)
    ELSE 'number' END AS json_type FROM kinds)
SELECT m.topic, n.field, n.json_type, count(*) AS objects, count(DISTINCT n.message_id) AS messages,
  min(m.produced_at) AS first_produced, max(m.produced_at) AS last_produced,
  n.field IN ({", ".join(f"'{f}'" for f in READING_FIELDS)}) AS in_schema
FROM named n JOIN feed_messages m ON n.message_id = m.message_id GROUP BY m.topic, n.field, n.json_type"""

STREAM_HEART_RATE_ALERTS_SQL = READINGS_CTE + """
, baseline AS (
  SELECT id, avg(bpm) AS baseline_mean, stddev_samp(bpm) AS baseline_stddev FROM readings_history
  WHERE isfinite(bpm) AND id <> '"NaN"' GROUP BY id HAVING count(DISTINCT bpm) > 1)
SELECT r.message_id, r.record_no, r.id, r.time, r.bpm, b.baseline_mean, b.baseline_stddev,
  (r.bpm - b.baseline_mean) / b.baseline_stddev AS deviation
FROM readings r JOIN baseline b ON r.id = b.id WHERE abs(r.bpm - b.baseline_mean) > 3 * b.baseline_stddev"""

# Readings of messages produced before two hours after their event hour began.
_IN_TIME_CTE = READINGS_CTE.replace("), readings AS (", "), every AS (") + """
, readings AS (
  SELECT e.* FROM every e JOIN feed_messages m ON e.message_id = m.message_id
  WHERE e.time IS NOT NULL AND m.produced_at AT TIME ZONE 'UTC' < e.time + INTERVAL 2 HOUR)
"""
STREAM_CLEAN_COMPLETE_HOURS_SQL = _clean("time", rows_cte=_IN_TIME_CTE)

STREAM_CORRECT_STORED_HOURS_SQL = (
    "SELECT lower(lpad(hex(message_id), 16, '0') || lpad(hex(record_no), 8, '0')) AS doc_id, * FROM ("
    + CLEAN_FEED_BY_EVENT_HOUR_SQL + ")")

_SPLIT = "SELECT '{}' AS domain, message_id, record_no, id, date, hour, time, age, gender, bmi, {} FROM readings WHERE {}"
PUBLISH_HEALTH_TOPICS_SQL = READINGS_CTE + " UNION ALL ".join(
    _SPLIT.format(name, ", ".join(c if c in own else f"CAST(NULL AS DOUBLE) AS {c}" for c in MEASURES),
                  " OR ".join(f"{c} IS NOT NULL" for c in own))
    for name, own in (("heart", ("bpm",)), ("activity", ("calories", "distance", "steps")),
                      ("temperature", ("temperature",))))

# Streaming the typed readings stores exactly the filtered readings.
STREAM_TYPED_READINGS_TO_STORE_SQL = DERIVE_EVENT_HOUR_SQL

REFERENCE_SQL = {
    "decode_feed_records": DECODE_FEED_RECORDS_SQL,
    "cast_reading_fields": CAST_READING_FIELDS_SQL,
    "blank_categories_to_null": BLANK_CATEGORIES_TO_NULL_SQL,
    "drop_sparse_readings": DROP_SPARSE_READINGS_SQL,
    "require_reading_keys": REQUIRE_READING_KEYS_SQL,
    "derive_event_hour": DERIVE_EVENT_HOUR_SQL,
    "batch_row_counts": BATCH_ROW_COUNTS_SQL,
    "exact_quartiles_per_message": EXACT_QUARTILES_PER_MESSAGE_SQL,
    "bpm_mean_stddev_per_message": BPM_MEAN_STDDEV_PER_MESSAGE_SQL,
    "measure_means_per_message": MEASURE_MEANS_PER_MESSAGE_SQL,
    "category_value_counts": CATEGORY_VALUE_COUNTS_SQL,
    "category_modes_per_message": CATEGORY_MODES_PER_MESSAGE_SQL,
    "category_modes_present_only": CATEGORY_MODES_PRESENT_ONLY_SQL,
    "distinct_bmi_pool": DISTINCT_BMI_POOL_SQL,
    "top_category_values": TOP_CATEGORY_VALUES_SQL,
    "clip_iqr_measures": CLIP_IQR_MEASURES_SQL,
    "clip_bpm_sigma": CLIP_BPM_SIGMA_SQL,
    "clip_outliers_combined": CLIP_OUTLIERS_COMBINED_SQL,
    "impute_measure_means": IMPUTE_MEASURE_MEANS_SQL,
    "impute_category_modes": IMPUTE_CATEGORY_MODES_SQL,
    "replace_category_sentinel": REPLACE_CATEGORY_SENTINEL_SQL,
    "impute_bmi_sentinel_draw": IMPUTE_BMI_SENTINEL_DRAW_SQL,
    "impute_bmi_null_draw": IMPUTE_BMI_NULL_DRAW_SQL,
    "clean_feed_batch_exact": CLEAN_FEED_BATCH_EXACT_SQL,
    "clean_feed_by_event_hour": CLEAN_FEED_BY_EVENT_HOUR_SQL,
    "clean_feed_batch_blank_exact": CLEAN_FEED_BATCH_BLANK_EXACT_SQL,
    "cleaning_change_counts": CLEANING_CHANGE_COUNTS_SQL,
    "outlier_fence_report": OUTLIER_FENCE_REPORT_SQL,
    "quarantine_unparsed_messages": QUARANTINE_UNPARSED_MESSAGES_SQL,
    "dedupe_resent_messages": DEDUPE_RESENT_MESSAGES_SQL,
    "late_feed_messages": LATE_FEED_MESSAGES_SQL,
    "feed_quality_report": FEED_QUALITY_REPORT_SQL,
    "duplicate_subject_hours": DUPLICATE_SUBJECT_HOURS_SQL,
    "hourly_feed_coverage": HOURLY_FEED_COVERAGE_SQL,
    "feed_field_inventory": FEED_FIELD_INVENTORY_SQL,
    "subject_daily_summary": SUBJECT_DAILY_SUMMARY_SQL,
}
