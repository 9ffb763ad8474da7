"""Reference SQL (DuckDB) for the document-store jobs of ``vitalwash.plans.store``."""

from __future__ import annotations

from vitalwash.columns import MEASURES
from vitalwash.plans.feed_sql import CLEAN_FEED_BATCH_EXACT_SQL, DEDUPE_RESENT_MESSAGES_SQL

COMPACT_SINK_REPLAYED_EPOCHS_SQL = """
SELECT d.* FROM sink_documents d JOIN (
  SELECT run_id, epoch_id, max(written_at) AS latest FROM sink_documents GROUP BY run_id, epoch_id) m
ON d.run_id = m.run_id AND d.epoch_id = m.epoch_id AND d.written_at = m.latest"""

SINK_EPOCH_AUDIT_SQL = """
SELECT run_id, epoch_id, count(DISTINCT written_at) AS attempts, count(*) AS documents,
  count(*) FILTER (WHERE written_at = latest) AS latest_documents,
  min(written_at) AS first_written, max(written_at) AS last_written
FROM (SELECT *, max(written_at) OVER (PARTITION BY run_id, epoch_id) AS latest FROM sink_documents)
GROUP BY run_id, epoch_id"""

STREAM_RESTART_REPLAYS_SQL = """
SELECT d.run_id, d.epoch_id, d.doc_id, d.written_at, d.id, d.temperature, d.date, d.hour, d.calories,
  d.distance, d.bpm, d.steps, d.age, d.gender, d.bmi, d.time, m.latest AS latest_written
FROM sink_documents d JOIN (
  SELECT run_id, epoch_id, max(written_at) AS latest FROM sink_documents GROUP BY run_id, epoch_id) m
ON d.run_id = m.run_id AND d.epoch_id = m.epoch_id
WHERE d.written_at < m.latest"""

_NO_KEY = """(id IS NULL OR id IN ('', '"NaN"') OR date IS NULL OR hour IS NULL OR isnan(hour))"""

LOAD_KEYED_READINGS_TABLE_SQL = f"""
SELECT id, date, hour, time AT TIME ZONE 'UTC' AS time, temperature, calories, distance, bpm, steps,
  age, gender, bmi, doc_id, written_at
FROM sink_documents WHERE NOT {_NO_KEY}
QUALIFY row_number() OVER (PARTITION BY id, date, hour ORDER BY written_at DESC, doc_id DESC) = 1"""

REPAIR_STORE_GAPS_SQL = ("WITH cleaned AS (" + CLEAN_FEED_BATCH_EXACT_SQL + "), sent AS ("
                         + DEDUPE_RESENT_MESSAGES_SQL + """)
SELECT c.* FROM cleaned c WHERE message_id IN (SELECT message_id FROM sent) AND NOT EXISTS (
  SELECT 1 FROM sink_documents d WHERE d.id = c.id AND d.date = c.date AND d.hour = c.hour)""")

DASHBOARD_POPULATION_CUBE_SQL = f"""
SELECT date, concat_ws(',', CASE WHEN grouping(age) = 0 THEN 'age' END,
    CASE WHEN grouping(gender) = 0 THEN 'gender' END, CASE WHEN grouping(bmi) = 0 THEN 'bmi' END) AS grouped_by,
  age, gender, bmi, count(*) AS documents, count(DISTINCT id) FILTER (WHERE id <> '"NaN"') AS subjects,
  {", ".join(f"avg({c}) FILTER (WHERE isfinite({c})) AS {c}" for c in MEASURES)}
FROM ({COMPACT_SINK_REPLAYED_EPOCHS_SQL}) GROUP BY date, CUBE (age, gender, bmi)"""

REFERENCE_SQL = {
}
