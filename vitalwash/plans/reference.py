"""All reference SQL of the jobs, by job name."""

from __future__ import annotations

from vitalwash.plans import feed_sql, history_sql, store_sql


def reference_sql() -> dict[str, str]:
    """DuckDB SQL per job name, over the tables registered under their names."""
    return feed_sql.REFERENCE_SQL | history_sql.REFERENCE_SQL | store_sql.REFERENCE_SQL
