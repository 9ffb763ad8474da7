"""Cleaning profiles: the readings-specific choices of a cleaning job.

Two deployments of the cleaner differ only in how missing text is spelt and
filled; a ``Profile`` holds those choices so that one operator chain serves
both.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from vitalwash.columns import IQR_COLUMNS, MEASURES, SENTINEL, SIGMA_COLUMNS


@dataclass(frozen=True)
class Profile:
    """How a cleaning job treats missing and outlying values.

    * ``blank_is_missing``: empty gender, age and bmi become NULL before the
      sparse-row filter.
    * ``mode_columns`` are filled with their scope's mode; NULL, empty and the
      sentinel vote like any value and a NULL winner becomes the fallback.
    * ``sentinel_takes_mode``: the sentinel in ``mode_columns`` is replaced by
      the same mode as NULL.
    * ``draw_column`` gets one seeded draw per scope: with
      ``draw_replaces='sentinel'`` the sentinel is replaced from the pool of
      present, non-sentinel values; with ``'null'`` NULL is replaced from all
      distinct values (NULL and the sentinel included; a NULL draw keeps NULL).
    """

    name: str
    blank_is_missing: bool
    sentinel_takes_mode: bool
    draw_replaces: str
    fallbacks: dict[str, str] = field(default_factory=dict)
    mode_columns: tuple[str, ...] = ("gender", "age")
    draw_column: str = "bmi"
    iqr_columns: tuple[str, ...] = IQR_COLUMNS
    sigma_columns: tuple[str, ...] = SIGMA_COLUMNS
    measures: tuple[str, ...] = MEASURES
    iqr_k: float = 3.0
    sigma_k: float = 3.0
    sentinel: str = SENTINEL


# Main job: the sentinel marks missing text and is replaced; fallback '<30'.
SENTINEL_PROFILE = Profile(
    name="sentinel",
    blank_is_missing=False,
    sentinel_takes_mode=True,
    draw_replaces="sentinel",
    fallbacks={"gender": "MALE", "age": "<30", "bmi": "<30"},
)

# Variant job: empty text is missing, NULL bmi is drawn, the sentinel is kept;
# fallback 'less30'.
BLANK_PROFILE = Profile(
    name="blank",
    blank_is_missing=True,
    sentinel_takes_mode=False,
    draw_replaces="null",
    fallbacks={"gender": "MALE", "age": "less30", "bmi": "less30"},
)
