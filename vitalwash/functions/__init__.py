"""Column expressions shared by the operators.

All of them are built from Spark's built-in functions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from vitalwash.functions.parsing import (
    event_hour,
    is_present_number,
    lenient_date,
    lenient_double,
    strict_ymd_date,
    truncated_int,
    whole_number,
)

__all__ = [
    "event_hour",
    "is_present_number",
    "lenient_date",
    "lenient_double",
    "strict_ymd_date",
    "truncated_int",
    "whole_number",
]
