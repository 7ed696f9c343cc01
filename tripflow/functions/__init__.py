"""Column-level helpers: text cleaning, checked conversion, wall-clock time."""

from tripflow.functions.text import (
    NULL_MARKERS,
    clean_text,
    text_to_date,
    text_to_double,
    text_to_int,
)
from tripflow.functions.time import (
    day_start,
    hour_start,
    month_start,
    wall_clock_seconds,
)
from tripflow.functions.numeric import round_half_away

__all__ = [
    "NULL_MARKERS",
    "clean_text",
    "text_to_date",
    "text_to_double",
    "text_to_int",
    "day_start",
    "hour_start",
    "month_start",
    "wall_clock_seconds",
    "round_half_away",
]
