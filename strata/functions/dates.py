"""Parsing dates and timestamps written in several text formats.

Each accepted format is guarded by a regular expression of its exact shape,
so a text is taken only when the whole of it fits; the ``try_`` parsers then
reject impossible calendar dates (31/02) with NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted basket timestamp formats, in order of preference: (shape, Spark pattern).
TIMESTAMP_FORMATS = [
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^\d{4}/\d{2}/\d{2} \d{2}:\d{2}$", "yyyy/MM/dd HH:mm"),
    (r"^\d{2}-\d{2}-\d{4}$", "dd-MM-yyyy"),
]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_with(c, shape: str, pattern: str) -> Column:
    text = _col(c)
    return F.when(text.rlike(shape), F.try_to_timestamp(text, F.lit(pattern)))


def parse_timestamp(c, formats=TIMESTAMP_FORMATS) -> Column:
    """The first format whose shape fits the whole text; NULL when none parses."""
    return F.coalesce(*[parse_with(c, shape, pattern) for shape, pattern in formats])


def parse_date(c, shape: str = r"^\d{4}-\d{2}-\d{2}$", pattern: str = "yyyy-MM-dd") -> Column:
    """A date in one exact format; NULL when the text does not fit or the date does not exist."""
    text = _col(c)
    return F.when(text.rlike(shape), F.try_to_date(text, pattern))


def calendar_parts(ts) -> dict[str, Column]:
    """Year, quarter, month, day, weekday (1 = Sunday), ISO week, hour, month start and 'yyyy-MM'."""
    t = _col(ts)
    return {
        "year": F.year(t), "quarter": F.quarter(t), "month": F.month(t), "day_of_month": F.dayofmonth(t),
        "day_of_week": F.dayofweek(t), "iso_week": F.weekofyear(t), "hour": F.hour(t),
        "month_start": F.trunc(F.to_date(t), "month"), "year_month": F.date_format(t, "yyyy-MM"),
    }
