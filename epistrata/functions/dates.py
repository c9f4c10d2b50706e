"""Date parsing and calendar arithmetic.

A valid date is text in the extract's date format, ``yyyy-mm-dd`` unless stated
otherwise, that names a real calendar day, with nothing around it. Anything else (``2002-02-30``, ``15/03/2001``, ``0000-00-00``, a leading
space) is not a date.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO = "yyyy-mm-dd"
DAY_FIRST = "d-m-yyyy"
# Date formats of extracts: the text's shape, and the parser's pattern; ISO dates take a plain cast, which is faster.
DATE_FORMATS = {
    ISO: (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", None),
    DAY_FIRST: (r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$", "d-M-yyyy"),
}


def parse_date(col: Column | str, date_format: str = ISO) -> Column:
    """Strictly parse text in ``date_format``; NULL for anything that is not a real day."""
    c = F.col(col) if isinstance(col, str) else col
    shape, pattern = DATE_FORMATS[date_format]
    return F.when(c.rlike(shape), F.try_to_date(c, pattern) if pattern else c.try_cast("date"))


def is_blank(col: Column | str) -> Column:
    """True when the value is NULL or the empty string."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (c == F.lit(""))


def is_invalid_date(col: Column | str, date_format: str = ISO) -> Column:
    """True when the value is present (non-empty) but not a valid date."""
    c = F.col(col) if isinstance(col, str) else col
    return ~is_blank(c) & parse_date(c, date_format).isNull()


def add_calendar_step(d: dt.date, years: int = 0, months: int = 0, days: int = 0) -> dt.date:
    """Add a calendar step, clipping the day to the end of a shorter month.

    Steps are applied to the previous boundary, so clipping accumulates: 31 Jan plus
    one month is 28 Feb and plus another month is 28 Mar.
    """
    total_months = d.year * 12 + (d.month - 1) + years * 12 + months
    year, month = divmod(total_months, 12)
    month += 1
    day = min(d.day, calendar.monthrange(year, month)[1])
    return dt.date(year, month, day) + dt.timedelta(days=days)


def calendar_boundaries(start: dt.date, end: dt.date, years: int = 0, months: int = 0,
                        days: int = 0) -> list[dt.date]:
    """Boundaries from ``start``, each the previous plus the step, while ``<= end + 1 day``."""
    if years == 0 and months == 0 and days == 0:
        raise ValueError("the calendar step must be positive")
    limit = end + dt.timedelta(days=1)
    out = []
    d = start
    while d <= limit:
        out.append(d)
        d = add_calendar_step(d, years, months, days)
    return out
