"""Calendar expressions.

Dates in the extracts are text meant as ``dd/MM/yyyy``.  Only text of
exactly that shape (two-digit day and month, four-digit year, nothing
around it) that names a real day is a date; everything else, including
``d/M/yyyy``, ISO text, impossible days, blanks and junk, is NULL.  The
shape test runs before the parse, so lenient parsing can never let a
near-miss through, and ``try_to_date`` keeps ANSI mode from raising.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from kontor.schemas import DAY_FIRST_FORMAT

DAY_FIRST_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_first_date(text: str | Column) -> Column:
    """The date named by ``dd/MM/yyyy`` text, else NULL."""
    t = _col(text)
    return F.when(t.rlike(DAY_FIRST_SHAPE), F.try_to_date(t, DAY_FIRST_FORMAT))


def fiscal_year(date: str | Column) -> Column:
    """Calendar year of a date; the business year is the calendar year."""
    return F.year(_col(date))


def month_start(date: str | Column) -> Column:
    """First day of the date's month, as a DATE."""
    return F.trunc(_col(date), "month")


def year_start(date: str | Column) -> Column:
    """First day of the date's year, as a DATE."""
    return F.trunc(_col(date), "year")


def ytd_bounds(as_of: dt.date) -> tuple[dt.date, dt.date, dt.date, dt.date]:
    """Current and previous year-to-date spans for ``as_of``.

    Returns (start, end, last_start, last_end).  The previous span covers
    the same days a year earlier; 29 February maps to 28 February.
    """
    start = dt.date(as_of.year, 1, 1)
    last_start = dt.date(as_of.year - 1, 1, 1)
    try:
        last_end = as_of.replace(year=as_of.year - 1)
    except ValueError:
        last_end = dt.date(as_of.year - 1, 2, 28)
    return start, as_of, last_start, last_end
