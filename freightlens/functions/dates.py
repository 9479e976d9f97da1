"""Strict parsing of dates and timestamps stored as text.

Several columns keep dates as text (``actual_delivery``,
``requested_delivery_date``, ``event_timestamp``...).  A value counts only
when it is *exactly* ``yyyy-MM-dd`` (or ``yyyy-MM-dd HH:mm:ss``) and names a
real calendar value; blanks, padding, other layouts (``dd/MM/yyyy``,
``yyyyMMdd``, ISO ``T``/``Z``) and impossible values (``2023-02-30``) become
NULL instead of failing the query.  Everything is a built-in expression, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(text: Column | str) -> Column:
    """``DATE`` for text that is exactly a real ``yyyy-MM-dd`` date, else NULL."""
    t = _col(text)
    shaped = (F.length(t) == 10) & t.rlike(DATE_PATTERN)
    return F.when(shaped, t.try_cast("date"))


def parse_timestamp(text: Column | str) -> Column:
    """``TIMESTAMP_NTZ`` for text exactly ``yyyy-MM-dd HH:mm:ss`` with real values.

    The value is assembled from its fields, so no session time zone or
    daylight-saving gap can shift it.
    """
    t = _col(text)
    shaped = (F.length(t) == 19) & t.rlike(TIMESTAMP_PATTERN)
    day = F.substring(t, 1, 10).try_cast("date")
    stamp = F.try_make_timestamp_ntz(
        F.year(day),
        F.month(day),
        F.dayofmonth(day),
        F.substring(t, 12, 2).cast("int"),
        F.substring(t, 15, 2).cast("int"),
        F.substring(t, 18, 2).cast("int"),
    )
    return F.when(shaped & day.isNotNull(), stamp)


def month_start(d: Column | str) -> Column:
    """First day of the month of a date, as ``DATE``."""
    return F.trunc(_col(d), "month")


def format_date(d: Column | str) -> Column:
    """``yyyy-MM-dd`` text of a date."""
    return F.date_format(_col(d), "yyyy-MM-dd")
