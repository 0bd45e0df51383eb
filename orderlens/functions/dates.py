"""Date expressions.

Raw dates arrive as text in two accepted forms: ISO ``yyyy-MM-dd`` and
day-first ``dd/MM/yyyy``. Anything else (single-digit parts, a time of day,
surrounding spaces, impossible days such as 31/02) parses to NULL and the row
is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted raw date layouts, tried in this order: the full-match pattern that
# guards each one and the Spark datetime format that parses it.
DATE_FORMATS = (
    ("^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    ("^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "dd/MM/yyyy"),
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(text: str | Column) -> Column:
    """Parse raw date text; NULL unless it is exactly one accepted layout naming a real day."""
    t = _col(text)
    return F.coalesce(
        *[F.when(t.rlike(pattern), F.try_to_date(t, fmt)) for pattern, fmt in DATE_FORMATS]
    )


def is_parse_failure(text: str | Column) -> Column:
    """True for non-NULL text that no accepted layout parses."""
    t = _col(text)
    return t.isNotNull() & parse_day(t).isNull()


def month_label(day: str | Column) -> Column:
    """Calendar month of a date as ``yyyy-MM`` text; NULL for NULL."""
    return F.date_format(_col(day), "yyyy-MM")


def epoch_seconds(day: str | Column) -> Column:
    """Seconds from 1970-01-01 to midnight UTC of the date."""
    return F.unix_date(_col(day)).cast("long") * F.lit(86400)


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole days from ``earlier`` to ``later`` as int."""
    return F.datediff(_col(later), _col(earlier))
