"""Date parsing and advert status.

ANSI mode is on in Spark 4, so parsing uses ``try_to_date``: a bad value
becomes NULL instead of failing the job.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display formats of closing and posted dates, tried in order.
DISPLAY_DATE_FORMATS = ("d MMMM yyyy", "yyyy-MM-dd")

_DATE_IN_NAME = r"(\d{4}-\d{2}-\d{2})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space, newlines and no-break spaces included."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def parse_display_date(c: Column | str, formats: tuple[str, ...] = DISPLAY_DATE_FORMATS) -> Column:
    """Trimmed text read with the first matching format; failures are NULL.

    English month names match in any case; other languages and impossible
    dates give NULL.
    """
    text = trim_ws(c)
    return F.coalesce(*[F.try_to_date(text, f) for f in formats])


def parse_iso_date(c: Column | str) -> Column:
    """ISO snapshot dates, with or without a time part."""
    text = trim_ws(c)
    return F.coalesce(F.try_to_date(text, "yyyy-MM-dd"), F.to_date(F.try_to_timestamp(text)))


def date_in_name(file_name: Column | str) -> Column:
    """The first ``YYYY-MM-DD`` in a file name as a date; NULL if absent or impossible."""
    # A cast reads such a date several times faster than a format does.
    return F.regexp_extract(_col(file_name), _DATE_IN_NAME, 1).try_cast("date")


def snapshot_date(file_name: Column | str, stored: Column | str) -> Column:
    """Listing day: the date in the file name, which overrides the stored date."""
    return F.coalesce(date_in_name(file_name), _col(stored))


def as_date(value: str | _dt.date) -> Column:
    """A run date as a literal ``date`` column."""
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


def days_to_close(closing: Column | str, as_of: str | _dt.date) -> Column:
    """Whole days from the run date to the closing date."""
    return F.datediff(_col(closing), as_date(as_of))


def advert_status(days: Column | str) -> Column:
    """``closed`` when the advert closes today or earlier, else ``active``.

    A missing closing date counts as active, as the board keeps such adverts open.
    """
    return F.when(_col(days) <= 0, F.lit("closed")).otherwise(F.lit("active"))
