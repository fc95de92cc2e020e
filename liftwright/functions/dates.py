"""Tolerant timestamp parsing and whole-day differences.

Dates arrive as text. Only ISO ``YYYY-MM-DD`` with an optional ``HH:MM:SS``
(space or ``T`` separated) is accepted; surrounding white space is ignored and
any other text becomes null rather than an error. Parsing goes through a cast
to ``TIMESTAMP_NTZ``, so it never depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Campaign instant used when no card issue date parses.
DEFAULT_CAMPAIGN_DATE = dt.datetime(2019, 3, 15)

ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?$"


def as_column(c: str | Column) -> Column:
    """A column from a name, or the column itself."""
    return F.col(c) if isinstance(c, str) else c


def parse_iso_timestamp(c: str | Column) -> Column:
    """Parse ISO date text into ``TIMESTAMP_NTZ``; anything else gives null.

    Month 13, day-first forms, ``NaT``, empty text and junk all become null.
    """
    text = F.regexp_replace(as_column(c).cast("string"), r"^\s+|\s+$", "")
    return F.when(text.rlike(ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def whole_days(later: str | Column, earlier: str | Column) -> Column:
    """Floor of ``later - earlier`` in 24-hour units, as ``BIGINT``.

    One hour before gives 0 and one hour after gives -1, unlike ``datediff``
    (which counts midnights) or ``timestampdiff(DAY)`` (which truncates toward
    zero and goes through the session time zone). Midnights between the dates,
    less one if the later time of day is not reached, are the same in any zone.
    """
    later, earlier = as_column(later), as_column(earlier)
    midnights = F.date_diff(F.to_date(later), F.to_date(earlier))
    return (midnights - (later < earlier + F.make_dt_interval(midnights)).cast("int")).cast("bigint")


def ntz_literal(value: dt.datetime | dt.date | None) -> Column:
    """A ``TIMESTAMP_NTZ`` literal of a wall-clock value, the same in every time zone.

    ``F.lit`` of a Python datetime goes through the Python process's local zone
    and then the session zone, which shifts the value when the two differ;
    text cast to ``TIMESTAMP_NTZ`` does not.
    """
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value.isoformat()).cast(
        "timestamp_ntz")


def midnight_after(ts: str | Column) -> Column:
    """Midnight of the calendar day after ``ts``, as ``TIMESTAMP_NTZ``."""
    return F.date_add(F.to_date(as_column(ts)), 1).cast("timestamp_ntz")
