"""Period texts of the education extract."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from comarca.constants import SERIAL_EPOCH
from comarca.functions.text import strip_space


def parse_period(c: Column | str) -> Column:
    """Timestamp (no time zone) of a raw period text, null when it does not parse.

    Accepted, after trimming white space: ``YYYY-MM-DD`` optionally followed by
    a space or ``T`` and ``hh:mm:ss``; a bare four-digit year (January 1); any
    other run of one to five digits, read as a spreadsheet day serial counted
    from 1899-12-30. Anything else, including ``01/01/2023``, gives null: no
    day-month order is guessed.
    """
    s = strip_space(F.col(c) if isinstance(c, str) else c)
    iso = s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?\z")
    year = s.rlike(r"^[0-9]{4}\z")
    serial = s.rlike(r"^[0-9]{1,5}\z")
    epoch = F.lit(SERIAL_EPOCH).cast("date")
    return (
        F.when(iso, F.regexp_replace(s, "T", " ").try_cast("timestamp_ntz"))
        .when(year, F.concat(s, F.lit("-01-01")).try_cast("timestamp_ntz"))
        .when(serial, F.date_add(epoch, s.try_cast("int")).cast("timestamp_ntz"))
    )


def year_bounds(year: int) -> tuple[dt.datetime, dt.datetime]:
    """Half-open range [January 1 of ``year``, January 1 of the next year)."""
    return dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1)


def in_year(ts: Column | str, year: int) -> Column:
    """Range predicate for one calendar year; unlike ``year(ts) = y`` it can be pushed down."""
    lo, hi = year_bounds(year)
    t = F.col(ts) if isinstance(ts, str) else ts
    return (t >= F.lit(lo).cast("timestamp_ntz")) & (t < F.lit(hi).cast("timestamp_ntz"))
