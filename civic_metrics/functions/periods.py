"""Calendar buckets and day counts.

All source timestamps are wall-clock values without a time zone (``TIMESTAMP_NTZ``). Every helper
here stays independent of the session time zone: dates come from casts, labels are built from
``year``/``quarter`` and times of day from the canonical string form, never from ``date_format``
on a zoned value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(ts: Column | str) -> Column:
    """Drop the time of day (``CAST(x AS DATE)``)."""
    return _col(ts).cast("date")


def quarter_label(ts: Column | str) -> Column:
    """Calendar quarter as ``'YYYY Qn'``; NULL stays NULL."""
    d = as_date(ts)
    return F.concat(F.year(d).cast("string"), F.lit(" Q"), F.quarter(d).cast("string"))


def quarter_start(ts: Column | str) -> Column:
    """First day of the calendar quarter, as a DATE."""
    return F.trunc(as_date(ts), "quarter")


def quarter_ordinal(ts: Column | str) -> Column:
    """Consecutive integer per calendar quarter (year * 4 + quarter - 1), for range frames."""
    d = as_date(ts)
    return F.year(d) * 4 + F.quarter(d) - 1


def quarter_label_ordinal(label: Column | str) -> Column:
    """Inverse of ``quarter_label`` into ``quarter_ordinal`` space."""
    lab = _col(label)
    year = F.substring(lab, 1, 4).cast("int")
    q = F.substring(lab, 7, 1).cast("int")
    return year * 4 + q - 1


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month, as a DATE."""
    return F.trunc(as_date(ts), "month")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Calendar days from ``start`` to ``end``: midnights crossed, so 23:50 to 00:10 is 1."""
    return F.datediff(as_date(end), as_date(start))


def time_of_day(ts: Column | str) -> Column:
    """Wall-clock ``HH:mm:ss`` of a timestamp without a time zone."""
    return F.substring(_col(ts).cast("string"), 12, 8)


def at_midnight(day) -> Column:
    """A literal date as a ``TIMESTAMP_NTZ`` at 00:00, for comparisons with timestamps."""
    return F.lit(day).cast("date").cast("timestamp_ntz")


def date_lit(day) -> Column:
    """A literal DATE (accepts ``datetime.date`` or ``'yyyy-MM-dd'``)."""
    return F.lit(str(day)).cast("date")
