"""Time conversions that do not depend on the session time zone.

Stored times are ``TIMESTAMP_NTZ`` in UTC wall clock, so epoch seconds are added to the
NTZ epoch instead of going through a zoned ``TIMESTAMP``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unix seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC: the years a timestamp
# may fall in.
MIN_EPOCH_SECOND = -62135596800
MAX_EPOCH_SECOND = 253402300799


def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def epoch_in_range(seconds: Column) -> Column:
    """True when whole ``seconds`` lie in years 1 to 9999."""
    return seconds.between(F.lit(MIN_EPOCH_SECOND), F.lit(MAX_EPOCH_SECOND))


def epoch_to_ntz(seconds: Column) -> Column:
    """UTC wall-clock ``TIMESTAMP_NTZ`` of whole Unix ``seconds`` (a BIGINT column)."""
    return F.timestamp_add("SECOND", seconds, _epoch_ntz())


def ntz_epoch_seconds(ts: Column) -> Column:
    """Whole Unix seconds of a UTC ``TIMESTAMP_NTZ``."""
    return F.timestamp_diff("SECOND", _epoch_ntz(), ts)


def week_start(d: Column) -> Column:
    """The Monday of the week holding date ``d``."""
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def month_start(d: Column) -> Column:
    """The first day of the month holding date ``d``."""
    return F.trunc(d, "month")
