"""UTC calendar parts of timestamps, independent of the session time zone.

Spark's ``to_date`` and ``date_trunc`` follow ``spark.sql.session.timeZone``;
the functions here work on the instant itself, so a job gives the same days
and hours wherever it runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from petrolake.functions.numeric import ColumnLike, col

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_day(ts: ColumnLike) -> Column:
    """The UTC calendar day of a timestamp, as a date."""
    micros = F.unix_micros(col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: ColumnLike) -> Column:
    """The start of the UTC hour holding a timestamp."""
    micros = F.unix_micros(col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def whole_seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    delta = F.unix_micros(col(end)) - F.unix_micros(col(start))
    return (delta / F.lit(1_000_000)).cast("long")
