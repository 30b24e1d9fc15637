"""UTC timestamp arithmetic that is independent of the session time zone.

``unix_micros``, ``date_trunc`` and ``date_format`` first convert a ``TIMESTAMP_NTZ`` to the session time
zone, which shifts times that fall in a daylight-saving gap. These functions operate entirely in UTC.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def epoch_micros(timestamp: Column) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    since_epoch = timestamp - F.expr(_EPOCH)
    return F.call_function("div", since_epoch, F.expr(_MICROSECOND))


def utc_now() -> datetime.datetime:
    """Return the current UTC time as a naive datetime, matching how the tables store timestamps."""
    return datetime.datetime.now(datetime.UTC).replace(tzinfo=None)


def elapsed_ms(start: Column, end: Column) -> Column:
    """Return the milliseconds elapsed from ``start`` to ``end``, truncated toward zero."""
    return F.call_function("div", end - start, F.expr("INTERVAL '0.001' SECOND"))


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, or return null if invalid. A plain cast also accepts ``2025`` or ``2025-1-2 x``."""
    return F.when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))
