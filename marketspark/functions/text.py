"""Normalization of user-supplied tickers and request ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketspark.functions.times import epoch_micros

# Characters with the Unicode White_Space property, which excludes zero-width spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace. Null becomes the empty string."""
    return F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))


def normalize_ticker(ticker: Column) -> Column:
    """Trim and uppercase a ticker to match its stored form. Null becomes the empty string."""
    return F.upper(strip(ticker))


def default_request_id(request_id: Column, received_at: Column) -> Column:
    """Return the trimmed request id or, if it is null or blank, ``req-`` plus ``received_at`` in epoch nanoseconds.

    The timestamp comes from the row rather than the system clock, so the id is deterministic across task retries.
    """
    nanos = epoch_micros(received_at).cast("decimal(22,0)") * 1000
    return F.coalesce(
        F.nullif(strip(request_id), F.lit("")),
        F.concat(F.lit("req-"), nanos.cast("string")),
    )
