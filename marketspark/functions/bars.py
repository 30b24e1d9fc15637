"""Type conversions for vendor values and validation rules for the price table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketspark.schemas import BAR_COLUMNS, PRICE_COLUMNS, PRICE_TYPE

# Each SQL predicate is true when a typed bar violates the rule. A null violates only not_null.
# Open and close may lie outside the day's high-low range.
VALIDATION_RULES = {
    "not_null": " OR ".join(f"{name} IS NULL" for name in BAR_COLUMNS),
    "positive_prices": "least(open, high, low, close) <= 0",
    "positive_volume": "volume <= 0",
    "high_low": "high < low",
}

# Half-open ranges [lower, upper) of doubles that convert to a positive value of the column's type.
_VALID_PRICE_RANGE = (0.00005, 99_999_999.99995)
_VALID_VOLUME_RANGE = (0.5, 2.0**63)

_DECIMAL_PATTERN = r"\A[+-]?+(\d++\.?+\d*+|\.\d++)([eE][+-]?+\d++)?\z"


def to_price(col_name: str) -> Column:
    """Round doubles half up to four places via their decimal strings. NaN, infinity and overflow become null."""
    return F.expr(f"try_cast({col_name} AS {PRICE_TYPE})")


def to_volume(col_name: str) -> Column:
    """Round doubles half up to 64-bit integers. NaN, infinity and overflow become null."""
    rounded_sql = f"IF({col_name} = rint({col_name}), {col_name}, round({col_name}))"
    # A cast alone would clamp 2**63, the smallest double that overflows, to the maximum BIGINT.
    return F.expr(
        f"IF({col_name} < {_VALID_VOLUME_RANGE[1]}D, try_cast({rounded_sql} AS BIGINT), NULL)"
    )


def parse_price(col_name: str) -> Column:
    """Parse decimal strings, rounding half up to four places. Any other string becomes null."""
    return F.when(F.col(col_name).rlike(_DECIMAL_PATTERN), to_price(col_name))


def parse_volume(col_name: str) -> Column:
    """Parse decimal strings, rounding half up to 64-bit integers. Any other string becomes null."""
    return F.when(
        F.col(col_name).rlike(_DECIMAL_PATTERN),
        F.col(col_name).try_cast("decimal(19,0)").try_cast("bigint"),
    )


def broken_rules() -> Column:
    """Return an array naming the ``VALIDATION_RULES`` that a typed bar violates, empty for a valid bar."""
    return F.concat(
        *(
            F.expr(f"IF({predicate}, array('{rule}'), array())")
            for rule, predicate in VALIDATION_RULES.items()
        )
    )


def is_valid_vendor_bar() -> Column:
    """Check whether a vendor bar satisfies every constraint after rounding. The result is never null.

    Rounding goes through a decimal string and costs several times as much as reading the row, so range checks run
    on the raw doubles. High and low are rounded only when high < low, in case both round to the same price.
    """
    bounds = {
        **dict.fromkeys(PRICE_COLUMNS, _VALID_PRICE_RANGE),
        "volume": _VALID_VOLUME_RANGE,
    }
    in_range = " AND ".join(
        f"{name} >= {lower}D AND {name} < {upper}D"
        for name, (lower, upper) in bounds.items()
    )
    high_low_valid = F.when(F.expr("high >= low"), True).otherwise(
        to_price("high") == to_price("low")
    )
    return (
        F.expr(f"ticker IS NOT NULL AND date IS NOT NULL AND {in_range}")
        & high_low_valid
    ).eqNullSafe(True)
