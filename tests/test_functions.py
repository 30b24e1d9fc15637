"""Tests for text, time, rounding, constraint and JSON column expressions."""

import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from marketspark.functions import bars, regimes, text, times
from marketspark.functions.strict_json import decode_json
from marketspark.operators.quality import coerce_types
from marketspark.schemas import VENDOR_BARS_SCHEMA
from tests.awkward_tables import INVALID_JSON_OBJECTS
from tests.support import day, parse_timestamp, table, make_vendor_bar


@pytest.fixture
def apply(spark):
    """Provide a function that evaluates an expression over a ``value`` column, preserving input order."""

    def evaluate(expression, data_type, values):
        input_df = table(spark, f"value {data_type}", [(value,) for value in values])
        return [row[0] for row in input_df.select(expression).collect()]

    return evaluate


def test_normalize_ticker_strips_only_surrounding_whitespace(apply):
    tickers = [
        text.WHITE_SPACE + "brk.b" + text.WHITE_SPACE,
        "a b",
        "a\N{ZERO WIDTH SPACE}",
        "\x1fa",
        "é",
        "ß",
        None,
    ]
    expected = ["BRK.B", "A B", "A\N{ZERO WIDTH SPACE}", "\x1fA", "É", "SS", ""]
    assert apply(text.normalize_ticker(F.col("value")), "STRING", tickers) == expected


@pytest.mark.parametrize(
    ("received", "made_up"),
    [
        ("2025-03-09 02:30:00.000001", "req-1741487400000001000"),
        ("2300-01-01", "req-10413792000000000000"),
    ],
)
def test_missing_request_id_is_generated_from_timestamp(apply, received, made_up):
    received_at = F.lit(received).cast("timestamp_ntz")
    ids = apply(
        text.default_request_id(F.col("value"), received_at),
        "STRING",
        [" Id-1\n", " ", None],
    )
    assert ids == ["Id-1", made_up, made_up]


def test_elapsed_ms_truncates_toward_zero_across_dst_transition(apply):
    start = F.lit("2025-03-09 01:59:59").cast("timestamp_ntz")
    ends = [
        parse_timestamp("2025-03-09 03:00:00.0009"),
        parse_timestamp("2025-03-09 01:59:58.9981"),
        None,
    ]
    assert apply(times.elapsed_ms(start, F.col("value")), "TIMESTAMP_NTZ", ends) == [
        3_601_000,
        -1,
        None,
    ]


def test_parse_iso_date_accepts_only_valid_dates(apply):
    texts = [
        "2024-02-29",
        "2025-02-29",
        "2025-1-2",
        "2025",
        "2025-01-02 ",
        "2025-01-02\n",
        "0000-01-01",
    ]
    assert apply(times.parse_iso_date(F.col("value")), "STRING", texts) == [
        day("2024-02-29"),
        *[None] * 6,
    ]


def test_to_price_rounds_half_up_from_shortest_decimal_repr(apply):
    rng = random.Random(1)
    ties = [
        float(f"{rng.randrange(10 ** rng.randint(0, 7))}.{rng.randrange(10_000):04}5")
        for _ in range(2000)
    ]
    numbers = [*ties, *(math.nextafter(tie, 0) for tie in ties)]
    expected = [
        Decimal(repr(number)).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        for number in numbers
    ]
    assert apply(bars.to_price("value"), "DOUBLE", numbers) == expected
    assert (
        apply(bars.to_price("value"), "DOUBLE", [math.nan, math.inf, 99_999_999.99995])
        == [None] * 3
    )


def test_to_volume_rounds_half_up_and_returns_null_on_overflow(apply):
    numbers = [2.5, -2.5, 0.49999999999999994, 2.0**62, 2.0**63, -(2.0**64), math.nan]
    assert apply(bars.to_volume("value"), "DOUBLE", numbers) == [
        3,
        -3,
        0,
        2**62,
        None,
        None,
        None,
    ]


def test_parse_price_accepts_only_decimal_numbers(apply):
    texts = [
        "1.00005",
        "-3",
        "1e2",
        "NaN",
        "",
        "1,204.5",
        " 1",
        "\N{ARABIC-INDIC DIGIT ONE}",
        "100000000",
    ]
    assert apply(bars.parse_price("value"), "STRING", texts) == [
        Decimal("1.0001"),
        -3,
        100,
        *[None] * 6,
    ]


def test_fast_validity_check_matches_rules_at_boundary_values(spark):
    limits = [0.00005, 0.5, 10.00005, 9.99995, 99_999_999.99995, 2.0**63, 0.0]
    boundary_values = [
        math.nextafter(limit, toward)
        for limit in limits
        for toward in (-math.inf, limit, math.inf)
    ]
    valid_bar = make_vendor_bar(1, 1, "A", "2025-01-02", 10)
    boundary_bars = [
        (*valid_bar[:column], value, *valid_bar[column + 1 :])
        for column in range(4, 9)
        for value in [*boundary_values, None, math.nan, math.inf]
    ]
    vendor_df = table(
        spark,
        VENDOR_BARS_SCHEMA,
        [*boundary_bars, make_vendor_bar(1, 1, "A", None, 10)],
    )
    rounded_df = coerce_types(
        vendor_df.withColumn("is_valid", bars.is_valid_vendor_bar())
    )
    validity_df = rounded_df.select("is_valid", F.size(bars.broken_rules()) == 0)
    assert {tuple(row) for row in validity_df.collect()} == {
        (True, True),
        (False, False),
    }


def test_return_at_threshold_is_classified_as_sideways(apply):
    prices = [Decimal(price) for price in ("1.1221", "1.122", "1.078", "1.0779")]
    actual = apply(
        regimes.classify_regime(F.col("value"), F.lit(Decimal("1.1"))),
        "DECIMAL(12,4)",
        prices,
    )
    assert actual == ["bull", "sideways", "sideways", "bear"]


def decode(spark, texts, schema):
    decoded_df = decode_json(
        table(spark, "text STRING", [(body,) for body in texts]), F.col("text"), schema
    )
    return [tuple(row) for row in decoded_df.drop("text").collect()]


def test_decode_json_requires_exactly_one_object(spark):
    assert set(decode(spark, INVALID_JSON_OBJECTS, "ticker STRING")) == {(None, False)}


@pytest.mark.parametrize(
    ("data_type", "right", "decoded", "wrong"),
    [
        ("STRING", '"\\u00e9\\n"', "é\n", ["5", "true", '["a"]', "{}"]),
        ("INT", "-7", -7, ['"7"', "7.0", "7e0", "true", "2147483648"]),
        ("DOUBLE", "7", 7.0, ['"7"', "true", "[7]", "1e999"]),
        ("ARRAY<STRING>", '["a", null]', ["a", ""], ['"a"', "[1]", '["a", []]']),
        (
            "MAP<STRING, DOUBLE>",
            '{"a": 1, "a": 0.5}',
            {"a": 0.5},
            ["[1]", '{"a": "1"}'],
        ),
    ],
)
def test_decode_json_does_not_coerce_types(spark, data_type, right, decoded, wrong):
    texts = [
        "{}",
        *(f'{{"x": "overruled", "x": {value}}}' for value in ["null", right, *wrong]),
    ]
    expected = [
        (None, True),
        (None, True),
        (decoded, True),
        *[(None, False)] * len(wrong),
    ]
    assert decode(spark, texts, f"x {data_type}") == expected
