"""Small input tables covering edge cases: ties, boundary values, duplicates, hot keys and malformed text.

All data is synthetic, including the malformed JSON and log lines.
"""

from __future__ import annotations

import datetime
import json
import random
from decimal import Decimal
from math import inf, nan

from tests.support import bar, day, parse_timestamp, series, make_vendor_bar

RAW_TICKERS = [
    *["HOT"] * 8,
    *(
        " hot\t",
        "\N{NO-BREAK SPACE}Walk\N{IDEOGRAPHIC SPACE}",
        "brk.b",
        "^idx",
        "FLAT",
        "EDGE",
        "ONE",
        "LATE",
        "NEW",
    ),
    *(
        None,
        "",
        " \n",
        "NOPE",
        "H OT",
        "HOT\N{ZERO WIDTH SPACE}",
        'a"b\\c',
        "株é📈",
        "x" * 3000,
        "two\nlines",
    ),
]
REQUEST_IDS = [
    *["reused"] * 5,
    " reused ",
    "Reused",
    None,
    "",
    "\t",
    'quo"te',
    "r1",
    "r2",
    "r3",
]
VERSIONS = [
    "v0.1.0",
    "v1",
    "v2",
    "v10",
    "huge",
    "short",
    "nan",
    "hole",
    "ghost",
    "",
    " v1",
]

# 02:30 on 2025-03-09 falls in New York's daylight saving gap, and the last timestamp is on a day boundary.
BASE_TIMESTAMPS = [
    parse_timestamp(text)
    for text in (
        "2025-01-06 15:00",
        "2025-03-02 23:59:59",
        "2025-03-09 02:30",
        "2025-04-01",
    )
]

INVALID_JSON_OBJECTS = [
    *(
        None,
        "",
        "null",
        "5",
        '"text"',
        "<html>",
        '[{"ticker": "A"}]',
        '{"ticker": "A"',
        '{"ticker": "A",}',
    ),
    *(
        '{"ticker": "A"} x',
        '{"ticker": "A"}{"ticker": "B"}',
        '{"ticker": "A"},{"ticker": "B"}',
        '{"ticker": "A"}]',
    ),
    *(
        '{"ticker": "A"},0]',
        "{'ticker': 'A'}",
        '{"ticker": "A", "x": NaN}',
        '{"ticker": "A", "x": 01}',
    ),
    *(
        '{"ticker": "A\tB"}',
        '{"ticker": "A\\q"}',
        '{ticker: "A"}',
        '{"ticker": "A" /* note */}',
    ),
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    raw_prices = _generate_raw_prices(rng)
    requests, downloads = _generate_downloads(rng, raw_prices)
    at_least_once_tables = {
        "vendor_bars": downloads,
        "vendor_documents": _generate_documents(),
        "api_requests": _generate_api_requests(rng),
        "predict_calls": _generate_predict_calls(rng),
        "model_replies": _generate_model_replies(),
        "served_predictions": _generate_served_predictions(rng),
        "service_logs": _generate_service_logs(rng),
    }
    tables = {
        name: [*rows, *rng.sample(rows, len(rows) // 5), *[rows[0]] * 30]
        for name, rows in at_least_once_tables.items()
    }
    tables |= {
        "raw_prices": raw_prices,
        "clean_prices": [
            *series("GONE", [1, 2]),
            *series("ONE", [7, 7, 8], "2025-02-02"),
            *rng.sample(raw_prices[:600], 40),
        ],
        "ingest_requests": requests,
        "model_registry": _generate_model_registry(),
        "model_activations": _generate_model_activations(),
    }
    tables["clean_prices"] += series("FLAT", [5, 6] * 30, "2024-05-01")
    for rows in tables.values():
        rng.shuffle(rows)
    return tables | {"branch_logs": tables["service_logs"]}


def _random_timestamp(rng: random.Random, max_steps: int) -> datetime.datetime:
    """Offset one of ``BASE_TIMESTAMPS`` in 30-second steps, so that many results tie or are exactly a minute apart."""
    offset = datetime.timedelta(
        seconds=30 * rng.randint(-max_steps, max_steps),
        microseconds=rng.choice([0, 0, 0, 1]),
    )
    return rng.choice(BASE_TIMESTAMPS) + offset


def _generate_random_walk(
    rng: random.Random, ticker: str, start: str, n_bars: int, price: float
) -> list[tuple]:
    date, bars = day(start), []
    for _ in range(n_bars):
        price = max(
            0.0002,
            price * (0.5 if rng.random() < 0.004 else 1 + rng.gauss(0.001, 0.02)),
        )
        open_price, close, *bounds = (
            Decimal(f"{price * rng.uniform(0.99, 1.01):.4f}") for _ in range(4)
        )
        bars.append(
            (
                ticker,
                date,
                open_price,
                max(bounds),
                min(bounds),
                close,
                rng.choice([1, 500, 2**40]),
            )
        )
        date += datetime.timedelta(
            rng.choices([1, 3, 4, 31, 32], [300, 60, 10, 1, 1])[0]
        )
    return bars


def _generate_raw_prices(rng: random.Random) -> list[tuple]:
    return [
        *_generate_random_walk(rng, "HOT", "2022-09-01", 620, 100),
        *_generate_random_walk(rng, "WALK", "2024-02-20", 260, 0.01),
        *_generate_random_walk(rng, "BRK.B", "2024-05-01", 80, 2e7),
        *_generate_random_walk(rng, "^IDX", "1969-12-01", 30, 50),
        *series("FLAT", [5] * 100 + [500] + [5] * 230, "2024-05-15"),
        *series(
            "EDGE",
            [100] * 5
            + [102, 98, "102.0001", "97.9999", 105]
            + [100] * 20
            + [95, 101, 99],
            "2024-06-10",
        ),
        *series("LATE", range(10, 40), "2025-03-09"),
        *(
            bar("CVTJTP", date, 3)
            for date in (
                "2020-06-09",
                "2020-06-10",
                "2020-07-11",
                "2020-08-12",
                "2025-06-10",
            )
        ),
        bar("CVTJTP", "2025-06-11", 4),
        bar("ONE", "2025-02-03", 7),
    ]


def _generate_downloads(
    rng: random.Random, raw_prices: list[tuple]
) -> tuple[list[tuple], list[tuple]]:
    edge_values = [
        None,
        nan,
        inf,
        -inf,
        -1.0,
        0.0,
        4e-5,
        5e-5,
        0.4999,
        0.5,
        2.5,
        10.00005,
        99999999.99994,
        99999999.99995,
    ]
    edge_values += [1e8, 2.0**62, 2.0**63, 1e300]
    requests, downloads = [], []

    def add_download(
        ticker: str | None, rows: list[tuple], requested_at: str = "2025-06-20 23:59"
    ) -> None:
        ingest_id = 5_000_000_000 + len(requests)
        requests.append(
            (ingest_id, parse_timestamp(requested_at), rng.choice(REQUEST_IDS), ticker)
        )
        downloads.extend(
            (ingest_id, 40_000 * (index - 2), *row[2:])
            for index, row in enumerate(rows)
        )

    for column in range(4, 9):
        for offset, value in enumerate(edge_values):
            row = list(
                make_vendor_bar(
                    0,
                    0,
                    f"N{column}",
                    day("2025-01-01") + datetime.timedelta(offset),
                    10,
                )
            )
            row[column] = value
            add_download(
                f" n{column}",
                [
                    tuple(row),
                    make_vendor_bar(0, 0, f"N{column}", "2025-02-01", 11 + offset),
                ],
            )
    add_download(
        "close",
        [(0, 0, "CLOSE", day("2025-01-02"), 10.0, 10.00001, 10.00004, 10.0, 5.0)],
    )
    boundary_dates = [
        "2019-02-27",
        "2019-02-28",
        "2020-06-30",
        "2020-07-01",
        "2024-02-29",
        "2024-03-01",
        "2025-07-01",
    ]
    add_download(
        "new",
        [make_vendor_bar(0, 0, "NEW", date, 3) for date in boundary_dates],
        requested_at="2024-02-29 00:00",
    )
    add_download(
        "new",
        [
            make_vendor_bar(0, 0, "NEW", "2010-01-01", -1),
            make_vendor_bar(0, 0, "NEW", "2025-01-01", 4),
        ],
    )
    add_download(
        "new",
        [
            make_vendor_bar(0, 0, "NEW", date, 5)
            for date in ("2025-01-09", None, None, "2025-01-09", "2025-01-08")
        ],
    )
    add_download("nothing", [])
    for _ in range(60):
        ticker, date, open_price, high, low, close, volume = rng.choice(raw_prices)
        restated = rng.choice(
            [
                (close, high, low, open_price, volume + rng.randint(0, 1)),
                (open_price, high, low, close, 1),
            ]
        )
        dates = [
            date
            + datetime.timedelta(
                rng.choice([rng.randint(-9, 9), rng.randint(-400, 400)])
            )
            for _ in range(8)
        ]
        other_bars = [
            make_vendor_bar(
                0, 0, ticker, bar_date, rng.uniform(1, 200), rng.randint(0, 40)
            )
            for bar_date in dates
        ]
        requested_ticker = rng.choice([ticker.lower(), rng.choice(RAW_TICKERS)])
        add_download(
            requested_ticker, [*other_bars, (0, 0, ticker, date, *map(float, restated))]
        )
    downloads.append(make_vendor_bar(1, 1, " unasked", "2025-01-02", 9))
    return requests, downloads


def _generate_documents() -> list[tuple]:
    def make_bar_json(price: object, volume: object = "100") -> str:
        return json.dumps(
            dict.fromkeys(["1. open", "2. high", "3. low", "4. close"], price)
            | {"5. volume": volume}
        )

    def make_document(symbol: object, *days: tuple[str, str]) -> str:
        fields = ",\n".join(f'"{name}": {value}' for name, value in days)
        return f'{{"Meta Data": {{"2. Symbol": {json.dumps(symbol)}}}, "Time Series (Daily)": {{{fields}}}}}'

    valid_day = ("2025-01-04", make_bar_json("10.00005", "2.5"))
    edge_values = [
        "NaN",
        "",
        "1,204.5",
        "-",
        "-3",
        "0",
        "1e2",
        "100000000",
        "99999999.99995",
        "9223372036854775808",
        5,
        None,
    ]
    invalid_dates = ["2025-02-30", "2025-1-2", "01/02/2025", "0000-01-01", ""]
    bodies = [
        make_document(
            " hot ",
            valid_day,
            ("2022-09-01", make_bar_json("1")),
            ("1999-12-31", make_bar_json("2")),
        ),
        make_document(
            "HOT",
            ("2025-01-04", make_bar_json("77")),
            ("2025-01-05", make_bar_json("78")),
        ),
        make_document(
            "twice",
            ("2025-01-02", make_bar_json("-1")),
            ("2025-01-02", make_bar_json("3")),
        ),
        make_document(
            "dates", valid_day, *((date, valid_day[1]) for date in invalid_dates)
        ),
        make_document(
            "texts",
            *(
                (f"2025-01-{index:02}", make_bar_json(value, value))
                for index, value in enumerate(edge_values, 1)
            ),
        ),
        make_document(
            "shapes",
            valid_day,
            ("2025-01-05", "null"),
            ("2025-01-06", "[1]"),
            ("2025-01-07", "{}"),
        ),
        *(make_document(symbol, valid_day) for symbol in (None, 5, " ")),
        make_document("none"),
        make_document("cut", valid_day)[:-1],
        make_document("glued", valid_day) * 2,
        '{"Meta Data": {"2. Symbol": "LIST"}, "Time Series (Daily)": [1]}',
        '{"Note": "slow down"}',
        *INVALID_JSON_OBJECTS,
    ]
    return [
        (document_id, BASE_TIMESTAMPS[0], "ASKED", body)
        for document_id, body in enumerate(bodies)
    ]


def _generate_api_requests(rng: random.Random) -> list[tuple]:
    requests = []
    for request_no in range(400):
        received_at = _random_timestamp(rng, rng.choice([3, 100_000]))
        latency_micros = rng.choice([None, 0, 999, 1999, -1999, 2_500_000])
        finished_at = (
            None
            if latency_micros is None
            else received_at + datetime.timedelta(microseconds=latency_micros)
        )
        ticker = rng.choice(RAW_TICKERS)
        version = rng.choice([None, rng.choice(VERSIONS)])
        requests.append(
            (
                request_no,
                received_at,
                finished_at,
                rng.choice(REQUEST_IDS),
                ticker,
                version,
                "GET",
            )
        )
    return requests


def _generate_predict_calls(rng: random.Random) -> list[tuple]:
    bodies = [
        *(
            json.dumps({"ticker": value})
            for value in [*RAW_TICKERS, 5, True, ["A"], {"ticker": "A"}]
        ),
        *(
            '{"ticker": 5, "ticker": "last"}',
            '{"ticker": "first", "ticker": 5}',
            '{"Ticker": "A"}',
            "{}",
        ),
        ' {\n"other": {"a": 1, "a": [null]}, "ticker" : "\\u0061"}\n',
        *INVALID_JSON_OBJECTS,
    ]
    return [
        (call_id, BASE_TIMESTAMPS[0], None, rng.choice([None, "", " v9"]), body)
        for call_id, body in enumerate(bodies)
    ]


def _generate_model_replies() -> list[tuple]:
    valid_reply = {
        "ticker": "a",
        "model_version": "v1",
        "risk_signal": "low",
        "confidence": 0.7,
        "top_features": ["b", "a"],
    }
    valid_reply["regime_probabilities"] = {
        "bull": 0.7,
        "bear": 1e-30,
        "sideways": 0,
        "other": 3,
    }
    edge_values = [
        None,
        "0.5",
        "",
        5,
        0.1234567890123456,
        True,
        [],
        ["x"],
        [1],
        ["x", None],
        {},
        {"bull": 1},
        {"bull": "1"},
    ]
    bodies = [
        *(
            json.dumps(valid_reply | {name: value})
            for name in [*valid_reply, "extra"]
            for value in edge_values
        ),
        *(
            json.dumps(
                {name: value for name, value in valid_reply.items() if name != omitted}
            )
            for omitted in valid_reply
        ),
        '{"confidence": "x", "confidence": 1, "regime_probabilities": {"bull": 0.1, "bull": 0.2}}',
        *INVALID_JSON_OBJECTS,
    ]
    replies = [(200, body) for body in bodies] + [
        (status, bodies[0]) for status in (None, 100, 299, 300, 503)
    ]
    return [
        (reply_id, BASE_TIMESTAMPS[0], status, body)
        for reply_id, (status, body) in enumerate(replies)
    ]


def _generate_served_predictions(rng: random.Random) -> list[tuple]:
    valid_probs = [
        (0.4, 0.4, 0.2),
        (0.2, 0.4, 0.4),
        (1.0, 0.0, 0.0),
        (0.3, 0.15, 0.55),
        (0.7, 0.1, 0.2),
        (0.3, 0.3, 0.3),
    ]
    invalid_probs = [
        None,
        (None, 0.5, 0.5),
        (0.5, nan, 0.5),
        (61.0, 19.0, 20.0),
        (0.6, 0.5, -0.1),
    ]
    predictions = []
    for decision_id in range(400):
        served_at = _random_timestamp(rng, rng.choice([3, 100_000]))
        ticker = rng.choice(["HOT", "HOT", "WALK", "FLAT", "LATE", "ONE", "hot"])
        for slot in rng.choice([["active"], ["shadow"], ["active", "shadow"]]):
            predictions.append(
                (
                    decision_id,
                    slot,
                    served_at,
                    ticker,
                    rng.choice(VERSIONS),
                    rng.choice(valid_probs * 4 + invalid_probs),
                )
            )
    return predictions


def _generate_service_logs(rng: random.Random) -> list[tuple]:
    def make_log_record(path: str) -> str:
        fields = {
            "request_id": rng.choice([*REQUEST_IDS, 7, f"only-{rng.randint(0, 9)}"]),
            "ticker": rng.choice(["HOT", "HOT", "HOT", "é", "", None]),
            "model_version": rng.choice(VERSIONS),
            "latency_ms": rng.choice(
                [
                    rng.randint(-2, 40),
                    rng.randint(0, 9000),
                    2**40,
                    2**64,
                    1.0,
                    "3",
                    None,
                ]
            ),
            "status_code": rng.choice(
                [200, 200, 200, 399, 400, 499, 500, 599, 600, 2**31, "200"]
            ),
            "rows_ingested": rng.choice([0, 5, 2**33, 1.5, None]),
            "path": rng.choice([path, path, path, "/transform", "", 1]),
            "method": "GET",
        }
        return json.dumps(
            {name: value for name, value in fields.items() if rng.random() > 0.03}
        )

    paths = {"api": "/recommendation", "model": "/predict", "ingestion": "/ingest"}
    invalid_prefixes = [
        "",
        "2025/02/30 10:00:00 ",
        "2025/01/06 24:00:00 ",
        "2025/01/06 10:00:00",
        "2025/1/6 10:00:00 ",
    ]
    messages = [
        f"Ingestion failed for {suffix}"
        for suffix in ("HOT: 404: gone", "HOT: two\nlines\n", ": ", "A:B: c", "X")
    ]
    lines = []
    for line_id in range(1200):
        service = rng.choice(["api", "api", "model", "model", "ingestion"])
        collected_at = _random_timestamp(rng, 8)
        timestamp = f"{collected_at - datetime.timedelta(hours=rng.choice([0, 0, 0, 2000])):%Y/%m/%d %H:%M:%S} "
        prefix = (
            rng.choice([timestamp, *invalid_prefixes])
            if rng.random() < 0.1
            else timestamp * (service == "api")
        )
        payload = (
            make_log_record(paths[service])
            if rng.random() < 0.8
            else rng.choice(messages * 4 + INVALID_JSON_OBJECTS)
        )
        lines.append(
            (
                line_id,
                collected_at,
                service,
                None if payload is None else prefix + payload,
            )
        )
    return lines


def _generate_model_registry() -> list[tuple]:
    default_weights = [-1.5, 40.0, 30.0, 0.002]
    bear_weights = [-2.0, -40.0, 25.0, 0.0]
    weights = {
        "v0.1.0": None,
        "v1": default_weights,
        "v2": [0.0] * 4,
        "v10": default_weights,
        "huge": [1e6, -1e9, 1e9, 1e3],
    }
    weights |= {
        "short": default_weights[:3],
        "nan": [nan, 1.0, 1.0, inf],
        "hole": [None, 1.0, 1.0, 1.0],
    }
    metrics = {
        "v1": '{"log_loss": 0.94}',
        "v2": '{"log_loss": "0.5"}',
        "v10": '{"log_loss": 1}',
        "huge": "{",
    }
    train_ends = {"v1": day("2025-03-02"), "v2": day("2020-01-01")}
    return [
        (
            version,
            "scorer",
            BASE_TIMESTAMPS[0],
            "f1",
            None,
            train_ends.get(version),
            None,
            metrics.get(version),
            bull_weights,
            bear_weights,
        )
        for version, bull_weights in weights.items()
    ]


def _generate_model_activations() -> list[tuple]:
    first, second, third, last = BASE_TIMESTAMPS
    history = [
        (9, first, "v1"),
        (2, second, "v10"),
        (3, second, "v2"),
        (4, third, "ghost"),
        (5, last, "huge"),
    ]
    return [(*activation, None) for activation in [*history, (6, last, "huge")]]
