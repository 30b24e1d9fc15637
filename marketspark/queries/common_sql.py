"""Shared fragments for the DuckDB reference SQL.

The SQL favors simplicity, using as-of joins and pairwise comparisons where the Spark implementation
takes a different approach. It is used only in tests to verify the Spark results, never by jobs.
"""

BAR_COLUMNS = "ticker, date, open, high, low, close, volume"
REGIME_NAMES = "(VALUES ('bull'), ('bear'), ('sideways'))"
PREDICTED_REGIME = """CASE WHEN p_bull = greatest(p_bull, p_bear, p_sideways) THEN 'bull'
    WHEN p_bear = greatest(p_bull, p_bear, p_sideways) THEN 'bear' ELSE 'sideways' END"""


def strip_sql(text: str) -> str:
    """Build SQL that trims Unicode whitespace from ``text``, treating null as an empty string."""
    return rf"regexp_replace(coalesce({text}, ''), '^[\t-\r\x{{85}}\pZ]+|[\t-\r\x{{85}}\pZ]+$', '', 'g')"


def normalize_ticker_sql(ticker: str) -> str:
    """Build SQL that trims and uppercases a ticker to match its stored form."""
    return f"upper({strip_sql(ticker)})"


def json_object(text: str) -> str:
    """Build SQL that returns ``text`` if it is a single strict JSON object, otherwise null.

    DuckDB's own validation would accept trailing commas and NaN.
    """
    without_strings = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '""', 'g')"""
    return rf"""CASE WHEN json_valid({text}) AND regexp_matches({text}, '^\s*\{{')
        AND NOT regexp_matches({without_strings}, '(?i),\s*[\]}}]|nan|inf') THEN {text} END"""


def json_member(document: str, key: str) -> str:
    """Build SQL that extracts ``key`` from a JSON object, using the last occurrence if the key is duplicated."""
    return f"list_filter(json_extract({document}, '$.*'), lambda v, i: json_keys({document})[i] = '{key}')[-1]"


def json_string(value: str) -> str:
    """Build SQL that extracts a JSON value as text if it is a string, otherwise null."""
    return f"CASE WHEN json_type({value}) = 'VARCHAR' THEN json_extract_string({value}, '$') END"


def json_integer(value: str, sql_type: str = "BIGINT") -> str:
    """Build SQL that casts a JSON integer to ``sql_type``, returning null for other types or on overflow."""
    return f"CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({value} AS {sql_type}) END"


def _round_price_sql(column: str) -> str:
    decimal_expr = f"TRY_CAST(CAST({column} AS VARCHAR) AS DECIMAL(38, 28))"
    return f"TRY_CAST(round(CASE WHEN abs({column}) < 1e-9 THEN 0 ELSE {decimal_expr} END, 4) AS DECIMAL(12, 4)) AS {column}"


IS_VALID = """coalesce(date IS NOT NULL AND open > 0 AND high > 0 AND low > 0 AND close > 0 AND volume > 0
    AND high >= low, false)"""

VALIDATION_RULES = """LATERAL (VALUES
    ('not_null', date IS NULL OR open + high + low + close IS NULL OR volume IS NULL),
    ('positive_prices', open <= 0 OR high <= 0 OR low <= 0 OR close <= 0),
    ('positive_volume', volume <= 0),
    ('high_low', high < low)
) rules(rule, is_broken)"""

ROUNDED_ROWS = f"""
SELECT ingest_id, row_no, ticker, date, {_round_price_sql("open")}, {_round_price_sql("high")}, {_round_price_sql("low")}, {_round_price_sql("close")},
    TRY_CAST(round(volume) AS BIGINT) AS volume
FROM vendor_bars
"""

VENDOR_BARS = f"SELECT DISTINCT *, {IS_VALID} AS is_valid FROM ({ROUNDED_ROWS})"

LATEST_VALID_BARS = f"""
SELECT * FROM ({VENDOR_BARS}) WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY ingest_id DESC, row_no DESC) = 1
"""

REQUESTED_BARS = f"""
SELECT v.* REPLACE ({normalize_ticker_sql("r.ticker")} AS ticker)
FROM ({VENDOR_BARS}) v JOIN ingest_requests r USING (ingest_id)
WHERE {normalize_ticker_sql("r.ticker")} <> ''
    AND (date IS NULL OR date BETWEEN requested_at::DATE - INTERVAL 5 YEAR AND requested_at::DATE)
"""

REQUESTS = f"""
SELECT *,
    CASE WHEN ticker = '' THEN 400 WHEN ticker IN (SELECT ticker FROM raw_prices) THEN 200 ELSE 404 END AS status_code
FROM (
    SELECT DISTINCT * REPLACE (
        {normalize_ticker_sql("ticker")} AS ticker,
        coalesce(nullif({strip_sql("request_id")}, ''), 'req-' || epoch_us(received_at)::HUGEINT * 1000) AS request_id
    )
    FROM api_requests
)
"""

PREDICTIONS = f"""
SELECT *, {PREDICTED_REGIME} AS predicted, greatest(p_bull, p_bear, p_sideways) AS confidence
FROM (
    SELECT DISTINCT decision_id, slot, served_at, served_at::DATE AS day, ticker, model_version,
        regime_probabilities.bull AS p_bull, regime_probabilities.bear AS p_bear,
        regime_probabilities.sideways AS p_sideways
    FROM served_predictions
)
WHERE p_bull BETWEEN 0 AND 1 AND p_bear BETWEEN 0 AND 1 AND p_sideways BETWEEN 0 AND 1
"""


def first_valid_bars_sql(bars_sql: str) -> str:
    """Build SQL that selects the earliest bar per key from downloads with no invalid bars."""
    return f"""
    SELECT * FROM (SELECT * FROM ({bars_sql}) QUALIFY bool_and(is_valid) OVER (PARTITION BY ingest_id))
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY ingest_id, row_no) = 1
    """


def insert_ignore_raw_sql(bars_sql: str) -> str:
    """Build SQL that unions the raw table with the rows of ``bars_sql`` whose keys are not already present."""
    return f"FROM raw_prices UNION ALL SELECT {BAR_COLUMNS} FROM ({bars_sql}) ANTI JOIN raw_prices USING (ticker, date)"


def calendar_sql(bars_sql: str = "FROM raw_prices") -> str:
    """Build SQL that generates a daily date spine from each ticker's first bar to its last."""
    return f"""
    SELECT ticker, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM ({bars_sql}) GROUP BY ticker
    """


def forward_fill_sql(bars_sql: str = "FROM raw_prices") -> str:
    """Build SQL that forward-fills bars over the date spine, keeping each bar's original date as ``source_date``."""
    return f"""
    SELECT c.ticker, c.date, open, high, low, close, volume, b.date AS source_date
    FROM ({calendar_sql(bars_sql)}) c ASOF JOIN ({bars_sql}) b ON c.ticker = b.ticker AND c.date >= b.date
    """


def bar_features_sql(bars_sql: str = "FROM raw_prices") -> str:
    """Build SQL that adds the per-ticker row number, features and regime to each bar."""
    return f"""
    SELECT *,
        CASE WHEN bar_no > 20 THEN list_stddev_samp(list(return_1d) OVER (w ROWS 19 PRECEDING)) END AS volatility_20d
    FROM (
        SELECT *, row_number() OVER w AS bar_no,
            close::DOUBLE / (lag(close) OVER w)::DOUBLE - 1 AS return_1d,
            close::DOUBLE / (lag(close, 5) OVER w)::DOUBLE - 1 AS return_5d,
            close - lag(close, 14) OVER w AS momentum_14d,
            CASE WHEN close > 1.02 * lag(close, 5) OVER w THEN 'bull'
                WHEN close < 0.98 * lag(close, 5) OVER w THEN 'bear'
                WHEN row_number() OVER w > 5 THEN 'sideways' END AS regime
        FROM ({bars_sql}) WINDOW w AS (PARTITION BY ticker ORDER BY date)
    )
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
    """


def linear_probabilities_sql(source_sql: str) -> str:
    """Build SQL that adds softmax regime probabilities from features and weight lists; null for invalid inputs."""

    def logit_sql(weights: str) -> str:
        return f"""CASE WHEN len({weights}) = 4 AND len(list_filter({weights}, lambda w: isfinite(w))) = 4 THEN
            {weights}[1] + {weights}[2] * return_5d + {weights}[3] * volatility_20d + {weights}[4] * momentum_14d END"""

    def softmax_sql(logit: str) -> str:
        probability = f"1 / (exp(bull - {logit}) + exp(bear - {logit}) + exp(-{logit}))"
        return f"CASE WHEN {probability} < 1e-12 THEN 0 ELSE {probability} END"

    return f"""
    SELECT *, {softmax_sql("bull")} AS p_bull, {softmax_sql("bear")} AS p_bear, {softmax_sql("0")} AS p_sideways
    FROM (SELECT *, {logit_sql("bull_weights")} AS bull, {logit_sql("bear_weights")} AS bear FROM ({source_sql}))
    """
