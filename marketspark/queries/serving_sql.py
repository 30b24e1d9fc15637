"""DuckDB SQL equivalents of the serving queries."""

from marketspark.queries.common_sql import (
    PREDICTIONS,
    REQUESTS,
    calendar_sql,
    json_member,
    json_object,
    json_string,
    linear_probabilities_sql,
    normalize_ticker_sql,
)
from marketspark.queries.features_sql import POINT_IN_TIME_FEATURES
from marketspark.queries.ingest_sql import INGEST_PRICES
from marketspark.queries.regimes_sql import MARKOV_REGIMES
from marketspark.queries.releases_sql import RESOLVE_MODEL_VERSION

_BASELINE = """
SELECT 200 AS status_code, 'v0.1.0' AS version, 'baseline-regime-classifier' AS model_name, 0.61::DOUBLE AS p_bull,
    0.19::DOUBLE AS p_bear, 0.20::DOUBLE AS p_sideways, 0.61::DOUBLE AS confidence, 'moderate' AS risk_signal,
    'return_5d,volatility_20d,momentum_14d' AS top_features
"""
_PREDICTION_COLUMNS = (
    "p_bull, p_bear, p_sideways, confidence, risk_signal, top_features"
)
_NUMBER_TYPES = "'BIGINT', 'UBIGINT', 'DOUBLE'"


def _probability_sql(regime: str) -> str:
    value = f"coalesce(TRY_CAST({json_member('odds', regime)} AS DOUBLE), 0)"
    return f"CASE WHEN list_contains(json_keys(odds), '{regime}') THEN {value} END"


RECOMMEND = f"""
SELECT request_no, request_id, ticker, status_code,
    CASE status_code WHEN 400 THEN 'ticker is required' WHEN 404 THEN 'ticker not found in seeded dataset' END AS error,
    version AS model_version, {_PREDICTION_COLUMNS}
FROM ({REQUESTS}) LEFT JOIN ({_BASELINE}) USING (status_code)
"""

MARKOV_RECOMMEND = f"""
WITH scores AS (
    SELECT ticker, date, 'markov-running' AS model_version, p_bull, p_bear, p_sideways,
        greatest(p_bull, p_bear, p_sideways) AS confidence,
        CASE WHEN p_bear < 0.15 THEN 'low' WHEN p_bear < 0.40 THEN 'moderate' ELSE 'high' END AS risk_signal,
        'return_5d' AS top_features
    FROM ({MARKOV_REGIMES})
),
asked AS (SELECT r.*, received_at::DATE AS day FROM ({RECOMMEND}) r JOIN ({REQUESTS}) USING (request_no))
SELECT request_no, request_id, r.ticker,
    CASE WHEN status_code = 200 AND s.ticker IS NULL THEN 502 ELSE status_code END AS status_code,
    CASE WHEN s.ticker IS NULL THEN coalesce(error, 'model request failed') END AS error, s.* EXCLUDE (ticker, date)
FROM asked r ASOF LEFT JOIN scores s ON r.ticker = s.ticker AND day > date
"""

_ACTIVE_SCORES = f"""
FROM ({PREDICTIONS}) WHERE slot = 'active'
QUALIFY row_number() OVER (PARTITION BY ticker, served_at ORDER BY decision_id DESC) = 1
"""

SERVE_AND_LOG = f"""
WITH responses AS (
    SELECT r.ticker, CASE WHEN status_code = 200 AND served_at IS NULL THEN 502 ELSE status_code END AS status,
        confidence
    FROM ({REQUESTS}) r ASOF LEFT JOIN ({_ACTIVE_SCORES}) s ON r.ticker = s.ticker AND received_at >= served_at
)
SELECT ticker, status AS status_code, count(*) AS n_responses, count(*) AS n_api_records,
    count(*) FILTER (status = 200) AS n_model_records, avg(confidence) FILTER (status = 200) AS mean_confidence
FROM responses GROUP BY ALL
"""

ENCODE_JSON = f"""
SELECT request_no, status_code,
    CASE WHEN error NOTNULL THEN json_object('error', error) ELSE json_object(
        'ticker', ticker, 'model_version', model_version,
        'regime_probabilities', json_object('bull', p_bull, 'bear', p_bear, 'sideways', p_sideways),
        'confidence', confidence, 'risk_signal', risk_signal, 'top_features', string_split(top_features, ',')
    ) END::VARCHAR AS body
FROM ({RECOMMEND})
"""

NORMALIZE_REQUESTS = f"""
SELECT request_no, request_id, ticker, status_code <> 400 AS has_ticker,
    coalesce(model_version, 'v0.1.0') AS model_version,
    (epoch_us(finished_at) - epoch_us(received_at)) // 1000 AS latency_ms
FROM ({REQUESTS})
"""

PREDICT_BASELINE = f"""
WITH calls AS (SELECT DISTINCT call_id, model_version AS asked, {json_object("body")} AS document FROM predict_calls),
decoded AS (SELECT *, {json_string(json_member("document", "ticker"))} AS given FROM calls),
checked AS (
    SELECT *, {normalize_ticker_sql("given")} AS cleaned,
        CASE WHEN given IS NULL THEN 422 WHEN cleaned = '' THEN 400 ELSE 200 END AS status_code
    FROM decoded
)
SELECT call_id, status_code, CASE WHEN status_code = 200 THEN cleaned END AS ticker,
    CASE WHEN status_code = 200 THEN coalesce(asked, version) END AS model_version,
    {_PREDICTION_COLUMNS}, model_name, version AS active_model_version
FROM checked LEFT JOIN ({_BASELINE}) USING (status_code)
"""

DECODE_MODEL_REPLIES = f"""
WITH replies AS (SELECT DISTINCT reply_id, http_status, {json_object("body")} AS document FROM model_replies),
members AS (
    SELECT *, {json_member("document", "ticker")} AS symbol, {json_member("document", "model_version")} AS version,
        {json_member("document", "risk_signal")} AS risk, {json_member("document", "confidence")} AS sureness,
        {json_member("document", "regime_probabilities")} AS odds, {json_member("document", "top_features")} AS names
    FROM replies
),
checked AS (
    SELECT *, CASE WHEN http_status IS NULL THEN 'model request failed'
        WHEN http_status >= 300 THEN 'model service returned non-2xx'
        WHEN document IS NULL
            OR json_type(symbol) NOT IN ('NULL', 'VARCHAR') OR json_type(version) NOT IN ('NULL', 'VARCHAR')
            OR json_type(risk) NOT IN ('NULL', 'VARCHAR') OR json_type(sureness) NOT IN ('NULL', {_NUMBER_TYPES})
            OR json_type(odds) NOT IN ('NULL', 'OBJECT') OR json_type(names) NOT IN ('NULL', 'ARRAY')
            OR NOT list_has_all(['NULL', {_NUMBER_TYPES}], json_type(odds, '$.*'))
            OR NOT list_has_all(['NULL', 'VARCHAR'], json_type(names, '$[*]'))
        THEN 'invalid model response' END AS error
    FROM members
),
decoded AS (
    SELECT reply_id, coalesce(symbol ->> '$', '') AS ticker, coalesce(version ->> '$', '') AS model_version,
        {_probability_sql("bull")} AS p_bull,
        {_probability_sql("bear")} AS p_bear,
        {_probability_sql("sideways")} AS p_sideways,
        coalesce(TRY_CAST(sureness AS DOUBLE), 0) AS confidence, coalesce(risk ->> '$', '') AS risk_signal,
        coalesce(array_to_string([coalesce(name, '') FOR name IN names ->> '$[*]'], ','), '') AS top_features
    FROM checked WHERE error IS NULL
)
SELECT reply_id, CASE WHEN error IS NULL THEN 200 ELSE 502 END AS status_code, error, decoded.* EXCLUDE (reply_id)
FROM checked LEFT JOIN decoded USING (reply_id)
"""

KNOWN_TICKERS = (
    f"SELECT request_no, ticker, received_at FROM ({REQUESTS}) WHERE status_code = 200"
)

UNKNOWN_TICKERS = f"""
SELECT ticker, count(*) AS n_requests, min(received_at) AS first_requested, max(received_at) AS last_requested
FROM ({REQUESTS}) WHERE status_code = 404 GROUP BY ticker
"""

_BASELINE_FALLBACK = """coalesce(p_bull, 0.61) AS p_bull, coalesce(p_bear, 0.19) AS p_bear,
    coalesce(p_sideways, 0.20) AS p_sideways"""

FALLBACK_SCORING = f"""
WITH scores AS ({_ACTIVE_SCORES})
SELECT request_no, r.ticker, served_at IS NULL AS degraded, served_at AS scored_at,
    coalesce(s.model_version, 'v0.1.0') AS model_version, {_BASELINE_FALLBACK}, coalesce(confidence, 0.61) AS confidence
FROM ({REQUESTS}) r ASOF LEFT JOIN scores s ON r.ticker = s.ticker AND received_at >= served_at
WHERE status_code = 200
"""

VERSIONED_RECOMMEND = f"""
WITH inputs AS (
    FROM ({POINT_IN_TIME_FEATURES}) JOIN ({RESOLVE_MODEL_VERSION}) USING (request_no)
    LEFT JOIN (SELECT model_version, bull_weights, bear_weights FROM model_registry) USING (model_version)
    WHERE ticker IN (SELECT ticker FROM raw_prices)
)
SELECT request_no, model_version, p_bull IS NULL AS degraded, {_BASELINE_FALLBACK}
FROM ({linear_probabilities_sql("FROM inputs")})
"""

INGEST_TRANSFORM_RECOMMEND = f"""
WITH raw AS ({INGEST_PRICES}),
clean AS ({calendar_sql("FROM raw")} UNION SELECT ticker, date FROM clean_prices),
answers AS (FROM ({REQUESTS}) SEMI JOIN raw USING (ticker))
SELECT ticker, (SELECT count(*) FROM raw WHERE raw.ticker = clean.ticker) AS raw_rows, count(*) AS clean_rows,
    max(date) AS last_date, (SELECT count(*) FROM answers WHERE answers.ticker = clean.ticker) AS answered
FROM clean GROUP BY ticker
"""
