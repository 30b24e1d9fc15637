"""DuckDB SQL for the expected final output of the streaming jobs."""

from marketspark.queries.common_sql import (
    PREDICTIONS,
    REQUESTS,
    VENDOR_BARS,
    bar_features_sql,
    insert_ignore_raw_sql,
    first_valid_bars_sql,
)
from marketspark.queries.ingest_sql import INGEST_RECEIPTS
from marketspark.queries.logs_sql import API_RECORDS, MODEL_RECORDS, PARSED_LINES
from marketspark.queries.regimes_sql import transition_table_sql
from marketspark.queries.serving_sql import RECOMMEND
from marketspark.queries.transform_sql import TRANSFORM_PRICES

STREAMING_INGEST = insert_ignore_raw_sql(first_valid_bars_sql(VENDOR_BARS))

STREAMING_TRANSFORM = TRANSFORM_PRICES

STREAMING_LATEST_FEATURES = f"""
SELECT ticker, bar_no AS n_bars, date, close, return_5d, volatility_20d, momentum_14d
FROM ({bar_features_sql()}) QUALIFY date = max(date) OVER (PARTITION BY ticker)
"""

ONLINE_RETRAINING = transition_table_sql()

STREAMING_INFERENCE = f"SELECT * EXCLUDE (request_id) FROM ({RECOMMEND})"

STREAMING_INGEST_AND_SERVE = f"""
WITH ingests AS (
    SELECT DISTINCT i.ticker, requested_at FROM ({INGEST_RECEIPTS}) i JOIN ingest_requests USING (ingest_id)
    WHERE status = 'success'
)
SELECT request_no, r.ticker, CASE WHEN requested_at NOTNULL THEN 200 ELSE status_code END AS status_code,
    requested_at AS last_ingest_at
FROM ({REQUESTS}) r ASOF LEFT JOIN ingests i ON r.ticker = i.ticker AND received_at >= requested_at
"""

STREAMING_REQUEST_METRICS = f"""
SELECT path, date_trunc('hour', logged_at) AS hour_start, count(*) AS n_requests,
    count(*) FILTER (status_code // 100 = 4) AS n_4xx, count(*) FILTER (status_code // 100 = 5) AS n_5xx,
    (n_4xx + n_5xx) / n_requests AS error_rate, avg(latency_ms) AS mean_latency_ms, max(latency_ms) AS max_latency_ms
FROM ({API_RECORDS}) WHERE path NOTNULL AND status_code NOTNULL GROUP BY 1, 2
"""

STREAMING_LOG_HEALTH = f"""
SELECT service, date_trunc('hour', collected_at) AS hour_start, count(*) AS n_lines,
    count(*) FILTER (is_record) AS n_records, count(*) FILTER (message[1] NOT IN ('', '{{')) AS n_messages,
    n_lines - n_records - n_messages AS n_damaged
FROM ({PARSED_LINES}) GROUP BY 1, 2
"""

STREAMING_REQUEST_TRACES = f"""
SELECT a.line_id, a.request_id, a.status_code, a.latency_ms AS api_latency_ms, m.line_id AS model_line_id,
    m.latency_ms AS model_latency_ms
FROM ({API_RECORDS}) a LEFT JOIN ({MODEL_RECORDS}) m ON a.request_id = m.request_id AND a.ticker = m.ticker
    AND m.collected_at BETWEEN a.collected_at - INTERVAL 60 SECOND AND a.collected_at + INTERVAL 60 SECOND
WHERE a.path = '/recommendation'
QUALIFY row_number() OVER (
    PARTITION BY a.line_id ORDER BY abs(epoch_us(m.collected_at) - epoch_us(a.collected_at)), m.line_id
) = 1
"""

STREAMING_REGIME_MIX = f"""
SELECT ticker, day - back::INT AS period_start, count(*) AS n, count(*) FILTER (predicted = 'bull') AS n_bull,
    count(*) FILTER (predicted = 'bear') AS n_bear, count(*) FILTER (predicted = 'sideways') AS n_sideways,
    avg(confidence) AS mean_confidence
FROM ({PREDICTIONS}), range(7) days(back) WHERE slot = 'active' GROUP BY 1, 2
"""
