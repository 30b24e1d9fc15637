"""DuckDB reference SQL for the log and traffic queries, including exact baselines for the approximate queries."""

from marketspark.queries.common_sql import (
    REQUESTS,
    json_integer,
    json_member,
    json_object,
    json_string,
    normalize_ticker_sql,
    strip_sql,
)

PARSED_LINES = rf"""
WITH timed AS (
    SELECT DISTINCT *,
        CASE WHEN regexp_matches(line, '^\d{{4}}/\d\d/\d\d ([01]\d|2[0-3]):\d\d:\d\d ') AND line >= '0001'
            THEN try_strptime(line[:19], '%Y/%m/%d %H:%M:%S') END AS logged_at
    FROM service_logs
),
split AS (SELECT *, CASE WHEN logged_at IS NULL THEN line ELSE line[21:] END AS payload FROM timed),
decoded AS (SELECT *, {json_object("payload")} AS record FROM split)
SELECT line_id, log_name AS service,
    {json_string(json_member("record", "request_id"))} AS request_id,
    {json_string(json_member("record", "ticker"))} AS ticker,
    {json_string(json_member("record", "model_version"))} AS model_version,
    {json_integer(json_member("record", "latency_ms"))} AS latency_ms,
    {json_integer(json_member("record", "status_code"), "INT")} AS status_code,
    {json_integer(json_member("record", "rows_ingested"))} AS rows_ingested,
    {json_string(json_member("record", "path"))} AS path,
    {json_string(json_member("record", "method"))} AS method,
    logged_at, CASE WHEN record IS NULL THEN payload END AS message, collected_at, record NOTNULL AS is_record
FROM decoded
"""

API_RECORDS = (
    f"FROM ({PARSED_LINES}) WHERE service = 'api' AND is_record AND logged_at NOTNULL"
)
MODEL_RECORDS = (
    f"FROM ({PARSED_LINES}) WHERE service = 'model' AND is_record AND logged_at IS NULL"
)

_LATENCY_RECORDS = f"FROM (({API_RECORDS}) UNION ALL ({MODEL_RECORDS})) WHERE path NOTNULL AND latency_ms NOTNULL"

REQUEST_LOG_SINK = f"""
SELECT 'api' AS service, request_id, ticker, 'v0.1.0' AS model_version,
    (epoch_us(finished_at) - epoch_us(received_at)) // 1000 AS latency_ms, status_code, '/recommendation' AS path,
    http_method AS method, date_trunc('second', coalesce(finished_at, received_at)) AS logged_at
FROM ({REQUESTS})
UNION ALL
SELECT 'model', request_id, ticker, 'v0.1.0', NULL, status_code, '/predict', 'POST', NULL
FROM ({REQUESTS}) WHERE status_code = 200
"""

REQUEST_LOG_SOURCE = f"SELECT * EXCLUDE (collected_at, is_record) FROM ({PARSED_LINES})"

CORRELATE_REQUESTS = f"""
SELECT a.line_id, a.logged_at, a.request_id, a.path, a.status_code, a.latency_ms AS api_latency_ms,
    count(m.line_id) AS model_calls, max(m.latency_ms) AS model_latency_ms
FROM ({API_RECORDS}) a LEFT JOIN ({MODEL_RECORDS}) m ON a.request_id = m.request_id GROUP BY ALL
"""

DECISION_LINEAGE = f"""
SELECT a.line_id, a.logged_at, a.request_id, a.ticker, a.model_version, model_name, feature_version, train_start,
    train_end, data_snapshot, CASE WHEN count(m.line_id) = 1 THEN min(m.latency_ms) END AS inference_latency_ms
FROM ({API_RECORDS}) a
LEFT JOIN ({MODEL_RECORDS}) m ON a.request_id = m.request_id AND a.ticker = m.ticker
LEFT JOIN model_registry r ON r.model_version = a.model_version
WHERE a.path = '/recommendation' AND a.status_code = 200 GROUP BY ALL
"""

LATENCY_PERCENTILES = f"""
SELECT service, path, count(*) AS n, quantile_cont(latency_ms, 0.5) AS p50_ms,
    quantile_cont(latency_ms, 0.95) AS p95_ms, max(latency_ms) AS max_ms
FROM ({_LATENCY_RECORDS}) GROUP BY service, path
"""

DAILY_LATENCIES = f"""
SELECT service, path, collected_at::DATE AS day, list(latency_ms ORDER BY latency_ms) AS latencies
FROM ({_LATENCY_RECORDS}) GROUP BY 1, 2, 3
"""

ERROR_RATE = f"""
SELECT path, logged_at::DATE AS day, count(*) AS n_requests, count(*) FILTER (status_code // 100 = 4) AS n_4xx,
    count(*) FILTER (status_code // 100 = 5) AS n_5xx, n_4xx / n_requests AS rate_4xx, n_5xx / n_requests AS rate_5xx
FROM ({API_RECORDS}) WHERE path NOTNULL AND status_code NOTNULL GROUP BY 1, 2
"""

INGESTION_LOG_REPORT = f"""
WITH lines AS (FROM ({PARSED_LINES}) WHERE service = 'ingestion' AND logged_at IS NULL),
outcomes AS (
    SELECT ticker, rows_ingested FROM lines WHERE ticker NOTNULL AND rows_ingested NOTNULL
    UNION ALL BY NAME
    SELECT message[22:strpos(message, ': ') - 1] AS ticker, message[strpos(message, ': ') + 2:] AS reason,
        collected_at, line_id
    FROM lines WHERE message LIKE 'Ingestion failed for %: %'
)
SELECT ticker, count(rows_ingested) AS n_successes, count(reason) AS n_failures,
    coalesce(sum(rows_ingested), 0)::BIGINT AS rows_ingested,
    last(reason ORDER BY collected_at, line_id) FILTER (reason NOTNULL) AS last_reason
FROM outcomes GROUP BY ticker
"""

_REQUEST_KEYS = f"""
SELECT received_at::DATE AS day, nullif({normalize_ticker_sql("ticker")}, '') AS ticker,
    nullif({strip_sql("request_id")}, '') AS request_id
FROM api_requests
"""

EXACT_DISTINCT_COUNTS = f"""
SELECT coalesce(day::VARCHAR, 'all') AS period, count(*) AS n_rows, count(DISTINCT ticker) AS tickers,
    count(DISTINCT request_id) AS request_ids
FROM ({_REQUEST_KEYS}) GROUP BY ROLLUP (day)
"""

FREQUENT_REQUEST_KEYS_APPROX = f"""
SELECT field, value, count(*) AS approx_count, (SELECT count(*) FROM api_requests) AS n_rows
FROM ({_REQUEST_KEYS}) UNPIVOT (value FOR field IN (ticker, request_id))
GROUP BY field, value HAVING count(*) * 100 > (SELECT count(*) FROM api_requests)
"""

LOG_OUTAGES = """
WITH hours AS (
    SELECT log_name AS service, date_trunc('hour', collected_at) AS start, count(DISTINCT line_id) AS n
    FROM branch_logs GROUP BY ALL
),
ending AS (SELECT max(start) + INTERVAL 1 HOUR AS the_end FROM hours),
grid AS (
    SELECT service, unnest(range(min(start), any_value(the_end), INTERVAL 1 HOUR)) AS start
    FROM hours, ending GROUP BY service
),
usual AS (
    SELECT service, start, avg(coalesce(n, 0)) OVER (PARTITION BY service, isodow(start) > 5, hour(start)) AS due
    FROM grid LEFT JOIN hours USING (service, start)
),
gaps AS (
    SELECT service, start + INTERVAL 1 HOUR AS silent_from,
        coalesce(lead(start) OVER (PARTITION BY service ORDER BY start), the_end) AS silent_until, the_end
    FROM hours, ending
)
SELECT service, silent_from, silent_until, round(sum(due), 6) AS expected_lines, silent_until = the_end AS is_open
FROM gaps JOIN usual USING (service) WHERE start >= silent_from AND start < silent_until
GROUP BY service, silent_from, silent_until, the_end HAVING expected_lines >= 15
"""
