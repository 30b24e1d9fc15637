"""DuckDB reference SQL for the ingest queries."""

from marketspark.queries.common_sql import (
    BAR_COLUMNS,
    IS_VALID,
    LATEST_VALID_BARS,
    REQUESTED_BARS,
    VALIDATION_RULES,
    VENDOR_BARS,
    json_member,
    json_object,
    json_string,
    normalize_ticker_sql,
    insert_ignore_raw_sql,
    first_valid_bars_sql,
)


def _parse_number_sql(key: str, scale: int, sql_type: str) -> str:
    text = json_string(json_member("day", key))
    return rf"""CASE WHEN regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN TRY_CAST(round(TRY_CAST({text} AS DECIMAL(38, 16)), {scale}) AS {sql_type}) END"""


BOOTSTRAP_PRICE_STORE = f"SELECT {BAR_COLUMNS} FROM raw_prices"

INGEST_PRICES = insert_ignore_raw_sql(first_valid_bars_sql(REQUESTED_BARS))

INGEST_RECEIPTS = f"""
WITH batches AS (SELECT ingest_id, count(*) AS n, bool_and(is_valid) AS is_valid FROM ({REQUESTED_BARS}) GROUP BY ALL),
inserted AS (
    SELECT ingest_id, count(*) AS n_new
    FROM ({first_valid_bars_sql(REQUESTED_BARS)}) ANTI JOIN raw_prices USING (ticker, date) GROUP BY ALL
),
requests AS (SELECT ingest_id, {normalize_ticker_sql("ticker")} AS ticker FROM ingest_requests)
SELECT ingest_id, ticker,
    CASE WHEN ticker = '' THEN 'ticker_required' WHEN n IS NULL THEN 'no_data' WHEN is_valid THEN 'success'
        ELSE 'invalid' END AS status,
    CASE WHEN ticker = '' THEN 400 WHEN is_valid THEN 200 ELSE 500 END AS status_code,
    CASE WHEN is_valid THEN n ELSE 0 END AS rows_ingested,
    coalesce(n_new, 0) AS rows_inserted
FROM requests LEFT JOIN batches USING (ingest_id) LEFT JOIN inserted USING (ingest_id)
"""

REJECT_INVALID_BATCHES = f"""
SELECT ingest_id, string_agg(DISTINCT rule, ',' ORDER BY rule) AS reason
FROM ({REQUESTED_BARS}), {VALIDATION_RULES} WHERE is_broken GROUP BY ingest_id
"""

FLAG_EMPTY_BATCHES = f"""
FROM (SELECT ingest_id, {normalize_ticker_sql("ticker")} AS ticker FROM ingest_requests)
WHERE ticker <> '' AND ingest_id NOT IN (SELECT ingest_id FROM ({REQUESTED_BARS}))
"""

INGEST_WITH_QUARANTINE = f"""
SELECT {BAR_COLUMNS}, ingest_id, row_no FROM ({VENDOR_BARS}) ANTI JOIN raw_prices USING (ticker, date) WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY ingest_id, row_no) = 1
"""

INSERT_IGNORE = insert_ignore_raw_sql(INGEST_WITH_QUARANTINE)

UPSERT_CORRECTIONS = f"""
SELECT {BAR_COLUMNS} FROM ({LATEST_VALID_BARS}) UNION ALL FROM raw_prices ANTI JOIN ({LATEST_VALID_BARS}) USING (ticker, date)
"""

SOURCE_VENDOR_JSON = rf"""
WITH documents AS (SELECT DISTINCT document_id, {json_object("body")} AS document FROM vendor_documents),
parts AS (
    SELECT document_id, {json_member("document", "Meta Data")} AS meta,
        {json_member("document", "Time Series (Daily)")} AS series
    FROM documents
),
days AS (
    SELECT document_id, {normalize_ticker_sql(json_string(json_member("meta", "2. Symbol")))} AS ticker,
        unnest(json_keys(series)) AS day_text, unnest(json_extract(series, '$.*')) AS day,
        generate_subscripts(json_keys(series), 1) AS position
    FROM parts WHERE json_type(series) = 'OBJECT'
)
SELECT document_id, day_text, ticker,
    CASE WHEN regexp_full_match(day_text, '\d{{4}}-\d\d-\d\d') AND day_text >= '0001'
        THEN TRY_CAST(day_text AS DATE) END AS date,
    {_parse_number_sql("1. open", 4, "DECIMAL(12, 4)")} AS open,
    {_parse_number_sql("2. high", 4, "DECIMAL(12, 4)")} AS high,
    {_parse_number_sql("3. low", 4, "DECIMAL(12, 4)")} AS low,
    {_parse_number_sql("4. close", 4, "DECIMAL(12, 4)")} AS close,
    {_parse_number_sql("5. volume", 0, "BIGINT")} AS volume
FROM days WHERE ticker <> ''
QUALIFY row_number() OVER (PARTITION BY document_id, day_text ORDER BY position DESC) = 1
"""

INGEST_VENDOR_DOCUMENTS = insert_ignore_raw_sql(f"""
SELECT * FROM (SELECT * FROM ({SOURCE_VENDOR_JSON}) QUALIFY bool_and({IS_VALID}) OVER (PARTITION BY document_id))
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY document_id) = 1
""")
