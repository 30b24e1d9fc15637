"""DuckDB SQL equivalents of the data quality queries."""

from marketspark.queries.common_sql import (
    BAR_COLUMNS,
    IS_VALID,
    LATEST_VALID_BARS,
    ROUNDED_ROWS,
    VALIDATION_RULES,
    VENDOR_BARS,
    forward_fill_sql,
)
from marketspark.queries.ingest_sql import SOURCE_VENDOR_JSON

_VALUES_DIFFER = "(s.open, s.high, s.low, s.close, s.volume) <> (v.open, v.high, v.low, v.close, v.volume)"
_CONFLICT_KIND = """CASE WHEN (s.open, s.high, s.low, s.close) = (v.open, v.high, v.low, v.close) THEN 'volume_only'
    WHEN (s.open, s.high, s.low, s.close) = (v.close, v.high, v.low, v.open) THEN 'open_close_swapped'
    ELSE 'price' END"""

COERCE_PRICE_TYPES = f"SELECT ingest_id, row_no, {BAR_COLUMNS} FROM ({VENDOR_BARS})"

VALIDATE_BARS = f"SELECT ingest_id, row_no, rule, ticker, date FROM ({VENDOR_BARS}), {VALIDATION_RULES} WHERE is_broken"

CHECK_UNIQUE_KEY = f"""
SELECT ticker, date, count(*) AS n_rows, count(DISTINCT ingest_id) AS n_downloads,
    count(DISTINCT (open, high, low, close, volume)) AS n_versions
FROM ({ROUNDED_ROWS}) WHERE date IS NOT NULL GROUP BY ticker, date HAVING count(*) > 1
"""

CHECK_MONOTONIC_TIME = """
WITH steps AS (
    SELECT *, date - lag(date) OVER (PARTITION BY ingest_id, date IS NULL ORDER BY row_no) AS step
    FROM (SELECT DISTINCT ingest_id, row_no, date FROM vendor_bars)
)
SELECT ingest_id, count(*) AS n_rows, count(*) - count(date) AS n_undated,
    count(*) FILTER (step < 0) AS n_backward, count(*) FILTER (step = 0) AS n_same_day,
    min(row_no) FILTER (step <= 0) AS first_bad_row_no, count(*) FILTER (step <= 0) = 0 AS is_monotonic
FROM steps GROUP BY ingest_id
"""

CHECK_OHLC_RANGE = """
SELECT ticker, date, field, price, low, high, price - least(greatest(price, low), high) AS excess
FROM raw_prices, LATERAL (VALUES ('open', open), ('close', close)) fields(field, price)
WHERE price NOT BETWEEN low AND high
"""

IGNORED_CORRECTIONS = f"""
SELECT ticker, date, {_CONFLICT_KIND} AS kind, ingest_id, s.close AS stored_close, v.close AS vendor_close,
    s.volume AS stored_volume, v.volume AS vendor_volume
FROM raw_prices s JOIN ({LATEST_VALID_BARS}) v USING (ticker, date) WHERE {_VALUES_DIFFER}
"""

VENDOR_DISAGREEMENTS = f"""
WITH documented AS (
    FROM ({SOURCE_VENDOR_JSON}) WHERE {IS_VALID} QUALIFY document_id = max(document_id) OVER (PARTITION BY ticker, date)
)
SELECT ticker, date, {_CONFLICT_KIND} AS kind, ingest_id, document_id, s.close AS first_close, v.close AS second_close
FROM ({LATEST_VALID_BARS}) s JOIN documented v USING (ticker, date) WHERE {_VALUES_DIFFER}
"""

SWAPPED_OPEN_CLOSE = """
SELECT b.ticker, count(*) AS n_steps, avg(abs(ln(b.open) - ln(a.close))) AS stored_gap,
    avg(abs(ln(b.close) - ln(a.open))) AS swapped_gap
FROM raw_prices b ASOF JOIN raw_prices a ON a.ticker = b.ticker AND b.date > a.date
GROUP BY b.ticker HAVING n_steps >= 20 AND swapped_gap < stored_gap / 2
"""

SUSPECTED_SPLITS = """
WITH around AS (
    SELECT ticker, date, close, lag(close) OVER w AS close_before,
        (open::DECIMAL(30, 4) * 10000)::HUGEINT AS new, (close_before::DECIMAL(30, 4) * 10000)::HUGEINT AS old,
        list((close::DECIMAL(30, 4) * 10000)::HUGEINT) OVER (w ROWS BETWEEN 5 PRECEDING AND 4 FOLLOWING) AS closes
    FROM raw_prices WINDOW w AS (PARTITION BY ticker ORDER BY date)
),
sides AS (
    SELECT *, list_sort(closes[:5])[3] AS earlier, list_sort(closes[6:])[3] AS later FROM around WHERE len(closes) = 10
),
guesses AS (
    SELECT *, (2 * larger + smaller) // (2 * smaller) AS factor
    FROM sides, LATERAL (VALUES ('split', old, new, earlier, later), ('reverse_split', new, old, later, earlier))
        ways(kind, larger, smaller, high_side, low_side)
)
SELECT ticker, date, kind, factor::BIGINT AS factor, close_before, close FROM guesses
WHERE larger - smaller >= 10 AND factor >= 2 AND 10 * larger BETWEEN 9 * factor * smaller AND 11 * factor * smaller
    AND 4 * high_side BETWEEN 3 * factor * low_side AND 5 * factor * low_side
"""

CLEAN_TABLE_AUDIT = f"""
WITH days AS (
    SELECT ticker, date,
        CASE WHEN c.close IS NULL THEN 'missing' WHEN e.close IS NULL THEN 'orphaned'
            WHEN (c.open, c.high, c.low, c.close, c.volume) = (e.open, e.high, e.low, e.close, e.volume) THEN 'current'
            ELSE 'stale' END AS state
    FROM ({forward_fill_sql()}) e FULL JOIN clean_prices c USING (ticker, date)
)
SELECT ticker, count(*) FILTER (state = 'current') AS n_current, count(*) FILTER (state = 'stale') AS n_stale,
    count(*) FILTER (state = 'missing') AS n_missing, count(*) FILTER (state = 'orphaned') AS n_orphaned,
    min(date) FILTER (state IN ('stale', 'missing')) AS first_wrong_date
FROM days GROUP BY ticker
"""
