"""DuckDB SQL for the expected results of the calendar and transform queries."""

from marketspark.queries.common_sql import (
    BAR_COLUMNS,
    VENDOR_BARS,
    calendar_sql,
    bar_features_sql,
    forward_fill_sql,
    insert_ignore_raw_sql,
    first_valid_bars_sql,
)
from marketspark.queries.quality_sql import SUSPECTED_SPLITS

FORWARD_FILL = f"SELECT {BAR_COLUMNS} FROM ({forward_fill_sql()})"

TRANSFORM_PRICES = f"{FORWARD_FILL} UNION ALL FROM clean_prices ANTI JOIN ({calendar_sql()}) USING (ticker, date)"

TRANSFORM_RECEIPT = f"""
WITH totals AS (
    SELECT count(*) AS upserted, count(close) AS held FROM ({calendar_sql()}) LEFT JOIN clean_prices USING (ticker, date)
)
SELECT run_no, 'success' AS status, upserted AS rows_upserted, upserted - updated AS rows_inserted,
    updated AS rows_updated, (SELECT count(*) FROM ({TRANSFORM_PRICES})) AS rows_stored
FROM totals, LATERAL (VALUES (1, held), (2, upserted)) runs(run_no, updated)
"""

FORWARD_FILL_CAPPED = f"""
SELECT {BAR_COLUMNS}, date <> source_date AS is_filled, source_date FROM ({forward_fill_sql()})
QUALIFY date = source_date OR count(*) OVER (PARTITION BY ticker, source_date) - 1 <= 30
"""

DAILY_CALENDAR = f"""
SELECT {BAR_COLUMNS}, count(close) OVER (PARTITION BY ticker ORDER BY date) AS grp
FROM ({calendar_sql()}) LEFT JOIN raw_prices USING (ticker, date)
"""

FIRST_VALUE_FILL = FORWARD_FILL

UPSERT = "FROM raw_prices UNION ALL FROM clean_prices ANTI JOIN raw_prices USING (ticker, date)"

TICKER_DATE_LIMITS = """
SELECT ticker, min(date) AS min_date, max(date) AS max_date, count(*) AS n_bars,
    max_date - min_date + 1 AS calendar_days, calendar_days - n_bars AS missing_days,
    (SELECT max(date) FROM raw_prices) - max_date AS days_behind
FROM raw_prices GROUP BY ticker
"""

GAP_REPORT = f"""
WITH gaps AS (
    SELECT ticker, min(date) AS gap_start, max(date) AS gap_end, count(*)::INT AS missing_days,
        (count(*) FILTER (isodow(date) <= 5))::INT AS missing_weekdays, any_value(close) AS close_before
    FROM ({forward_fill_sql()}) WHERE date <> source_date GROUP BY ticker, source_date
)
SELECT g.*, b.close AS close_after
FROM gaps g JOIN raw_prices b ON b.ticker = g.ticker AND b.date = gap_end + 1 WHERE missing_weekdays > 0
"""

TRADING_CALENDAR = f"""
WITH listings AS (
    SELECT date, count(*) AS listed, count(close) AS present FROM ({DAILY_CALENDAR}) GROUP BY date
),
days AS (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM raw_prices)
SELECT date,
    CASE WHEN isodow(date) > 5 THEN 'weekend' WHEN listed IS NULL THEN 'unknown'
        WHEN present >= listed / 2 THEN 'trading' ELSE 'holiday' END AS day_kind,
    coalesce(listed, 0) AS n_listed, coalesce(present, 0) AS n_bars,
    CASE day_kind WHEN 'trading' THEN listed - present ELSE 0 END AS n_missing
FROM days LEFT JOIN listings USING (date)
"""

SPLIT_ADJUSTED_PRICES = f"""
WITH factors AS (
    SELECT b.ticker, b.date, coalesce(product(CASE kind WHEN 'split' THEN 1 / factor ELSE factor END), 1) AS adjustment
    FROM raw_prices b LEFT JOIN ({SUSPECTED_SPLITS}) s ON b.ticker = s.ticker AND s.date > b.date GROUP BY ALL
)
SELECT ticker, date, adjustment, open * adjustment AS open, high * adjustment AS high, low * adjustment AS low,
    close * adjustment AS close, volume / adjustment AS volume
FROM raw_prices JOIN factors USING (ticker, date)
"""

BACKFILL = f"""
WITH in_range AS (SELECT * FROM ({VENDOR_BARS}) WHERE date BETWEEN '2020-07-01' AND '2025-06-30'),
bars AS ({first_valid_bars_sql("FROM in_range")})
SELECT ticker, date, d.close, d.volume, date <> source_date AS is_filled, return_5d, volatility_20d, momentum_14d
FROM ({forward_fill_sql("FROM bars")}) d LEFT JOIN ({bar_features_sql("FROM bars")}) USING (ticker, date)
"""

INCREMENTAL_UPDATE = f"""
WITH bars AS ({insert_ignore_raw_sql(first_valid_bars_sql(VENDOR_BARS))}),
changed AS (SELECT {BAR_COLUMNS} FROM ({forward_fill_sql("FROM bars")}) EXCEPT {FORWARD_FILL})
SELECT c.*, CASE WHEN earlier.date IS NULL THEN 'insert' ELSE 'update' END AS change
FROM changed c LEFT JOIN ({calendar_sql()}) earlier ON c.ticker = earlier.ticker AND c.date = earlier.date
"""
