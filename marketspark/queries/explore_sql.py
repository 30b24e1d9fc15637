"""DuckDB reference SQL for the exploration queries."""

from marketspark.queries.common_sql import BAR_COLUMNS

CATALOG_INVENTORY = """
SELECT table_name, n_rows, n_rows = 0 AS is_empty, (count(*) OVER ())::INT AS n_tables
FROM (
    SELECT 'raw_prices' AS table_name, count(*) AS n_rows FROM raw_prices
    UNION ALL SELECT 'clean_prices', count(*) FROM clean_prices
    UNION ALL SELECT 'features', 0
)
"""

DISTINCT_TICKERS = """
SELECT 'raw_prices' AS table_name, ticker FROM raw_prices UNION SELECT 'clean_prices', ticker FROM clean_prices
"""

COUNT_TICKERS = """
SELECT 'raw_prices' AS table_name, count(DISTINCT ticker) AS n_tickers FROM raw_prices
UNION ALL SELECT 'clean_prices', count(DISTINCT ticker) FROM clean_prices
"""

SORTED_TICKERS = f"""
SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY ticker) AS sort_position,
    count(*) OVER (PARTITION BY table_name) AS n_tickers
FROM ({DISTINCT_TICKERS})
"""

LOOKBACK_FILTER = f"SELECT {BAR_COLUMNS} FROM raw_prices WHERE date BETWEEN '2020-06-10' AND '2025-06-10'"

FILTER_BY_TICKER = f"{LOOKBACK_FILTER} AND ticker = 'CVTJTP'"

SQL_TABLE_SCAN = f"SELECT {BAR_COLUMNS} FROM raw_prices"
