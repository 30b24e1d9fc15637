"""DuckDB reference SQL for the feature queries."""

from marketspark.queries.common_sql import (
    REQUESTS,
    VENDOR_BARS,
    bar_features_sql,
    insert_ignore_raw_sql,
    first_valid_bars_sql,
)


def _audit_values_sql(bars_sql: str) -> str:
    return f"""
    SELECT ticker, date, feature, value
    FROM (SELECT *, lead(return_1d) OVER (PARTITION BY ticker ORDER BY date) AS next_return FROM ({bar_features_sql(bars_sql)})),
    LATERAL (VALUES
        ('return_5d', return_5d), ('volatility_20d', volatility_20d), ('momentum_14d', momentum_14d::DOUBLE),
        ('next_return_1d', next_return)
    ) audited(feature, value)
    """


ROLLING_RETURNS = (
    f"SELECT ticker, date, return_1d, return_5d FROM ({bar_features_sql()})"
)

ROLLING_VOLATILITY = f"SELECT ticker, date, volatility_20d FROM ({bar_features_sql()})"

MOMENTUM = f"SELECT ticker, date, momentum_14d FROM ({bar_features_sql()})"

FEATURE_TABLE = f"""
SELECT ticker, date, 'f1' AS feature_version, return_1d, return_5d, volatility_20d, momentum_14d FROM ({bar_features_sql()})
"""

INCREMENTAL_FEATURES = f"""
WITH bars AS (
    SELECT b.*, r.close IS NULL AS is_new
    FROM ({insert_ignore_raw_sql(first_valid_bars_sql(VENDOR_BARS))}) b LEFT JOIN raw_prices r USING (ticker, date)
)
SELECT ticker, date, is_new, return_5d, volatility_20d, momentum_14d FROM ({bar_features_sql("FROM bars")})
QUALIFY bool_or(is_new) OVER (PARTITION BY ticker ORDER BY date ROWS 20 PRECEDING)
"""

LOOKAHEAD_AUDIT = f"""
WITH compared AS (
    SELECT feature, ticker, date,
        (a.value IS NULL) <> (b.value IS NULL) OR coalesce(abs(a.value - b.value) > 1e-9, false) AS changed
    FROM ({_audit_values_sql("FROM raw_prices")}) a
    JOIN ({_audit_values_sql("FROM raw_prices WHERE date <= '2024-07-01'")}) b USING (feature, ticker, date)
)
SELECT feature, ticker, count(*) AS rows_compared, count(*) FILTER (changed) AS rows_changed,
    min(date) FILTER (changed) AS first_changed
FROM compared GROUP BY feature, ticker
"""

TIME_SPLIT = """
SELECT ticker, date, close, lead(date, 5) OVER (PARTITION BY ticker ORDER BY date) AS label_date,
    CASE WHEN date >= '2024-07-01' THEN 'test' ELSE 'train' END AS split
FROM raw_prices QUALIFY date >= '2024-07-01' OR label_date < '2024-07-01'
"""

POINT_IN_TIME_FEATURES = f"""
SELECT request_no, r.ticker, f.date AS feature_date, return_5d, volatility_20d, momentum_14d
FROM ({REQUESTS}) r ASOF LEFT JOIN ({bar_features_sql()}) f ON r.ticker = f.ticker AND received_at::DATE > f.date
"""
