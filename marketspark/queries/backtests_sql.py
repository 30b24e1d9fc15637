"""DuckDB reference SQL for the backtest queries."""

from marketspark.queries.regimes_sql import MARKOV_REGIMES


def _signals_sql(fast: int, slow: int) -> str:
    return f"""
    SELECT ticker, date, close, lead(close) OVER w AS next_close,
        CASE WHEN count(*) OVER fast = {fast} THEN avg(close) OVER fast END AS fast_mean,
        CASE WHEN count(*) OVER slow = {slow} THEN avg(close) OVER slow END AS slow_mean,
        count(*) OVER slow = {slow} AND sum(close) OVER fast * {slow} > sum(close) OVER slow * {fast} AS is_long
    FROM raw_prices
    WINDOW w AS (PARTITION BY ticker ORDER BY date),
        fast AS (PARTITION BY ticker ORDER BY date ROWS {fast - 1} PRECEDING),
        slow AS (PARTITION BY ticker ORDER BY date ROWS {slow - 1} PRECEDING)
    """


_HIT_AGGREGATES = """count(next_close) FILTER (is_long) AS n_long, count(*) FILTER (is_long AND next_close > close) AS n_hits,
    n_hits / nullif(n_long, 0) AS hit_rate"""


def _performance_sql(fast: int, slow: int) -> str:
    return f"""
    WITH equity AS (
        SELECT *, product(coalesce(CASE WHEN is_long THEN next_close::DOUBLE / close::DOUBLE END, 1))
            OVER (PARTITION BY ticker ORDER BY date) AS equity
        FROM ({_signals_sql(fast, slow)})
    ),
    peaks AS (
        SELECT *, greatest(1, max(equity) OVER w) AS peak, max(close) OVER w AS peak_close
        FROM equity WINDOW w AS (PARTITION BY ticker ORDER BY date)
    )
    SELECT ticker, {fast} AS fast, {slow} AS slow, {_HIT_AGGREGATES}, arg_max(equity, date) AS final_equity,
        min(equity / peak - 1) AS max_drawdown, min(close::DOUBLE / peak_close::DOUBLE - 1) AS hold_max_drawdown
    FROM peaks GROUP BY ticker
    """


MA_CROSSOVER = f"""
SELECT *,
    CASE lag(position) OVER (PARTITION BY ticker ORDER BY date) || '>' || position
        WHEN 'flat>long' THEN 'up' WHEN 'long>flat' THEN 'down' END AS crossing
FROM (
    SELECT ticker, date, fast_mean, slow_mean,
        CASE WHEN is_long THEN 'long' WHEN slow_mean IS NOT NULL THEN 'flat' END AS position
    FROM ({_signals_sql(5, 20)})
)
"""

HIT_RATE = f"SELECT ticker, year(date)::INT AS year, {_HIT_AGGREGATES} FROM ({_signals_sql(5, 20)}) GROUP BY 1, 2"

DRAWDOWN = f"SELECT ticker, final_equity, max_drawdown, hold_max_drawdown FROM ({_performance_sql(5, 20)})"

BACKTEST_RESULTS = f"""
SELECT run_id, ticker, fast, slow, n_long, hit_rate, final_equity, max_drawdown
FROM (
    SELECT 'a' AS run_id, * FROM ({_performance_sql(5, 20)})
    UNION ALL SELECT 'b', * FROM ({_performance_sql(10, 50)})
    UNION ALL SELECT 'c', * FROM ({_performance_sql(50, 200)})
)
"""

REGIME_PORTFOLIO_BACKTEST = f"""
WITH returns AS (
    SELECT date, close::DOUBLE / (lag(close) OVER w)::DOUBLE - 1 AS gain, lag(p_bull > p_bear) OVER w AS is_held
    FROM raw_prices LEFT JOIN ({MARKOV_REGIMES}) USING (ticker, date) WINDOW w AS (PARTITION BY ticker ORDER BY date)
),
days AS (
    SELECT date, count(*) AS n_returns, count(*) FILTER (is_held) AS n_held,
        coalesce(sum(gain) FILTER (is_held), 0) / n_returns AS portfolio_return, avg(gain) AS benchmark_return
    FROM returns WHERE gain NOTNULL GROUP BY date
),
compounded AS (
    SELECT *, product(1 + portfolio_return) OVER (ORDER BY date) AS equity,
        product(1 + benchmark_return) OVER (ORDER BY date) AS benchmark_equity
    FROM days
)
SELECT *, equity / greatest(max(equity) OVER (ORDER BY date), 1) - 1 AS drawdown FROM compounded
"""
