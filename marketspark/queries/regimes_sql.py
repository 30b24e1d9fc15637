"""DuckDB SQL equivalents of the Markov queries and the labelled examples for the supervised models."""

from marketspark.queries.common_sql import (
    PREDICTED_REGIME,
    REGIME_NAMES,
    bar_features_sql,
)
from marketspark.queries.ingest_sql import UPSERT_CORRECTIONS


def labelled_bars_sql(bars_sql: str = "FROM raw_prices") -> str:
    """Build SQL for bars with a regime, adding the next bar's regime as ``actual`` and its date as ``label_date``."""
    return f"""
    SELECT *, lead(regime) OVER w AS actual, lead(date) OVER w AS label_date
    FROM ({bar_features_sql(bars_sql)}) WHERE regime IS NOT NULL WINDOW w AS (PARTITION BY ticker ORDER BY date)
    """


def transition_table_sql(bars_sql: str = "FROM raw_prices") -> str:
    """Build SQL for transition counts and smoothed probabilities, with nine rows per ticker that has a regime."""
    return f"""
    SELECT ticker, from_regime, to_regime,
        count(*) FILTER (regime = from_regime AND actual = to_regime) AS n_transitions,
        (n_transitions + 1) / (count(actual) FILTER (regime = from_regime) + 3) AS probability, max(date) AS train_end
    FROM ({labelled_bars_sql(bars_sql)}), {REGIME_NAMES} starts(from_regime), {REGIME_NAMES} ends(to_regime)
    GROUP BY ticker, from_regime, to_regime
    """


_SMOOTHED_PROBABILITIES = """(count(*) FILTER (t.actual = 'bull') + 1) / (count(t.actual) + 3) AS p_bull,
    (count(*) FILTER (t.actual = 'bear') + 1) / (count(t.actual) + 3) AS p_bear,
    (count(*) FILTER (t.actual = 'sideways') + 1) / (count(t.actual) + 3) AS p_sideways"""

LABELLED_EXAMPLES = f"SELECT ticker, date, actual, label_date FROM ({labelled_bars_sql()}) WHERE bar_no > 20 AND actual NOTNULL"

MARKOV_REGIMES = f"""
WITH bars AS ({labelled_bars_sql()})
SELECT b.ticker, b.date, b.regime, count(t.actual) AS n_transitions, {_SMOOTHED_PROBABILITIES}
FROM bars b LEFT JOIN bars t ON t.ticker = b.ticker AND t.regime = b.regime AND t.label_date <= b.date
GROUP BY b.ticker, b.date, b.regime
"""

WALK_FORWARD = f"""
WITH examples AS (SELECT *, date_trunc('quarter', date)::DATE AS fold_start FROM ({labelled_bars_sql()}) WHERE actual NOTNULL),
scored AS (
    SELECT b.ticker, b.date, b.fold_start, b.regime, count(t.actual) AS n_train, {_SMOOTHED_PROBABILITIES}, b.actual
    FROM examples b LEFT JOIN examples t ON t.ticker = b.ticker AND t.regime = b.regime AND t.label_date < b.fold_start
    GROUP BY b.ticker, b.date, b.fold_start, b.regime, b.actual
)
SELECT * EXCLUDE (actual), {PREDICTED_REGIME} AS predicted, actual FROM scored
"""

WALK_FORWARD_METRICS = f"""
SELECT fold_start, count(*) AS n_test, avg((predicted = actual)::INT) AS accuracy,
    avg(p_bull ** 2 + p_bear ** 2 + p_sideways ** 2 - 2 * p_actual + 1) AS brier, avg(-ln(p_actual)) AS log_loss
FROM (
    SELECT *, CASE actual WHEN 'bull' THEN p_bull WHEN 'bear' THEN p_bear ELSE p_sideways END AS p_actual
    FROM ({WALK_FORWARD})
)
GROUP BY fold_start
"""

TRAIN_MARKOV_MODEL = f"""
SELECT 'v2.0.0' AS model_version, * EXCLUDE (train_end)
FROM ({transition_table_sql("FROM raw_prices WHERE date < '2024-07-01'")})
"""

MARKOV_FORECAST = f"""
WITH RECURSIVE model AS MATERIALIZED ({transition_table_sql()}),
latest AS (SELECT ticker, arg_max(regime, date) AS last_regime FROM ({labelled_bars_sql()}) GROUP BY ticker),
walk(ticker, step, regime, p) AS (
    SELECT ticker, 0, last_regime, 1::DOUBLE FROM latest
    UNION ALL
    SELECT w.ticker, step + 1, to_regime, sum(p * probability)
    FROM walk w JOIN model m ON m.ticker = w.ticker AND from_regime = regime WHERE step < 20 GROUP BY 1, 2, 3
),
squares(ticker, step, from_regime, to_regime, p) AS (
    SELECT ticker, 0, from_regime, to_regime, probability FROM model
    UNION ALL
    SELECT a.ticker, a.step + 1, a.from_regime, b.to_regime, sum(a.p * b.p)
    FROM squares a JOIN squares b ON a.ticker = b.ticker AND a.to_regime = b.from_regime
    WHERE a.step < 18 GROUP BY 1, 2, 3, 4
)
SELECT w.ticker, regime, last_regime, max(w.p) FILTER (w.step = 1) AS p_1, max(w.p) FILTER (w.step = 5) AS p_5,
    max(w.p) FILTER (w.step = 20) AS p_20, any_value(s.p) AS p_long_run
FROM walk w JOIN latest USING (ticker)
JOIN squares s ON s.ticker = w.ticker AND s.step = 18 AND from_regime = last_regime AND to_regime = regime
GROUP BY w.ticker, regime, last_regime
"""

RETRAIN_FROM_SNAPSHOT = f"""
SELECT 's1' AS data_snapshot, * EXCLUDE (train_end) FROM ({transition_table_sql()})
UNION ALL SELECT 's2', * EXCLUDE (train_end) FROM ({transition_table_sql(UPSERT_CORRECTIONS)})
"""
