"""DuckDB SQL equivalents of the monitoring queries."""

from marketspark.queries.common_sql import PREDICTIONS, REGIME_NAMES, bar_features_sql

_ACTIVE_PREDICTIONS = f"FROM ({PREDICTIONS}) WHERE slot = 'active'"

_OUTCOMES = f"""
SELECT p.*, b.regime AS actual
FROM ({PREDICTIONS}) p ASOF JOIN ({bar_features_sql()}) b ON p.ticker = b.ticker AND day <= b.date
"""


def _abs_zscore_sql(feature: str) -> str:
    window_values = f"list({feature}::DOUBLE) OVER w"
    return f"""CASE WHEN list_stddev_samp({window_values}) < 1e-9 THEN 0
        ELSE round(abs({feature} - list_avg({window_values})) / list_stddev_samp({window_values}), 6) END"""


FEATURE_VALUES = f"""
SELECT date, feature, value, edges
FROM ({bar_features_sql()}), LATERAL (VALUES
    ('return_5d', return_5d, [-0.05, -0.02, 0, 0.02, 0.05]::DOUBLE[]),
    ('volatility_20d', volatility_20d, [0.005, 0.01, 0.02, 0.03, 0.05]::DOUBLE[]),
    ('momentum_14d', momentum_14d::DOUBLE, [-5, -1, 0, 1, 5]::DOUBLE[])
) features(feature, value, edges)
WHERE bar_no > 20
"""

DECISION_OUTPUTS = f"""
WITH rankings AS (
    SELECT ticker, date, bar_no, list_sort([
        (-{_abs_zscore_sql("return_5d")}, 1, 'return_5d'),
        (-{_abs_zscore_sql("volatility_20d")}, 2, 'volatility_20d'),
        (-{_abs_zscore_sql("momentum_14d")}, 3, 'momentum_14d')
    ]) AS ranking
    FROM ({bar_features_sql()}) WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS 59 PRECEDING)
)
SELECT decision_id, p.ticker, confidence,
    CASE WHEN p_bear < 0.15 THEN 'low' WHEN p_bear < 0.40 THEN 'moderate' ELSE 'high' END AS risk_signal,
    CASE WHEN bar_no >= 80 THEN array_to_string([entry[3] FOR entry IN ranking], ',') END AS top_features
FROM ({_ACTIVE_PREDICTIONS}) p ASOF LEFT JOIN rankings r ON p.ticker = r.ticker AND day > r.date
"""

CALIBRATION = f"""
SELECT model_version, regime, least(floor(10 * p), 9)::INT AS bin, count(*) AS n, avg(p) AS mean_probability,
    avg((actual = regime)::INT) AS observed_rate, avg((p - (actual = regime)::INT) ** 2) AS brier
FROM ({_OUTCOMES}), LATERAL (VALUES ('bull', p_bull), ('bear', p_bear), ('sideways', p_sideways)) given(regime, p)
WHERE actual NOTNULL GROUP BY 1, 2, 3
"""

REGIME_ACCURACY = f"""
SELECT model_version, actual, predicted, count(*) AS n, any_value(accuracy) AS accuracy
FROM (SELECT *, avg((actual = predicted)::INT) OVER (PARTITION BY model_version) AS accuracy FROM ({_OUTCOMES}))
WHERE actual NOTNULL GROUP BY 1, 2, 3
"""

TRAINING_OVERLAP_AUDIT = """
SELECT model_version, slot, count(*) AS n_predictions, min(day) AS first_served, max(day) AS last_served, train_end,
    CASE WHEN train_end NOTNULL THEN count(*) FILTER (day <= train_end) END AS n_overlapping,
    CASE WHEN train_end IS NULL THEN 'unknown' WHEN min(day) <= train_end THEN 'overlap' ELSE 'separate' END AS verdict
FROM (SELECT DISTINCT decision_id, slot, model_version, served_at::DATE AS day FROM served_predictions)
LEFT JOIN model_registry USING (model_version) GROUP BY model_version, slot, train_end
"""

SHADOW_COMPARISON = f"""
SELECT active_version, shadow_version, count(*) AS n_pairs, avg(agree::INT) AS agreement_rate, avg(gap) AS mean_gap,
    max(gap) AS max_gap
FROM (
    SELECT a.model_version AS active_version, s.model_version AS shadow_version, a.predicted = s.predicted AS agree,
        (abs(a.p_bull - s.p_bull) + abs(a.p_bear - s.p_bear) + abs(a.p_sideways - s.p_sideways)) / 3 AS gap
    FROM ({_ACTIVE_PREDICTIONS}) a JOIN ({PREDICTIONS}) s ON a.decision_id = s.decision_id AND s.slot = 'shadow'
)
GROUP BY 1, 2
"""

PREDICTION_DISTRIBUTION = f"""
SELECT day, model_version, predicted AS regime, count(*) AS n,
    count(*) / sum(count(*)) OVER (PARTITION BY day, model_version) AS share, avg(confidence) AS mean_confidence
FROM ({_ACTIVE_PREDICTIONS}) GROUP BY day, model_version, predicted
"""

REGIME_DRIFT = f"""
WITH marked AS (FROM ({_ACTIVE_PREDICTIONS}), {REGIME_NAMES} regimes(regime)),
weeks AS (
    SELECT date_trunc('week', day)::DATE AS week_start, regime, count(*) AS n_current,
        (count(*) FILTER (predicted = regime) + 1) / (count(*) + 3) AS p
    FROM marked WHERE day >= '2025-03-03' GROUP BY 1, 2
),
baseline AS (
    SELECT regime, count(*) FILTER (day < '2025-03-03') AS n_baseline,
        (count(*) FILTER (day < '2025-03-03' AND predicted = regime) + 1) / (n_baseline + 3) AS q
    FROM marked GROUP BY regime
)
SELECT week_start, n_baseline, n_current, sum((p - q) * ln(p / q)) AS psi
FROM weeks JOIN baseline USING (regime) GROUP BY 1, 2, 3
"""

FEATURE_DRIFT = f"""
WITH marked AS (
    SELECT date, feature, bin, bin = len(list_filter(edges, lambda edge: round(value, 9) >= edge)) AS is_inside
    FROM ({FEATURE_VALUES}), range(6) bins(bin)
),
months AS (
    SELECT feature, date_trunc('month', date)::DATE AS month_start, bin, count(*) AS n_current,
        (count(*) FILTER (is_inside) + 1) / (count(*) + 6) AS p
    FROM marked WHERE date >= '2024-07-01' GROUP BY 1, 2, 3
),
baseline AS (
    SELECT feature, bin, count(*) FILTER (date < '2024-07-01') AS n_baseline,
        (count(*) FILTER (date < '2024-07-01' AND is_inside) + 1) / (n_baseline + 6) AS q
    FROM marked GROUP BY 1, 2
)
SELECT feature, month_start, n_baseline, n_current, sum((p - q) * ln(p / q)) AS psi
FROM months JOIN baseline USING (feature, bin) GROUP BY 1, 2, 3, 4
"""
