"""DuckDB SQL equivalents of the model version lifecycle queries."""

from marketspark.queries.common_sql import (
    REQUESTS,
    bar_features_sql,
    linear_probabilities_sql,
)
from marketspark.queries.regimes_sql import labelled_bars_sql

POOLED_MARKOV_LOG_LOSS = f"""
WITH moves AS (SELECT * FROM ({labelled_bars_sql()}) WHERE actual NOTNULL),
pairs AS (SELECT regime, actual, count(*) AS n FROM moves WHERE label_date < '2024-07-01' GROUP BY ALL),
starts AS (SELECT regime, sum(n) AS total FROM pairs GROUP BY regime)
SELECT avg(-ln((coalesce(n, 0) + 1) / (coalesce(total, 0) + 3))) AS log_loss
FROM moves LEFT JOIN pairs USING (regime, actual) LEFT JOIN starts USING (regime) WHERE date >= '2024-07-01'
"""

RESOLVE_MODEL_VERSION = f"""
WITH changes AS (
    SELECT activated_at, arg_max(model_version, activation_id) AS active FROM model_activations GROUP BY activated_at
),
resolved AS (
    SELECT request_no, coalesce(r.model_version, active, 'v0.1.0') AS model_version,
        CASE WHEN r.model_version NOTNULL THEN 'explicit' WHEN active NOTNULL THEN 'active' ELSE 'default' END
            AS resolved_by
    FROM ({REQUESTS}) r ASOF LEFT JOIN changes ON received_at >= activated_at
)
SELECT resolved.*, model_name NOTNULL AS is_registered, model_name, feature_version, train_start, train_end
FROM resolved LEFT JOIN model_registry USING (model_version)
"""

_LATEST_ACTIVATION_CLAUSE = "ORDER BY activated_at DESC, activation_id DESC LIMIT 1"

ROLLBACK_ACTIVE_MODEL = f"""
WITH latest AS (FROM model_activations {_LATEST_ACTIVATION_CLAUSE}),
target AS (
    FROM model_activations SEMI JOIN model_registry USING (model_version)
    WHERE model_version <> (SELECT model_version FROM latest) {_LATEST_ACTIVATION_CLAUSE}
),
periods AS (
    SELECT (row_number() OVER w)::INT AS activation_no, model_version, activated_at AS valid_from,
        lead(activated_at) OVER w AS valid_to
    FROM (
        SELECT activation_id, activated_at, model_version FROM model_activations
        UNION ALL SELECT NULL, latest.activated_at + INTERVAL 1 SECOND, target.model_version FROM latest, target
    )
    WINDOW w AS (ORDER BY activated_at, activation_id)
)
SELECT p.*, count(DISTINCT request_no) AS n_requests
FROM periods p LEFT JOIN (FROM api_requests WHERE model_version IS NULL) r
    ON received_at >= valid_from AND received_at < coalesce(valid_to, 'infinity')
GROUP BY ALL
"""

BATCH_SCORING = f"""
WITH active AS (FROM (FROM model_activations {_LATEST_ACTIVATION_CLAUSE}) JOIN model_registry USING (model_version)),
features AS ({bar_features_sql()})
SELECT ticker, date, model_version, p_bull, p_bear, p_sideways
FROM ({linear_probabilities_sql("FROM features, active")}) WHERE p_bull NOTNULL
"""
