"""The store: a root directory containing every table that the jobs maintain."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from marketspark import schemas
from marketspark.schemas import BAR_KEY, VENDOR_ROW_KEY
from marketspark.sources.keyed_table import KeyedTable

_FEATURES_SCHEMA = "return_5d DOUBLE, volatility_20d DOUBLE, momentum_14d DECIMAL(13,4)"
_PROBABILITIES_SCHEMA = "p_bull DOUBLE, p_bear DOUBLE, p_sideways DOUBLE"

# Clustering by year and then by ticker keeps both daily inserts and single-ticker lookups efficient.
_CLUSTER_BY_YEAR = {"cluster_by": "year(date)", "series_column": "ticker"}


class Store:
    """Catalog of the tables under ``root``, on any file system Spark can write to. Tables are created on first write."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.logs_path = f"{self.root}/logs"
        self.json_responses_path = f"{self.root}/responses_json"
        self.tables: dict[str, KeyedTable] = {}
        self._declare_price_tables()
        self._declare_market_tables()
        self._declare_ingest_tables()
        self._declare_model_tables()
        self._declare_serving_tables()
        self._declare_monitoring_tables()

    def table(self, name: str) -> KeyedTable:
        """Return the table with the given name."""
        if name not in self.tables:
            raise ValueError(
                f"Unknown table {name}; a store has {', '.join(self.tables)}"
            )
        return self.tables[name]

    def contents(self) -> dict[str, DataFrame]:
        """Return the current contents of each existing table, keyed by table name."""
        return {
            name: table.read() for name, table in self.tables.items() if table.exists()
        }

    def snapshot(self, name: str) -> KeyedTable:
        """Return the table for the named snapshot of the raw prices. The snapshot may not exist yet."""
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name, re.ASCII):
            raise ValueError(
                f"A snapshot's name may hold only letters, digits, '_', '.' and '-', got {name!r}"
            )
        return KeyedTable(
            self.spark, f"{self.root}/snapshots/{name}", schemas.BARS_SCHEMA, BAR_KEY
        )

    def checkpoint_path(self, job_name: str) -> str:
        """Return a streaming job's checkpoint location. It is stored with the tables because they must stay in sync."""
        return f"{self.root}/checkpoints/{job_name}"

    def _declare(
        self, name: str, keys: tuple[str, ...], schema: str, **options: object
    ) -> KeyedTable:
        self.tables[name] = KeyedTable(
            self.spark, f"{self.root}/{name}", schema, keys, **options
        )
        return self.tables[name]

    def _declare_price_tables(self) -> None:
        origin_schema = "ingest_id BIGINT, row_no BIGINT, document_id BIGINT"
        features_schema = f"ticker STRING, date DATE, feature_version STRING, return_1d DOUBLE, {_FEATURES_SCHEMA}"
        self.raw_prices = self._declare(
            "raw_prices",
            BAR_KEY,
            schemas.BARS_SCHEMA,
            origin_schema=origin_schema,
            searchable=True,
            **_CLUSTER_BY_YEAR,
        )
        self.tickers = self._declare(
            "tickers", ("ticker",), "ticker STRING", origin_schema="ingest_id BIGINT"
        )
        self.recent_bars = self._declare(
            "recent_bars",
            ("ticker",),
            "ticker STRING, first_date DATE, bars ARRAY<STRUCT<date: DATE, open: DECIMAL(12,4), high: DECIMAL(12,4), "
            "low: DECIMAL(12,4), close: DECIMAL(12,4), volume: BIGINT>>",
        )
        self.clean_prices = self._declare(
            "clean_prices", BAR_KEY, schemas.BARS_SCHEMA, **_CLUSTER_BY_YEAR
        )
        self.features = self._declare(
            "features", BAR_KEY, features_schema, **_CLUSTER_BY_YEAR
        )
        self.counted_bars = self._declare(
            "counted_bars",
            BAR_KEY,
            "ticker STRING, date DATE, close DECIMAL(12,4), batch_id BIGINT",
            searchable=True,
            **_CLUSTER_BY_YEAR,
        )
        self.latest_features = self._declare(
            "latest_features",
            ("ticker",),
            f"ticker STRING, n_bars BIGINT, date DATE, close DECIMAL(12,4), {_FEATURES_SCHEMA}",
            origin_schema="recent_bars ARRAY<STRUCT<date: DATE, close: DECIMAL(12,4)>>, batch_id BIGINT",
        )
        self.lookahead_violations = self._declare(
            "lookahead_violations",
            ("feature", *BAR_KEY),
            "feature STRING, ticker STRING, date DATE, full_value DOUBLE, truncated_value DOUBLE",
        )

    def _declare_market_tables(self) -> None:
        self.applied_splits = self._declare(
            "applied_splits",
            BAR_KEY,
            "ticker STRING, date DATE, kind STRING, factor BIGINT, close_before DECIMAL(12,4), close DECIMAL(12,4)",
        )
        self.adjusted_prices = self._declare(
            "adjusted_prices",
            BAR_KEY,
            "ticker STRING, date DATE, adjustment DOUBLE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
            "volume DOUBLE",
            **_CLUSTER_BY_YEAR,
        )
        self.trading_calendar = self._declare(
            "trading_calendar",
            ("date",),
            "date DATE, day_kind STRING, n_listed BIGINT, n_bars BIGINT, n_missing BIGINT",
        )
        self.missing_bars = self._declare(
            "missing_bars", BAR_KEY, "ticker STRING, date DATE"
        )

    def _declare_ingest_tables(self) -> None:
        self.ingest_receipts = self._declare(
            "ingest_receipts",
            ("ingest_id",),
            "ingest_id BIGINT, ticker STRING, status STRING, status_code INT, rows_ingested BIGINT, "
            "rows_inserted BIGINT",
            origin_schema="requested_at TIMESTAMP_NTZ, request_id STRING, reason STRING",
        )
        self.rejected_downloads = self._declare(
            "rejected_downloads", ("ingest_id",), "ingest_id BIGINT, reason STRING"
        )
        self.rejected_documents = self._declare(
            "rejected_documents", ("document_id",), "document_id BIGINT, reason STRING"
        )
        self.quarantine = self._declare(
            "quarantine",
            VENDOR_ROW_KEY,
            f"{schemas.VENDOR_BARS_SCHEMA}, broken_rules ARRAY<STRING>",
            range_column="ingest_id",
        )

    def _declare_model_tables(self) -> None:
        self.model_artifacts = self._declare(
            "model_artifacts",
            ("model_version",),
            "model_version STRING, model_name STRING, train_start DATE, train_end DATE, n_train BIGINT, "
            "data_snapshot STRING, details STRING, folder STRING",
        )
        self.model_registry = self._declare(
            "model_registry", ("model_version",), schemas.MODEL_REGISTRY_SCHEMA
        )
        self.model_activations = self._declare(
            "model_activations", ("activation_id",), schemas.MODEL_ACTIVATIONS_SCHEMA
        )
        self.ticker_models = self._declare(
            "ticker_models",
            ("ticker", "from_regime", "to_regime", "version"),
            "ticker STRING, version BIGINT, from_regime STRING, to_regime STRING, n_transitions BIGINT, "
            "probability DOUBLE, train_end DATE",
        )
        self.validation_folds = self._declare(
            "validation_folds",
            ("run_id", "fold_year"),
            "run_id STRING, fold_year INT, train_start DATE, train_end DATE, n_train BIGINT, n_test BIGINT, "
            "accuracy DOUBLE, brier DOUBLE, log_loss DOUBLE, prior_brier DOUBLE",
        )
        self.promotions = self._declare(
            "promotions",
            ("model_version",),
            "model_version STRING, previous_version STRING, n_validation BIGINT, validation_brier DOUBLE, "
            "prior_brier DOUBLE, n_shadow BIGINT, shadow_brier DOUBLE, incumbent_brier DOUBLE, "
            "agreement_rate DOUBLE, promoted BOOLEAN, reason STRING",
        )
        self.backtests = self._declare(
            "backtests",
            ("run_id", "ticker"),
            "run_id STRING, ticker STRING, fast INT, slow INT, n_long BIGINT, hit_rate DOUBLE, final_equity DOUBLE, "
            "max_drawdown DOUBLE",
        )
        self.portfolio_backtests = self._declare(
            "portfolio_backtests",
            ("run_id", "date"),
            "run_id STRING, date DATE, n_returns BIGINT, n_held BIGINT, portfolio_return DOUBLE, "
            "benchmark_return DOUBLE, equity DOUBLE, benchmark_equity DOUBLE, drawdown DOUBLE",
        )

    def _declare_serving_tables(self) -> None:
        self.responses = self._declare(
            "responses",
            ("request_no",),
            "request_no BIGINT, request_id STRING, ticker STRING, status_code INT, error STRING, "
            "model_version STRING, regime_probabilities MAP<STRING, DOUBLE>, confidence DOUBLE, risk_signal STRING, "
            "top_features ARRAY<STRING>",
            origin_schema="received_at TIMESTAMP_NTZ, finished_at TIMESTAMP_NTZ, http_method STRING, "
            "last_ingest_at TIMESTAMP_NTZ",
        )
        self.decisions = self._declare(
            "decisions",
            ("request_no",),
            "request_no BIGINT, ticker STRING, status_code INT, error STRING, model_version STRING, "
            f"feature_date DATE, degraded BOOLEAN, {_PROBABILITIES_SCHEMA}",
        )
        self.scores = self._declare(
            "scores",
            ("model_version", *BAR_KEY),
            f"ticker STRING, date DATE, model_version STRING, {_PROBABILITIES_SCHEMA}",
        )
        self.shadow_predictions = self._declare(
            "shadow_predictions",
            ("model_version", "decision_id"),
            schemas.SERVED_PREDICTIONS_SCHEMA,
        )

    def _declare_monitoring_tables(self) -> None:
        self.api_calls = self._declare(
            "api_calls",
            ("line_id",),
            "line_id BIGINT, path STRING, hour_start TIMESTAMP_NTZ, status_code INT, latency_ms BIGINT",
            range_column="hour_start",
            searchable=True,
        )
        self.request_metrics = self._declare(
            "request_metrics",
            ("path", "hour_start"),
            "path STRING, hour_start TIMESTAMP_NTZ, n_requests BIGINT, n_4xx BIGINT, n_5xx BIGINT, "
            "error_rate DOUBLE, mean_latency_ms DOUBLE, max_latency_ms BIGINT",
        )
        self.collected_lines = self._declare(
            "collected_lines",
            ("line_id",),
            "line_id BIGINT, service STRING, hour_start TIMESTAMP_NTZ, kind STRING",
            range_column="hour_start",
            searchable=True,
        )
        self.log_health = self._declare(
            "log_health",
            ("service", "hour_start"),
            "service STRING, hour_start TIMESTAMP_NTZ, n_lines BIGINT, n_records BIGINT, n_messages BIGINT, "
            "n_damaged BIGINT",
        )
        self.open_trace_records = self._declare(
            "open_trace_records",
            ("line_id",),
            "line_id BIGINT, service STRING, collected_at TIMESTAMP_NTZ, request_id STRING, ticker STRING, "
            "status_code INT, latency_ms BIGINT",
        )
        self.request_traces = self._declare(
            "request_traces",
            ("line_id",),
            "line_id BIGINT, request_id STRING, status_code INT, api_latency_ms BIGINT, model_line_id BIGINT, "
            "model_latency_ms BIGINT",
        )
        self.predicted_regimes = self._declare(
            "predicted_regimes",
            ("decision_id",),
            "decision_id BIGINT, ticker STRING, day DATE, regime STRING, confidence DOUBLE",
            range_column="day",
            searchable=True,
        )
        self.regime_mix = self._declare(
            "regime_mix",
            ("ticker", "period_start"),
            "ticker STRING, period_start DATE, n BIGINT, n_bull BIGINT, n_bear BIGINT, n_sideways BIGINT, "
            "mean_confidence DOUBLE",
        )
