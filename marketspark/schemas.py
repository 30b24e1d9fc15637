"""Shared column names and schemas. All timestamps are timezone-naive UTC."""

BAR_KEY = ("ticker", "date")
PRICE_COLUMNS = ("open", "high", "low", "close")
BAR_VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")
BAR_COLUMNS = (*BAR_KEY, *BAR_VALUE_COLUMNS)

# Lineage of a vendor bar: its source download and its row number within that download.
VENDOR_ROW_KEY = ("ingest_id", "row_no")

PRICE_TYPE = "DECIMAL(12,4)"

BARS_SCHEMA = (
    f"ticker STRING, date DATE, open {PRICE_TYPE}, high {PRICE_TYPE}, low {PRICE_TYPE}, close {PRICE_TYPE}, "
    "volume BIGINT"
)
INGEST_REQUESTS_SCHEMA = (
    "ingest_id BIGINT, requested_at TIMESTAMP_NTZ, request_id STRING, ticker STRING"
)
VENDOR_BARS_SCHEMA = (
    "ingest_id BIGINT, row_no BIGINT, ticker STRING, date DATE, "
    "close DOUBLE, high DOUBLE, low DOUBLE, open DOUBLE, volume DOUBLE"
)
VENDOR_DOCUMENTS_SCHEMA = (
    "document_id BIGINT, fetched_at TIMESTAMP_NTZ, symbol STRING, body STRING"
)
API_REQUESTS_SCHEMA = (
    "request_no BIGINT, received_at TIMESTAMP_NTZ, finished_at TIMESTAMP_NTZ, request_id STRING, "
    "ticker STRING, model_version STRING, http_method STRING"
)
PREDICT_CALLS_SCHEMA = "call_id BIGINT, received_at TIMESTAMP_NTZ, request_id STRING, model_version STRING, body STRING"
MODEL_REPLIES_SCHEMA = (
    "reply_id BIGINT, received_at TIMESTAMP_NTZ, http_status INT, body STRING"
)
SERVED_PREDICTIONS_SCHEMA = (
    "decision_id BIGINT, slot STRING, served_at TIMESTAMP_NTZ, ticker STRING, model_version STRING, "
    "regime_probabilities STRUCT<bull: DOUBLE, bear: DOUBLE, sideways: DOUBLE>"
)
SERVICE_LOGS_SCHEMA = (
    "line_id BIGINT, collected_at TIMESTAMP_NTZ, log_name STRING, line STRING"
)
MODEL_REGISTRY_SCHEMA = (
    "model_version STRING, model_name STRING, registered_at TIMESTAMP_NTZ, feature_version STRING, "
    "train_start DATE, train_end DATE, data_snapshot STRING, metrics STRING, "
    "bull_weights ARRAY<DOUBLE>, bear_weights ARRAY<DOUBLE>"
)
MODEL_ACTIVATIONS_SCHEMA = "activation_id BIGINT, activated_at TIMESTAMP_NTZ, model_version STRING, note STRING"

INPUT_TABLES = {
    "raw_prices": BARS_SCHEMA,
    "clean_prices": BARS_SCHEMA,
    "ingest_requests": INGEST_REQUESTS_SCHEMA,
    "vendor_bars": VENDOR_BARS_SCHEMA,
    "vendor_documents": VENDOR_DOCUMENTS_SCHEMA,
    "api_requests": API_REQUESTS_SCHEMA,
    "predict_calls": PREDICT_CALLS_SCHEMA,
    "model_replies": MODEL_REPLIES_SCHEMA,
    "served_predictions": SERVED_PREDICTIONS_SCHEMA,
    "service_logs": SERVICE_LOGS_SCHEMA,
    "branch_logs": SERVICE_LOGS_SCHEMA,
    "model_registry": MODEL_REGISTRY_SCHEMA,
    "model_activations": MODEL_ACTIVATIONS_SCHEMA,
}
