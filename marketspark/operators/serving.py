"""Batch request serving: validation, status codes and the baseline prediction."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketspark.functions.regimes import (
    PROBABILITY_COLUMNS,
    REGIMES,
    confidence,
    risk_signal,
)
from marketspark.functions.strict_json import decode_json
from marketspark.functions.text import default_request_id, normalize_ticker
from marketspark.operators.features import MODEL_FEATURES
from marketspark.operators.joins import join_latest_event, lookup_join

# Name, version and constant probabilities of the placeholder model.
BASELINE_NAME = "baseline-regime-classifier"
BASELINE_VERSION = "v0.1.0"
BASELINE_PROBABILITIES = {"p_bull": 0.61, "p_bear": 0.19, "p_sideways": 0.20}

# Error messages returned to callers.
TICKER_REQUIRED = "ticker is required"
TICKER_NOT_FOUND = "ticker not found in seeded dataset"
MODEL_FAILED = "model request failed"
MODEL_HTTP_ERROR = "model service returned non-2xx"
MODEL_REPLY_INVALID = "invalid model response"

CALL_SCHEMA = "ticker STRING"
PREDICTION_SCHEMA = (
    "ticker STRING, model_version STRING, regime_probabilities MAP<STRING, DOUBLE>, confidence DOUBLE, "
    "risk_signal STRING, top_features ARRAY<STRING>"
)
PREDICTION_FIELDS = (
    "model_version",
    "regime_probabilities",
    "confidence",
    "risk_signal",
    "top_features",
)

# A scorer takes one row of ``ticker`` and ``model_version`` per known ticker. It returns at most one row per
# ticker with the prediction fields, omitting tickers that it cannot score.
Scorer = Callable[[DataFrame], DataFrame]
# A request scorer adds ``model_version`` and the three probabilities to each cleaned request, using only data available
# when the request was received. The probabilities are null if there is no score.
RequestScorer = Callable[[DataFrame], DataFrame]

# Request fields copied to the response for logging.
CALL_FIELDS = ("received_at", "finished_at", "http_method")
_OUTCOME_COLUMNS = ("request_no", "request_id", "ticker", "status_code", "error")


def format_prediction(rows: DataFrame) -> DataFrame:
    """Convert the three probability columns into a probability map, a confidence and a risk signal."""
    probabilities = F.map_from_arrays(
        F.lit(list(REGIMES)), F.array(*PROBABILITY_COLUMNS)
    )
    fields = {
        "regime_probabilities": probabilities,
        "confidence": confidence(),
        "risk_signal": risk_signal(),
    }
    if "top_features" not in rows.columns:
        fields["top_features"] = F.lit(list(MODEL_FEATURES))
    return rows.withColumns(fields).drop(*PROBABILITY_COLUMNS)


def flatten_prediction(rows: DataFrame) -> DataFrame:
    """Flatten the probability map into three columns and the feature list into a comma-separated string for reports."""
    projections = {
        "regime_probabilities": [
            f"regime_probabilities['{regime}'] AS p_{regime}" for regime in REGIMES
        ],
        "top_features": ["array_join(top_features, ',') AS top_features"],
    }
    return rows.selectExpr(
        *(
            expression
            for name in rows.columns
            for expression in projections.get(name, [name])
        )
    )


def baseline_scorer(rows: DataFrame) -> DataFrame:
    """Add the placeholder prediction, which is the same for every ticker and uses no price data."""
    return format_prediction(
        rows.withColumns(
            {name: F.lit(value) for name, value in BASELINE_PROBABILITIES.items()}
        )
    )


def with_model_info(
    rows: DataFrame, active_version: str = BASELINE_VERSION, name: str = BASELINE_NAME
) -> DataFrame:
    """Add the active model's name and version, regardless of the version requested."""
    return rows.withColumns(
        {"model_name": F.lit(name), "active_model_version": F.lit(active_version)}
    )


def with_baseline_fallback(rows: DataFrame) -> DataFrame:
    """Fill missing probabilities with the baseline values and flag those rows as ``degraded``."""
    return rows.withColumn("degraded", F.col("p_bull").isNull()).fillna(
        BASELINE_PROBABILITIES
    )


def clean_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated recommendation requests with ``request_no``, the normalized ticker and ``columns``.

    A ``request_id`` is generated if the caller did not provide one.
    """
    cleaned_cols = {"ticker": normalize_ticker(F.col("ticker"))}
    if "request_id" in columns:
        cleaned_cols["request_id"] = default_request_id(
            F.col("request_id"), F.col("received_at")
        )
    return (
        requests.withColumns(cleaned_cols)
        .select("request_no", "ticker", *columns)
        .distinct()
    )


def model_version_or_default(default: str = BASELINE_VERSION) -> Column:
    """Return the requested model version, or ``default`` if it is null. Empty strings are preserved."""
    return F.coalesce("model_version", F.lit(default))


def get_stored_tickers(bars: DataFrame) -> DataFrame:
    """Return the distinct tickers available to requests: those with at least one bar on any date."""
    return bars.select("ticker").distinct()


def filter_known_ticker_requests(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Filter cleaned requests to those whose ticker has at least one bar."""
    return lookup_join(
        requests, get_stored_tickers(bars), ["ticker"], "left_semi"
    ).select(*requests.columns)


def summarize_unknown_tickers(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the request count and first and last request times for each unknown ticker in cleaned requests."""
    request_stats = (
        requests.filter(F.col("ticker") != "")
        .groupBy("ticker")
        .agg(
            F.count("*").alias("n_requests"),
            F.min("received_at").alias("first_requested"),
            F.max("received_at").alias("last_requested"),
        )
    )
    return request_stats.join(get_stored_tickers(bars), "ticker", "left_anti")


def score_tickers(
    bars: DataFrame, scorer: Scorer = baseline_scorer, version: str = BASELINE_VERSION
) -> DataFrame:
    """Return one row per known ticker with its prediction, or nulls if the scorer cannot score it.

    The model runs once per ticker rather than once per request.
    """
    tickers = get_stored_tickers(bars)
    scores = scorer(tickers.withColumn("model_version", F.lit(version))).dropna(
        subset="regime_probabilities"
    )
    return tickers.join(scores.select("ticker", *PREDICTION_FIELDS), "ticker", "left")


def with_status(
    requests: DataFrame,
    tickers: DataFrame,
    is_scored: Column | None = None,
    is_known_anyway: Column | None = None,
) -> DataFrame:
    """Join cleaned requests to the known ``tickers`` and add ``status_code`` and ``error``.

    The status is 400 for a blank ticker, 404 for an unknown one, and 502 for a known one that fails ``is_scored``.
    """

    def status_struct(status_code: int, error: str | None) -> Column:
        return F.struct(
            F.lit(status_code).alias("status_code"),
            F.lit(error).cast("string").alias("error"),
        )

    status = F.when(F.col("ticker") == "", status_struct(400, TICKER_REQUIRED))
    is_unknown = (
        F.col("_known").isNull()
        if is_known_anyway is None
        else F.col("_known").isNull() & ~is_known_anyway
    )
    status = status.when(is_unknown, status_struct(404, TICKER_NOT_FOUND))
    if is_scored is not None:
        status = status.when(~is_scored, status_struct(502, MODEL_FAILED))
    status = status.otherwise(status_struct(200, None))
    known_tickers = tickers.filter(F.col("ticker") != "").withColumn(
        "_known", F.lit(True)
    )
    joined = lookup_join(requests, known_tickers, ["ticker"])
    return joined.withColumns(
        {"status_code": status["status_code"], "error": status["error"]}
    ).drop("_known")


def build_responses(requests: DataFrame, ticker_scores: DataFrame) -> DataFrame:
    """Build exactly one response per distinct request from the output of ``score_tickers``."""
    cleaned = clean_requests(requests, "request_id", *CALL_FIELDS)
    responses = with_status(
        cleaned, ticker_scores, F.col("regime_probabilities").isNotNull()
    )
    return responses.select(*_OUTCOME_COLUMNS, *PREDICTION_FIELDS, *CALL_FIELDS)


def build_responses_as_of(
    requests: DataFrame, bars: DataFrame, scorer: RequestScorer
) -> DataFrame:
    """Build exactly one response per distinct request, scored as of the request time. Unscored requests get 502."""
    scored = scorer(clean_requests(requests, "request_id", *CALL_FIELDS))
    return _format_responses(
        format_prediction(
            with_status(scored, get_stored_tickers(bars), F.col("p_bull").isNotNull())
        )
    )


def build_responses_with_ingests(
    requests: DataFrame, tickers: DataFrame, ingests: DataFrame
) -> DataFrame:
    """Build a baseline response per distinct request, with its ticker's latest ingest time as ``last_ingest_at``.

    ``ingests`` must contain only successful ingests. Ingests after a request are ignored, so a ticker is known only if
    it is in ``tickers`` or was ingested by the request time.
    """
    cleaned = clean_requests(requests, "request_id", *CALL_FIELDS)
    events = ingests.selectExpr("ticker", "ingest_id", "requested_at AS last_ingest_at")
    enriched = join_latest_event(
        cleaned, events, ["ticker"], "received_at", "last_ingest_at", "ingest_id"
    )
    validated = with_status(
        enriched,
        tickers.select("ticker"),
        is_known_anyway=F.col("last_ingest_at").isNotNull(),
    )
    return _format_responses(
        baseline_scorer(validated.withColumn("model_version", F.lit(BASELINE_VERSION))),
        "last_ingest_at",
    )


def _format_responses(predictions: DataFrame, *extra_cols: str) -> DataFrame:
    responses = predictions.select(
        *_OUTCOME_COLUMNS, *PREDICTION_FIELDS, *CALL_FIELDS, *extra_cols
    )
    return nullify_on_error(
        responses, keep=(*_OUTCOME_COLUMNS, *CALL_FIELDS, *extra_cols)
    )


def response_body() -> Column:
    """Serialize the response body as JSON: the prediction on success, otherwise only the error."""
    prediction = F.to_json(F.struct("ticker", *PREDICTION_FIELDS))
    return F.when(F.col("status_code") == 200, prediction).otherwise(
        F.to_json(F.struct("error"))
    )


def build_predict_responses(
    calls: DataFrame, active_version: str = BASELINE_VERSION
) -> DataFrame:
    """Build baseline responses to direct model calls, with 422 for an undecodable body and 400 for a blank ticker.

    The requested model version is echoed without validation, and unknown tickers are accepted.
    """
    decoded = decode_json(calls, F.col("body"), CALL_SCHEMA).dropDuplicates(["call_id"])
    ticker = normalize_ticker(F.col("ticker"))
    validated = decoded.select(
        "call_id",
        F.when(F.col("ticker").isNull(), 422)
        .when(ticker == "", 400)
        .otherwise(200)
        .alias("status_code"),
        ticker.alias("ticker"),
        model_version_or_default(active_version).alias("model_version"),
    )
    return nullify_on_error(
        with_model_info(baseline_scorer(validated), active_version), keep=("call_id",)
    )


def decode_replies(replies: DataFrame) -> DataFrame:
    """Parse model service replies into typed predictions. Failed or malformed replies get 502 and an ``error``.

    Missing or null strings, lists and numbers default to empty or zero, including inside the map and the list.
    """
    error = (
        F.when(F.col("http_status").isNull(), MODEL_FAILED)
        .when(F.col("http_status") >= 300, MODEL_HTTP_ERROR)
        .when(~F.col("is_well_formed"), MODEL_REPLY_INVALID)
    )
    decoded = (
        decode_json(
            replies.dropDuplicates(["reply_id"]), F.col("body"), PREDICTION_SCHEMA
        )
        .fillna(
            {"ticker": "", "model_version": "", "risk_signal": "", "confidence": 0.0}
        )
        .withColumns(
            {"error": error, "top_features": F.coalesce("top_features", F.array())}
        )
        .selectExpr(
            "reply_id",
            "IF(error IS NULL, 200, 502) AS status_code",
            "error",
            "ticker",
            *PREDICTION_FIELDS,
        )
    )
    return nullify_on_error(decoded, keep=("reply_id", "error"))


def latest_served_scorer(scores: DataFrame) -> RequestScorer:
    """Return a scorer that as-of joins requests to the latest valid ``scores`` by ticker, including ``served_at``."""
    events = scores.select(
        "ticker", "decision_id", "served_at", "model_version", *PROBABILITY_COLUMNS
    )
    return lambda requests: join_latest_event(
        requests, events, ["ticker"], "received_at", "served_at", "decision_id"
    )


def with_latest_score(requests: DataFrame, scores: DataFrame) -> DataFrame:
    """Add the ticker's latest valid score as of each request, or fall back to the baseline and flag it ``degraded``."""
    return with_baseline_fallback(latest_served_scorer(scores)(requests)).select(
        "request_no",
        "ticker",
        "degraded",
        F.col("served_at").alias("scored_at"),
        model_version_or_default().alias("model_version"),
        *PROBABILITY_COLUMNS,
        confidence().alias("confidence"),
    )


def nullify_on_error(rows: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Set all columns except ``status_code`` and ``keep`` to null on rows whose status is not 200."""
    is_ok = F.col("status_code") == 200
    cols_to_nullify = (
        name for name in rows.columns if name not in ("status_code", *keep)
    )
    return rows.withColumns(
        {name: F.when(is_ok, F.col(name)) for name in cols_to_nullify}
    )
