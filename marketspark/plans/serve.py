"""Jobs that serve requests and batch-score historical bars."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.functions.regimes import PROBABILITY_COLUMNS
from marketspark.functions.times import elapsed_ms
from marketspark.models import linear
from marketspark.models.registry import active_weights, resolve_versions
from marketspark.operators import serving
from marketspark.operators.features import (
    compute_complete_features,
    with_features,
    with_point_in_time_features,
)
from marketspark.operators.serving import (
    BASELINE_VERSION,
    RequestScorer,
    Scorer,
    baseline_scorer,
)
from marketspark.plans.derived import get_known_tickers
from marketspark.sources.feed import extend_feed
from marketspark.sources.request_logs import (
    API,
    MODEL,
    PREDICT_PATH,
    RECOMMEND_PATH,
    get_log_dir,
    format_record_line,
)
from marketspark.sources.store import Store


def recommend(
    store: Store,
    requests: DataFrame,
    version: str = BASELINE_VERSION,
    scorer: Scorer = baseline_scorer,
    raw: DataFrame | None = None,
) -> None:
    """Serve and log each request that has no response yet.

    The configured ``version`` is always used, regardless of the version requested. Tickers are looked up in
    ``raw``, or in the store's currently known tickers by default.
    """
    ticker_scores = serving.score_tickers(
        get_known_tickers(store) if raw is None else raw, scorer, version
    )
    store_and_log_responses(
        store, serving.build_responses(requests, ticker_scores), version
    )


def recommend_as_of(
    store: Store,
    requests: DataFrame,
    scorer: RequestScorer,
    raw: DataFrame | None = None,
) -> None:
    """Serve requests like ``recommend``, but score each one as of the time it was received."""
    store_and_log_responses(
        store,
        serving.build_responses_as_of(
            requests, get_known_tickers(store) if raw is None else raw, scorer
        ),
    )


def store_and_log_responses(
    store: Store, responses: DataFrame, version: str = BASELINE_VERSION
) -> None:
    """Insert new responses, then export each one once as JSON and log it with its status.

    Every response produces an API log record, which falls back to the configured ``version`` if no model served
    it. Only successful responses produce a model log record.
    """
    store.responses.insert_new(responses)

    def build_json_lines(batch: DataFrame) -> DataFrame:
        return batch.select(
            F.to_json(F.struct(*batch.drop(*serving.CALL_FIELDS).columns))
        )

    def build_api_records(batch: DataFrame) -> DataFrame:
        record = format_record_line(
            API,
            model_version=serving.model_version_or_default(version),
            latency_ms=elapsed_ms(F.col("received_at"), F.col("finished_at")),
            path=F.lit(RECOMMEND_PATH),
            method=F.col("http_method"),
        )
        return batch.withColumn(
            "logged_at", F.coalesce("finished_at", "received_at")
        ).select(record)

    def build_model_records(batch: DataFrame) -> DataFrame:
        record = format_record_line(
            MODEL,
            path=F.lit(PREDICT_PATH),
            method=F.lit("POST"),
            latency_ms=F.lit(None),
        )
        return batch.filter(F.col("status_code") == 200).select(record)

    feeds = {
        store.json_responses_path: build_json_lines,
        get_log_dir(store.logs_path, API): build_api_records,
        get_log_dir(store.logs_path, MODEL): build_model_records,
    }
    wrap_thread_target = inheritable_thread_target(store.spark)
    with ThreadPoolExecutor(len(feeds)) as pool:
        for future in [
            pool.submit(wrap_thread_target(extend_feed), store.responses, *feed)
            for feed in feeds.items()
        ]:
            future.result()


def score_and_store_decisions(
    store: Store,
    requests: DataFrame,
    raw: DataFrame,
    activations: DataFrame,
    registry: DataFrame,
) -> None:
    """Store a decision for each new request, scored by its model version on features from before the request date.

    Blank tickers get status 400 and unknown tickers get 404. Requests without usable weights or features fall
    back to the baseline and are flagged as degraded.
    """
    cleaned_requests = serving.clean_requests(requests, "received_at", "model_version")
    enriched = with_point_in_time_features(
        cleaned_requests, with_features(raw), "received_at"
    )
    resolved = resolve_versions(
        serving.with_status(enriched, serving.get_stored_tickers(raw)), activations
    )
    weights = registry.filter(linear.has_valid_weights()).select(
        "model_version", *linear.WEIGHT_COLUMNS
    )
    scored = serving.with_baseline_fallback(
        linear.with_probabilities(resolved.join(weights, "model_version", "left"))
    )
    preserved_columns = ("request_no", "ticker", "error")
    decisions = scored.select(
        *preserved_columns,
        "status_code",
        "model_version",
        "feature_date",
        "degraded",
        *PROBABILITY_COLUMNS,
    )
    store.decisions.insert_new(
        serving.nullify_on_error(decisions, keep=preserved_columns)
    )


def score_history(
    store: Store, raw: DataFrame, activations: DataFrame, registry: DataFrame
) -> str | None:
    """Upsert the active version's scores for every bar with complete features.

    Returns the active version. If there is none or it has no usable weights, writes nothing and returns None.
    """
    active_model = active_weights(activations, registry)
    if active_model is None:
        return None
    scores = linear.score(compute_complete_features(raw), active_model)
    store.scores.upsert(
        scores.withColumn("model_version", F.lit(active_model["model_version"]))
    )
    return active_model["model_version"]
