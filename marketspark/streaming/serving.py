"""Streaming jobs that serve requests from a store as data is ingested. Each request is answered and logged once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.operators.serving import (
    BASELINE_VERSION,
    Scorer,
    build_responses_with_ingests,
    baseline_scorer,
)
from marketspark.plans.derived import get_known_tickers
from marketspark.plans.ingest import process_ingest_requests
from marketspark.plans.serve import recommend, store_and_log_responses
from marketspark.sources.store import Store
from marketspark.streaming.runner import StreamJob, unpack_table


def inference_job(
    store: Store, version: str = BASELINE_VERSION, scorer: Scorer = baseline_scorer
) -> StreamJob:
    """Build a job that runs batch inference on each micro-batch of requests, using the tickers stored at that time."""
    return StreamJob(
        "inference",
        store,
        "api_requests",
        lambda batch, _: recommend(store, batch, version, scorer),
    )


def ingest_and_serve_job(
    store: Store, vendor_bars: Callable[[], DataFrame]
) -> StreamJob:
    """Build a job that serves ingest and recommendation requests, arriving in event-time order, from one store.

    ``vendor_bars`` returns the downloads received so far. A ticker is served from the time of its first successful
    ingest. This is based on the requests' event times, so results do not depend on batch boundaries.
    """

    def process_batch(batch: DataFrame, _: int) -> None:
        # Register tickers loaded by other jobs first, so that they are not attributed to this batch's ingests.
        get_known_tickers(store)
        process_ingest_requests(
            store, unpack_table(batch, "ingest_requests"), vendor_bars()
        )
        ingests = store.ingest_receipts.read(with_origin=True).filter(
            F.col("status") == "success"
        )
        preloaded_tickers = get_known_tickers(store).join(
            ingests, "ingest_id", "left_anti"
        )
        store_and_log_responses(
            store,
            build_responses_with_ingests(
                unpack_table(batch, "api_requests"), preloaded_tickers, ingests
            ),
        )

    return StreamJob(
        "ingest_and_serve", store, ("ingest_requests", "api_requests"), process_batch
    )
