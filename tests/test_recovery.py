"""Tests that jobs restarted after post-write crashes produce the same output as uninterrupted runs."""

from dataclasses import dataclass, field

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from marketspark.operators.ranking import split_into_ordered_batches
from marketspark.plans import workflows
from marketspark.plans.bootstrap import bootstrap
from marketspark.plans.features import build_features
from marketspark.plans.promotion import retrain_and_promote
from marketspark.plans.releases import release_pooled_markov
from marketspark.plans.transform import transform
from marketspark.sources import files
from marketspark.sources.inputs import read_input
from marketspark.sources.keyed_table import KeyedTable
from marketspark.sources.request_logs import TRANSFORM_PATH, read_log_lines
from marketspark.sources.store import Store
from marketspark.streaming import bars, serving, traffic
from marketspark.streaming.runner import pack_tables
from tests.support import assert_results_equal, day, run_cases_together

COLLECTION_TIME = "bigint(collected_at - TIMESTAMP_NTZ '2025-01-01')"
CALL_TIME = "bigint(coalesce(ingest_requests.requested_at, api_requests.received_at) - TIMESTAMP_NTZ '2025-01-01')"

# Maps each streaming job name to its factory and the SQL expression for row arrival order.
STREAMS = {
    "streaming ingest": (bars.ingest_job, "ingest_id"),
    "streaming transform": (bars.transform_job, "xxhash64(date)"),
    "latest features": (bars.latest_features_job, "xxhash64(date)"),
    "retraining": (bars.retraining_job, "xxhash64(date)"),
    "inference": (serving.inference_job, "request_no"),
    "ingest and serve": (serving.ingest_and_serve_job, CALL_TIME),
    "request metrics": (traffic.request_metrics_job, "line_id"),
    "log health": (traffic.log_health_job, "xxhash64(line_id)"),
    "request traces": (traffic.request_traces_job, COLLECTION_TIME),
    "regime mix": (traffic.regime_mix_job, "decision_id"),
}
BATCH_JOBS = [
    "promotion",
    "workflow",
    "daily update",
    "backfill",
    "bootstrap",
    "release",
]


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@dataclass(frozen=True)
class CrashingTable(KeyedTable):
    """A table that raises SimulatedCrash immediately after its first write of each kind."""

    seen: set = field(default_factory=set)

    def _write(self, df, kind):
        folder = super()._write(df, kind)
        if kind not in self.seen:
            self.seen.add(kind)
            raise SimulatedCrash("killed after a write")
        return folder


class CrashingStore(Store):
    def _declare(self, name, *args, **kwargs):
        self.tables[name] = CrashingTable(
            **vars(super()._declare(name, *args, **kwargs))
        )
        return self.tables[name]


def count_crashes_until_success(job, store):
    """Retry the job until it succeeds and return the number of simulated crashes."""
    for crash_count in range(20):
        try:
            job(store)
            return crash_count
        except (SimulatedCrash, StreamingQueryException) as exc:
            assert "killed after a write" in str(exc)
    raise AssertionError("The job never finished")


def prepare_batch_job(name, load_input, stores):
    for store in stores if name == "daily update" else ():
        store.raw_prices.replace(load_input("raw_prices"))
        transform(store)
        build_features(store)
    for store in stores if name == "promotion" else ():
        for table in ("raw_prices", "model_registry", "model_activations"):
            store.table(table).replace(load_input(table))
    workflow_inputs = [
        load_input(table)
        for table in ("ingest_requests", "vendor_bars", "api_requests")
    ]
    return {
        "workflow": lambda store: workflows.ingest_transform_recommend(
            store, *workflow_inputs
        ),
        "daily update": lambda store: workflows.daily_update(
            store, load_input("vendor_bars")
        ),
        "backfill": lambda store: workflows.backfill(
            store, load_input("vendor_bars"), day("2024-01-01"), day("2025-06-30")
        ),
        "promotion": lambda store: retrain_and_promote(
            store, load_input("vendor_bars"), load_input("served_predictions"), "v"
        ),
        "bootstrap": lambda store: bootstrap(store, load_input("raw_prices")),
        "release": lambda store: release_pooled_markov(
            store, load_input("raw_prices"), "v", day("2024-07-01")
        ),
    }[name]


def prepare_stream(name, load_input, stores, landing_dir):
    """Process the first batch in both stores, stage the second, and return a callable that resumes the stream."""
    make_job, arrival_order = STREAMS[name]
    job_args = [lambda: load_input("vendor_bars")] if name == "ingest and serve" else []
    jobs = [make_job(store, *job_args) for store in stores]
    for store in stores if name in ("inference", "ingest and serve") else ():
        store.raw_prices.replace(load_input("raw_prices"))
    tables = jobs[0].table
    input_df = (
        load_input(tables)
        if isinstance(tables, str)
        else pack_tables({table: load_input(table) for table in tables})
    )
    first_batch, second_batch = split_into_ordered_batches(
        input_df, F.expr(arrival_order), 2
    )
    jobs[0].land(first_batch, landing_dir)
    for job in jobs:
        job.catch_up(landing_dir)
    jobs[0].land(second_batch, landing_dir)
    return lambda store: make_job(store, *job_args).catch_up(landing_dir)


@pytest.fixture(scope="module")
def outcome_of(spark, folders, tmp_path_factory, request):
    root = tmp_path_factory.mktemp("recovery")

    def load_input(table):
        return read_input(spark, folders["awkward"], table)

    def collect_outputs(store):
        tables = store.contents()
        if files.exists(spark, store.logs_path):
            # Exclude transform logs: each retry is a separate call and is expected to be logged again.
            tables["logs"] = read_log_lines(spark, store.logs_path).filter(
                ~F.col("line").contains(TRANSFORM_PATH)
            )
        if files.exists(spark, store.json_responses_path):
            tables["JSON responses"] = spark.read.text(
                store.json_responses_path, recursiveFileLookup=True
            )
        if "model_registry" in tables:
            log_loss = F.get_json_object("metrics", "$.log_loss").try_cast("double")
            tables["model_registry"] = (
                tables["model_registry"]
                .filter("model_version = 'v'")
                .withColumns(
                    {"metrics": log_loss}
                    | {
                        name: F.get(name, 1)
                        for name in ("bull_weights", "bear_weights")
                    }
                )
            )
        return {
            name: df.drop("registered_at", "folder").toArrow().flatten()
            for name, df in tables.items()
        }

    def run_scenario(name):
        baseline_store, recovery_store = stores = [
            Store(spark, str(root / name / kind)) for kind in ("smooth", "stopped")
        ]
        if name in STREAMS:
            job = prepare_stream(name, load_input, stores, str(root / name / "landing"))
        else:
            job = prepare_batch_job(name, load_input, stores)
        job(baseline_store)
        return (
            count_crashes_until_success(job, CrashingStore(spark, recovery_store.root)),
            collect_outputs(recovery_store),
            collect_outputs(baseline_store),
        )

    with run_cases_together(request, run_scenario) as get_outcome:
        yield get_outcome


@pytest.mark.parametrize("name", [*BATCH_JOBS, *STREAMS])
def test_recovered_output_matches_uninterrupted_run(outcome_of, name):
    crash_count, recovered_tables, baseline_tables = outcome_of(name=name)
    assert crash_count >= 1 and list(recovered_tables) == list(baseline_tables)
    for table, expected in baseline_tables.items():
        assert_results_equal(recovered_tables[table], expected)
