"""Command-line interface with one command per job, each taking the paths of its store and input tables."""

from __future__ import annotations

import argparse
import datetime
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.functions.times import utc_now
from marketspark.models import markov
from marketspark.models.artifacts import Artifact
from marketspark.operators import serving
from marketspark.operators.backtest import FAST_BARS, SLOW_BARS
from marketspark.operators.calendar import LOOKBACK_YEARS
from marketspark.operators.features import build_labelled_examples
from marketspark.plans import (
    backtests,
    bootstrap,
    features,
    ingest,
    market,
    promotion,
    releases,
    serve,
    snapshots,
    train,
    workflows,
)
from marketspark.plans.transform import TransformReceipt, handle_transform_request
from marketspark.queries.index import QUERIES
from marketspark.session import build_session, materialize
from marketspark.sources import catalog
from marketspark.sources.inputs import read_input
from marketspark.sources.jdbc import PriceDatabase
from marketspark.sources.store import Store
from marketspark.sources.vendor_documents import read_document_files
from marketspark.sources.vendor_files import LAYOUTS, read_vendor_files
from marketspark.streaming import bars, traffic
from marketspark.streaming.serving import inference_job, ingest_and_serve_job

STREAM_JOBS = {
    "ingest": bars.ingest_job,
    "transform": bars.transform_job,
    "latest-features": bars.latest_features_job,
    "retraining": bars.retraining_job,
    "inference": lambda store: inference_job(_require_initialized_store(store)),
    "request-metrics": traffic.request_metrics_job,
    "request-traces": traffic.request_traces_job,
    "regime-mix": traffic.regime_mix_job,
    "log-health": traffic.log_health_job,
}

_DATE = {"type": datetime.date.fromisoformat, "metavar": "YYYY-MM-DD"}

# Each command parameter maps to the option of the same name, which is required unless the parameter has a default.
OPTIONS = {
    "store": {"metavar": "FOLDER", "help": "the store's folder"},
    "inputs": {
        "metavar": "FOLDER",
        "help": "the folder that holds the input tables, as <table>.parquet",
    },
    "seed": {
        "metavar": "PATH",
        "help": "Parquet bars, or the jdbc: URL of a raw_prices table, to start with",
    },
    "files": {
        "nargs": "+",
        "metavar": "LAYOUT=PATH",
        "help": f"landed vendor files; layouts: {', '.join(LAYOUTS)}",
    },
    "years": {"type": int, "help": "how many years of each download to load"},
    "first_day": _DATE,
    "last_day": _DATE,
    "cutoff": {**_DATE, "help": "learn only from the bars before this day"},
    "model": {"choices": ["markov", "logistic", "tree", "hmm"]},
    "model_version": {"metavar": "VERSION"},
    "scorer": {"choices": ["baseline", "markov"]},
    "request_id": {"help": "the id under which the call is logged"},
    "snapshot": {"help": "the name of a copy of the raw table"},
    "note": {"help": "why the version is activated"},
    "run_id": {"help": "the name of the run; a stored one is never changed"},
    "fast": {"type": int, "help": "bars in the fast mean"},
    "slow": {"type": int, "help": "bars in the slow mean"},
    "job": {"choices": list(STREAM_JOBS)},
    "landing": {"metavar": "FOLDER", "help": "the folder in which files arrive"},
    "every": {
        "metavar": "INTERVAL",
        "help": "keep polling, such as '1 minute'; by default stop when caught up",
    },
    "table": {"help": "a table of the store, such as raw_prices"},
    "schema": {"help": "the name of the new schema"},
    "location": {"metavar": "FOLDER", "help": "where the schema keeps its files"},
    "buckets": {
        "type": int,
        "help": "bucket daily series by ticker, so that per-ticker work needs no shuffle",
    },
    "statement": {"metavar": "SQL"},
    "name": {"choices": list(QUERIES), "metavar": "QUERY", "help": "see list-queries"},
    "parameters": {
        "nargs": "+",
        "metavar": "NAME=VALUE",
        "help": "values for the query's optional parameters",
    },
    "output": {
        "metavar": "PATH",
        "help": "a new folder for the whole result as Parquet; by default show some rows",
    },
}

COMMANDS: dict[str, Callable] = {}


def command(function: Callable) -> Callable:
    """Register ``run_<name>`` as the command ``<name>``."""
    COMMANDS[function.__name__.removeprefix("run_").replace("_", "-")] = function
    return function


@command
def run_bootstrap(store: Store, seed: str | None = None) -> None:
    """Create the price tables and load the seed bars."""
    if seed is None:
        seed_bars = bootstrap.create_default_seed(store.spark)
    elif seed.startswith("jdbc:"):
        seed_bars = materialize(
            PriceDatabase(store.spark, seed).read_bars("raw_prices")
        )
    else:
        seed_bars = store.spark.read.parquet(seed)
    bootstrap.bootstrap(store, seed_bars)


@command
def run_ingest(
    store: Store, inputs: str, files: Sequence[str] = (), years: int = LOOKBACK_YEARS
) -> DataFrame:
    """Process ingest_requests using vendor_bars or landed files."""
    if files:
        vendor_bars = read_vendor_files(store.spark, _parse_key_value_pairs(files))
    else:
        vendor_bars = read_input(store.spark, inputs, "vendor_bars")
    ingest.process_ingest_requests(
        store, read_input(store.spark, inputs, "ingest_requests"), vendor_bars, years
    )
    totals = (F.sum(name).alias(name) for name in ("rows_ingested", "rows_inserted"))
    return (
        store.ingest_receipts.read()
        .groupBy("status")
        .agg(F.count("*").alias("n_requests"), *totals)
    )


@command
def run_ingest_rows(store: Store, inputs: str) -> None:
    """Load vendor_bars with row-level validation, quarantining invalid rows."""
    ingest.ingest_valid_bars(store, read_input(store.spark, inputs, "vendor_bars"))


@command
def run_ingest_documents(store: Store, inputs: str) -> None:
    """Load vendor_documents, accepting or rejecting each document as a whole."""
    ingest.ingest_documents(store, read_input(store.spark, inputs, "vendor_documents"))


@command
def run_ingest_document_files(store: Store, landing: str) -> None:
    """Load landed <document_id>.json files, accepting or rejecting each file as a whole."""
    ingest.ingest_documents(store, read_document_files(store.spark, landing))


@command
def run_correct(store: Store, inputs: str) -> None:
    """Overwrite stored bars with the latest valid vendor_bars, and refresh the derived tables."""
    ingest.apply_corrections(store, read_input(store.spark, inputs, "vendor_bars"))
    workflows.refresh_derived_tables(store)


@command
def run_transform(store: Store, request_id: str | None = None) -> dict:
    """Forward-fill the raw table into the clean table, and log the request."""
    response = handle_transform_request(_require_initialized_store(store), request_id)
    if "error" in response:
        raise ValueError(
            f"{response['error']}; the cause is in the API log under {store.logs_path}"
        )
    return response


@command
def run_adjust_splits(store: Store) -> DataFrame:
    """Build the split-adjusted price table, and show the splits applied."""
    market.build_adjusted_prices(store, _read_raw_prices(store))
    return store.applied_splits.read()


@command
def run_calendar(store: Store) -> DataFrame:
    """Derive the trading calendar and each ticker's missing trading days."""
    market.build_trading_calendar(store, _read_raw_prices(store))
    return (
        store.trading_calendar.read()
        .groupBy("day_kind")
        .agg(F.count("*").alias("n_days"), F.sum("n_missing"))
    )


@command
def run_features(store: Store) -> None:
    """Build the feature table from the raw table."""
    features.build_features(_require_initialized_store(store))


@command
def run_update(store: Store, inputs: str) -> None:
    """Load vendor_bars and recompute only the affected clean and feature rows."""
    workflows.daily_update(store, read_input(store.spark, inputs, "vendor_bars"))


@command
def run_backfill(
    store: Store, inputs: str, first_day: datetime.date, last_day: datetime.date
) -> None:
    """Load a date range of vendor_bars, and build or refresh the clean and feature tables."""
    workflows.backfill(
        store, read_input(store.spark, inputs, "vendor_bars"), first_day, last_day
    )


@command
def run_recommend(
    store: Store,
    inputs: str,
    model_version: str = serving.BASELINE_VERSION,
    scorer: str = "baseline",
) -> DataFrame:
    """Write and log a JSON response for each row of api_requests."""
    raw_prices = _read_raw_prices(store)
    score_fn = (
        markov.next_bar_scorer(raw_prices)
        if scorer == "markov"
        else serving.baseline_scorer
    )
    serve.recommend(
        store, read_input(store.spark, inputs, "api_requests"), model_version, score_fn
    )
    return store.responses.read().groupBy("status_code").count()


@command
def run_workflow(store: Store, inputs: str) -> TransformReceipt:
    """Run ingest, transform and recommend in sequence."""
    tables = (
        read_input(store.spark, inputs, name)
        for name in ("ingest_requests", "vendor_bars", "api_requests")
    )
    return workflows.ingest_transform_recommend(store, *tables)


@command
def run_train(
    store: Store,
    model: str,
    model_version: str,
    cutoff: datetime.date = datetime.date.max,
) -> Artifact:
    """Fit a regime model to the raw table and store it under the given version."""
    training_bars = _read_raw_prices(store).filter(F.col("date") < cutoff)
    if model == "markov":
        return train.train_markov(store, training_bars, model_version, cutoff)
    if model == "hmm":
        return train.train_hmm(store, training_bars, model_version)
    train_fn = train.train_logistic if model == "logistic" else train.train_tree
    return train_fn(store, build_labelled_examples(training_bars), model_version)


@command
def run_snapshot(store: Store, snapshot: str) -> dict:
    """Save a named snapshot of the raw table. An existing snapshot is never overwritten."""
    return {
        "snapshot": snapshot,
        "is_new": snapshots.take_snapshot(_require_initialized_store(store), snapshot),
    }


@command
def run_refit(store: Store, snapshot: str, model_version: str) -> Artifact:
    """Fit the Markov model to a named snapshot and store it under the given version."""
    return snapshots.train_from_snapshot(store, snapshot, model_version)


@command
def run_register(store: Store, model_version: str, cutoff: datetime.date) -> DataFrame:
    """Train a pooled Markov model, evaluate it on bars from the cutoff onward, and add it to the registry."""
    releases.release_pooled_markov(
        store, _read_raw_prices(store), model_version, cutoff
    )
    return store.model_registry.read()


@command
def run_promote(store: Store, inputs: str, model_version: str) -> DataFrame:
    """Load vendor_bars, train a candidate, shadow-test it against served_predictions, and activate it if better."""
    tables = (
        read_input(store.spark, inputs, name)
        for name in ("vendor_bars", "served_predictions")
    )
    return promotion.retrain_and_promote(store, *tables, model_version)


@command
def run_activate(
    store: Store, model_version: str, note: str = "activated by hand"
) -> None:
    """Activate a registered model version."""
    releases.activate(store, model_version, note, utc_now())


@command
def run_rollback(store: Store, model_version: str) -> dict:
    """Roll back to the previous model version if the given version is active."""
    releases.roll_back_model(store, only_from=model_version, at=utc_now())
    active = releases.active_version(store)
    if active == model_version:
        raise ValueError(
            f"No registered version served before {active}; activate {serving.BASELINE_VERSION} instead"
        )
    return {"active_model_version": active}


@command
def run_model_info(store: Store) -> dict:
    """Show which model serves requests that do not specify a version."""
    version = releases.active_version(store)
    if version is None:
        return {
            "model_name": serving.BASELINE_NAME,
            "active_model_version": serving.BASELINE_VERSION,
        }
    entry = (
        store.model_registry.read().filter(F.col("model_version") == version).first()
    )
    return {
        "model_name": entry.model_name if entry else None,
        "active_model_version": version,
    }


@command
def run_score(store: Store) -> dict:
    """Score every bar with the active model version."""
    release_tables = store.model_activations.read(), store.model_registry.read()
    return {
        "scored_with": serve.score_history(
            store, _read_raw_prices(store), *release_tables
        )
    }


@command
def run_decide(store: Store, inputs: str) -> DataFrame:
    """Score each row of api_requests with its resolved model version, and store the decisions."""
    requests = read_input(store.spark, inputs, "api_requests")
    serve.score_and_store_decisions(
        store,
        requests,
        _read_raw_prices(store),
        store.model_activations.read(),
        store.model_registry.read(),
    )
    return store.decisions.read().groupBy("status_code", "degraded").count()


@command
def run_backtest(
    store: Store, run_id: str, fast: int = FAST_BARS, slow: int = SLOW_BARS
) -> dict:
    """Backtest a moving-average crossover on every ticker and store the run."""
    return {
        "run_id": run_id,
        "is_new": backtests.run_backtest(
            store, _read_raw_prices(store), run_id, fast, slow
        ),
    }


@command
def run_backtest_portfolio(store: Store, run_id: str) -> dict:
    """Backtest the Markov model on a single portfolio of all tickers and store the run."""
    return {
        "run_id": run_id,
        "is_new": backtests.run_portfolio_backtest(
            store, _read_raw_prices(store), run_id
        ),
    }


@command
def run_ingest_and_serve(
    store: Store, inputs: str, landing: str, every: str | None = None
) -> None:
    """Stream a landing folder's ingest_requests and api_requests subfolders, loading bars from vendor_bars."""
    job = ingest_and_serve_job(
        store, lambda: read_input(store.spark, inputs, "vendor_bars")
    )
    job.start(landing, every).awaitTermination()


@command
def run_stream(store: Store, job: str, landing: str, every: str | None = None) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    STREAM_JOBS[job](store).start(landing, every).awaitTermination()


@command
def run_finish_traces(store: Store) -> None:
    """Flush the traces that are still open after the log stream has ended."""
    traffic.flush_open_traces(store)


@command
def run_import(store: Store, inputs: str, table: str) -> None:
    """Import rows with new keys into clean_prices, model_registry or model_activations from another system."""
    if table not in ("clean_prices", "model_registry", "model_activations"):
        raise ValueError(
            f"{table} cannot be imported; raw prices come in through bootstrap, which checks them"
        )
    store.table(table).insert_new(read_input(store.spark, inputs, table))


@command
def run_tables(store: Store) -> DataFrame:
    """List the store's tables with their row counts."""
    return catalog.count_table_rows(store.spark, store.contents())


@command
def run_sql(
    store: Store, statement: str, output: str | None = None
) -> DataFrame | None:
    """Run a Spark SQL query with the store's tables registered as temporary views."""
    for name, df in store.contents().items():
        df.createOrReplaceTempView(name)
    return _write_or_return(store.spark.sql(statement), output)


@command
def run_export(store: Store, table: str, output: str | None = None) -> DataFrame | None:
    """Show a table from the store, or export it as plain Parquet."""
    return _write_or_return(store.table(table).read(), output)


@command
def run_publish(
    store: Store, schema: str, location: str, buckets: int | None = None
) -> DataFrame:
    """Copy the store's tables into a new schema in the Spark catalog."""
    catalog.publish_tables(store.spark, schema, location, store.contents(), buckets)
    return catalog.count_table_rows(
        store.spark, catalog.load_schema_tables(store.spark, schema)
    )


@command
def run_compact(store: Store, table: str) -> dict:
    """Compact a table into one sorted snapshot, and list the superseded folders."""
    store.table(table).compact()
    return {"superseded_folders": store.table(table).superseded_folders()}


@command
def run_query(
    spark: SparkSession,
    name: str,
    inputs: str,
    parameters: Sequence[str] = (),
    output: str | None = None,
) -> DataFrame | None:
    """Run a predefined query on a folder of input tables."""
    query_params = inspect.signature(QUERIES[name]).parameters
    parsers = {
        datetime.date: datetime.date.fromisoformat,
        int: int,
        str: str,
        type(None): str,
    }
    query_kwargs = {}
    for key, raw_value in _parse_key_value_pairs(parameters):
        if key not in query_params or type(query_params[key].default) not in parsers:
            raise ValueError(f"{name} has no parameter {key} that can be set here")
        query_kwargs[key] = parsers[type(query_params[key].default)](raw_value)
    return _write_or_return(QUERIES[name](spark, inputs, **query_kwargs), output)


@command
def run_list_queries() -> None:
    """List the predefined queries."""
    for name, query in QUERIES.items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subcommand for each entry in ``COMMANDS``."""
    parser = argparse.ArgumentParser(
        prog="marketspark", description="Spark jobs for daily market bars."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in inspect.signature(function).parameters.values():
            if parameter.name != "spark":
                flag = "--" + parameter.name.replace("_", "-")
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    flag,
                    required=required,
                    default=parameter.default,
                    **OPTIONS[parameter.name],
                )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command and print its result. Exit with the error message if it raises ``ValueError``."""
    arguments = vars(build_parser().parse_args(argv))
    function = COMMANDS[arguments.pop("command")]
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("marketspark").setLevel(logging.INFO)
    if "store" in arguments:
        arguments["store"] = Store(spark or build_session(), arguments["store"])
    if "spark" in inspect.signature(function).parameters:
        arguments["spark"] = spark or build_session()
    try:
        result = function(**arguments)
    except ValueError as error:
        raise SystemExit(f"marketspark: {error}") from error
    if isinstance(result, DataFrame):
        result.show(40, truncate=60)
    elif result is not None:
        print(
            json.dumps(asdict(result) if is_dataclass(result) else result, default=str)
        )


def _require_initialized_store(store: Store) -> Store:
    """Return the store, or raise if it has no raw table, so a mistyped path is not treated as an empty store."""
    if not store.raw_prices.exists():
        raise ValueError(
            f"There is no raw table in {store.root}; run bootstrap or ingest first"
        )
    return store


def _read_raw_prices(store: Store) -> DataFrame:
    return _require_initialized_store(store).raw_prices.read()


def _parse_key_value_pairs(items: Sequence[str]) -> list[tuple[str, str]]:
    if any("=" not in item for item in items):
        raise ValueError(f"Expected NAME=VALUE, got {' '.join(items)}")
    return [tuple(item.split("=", 1)) for item in items]


def _write_or_return(df: DataFrame, output: str | None) -> DataFrame | None:
    if output is None:
        return df
    df.write.parquet(output)
    return None
