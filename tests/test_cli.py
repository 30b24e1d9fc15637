"""End-to-end tests for the command-line interface."""

import json
import shlex

import pytest

from marketspark.cli import COMMANDS, main
from marketspark.queries.index import QUERIES
from tests.support import collect_closes, rows


@pytest.fixture
def run(spark, store, folders, capsys):
    """Provide a CLI runner that expands the STORE and INPUTS placeholders and returns captured stdout."""

    def execute(line):
        placeholders = {
            "STORE": ["--store", store.root],
            "INPUTS": ["--inputs", folders["awkward"]],
        }
        main(
            [
                arg
                for token in shlex.split(line)
                for arg in placeholders.get(token, [token])
            ],
            spark,
        )
        return capsys.readouterr().out

    return execute


def test_end_to_end_from_bootstrap_to_export(spark, store, tmp_path, run):
    run("bootstrap STORE")
    assert "|clean_prices|0|true|2|" in run("tables STORE").replace(" ", "")
    assert "MSFT" in run("sql STORE --statement 'SELECT max(ticker) FROM raw_prices'")
    assert (
        json.loads(run("model-info STORE"))["model_name"]
        == "baseline-regime-classifier"
    )
    assert json.loads(run("transform STORE"))["rows_upserted"] == 3
    assert "ticker_required" in run("ingest STORE INPUTS")
    assert "502" in run("recommend STORE INPUTS --scorer markov --model-version v3")
    assert set(rows(store.responses.read(), "model_version")) == {(None,), ("v3",)}
    assert (
        len(json.loads(run("compact STORE --table raw_prices"))["superseded_folders"])
        == 3
    )
    run(f"export STORE --table raw_prices --output {tmp_path}/out")
    assert collect_closes(spark.read.parquet(f"{tmp_path}/out")) == collect_closes(
        store.raw_prices.read()
    )


def test_model_version_lifecycle(folders, run):
    run(f"bootstrap STORE --seed {folders['awkward']}/raw_prices.parquet")
    run("import STORE INPUTS --table model_registry")
    train_output = json.loads(
        run("train STORE --model markov --model-version m --cutoff 2024-07-01")
    )
    assert train_output["data"]["train_end"] == "2024-06-30"
    run("activate STORE --model-version v1")
    run("activate STORE --model-version v2")
    assert json.loads(run("rollback STORE --model-version v2")) == {
        "active_model_version": "v1"
    }
    assert json.loads(run("score STORE")) == {"scored_with": "v1"}


def test_every_query_and_command_has_a_description(run):
    assert len(run("list-queries").splitlines()) == len(QUERIES)
    assert all(command.__doc__ for command in COMMANDS.values())


@pytest.mark.parametrize(
    ("line", "reason"),
    [
        ("transform STORE", "no raw table"),
        ("export STORE --table nope", "Unknown table"),
        ("import STORE INPUTS --table raw_prices", "cannot be imported"),
        ("ingest STORE INPUTS --files xml=somewhere", "Unknown layout"),
        (
            "backfill STORE INPUTS --first-day 2025-01-02 --last-day 2025-01-01",
            "after its end",
        ),
        ("query INPUTS --name momentum --parameters folder=x", "no parameter folder"),
    ],
)
def test_invalid_commands_exit_with_error_message(run, line, reason):
    with pytest.raises(SystemExit, match=reason):
        run(line)
