"""Tests for the command-line interface to the training-data operators."""

import json

import pytest

from marketspark.llm import cli
from marketspark.llm.chat import FORMATTED_SCHEMA
from tests.llm.corpus import read_sample_rows


def test_job_writes_output_and_reports_row_count(
    spark, folders, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    output_path = str(tmp_path / "chats")
    cli.main(["chat", "--inputs", folders["sample"], "--output", output_path])
    n_conversations = len(
        {row["conv_id"] for row in read_sample_rows(folders, "conversations")}
    )
    assert json.loads(capsys.readouterr().out) == {
        "output": output_path,
        "n_rows": n_conversations,
    }
    assert spark.read.parquet(output_path).columns == FORMATTED_SCHEMA.names


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.JOBS) <= set(capsys.readouterr().out.split())
