"""The command line: apply one training-data operator to a folder of tables and write its result as Parquet."""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence

from marketspark.llm import queries
from marketspark.session import build_session

JOBS = {
    "neighbours": queries.embedding_neighbours,
    "embedding-duplicates": queries.embedding_duplicates,
    "chat": queries.formatted_chats,
    "text-duplicates": queries.simhash_duplicates,
    "languages": queries.document_languages,
    "toxicity": queries.document_toxicity,
    "quality": queries.document_quality,
    "mix": queries.mixing_rates,
    "pack": queries.packed_pieces,
    "shard": queries.document_shards,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and print its output path and row count as JSON."""
    parser = argparse.ArgumentParser(
        prog="python -m marketspark.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(name, help=job.__doc__.splitlines()[0])
        subparser.add_argument(
            "--inputs", required=True, help="the folder of <table>.parquet inputs"
        )
        subparser.add_argument(
            "--output", required=True, help="a folder that does not exist yet"
        )
    args = parser.parse_args(argv)

    spark = build_session()
    JOBS[args.job](spark, args.inputs).write.parquet(args.output)
    print(
        json.dumps(
            {"output": args.output, "n_rows": spark.read.parquet(args.output).count()}
        )
    )
