"""Text files that follow a stored table, such as the JSON responses and the request logs."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame

from marketspark.sources import files
from marketspark.sources.keyed_table import KeyedTable


def extend_feed(
    source: KeyedTable, path: str, to_lines: Callable[[DataFrame], DataFrame]
) -> None:
    """Append the rows written to ``source`` since the last export to the directory ``path`` as text lines.

    Lines are written to a hidden staging directory, which is then renamed to include the source version. That single
    rename both publishes the lines and records progress, so retrying after a failure creates no duplicates.
    Exported data is never read back.
    """
    spark = source.spark
    current_version = source.version()
    exported_version = max(
        (
            int(name.removeprefix("upto-"))
            for name in files.list_names(spark, path, r"upto-\d+")
        ),
        default=0,
    )
    if exported_version < current_version:
        staging_dir = f"{path}/_pending-{uuid.uuid4().hex}"
        to_lines(source.written_since(exported_version, with_origin=True)).write.text(
            staging_dir
        )
        files.rename(spark, staging_dir, f"{path}/upto-{current_version:010d}")
