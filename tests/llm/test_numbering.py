"""Tests for row numbering within groups."""

from pyspark.sql import functions as F

from marketspark.llm.numbering import with_group_row_number
from tests.support import rows, table


def test_row_numbers_for_tied_keys_are_independent_of_input_order(spark):
    records = [
        (0, key, text, tag)
        for key in (None, 7)
        for text in (None, "a", "b")
        for tag in (1, 2)
    ]

    def get_numbered_rows(input_records):
        input_df = table(
            spark, "shard INT, doc_id BIGINT, text STRING, tag INT", input_records
        ).coalesce(1)
        nested_df = input_df.withColumn(
            "odd.`name", F.create_map(F.lit("tag"), "tag")
        ).drop("tag")
        numbered_df = with_group_row_number(nested_df, "shard", ["doc_id"], "slot")
        return rows(
            numbered_df.select(
                "slot", "doc_id", "text", F.col("`odd.``name`")["tag"].alias("tag")
            )
        )

    baseline = get_numbered_rows(records)
    assert [slot for slot, *_ in baseline] == list(range(len(records)))
    assert get_numbered_rows(records[::-1]) == baseline
