"""Constraint checks and audits for vendor bars and the stored price tables.

Parquet enforces no constraints, so every job runs these checks before writing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketspark.functions.bars import (
    broken_rules,
    is_valid_vendor_bar,
    to_price,
    to_volume,
)
from marketspark.operators.calendar import date_window
from marketspark.operators.keyed import last_per_key
from marketspark.schemas import (
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    PRICE_COLUMNS,
    VENDOR_ROW_KEY,
)


def coerce_types(vendor_bars: DataFrame) -> DataFrame:
    """Round and cast vendor doubles to the price table's types. Unrepresentable values become null."""
    return vendor_bars.withColumns(
        {name: to_price(name) for name in PRICE_COLUMNS}
        | {"volume": to_volume("volume")}
    )


def get_invalid_bars(vendor_bars: DataFrame) -> DataFrame:
    """Return vendor bars that violate a constraint, with their original values and ``broken_rules``."""
    invalid_bars = vendor_bars.filter(~is_valid_vendor_bar()).withColumn(
        "_original", F.struct("*")
    )
    return coerce_types(invalid_bars).select(
        "_original.*", broken_rules().alias("broken_rules")
    )


def require_valid(bars: DataFrame) -> DataFrame:
    """Validate typed bars lazily, failing the job that reads them on the first constraint violation."""
    message = F.format_string(
        "The bar of %s on %s breaks %s",
        "ticker",
        F.expr("string(date)"),
        broken_rules()[0],
    )
    return bars.filter(
        F.when(F.size(broken_rules()) == 0, True).otherwise(
            F.raise_error(message).isNull()
        )
    )


def rule_violations(vendor_bars: DataFrame) -> DataFrame:
    """Return one row per distinct vendor bar and violated ``rule``."""
    invalid_bars = get_invalid_bars(vendor_bars).dropDuplicates(list(VENDOR_ROW_KEY))
    return invalid_bars.select(
        *VENDOR_ROW_KEY, F.explode("broken_rules").alias("rule"), *BAR_KEY
    )


def summarize_violated_rules(rules_col: str = "broken_rules") -> Column:
    """Aggregate a group's distinct violated rules into a sorted, comma-separated string."""
    return F.array_join(
        F.sort_array(F.array_distinct(F.flatten(F.collect_set(rules_col)))), ","
    )


def get_latest_valid_bars(vendor_bars: DataFrame) -> DataFrame:
    """Return the latest valid vendor bar per ticker and date, rounded. Invalid bars are skipped individually."""
    return coerce_types(
        last_per_key(vendor_bars.filter(is_valid_vendor_bar()), BAR_KEY, VENDOR_ROW_KEY)
    )


def find_duplicate_keys(vendor_bars: DataFrame) -> DataFrame:
    """Return duplicate keys with their counts of rows, downloads and distinct rounded values.

    Most rows are unique, so a map-side distinct count would hold a task's entire input in a hash table.
    Instead, rows are ranked after a single shuffle by key; each sort covers one shuffle partition and can spill.
    """
    by_key = Window.partitionBy(*BAR_KEY)
    by_download = by_key.orderBy(F.asc_nulls_last("ingest_id"))
    by_values = by_key.orderBy(*BAR_VALUE_COLUMNS)
    download_no = (
        F.when(F.isnull("ingest_id"), 0)
        .otherwise(F.dense_rank().over(by_download))
        .cast("bigint")
    )
    duplicates = (
        vendor_bars.dropna(subset="date")
        .withColumn("download_no", download_no)
        .withColumns(
            {
                "n_rows": F.count("*").over(by_key),
                "n_downloads": F.max("download_no").over(by_key),
            }
        )
        .filter("n_rows > 1")
    )
    ranks = {
        "n_versions": F.dense_rank().over(by_values).cast("bigint"),
        "copy_no": F.row_number().over(by_values),
    }
    last_rows = coerce_types(duplicates).withColumns(ranks).filter("copy_no = n_rows")
    return last_rows.select(*BAR_KEY, "n_rows", "n_downloads", "n_versions")


def check_date_order(vendor_bars: DataFrame, block_bits: int = 16) -> DataFrame:
    """Count the rows in each download whose date is not later than the previous non-null date.

    Each download is split into blocks of ``2**block_bits`` row positions, and each block is reduced to a summary row.
    Adjacent blocks are then merged ``2**block_bits`` at a time, checking order across boundaries, until one remains.
    This limits every window partition to the block size, however large the download or sparse its row numbers.
    """

    def violation_aggs(
        date_col: str, previous_col: str, row_no_col: str
    ) -> tuple[Column, Column, Column]:
        day_diff = F.datediff(date_col, previous_col)
        return (
            F.count_if(day_diff < 0),
            F.count_if(day_diff == 0),
            F.min(F.when(day_diff <= 0, F.col(row_no_col))),
        )

    def previous_non_null(
        date_col: str, partition_cols: list[str], order_by: str
    ) -> Column:
        preceding = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.last(date_col, ignorenulls=True).over(preceding)

    dated_row_no = F.when(F.col("date").isNotNull(), F.col("row_no"))
    n_backward, n_same_day, first_bad_row_no = violation_aggs(
        "date", "previous", "row_no"
    )
    blocks = (
        vendor_bars.select(*VENDOR_ROW_KEY, "date")
        .distinct()
        .withColumn("block", F.shiftright("row_no", block_bits))
        .withColumn(
            "previous", previous_non_null("date", ["ingest_id", "block"], "row_no")
        )
        .groupBy("ingest_id", "block")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("date").isNull()).alias("n_undated"),
            n_backward.alias("n_backward"),
            n_same_day.alias("n_same_day"),
            first_bad_row_no.alias("first_bad_row_no"),
            F.min(dated_row_no).alias("first_row_no"),
            F.min_by("date", dated_row_no).alias("first_date"),
            F.max_by("date", dated_row_no).alias("last_date"),
        )
    )
    n_backward, n_same_day, first_bad_row_no = violation_aggs(
        "first_date", "previous", "first_row_no"
    )
    for merged_bits in range(block_bits, 64, block_bits):
        group_cols = (
            ["ingest_id", "block"] if merged_bits + block_bits < 64 else ["ingest_id"]
        )
        blocks = (
            blocks.withColumn("block", F.shiftright("block", block_bits))
            .withColumn(
                "previous", previous_non_null("last_date", group_cols, "first_row_no")
            )
            .groupBy(*group_cols)
            .agg(
                F.sum("n_rows").alias("n_rows"),
                F.sum("n_undated").alias("n_undated"),
                (F.sum("n_backward") + n_backward).alias("n_backward"),
                (F.sum("n_same_day") + n_same_day).alias("n_same_day"),
                F.least(F.min("first_bad_row_no"), first_bad_row_no).alias(
                    "first_bad_row_no"
                ),
                F.min("first_row_no").alias("first_row_no"),
                F.min_by("first_date", "first_row_no").alias("first_date"),
                F.max_by("last_date", "first_row_no").alias("last_date"),
            )
        )
    downloads = blocks.drop("first_row_no", "first_date", "last_date")
    return downloads.withColumn("is_monotonic", F.col("first_bad_row_no").isNull())


def find_out_of_range_prices(bars: DataFrame) -> DataFrame:
    """Return one row per open or close outside its bar's low-high range, with the signed ``excess``."""
    return (
        bars.unpivot([*BAR_KEY, "low", "high"], ["open", "close"], "field", "price")
        .filter("price > high OR price < low")
        .selectExpr(
            *BAR_KEY,
            "field",
            "price",
            "low",
            "high",
            "price - IF(price > high, high, low) AS excess",
        )
    )


def find_conflicting_bars(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return keys whose values differ between two typed bar tables, with both as structs and the conflict ``kind``."""

    def pack_values(bars: DataFrame, alias: str) -> DataFrame:
        return bars.select(
            *BAR_KEY, F.struct(*bars.drop(*BAR_KEY).columns).alias(alias)
        )

    def columns_match(
        stored_cols: tuple[str, ...], incoming_cols: tuple[str, ...]
    ) -> Column:
        pairs = zip(stored_cols, incoming_cols, strict=True)
        return F.expr(
            " AND ".join(f"stored.{left} = offered.{right}" for left, right in pairs)
        )

    kind = (
        F.when(columns_match(PRICE_COLUMNS, PRICE_COLUMNS), "volume_only")
        .when(
            columns_match(PRICE_COLUMNS, ("close", "high", "low", "open")),
            "open_close_swapped",
        )
        .otherwise("price")
    )
    joined = pack_values(stored, "stored").join(
        pack_values(incoming, "offered"), list(BAR_KEY)
    )
    return joined.filter(
        ~columns_match(BAR_VALUE_COLUMNS, BAR_VALUE_COLUMNS)
    ).withColumn("kind", kind)


def swapped_open_close(
    bars: DataFrame, min_steps: int = 20, max_ratio: float = 0.5
) -> DataFrame:
    """Detect tickers whose open and close columns appear swapped, without a reference source.

    The open is normally near the previous close. ``stored_gap`` is the mean absolute log ratio of the two,
    and ``swapped_gap`` is the same metric with the columns swapped. A ticker is flagged if it has at least
    ``min_steps`` pairs of consecutive bars and ``swapped_gap`` is less than ``max_ratio`` times ``stored_gap``.
    """

    def gap(open_col: str, close_col: str) -> Column:
        return F.abs(
            F.log(F.col(open_col).cast("double") / F.lag(close_col).over(date_window()))
        )

    return (
        bars.select(
            "ticker",
            gap("open", "close").alias("stored"),
            gap("close", "open").alias("swapped"),
        )
        .groupBy("ticker")
        .agg(
            F.count("stored").alias("n_steps"),
            *(F.avg(name).alias(f"{name}_gap") for name in ("stored", "swapped")),
        )
        .filter(
            (F.col("n_steps") >= min_steps)
            & (F.col("swapped_gap") < F.col("stored_gap") * max_ratio)
        )
    )


def reconcile_clean_table(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Count the clean table's current, stale, missing and orphaned days per ticker.

    The expected forward-filled table is never materialized. Both tables are merged into one sorted series per ticker:
    each clean row is compared with the latest raw bar as of its date, and date gaps between rows count as missing.
    """
    values = F.struct(*BAR_VALUE_COLUMNS)
    combined = raw.select(*BAR_KEY, values.alias("raw")).unionByName(
        clean.select(*BAR_KEY, values.alias("clean")), allowMissingColumns=True
    )
    daily = (
        combined.repartition("ticker")
        .groupBy(*BAR_KEY)
        .agg(F.max("raw").alias("raw"), F.max("clean").alias("clean"))
        .withColumns(
            {
                "expected": F.last("raw", ignorenulls=True).over(date_window()),
                "next_date": F.lead("date").over(date_window()),
                "last_bar": F.max(F.expr("IF(raw IS NOT NULL, date, NULL)")).over(
                    Window.partitionBy("ticker")
                ),
            }
        )
        .withColumn("is_expected", F.expr("expected IS NOT NULL AND date <= last_bar"))
        .withColumn(
            "skipped",
            F.expr(
                "IF(is_expected AND date < last_bar, datediff(next_date, date) - 1, 0)"
            ),
        )
    )
    return daily.groupBy("ticker").agg(
        F.expr("count_if(is_expected AND clean = expected) AS n_current"),
        F.expr("count_if(is_expected AND clean != expected) AS n_stale"),
        F.expr("count_if(clean IS NULL) + sum(skipped) AS n_missing"),
        F.expr("count_if(NOT is_expected) AS n_orphaned"),
        F.expr(
            "min(CASE WHEN is_expected AND NOT clean <=> expected THEN date "
            "WHEN skipped > 0 THEN date_add(date, 1) END) AS first_wrong_date"
        ),
    )
