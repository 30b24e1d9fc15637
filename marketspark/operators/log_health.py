"""Hourly log volume, line classification and outage detection for each service."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketspark.functions.times import hour_start
from marketspark.sources.request_logs import parse_log_lines

# With this many expected lines, the probability of seeing none by chance is less than one in a million.
MIN_EXPECTED_LINES = 15


def classified_lines(lines: DataFrame) -> DataFrame:
    """Return each line's ``service``, collection hour and ``kind``: ``record``, ``message`` or ``damaged``."""
    kind = F.expr(
        "CASE WHEN is_record THEN 'record' WHEN coalesce(message = '' OR startswith(message, '{'), true) "
        "THEN 'damaged' ELSE 'message' END"
    )
    hour = hour_start(F.col("collected_at"))
    return parse_log_lines(lines).select(
        "line_id", "service", hour.alias("hour_start"), kind.alias("kind")
    )


def hourly_line_counts(classified: DataFrame) -> DataFrame:
    """Count already deduplicated ``classified_lines`` per service and hour, in total and by kind."""
    aliases = {"record": "n_records", "message": "n_messages", "damaged": "n_damaged"}
    kind_counts = (
        F.count_if(F.col("kind") == kind).alias(name) for kind, name in aliases.items()
    )
    return classified.groupBy("service", "hour_start").agg(
        F.count("*").alias("n_lines"), *kind_counts
    )


def count_hourly_lines(lines: DataFrame) -> DataFrame:
    """Count distinct lines per service and collection hour without reading their text."""
    grouped = lines.groupBy(
        F.col("log_name").alias("service"),
        hour_start(F.col("collected_at")).alias("hour_start"),
    )
    return grouped.agg(F.count_distinct("line_id").alias("n_lines"))


def detect_log_outages(
    hourly_counts: DataFrame, min_expected_lines: float = MIN_EXPECTED_LINES
) -> DataFrame:
    """Find runs of empty hours in which a service was expected to log at least ``min_expected_lines`` lines.

    The baseline is the service's mean ``n_lines`` for that hour of the day, computed separately for weekdays and
    weekends, so a quiet night is not an outage. ``is_open`` marks an outage that lasts through the latest hour
    of any log. Outages shorter than an hour are not detected.
    """
    hour = F.col("hour_start")
    one_hour = F.expr("INTERVAL 1 HOUR")
    bounds = hourly_counts.groupBy("service").agg(
        F.min(hour).alias("first"), F.max(hour).alias("last")
    )
    bounds = bounds.withColumn("last", F.max("last").over(Window.partitionBy()))
    offsets = F.sequence(
        F.lit(0), F.call_function("div", F.col("last") - F.col("first"), one_hour)
    )
    hour_spine = bounds.withColumn("offset", F.explode(offsets))
    hour_spine = hour_spine.withColumn(
        "hour_start", F.col("first") + one_hour * F.col("offset")
    )
    baseline_window = Window.partitionBy(
        "service", F.weekday(hour.cast("date")) >= 5, F.hour(hour)
    )
    window_columns = {
        "usual": F.avg(F.coalesce("n_lines", F.lit(0))).over(baseline_window),
        "run": F.count("n_lines").over(Window.partitionBy("service").orderBy(hour)),
    }
    return (
        hour_spine.join(hourly_counts, ["service", "hour_start"], "left")
        .withColumns(window_columns)
        .filter(F.col("n_lines").isNull())
        .groupBy("service", "run")
        .agg(
            F.min(hour).alias("silent_from"),
            (F.max(hour) + one_hour).alias("silent_until"),
            F.round(F.sum("usual"), 6).alias("expected_lines"),
            F.max(hour == F.col("last")).alias("is_open"),
        )
        .filter(F.col("expected_lines") >= min_expected_lines)
        .drop("run")
    )
