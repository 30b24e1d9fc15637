"""Model activation history and version resolution for requests.

The registry and activation tables have one row per release. They do not grow with bar or request volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketspark.models.linear import has_valid_weights
from marketspark.operators.calendar import explode_date_range
from marketspark.operators.keyed import MAX_BROADCAST_KEYS
from marketspark.operators.serving import BASELINE_VERSION

_ACTIVATION_ORDER = ("activated_at", "activation_id")
_DAY_SALT_BUCKETS = 64


def latest_activation(activations: DataFrame) -> DataFrame:
    """Return the most recent activation, or an empty DataFrame if there is none."""
    return activations.orderBy(*map(F.desc, _ACTIVATION_ORDER)).limit(1)


def active_weights(activations: DataFrame, registry: DataFrame) -> dict | None:
    """Return the active version's registry entry, or ``None`` if it is missing or lacks valid logistic weights."""
    entry = (
        latest_activation(activations)
        .join(registry.filter(has_valid_weights()), "model_version")
        .first()
    )
    return entry.asDict() if entry else None


def activation_periods(activations: DataFrame) -> DataFrame:
    """Number the activations chronologically and give each a validity interval that ends at the next activation."""
    window = Window.orderBy(*_ACTIVATION_ORDER)
    return activations.select(
        F.row_number().over(window).alias("activation_no"),
        "model_version",
        F.col("activated_at").alias("valid_from"),
        F.lead("activated_at").over(window).alias("valid_to"),
    )


def with_activation(
    requests: DataFrame, activations: DataFrame, max_broadcast: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Add the ``activation_no`` and ``active_version`` as of ``received_at``, or null before the first activation.

    Each period is exploded into one row per day, which turns the range join into an equi-join. Requests after the
    last activation use its date as their join key, so that key may be heavily skewed. The exploded periods are
    therefore broadcast if they have at most ``max_broadcast`` rows; otherwise the join key is salted.
    """
    first_day = F.col("valid_from").cast("date")
    last_day = F.coalesce("valid_to", "valid_from").cast("date")
    period_days = (
        activation_periods(activations)
        .withColumnRenamed("model_version", "active_version")
        .withColumn("period_day", explode_date_range(first_day, last_day))
    )
    latest_activation_day = activations.agg(F.max("activated_at").cast("date")).scalar()
    join_condition = "request_day = period_day AND received_at >= valid_from AND (valid_to IS NULL OR received_at < valid_to)"
    if period_days.count() <= max_broadcast:
        period_days = F.broadcast(period_days)
    else:
        period_days = period_days.withColumn(
            "day_copy", F.explode(F.sequence(F.lit(0), F.lit(_DAY_SALT_BUCKETS - 1)))
        )
        join_condition += (
            f" AND pmod(hash(received_at), {_DAY_SALT_BUCKETS}) = day_copy"
        )
    return (
        requests.withColumn(
            "request_day",
            F.least(F.col("received_at").cast("date"), latest_activation_day),
        )
        .join(period_days, F.expr(join_condition), "left")
        .select(*requests.columns, "activation_no", "active_version")
    )


def resolve_versions(
    requests: DataFrame, activations: DataFrame, default: str = BASELINE_VERSION
) -> DataFrame:
    """Resolve ``model_version`` (explicit, then active, then ``default``) and record the source in ``resolved_by``."""
    resolved_by = F.expr(
        "CASE WHEN model_version IS NOT NULL THEN 'explicit' WHEN active_version IS NOT NULL THEN 'active' "
        "ELSE 'default' END"
    )
    version = F.coalesce("model_version", "active_version", F.lit(default))
    return (
        with_activation(requests, activations)
        .withColumns({"resolved_by": resolved_by, "model_version": version})
        .drop("activation_no", "active_version")
    )


def with_registry_entry(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Left join the registry on an exact ``model_version`` match and add an ``is_registered`` flag."""
    entries = registry.withColumn("is_registered", F.lit(True))
    return df.join(entries, "model_version", "left").fillna({"is_registered": False})


def traffic_by_activation(requests: DataFrame, activations: DataFrame) -> DataFrame:
    """Return each activation period with its count of distinct requests that did not specify a version."""
    unpinned = (
        requests.filter(F.col("model_version").isNull())
        .select("request_no", "received_at")
        .distinct()
    )
    counts = (
        with_activation(unpinned, activations)
        .groupBy("activation_no")
        .agg(F.count("*").alias("n_requests"))
    )
    return (
        activation_periods(activations)
        .join(counts, "activation_no", "left")
        .fillna({"n_requests": 0})
    )
