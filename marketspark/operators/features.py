"""Rolling features, regime labels and training examples.

Windows count observed bars, not calendar days: forward-filled days would add zero returns and understate
volatility. A feature is null until its window is full, and no feature looks ahead to a later bar.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketspark.functions.regimes import classify_regime
from marketspark.operators.calendar import date_window
from marketspark.operators.joins import asof_join_backward
from marketspark.schemas import BAR_KEY

FEATURE_VERSION = "f1"

# The inputs of the regime models, in the order of a model's weights.
MODEL_FEATURES = ("return_5d", "volatility_20d", "momentum_14d")

RETURN_BARS = 5
VOLATILITY_BARS = 20
MOMENTUM_BARS = 14
REGIME_BARS = 5

# How many earlier bars a row's features depend on.
WARM_UP_BARS = max(RETURN_BARS, VOLATILITY_BARS, MOMENTUM_BARS)


def simple_return(lag_bars: int) -> Column:
    """Compute the relative change in the close over the last ``lag_bars`` bars."""
    return (
        F.col("close").cast("double")
        / F.lag("close", lag_bars).over(date_window()).cast("double")
        - 1
    )


def with_rolling_stats(
    df: DataFrame, columns: Sequence[str], window_size: int
) -> DataFrame:
    """Add ``<name>_mean`` and ``<name>_stddev`` over each ticker's last ``window_size`` rows; null if any is missing.

    Spark would recompute a sliding frame for every row. Instead, the moments of adjacent spans are merged until
    they cover the full window, which takes half the time for 20 rows and a quarter for 60. Means are centred on
    the latest span's mean, which avoids catastrophic cancellation and gives exactly 0 for a constant series.
    """
    moments = df.selectExpr(
        "*",
        *(f"double({name}) AS {name}_mean" for name in columns),
        *(f"0D AS {name}_squares" for name in columns),
    )
    span = 1
    while span < window_size:
        n_spans = next(
            factor
            for factor in (5, 4, 3, 2, window_size // span)
            if window_size % (span * factor) == 0
        )
        merged = {}
        for name in columns:
            merged |= _merge_span_moments(
                f"{name}_mean", f"{name}_squares", span, n_spans
            )
        moments, span = moments.withColumns(merged), span * n_spans
    stddevs = (
        f"sqrt({name}_squares / {window_size - 1}) AS {name}_stddev" for name in columns
    )
    return moments.selectExpr("*", *stddevs).drop(
        *(f"{name}_squares" for name in columns)
    )


def _merge_span_moments(
    mean_col: str, m2_col: str, span: int, n_spans: int
) -> dict[str, Column]:
    """Merge the means and sums of squared deviations (M2) of ``n_spans`` adjacent spans of ``span`` rows each."""

    def build_lag_exprs(column: str) -> list[str]:
        return [
            f"lag({column}, {i * span}) OVER (PARTITION BY ticker ORDER BY date)"
            for i in range(1, n_spans)
        ]

    deltas = [
        f"({lagged_mean} - {mean_col})" for lagged_mean in build_lag_exprs(mean_col)
    ]
    delta_sum = " + ".join(deltas)
    squared_delta_sum = " + ".join(f"pow({delta}, 2)" for delta in deltas)
    within_m2 = " + ".join([m2_col, *build_lag_exprs(m2_col)]) if span > 1 else "0"
    between_m2 = f"{span} * ({squared_delta_sum} - pow({delta_sum}, 2) / {n_spans})"
    return {
        mean_col: F.expr(f"{mean_col} + ({delta_sum}) / {n_spans}"),
        m2_col: F.expr(f"{within_m2} + {between_m2}"),
    }


def with_features(bars: DataFrame) -> DataFrame:
    """Add ``return_1d`` and the model features. Column pruning skips any that are not selected downstream."""
    price_changes = bars.withColumns(
        {
            "return_1d": simple_return(1),
            "return_5d": simple_return(RETURN_BARS),
            "momentum_14d": F.col("close")
            - F.lag("close", MOMENTUM_BARS).over(date_window()),
        }
    )
    rolling_stats = with_rolling_stats(price_changes, ["return_1d"], VOLATILITY_BARS)
    return rolling_stats.select(
        *price_changes.columns, F.col("return_1d_stddev").alias("volatility_20d")
    )


def compute_complete_features(bars: DataFrame) -> DataFrame:
    """Compute the model features, dropping bars where any feature is missing."""
    return (
        with_features(bars)
        .select(*BAR_KEY, *MODEL_FEATURES)
        .dropna(subset=MODEL_FEATURES)
    )


def unpivot_features(
    features: DataFrame, feature_names: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Unpivot to one row per bar and ``feature``, with ``value`` cast to double."""
    double_features = features.withColumns(
        {name: F.col(name).cast("double") for name in feature_names}
    )
    return double_features.unpivot(
        list(BAR_KEY), list(feature_names), "feature", "value"
    )


def with_point_in_time_features(
    df: DataFrame, features: DataFrame, time_col: str
) -> DataFrame:
    """Add the model features and ``feature_date`` of the ticker's last bar before the date of ``time_col``.

    The same-day bar is excluded, because its close is not known until the day is over.
    """
    joined = asof_join_backward(
        df, features.select(*BAR_KEY, *MODEL_FEATURES), F.col(time_col).cast("date")
    )
    return joined.withColumnRenamed("date", "feature_date")


def with_regime(bars: DataFrame) -> DataFrame:
    """Add each bar's ``regime``, based on the price change over the last five bars; null for a ticker's first five."""
    lagged = bars.withColumn(
        "_earlier_close", F.lag("close", REGIME_BARS).over(date_window())
    )
    return lagged.withColumn(
        "regime", classify_regime(F.col("close"), F.col("_earlier_close"))
    ).drop("_earlier_close")


def with_label(bars: DataFrame) -> DataFrame:
    """Add the prediction target: the next bar's regime as ``actual``, and its date as ``label_date``."""
    return with_regime(bars).withColumns(
        {
            "actual": F.lead("regime").over(date_window()),
            "label_date": F.lead("date").over(date_window()),
        }
    )


def build_labelled_examples(bars: DataFrame) -> DataFrame:
    """Build training examples from the bars that have every model feature and a label."""
    return (
        with_label(with_features(bars))
        .select(*BAR_KEY, *MODEL_FEATURES, "actual", "label_date")
        .dropna()
    )


def split_by_time(bars: DataFrame, cutoff: datetime.date, horizon: int) -> DataFrame:
    """Set each bar's ``split`` to ``train`` or ``test``, for labels ``horizon`` bars ahead.

    To prevent leakage, a bar before the cutoff is dropped if its label is not known before the cutoff.
    """
    split = F.when(F.col("date") >= cutoff, "test").when(
        F.col("label_date") < cutoff, "train"
    )
    labelled = bars.withColumn(
        "label_date", F.lead("date", horizon).over(date_window())
    )
    return labelled.withColumn("split", split).dropna(subset="split")


def lookahead_violations(
    bars: DataFrame,
    add_features: Callable[[DataFrame], DataFrame],
    feature_names: Sequence[str],
    cutoff: datetime.date,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Return the feature values up to ``cutoff`` that change when later bars are removed.

    ``full_value`` is computed from the whole table and ``truncated_value`` from the bars up to the cutoff.
    """

    def compute_values(df: DataFrame, alias: str) -> DataFrame:
        feature_array = F.array(*(F.col(name).cast("double") for name in feature_names))
        return add_features(df).select(*BAR_KEY, feature_array.alias(alias))

    in_period = F.col("date") <= cutoff
    joined = (
        compute_values(bars, "full")
        .filter(in_period)
        .join(
            compute_values(bars.filter(in_period), "truncated"), list(BAR_KEY), "full"
        )
    )
    comparisons = (
        F.expr(
            f"named_struct('full_value', full[{index}], 'truncated_value', truncated[{index}])"
        ).withField("feature", F.lit(name))
        for index, name in enumerate(feature_names)
    )
    full = F.col("full_value")
    truncated = F.col("truncated_value")
    return (
        joined.filter("NOT full <=> truncated")
        .select(*BAR_KEY, F.inline(F.array(*comparisons)))
        .filter(
            ~full.eqNullSafe(truncated)
            & ~(F.abs(full - truncated) <= tolerance).eqNullSafe(True)
        )
        .select("feature", *BAR_KEY, "full_value", "truncated_value")
    )
