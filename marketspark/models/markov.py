"""Markov chains over the regimes of consecutive bars. All probabilities use Laplace (add-one) smoothing."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketspark.functions.regimes import (
    PROBABILITY_COLUMNS,
    REGIMES,
    predicted_regime,
    laplace_smooth,
)
from marketspark.operators.calendar import date_window
from marketspark.operators.features import with_label, with_regime
from marketspark.operators.joins import asof_join_backward, lookup_join
from marketspark.operators.serving import RequestScorer, Scorer, format_prediction
from marketspark.schemas import BAR_KEY

MODEL_NAME = "markov-regimes"
# This version is refitted on every bar, so it has no stored artifact.
RUNNING_VERSION = "markov-running"

_TRANSITION_PAIRS = tuple(product(REGIMES, REGIMES))


def transitions(bars: DataFrame) -> DataFrame:
    """Return the bars that have a ``regime``, adding ``from_regime`` and ``from_date`` from the previous bar."""
    return _with_previous_regime(with_regime(bars)).dropna(subset="regime")


def running_probabilities(bars: DataFrame) -> DataFrame:
    """Return each bar's regime and next-regime probabilities, based on its ticker's transitions up to that bar."""
    expanding_window = date_window().rowsBetween(Window.unboundedPreceding, 0)
    return _with_transition_probabilities(transitions(bars), expanding_window).select(
        *BAR_KEY, "regime", "n_transitions", *PROBABILITY_COLUMNS
    )


def quarterly_walk_forward(bars: DataFrame) -> DataFrame:
    """Predict each bar's next regime from the transitions that ended before its calendar quarter.

    The model is just transition counts, so one running sum covers all folds without duplicating rows per fold.
    """
    labelled = _with_previous_regime(with_label(bars)).withColumn(
        "fold_start", F.trunc("date", "quarter")
    )
    fold_window = Window.partitionBy("ticker").orderBy(F.unix_date("fold_start"))
    scored = _with_transition_probabilities(
        labelled, fold_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return scored.dropna(subset=["regime", "actual"]).select(
        *BAR_KEY,
        "fold_start",
        "regime",
        F.col("n_transitions").alias("n_train"),
        *PROBABILITY_COLUMNS,
        predicted_regime().alias("predicted"),
        "actual",
    )


def fit(transitions_df: DataFrame, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """Return nine rows per key, with each transition's count and probability. Empty ``keys`` pools all tickers."""
    cells = ", ".join(
        f"'{start}', '{end}', n_{start}_{end}, p1_{start}_{end}"
        for start, end in _TRANSITION_PAIRS
    )
    return _one_step_matrix(transitions_df, keys).selectExpr(
        *keys,
        f"stack({len(_TRANSITION_PAIRS)}, {cells}) AS (from_regime, to_regime, n_transitions, probability)",
        "train_end",
    )


def score(
    transitions_df: DataFrame, model: DataFrame, keys: Sequence[str] = ("ticker",)
) -> DataFrame:
    """Join a fitted model's probabilities to each transition, and rename its destination regime to ``actual``."""
    probs = model.groupBy(*keys, "from_regime").agg(
        *(
            F.expr(f"max(IF(to_regime = '{regime}', probability, NULL)) AS p_{regime}")
            for regime in REGIMES
        )
    )
    return lookup_join(
        transitions_df, probs, [*keys, "from_regime"], "inner"
    ).withColumnRenamed("regime", "actual")


def forecast(bars: DataFrame, horizons: Sequence[int] = (1, 5, 20)) -> DataFrame:
    """Forecast each ticker's regime probabilities ``p_<n>`` at each horizon (in bars), and its stationary distribution.

    The transition matrix is held in nine columns and raised to each power by repeated squaring.
    """
    matrices = _one_step_matrix(transitions(bars), ["ticker"])
    for horizon in horizons:
        matrices = _with_matrix_power(matrices, horizon)
    matrices = matrices.withColumns(
        {f"weight_{regime}": _stationary_weight(regime) for regime in REGIMES}
    )
    total_weight = F.expr(" + ".join(f"weight_{regime}" for regime in REGIMES))

    def build_forecast_struct(end: str) -> Column:
        return F.struct(
            F.lit(end).alias("regime"),
            "last_regime",
            *(
                _matrix_cell(f"p{horizon}", "last_regime", end).alias(f"p_{horizon}")
                for horizon in horizons
            ),
            (F.col(f"weight_{end}") / total_weight).alias("p_long_run"),
        )

    return matrices.select(
        "ticker", F.inline(F.array(*map(build_forecast_struct, REGIMES)))
    )


def next_bar_scorer(bars: DataFrame) -> Scorer:
    """Build a next-bar scorer for current requests. Tickers with fewer than six bars get no prediction."""
    matrices = _one_step_matrix(transitions(bars), ["ticker"])
    probs = matrices.select(
        "ticker",
        *(_matrix_cell("p1", "last_regime", end).alias(f"p_{end}") for end in REGIMES),
    )
    # The regime depends only on the five-bar return.
    predictions = format_prediction(
        probs.withColumn("top_features", F.lit(["return_5d"]))
    )
    return lambda tickers: tickers.join(predictions, "ticker")


def running_scorer(bars: DataFrame) -> RequestScorer:
    """Build a point-in-time scorer that uses the forecast from the ticker's last bar before the request date."""
    probs = running_probabilities(bars).select(*BAR_KEY, *PROBABILITY_COLUMNS)
    metadata = {
        "model_version": F.lit(RUNNING_VERSION),
        "top_features": F.lit(["return_5d"]),
    }
    return lambda requests: asof_join_backward(
        requests, probs, F.col("received_at").cast("date")
    ).withColumns(metadata)


def with_position(bars: DataFrame) -> DataFrame:
    """Add ``position``: long if the ticker has so far moved from this regime to bull more than to bear, else flat."""
    expanding_window = date_window().rowsBetween(Window.unboundedPreceding, 0)
    counts = _with_transition_probabilities(
        _with_previous_regime(with_regime(bars)), expanding_window
    )
    return counts.select(
        *bars.columns, F.expr("IF(n_bull > n_bear, 'long', 'flat') AS position")
    )


def _with_previous_regime(labelled: DataFrame) -> DataFrame:
    return labelled.withColumns(
        {f"from_{name}": F.lag(name).over(date_window()) for name in ("regime", "date")}
    )


def _count_transitions(start: str, end: str) -> Column:
    return F.expr(f"count_if(from_regime = '{start}' AND regime = '{end}')")


def _matrix_cell(prefix: str, start_col: str, end: str) -> Column:
    """Select the column ``<prefix>_<start>_<end>``, reading each row's start regime from ``start_col``."""
    cases = " ".join(f"WHEN '{start}' THEN {prefix}_{start}_{end}" for start in REGIMES)
    return F.expr(f"CASE {start_col} {cases} END")


def _with_transition_probabilities(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the transition probabilities from each row's regime, based on the ``n_transitions`` in ``window``."""
    return (
        df.withColumns(
            {
                f"n_{start}_{end}": _count_transitions(start, end).over(window)
                for start, end in _TRANSITION_PAIRS
            }
        )
        .withColumns({f"n_{end}": _matrix_cell("n", "regime", end) for end in REGIMES})
        .withColumn("n_transitions", F.expr(" + ".join(f"n_{end}" for end in REGIMES)))
        .withColumns(
            {
                f"p_{end}": laplace_smooth(F.col(f"n_{end}"), F.col("n_transitions"))
                for end in REGIMES
            }
        )
    )


def _one_step_matrix(transitions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the transition counts ``n_<from>_<to>`` and probabilities ``p1_<from>_<to>`` per key."""
    counts = transitions_df.groupBy(*keys).agg(
        *(
            _count_transitions(start, end).alias(f"n_{start}_{end}")
            for start, end in _TRANSITION_PAIRS
        ),
        F.max("date").alias("train_end"),
        F.max_by("regime", "date").alias("last_regime"),
    )
    row_sums = {
        start: F.expr(" + ".join(f"n_{start}_{end}" for end in REGIMES))
        for start in REGIMES
    }
    return counts.withColumns(
        {
            f"p1_{start}_{end}": laplace_smooth(
                F.col(f"n_{start}_{end}"), row_sums[start]
            )
            for start, end in _TRANSITION_PAIRS
        }
    )


def _with_matrix_power(matrices: DataFrame, steps: int) -> DataFrame:
    if steps < 1:
        raise ValueError(f"A horizon must be at least one bar, got {steps}")
    if f"p{steps}_bull_bull" in matrices.columns:
        return matrices
    left_power = 1 if steps % 2 else steps // 2
    right_power = steps - left_power

    def compute_cell(start: str, end: str) -> Column:
        return F.expr(
            " + ".join(
                f"p{left_power}_{start}_{via} * p{right_power}_{via}_{end}"
                for via in REGIMES
            )
        )

    factors = _with_matrix_power(_with_matrix_power(matrices, left_power), right_power)
    return factors.withColumns(
        {
            f"p{steps}_{start}_{end}": compute_cell(start, end)
            for start, end in _TRANSITION_PAIRS
        }
    )


def _stationary_weight(end: str) -> Column:
    """Return a state's unnormalized stationary probability: its spanning trees' weight (Markov chain tree theorem)."""
    a, b = (regime for regime in REGIMES if regime != end)
    return F.expr(
        f"p1_{a}_{end} * p1_{b}_{end} + p1_{a}_{b} * p1_{b}_{end} + p1_{b}_{a} * p1_{a}_{end}"
    )
