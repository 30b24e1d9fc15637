"""Three-state Gaussian hidden Markov models of each ticker's daily returns.

These models are recursive, which SQL cannot express. Spark computes the returns and collects them into
one array per ticker, bounded in size by the number of trading days. Each task then processes its tickers
with NumPy. Series are concatenated and the computation is vectorized, so no Python code runs per bar.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.functions.regimes import PROBABILITY_COLUMNS, zero_if_negligible
from marketspark.operators.features import simple_return

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MODEL_NAME = "hidden-markov-regimes"

STATES = 3
MIN_RETURNS = 100
MIN_STDDEV = 0.001

PARAMETERS_SCHEMA = (
    "ticker STRING, state INT, n_returns BIGINT, mean_return DOUBLE, stddev_return DOUBLE, p_start DOUBLE, "
    "p_to_0 DOUBLE, p_to_1 DOUBLE, p_to_2 DOUBLE, log_likelihood DOUBLE"
)

# Large enough to amortize NumPy's per-call overhead, and small enough to limit memory use.
_SERIES_PER_CHUNK = 64
# Added to expected counts so that no state or transition has zero probability.
_PSEUDO_COUNT = 1e-9


@dataclass(frozen=True)
class RegimeModel:
    """Fixed HMM parameters for the bull, bear and sideways states, with a uniform initial distribution."""

    means: tuple[float, float, float] = (0.0015, -0.0035, 0.0)
    stddevs: tuple[float, float, float] = (0.015, 0.03, 0.009)
    stay_probability: float = 0.96

    def __post_init__(self) -> None:
        if not (0 < self.stay_probability < 1 and min(self.stddevs) > 0):
            raise ValueError(
                "Deviations must be positive, and the stay probability strictly between 0 and 1"
            )


DEFAULT_MODEL = RegimeModel()


def filter_regimes(bars: DataFrame, model: RegimeModel = DEFAULT_MODEL) -> DataFrame:
    """Compute filtered state probabilities for each bar with a return, given its ticker's returns up to that bar."""
    transition_matrix = np.where(
        np.eye(STATES),
        model.stay_probability,
        (1 - model.stay_probability) / (STATES - 1),
    )
    params = np.column_stack(
        [model.means, model.stddevs, np.full(STATES, 1 / STATES), transition_matrix]
    )

    def filter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, returns, lengths in _iter_series_chunks(batches):
            steps, _ = _step_matrices(
                returns, lengths, np.repeat(params[..., None], len(lengths), axis=-1)
            )
            tickers = chunk["ticker"].take(np.repeat(np.arange(len(lengths)), lengths))
            columns = [tickers, chunk["dates"].flatten(), *_propagate(steps)]
            yield pa.record_batch(
                columns, names=["ticker", "date", *PROBABILITY_COLUMNS]
            )

    schema = "ticker STRING, date DATE, " + ", ".join(
        f"{name} DOUBLE" for name in PROBABILITY_COLUMNS
    )
    filtered = _collect_return_series(bars).mapInArrow(filter_chunks, schema)
    return filtered.withColumns(
        {name: zero_if_negligible(F.col(name)) for name in PROBABILITY_COLUMNS}
    )


def fit(
    bars: DataFrame, min_returns: int = MIN_RETURNS, tolerance: float = 1e-5
) -> DataFrame:
    """Fit an HMM to each ticker with enough returns. Return one row per state, numbered by ascending mean return.

    Fitting stops only when an iteration improves the log likelihood per return by less than ``tolerance``.
    Convergence is guaranteed because the floor on the standard deviations bounds the likelihood.
    """
    if tolerance <= 0:
        raise ValueError("The tolerance must be positive")
    names = [column.split()[0] for column in PARAMETERS_SCHEMA.split(", ")]

    def fit_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, returns, lengths in _iter_series_chunks(batches):
            params, log_likelihood = _baum_welch(returns, lengths, tolerance)
            state_order = params[:, 0].argsort(axis=0, kind="stable")
            params = np.take_along_axis(params, state_order[:, None], axis=0)
            params[:, 3:] = np.take_along_axis(params[:, 3:], state_order[None], axis=1)
            for state, values in enumerate(params):
                states = np.full(len(lengths), state, np.int32)
                yield pa.record_batch(
                    [chunk["ticker"], states, lengths, *values, log_likelihood],
                    names=names,
                )

    series = (
        _collect_return_series(bars)
        .select("ticker", "returns")
        .filter(F.size("returns") >= min_returns)
    )
    return series.mapInArrow(fit_chunks, PARAMETERS_SCHEMA)


def _collect_return_series(bars: DataFrame) -> DataFrame:
    # The data is small but CPU-intensive; an explicit partition count stops AQE from coalescing it into a few tasks.
    n_partitions = int(bars.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    returns = (
        bars.repartition(n_partitions, "ticker")
        .select("ticker", "date", simple_return(1).alias("value"))
        .dropna()
    )
    series = returns.groupBy("ticker").agg(
        F.sort_array(F.collect_list(F.struct("date", "value"))).alias("series")
    )
    return series.selectExpr(
        "ticker", "series.date AS dates", "series.value AS returns"
    )


def _iter_series_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each chunk of series as a tuple of record batch, concatenated returns and series lengths."""
    for batch in batches:
        for offset in range(0, batch.num_rows, _SERIES_PER_CHUNK):
            chunk = batch.slice(offset, _SERIES_PER_CHUNK)
            lengths = chunk["returns"].value_lengths().to_numpy().astype(np.int64)
            yield chunk, chunk["returns"].flatten().to_numpy(), lengths


def _step_matrices(
    returns: np.ndarray, lengths: np.ndarray, params: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build one matrix per return: the transition probabilities times the destination state's emission density.

    ``params[state, :, series]`` holds the mean, standard deviation, start probability and transition row. A
    series' first matrix has the start probabilities in every row, which resets the chain at the series
    boundary. Each return's densities are divided by their maximum, and the log of that scale is also returned.
    """
    means, stddevs = (
        np.repeat(params[:, column], lengths, axis=-1) for column in (0, 1)
    )
    log_density = -0.5 * ((returns - means) / stddevs) ** 2 - np.log(
        stddevs * np.sqrt(2 * np.pi)
    )
    log_scale = log_density.max(axis=0)
    steps = np.repeat(params[:, 3:], lengths, axis=-1)
    steps[..., lengths.cumsum() - lengths] = params[:, 2]
    steps *= np.exp(log_density - log_scale)
    return steps, log_scale


def _propagate(steps: np.ndarray) -> np.ndarray:
    """Compute the state probabilities after each step with a prefix scan that recursively multiplies adjacent pairs."""
    state_probs = np.empty(steps.shape[1:])
    state_probs[:, 0] = steps[..., 0].sum(axis=0)
    if steps.shape[-1] > 1:
        pair_products = np.einsum("ijt,jkt->ikt", steps[..., :-1:2], steps[..., 1::2])
        state_probs[:, 1::2] = _propagate(
            pair_products / pair_products.sum(axis=(0, 1))
        )
        state_probs[:, 2::2] = np.einsum(
            "it,ijt->jt", state_probs[:, 1:-1:2], steps[..., 2::2]
        )
    return state_probs / state_probs.sum(axis=0)


def _reestimate(
    returns: np.ndarray, lengths: np.ndarray, params: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run one EM iteration and return the updated parameters and the log likelihood of the input parameters."""
    offsets = lengths.cumsum() - lengths

    def sum_by_series(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, offsets, axis=-1)

    transitions, log_scale = _step_matrices(returns, lengths, params)
    forward = np.roll(_propagate(transitions), 1, axis=-1)
    backward = np.roll(
        _propagate(transitions.swapaxes(0, 1)[..., ::-1])[:, ::-1], -1, axis=-1
    )
    backward[:, -1] = 1
    transitions *= forward[:, None]
    log_likelihood = sum_by_series(np.log(transitions.sum(axis=(0, 1))) + log_scale)
    transitions *= backward
    transitions /= transitions.sum(axis=(0, 1))
    posteriors = transitions.sum(axis=0)

    state_counts = sum_by_series(posteriors) + _PSEUDO_COUNT
    means = sum_by_series(posteriors * returns) / state_counts
    variances = (
        sum_by_series(posteriors * (returns - np.repeat(means, lengths, axis=-1)) ** 2)
        / state_counts
    )
    start_counts = posteriors[:, offsets] + _PSEUDO_COUNT
    transition_counts = (
        sum_by_series(transitions) - transitions[..., offsets] + _PSEUDO_COUNT
    )
    return (
        _pack_parameters(means, np.sqrt(variances), start_counts, transition_counts),
        log_likelihood,
    )


def _pack_parameters(
    means: np.ndarray, stddevs: np.ndarray, starts: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    params = np.empty((STATES, 3 + STATES, means.shape[-1]))
    params[:, 0], params[:, 1] = means, np.maximum(stddevs, MIN_STDDEV)
    params[:, 2], params[:, 3:] = starts / starts.sum(
        axis=0
    ), transitions / transitions.sum(axis=1, keepdims=True)
    return params


def _baum_welch(
    returns: np.ndarray, lengths: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best parameters found per series, never worse than a single Gaussian, and their log likelihood."""
    offsets = lengths.cumsum() - lengths
    mean = np.add.reduceat(returns, offsets) / lengths
    abs_dev = np.abs(returns - np.repeat(mean, lengths))
    starts = np.ones((STATES, 1))
    transitions = np.where(np.eye(STATES), 0.9, 0.05)[..., None]
    best_params = _pack_parameters(
        mean,
        np.sqrt(np.add.reduceat(abs_dev**2, offsets) / lengths),
        starts,
        transitions,
    )
    best_loglik = _reestimate(returns, lengths, best_params)[1]

    # Initialize low, medium and high volatility states from the mean absolute deviation, which is robust to jumps.
    params = _pack_parameters(
        mean,
        np.outer([0.5, 1.2, 3.0], np.add.reduceat(abs_dev, offsets) / lengths),
        starts,
        transitions,
    )
    active = np.arange(len(lengths))
    prev_loglik = np.full(len(lengths), -np.inf)
    while len(active):
        next_params, loglik = _reestimate(returns, lengths, params)
        improved = loglik > best_loglik[active]
        best_params[..., active[improved]], best_loglik[active[improved]] = (
            params[..., improved],
            loglik[improved],
        )
        unconverged = loglik - prev_loglik > tolerance * lengths
        returns = returns[np.repeat(unconverged, lengths)]
        lengths = lengths[unconverged]
        active = active[unconverged]
        prev_loglik = loglik[unconverged]
        params = next_params[..., unconverged]
    return best_params, best_loglik
