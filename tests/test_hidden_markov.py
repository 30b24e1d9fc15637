"""Tests for the hidden Markov models against a reference log-space forward algorithm."""

import numpy as np
import pytest

from marketspark.models import hmm
from marketspark.queries.regimes import hmm_fit, hmm_regimes
from tests.support import bars, rows, run_sql, series


def returns_by_ticker(folder):
    histories = run_sql(
        folder,
        "SELECT ticker, list(close::DOUBLE ORDER BY date) FROM raw_prices GROUP BY ticker",
    )
    return {
        ticker: np.array(prices[1:]) / prices[:-1] - 1
        for ticker, prices in rows(histories)
    }


def log_density(value, mean, stddev):
    return -0.5 * ((value - mean) / stddev) ** 2 - np.log(stddev * np.sqrt(2 * np.pi))


def run_reference_forward_pass(returns, means, stddevs, start_probs, transitions):
    """Return the filtered state probabilities at each step and the total log likelihood."""
    prior = np.array(start_probs)
    filtered = []
    log_likelihood = 0.0
    for value in returns:
        log_joint = np.log(prior) + log_density(
            value, np.array(means), np.array(stddevs)
        )
        log_evidence = np.logaddexp.reduce(log_joint)
        log_likelihood += log_evidence
        filtered.append(np.exp(log_joint - log_evidence))
        prior = filtered[-1] @ transitions
    return filtered, log_likelihood


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_filtered_probabilities(spark, folders, data):
    transitions = np.full((3, 3), 0.02) + 0.94 * np.eye(3)
    expected = [
        probs
        for returns in returns_by_ticker(folders[data]).values()
        for probs in run_reference_forward_pass(
            returns,
            [0.0015, -0.0035, 0],
            [0.015, 0.03, 0.009],
            [1 / 3] * 3,
            transitions,
        )[0]
    ]
    actual = [row[2:] for row in rows(hmm_regimes(spark, folders[data]))]
    np.testing.assert_allclose(
        actual, np.where(np.less(expected, 1e-12), 0, expected), rtol=1e-8
    )


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_fit_log_likelihood_matches_reference_and_beats_single_gaussian(
    spark, folders, data
):
    histories = {
        ticker: returns
        for ticker, returns in returns_by_ticker(folders[data]).items()
        if len(returns) >= 100
    }
    fitted = rows(hmm_fit(spark, folders[data]))
    expected_states = [
        (ticker, state, len(returns))
        for ticker, returns in histories.items()
        for state in range(3)
    ]
    assert [row[:3] for row in fitted] == expected_states

    gains = []
    for ticker, returns in histories.items():
        means, stddevs, start_probs, *transition_cols, log_likelihood = np.array(
            [row[3:] for row in fitted if row[0] == ticker]
        ).T
        transitions = np.array(transition_cols).T
        assert list(means) == sorted(means) and stddevs.min() >= 0.001
        assert [start_probs.sum(), *transitions.sum(axis=1)] == pytest.approx([1] * 4)
        assert log_likelihood == pytest.approx(
            [
                run_reference_forward_pass(
                    returns, means, stddevs, start_probs, transitions
                )[1]
            ]
            * 3,
            rel=1e-9,
        )
        gains.append(
            log_likelihood[0]
            - log_density(returns, returns.mean(), max(returns.std(), 0.001)).sum()
        )
    assert all(gain > -0.01 for gain in gains)
    assert sum(gains) >= 0.03 * sum(map(len, histories.values()))


def test_fit_recovers_synthetic_regimes_and_handles_constant_series(spark):
    rng = np.random.default_rng(3)
    stddevs = np.repeat(rng.choice([0.004, 0.015, 0.05], 60), 50)
    prices = np.round(1000 * np.cumprod(1 + rng.normal(0, stddevs)), 4)
    fitted = rows(
        hmm.fit(bars(spark, [*series("A", prices), *series("FLAT", [5] * 101)])),
        "ticker",
        "stddev_return",
    )
    assert [stddev for _, stddev in fitted] == pytest.approx(
        [0.004, 0.015, 0.05, 0.001, 0.001, 0.001], rel=0.1
    )


def test_rejects_model_with_absorbing_states():
    with pytest.raises(ValueError, match="stay probability"):
        hmm.RegimeModel(stay_probability=1)
