"""Maximum likelihood estimation of a beta prior on failure rates from failure counts."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Upper bound on the prior's effective sample size, reached when the rates show no overdispersion.
MAX_PRIOR_STRENGTH = 1e6

# Grid search: points per round and number of rounds. Each round narrows the interval to the best point's neighbours.
_POINTS, _REFINEMENTS = 17, 7

# Bound on the absolute log odds when searching for the mean.
_LOG_ODDS_BOUND = 30.0


@dataclass(frozen=True)
class BetaPrior:
    """A beta distribution parameterized by `mean` and `strength` (alpha + beta)."""

    mean: float
    strength: float


def _log_gamma(values: np.ndarray) -> np.ndarray:
    """Compute log-gamma up to an additive constant, using Stirling's series with the argument shifted by 8."""
    z = values + 8
    series = (1 / 12 - (1 / 360 - 1 / (1260 * z**2)) / z**2) / z
    return (
        (z - 0.5) * np.log(z)
        - z
        + series
        - np.log(math.prod(values + offset for offset in range(8)))
    )


def _sum_log_rising_factorials(
    starts: np.ndarray, counts: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """For each start, compute the weighted sum over `counts` of log(start * ... * (start + count - 1))."""
    baseline = _log_gamma(starts[..., None])
    chunks = (slice(i, i + 1024) for i in range(0, len(counts), 1024))
    return sum(
        (_log_gamma(starts[..., None] + counts[chunk]) - baseline) @ weights[chunk]
        for chunk in chunks
    )


def _find_argmax(
    func: Callable[[np.ndarray], np.ndarray], low: np.ndarray, high: np.ndarray | float
) -> np.ndarray:
    """Find the argmax of `func` on each interval [low, high] by iterative grid search."""
    for _ in range(_REFINEMENTS):
        step = (high - low) / (_POINTS - 1)
        best_idx = func(np.linspace(low, high, _POINTS)).argmax(axis=0)
        low, high = low + step * np.maximum(best_idx - 1, 0), low + step * np.minimum(
            best_idx + 1, _POINTS - 1
        )
    return (low + high) / 2


def fit_beta_prior(
    trials: np.ndarray, failures: np.ndarray, successes: np.ndarray
) -> BetaPrior:
    """Maximise the beta-binomial likelihood of per-group failure counts, subject to a strength of at least 1.

    The likelihood depends only on three histograms, each with counts in row 0 and the number of groups with that count
    in row 1. Single-trial groups carry no information about dispersion, so no number of them constrains the strength.
    """
    n_trials = trials[0] @ trials[1]
    n_failures = failures[0] @ failures[1]
    if not 0 < n_failures < n_trials or trials[0].max() == 1:
        return BetaPrior(float(n_failures / max(n_trials, 1)), MAX_PRIOR_STRENGTH)

    def log_likelihood(log_odds: np.ndarray, strengths: np.ndarray) -> np.ndarray:
        alphas = strengths / (1 + np.exp(-log_odds))
        betas = strengths / (1 + np.exp(log_odds))
        return (
            _sum_log_rising_factorials(alphas, *failures)
            + _sum_log_rising_factorials(betas, *successes)
            - _sum_log_rising_factorials(strengths, *trials)
        )

    def fit_log_odds(strengths: np.ndarray) -> np.ndarray:
        return _find_argmax(
            lambda log_odds: log_likelihood(log_odds, strengths),
            np.full(strengths.shape, -_LOG_ODDS_BOUND),
            _LOG_ODDS_BOUND,
        )

    def profile_log_likelihood(log_strengths: np.ndarray) -> np.ndarray:
        return log_likelihood(
            fit_log_odds(np.exp(log_strengths)), np.exp(log_strengths)
        )

    strength = np.exp(
        _find_argmax(profile_log_likelihood, np.zeros(1), math.log(MAX_PRIOR_STRENGTH))
    )
    return BetaPrior(
        1 / (1 + math.exp(-fit_log_odds(strength).item())), strength.item()
    )
