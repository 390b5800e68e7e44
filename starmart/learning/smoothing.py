"""Empirical Bayes smoothing of relief rates.

A single complaint with relief gives a raw rate of 100%. Shrinking each company's rate toward the
market rate, by a weight estimated from the data, lets small and large companies be ranked together.
"""

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import row_count
from starmart.models.reports import count_responses
from starmart.sources.scratch import materialize

MIN_SHAPE, MAX_SHAPE = 0.01, 10_000.0


def smoothed_relief_rates(facts: DataFrame) -> DataFrame:
    """Return each company's relief rate, shrunk toward a beta prior fitted to all companies."""
    response_counts = count_responses(
        facts.filter("company_name IS NOT NULL"), ["company_name"]
    )
    companies = materialize(response_counts.drop("timely_count"), "relief-counts")
    alpha, beta = fit_beta_prior(companies, "relief_count", "complaint_count")
    with_prior = companies.withColumns(
        {"prior_alpha": F.lit(alpha), "prior_beta": F.lit(beta)}
    )
    posterior_mean = (
        "(relief_count + prior_alpha) / (complaint_count + prior_alpha + prior_beta)"
    )
    return with_prior.withColumn("smoothed_rate", F.expr(posterior_mean))


def fit_beta_prior(
    df: DataFrame, successes_col: str, trials_col: str
) -> tuple[float, float]:
    """Return the shape parameters, within bounds, that maximise the beta-binomial likelihood.

    The likelihood depends only on the histograms of successes, failures and trials, which Spark
    computes. With n trials in total, each histogram has at most sqrt(2n) + 1 values to collect.
    """
    counts = (
        df.selectExpr(
            f"posexplode(array({successes_col}, {trials_col} - {successes_col}, {trials_col}))"
        )
        .groupBy("pos", "col")
        .agg(row_count("frequency"))
        .collect()
    )
    if not counts:
        return 1.0, 1.0
    table = np.array(sorted(counts), dtype=float)
    successes, failures, trials = (
        _Histogram(*table[table[:, 0] == pos, 1:].T) for pos in range(3)
    )

    def log_likelihood(alpha: float, beta: float) -> float:
        return (
            successes.log_rising(alpha)
            + failures.log_rising(beta)
            - trials.log_rising(alpha + beta)
        )

    def optimize_shapes(log_total: float) -> tuple[float, float]:
        """Optimise the shapes for a fixed alpha + beta, where log-likelihood is concave in alpha."""
        total = math.exp(log_total)
        low = max(MIN_SHAPE, total - MAX_SHAPE)
        high = min(MAX_SHAPE, total - MIN_SHAPE)
        alpha = _golden_section_maximize(
            lambda alpha: log_likelihood(alpha, total - alpha), low, high
        )
        return alpha, total - alpha

    def profile_log_likelihood(log_total: float) -> float:
        return log_likelihood(*optimize_shapes(log_total))

    grid = np.linspace(math.log(2 * MIN_SHAPE), math.log(2 * MAX_SHAPE), 25)
    best_idx = int(np.argmax([profile_log_likelihood(point) for point in grid]))
    log_total = _golden_section_maximize(
        profile_log_likelihood,
        grid[max(best_idx - 1, 0)],
        grid[min(best_idx + 1, len(grid) - 1)],
    )
    alpha, beta = np.clip(optimize_shapes(log_total), MIN_SHAPE, MAX_SHAPE)
    return float(alpha), float(beta)


class _Histogram:
    def __init__(self, values: np.ndarray, frequencies: np.ndarray) -> None:
        is_small = values < 32
        self._small = list(
            zip(values[is_small].tolist(), frequencies[is_small].tolist())
        )
        self._large = values[~is_small], frequencies[~is_small]
        self._size = float(frequencies.sum())

    def log_rising(self, shape: float) -> float:
        """Sum ln(Gamma(shape + value) / Gamma(shape)) over all values, up to a constant.

        Large values use Stirling's series without its constant term, which for a very large
        company would cause precision loss in the terms that depend on the shape.
        """
        values, frequencies = self._large
        x = values + shape
        series = (1 / 12 - (1 / 360 - 1 / (1260 * x * x)) / (x * x)) / x
        large_terms = (
            (x - 0.5) * np.log1p(shape / values) + shape * (np.log(values) - 1) + series
        )
        small_sum = sum(
            frequency * math.lgamma(value + shape) for value, frequency in self._small
        )
        return (
            small_sum
            + float(frequencies @ large_terms)
            - self._size * math.lgamma(shape)
        )


def _golden_section_maximize(
    objective: Callable[[float], float], low: float, high: float
) -> float:
    """Return the argmax of a unimodal function using golden-section search."""
    inv_phi = (math.sqrt(5) - 1) / 2
    left = high - inv_phi * (high - low)
    right = low + inv_phi * (high - low)
    f_left = objective(left)
    f_right = objective(right)
    for _ in range(60):
        if f_left < f_right:
            low, left, f_left = left, right, f_right
            right = low + inv_phi * (high - low)
            f_right = objective(right)
        else:
            high, right, f_right = right, left, f_left
            left = high - inv_phi * (high - low)
            f_left = objective(left)
    return max((low, high), key=objective)
