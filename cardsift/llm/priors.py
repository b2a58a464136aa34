"""Empirical Bayes shrinkage of failure rates using a beta-binomial model.

Each group has `trials` and `failures`. Its true rate is modelled as a draw from a beta prior with
mean `prior_rate` and a strength expressed as a number of pseudo-trials.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt

MIN_PRIOR_STRENGTH = 2.0
MAX_PRIOR_STRENGTH = 200.0

# Standard normal quantile for a one-sided 95% bound.
Z_95 = 1.645


def compute_overall_rate(groups: DataFrame) -> float:
    """Return the pooled failure rate, smoothed so it is never 0 or 1 (0.5 with no trials)."""
    failures, trials = groups.agg(F.sum("failures"), F.sum("trials")).first()
    return ((failures or 0) + 0.5) / ((trials or 0) + 1)


def fit_prior_strength(groups: DataFrame) -> float:
    """Estimate the prior strength by the method of moments.

    More overdispersion around `prior_rate` gives a weaker prior, so each group's observed rate
    carries more weight.
    """
    trials = col("trials")
    rate = col("prior_rate")
    chi_square = (col("failures") - trials * rate) ** 2 / (trials * rate * (1 - rate))
    excess, max_excess = (
        groups.filter(trials > 1).agg(F.sum(chi_square - 1), F.sum(trials - 1)).first()
    )
    if not max_excess or excess <= 0:
        return MAX_PRIOR_STRENGTH
    return min(max(max_excess / excess - 1, MIN_PRIOR_STRENGTH), MAX_PRIOR_STRENGTH)


def posterior_rate(
    failures: Column, trials: Column, prior_rate: Column, strength: float
) -> Column:
    return (failures + strength * prior_rate) / (trials + strength)


def with_posterior(groups: DataFrame, strength: float, z: float = Z_95) -> DataFrame:
    """Add the posterior mean `rate` and its one-sided `lower_bound`.

    The bound uses the Wilson score interval to approximate the beta posterior quantile.
    """
    rate = posterior_rate(col("failures"), col("trials"), col("prior_rate"), strength)
    effective_n = col("trials") + strength
    margin = z * sqrt(rate * (1 - rate) / effective_n + z**2 / (4 * effective_n**2))
    lower_bound = (rate + z**2 / (2 * effective_n) - margin) / (1 + z**2 / effective_n)
    return groups.withColumns({"rate": rate, "lower_bound": lower_bound})
