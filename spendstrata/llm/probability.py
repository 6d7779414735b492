"""Probability distribution functions used to derive thresholds."""

import math


def binomial_cdf(successes: int, trials: int, p: float) -> float:
    return sum(
        math.comb(trials, i) * p**i * (1 - p) ** (trials - i)
        for i in range(successes + 1)
    )


def normal_tail(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


def chi2_tail(statistic: float, dof: int) -> float:
    """Return the chi-squared survival function at ``statistic``. Intended for small degrees of freedom."""
    if statistic <= 0:
        return 1.0
    half = statistic / 2
    powers = (dof % 2 / 2 + i for i in range(dof // 2))
    series = sum(
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )
    return min(1.0, series + dof % 2 * math.erfc(math.sqrt(half)))


def chi2_cutoff(alpha: float, dof: int) -> float:
    """Return the chi-squared critical value for the upper-tail probability ``alpha``."""
    low, high = 0.0, 2000.0 + 2 * dof
    while high - low > 1e-10:
        middle = (low + high) / 2
        low, high = (middle, high) if chi2_tail(middle, dof) > alpha else (low, middle)
    return high
