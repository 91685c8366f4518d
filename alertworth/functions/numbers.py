"""Rates, monetary amounts and basic statistics. Values compared to a threshold are rounded as exact decimals."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from alertworth.functions.logic import as_column

MONEY = "decimal(28,2)"
DAYS_PER_MONTH = 30

_COUNT_TYPE = "decimal(18,0)"


def or_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate function: return the sum, or 0 if there are no non-null values."""
    return or_zero(F.sum(value))


def sum_money(amount: Column | str) -> Column:
    """Aggregate function: return the exact sum of dollar amounts, treating null as 0."""
    return sum_or_zero(amount).cast(MONEY)


def precision_pct(fraud_count: Column | str, reviewed_count: Column | str) -> Column:
    """Return precision as a percentage, rounded half-even to two decimals; null if there are no reviews."""
    return F.bround(_percent(fraud_count, reviewed_count), 2).cast("double")


def bad_rate_pct(fraud_count: Column | str, load: Column | str) -> Column:
    """Return the bad rate as a percentage, rounded half-up to two decimals; 0 if there is no load."""
    return or_zero(F.round(_percent(fraud_count, load), 2).cast("double"))


def per_month(value: Column, days: Column, decimal_places: int) -> Column:
    """Scale a value observed over `days` to a monthly rate, rounding half-even."""
    return F.bround(
        value.cast(MONEY) * DAYS_PER_MONTH / days.cast("decimal(6,0)"), decimal_places
    )


def wilson_bounds(successes: Column, trials: Column, z: float) -> tuple[Column, Column]:
    """Return the Wilson score interval bounds as proportions, exactly 0 and 1 at the extremes."""
    centre = successes + z * z / 2
    margin = z * F.sqrt(successes * (1 - successes / trials) + z * z / 4)
    lower = F.when(successes == 0, 0.0).otherwise((centre - margin) / (trials + z * z))
    upper = F.when(successes == trials, 1.0).otherwise(
        (centre + margin) / (trials + z * z)
    )
    return lower, upper


def cohens_kappa(both: str, first_only: str, second_only: str, neither: str) -> Column:
    """Compute Cohen's kappa for two binary signals; null when the expected chance agreement is 1."""
    a, b, c, d = (
        F.col(name).cast("decimal(17,0)")
        for name in (both, first_only, second_only, neither)
    )
    numerator = 2 * (a * d - b * c)
    denominator = (a + b) * (b + d) + (a + c) * (c + d)
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def poisson_weight(*seed_cols: Column | str) -> Column:
    """Sample from Poisson(1) deterministically by hashing the seed columns, so task retries give the same value."""
    hash_value = F.xxhash64(*seed_cols)
    cdf = accumulate(math.exp(-1) / math.factorial(k) for k in range(12))
    return sum(
        (hash_value >= int((probability - 0.5) * 2**64)).cast("int")
        for probability in cdf
    )


def _percent(numerator: Column | str, denominator: Column | str) -> Column:
    return F.try_divide(
        as_column(numerator).cast(_COUNT_TYPE) * 100,
        as_column(denominator).cast(_COUNT_TYPE),
    )
