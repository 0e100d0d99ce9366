"""Interest rate conversions and a solver for annuity returns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    exp,
    expm1,
    greatest,
    lit,
    log,
    signum,
    struct,
    when,
)

from bondmill.model import YIELD

# Enough for full double precision even with ten thousand years of monthly payments.
_NEWTON_STEPS = 16
# Convergence is quadratic: the remaining error is about the square of the last step size.
_CONVERGENCE_TOLERANCE = 1e-8
_NEAR_ZERO = 1e-9


def is_plausible_rate(percent: Column) -> Column:
    """Check the rate is in range. Outliers are source errors, and -100% or less cannot be compounded."""
    return (percent > -100) & (percent < 1000)


def growth_factor(percent: Column) -> Column:
    return 1 + percent / 100


def monthly_factor(annual_percent: Column) -> Column:
    """Return the monthly growth factor that compounds to the annual rate."""
    return F.pow(growth_factor(annual_percent), 1 / 12)


def monthly_rate(annual_percent: Column) -> Column:
    """Convert an annual rate in percent to a monthly rate as a fraction."""
    return monthly_factor(annual_percent) - 1


def annual_yield(annual_percent: Column) -> Column:
    """Return the monthly rate compounded over a year, as a fraction rounded half up to six places.

    Compounding cancels the twelfth root, so this is the annual rate divided by 100. Decimal
    arithmetic avoids floating-point error from the two powers, which could affect rounding ties.
    """
    return (annual_percent.cast("decimal(8,4)") / 100).cast(YIELD)


def solve_annuity_growth(periods: Column, multiple: Column) -> Column:
    """Solve ``g + g^2 + ... + g^periods = multiple`` for the positive growth factor ``g``.

    In ``x = ln g`` the logarithm of that sum is convex with a slope between 1 and ``periods``, so
    Newton's method converges from any initial guess and no power can overflow.
    """
    n = periods.cast("double")
    target = log(multiple)

    def newton_step(x: Column) -> Column:
        abs_x, slope_at_zero = F.abs(x), (n + 1) / 2
        numerator = -expm1(-n * abs_x)
        denominator = -expm1(-abs_x)
        log_sum = greatest(x, n * x) + log(numerator / denominator)
        slope = slope_at_zero + signum(x) * (
            n / numerator - 1 / denominator - (n - 1) / 2
        )
        step_from_zero = (target - log(n)) / slope_at_zero
        return when(n * abs_x < _NEAR_ZERO, step_from_zero).otherwise(
            x - (log_sum - target) / slope
        )

    def make_state(current: Column, previous: Column) -> Column:
        return struct(current.alias("latest"), previous.alias("earlier"))

    def update_state(state: Column, _: Column) -> Column:
        has_converged = n * F.abs(state.latest - state.earlier) < _CONVERGENCE_TOLERANCE
        return when(has_converged, state).otherwise(
            make_state(newton_step(state.latest), state.latest)
        )

    initial_state = make_state(lit(0.0), lit(1.0))
    final_state = aggregate(
        array_repeat(lit(0), _NEWTON_STEPS), initial_state, update_state
    )
    return when(periods == 1, multiple).otherwise(exp(final_state.latest))
