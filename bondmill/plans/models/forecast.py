"""One-year forecast of the monthly contribution KPI per state.

Small states are too noisy to fit their own trend and seasonality, so both are estimated at portfolio
level and allocated top-down by each state's share. All history is used, with older years down-weighted.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, make_date, posexplode, when

from bondmill.functions.categories import upper_cased
from bondmill.functions.dates import month_start
from bondmill.functions.money import amount_or_zero
from bondmill.operators.joins import null_safe_join
from bondmill.plans.relations import with_customer
from bondmill.sources.scratch import materialize

# The weight of each year relative to the next, and the fraction of past growth that is extrapolated.
YEARLY_DECAY = 0.8
TREND_DAMPING = 0.95
_MONTHS = range(1, 13)


def forecast_by_state(
    contracts: DataFrame,
    customers: DataFrame,
    year: int,
    decay: float = YEARLY_DECAY,
    damping: float = TREND_DAMPING,
) -> DataFrame:
    """Return ``forecast`` and ``actual`` per state and month of ``year``, fitting on all earlier years."""
    state_totals = materialize(
        with_customer(
            contracts.dropna(subset=["data_inicio"]), customers, upper_cased("estado")
        )
        .groupBy("estado", month_start("data_inicio").alias("mes"))
        .agg(F.sum("valor_mensal").alias("actual"))
    )
    weight = F.pow(lit(decay), year - 1 - F.year("mes"))
    volume = F.sum(when(col("actual") > 0, col("actual") * weight).otherwise(0))
    past_totals = state_totals.filter(F.year("mes") < year)
    # Safe to collect: at most twelve rows per year of history.
    monthly_totals = past_totals.groupBy(F.year("mes"), F.month("mes")).agg(
        F.sum(greatest("actual", lit(0)))
    )
    history = {(y, month): float(value) for y, month, value in monthly_totals.collect()}
    multipliers = compute_monthly_multipliers(history, year, decay, damping)
    forecasts = (
        past_totals.groupBy("estado")
        .agg(volume.alias("volume"))
        .select(
            "estado",
            "volume",
            posexplode(lit(multipliers)).alias("index", "multiplier"),
        )
        .select(
            "estado",
            make_date(lit(year), col("index") + 1, lit(1)).alias("mes"),
            (col("volume") * col("multiplier")).alias("forecast"),
        )
    )
    return null_safe_join(forecasts, state_totals, ["estado", "mes"], "left").select(
        "estado", "mes", amount_or_zero("actual").alias("actual"), "forecast"
    )


def compute_monthly_multipliers(
    history: Mapping[tuple[int, int], float],
    year: int,
    decay: float = 1.0,
    damping: float = 1.0,
) -> list[float]:
    """Return the forecast for each month of ``year`` as a multiple of the decay-weighted historical volume.

    ``history`` maps (year, month) to the portfolio total. Seasonality needs at least one complete
    year; without one, the forecast falls back to the monthly mean.
    """

    def weighted_sum(
        years: Iterable[int], months: Iterable[int] = _MONTHS, base_year: int = year - 1
    ) -> float:
        return sum(
            decay ** (base_year - y) * history.get((y, month), 0.0)
            for y in years
            for month in months
        )

    first_year, first_month = min(history, default=(year, 1))
    volume = weighted_sum(range(first_year, year))
    if not volume:
        return [0.0 for _ in _MONTHS]
    full_years = range(first_year if first_month == 1 else first_year + 1, year)
    if not weighted_sum(full_years):
        return [1 / ((year - first_year) * 12 - first_month + 1) for _ in _MONTHS]
    yearly_totals = {y: weighted_sum([y], base_year=y) for y in full_years}
    forecast = yearly_totals[year - 1] * math.exp(
        damping * _mean_log_growth(yearly_totals, decay)
    )
    return [
        weighted_sum(full_years, [month]) / weighted_sum(full_years) * forecast / volume
        for month in _MONTHS
    ]


def _mean_log_growth(yearly_totals: Mapping[int, float], decay: float) -> float:
    """Return the weighted mean of year-over-year log growth.

    Each pair of years is weighted by recency and by its smaller total, so a launch year has little effect.
    """
    growth_and_weights = [
        (
            math.log(yearly_totals[y] / yearly_totals[y - 1]),
            decay ** (max(yearly_totals) - y) * min_total,
        )
        for y in yearly_totals
        if (min_total := min(yearly_totals[y], yearly_totals.get(y - 1, 0.0)))
    ]
    total_weight = sum(weight for _, weight in growth_and_weights)
    return (
        sum(growth * weight for growth, weight in growth_and_weights) / total_weight
        if total_weight
        else 0.0
    )
