"""Contract-level payout totals, realized returns and redemption outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, struct, when, year

from bondmill.functions.categories import upper_cased
from bondmill.functions.dates import calendar_months_between
from bondmill.functions.interest import solve_annuity_growth
from bondmill.functions.money import amount_or_zero, safe_divide
from bondmill.model import MONEY_TOTAL, PRIZES
from bondmill.operators.joins import null_safe_join, lookup_join
from bondmill.operators.quantiles import exact_quantiles
from bondmill.plans.rates.yields import with_start_month_rate
from bondmill.plans.relations import union_payouts, with_contract
from bondmill.sources.scratch import materialize

# Rate differences below this are treated as numerical error from the solver.
_RATE_TOLERANCE = 1e-9


def build_ledger(
    contracts: DataFrame, prizes: DataFrame, redemptions: DataFrame
) -> DataFrame:
    """Return one row per contract, pre-aggregating prizes and redemptions to avoid double counting."""
    is_prize = col("entity") == PRIZES.name
    amount = col("valor")
    payout_date = col("ref_date")
    payout_totals = (
        union_payouts(prizes, redemptions)
        .groupBy("contrato_id")
        .agg(
            count_if(is_prize).alias("prizes"),
            count_if(~is_prize).alias("redemptions"),
            F.sum(when(is_prize, amount)).alias("prize_total"),
            F.sum(when(~is_prize, amount)).alias("redeemed_total"),
            F.max(when(is_prize, payout_date)).alias("last_prize"),
            F.min(when(~is_prize, payout_date)).alias("first_redemption"),
        )
    )
    return (
        contracts.select(col("id").alias("contrato_id"), "cliente_id", "valor_mensal")
        .join(payout_totals, "contrato_id", "left")
        .fillna(0, subset=["prizes", "redemptions"])
        .withColumns(
            {name: amount_or_zero(name) for name in ("prize_total", "redeemed_total")}
        )
    )


def compute_internal_returns(
    contracts: DataFrame, prizes: DataFrame, redemptions: DataFrame
) -> DataFrame:
    """Return redeemed contracts with their realized ``monthly_factor`` (1 + monthly IRR); below 1 is a loss.

    Assumes the holder pays at the start of each month, up to and including the month of the latest
    redemption, and receives all dated, positive prizes and redemptions at the end of that month.
    """
    payout_totals = (
        union_payouts(prizes, redemptions)
        .filter(col("ref_date").isNotNull() & (col("valor") > 0))
        .groupBy("contrato_id")
        .agg(
            F.sum("valor").cast(MONEY_TOTAL).alias("received"),
            F.max(when(col("entity") != PRIZES.name, col("ref_date"))).alias("ended"),
        )
    )
    multiple = safe_divide(col("received"), col("valor_mensal"))
    return (
        contracts.withColumnRenamed("id", "contrato_id")
        .join(payout_totals, "contrato_id")
        .filter((col("valor_mensal") > 0) & (col("ended") >= col("data_inicio")))
        .withColumns(
            {
                "months_paid": calendar_months_between("data_inicio", "ended") + 1,
                "multiple": multiple,
            }
        )
        .withColumn(
            "monthly_factor", solve_annuity_growth(col("months_paid"), col("multiple"))
        )
        .drop("ended", "multiple")
    )


def compare_returns_to_cdi(
    contracts: DataFrame, prizes: DataFrame, redemptions: DataFrame, cdi: DataFrame
) -> DataFrame:
    """Compare redeemed contracts' realized returns with their quoted CDI rate, per bond type and start year.

    Rates are monthly fractions. The median return is used because a single prize would skew the mean.
    Contracts with no CDI rate for their start month are excluded.
    """
    keys = ["tipo_titulo", "ano"]
    realized_rate = col("earned")
    quoted_rate = col("cdi_am")
    returns_df = materialize(
        with_start_month_rate(
            compute_internal_returns(contracts, prizes, redemptions), cdi
        )
        .dropna(subset=["cdi_am"])
        .select(
            upper_cased("tipo_titulo"),
            year("data_inicio").alias("ano"),
            (col("monthly_factor") - 1).alias("earned"),
            quoted_rate,
        )
    )
    summary_df = returns_df.groupBy(*keys).agg(
        count("*").alias("contratos"),
        count_if(realized_rate > quoted_rate + _RATE_TOLERANCE).alias("beat_cdi"),
        avg(quoted_rate).alias("mean_cdi_am"),
    )
    return null_safe_join(
        summary_df,
        exact_quantiles(returns_df, keys, "earned", {"median_return": 0.5}),
        keys,
    )


def find_redemption_outliers(
    contracts: DataFrame, redemptions: DataFrame, mad_threshold: float = 10
) -> DataFrame:
    """Find redemptions with an unusually high payout-to-contribution ratio for their bond type.

    An outlier exceeds the median ratio by more than ``mad_threshold`` median absolute deviations (MAD).
    Unlike the mean and standard deviation, the median and MAD are robust to the outliers themselves.
    """
    valid_contracts = contracts.filter(col("valor_mensal") > 0)
    # Wrap the bond type in a struct to make the join key null-safe.
    type_key = struct(upper_cased("tipo_titulo")).alias("kind")
    contributions = col("valor_mensal") * (
        calendar_months_between("data_inicio", "data_resgate") + 1
    )
    ratios = materialize(
        with_contract(
            redemptions.filter(col("valor") > 0),
            valid_contracts,
            "valor_mensal",
            "data_inicio",
            type_key,
        )
        .filter(col("data_resgate") >= col("data_inicio"))
        .select(
            "id",
            "contrato_id",
            "kind",
            safe_divide(col("valor"), contributions).alias("payout_ratio"),
        )
    )

    def with_median(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        medians = materialize(
            exact_quantiles(df, ["kind"], input_col, {output_col: 0.5})
        )
        return lookup_join(df, medians, ["kind"], how="inner")

    ratio = col("payout_ratio")
    median = col("median_ratio")
    ratios_with_median = with_median(ratios, "payout_ratio", "median_ratio")
    return (
        with_median(
            ratios_with_median.withColumn("distance", F.abs(ratio - median)),
            "distance",
            "spread",
        )
        .filter(ratio > median + col("spread") * mad_threshold)
        .select(
            col("id").alias("resgate_id"),
            "contrato_id",
            "kind.tipo_titulo",
            ratio,
            median,
            "spread",
        )
    )
