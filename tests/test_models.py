"""Model tests covering holdout accuracy, data leakage and edge-case inputs."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, expr, lead, upper, when

from bondmill.model import CONTRACTS, CUSTOMERS, REDEMPTIONS
from bondmill.plans.models import queries
from bondmill.plans.models.forecast import (
    forecast_by_state,
    compute_monthly_multipliers,
)
from bondmill.plans.models.income import estimate_incomes
from bondmill.plans.models.next_purchase import predict_last_purchases
from bondmill.plans.models.propensity import predict_redemption_probabilities
from bondmill.plans.models.segments import segment_customers
from bondmill.sources.dataset import Dataset
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    open_tables,
)
from tests.tables import stored


def join_with_sql_result(result_df, tables_dir: str, sql: str) -> pd.DataFrame:
    return result_df.toArrow().to_pandas().merge(open_tables(tables_dir).sql(sql).df())


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_propensity_is_calibrated_and_beats_bond_type_baseline(spark, medium_tables):
    pdf = join_with_sql_result(
        queries.redemption_propensity(spark, medium_tables).where("subset <> 'score'"),
        medium_tables,
        "SELECT id AS contrato_id, coalesce(upper(tipo_titulo), '') AS kind FROM fact_contrato",
    )
    train = pdf[pdf.subset == "train"]
    test = pdf[pdf.subset == "test"]
    assert train.probability.mean() == pytest.approx(train.redeemed.mean(), abs=0.02)
    baseline = test.kind.map(train.groupby("kind").redeemed.mean())
    assert area_under_curve(test.probability, test.redeemed) > area_under_curve(
        baseline, test.redeemed
    )


def test_propensity_labels_and_scores_all_contracts_with_start_date(
    spark, awkward_tables, as_if_large
):
    result_df = queries.redemption_propensity(spark, awkward_tables)
    expected_sql = """
        SELECT id AS contrato_id,
            CASE WHEN year(data_inicio) < 2023 THEN 'train' WHEN year(data_inicio) = 2023 THEN 'test'
                ELSE 'score' END AS subset,
            CASE WHEN year(data_inicio) <= 2023 THEN EXISTS (FROM fact_resgate
                WHERE contrato_id = k.id AND data_resgate - data_inicio BETWEEN 0 AND 365) END AS redeemed,
            true AS probability
        FROM fact_contrato AS k WHERE data_inicio IS NOT NULL"""
    range_check_df = result_df.withColumn(
        "probability", col("probability").between(0, 1)
    )
    assert_matches_sql(range_check_df, expected_sql, awkward_tables)


def test_propensity_handles_single_class_training_data(spark, tmp_path):
    contracts_df = stored(spark, CONTRACTS, {"id": 1, "data_inicio": date(2022, 1, 1)})
    empty_dfs = stored(spark, REDEMPTIONS), stored(spark, CUSTOMERS)
    scored_df = predict_redemption_probabilities(
        contracts_df, *empty_dfs, 2023, str(tmp_path / "model")
    )
    assert collect_rows(scored_df) == [(1, "train", False, 0.0)]


def test_income_imputation_beats_state_mean_baseline(spark, medium_tables):
    pdf = join_with_sql_result(
        queries.income_imputation(spark, medium_tables),
        medium_tables,
        """SELECT id, coalesce(upper(estado), '') AS state, ln(renda_mensal) AS truth
        FROM dim_cliente WHERE renda_mensal > 0""",
    )
    train = pdf[pdf.subset == "train"]
    test = pdf[pdf.subset == "test"]
    baseline = test.state.map(train.groupby("state").truth.mean()).fillna(
        train.truth.mean()
    )
    assert ((np.log(test.estimate) - test.truth) ** 2).mean() < (
        (baseline - test.truth) ** 2
    ).mean()


def test_estimates_income_for_all_customers_without_holdout_leakage(
    spark, awkward_tables
):
    dataset = Dataset(spark, awkward_tables)
    result_df = estimate_incomes(dataset.customers, dataset.contracts)
    expected_sql = """
        SELECT id, CASE WHEN coalesce(renda_mensal, 0) <= 0 THEN 'fill' WHEN id % 5 = 0 THEN 'test'
            ELSE 'train' END AS subset, renda_mensal, true AS estimate FROM dim_cliente"""
    range_check_df = result_df.withColumn(
        "estimate", col("estimate").between(1e-3, 1e11)
    )
    assert_matches_sql(range_check_df, expected_sql, awkward_tables)
    perturbed_df = dataset.customers.withColumn(
        "renda_mensal", expr("renda_mensal * IF(id % 5 = 0, 3, 1)")
    )
    rerun_df = estimate_incomes(perturbed_df, dataset.contracts)
    before, after = (
        dict(collect_rows(df.select("id", "estimate"))) for df in (result_df, rerun_df)
    )
    assert after == pytest.approx(before)


def test_segments_converge_with_lower_inertia_than_age_groups(spark, medium_tables):
    result_df = queries.customer_segments(spark, medium_tables)
    eligible_sql = """
        SELECT id, idade, ln(renda_mensal) AS income,
            (SELECT count(*) FROM fact_contrato WHERE cliente_id = c.id) AS contratos
        FROM dim_cliente AS c WHERE idade BETWEEN 18 AND 110 AND renda_mensal > 0"""
    assert_matches_sql(
        result_df.drop("segment"),
        f"SELECT id, contratos FROM ({eligible_sql})",
        medium_tables,
    )
    pdf = join_with_sql_result(result_df, medium_tables, eligible_sql).sort_values(
        ["idade", "id"]
    )
    features = np.column_stack([pdf.idade, pdf.income, np.log1p(pdf.contratos)])
    features = (features - features.mean(axis=0)) / features.std(axis=0)

    def squared_distances(labels):
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in range(5)]
        )
        return ((features[:, None] - centroids) ** 2).sum(axis=2)

    indices = np.arange(len(features))
    segments = pdf.segment.to_numpy() - 1
    age_groups = indices * 5 // len(features)
    assert set(segments) == set(range(5))
    assert (squared_distances(segments).argmin(axis=1) == segments).mean() >= 0.97
    assert (
        squared_distances(segments)[indices, segments].sum()
        < squared_distances(age_groups)[indices, age_groups].sum()
    )


def test_identical_customers_share_segment_with_fewer_points_than_segments(spark):
    ages = [30, 30, 60, 17, None]
    customers = [
        {"id": n, "idade": age, "renda_mensal": Decimal(100)}
        for n, age in enumerate(ages)
    ]
    result_df = segment_customers(
        stored(spark, CUSTOMERS, *customers), stored(spark, CONTRACTS)
    )
    segments = dict(collect_rows(result_df.select("id", "segment")))
    assert segments.keys() == {0, 1, 2} and segments[0] == segments[1] != segments[2]


def test_forecast_beats_seasonal_naive_baseline_without_lookahead(spark, medium_tables):
    dataset = Dataset(spark, medium_tables)
    result_df = forecast_by_state(dataset.contracts, dataset.customers, 2024)
    totals = {
        (state, month): total
        for state, month, total in open_tables(medium_tables).sql("""
            SELECT upper(estado), date_trunc('month', k.data_inicio)::DATE, coalesce(sum(valor_mensal), 0)
            FROM fact_contrato AS k LEFT JOIN dim_cliente AS c ON c.id = cliente_id
            WHERE k.data_inicio IS NOT NULL GROUP BY ALL""").fetchall()
    }
    rows = collect_rows(result_df)
    assert len(rows) == 12 * len(
        {state for state, month in totals if month.year < 2024}
    )
    assert all(
        actual == totals.get((state, month), 0) for state, month, actual, _ in rows
    )
    naive_error = sum(
        abs(actual - totals.get((state, month.replace(year=2023)), 0))
        for state, month, actual, _ in rows
    )
    assert (
        sum(abs(float(actual) - forecast) for *_, actual, forecast in rows)
        < naive_error
    )

    history_only_df = forecast_by_state(
        dataset.contracts.where("year(data_inicio) < 2024"), dataset.customers, 2024
    )
    assert_same_rows(
        collect_rows(history_only_df.drop("actual")),
        collect_rows(result_df.drop("actual")),
    )


def test_older_history_affects_forecast(spark):
    def forecast_december(historical_amount):
        history = [
            (date(2018, 1, 1), 10),
            (date(2018, 12, 1), historical_amount),
            (date(2023, 6, 1), 10),
        ]
        rows = (
            {"id": n, "data_inicio": start_date, "valor_mensal": Decimal(amount)}
            for n, (start_date, amount) in enumerate(history)
        )
        forecast_df = forecast_by_state(
            stored(spark, CONTRACTS, *rows), stored(spark, CUSTOMERS), 2024
        )
        return forecast_df.where("month(mes) = 12").first().forecast

    assert forecast_december(1_000) > forecast_december(1) > 0


def test_launch_year_does_not_distort_trend():
    history = {(2021, 1): 1.0, (2022, 1): 1_000.0, (2023, 1): 1_000.0}
    assert compute_monthly_multipliers(history, 2024)[0] * sum(
        history.values()
    ) == pytest.approx(1_000, rel=0.01)


def test_forecasts_are_finite_and_non_negative_on_edge_case_data(spark, awkward_tables):
    forecasts = [
        row[-1]
        for row in collect_rows(queries.contribution_forecast(spark, awkward_tables))
    ]
    assert forecasts and all(0 <= forecast < float("inf") for forecast in forecasts)


def test_multipliers_extrapolate_trend_and_seasonality_or_fall_back_to_mean():
    history = {
        (2021 + n, month): 1.1**n * month for n in range(3) for month in range(1, 13)
    }
    forecast = [
        sum(history.values()) * multiplier
        for multiplier in compute_monthly_multipliers(history, 2024)
    ]
    assert forecast == pytest.approx([1.1**3 * month for month in range(1, 13)])
    assert compute_monthly_multipliers({(2023, 11): 5.0}, 2024) == [0.5] * 12


def test_next_bond_type_beats_previous_type_and_majority_class_baselines(
    spark, medium_tables
):
    pdf = queries.next_bond_type(spark, medium_tables).toArrow().to_pandas()
    num_correct = (pdf.predicted_type == pdf.actual_type).sum()
    assert num_correct > (pdf.previous_type == pdf.actual_type).sum()
    assert num_correct > pdf.actual_type.value_counts().max()


def test_next_bond_type_holds_out_last_contract_without_leakage(
    spark, awkward_tables, as_if_large
):
    contracts_df = Dataset(spark, awkward_tables).contracts
    result_df = predict_last_purchases(contracts_df)
    expected_sql = """
        SELECT cliente_id, row_number() OVER bought - 1 AS earlier_contracts,
            lag(upper(tipo_titulo)) OVER bought AS previous_type, upper(tipo_titulo) AS actual_type
        FROM fact_contrato
        WHERE cliente_id IS NOT NULL AND data_inicio IS NOT NULL
            AND upper(tipo_titulo) IN ('MENSAL', 'TRIMESTRAL', 'ANUAL')
        WINDOW bought AS (PARTITION BY cliente_id ORDER BY data_inicio, id)
        QUALIFY earlier_contracts > 0 AND lead(id) OVER bought IS NULL"""
    assert_matches_sql(result_df.drop("predicted_type"), expected_sql, awkward_tables)

    eligible_df = contracts_df.dropna(subset=["data_inicio"]).where(
        upper("tipo_titulo").isin("MENSAL", "TRIMESTRAL", "ANUAL")
    )
    is_last = (
        lead("id")
        .over(Window.partitionBy("cliente_id").orderBy("data_inicio", "id"))
        .isNull()
    )
    perturbed_df = eligible_df.withColumn(
        "tipo_titulo", when(is_last, "Trimestral").otherwise(col("tipo_titulo"))
    )
    rerun_df = predict_last_purchases(perturbed_df)
    assert_same_rows(
        collect_rows(rerun_df.drop("actual_type")),
        collect_rows(result_df.drop("actual_type")),
    )
