"""Redemption propensity: the probability that a contract is redeemed within a year of its start."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, exp, lit, when

from bondmill.model import BOND_TYPES
from bondmill.operators.sizing import repartition_if_small
from bondmill.plans.models.features import (
    STATES,
    quadratic_age_features,
    assemble_feature_vector,
    log_of_positive,
    one_hot_encode,
    impute_with_missing_indicator,
)
from bondmill.plans.relations import with_customer
from bondmill.sources.scratch import materialize

HORIZON_DAYS = 365
# Approximate offsets for centring the log features. They only speed up optimizer convergence.
_USUAL_LOG_CONTRIBUTION = 5.0
_USUAL_LOG_INCOME = 8.5


def label_contracts(
    contracts: DataFrame, redemptions: DataFrame, customers: DataFrame, test_year: int
) -> DataFrame:
    """Return the model inputs, ``subset`` and ``redeemed`` label for each contract with a start date.

    Contracts started after ``test_year`` are unlabelled because their observation window is incomplete.
    Contract status is excluded to prevent target leakage.
    """
    dated_df = contracts.dropna(subset=["data_inicio"])
    redemption_dates = redemptions.select("contrato_id", "data_resgate").distinct()
    in_horizon = datediff("data_resgate", "data_inicio").between(0, HORIZON_DAYS)
    redeemed_df = dated_df.join(
        redemption_dates, (col("id") == col("contrato_id")) & in_horizon, "left_semi"
    )
    year = F.year("data_inicio")
    subset = (
        when(year < test_year, "train")
        .when(year == test_year, "test")
        .otherwise("score")
    )
    return (
        with_customer(dated_df, customers, "idade", "renda_mensal", "estado")
        .join(redeemed_df.select("id", lit(True).alias("is_early")), "id", "left")
        .select(
            col("id").alias("contrato_id"),
            subset.alias("subset"),
            when(year <= test_year, col("is_early").isNotNull()).alias("redeemed"),
            "valor_mensal",
            "tipo_titulo",
            "idade",
            "renda_mensal",
            "estado",
        )
    )


def train_propensity(labelled_df: DataFrame, model_path: str) -> None:
    """Fit a logistic regression to labelled contracts and save it to a new directory."""
    train_df = repartition_if_small(labelled_df).select(
        assemble_feature_vector(_feature_columns()).alias("features"),
        col("redeemed").cast("double").alias("label"),
    )
    estimator = LogisticRegression(
        family="binomial", regParam=0.001, tol=1e-5, maxIter=50
    )
    estimator.fit(train_df).save(model_path)


def score_propensity(contracts: DataFrame, model_path: str) -> DataFrame:
    """Score contracts with a saved model, adding a ``probability`` column.

    The model is applied as a column expression, which uses codegen and avoids building a vector per row.
    """
    model = LogisticRegressionModel.load(model_path)
    weights = model.coefficients.toArray().tolist()
    terms = (
        feature * weight
        for feature, weight in zip(_feature_columns(), weights, strict=True)
    )
    return contracts.withColumn(
        "probability", 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    )


def predict_redemption_probabilities(
    contracts: DataFrame,
    redemptions: DataFrame,
    customers: DataFrame,
    test_year: int,
    model_path: str,
) -> DataFrame:
    """Train on contracts started before ``test_year`` and score all subsets; use 0.5 without training data."""
    labelled_df = materialize(
        label_contracts(contracts, redemptions, customers, test_year)
    )
    train_df = labelled_df.filter(col("subset") == "train")
    if train_df.isEmpty():
        scored_df = labelled_df.withColumn("probability", lit(0.5))
    else:
        train_propensity(train_df, model_path)
        scored_df = score_propensity(labelled_df, model_path)
    return scored_df.select("contrato_id", "subset", "redeemed", "probability")


def _feature_columns() -> list[Column]:
    return [
        *impute_with_missing_indicator(
            log_of_positive("valor_mensal") - _USUAL_LOG_CONTRIBUTION
        ),
        *impute_with_missing_indicator(
            log_of_positive("renda_mensal") - _USUAL_LOG_INCOME
        ),
        *quadratic_age_features(),
        *one_hot_encode("tipo_titulo", BOND_TYPES),
        *one_hot_encode("estado", STATES),
    ]
