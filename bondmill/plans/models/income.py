"""Income imputation for customers with no reported income."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, greatest, least, lit, log, when

from bondmill.plans.models.features import (
    STATES,
    quadratic_age_features,
    assemble_feature_vector,
    log_of_positive,
    one_hot_encode,
    impute_with_missing_indicator,
)
from bondmill.sources.scratch import materialize

# One in this many customers with a known income is held out for evaluation.
HOLDOUT_MODULUS = 5


def estimate_incomes(customers: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return an income ``estimate`` for every customer by regressing log income on age, state and contracts.

    ``subset`` is ``fill`` for customers without a valid income, otherwise ``test`` or ``train``.
    Estimates are clipped to the range of the training incomes, and are null if the training set is empty.
    """
    contract_features = contracts.groupBy(col("cliente_id").alias("id")).agg(
        log(count("*")).alias("log_contracts"),
        avg(log_of_positive("valor_mensal")).alias("log_contribution"),
    )
    subset = (
        when(col("label").isNull(), "fill")
        .when(col("id") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    features = [
        *quadratic_age_features(),
        *one_hot_encode("estado", STATES),
        *impute_with_missing_indicator(col("log_contracts")),
        *impute_with_missing_indicator(col("log_contribution")),
    ]
    features_df = materialize(
        customers.select("id", "idade", "estado", "renda_mensal")
        .join(contract_features, "id", "left")
        .withColumn("label", log_of_positive("renda_mensal"))
        .withColumn("subset", subset)
    ).withColumn("features", assemble_feature_vector(features))

    output_columns = ["id", "subset", "renda_mensal"]
    train_df = features_df.filter(col("subset") == "train")
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return features_df.select(
            *output_columns, exp(lit(min_label).cast("double")).alias("estimate")
        )
    model = LinearRegression(solver="normal", regParam=0.0001).fit(train_df)
    clipped_prediction = least(greatest("prediction", lit(min_label)), lit(max_label))
    return model.transform(features_df).select(
        *output_columns, exp(clipped_prediction).alias("estimate")
    )
