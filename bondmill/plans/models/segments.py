"""Customer segmentation by age, income and contract count."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, log, log1p, stddev_pop

from bondmill.plans.models.features import OLDEST, YOUNGEST, assemble_feature_vector
from bondmill.sources.scratch import materialize


def segment_customers(
    customers: DataFrame, contracts: DataFrame, num_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Assign a 1-based k-means ``segment`` to each adult customer with a positive income.

    Income and contract count are log-transformed so that a single outlier does not form its own
    cluster. All three features are standardized so that none dominates the distance.
    """
    contract_counts = contracts.groupBy(col("cliente_id").alias("id")).agg(
        count("*").alias("contratos")
    )
    eligible_df = materialize(
        customers.filter(
            col("idade").between(YOUNGEST, OLDEST) & (col("renda_mensal") > 0)
        )
        .select("id", "idade", "renda_mensal")
        .join(contract_counts, "id", "left")
        .fillna(0, subset=["contratos"])
    )
    features = [col("idade"), log("renda_mensal"), log1p("contratos")]
    stats = eligible_df.agg(
        *(array(avg(value), stddev_pop(value)) for value in features)
    ).first()
    scaled_features = [
        (value - mean) / stddev
        for value, (mean, stddev) in zip(features, stats)
        if stddev
    ]
    if not scaled_features:
        return eligible_df.select("id", "contratos", lit(1).alias("segment"))
    features_df = eligible_df.withColumn(
        "features", assemble_feature_vector(scaled_features)
    )
    model = KMeans(k=num_segments, seed=seed, tol=0.01, maxIter=100).fit(features_df)
    return model.transform(features_df).select(
        "id", "contratos", (col("prediction") + 1).alias("segment")
    )
