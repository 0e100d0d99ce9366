"""Identity resolution: cluster the customer ids that belong to the same person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    regexp_replace,
    when,
)

from bondmill.functions.text import comparable_text
from bondmill.operators.components import component_roots
from bondmill.operators.dedup import first_per_key
from bondmill.operators.joins import lookup_join
from bondmill.sources.scratch import materialize

# A CPF has 11 digits and a CNPJ has 14. Values made of one repeated digit are rejected as placeholders.
_TAX_ID_PATTERN = r"\A(?!([0-9])\1*+\z)(?:[0-9]{11}|[0-9]{14})\z"


def resolve_identity_clusters(records: DataFrame) -> DataFrame:
    """Return each customer id with its cluster id (the lowest member id) and cluster size.

    Two ids are linked if their first records share a match key: either the tax id, or the combination
    of name, state and age. Clusters are the connected components of the resulting graph.
    """
    keyed_records = records.dropna(subset=["id"]).select(
        "id", "linha", "nome", "estado", "idade", "cpf_cnpj"
    )
    customers = materialize(
        _with_match_keys(first_per_key(keyed_records, ["id"], ["linha"]))
    )
    matches = materialize(_min_ids_by_match_key(customers))
    roots = component_roots(matches, "anchor", "other_anchor").toDF("anchor", "root")
    members = lookup_join(matches, roots, ["anchor"]).select(
        "id", coalesce("root", "anchor").alias("cluster_id")
    )
    cluster_sizes = members.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    return customers.join(
        lookup_join(members, cluster_sizes, ["cluster_id"]), "id", "left"
    ).select(
        "id",
        coalesce("cluster_id", "id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def _min_ids_by_match_key(customers: DataFrame) -> DataFrame:
    """For each id with shared match keys (at most two), return the minimum id for each of those keys.

    This avoids a pairwise self-join on frequent keys: only ids with two shared keys become graph edges.
    """
    match_keys = customers.select("id", explode("traits").alias("trait"))
    shared_keys = (
        match_keys.groupBy("trait")
        .agg(F.min("id").alias("lowest"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    return (
        lookup_join(match_keys, shared_keys, ["trait"], how="inner")
        .groupBy("id")
        .agg(F.min("lowest").alias("anchor"), F.max("lowest").alias("other_anchor"))
    )


def _with_match_keys(customers: DataFrame) -> DataFrame:
    normalized_df = customers.withColumns(
        {
            "nome": comparable_text("nome"),
            "estado": comparable_text("estado"),
            "digits": regexp_replace("cpf_cnpj", "[^0-9]+", ""),
        }
    )
    tax_id = when(col("digits").rlike(_TAX_ID_PATTERN), col("digits"))
    return normalized_df.select(
        "id", array_compact(array(tax_id, _demographic_match_key())).alias("traits")
    )


def _demographic_match_key() -> Column:
    """Build a tab-delimited match key from name, state and age, or null if any is missing.

    Normalized text contains no tabs, so the key cannot collide with another combination or a tax id.
    """
    is_complete = (col("nome") != "") & (col("estado") != "") & col("idade").isNotNull()
    return when(
        is_complete, concat_ws("\t", "nome", "estado", col("idade").cast("string"))
    )
