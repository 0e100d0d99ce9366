"""Compare skew-safe operators with brute-force results on data where one key has a third of the rows."""

from __future__ import annotations

from collections import Counter
from itertools import groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from bondmill.operators import quantiles, skew
from bondmill.operators.components import component_roots
from bondmill.operators.dedup import first_per_key, last_per_key
from bondmill.operators.frames import conform_to_schema
from bondmill.operators.joins import anti_join, null_safe_join, lookup_join
from bondmill.operators.ordering import (
    Ordering,
    previous_row,
    running_count,
    running_min,
    running_sum,
    split_by_group_size,
)
from bondmill.operators.proximity import count_nearby
from bondmill.operators.quantiles import exact_quantiles
from bondmill.operators.sampling import sample_with_replacement
from bondmill.session import temporary_settings
from bondmill.sources.scratch import materialize
from tests.compare import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def random_skewed_key(rng: Random) -> int | None:
    return rng.choices([0, None, rng.randint(1, 80)], weights=[4, 1, 7])[0]


def test_conform_to_schema_drops_extra_and_adds_missing_columns(spark):
    df = spark.createDataFrame([(1, "x")], "id int, extra string")
    conformed_df = conform_to_schema(df, {"nome": "string", "id": "bigint"})
    assert (conformed_df.dtypes, collect_rows(conformed_df)) == (
        [("nome", "string"), ("id", "bigint")],
        [(None, 1)],
    )
    assert collect_rows(conform_to_schema(df, {"nome": "string"})) == []


def test_deduplication_keeps_one_intact_row_per_key(spark):
    rows = [(1, 2, "b"), (1, 1, None), (1, 3, None), (2, 9, "c")]
    df = spark.createDataFrame(rows, "id int, n int, v string")
    assert_same_rows(
        collect_rows(first_per_key(df, ["id"], ["n"])), [(1, 1, None), (2, 9, "c")]
    )
    assert_same_rows(
        collect_rows(last_per_key(df, ["id"], ["n"])), [(1, 3, None), (2, 9, "c")]
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_with_hot_keys_matches_plain_join(spark, how):
    rng = Random(1)
    df = spark.createDataFrame(
        [(random_skewed_key(rng), n) for n in range(900)], "key bigint, n int"
    )
    lookup_df = spark.range(0, 80, 2).selectExpr("id AS key", "id * 10 AS value")
    assert_same_rows(
        collect_rows(lookup_join(df, lookup_df, ["key"], how=how)),
        collect_rows(df.join(lookup_df, "key", how)),
    )


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_lookup_join_distributes_hot_key_across_partitions(spark, hot_key):
    df = spark.range(6_000).selectExpr("id", f"IF(id % 3 = 0, {hot_key}, id) AS key")
    joined_df = lookup_join(
        df, spark.range(6_000).selectExpr("id AS key", "1 AS one"), ["key"]
    )
    partition_sizes = Counter(
        row[0] for row in collect_rows(joined_df.select(spark_partition_id(), "one"))
    )
    assert max(partition_sizes.values()) < 1.2 * 6_000 / 8


def test_anti_join_with_small_left_side_does_not_shuffle_large_table(spark):
    small_df = materialize(spark.range(-2, 3))
    large_df = materialize(spark.range(300_000))
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        unmatched_df = anti_join(small_df, large_df, ["id"])
        assert sorted(collect_rows(unmatched_df)) == [(-2,), (-1,)]
        assert (
            "LeftSemi, BuildRight"
            in unmatched_df._jdf.queryExecution().executedPlan().toString()
        )


def test_null_safe_join_matches_null_keys(spark):
    left_df = spark.createDataFrame([(None, 1), ("a", 2)], "k string, x int")
    right_df = spark.createDataFrame([(None, 3)], "k string, y int")
    assert_same_rows(
        collect_rows(null_safe_join(left_df, right_df, ["k"], "left")),
        [(None, 1, 3), ("a", 2, None)],
    )


@pytest.mark.parametrize("groups", [["key"], []])
@pytest.mark.parametrize("size", [3, 700])
def test_sliced_running_aggregates_match_brute_force(spark, groups, size):
    rng = Random(2)
    rows = [
        (random_skewed_key(rng), n, rng.choice([None, rng.randint(-99, 99)]))
        for n in range(size)
    ]
    rng.shuffle(rows)
    value_col = col("value")
    result_df = Ordering(groups, ["n"]).add(
        spark.createDataFrame(rows, "key int, n int, value int"),
        position=running_count(),
        total=running_sum(value_col),
        lowest=running_min(value_col),
        before=previous_row("value"),
    )

    def get_group_key(row):
        return str(row[0]) if groups else ""

    expected = []
    for _, group_rows in groupby(
        sorted(rows, key=lambda row: (get_group_key(row), row[1])), get_group_key
    ):
        seen = []
        for row in group_rows:
            previous = {"value": seen[-1]} if seen else None
            seen.append(row[2])
            non_null = [value for value in seen if value is not None]
            total, minimum = (
                (sum(non_null), min(non_null)) if non_null else (None, None)
            )
            expected.append((*row, len(seen), total, minimum, previous))
    assert_same_rows(collect_rows(result_df), expected)


def test_ranking_single_large_group_is_balanced_across_tasks(spark):
    ranked_df = Ordering(["key"], ["id"]).add(
        spark.range(8_000).withColumn("key", lit(1)), n=running_count()
    )
    rows_per_task = [
        spark.read.parquet(file).count() for file in ranked_df.inputFiles()
    ]
    num_tasks = min(8, spark.sparkContext.defaultParallelism)
    assert (
        len(rows_per_task) == num_tasks and max(rows_per_task) < 1.3 * 8_000 / num_tasks
    )


@pytest.mark.parametrize("hot_keys, partitions", [(2, 8), (1_200, 1_000)])
def test_slices_only_hot_groups_regardless_of_hot_key_count(
    spark, hot_keys, partitions
):
    num_hot_rows = 100 * hot_keys
    df = spark.range(num_hot_rows + 100).selectExpr(
        "id", f"IF(id < {num_hot_rows}, id % {hot_keys}, id) AS key"
    )
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        splits = split_by_group_size(df, ["key"], ["id"])
    assert [(split_df.count(), ordering.sliced) for split_df, ordering in splits] == [
        (100, False),
        (num_hot_rows, True),
    ]


def test_keys_with_few_rows_relative_to_partition_size_are_not_hot(spark):
    assert not skew.find_hot_keys(
        spark.range(120_000).selectExpr("id % 1200 AS key"), ["key"]
    )


@pytest.mark.parametrize("huge_group", [10**9, 10], ids=["one window", "sliced"])
def test_exact_quantiles_match_numpy(spark, monkeypatch, huge_group):
    monkeypatch.setattr(quantiles, "_HUGE_GROUP", huge_group)
    rng = Random(3)
    groups = {
        "wide": [rng.lognormvariate(0, 3) for _ in range(30_000)],
        "ties": [float(rng.randint(0, 2)) for _ in range(9_000)],
        "halves": [-1.0] * 2_500 + [5.0] * 2_500,
        "pair": [1.0, 2.0],
        None: [4.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    rows += [("pair", None), ("none", None)]
    quantile_spec = {"lowest": 0, "median": 0.5, "p90": 0.9, "highest": 1}
    result_df = exact_quantiles(
        spark.createDataFrame(rows, "key string, x double"), ["key"], "x", quantile_spec
    )
    probabilities = list(quantile_spec.values())
    expected = [
        (key, *np.quantile(values, probabilities).tolist())
        for key, values in groups.items()
    ]
    assert_same_rows(collect_rows(result_df), expected)


def test_connected_components_match_brute_force(spark):
    rng = Random(4)
    chain = rng.sample(range(1_000, 1_150), 150)
    edges = list(zip(chain, chain[1:]))
    edges += [(-5, n) for n in range(2_000, 2_100)] + [
        (9_999, n) for n in range(3_000, 3_100)
    ]
    edges += [(rng.randrange(200), rng.randrange(200)) for _ in range(110)] + [
        (500, 500),
        (1, None),
    ]
    roots = {node: node for edge in edges if None not in edge for node in edge}
    for src, dst in (edge for edge in edges if None not in edge):
        min_root, max_root = sorted((roots[src], roots[dst]))
        roots = {
            node: min_root if label == max_root else label
            for node, label in roots.items()
        }
    result_df = component_roots(
        spark.createDataFrame(edges, "a bigint, b bigint"), "a", "b"
    )
    assert_same_rows(
        collect_rows(result_df),
        [(node, label) for node, label in roots.items() if node != label],
    )


def test_count_nearby_matches_brute_force(spark):
    rng = Random(5)
    schema = "n bigint, key int, at bigint"
    probes, events = (
        [(n, random_skewed_key(rng), rng.randint(-40, 40)) for n in range(500)]
        for _ in range(2)
    )
    expected = []
    for n, key, probe_time in probes:
        matches = [
            m
            for m, event_key, event_time in events
            if key is not None
            and event_key == key
            and abs(event_time - probe_time) <= 5
        ]
        expected += [(n, len(matches), min(matches))] if matches else []
    input_dfs = [spark.createDataFrame(rows, schema) for rows in (probes, events)]
    assert_same_rows(
        collect_rows(count_nearby(*input_dfs, ["key"], row_id="n", at="at", radius=5)),
        expected,
    )


def test_sampling_is_uniform_over_sparse_ids_and_independent_of_partitioning(spark):
    population_df = spark.createDataFrame(
        [(-(10**15),), (1,), (2,), (10**18,)], "id bigint"
    )
    sample = sorted(
        collect_rows(sample_with_replacement(population_df, "id", 8_000, seed=1))
    )
    assert [draw_number for draw_number, _ in sample] == list(range(1, 8_001))
    assert list(
        Counter(sampled_id for _, sampled_id in sample).values()
    ) == pytest.approx([2_000] * 4, rel=0.08)
    shuffled_df = population_df.repartition(3).sortWithinPartitions(desc("id"))
    assert (
        sorted(collect_rows(sample_with_replacement(shuffled_df, "id", 8_000, seed=1)))
        == sample
    )
    assert (
        sorted(
            collect_rows(sample_with_replacement(population_df, "id", 8_000, seed=2))
        )
        != sample
    )
