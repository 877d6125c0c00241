"""Test the operators for large or skewed groups against brute-force results."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gridtally.operators import connected
from gridtally.operators.ordering import (
    compute_exact_percentiles,
    get_top_n_per_group,
    with_row_number,
)
from gridtally.operators.revisions import resolve_location_identities
from gridtally.operators.skew import salted_join
from gridtally.schemas import PRICE_TYPE
from gridtally.sources.tables import create_local_df
from tests.builders import rows, settings

MULTI_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def test_row_numbers_are_consecutive_across_partitions(spark):
    rng = random.Random(1)
    values = {"hot": rng.sample(range(10**6), 3000), "small": [5, 3], "single": [1]}
    df = create_local_df(
        spark,
        [(key, value) for key in values for value in values[key]],
        "key string, value int",
    )
    with settings(spark, MULTI_PARTITION_SETTINGS):
        actual = rows(
            with_row_number(df, ["key"], [F.desc("value")], "place"),
            "key",
            "place",
            "value",
        )
    assert actual == sorted(
        (key, *ranked)
        for key in values
        for ranked in enumerate(sorted(values[key])[::-1], start=1)
    )


def test_percentiles_are_exact_with_ties_negatives_and_extremes(spark):
    rng = random.Random(2)
    values = {
        "spread": [Decimal(f"{rng.gauss(20, 60):.9f}") for _ in range(2345)]
        + [Decimal("1e27"), Decimal("-1e27")],
        "narrow": [50 + Decimal(rng.randrange(300)) / 10**9 for _ in range(700)],
        "tied": [Decimal(0)] * 500 + [Decimal("1e-9"), Decimal("-1e-9")],
        "pair": [Decimal(1), Decimal(2)],
        "single": [Decimal(-7)],
    }
    input_rows = [(key, value) for key in values for value in values[key]] + [
        ("pair", None),
        ("only nulls", None),
    ]
    percentiles_df = compute_exact_percentiles(
        create_local_df(spark, input_rows, f"key string, value {PRICE_TYPE}"),
        ["key"],
        "value",
        range(101),
    )
    assert rows(percentiles_df) == sorted(
        (key, pct, sorted(group)[max(-(-pct * len(group) // 100), 1) - 1], len(group))
        for key, group in values.items()
        for pct in range(101)
    )


def test_top_n_requires_positive_limit(spark):
    with pytest.raises(ValueError, match="positive"):
        get_top_n_per_group(spark.range(1), ["id"], [F.col("id")], 0, "place")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(spark, how):
    join_key = F.when(F.col("id") < 8000, 0).when(F.col("id") < 8100, F.col("id"))
    skewed_df = spark.range(8105).select(join_key.alias("key"), "id")
    key_counts_df = skewed_df.where("id < 8050 OR key IS NULL").groupBy("key").count()
    with settings(spark, MULTI_PARTITION_SETTINGS):
        joined_df = salted_join(skewed_df, key_counts_df, "key", how)
        assert rows(joined_df) == rows(skewed_df.join(key_counts_df, "key", how))
        # Reference a right-side column, or Spark optimizes away the left join because the right keys are unique.
        partition_sizes_df = joined_df.groupBy(F.spark_partition_id()).agg(
            F.count("*").alias("size"), F.count(joined_df.columns[-1])
        )
        assert max(size for _, size, _ in rows(partition_sizes_df)) < 1500


def test_connected_components_converge_quickly_on_chain_star_and_random_graphs(
    spark, monkeypatch
):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *[(1500, leaf) for leaf in range(1000, 2000)]]
    edges += [
        (rng.randrange(5000, 5200), rng.randrange(5000, 5200)) for _ in range(150)
    ]

    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))

    small_star_calls = []
    original_small_star = connected._small_star
    monkeypatch.setattr(
        connected,
        "_small_star",
        lambda edges_df: small_star_calls.append(edges_df)
        or original_small_star(edges_df),
    )
    components_df = connected.connected_components(
        create_local_df(spark, map(sorted, edges), "low int, high int")
    )
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node > min(component)
    )
    assert rows(components_df, "high", "low") == expected
    assert len(small_star_calls) <= 10


def test_identity_resolution_does_not_link_id_to_identical_name(spark):
    pairs = [
        ("1", "B"),
        ("1", "C"),
        ("1", "C"),
        ("2", "C"),
        ("2", "A"),
        ("B", "1"),
        ("3", ""),
        ("", "A"),
        (None, "D"),
    ]
    assert rows(
        resolve_location_identities(
            create_local_df(spark, pairs, "location_id string, location_name string")
        )
    ) == [
        ("1", "B", "A", 2, 3),
        ("1", "C", "A", 2, 3),
        ("2", "A", "A", 2, 3),
        ("2", "C", "A", 2, 3),
        ("B", "1", "1", 1, 1),
    ]
