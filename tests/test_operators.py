"""Test generic operators against brute-force references on inputs with hot keys, ties and nulls."""

import random
import statistics
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from tallyworks.functions.arithmetic import rounded_percent, rounded_ratio
from tallyworks.operators import joins, ranking
from tallyworks.operators.components import connected_components
from tallyworks.operators.fuzzy import find_fuzzy_matches
from tallyworks.operators.neighbours import find_nearest_neighbours
from tests import brute_force
from tests.compare import assert_rows_equal, collect_records


@pytest.fixture
def skewed_groups(monkeypatch) -> dict:
    """Return values by key, with two large groups, one of which is mostly duplicates of one row."""
    monkeypatch.setattr(ranking, "SMALL_GROUP_ROWS", 50)
    rng = random.Random(6)
    sizes = {"hot": 300, None: 701} | {f"key {n}": n % 9 + 1 for n in range(200)}
    groups = {
        key: [rng.randint(1, 40) for _ in range(size)] for key, size in sizes.items()
    }
    groups["hot"] += [7] * 1200
    return groups


def create_key_value_df(spark, groups: dict):
    rows = [(key, value) for key, values in groups.items() for value in values]
    random.Random(7).shuffle(rows)
    return spark.createDataFrame(rows, "key string, value int")


def test_ranking_is_exact_and_splits_hot_key_across_partitions(
    spark, configure, skewed_groups
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = create_key_value_df(spark, skewed_groups).repartition(8)
    totals = {"sum": col("value"), "size": lit(1)}
    ranked_df = ranking.rank_within_groups(df, ["key"], [desc("value")], "rank", totals)
    expected = [
        (key, value, rank, sum(values), len(values))
        for key, values in skewed_groups.items()
        for rank, value in enumerate(sorted(values, reverse=True), start=1)
    ]
    assert_rows_equal(ranked_df, expected)
    records = collect_records(ranked_df.withColumn("task", spark_partition_id()))
    assert (
        max(Counter(row["task"] for row in records if row["key"] == "hot").values())
        < 500
    )


def test_medians(spark, skewed_groups):
    medians_df = ranking.compute_group_medians(
        create_key_value_df(spark, skewed_groups), ["key"], "value", "median", 3
    )
    eligible_groups = {
        key: values for key, values in skewed_groups.items() if len(values) >= 3
    }
    assert_rows_equal(
        medians_df,
        [
            (key, float(statistics.median(eligible_groups[key])))
            for key in eligible_groups
        ],
    )


def test_row_numbers_have_no_gaps(spark):
    numbered_df = ranking.with_global_row_number(
        spark.range(1000), [desc("id")], "line"
    )
    assert_rows_equal(numbered_df, [(number, 1000 - number) for number in range(1000)])
    assert ranking.with_global_row_number(
        spark.range(0), [desc("id")], "line"
    ).isEmpty()


def test_null_safe_full_join_matches_null_keys(spark):
    left_df = spark.createDataFrame([(None, "a"), (1, "b")], "key int, left string")
    right_df = spark.createDataFrame([(None, "x"), (2, "y")], "key int, right string")
    joined_df = joins.join_null_safe(left_df, right_df, ["key"], "full")
    assert_rows_equal(joined_df, [(None, "a", "x"), (1, "b", None), (2, None, "y")])


def test_join_group_aggregates_splits_hot_key_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    join_key = when(col("id") % 2 == 0, -1).otherwise(col("id"))
    skewed_df = spark.range(40_000, numPartitions=8).withColumn("key", join_key)

    joined_df = joins.join_group_aggregates(
        skewed_df, skewed_df.groupBy("key").count(), ["key"]
    )

    records = collect_records(joined_df.withColumn("task", spark_partition_id()))
    assert Counter(row["count"] for row in records) == {1: 20_000, 20_000: 20_000}
    assert len({row["task"] for row in records if row["key"] == -1}) > 2


@pytest.mark.parametrize(
    ("rows", "strategy"), [(5, "BroadcastHashJoin"), (6, "SortMergeJoin")]
)
def test_join_broadcasts_only_within_row_threshold(
    spark, monkeypatch, capsys, rows, strategy
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 5)
    joined_df = spark.range(100).join(
        joins.materialize_with_join_hint(spark.range(rows)), "id", "left_semi"
    )
    joined_df.explain()
    assert strategy in capsys.readouterr().out
    assert joined_df.count() == rows


def test_rounding_is_exact_for_small_and_large_totals(spark):
    midpoint_cases = [
        (201 * scale, 20_000 * scale) for scale in (1, 10**9 + 7, 4 * 10**14 + 1)
    ]
    pairs = [
        (1, 32),
        (31, 32),
        (1, 3),
        (5, 2),
        *midpoint_cases,
        *((a - 1, b) for a, b in midpoint_cases),
    ]
    df = spark.createDataFrame(pairs, "part bigint, whole bigint")
    rounded_df = df.select(
        rounded_percent("part", "whole"), rounded_ratio("part", "whole", 0)
    )

    def round_half_up(numerator: int, denominator: int) -> int:
        return int(Fraction(numerator, denominator) + Fraction(1, 2))

    expected = [
        (round_half_up(10_000 * a, b) / 100, float(round_half_up(a, b)))
        for a, b in pairs
    ]
    assert [tuple(row) for row in rounded_df.collect()] == expected


def test_connected_components_handles_long_chains_and_hubs(spark):
    nodes = random.Random(8).sample(range(-500, 500), 700)
    chain = nodes[:300]
    star = nodes[300:690]
    ring = nodes[690:699]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise([*ring, ring[0]]),
    ]
    edges += [*edges[:20], (nodes[699], nodes[699])]
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), "a", "b"
    )
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
    ]
    assert_rows_equal(
        components_df,
        [(node, min_node) for node, min_node in expected if node != min_node],
    )


def test_fuzzy_join_returns_exactly_the_pairs_within_edit_distance_two(spark):
    rng = random.Random(9)
    alphabet = "AB Ç\U0001f5f3"

    def apply_random_edits(text: str) -> str:
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    lengths = [*range(1, 25), 70] * 4
    references = {
        (n % 2, "".join(rng.choices(alphabet, k=size)))
        for n, size in enumerate(lengths)
    }
    queries = {
        (key, apply_random_edits(text))
        for key, text in sorted(references)
        for _ in range(4)
    }
    dfs = (
        spark.createDataFrame(list(side), "key int, name string")
        for side in (queries, references)
    )
    pairs = [
        (key, text, ref_text, brute_force.edit_distance(text, ref_text))
        for key, text in queries
        for ref_key, ref_text in references
        if key == ref_key and abs(len(text) - len(ref_text)) <= 2
    ]
    assert_rows_equal(
        find_fuzzy_matches(*dfs, ["key"], "name"),
        [pair for pair in pairs if pair[3] <= 2],
    )


def test_finds_nearest_neighbours_across_blocks(spark):
    vectors = np.random.default_rng(10).dirichlet(
        [8, 8, 2, 1, 0.5, 0.3, 0.1, 0.1], size=6000
    )
    vectors[:2000] = vectors[0]
    points_df = spark.createDataFrame(
        pa.table({"id": np.arange(6000), "vector": vectors.tolist()})
    )

    neighbours = defaultdict(list)
    for row in collect_records(
        find_nearest_neighbours(points_df, 8, 5, block_rows=256).orderBy("position")
    ):
        neighbours[row["id"]].append((row["distance"], row["neighbour"]))

    recalls = []
    for point_id, vector in enumerate(vectors):
        distances = np.linalg.norm(vectors - vector, axis=1)
        neighbour_distances, neighbour_ids = map(
            list, zip(*neighbours[point_id], strict=True)
        )
        assert (
            neighbours[point_id] == sorted(neighbours[point_id])
            and len(set(neighbour_ids) - {point_id}) == 5
        )
        assert np.allclose(
            neighbour_distances, distances[neighbour_ids], rtol=0, atol=1e-12
        )
        recalls.append(
            np.mean(distances[neighbour_ids] <= np.partition(distances, 5)[5])
        )
    assert np.mean(recalls[:2000]) == 1
    assert np.mean(recalls[2000:]) > 0.95


def test_neighbour_search_adds_curves_until_min_recall_is_met(spark):
    vectors = np.random.default_rng(11).dirichlet([1] * 13, size=3000)
    points_df = spark.createDataFrame(
        pa.table({"id": np.arange(3000), "vector": vectors.tolist()})
    )
    kth_distances = [
        np.partition(np.linalg.norm(vectors - vector, axis=1), 5)[5]
        for vector in vectors
    ]

    def measure_recall(**kwargs) -> float:
        neighbours_df = find_nearest_neighbours(
            points_df, 13, 5, block_rows=256, curves=2, **kwargs
        )
        return np.mean(
            [
                row["distance"] <= kth_distances[row["id"]] + 1e-12
                for row in collect_records(neighbours_df)
            ]
        )

    assert measure_recall(min_recall=0) < 0.9 < measure_recall()
