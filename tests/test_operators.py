"""Test each operator against a brute-force reference implementation on random data with a skewed key."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from filmstrata.operators import repeats, skew
from filmstrata.operators.components import connected_components
from filmstrata.operators.latest import (
    compute_upsert_changes,
    latest_per_key,
    compute_replacement_changes,
)
from filmstrata.operators.neighbours import find_nearest_neighbours
from filmstrata.operators.pagerank import pagerank
from filmstrata.operators.ranking import (
    find_cumulative_cutoff,
    top_k,
    top_k_per_group,
    with_row_number,
    with_exclusive_prefix_sums,
)
from filmstrata.operators.temporal import forward_asof_join, merge_intervals
from tests.support import at, frame, collect_sorted_rows, solve_pagerank


@pytest.fixture
def rng() -> random.Random:
    return random.Random(5)


def generate_skewed_key(rng: random.Random) -> int:
    return 0 if rng.random() < 0.4 else rng.randrange(1, 40)


def count_rows_per_partition(df) -> list[int]:
    return [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]


def test_latest_per_key_ranks_null_lowest_and_nan_highest(spark):
    rows = [
        (1, 1, 9.0),
        (1, 2, None),
        (1, 2, -1.0),
        (2, 5, math.inf),
        (2, 5, math.nan),
        (3, None, 1.0),
        (3, 0, None),
    ]
    latest = collect_sorted_rows(
        latest_per_key(
            frame(spark, "key long, day long, score double", rows), ["key"], ["day"]
        )
    )
    assert str(latest) == "[(1, 2, -1.0), (2, 5, nan), (3, 0, None)]"


def test_upsert_changes_skip_stale_and_unchanged_rows(spark):
    stored_df = frame(spark, "key long, day long", [(1, 5), (2, 5), (3, 5), (4, 5)])
    batch_df = frame(
        spark, "key long, day long", [(1, 6), (1, 7), (2, 5), (3, 4), (9, 1)]
    )
    assert collect_sorted_rows(
        compute_upsert_changes(stored_df, batch_df, ["key"], ["day"])
    ) == [(1, 5, -1), (1, 7, 1), (9, 1, 1)]


def test_replacement_changes_skip_unchanged_rows(spark):
    old_df, new_df = (
        frame(spark, "key long, value long", rows)
        for rows in ([(1, None), (2, 2)], [(1, None), (2, 3)])
    )
    assert collect_sorted_rows(compute_replacement_changes(old_df, new_df)) == [
        (2, 2, -1),
        (2, 3, 1),
    ]


def test_top_k_overall_and_per_group(spark):
    df = frame(
        spark, "key long, value long", [(1, 5), (1, None), (1, 7), (2, 7), (1, 6)]
    )
    order_by = [F.desc("value"), "key"]
    assert collect_sorted_rows(top_k(df, order_by, 3)) == [
        (1, 1, 7),
        (2, 2, 7),
        (3, 1, 6),
    ]
    assert collect_sorted_rows(top_k_per_group(df, ["key"], order_by, 2)) == [
        (1, 6, 2),
        (1, 7, 1),
        (2, 7, 1),
    ]


def test_row_numbers_are_consecutive_across_partitions(uncoalesced, rng):
    rows = [(generate_skewed_key(rng), rng.randrange(9), id) for id in range(600)]
    group_sizes = Counter(key for key, _, _ in rows)
    row_numbers = Counter()
    expected = []
    for row in sorted(rows):
        row_numbers[row[0]] += 1
        expected.append((*row, row_numbers[row[0]], group_sizes[row[0]]))
    df = frame(uncoalesced, "key long, value long, id long", rows)
    assert (
        collect_sorted_rows(with_row_number(df, ["value", "id"], ["key"])) == expected
    )


def test_exclusive_prefix_sums(spark, rng, either_path):
    key_page_pairs = {
        (generate_skewed_key(rng), rng.randrange(-5, 3000)) for _ in range(300)
    }
    rows = sorted((*pair, rng.choice([None, 1, 20])) for pair in key_page_pairs)
    expected = [
        (key, page, n, sum(m or 0 for k, p, m in rows if k == key and p < page))
        for key, page, n in rows
    ]
    df = frame(spark, "key long, page int, amount long", rows)
    assert (
        collect_sorted_rows(
            with_exclusive_prefix_sums(df, "key", "page", before=F.col("amount"))
        )
        == expected
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, rng, either_path, how):
    fact_df = frame(
        spark,
        "key long, id long",
        [
            (rng.choice([None, *[generate_skewed_key(rng)] * 9]), id)
            for id in range(300)
        ],
    )
    dim_df = frame(
        spark,
        "key long, name string",
        [(key, f"name {key}") for key in range(0, 40, 2)],
    )
    joined_df = skew.salted_join(
        fact_df, dim_df, skew.find_hot_keys(fact_df, ["key"]), ["id"], how
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        fact_df.join(dim_df, "key", how)
    )


def test_salting_spreads_hot_key_across_partitions(uncoalesced, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 100)
    fact_df = uncoalesced.range(8000).withColumn(
        "key", F.when(F.col("id") < 6000, 0).otherwise(F.col("id"))
    )
    dim_df = uncoalesced.range(8000).toDF("key")
    joined_df = skew.salted_join(
        fact_df, dim_df, skew.find_hot_keys(fact_df, ["key"]), ["id"]
    )
    assert max(count_rows_per_partition(joined_df)) < 1500


def test_group_aggregates(spark, rng, either_path):
    rows = [(generate_skewed_key(rng), id) for id in range(200)]
    df = frame(spark, "key long, id long", rows)
    result_df = skew.with_group_aggregates(
        df, skew.find_hot_keys(df, ["key"]), lowest=F.min("id")
    )
    assert collect_sorted_rows(result_df) == sorted(
        (key, id, min(i for k, i in rows if k == key)) for key, id in rows
    )


def test_prefilter_keeps_all_matches_and_is_noop_above_broadcast_limit(
    spark, monkeypatch
):
    df = spark.range(100_000).select(F.nullif("id", F.lit(50)).alias("key"))
    keys_df = frame(
        spark, "key long", [(key,) for key in (None, *range(0, 100_000, 7))]
    )
    assert collect_sorted_rows(
        skew.prefilter_by_keys(df, keys_df)
    ) == collect_sorted_rows(keys_df)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 1000)
    assert skew.prefilter_by_keys(df, keys_df) is df


def test_all_hot_keys_are_marked_for_salting_regardless_of_count(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 3)
    df = spark.range(10_000).select((F.col("id") % 4000).alias("key"))
    marked_df = skew.find_hot_keys(df, ["key"]).mark(df)
    assert collect_sorted_rows(
        marked_df.filter(skew.is_hot()).select("key").distinct()
    ) == [(key,) for key in range(2000)]


@pytest.mark.parametrize("total, key", [(1, -(2**63)), (3, 7), (4, 8), (9, 2**63 - 1)])
def test_cumulative_cutoff_returns_first_key_reaching_total(spark, total, key):
    df = frame(
        spark, "key long, amount long", [(8, 5), (2**63 - 1, 1), (7, 2), (-(2**63), 1)]
    ).coalesce(1)
    assert find_cumulative_cutoff(df, "key", "amount", total) == key


def test_replicate_rows_produces_exact_counts_and_balanced_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(repeats, "ROWS_PER_PART", 1000)
    monkeypatch.setattr(repeats, "COPIES_KEPT_TOGETHER", 10)
    copy_counts = {(2020, 0): 7001, (1999, 0): 3} | {
        (2020, key): key % 4 + 1 for key in range(1, 800)
    }
    rows_per_year = {
        year: sum(
            count for (row_year, _), count in copy_counts.items() if row_year == year
        )
        for year in (2020, 1999)
    }
    df = frame(
        spark,
        "year int, key long, copies long",
        [(*row, count) for row, count in copy_counts.items()],
    )
    replicated_df = repeats.replicate_rows(df, "year", rows_per_year)
    assert Counter(collect_sorted_rows(replicated_df)) == copy_counts
    assert max(count_rows_per_partition(replicated_df)) < 1200


def test_connected_components_on_chain_star_and_isolated_pair(spark, rng, either_path):
    nodes = rng.sample(range(-50, 500), 60)
    chain = nodes[:24]
    star = nodes[24:58]
    pair = nodes[58:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        tuple(pair),
        tuple(pair[::-1]),
        (999, 999),
    ]
    expected = sorted(
        (node, min(component))
        for component in (chain, star, pair)
        for node in component
        if node != min(component)
    )
    assert (
        collect_sorted_rows(connected_components(frame(spark, "a long, b long", edges)))
        == expected
    )


def test_pagerank_converges_on_bipartite_graph(spark):
    edges = {(0, leaf): leaf**2 for leaf in range(1, 9)} | {(10, 11): 1}
    edges_df = frame(
        spark,
        "a long, b long, weight long",
        [(*pair, weight) for pair, weight in edges.items()],
    )
    scores = dict(
        collect_sorted_rows(
            pagerank(spark.range(13).toDF("node"), edges_df, damping=0.6),
            "node",
            "score",
        )
    )
    assert scores == pytest.approx(
        solve_pagerank(range(13), edges, damping=0.6), rel=1e-4
    )


def test_nearest_neighbours_are_exact_in_dense_and_sparse_regions(
    spark, rng, either_path
):
    def generate_points(count: int) -> list[tuple]:
        std_devs = (rng.choice([1e-4, 1, 1e4]) for _ in range(count))
        return [
            (rng.choice("aaab"), rng.gauss(0, std_dev), rng.gauss(0, std_dev))
            for std_dev in std_devs
        ]

    queries = generate_points(120) + [("few", 0.0, 0.0), ("none", 0.0, 0.0)]
    targets = generate_points(900) + [("few", 1.0, 1.0)]
    schema = "kind string, x double, y double"
    targets_df = frame(spark, schema, targets).withColumn("label", F.lit(0))
    actual_distances = defaultdict(list)
    neighbours_df = find_nearest_neighbours(
        frame(spark, schema, queries), targets_df, "kind", ["x", "y"], "label", 3
    )
    for *query, _, distance in collect_sorted_rows(neighbours_df):
        actual_distances[tuple(query)].append(distance)
    for query in queries:
        expected_distances = sorted(
            math.dist(query[1:], target[1:])
            for target in targets
            if target[0] == query[0]
        )
        np.testing.assert_allclose(actual_distances[query][:3], expected_distances[:3])


def test_nearest_neighbours_prunes_candidates_in_adjacent_dense_region(spark):
    """The space-filling curve is discontinuous at 0, so the query point's leaf contains only distant targets."""
    dense_df = spark.range(10_000).selectExpr(
        "id % 100 / 100 AS x", "id DIV 100 / 100 AS y"
    )
    distant_df = spark.range(32).select(
        (-5.0 - F.col("id")).alias("x"), F.lit(-5.0).alias("y")
    )
    targets_df = dense_df.union(distant_df).withColumns(
        {"kind": F.lit("a"), "label": F.lit(0)}
    )
    queries_df = frame(spark, "kind string, x double, y double", [("a", -0.01, -0.01)])
    assert (
        3
        <= find_nearest_neighbours(
            queries_df, targets_df, "kind", ["x", "y"], "label", 3
        ).count()
        < 100
    )


def test_intervals_merge_up_to_max_gap(spark):
    intervals = [
        (1, 0, 0),
        (1, 5, 5),
        (1, 10.01, 60),
        (1, 20, 21),
        (1, 65, 65),
        (1, 71, 71),
        (2, 3, 3),
    ]
    rows = [(key, at(start), at(end), 1) for key, start, end in intervals]
    df = frame(spark, "key long, first_at timestamp, last_at timestamp, n long", rows)
    assert collect_sorted_rows(merge_intervals(df, "key", 300_000_000, ["n"])) == [
        (1, at(0), at(5), 2),
        (1, at(10.01), at(65), 3),
        (1, at(71), at(71), 1),
        (2, at(3), at(3), 1),
    ]


def test_forward_asof_join_returns_first_match_within_tolerance(
    spark, rng, either_path
):
    def generate_events(count: int) -> list[tuple]:
        return [
            (
                generate_skewed_key(rng),
                10 * rng.randrange(200) + rng.choice([0, 0.25, 0.5]),
                id,
            )
            for id in range(count)
        ]

    left_rows = generate_events(300)
    right_rows = generate_events(150)

    def find_first_match(key: int, minute: float) -> int | None:
        return min(
            ((m, id) for k, m, id in right_rows if k == key and 0 <= m - minute <= 60),
            default=(0, None),
        )[1]

    left_df, right_df = (
        frame(
            spark,
            "key long, time timestamp, id long",
            [(key, at(minute), id) for key, minute, id in rows],
        )
        for rows in (left_rows, right_rows)
    )
    joined_df = forward_asof_join(
        left_df, right_df, skew.find_hot_keys(left_df, ["key"]), "time", 3_600_000_000
    )
    assert collect_sorted_rows(joined_df, "id", "answer.id") == [
        (id, find_first_match(key, minute)) for key, minute, id in left_rows
    ]
