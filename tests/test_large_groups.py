"""Compare operators that split large groups against brute-force results on skewed data with one dominant key."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import accumulate, pairwise, permutations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelwright.operators import blocking, linear, overlap, sampling
from reelwright.operators.fuzzy import join_within_one_edit
from reelwright.operators.graphs import find_connected_components, compute_hop_distances
from reelwright.operators.reshape import create_literal_df
from reelwright.operators.skew import HotKeys, lookup_join, with_group_aggregates
from reelwright.plans.networks import _build_repeat_pair_corrections
from reelwright.scratch import materialize
from tests.support.brute_force import edit_distance
from tests.support.compare import assert_same_rows
from tests.support.plain_rules import grouped

pytestmark = pytest.mark.usefixtures("as_if_large")

_rng = random.Random(1)
ROWS = [
    (
        _rng.choice(["hot"] * 4 + [None, f"cold {position}"]),
        position,
        _rng.randint(0, 20),
    )
    for position in range(120)
]


@pytest.fixture
def rows(spark):
    return create_literal_df(spark, ROWS, "key string, place int, value int")


def test_split_separates_hot_keys_including_null(rows):
    cold_df, hot_df = HotKeys(rows, ["key"]).split(rows)
    assert {row.key for row in hot_df.collect()} == {"hot", None}
    assert cold_df.count() + hot_df.count() == len(ROWS)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skewed_lookup_join_matches_standard_join(spark, rows, how):
    keys = ["hot", None, *(f"cold {position}" for position in range(60))]
    lookup_df = create_literal_df(
        spark, [(key, i) for i, key in enumerate(keys)], "key string, number int"
    )
    assert_same_rows(
        lookup_join(rows, lookup_df, ["key"], how),
        rows.join(lookup_df, "key", how).collect(),
    )


def test_with_group_aggregates_adds_group_totals(rows):
    totals = {
        key: sum(row[2] for row in group) for key, group in grouped(ROWS, 0).items()
    }
    actual_df = with_group_aggregates(rows.dropna(), ["key"], {"total": F.sum("value")})
    assert_same_rows(actual_df, [(*row, totals[row[0]]) for row in ROWS if row[0]])


def test_sample_is_order_independent_and_weights_duplicates_by_frequency(
    spark, monkeypatch
):
    monkeypatch.setattr(sampling, "SAMPLING_BUCKETS", 8)
    keys = [(key,) for key, _, _ in ROWS]
    forward_sample, reversed_sample = (
        Counter(
            key
            for (key,) in sampling.sample_rows(
                create_literal_df(spark, input_rows, "key string"), 60, 3
            ).collect()
        )
        for input_rows in (keys, keys[::-1])
    )
    population = Counter(key for (key,) in keys)
    assert (
        forward_sample == reversed_sample
        and forward_sample.total() == 60
        and forward_sample <= population
    )
    assert forward_sample["hot"] == pytest.approx(population["hot"] / 2, abs=8)


def test_sample_returns_all_rows_when_size_exceeds_row_count(rows):
    assert_same_rows(sampling.sample_rows(rows, 500, seed=0), ROWS)


def test_slice_row_numbers_are_relative_to_table_start(rows):
    truncated_df = sampling.slice_rows(rows, "place", 5, offset=118)
    assert_same_rows(truncated_df.select("place", "row_no"), [(118, 118), (119, 119)])
    assert_same_rows(
        sampling.slice_rows(rows, "place", 1, offset=2, from_end=True).select("row_no"),
        [(117,)],
    )


def test_connected_components_of_long_chain_and_large_star(spark):
    chain = random.Random(2).sample(range(100), 100)
    edges = [
        *pairwise(chain),
        *((200, leaf) for leaf in range(201, 260)),
        (300, 301),
        (301, 300),
        (400, 400),
    ]
    labelled_nodes = find_connected_components(
        create_literal_df(spark, edges, "one int, two int")
    ).collect()
    components = {
        frozenset(row.node for row in group)
        for group in grouped(labelled_nodes, "component").values()
    }
    assert components == {
        frozenset(nodes) for nodes in (range(100), range(200, 260), (300, 301))
    }


def test_hop_distances_use_shortest_path(spark):
    casts = {1: "ab", 2: "bcdefg", 3: "gh", 4: "ahi", 5: "xy"}
    roles = [(film, name) for film, cast in casts.items() for name in cast]
    members_df = create_literal_df(spark, roles, "film int, name string")
    distances_df = compute_hop_distances(
        members_df, "name", "film", create_literal_df(spark, [("a",)], "name string")
    )
    assert dict(distances_df.collect()) == {
        "a": 0,
        **dict.fromkeys("bhi", 1),
        **dict.fromkeys("cdefg", 2),
    }


@pytest.mark.parametrize(("min_shared", "large"), [(1, 4), (3, 4), (3, 100)])
def test_overlaps_with_many_tiles_hot_item_and_dense_groups(
    spark, monkeypatch, min_shared, large
):
    monkeypatch.setattr(overlap, "TILE_PRODUCTS", 400)
    monkeypatch.setattr(overlap, "LARGE_GROUP", large)
    rng = random.Random(min_shared)
    items = [2**40 + i for i in range(30)]
    small_groups = [
        {items[0], *rng.sample(items, rng.randint(0, 5))} for _ in range(200)
    ]
    groups = [items, items[:25], items[5:], *small_groups]
    groups_by_item = defaultdict(set)
    for group_id, group in enumerate(groups):
        for item in group:
            groups_by_item[item].add(group_id)
    pairs = [
        (a, b, len(groups_by_item[a] & groups_by_item[b]))
        for a, b in permutations(items, 2)
    ]
    pairs = [
        (a, b, n, n / len(groups_by_item[a] | groups_by_item[b]))
        for a, b, n in pairs
        if n >= min_shared
    ]
    confidence_pairs = ((a, b, n, n / len(groups_by_item[a])) for a, b, n, _ in pairs)
    ranked_by_item = grouped(
        sorted(confidence_pairs, key=lambda pair: (-pair[3], pair[1])), 0
    )

    memberships = [
        (group_id, item) for group_id, group in enumerate(groups) for item in group
    ]
    members_df = create_literal_df(spark, memberships, "group bigint, item bigint")
    assert_same_rows(overlap.find_overlapping_pairs(members_df, min_shared), pairs)
    expected_top_k = [
        (*pair, rank)
        for neighbors in ranked_by_item.values()
        for rank, pair in enumerate(neighbors[:4], 1)
    ]
    assert_same_rows(
        overlap.find_nearest_items(
            members_df, min_shared, k=4, measure=overlap.confidence
        ),
        expected_top_k,
    )


def test_large_group_tiles_are_built_across_multiple_partitions(spark):
    tagged_df = spark.range(3000).selectExpr(
        "id % 10 AS group", "id DIV 10 AS item", "id AS tag", "id DIV 300 AS block"
    )
    tiles_df = overlap._build_large_group_lists(tagged_df).withColumn(
        "task", F.spark_partition_id()
    )
    group_counts_df = tiles_df.groupBy("group").agg(
        F.count("*"), F.count_distinct("task")
    )
    assert_same_rows(group_counts_df, [(group, 55, 3) for group in range(10)])


def test_blocking_join_emits_each_pair_once_with_hot_blocking_keys(spark, monkeypatch):
    monkeypatch.setattr(blocking, "CROWD", 3)
    schema = "id int, clues array<bigint>"
    targets = [*((i, [1, 4 + i % 2]) for i in range(20)), (20, [2]), (21, [])]
    probes = [(0, [1]), (1, [1, 2]), (2, [3]), *((i, [1, 1, 4]) for i in range(3, 14))]
    pairs_df = blocking.join_on_blocking_keys(
        create_literal_df(spark, probes, schema),
        create_literal_df(spark, targets, schema),
    )
    assert_same_rows(
        pairs_df,
        [
            (a, b)
            for (a, probe_keys), (b, target_keys) in product(probes, targets)
            if set(probe_keys) & set(target_keys)
        ],
    )


def test_identical_casts_produce_one_correction_per_performer(spark):
    shared_casts_df = spark.range(4000).selectExpr(
        "id DIV 2000 AS rec_pos", "id % 2000 AS node", "2000 AS cast_size"
    )
    individual_casts_df = spark.range(2000).selectExpr(
        "id + 2 AS rec_pos", "id AS node", "2 AS cast_size"
    )
    corrections_df = _build_repeat_pair_corrections(
        shared_casts_df.union(individual_casts_df)
    ).toDF("group", "node", "cast_size", "times")
    assert_same_rows(
        corrections_df.drop("group"), [(node, 2000, -1) for node in range(2000)]
    )


def test_count_pairs_handles_input_larger_than_tile_buffer(monkeypatch):
    monkeypatch.setattr(overlap, "TILE_PRODUCTS", 5)
    chunks = np.random.default_rng(0).integers(0, 9, (20, 7))
    cells, counts = overlap._count_pairs(iter(chunks))
    assert dict(zip(cells, counts)) == Counter(chunks.ravel())


def test_solver_without_broadcast_matches_dense_solution(spark, monkeypatch):
    monkeypatch.setattr(linear, "MAX_BROADCAST_NODES", 0)
    groups = [(0.5, range(5)), (-1.0, (0, 1)), (0.25, (0, 2)), (1.0, (0, 4))]
    matrix = np.diag(np.arange(6.0, 12.0))
    for weight, nodes in groups:
        for pair in permutations(nodes, 2):
            matrix[pair] -= weight
    equations = [(node, node + 6.0, node - 2.0) for node in range(6)]
    members = [
        (group, node, weight)
        for group, (weight, nodes) in enumerate(groups)
        for node in nodes
    ]
    solution_df = linear.solve_linear_system(
        create_literal_df(
            spark, equations, "node int, diagonal double, constant double"
        ),
        create_literal_df(spark, members, "group int, node int, weight double"),
        tolerance=1e-11,
    )
    assert_same_rows(
        solution_df.select("node", "solution"),
        enumerate(np.linalg.solve(matrix, np.arange(-2, 4)).tolist()),
    )


def test_fuzzy_join_emits_each_pair_within_one_edit_once(spark):
    short_texts = [
        "".join(letters)
        for length in range(5)
        for letters in product("ab", repeat=length)
    ]
    long_text = "é" + "".join(random.Random(4).choices("abc", k=140))
    edited_texts = [
        long_text[:pos] + inserted + long_text[pos + n_deleted :]
        for pos in (0, 70, 140)
        for inserted, n_deleted in (("", 1), ("x", 0), ("x", 1))
    ]
    texts = [*short_texts, long_text, *edited_texts]
    probes_df, targets_df = (
        create_literal_df(spark, list(zip(texts)), f"{name} string")
        for name in ("probe", "target")
    )
    candidates = (
        (a, b, edit_distance(a, b))
        for a, b in product(texts, texts)
        if abs(len(a) - len(b)) <= 1
    )
    assert_same_rows(
        join_within_one_edit(probes_df, targets_df, "probe", "target"),
        [pair for pair in candidates if pair[2] <= 1],
    )
