"""Co-occurrence counting must not shuffle one row per item pair."""

import random
from collections import defaultdict
from itertools import permutations

import pytest

from reelwright.operators import overlap
from reelwright.operators.reshape import create_literal_df
from reelwright.scratch import materialize
from tests.support.compare import assert_same_rows
from tests.support.costs import count_shuffled_rows, stages_run
from tests.support.plain_rules import grouped


def test_pairs_below_min_shared_are_not_shuffled(spark):
    raw_members_df = spark.range(40_000).selectExpr(
        "id DIV 400 AS group", "pmod(xxhash64(id), 10000) AS item"
    )
    members_df = materialize(raw_members_df.distinct())
    with stages_run(spark) as stages:
        assert overlap.find_nearest_items(members_df, min_shared=3, k=10).count()
    assert count_shuffled_rows(stages) < 20 * members_df.count()


@pytest.mark.parametrize("large", [5, 100])
def test_batched_top_k_drops_no_pairs_and_breaks_ties_by_id(spark, monkeypatch, large):
    monkeypatch.setattr(overlap, "TILE_PRODUCTS", 150)
    monkeypatch.setattr(overlap, "LARGE_GROUP", large)
    monkeypatch.setattr(overlap, "WAVE_PRODUCTS_PER_MEMBER", 1)
    monkeypatch.setattr(overlap, "WAVE_TILES_PER_CORE", 1)
    rng = random.Random(0)
    groups_by_item = defaultdict(set)
    memberships = [
        (group, item)
        for group in range(50)
        for item in rng.sample(range(-20, 20), rng.randint(1, 9))
    ]
    for group, item in memberships:
        groups_by_item[item].add(group)
    pairs = [
        (a, b, len(groups_by_item[a] & groups_by_item[b]))
        for a, b in permutations(groups_by_item, 2)
    ]
    pairs = [
        (a, b, n, n / len(groups_by_item[a] | groups_by_item[b]))
        for a, b, n in pairs
        if n >= 2
    ]
    ranked_by_item = grouped(sorted(pairs, key=lambda pair: (-pair[3], pair[1])), 0)
    expected_top_k = [
        (*pair, rank)
        for neighbors in ranked_by_item.values()
        for rank, pair in enumerate(neighbors[:2], 1)
    ]
    assert_same_rows(
        overlap.find_nearest_items(
            create_literal_df(spark, memberships, "group bigint, item bigint"), 2, k=2
        ),
        expected_top_k,
    )
