"""Tests that compare the distributed operators with brute force on synthetic, skewed data."""

import random
import re
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from adlens.operators import name_matching
from adlens.operators.components import connected_components
from adlens.operators.joins import SALTS_PER_PARTITION, find_hot_keys, lookup_join
from adlens.operators.name_matching import find_best_matches
from adlens.operators.percentiles import weighted_percentiles
from adlens.operators.ranking import running_totals
from tests.support import (
    LARGE_DATA_SETTINGS,
    configured,
    get_final_plan,
    create_df,
    reference_components,
    collect_rows,
    count_shuffled_rows,
)


@pytest.fixture
def large(spark):
    with configured(spark, LARGE_DATA_SETTINGS):
        yield spark


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: half of the keys are 'hot' and a quarter are null."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 4 = 1 THEN string(id % 400) END AS key"
    return spark.range(0, 4000, 1, 16).selectExpr(key_expr, "id % 3 AS n")


@pytest.fixture
def lookup(spark):
    rows = [("hot", "x"), ("hot", "y"), ("5", "z"), (None, "nobody"), ("unused", "w")]
    return create_df(spark, rows, "key string, label string")


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(large, facts, lookup, how, nulls_match):
    condition = (
        facts.key.eqNullSafe(lookup.key) if nulls_match else facts.key == lookup.key
    )
    expected = facts.join(lookup, condition, how).drop(lookup.key)
    actual = lookup_join(facts, lookup, ["key"], how, nulls_match=nulls_match)
    assert Counter(collect_rows(actual)) == Counter(collect_rows(expected))


def test_hot_key_is_salted_across_partitions(large, facts, lookup):
    n_salts = SALTS_PER_PARTITION * int(large.conf.get("spark.sql.shuffle.partitions"))
    assert dict(collect_rows(find_hot_keys(facts, ["key"]))) == {
        "hot": n_salts / 2,
        None: n_salts / 4,
    }
    exploded_df = facts.selectExpr("explode(array(key, 'other')) AS key")
    actual = dict(collect_rows(find_hot_keys(exploded_df, ["key"], keys_per_fact=2)))
    assert actual == {"hot": n_salts / 2, None: n_salts / 4, "other": n_salts}
    joined_df = lookup_join(facts, lookup, ["key"]).select(
        "key", F.spark_partition_id()
    )
    assert (
        len(
            {
                partition_id
                for key, partition_id in collect_rows(joined_df)
                if key == "hot"
            }
        )
        > 2
    )


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_prefiltered_join_matches_plain_join(large, facts, lookup, how, nulls_match):
    condition = (
        facts.key.eqNullSafe(lookup.key) if nulls_match else facts.key == lookup.key
    )
    expected = facts.join(lookup, condition, how).drop(lookup.key)
    actual = lookup_join(
        facts, lookup, ["key"], how, nulls_match=nulls_match, few_match=True
    )
    assert Counter(collect_rows(actual)) == Counter(collect_rows(expected))


def test_key_counting_and_unmatched_facts_do_not_inflate_shuffle(large):
    unique_keys_df = large.range(0, 40_000, 1, 2)
    int_lookup_df = large.range(100).selectExpr("int(id) AS id")
    for few_match, limit in ((False, 45_000), (True, 1000)):
        joined_df = lookup_join(
            unique_keys_df, int_lookup_df, ["id"], "left_anti", few_match=few_match
        )
        assert count_shuffled_rows(joined_df) < limit and joined_df.count() == 39_900


def test_small_lookup_is_broadcast(spark, facts, lookup):
    plan = get_final_plan(lookup_join(facts, lookup, ["key"]))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_running_totals_accumulate_across_range_partitions(large):
    rng = random.Random(2)
    rows = [(rng.choice([7, 7, rng.randint(-50, 50)]), n) for n in range(600)]
    actual, grand_totals = running_totals(
        create_df(large, rows, "amount bigint, id bigint"),
        [F.desc("amount"), "id"],
        {"place": "1", "so_far": "amount"},
    )
    rows.sort(key=lambda row: (-row[0], row[1]))
    sums = list(accumulate(amount for amount, _ in rows))
    assert collect_rows(actual.orderBy("place")) == [
        (*rows[i], i + 1, sums[i]) for i in range(600)
    ]
    assert grand_totals == {"place": 600, "so_far": sums[-1]}


@pytest.mark.parametrize("sortable_rows", [1, 1_000_000])
def test_weighted_percentiles_are_exact(large, sortable_rows):
    rng = random.Random(3)
    groups = {
        "wide": [rng.lognormvariate(0, 5) * rng.choice([1, -1]) for _ in range(400)],
        "narrow": [3 + rng.random() ** 20 / 100 for _ in range(2000)],
        "tied": [2.5] * 300 + [0.0, -0.0, 9.0],
        None: [1.0],
    }
    rows = [
        (key, v, rng.randint(1, 9)) for key, values in groups.items() for v in values
    ]
    percents = [90, 1, 50, 100]

    def compute_expected_row(key: str | None) -> tuple:
        values, weights = zip(*sorted(row[1:] for row in rows if row[0] == key))
        sums = list(accumulate(weights))
        percentiles = (
            next(v for v, s in zip(values, sums) if 100 * s >= p * sums[-1])
            for p in percents
        )
        return (key, len(values), sums[-1], *percentiles)

    df = create_df(large, rows, "key string, x double, w bigint")
    actual = weighted_percentiles(
        df, ["key"], F.col("x"), "w", percents, sortable_rows=sortable_rows
    )
    assert Counter(collect_rows(actual)) == Counter(map(compute_expected_row, groups))


def test_connected_components_on_chain_star_and_random_edges(large):
    rng = random.Random(4)
    edges = [
        *((f"chain{n}", f"chain{n + 1}") for n in range(500)),
        *(("hub", f"spoke{n}") for n in range(400)),
        *((f"é{rng.randrange(300)}", f"é{rng.randrange(300)}") for _ in range(150)),
        ("", ""),
    ]
    rng.shuffle(edges)
    actual = defaultdict(list)
    components_df = connected_components(
        create_df(large, edges, "a string, b string"), edges_per_task=50
    )
    for node, component in collect_rows(components_df):
        actual[component].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, reference_components(edges))
    )


def assert_matches_brute_force(
    spark, queries: set, candidates: set, threshold: float
) -> None:
    token_bits = defaultdict(lambda: 1 << len(token_bits))
    bitmasks = {
        name: sum(
            token_bits[token] for token in set(re.findall(r"[^\W_]+", name.lower()))
        )
        for name in queries | candidates
    }
    expected = {}
    for name in filter(bitmasks.get, queries):
        mask = bitmasks[name]
        neg_similarity, match = min(
            (
                -(mask & bitmasks[other]).bit_count()
                / (mask | bitmasks[other]).bit_count(),
                other,
            )
            for other in candidates
        )
        if -neg_similarity >= threshold:
            expected[name] = (match, -neg_similarity)

    input_dfs = (
        create_df(spark, list(zip(side)), "name string")
        for side in (queries, candidates)
    )
    actual = collect_rows(find_best_matches(*input_dfs, threshold))
    assert sorted(actual) == sorted((name, *best) for name, best in expected.items())


@pytest.mark.parametrize("threshold", [0.7, 0.5, 1])
def test_best_matches_equal_all_pairs_comparison(spark, threshold):
    rng = random.Random(5)
    vocabulary = [f"w{n}" for n in range(60)] + ["київ", "東京"]
    templates = [
        rng.sample(vocabulary, size) for size in (1, 3, 4, 7, 10, 13, 14, 20, 40)
    ]

    def make_variant() -> str:
        tokens = [token for token in rng.choice(templates) if rng.random() < 0.9]
        tokens += rng.sample(vocabulary, rng.randrange(2))
        tokens += [f"rare{rng.randrange(150)}" for _ in range(rng.randrange(3))]
        rng.shuffle(tokens)
        return rng.choice([str.upper, str.lower])(
            rng.choice([" ", "_", " | "]).join(tokens)
        )

    queries, candidates = (
        {make_variant() for _ in range(n)} | {"", "|"} for n in (400, 700)
    )
    assert_matches_brute_force(spark, queries, candidates, threshold)


def test_candidate_pairs_grow_subquadratically_for_long_templated_names(
    spark, monkeypatch
):
    rng = random.Random(6)
    n_pairs = []
    original_compared = name_matching._compared

    def spy_compared(pairs, names):
        n_pairs.append(pairs.count())
        return original_compared(pairs, names)

    def make_tokens(n_slots: int) -> list[str]:
        return [f"slot{n}value{rng.randrange(6)}" for n in range(n_slots)]

    monkeypatch.setattr(name_matching, "_compared", spy_compared)
    for n_names in (400, 1600):
        names = [make_tokens(rng.randint(14, 20)) for _ in range(2 * n_names)]
        near_duplicates = [make_tokens(3) + name[3:] for name in names[: n_names // 10]]
        queries, candidates = names[n_names:] + near_duplicates, names[:n_names]
        name_sets = (set(map(" ".join, side)) for side in (queries, candidates))
        assert_matches_brute_force(spark, *name_sets, 0.7)
    assert n_pairs[0] < 0.02 * 400**2 and n_pairs[1] < 0.005 * 1600**2
    assert n_pairs[1] < 8 * n_pairs[0]
