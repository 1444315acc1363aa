import random
from collections import Counter, defaultdict
from dataclasses import replace
from math import ceil, floor

import pytest
from pyspark.sql import functions as F

from adlens.llm import queries
from adlens.llm.mixing import (
    PARTS_PER_COPY,
    MixConfig,
    sample_copy_counts,
    explicit_weights,
    mix_sources,
)
from tests.llm.support import WORD_PATTERN, make_documents, read_sample_rows
from tests.support import LARGE_DATA_SETTINGS, configured, collect_rows


def reference_targets(sizes: dict) -> dict:
    """Allocate by cyclic weights 3, 1, 2, cap each source at two epochs and redistribute the excess."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[n % 3] for n, name in enumerate(names)}
    targets, remaining_budget = {}, 1.5 * sum(sizes.values())
    while True:
        allocations = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [
            name for name in allocations if allocations[name] > 2 * sizes[name]
        ]
        if not capped_sources:
            return targets | allocations
        for name in capped_sources:
            targets[name] = 2 * sizes[name]
            remaining_budget -= targets[name]
            del weights[name]


def assert_matches_training_mix(result, rows: list[tuple]) -> None:
    sizes = {doc_id: len(WORD_PATTERN.findall(text or "")) for doc_id, _, text in rows}
    by_source = defaultdict(list)
    for row in result.collect():
        assert row.size == sizes.pop(row.doc_id)
        by_source[row.source].append(row)
    assert not sizes
    totals = {
        name: sum(row.size for row in source_rows)
        for name, source_rows in by_source.items()
    }
    for name, target in reference_targets(totals).items():
        source_rows, rate = by_source[name], target / (totals[name] or 1)
        for row in source_rows:
            assert (row.source_size, row.target) == (
                totals[name],
                pytest.approx(target),
            )
            assert row.taken in (floor(rate) * row.size, ceil(rate) * row.size)
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_sample_documents_match_reference_targets(spark, sample):
    rows = [
        (r["doc_id"], r["source"], r["text"])
        for r in read_sample_rows(sample, "documents")
    ]
    assert_matches_training_mix(queries.source_mix(spark, sample), rows)


def test_handles_skewed_source_edge_case_rows_and_repartitioning(spark):
    rng = random.Random(1)
    sources = ["hot"] * 6 + [None, "", "Z", "é", "\uffff", "😀"]
    texts = [None, "", *("w " * n for n in (5, 5, 5, 9, 40))]
    rows = [(n, rng.choice(sources), rng.choice(texts)) for n in range(2000)]
    rows += [(-1, "wordless", None), (None, "Z", "w"), (-2, "long", "w " * 20_000)]
    docs = make_documents(spark, rows).withColumns(
        {"lang": F.lit("en"), "n_chars": F.lit(0)}
    )
    mixed = queries.source_mix(spark, {"documents": docs})
    assert_matches_training_mix(mixed, rows)
    with configured(spark, LARGE_DATA_SETTINGS):
        repartitioned_mix = queries.source_mix(
            spark, {"documents": docs.repartition(7)}
        )
        assert Counter(collect_rows(repartitioned_mix)) == Counter(collect_rows(mixed))


def test_copy_counts_match_systematic_sampling_per_source(spark):
    rng = random.Random(1)
    sizes = Counter()
    expected = {}
    sources = rng.choices(["a", "b", "hot", "hot", None], k=900)
    rows = [(n, source, "w " * rng.randrange(9)) for n, source in enumerate(sources)]
    for _, source, text in rows:
        sizes[source] += text.count("w")
    # The reference relies on Spark only for the pseudorandom hash values.
    hash_exprs = [
        "xxhash64(0, key) AS lot",
        f"pmod(xxhash64(0, source), {PARTS_PER_COPY}) AS offset",
    ]
    with configured(spark, LARGE_DATA_SETTINGS):
        sampled = sample_copy_counts(make_documents(spark, rows), queries.TRAINING_MIX)
        sampled = sampled.selectExpr("*", *hash_exprs).orderBy("size", "lot").collect()

    for source, target in reference_targets(sizes).items():
        source_rows = [row for row in sampled if row.source == source]
        end = source_rows[0].offset / PARTS_PER_COPY
        for row in source_rows:
            start, end = end, end + target / sizes[source]
            expected[row.doc_id] = floor(end) - floor(start)
    assert {row.doc_id: row.copies for row in sampled} == expected
    assert len(expected) == len(rows) and len(set(expected.values())) > 1


def test_seed_changes_selection_but_not_sample_size(spark):
    docs = make_documents(spark, [(n, "a", "w") for n in range(100)])
    config = MixConfig(explicit_weights({"a": 1}), total_ratio=0.25)
    first, second = (
        set(
            collect_rows(
                sample_copy_counts(docs, replace(config, seed=seed)).filter(
                    "copies = 1"
                ),
                "doc_id",
            )
        )
        for seed in (1, 2)
    )
    assert len(first) == len(second) == 25 and first != second


def test_emits_one_row_per_copy_and_preserves_columns(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (2, None, "z z z z"),
        (3, "unlisted", "w " * 8),
    ]
    docs = make_documents(spark, rows).withColumns(
        {name: F.lit(name) for name in ("key", "copy")}
    )
    mixed = mix_sources(
        docs, MixConfig(explicit_weights({"a": 1, None: 3, "absent": 5}))
    )
    assert sorted(collect_rows(mixed, "doc_id", "text", "key", "copy")) == [
        *[(1, "x y", "key", 0)] * 2,
        *((2, "z z z z", "key", n) for n in range(3)),
    ]


def test_mix_is_under_budget_when_all_sources_reach_max_epochs(spark):
    config = MixConfig(explicit_weights({"a": 1}), total_ratio=9, max_epochs=2)
    sampled = sample_copy_counts(
        make_documents(spark, [(1, "a", "w " * 300_000)]), config
    )
    assert collect_rows(sampled, "target", "copies") == [(600_000, 2)]


def test_handles_empty_input(spark):
    assert mix_sources(make_documents(spark, []), queries.TRAINING_MIX).collect() == []
