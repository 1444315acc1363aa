import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlens.llm import blocks, jaccard_join, queries
from adlens.llm.jaccard_join import (
    SegmentScheme,
    find_similar_pairs,
    find_similarity_groups,
)
from adlens.llm.shingles import fold_sketch, parity_sketch
from tests.llm.support import (
    brute_force_duplicate_groups,
    make_duplicate_heavy_texts,
    make_documents,
    apply_random_edits,
    make_documents_from_texts,
    make_words,
    read_sample_rows,
    make_sentence,
    shingle_sets,
    brute_force_similar_pairs,
)
from tests.support import LARGE_DATA_SETTINGS, configured, collect_rows

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def test_sample_documents_match_brute_force(spark, sample):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample, "documents")
    }
    actual = collect_rows(queries.jaccard_groups(spark, sample))
    assert sorted(actual) == [row[:3] for row in brute_force_duplicate_groups(texts, 5)]


def test_groups_spanning_many_blocks_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(blocks, "NODES_PER_BLOCK", 16)
    texts = make_duplicate_heavy_texts()
    with configured(spark, LARGE_DATA_SETTINGS):
        actual = collect_rows(
            find_similarity_groups(make_documents_from_texts(spark, texts)),
            *RESULT_COLUMNS,
        )
    assert sorted(actual) == brute_force_duplicate_groups(dict(enumerate(texts)), 5)


@pytest.mark.parametrize(("width", "threshold"), [(5, "0.8"), (2, "0.5")])
def test_each_similar_pair_of_distinct_sets_is_returned_once(
    spark, monkeypatch, width, threshold
):
    monkeypatch.setattr(blocks, "NODES_PER_BLOCK", 64)
    texts = [*make_duplicate_heavy_texts(), None]
    sets = shingle_sets(dict(enumerate(texts)), width)
    first_id_by_set = {frozenset(): None}
    expected_members = [
        (n, first_id_by_set.setdefault(frozenset(shingles), n))
        for n, shingles in sets.items()
    ]
    distinct_sets = {n: sets[n] for n, first_id in expected_members if n == first_id}

    pairs, members = find_similar_pairs(
        make_documents_from_texts(spark, texts),
        shingle_words=width,
        min_similarity=float(threshold),
    )
    assert sorted(collect_rows(members)) == expected_members
    actual = sorted(collect_rows(pairs, "a_id", "b_id", "n_shared", "n_either"))
    assert actual == brute_force_similar_pairs(distinct_sets, Fraction(threshold))


def test_link_counts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(blocks, "NODES_PER_BLOCK", 64)
    texts = dict(
        enumerate(
            [
                *make_duplicate_heavy_texts(),
                *make_duplicate_heavy_texts()[:100],
                None,
                None,
                "",
                "a",
                "A",
            ]
        )
    )
    pairs = brute_force_similar_pairs(shingle_sets(texts, 5))
    n_links = Counter(doc_id for pair in pairs for doc_id in pair[:2])
    actual = find_similarity_groups(
        make_documents_from_texts(spark, list(texts.values())), count_links=True
    )
    expected = [
        (*row, n_links[row[0]]) for row in brute_force_duplicate_groups(texts, 5)
    ]
    assert sorted(collect_rows(actual, *RESULT_COLUMNS, "n_links")) == expected


def test_texts_sharing_only_a_passage_are_pruned_before_verification(
    spark, monkeypatch
):
    row_counts = []
    original_hashed_sets = blocks.hashed_sets

    def hashed_sets_spy(texts, width):
        row_counts.append(texts.count())
        return original_hashed_sets(texts, width)

    monkeypatch.setattr(jaccard_join, "hashed_sets", hashed_sets_spy)
    texts = [
        f"{make_sentence(0, 60)} {make_sentence(n, 100 + n % 50)}"
        for n in range(1, 600)
    ]
    actual = find_similarity_groups(
        make_documents_from_texts(spark, [*texts, f"{texts[7]} more"])
    )
    assert collect_rows(actual.filter("NOT kept"), "doc_id", "component_id") == [
        (599, 7)
    ]
    assert row_counts == [2]


def test_handles_edge_case_texts_and_exact_threshold_across_size_bands(spark):
    long_words = make_words(2, 100_000)
    texts = [None, None, "", " \n", "a b", "A\tB ", "b a", "a b c", "É", "é", "a\xa0b"]
    texts += [
        " ".join(long_words),
        apply_random_edits(long_words, 500, random.Random(1)),
    ]
    texts += [" ".join(long_words[:60_000] + make_words(3, 40_000))]
    for n_dropped in range(1, 70):
        words = make_words(100 + n_dropped, 5 * n_dropped + 4)
        texts += map(" ".join, (words, words[:-n_dropped], words[n_dropped + 1 :]))
    expected = brute_force_duplicate_groups(dict(enumerate(texts)), 5)
    assert sum(not kept for *_, kept in expected) == 2 + 69
    assert (
        sorted(
            collect_rows(
                find_similarity_groups(make_documents_from_texts(spark, texts)),
                *RESULT_COLUMNS,
            )
        )
        == expected
    )


def test_handles_duplicate_rows_duplicate_and_null_ids_and_column_collisions(spark):
    text_a = make_sentence(1, 54)
    text_b = make_sentence(2, 54)
    rows = [(7, text_a), (7, text_a), (9, f"{text_a} x"), (9, make_sentence(3, 904))]
    rows += [(None, f"{text_b} x"), (None, make_sentence(4, 904)), (11, text_b)]
    docs = make_documents(spark, [(n, None, text) for n, text in rows])
    docs = docs.withColumns(
        {name: F.lit(0) for name in ("key", "node", "component_id")}
    )
    assert Counter(
        collect_rows(find_similarity_groups(docs), *RESULT_COLUMNS[:3])
    ) == Counter(
        [(7, 50, 7)] * 2
        + [(9, 51, 7), (9, 900, 9), (None, 51, 11), (None, 900, None), (11, 50, 11)]
    )


def test_handles_empty_input(spark):
    assert find_similarity_groups(make_documents_from_texts(spark, [])).collect() == []
    assert (
        find_similarity_groups(
            make_documents_from_texts(spark, []), count_links=True
        ).collect()
        == []
    )
    assert [
        df.collect() for df in find_similar_pairs(make_documents_from_texts(spark, []))
    ] == [[], []]


@pytest.mark.parametrize("hash_bits", [64, 60, 14])
def test_sets_at_threshold_pass_segment_and_sketch_filters(hash_bits):
    """Fewer hash bits skew shingles into few segments; fewer still make their parity flips cancel."""
    rng = np.random.default_rng(1)
    scheme = SegmentScheme(5, Fraction(4, 5))
    for _ in range(1500):
        union = np.unique(
            rng.integers(2**hash_bits, size=rng.integers(1, 200), dtype="u8")
        )
        symmetric_diff = rng.permutation(union)[: len(union) // 5]
        parts = np.split(symmetric_diff, [rng.integers(len(symmetric_diff) + 1)])
        left, right = (np.setdiff1d(union, part) for part in parts)
        assert any(
            len(np.intersect1d(left_keys, right_keys))
            >= max(left_min_shared, right_min_shared)
            for left_max_size, left_min_shared, left_keys in scheme.cut(left)
            for right_max_size, right_min_shared, right_keys in scheme.cut(right)
            if len(right) <= left_max_size and len(left) <= right_max_size
        )
        narrow, wide = sorted(map(parity_sketch, (left, right)), key=len)
        assert np.bitwise_count(narrow ^ fold_sketch(wide, len(narrow))).sum() <= len(
            symmetric_diff
        )
