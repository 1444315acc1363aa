import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlens.llm import blocks, near_duplicates, queries
from adlens.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from adlens.llm.shingles import TensoredBands
from tests.llm.support import (
    brute_force_duplicate_groups,
    make_duplicate_heavy_texts,
    make_documents,
    apply_random_edits,
    make_documents_from_texts,
    make_words,
    read_sample_rows,
    make_sentence,
)
from tests.support import LARGE_DATA_SETTINGS, configured, collect_rows

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


@pytest.fixture
def n_compared(monkeypatch) -> list[int]:
    """Record the number of candidate pairs in each verification round."""
    counts = []
    original_confirmed = near_duplicates.confirmed

    def confirmed_spy(pairs, **kwargs):
        counts.append(pairs.count())
        return original_confirmed(pairs, **kwargs)

    monkeypatch.setattr(near_duplicates, "confirmed", confirmed_spy)
    return counts


def test_sample_documents_match_brute_force(spark, sample):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample, "documents")
    }
    actual = collect_rows(queries.near_duplicate_groups(spark, sample))
    assert sorted(actual) == brute_force_duplicate_groups(texts, 4)


def test_skewed_buckets_match_brute_force_with_few_comparisons(
    spark, n_compared, monkeypatch
):
    monkeypatch.setattr(blocks, "NODES_PER_BLOCK", 30)
    texts = make_duplicate_heavy_texts()
    with configured(spark, LARGE_DATA_SETTINGS):
        actual = collect_rows(
            find_near_duplicates(make_documents_from_texts(spark, texts)),
            *RESULT_COLUMNS,
        )
    assert sorted(actual) == brute_force_duplicate_groups(dict(enumerate(texts)), 5)
    assert len(n_compared) > 1 and sum(n_compared) < 2 * len(texts)


def test_finds_only_remaining_link_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(blocks, "NODES_PER_BLOCK", 2)
    passage = make_sentence(1, 104)
    texts = [
        f"{passage} {make_sentence(2, 4)} {suffix}" for suffix in make_words(3, 60)
    ]
    # The last text is similar only to the one before it, which is not the hub of their group.
    texts += [f"{passage} {make_sentence(4, 2)}", f"{passage} {make_sentence(5, 22)}"]
    expected = brute_force_duplicate_groups(dict(enumerate(texts)), 5)
    assert [n for n, _, _, kept in expected if kept] == [0]
    assert (
        sorted(
            collect_rows(
                find_near_duplicates(make_documents_from_texts(spark, texts)),
                *RESULT_COLUMNS,
            )
        )
        == expected
    )


@pytest.mark.parametrize("n_pages", [60, 120])
def test_sketch_prunes_long_texts_just_below_threshold(
    spark, n_compared, monkeypatch, n_pages
):
    monkeypatch.setattr(blocks, "NODES_PER_BLOCK", 32)
    n_sets = spark.sparkContext.accumulator(0)
    original_spanning_links = blocks._Tile.spanning_links

    def spanning_links_spy(tile):
        n_sets.add(len(tile._nodes))
        return original_spanning_links(tile)

    monkeypatch.setattr(blocks._Tile, "spanning_links", spanning_links_spy)
    # Each page replaces 60 random words of a shared template, so pairwise similarity is about 0.75.
    rng, texts = random.Random(1), []
    for page in range(n_pages):
        words = make_words(1, 4000)
        for position in rng.sample(range(4000), 60):
            words[position] = f"page{page}"
        texts.append(" ".join(words))
    texts += [f"{text} more" for text in texts[::10]]
    actual = collect_rows(
        find_near_duplicates(make_documents_from_texts(spark, texts)), *RESULT_COLUMNS
    )
    assert sorted(actual) == brute_force_duplicate_groups(dict(enumerate(texts)), 5)
    assert sum(kept for *_, kept in actual) == n_pages
    assert len(n_compared) > 1 and sum(n_compared) + n_sets.value < 1.5 * len(texts)


def test_handles_edge_case_texts_and_exact_threshold(spark):
    words = make_words(1, 104)
    long_words = make_words(2, 100_000)
    texts = [None, None, "", " \n", "a b", "A\tB ", "b a", "a b c", "É", "é", "a\xa0b"]
    texts += [" ".join(words), " ".join(words[:84]), " ".join(words[21:])]
    texts += [
        " ".join(long_words),
        apply_random_edits(long_words, 500, random.Random(1)),
    ]
    texts += [" ".join(long_words[:60_000] + make_words(3, 40_000))]
    expected = brute_force_duplicate_groups(dict(enumerate(texts)), 5)
    assert {n: group for n, _, group, kept in expected if not kept} == {
        5: 4,
        12: 11,
        15: 14,
    }
    assert (
        sorted(
            collect_rows(
                find_near_duplicates(make_documents_from_texts(spark, texts)),
                *RESULT_COLUMNS,
            )
        )
        == expected
    )


def test_deduplicates_identical_rows_and_null_ids_and_preserves_columns(spark):
    text_a = make_sentence(1, 50)
    text_b = make_sentence(2, 50)
    rows = [(7, None, text_a), (7, None, text_a), (9, "a", f"{text_a} x")]
    rows += [(None, "a", text_a), (None, "b", text_b)]
    docs = make_documents(spark, rows).withColumns(
        {name: F.lit(name) for name in ("key", "kept")}
    )
    assert Counter(collect_rows(drop_near_duplicates(docs))) == Counter(
        [(7, None, text_a, "key", "kept"), (None, "b", text_b, "key", "kept")]
    )


def test_tie_break_for_equal_id_and_text_is_independent_of_row_order(spark):
    rows = [(1, source, "same text") for source in ("b", "a", None)]
    rows += [(2, source, "other text") for source in (None, "a", "b")]
    actual = drop_near_duplicates(
        make_documents(spark, rows).withColumn("tags", F.create_map())
    )
    assert sorted(collect_rows(actual, "doc_id", "source")) == [(1, "a"), (2, "a")]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_from_texts(spark, [])).collect() == []


@pytest.mark.parametrize("n_shared", [30, 50, 80])
def test_lsh_collision_rate_matches_theoretical_probability(n_shared):
    bands = TensoredBands()
    rng = np.random.default_rng(1)

    def simulate_collision() -> bool:
        hashes = rng.integers(2**64, size=100, dtype=np.uint64)
        n_exclusive = (100 - n_shared) // 2
        key_matches = bands.half_keys(hashes[n_exclusive:]) == bands.half_keys(
            hashes[:-n_exclusive]
        )
        return key_matches.reshape(2, -1).any(axis=1).all()

    rate = np.mean([simulate_collision() for _ in range(3000)])
    assert rate == pytest.approx(bands.collision_chance(n_shared / 100), abs=0.02)
    assert bands.collision_chance(0.8) > 1 - 2.1e-5
