import random
import re
from collections import Counter
from hashlib import sha256
from itertools import pairwise
from math import floor, log
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlens.llm import ngram_table, queries
from adlens.llm.importance import divergence_reduction, sample_by_importance, resample
from adlens.llm.ngram_table import NgramTable, iter_ngram_batches
from adlens.llm.tables import DOCUMENTS
from tests.llm.support import (
    ASCII_LOWER,
    make_documents,
    make_documents_from_texts,
    make_words,
    read_sample_rows,
    make_sentence,
)
from tests.support import LARGE_DATA_SETTINGS, configured, collect_rows

RESULT_COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def reference_importance_scores(
    rows: list[tuple], targets: list[str | None]
) -> Counter:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
        )

    def hash_features(text: str | None) -> list[int]:
        features = [*tokenize(text), *map(" ".join, pairwise(tokenize(text)))]
        return [crc32(feature.encode()) % 10_000 for feature in features]

    corpus_counts = Counter(
        bucket for _, text in rows for bucket in hash_features(text)
    )
    target_counts = Counter(
        bucket for text in targets for bucket in hash_features(text)
    )
    corpus_total = corpus_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    ratios = (
        (target_counts[n] + 1) * corpus_total / ((corpus_counts[n] + 1) * target_total)
        for n in range(10_000)
    )
    log_ratios = [floor(1000 * log(ratio)) for ratio in ratios]

    def score_document(doc_id: int | None, text: str | None) -> tuple:
        feature_weights = [log_ratios[bucket] for bucket in hash_features(text)]
        weight = sum(feature_weights) // len(feature_weights) if feature_weights else 0
        id_hash = int(
            sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16
        )
        return (
            doc_id,
            len(feature_weights),
            weight,
            weight + floor(-1000 * log(-log((id_hash + 0.5) / 2**32))),
        )

    eligible = [score_document(*row) for row in rows if len(tokenize(row[1])) >= 20]
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    ranked = [
        (*row, n if n <= len(eligible) // 4 else None)
        for n, row in enumerate(eligible, 1)
    ]
    return Counter(
        ranked
        + [(*score_document(*row), None) for row in rows if len(tokenize(row[1])) < 20]
    )


def test_matches_reference_on_sample_data(spark, sample):
    rows = [
        (row["doc_id"], row["text"]) for row in read_sample_rows(sample, "documents")
    ]
    targets = [row["text"] for row in read_sample_rows(sample, "benchmark")]
    with configured(spark, LARGE_DATA_SETTINGS):
        actual = collect_rows(queries.importance_sample(spark, sample))
    assert Counter(actual) == reference_importance_scores(rows, targets)


@pytest.mark.parametrize("targets", [[make_sentence(1, 30), None, ""], []])
def test_handles_nulls_ties_long_texts_duplicates_and_column_collisions(spark, targets):
    texts = [
        None,
        "",
        "?!",
        "One",
        "É é_É\0x9\xa0y",
        make_sentence(2, 19),
        make_sentence(3, 150_000),
    ]
    rows = [*enumerate(texts), *((n, make_sentence(n, 20)) for n in range(10, 30))]
    rows += [(None, make_sentence(1, 25)), *[(40, make_sentence(1, 30))] * 12]
    docs = make_documents(spark, [(n, None, text) for n, text in rows])
    docs = docs.withColumns(
        {name: F.lit("old") for name in ("weight", "rank", "key", "score")}
    )
    actual = collect_rows(
        sample_by_importance(docs, make_documents_from_texts(spark, targets)),
        *RESULT_COLUMNS,
    )
    assert Counter(actual) == reference_importance_scores(rows, targets)


def test_breaks_score_ties_by_smallest_id(spark):
    docs = make_documents_from_texts(spark, ["same"] * 600)
    sampled_df = sample_by_importance(docs, docs, percent=100, min_words=1).orderBy(
        "rank"
    )
    sort_keys = [
        (-score, doc_id)
        for score, doc_id in collect_rows(sampled_df, "score", "doc_id")
    ]
    assert (
        sort_keys == sorted(sort_keys) and len(dict(sort_keys)) < len(sort_keys) == 600
    )


def test_resample_favors_target_and_preserves_columns(spark):
    rng = random.Random(1)
    vocabularies = {"wanted": make_words(1, 30), "other": make_words(2, 30)}
    sources = ["wanted", "other", "other"] * 200
    rows = [
        (n, source, " ".join(rng.choices(vocabularies[source], k=40)))
        for n, source in enumerate(sources)
    ]
    target_df = make_documents_from_texts(
        spark, [" ".join(rng.choices(vocabularies["wanted"], k=40_000))]
    )
    sampled_rows = collect_rows(
        resample(make_documents(spark, rows).withColumn("key", F.lit(1)), target_df)
    )
    assert len(sampled_rows) == 150 and {row[:3] for row in sampled_rows} <= set(rows)
    assert sum(source == "wanted" for _, source, _, _ in sampled_rows) > 135


def test_resample_reduces_divergence_more_than_uniform_sample(spark, data_root):
    # On a smaller dataset, sampling noise alone is as large as the margin.
    docs = DOCUMENTS.read(spark, data_root / "sf0.1")
    (rarest_lang,) = (
        docs.groupBy("lang").count().orderBy("count", "lang").select("lang").first()
    )
    target_df = docs.filter((F.col("lang") == rarest_lang) & (F.col("doc_id") % 2 == 0))
    docs = docs.filter("doc_id % 2 = 1")
    reduction = divergence_reduction(resample(docs, target_df), docs, target_df)
    assert (
        reduction
        > max(divergence_reduction(docs.filter("doc_id % 8 = 1"), docs, target_df), 0)
        + 0.05
    )


def test_divergence_reduction_matches_known_values(spark):
    docs = make_documents_from_texts(spark, ["a", "b", "b", None, ""])
    sample_df = make_documents_from_texts(spark, ["A"])
    assert divergence_reduction(sample_df, docs, sample_df) == pytest.approx(
        log(3), abs=1e-5
    )
    assert divergence_reduction(docs, docs.union(docs), sample_df) == 0
    assert divergence_reduction(docs, docs, make_documents_from_texts(spark, [])) == 0


def test_resample_handles_empty_input(spark):
    assert (
        resample(
            make_documents_from_texts(spark, []),
            make_documents_from_texts(spark, ["a"]),
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "key_of", [ngram_table.xxh64_intdigest, len, lambda ngram: 2**64 - 1]
)
def test_assigns_one_slot_per_ngram_despite_hash_collisions(monkeypatch, key_of):
    monkeypatch.setattr(ngram_table, "xxh64_intdigest", key_of)
    text = " ".join(random.Random(1).choices(make_words(1, 9), k=300)).encode()
    ((ngrams, segments),) = iter_ngram_batches([text, None, b"A"], 3)
    assert segments.tolist() == [[0, 300, 897], [1, 0, 0], [2, 1, 1]]

    table = NgramTable(ngrams, 50)
    expected = Counter(ngrams)
    assert len(set(zip(ngrams, table.slots))) == len(set(table.slots)) == len(expected)
    assert table.counts[table.slots].tolist() == [expected[ngram] for ngram in ngrams]
    assert table.gather(np.arange(50)).tolist() == [
        crc32(ngram) % 50 for ngram in ngrams
    ]


@pytest.mark.parametrize("size", [1, 7, 50])
def test_preserves_ngrams_across_batch_boundaries(size):
    words = [word[: n % 7 + 1].encode() for n, word in enumerate(make_words(1, 400))]
    batches = list(iter_ngram_batches([b" -- ".join(words), b"next"], 4, size))
    word_ngrams = (
        words[n : n + length] for length in range(1, 5) for n in range(401 - length)
    )
    expected = Counter([*map(b" ".join, word_ngrams), b"next"])
    assert Counter(ngram for ngrams, _ in batches for ngram in ngrams) == expected
    assert max(len(ngrams) for ngrams, _ in batches) <= 2 * size + 4
