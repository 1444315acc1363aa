import os
import random
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adlens.llm import packing, queries, tokens
from adlens.llm.packing import assemble_sequences, first_fit, pack_pieces
from adlens.llm.tokens import ID_TYPE, tokenize, word_encoder
from tests.llm.support import (
    make_documents,
    make_documents_from_texts,
    read_sample_rows,
    make_sentence,
)
from tests.support import create_df, collect_rows

# Synthetic texts covering edge cases in normalization and pre-tokenization.
EDGE_CASE_TEXTS = [
    "",
    " \t\n",
    "It's İ, ΟΔΟΣ e\u0301 \u0301x 12.5% 😀東京",
    "a\xa0b\u2003c\x1fd\x85e\x00f\x0bg",
    " before<|endoftext|>after <|startoftext|> ",
]


@pytest.fixture(scope="module")
def word_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


def reference_token_ids(tokenizer_path: Path, texts: list) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def make_pieces(spark, rows):
    pieces = create_df(spark, rows, "doc_id bigint, start bigint, length bigint")
    return pieces.withColumn("repeat", F.lit(0))


def sequence_lengths(rows: list) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    lengths = []
    for placements in sequences.values():
        offsets, sizes = zip(*sorted(placements))
        assert offsets == (0, *accumulate(sizes[:-1]))
        lengths.append(sum(sizes))
    return lengths


@settings(deadline=None)
@given(st.lists(st.integers(0, 10)))
def test_tournament_tree_first_fit_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(n for n, load in enumerate(bin_loads) if load + length <= 10)
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert list(zip(*first_fit(lengths, 10))) == expected


def test_per_word_encoding_matches_full_text_encoding(word_file):
    rng = random.Random(1)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices("".join(EDGE_CASE_TEXTS), k=40)) for _ in range(300)
    ]
    texts += [f"A{chr(code)} {chr(code)}é's J{chr(code)}x." for code in range(0x400)]
    encode = word_encoder(Tokenizer.from_file(str(word_file)))
    for batch in (texts, [""], ["1"]):
        actual = encode(pa.array(["unread", *batch])[1:]).to_pylist()
        assert [
            list(np.frombuffer(ids, ID_TYPE)) for ids in actual
        ] == reference_token_ids(word_file, batch)


def test_packs_all_sample_tokens_with_little_padding(spark, sample, word_file):
    rows = queries.packed_pieces(spark, sample).collect()
    docs = read_sample_rows(sample, "documents")
    expected = []
    for doc, ids in zip(
        docs, reference_token_ids(word_file, [doc["text"] for doc in docs])
    ):
        ids = np.array([*ids, 1], ID_TYPE)
        for start in range(0, len(ids), 2048):
            piece = ids[start : start + 2048]
            expected.append((doc["doc_id"], start, len(piece), crc32(piece), len(ids)))
    assert sorted(row[:5] for row in rows) == sorted(expected)
    lengths = sequence_lengths(rows)
    assert max(lengths) <= 2048 and sum(lengths) > 0.99 * 2048 * len(lengths)


def test_token_ids_round_trip_for_edge_case_and_long_texts(spark, word_file):
    tokenizer_path = word_file.with_name("byte_bpe_50k.json")
    texts = [None, *EDGE_CASE_TEXTS, make_sentence(1, 30_000)]
    pieces = tokenize(
        make_documents_from_texts(spark, texts),
        tokenizer_path,
        end_id=7,
        max_length=100,
    )
    packed = pack_pieces(pieces, capacity=100, n_groups=3).cache()
    sequences = {}
    for row in assemble_sequences(packed, capacity=100, pad_id=9).collect():
        ids = sequences[row.sequence_id] = np.frombuffer(row.ids, ID_TYPE).tolist()
        n_pads = 0 if row.n_tokens.bit_count() == 1 else 100 - row.n_tokens
        assert ids[row.n_tokens :] == [9] * n_pads
    actual = [[] for _ in texts]
    for row in packed.orderBy("start").collect():
        actual[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    packed.unpersist()
    assert actual == [[*ids, 7] for ids in reference_token_ids(tokenizer_path, texts)]


def test_packs_longest_pieces_first(spark):
    rows = [(n, 0, length) for n, length in enumerate([3, 6, 2, 7, 5, 4])]
    packed = pack_pieces(make_pieces(spark, rows), capacity=10, n_groups=1)
    assert sorted(collect_rows(packed, "sequence_id", "offset", "length")) == [
        (0, 0, 7),
        (0, 7, 3),
        (1, 0, 6),
        (1, 6, 4),
        (2, 0, 5),
        (2, 5, 2),
    ]


def test_duplicate_rows_are_distributed_across_groups(spark):
    duplicate_pieces = queries.tokenize_for_training(
        make_documents(spark, [(None, None, "a b")] * 2000)
    )
    rows = pack_pieces(duplicate_pieces, capacity=10, n_groups=8).collect()
    assert sum(sequence_lengths(rows)) == 6000
    assert max(Counter(row.sequence_id % 8 for row in rows).values()) < 400


def test_group_size_is_bounded_for_few_very_long_documents(spark, monkeypatch):
    monkeypatch.setattr(packing, "TEXT_BYTES_PER_GROUP", 100_000)
    long_docs = make_documents_from_texts(
        spark, [make_sentence(n, 100_000) for n in range(3)]
    )
    n_groups = packing.estimate_group_count(long_docs)
    packed = pack_pieces(
        queries.tokenize_for_training(long_docs), capacity=2048, n_groups=n_groups
    )
    per_group = packed.groupBy(F.col("sequence_id") % n_groups).agg(
        F.sum("length").alias("n_ids")
    )
    assert n_groups == 24 and max(collect_rows(per_group, "n_ids")) < (100_000,)


def test_assembly_handles_null_ids_unpacked_pieces_column_collisions_and_empty_input(
    spark,
):
    token_bytes = np.array([5], ID_TYPE).tobytes()
    rows = [
        (None, 1, token_bytes, 0, 0),
        (None, 1, token_bytes, 0, 1),
        (3, 1, None, 1, 0),
        (4, 9, token_bytes, None, None),
    ]
    packed = create_df(
        spark,
        rows,
        "doc_id long, length long, ids binary, sequence_id long, offset long",
    )
    packed = packed.withColumns({name: F.lit(0) for name in ("pieces", "n_tokens")})
    assert sorted(collect_rows(assemble_sequences(packed, capacity=4, pad_id=0))) == [
        (0, 2, [None, None], [0, 1], token_bytes * 2),
        (1, 1, [3], [0], None),
    ]
    assert assemble_sequences(packed.limit(0), capacity=4, pad_id=0).collect() == []


def test_packing_handles_invalid_lengths_column_collisions_and_empty_input(spark):
    extra_columns = {
        name: F.lit(name) for name in ("group", "lot", "identity", "offset")
    }
    pieces = make_pieces(
        spark, [(1, 0, None), (2, 0, 11), (3, 0, -1), (4, 0, 10)]
    ).withColumns(extra_columns)
    assert collect_rows(
        pack_pieces(pieces, capacity=10, n_groups=2).orderBy("doc_id"), *extra_columns
    ) == [("group", "lot", "identity", offset) for offset in (None, None, None, 0)]
    assert (
        pack_pieces(
            queries.tokenize_for_training(make_documents_from_texts(spark, [])),
            capacity=9,
            n_groups=1,
        ).count()
        == 0
    )


def test_partition_count_scales_with_group_count(spark):
    packed = pack_pieces(
        make_pieces(spark, [(n, 0, 5) for n in range(500)]), capacity=10, n_groups=32
    )
    groups = set(
        collect_rows(packed.selectExpr("spark_partition_id()", "sequence_id % 32"))
    )
    assert (
        len(groups) == 32
        and max(Counter(partition_id for partition_id, _ in groups).values()) == 4
    )


def test_duplicate_texts_are_encoded_once(spark, word_file, monkeypatch):
    original_text_encoder = tokens.text_encoder

    def make_duplicate_rejecting_encoder(tokenizer):
        def encode(texts):
            if len(texts.unique()) < len(texts):
                raise ValueError("A copy was encoded")
            return original_text_encoder(tokenizer)(texts)

        return encode

    monkeypatch.setattr(tokens, "text_encoder", make_duplicate_rejecting_encoder)
    texts = ["one two", "one two", None, "three", "", "one two"]
    pieces = tokenize(
        make_documents_from_texts(spark, texts).coalesce(1),
        word_file,
        end_id=1,
        max_length=9,
    )
    actual = [
        np.frombuffer(row.ids, ID_TYPE).tolist() for row in sorted(pieces.collect())
    ]
    assert actual == [[*ids, 1] for ids in reference_token_ids(word_file, texts)]
