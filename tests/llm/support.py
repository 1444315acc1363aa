"""Synthetic documents and helpers for testing the corpus operators."""

import random
import re
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from adlens.statements import load_statement
from tests.support import assert_same_rows, create_df, reference_components

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def make_words(seed: int, n_words: int) -> list[str]:
    """Generate random words that are effectively unique to `seed`."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(n_words)
    ]


def make_sentence(seed: int, n_words: int) -> str:
    return " ".join(make_words(seed, n_words))


def apply_random_edits(words: list[str], n_edits: int, rng: random.Random) -> str:
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = [f"edit{rng.random()}"] * rng.randrange(3)
    return " ".join(words)


def make_duplicate_heavy_texts() -> list[str]:
    """Generate large exact and near-duplicate groups, a common passage and a transitive chain."""
    rng = random.Random(1)
    passage = make_sentence(1, 80)
    chain_words = make_words(2, 400)
    texts = [
        *[make_sentence(3, 60)] * 300,
        # Near-duplicates on both sides of the similarity threshold, without their original.
        *(
            apply_random_edits(make_words(4, 120), rng.randint(1, 4), rng)
            for _ in range(300)
        ),
        # Unrelated documents that share one passage, plus a few near-duplicates of them.
        *(f"{passage} {make_sentence(100 + n, 25)}" for n in range(300)),
        *(f"{passage} {make_sentence(100 + n, 25)} more" for n in range(0, 300, 30)),
        *(" ".join(chain_words[n : n + 100]) for n in range(0, 300, 10)),
    ]
    rng.shuffle(texts)
    return texts


def shingle_sets(texts: dict, width: int) -> dict[int, set]:
    shingles_by_doc, shingle_ids = {}, {}
    for doc_id, text in texts.items():
        words = WORD_PATTERN.findall((text or "").translate(ASCII_LOWER))
        starts = range(max(1, len(words) - width + 1) if words else 0)
        shingles_by_doc[doc_id] = {
            shingle_ids.setdefault(tuple(words[n : n + width]), len(shingle_ids))
            for n in starts
        }
    return shingles_by_doc


def brute_force_similar_pairs(
    shingles_by_doc: dict, threshold: Fraction = Fraction(4, 5)
) -> list[tuple]:
    return [
        (id_a, id_b, intersection_size, union_size)
        for (id_a, set_a), (id_b, set_b) in combinations(shingles_by_doc.items(), 2)
        if (intersection_size := len(set_a & set_b))
        and intersection_size
        >= threshold * (union_size := len(set_a) + len(set_b) - intersection_size)
    ]


def brute_force_duplicate_groups(texts: dict, width: int) -> list[tuple]:
    """Return each document's id, shingle count, group id and whether it is the group's lowest."""
    shingles_by_doc = shingle_sets(texts, width)
    groups = reference_components(
        pair[:2] for pair in brute_force_similar_pairs(shingles_by_doc)
    )
    group_ids = {doc_id: min(group) for group in groups for doc_id in group}
    return [
        (n, len(shingles_by_doc[n]), group_ids.get(n, n), group_ids.get(n, n) == n)
        for n in sorted(shingles_by_doc)
    ]


def make_documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return create_df(spark, rows, "doc_id bigint, source string, text string")


def make_documents_from_texts(
    spark: SparkSession, texts: Sequence[str | None]
) -> DataFrame:
    return make_documents(spark, [(n, "site", text) for n, text in enumerate(texts)])


def read_sample_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(Path(folder, f"{table}.parquet")).to_pylist()


def assert_matches_statement(
    result_df: DataFrame, name: str, folder: str, table: str
) -> None:
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
        assert_same_rows(
            result_df.toArrow(), connection.sql(load_statement(name)).to_arrow_table()
        )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search("EvalPython|InArrow|InPandas", get_executed_plan(df))
