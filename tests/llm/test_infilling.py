import random
import re
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adlens.llm import infilling, queries
from adlens.llm.infilling import (
    OUTPUT_COLUMN_TYPES,
    Sentinels,
    fill_in_middle,
    restore_text,
)
from tests.llm.support import (
    assert_matches_statement,
    make_documents,
    make_documents_from_texts,
    get_executed_plan,
    make_sentence,
)
from tests.support import collect_rows

PATTERNS = {
    "tokens": "[A-Za-z]+|[^A-Za-z]",
    "characters": "(?s).",
    "lines": "[^\n]*\n|[^\n]+",
}
FRAGMENTS = [*"aZ \n\r\0é😀<>PSM", "word", "é", "<P", "S>"]


def reference_infilling(
    doc_id: int | None, text: str | None, pattern: str = PATTERNS["tokens"]
) -> tuple:
    text, units = text or "", re.findall(pattern, text or "")
    digest = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    split_draw_a, split_draw_b, apply_draw, order_draw = (
        int(digest[n : n + 8], 16) for n in range(0, 32, 8)
    )
    if not text or re.search("<[PSM]>", text) or apply_draw % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    start, end = sorted(
        draw % (len(units) + 1) for draw in (split_draw_a, split_draw_b)
    )
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    form = "spm" if order_draw % 100 < 20 else "psm"
    context = f"<S>{suffix}<P>{prefix}" if form == "spm" else f"<P>{prefix}<S>{suffix}"
    return doc_id, len(units), form, len(prefix), len(middle), f"{context}<M>{middle}"


def test_sample_documents_match_reference_sql_in_single_pass(spark, sample):
    result = queries.infilling_examples(spark, sample)
    assert (
        "Exchange" not in get_executed_plan(result)
        and get_executed_plan(result).count("transformed(") == 1
    )
    assert_matches_statement(result, "infilling_examples", sample, "documents")


@pytest.mark.parametrize("units", PATTERNS)
def test_random_texts_match_reference_and_round_trip(spark, monkeypatch, units):
    monkeypatch.setattr(infilling, "_BYTES_PER_STEP", 50)
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(1500)]
    result = fill_in_middle(
        make_documents_from_texts(spark, texts), units=getattr(infilling, units)
    )
    actual = collect_rows(
        result.select("doc_id", *OUTPUT_COLUMN_TYPES, restore_text()).orderBy("doc_id")
    )
    assert actual == [
        (*reference_infilling(n, text, PATTERNS[units]), text)
        for n, text in enumerate(texts)
    ]
    assert {row[2] for row in actual} == {"plain", "psm", "spm"} and 0 in {
        row[4] for row in actual
    }


@pytest.mark.parametrize("units", PATTERNS)
@pytest.mark.parametrize("n_bytes", [1, 7, 100])
def test_chunked_split_matches_reference_and_bounds_chunk_size(
    monkeypatch, units, n_bytes
):
    chunk_sizes, original_split = [], infilling._split

    def split_spy(texts, units):
        chunk_sizes.append(len("".join(texts.to_pylist()).encode()))
        return original_split(texts, units)

    monkeypatch.setattr(infilling, "_split", split_spy)
    rng = random.Random(n_bytes)
    texts = ["".join(rng.choices(FRAGMENTS, k=k)) for k in (0, 600, 0, 0, 3, 1, 200, 0)]
    draws = [[rng.randrange(2**32) for _ in texts] for _ in range(2)]
    n_units, pieces = infilling._split_texts(
        pa.array(texts), tuple(map(pa.array, draws)), getattr(infilling, units), n_bytes
    )

    max_unit_bytes = 0
    for n, text in enumerate(texts):
        text_units = re.findall(PATTERNS[units], text)
        start, end = sorted(draw[n] % (len(text_units) + 1) for draw in draws)
        expected = [
            len(text_units),
            *map(
                "".join, (text_units[:start], text_units[start:end], text_units[end:])
            ),
        ]
        assert [column[n].as_py() for column in (n_units, *pieces)] == expected
        max_unit_bytes = max(
            [max_unit_bytes, *(len(unit.encode()) for unit in text_units)]
        )
    assert max(chunk_sizes) <= n_bytes + max_unit_bytes


def test_handles_nulls_sentinels_long_texts_duplicate_rows_and_column_collisions(spark):
    texts = [None, "", "a", "a <M> b", "<S>", make_sentence(1, 300_000)]
    rows = [
        *enumerate(texts),
        (None, "no id at all"),
        (-3, "twice over"),
        (-3, "twice over"),
    ]
    docs = make_documents(spark, [(n, "site", text) for n, text in rows])
    result = fill_in_middle(docs.withColumns({"output": F.lit(0), "form": F.lit(0)}))
    assert sorted(result.columns) == sorted([*docs.columns, *OUTPUT_COLUMN_TYPES])
    assert Counter(collect_rows(result, "doc_id", *OUTPUT_COLUMN_TYPES)) == Counter(
        reference_infilling(*row) for row in rows
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_input_and_empty_texts(spark, texts):
    actual = collect_rows(
        fill_in_middle(make_documents_from_texts(spark, texts)), *OUTPUT_COLUMN_TYPES
    )
    assert actual == [(0, "plain", None, None, "")] * len(texts)


def test_custom_rates_and_sentinels(spark):
    sentinels = Sentinels("<|pre|>", "<|suf|>", "<|mid|>")
    docs = make_documents_from_texts(spark, ["a <P> text to cut"] * 200)
    result = fill_in_middle(
        docs, percent=100, suffix_first_percent=100, sentinels=sentinels, seed=5
    )
    actual = result.select(
        "form", F.left("output", F.lit(7)), restore_text(sentinels)
    ).distinct()
    assert collect_rows(actual) == [("spm", "<|suf|>", "a <P> text to cut")]
    assert set(collect_rows(fill_in_middle(docs, percent=0), "form")) == {("plain",)}


@pytest.mark.parametrize(
    "marks", [("<a>", "<a>", "<b>"), ("|a|", "<b>", "<c>"), ("", "a", "b")]
)
def test_rejects_sentinels_that_can_overlap(marks):
    with pytest.raises(ValueError, match="can overlap"):
        Sentinels(*marks)
