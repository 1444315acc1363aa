"""End-to-end tests of the corpus pipeline. All documents, PII and secrets are synthetic."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

import corpus_pipeline
from adlens.llm.queries import tokenize_for_training
from adlens.llm.tables import DOCUMENTS
from tests.llm.support import make_documents_from_texts, make_sentence


def write_documents(folder, rows: list[tuple]) -> str:
    records = [dict(zip(("doc_id", "source", "text"), row)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(DOCUMENTS.schema))
    pq.write_table(table, folder / "documents.parquet")
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    footer = make_sentence(99, 55)
    clean_texts = {n: make_sentence(n, 80) for n in range(30)}
    clean_texts |= {30: make_sentence(30, 20_000), None: make_sentence(31, 80)}
    rows = [(n, "news", f"{clean_texts[n]}\n{footer}") for n in range(20)]
    rows += [(n, None, clean_texts[n]) for n in list(clean_texts)[20:]]
    rows += [
        (40, "news", footer),
        (41, "news", None),
        (42, "news", ""),
        (43, None, "spam " * 90),
    ]
    rows += [
        rows[0],
        (50, "blog", clean_texts[1]),
        (51, "blog", f"{clean_texts[2]} more"),
    ]
    rows += [
        (
            60,
            "blog",
            f"{make_sentence(60, 60)} write to jo@mail.example, token = {'0a' * 20}",
        )
    ]
    folder = write_documents(tmp_path, rows)

    results, docs = [], DOCUMENTS.read(spark, folder)
    conflicting_columns = {
        name: F.lit(name) for name in ("kept", "key", "spans", "copy", "length")
    }
    for name, stage in corpus_pipeline.STAGES:
        assert docs.schema == DOCUMENTS.schema
        stage(spark, docs.withColumns(conflicting_columns), folder).write.parquet(
            str(tmp_path / name)
        )
        docs = spark.read.parquet(str(tmp_path / name))
        results.append(docs.collect())
    filtered, deduplicated, redacted, mixed, packed = results

    assert Counter(row.doc_id for row in filtered) == Counter(
        [*clean_texts, 0, 50, 51, 60]
    )
    assert Counter(row.doc_id for row in deduplicated) == Counter([*clean_texts, 60])
    expected_texts = clean_texts | {
        60: f"{make_sentence(60, 60)} write to [EMAIL], token = [SECRET]"
    }
    assert {row.doc_id: row.text for row in redacted} == expected_texts
    assert all(
        row.text == expected_texts[row.doc_id] and row.n_chars == len(row.text)
        for row in mixed
    )
    copy_counts = Counter(row.doc_id for row in mixed)
    assert set(copy_counts) == set(expected_texts) and set(copy_counts.values()) == {
        1,
        2,
    }
    assert Counter(row.doc_id for row in packed if row.start == 0) == copy_counts
    (tokenized,) = tokenize_for_training(
        make_documents_from_texts(spark, [expected_texts[60]])
    ).collect()
    assert {row.ids for row in packed if row.doc_id == 60} == {tokenized.ids}

    assert Counter(corpus_pipeline.run(spark, folder).collect()) == Counter(packed)


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).collect() == []
