"""Tests for running the operators from the CLI and under task failures and retries."""

from collections import Counter

import pytest
from pyspark import TaskContext

from adlens.cli import main
from adlens.llm.__main__ import TOPICS
from adlens.llm.tables import BENCHMARK, DOCUMENTS
from tests.support import LARGE_DATA_SETTINGS, configured, collect_rows


def test_cli_writes_output(spark, sample, tmp_path):
    main(
        ["run", "page_texts", "--input", sample, "--output", str(tmp_path / "texts")],
        TOPICS,
    )
    assert spark.read.parquet(str(tmp_path / "texts")).filter("n_chars > 0").count() > 0


@pytest.mark.parametrize(
    "name",
    [
        "document_quality",
        "near_duplicate_groups",
        "source_mix",
        "packed_pieces",
        "infilling_examples",
        "jaccard_groups",
        "importance_sample",
    ],
)
def test_task_retries_do_not_change_results(spark, data_root, name):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("This task is lost on purpose")

    query = TOPICS["corpus"][name]
    docs = DOCUMENTS.read(spark, data_root / "sf0.001")
    flaky_docs = docs.repartition(3).mapInArrow(fail_first_attempt, DOCUMENTS.schema)
    tables = {
        "documents": docs,
        "benchmark": BENCHMARK.read(spark, data_root / "sf0.001"),
    }
    with configured(spark, LARGE_DATA_SETTINGS):
        actual = collect_rows(query(spark, tables | {"documents": flaky_docs}))
    assert Counter(actual) == Counter(collect_rows(query(spark, tables)))
