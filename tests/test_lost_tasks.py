"""Test that results stay correct when tasks fail midway and are retried, as after executor loss."""

import pytest
from pyspark import TaskContext

from adlens.catalog import QUERIES
from adlens.sources.tables import ALL_TABLES, FACEBOOK, GOOGLE
from tests.support import LARGE_DATA_SETTINGS, assert_matches_statement, configured


@pytest.mark.parametrize(
    "name",
    [
        "store_named_feed",
        "adset_spend_concentration",
        "upsert_restated_rows",
        "apply_deliveries",
        "build_row_history",
    ],
)
def test_results_are_correct_after_feed_read_tasks_are_retried(
    spark, awkward, tmp_path, name
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            (tmp_path / "failed").touch()
            raise RuntimeError("This task is lost on purpose")

    source = {table.name: table.read(spark, awkward) for table in ALL_TABLES}
    if name.startswith("stream_"):
        source |= {
            table.name: table.read_stream(spark, awkward, 1)
            for table in (FACEBOOK, GOOGLE)
        }
    source[FACEBOOK.name] = source[FACEBOOK.name].mapInArrow(
        fail_first_attempt, FACEBOOK.schema
    )
    with configured(spark, LARGE_DATA_SETTINGS):
        assert_matches_statement(QUERIES[name](spark, source), name, awkward)
    assert (tmp_path / "failed").exists()
