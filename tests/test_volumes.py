"""How much the large reports and jobs shuffle, and how they divide it among tasks."""

import re
from datetime import UTC, date, datetime
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from adlens import jobs
from adlens.jobs import deliveries
from adlens.operators import feeds, joins, sizing
from adlens.operators.restatements import build_version_history
from adlens.plans import quality, reports, steps, tags
from adlens.plans.quality import lineage
from adlens.sources.scratch import materialize
from adlens.sources.stored import StoredTable
from adlens.sources.tables import (
    EXPORT_LINES,
    FACEBOOK,
    RESTATEMENTS,
    read_ads,
    read_tables,
)
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_statement,
    configured,
    count_shuffled_rows,
    write_tables,
)


@pytest.fixture(autouse=True)
def large(spark):
    with configured(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def few_restated(tmp_path) -> str:
    """5,000 distinct rows, of which 150 are restated."""
    rows = [
        (date(2024, 5, 1 + n % 2), "c", f"a{n}", n, 1, 1, 1, 1, 1, None)
        for n in range(5000)
    ]
    issued = datetime(2024, 6, 1, tzinfo=UTC)
    restated = [
        (n, issued, False, *row[:8], 2, None) for n, row in enumerate(rows[:150])
    ]
    return write_tables(tmp_path / "in", facebook=rows, restatements=restated)


@pytest.fixture
def assert_one_growing_shuffle(spark, sample, monkeypatch):
    """The named rows are shuffled once, ungrouped, into tasks that follow the size of the input."""

    def n_tasks(query, bytes_per_task: int) -> int:
        monkeypatch.setattr(sizing, "BYTES_PER_TASK", bytes_per_task)
        plan = query(spark, sample)._jdf.queryExecution().executedPlan().toString()
        (shuffle,) = re.findall(
            r"Exchange \w+\(.*ad_date.*(?:adset_name|place)#.*", plan
        )
        return int(re.search(r"(\d+)\), REPARTITION_BY_NUM", shuffle)[1])

    def check(query) -> None:
        assert n_tasks(query, 10_000) >= 2 * n_tasks(query, 20_000) - 1

    return check


def assert_adset_months_colocated(stored) -> None:
    keys = ("trunc(ad_date, 'month')", "campaign_name", "adset_name", "utm_campaign")
    places = set(stored.selectExpr("input_file_name()", *keys).collect())
    assert len({place[0] for place in places}) > 1
    assert len({place[1:] for place in places}) == len(places)


def test_both_states_of_the_tag_report_share_one_shuffle(assert_one_growing_shuffle):
    def states(spark, source):
        ads = read_ads(spark, source)
        marks = {"before": F.lit(True), "after": F.lit(True)}
        facebook, google = (feed.withColumns(marks) for feed in ads[:2])
        return deliveries._aggregate_report_states(
            ads._replace(facebook=facebook, google=google)
        )

    assert_one_growing_shuffle(states)


def test_the_detail_is_summed_and_sorted_in_one_shuffle(assert_one_growing_shuffle):
    assert_one_growing_shuffle(reports.adset_source_detail)


def test_a_merge_gathers_only_the_rows_that_may_be_restated(
    spark, few_restated, monkeypatch
):
    replace_periods = StoredTable.replace_periods
    gathered = []

    def watched(table, rows, *others, **named):
        gathered.append(rows.count())
        replace_periods(table, rows, *others, **named)

    monkeypatch.setattr(StoredTable, "replace_periods", watched)
    merged = jobs.upsert_restated_rows(spark, few_restated)
    assert_matches_statement(merged, "upsert_restated_rows", few_restated)
    assert 150 <= sum(gathered) < 200


def test_rows_that_are_never_restated_get_their_period_without_a_shuffle(
    spark, few_restated
):
    history = build_version_history(
        *read_tables(spark, few_restated, FACEBOOK, RESTATEMENTS)
    )
    assert count_shuffled_rows(history) < 2500


def test_the_unsorted_detail_is_summed_after_its_shuffle(assert_one_growing_shuffle):
    assert_one_growing_shuffle(steps.sum_by_measure_keys)


def test_many_deliveries_still_leave_the_unrelated_rows_behind(
    spark, few_restated, monkeypatch
):
    # With both filters shrunk like this, 300 changed rows stand for five million.
    for size in ("FILTER_WORDS", "SPLIT_BLOCKS"):
        monkeypatch.setattr(joins, size, getattr(joins, size) >> 14)
    delivered = read_tables(spark, few_restated, RESTATEMENTS, EXPORT_LINES)
    marked = lineage._mark_changed_rows(
        read_ads(spark, few_restated), *delivered, materialize
    )
    assert 300 <= marked.facebook.count() < 350


def test_copies_are_counted_after_their_shuffle(assert_one_growing_shuffle):
    assert_one_growing_shuffle(quality.collapsed_duplicates)


@pytest.mark.parametrize(
    "query",
    [
        quality.collapsed_duplicates,
        reports.adset_source_detail,
        steps.sum_by_measure_keys,
    ],
)
def test_a_flood_of_copies_is_still_merged_before_the_shuffle(
    spark, tmp_path, monkeypatch, query
):
    monkeypatch.setattr(feeds, "MAX_TASK_LOADS", 0.5)
    source = write_tables(
        tmp_path, google=[{"spend": min(n, 100)} for n in range(5000)]
    )
    assert count_shuffled_rows(query(spark, source)) < 500
    assert_matches_statement(query(spark, source), query.__name__, source)


def test_the_top_tags_drop_copies_after_the_shuffle(assert_one_growing_shuffle):
    assert_one_growing_shuffle(tags.top_tags_per_month)


def test_the_decoded_feed_stores_equal_texts_together(spark, awkward):
    assert_adset_months_colocated(jobs.store_decoded_feed(spark, awkward))


def test_the_decoded_feed_stores_equal_texts_in_runs(spark, tmp_path):
    rows = [(date(2024, 5, 1 + n // 100), f"c{n % 50}", "a", n) for n in range(2000)]
    source = write_tables(tmp_path / "in", google=rows)
    stored = jobs.store_decoded_feed(spark, source, tmp_path / "out")
    assert_matches_statement(stored, "store_decoded_feed", source)
    files = [
        pq.ParquetFile(path).read() for path in (tmp_path / "out").rglob("*.parquet")
    ]
    assert (
        sum(len(list(groupby(file["campaign_name"].to_pylist()))) for file in files)
        == 50
    )


def test_collapsed_spend_is_found_after_the_shuffle(assert_one_growing_shuffle):
    assert_one_growing_shuffle(quality.spend_reconciliation)


@pytest.mark.parametrize(
    "query", [quality.spend_reconciliation, quality.collapsed_duplicates]
)
def test_only_rows_that_may_be_copies_are_gathered(spark, tmp_path, monkeypatch, query):
    by_adset_month = feeds.by_adset_month
    gathered = []
    day = date(2024, 5, 1)

    def watched(rows, *others):
        gathered.append(rows.count())
        return by_adset_month(rows, *others)

    monkeypatch.setattr(feeds, "by_adset_month", watched)
    source = write_tables(
        tmp_path,
        facebook=[(day, "c", "a", n) for n in range(2000)] + [(None, "c", "twice", 7)],
        # Ten copies that hold 0 for null, and one row that shares only its figures.
        google=[(day, "C", "A", n, 0) for n in range(10)] + [(day, "C", "Other", 10)],
        campaigns=[("c", "C")],
        adsets=[("a", "A"), ("twice", None), ("twice", "Unknown Adset")],
    )
    assert_matches_statement(query(spark, source), query.__name__, source)
    assert gathered == [22]


def test_most_steps_and_patterns_of_tags_skip_their_joins(spark, awkward, monkeypatch):
    split_by_keys, sizes = joins.split_by_keys, []

    def watched(*arguments):
        parts = split_by_keys(*arguments)
        sizes.append([part.count() for part in parts])
        return parts

    monkeypatch.setattr(joins, "split_by_keys", watched)
    assert_matches_statement(
        tags.misspelled_tags(spark, awkward), "misspelled_tags", awkward
    )
    assert len(sizes) == 2 and all(joined < skipped for joined, skipped in sizes)
