"""Tests for the standard reports, using eight synthetic rows and hand-computed results."""

from datetime import date

import pytest

from adlens.plans import reports, steps
from adlens.statements import load_statement
from tests.support import (
    LARGE_DATA_SETTINGS,
    configured,
    collect_rows,
    run_sql,
    write_tables,
)

MAY_1, MAY_2, MAY_3, MAY_4, MAY_5 = (date(2024, 5, day) for day in range(1, 6))
JUNE_1 = date(2024, 6, 1)


@pytest.fixture(scope="module")
def ads(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("ads"),
        facebook=[
            (
                MAY_1,
                "c1",
                "a1",
                300_000,
                160,
                100,
                23,
                1,
                450_000,
                "utm_campaign=Spring",
            ),
            (
                MAY_1,
                "c1",
                "a1",
                300_000,
                160,
                100,
                23,
                1,
                450_000,
                "utm_campaign=Spring",
            ),
            (
                MAY_2,
                "c2",
                "a1",
                500_000,
                1000,
                800,
                7,
                0,
                2_000_000,
                "utm_campaign=NaN",
            ),
            (MAY_3, "c1", "a2", 0, 0, 0, 0, 0, 100, "utm_campaign=big%20sale"),
            (MAY_4, "c3", "a2"),
            (MAY_5, "c9", "a1", 10, 100, 50, 4, 0, 0, "utm_source=x"),
        ],
        google=[
            (
                MAY_1,
                "Alpha",
                "Wide",
                300_000,
                160,
                100,
                23,
                1,
                450_000,
                "utm_campaign=spring&x=1",
            ),
            (JUNE_1, "Gamma", "Wide", 200, 800, 500, 1, 0, 100, "utm_campaign=a+b"),
        ],
        campaigns=[("c1", "Alpha"), ("c2", "Beta"), ("c3", None)],
        adsets=[("a1", "Wide"), ("a2", "Narrow")],
    )


def test_recent_cpc_is_truncated_and_sorted_by_date_descending(spark, ads):
    assert [row.cpc for row in reports.recent_cpc(spark, ads).collect()] == [
        2,
        71428,
        13043,
        13043,
    ]
    guarded_rows = reports.recent_cpc_guarded(spark, ads, limit=5).collect()
    assert [row.sp_cl for row in guarded_rows] == [2, None, None, 71428, 13043]


def test_daily_kpis_require_four_positive_totals(spark, ads):
    actual = collect_rows(
        reports.daily_campaign_kpis(spark, ads), "cpc", "cpm", "ctr", "romi"
    )
    assert sorted(actual) == [
        (600_000 / 46, 1_875_000, 14.375, 0.5),
        (500_000 / 7, 500_000, 0.7, 3),
    ]


def test_min_spend_threshold_is_exclusive(spark, ads):
    actual = collect_rows(reports.top_campaign_by_romi(spark, ads))
    assert actual == [("c1", 600_000, 900_100, pytest.approx(300_100 / 600_000))]
    assert (
        reports.top_campaign_by_romi(spark, ads, min_spend=499_999).first().campaign_id
        == "c2"
    )


def test_source_totals_preserve_labels_and_null_sums(spark, ads):
    actual = collect_rows(
        reports.daily_source_totals(spark, ads), "media_sourse", "total_spend"
    )
    assert actual[:2] == [("Fb Ads", 600_000), ("Goggle Ads", 300_000)]
    assert actual[4] == ("Fb Ads", None)


def test_detail_keeps_unmatched_ids_and_does_not_sum_reach(spark, ads):
    detail_df = reports.adset_source_detail(spark, ads)
    actual = collect_rows(detail_df, "campaign_name", "reach", "total_spend")
    assert sorted(actual[:2]) == [("Alpha", 100, 300_000), ("Alpha", 100, 600_000)]
    assert (len(actual), actual[5]) == (7, (None, 50, 10))


def test_null_romi_ranks_first_unless_disabled(spark, ads):
    assert collect_rows(reports.top_adset_in_top_campaign(spark, ads)) == [
        ("Alpha", "Narrow", 0, 100, None)
    ]
    assert collect_rows(
        reports.top_adset_in_top_campaign(spark, ads, nulls_win=False)
    ) == [("Alpha", "Wide", 900_000, 1_350_000, 0.5)]


def test_top_adset_is_empty_when_top_campaign_name_is_null(spark, tmp_path):
    google = [
        {"campaign_name": None, "spend": 600_000, "value": 9_000_000},
        {"campaign_name": "Named", "spend": 600_000, "value": 1},
    ]
    assert reports.top_adset_in_top_campaign(
        spark, write_tables(tmp_path, google=google)
    ).isEmpty()


@pytest.mark.parametrize(
    "name", ["recent_cpc", "recent_cpc_guarded", "daily_source_totals"]
)
def test_sorted_reports_match_reference_sql_order(spark, awkward, name):
    actual = [row.asDict() for row in getattr(reports, name)(spark, awkward).collect()]
    assert actual == run_sql(awkward, load_statement(name)).to_pylist()


@pytest.mark.parametrize(
    ("query", "keys"),
    [
        (reports.adset_source_detail, ["ad_date"]),
        (steps.sort_rows, ["ad_date", "media_source", "campaign", "adset"]),
    ],
)
def test_rows_are_sorted_across_partitions_with_nulls_last(spark, awkward, query, keys):
    with configured(spark, LARGE_DATA_SETTINGS):
        rows = query(spark, awkward).collect()
    sort_keys = [[(row[key] is None, row[key]) for key in keys] for row in rows]
    assert sort_keys == sorted(sort_keys) and rows[-1].ad_date is None
