"""Test boundary cases of the time-series queries on synthetic data."""

from datetime import date, timedelta

import pytest

from adlens.plans import performance
from tests.support import collect_rows, write_tables


def day(offset: int) -> date:
    return date(2024, 2, 20) + timedelta(offset)


@pytest.mark.parametrize("base", [0, 10**15])
def test_z_score_of_exactly_three_is_not_an_anomaly_at_any_magnitude(
    spark, tmp_path, base
):
    history = [9, 11, 9, 11, 9, 11, 10]
    spends_by_campaign = {
        "on_the_limit": [*history, 13],
        "beyond": [*history, 6],
        "flat": [10] * 7 + [99],
        "short": [*history[:6], 99],
    }
    facebook_rows = [
        {"campaign_id": campaign, "ad_date": day(offset), "spend": base + spend}
        for campaign, spends in spends_by_campaign.items()
        for offset, spend in enumerate(spends)
    ]
    result_df = performance.daily_spend_anomalies(
        spark, write_tables(tmp_path, facebook=facebook_rows)
    )
    assert collect_rows(result_df) == [("beyond", day(7), base + 6, 7, base + 10, -4)]


def test_payback_requires_cumulative_balance_to_stay_non_negative(spark, tmp_path):
    profits_by_campaign = {
        "relapsed": [-5, 6, -3, 2, 0],
        "never": [5, -6],
        "at_once": [0],
    }
    google_rows = [
        {
            "campaign_name": campaign,
            "ad_date": day(2 * i),
            "spend": 10,
            "value": 10 + profit,
        }
        for campaign, profits in profits_by_campaign.items()
        for i, profit in enumerate(profits)
    ]
    result_df = performance.campaign_payback(
        spark, write_tables(tmp_path, google=google_rows)
    )
    assert sorted(collect_rows(result_df)) == [
        ("at_once", day(0), 0, 0, day(0), 0),
        ("never", day(0), -1, -1, None, None),
        ("relapsed", day(0), -5, 0, day(6), 6),
    ]


def test_refunded_or_missing_day_ends_flight(spark, tmp_path):
    spends = [(0, 5), (1, 5), (2, 5), (2, -5), (3, 5), (7, 5)]
    facebook_rows = [
        {"adset_id": "a", "ad_date": day(n), "spend": spend} for n, spend in spends
    ]
    result_df = performance.adset_flights(
        spark, write_tables(tmp_path, facebook=facebook_rows)
    )
    assert sorted(collect_rows(result_df, "start_date", "n_days", "pause_days")) == [
        (day(0), 2, None),
        (day(3), 1, 1),
        (day(7), 1, 3),
    ]
