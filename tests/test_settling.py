"""Tests for the final daily totals forecast, using hand calculations and held-out restatements."""

from datetime import UTC, date, datetime, time, timedelta
from math import sqrt

import numpy as np
import pytest

from adlens.models import expected_final_days
from adlens.statements import load_statement
from tests.support import (
    LARGE_DATA_SETTINGS,
    configured,
    collect_rows,
    collect_sql_rows,
    write_tables,
)
from tests.test_deliveries import make_row

START_DATE = date(2024, 1, 1)


def make_restated_tables(values_by_day) -> dict[str, list[dict]]:
    """Build one row per day from its first value, plus daily restatements for its later values."""
    facebook, restatements = [], []
    for offset, values in enumerate(values_by_day):
        day = START_DATE + timedelta(offset)
        original_row, *restated_rows = (
            make_row("x", 50, day, int(value)) for value in values
        )
        facebook.append(original_row)
        for age, restated_row in enumerate(restated_rows, 1):
            restated_at = datetime.combine(day + timedelta(age), time(23, 59), UTC)
            metadata = {
                "restatement_id": len(restatements),
                "restated_at": restated_at,
                "withdrawn": False,
            }
            restatements.append(restated_row | metadata)
    return {"facebook": facebook, "restatements": restatements}


def test_chain_ladder_matches_hand_computed_triangle(spark, tmp_path):
    """Development factors are 600 / 400 and 330 / 300.

    The first day's last restatement falls outside the settling window and is ignored.
    """
    tables = make_restated_tables(
        [[100, 200, 210, 999], [100, 100, 120], [200, 300], [40]]
    )
    tables["facebook"].append(make_row("undated", 7, None))
    source = write_tables(
        tmp_path, **tables | {"restatements": tables["restatements"] * 2}
    )
    forecast_df = expected_final_days(spark, source, settling_days=2).orderBy("ad_date")

    # Mack's closed-form standard error, with development step variances of 25 and 1.5.
    day3_error = 330 * sqrt(1.5 / 1.1**2 * (1 / 300 + 1 / 300))
    day4_error = 66 * sqrt(
        25 / 1.5**2 * (1 / 40 + 1 / 400) + 1.5 / 1.1**2 * (1 / 60 + 1 / 300)
    )
    np.testing.assert_allclose(
        collect_rows(
            forecast_df,
            "age",
            "total_value",
            "expected_value",
            "value_error",
            "expected_romi",
        ),
        [
            (2, 210, 210, 0, 3.2),
            (2, 120, 120, 0, 1.4),
            (1, 300, 330, day3_error, 5.6),
            (0, 40, 66, day4_error, 0.32),
        ],
    )
    assert set(collect_rows(forecast_df, "expected_spend", "spend_error")) == {(50, 0)}


def test_predicts_holdout_restatements_with_calibrated_errors(spark, tmp_path):
    rng = np.random.default_rng(1)
    values = [np.linspace(50_000, 200_000, 200)]
    for age in range(60):
        values.append(
            rng.normal(values[-1] * (1 + 0.02 * 0.95**age), np.sqrt(values[-1]))
        )
    source = write_tables(tmp_path, **make_restated_tables(np.transpose(values)))
    forecast_df = expected_final_days(
        spark, source, settling_days=60, today=START_DATE + timedelta(199)
    )
    unsettled_df = forecast_df.filter("age < 60").orderBy("ad_date")
    reported, predicted, std_errors = np.transpose(
        collect_rows(unsettled_df, "total_value", "expected_value", "value_error")
    )
    final = values[-1][-60:]
    assert np.abs(predicted - final).sum() < 0.2 * np.abs(reported - final).sum()
    assert 0.75 < np.sqrt(np.mean(((predicted - final) / std_errors) ** 2)) < 1.25


def test_settled_totals_match_restated_feed(spark, any_input):
    with configured(spark, LARGE_DATA_SETTINGS):
        forecast_df = expected_final_days(
            spark, any_input, settling_days=400, today="2030-01-01"
        )
    nonzero_filter = "total_spend != 0 OR total_value != 0"
    totals_sql = f"""SELECT ad_date, {load_statement("sums_or_zero")}
                 FROM ({load_statement("upsert_restated_rows")}) WHERE ad_date IS NOT NULL GROUP BY 1"""
    expected_sql = f"SELECT ad_date, total_spend, total_value FROM ({totals_sql}) WHERE {nonzero_filter}"
    actual = collect_rows(
        forecast_df.filter(nonzero_filter),
        "ad_date",
        "expected_spend",
        "expected_value",
    )
    assert sorted(actual) == sorted(collect_sql_rows(any_input, expected_sql))


def test_rejects_zero_settling_days_and_accepts_empty_input(spark, empty):
    with pytest.raises(ValueError, match="settling_days"):
        expected_final_days(spark, empty, settling_days=0)
    assert expected_final_days(spark, empty).collect() == []
