"""Tests for the models: holdout accuracy, absence of data leakage, and model invariants."""

import random
from datetime import date, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from adlens import models
from adlens.sources.tables import FACEBOOK
from adlens.statements import load_statement
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_sql,
    collect_sql_rows,
    write_tables,
)

CLICK_ROWS_SQL = """(
    SELECT *, ad_date > max(ad_date) OVER () - 14 AS held_out FROM facebook_ads_basic_daily
    WHERE ad_date IS NOT NULL AND campaign_id IS NOT NULL AND adset_id IS NOT NULL
        AND impressions > 0 AND clicks BETWEEN 0 AND impressions)"""
VALUE_ROWS_SQL = """(
    SELECT *, value IS NULL OR day(ad_date) % 5 = 0 AS estimated FROM facebook_ads_basic_daily
    WHERE ad_date IS NOT NULL AND spend >= 0 AND clicks >= 0 AND leads >= 0)"""
CAMPAIGN_DAYS_SQL = f"""(
    SELECT *, ad_date = max(ad_date) OVER () - 7 AS is_cutoff
    FROM ({load_statement("campaign_days")}))"""


def error(estimate: pd.Series, actual: pd.Series) -> float:
    return (estimate - actual).abs().sum()


def test_predicts_clicks_in_valid_range_for_every_holdout_adset_day(spark, any_input):
    actual = models.predict_clicks(spark, any_input).toArrow()
    expected_sql = f"""
        SELECT ad_date, campaign_id, adset_id, sum(impressions)::BIGINT AS total_impressions,
               sum(clicks)::BIGINT AS total_clicks
        FROM {CLICK_ROWS_SQL} WHERE held_out GROUP BY ALL"""
    assert_same_rows(actual.drop("predicted_clicks"), run_sql(any_input, expected_sql))
    pdf = actual.to_pandas()
    assert pdf.predicted_clicks.between(0, pdf.total_impressions).all()


def test_estimates_value_for_every_holdout_or_null_value_row(spark, any_input):
    actual = models.estimate_missing_value(spark, any_input).toArrow()
    expected_sql = f"""
        SELECT ad_date, campaign_id, adset_id, spend, clicks, leads, value
        FROM {VALUE_ROWS_SQL} WHERE estimated"""
    assert_same_rows(actual.drop("estimated_value"), run_sql(any_input, expected_sql))
    pdf = actual.to_pandas()
    assert pdf.estimated_value.between(0, np.inf, inclusive="left").all()
    assert pdf.duplicated().equals(pdf.drop(columns="estimated_value").duplicated())


def test_forecasts_seven_days_for_every_active_campaign(spark, any_input):
    actual = models.forecast_campaign_spend(spark, any_input).toArrow()
    expected_sql = f"""
        SELECT campaign_id, ad_date, coalesce(total_spend, 0) AS actual_spend
        FROM (SELECT campaign_id, ad_date + unnest(range(1, 8))::INT AS ad_date
              FROM {CAMPAIGN_DAYS_SQL} WHERE is_cutoff)
        LEFT JOIN {CAMPAIGN_DAYS_SQL} USING (campaign_id, ad_date)"""
    assert_same_rows(actual.drop("forecast_spend"), run_sql(any_input, expected_sql))
    assert actual.to_pandas().forecast_spend.between(0, np.inf, inclusive="left").all()


def test_predicted_clicks_beat_global_ctr_baseline(spark, sample):
    pdf = models.predict_clicks(spark, sample).toPandas()
    ctr_sql = f"SELECT sum(clicks) / sum(impressions) FROM {CLICK_ROWS_SQL} WHERE NOT held_out"
    baseline = pdf.total_impressions * collect_sql_rows(sample, ctr_sql)[0][0]
    assert error(pdf.predicted_clicks, pdf.total_clicks) < 0.4 * error(
        baseline, pdf.total_clicks
    )


def test_estimated_value_beats_global_roas_baseline(spark, sample):
    pdf = models.estimate_missing_value(spark, sample).dropna(subset="value").toPandas()
    roas_sql = (
        f"SELECT sum(value) / sum(spend) FROM {VALUE_ROWS_SQL} WHERE NOT estimated"
    )
    baseline = pdf.spend * collect_sql_rows(sample, roas_sql)[0][0]
    assert error(pdf.estimated_value, pdf.value) < 0.4 * error(baseline, pdf.value)


def test_forecast_beats_last_value_baseline(spark, data_root):
    source = str(data_root / "sf0.1")
    pdf = models.forecast_campaign_spend(spark, source).toPandas()
    cutoff_spend = collect_sql_rows(
        source,
        f"SELECT campaign_id, total_spend FROM {CAMPAIGN_DAYS_SQL} WHERE is_cutoff",
    )
    baseline = pdf.campaign_id.map(dict(cutoff_spend))
    assert error(pdf.forecast_spend, pdf.actual_spend) < 0.9 * error(
        baseline, pdf.actual_spend
    )


def test_forecast_preserves_large_weekly_spike(spark, tmp_path):
    days = [date(2024, 1, 1) + timedelta(n) for n in range(35)]
    facebook = [(day, "c", "a", 2500 if day.weekday() == 2 else 100) for day in days]
    forecast = models.forecast_campaign_spend(
        spark, write_tables(tmp_path, facebook=facebook)
    )
    assert sorted(collect_rows(forecast, "forecast_spend")) == [(100,)] * 6 + [(2500,)]


def test_forecast_without_holdout_covers_next_week(spark, sample):
    dates_df = models.forecast_campaign_spend(spark, sample, held_out_weeks=0).select(
        "ad_date"
    )
    ((max_date,),) = collect_sql_rows(
        sample, f"SELECT max(ad_date) FROM {CAMPAIGN_DAYS_SQL}"
    )
    assert sorted(collect_rows(dates_df.distinct())) == [
        (max_date + timedelta(n),) for n in range(1, 8)
    ]


@pytest.mark.parametrize(
    ("model", "held_out", "hidden", "estimate"),
    [
        (
            models.predict_clicks,
            "age < 14",
            ["clicks", "leads", "value"],
            "predicted_clicks",
        ),
        (
            models.estimate_missing_value,
            "day(ad_date) % 5 = 0",
            ["value"],
            "estimated_value",
        ),
        (models.forecast_campaign_spend, "age < 7", ["spend"], "forecast_spend"),
    ],
)
def test_holdout_data_does_not_leak_into_model(
    spark, sample, model, held_out, hidden, estimate
):
    df = FACEBOOK.read(spark, sample).where("clicks <= impressions")
    df = df.withColumn("age", F.datediff(df.agg(F.max("ad_date")).scalar(), "ad_date"))
    perturbed_df = df.withColumns(
        {m: F.expr(f"if({held_out} AND {m} > 0, 1, {m})") for m in hidden}
    )
    before, after = (
        sorted(collect_rows(model(spark, {FACEBOOK.name: feed}), estimate))
        for feed in (df, perturbed_df)
    )
    np.testing.assert_allclose(before, after, rtol=1e-9)


def assert_season_fits(spark, source: str) -> pd.DataFrame:
    actual = models.season_adjusted_ctr(spark, source).toArrow()
    expected_sql = f"""
        SELECT campaign_id, date_trunc('month', ad_date)::DATE AS ad_month,
               sum(COLUMNS(['total_impressions', 'total_clicks']))::BIGINT
        FROM {CAMPAIGN_DAYS_SQL} GROUP BY ALL
        HAVING sum(total_impressions) > 0 AND sum(total_clicks) > 0"""
    assert_same_rows(actual.select(range(4)), run_sql(source, expected_sql))
    pdf = actual.to_pandas()
    impressions = pdf.total_impressions
    assert (pdf.adjusted_ctr > 0).all() and (pdf.month_factor > 0).all()
    assert (impressions * pdf.month_factor).sum() == pytest.approx(impressions.sum())
    fitted_ctr = pdf.adjusted_ctr * pdf.month_factor
    np.testing.assert_allclose(pdf.fitted_clicks, impressions * fitted_ctr / 100)
    for key in ("campaign_id", "ad_month"):
        sums = pdf.groupby(key)[["fitted_clicks", "total_clicks"]].sum()
        np.testing.assert_allclose(sums.fitted_clicks, sums.total_clicks, rtol=1e-4)
    return pdf


def test_seasonal_fit_reproduces_click_totals(spark, any_input):
    assert_season_fits(spark, any_input)


def test_seasonal_fit_converges_on_sparse_disconnected_campaign_months(spark, tmp_path):
    rng = random.Random(6)
    months = [date(2020 + n // 12, n % 12 + 1, 1) for n in range(36)]
    facebook = [
        {
            "campaign_id": f"c{n}",
            "ad_date": month,
            "impressions": 10 ** rng.randint(1, 9),
            "clicks": 10 ** rng.randint(0, 6),
        }
        for n in range(35)
        if n != 20
        for month in months[n : n + 2]
    ]
    assert_season_fits(spark, write_tables(tmp_path, facebook=facebook))


def assert_budgets_balance(spark, source: str) -> None:
    actual = models.reallocate_budget(spark, source).toArrow()
    expected = run_sql(
        source,
        """SELECT campaign_id, sum(spend)::BIGINT AS total_spend, sum(value)::BIGINT AS total_value
           FROM facebook_ads_basic_daily WHERE campaign_id IS NOT NULL
           GROUP BY ALL HAVING total_spend > 0 AND total_value > 0""",
    )
    spend = expected["total_spend"].to_numpy()
    value = expected["total_value"].to_numpy()
    low, high = 0.0, 1e19
    for _ in range(300):
        factor = (low + high) / 2
        budgets = np.clip(factor * value, spend / 2, spend * 2)
        low, high = (factor, high) if budgets.sum() < spend.sum() else (low, factor)
    assert_same_rows(actual, expected.append_column("budget", [budgets]))


def test_budgets_match_bisection_reference(spark, any_input):
    assert_budgets_balance(spark, any_input)


@pytest.mark.parametrize(
    "campaigns",
    [
        pytest.param([(100, 7)], id="alone"),
        pytest.param([(200, 1), (100, 10**9)], id="all at a bound"),
        pytest.param([(300, 100), (100, 10**9), (100, 100)], id="balanced on a bend"),
        pytest.param(
            [(10**9, 10**9 + n) for n in range(2001)] + [(10**12, 10**17)],
            id="crowded bends",
        ),
    ],
)
def test_budgets_in_degenerate_cases(spark, tmp_path, campaigns):
    facebook = [
        {"campaign_id": f"c{n}", "spend": spend, "value": value}
        for n, (spend, value) in enumerate(campaigns)
    ]
    assert_budgets_balance(spark, write_tables(tmp_path, facebook=facebook))


def run_segmentation(spark, source: str) -> tuple[np.ndarray, np.ndarray]:
    pdf = models.segment_adsets(spark, source).toPandas()
    log_features = np.log(pdf[["ctr", "cpm", "lead_rate"]].to_numpy())
    stddev = np.where(
        np.ptp(log_features, axis=0) > 0, log_features.std(axis=0), np.inf
    )
    return (log_features - log_features.mean(axis=0)) / stddev, pdf.segment.to_numpy()


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        points[labels == s].var(axis=0).sum() * (labels == s).sum() for s in set(labels)
    )


def make_adset_rows(measures: list[tuple[int, int, int]]) -> list[dict]:
    return [
        dict(
            adset_id=f"a{n}", impressions=10**6, spend=spend, clicks=clicks, leads=leads
        )
        for n, (spend, clicks, leads) in enumerate(measures)
    ]


def test_segments_every_adset_with_positive_totals(spark, any_input):
    expected_sql = """
        SELECT adset_id, 100 * sum(clicks) / sum(impressions) AS ctr,
               1000 * sum(spend) / sum(impressions) AS cpm,
               100 * sum(leads) / sum(clicks) AS lead_rate
        FROM facebook_ads_basic_daily WHERE adset_id IS NOT NULL GROUP BY ALL
        HAVING sum(spend) > 0 AND sum(impressions) > 0 AND sum(clicks) > 0 AND sum(leads) > 0"""
    actual = models.segment_adsets(spark, any_input).where("segment IN (0, 1, 2, 3)")
    assert_same_rows(actual.drop("segment").toArrow(), run_sql(any_input, expected_sql))


def test_segmentation_wcss_is_close_to_best_kmeans_restart(spark, sample):
    points, labels = run_segmentation(spark, sample)
    rng, best_wcss = np.random.default_rng(7), np.inf
    for _ in range(50):
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(30):
            nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[nearest == s].mean(axis=0) for s in set(nearest)]
            )
        best_wcss = min(best_wcss, within_cluster_sum_of_squares(points, nearest))
    assert set(labels) == {0, 1, 2, 3}
    assert within_cluster_sum_of_squares(points, labels) <= 1.05 * best_wcss


def test_segmentation_wcss_is_close_to_brute_force_optimum(spark, tmp_path):
    rng = random.Random(8)
    measures = [tuple(rng.randint(1, 5000) for _ in range(3)) for _ in range(7)]
    points, labels = run_segmentation(
        spark, write_tables(tmp_path, facebook=make_adset_rows(measures))
    )
    best_wcss = min(
        within_cluster_sum_of_squares(points, np.array([0, *rest]))
        for rest in product(range(4), repeat=6)
    )
    assert within_cluster_sum_of_squares(points, labels) <= 1.25 * best_wcss


@pytest.mark.parametrize("n_distinct", [1, 2, 4])
def test_segmentation_separates_nearly_identical_points(spark, tmp_path, n_distinct):
    measures = [(spend, 50, 5) for spend in (1, 10**9, 10**9 + 1, 10**9 + 2)][
        :n_distinct
    ] * 5
    points, labels = run_segmentation(
        spark, write_tables(tmp_path, facebook=make_adset_rows(measures))
    )
    assert set(labels) == set(range(n_distinct))
    assert len(set(zip(map(tuple, points), labels))) == n_distinct


def test_segmentation_separates_small_outlier_clusters(spark, tmp_path):
    rng = random.Random(9)
    centroids = [(10**4, 10**3, 100)] * 5000 + [
        (10**7, 10**3, 100),
        (10**12, 10**3, 100),
    ] * 3
    centroids += [(10**4, 10**8, 10**3)] * 3
    measures = [
        tuple(n + rng.randrange(n // 50) for n in centroid) for centroid in centroids
    ]
    actual = models.segment_adsets(
        spark, write_tables(tmp_path, facebook=make_adset_rows(measures))
    )
    pairs = {
        (centroids[int(adset_id[1:])], n)
        for adset_id, n in collect_rows(actual, "adset_id", "segment")
    }
    assert sorted(segment for _, segment in pairs) == [0, 1, 2, 3]


def test_segmentation_raises_when_not_converged(spark, sample):
    with pytest.raises(RuntimeError, match="not settled"):
        models.segment_adsets(spark, sample, max_passes=1)


@pytest.mark.parametrize(("carry_over", "active"), [(0.6, 1), (0.9, 0.1)])
def test_attribution_recovers_true_shares_despite_misreported_value(
    spark, tmp_path, carry_over, active
):
    # Facebook spend drives most of this synthetic value, but the Google rows report all of it.
    rng = np.random.default_rng(9)
    spend = rng.integers(0, 10, (2, 300)) ** 4 * (rng.random((2, 300)) < active)
    adstock = np.array(
        [np.convolve(series, carry_over ** np.arange(300))[:300] for series in spend]
    )
    true_value = np.sqrt(adstock) * [[300], [100]]
    days = [date(2024, 1, 1) + timedelta(n) for n in range(300)]
    source = write_tables(
        tmp_path,
        facebook=[
            (day, "c", "a", cents) for day, cents in zip(days, spend[0].tolist())
        ],
        google=[
            {
                "ad_date": day,
                "campaign_name": "Both",
                "spend": cents,
                "value": round(value),
            }
            for day, cents, value in zip(
                days, spend[1].tolist(), true_value.sum(axis=0)
            )
        ],
        campaigns=[("c", "Both")],
        adsets=[("a", "Wide")],
    )
    (actual,) = models.platform_value_attribution(spark, source).collect()
    assert (actual.carry_over, actual.exponent, actual.fb_reported_value) == (
        carry_over,
        0.5,
        0,
    )
    shares = (
        np.array([actual.fb_attributed_value, actual.google_attributed_value])
        / true_value.sum()
    )
    np.testing.assert_allclose(
        shares, true_value.sum(axis=1) / true_value.sum(), atol=0.05
    )
    assert actual.basis == "fit" and actual.holdout_r_squared > 0.95


def test_attribution_without_fit_falls_back_to_reported_value_or_spend(spark, tmp_path):
    source = write_tables(
        tmp_path,
        facebook=[
            {"campaign_id": "c1", "adset_id": "a", "spend": 10, "value": 30},
            {"campaign_id": "c2", "adset_id": "a", "spend": 0, "value": 8},
        ],
        google=[
            {"campaign_name": "One", "spend": 10, "value": 10},
            {"campaign_name": "Two", "spend": 5},
        ],
        campaigns=[("c1", "One"), ("c2", "Two")],
        adsets=[("a", "Wide")],
    )
    attribution_df = models.platform_value_attribution(spark, source)
    actual = collect_rows(
        attribution_df, "basis", "fb_attributed_value", "google_attributed_value"
    )
    assert sorted(actual) == [("claims", 30, 10), ("spend", 0, 8)]


def test_attribution_preserves_totals_for_every_campaign_with_spend(spark, any_input):
    expected_sql = f"""
        SELECT campaign_name, fb_spend, google_spend,
               coalesce(fb_value, 0) + coalesce(google_value, 0) AS total_value
        FROM ({load_statement("platform_campaign_comparison")})
        WHERE campaign_name IN (
            SELECT campaign_name FROM ({load_statement("named_feed")})
            GROUP BY campaign_name, media_source, ad_date HAVING sum(spend) > 0)"""
    actual = models.platform_value_attribution(spark, any_input).toArrow()
    totals = actual.select(["campaign_name", "fb_spend", "google_spend", "total_value"])
    assert_same_rows(totals, run_sql(any_input, expected_sql))
    pdf = actual.to_pandas().query("total_value > 0")
    shares = pdf[["fb_attributed_value", "google_attributed_value"]].div(
        pdf.total_value, axis=0
    )
    assert ((shares >= 0) & (shares <= 1)).all(axis=None)
    np.testing.assert_allclose(shares.sum(axis=1), 1)


def test_attribution_beats_campaign_mean_baseline_on_holdout(spark, sample):
    skill = (
        models.platform_value_attribution(spark, sample)
        .toPandas()
        .holdout_skill.dropna()
    )
    assert skill.median() > 0.4 and (skill > 0).mean() > 0.75
