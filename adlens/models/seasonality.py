"""Seasonal adjustment of campaign click-through rates."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions import dates, metrics
from adlens.sources.scratch import materialize
from adlens.sources.tables import FACEBOOK, Source

_MAX_PASSES = 200


class _FitState(NamedTuple):
    """Fitted clicks per month, and their Jacobian with respect to the log month factors."""

    clicks: np.ndarray
    derivatives: np.ndarray


def season_adjusted_ctr(
    spark: SparkSession, source: Source, *, tolerance: float = 1e-4
) -> DataFrame:
    """Decompose monthly Facebook CTR into an `adjusted_ctr` per campaign and a `month_factor`.

    Raw CTR overstates campaigns that ran only in strong months; the adjusted CTR is their expected
    CTR in an average month. The fitted clicks match every campaign's total, and every month's
    total within `tolerance`. The factors have an impression-weighted mean of 1.
    """
    campaigns_df = materialize(
        FACEBOOK.read(spark, source)
        .filter("campaign_id IS NOT NULL AND ad_date IS NOT NULL")
        .groupBy("campaign_id", dates.month_start().alias("ad_month"))
        .agg(*metrics.sum_measures(["impressions", "clicks"]))
        .filter("total_impressions > 0 AND total_clicks > 0")
        .groupBy("campaign_id")
        .agg(
            F.expr("sum(total_clicks) AS campaign_clicks"),
            # The array is bounded at one entry per calendar month, regardless of campaign size.
            F.expr(
                "collect_list(struct(ad_month, total_impressions, total_clicks)) AS months"
            ),
        )
    )
    monthly_totals = sorted(
        campaigns_df.selectExpr("inline(months)")
        .groupBy(F.unix_date("ad_month"))
        .agg(F.sum("total_impressions"), F.sum("total_clicks"))
        .collect()
    )
    months, impressions, clicks = (
        np.array(monthly_totals, dtype=np.int64).reshape(-1, 3).T
    )
    factors = np.ones(len(months))
    if monthly_totals:
        factors = np.exp(_solve_log_factors(campaigns_df, months, clicks, tolerance))
        factors /= np.average(factors, weights=impressions)
    return _explode_months(_with_rate(campaigns_df, months, factors)).selectExpr(
        "campaign_id",
        "ad_month",
        "total_impressions",
        "total_clicks",
        "100 * rate AS adjusted_ctr",
        "factors[ad_month] AS month_factor",
        "fitted_clicks",
    )


def _with_rate(
    campaigns_df: DataFrame, months: np.ndarray, factors: np.ndarray
) -> DataFrame:
    """Add the monthly `factors` map and the `rate` that reproduces each campaign's total clicks."""
    entries_sql = ", ".join(
        f"date_from_unix_date({m}), {f}D" for m, f in zip(months, factors)
    )
    exposure_sql = "aggregate(months, 0D, (sum, m) -> sum + m.total_impressions * factors[m.ad_month])"
    with_factors_df = campaigns_df.withColumn(
        "factors", F.expr(f"CAST(map({entries_sql}) AS MAP<DATE, DOUBLE>)")
    )
    return with_factors_df.selectExpr(
        "*",
        f"campaign_clicks / {exposure_sql} AS rate",
        "map_from_arrays(months.ad_month, months.total_impressions) AS impressions",
    )


def _explode_months(rates_df: DataFrame) -> DataFrame:
    fitted_clicks = F.expr("total_impressions * rate * factors[ad_month]")
    return rates_df.selectExpr("*", "inline(months)").withColumn(
        "fitted_clicks", fitted_clicks
    )


def _solve_log_factors(
    campaigns_df: DataFrame, months: np.ndarray, clicks: np.ndarray, tolerance: float
) -> np.ndarray:
    """Solve for the log month factors by Newton's method, with one pass over the data per step.

    Iterative proportional fitting would need hundreds of passes, because short campaigns link
    each month only to adjacent months.
    """

    def residual_norm(fit: _FitState) -> float:
        return np.linalg.norm(fit.clicks / clicks - 1)

    log_factors = np.zeros(len(months))
    fit = _evaluate_fit(campaigns_df, months, log_factors)
    max_step = 2.0
    for _ in range(_MAX_PASSES):
        if residual_norm(fit) <= tolerance:
            return log_factors
        # Only ratios between linked months are identifiable, so take the minimum-norm step.
        step = np.linalg.lstsq(
            fit.derivatives / clicks[:, None], 1 - fit.clicks / clicks, 1e-11
        )[0]
        step *= min(1, max_step / np.abs(step).max())
        trial_fit = _evaluate_fit(campaigns_df, months, log_factors + step)
        if residual_norm(trial_fit) < residual_norm(fit):
            log_factors, fit, max_step = log_factors + step, trial_fit, 2.0
        else:
            max_step = np.abs(step).max() / 2
    raise RuntimeError(f"The month factors did not settle in {_MAX_PASSES} passes")


def _evaluate_fit(
    campaigns_df: DataFrame, months: np.ndarray, log_factors: np.ndarray
) -> _FitState:
    """Compute the fitted clicks and their Jacobian in one pass, collecting one row per month.

    Increasing a month's factor reallocates fitted clicks from a campaign's other months, in
    proportion to that month's current share of the campaign's clicks.
    """
    shares_sql = """transform(map_entries(factors), month ->
        coalesce(impressions[month.key], 0) * month.value * rate / campaign_clicks)"""
    cross_terms_sql = ", ".join(
        f"sum(fitted_clicks * shares[{month_idx}])" for month_idx in range(len(months))
    )
    monthly_df = (
        _explode_months(
            _with_rate(campaigns_df, months, np.exp(log_factors)).withColumn(
                "shares", F.expr(shares_sql)
            )
        )
        .groupBy(F.unix_date("ad_month"))
        .agg(F.expr(f"array({cross_terms_sql})"))
    )
    cross_terms = np.array([terms for _, terms in sorted(monthly_df.collect())])
    fitted_clicks = cross_terms.sum(axis=1)
    return _FitState(fitted_clicks, np.diag(fitted_clicks) - cross_terms)
