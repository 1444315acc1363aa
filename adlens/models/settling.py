"""Project each day's final totals after restatements with the chain-ladder method (Mack, 1993).

The version history gives each day's totals at every age so far. Age-to-age growth of older days
predicts the remaining growth of recent days, and its variance gives the uncertainty. Spark reduces
the history to a development triangle of days and ages, and only one row per age is collected.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.functions import dates, metrics
from adlens.operators.restatements import compute_as_of_totals, build_version_history
from adlens.sources.scratch import materialize
from adlens.sources.tables import FACEBOOK, RESTATEMENTS, Source, read_tables

_MEASURES = ("spend", "value")


def expected_final_days(
    spark: SparkSession,
    source: Source,
    *,
    settling_days: int = 90,
    today: date | str | None = None,
) -> DataFrame:
    """Return daily Facebook spend and value as restated so far, with their projected final totals.

    Recent days have had fewer restatements than older ones, so their totals are not comparable.
    A day's `age` is capped at `settling_days`; restatements issued later are ignored, and those
    issued before the ad date count from age 0. `expected_spend` and `expected_value` are the totals
    at the final age, with standard errors in `spend_error` and `value_error`.

    Results are as of the end of `today` (UTC), which defaults to the latest restatement or ad
    date. Pass an earlier date to backtest the projection. Rows with a null date are dropped and
    null measures count as 0. Development factors are estimated from positive totals only, and
    default to 1 at ages with no such observations.
    """
    if settling_days < 1:
        raise ValueError("settling_days must be at least 1")
    facebook_df, restatements_df = read_tables(spark, source, FACEBOOK, RESTATEMENTS)
    restated_date = dates.utc_date("restated_at")
    if today is None:
        dates_df = facebook_df.select("ad_date").union(
            restatements_df.select(restated_date)
        )
        (today,) = dates_df.agg(F.max("ad_date").cast("string")).first()
    as_of_date = F.lit(today).cast("date")
    is_in_range = F.col("ad_date") <= as_of_date
    is_on_time = restated_date <= F.least(
        as_of_date, F.date_add("ad_date", settling_days)
    )
    history_df = build_version_history(
        facebook_df.filter(is_in_range),
        restatements_df.filter(is_in_range & is_on_time),
    )
    current_age = F.least(F.datediff(as_of_date, "ad_date"), F.lit(settling_days))
    triangle_df = materialize(_build_development_triangle(history_df, current_age))

    latest_df = triangle_df.filter(F.col("age") == current_age).selectExpr(
        "ad_date", "bigint(age) AS age", *(f"total_{measure}" for measure in _MEASURES)
    )
    for measure in _MEASURES:
        cumulative_factor, process_variance, parameter_variance = (
            F.lit(values_by_age)[F.col("age").cast("int")]
            for values_by_age in _project_to_ultimate(
                *_estimate_development_factors(triangle_df, measure, settling_days)
            )
        )
        total = F.col(f"total_{measure}").cast("double")
        std_error = F.sqrt(
            F.abs(total) * process_variance + total * total * parameter_variance
        )
        latest_df = latest_df.withColumns(
            {
                f"expected_{measure}": total * cumulative_factor,
                f"{measure}_error": std_error,
            }
        )
    return latest_df.withColumn(
        "expected_romi", metrics.romi("expected_value", "expected_spend")
    )


def _build_development_triangle(
    history_df: DataFrame, current_age: Column
) -> DataFrame:
    """Return each day's totals at every `age` up to `current_age`, and the next age's as `next_*`."""
    change_cols = [f"{measure}_change" for measure in _MEASURES]
    changes_df = compute_as_of_totals(history_df, ["ad_date"], _MEASURES).withColumn(
        "age", F.expr("greatest(datediff(as_of, ad_date), 0)")
    )
    daily_df = changes_df.groupBy("ad_date").agg(
        F.collect_list(F.struct("age", *change_cols)).alias("moves")
    )
    format_total_sql = """aggregate(filter(moves, move -> move.age <= age).{0}_change,
                         0L, (so_far, change) -> so_far + change) AS total_{0}""".format
    age_window = Window.partitionBy("ad_date").orderBy("age")
    return (
        daily_df.withColumn("age", F.explode(F.sequence(F.lit(0), current_age)))
        .selectExpr("ad_date", "age", *map(format_total_sql, _MEASURES))
        .withColumns(
            {
                f"next_{measure}": F.lead(f"total_{measure}").over(age_window)
                for measure in _MEASURES
            }
        )
    )


def _estimate_development_factors(
    triangle_df: DataFrame, measure: str, n_ages: int
) -> np.ndarray:
    """Return, by age, the age-to-age factor, step variance per unit of total and factor variance."""
    current_total, next_total = (
        F.col(f"{prefix}_{measure}").cast("double") for prefix in ("total", "next")
    )
    increments_df = triangle_df.select(
        "age", current_total.alias("now"), (next_total - current_total).alias("gain")
    )
    age_stats_df = (
        increments_df.filter("now > 0 AND gain IS NOT NULL")
        .groupBy("age")
        .agg(
            F.count("*"), F.sum("now"), F.sum("gain"), F.expr("sum(gain * gain / now)")
        )
    )
    estimates = np.tile([1.0, 0.0, 0.0], (n_ages, 1))
    for age, n_days, base_total, increment, weighted_squares in age_stats_df.collect():
        variance = (
            max(weighted_squares - increment**2 / base_total, 0) / (n_days - 1)
            if n_days > 1
            else 0
        )
        estimates[age] = 1 + increment / base_total, variance, variance / base_total
    return estimates.T


def _project_to_ultimate(
    factors: np.ndarray, step_variances: np.ndarray, factor_variances: np.ndarray
) -> np.ndarray:
    """Return, by age, the cumulative development factor and its process and parameter variances.

    Process variance is per unit of total and comes from the remaining development steps.
    Parameter variance is per squared unit and comes from estimating the factors.
    """
    projections = np.tile([1.0, 0.0, 0.0], (len(factors) + 1, 1))
    for age in reversed(range(len(factors))):
        cumulative_factor, process_variance, parameter_variance = projections[age + 1]
        projections[age] = (
            cumulative_factor * factors[age],
            process_variance * abs(factors[age])
            + cumulative_factor**2 * step_variances[age],
            parameter_variance * factors[age] ** 2
            + cumulative_factor**2 * factor_variances[age],
        )
    return projections.T
