"""Spend response curves and budget reallocation."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions import metrics
from adlens.operators import periods
from adlens.sources.scratch import materialize
from adlens.sources.tables import FACEBOOK, Source

# Number of buckets into which each pass of the budget factor search splits the remaining range.
_N_BUCKETS = 1024


def spend_response_curves(
    spark: SparkSession, source: Source, *, min_days: int = 10
) -> DataFrame:
    """Regress log daily clicks on log daily spend by least squares for each Facebook campaign.

    An `elasticity` of 0.7 means that 1% more spend yields 0.7% more clicks. Only days with positive
    spend and clicks are used, and campaigns where either is constant are excluded.
    """
    daily_df = periods.daily_totals(
        FACEBOOK.read(spark, source), "campaign_id", ["spend", "clicks"]
    )
    regr_args = "ln(total_clicks), ln(total_spend)"
    return (
        daily_df.filter("total_spend > 0 AND total_clicks > 0")
        .groupBy("campaign_id")
        .agg(
            F.expr("count(*) AS n_days"),
            F.expr(f"regr_intercept({regr_args}) AS intercept"),
            F.expr(f"regr_slope({regr_args}) AS elasticity"),
            F.expr(f"regr_r2({regr_args}) AS r_squared"),
            F.expr("min(total_spend) < max(total_spend) AS spend_varies"),
            F.expr("min(total_clicks) < max(total_clicks) AS clicks_vary"),
        )
        .filter(f"n_days >= {min_days:d} AND spend_varies AND clicks_vary")
        .drop("spend_varies", "clicks_vary")
    )


def reallocate_budget(
    spark: SparkSession, source: Source, *, floor: float = 0.5, ceiling: float = 2.0
) -> DataFrame:
    """Reallocate historical spend across Facebook campaigns in proportion to their value.

    Each `budget` is clamped between `floor` and `ceiling` times the campaign's own spend, and the
    overall total is preserved. Only campaigns with positive spend and value are included.
    """
    if not 0 < floor < 1 < ceiling:
        raise ValueError(f"Expected 0 < floor < 1 < ceiling, got {floor} and {ceiling}")
    campaigns = materialize(
        FACEBOOK.read(spark, source)
        .filter("campaign_id IS NOT NULL")
        .groupBy("campaign_id")
        .agg(*metrics.sum_measures(["spend", "value"]))
        .filter("total_spend > 0 AND total_value > 0")
    )
    spend = F.col("total_spend")
    unclamped_budget = F.col("total_value") * _solve_budget_factor(
        campaigns, floor, ceiling
    )
    budget = F.least(F.greatest(unclamped_budget, spend * floor), spend * ceiling)
    return campaigns.withColumn("budget", budget)


def _solve_budget_factor(campaigns: DataFrame, floor: float, ceiling: float) -> float:
    """Solve for the budget per cent of value at which the budgets sum to the historical spend.

    The total budget is a non-decreasing, piecewise linear function of the factor, with a breakpoint
    wherever a campaign leaves its floor or reaches its ceiling. Each pass aggregates the breakpoints
    into buckets and narrows to the bucket where the total reaches the historical spend. Once the
    solution lies between two adjacent breakpoints, it is computed from that linear segment.
    """
    total_spend = campaigns.selectExpr("coalesce(sum(total_spend), 0)").first()[0]
    # Spend of campaigns at their floor, value of unclamped ones, and spend of those at their ceiling.
    running_totals = np.array([total_spend, 0, 0])
    breakpoints = campaigns.selectExpr(f"""stack(2,
            {floor}D * total_spend / total_value, -total_spend, total_value, 0L,
            {ceiling}D * total_spend / total_value, 0L, -total_value, total_spend
        ) AS (factor, at_floor, in_between, at_ceiling)""")

    def compute_surplus(totals: np.ndarray, factor: float) -> float:
        return float(totals @ [floor, factor, ceiling]) - total_spend

    bucket_key = F.expr("floor(log2(factor) * 64)")
    high = 0.0
    while True:
        buckets = breakpoints.groupBy(bucket_key).agg(
            F.min("factor"),
            F.max("factor"),
            *map(F.sum, ("at_floor", "in_between", "at_ceiling")),
        )
        for _, low, high, *deltas in sorted(buckets.collect()):
            if compute_surplus(running_totals, low) >= 0:
                slope = int(running_totals[1])
                return (
                    low - compute_surplus(running_totals, low) / slope if slope else low
                )
            if low < high and compute_surplus(running_totals + deltas, high) >= 0:
                break
            running_totals += deltas
        else:
            return high
        breakpoints = breakpoints.filter(F.col("factor").between(low, high))
        bucket_key = F.floor((F.col("factor") - low) / (high - low) * _N_BUCKETS)
