"""Change point detection for cost per click, using PELT (Killick, Fearnhead and Eckley, 2012).

Spark aggregates each campaign to one value per day, so even the largest campaign's series is
bounded by the date range. Dynamic programming then finds the optimal segmentation of each series.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.functions import metrics
from adlens.operators import periods
from adlens.sources.tables import FACEBOOK, Source

# Segmentations whose costs are within this tolerance are treated as tied.
TIE_TOLERANCE = 1e-9


def campaign_cpc_shifts(
    spark: SparkSession, source: Source, *, min_days: int = 7, penalty: float = 1.0
) -> DataFrame:
    """Split each Facebook campaign into periods of stable CPC, each with the previous period's CPC.

    Only days with positive spend and clicks are used, and gaps between them are ignored. A period
    has at least `min_days` such days, unless the campaign has fewer. The segmentation minimises the
    squared deviations of daily log CPC from the period mean, plus `penalty` per period. Ties are
    broken by the longest last period, then the longest period before it, and so on.
    """
    if min_days < 1 or penalty < 0:
        raise ValueError("min_days must be at least 1, and penalty not negative")
    detect_change_points = make_change_point_detector(min_days, penalty)

    @F.arrow_udf("array<int>")
    def find_boundaries(batch: pa.Array) -> pa.Array:
        return pa.array(
            [detect_change_points(series.values.to_numpy()) for series in batch],
            pa.list_(pa.int32()),
        )

    campaigns_df = (
        periods.daily_totals(
            FACEBOOK.read(spark, source), "campaign_id", ["spend", "clicks"]
        )
        .filter("total_spend > 0 AND total_clicks > 0")
        .groupBy("campaign_id")
        .agg(
            F.expr(
                "sort_array(collect_list((ad_date, total_spend, total_clicks))) AS days"
            )
        )
    )
    log_cpc = F.expr("transform(days, day -> ln(day.total_spend / day.total_clicks))")
    periods_sql = """transform(slice(bounds, 2, size(bounds)),
                          (last, n) -> slice(days, bounds[n] + 1, last - bounds[n]))"""
    format_total_sql = (
        "aggregate(days.{0}, 0L, (so_far, amount) -> so_far + amount) AS {0}".format
    )
    periods_df = (
        campaigns_df.withColumn("bounds", find_boundaries(log_cpc))
        .selectExpr("campaign_id", f"explode({periods_sql}) AS days")
        .selectExpr(
            "campaign_id",
            "element_at(days, 1).ad_date AS start_date",
            "element_at(days, -1).ad_date AS end_date",
            "bigint(size(days)) AS n_days",
            format_total_sql("total_spend"),
            format_total_sql("total_clicks"),
        )
        .withColumn("cpc", metrics.cpc("total_spend", "total_clicks"))
    )
    campaign_window = Window.partitionBy("campaign_id").orderBy("start_date")
    return periods_df.withColumn("previous_cpc", F.lag("cpc").over(campaign_window))


def make_change_point_detector(
    min_length: int, penalty: float
) -> Callable[[np.ndarray], list[int]]:
    """Return a function that finds a series' optimal period boundaries, including 0 and its length.

    Nested functions are serialised with the task, so executors do not need this package installed.
    """

    def detect_change_points(series: np.ndarray) -> list[int]:
        n_points = len(series)
        if n_points < 2 * min_length:
            return [0, n_points]
        centred = np.concatenate([[0], series - series.mean()])
        prefix_sums = centred.cumsum()
        prefix_squares = (centred**2).cumsum()
        # min_cost[i] is the minimum cost of segmenting the first i values.
        min_cost = np.full(n_points + 1, np.inf)
        min_cost[0] = 0

        def compute_costs(starts: np.ndarray, ends: np.ndarray | int) -> np.ndarray:
            """Return the total cost up to each of `ends`, for each last-period start in `starts`."""
            lengths = ends - starts
            explained_squares = (
                prefix_sums[ends] - prefix_sums[starts]
            ) ** 2 / np.maximum(lengths, 1)
            cost = (
                min_cost[starts]
                + prefix_squares[ends]
                - prefix_squares[starts]
                - explained_squares
                + penalty
            )
            return np.where(lengths >= min_length, cost, np.inf)

        starts = np.array([0])
        # Ends less than `min_length` apart do not depend on each other, so evaluate them as a batch.
        for first_end in range(min_length, n_points + 1, min_length):
            ends = np.arange(first_end, min(first_end + min_length, n_points + 1))
            candidate_costs = compute_costs(starts, ends[:, None])
            min_cost[ends] = candidate_costs.min(axis=1)
            # Prune starts that cost more than a new period at `first_end`; they can never be optimal.
            is_dominated = (
                candidate_costs[0] > min_cost[first_end] + penalty + TIE_TOLERANCE
            )
            starts = np.concatenate(
                [starts[~is_dominated | (first_end - starts < min_length)], ends]
            )

        boundaries = [n_points]
        remaining_tolerance = TIE_TOLERANCE
        while end := boundaries[-1]:
            excess_cost = compute_costs(np.arange(end), end) - min_cost[end]
            boundaries.append(int(np.argmax(excess_cost <= remaining_tolerance)))
            remaining_tolerance -= excess_cost[boundaries[-1]]
        return boundaries[::-1]

    return detect_change_points
