"""Decomposition of each platform's month-over-month ROMI change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions import dates, metrics
from adlens.operators import feeds, periods
from adlens.sources.tables import Source


def romi_change_breakdown(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose each platform's month-over-month ROMI change into four additive components.

    `from_ended` and `from_started` come from campaigns that stopped or started spending. For
    campaigns active in both months, `from_mix` reflects spend shifting between them and
    `from_performance` reflects changes in their own ROMI. A campaign is active in months with
    positive spend. The components are null if none continued from the previous calendar month.
    """
    campaigns_df = (
        feeds.both_platforms(spark, source)
        .filter("ad_date IS NOT NULL")
        .groupBy("media_source", "campaign", dates.month_start().alias("ad_month"))
        .agg(*metrics.sums_or_zero(["spend", "value"], "{}"))
        .filter("spend > 0")
        .withColumns(
            {
                "old_spend": periods.previous_month_value(
                    "spend", "media_source", "campaign"
                ),
                "old_value": periods.previous_month_value(
                    "value", "media_source", "campaign"
                ),
            }
        )
    )
    # ROMI of continuing campaigns: last month, last month reweighted by current spend, and current.
    continuing_spend = "sum(spend) FILTER (WHERE old_spend > 0)"
    monthly_df = campaigns_df.groupBy("media_source", "ad_month").agg(
        F.expr("sum(value) / sum(spend) - 1 AS romi"),
        F.expr("sum(old_value) / sum(old_spend) - 1 AS kept_before"),
        F.expr(
            f"sum(old_value / old_spend * spend) / {continuing_spend} - 1 AS kept_remixed"
        ),
        F.expr(
            f"sum(value) FILTER (WHERE old_spend > 0) / {continuing_spend} - 1 AS kept_now"
        ),
    )
    return monthly_df.withColumn(
        "old_romi", periods.previous_month_value("romi", "media_source")
    ).selectExpr(
        "media_source",
        "ad_month",
        "romi",
        "romi - old_romi AS romi_change",
        "kept_before - old_romi AS from_ended",
        "kept_remixed - kept_before AS from_mix",
        "kept_now - kept_remixed AS from_performance",
        "romi - kept_now AS from_started",
    )
