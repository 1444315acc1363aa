"""Complete rankings of campaigns and ad sets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions import metrics
from adlens.operators.ranking import (
    LARGE_CAMPAIGN_MIN_SPEND,
    romi_sort_keys,
    filter_large_campaigns,
    running_totals,
)
from adlens.plans.reports.platforms import (
    campaign_name_totals,
    campaigns_with_best_adset,
)
from adlens.sources.tables import FACEBOOK, Source, read_ads


def campaign_romi_ranking(
    spark: SparkSession,
    source: Source,
    *,
    min_spend: int = LARGE_CAMPAIGN_MIN_SPEND,
    nulls_win: bool = True,
) -> DataFrame:
    """Rank large campaign names by all-time ROMI across both platforms; `place` is the rank."""
    large_campaigns_df = filter_large_campaigns(
        campaign_name_totals(read_ads(spark, source)), min_spend
    )
    order_by = romi_sort_keys("romi", "campaign_name", nulls_win)
    ranked_df, _ = running_totals(large_campaigns_df, order_by, {"place": "1"})
    return ranked_df


def best_adset_per_campaign(
    spark: SparkSession,
    source: Source,
    *,
    min_spend: int = LARGE_CAMPAIGN_MIN_SPEND,
    nulls_win: bool = True,
) -> DataFrame:
    """Return the highest-ROMI ad set in each large, named campaign, across both platforms."""
    campaigns_df = campaigns_with_best_adset(
        read_ads(spark, source), min_spend, nulls_win
    )
    return campaigns_df.filter("campaign_name IS NOT NULL").selectExpr(
        "campaign_name", "total_spend AS campaign_spend", "n_adsets", "best.*"
    )


def adset_spend_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Rank Facebook ad sets with positive spend, highest first, with cumulative spend share."""
    totals_df = (
        FACEBOOK.read(spark, source)
        .filter("adset_id IS NOT NULL")
        .groupBy("adset_id")
        .agg(*metrics.sum_measures(["spend"]))
        .filter("total_spend > 0")
    )
    ranked_df, grand_totals = running_totals(
        totals_df,
        [F.desc("total_spend"), "adset_id"],
        {"place": "1", "cumulative_spend": "total_spend"},
    )
    grand_total_spend = F.lit(grand_totals["cumulative_spend"])
    return ranked_df.withColumn(
        "cumulative_share", F.try_divide("cumulative_spend", grand_total_spend)
    )
