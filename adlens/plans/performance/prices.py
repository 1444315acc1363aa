"""Row-level click and impression costs, and CPC percentiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from adlens.functions import metrics
from adlens.operators import feeds
from adlens.operators.percentiles import weighted_percentiles
from adlens.operators.ranking import top_n_per_group
from adlens.plans.reports.facebook import latest_first_sort_keys
from adlens.sources.tables import FACEBOOK, Source

HAS_PRICE = "clicks > 0 AND spend IS NOT NULL"


def row_level_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Compute metrics for every row of both feeds; a metric is null if it cannot be computed."""
    ads_df = feeds.both_platforms(spark, source).selectExpr(
        "media_source", "ad_date", "campaign", "adset", *metrics.KPI_MEASURES
    )
    return ads_df.withColumns(
        {**metrics.kpi_columns("{}"), "cpc_whole": metrics.truncated_cpc()}
    )


def recent_cpc_per_campaign(
    spark: SparkSession, source: Source, *, limit: int = 20
) -> DataFrame:
    """Return the CPC, in whole cents, of each Facebook campaign's latest rows with clicks."""
    clicked_df = FACEBOOK.read(spark, source).filter("clicks > 0")
    latest_df = top_n_per_group(
        clicked_df, ["campaign_id"], latest_first_sort_keys(), limit
    )
    return latest_df.select(
        "campaign_id",
        "place",
        "ad_date",
        "spend",
        "clicks",
        metrics.truncated_cpc().alias("cpc"),
    )


def campaign_cpc_percentiles(
    spark: SparkSession, source: Source, *, percents: Sequence[int] = (50, 90)
) -> DataFrame:
    """Compute exact click-weighted CPC percentiles for each Facebook campaign.

    Each row's CPC is weighted by its clicks. Percentiles are observed values, not interpolated.
    """
    priced_df = FACEBOOK.read(spark, source).filter(HAS_PRICE)
    cpc = metrics.cpc("spend", "clicks")
    percentiles_df = weighted_percentiles(
        priced_df, ["campaign_id"], cpc, "clicks", percents
    )
    return percentiles_df.toDF(
        "campaign_id", "n_rows", "total_clicks", *(f"cpc_p{p}" for p in percents)
    )
