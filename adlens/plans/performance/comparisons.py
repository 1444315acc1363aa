"""Metric comparisons across platforms, across aggregation levels and within a campaign."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions import metrics
from adlens.operators import feeds
from adlens.operators.joins import lookup_join
from adlens.sources.scratch import materialize
from adlens.sources.tables import FACEBOOK, Source, read_ads


def platform_campaign_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot each campaign name's spend, value, CPC and ROMI into Facebook and Google columns.

    `platforms` is 'fb', 'google' or 'both'. The columns of a platform without rows are null.
    """
    measures = ["spend", "clicks", "value"]
    totals_df = (
        feeds.aggregate_named_feed(
            read_ads(spark, source), ["campaign_name", "media_source"], measures
        )
        .filter("campaign_name IS NOT NULL")
        .fillna(0, measures)
        .withColumn("cpc", metrics.cpc("spend", "clicks"))
        .withColumn("romi", metrics.romi("value", "spend"))
    )
    pivot_cols = [
        F.expr(
            f"max(if(media_source = '{platform}', {metric}, NULL)) AS {platform}_{metric}"
        )
        for platform in feeds.PLATFORMS
        for metric in ("spend", "value", "cpc", "romi")
    ]
    platforms = F.expr(
        """CASE WHEN count(*) = 2 THEN 'both'
                WHEN any(media_source = 'fb') THEN 'fb' ELSE 'google' END AS platforms"""
    )
    return totals_df.groupBy("campaign_name").agg(platforms, *pivot_cols)


def kpi_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up totals and KPIs at each `grain`: 'adset', 'campaign', 'platform' and 'all'.

    Facebook rows with unmatched IDs are kept with null names, so every grain sums to the same
    totals. `grain` distinguishes those null names from the nulls in subtotal rows.
    """
    levels = ["media_source", *feeds.NAME_COLUMNS]
    # Pre-aggregate by ad set so the rollup's 4x row expansion applies to a small input.
    adsets_df = feeds.aggregate_named_feed(
        read_ads(spark, source), levels, metrics.KPI_MEASURES, "left"
    )
    grain_expr = "array('adset', 'campaign', 'platform', 'all')[bit_count(grouping_id())] AS grain"
    totals_df = adsets_df.rollup(*levels).agg(
        *metrics.sums_or_zero(), F.expr(grain_expr)
    )
    return totals_df.selectExpr("grain", "* EXCEPT (grain)").withColumns(
        metrics.kpi_columns()
    )


def adset_ctr_significance(
    spark: SparkSession, source: Source, *, critical_z: float = 1.96
) -> DataFrame:
    """Test whether each Facebook ad set's CTR differs significantly from the rest of its campaign.

    Uses a two-proportion z-test. `verdict` is 'better' or 'worse' when the absolute z-score
    exceeds `critical_z` (the 5% significance level by default), and 'unclear' otherwise. An ad set
    that is the only one in its campaign has no comparison group and is excluded.
    """
    adsets_df = materialize(
        feeds.filter_valid_click_rows(FACEBOOK.read(spark, source))
        .groupBy("campaign_id", "adset_id")
        .agg(*metrics.sum_measures(["impressions", "clicks"]))
    )
    campaigns_df = adsets_df.groupBy("campaign_id").agg(
        F.expr("sum(total_impressions) AS all_impressions"),
        F.expr("sum(total_clicks) AS all_clicks"),
    )
    comparison_df = lookup_join(adsets_df, campaigns_df, ["campaign_id"]).selectExpr(
        *adsets_df.columns,
        "all_impressions - total_impressions AS rest_impressions",
        "all_clicks - total_clicks AS rest_clicks",
        "all_clicks / all_impressions AS pooled",
    )
    ctr_difference = F.expr(
        "total_clicks / total_impressions - rest_clicks / rest_impressions"
    )
    standard_error = F.expr(
        "sqrt(pooled * (1 - pooled) * (1 / total_impressions + 1 / rest_impressions))"
    )
    verdict = (
        F.when(F.col("z_score") > critical_z, "better")
        .when(F.col("z_score") < -critical_z, "worse")
        .otherwise("unclear")
    )
    return (
        comparison_df.filter("rest_impressions > 0")
        .withColumn("z_score", F.try_divide(ctr_difference, standard_error))
        .withColumn("verdict", verdict)
        .drop("pooled")
    )
